"""Streaming versions of the item dictionary, the epoch summary and batch routing.

Each job treats the table folder as a file stream and runs until everything present
has been processed (``availableNow``); run it again with the same ``state_dir`` to pick
up files added since, continuing from the stored offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table
from quarry.streaming import jobs as S


def item_dictionary_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The item dictionary kept current while invoice lines arrive."""
    return S.item_dictionary_stream(spark, data_dir, state_dir)


def epoch_metrics_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-epoch training metrics kept current while log lines arrive."""
    return S.epoch_metrics_stream(spark, data_dir, state_dir)


def route_requests_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Route requests answered as they arrive, against the map in the same folder."""
    nodes = read_table(spark, data_dir, "map_nodes")
    ways = read_table(spark, data_dir, "map_ways")
    return S.route_requests_stream(spark, data_dir, nodes, ways, state_dir)
