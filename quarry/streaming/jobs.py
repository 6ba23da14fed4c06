"""Structured Streaming jobs: a live item dictionary, live epoch metrics and streamed routing.

Every job reads its source as a file stream with a declared schema, keeps running state
in Spark's state store (so late and out-of-order rows are handled by the aggregation),
and upserts each micro-batch into a versioned table with ``foreachBatch``. The
checkpoint location holds offsets and state, so a restarted query resumes without
losing or double-counting rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators import runs as R
from quarry.session import conf_overrides, scratch_path
from quarry.sources.tables import SCHEMAS, table_path
from quarry.streaming import tables as V

#: Every batch has fixed costs and stores the merged table anew, so files that wait together are taken together.
BATCH_BYTES = 1 << 30
DICTIONARY_SCHEMA = "stock_code string, description string, line_no long"
STEP_SCHEMA = "run_id string, phase string, epoch int, step int, line_no long, loss double, perplexity double"
SUMMARY_SCHEMA = ("run_id string, phase string, epoch int, n_steps long, mean_loss double, "
                  "mean_perplexity double")
ROUTE_SCHEMA = ("from_node long, to_node long, status string, hops int, distance_mm long, path string, "
                "batch long, attempt string")


def table_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream ``table`` of ``source_dir``: the file ``<table>.parquet``, or the part files of a folder of that name.

    A batch takes waiting files up to ``BATCH_BYTES``, or ``files_per_batch`` of them if given, so
    the number of batches follows the size of the data and not the number of its files.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    # streams take a single file only through a pattern; this one matches exactly the table's name
    path = table_path(source_dir, table)
    return (spark.readStream.schema(SCHEMAS[table])
            .option(*limit)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def _run(query_builder, checkpoint: str, spark: SparkSession, state_partitions: int | None = None) -> None:
    """Run a query until the available input is processed.

    A stateful query keeps one state store per shuffle partition, and the count is
    fixed in the checkpoint at the first start, so it is set here to the cluster's
    parallelism (or ``state_partitions``) rather than inherited from batch settings.
    """
    parts = state_partitions or spark.sparkContext.defaultParallelism
    with conf_overrides(spark, {"spark.sql.shuffle.partitions": str(parts)}):
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def item_dictionary_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep each stock code's description from its greatest ``line_no`` seen so far.

    The state store holds ``max_by`` per code across batches; each batch's changed
    codes are upserted into the stored dictionary. Returns the stored dictionary.
    """
    state_dir = state_dir or scratch_path(spark, "item-dictionary-stream")
    table = f"{state_dir}/dictionary"
    lines = table_stream(spark, source_dir, "invoice_lines", files_per_batch)
    latest = (lines.where(F.col("stock_code").isNotNull())
              .groupBy("stock_code")
              .agg(F.max_by(F.struct("description", "line_no"), "line_no").alias("v"))
              .select("stock_code", F.col("v.description").alias("description"), F.col("v.line_no").alias("line_no")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        V.upsert(batch.sparkSession, table, batch_id, batch, ["stock_code"], DICTIONARY_SCHEMA)

    _run(latest.writeStream.outputMode("update").foreachBatch(merge), f"{state_dir}/checkpoint", spark)
    return V.read_latest(spark, table, DICTIONARY_SCHEMA).select("stock_code", "description")


def epoch_metrics_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Maintain per-epoch step means while log lines stream in, restarts resolved by ``line_no``.

    The state store keeps the latest record of every (run, phase, epoch, step); each
    batch upserts the changed steps and recomputes only the epochs they touch.
    """
    state_dir = state_dir or scratch_path(spark, "epoch-metrics-stream")
    steps_table, summary_table = f"{state_dir}/steps", f"{state_dir}/summary"
    parsed = R.parse_step_logs(table_stream(spark, source_dir, "train_log_lines", files_per_batch))
    latest = (parsed.where(F.col("epoch").isNotNull())
              .groupBy("run_id", "phase", "epoch", "step")
              .agg(F.max_by(F.struct("line_no", "loss", "perplexity"), "line_no").alias("v"))
              .select("run_id", "phase", "epoch", "step", "v.line_no", "v.loss", "v.perplexity"))
    keys = ["run_id", "phase", "epoch"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # the batch is read twice; store it once so both reads see the same rows
        batch = batch.checkpoint(eager=True)
        steps = V.upsert(session, steps_table, batch_id, batch, [*keys, "step"], STEP_SCHEMA)
        touched = batch.select(*keys).distinct()
        fresh = (steps.join(touched, keys, "left_semi").groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("n_steps"), F.avg("loss").alias("mean_loss"),
                      F.avg("perplexity").alias("mean_perplexity")))
        V.upsert(session, summary_table, batch_id, fresh, keys, SUMMARY_SCHEMA)

    _run(latest.writeStream.outputMode("update").foreachBatch(merge), f"{state_dir}/checkpoint", spark)
    return V.read_latest(spark, summary_table, SUMMARY_SCHEMA)


def route_requests_stream(spark: SparkSession, source_dir: str, nodes: DataFrame, ways: DataFrame,
                          state_dir: str | None = None, files_per_batch: int | None = None,
                          max_hops: int = 101) -> DataFrame:
    """Answer route requests as they arrive against a fixed road graph.

    The graph's edges are built once and reused by every batch. A batch
    parses its lines (malformed ones go to a quarantine), keeps the distinct valid
    requests not answered by an earlier batch, solves only those, and stores the
    answers in a new attempt folder under its batch id; a replayed batch adds an
    identical attempt, and reads keep one answer per request.
    """
    state_dir = state_dir or scratch_path(spark, "route-requests-stream")
    results, quarantine = f"{state_dir}/routes", f"{state_dir}/malformed"
    edges = G.search_edges(G.road_edges(nodes, ways)).checkpoint(eager=True)
    points = G.node_table(nodes).checkpoint(eager=True)
    lines = table_stream(spark, source_dir, "route_requests", files_per_batch)

    def answer(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = G.parse_requests(batch).persist()
        (batch.join(parsed.where(F.col("status") == "malformed").select("line_no"), "line_no", "left_semi")
         .write.parquet(f"{quarantine}/batch={batch_id}/attempt={uuid.uuid4().hex}"))
        earlier = _routes_before(session, results, batch_id)
        pending = G.distinct_requests(parsed).join(earlier.select("from_node", "to_node"),
                                                   ["from_node", "to_node"], "left_anti").checkpoint(eager=True)
        if not pending.isEmpty():
            routed = G.route(pending, points, edges, "distance", max_hops)
            routed.write.parquet(f"{results}/batch={batch_id}/attempt={uuid.uuid4().hex}")
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(answer), f"{state_dir}/checkpoint", spark)
    return _all_routes(spark, results).drop("batch", "attempt")


def _all_routes(spark: SparkSession, results: str) -> DataFrame:
    fs, root = V._fs(spark, results)
    if not fs.exists(root):
        return spark.createDataFrame([], ROUTE_SCHEMA)
    # a replayed batch may have left a second, identical attempt: answers are unique per request
    return spark.read.schema(ROUTE_SCHEMA).parquet(results).dropDuplicates(["from_node", "to_node"])


def _routes_before(spark: SparkSession, results: str, batch_id: int) -> DataFrame:
    return _all_routes(spark, results).where(F.col("batch") < batch_id)
