"""Exact nearest neighbours, compared block by block.

Queries and training rows are dealt to blocks, and each pair of blocks is compared in one task that
returns the nearest rows of its block only. So no pair of rows is ever a row of a table, and a task
holds one block of each side however large the tables are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUERY_BLOCK, TRAIN_BLOCK = 100_000, 250_000
#: Queries and training rows compared at once within a task.
CHUNK, TILE = 256, 2048


def nearest_places(queries: np.ndarray, train: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest training rows of each query: query numbers (ascending), row numbers and squared distances.

    Nearer rows come first, then smaller row numbers. Both sides are sorted along the feature that
    varies most, and rows that are farther along it alone than the k-th neighbour are not looked at.
    """
    axis = int(np.argmax(train.max(axis=0) / 2 - train.min(axis=0) / 2))
    order = np.argsort(train[:, axis], kind="stable")
    tiles = [order[i:i + TILE] for i in range(0, len(order), TILE)]
    first, last = (np.array([train[tile[end], axis] for tile in tiles]) for end in (0, -1))
    norms, results = (train * train).sum(axis=1), []
    by_axis = np.argsort(queries[:, axis], kind="stable")
    for chunk in (by_axis[i:i + CHUNK] for i in range(0, len(by_axis), CHUNK)):
        points = queries[chunk]
        own = (points * points).sum(axis=1)[:, None]
        gaps = np.maximum(0.0, np.maximum(first - points[-1, axis], points[0, axis] - last))
        query, place, apart = np.empty(0, int), np.empty(0, int), np.empty(0)
        kth = np.full(len(chunk), np.inf)
        for n in np.argsort(gaps, kind="stable"):
            if gaps[n] ** 2 > kth.max():
                break
            tile = tiles[n]
            # the product form is fast but rounds, so it only rules out rows that are too far beyond its error
            size = own + norms[tile]
            rough = size - 2 * points @ train[tile].T
            if len(tile) >= k:
                kth = np.minimum(kth, np.partition(rough + 1e-14 * size, k - 1, axis=1)[:, k - 1])
            i, j = np.nonzero(~(rough - 1e-14 * size > kth[:, None]))
            found = tile[j]
            exact = np.zeros(len(i))
            for f in range(train.shape[1]):
                exact += (points[i, f] - train[found, f]) ** 2
            query, place, apart = np.append(query, i), np.append(place, found), np.append(apart, exact)
            best = np.lexsort((place, apart, query))
            starts = np.searchsorted(query[best], np.arange(len(chunk)))
            best = best[np.arange(len(best)) - starts[query[best]] < k]
            query, place, apart = query[best], place[best], apart[best]
            ends = np.searchsorted(query, np.arange(len(chunk)), side="right")
            full = np.bincount(query, minlength=len(chunk)) == k
            kth = np.where(full, apart[ends - 1], np.inf)
        results.append((chunk[query], place, apart))
    query, place, apart = (np.concatenate(part) for part in zip(*results))
    back = np.argsort(query, kind="stable")
    return query[back], place[back], apart[back]


def nearest_rows(queries: DataFrame, train: DataFrame, features: Sequence[str], k: int, qkey: Sequence[str], tkey: Sequence[str],
                 target: str, group: Sequence[str] = ()) -> DataFrame:
    """``*group, *qkey, nearest``: for each query and block of its group, the ``k`` nearest training rows.

    ``nearest`` holds structs of the squared distance, ``tkey`` and ``target``, so sorted arrays are in
    order of distance, with ties by ``tkey``. A query has one row per block of training rows that it was
    compared with. Rows that miss a feature have no distance and take no part.
    """
    spark, group, at = queries.sparkSession, list(group), [f"_at_{i}" for i in range(len(features))]
    points = [F.col(c).cast("double").alias(a) for c, a in zip(features, at)]
    known = " AND ".join(f"{a} IS NOT NULL AND NOT isnan({a})" for a in at)
    keys, fields = [f"_key_{i}" for i in range(len(tkey))], [f"_key_{i}" for i in range(len(tkey))] + ["_target"]
    q = queries.select(*group, *qkey, *points).where(known)
    t = train.select(*group, *[F.col(c).alias(a) for c, a in zip(tkey, keys)], F.col(target).alias("_target"), *points).where(known)
    largest = lambda df: df.groupBy(*group).count().agg(F.coalesce(F.max("count"), F.lit(0)), F.count("*")).first()
    (n_queries, n_groups), (n_train, _) = largest(q), largest(t)
    train_blocks = max(1, -(-n_train // TRAIN_BLOCK))
    # small tables are cut finer, so that every core has a share
    spread = -(-2 * spark.sparkContext.defaultParallelism // (max(n_groups, 1) * train_blocks))
    query_blocks = max(-(-n_queries // QUERY_BLOCK), min(spread, -(-n_queries // CHUNK)), 1)
    block = lambda df, n: F.pmod(F.xxhash64(*df.columns), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = q.withColumn("_q_block", block(q, query_blocks)).withColumn("_t_block", every(train_blocks))
    t = t.withColumn("_t_block", block(t, train_blocks)).withColumn("_q_block", every(query_blocks))
    item = T.StructType([T.StructField("_d2", T.DoubleType()), *[T.StructField(c, t.schema[c].dataType) for c in fields]])
    schema = T.StructType([*[T.StructField(c, q.schema[c].dataType) for c in [*group, *qkey]], T.StructField("nearest", T.ArrayType(item))])

    def compare(some: pa.Table, rows: pa.Table) -> pa.Table:
        if not some.num_rows or not rows.num_rows:
            return some.select([*group, *qkey]).slice(0, 0).append_column("nearest", pa.array([], pa.list_(pa.struct(
                [("_d2", pa.float64()), *[(c, rows.schema.field(c).type) for c in fields]]))))
        # in key order, the row number settles ties
        rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in keys], null_placement="at_start"))
        matrix = lambda table: np.column_stack([table[a].to_numpy() for a in at])
        query, place, apart = nearest_places(matrix(some), matrix(rows), k)
        ends = np.searchsorted(query, np.arange(some.num_rows + 1)).astype("int32")
        found = rows.select(fields).take(pa.array(place)).combine_chunks()
        items = pa.StructArray.from_arrays([pa.array(apart), *[found[c].combine_chunks() for c in fields]], names=["_d2", *fields])
        return some.select([*group, *qkey]).append_column("nearest", pa.ListArray.from_arrays(pa.array(ends), items))

    by = [*group, "_q_block", "_t_block"]
    return q.groupBy(*by).cogroup(t.groupBy(*by)).applyInArrow(compare, schema)
