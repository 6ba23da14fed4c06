"""Exact top-k inner products with an impact-ordered index, processed score at a time.

The vectors are indexed in blocks. A block's postings (vector, dimension) are cut into segments
of equal quantised impact, and each segment comes with the length of what is still missing from
every vector after it. A search adds up the postings of the segments from the highest impact
down; the missing lengths bound how far each score can still be off. Once the vectors that may
belong to the best k are few, or the segments are used up, those are scored exactly. A vector is
dropped only when its bound proves that it cannot be among the best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import read, stored

LEVELS = 12
VECTOR_BLOCK, QUERY_BLOCK = 4096, 256
#: Segments are added until at most this share of a block may still be among the best.
FEW = 0.02


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(``vec_id``, ``values``): components times ``scale``, rounded down.

    Null vectors and those with null or non-finite components are left out. Repeated rows stay.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("values"))


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors in rows of about ``size``: ``block``, ``ids``, ``rows`` (array of arrays), in an order that depends on the values only."""
    blocks = max(1, -(-vectors.count() // size))
    # copies of a vector are spread over the blocks by their ids
    return (vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("vec_id", "values"))).alias("members"))
            .select("block", F.col("members.vec_id").alias("ids"), F.col("members.values").alias("rows")))


def matrix(rows) -> np.ndarray:
    """Rows as one matrix; shorter vectors are filled with zeros."""
    width = max((len(r) for r in rows), default=0)
    out = np.zeros((len(rows), width), np.int64)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def postings(values: np.ndarray) -> dict:
    """The index of a block: ``places`` (vector * width + dimension) and signed ``impacts``, segment after segment.

    ``limits`` are the ends of the segments, ``missing`` the length of each vector less its postings so far.
    """
    step = max(2, -(-int(np.abs(values).max(initial=0) + 1) // LEVELS))
    level = np.abs(values) // step
    # the middle of a level is nearest to what it stands for
    impact = np.sign(values) * (level * step + step // 2)
    rest, places, missing = values.astype(float), [], []
    for segment in range(LEVELS - 1, 0, -1):
        at = np.flatnonzero(level == segment)
        if len(at):
            rest.ravel()[at] -= impact.ravel()[at]
            places.append(at)
            missing.append(np.sqrt((rest**2).sum(axis=1)))
    joined = np.concatenate([np.empty(0, np.int64), *places])
    return {"width": values.shape[1], "places": joined, "impacts": impact.ravel()[joined], "limits": np.cumsum([len(p) for p in places]), "missing": np.concatenate([np.empty(0), *missing])}


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray, index: dict, k: int):
    """Yield (query position, ids, scores) with the exact best ``k`` of the block for each query."""
    width = max(queries.shape[1], values.shape[1])
    queries, values = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, values))
    asked, lengths = queries.T.astype(float), np.sqrt((values.astype(float) ** 2).sum(axis=1))
    reach = np.sqrt((asked**2).sum(axis=0)) * (1 + 1e-9)
    own = ids[:, None] == query_ids
    scores, possible, low, keep = np.where(own, -np.inf, 0.0), ~own, 0, min(k, len(ids))
    for high, missing in zip(index["limits"], np.asarray(index["missing"]).reshape(-1, len(ids))):
        vector, dimension = np.divmod(index["places"][low:high], max(1, index["width"]))
        touched, row = np.unique(vector, return_inverse=True)
        part = np.zeros((len(touched), width))
        part[row, dimension] = index["impacts"][low:high]
        scores[touched] += part @ asked
        low = high
        if missing.sum() > lengths.sum() / 2:  # too much is missing to prove anything yet
            continue
        slack = missing[:, None] * reach
        # at least k vectors score as much as the k-th best lower bound
        threshold = np.partition(scores - slack, len(ids) - keep, axis=0)[len(ids) - keep]
        possible = (scores + slack >= threshold) & ~own
        if possible.mean() <= FEW:
            break
    for q in range(len(queries)):
        members = np.flatnonzero(possible[:, q])
        exact = values[members] @ queries[q]
        order = np.lexsort((ids[members], -exact))[:k]
        yield q, ids[members[order]], exact[order]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both tables have ``vec_id`` and ``values`` (see :func:`quantised`). A query never finds rows
    with its own id. Ties go to the smaller id; fewer candidates give fewer rows; no vectors or
    no queries give none. Repeated rows count each, as vectors and as queries. Rows without an id
    take no part. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch, pd.DataFrame([postings(matrix(rows)) for rows in batch["rows"]], index=batch.index)], axis=1)

    usable = F.col("vec_id").isNotNull()
    index = stored(packed(vectors.where(usable), VECTOR_BLOCK).mapInPandas(
        build, "block long, ids array<long>, rows array<array<long>>, width int, places array<int>, impacts array<long>, limits array<int>, missing array<double>"), "vector-index")
    # stored, so that a query has the same place wherever and whenever it is searched
    asked = stored(packed(queries.where(usable), QUERY_BLOCK).toDF("query_block", "query_ids", "query_rows"), "vector-queries")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                query_ids = np.asarray(row["query_ids"], np.int64)
                found = list(best_in_block(matrix(row["query_rows"]), query_ids, matrix(row["rows"]), np.asarray(row["ids"], np.int64), row, k))
                sizes = [len(ids) for _, ids, _ in found]
                yield pd.DataFrame({
                    "query_id": np.repeat(query_ids, sizes), "query_block": row["query_block"], "query_place": np.repeat(np.arange(len(found)), sizes),
                    "vec_id": np.concatenate([ids for _, ids, _ in found]), "score": np.concatenate([s for _, _, s in found])})

    # every block of queries meets every block of the index; both are rows of bounded size
    pairs = index.crossJoin(asked).repartition(max(1, index.count()), "block", "query_block")
    found = pairs.mapInPandas(search, "query_id long, query_block long, query_place long, vec_id long, score long")
    best = Window.partitionBy("query_block", "query_place").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = stored(quantised(read(spark, data_dir, "embeddings")), "vectors")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
