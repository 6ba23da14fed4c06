"""What the corpus operators share: table access, row keys, word hashing and a small logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back.

    Later steps reread the files instead of computing ``df`` again, also after executors
    are lost. The folder lives as long as the checkpoint root.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``folds``; a null id counts as the text ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Labels that a model may learn from; those of every third document (by id hash) are held out."""
    return read(spark, data_dir, "labels").select("doc_id", label_col).where(fold(F.col("doc_id"), 3) != 1)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, rows: int) -> DataFrame:
    """(``text``, ``label``) of at most ``rows`` labelled documents, for training on the driver.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label. The documents are those whose
    id has the smallest hash. Null labels are left out; equal texts count once.
    """
    chosen = (labels.where(F.col(label_col).isNotNull())
              .select("doc_id", (F.col(label_col) > 0).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).dropDuplicates(["doc_id"]))
    found = docs.join(F.broadcast(chosen), "doc_id").select("text", "label", text_key(F.col("text")).alias("key"))
    return found.dropDuplicates(["key"]).orderBy("key").limit(rows).select("text", "label")


def text_key(text: Column) -> Column:
    """16 bytes that stand for a whole text (null counts as empty)."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def row_key(doc_id: Column, key: Column) -> Column:
    """Key of a document row from its id (may be null) and its text's key; equal rows share it."""
    return F.unhex(F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("-")), F.lit(":"), F.hex(key)).cast("binary")))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTES = np.arange(256)
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
_LETTER_CODES = mix(_LOWERED + np.uint64(0x9E3779B97F4A7C15))
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Base of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class WordHasher:
    """Hashes the words of a text to 64 bits each, with A-Z lower-cased.

    A word's hash is a polynomial over its bytes, read off one running sum over the whole
    text, so the cost is a few vectorised passes per text and no Python work per word.
    ``lengths`` holds the bytes of each word of the last text.
    """

    def __init__(self) -> None:
        self._grow(1 << 12)

    def _grow(self, size: int) -> None:
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def __call__(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        if not len(raw):
            self.lengths = np.empty(0, np.int64)
            return np.empty(0, np.uint64)
        if len(raw) > len(self.up):
            self._grow(1 << len(raw).bit_length())
        space = np.ones(len(raw) + 2, bool)
        space[1:-1] = _IS_SPACE[raw]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        self.lengths = ends - starts
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_LETTER_CODES[raw] * self.up[: len(raw)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    length = min(length, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        runs = runs * np.uint64(_BASE) + words[k : len(words) - length + 1 + k]
    return np.unique(mix(runs))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights (last one: intercept) of a ridge logistic regression, by Newton steps on a few features."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ weights)
        slope = x.T @ (labels - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def logistic(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60.0, 60.0)))
