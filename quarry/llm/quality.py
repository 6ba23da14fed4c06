"""Text quality by compression.

zstandard dictionaries are built from good and from bad labelled text. A text is compressed
with both; the difference of the two sizes, normalised by the larger one, tells which kind it
resembles. A logistic fit on texts that the dictionaries have not seen turns it into a
probability; it also knows how far the text shrinks at all, since endless repetition shrinks
under any dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import fit_logistic, fold, labelled_texts, logistic, read, stored, training_labels

#: At most so many labelled texts are used for training: half for the dictionaries, half for the calibration.
TRAINING_TEXTS = 12_000
#: About so many pieces of text per dictionary at most, evenly spread over the training texts.
PIECES = 10_000
PIECE_BYTES, DICTIONARY_BYTES, LEVEL = 1024, 65_536, 3
#: Fewer pieces than this cannot train a dictionary; they become its content as they are.
FEWEST_PIECES = 50


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0,) * 6


def pieces(text: str | None) -> list[bytes]:
    """The whole text, cut into pieces that each start from the dictionary again."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return [raw[k : k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    if len(samples) < FEWEST_PIECES:
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" ")
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()


def build_dictionaries(texts: DataFrame) -> dict[int, bytes]:
    """Dictionary of each label in ``texts`` (text, label), trained in one task per label on about ``PIECES`` pieces."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    starts = F.when(F.length(raw) > 0, F.sequence(F.lit(0), F.floor((F.length(raw) - 1) / PIECE_BYTES).cast("int")))
    every = texts.select("label", raw.alias("raw"), F.explode(starts).alias("k"))
    spread = {r["label"]: -(-r["n"] // PIECES) for r in every.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not spread:
        return {}
    step = F.element_at(F.create_map(*[F.lit(x) for pair in spread.items() for x in pair]), F.col("label"))
    piece = F.substring("raw", F.col("k") * PIECE_BYTES + 1, F.lit(PIECE_BYTES))
    chosen = every.select("label", piece.alias("piece")).withColumn("place", F.xxhash64("piece", F.lit("piece"))).where(F.pmod("place", step) == 0)

    def train(group: pd.DataFrame) -> pd.DataFrame:
        samples = list(map(bytes, group.sort_values(["place", "piece"])["piece"]))  # shuffled, since the order affects the training
        return pd.DataFrame({"label": group["label"].iloc[:1], "content": [build_dictionary(samples)]})

    return {r["label"]: bytes(r["content"]) for r in chosen.groupBy("label").applyInPandas(train, "label int, content binary").collect()}


class TextSizes:
    """Compressed sizes of texts under the good and the bad dictionary, as features."""

    def __init__(self, model: QualityModel) -> None:
        self.compressors = []
        for content in (model.good, model.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def features(self, texts: list[str | None]) -> np.ndarray:
        rows = []
        for text in texts:
            parts = pieces(text)
            if not parts:
                rows.append((0.0, 0.0, 0.0))
                continue
            out = [c.multi_compress_to_buffer(parts) for c in self.compressors]
            good, bad = (max(1, sum(len(o[k]) for k in range(len(o))) - 6 * len(parts)) for o in out)  # less the frames
            size = sum(map(len, parts))
            rows.append(((bad - good) / max(good, bad), min(good, bad) / size, size**-0.5))
        gap, ratio, short = np.array(rows, float).reshape(-1, 3).T
        return np.column_stack([gap, ratio, ratio**2, gap * ratio, short])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Train on at most ``max_texts`` labelled texts (``docs``: doc_id, text; ``labels``: doc_id and the label).

    Only the dictionaries and a few numbers per calibration text reach the driver. Null labels are left out. Without texts of both labels in both halves every score is near
    the more frequent label (1 without any, so that nothing is rejected unseen).
    """
    sample = stored(labelled_texts(docs, labels, label_col, max_texts).withColumn("first", F.pmod(F.xxhash64("text"), F.lit(2)) == 0), "quality-training")
    counts = {(r["first"], r["label"]): r["n"] for r in sample.groupBy("first", "label").agg(F.count("*").alias("n")).collect()}
    dictionaries = build_dictionaries(sample.where("first"))
    model = QualityModel(*(dictionaries.get(label, build_dictionary([])) for label in (1, 0)))
    if len(counts) < 4:
        n_good, n_bad = (sum(n for (_, of), n in counts.items() if of == label) for label in (1, 0))
        return QualityModel(model.good, model.bad, (0.0,) * 5 + (30.0 if n_good >= n_bad else -30.0,))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = TextSizes(model)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": list(sizes.features(list(batch["text"])))})

    found = sample.where("not first").select("text", "label").mapInPandas(features, "label int, x array<double>").orderBy("x", "label").collect()
    return QualityModel(model.good, model.bad, tuple(fit_logistic(np.array([r["x"] for r in found]), np.array([r["label"] for r in found], float))))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns ``doc`` (the input row as a struct, so names never clash) and ``score`` (0 to 1,
    higher is better). Null and empty texts all get the score of a text without content.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes, weights = TextSizes(model), np.array(model.weights)
        for texts in batches:
            yield pd.Series(logistic(sizes.features(list(texts)) @ weights[:-1] + weights[-1]))

    return docs.select(F.struct("*").alias("doc"), F.pandas_udf(score, "double")(F.col(text_col)).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, data_dir, "quality")))
    return scored.select("doc.doc_id", (fold(F.col("doc.doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
