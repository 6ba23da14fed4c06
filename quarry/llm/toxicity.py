"""Toxicity scores by compression distance.

Two zstandard dictionaries are built from labelled text: one from the terms that mark toxic
documents, one from ordinary terms. Each word of a text is a window, framed by fixed marks.
A window is toxic when the toxic dictionary compresses it to the length of a complete match
and the ordinary dictionary needs clearly more. The thresholds come from the dictionaries'
own terms; the counts of toxic windows become a probability through a logistic fit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import fit_logistic, fold, labelled_texts, logistic, read, training_labels

#: At most so many labelled texts are used to build the dictionaries and thresholds.
TRAINING_TEXTS = 12_000
#: Terms per dictionary at most.
TERMS = 8_000
#: A toxic term is in at least this many toxic texts, is so many times as frequent there as
#: in ordinary texts, and its counts have at least this log-likelihood ratio.
MIN_TEXTS, MIN_LIFT, MIN_EVIDENCE = 3, 12.0, 12.0

#: Marks on both sides of a window, so that a whole-word match is one match, and part of a word is not.
_FRAME = bytes(range(1, 9))
#: Letters stay (A-Z lower-cased), every other ASCII character separates.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def windows(text: str | None) -> list[bytes]:
    """The words of a text, without punctuation and digits."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    longest_match: int
    least_gain: int
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


class _Lengths:
    """Compressed lengths of windows under one dictionary."""

    def __init__(self, terms: bytes) -> None:
        options = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTLAZY2, window_log=19, chain_log=18, hash_log=17, search_log=6, min_match=3,
            write_content_size=0, write_dict_id=0, write_checksum=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        content = zstandard.ZstdCompressionDict(_FRAME * 2 + terms, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=options)
        self.compressor = zstandard.ZstdCompressor(compression_params=options, dict_data=content)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.empty(0, int)
        out = self.compressor.multi_compress_to_buffer([_FRAME + w + _FRAME for w in words])
        return np.fromiter((len(out[k]) for k in range(len(out))), int, len(out))


class ToxicWindows:
    """Decides which words are toxic windows and remembers the answers."""

    def __init__(self, model: ToxicityModel, remember: int = 1_000_000) -> None:
        self.model, self.remember, self.known = model, remember, {}
        self.toxic, self.ordinary = _Lengths(model.toxic), _Lengths(model.ordinary)

    def counts(self, texts: list[list[bytes]]) -> np.ndarray:
        """Number of toxic windows of each text."""
        if len(self.known) > self.remember:
            self.known = {}
        new = list({w for words in texts for w in words if w not in self.known})
        near = self.toxic(new) <= self.model.longest_match
        self.known.update(zip(new, [False] * len(new)))
        close = [w for w, is_near in zip(new, near) if is_near]
        gain = self.ordinary(close) - self.toxic(close)
        self.known.update((w, bool(g >= self.model.least_gain)) for w, g in zip(close, gain))
        return np.array([sum(map(self.known.__getitem__, words)) for words in texts], float)


def _features(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(counts), counts / np.sqrt(lengths + 1.0)])


def _evidence(a: int, b: int, toxic: int, ordinary: int) -> float:
    """Log-likelihood ratio of a term in ``a`` of the toxic and ``b`` of the ordinary texts against equal rates."""
    part = lambda k, n, p: (k * math.log(p) if k else 0.0) + ((n - k) * math.log(1 - p) if n > k else 0.0)
    both = (a + b) / (toxic + ordinary)
    return 2 * (part(a, toxic, a / toxic) + part(b, ordinary, b / ordinary) - part(a, toxic, both) - part(b, ordinary, both))


def build_dictionaries(texts: list[list[bytes]], labels: np.ndarray) -> ToxicityModel:
    """Dictionaries and window thresholds from labelled texts."""
    toxic, ordinary = Counter(), Counter()
    for words, label in zip(texts, labels):
        (toxic if label else ordinary).update(set(words))
    n_toxic, n_ordinary = int(labels.sum()), int(len(labels) - labels.sum())
    marks = []
    if n_toxic and n_ordinary:
        for word, a in toxic.items():
            lift = (a / n_toxic) / ((ordinary[word] + 0.5) / n_ordinary)
            if a >= MIN_TEXTS and lift >= MIN_LIFT and (found := _evidence(a, ordinary[word], n_toxic, n_ordinary)) >= MIN_EVIDENCE:
                marks.append((found, word))
    terms = [w for _, w in sorted(marks)[-TERMS:]]
    known = set(terms)
    common = sorted((n, w) for w, n in ordinary.items() if n > 1 and w not in known)[-TERMS:]
    join = lambda words: b"".join(_FRAME + w + _FRAME for w in words)
    model = ToxicityModel(join(terms), join([w for _, w in common]), -1, 2)
    if not terms:
        return model
    return ToxicityModel(model.toxic, model.ordinary, int(np.quantile(_Lengths(model.toxic)(terms), 0.99)), 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``max_texts`` labelled texts (``docs``: doc_id, text; ``labels``: doc_id and the label).

    The logistic fit uses counts from dictionaries that have not seen the text (two halves).
    Null labels are left out. Without texts of both labels every score is near
    the only label (0 without any).
    """
    sample = labelled_texts(docs, labels, label_col, max_texts).toArrow()
    texts, marks = [windows(t.as_py()) for t in sample["text"]], np.array(sample["label"].to_pylist(), float)
    halves = np.arange(len(texts)) % 2
    counts = np.zeros(len(texts))
    for half in (0, 1):
        seen, unseen = np.flatnonzero(halves != half), np.flatnonzero(halves == half)
        model = build_dictionaries([texts[k] for k in seen], marks[seen])
        counts[unseen] = ToxicWindows(model).counts([texts[k] for k in unseen])
    lengths = np.array([len(t) for t in texts], float)
    weights = fit_logistic(_features(counts, lengths), marks) if 0 < marks.sum() < len(marks) else np.array([0.0, 0.0, 30.0 if marks.sum() else -30.0])
    model = build_dictionaries(texts, marks)
    return ToxicityModel(model.toxic, model.ordinary, model.longest_match, model.least_gain, tuple(weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns ``doc`` (the input row as a struct, so names never clash), ``score`` (0 to 1) and
    ``toxic_windows``. Null and empty texts score as texts without toxic windows.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = ToxicWindows(model)
        for texts in batches:
            words = [windows(t) for t in texts]
            counts = judge.counts(words)
            x = _features(counts, np.array([len(w) for w in words], float))
            yield pd.DataFrame({"score": logistic(x @ np.array(model.weights[:-1]) + model.weights[-1]), "windows": counts.astype("int64")})

    scored = F.pandas_udf(score, "score double, windows long")
    return (docs.select(F.struct("*").alias("doc"), scored(F.col(text_col)).alias("s"))
            .select("doc", "s.score", F.col("s.windows").alias("toxic_windows")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir, "toxic")))
    return scored.select("doc.doc_id", (fold(F.col("doc.doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_windows")
