"""Periodic runs: stretches of words that repeat themselves several times in a row.

Every run holds a block of a power of two of words, starting at a multiple of half its length,
that is at least one period long. Inside the run the block occurs again and again at equal
distances, so the distance to its next occurrence in the neighbouring window is the period. All
occurrences of a block are one range of the suffix array; a wavelet tree over the array finds
the next one. Each candidate period is then extended in both directions as far as it holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least MIN_REPEATS times and has at least MIN_WORDS words.
MIN_REPEATS, MIN_WORDS = 4, 6
#: Texts are searched together until they have so many words; a longer text is searched alone.
BATCH_WORDS = 1 << 17


def prefix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the rank of the stretch of so many words that starts at each place.

    The rank is the number of smaller stretches, so equal stretches share it, and the suffixes
    that begin with one fill the suffix array from its rank on. The last item has no equal ranks.
    """
    order = np.argsort(words, kind="stable")
    ranks = np.empty(len(words), np.int32)
    ranks[order] = np.searchsorted(words[order], words[order])
    levels, length = [ranks], 1
    while True:
        shared = np.flatnonzero(np.bincount(ranks, minlength=len(words))[ranks] > 1)
        if not len(shared):
            return levels
        # only places with equal ranks are told apart by what follows; the end of the texts comes first
        after = np.where(shared + length < len(words), ranks[np.minimum(shared + length, len(words) - 1)] + 1, 0)
        key = ranks[shared].astype(np.int64) * (len(words) + 1) + after
        order = np.argsort(key)
        key, shared = key[order], shared[order]
        group, different = ranks[shared], np.append(True, key[1:] != key[:-1])
        first_of_group = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        places = np.arange(len(key))
        start = np.repeat(first_of_group, np.diff(np.append(first_of_group, len(key))))
        ranks = ranks.copy()
        ranks[shared] = group + np.maximum.accumulate(np.where(different, places, 0)) - start
        levels.append(ranks)
        length *= 2


class WaveletTree:
    """Finds the next larger value inside ranges of an array of different numbers below its length."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~ones)).astype(np.int32))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Smallest number above ``value`` (not the array's last) in each range ``low:high``, -1 where there is none."""
        rank = self._walk(low, high, value + 1, by_rank=False)
        found = self._walk(low, high, np.minimum(rank, high - low - 1), by_rank=True)
        return np.where(rank < high - low, found, -1)

    def _walk(self, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, by_rank: bool) -> np.ndarray:
        """The number of rank ``wanted`` in each range, or how many numbers of the range are below ``wanted``."""
        found = np.zeros(len(low), np.int64)
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            low_zeros, high_zeros = zeros[low], zeros[high]
            left = high_zeros - low_zeros
            right = wanted >= left if by_rank else (wanted >> bit & 1).astype(bool)
            if by_rank:
                wanted = np.where(right, wanted - left, wanted)
                found += right.astype(np.int64) << bit
            else:
                found += np.where(right, left, 0)
            low = np.where(right, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(right, zeros[-1] + high - high_zeros, high_zeros)
        return found


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words are equal from ``a`` and ``b`` on, or before them; ``a`` < ``b``."""
    size, total = len(levels[0]), np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        # the last level has no equal ranks, so each length is needed at most once
        step = 1 << k
        first, second = (a - total - step, b - total - step) if backwards else (a + total, b + total)
        inside = (first >= 0) if backwards else (second + step <= size)
        equal = inside & (levels[k][np.where(inside, first, 0)] == levels[k][np.where(inside, second, 0)])
        total += np.where(equal, step, 0)
    return total


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in an array of word numbers, by start and period."""
    none = np.empty((0, 3), np.int64)
    if len(words) < MIN_WORDS:
        return none
    levels = prefix_ranks(words)
    places = np.empty(len(words), np.int64)
    places[levels[-1]] = np.arange(len(words))
    tree, found = WaveletTree(places), []
    for k in range(1, len(levels)):
        length = 1 << k
        starts = np.arange(0, len(words) - length, length // 2)
        equal = np.bincount(levels[k], minlength=len(words))[levels[k][starts]]
        starts, equal = starts[equal > 1], equal[equal > 1]
        low = levels[k][starts].astype(np.int64)
        period = tree.successor(low, low + equal, starts) - starts
        near = (period > 0) & (period <= length)
        found.append(np.column_stack([starts, period])[near])
    start, period = np.unique(np.concatenate([np.empty((0, 2), np.int64), *found]), axis=0).T
    end = start + period + common_length(levels, start, start + period)
    start = start - common_length(levels, start, start + period, backwards=True)
    long_enough = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    runs = np.unique(np.column_stack([start, period, end])[long_enough], axis=0)
    return runs[:, [0, 2, 1]] if len(runs) else none


def describe(words: list[bytes], runs: np.ndarray) -> dict:
    """Result columns of one text from its words and runs."""
    lengths = runs[:, 1] - runs[:, 0]
    listed = b"".join(b"%d,%d,%d\n" % (s, n, p) for (s, _, p), n in zip(runs.tolist(), lengths.tolist()))
    row = {"n_runs": len(runs), "start": None, "length": None, "period": None, "exponent_milli": None, "runs_sha256": hashlib.sha256(listed).hexdigest()}
    if len(runs):
        best = np.lexsort((runs[:, 2], runs[:, 0], -lengths / runs[:, 2]))[0]
        start, length, period = int(runs[best, 0]), int(lengths[best]), int(runs[best, 2])
        row |= {"start": start, "length": length, "period": period, "exponent_milli": 1000 * length // period}
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return row | {"collapsed": b" ".join(words)}


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated words in every whole text, and the text with each run cut down to its first period.

    A run is a stretch with smallest period p of at least max(MIN_WORDS, MIN_REPEATS * p) words
    that can't be made longer. Returns ``doc_id``, ``n_runs``, ``start``, ``length``, ``period`` and
    ``exponent_milli`` of the run with most repeats (ties: smallest start, then period; null without
    runs), ``runs_sha256`` over the lines ``start,length,period`` of all runs, and ``collapsed``, the
    words left, joined by one space. Null and empty texts have no words; repeated rows are
    searched each; an empty table gives an empty result. Memory grows with the longest text, by
    about 200 bytes a word.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch["text"], batch["doc_id"].to_pylist()
            held, total = [], 0
            for k, doc_id in enumerate(ids):
                words = (texts[k].as_py() or "").encode("utf-8", "surrogatepass").split()
                held.append((doc_id, words))
                total += len(words)
                if total >= BATCH_WORDS or k == len(ids) - 1:
                    yield pa.RecordBatch.from_pylist(list(_search_together(held)), _FOUND)
                    held, total = [], 0

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        search, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed string")


_FOUND = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_runs", "start", "length", "period", "exponent_milli")] + [("runs_sha256", pa.string()), ("collapsed", pa.string())])


def _search_together(texts: list[tuple[int | None, list[bytes]]]) -> Iterator[dict]:
    """Search several texts as one, each closed by a word of its own, which no run can cross."""
    numbers, different = pd.factorize(np.array([w for _, words in texts for w in words] + [b""], object))
    sizes = np.array([len(words) for _, words in texts])
    stops = np.cumsum(sizes)
    runs = find_runs(np.insert(numbers[:-1], stops, len(different) + np.arange(len(texts))))
    first = stops - sizes + np.arange(len(texts))
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    limits = np.searchsorted(owner, np.arange(len(texts) + 1))
    for k, (doc_id, words) in enumerate(texts):
        own = runs[limits[k] : limits[k + 1]] - [first[k], first[k], 0]
        yield {"doc_id": doc_id, **describe(words, own)}
