"""Benchmark decontamination: find test items inside training documents, also edited ones.

Short runs of words (seeds) of the test items are looked up in the documents. Seeds count if
they are so unlikely under the corpus' own word frequencies that chance hardly explains a match,
and the rarest seeds of every part of an item always do. Around the seeds that a document shares with an item, a Smith-Waterman alignment of
the words scores how much of the item the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import WordHasher, mix, read, stored, text_key

SEED_WORDS = 3
#: A seed is rare if chance would put it into the corpus fewer than this many times per million words.
CHANCE_PER_MILLION = 0.05
#: A passage that reaches THRESHOLD spans half of the item and so a whole quarter, of which this many seeds are always kept.
QUARTERS, KEPT_SEEDS = 4, 4
#: Alignment scores: equal words, different words, and a word missing on one side.
MATCH, MISMATCH, GAP = 2, -1, -1
#: An item is in a document if the alignment reaches this share of the item's perfect score.
THRESHOLD = 0.5
#: The words of all items are first looked up in a bitmap of this many bits (8 MB), whatever their number.
BITMAP_BITS = 1 << 26


def seeds(words: np.ndarray) -> np.ndarray:
    """Hash of the run of SEED_WORDS words that starts at each word."""
    count = max(0, len(words) - SEED_WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(SEED_WORDS):
        runs = mix(runs + words[k : k + count] * np.uint64(2 * k + 3))
    return runs


def telling_seeds(words: np.ndarray, counts: np.ndarray, total: int) -> np.ndarray:
    """Positions of an item's seeds to look up, given how often the corpus of ``total`` words has each of its words.

    Copies of the item raise the counts of its own words. There are at most as many as its
    rarest word allows, and these are taken off first.
    """
    _, where, times = np.unique(words, return_inverse=True, return_counts=True)
    times = times[where]
    copies = int((counts // times).min())
    shares = np.log(np.maximum(counts - copies * times, 1) / max(total - copies * len(words), 1))
    chance = np.convolve(shares, np.ones(SEED_WORDS), "valid")
    quarter = np.arange(len(chance)) * QUARTERS // len(chance)
    order = np.lexsort((chance, quarter))
    rank = np.empty(len(chance), np.int64)
    rank[order] = np.arange(len(chance)) - np.searchsorted(quarter, quarter)
    return np.flatnonzero((rank < KEPT_SEEDS) | (chance < np.log(CHANCE_PER_MILLION / 1e6)))


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of ``item`` in ``text``: score, first word, and the word after the last."""
    width = len(text)
    row, begin = np.zeros(width + 1, np.int64), np.arange(width + 1)
    steps, best = np.arange(width + 1), (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        above = row[1:] + GAP
        new, start = np.zeros(width + 1, np.int64), np.arange(width + 1)
        take = np.maximum(diagonal, above)
        source = np.where(diagonal >= above, begin[:-1], begin[1:])
        new[1:] = np.maximum(take, 0)
        start[1:] = np.where(take > 0, source, steps[1:])
        # gaps along the text: the best earlier cell less one GAP per word skipped
        lifted = new - GAP * steps
        top = np.maximum.accumulate(lifted)
        at = np.maximum.accumulate(np.where(lifted == top, steps, 0))
        row, begin = top + GAP * steps, start[at]
        k = int(row.argmax())
        if row[k] > best[0]:
            best = (int(row[k]), int(begin[k]), k)
    return best


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Bitmap of a column of hashes; at most BITMAP_BITS / 64 rows reach the driver."""
    place = F.pmod("hash", F.lit(BITMAP_BITS))
    words = (hashes.select(F.shiftright(place, 6).cast("int").alias("word"), F.expr(f"shiftleft(1L, int(pmod(hash, {BITMAP_BITS}) & 63))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(BITMAP_BITS)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_frequencies(texts: DataFrame, bitmap) -> DataFrame:
    """(``hash``, ``n``): occurrences of the items' words in all texts; hash null counts all words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, bits = WordHasher(), bitmap.value
        for batch in batches:
            found = [words(text) for text in batch["text"]]
            every = np.concatenate(found) if found else np.empty(0, np.uint64)
            values, counts = np.unique(every[_held(bits, every)], return_counts=True)
            yield pd.DataFrame({"hash": pd.array([*values.view(np.int64), None], "Int64"), "n": [*counts, len(every)]})

    return texts.select("text").mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def texts_with(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``keyed`` that may have a row in ``found`` (by ``text_key`` and ``doc_id``), so that few texts are exchanged."""
    key = F.xxhash64("text_key", "doc_id")
    bits = keyed.sparkSession.sparkContext.broadcast(_bitmap(found.select(key.alias("hash"))))

    @F.pandas_udf("boolean")
    def held(hashes: pd.Series) -> pd.Series:
        return pd.Series(_held(bits.value, hashes.to_numpy().view(np.uint64)))

    return keyed.where(held(key))


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Test items found in documents.

    Returns one row per document and item: ``doc_id``, ``text_key`` (md5 of the document's text),
    ``item_id``, ``score`` (share of the item's perfect alignment score), ``start_word`` and
    ``end_word`` (the passage in the document, in words). Clean documents give no row. Null or
    empty texts and items shorter than SEED_WORDS words match nothing; repeated rows are
    reported once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def split_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHasher()
        for batch in batches:
            yield pd.DataFrame({"item_id": batch["item_id"], "words": [words(t).view(np.int64) for t in batch["text"]]})

    known = stored(items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).distinct()
                   .mapInPandas(split_items, "item_id long, words array<long>").where(F.size("words") >= SEED_WORDS), "benchmark-items")
    vocabulary = known.select(F.explode("words").alias("hash")).distinct()
    frequencies = stored(word_frequencies(texts, spark.sparkContext.broadcast(_bitmap(vocabulary))), "benchmark-words")
    total = frequencies.where("hash is null").agg(F.sum("n")).first()[0] or 1

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [pd.DataFrame({"item_id": [], "pos": [], "seed": []}, dtype=np.int64)]
            for item_id, item, counts in zip(batch["item_id"], batch["words"], batch["counts"]):
                words = np.asarray(item, np.int64).view(np.uint64)
                at = telling_seeds(words, np.asarray(counts, np.int64), total)
                parts.append(pd.DataFrame({"item_id": item_id, "pos": at, "seed": seeds(words)[at].view(np.int64)}))
            yield pd.concat(parts)

    spread = known.select("item_id", F.xxhash64("words").alias("text"), F.posexplode("words").alias("pos", "hash")).join(frequencies, "hash", "left")
    counted = spread.groupBy("item_id", "text").agg(F.sort_array(F.collect_list(F.struct("pos", "hash", F.coalesce("n", F.lit(0)).alias("n")))).alias("all"))
    rare = stored(counted.where("item_id is not null").select("item_id", F.col("all.hash").alias("words"), F.col("all.n").alias("counts"))
                  .mapInPandas(choose, "item_id long, pos int, seed long"), "benchmark-seeds")
    seed_bits = spark.sparkContext.broadcast(_bitmap(rare.select(F.col("seed").alias("hash"))))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, bits = WordHasher(), seed_bits.value
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(batch["text_key"], batch["doc_id"], batch["text"]):
                words = hasher(text)
                runs = seeds(words)
                rows += [(doc_id, key, at, runs[at]) for at in np.flatnonzero(_held(bits, runs))]
            yield pd.DataFrame({"doc_id": pd.array([r[0] for r in rows], "Int64"), "text_key": [r[1] for r in rows],
                                "at": np.array([r[2] for r in rows], np.int64), "seed": np.array([r[3] for r in rows], np.uint64).view(np.int64)})

    keyed = texts.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    hits = keyed.mapInPandas(find, "doc_id long, text_key binary, at long, seed long").join(rare, "seed")
    # one passage per stretch of text: where the item would begin, in steps of its length
    lengths = known.select("item_id", F.size("words").alias("length"), "words")
    passages = (hits.join(lengths.select("item_id", "length"), "item_id")
                .select("doc_id", "text_key", "item_id", "length", F.floor((F.col("at") - F.col("pos")) / F.col("length")).alias("stretch"))
                .groupBy("text_key", "doc_id", "item_id", "length").agg(F.collect_set("stretch").alias("stretches")))
    found = stored(passages, "benchmark-passages")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            rows = []
            for doc_id, key, text, item_id, item, stretches in zip(*(batch[c] for c in ("doc_id", "text_key", "text", "item_id", "words", "stretches"))):
                words, item, best = hasher(text), np.asarray(item, np.int64).view(np.uint64), (0, 0, 0)
                for s in stretches:
                    low = max(0, (int(s) - 1) * len(item))
                    got = align(item, words[low : (int(s) + 3) * len(item)])
                    if got[0] > best[0]:
                        best = (got[0], got[1] + low, got[2] + low)
                rows.append((doc_id, key, item_id, best[0] / (MATCH * len(item)), best[1], best[2]))
            out = pd.DataFrame(rows, columns=["doc_id", "text_key", "item_id", "score", "start_word", "end_word"])
            yield out.astype({"doc_id": "Int64"})

    # the hits grow with the documents and are larger than their compressed files, so they are never broadcast
    wanted = texts_with(keyed, found).join(found.hint("merge"), keyed["text_key"].eqNullSafe(found["text_key"]) & keyed["doc_id"].eqNullSafe(found["doc_id"])).select(
        keyed["doc_id"], keyed["text_key"], "text", "item_id", "stretches").join(lengths, "item_id")
    return (wanted.mapInPandas(score, "doc_id long, text_key binary, item_id long, score double, start_word long, end_word long")
            .where(F.col("score") >= threshold).dropDuplicates(["doc_id", "text_key", "item_id"]))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole or edited."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).drop("text_key")
