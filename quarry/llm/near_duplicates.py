"""Near-duplicate documents by MinHash, with odd sketches as the filter before exact checks.

1. Each text becomes its set of word shingles, its MinHash samples, band keys made of the
   first samples, and an odd sketch: every sample flips one bit of a bitmap. The number of
   bits in which two sketches differ estimates high similarities closely.
2. Equal sets become one class. Classes that share a band key are candidates.
3. In each bucket every class is compared with the bucket's hub (the class that meets most
   others); the best hub by sketch is confirmed on the full sets. In large groups of copies
   that links nearly everything with one comparison per member.
4. Only buckets that still hold several components are then searched completely: pairs of
   different components whose sketches are close enough are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.corpus import WordHasher, mix, read, shingles, stored, text_key

SHINGLE_WORDS = 5
#: Linked when 100 * |A and B| >= PERCENT * |A or B|.
PERCENT = 75
#: 28 bands of 4 samples miss a pair at exactly 0.75 with probability 2e-5, closer pairs less.
BANDS, BAND_SAMPLES = 28, 4
SAMPLES, SKETCH_BITS = 1024, 2048
#: Sketches estimate a similarity of 0.75 with a standard error below 0.02; pairs may fall short by four of them.
ESTIMATE_MARGIN = 0.075

_FACTORS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


#: What a comparison needs of a set, as fixed-length bytes.
MEMBER = np.dtype([("key", "V16"), ("sketch", np.uint64, SKETCH_BITS // 64), ("bands", np.int64, BANDS)])
#: Buckets are compared in blocks of about this many members, so that no task holds a whole bucket.
BLOCK = 1024


def min_hashes(members: np.ndarray) -> np.ndarray:
    """The smallest of each of SAMPLES hash functions over a set of 64-bit shingle hashes."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    best = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 128):  # in pieces that fit the processor's cache
        np.minimum(best, (short[k : k + 128, None] * _FACTORS).min(axis=0), out=best)
    return best


def band_keys(samples: np.ndarray) -> np.ndarray:
    used = samples[: BANDS * BAND_SAMPLES].reshape(BANDS, BAND_SAMPLES).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in used.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap in which each numbered sample flips one bit."""
    places = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    odd = (np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


@F.pandas_udf(T.IntegerType())
def differing_bits(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of bits in which two odd sketches differ."""
    if not len(a):
        return pd.Series([], dtype="int32")
    x, y = (np.frombuffer(b"".join(s), MEMBER)["sketch"] for s in (a, b))
    return pd.Series(np.bitwise_count(x ^ y).sum(axis=1).astype("int32"))


def most_differing_bits(similarity: float) -> int:
    """Expected differing bits of two sets of this similarity: each sample that differs flips two bits."""
    return int(SKETCH_BITS / 2 * (1 - math.exp(-2 * 2 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def signatures(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text_key, text) with set size, set key (16 bytes), band keys and MEMBER bytes instead of the text."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHasher()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                members = shingles(words(text), SHINGLE_WORDS)
                if len(members):
                    samples = min_hashes(members)
                    key = np.array([len(members) + int(members.sum()), np.bitwise_xor.reduce(mix(members + np.uint64(1)))], np.uint64)
                    member = np.array([(key.tobytes(), odd_sketch(samples), band_keys(samples))], MEMBER)
                    rows.append((len(members), key.tobytes(), member["bands"][0], member.tobytes()))
                else:
                    rows.append((0, None, None, None))
            signed = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "member"])
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), signed], axis=1)

    return texts.mapInPandas(sign, "doc_id long, text_key binary, n_shingles long, set_key binary, bands array<long>, member binary")


def confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``: set keys) that are similar enough by their full shingle sets."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(classes.select("set_key", "text_key"), "set_key")
    found = texts.join(involved, "text_key").select("set_key", "text").dropDuplicates(["set_key"])

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHasher()
        for batch in batches:
            members = [shingles(words(text), SHINGLE_WORDS).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"set_key": batch["set_key"], "members": members})

    sets = found.mapInPandas(expand, "set_key binary, members array<long>")
    both = (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("members").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b")


def blocks(rows: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Members of each band's bucket, gathered in lists of about BLOCK."""
    block = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("met") / BLOCK)).alias("block")
    return (rows.select("set_key", "band", "component", block).join(members, "set_key").groupBy("band", "block")
            .agg(F.collect_list(F.concat("member", "component")).alias(name)).drop("block"))


def unlinked_pairs(left: DataFrame, right: DataFrame, allowed: int) -> DataFrame:
    """Pairs of different components whose sketches differ in at most ``allowed`` bits.

    A pair is reported by the first band in which it meets only.
    """
    labelled = np.dtype([("member", MEMBER), ("component", "V16")])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for band, a, b in zip(batch["band"], batch["a"], batch["b"]):
                a, b = (np.frombuffer(b"".join(m), labelled) for m in (a, b))
                found = []
                for k, one in enumerate(a):
                    near = np.bitwise_count(b["member"]["sketch"] ^ one["member"]["sketch"]).sum(axis=1) <= allowed
                    near = np.flatnonzero(near & (b["component"] != one["component"]))
                    same = b["member"]["bands"][near] == one["member"]["bands"]
                    first = one["member"]["bands"][same.argmax(axis=1)] == band
                    found += [(one["member"]["key"].tobytes(), b["member"]["key"][j].tobytes()) for j in near[first]]
                yield pd.DataFrame([(min(p), max(p)) for p in found], columns=["a", "b"])

    return left.join(right, "band").mapInPandas(compare, "a binary, b binary").distinct()


def components(links: DataFrame) -> DataFrame:
    """(``set_key``, ``component``) for every key with a link: the smallest key that links reach from it."""
    links = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "copy-links")
    linked = stored(links.groupBy(F.col("a").alias("set_key")).agg(F.min("b").alias("near"))
                    .select("set_key", F.least("set_key", "near").alias("component")), "copy-groups")
    while True:
        reached = (links.join(linked.withColumnRenamed("set_key", "b"), "b").groupBy(F.col("a").alias("set_key"))
                   .agg(F.min("component").alias("near")))
        spread = linked.join(reached, "set_key").select("set_key", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        # follow the component's own component, which shortens the way to the smallest key
        target = linked.toDF("component", "further")
        jumped = stored(spread.join(target, "component").select("set_key", "old", F.least("component", "further").alias("component")), "copy-groups")
        if jumped.where("component != old").isEmpty():
            return linked
        linked = jumped.select("set_key", "component")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (md5 of the text), ``n_shingles``,
    ``component_id``, the smallest id of the group, and ``group_key``, which names the group also
    where ids are null or repeated (null for texts without words). Texts without words (also null) are
    linked with nothing and keep their own id. Null ids count only where a group has no other.
    Repeated rows are equal sets, so they share a group. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts), "copy-signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("text_key", "bands", "member")).alias("s")).select("set_key", "first_id", "s.*"), "copy-classes")

    banded = classes.select("set_key", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    buckets = stored(banded.join(sizes, "band"), "copy-buckets")
    weights = buckets.groupBy("set_key").agg(F.sum("met").alias("weight"))
    hubs = buckets.join(weights, "set_key").groupBy("band").agg(F.max(F.struct("weight", "set_key"))["set_key"].alias("hub"))
    hubs = stored(hubs, "copy-hubs")
    members = classes.select("set_key", "member")

    allowed = most_differing_bits(PERCENT / 100 - ESTIMATE_MARGIN)
    to_hub = (buckets.join(hubs, "band").where("set_key != hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
              .join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b")
              .withColumn("differing", differing_bits(F.col("x"), F.col("y"))).where(F.col("differing") <= allowed)
              .groupBy("a").agg(F.min(F.struct("differing", "b"))["b"].alias("b")))
    hub_links = stored(confirmed(stored(to_hub, "copy-pairs"), classes, texts), "copy-links")
    groups = stored(classes.select("set_key").join(components(hub_links), "set_key", "left")
                    .select("set_key", F.coalesce("component", "set_key").alias("component")), "copy-groups")

    # what the hubs left apart, in blocks of a bucket
    labelled = buckets.join(groups, "set_key")
    main = labelled.join(hubs.join(groups.toDF("hub", "hub_component"), "hub").drop("hub"), "band")
    apart = stored(main.where("component != hub_component").select("set_key", "component", "band", "met"), "copy-apart")
    around = labelled.join(apart.select("band").distinct(), "band", "left_semi")
    rest = unlinked_pairs(blocks(apart, members, "a"), blocks(around, members, "b"), allowed)
    # the links found last join whole groups, so only groups are followed from here on
    between = (confirmed(stored(rest, "copy-pairs"), classes, texts)
               .join(groups.toDF("a", "x"), "a").join(groups.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    joined = components(between).toDF("component", "smaller")
    grouped = (groups.join(joined, "component", "left").select("set_key", F.coalesce("smaller", "component").alias("component"))
               .join(classes.select("set_key", "first_id"), "set_key"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_key", "component_id", F.col("component").alias("group_key"))
    return signed.join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "group_key")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one that stays."""
    groups = near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
