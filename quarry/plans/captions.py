"""Catalogue and caption jobs: sampling, splits, vocabulary, encodings, batches and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import TWO_32, seeded_hash
from quarry.functions.text import clean_words
from quarry.operators import catalog as C
from quarry.operators import text as X
from quarry.operators.ordering import dense_ids
from quarry.sources.tables import read_table

VOCAB_THRESHOLD = 10
BATCH_SIZE = 10
N_BATCHES = 1000
BATCH_SEED = 7


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_records")


def catalog_sample_per_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same 100 seeded positions from each category's eligible records; optionally written."""
    sample = C.sample_per_category(_records(spark, data_dir)).select(
        "category", "position", "record_no", "product_id", "title", "file_name")
    if out_dir:
        sample.orderBy("category", "position").write.json(f"{out_dir}/sample")
        C.sample_positions(spark).orderBy("position").coalesce(1).write.json(
            f"{out_dir}/positions")
    return sample


def catalog_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, eligible records and distinct products per category."""
    return C.category_counts(_records(spark, data_dir))


def catalog_caption_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One caption row per description entry of records with more than five entries."""
    return C.caption_rows(_records(spark, data_dir))


def caption_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """60/20/20 hash split of the eligible records with dense row ids per split."""
    return C.split_records(_records(spark, data_dir)).select("record_no", "split", "row_id")


def caption_split_steps(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Rows and batches per epoch of each split."""
    counts = (C.split_records(_records(spark, data_dir)).groupBy("split")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.select("split", F.col("n_rows").cast("long"),
                         F.ceil(F.col("n_rows") / batch_size).cast("long").alias("steps_per_epoch"))


def _split_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_records(_records(spark, data_dir)).select("record_no", "split", "title", "category",
                                                             "file_name")


def _vocab(spark: SparkSession, split: DataFrame, vocab_path: str | None) -> DataFrame:
    train = split.where(F.col("split") == "train")
    return X.load_or_build_vocab(
        spark, vocab_path, lambda: X.build_vocab(train, "record_no", "title", VOCAB_THRESHOLD))


def caption_vocabulary(spark: SparkSession, data_dir: str, vocab_path: str | None = None) -> DataFrame:
    """Vocabulary of the training titles; stored at ``vocab_path`` and reused when present."""
    return _vocab(spark, _split_titles(spark, data_dir), vocab_path)


def encoded_captions(spark: SparkSession, data_dir: str, vocab_path: str | None = None) -> DataFrame:
    split = _split_titles(spark, data_dir).persist()
    vocab = _vocab(spark, split, vocab_path)
    return X.encode(split, "record_no", "title", vocab)


def caption_encode(spark: SparkSession, data_dir: str, vocab_path: str | None = None) -> DataFrame:
    """Every split record's title as start id, vocabulary ids (2 when unknown) and end id."""
    return encoded_captions(spark, data_dir, vocab_path).select("record_no", "split", "caption_ids", "length")


def caption_shift_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input and target id sequences of every training caption."""
    enc = encoded_captions(spark, data_dir).where(F.col("split") == "train")
    return X.shift_pairs(enc).select("record_no", "input_ids", "target_ids")


def length_batches(captions: DataFrame, n_batches: int = N_BATCHES, batch_size: int = BATCH_SIZE,
                   seed: int = BATCH_SEED) -> DataFrame:
    """Equal-length batches: a length drawn by its share of captions, then records with replacement.

    Records are numbered densely in (length, record_no) order, so drawing a uniform index
    picks a length with probability equal to its share, and the records of one length
    form a contiguous index range; every draw is then an equi-join on the index.
    """
    spark = captions.sparkSession
    indexed = dense_ids(captions.select("record_no", "length"), ["length", "record_no"], name="idx").persist()
    n = indexed.count()
    if n == 0:
        return spark.createDataFrame([], "batch int, slot int, record_no long, length int")
    ranges = indexed.groupBy("length").agg(F.min("idx").alias("lo"), F.count(F.lit(1)).alias("cnt"))
    batches = spark.range(n_batches).select(F.col("id").cast("int").alias("batch"))
    first = batches.withColumn("idx", F.floor(seeded_hash(seed, F.lit("batch"), F.col("batch")) * n / TWO_32)
                               .cast("long"))
    chosen = (first.join(indexed.select("idx", "length"), "idx").join(ranges, "length")
              .select("batch", "length", "lo", "cnt"))
    slots = chosen.select("batch", "length", "lo", "cnt",
                          F.explode(F.sequence(F.lit(0), F.lit(batch_size - 1))).alias("slot"))
    drawn = slots.withColumn(
        "idx", (F.col("lo") + F.floor(seeded_hash(seed, F.lit("slot"), F.col("batch"), F.col("slot"))
                                      * F.col("cnt") / TWO_32)).cast("long"))
    return (drawn.join(indexed.select("idx", "record_no"), "idx")
            .select("batch", F.col("slot").cast("int"), "record_no", F.col("length").cast("int")))


def caption_length_batches(spark: SparkSession, data_dir: str, seed: int = BATCH_SEED) -> DataFrame:
    """1,000 seeded batches of ten training captions of one length each."""
    enc = encoded_captions(spark, data_dir).where(F.col("split") == "train")
    return length_batches(enc, seed=seed)


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indicator vector of every eligible record over levels fitted once."""
    records = _records(spark, data_dir)
    levels = C.category_levels(records).persist()
    n_levels = levels.count()
    eligible = C.eligible_records(records).select("record_no", "category")
    return C.one_hot(eligible, levels, n_levels).select(
        "record_no", "category", "category_vec", F.lit(n_levels).cast("int").alias("n_levels"))


def catalog_image_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category -> distinct image file names of its records."""
    return C.image_index(_records(spark, data_dir)).select("category", "files",
                                                           F.col("n_files").cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and document counts of every token of the document corpus."""
    return X.token_counts(read_table(spark, data_dir, "documents"), "doc_id", "text")


def caption_words_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace words of every title, lower-cased, ASCII punctuation removed."""
    return (_records(spark, data_dir).where(F.col("title").isNotNull())
            .select("record_no", clean_words(F.col("title")).alias("words")))


# --------------------------------------------------------------------------- the same results as DuckDB SQL

TOKEN_RE = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"

ELIGIBLE_SQL = """(title IS NOT NULL AND title <> '' AND NOT contains(title, 'getTime')
                   AND image_url IS NOT NULL AND len(image_url) > 0)"""

SPLIT_SQL = f"""
SELECT record_no, split, (row_number() OVER (PARTITION BY split ORDER BY record_no) - 1)::BIGINT AS row_id,
       title, category, file_name
FROM (SELECT *, CASE WHEN h < 0.6 * 4294967296 THEN 'train' WHEN h < 0.8 * 4294967296 THEN 'valid'
                     ELSE 'test' END AS split
      FROM (SELECT *, ('0x' || substr(md5('0:' || record_no), 1, 8))::BIGINT AS h
            FROM product_records WHERE {ELIGIBLE_SQL}))
"""

CAPTION_SPLIT_SQL = f"SELECT record_no, split, row_id FROM ({SPLIT_SQL})"

CAPTION_SPLIT_STEPS_SQL = f"""
SELECT split, count(*)::BIGINT AS n_rows, ceil(count(*) / 10)::BIGINT AS steps_per_epoch
FROM ({SPLIT_SQL}) GROUP BY split
"""

CATALOG_SAMPLE_PER_CATEGORY_SQL = f"""
WITH pos AS (SELECT range::INTEGER AS position FROM range(1200)
             ORDER BY ('0x' || substr(md5('29:' || range), 1, 8))::BIGINT, range LIMIT 100),
num AS (SELECT *, (row_number() OVER (PARTITION BY category ORDER BY record_no) - 1)::INTEGER AS position
        FROM product_records WHERE {ELIGIBLE_SQL})
SELECT category, position, record_no, product_id, title, file_name
FROM num JOIN pos USING (position) WHERE position <= 2000
"""

CATALOG_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*)::BIGINT AS n_records, count(*) FILTER (WHERE {ELIGIBLE_SQL})::BIGINT AS n_eligible,
       count(DISTINCT product_id)::BIGINT AS n_products
FROM product_records GROUP BY category
"""

CATALOG_CAPTION_ROWS_SQL = """
SELECT record_no, pos::INTEGER AS pos, category, caption, file_name FROM (
  SELECT record_no, category, file_name, unnest(description) AS caption,
         generate_subscripts(description, 1) - 1 AS pos
  FROM product_records WHERE len(description) > 5)
WHERE caption IS NOT NULL
"""

def _tokens_sql(col: str) -> str:
    return f"regexp_extract_all(lower({col}), '{TOKEN_RE}')"

VOCAB_SQL = f"""
WITH tr AS (SELECT record_no, title FROM ({SPLIT_SQL}) WHERE split = 'train'),
tk AS (SELECT record_no, unnest({_tokens_sql('title')}) AS token,
              generate_subscripts({_tokens_sql('title')}, 1) AS pos FROM tr),
st AS (SELECT token, count(*) AS freq, min(record_no * 1000000 + pos) AS first_key
       FROM tk GROUP BY token HAVING count(*) >= 10)
SELECT * FROM (VALUES ('<start>', 0, 0::BIGINT), ('<end>', 1, 0::BIGINT), ('<unk>', 2, 0::BIGINT))
     v(token, token_id, freq)
UNION ALL
SELECT token, (2 + row_number() OVER (ORDER BY first_key))::INTEGER, freq::BIGINT FROM st
"""

CAPTION_VOCABULARY_SQL = VOCAB_SQL

ENCODE_SQL = f"""
WITH v AS ({VOCAB_SQL}),
s AS ({SPLIT_SQL}),
tk AS (SELECT record_no, unnest({_tokens_sql('title')}) AS token,
              generate_subscripts({_tokens_sql('title')}, 1) AS pos FROM s),
ids AS (SELECT record_no, list(coalesce(v.token_id, 2) ORDER BY pos) AS ids
        FROM tk LEFT JOIN v USING (token) GROUP BY record_no)
SELECT s.record_no, s.split, ([0] || coalesce(ids.ids, []) || [1])::INTEGER[] AS caption_ids,
       len(coalesce(ids.ids, []))::INTEGER AS length
FROM s LEFT JOIN ids USING (record_no)
"""

CAPTION_ENCODE_SQL = ENCODE_SQL

CAPTION_SHIFT_PAIRS_SQL = f"""
SELECT record_no, caption_ids[1:len(caption_ids) - 1] AS input_ids, caption_ids[2:] AS target_ids
FROM ({ENCODE_SQL}) WHERE split = 'train'
"""

CATEGORY_ONE_HOT_SQL = f"""
WITH lv AS (SELECT category, (row_number() OVER (ORDER BY category) - 1) AS level
            FROM (SELECT DISTINCT category FROM product_records WHERE {ELIGIBLE_SQL})),
n AS (SELECT count(*) AS n FROM lv)
SELECT r.record_no, r.category,
       list_transform(range((SELECT n FROM n)), lambda i: CASE WHEN i = lv.level THEN 1 ELSE 0 END)::INTEGER[]
         AS category_vec,
       (SELECT n FROM n)::INTEGER AS n_levels
FROM product_records r LEFT JOIN lv USING (category) WHERE {ELIGIBLE_SQL.replace('title', 'r.title').replace('image_url', 'r.image_url')}
"""

CATALOG_IMAGE_INDEX_SQL = """
SELECT category, list_sort(list(DISTINCT file_name)) AS files, count(DISTINCT file_name)::INTEGER AS n_files
FROM product_records WHERE file_name IS NOT NULL GROUP BY category
"""

DOCUMENT_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*)::BIGINT AS n, count(DISTINCT doc_id)::BIGINT AS n_docs
FROM (SELECT doc_id, unnest({_tokens_sql('text')}) AS token FROM documents WHERE text IS NOT NULL)
GROUP BY token
"""

CAPTION_WORDS_CLEAN_SQL = r"""
SELECT record_no, list_transform(regexp_extract_all(title, '\S+'),
                                 lambda w: regexp_replace(lower(w), '[!-/:-@\[-`{-~]', '', 'g')) AS words
FROM product_records WHERE title IS NOT NULL
"""
