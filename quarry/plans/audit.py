"""Difficulty-audit jobs: easiest and hardest examples by variance of gradients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import audit as A
from quarry.sources.tables import read_table

AUDIT_PERCENT = 80
NAMED_DATASET, NAMED_CLASS, NAMED_SPLIT, NAMED_PERCENT = "shapes100", "brisk_oar", "train", 40

_AUDIT_COLS = ["dataset", "split", "class_id", "class_name", "end", "rank", "example_id", "vog"]


def vog_class_audit(spark: SparkSession, data_dir: str, percent: int = AUDIT_PERCENT) -> DataFrame:
    """Per dataset, split and class: the 25 easiest and 25 hardest correctly predicted examples."""
    stage = A.stage_of(percent)
    scores = read_table(spark, data_dir, "difficulty_scores").where(F.col("stage") == stage)
    chosen = A.correct_in_class(A.select_stage(scores, percent))
    ranked = A.rank_extremes(chosen, ["dataset", "split", "label"])
    named = A.attach_class_names(ranked, read_table(spark, data_dir, "class_names"))
    return named.select(*_AUDIT_COLS)


def vog_rank_extremes(spark: SparkSession, data_dir: str, percent: int = AUDIT_PERCENT) -> DataFrame:
    """Per dataset and split, over all classes: the 25 lowest and 25 highest scores."""
    scores = read_table(spark, data_dir, "difficulty_scores").where(F.col("stage") == A.stage_of(percent))
    ranked = A.rank_extremes(A.select_stage(scores, percent), ["dataset", "split"], keep=["label", "pred"])
    return ranked.select("dataset", "split", "end", "rank", "example_id", "vog", "label", "pred")


def vog_named_class_audit(spark: SparkSession, data_dir: str, dataset: str = NAMED_DATASET,
                          class_name: str = NAMED_CLASS, split: str = NAMED_SPLIT,
                          percent: int = NAMED_PERCENT) -> DataFrame:
    """Audit one class given by name: resolve its id, then rank its correctly predicted examples."""
    stage = A.stage_of(percent)
    class_id = A.resolve_class(read_table(spark, data_dir, "class_names"), dataset, class_name)
    scores = (read_table(spark, data_dir, "difficulty_scores")
              .where((F.col("dataset") == dataset) & (F.col("split") == split) & (F.col("stage") == stage)))
    chosen = (A.correct_in_class(A.select_stage(scores, percent))
              .join(class_id, F.col("label") == F.col("class_id"), "left_semi"))
    ranked = A.rank_extremes(chosen, ["dataset", "split", "label"])
    return ranked.select(F.col("label").alias("class_id"), "end", "rank", "example_id", "vog")


def vog_from_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-normalised VoG of every example from its per-checkpoint gradients."""
    return A.vog_scores(read_table(spark, data_dir, "example_gradients"))


def gradient_vog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """VoG from raw gradients, then each class's 25 easiest and hardest examples."""
    scores = A.vog_scores(read_table(spark, data_dir, "example_gradients")).where(F.col("vog").isNotNull())
    ranked = A.rank_extremes(scores, ["dataset", "split", "label"])
    named = A.attach_class_names(ranked, read_table(spark, data_dir, "class_names"))
    return named.select(*_AUDIT_COLS)


def vog_decile_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the score finds hard examples: error rate by score decile for each dataset, split and stage."""
    return A.error_by_score_group(read_table(spark, data_dir, "difficulty_scores"), ["dataset", "split", "stage"])


def example_learning_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every example is learned for good and how often it is forgotten on the way."""
    return A.learning_history(read_table(spark, data_dir, "difficulty_scores"))


# --------------------------------------------------------------------------- the same results as DuckDB SQL

def _rank_sql(source: str, group: str, extra: str = "") -> str:
    return f"""
SELECT * FROM (
  SELECT {group}, 'low' AS "end", (row_number() OVER (PARTITION BY {group} ORDER BY vog, example_id))::INTEGER AS rank,
         example_id, vog {extra} FROM {source}
  UNION ALL
  SELECT {group}, 'high', (row_number() OVER (PARTITION BY {group} ORDER BY vog DESC, example_id DESC))::INTEGER,
         example_id, vog {extra} FROM {source})
WHERE rank <= 25"""


_CLASS_AUDIT = _rank_sql(
    "(SELECT DISTINCT * FROM difficulty_scores WHERE stage = 3 AND pred = label AND vog IS NOT NULL)",
    "dataset, split, label")

VOG_CLASS_AUDIT_SQL = f"""
SELECT r.dataset, r.split, r.label AS class_id, c.class_name, r."end", r.rank, r.example_id, r.vog
FROM ({_CLASS_AUDIT}) r
LEFT JOIN (SELECT DISTINCT dataset, class_id, class_name FROM class_names) c
  ON c.dataset = r.dataset AND c.class_id = r.label
"""

VOG_RANK_EXTREMES_SQL = f"""
SELECT dataset, split, "end", rank, example_id, vog, label, pred FROM ({_rank_sql(
    "(SELECT DISTINCT * FROM difficulty_scores WHERE stage = 3 AND vog IS NOT NULL)",
    "dataset, split", ", label, pred")})
"""

VOG_NAMED_CLASS_AUDIT_SQL = f"""
SELECT label AS class_id, "end", rank, example_id, vog FROM ({_rank_sql(
    "(SELECT DISTINCT * FROM difficulty_scores WHERE dataset = 'shapes100' AND split = 'train' AND stage = 1 "
    "AND pred = label AND label IN (SELECT class_id FROM class_names WHERE dataset = 'shapes100' "
    "AND class_name = 'brisk_oar') AND vog IS NOT NULL)",
    "dataset, split, label")})
"""

VOG_FROM_GRADIENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM example_gradients WHERE gradient IS NOT NULL),
ex AS (SELECT dataset, split, example_id, min(label) AS label,
              count(DISTINCT checkpoint)::INTEGER AS n_checkpoints FROM r GROUP BY ALL),
v AS (SELECT dataset, split, example_id, unnest(gradient)::DOUBLE AS g,
             generate_subscripts(gradient, 1) AS pos FROM r),
sd AS (SELECT dataset, split, example_id, avg(s) AS vog_raw
       FROM (SELECT dataset, split, example_id, pos, stddev_pop(g) AS s FROM v GROUP BY ALL) GROUP BY ALL),
e AS (SELECT * FROM ex JOIN sd USING (dataset, split, example_id)),
c AS (SELECT dataset, split, label, avg(vog_raw) AS mu, stddev_pop(vog_raw) AS s FROM e GROUP BY ALL)
SELECT e.dataset, e.split, e.example_id, e.label, e.n_checkpoints, e.vog_raw,
       CASE WHEN c.s <> 0 THEN (e.vog_raw - c.mu) / c.s END AS vog
FROM e JOIN c USING (dataset, split, label)
"""

GRADIENT_VOG_AUDIT_SQL = f"""
WITH s AS ({VOG_FROM_GRADIENTS_SQL})
SELECT r.dataset, r.split, r.label AS class_id, n.class_name, r."end", r.rank, r.example_id, r.vog
FROM ({_rank_sql("(SELECT * FROM s WHERE vog IS NOT NULL)", "dataset, split, label")}) r
LEFT JOIN (SELECT DISTINCT dataset, class_id, class_name FROM class_names) n
  ON n.dataset = r.dataset AND n.class_id = r.label
"""

VOG_DECILE_ERRORS_SQL = """
SELECT dataset, split, stage, decile, count(*) AS n_examples, count(*) FILTER (WHERE NOT ok) AS n_wrong,
       avg((NOT ok)::INTEGER) AS error_rate, min(vog) AS min_vog, max(vog) AS max_vog
FROM (SELECT *, (ntile(10) OVER (PARTITION BY dataset, split, stage ORDER BY vog, example_id, ok))::INTEGER AS decile
      FROM (SELECT *, coalesce(pred = label, false) AS ok FROM difficulty_scores WHERE vog IS NOT NULL AND NOT isnan(vog)))
GROUP BY ALL
"""

EXAMPLE_LEARNING_HISTORY_SQL = """
WITH s AS (SELECT dataset, split, example_id, stage, bool_and(coalesce(pred = label, false)) AS ok FROM difficulty_scores GROUP BY ALL),
n AS (SELECT *, lead(ok) OVER e AS next_ok, bool_and(ok) OVER (e ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS for_good
      FROM s WINDOW e AS (PARTITION BY dataset, split, example_id ORDER BY stage))
SELECT dataset, split, example_id, count(*)::INTEGER AS n_stages, (count(*) FILTER (WHERE ok))::INTEGER AS n_right,
       min(stage) FILTER (WHERE for_good) AS learned_stage, (count(*) FILTER (WHERE ok AND NOT next_ok))::INTEGER AS n_forgotten
FROM n GROUP BY ALL
"""
