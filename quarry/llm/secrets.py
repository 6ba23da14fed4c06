"""Secret scanning with a trigram inverted index.

From each rule's regular expression a Boolean trigram query is derived: texts that match
must hold all trigrams of at least one alternative. The postings (trigram, document) of
the trigrams that occur in some query are intersected per alternative, and only the
documents that remain are searched with the expression. Rules without mandatory trigrams
search every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.corpus import read, stored

#: A part of an expression that would lead to more alternatives counts as unknown; the query only gets weaker.
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    any_case: bool = False


#: The first three are the common forms; the others are formats that vendors document for their keys.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

SPANS = "array<struct<start:int,rule:int,end:int,kind:string>>"


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams, one of which every match holds completely.

    An empty list means that some match needs no trigram, so the rule must scan everything.
    """
    alternatives = _literals(regex_parser.parse(pattern), [("",)])
    # trigrams side by side, and the last one, cover a literal; those between add cost and hardly any selectivity
    sets = [{run[k : k + 3].lower() for run in runs if len(run) > 2 for k in (*range(0, len(run) - 2, 3), len(run) - 3)} for runs in alternatives]
    if not all(sets):
        return []
    return [set(s) for s in sorted({frozenset(s) for s in sets}, key=sorted) if not any(other < s for other in sets)]


def _literals(parts, heads: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Extend each head, a tuple of literal runs whose last one is still open, by the parsed parts."""
    for kind, value in parts:
        before = heads
        if kind is ops.LITERAL:
            heads = [(*runs[:-1], runs[-1] + chr(value)) for runs in heads]
        elif kind is ops.IN and len(value) <= 8 and all(item is ops.LITERAL for item, _ in value):
            heads = [(*runs[:-1], runs[-1] + chr(c)) for runs in heads for _, c in value]
        elif kind is ops.SUBPATTERN:
            heads = _literals(value[-1], heads)
        elif kind is ops.BRANCH:
            heads = [h for branch in value[1] for h in _literals(branch, heads)]
        elif kind in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[:2] == (0, 1) and value[2][0][0] is ops.LITERAL:
            heads = heads + _literals(value[2], heads)
        elif kind in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
            heads = [(*runs, "") for runs in _literals(value[2], heads)]
        else:
            heads = [(*runs, "") for runs in heads]
        heads = list(dict.fromkeys(heads))
        if len(heads) > MAX_ALTERNATIVES:
            heads = [(*runs, "") for runs in before]
    return heads


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of one rule in a text: leftmost, non-overlapping, in code points, end exclusive.

    Splitting at the matches gives the lengths between them, so positions are running sums.
    """
    pattern = F.lit(("(?i)" if rule.any_case else "") + rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.length).alias("size"), F.transform(values, F.length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + F.coalesce(m["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(order).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        keep = m["value"] >= rule.min_length  # null after the last match
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span.cast(SPANS))).otherwise(state["spans"]).alias("spans"))

    return F.when(F.rlike(text, pattern), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def candidates(texts: DataFrame, rules: dict[int, list[set[str]]]) -> DataFrame:
    """(``key``, ``rules``): the rules whose trigram query each document passes.

    ``texts`` has ``key`` and ``text``. Only documents that pass at least one query appear.
    """
    spark = texts.sparkSession
    wanted = sorted({t for query in rules.values() for trigrams in query for t in trigrams})
    # the one-element array makes Spark lower-case each text once, not once per trigram
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(text, t)))[0]
    postings = texts.select("key", F.explode(held).alias("trigram")).distinct()
    clauses = [(r, c, len(trigrams), t) for r, query in rules.items() for c, trigrams in enumerate(query) for t in sorted(trigrams)]
    needed = spark.createDataFrame(clauses, "rule int, clause int, needs int, trigram string")
    return (postings.join(F.broadcast(needed), "trigram")  # one row per trigram of the rules, whatever the corpus
            .groupBy("key", "rule", "clause", "needs").count().where("count = needs")
            .groupBy("key").agg(F.collect_set("rule").alias("rules")))


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets in all texts.

    Returns one row per row of ``docs``: ``doc`` (the whole input row as a struct, so column
    names never clash) and ``spans``, an array of (start, rule, end, kind) sorted by start and
    then by the order of the rules. Null and empty texts have no spans; repeated rows are
    each reported; an empty table gives an empty result.
    """
    queries = {k: trigram_query(rule.pattern) for k, rule in enumerate(rules)}
    indexed = {k: q for k, q in queries.items() if q}
    text = F.coalesce(F.col(text_col), F.lit(""))
    # equal texts of one row key pass the same queries, so a key may stand for several rows
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"),
                       F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]).alias("key"))
    passed = stored(candidates(rows.select("key", "text"), indexed), "secret-candidates")

    scanned = [rule_spans(F.col("text"), rules[k], k) for k in queries if k not in indexed]
    verified = [F.when(F.array_contains("rules", k), rule_spans(F.col("text"), rules[k], k)).otherwise(F.array().cast(SPANS)) for k in indexed]
    spans = lambda parts: F.array_sort(reduce(F.concat, parts, F.array().cast(SPANS))).alias("spans")
    return (rows.join(passed, "key").select("doc", spans(scanned + verified))
            .unionByName(rows.join(passed, "key", "left_anti").select("doc", spans(scanned))))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span (sorted by start, possibly overlapping) replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        cut = F.concat(state["out"], F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0))),
                       F.when(s["start"] >= state["at"], mark).otherwise(""))
        return F.when(s["end"] > state["at"], F.struct(cut.alias("out"), s["end"].alias("at"))).otherwise(state)

    end = F.aggregate(spans, start, step)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every whole text in ``documents``, with a digest of the three common kinds."""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    common = F.filter("spans", lambda s: s["rule"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(common), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
