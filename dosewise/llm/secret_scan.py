"""Find credentials in texts, with a trigram index that picks the texts to verify.

For each rule's pattern, the strings that any match must contain are worked out
and turned into a Boolean query over trigrams: each clause needs one of its
alternatives, an alternative needs all its trigrams. The index has postings
(document, trigram) for the trigrams that the rules ask for. Intersecting them
gives the candidates of each rule, and only those texts are searched with the
pattern. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.patterns import count_of, in_order, no_spans, of_kinds, pattern_spans, written
from dosewise.llm.tables import broadcast_if_small, settled
from dosewise.sources import read_table

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and, if a group must have a least length, that group and length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# further formats of well-known issuers
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
)


def _strings(item) -> set[str] | None:
    """Every string that a parsed pattern item can match, or None if they are too many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "AT":
        return {""}
    if kind == "IN":
        found = set()
        for part, what in value:
            if str(part) == "LITERAL":
                found.add(chr(what).lower())
            elif str(part) == "RANGE" and what[1] - what[0] < 8:
                found |= {chr(c).lower() for c in range(what[0], what[1] + 1)}
            else:
                return None
        return found
    if kind == "SUBPATTERN":
        return _sequence(value[3])
    if kind == "BRANCH":
        each = [_sequence(x) for x in value[1]]
        return None if None in each else set().union(*each)
    if kind == "MAX_REPEAT" and value[1] == 1:
        once = _sequence(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def _sequence(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Clauses of alternatives of trigrams (lower case) that every match of ``pattern`` contains."""
    runs, run = [], {""}
    for item in regex_parser.parse(pattern):
        more = _strings(item)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            runs.append(run)
            run = more or {""}
        else:
            run = {a + b for a in run for b in more}
    clauses = []
    for run in [*runs, run]:
        if min(map(len, run)) >= 3:
            sets = {frozenset(x[i : i + 3] for i in range(len(x) - 2)) for x in run}
            clauses.append(sorted(sorted(s) for s in sets if not any(other < s for other in sets)))
    return clauses


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents (``doc_id``) with the ``rules`` whose trigram queries they satisfy."""
    asked = [
        (rule.kind, c, a, trigram, len(alternative), len(clauses))
        for rule in rules
        for clauses in [trigram_query(rule.pattern)]
        for c, clause in enumerate(clauses)
        for a, alternative in enumerate(clause)
        for trigram in alternative
    ]
    trigrams = sorted({x[3] for x in asked})
    low = docs.select("doc_id", F.lower("text").alias("low"))
    present = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    postings = low.select("doc_id", F.explode(present).alias("trigram"))
    query = docs.sparkSession.createDataFrame(
        asked, "rule string, clause int, alternative int, trigram string, trigrams int, clauses int"
    )
    met = postings.join(F.broadcast(query), "trigram").groupBy(
        "doc_id", "rule", "clause", "alternative", "trigrams", "clauses"
    ).count().where("count >= trigrams")  # more for repeated rows
    met = met.groupBy("doc_id", "rule", "clauses").agg(F.count_distinct("clause").alias("met")).where("met = clauses")
    return met.groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def _search(rule: Rule, place: int, text: Column) -> Column:
    def long_enough(match: Column) -> Column:
        return F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least

    spans = pattern_spans(text, rule.pattern, rule.kind, place, long_enough if rule.least else None)
    return F.when(F.rlike(text, F.lit(rule.pattern)), spans).otherwise(no_spans())


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``spans``, the secrets in every ``text`` in order of position (none in a null text).

    ``docs`` has ``doc_id`` and ``text``; a text without an id is
    searched for everything. Spans of different rules may overlap. Columns
    ``spans`` and ``rules`` of ``docs`` are replaced and dropped.
    """
    docs = docs.drop("spans", "rules")
    columns = docs.columns
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    picked = settled(
        candidates(docs.where("doc_id is not null"), tuple(rule for rule in rules if rule.kind in indexed))
    )
    docs = docs.join(broadcast_if_small(picked, 80), "doc_id", "left")
    spans = []
    for place, rule in enumerate(rules):
        found = _search(rule, place, F.col("text"))
        spans.append(
            F.when(
                F.col("doc_id").isNull() | F.array_contains("rules", rule.kind), found
            ).otherwise(no_spans()) if rule.kind in indexed else found
        )
    return docs.select(*columns, F.coalesce(in_order(*spans), no_spans()).alias("spans"))


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the base rules' spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id",
        *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(written(of_kinds(F.col("spans"), kinds)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
