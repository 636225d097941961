"""Find personal data, and the terms that would still reveal it, with built-in Spark functions only.

E-mail addresses, IP addresses, card and phone numbers are matched by pattern.
Each such value is a protected entity. Words in the same documents as an entity can
identify it even after it is masked (the name of a phone number's owner). How much a
term reveals is estimated from the whole corpus: the pointwise mutual
information of term and entity, as a share of the entity's own information
content. It is 1 for a term that occurs with the entity only, and falls as the
term occurs elsewhere. Terms above ``REMOVE_FROM`` are removed, those above
``GENERALISE_FROM`` are generalised to a placeholder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.patterns import count_of, in_order, masked, no_spans, of_kinds, pattern_spans, written
from dosewise.llm.tables import broadcast_if_small, settled
from dosewise.sources import read_table

KINDS = ["email", "ip", "card", "phone"]
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
LEAST_TOGETHER = 3  # documents that must have both a term and an entity before it counts

# A match can only begin where a run of its characters does, or right after the match before (\G);
# saying so keeps long runs linear. Possessive repeats never need to give characters back here.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
WORD = r"\p{L}{3,}+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def personal_spans(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card numbers and phone numbers, in order."""

    def if_any(condition: Column, spans: Column) -> Column:
        return F.when(condition, spans).otherwise(no_spans())

    return in_order(
        if_any(F.contains(text, F.lit("@")), pattern_spans(text, EMAIL, "email", 0)),
        if_any(
            F.rlike(text, F.lit(IP)),
            pattern_spans(text, IP, "ip", 1, lambda m: F.rlike(m, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        ),
        if_any(
            F.rlike(text, F.lit(CARD)),
            pattern_spans(
                text,
                CARD,
                "card",
                2,
                lambda m: (F.length(_digits(m)) <= 19) & F.call_function("luhn_check", _digits(m)),
            ),
        ),
        if_any(
            F.contains(text, F.lit("+")),
            pattern_spans(text, PHONE, "phone", 3, lambda m: F.length(_digits(m)).between(9, 15)),
        ),
    )


def _terms(text: Column | str) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def revealing_terms(found: DataFrame, least: float = GENERALISE_FROM) -> DataFrame:
    """Terms that reveal an entity, with the documents that have them.

    ``found`` has ``doc_id``, ``text`` and ``spans`` of every document of the
    corpus. Returns ``doc_id``, ``term`` (lower case) and ``disclosure``, the
    highest share over all entities, at least ``least``. A term counts wherever
    it is in a document that has the entity, but not as a part of the entity.
    """
    documents = found.count()
    value = F.transform("spans", lambda x: F.substring(F.col("text"), x["start"] + 1, x["end"] - x["start"]))
    values = found.where(F.size("spans") > 0).select("doc_id", "spans", F.array_distinct(value).alias("values"))
    values = settled(values)
    held = values.select("doc_id", F.explode("values").alias("entity"))
    entities = held.groupBy("entity").agg(F.count("*").alias("with_entity")).where(
        (F.col("with_entity") >= LEAST_TOGETHER) & (F.col("with_entity") < documents)
    )
    # a term in more documents than this cannot reach the least share, even if all with the entity have it
    most = documents * F.pow(F.col("with_entity") / documents, F.lit(least)) + 0.001
    entities = settled(entities.withColumn("most", most))
    widest = entities.agg(F.max("most")).first()[0] or 0.0

    words = found.select("doc_id", F.explode(_terms("text")).alias("term"))
    spread = settled(
        words.groupBy("term").agg(F.count("*").alias("with_term")).where(
            F.col("with_term").between(LEAST_TOGETHER, widest)
        )
    )

    near = held.join(broadcast_if_small(entities, 64), "entity").groupBy("doc_id").agg(
        F.collect_list(F.struct("entity", "with_entity", "most")).alias("entities")
    )
    near = settled(near.join(values, "doc_id"))
    near = broadcast_if_small(near, 64 + 64 * (F.size("entities") + F.size("values") + F.size("spans")))
    texts = found.select("doc_id", "text").join(near, "doc_id")
    inside = texts.select("doc_id", "entities", F.explode("values").alias("value"))
    inside = inside.select("doc_id", "entities", "value", F.explode(_terms("value")).alias("term"))
    # without a kind, "[]" stands for each value
    blank = F.transform("spans", lambda x: x.withField("kind", F.lit("")))
    outside = masked(texts.withColumn("spans", blank)).select(
        "doc_id", "entities", F.lit("").alias("value"), F.explode(_terms("text")).alias("term")
    )
    pairs = outside.union(inside).join(broadcast_if_small(spread, 48), "term")
    pairs = pairs.select("doc_id", "value", "term", "with_term", F.inline("entities")).where(
        (F.col("with_term") <= F.col("most")) & (F.col("value") != F.col("entity"))
    )
    together = pairs.select("doc_id", "entity", "with_entity", "term", "with_term").distinct().groupBy(
        "entity", "with_entity", "term", "with_term"
    ).agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_TOGETHER)
    share = F.log(
        F.col("together") * documents / (F.col("with_entity") * F.col("with_term"))
    ) / F.log(documents / F.col("with_entity"))
    known = together.groupBy("term").agg(F.max(share).alias("disclosure")).where(F.col("disclosure") >= least)
    return words.join(broadcast_if_small(settled(known), 48), "term").select("doc_id", "term", "disclosure")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data and revealing terms of every text: ``doc_id``, ``text`` (null as empty), ``spans``.

    ``docs`` has ``doc_id`` (unique; rows without one are left out) and ``text``.
    Spans of the kinds ``email``, ``ip``, ``card`` and ``phone`` are values;
    ``general`` and ``remove`` mark terms by how much they reveal. Spans are in
    order of position and may overlap.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).where("doc_id is not null")
    found = docs.withColumn("spans", personal_spans(F.col("text")))
    terms = revealing_terms(found).groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("disclosure") < REMOVE_FROM, F.col("term"))).alias("general"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("term"))).alias("remove"),
    )
    found = found.join(
        broadcast_if_small(settled(terms), 48 + 24 * (F.size("general") + F.size("remove"))), "doc_id", "left"
    )
    more = [
        F.when(
            F.size(kind) > 0,
            pattern_spans(F.col("text"), WORD, kind, place, lambda m, kind=kind: F.array_contains(kind, F.lower(m))),
        ).otherwise(no_spans())
        for place, kind in enumerate(("general", "remove"), len(KINDS))
    ]
    return found.select("doc_id", "text", in_order(F.col("spans"), *more).alias("spans"))


def sanitised(found: DataFrame) -> DataFrame:
    """Texts of ``find_personal_data`` with values and general terms as placeholders and revealing terms removed."""
    return masked(found, removed=("remove",))


def corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the values' spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(of_kinds(F.col("spans"), KINDS)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
