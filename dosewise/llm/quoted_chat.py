"""Conversations from messages that quote each other.

Mail and forum messages often say what they answer only by quoting it. A line
that starts with ">" is quoted, and each further ">" is one level deeper. The
passages of each level are normalised and hashed. A reply is joined to the
message that has the quoted words and itself answers what is quoted one level
deeper; that keeps conversations apart in which somebody just says "Yes." If
there is none, it is joined to a message with the quoted words. Of several such
messages the nearest earlier one counts, so that conversations which repeat each
other's turns stay apart.
Following the links gives every conversation in order of reply, without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.llm.tables import settled

QUOTED = r"(?m)^[\x20\t]*>.*$\n?"  # a quoted line
PLAIN = r"(?m)^(?![\x20\t]*>).*$\n?"  # any other line
LEVEL = r"(?m)^[\x20\t]*>\x20?"  # the outermost mark of a line


def _hashed(text: Column) -> Column:
    """Hash of the words of a text, whatever their case and spacing; null without words."""
    words = F.btrim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(words != "", F.sha2(words, 256))


def _both(words: str, before: str) -> Column:
    """Hash of a message's words and those that it answers; null without words."""
    return F.when(F.col(words).isNotNull(), F.sha2(F.concat_ws("|", words, before), 256))


def _parents(hashed: DataFrame) -> DataFrame:
    """The message that each reply answers: ``message_id``, ``parent_id``; others are left out.

    Messages are cut into ranges of ids. The nearest earlier message with a hash is
    in the same range or the last one of the ranges before, so that a hash which
    very many messages have is never looked at as a whole.
    """
    message, none = F.col("message_id"), F.lit(None)
    ranges = settled(hashed.repartitionByRange("message_id").withColumn("range", F.spark_partition_id()))
    hashes = [
        F.struct(F.col(name).alias("hash"), has.cast("long").alias("has"), choice.cast("int").alias("choice"))
        for name, has, choice in (
            ("exchange", message, none),
            ("words", message, none),
            ("quotes_exchange", none, F.lit(0)),
            ("quotes_words", none, F.lit(1)),
        )
    ]
    hashes = ranges.select("message_id", "range", F.inline(F.array(*hashes))).where("hash is not null")
    earlier = Window.partitionBy("hash", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = hashes.groupBy("hash", "range").agg(F.max("has").alias("last"))
    last = last.select("hash", "range", F.max("last").over(before).alias("before"))
    found = hashes.withColumn("near", F.max("has").over(earlier)).where("choice is not null")
    found = found.join(last, ["hash", "range"]).withColumn("parent_id", F.coalesce("near", "before"))
    return found.where("parent_id is not null").groupBy("message_id").agg(
        F.min(F.struct("choice", "parent_id"))["parent_id"].alias("parent_id")
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """Each message with its own words and the message that it answers.

    ``messages`` has ``message_id``, ``role`` and ``text``; further columns are
    ignored. Rows without an id are left out; of rows with one id, the one with
    the least role and text counts. Returns ``message_id``, ``role``, ``own_text``
    (without quotes, trimmed) and ``parent_id`` (null if nothing is quoted or no
    message matches). A message only answers one with a smaller id; of equal
    messages that is the one with the largest.
    """
    rows = messages.select(
        F.col("message_id").cast("long").alias("message_id"), "role", F.coalesce("text", F.lit("")).alias("text")
    ).where("message_id is not null")
    rows = rows.groupBy("message_id").agg(
        F.min(F.struct("role", "text")).alias("row")
    ).select("message_id", "row.role", "row.text")
    quoted = [F.col("text")]
    for _ in range(2):
        quoted.append(F.regexp_replace(F.regexp_replace(quoted[-1], PLAIN, ""), LEVEL, ""))
    own, first, second = (_hashed(F.regexp_replace(level, QUOTED, "")) for level in quoted)
    rows = rows.select(
        "message_id",
        "role",
        F.btrim(F.regexp_replace("text", QUOTED, ""), F.lit(" \t\r\n")).alias("own_text"),
        own.alias("words"),
        first.alias("quotes_words"),
        second.alias("quotes_before"),
    )
    rows = settled(
        rows.withColumns(
            {"exchange": _both("words", "quotes_words"), "quotes_exchange": _both("quotes_words", "quotes_before")}
        )
    )

    parents = _parents(rows.select("message_id", "words", "exchange", "quotes_words", "quotes_exchange"))
    return rows.select("message_id", "role", "own_text").join(parents, "message_id", "left")


def conversations(messages: DataFrame) -> DataFrame:
    """One conversation for each message that nobody answers, from its first message to it.

    Takes the messages of ``reply_links``. Returns ``conversation_id`` (the last
    message's id), ``root_id``, ``message_ids`` and ``messages`` (array of role
    and content) in order of reply. A popular message is part of every
    conversation that goes through it.
    """
    links = settled(reply_links(messages))
    # ancestors by doubling: each step appends the ancestors of the furthest one
    paths = settled(links.select("message_id", F.array("message_id").alias("path"), F.col("parent_id").alias("next")))
    while not paths.where("next is not null").isEmpty():
        further = paths.select(
            F.col("message_id").alias("next"), F.col("path").alias("more"), F.col("next").alias("after")
        )
        longer = paths.where("next is not null").join(further, "next")
        longer = longer.select("message_id", F.concat("path", "more").alias("path"), F.col("after").alias("next"))
        paths = settled(paths.where("next is null").union(longer))
    answered = links.where("parent_id is not null").select(F.col("parent_id").alias("message_id")).distinct()
    last = paths.join(answered, "message_id", "left_anti")
    steps = last.select(
        F.col("message_id").alias("conversation_id"), F.posexplode(F.reverse("path")).alias("at", "message_id")
    )
    turns = steps.join(links.select("message_id", "role", "own_text"), "message_id")
    turns = turns.groupBy("conversation_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("at", "message_id", F.col("role").alias("role"), F.col("own_text").alias("content"))
            )
        ).alias("turns")
    )
    return turns.select(
        "conversation_id",
        F.element_at("turns", 1)["message_id"].alias("root_id"),
        F.col("turns.message_id").alias("message_ids"),
        F.transform(
            "turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))
        ).alias("messages"),
    )
