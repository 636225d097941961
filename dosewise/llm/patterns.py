"""Where patterns match in a text, with built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"
BLOCK = 256  # array items in one fold; each step of a fold copies what was gathered so far


def no_spans() -> Column:
    return F.array().cast(SPANS)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array in pieces of at most ``BLOCK`` items."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda start: F.slice(items, start, BLOCK))


def pattern_spans(
    text: Column, pattern: str, kind: str, place: int, keep: Callable[[Column], Column] | None = None
) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap, as an array of spans.

    A span has its ``start`` and ``end`` (code points, end exclusive), the
    ``kind`` and its ``place`` among kinds that start together. Matches for which
    ``keep`` is not true are passed over. The pattern must not match an empty
    string. The text is cut at the matches, so the lengths of pieces and matches
    give the positions: first within blocks of matches, then moved by the length
    of the blocks before, so that the time stays near proportion to the matches.
    """
    pieces = F.arrays_zip(
        F.split(text, F.lit(pattern), -1).alias("piece"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
    )

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["upto"] + F.length(x["piece"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        wanted = x["match"].isNotNull() if keep is None else x["match"].isNotNull() & keep(x["match"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(
            end.alias("upto"),
            F.when(wanted, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"),
        )

    def moved(block: Column, by: Column) -> Column:
        return F.transform(
            block["spans"],
            lambda x: F.struct(
                (x["start"] + by).alias("start"),
                x["place"].alias("place"),
                (x["end"] + by).alias("end"),
                x["kind"].alias("kind"),
            ),
        )

    def placed(blocks: Column) -> Column:
        before = F.aggregate(
            blocks,
            F.struct(F.lit(0).alias("upto"), F.array().cast("array<int>").alias("starts")),
            lambda so_far, x: F.struct(
                (so_far["upto"] + x["upto"]).alias("upto"),
                F.concat(so_far["starts"], F.array(so_far["upto"])).alias("starts"),
            ),
            lambda found: found["starts"],
        )
        return F.flatten(F.zip_with(blocks, before, moved))

    nothing = F.struct(F.lit(0).alias("upto"), no_spans().alias("spans"))
    found = _with(pieces, lambda p: F.transform(_blocks(p), lambda block: F.aggregate(block, nothing, step)))
    return _with(found, placed)


def in_order(*spans: Column) -> Column:
    """All spans by start, then place."""
    return F.array_sort(F.concat(*spans))


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(kinds))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def masked(found: DataFrame, removed: tuple[str, ...] = ()) -> DataFrame:
    """``found`` with the ``spans`` of its ``text`` replaced by their kind in brackets.

    Spans of the kinds in ``removed`` leave nothing. Of overlapping spans the
    first counts. A null text stays null.
    """
    text = F.col("text")

    def mask_block(so_far: Column, spans: Column) -> Column:
        """Add the text from where the blocks before ended to where this block ends."""
        begin = so_far["upto"]
        upto = F.greatest(begin, F.array_max(F.transform(spans, lambda x: x["end"])))

        def mask(own: Column) -> Column:
            def step(done: Column, span: Column) -> Column:
                free = span["start"] >= done["upto"]
                before = F.substring(own, done["upto"] - begin + 1, span["start"] - done["upto"])
                label = F.concat(F.lit("["), span["kind"], F.lit("]"))
                if removed:
                    label = F.when(span["kind"].isin(*removed), F.lit("")).otherwise(label)
                return F.struct(
                    F.greatest(done["upto"], span["end"]).alias("upto"),
                    F.when(free, F.concat(done["text"], before, label)).otherwise(done["text"]).alias("text"),
                )

            return F.aggregate(
                spans, F.struct(begin.alias("upto"), F.lit("").alias("text")), step, lambda done: done["text"]
            )

        own = _with(F.substring(text, begin + 1, upto - begin), mask)
        return F.struct(upto.alias("upto"), F.concat(so_far["texts"], F.array(own)).alias("texts"))

    whole = F.aggregate(
        _blocks(F.col("spans")),
        F.struct(F.lit(0).alias("upto"), F.array().cast("array<string>").alias("texts")),
        mask_block,
        lambda x: F.concat(F.array_join(x["texts"], ""), F.substring(text, x["upto"] + 1, F.length(text))),
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, whole).otherwise(text))
