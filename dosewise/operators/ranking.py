"""Deterministic ranking operators: top-k, per-group ranks and most-frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordering(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


# Above this many input files the final top-k merge is split in two levels.
TWO_LEVEL_TOP_K_FILES = 4096


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, spread: int | None = None) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Give an order that covers every output column so the cut is deterministic.
    Spark plans sort + limit as ``TakeOrderedAndProject``: each task keeps its
    own best ``k`` and one task merges them, so ``k`` rows per input task
    reach that one task. With very many input files (more than
    ``TWO_LEVEL_TOP_K_FILES``; listing them runs no job), or when ``spread``
    is given, the merge is done in two levels: input tasks are dealt into
    ``spread`` groups, each group keeps its best ``k`` (a ``row_number``
    limit that Spark also applies map-side), and the final merge sees
    ``spread * k`` rows.
    """
    ordering = _ordering(order)
    if spread is None:
        files = len(df.inputFiles())
        spread = int(files**0.5) if files > TWO_LEVEL_TOP_K_FILES else 0
    if spread and spread > 1:
        group = F.pmod(F.spark_partition_id(), F.lit(spread))
        w = Window.partitionBy("_topk_group").orderBy(*ordering)
        df = (
            df.withColumn("_topk_group", group)
            .withColumn("_topk_rank", F.row_number().over(w))
            .filter(F.col("_topk_rank") <= k)
            .drop("_topk_group", "_topk_rank")
        )
    return df.orderBy(*ordering).limit(k)


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Number the rows of each partition 1, 2, 3 ... by ``order`` (ties broken by ``order`` itself)."""
    w = Window.partitionBy(*partition).orderBy(*_ordering(order))
    return df.withColumn(name, F.row_number().over(w))


def most_frequent(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    count_name: str = "rows",
) -> DataFrame:
    """Per group, the value with the most rows and its row count.

    NULL counts as a value. Ties go to the smallest value, NULL last. Rows are
    first counted per (group, value) with a partial aggregate, so a hot group
    costs one small row per distinct value rather than its raw rows.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias(count_name))
    ranked = rank_within(
        counts, group, [F.col(count_name).desc(), F.col(value).asc_nulls_last()], "_rank"
    )
    return ranked.filter("_rank = 1").drop("_rank")


def pair_rankings(
    left: DataFrame,
    right: DataFrame,
    on: str,
    score: Column,
) -> DataFrame:
    """Pair two bounded rankings on ``on``, drop duplicate pairs and sort by ``score`` descending.

    Both inputs must be bounded (top-k lists), so the join result is at most
    ``len(left) * len(right)`` rows; NULL keys never pair.
    """
    return left.join(right, on=on, how="inner").distinct().orderBy(score.desc_nulls_last())
