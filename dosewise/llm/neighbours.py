"""Nearest neighbours by cosine, found through binary codes in a multi-index.

A rotation learned from a sample turns vectors into 64-bit codes whose Hamming
distance follows the angle. Codes are cut into substrings and indexed by each.
If two codes differ in at most ``radius`` bits, then by the pigeonhole principle
they differ in few bits of at least one substring; so looking at the buckets
within a small distance of each of the query's substrings retrieves every code
within the radius. Those vectors are ranked by their exact cosine.

All vectors are indexed, each partition by itself, and keep only their best few
for each query. Queries are sent to the partitions in blocks of bounded size.
The radius comes from the sample: it holds nearly all true neighbours there. A
query that finds too few within it is searched again without a limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dosewise.llm.tables import settled
from dosewise.sources import read_table

NEAREST = 5
SAMPLE = 8000  # vectors that the rotation and the radius are learned from
HELD = 0.98  # share of the sample's true neighbours within the radius
PART_BITS = 16
QUERIES = 20_000  # sent at a time


@dataclass
class Codes:
    """Centre, rotation and search radius."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, x: np.ndarray) -> np.ndarray:
        """Codes of unit vectors, one row of 16-bit substrings each."""
        bits = (x - self.centre) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def learn(x: np.ndarray, rounds: int = 30) -> Codes:
    """Rotate the principal directions of unit vectors so that their signs lose least (iterative quantisation)."""
    rng = np.random.default_rng(11)
    centre = x.mean(axis=0)
    bits = -(-min(64, x.shape[1]) // PART_BITS) * PART_BITS
    _, directions = np.linalg.eigh((x - centre).T @ (x - centre))
    directions = directions[:, ::-1][:, :bits]
    if directions.shape[1] < bits:  # fewer dimensions than bits: add random mixtures
        directions = np.hstack(
            [directions, directions @ rng.normal(size=(directions.shape[1], bits - directions.shape[1]))]
        )
    flat = (x - centre) @ directions
    rotation = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(flat @ rotation).T @ flat)
        rotation = (u @ v).T
    codes = Codes(centre, directions @ rotation, bits)
    code = codes.of(x)
    some = np.arange(min(len(x), 500))
    near = x[some] @ x.T
    near[some, some] = -2
    best = np.argsort(-near, axis=1)[:, :NEAREST]
    apart = np.bitwise_count(code[some][:, None, :] ^ code[best]).sum(axis=2)
    codes.radius = int(np.quantile(apart, HELD, method="higher")) if len(x) > NEAREST else bits
    return codes


def _search(queries, codes, nearest: int, whole: bool):
    """Best vectors of a partition for each query."""

    def within(code: np.ndarray, buckets: list, order: list, query: np.ndarray) -> np.ndarray:
        """Rows whose code is within the radius."""
        limit = codes.value.radius
        if whole:
            return np.arange(len(code))
        # distances of at most these in one substring add up to the radius
        share, more = divmod(limit + 1, len(query))
        found = []
        for i, (values, starts, ends) in enumerate(buckets):
            hit = np.flatnonzero(np.bitwise_count(values ^ query[i]) < share + (i < more))
            length = ends[hit] - starts[hit]
            to = np.cumsum(length) - length
            found.append(order[i][np.repeat(starts[hit] - to, length) + np.arange(length.sum())])
        rows = np.unique(np.concatenate(found))
        return rows[np.bitwise_count(code[rows] ^ query).sum(axis=1) <= limit]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = queries.value
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        asked = codes.value.of(vectors / lengths[:, None])
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(own), -1)
            norm = np.sqrt((x * x).sum(axis=1))
            code = codes.value.of(x / norm[:, None])
            buckets, order = [], []
            for i in range(code.shape[1]):
                by = np.argsort(code[:, i], kind="stable")
                values, starts = np.unique(code[by, i], return_index=True)
                buckets.append((values, starts, np.append(starts[1:], len(by))))
                order.append(by)
            for q, query in enumerate(asked):
                rows = within(code, buckets, order, query)
                rows = rows[own[rows] != ids[q]]
                score = (x[rows] * vectors[q]).sum(axis=1) / (norm[rows] * lengths[q])
                score, found = np.concatenate([best[q][0], score]), np.concatenate([best[q][1], own[rows]])
                if len(score) > 4 * nearest:  # all that can still be among the first, ties included
                    some = score >= np.partition(score, -nearest)[-nearest]
                    score, found = score[some], found[some]
                top = np.lexsort((found, -score))[:nearest]
                best[q] = score[top], found[top]
        count = [len(s) for s, _ in best]
        if sum(count):
            yield pa.record_batch(
                [
                    pa.array(np.repeat(ids, count)),
                    pa.array(np.concatenate([i for _, i in best])),
                    pa.array(np.concatenate([s for s, _ in best])),
                ],
                names=["query_id", "vec_id", "score"],
            )

    return run


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and no component null or infinite."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return fine & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, asked: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other vectors of every vector for which ``asked`` is true.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``. Vectors that are null,
    zero or have null or non-finite components take no part, nor do those of
    another length than most. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score`` (cosine); equal scores go to the smaller id.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(asked, F.lit(False)).alias("asked"),
    )
    usual = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == usual["size"])

    def rows(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = df.select("vec_id", "embedding").toArrow()
        return table["vec_id"].to_numpy(), table["embedding"].combine_chunks().flatten().to_numpy().reshape(
            table.num_rows, -1
        )

    _, sample = rows(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE))
    codes = spark.sparkContext.broadcast(learn(sample / np.linalg.norm(sample, axis=1)[:, None]))

    def search(some: DataFrame, whole: bool) -> DataFrame:
        """Search in blocks of queries."""
        blocks = 1 + some.count() // QUERIES
        found = None
        for i in range(blocks):
            sent = spark.sparkContext.broadcast(rows(some.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)))
            part = vectors.select("vec_id", "embedding").mapInArrow(
                _search(sent, codes, nearest, whole), "query_id long, vec_id long, score double"
            )
            found = part if found is None else found.union(part)
        first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return settled(
            found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= nearest).select(
                "query_id", "rank", "vec_id", "score"
            )
        )

    queries = vectors.where("asked")
    found = search(queries, whole=False)
    enough = found.where(F.col("rank") == nearest).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    return found.join(enough.toDF("query_id"), "query_id", "left_semi").union(search(short, whole=True))


def corpus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
