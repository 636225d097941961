"""Quality of texts by regularised quadratic discriminant analysis of document statistics.

Each text becomes a few transformed statistics (length, repetition, kinds of
characters, line shape). Good and poor texts are each modelled as a normal
distribution over them; the covariances are shrunk towards the common one and
towards a multiple of the identity, so rare or constant statistics cannot make
them singular. The score is the probability of the good class, from the
difference of the two log densities: Mahalanobis distances, computed with the
Cholesky factors that the model keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.tables import in_slices, settled, texts_of
from dosewise.llm.toxicity import held_out
from dosewise.llm.words import text_buffers, word_blocks
from dosewise.sources import read_table

TO_COMMON = 0.1  # share of the common covariance in each class's own
TO_ROUND = 0.02  # share of the identity, scaled to the mean variance
GOOD_FROM = 0.3  # score from which a text counts as good

STATISTICS = [
    "words",
    "distinct_words",
    "word_length",
    "repeats",
    "line_length",
    "symbols",
    "digits",
    "capitals",
    "stops",
    "commas",
]


def _kinds() -> np.ndarray:
    """For each byte value, which characters it counts as (columns: symbol, digit, capital, stop, comma, newline)."""
    table = np.zeros((256, 6), np.uint8)
    for value in range(33, 127):
        c = chr(value)
        table[value] = [
            not c.isalnum() and c not in ".,;:!?'\"-()", c.isdigit(), c.isupper(), c in ".!?", c == ",", False
        ]
    table[10, 5] = 1
    return table


_KINDS = _kinds()


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; null as empty."""
    data, bounds = text_buffers(column)
    found = [np.zeros((0, len(STATISTICS)))]
    for block in word_blocks(column, lower=True):
        edges = bounds[block.first : block.first + len(block) + 1]
        text, edges = data[edges[0] : edges[-1]], edges - edges[0]
        counts = []
        for kind in range(_KINDS.shape[1]):
            running = np.concatenate([[0], np.cumsum(_KINDS[:, kind][text], dtype=np.int64)])
            counts.append(np.diff(running[edges]))
        symbols, digits, capitals, stops, commas, lines = counts
        words, size = np.diff(block.offsets), np.maximum(np.diff(edges), 1)
        doc = np.repeat(np.arange(len(block)), words)
        order = np.lexsort((block.hashes, doc))
        new = np.ones(len(order), bool)
        new[1:] = (block.hashes[order][1:] != block.hashes[order][:-1]) | (doc[1:] != doc[:-1])
        again = np.zeros(len(order), bool)
        again[1:] = (block.hashes[1:] == block.hashes[:-1]) & (doc[1:] == doc[:-1])
        distinct, repeats = (np.bincount(doc, x, len(block)) for x in (new, again))
        share = [np.sqrt(x / size) for x in (symbols, digits, capitals, stops, commas)]
        found.append(
            np.stack(
                [
                    np.log1p(words),
                    np.log1p(distinct),
                    np.log(size / np.maximum(words, 1)),
                    np.sqrt(repeats / np.maximum(words, 1)),
                    np.log1p(words / (lines + 1)),
                    *share,
                ],
                1,
            )
        )
    return np.concatenate(found)


@dataclass
class Densities:
    """Mean, inverse Cholesky factor and constant of each class (poor, good)."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        poor, good = (
            c - 0.5 * np.square((rows - m) @ f.T).sum(axis=1) for m, f, c in zip(
                self.means, self.factors, self.constants
            )
        )
        return 1 / (1 + np.exp(np.clip(poor - good, -50, 50)))


def densities(count: np.ndarray, total: np.ndarray, products: np.ndarray) -> Densities:
    """Model from each class's row count, sums and sums of products. A class without rows gets the common shape."""
    n = np.maximum(count, 1e-9)
    means = total / n[:, None]
    scatter = products - n[:, None, None] * means[:, :, None] * means[:, None, :]
    common = scatter.sum(axis=0) / max(count.sum(), 1)
    common += 1e-6 * np.eye(len(common))
    found = Densities([], [], [])
    for i in range(2):
        own = scatter[i] / n[i] if count[i] > 1 else common
        shape = (1 - TO_COMMON) * own + TO_COMMON * common
        shape = (1 - TO_ROUND) * shape + TO_ROUND * np.trace(shape) / len(shape) * np.eye(len(shape))
        factor = np.linalg.cholesky(shape)
        found.means.append(means[i])
        found.factors.append(np.linalg.inv(factor))
        found.constants.append(float(np.log((count[i] + 0.5) / (count.sum() + 1)) - np.log(np.diag(factor)).sum()))
    return found


def measured(docs: DataFrame) -> DataFrame:
    """Statistics of every text: ``doc_id`` and ``x``, an array in the order of ``STATISTICS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = statistics(batch.column(1))
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.record_batch(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], names=["doc_id", "x"]
            )

    texts = texts_of(docs)
    return texts.mapInArrow(run, "doc_id long, x array<double>")


def fit(rows: DataFrame, labels: DataFrame) -> Densities:
    """Model from the measured ``rows`` whose ``quality`` (0 or 1) is in ``labels``; all of them count."""
    size = len(STATISTICS)
    labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")
    ).where("doc_id is not null and quality in (0, 1)").distinct()
    # [1, x] times itself holds the count, the sums and the products
    x = F.concat(F.array(F.lit(1.0)), F.col("x"))
    products = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
    sums = rows.join(labels, "doc_id").select(
        "quality", F.posexplode(products).alias("at", "value")
    ).groupBy("quality", "at").agg(F.sum("value").alias("value"))
    moments = np.zeros((2, (size + 1) ** 2))
    for row in sums.collect():  # a few hundred rows, whatever the input
        moments[row["quality"], row["at"]] = row["value"]
    moments = moments.reshape(2, size + 1, size + 1)
    return densities(moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:])


def score_texts(rows: DataFrame, model: Densities) -> DataFrame:
    """Probability that each measured text is good: ``doc_id``, ``score``."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.record_batch(
                [batch.column(0), pa.array(sent.value.score(x) if len(x) else np.zeros(0))], names=["doc_id", "score"]
            )

    return rows.mapInArrow(run, "doc_id long, score double")


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    rows = settled(measured(docs))
    scored = score_texts(rows, fit(rows, labels.where(~held_out("doc_id"))))
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
