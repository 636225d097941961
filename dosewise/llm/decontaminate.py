"""Find benchmark items that leaked into documents, also when the copy was edited.

Each item is cut into seeds of three words. Wherever a document has a seed, frequent
or rare, the passage around it is compared with the item: the Smith-Waterman score of
the word sequences, as a share of the score of a full copy. Passages that have too few
of the item's words to reach the least similarity in any order are not aligned. Case
and ASCII punctuation do not matter.

The items are searched in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.tables import cut, in_slices, texts_of
from dosewise.llm.words import Block, word_blocks
from dosewise.sources import read_table

SEED_WORDS = 3
LEAST_SIMILARITY = 0.5
BLOCK_BYTES = 16 << 20  # item texts searched at a time
PASSAGE_WORDS = 1 << 20  # words of passages compared at a time
MATCH, OTHER, GAP = 2, -1, -1  # alignment scores of an equal word, another word, a missing word


class _Items:
    """Word hashes of some items, how often each has a word, and where their seeds are."""

    def __init__(self, texts: pa.Array):
        words, seeds, owners, places = [], [], [], []
        for block in word_blocks(texts, lower=True, punctuation=False):
            seed, item, at = block.windows(SEED_WORDS)
            words += np.split(block.hashes, block.offsets[1:-1])
            seeds.append(seed)
            owners.append(item + block.first)
            places.append(at)
        seed, owner, at = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (seeds, owners, places))
        order = np.argsort(seed, kind="stable")
        self.words = words
        self.owner, self.at = owner[order], at[order]
        self.starts, self.ends = cut(seed[order])
        self.known = seed[order][self.starts].astype(np.uint64)
        self.length = np.array([len(w) for w in words], np.int64)
        self.slack = self.length // 2 + 2  # words of a passage before and after the places where a copy can begin
        self.width = 2 * self.length + 2 * self.slack
        every = np.concatenate([np.zeros(0, np.uint64), *words])
        self.vocabulary, word = np.unique(every, return_inverse=True)
        item = np.repeat(np.arange(len(words)), self.length)
        self.has, self.times = np.unique(item * len(self.vocabulary) + word, return_counts=True)

    def passages(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Passages that share a seed with an item, some at a time: item, document (in the block), first word.

        Passages begin in steps of the item's length, so that seeds of one copy share them.
        """
        window, doc, at = block.windows(SEED_WORDS)
        seed = np.minimum(np.searchsorted(self.known, window), len(self.known) - 1)
        hit = self.known[seed] == window
        seed, doc, at = seed[hit], doc[hit], at[hit]
        size = np.concatenate([[0], np.cumsum(self.width[self.owner])])
        size = size[self.ends[seed]] - size[self.starts[seed]]
        for a, b in zip(*cut(np.cumsum(size) // PASSAGE_WORDS)):
            first, count = self.starts[seed[a:b]], (self.ends - self.starts)[seed[a:b]]
            place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            item = self.owner[place]
            step = (np.repeat(at[a:b], count) - self.at[place]) // self.length[item]
            item, of, step = np.unique(np.stack([item, np.repeat(doc[a:b], count), step]), axis=1)
            yield item, of, step * self.length[item] - self.slack[item]

    def words_shared(self, item: np.ndarray, words: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How many words each item has in common with its passage, in any order; ``row`` is the passage of a word."""
        size = len(self.vocabulary)
        word = np.minimum(np.searchsorted(self.vocabulary, words), size - 1)
        known = self.vocabulary[word] == words
        key, times = np.unique(row[known] * size + word[known], return_counts=True)
        row, wanted = key // size, item[key // size] * size + key % size
        place = np.minimum(np.searchsorted(self.has, wanted), len(self.has) - 1)
        both = np.where(self.has[place] == wanted, np.minimum(times, self.times[place]), 0)
        return np.bincount(row, both, len(item))


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of ``item`` with each row of ``passages``, and the column where it ends."""
    columns = np.arange(passages.shape[1] + 1)
    above = np.zeros((len(passages), len(columns)), np.int64)
    best, end = np.zeros(len(passages), np.int64), np.zeros(len(passages), np.int64)
    for word in item:
        score = np.maximum(above + GAP, 0)
        score[:, 1:] = np.maximum(score[:, 1:], above[:, :-1] + np.where(passages == word, MATCH, OTHER))
        # a gap in the item carries a score to the right, one GAP a column
        score = np.maximum.accumulate(score - GAP * columns, axis=1) + GAP * columns
        at = score.argmax(axis=1)
        top = score[np.arange(len(score)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
        above = score
    return best, end


def _aligned(items, least: float):
    """The best alignment of each document with each item that it shares a seed with, if it is good enough."""

    def best_in(block: Block) -> dict[tuple[int, int], tuple[float, int]]:
        known, best = items.value, {}
        for item, doc, start in known.passages(block):
            width = known.width[item]
            row = np.repeat(np.arange(len(item)), width)
            at = np.arange(len(row)) - np.repeat(np.cumsum(width) - width - start, width)
            at += block.offsets[doc][row]
            inside = (at >= block.offsets[doc][row]) & (at < block.offsets[doc + 1][row])
            words = np.zeros(len(row), np.uint64)
            words[inside] = block.hashes[at[inside]]
            enough = known.words_shared(item, words[inside], row[inside]) >= least * known.length[item]
            words, item, doc, start = words[enough[row]], item[enough], doc[enough], start[enough]
            upto = 0
            for a, b in zip(*cut(item)):
                own = known.words[item[a]]
                passages = words[upto : upto + (b - a) * known.width[item[a]]].reshape(b - a, -1)
                upto += passages.size
                score, end = align(own, passages)
                for i in np.flatnonzero(score >= least * MATCH * len(own)):
                    found = score[i] / (MATCH * len(own)), -(start[a + i] + end[i])
                    pair = doc[a + i], item[a]
                    best[pair] = max(found, best.get(pair, found))
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column(1), lower=False, punctuation=False):
                found = [
                    (ids[block.first + doc], item, similarity, -end)
                    for (doc, item), (similarity, end) in best_in(block).items()
                ]
                columns = list(zip(*found)) or [[]] * 4
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    names=["doc_id", "item", "similarity", "ends_at"],
                )

    return run


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``similarity``, ``ends_at``.

    ``docs`` has ``doc_id`` (unique) and ``text``, ``benchmark`` has ``item_id``
    and ``text``; further columns are ignored, rows without an id are left out.
    ``similarity`` is the alignment score as a share of a full copy's, ``least``
    or more; ``ends_at`` is the word after the best alignment, the first of equal ones. Items of fewer
    than three words cannot be told from chance and are not searched. Items that
    are repeated under several ids are all reported.
    """
    spark = docs.sparkSession
    docs = texts_of(docs).withColumn("text", F.lower("text"))
    benchmark = benchmark.select(
        "item_id", F.lower(F.col("text").cast("string")).alias("text")
    ).where("item_id is not null and text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = [
        _leaked(
            spark, docs, benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), least
        ) for i in range(blocks)
    ]
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole


def _leaked(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    table = benchmark.toArrow()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    block = _Items(texts)
    names = spark.createDataFrame(
        pa.table({"item": pa.array(range(len(texts)), pa.int64()), "item_id": table["item_id"]})
    )
    if not len(block.known):
        return docs.limit(0).select("doc_id").join(names, F.lit(False)).select(
            "doc_id", "item_id", F.lit(0.0).alias("similarity"), F.lit(0).cast("long").alias("ends_at")
        )
    items = spark.sparkContext.broadcast(block)
    found = docs.mapInArrow(_aligned(items, least), "doc_id long, item long, similarity double, ends_at long")
    return found.join(F.broadcast(names), "item").select("doc_id", "item_id", "similarity", "ends_at")


def corpus_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, whole or edited."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
