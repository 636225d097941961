"""Rank documents for text queries, term at a time with limited accumulators.

One pass over the texts turns each slice of documents into postings of the terms
that some query has. A second one ranks the slices: for each query, the postings
of its terms are read from the rarest term to the commonest, adding to one
accumulator for each document. As soon as the terms still to come could not lift
a new document to the k-th best score so far, no more accumulators are created;
those that exist are still updated to their exact scores. A task carries the k-th
best score from slice to slice, so later slices need few accumulators. Only k
documents for each query and task are shuffled.

Scores are BM25-like and integer: a term has weight w = floor(1000 * ln((2N + 2) /
(2df + 1))) and gives w * (10**9 * tf div (1000 * tf + 8 * m)), where m = 10 + 90 *
n * N div L grows with the length n of the document. N is the number of documents
with a term, L their total length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.llm.tables import in_slices, settled, texts_of
from dosewise.llm.word_arrays import TERMS, words_of
from dosewise.sources import read_table

TOP = 10
BLOCK_BYTES = 16 << 20  # query texts that are searched for together
POSTINGS_DDL = "ids binary, sizes binary, terms binary, docs binary, counts binary"
HITS_DDL = "query int, doc_id long, score long"


def _postings(vocabulary):
    """One row of packed arrays for each slice of documents: their ids and lengths, and postings by term and document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in in_slices(batches):
            words, bounds = words_of(batch.column(1), TERMS)
            sizes = np.diff(bounds)
            term = pc.index_in(words, value_set=known)
            doc = np.repeat(np.arange(len(sizes)), sizes)[term.is_valid().to_numpy(zero_copy_only=False)]
            term = term.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
            pairs, counts = np.unique(term * len(sizes) + doc, return_counts=True)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            columns = (
                ids.astype(np.int64),
                sizes.astype(np.int64),
                *(x.astype(np.int32) for x in (pairs // max(1, len(sizes)), pairs % max(1, len(sizes)), counts)),
            )
            yield pa.record_batch(
                [pa.array([c.tobytes()], pa.binary()) for c in columns],
                names=["ids", "sizes", "terms", "docs", "counts"],
            )

    return run


def _arrays(batches: Iterator[pa.RecordBatch]):
    kinds = (np.int64, np.int64, np.int32, np.int32, np.int32)
    for batch in batches:
        for i in range(batch.num_rows):
            yield [np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in enumerate(kinds)]


def _frequencies(terms: int):
    """Per task: documents with each term; under -1 all documents with terms, under -2 their total length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, length = np.zeros(terms, np.int64), 0, 0
        for _, sizes, term, _, _ in _arrays(batches):
            found += np.bincount(term, minlength=terms)
            documents += int((sizes > 0).sum())
            length += int(sizes.sum())
        some = np.flatnonzero(found)
        yield pa.record_batch(
            [pa.array(np.append(some, [-1, -2])), pa.array(np.append(found[some], [documents, length]))],
            names=["term", "n"],
        )

    return run


class Ranking:
    """The best documents so far for each query, over the slices of a task."""

    def __init__(self, queries: list[np.ndarray], frequency: np.ndarray, documents: int, length: int, top: int):
        self.documents, self.length, self.top = documents, length, top
        ratio = [(2 * documents + 2) / (2 * int(n) + 1) for n in frequency]
        self.weight = np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)
        self.queries = [q[np.argsort(frequency[q], kind="stable")] for q in queries]  # rarest terms first
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, doc: np.ndarray, count: np.ndarray) -> None:
        if not len(term):
            return
        norm = 10 + 90 * sizes[doc] * self.documents // self.length
        count = count.astype(np.int64)
        gain = self.weight[term] * (10**9 * count // (1000 * count + 8 * norm))
        present = np.flatnonzero(np.diff(term, prepend=-1))
        bounds = np.append(present, len(term))
        most = np.maximum.reduceat(gain, present)
        place = np.full(len(self.weight), -1)
        place[term[present]] = np.arange(len(present))
        for number, query in enumerate(self.queries):
            found = place[query]
            found = found[found >= 0]
            if len(found):
                self._rank(number, found, bounds, most, doc, gain, ids)

    def _rank(self, number, found, bounds, most, doc, gain, ids) -> None:
        scores, best_ids = self.best[number]
        least = int(scores[-1]) if len(scores) == self.top else 0  # no document below it can count any more
        to_come = np.cumsum(most[found][::-1])[::-1]
        score = np.zeros(len(ids), np.int64)
        held = np.zeros(len(ids), bool)
        closed = False
        for at, bound in zip(found.tolist(), to_come.tolist()):
            docs, gains = doc[bounds[at] : bounds[at + 1]], gain[bounds[at] : bounds[at + 1]]
            if not closed:
                if held.sum() >= self.top:
                    least = max(least, int(np.partition(score[held], -self.top)[-self.top]))
                closed = bound < least
            if closed:
                docs, gains = docs[held[docs]], gains[held[docs]]
            else:
                held[docs] = True
            score[docs] += gains
        some = np.flatnonzero(score >= max(least, 1))
        scores, best_ids = np.concatenate([scores, score[some]]), np.concatenate([best_ids, ids[some]])
        order = np.lexsort((best_ids, -scores))[: self.top]
        self.best[number] = scores[order], best_ids[order]


def _rank(sent, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*sent.value, top)
        for slice_of_documents in _arrays(batches):
            ranking.add(*slice_of_documents)
        number = np.repeat(np.arange(len(ranking.best)), [len(ids) for _, ids in ranking.best]).astype(np.int32)
        scores, ids = (np.concatenate([b[i] for b in ranking.best]) for i in (0, 1))
        yield pa.record_batch([pa.array(number), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return run


def _search_block(texts: DataFrame, items: pa.Table, top: int) -> DataFrame:
    spark = texts.sparkSession
    words, bounds = words_of(items["text"], TERMS)
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    queries = [np.unique(code[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    terms = len(coded.dictionary)

    postings = texts.mapInArrow(_postings(spark.sparkContext.broadcast(coded.dictionary)), POSTINGS_DDL)
    postings = settled(postings)
    counted = postings.mapInArrow(_frequencies(terms), "term long, n long").groupBy("term").agg(F.sum("n"))
    counted = {term: n for term, n in counted.collect()}  # a row for each term of the queries
    frequency = np.array([counted.get(i, 0) for i in range(terms)], np.int64)
    sent = spark.sparkContext.broadcast((queries, frequency, counted.get(-1, 0), counted.get(-2, 0)))

    hits = postings.mapInArrow(_rank(sent, top), HITS_DDL)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = pa.table({"query": pa.array(range(len(queries)), pa.int32()), "item_id": items["item_id"]})
    return hits.join(F.broadcast(spark.createDataFrame(names)), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (rows without one are left out, repeated ones are
    ranked one by one) and ``text``, ``items`` has ``item_id`` and ``text``;
    further columns are ignored. Items with equal ids are one item with the terms
    of all. Items without an id or without terms, and documents with score 0, have
    no result. Equal scores rank by ``doc_id``.

    The items are the queries: they are searched in blocks of bounded size, each
    with a pass over all documents.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("item_id is not null")
    items = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow()
        found.append(_search_block(texts_of(docs), block, top))
    return reduce(DataFrame.union, found)


def corpus_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
