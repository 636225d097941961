"""Toxicity of texts: a support vector machine over a gapped subsequence kernel.

Two strings are alike if they share many subsequences of four letters, gaps
allowed; the more letters a subsequence spans, the less it counts. An insult
with inserted characters ("st*u-pid"), repeated or dropped letters or a foreign
ending therefore stays close to the plain word. Characters other than letters
are dropped, digits that stand for letters are read as such, and letters that
are set apart ("i d i o t") are joined before they are compared.

The kernel is reduced to a few landmark strings (Nystroem features), on which a
linear machine is trained. Labels belong to documents, not words, so training
alternates: each toxic document is represented by its most toxic strings under
the current machine, and clean documents by their most toxic ones and some of
the others. A document's score comes from its highest-scoring strings, how many
it has and how long it is. Because
the kernel is a sum over subsequences, the trained machine is one table of
subsequence weights, small enough for every task, and texts are scored with a
few lookups for each letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dosewise.llm.tables import cut, give_back, in_slices, with_column
from dosewise.llm.words import hash_slices, text_buffers
from dosewise.sources import read_table

CLASSES = 40  # letter classes
SPAN = 6  # letters that a subsequence may span, gaps included
DECAY = 0.6
LANDMARKS = 192
TOXIC_FROM = 0.5  # probability from which a text counts as toxic
COST = 0.3  # of an example on the wrong side, for each document that has it
LEAN = 4  # times more often in toxic documents than in clean ones, for a string to stand for them
OTHERS = 8000  # strings of clean documents that training looks at besides their most toxic ones
SAMPLE = 2500  # labelled documents of either class to train on, at most
BLOCK_BYTES = 1 << 20
FEATURES = 1 << 11  # subsequences compared with all landmarks at a time
STEPS = [(i, j, k) for k in range(3, SPAN) for j in range(2, k) for i in range(1, j)]
CODES = CLASSES**4
BEGIN = CLASSES - 1  # stands before the first letter of a string

_CLASS = np.zeros(0x3000, np.uint8)
_CLASS[0xC0:0x2000] = 27 + np.arange(0xC0, 0x2000) % 12
_CLASS[[0xD7, 0xF7]] = 0
_CLASS[97:123] = np.arange(1, 27)
for _digit, _letter in zip("013457", "oieast"):
    _CLASS[ord(_digit)] = ord(_letter) - 96


@dataclass
class Strings:
    """The distinct strings of some documents, as runs of letter classes."""

    letters: np.ndarray  # all strings, one after the other
    ends: np.ndarray  # for each letter, where its string ends
    starts: np.ndarray  # where each string starts
    key: np.ndarray  # hash of each string
    doc: np.ndarray  # documents that have strings ...
    string: np.ndarray  # ... and which

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Subsequences by gap: where each starts, its code, its weight."""
        x = self.letters.astype(np.int32)
        for i, j, k in STEPS:
            at = np.flatnonzero(np.arange(len(x)) + k < self.ends)
            yield at, ((x[at] * CLASSES + x[at + i]) * CLASSES + x[at + j]) * CLASSES + x[at + k], DECAY ** (k + 1)

    def sizes(self) -> np.ndarray:
        """Length of each string's feature vector, taking its subsequences as distinct."""
        length = self.ends[self.starts] - self.starts
        total = sum(np.maximum(length - k, 0) * DECAY ** (2 * k + 2) for _, _, k in STEPS)
        return np.sqrt(np.maximum(total, 1e-9))

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each string's subsequences, over its size."""
        total = np.zeros(len(self.letters))
        for at, code, weight in self.subsequences():
            total[at] += weight * weights[code]
        return np.add.reduceat(total, self.starts) / self.sizes() if len(self.starts) else total


def cut_strings(column: pa.Array) -> Iterator[tuple[int, int, Strings]]:
    """Strings of lower-case texts, a block of documents at a time: first row, rows, strings."""
    data, bounds = text_buffers(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        until = min(rows, max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1))
        text = data[bounds[row] : bounds[until]]
        characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
        edges = characters[bounds[row : until + 1] - bounds[row]]
        points = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
        kind = _CLASS[np.minimum(points, len(_CLASS) - 1)]
        begins = np.zeros(len(points) + 1, bool)
        begins[edges] = True
        begins[1:] |= (points == 32) | ((points >= 9) & (points <= 13))
        at = np.flatnonzero(kind)
        token = np.cumsum(begins[:-1])[at]
        starts, ends = cut(token)
        if len(starts):  # numbers are no strings
            written = np.add.reduceat(points[at] > 57, starts) > 0
            at = at[np.repeat(written, ends - starts)]
            starts, ends = cut(token[np.repeat(written, ends - starts)])
        letters = kind[at]
        doc = np.searchsorted(edges, at[starts], "right") - 1
        apart = np.zeros(len(starts), bool)  # single letters after a single letter
        apart[1:] = (ends - starts == 1)[1:] & (ends - starts == 1)[:-1] & (doc[1:] == doc[:-1])
        starts, doc = starts[~apart], doc[~apart]
        ends = np.append(starts[1:], len(letters))
        hashes = hash_slices(letters.astype(np.uint64), starts, ends)
        key, first, string = np.unique(hashes, return_index=True, return_inverse=True)
        length = (ends - starts)[first] + 1
        to = np.cumsum(length) - length
        flat = letters[np.repeat(starts[first] - 1 - to, length) + np.arange(length.sum())]
        flat[to] = BEGIN
        ends = np.repeat((to + length).astype(np.int32), length)
        yield row, until - row, Strings(flat, ends, to, key, doc.astype(np.int32), string.astype(np.int32))
        row = until


@dataclass
class Machine:
    """Subsequence weights, and how the scores of a document's strings become a probability."""

    weights: np.ndarray
    fit: np.ndarray

    def evidence(self, column: pa.Array) -> np.ndarray:
        """For each text: its most toxic string's score, the sum of positive scores, the number of strings, 1."""
        found = [np.zeros((0, 4))]
        for _, rows, strings in cut_strings(column):
            top, total = np.zeros(rows), np.zeros(rows)
            if len(strings.string):
                score = np.maximum(strings.score(self.weights), 0)[strings.string]
                np.maximum.at(top, strings.doc, score)
                total = np.bincount(strings.doc, score * (score > 0.5), rows)
            found.append(
                np.stack([top, np.log1p(total), np.log1p(np.bincount(strings.doc, minlength=rows)), np.ones(rows)], 1)
            )
        return np.concatenate(found)

    def probability(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(column) @ self.fit, -30, 30)))


class _Landmarks:
    """Subsequences of the landmark strings: ``place`` of each code in the columns of ``table`` (0: none has it)."""

    def __init__(self, strings: Strings):
        owner = np.repeat(np.arange(len(strings.starts)), strings.ends[strings.starts] - strings.starts)
        parts = [(owner[at], code, np.full(len(at), weight)) for at, code, weight in strings.subsequences()]
        owners, codes, weights = (np.concatenate(x) for x in zip(*parts))
        self.codes = np.unique(codes)
        self.place = np.zeros(CODES, np.int32)
        self.place[self.codes] = np.arange(1, len(self.codes) + 1)
        self.table = np.zeros((len(strings.starts), len(self.codes) + 1))
        np.add.at(self.table, (owners, self.place[codes]), weights)
        self.table /= strings.sizes()[:, None]

    def features(self, strings: Strings) -> np.ndarray:
        """Kernel of each string with each landmark."""
        owner = np.repeat(np.arange(len(strings.starts)), strings.ends[strings.starts] - strings.starts)
        found = np.zeros((len(strings.starts), len(self.table)))
        for at, code, weight in strings.subsequences():
            column = self.place[code]
            hit = np.flatnonzero(column)
            for some in np.split(hit, range(FEATURES, len(hit), FEATURES)):
                np.add.at(found, owner[at[some]], weight * self.table[:, column[some]].T)
        found /= strings.sizes()[:, None]
        return found

    def weights(self, by_landmark: np.ndarray) -> np.ndarray:
        """One weight for each subsequence code."""
        total = np.zeros(CODES, np.float32)
        total[self.codes] = (by_landmark @ self.table)[1:]
        return total


def _separate(x: np.ndarray, y: np.ndarray, balance: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss (last weight: offset); ``balance`` is the cost of each example."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        active = y * (x @ w) < 1
        some, scale = x[active], balance[active]
        new = np.linalg.solve(ridge + some.T @ (some * scale[:, None]), some.T @ (scale * y[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 3) -> Machine:
    """Fit the machine to labelled texts in lower case (label 1: toxic)."""
    blocks = list(cut_strings(texts))
    give_back()
    toxic = np.asarray(labels) == 1
    if not toxic.any() or toxic.all():  # nothing to tell apart
        return Machine(np.zeros(CODES, np.float32), np.array([0, 0, 0, 5.0 if toxic.any() else -5.0]))
    keys = np.unique(np.concatenate([b.key for _, _, b in blocks]))
    # distinct strings of the sample, and who has them
    holders = np.unique(
        np.concatenate([np.searchsorted(keys, b.key)[b.string] * len(toxic) + b.doc + row for row, _, b in blocks])
    )
    string, doc = holders // len(toxic), holders % len(toxic)
    bad = np.bincount(string[toxic[doc]], minlength=len(keys))
    good = np.bincount(string[~toxic[doc]], minlength=len(keys))
    lean = np.log((bad + 0.5) / toxic.sum()) - np.log((good + 0.5) / (~toxic).sum())
    # strings that clean documents have as well are no insults, whatever they look like
    suspect = lean > np.log(LEAN)
    score = np.where(suspect, np.log(bad + 0.1), -9.0)

    def strings_of(which: np.ndarray) -> Strings:
        """The strings with these places in ``keys``, in that order."""
        letters, wanted = {}, keys[which]
        for _, _, b in blocks:
            if len(b.key):
                place = np.minimum(np.searchsorted(b.key, wanted), len(b.key) - 1)
                for i in np.flatnonzero(b.key[place] == wanted):
                    start = b.starts[place[i]]
                    letters.setdefault(i, b.letters[start : b.ends[start]])
        length = np.array([len(letters[i]) for i in range(len(which))])
        starts, none = np.cumsum(length) - length, np.zeros(0, np.int64)
        return Strings(
            np.concatenate([letters[i] for i in range(len(which))]),
            np.repeat(starts + length, length),
            starts,
            wanted,
            none,
            none,
        )

    rng = np.random.default_rng(7)

    def witnesses(of: np.ndarray, score: np.ndarray) -> np.ndarray:
        """The three highest-scoring strings of each document in ``of``."""
        order = np.lexsort((-score[string], doc))
        starts, ends = cut(doc[order])
        top = order[np.arange(len(order)) - np.repeat(starts, ends - starts) < 3]
        return string[top[of[doc[top]]]]

    clean = np.flatnonzero(good > 0)
    for turn in range(rounds):
        give_back()
        positive, times = np.unique(witnesses(toxic, np.where(suspect, score, score - 99)), return_counts=True)
        positive, times = positive[suspect[positive]], times[suspect[positive]]
        if not len(positive):
            return Machine(np.zeros(CODES, np.float32), np.array([0, 0, 0, np.log(toxic.mean() / (1 - toxic.mean()))]))
        if turn == 0:
            ranked = positive[np.argsort(-times, kind="stable")]
            marks = np.concatenate(
                [ranked[: LANDMARKS * 2 // 3], rng.choice(clean, min(len(clean), LANDMARKS // 3), replace=False)]
            )
            landmarks = _Landmarks(strings_of(np.unique(marks)))
            values, vectors = np.linalg.eigh(landmarks.table @ landmarks.table.T)
            root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        hard = np.unique(witnesses(~toxic, score))
        # a string that both kinds of documents have is an example of both, as often as each has it
        negative = np.unique(
            np.concatenate(
                [hard, positive[good[positive] > 0], rng.choice(clean, min(len(clean), OTHERS), replace=False)]
            )
        )
        x = np.vstack([landmarks.features(strings_of(some)) @ root for some in (positive, negative)])
        w = _separate(
            x,
            np.concatenate([np.ones(len(positive)), -np.ones(len(negative))]),
            COST * np.concatenate([bad[positive], good[negative]]),
        )
        weights = landmarks.weights(root @ w[:-1])
        score = np.full(len(keys), -9.0)
        for _, _, b in blocks:
            score[np.searchsorted(keys, b.key)] = b.score(weights)

    del blocks, keys, string, doc, score, x
    give_back()
    x = Machine(weights, np.zeros(4)).evidence(texts)
    fit = np.zeros(4)
    for _ in range(50):  # logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), x.T @ (toxic - p) - 0.1 * fit)
        fit = fit + step
        if np.abs(step).max() < 1e-6:
            break
    return Machine(weights, fit)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` labelled documents of each class (``text``, ``label``), picked by a hash of their id.

    ``labels`` has ``doc_id`` and a 0/1 column named ``label``; rows where
    either is null are left out.
    """
    labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")
    ).where("doc_id is not null").distinct()
    picked = [labels.where(F.col("label") == i).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for i in (0, 1)]
    ids = F.broadcast(picked[0].union(picked[1]))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).join(ids, "doc_id").orderBy("doc_id").select("text", "label")


def train_on(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Machine:
    """Fit the machine to at most ``size`` documents of each class of ``labels`` (``doc_id``, ``toxic``)."""
    sample = labelled_sample(
        docs.withColumn("text", F.lower(F.col("text").cast("string"))), labels, "toxic", size
    ).toArrow()
    machine = train(sample["text"], sample["label"].to_numpy())
    del sample
    give_back()
    return machine


def scored(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that ``text`` is toxic.

    Null and empty texts get the value of a text without strings. A column
    ``toxicity`` of ``docs`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)
    docs = docs.drop("toxicity")
    schema = with_column(docs, "toxicity", DoubleType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            *columns, low = batch.columns
            yield pa.record_batch([*columns, pa.array(sent.value.probability(low))], names=schema.names)

    return docs.select("*", F.lower(F.col("text").cast("string")).alias("lower_case_text")).mapInArrow(run, schema)


def held_out(doc_id: Column | str) -> Column:
    """A fifth of all documents, by checksum of the id, whose labels are not learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    found = scored(docs.select("doc_id", "text"), train_on(docs, labels.where(~held_out("doc_id"))))
    return found.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
