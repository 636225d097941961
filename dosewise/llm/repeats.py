"""Remove passages that repeat an earlier document, by relative Lempel-Ziv parsing.

Every document is factored against all documents with a smaller id. The index
holds each window of ``size`` words of the corpus, with the earliest document
and position where it starts (its reference). Going through a document, a
factor starts at the first indexed window and grows while the following words
continue the same reference passage; where that reference ends, the windows
over the boundary are looked up again, so no repeated window is missed there.
Factors are at least ``size`` words long and become duplicate spans; spans that
touch are merged.

The index is dealt out by window hash. Before that, each task keeps only the
entries of the earliest document that it has seen for a window, so a passage
that a third of the corpus repeats reaches its index part once per task and not
once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.tables import broadcast_if_small, cut, in_slices, pack, parts_of, settled, texts_of, unpack
from dosewise.llm.words import word_blocks
from dosewise.sources import read_table

WINDOW_WORDS = 13
INDEX_ROWS = 1 << 19  # windows that a task gathers before it sends them on

PACKED = pa.schema(
    [
        ("part", pa.int64()),
        ("hash", pa.binary()),
        ("doc", pa.binary()),
        ("at", pa.binary()),
        ("windows", pa.binary()),
        ("ref", pa.binary()),
        ("ref_at", pa.binary()),
    ]
)
PACKED_DDL = "part long, hash binary, doc binary, at binary, windows binary, ref binary, ref_at binary"
FOUND = pa.schema([(name, pa.int64()) for name in ("doc_id", "at", "windows", "ref", "ref_at")])
FOUND_DDL = "doc_id long, at long, windows long, ref long, ref_at long"
FACTORS_DDL = "doc_id long, starts array<int>, ends array<int>, refs array<long>"


def _rows(part: np.ndarray, hashes, doc, at, windows=None, ref=None, ref_at=None) -> pa.RecordBatch | None:
    """One packed row for each part."""
    if not len(part):
        return None
    order = np.argsort(part, kind="stable")
    starts, ends = cut(part[order])
    columns = [part[order][starts]]
    for values in (hashes, doc, at, windows, ref, ref_at):
        if values is None:
            columns.append([None] * len(starts))
        else:
            values = values[order]
            columns.append([pack(values[a:b]) for a, b in zip(starts, ends)])
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, PACKED.types)], schema=PACKED)


def _earliest(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray):
    """Split entries into those of each window's earliest document, and repeats with their reference.

    Returns a mask of the first kind and, for the rest, their indexes and the
    indexes of their references.
    """
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    shared = np.zeros(len(order), bool)
    shared[1:] = same
    shared[:-1] |= same
    some = order[shared]
    some = some[np.lexsort((at[some], doc[some], hashes[some]))]
    starts, ends = cut(hashes[some])
    head = np.repeat(some[starts], ends - starts) if len(starts) else some
    repeat = doc[some] != doc[head]
    keep = np.ones(len(hashes), bool)
    keep[some[repeat]] = False
    return keep, some[repeat], head[repeat]


def _joined(doc, at, windows, ref, ref_at):
    """Join neighbouring windows whose references are neighbours too; rows come in order of document and position."""
    if not len(doc):
        return doc, at, windows, ref, ref_at
    goes_on = (doc[1:] == doc[:-1]) & (ref[1:] == ref[:-1])
    goes_on &= (at[1:] == at[:-1] + windows[:-1]) & (ref_at[1:] == ref_at[:-1] + windows[:-1])
    first = np.concatenate([[0], np.flatnonzero(~goes_on) + 1])
    return doc[first], at[first], np.add.reduceat(windows, first, dtype=windows.dtype), ref[first], ref_at[first]


def _index(parts: int, size: int):
    def send(held) -> Iterator[pa.RecordBatch]:
        hashes, doc, at = (np.concatenate(x) for x in zip(*held))
        keep, repeat, head = _earliest(hashes, doc, at)
        part = (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        yield _rows(part[keep], hashes[keep], doc[keep], at[keep])
        # repeats found here need no index; they travel beside it in one row, under a negative part
        order = np.lexsort((at[repeat], doc[repeat]))
        repeat, head = repeat[order], head[order]
        found = _joined(doc[repeat], at[repeat], np.ones(len(repeat), np.int32), doc[head], at[head])
        yield _rows(np.full(len(found[0]), -1 - int(doc[0]) % parts), None, *found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in in_slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column(1), lower=False):
                hashes, doc, at = block.windows(size)
                held.append((hashes, ids[block.first + doc], at.astype(np.int32)))
                n += len(hashes)
                if n >= INDEX_ROWS:
                    yield from filter(None, send(held))
                    held, n = [], 0
        if n:
            yield from filter(None, send(held))

    return run


def _look_up(key: tuple, index: pa.Table) -> pa.Table:
    """The windows of one part that an earlier document has, each with its reference."""
    doc, at = unpack(index["doc"], np.int64), unpack(index["at"], np.int32)
    if key[0].as_py() < 0:
        windows = unpack(index["windows"], np.int32)
        ref, ref_at = unpack(index["ref"], np.int64), unpack(index["ref_at"], np.int32)
    else:
        _, repeat, head = _earliest(unpack(index["hash"], np.uint64), doc, at)
        doc, at, ref, ref_at = doc[repeat], at[repeat], doc[head], at[head]
        windows = np.ones(len(doc), np.int32)
    return pa.table([pa.array(x.astype(np.int64)) for x in (doc, at, windows, ref, ref_at)], schema=FOUND)


def _parse(size: int):
    """Factors of each document, from its windows in order of document and position."""

    def factors(rows: pa.Table) -> pa.RecordBatch:
        doc, at, windows, ref, _ = _joined(*(column.to_numpy() for column in rows.columns))
        where, _ = cut(doc)
        offsets = np.append(where, len(doc)).astype(np.int32)
        ends = (at + windows + size - 1).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (at.astype(np.int32), ends, ref)]
        return pa.record_batch([pa.array(doc[where]), *lists], names=["doc_id", "starts", "ends", "refs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # a document's windows can go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            doc = batch.column(0).to_numpy()
            last = int(np.searchsorted(doc, doc[-1]))
            if held and (last or held[0].column(0)[0].as_py() != doc[0]):
                yield factors(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            elif last:
                yield factors(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield factors(pa.Table.from_batches(held))

    return run


def repeated_factors(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Factors of each document that repeat a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; a null text has no
    words, further columns are ignored. Returns one row for each document that
    repeats something: ``doc_id`` and, in order of position, arrays with the
    first word (``starts``, from 0), the word after the last (``ends``) and the
    document (``refs``) of every factor. Factors may overlap. Repeats inside one
    document do not count.
    """
    parts = parts_of(docs.sparkSession)
    rows = texts_of(docs)
    index = rows.mapInArrow(_index(parts, size), PACKED_DDL)
    found = index.groupBy("part").applyInArrow(_look_up, FOUND_DDL)
    found = found.repartition("doc_id").sortWithinPartitions("doc_id", "at")
    return found.mapInArrow(_parse(size), FACTORS_DDL)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        ids, counts, removed, kept = [], [], [], []
        for doc_id, text, starts, ends in zip(*(batch.column(i) for i in range(4))):
            words = (text.as_py() or "").encode().split()
            left, upto = [], 0
            for a, b in zip(starts.as_py() or (), ends.as_py() or ()):
                if a > upto:
                    left += words[upto:a]
                upto = max(upto, b)
            left = left + words[upto:] if upto else words
            ids.append(doc_id.as_py())
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.record_batch(
            [
                pa.array(ids, pa.int64()),
                pa.array(counts, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(kept, pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words that its repeated factors cover.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words
    that are left, joined by one space), a row for each row of ``docs`` with a
    ``doc_id``. A null or empty text gives 0, 0 and an empty text.
    """
    factors = settled(repeated_factors(docs, size))
    factors = broadcast_if_small(factors, 48 + 16 * F.size("starts"))
    rows = texts_of(docs)
    joined = rows.join(factors, "doc_id", "left").select("doc_id", "text", "starts", "ends")
    return joined.mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept_text string")


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after removing passages of 13 words and more that an earlier document has."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
