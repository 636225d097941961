"""Exact Jaccard similarity join of documents on word shingles, with token-combination prefixes.

Two documents link when their sets of five-word shingles (the tokens) overlap
by at least ``percent`` of their union. Such a pair shares at least that share
of either set, so a document may miss only ``n - ceil(percent * n)`` tokens of
its partner. The join uses this twice:

1. Tokens that no other document has come first in a prefix of rare tokens. One
   exchange of all tokens counts, for each document, the tokens that others
   share; a document that shares too few has a prefix of unique tokens and no
   partner. It also counts the documents of frequent tokens.
2. The others are indexed by prefix. Rare tokens are indexed singly. Frequent
   ones (passages that very many documents contain) are dealt into small
   classes, and a pair of tokens of one class makes one key: the prefix is
   extended until missing tokens can no longer break every combination. A
   frequent token alone never makes a key, so unrelated documents with a common
   passage do not meet.

Documents with equal sets are one class and join as one. Every document is first
compared with the smallest id that it shares a key with, which settles large
groups of near copies with one comparison each; after that, only documents of a
key that are still in different components are compared. No key is ever
expanded into all its pairs, and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.components import components
from dosewise.llm.tables import broadcast_if_small, cut, in_slices, pack, parts_of, settled, texts_of, unpack
from dosewise.llm.words import mix, word_blocks
from dosewise.sources import read_table

SHINGLE_WORDS = 5
PERCENT = 75
GATHERED = 1 << 19  # tokens that a task gathers before it sends them on
FREQUENT_FROM = 64  # documents with a token, from which it can count as frequent
FREQUENT_MOST = 1 << 20  # frequent tokens at most: those that most documents have
SINGLE_BELOW = 16  # smaller sets are indexed by single tokens only

NOBODY = np.iinfo(np.int64).min  # for a token that several documents of one task have

PACKED = pa.schema(
    [
        ("part", pa.int64()),
        ("token", pa.binary()),
        ("doc", pa.binary()),
        ("count", pa.binary()),
        ("n", pa.binary()),
        ("set_a", pa.binary()),
        ("set_b", pa.binary()),
    ]
)
PACKED_DDL = "part long, token binary, doc binary, count binary, n binary, set_a binary, set_b binary"
COUNTED = ["doc_id", "token", "count", "n", "set_a", "set_b"]


def _sets(batch: pa.RecordBatch, words: int):
    """Distinct shingles of a batch's documents, block by block: tokens, rows of their documents, row count and first row."""
    for block in word_blocks(batch.column(1), lower=True):
        token, doc = block.shingles(words)
        order = np.lexsort((token, doc))
        token, doc = token[order], doc[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (doc[1:] != doc[:-1])
        yield token[new], doc[new], len(block), block.first


def _send(parts: int, words: int):
    """Tokens to the part of their hash, and one profile for each document."""

    def send(held) -> Iterator[pa.RecordBatch]:
        ids, sizes, set_a, set_b, token, row = held
        base = np.cumsum([0, *map(len, ids)])
        row = np.concatenate([r + b for r, b in zip(row, base)])
        ids, sizes, set_a, set_b, token = map(np.concatenate, (ids, sizes, set_a, set_b, token))
        token = token >> np.uint64(16)
        order = np.argsort(token, kind="stable")
        starts, ends = cut(token[order])
        many = ends - starts > 1
        shared = np.repeat(many, ends - starts)
        local = np.bincount(row[order[shared]], minlength=len(ids))
        yield _rows(np.full(len(ids), -1 - int(ids[0]) % parts), None, ids, local, sizes, set_a, set_b)
        once = np.sort(order[~shared])
        first = order[starts[many]]
        token, doc = token[np.concatenate([once, first])], np.concatenate([ids[row[once]], np.full(len(first), NOBODY)])
        count = np.concatenate([np.ones(len(once), np.int64), (ends - starts)[many]])
        part = ((token >> np.uint64(16)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        yield _rows(part, token, doc, count, None, None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = tuple([] for _ in range(6)), 0
        for batch in in_slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for token, doc, count, first in _sets(batch, words):
                sizes = np.bincount(doc, minlength=count)
                totals = []
                for values in (token, mix(token)):
                    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
                    bounds = np.concatenate([[0], np.cumsum(sizes)])
                    totals.append((running[bounds[1:]] - running[bounds[:-1]]).view(np.int64))
                for to, values in zip(held, (ids[first : first + count], sizes, *totals, token, doc)):
                    to.append(values)
                n += len(token) + count
                if n >= GATHERED:
                    yield from send(held)
                    held, n = tuple([] for _ in range(6)), 0
        if held[0]:
            yield from send(held)

    return run


def _rows(part: np.ndarray, *columns) -> pa.RecordBatch:
    """One packed row for each part; None for a column without values."""
    order = np.argsort(part, kind="stable")
    starts, ends = cut(part[order])
    arrays = [pa.array(part[order][starts], pa.int64())]
    for values in columns:
        arrays.append(
            pa.nulls(len(starts), pa.binary()) if values is None else pa.array(
                [pack(values[order[a:b]]) for a, b in zip(starts, ends)], pa.binary()
            )
        )
    return pa.record_batch(arrays, schema=PACKED)


def _count(key: tuple, rows: pa.Table) -> pa.Table:
    """Rows to add up: per document the tokens that others share, or its profile; per frequent token its documents."""

    def plain(doc=None, token=None, count=None, n=None, set_a=None, set_b=None) -> pa.Table:
        nulls = pa.nulls(len(count), pa.int64())
        return pa.table([nulls if x is None else pa.array(x) for x in (doc, token, count, n, set_a, set_b)], names=COUNTED)

    doc, count = unpack(rows["doc"], np.int64), unpack(rows["count"], np.int64)
    if key[0].as_py() < 0:
        return plain(doc, None, count, *(unpack(rows[c], np.int64) for c in ("n", "set_a", "set_b")))
    token = unpack(rows["token"], np.uint64)
    order = np.argsort(token, kind="stable")
    starts, ends = cut(token[order])
    shared = order[np.repeat(ends - starts > 1, ends - starts)]
    docs = doc[shared]
    docs = docs[docs != NOBODY]
    total = np.add.reduceat(count[order], starts) if len(starts) else count
    often = total >= FREQUENT_FROM
    tokens = token[order[starts[often]]].view(np.int64)
    return pa.concat_tables([plain(docs, None, np.ones(len(docs), np.int64)), plain(None, tokens, total[often])])


def _frequent(counted: DataFrame) -> np.ndarray:
    """Sorted tokens of ``FREQUENT_FROM`` documents and more; of too many, those that most documents have.

    A token that is not frequent can bring any two of its documents together. The
    bound therefore stays where it is in a larger corpus, unless its frequent
    tokens are more than ``FREQUENT_MOST``.
    """
    tokens = counted.where(F.col("token").isNotNull() & (F.col("count") >= FREQUENT_FROM))
    levels = tokens.groupBy("count").agg(F.count("*").alias("tokens")).toPandas().sort_values("count", ascending=False)
    kept = levels["count"][levels["tokens"].cumsum() <= FREQUENT_MOST]
    if kept.empty:
        return np.zeros(0, np.int64)
    often = tokens.where(F.col("count") >= int(kept.min())).select("token")
    return np.sort(often.toPandas()["token"].to_numpy(np.int64))


def _keys(frequent, words: int, percent: int):
    """Index keys of each document's prefix, each with the most tokens that a partner met there can share.

    Tokens go from rare to frequent, each kind by value. If a key is the first
    token that two documents have in common, they share no token before it; if
    it is not, they have met before. Likewise, two documents that meet at a pair
    of frequent tokens have indexed all their rare ones.
    """

    def level_keys(rare, often, need: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys at one size level; both documents of a pair use one level in common."""
        n = len(rare) + len(often)
        if 1 << level < SINGLE_BELOW:
            return np.concatenate([rare, often])[:need], n - np.arange(need)
        keys = rare[:need]
        most = n - np.arange(len(keys))
        if len(keys) < need:
            bound = len(often)
            # classes of frequent tokens; each tolerates one token fewer than it holds
            group = (mix(often) % np.uint64(1 << (level - 2))).astype(np.int64)
            order = np.argsort(group, kind="stable")
            starts, ends = cut(group[order])
            rank = np.empty(len(often), np.int64)
            rank[order] = np.arange(len(often)) - np.repeat(starts, ends - starts)
            until = int(np.searchsorted(np.cumsum(rank > 0), need - len(keys))) + 1
            often, group = often[:until], group[:until]
            order = np.argsort(group, kind="stable")
            often, (starts, ends) = often[order], cut(group[order])
            left, right = [], []
            for step in range(1, int((ends - starts).max(initial=1))):
                at = np.flatnonzero(np.arange(len(often)) + step < np.repeat(ends, ends - starts))
                left.append(often[at])
                right.append(often[at + step])
            if left:
                a, b = np.concatenate(left), np.concatenate(right)
                keys = np.concatenate([keys, mix(np.minimum(a, b)) + np.maximum(a, b)])
                most = np.concatenate([most, np.full(len(a), bound)])
        return keys, most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in in_slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for token, doc, _, first in _sets(batch, words):
                often = np.zeros(len(token), bool)
                if len(known):
                    short = (token >> np.uint64(16)).view(np.int64)
                    often = known[np.minimum(np.searchsorted(known, short), len(known) - 1)] == short
                keys, docs, sizes, bounds = [], [], [], []
                for a, b in zip(*cut(doc)):
                    n = int(b - a)
                    need = n + (-percent * n // 100) + 1
                    rare, common = token[a:b][~often[a:b]], token[a:b][often[a:b]]
                    # own level, and those of larger partners
                    for level in range(n.bit_length() - 1, (100 * n // percent).bit_length()):
                        found, most = level_keys(rare, common, need, level)
                        keys.append(mix(found + np.uint64(level)))
                        bounds.append(most)
                        docs.append(np.full(len(found), ids[first + doc[a]]))
                        sizes.append(np.full(len(found), n))
                if keys:
                    yield pa.record_batch(
                        [
                            pa.array(np.concatenate(keys).view(np.int64)),
                            pa.array(np.concatenate(docs)),
                            pa.array(np.concatenate(sizes)),
                            pa.array(np.concatenate(bounds)),
                        ],
                        names=["key", "doc_id", "n", "most"],
                    )

    return run


def _overlap(words: int, percent: int):
    """Keep pairs whose texts overlap enough."""

    def one(column) -> list[np.ndarray]:
        found = []
        for token, doc, count, _ in _sets(pa.record_batch([column, column], names=["a", "b"]), words):
            found += np.split(token, np.searchsorted(doc, np.arange(1, count)))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                keep = []
                for a, b in zip(one(some.column(2)), one(some.column(3))):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both) and both > 0)
                yield some.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among candidate pairs ``a``, ``b``."""
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    joined = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return settled(joined.mapInArrow(_overlap(words, percent), "a long, b long"))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Class and component of every document under the similarity join.

    ``docs`` has ``doc_id`` (rows without one are left out, repeated rows count
    once) and ``text``;
    further columns are ignored. Returns ``doc_id``, ``n_shingles`` (size of its
    set; 0 without words), ``class_id`` (smallest id with the same set) and
    ``component_id`` (smallest id reachable by links, itself included).
    """
    spark = docs.sparkSession
    parts = parts_of(spark)
    rows = texts_of(docs)
    counted = rows.mapInArrow(_send(parts, words), PACKED_DDL).groupBy("part").applyInArrow(
        _count, ", ".join(f"{name} long" for name in COUNTED)
    )
    profile = [F.max(name).alias(name) for name in ("n", "set_a", "set_b")]
    counted = settled(counted.groupBy("doc_id", "token").agg(F.sum("count").alias("count"), *profile))

    profiles = counted.where("doc_id is not null").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("count").alias("shared"), "set_a", "set_b"
    )
    sets = ["n_shingles", "set_a", "set_b"]
    classes = settled(
        profiles.where("n_shingles > 0").groupBy(*sets).agg(
            F.min("doc_id").alias("class_id"), F.max("shared").alias("shared"), F.count("*").alias("docs")
        )
    )
    heads = classes.where(
        F.col("shared") * 100 >= F.col("n_shingles") * percent
    ).select(F.col("class_id").alias("doc_id"))

    frequent = spark.sparkContext.broadcast(_frequent(counted))

    texts = rows.join(broadcast_if_small(heads, 16), "doc_id")
    index = texts.mapInArrow(_keys(frequent, words, percent), "key long, doc_id long, n long, most long")
    linked = _component_of_each(index, texts, words, percent)

    copies = broadcast_if_small(classes.where("docs > 1").select(*sets, "class_id"), 48)
    found = profiles.select("doc_id", *sets).join(copies, sets, "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )
    found = found.join(broadcast_if_small(linked.toDF("class_id", "component_id"), 32), "class_id", "left")
    return found.select(
        "doc_id", "n_shingles", "class_id", F.coalesce("component_id", "class_id").alias("component_id")
    )


def _component_of_each(index: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of the documents that share an index key and overlap enough: ``id``, ``component_id``."""
    # the overlap that two sets of these sizes need is within what the key allows
    fits = F.least("most_a", "most_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent

    first = index.groupBy("key").agg(
        F.min(F.struct("doc_id", "n", "most")).alias("first"), F.count("*").alias("docs")
    ).where("docs > 1")
    index = settled(index.join(first.select("key", "first"), "key"))
    near = index.select(
        F.col("first.doc_id").alias("a"),
        F.col("doc_id").alias("b"),
        F.col("first.n").alias("n_a"),
        F.col("n").alias("n_b"),
        F.col("first.most").alias("most_a"),
        F.col("most").alias("most_b"),
    ).where("a <> b")
    near = settled(near.where(fits).groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    links = _verified(near, texts, words, percent)

    # documents that share a key but are not connected yet
    linked = settled(components(links))
    so_far = broadcast_if_small(linked.toDF("doc_id", "component"), 32)
    placed = index.select("key", "doc_id", "n", "most").join(so_far, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("key")
    placed = settled(placed.join(mixed, "key"))
    others = placed.groupBy("key", F.col("component").alias("other")).agg(
        F.min("n").alias("n_b"), F.max("most").alias("most_b")
    )
    pairs = placed.toDF(
        "key", "a", "n_a", "most_a", "component"
    ).join(others, "key").where("component < other").where(fits).drop("component", "n_b", "most_b")
    pairs = pairs.join(placed.toDF("key", "b", "n_b", "most_b", "other"), ["key", "other"]).where(fits)
    pairs = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct().join(near, ["a", "b"], "left_anti")
    more = _verified(pairs, texts, words, percent)
    return linked if more.isEmpty() else settled(components(links.union(more)))


def corpus_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingles, Jaccard similarity of 0.75 and more."""
    return similar_documents(read_table(spark, data_dir, "documents"))
