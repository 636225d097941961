"""Pack token sequences of documents into as few training sequences as possible.

Documents are tokenised and closed with an end token; only those longer than a
sequence are cut. Pieces that fill a sequence stand alone, the others are packed
by best-fit decreasing, one group of pieces to a task:

1. In each group, dual-feasible functions of the piece lengths say how much of
   each packed sequence no packing could do without. Sequences for which that is
   (nearly) all of their capacity are certified and stay as they are.
2. Groups with a gap to their bound hand in the pieces of their loose sequences.
   These are dealt to fewer groups, so that they meet pieces of other groups, and
   packed again, until the sequences in use equal the bound for the whole table
   or groups cannot become fewer without outgrowing a task.

A dual-feasible function f maps lengths to [0, 1] such that the values in any
sequence add up to 1 at most, so the sum over all pieces, rounded up, is a lower
bound on the number of sequences.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.tables import cut, in_slices, settled, texts_of
from dosewise.sources import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 1 << 19  # words whose ids a Python worker keeps
GROUP_LEAST = 256  # pieces in a group at least, and at most
GROUP_MOST = 1 << 16
LOOSE = 1 / 512  # share of a sequence without a certificate, from which its pieces are packed again

PIECES_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_DDL = f"{PIECES_DDL}, sequence_id long, offset long, certified boolean"


class WordTokens:
    """Token ids of texts, for tokenizers that ignore white space; repeated words are encoded once.

    The ids are those of encoding each whole text without added special tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.model = file.read()
        self.tokenizer = None

    def __getstate__(self):
        return {"model": self.model, "tokenizer": None}

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(self.model), {}
        self.merge = self.tokenizer.model.tokenize
        self.folds = _folds_letters(self.tokenizer)

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, as bytes."""
        plain = [self.folds and word.isascii() and word.isalpha() and word.islower() for word in words]
        others = [word for word, is_plain in zip(words, plain) if not is_plain]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for word, is_plain in zip(words, plain):
            # a plain word reaches the model as it is, so the steps before that can be left out
            ids = [token.id for token in self.merge(word)] if is_plain else next(encoded).ids
            yield array("I", ids).tobytes()

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds of each text's ids; null is an empty text."""
        if self.tokenizer is None:
            self._load()
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        # a word and the mark after it are never one token; "|" stands within special tokens
        texts = pc.replace_substring_regex(texts, r"([A-Za-z])([!-/:-@\[-`{}~])", r"\1 \2")
        # case counts in special tokens, and where a combining mark joins the letter before it;
        # ascii_lower needs the new array made above, as it gives wrong offsets for a slice
        if self.folds:
            keep = pc.match_substring_regex(texts, r"\p{M}|<\|")
            texts = pc.if_else(keep, texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        ids = [*map(self.known.get, vocabulary)]
        new = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(new, self._encode([vocabulary[i] for i in new])):
            ids[i] = self.known[vocabulary[i]] = found
        each = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ids = np.frombuffer(b"".join(ids), np.uint32)
        code = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(each[code])])
        at = np.repeat((np.cumsum(each) - each)[code] - ends[:-1], each[code]) + np.arange(ends[-1])
        bounds = words.offsets.to_numpy()
        return ids[at], ends[bounds - bounds[0]]


def _folds_letters(tokenizer) -> bool:
    """Whether the tokenizer ignores the case of A to Z and hands a word of these letters to its model whole."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return False
    parts = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(ascii_letters))
    return [part for part, _ in parts] == [ascii_letters.lower()]


def _closed_ids(tokens: WordTokens, texts: pa.Array, end: int) -> Iterator[np.ndarray]:
    """Ids of each text, with the end token."""
    ids, bounds = tokens(texts)
    ids = np.insert(ids, bounds[1:], end)
    bounds = bounds + np.arange(len(bounds))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield ids[a:b]


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Lengths and checksums of the token pieces of each document, without the ids themselves.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers).
    """
    sent = docs.sparkSession.sparkContext.broadcast(WordTokens(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), _closed_ids(sent.value, batch.column(1), end)):
                for piece, start in enumerate(range(0, len(ids), size)):
                    some = ids[start : start + size]
                    rows.append((doc_id, piece, start, len(some), zlib.crc32(some.astype("<u4").tobytes())))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return texts_of(docs).mapInArrow(run, PIECES_DDL)


@lru_cache(maxsize=2)
def dual_feasible(size: int) -> np.ndarray:
    """Values of dual-feasible functions (rows) for the lengths 0 to ``size``."""
    x = np.arange(size + 1)
    values = [x / size]
    for k in range(1, 17):  # lengths rounded down to k-ths, unless they are whole parts of k + 1
        values.append(np.where((k + 1) * x % size == 0, x / size, (k + 1) * x // size / k))
    for least in range(1, size // 2 + 1):  # shorter ones do not count, those that exclude all others count whole
        values.append(np.where(x < least, 0, np.where(x > size - least, 1, x / size)))
        if 3 * least > size:  # no three of the others fit
            values.append(np.where(x < least, 0, np.where(x > size - least, 1, 0.5)))
    return np.array(values)


def sequences_needed(counts: np.ndarray) -> int:
    """Lower bound on the sequences for ``counts[length]`` pieces of each length; the last length is the capacity."""
    return int(np.ceil((dual_feasible(len(counts) - 1) @ counts).max() - 1e-6))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence number and offset of each piece."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_room = [[] for _ in range(size + 1)]
    rooms = used = 0  # rooms: a bit for each free length that some sequence has
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, used = size, used, used + 1
        sequence[i], offset[i] = number, size - room
        if room > length:
            open_by_room[room - length].append(number)
            rooms |= 1 << (room - length)
    return sequence, offset


def _pack_group(size: int):
    def run(rows: pa.Table) -> pa.Table:
        lengths, row = rows["length"].to_numpy(), rows["row"].to_numpy()
        sequence, offset = best_fit(lengths, size)
        values = dual_feasible(size)
        best = values[(values @ np.bincount(lengths, minlength=size + 1)).argmax()]
        needed = np.bincount(sequence, best[lengths])  # share of each sequence that every packing needs
        order = np.argsort(sequence, kind="stable")
        first = row[order[cut(sequence[order])[0]]]  # a sequence is named by one of its pieces
        placed = {"sequence_id": first[sequence], "offset": offset, "certified": needed[sequence] > 1 - LOOSE}
        for name, column in placed.items():
            rows = rows.append_column(name, pa.array(column))
        return rows

    return run


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``size``) and their ``sequence_id`` and ``offset``.

    Every row gets a place, also repeated ones; an empty table gives an empty one.
    Sequences are filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "certified", "row", "group")]
    pieces = settled(pieces.select(*columns, F.monotonically_increasing_id().alias("row")))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row for each length up to the sequence's
        counts[length] = n
    bound, used = sequences_needed(counts), int(counts[size])
    whole = pieces.where(F.col("length") == size)
    done = [whole.select(*columns, F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]

    rest, left = pieces.where(F.col("length") < size), int(counts.sum() - counts[size])
    groups = min(int(spark.conf.get("spark.sql.shuffle.partitions")), left // GROUP_LEAST)
    groups = max(1, groups, -(-left // GROUP_MOST))
    schema = f"{_ddl(pieces)}, sequence_id long, offset long, certified boolean"
    while left:
        dealt = rest.withColumn("group", F.pmod(F.xxhash64("row", F.lit(left)), F.lit(groups)))
        placed = settled(dealt.groupBy("group").applyInArrow(_without_group(_pack_group(size)), schema))
        in_use, loose, again = placed.selectExpr(
            "count_if(offset = 0)", "count_if(offset = 0 and not certified)", "count_if(not certified)"
        ).first()
        fewer = max(1, min(groups // 8, again // GROUP_LEAST), -(-again // GROUP_MOST))
        final = fewer >= groups or not loose or used + in_use <= bound
        done.append(placed.where(F.lit(final) | F.col("certified")).select(*columns, "sequence_id", "offset"))
        if final:
            break
        used += in_use - loose
        rest, left, groups = placed.where("not certified").select(*columns, "row"), again, fewer
    return reduce(DataFrame.unionByName, done)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _without_group(pack):
    return lambda rows: pack(rows.drop_columns(["group"]))


def packed_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every token piece of every document in the training sequences.

    ``docs`` has ``doc_id`` (rows without one are left out; repeated ones are
    documents of their own) and ``text`` (null or empty: only the end token);
    further columns are ignored. Returns the columns of ``token_pieces``,
    ``sequence_id`` and ``offset``.
    """
    return packed(token_pieces(docs, tokenizer, size), size)


def sequences(docs: DataFrame, placed: DataFrame, tokenizer: str, end: int = END_TOKEN) -> DataFrame:
    """Token ids of the packed sequences: ``sequence_id``, ``token_ids``.

    ``placed`` is the result of ``packed_documents`` for the same ``docs``, whose
    ids must be unique here.
    """
    sent = docs.sparkSession.sparkContext.broadcast(WordTokens(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids = pa.array(list(_closed_ids(sent.value, batch.column(1), end)), pa.list_(pa.int32()))
            yield pa.record_batch([batch.column(0), ids], names=["doc_id", "ids"])

    ids = texts_of(docs).mapInArrow(run, "doc_id long, ids array<int>")
    part = F.struct("offset", F.expr("slice(ids, int(start) + 1, int(length)) as ids"))
    parts = placed.join(ids, "doc_id").select("sequence_id", part.alias("part"))
    parts = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("token_ids"))


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def corpus_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
