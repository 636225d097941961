"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a model file with byte-pair pieces:

* the normaliser writes a blank as a visible mark and puts one before the text;
* the lexicon has an arc for each piece, from the place where it begins in the
  text to the place where it ends;
* a character that no piece has takes an arc that spells its UTF-8 bytes;
* an arc may follow another at no cost if merging by priority leaves the two
  pieces as they are, and at infinite cost otherwise.

The text's encoding is the shortest path in the tropical semiring (costs add up
along a path, the least path wins). Any prefix of a text has exactly one path of
finite cost, the one that merging by priority would give, so one best arc for
each place is enough. Places of many strings are worked out together, and a
string that occurs again is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from dosewise.llm.tables import in_slices, with_column
from dosewise.llm.words import Slices, hash_slices, text_buffers
from dosewise.sources import read_table

MARK = 0x2581  # stands for a blank
MODEL_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20
NORMAL, BYTE = 1, 6  # kinds of pieces that a text can have


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


class Transducer:
    """Lexicon, byte arcs and transitions of a model; ``Transducer.load`` reads a file."""

    def __init__(self, pieces: list[str], scores: np.ndarray, kinds: list[int]):
        self.pieces, self.scores = pieces, scores
        self.ids = {p: i for i, p in enumerate(pieces) if kinds[i] == NORMAL}
        self.bytes = np.zeros(256, np.int64)
        for i, kind in enumerate(kinds):
            if kind == BYTE:
                self.bytes[int(pieces[i][3:5], 16)] = i
        points = [np.frombuffer(p.encode("utf-32-le"), np.uint32) for p in self.ids]
        length = np.array([len(p) for p in points])
        ends = np.cumsum(length)
        hashes = hash_slices(np.concatenate(points).astype(np.uint64), ends - length, ends)
        order = np.argsort(hashes)
        self.hashes, self.found = hashes[order], np.array(list(self.ids.values()))[order]
        self.longest = int(length.max())
        # what each piece stands for, as bytes
        spelled = [
            bytes(
                [int(p[3:5], 16)]
            ) if kinds[i] == BYTE else p.replace(chr(MARK), " ").encode() if kinds[i] == NORMAL else b"" for i, p in enumerate(pieces)
        ]
        self.spelled, self.spelled_at = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])
        self.known, self.allowed = np.zeros(0, np.int64), np.zeros(0, bool)

    @classmethod
    def load(cls, path: str) -> Transducer:
        """Compile a model file. Only byte-pair models without character rewriting are supported."""
        pieces, scores, kinds = [], [], []
        with open(path, "rb") as file:
            for field, value in _fields(file.read()):
                if field == 1:
                    piece = dict(_fields(value))
                    pieces.append(piece[1].decode())
                    scores.append(np.frombuffer(piece.get(2, bytes(4)), np.float32)[0])
                    kinds.append(piece.get(3, NORMAL))
                elif field == 2 and dict(_fields(value)).get(3) != 2:
                    raise ValueError("not a byte-pair model")
                elif field == 3:
                    rules = dict(_fields(value))
                    if rules.get(2) or rules.get(4, 1) or not rules.get(3, 1) or not rules.get(5, 1):
                        raise ValueError("the model's normaliser rewrites characters or keeps blanks as they are")
        if any(chr(MARK) in p.lstrip(chr(MARK)) for p in pieces):
            raise ValueError("the model has pieces that go on after a blank")
        return cls(pieces, np.array(scores), kinds)

    def merged(self, text: str) -> list[str]:
        """Merge characters by priority (highest score, then leftmost) until no piece results."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = self.ids.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or self.scores[piece] > best):
                    best, at = self.scores[piece], i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each transition costs nothing (``before`` is -1 at the start of a string)."""
        keys = (before + 1) * len(self.pieces) + piece
        place = np.searchsorted(self.known, keys)
        missing = np.ones(len(keys), bool)
        if len(self.known):
            missing = self.known[np.minimum(place, len(self.known) - 1)] != keys
        if missing.any():
            new = np.unique(keys[missing])
            pairs = [
                (
                    [self.pieces[k // len(self.pieces) - 1]] if k >= len(self.pieces) else []
                ) + [self.pieces[k % len(self.pieces)]] for k in new.tolist()
            ]
            allowed = np.array([self.merged("".join(pair)) == pair for pair in pairs])
            at = np.searchsorted(self.known, new)
            self.known, self.allowed = np.insert(self.known, at, new), np.insert(self.allowed, at, allowed)
            place = np.searchsorted(self.known, keys)
        return self.allowed[place]

    def shortest(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each string ``points[start:end]``: all, one string after the other, and how many each has."""
        order = np.argsort(starts - ends, kind="stable")  # longest first
        begin, length = starts[order], (ends - starts)[order]
        hashed = Slices(points.astype(np.uint64))
        last = np.full(len(points) + 1, -2)  # the piece that ends before each place, on the path of finite cost
        back = np.zeros(len(points) + 1, np.int64)
        for at in range(1, int(length.max(initial=0)) + 1):
            here = begin[: np.searchsorted(-length, -at, "right")] + at
            for size in range(1, min(at, self.longest) + 1):
                open_ = here[back[here] == 0]
                if not len(open_):
                    break
                hashes = hashed(open_ - size, open_)
                place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                is_piece = self.hashes[place] == hashes
                if size == 1:  # a character without a piece is spelled in bytes; nothing merges with it
                    odd = open_[~is_piece]
                    last[odd], back[odd] = -2 - points[odd - 1].astype(np.int64), 1
                end, piece = open_[is_piece], self.found[place[is_piece]]
                before = np.full(len(end), -1) if size == at else last[end - size]
                fits = self.follows(np.maximum(before, -1), piece)
                last[end[fits]], back[end[fits]] = piece[fits], size
        return self._walk(last, back, starts, ends)

    def _walk(self, last, back, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Follow the best arcs back from the end of each string."""
        at, string = ends.copy(), np.arange(len(starts))
        owner, step, piece = [], [], []
        turn = 0
        while len(at):
            owner.append(string)
            piece.append(last[at])
            step.append(np.full(len(at), turn))
            at = at - back[at]
            more = at > starts[string]
            at, string, turn = at[more], string[more], turn + 1
        owner, step, piece = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (owner, step, piece))
        order = np.lexsort((-step, owner))
        owner, piece = owner[order], piece[order]
        odd = np.flatnonzero(piece <= -2)
        if len(odd):
            spelled = [self.bytes[list(chr(-2 - p).encode())] for p in piece[odd].tolist()]
            times = np.ones(len(piece), np.int64)
            times[odd] = [len(s) for s in spelled]
            to = np.cumsum(times) - times
            owner, piece = np.repeat(owner, times), np.repeat(piece, times)
            piece[
                np.repeat(to[odd], times[odd]) + np.concatenate([np.arange(len(s)) for s in spelled])
            ] = np.concatenate(spelled)
        return piece, np.bincount(owner, minlength=len(starts))

    def encode(self, column: pa.Array) -> pa.Array:
        """Piece ids of each text; none for a null or empty text."""
        data, bounds = text_buffers(column)
        row, rows, found = 0, len(bounds) - 1, []
        while row < rows:
            until = min(rows, max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1))
            text = data[bounds[row] : bounds[until]]
            characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
            edges = characters[bounds[row : until + 1] - bounds[row]]
            filled = np.flatnonzero(np.diff(edges))
            points = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
            points = np.insert(points, edges[filled], 32)
            points = np.where(points == 32, MARK, points)
            heads = edges[filled] + np.arange(len(filled))
            begins = points == MARK  # a string is a run of blanks and what follows up to the next
            begins[1:] &= points[:-1] != MARK
            begins[heads] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(points))[: len(starts)]
            if len(starts):
                _, first, which = np.unique(
                    hash_slices(points.astype(np.uint64), starts, ends), return_index=True, return_inverse=True
                )
                pieces, count = self.shortest(points, starts[first], ends[first])
                offset = np.cumsum(count) - count
                size = count[which]
                to = np.cumsum(size) - size
                ids = pieces[np.repeat(offset[which] - to, size) + np.arange(size.sum())]
                total = np.zeros(until - row, np.int64)
                total[filled] = np.add.reduceat(size, np.searchsorted(starts, heads))
            else:
                ids, total = np.zeros(0, np.int64), np.zeros(until - row, np.int64)
            found.append(
                pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(total)]).astype(np.int32), pa.array(ids.astype(np.int32))
                )
            )
            row = until
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Text of each array of piece ids. Bytes that are no UTF-8 become replacement characters."""
        found = []
        for at in range(0, len(column), 256):
            some = column.slice(at, 256)
            ids = some.flatten().to_numpy(zero_copy_only=False)
            size = (self.spelled_at[ids + 1] - self.spelled_at[ids]) if len(ids) else np.zeros(0, np.int64)
            to = np.cumsum(size) - size
            text = self.spelled[np.repeat(self.spelled_at[ids] - to, size) + np.arange(size.sum())].tobytes()
            ends = np.concatenate([[0], np.cumsum(size)])[
                np.concatenate([[0], np.cumsum(some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            ]
            found += [text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(found, pa.string())


def encoded(docs: DataFrame, model: str, back: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int), the pieces of ``text``; null and empty texts have none.

    ``model`` is the path of a model file that the session's driver can read.
    With ``back``, ``decoded_text`` is what the pieces stand for. Columns of
    these names in ``docs`` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Transducer.load(model))
    docs = docs.drop("token_ids", *["decoded_text"] * back)
    text = docs.columns.index("text")
    schema = with_column(docs, "token_ids", ArrayType(IntegerType()))
    if back:
        schema.add("decoded_text", StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids = sent.value.encode(batch.column(text))
            yield pa.record_batch(
                [*batch.columns, ids, *([sent.value.decode(ids)] if back else [])], names=schema.names
            )

    return docs.mapInArrow(run, schema)


def decoded(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``decoded_text``, the text of ``token_ids`` (empty for null)."""
    sent = docs.sparkSession.sparkContext.broadcast(Transducer.load(model))
    docs = docs.drop("decoded_text")
    ids, schema = docs.columns.index("token_ids"), with_column(docs, "decoded_text", StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.record_batch([*batch.columns, sent.value.decode(batch.column(ids))], names=schema.names)

    return docs.mapInArrow(run, schema)


def model_file() -> str:
    """The model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def corpus_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return encoded(docs, model_file(), back=True).select(
        "doc_id",
        F.size("token_ids").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == F.col("text")).alias("same_text"),
    )
