"""Packed token sequences: the pieces are the tokenizer's, nothing overlaps, and counts stay near the lower bound."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dosewise.llm import packing

# made-up texts: nulls, empty and very long ones, repeated rows, marks within and between words
TEXTS = [
    (1, None),
    (2, ""),
    (3, "The ward's doors, they're open; it's 10:30. <|endoftext|>, <|x|> a.'s"),
    (4, "ÉTÉ naïve 日本語 🎉 tab\tand\x1cseparator\x85 é,x"),
    (5, "word. " * 9000),
    (6, "x" * 5000),
    (7, "same"),
    (7, "same"),
    (None, "without id"),
]
SCHEMA = "doc_id long, text string, length string, row string, group string, sequence_id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "l", "r", "g", "s") for i, t in TEXTS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def encoded():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in TEXTS if i is not None]


def test_pieces_are_those_of_whole_texts(docs, encoded):
    found = packing.packed_documents(docs, packing.tokenizer_file()).collect()
    want = sorted(
        (i, n, start, len(ids[start : start + 2048]))
        for i, ids in encoded
        for n, start in enumerate(range(0, len(ids), 2048))
    )
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in found) == want


def test_sequences_hold_the_ids_of_their_pieces(docs, encoded):
    once = docs.dropDuplicates(["doc_id"])
    placed = packing.packed_documents(once, packing.tokenizer_file()).cache()
    sequences = {r.sequence_id: r.token_ids for r in packing.sequences(once, placed, packing.tokenizer_file()).collect()}
    rebuilt = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        rebuilt.setdefault(r.doc_id, []).extend(sequences[r.sequence_id][r.offset : r.offset + r.length])
    assert rebuilt == dict(encoded)
    assert sum(map(len, sequences.values())) == sum(len(ids) for ids in rebuilt.values())


def test_forms_of_a_word_are_encoded_once():
    tokens = packing.WordTokens(packing.tokenizer_file())
    tokens(pa.array(["Ward ward WARD", "ward* ward) (ward", "Ward's"]))
    assert set(tokens.known) == {"ward", "*", ")", "(ward", "'s"}


def test_ids_where_case_and_marks_matter():
    from tokenizers import Tokenizer

    # made-up texts: combining marks after capitals, special tokens in both cases, contractions, letters of their own case
    texts = [
        "left out",
        "J\u030cA j\u030cA T\u0308 H\u0331 Cafe\u0301",
        "End<|ENDOFTEXT|>End <|endoftext|>Of<|startoftext|>",
        "DON'T x''s we'Re a'tis A-B_c{d}|e Ward=\u0338 ward\u00a0x",
        "İSTANBUL ΣΑΣ Straße \u212a K9 ＡＢ",
        None,
    ]
    ids, bounds = packing.WordTokens(packing.tokenizer_file())(pa.array(texts)[1:])
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    want = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts[1:]]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == want


def test_tokenizer_that_keeps_case():
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    tokens = packing.WordTokens(packing.tokenizer_file())
    tokenizer = Tokenizer(models.WordLevel({"Ward": 0, "ward": 1, "?": 2}, unk_token="?"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.NFC(), pre_tokenizers.Whitespace()
    tokens.model = tokenizer.to_str()
    assert tokens(pa.array(["Ward ward WARD"]))[0].tolist() == [0, 1, 2]


@pytest.mark.parametrize("kind", ["small", "halves", "mixed"])
def test_few_sequences_beyond_the_bound(spark, kind):
    rng = np.random.default_rng(3)
    lengths = {
        "small": rng.integers(1, 300, 6000),
        "halves": rng.integers(900, 1400, 6000),
        "mixed": np.minimum(rng.lognormal(5.5, 1.2, 6000).astype(int) + 1, 2048),
    }[kind]
    pieces = spark.createDataFrame([(int(n),) for n in lengths], "length long").repartition(8)
    rows = packing.packed(pieces).collect()
    assert sorted(r.length for r in rows) == sorted(lengths.tolist())
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    bound = packing.sequences_needed(np.bincount(lengths, minlength=2049))
    assert bound <= len(sequences) <= bound * 1.01 + 1


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(4)
    for size in (10, 64, 2048):
        for _ in range(50):
            lengths = rng.integers(1, size + 1, rng.integers(1, 40))
            used = packing.best_fit(lengths, size)[0].max() + 1
            assert -(-lengths.sum() // size) <= packing.sequences_needed(np.bincount(lengths, minlength=size + 1)) <= used


def test_empty_table(spark):
    assert packing.packed_documents(spark.createDataFrame([], SCHEMA), packing.tokenizer_file()).count() == 0


def test_column_names_survive(docs):
    pieces = packing.token_pieces(docs, packing.tokenizer_file()).withColumn("ref", F.lit("x"))
    assert {"ref", "sequence_id", "offset"} <= set(packing.packed(pieces).columns)
