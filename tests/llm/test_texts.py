"""Operators on document texts, against plain re-computations of small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dosewise.llm import decontaminate, pieces, repeats, similar, text_quality, toxicity
from dosewise.llm.tables import give_back
from dosewise.llm.words import word_blocks
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made-up words
A = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
B = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
LONG = " ".join(f"w{i % 977}x{i}" for i in range(60_000))
ODD = [
    (1, A),
    (2, A.upper()),
    (3, A.replace("kappa", "KAPPA") + " phi"),
    (4, None),
    (5, ""),
    (6, " \t\n "),
    (7, "word"),
    (8, "word"),
    (9, B),
    (10, f"{B} and {A}"),
    (11, LONG),
    (12, LONG + " end"),
    (13, "x " * 400),
    (14, "é ü ñ 日本語 🎉 " * 6),
    (15, f"before {B}"),
]
SCHEMA = "doc_id long, text string, hash string, part int, token_ids string, spans string"


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with odd cases, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "h", i, "t", "s") for i, t in ODD], SCHEMA).repartition(4).cache()


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_components(docs, percent=75):
    sets = {i: shingles(t) for i, t in docs}
    component = {i: i for i in sets}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    links = set()
    for i, s in sets.items():
        for j, both in Counter(j for x in s for j in holders[x] if j < i).items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                links.add((i, j))
    changed = True
    while changed:
        changed = False
        for i, j in links:
            least = min(component[i], component[j])
            changed |= component[i] != component[j]
            component[i] = component[j] = least
    return {i: (len(sets[i]), component[i]) for i in sets}


def without_repeats(docs, size=13):
    first, found = {}, {}
    for i, text in sorted(docs, key=lambda x: x[0]):
        words = WORD.findall(text or "")
        windows = [tuple(words[a : a + size]) for a in range(len(words) - size + 1)]
        gone = {b for a, w in enumerate(windows) if w in first for b in range(a, a + size)}
        for w in windows:
            first.setdefault(w, i)
        found[i] = (len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone))
    return found


def table_docs(spark, name="sf0.001"):
    return spark.read.parquet(os.path.join(sf_dir(name), "documents.parquet"))


def test_words_are_cut_and_hashed_like_strings():
    texts = [t for _, t in ODD]
    words = [w for t in texts for w in WORD.findall(t or "")]
    hashes = np.concatenate([b.hashes for b in word_blocks(pa.array(texts, pa.string()), lower=False)])
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_similar_documents_match_brute_force(spark, odd):
    for docs in (odd, table_docs(spark)):
        want = linked_components([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
        assert got == want


def test_frequent_tokens_do_not_hide_links(spark, monkeypatch):
    """With nearly every token frequent, documents meet at token pairs only."""
    monkeypatch.setattr(similar, "FREQUENT_FROM", 2)
    monkeypatch.setattr(similar, "FREQUENT_MOST", 10**9)
    rng = np.random.default_rng(3)
    base = [f"t{i}" for i in range(90)]
    docs = []
    for i in range(60):
        words = list(base[: rng.integers(8, 90)])
        for at in rng.integers(0, len(words), rng.integers(0, 3)):
            words[at] = f"new{i}"
        docs.append((i, " ".join(words)))
    got = {
        r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(
            spark.createDataFrame(docs, "doc_id long, text string")
        ).collect()
    }
    assert got == linked_components(docs)


def test_frequent_tokens_do_not_depend_on_the_size_of_the_corpus(spark, monkeypatch):
    """A passage of 100 documents is frequent beside any number of others; of too many, the most frequent count."""
    rows = [(None, 7, 100), (None, 3, 70), (None, 5, 70), (None, 9, 63), (1, None, 10**12)]
    counted = spark.createDataFrame(rows, "doc_id long, token long, count long")
    assert similar._frequent(counted).tolist() == [3, 5, 7]
    monkeypatch.setattr(similar, "FREQUENT_MOST", 2)
    assert similar._frequent(counted).tolist() == [7]
    assert similar._frequent(counted.where("count = 63")).tolist() == []


def test_repeated_passages_match_brute_force(spark, odd):
    for docs in (odd, table_docs(spark)):
        want = without_repeats([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()}
        assert got == want


def test_factors_name_earlier_documents(spark, odd):
    found = {r.doc_id: r for r in repeats.repeated_factors(odd).collect()}
    assert set(found) == {10, 12, 15}
    assert all(ref < i for i, r in found.items() for ref in r.refs)
    assert all(b - a >= 13 for r in found.values() for a, b in zip(r.starts, r.ends))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similar.similar_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontaminate.leaked_items(none, spark.createDataFrame([(1, A)], "item_id long, text string")).count() == 0
    assert decontaminate.leaked_items(
        spark.createDataFrame([(1, A)], "doc_id long, text string"),
        spark.createDataFrame([], "item_id long, text string"),
    ).count() == 0
    assert text_quality.measured(none).count() == 0


def test_edited_copies_of_items_are_found(spark, odd):
    edited = A.upper().replace("EPSILON", "changed").replace("NU XI", "NU, extra XI") + "!!"
    docs = odd.select("doc_id", "text").union(
        spark.createDataFrame(
            [(50, f"{B} {edited} {B}"), (51, "nothing of that kind here at all")], "doc_id long, text string"
        )
    )
    items = spark.createDataFrame([(7, A), (8, "word"), (9, None), (10, A)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.leaked_items(docs, items).collect()}
    assert {i for i, _ in found} == {1, 2, 3, 10, 50}
    assert {j for _, j in found} == {7, 10}
    assert found[1, 7] == 1.0 and 0.5 <= found[50, 7] < 1.0


def test_copies_are_found_by_whatever_seeds_the_edits_leave(spark):
    # made-up items; every fifth word of the copies is changed, and other documents have the items whole
    rng = np.random.default_rng(3)
    items = [[f"w{x}" for x in rng.integers(0, 5000, 40)] for _ in range(30)]
    edited = [[f"new{i}" if i % 5 == 4 else w for i, w in enumerate(words)] for words in items]
    docs = [(i, " ".join(["before", *words, "after"])) for i, words in enumerate(edited)]
    docs += [(100 + i, " ".join(words)) for i, words in enumerate(items)]
    found = decontaminate.leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i + k, i) for i in range(30) for k in (0, 100)}
    assert all(r.similarity >= 0.7 for r in found)


def test_alignment_scores_match_plain_smith_waterman():
    rng = np.random.default_rng(5)
    for _ in range(20):
        item, passage = rng.integers(1, 5, 8).astype(np.uint64), rng.integers(1, 5, 14).astype(np.uint64)
        table = np.zeros((9, 15), int)
        for i in range(1, 9):
            for j in range(1, 15):
                table[i, j] = max(
                    0,
                    table[i - 1, j - 1] + (2 if item[i - 1] == passage[j - 1] else -1),
                    table[i - 1, j] - 1,
                    table[i, j - 1] - 1,
                )
        assert decontaminate.align(item, passage[None, :])[0][0] == table.max()


def test_pieces_equal_the_library_and_decode(spark, odd):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())
    texts = odd.select("doc_id", "text").union(table_docs(spark).select(F.col("doc_id") + 1000, "text"))
    texts = texts.union(
        spark.createDataFrame(
            [(100, "  two  blanks \n\t tab "), (101, "aaaaaaa aaaa"), (102, "‍<s> </s>"), (103, "y" * 3000)],
            "doc_id long, text string",
        )
    )
    rows = pieces.decoded(pieces.encoded(texts, pieces.model_file()), pieces.model_file()).collect()
    assert len(rows) == texts.count()
    for r in rows:
        assert r.token_ids == library.encode(r.text or "")
        assert r.decoded_text == (r.text or "")


def accuracy(found, labels, name):
    rows = found.join(labels, "doc_id").where("held_out").select("predicted", name).collect()
    assert len(rows) > 50
    return sum(r[0] == r[1] for r in rows) / len(rows)


def test_classifiers_are_accurate_on_held_out_documents(spark):
    data = sf_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(data, "labels.parquet"))
    assert accuracy(toxicity.corpus_toxicity(spark, data), labels, "toxic") > 0.96
    assert accuracy(text_quality.corpus_quality(spark, data), labels, "quality") > 0.98


def test_insults_with_gaps_and_inserted_characters_score_high(spark):
    # made-up insults and neutral words
    insult, neutral = ["grubnak", "wozzlefit"], B.split() + A.split()
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for i in range(300):
        words = list(rng.choice(neutral, 30))
        if i % 3 == 0:
            words[5] = insult[i % 2]
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    machine = toxicity.train(pa.array(texts), np.array(labels))
    score = machine.evidence(
        pa.array(["grubnak", "gru-b.nak", "g r u b n a k", "grubbnak", "seventeen", "", None])
    )[:, 0]
    assert score[:3].min() > 0.8 and score[3] > 0.4 and score[4:].max() < 0.3


def test_machine_learns_from_2500_documents_of_each_class(spark, monkeypatch):
    docs = spark.range(5400).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: np.bincount(labels).tolist())
    assert toxicity.train_on(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))) == [2500, 2500]


def test_training_gives_its_memory_back(spark):
    """What the allocator keeps of it would add to everything that the session does later."""

    def held():
        found = re.findall(r"Pss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())
        return int(found[0]) // 1024

    # made-up words; every other document has an insult
    words = "concat_ws(' ', transform(sequence(1, 300), i -> translate(hex(xxhash64(id, i) % 99999), '0123456789', 'ghijklmnop')))"
    docs = spark.range(2000).selectExpr("id doc_id", f"concat({words}, if(id % 2 = 1, ' stupid idiot', '')) text")
    machine = toxicity.train_on(docs, docs.selectExpr("doc_id", "doc_id % 2 toxic"))
    after = held()
    give_back()
    assert after - held() < 10
    assert machine.weights.any()


def test_scores_of_odd_texts_are_defined(spark, odd):
    machine = toxicity.train(pa.array(["bad thing", "good day"]), np.array([1, 0]))
    scores = [r.toxicity for r in toxicity.scored(odd, machine).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    one_class = toxicity.train(pa.array(["good day"]), np.array([0]))
    assert one_class.probability(pa.array(["x"]))[0] < 0.5
    rows = text_quality.measured(odd)
    model = text_quality.fit(
        rows, spark.createDataFrame([(1, 1), (2, 1), (13, 0), (4, None)], "doc_id long, quality int")
    )
    scores = [r.score for r in text_quality.score_texts(rows, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_kept_text_digest_of_the_corpus_job(spark):
    data = sf_dir("sf0.001")
    want = without_repeats([(r.doc_id, r.text) for r in table_docs(spark).collect()])
    for r in repeats.corpus_without_repeats(spark, data).collect():
        assert (r.n_words, r.n_removed) == want[r.doc_id][:2]
        assert r.kept_sha256 == hashlib.sha256(want[r.doc_id][2].encode()).hexdigest()
