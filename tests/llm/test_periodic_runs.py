"""Periodic runs against a direct search for every period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from dosewise.llm.periodic_runs import periodic_runs, runs_in

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(words, least=24, periods=3):
    """Start, length and smallest period of each run."""
    found = {}
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, periods * q) and j > i:
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def test_random_documents():
    rng = random.Random(7)
    for _ in range(300):
        docs = []
        for _ in range(rng.randrange(1, 6)):
            size, kinds = rng.choice([0, 5, 23, 24, 60, 300]), rng.choice([1, 2, 3, 50])
            words = [rng.randrange(kinds) for _ in range(size)]
            for _ in range(rng.randrange(3) if size else 0):  # copy earlier words onwards
                start, period = rng.randrange(size), rng.randrange(1, max(2, size // 4))
                for i in range(start + period, min(size, start + rng.randrange(size + 1))):
                    words[i] = words[i - period]
            docs.append(words)
        bounds = np.concatenate([[0], np.cumsum([len(d) for d in docs])]).astype(np.int64)
        runs = runs_in(np.array(sum(docs, []), np.int32), bounds, 24, 3).tolist()
        for i, words in enumerate(docs):
            assert [tuple(r[1:]) for r in runs if r[0] == i] == direct(words)


def test_texts_with_odd_rows(spark):
    # made-up texts
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, "one two three " * 10 + "end"),
        (4, "one two three " * 10 + "end"),
        (5, "ha " * 23),
        (6, " ha " * 24),
        (7, "Ha ha " * 12),
        (8, "start " + "é\x1cü 日本 " * 12 + "日本"),
        (9, "x " * 150_000),
        (10, " ".join(f"w{i % 7001}" for i in range(30_000))),
        (None, "no id " * 20),
    ]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in texts], "doc_id long, text string, runs string, n_words int")
    rows = periodic_runs(docs.repartition(3)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in texts if i is not None)
    of = dict(texts)
    for row in rows:
        words = WORD.findall(of[row.doc_id] or "")
        runs = [tuple(r) for r in row.runs]
        assert row.n_words == len(words)
        if row.doc_id < 9:
            assert runs == direct(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in rows}
    assert found[9] == [(0, 150_000, 1)]
    assert found[10] == [(0, 30_000, 7001)]


def test_empty_table_and_wrong_arguments(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(empty).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(empty, least_periods=2)
