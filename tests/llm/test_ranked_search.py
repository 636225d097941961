"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from dosewise.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, top=10):
    counts = [(i, terms(t)) for i, t in docs if i is not None]
    documents = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    having = Counter(x for _, c in counts for x in c)
    found = []
    for item in {i for i, _ in items if i is not None}:
        query = {x for i, t in items if i == item for x in terms(t)}
        scores = []
        for doc_id, c in counts:
            if c:
                m = 10 + 90 * sum(c.values()) * documents // length
                score = sum(
                    math.floor(1000 * math.log((2 * documents + 2) / (2 * having[x] + 1)))
                    * (10**9 * c[x] // (1000 * c[x] + 8 * m))
                    for x in query
                    if c[x]
                )
                if score:
                    scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def rows(df):
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in df.collect())


def test_random_texts_with_ties(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words, range(40, 0, -1), k=rng.randrange(1, 60)))) for i in range(300)]
    docs += [(300 + i, docs[i % 5][1]) for i in range(60)]  # copies tie
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(25)]
    shuffled = rng.sample(docs, len(docs))
    found = ranked_documents(
        spark.createDataFrame(shuffled, "doc_id long, text string").repartition(7),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert rows(found) == ranked(docs, items)


def test_odd_rows(spark):
    # made-up texts
    docs = [(1, None), (2, ""), (3, "--- !!"), (4, "Été à Café_2 x"), (5, "cafe CAFÉ"), (6, "été " * 20_000), (None, "x")]
    docs += [(7, "x\x00y"), (7, "x\x00y")]
    items = [(1, "été"), (2, None), (3, "x x Y"), (3, "2"), (None, "x"), (4, "nowhere"), (5, "?")]
    found = ranked_documents(
        spark.createDataFrame([(i, t, 1, "r") for i, t in docs], "doc_id long, text string, score int, rank string"),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, query int"),
        top=3,
    )
    assert rows(found) == ranked(docs, items, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "x")], "id long, text string")
    assert ranked_documents(docs, one.toDF("item_id", "text")).count() == 0
    assert ranked_documents(one.toDF("doc_id", "text"), items).count() == 0
