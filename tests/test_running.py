"""Distributed running totals: same crossings as a row-by-row scan, with one hot key and negative values."""

import random

from dosewise.operators.running import first_threshold_crossings


def test_crossings_match_a_sequential_scan(spark):
    rng = random.Random(5)
    rows = []
    # Made-up events: key 1 holds most rows; values include negative corrections.
    for i in range(6000):
        k = 1 if i % 10 else rng.randint(2, 40)
        rows.append((k, rng.randint(0, 500), i, rng.choice([1, 2, 3, 5, 8, -4, -20])))
    df = spark.createDataFrame(rows, "k int, t int, rid int, v int")
    starts = spark.createDataFrame([(1, -50), (2, 490)], "k int, _start int")
    got = {
        r.k: (None if r._crossing is None else (r._crossing.t, r._crossing.rid), r._total)
        for r in first_threshold_crossings(df.repartition(7), ["k"], ["t", "rid"], "v", 300, start=starts).collect()
    }
    start_of = {1: -50, 2: 490}
    expected = {}
    for k in {r[0] for r in rows}:
        run = start_of.get(k, 0)
        first = None
        for _, t, rid, v in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            run += v
            if first is None and run >= 300:
                first = (t, rid)
        expected[k] = (first, run)
    assert got == expected
