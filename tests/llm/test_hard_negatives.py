"""Hard negatives against a brute-force search, on vectors built here."""

import math
import random

import numpy as np

from reviewpulse.llm.hard_negatives import hard_negatives, vertical_scan

SCHEMA = "vec_id long, embedding array<double>, label int, row long, score string, parts int"


def brute(rows, positives=5, negatives=3, shares=(50, 95)):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, va, la) in enumerate(usable):
        if anchor is None or anchor % 5:
            continue
        scored = sorted((-sum(map(int.__mul__, va, v)), i, label) for b, (i, v, label) in enumerate(usable)
                        if b != a and len(v) == len(va))
        for ps, positive, _ in [s for s in scored if s[2] == la][:positives]:
            fit = [(i, -s) for s, i, label in scored if label != la and shares[0] * -ps <= 100 * -s <= shares[1] * -ps]
            out += [(anchor, positive, k + 1, i, -ps, s) for k, (i, s) in enumerate(fit[:negatives])]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) + (i % 3 == d % 3) for d in range(12)], i % 3) for i in range(160)]
    rows += [(200 + i, rows[3][1], i % 2) for i in range(30)]
    rows += [(300, None, 1), (305, [1.0] * 12, None), (310, [1.0, None] + [0.0] * 10, 1), (315, [math.nan] * 12, 2),
             (320, [math.inf] * 12, 0), (325, [0.0] * 12, 0), (330, [], 1), (331, [], 1), (332, [], 0), (335, [1.0, 2.0], 1),
             (336, [1.0, 2.5], 1), (337, [0.5, 1.5], 0), rows[5], rows[6]]
    vectors = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    got = hard_negatives(vectors, vectors["vec_id"] % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows)
    assert hard_negatives(vectors.limit(0), vectors["vec_id"] % 5 == 0).count() == 0


def test_scan_keeps_what_bounds_cannot_rule_out():
    rng = np.random.default_rng(1)
    for _ in range(50):
        columns = rng.integers(-9, 9, (20, 40))
        anchor, k = rng.integers(-9, 9, 20), int(rng.integers(1, 6))
        windows = [(-(1 << 40), 1 << 40), (int(rng.integers(-200, 0)), int(rng.integers(0, 200)))]
        rows = np.flatnonzero(rng.random(40) < 0.8)
        scores = anchor @ columns
        found = vertical_scan(anchor, columns, columns.min(axis=1), columns.max(axis=1), rows, windows, k)
        for (first, last), (best, best_scores) in zip(windows, found):
            expected = sorted((-scores[r], r) for r in rows if first <= scores[r] <= last)[:k]
            assert list(zip(-best_scores, best)) == expected
