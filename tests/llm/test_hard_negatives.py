"""Hard negatives against a full sort of all scores. All vectors are made up."""

import math
import random

from pyspark.sql import functions as F

from bizmetrics.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<double>, label int, score int, anchor_id int, hash int, size int"


def mined(rows: list[tuple], scale: int = 256, positives: int = 5, negatives: int = 10) -> list[tuple]:
    """What a sort of every anchor's scores gives."""
    usable = {r[:1] + (tuple(r[1] or ()),) + r[2:3] for r in rows if r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    whole = [(i, [math.floor(x * scale) for x in v], label) for i, v, label in usable]
    out = []
    for i, v, label in whole:
        if i % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in whole if j != i and len(w) == len(v))
            for p, j, _ in [s for s in scores if s[2] == label][:positives]:
                near = [(-n, k) for n, k, m in scores if m != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
                out += [(i, j, rank, k, -p, n) for rank, (n, k) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_those_of_a_full_sort(spark, monkeypatch):
    rnd = random.Random(5)
    rows = [(i, [rnd.choice([-0.1, 0.0, 0.05, 0.1, 0.11]) for _ in range(6)], rnd.randrange(3)) for i in range(1500)]
    rows += [(i, rows[0][1], i % 3) for i in range(1500, 2100)]  # one very common vector
    rows += [(3000, [1.0, 2.0], 1), (3001, [1.0, 2.0], 1), (3002, [0.5, 1.0], 2), (3100, [0.0] * 6, 1)]
    rows += [(4000, None, 1), (4001, [], 1), (4002, [math.nan] * 6, 1), (4003, [math.inf] * 6, 1), (4004, [None] * 6, 1), (4005, [0.1] * 6, None)]
    rows += [rows[7], rows[7], (8, [0.1] * 6, 1), (5000, [1e12, 1e12], 1)]
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], SCHEMA)
    monkeypatch.setattr(hn, "ROWS", 300)
    monkeypatch.setattr(hn, "ANCHORS", 5)
    found = hn.hard_negatives(docs, F.col("vec_id") % 100 == 0)
    expected = mined(rows)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 300
    assert hn.hard_negatives(docs.limit(0), F.col("vec_id") % 100 == 0).count() == 0
