"""Groups of similar shingle sets against all pairs. All texts are made up."""

import random

import pytest

from bizmetrics.llm import jaccard_join
from bizmetrics.llm.jaccard_join import similar_sets

SCHEMA = "doc_id bigint, text string, id int, row int, node int, size int, token int"


def grouped(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    """(id, set size, least id reachable), from a comparison of all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)


def made_up(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]

    def prose(n: int) -> list[str]:
        return [rnd.choice(words) for _ in range(n)]

    line = prose(12)
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d", "a b c d e", " ".join(prose(6000))]
    for size in (9, 30, 90, 200):
        base = prose(size)
        for _ in range(40):  # near copies on both sides of the limit
            copy = base[:]
            for _ in range(rnd.randint(0, max(1, size // 25))):
                copy[rnd.randrange(size)] = rnd.choice(words)
            texts.append(" ".join(copy).upper() if rnd.random() < 0.1 else "\t".join(copy))
    texts += [" ".join(prose(rnd.randint(2, 40)) + line + prose(rnd.randint(0, 9))) for _ in range(120)]
    texts += [" ".join(line)] * 30
    rows = list(enumerate(texts, 10))
    rnd.shuffle(rows)
    return [*rows, rows[0], rows[1], (None, texts[60]), (None, "nobody else writes this line"), (None, None)]


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    rows = made_up(n)
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], SCHEMA).repartition(5)
    found = sorted((tuple(r) for r in similar_sets(docs, shingle=n, percent=percent).collect()), key=str)
    assert found == grouped(rows, n, percent)
    assert len({r[2] for r in found}) < len(rows) - 100


def test_an_empty_table(spark):
    assert similar_sets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tokens_are_shuffled_once_to_find_shared_ones(spark, monkeypatch):
    plans, store = {}, jaccard_join.store

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(jaccard_join, "store", watched)
    similar_sets(spark.createDataFrame(made_up(1), "doc_id long, text string"))
    assert plans["shared_tokens"].count("Exchange") == 1


def test_only_texts_that_pass_all_orders_are_moved(spark, monkeypatch):
    stored, store = {}, jaccard_join.store

    def watched(df, name):
        stored.setdefault(name, []).append(store(df, name))
        return stored[name][-1]

    monkeypatch.setattr(jaccard_join, "store", watched)
    # Made-up texts in a ring, each of which shares half of its words with the next.
    parts = [" ".join(f"p{i}w{j}" for j in range(60)) for i in range(40)]
    ring = [(1000 + i, f"{parts[i - 1]} {parts[i]}") for i in range(40)]
    similar_sets(spark.createDataFrame(made_up(2) + ring, "doc_id long, text string"))
    assert not any("text" in table.columns for tables in stored.values() for table in tables)
    pairs = [{n for row in table.collect() for n in row} for table in stored["near_pairs"]]
    assert [{row.node for row in table.collect()} for table in stored["compared_sets"]] == pairs
    assert 0 < len(pairs[0]) < stored["candidate_sets"][0].count()
