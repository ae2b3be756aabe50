"""Word runs against a direct search of every period. All texts are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from bizmetrics.llm.jobs import report_word_runs
from bizmetrics.llm.word_runs import find_runs, word_runs


def searched(words: list[bytes], least: int, copies: int) -> list[tuple]:
    """(start, length, period) of all runs, by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // copies + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(least, copies * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((*run, q) for run, q in found.items())


def repetitive(rnd: random.Random) -> list[bytes]:
    kinds, words = rnd.choice([1, 2, 3, 30]), []
    for _ in range(rnd.randint(0, 5)):
        part = [b"%d" % rnd.randrange(kinds) for _ in range(rnd.randint(1, 25))]
        words += (part * rnd.randint(1, 9))[: -rnd.randint(1, len(part))]
    return words


@pytest.mark.parametrize("least, copies", [(24, 3), (3, 3), (10, 4)])
def test_runs_equal_those_of_a_direct_search(least, copies):
    rnd = random.Random(least)
    texts = [repetitive(rnd) for _ in range(400)]
    runs = 0
    for words, found in zip(texts, find_runs(texts, least, copies)):
        expected = searched(words, least, copies)
        assert [tuple(r) for r in found.T.tolist()] == sorted(expected, key=lambda r: (r[0], r[2]))
        runs += len(expected)
    assert runs > 100


def test_a_very_long_run_and_a_very_long_text():
    rnd = random.Random(3)
    words = [b"w%d" % rnd.randrange(5000) for _ in range(100_000)]
    assert find_runs([words])[0].shape[1] == 0
    assert find_runs([[b"a"] * 200_000, words[:30_000] * 4])[1].T.tolist() == [[0, 120_000, 30_000]]


def test_report_of_odd_rows(spark):
    song = " ".join(["la li lo"] * 10)
    texts = [None, "", " \n", "one two", f"so\t{song} é end", song, "x " * 24 + "y " * 48]
    schema = "doc_id bigint, text string, runs int, collapsed int, found int"
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)] + [(5, song, 1, 2, 3), (None, song, 1, 2, 3)], schema)
    rows = sorted(report_word_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert [tuple(r) for r in rows[:3]] == [(i, 0, None, None, None, None, digest(""), digest("")) for i in range(3)]
    assert tuple(rows[4]) == (4, 1, 1, 30, 3, 10_000, digest("1,30,3\n"), digest("so la li lo é end"))
    assert rows[5] == rows[6] and rows[8][1:] == rows[5][1:]
    last = next(r for r in rows if r.doc_id == 6)
    assert tuple(last)[1:7] == (2, 24, 48, 1, 48_000, digest("0,24,1\n24,48,1\n"))
    assert last.collapsed_sha256 == digest("x y")
    assert report_word_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        word_runs(F.col("text"), copies=2)
