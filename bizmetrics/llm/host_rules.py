"""Quality rules for documents, made stricter on hosts whose documents often fail them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmetrics.llm.frames import SPACE, let, spread_join, store

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows of eight that occur twice or more, from the words' hashes.

    Windows are compared by a 64-bit hash. Only a text with a repeated window is sorted.
    """

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            last = F.size(rows) - 1

            def twin(row: Column, i: Column) -> Column:
                before = (i > 0) & (F.get(rows, i - 1)["h"] == row["h"])
                return before | ((i < last) & (F.get(rows, i + 1)["h"] == row["h"]))

            return F.array_sort(F.transform(F.filter(rows, twin), lambda row: row["i"]))

        def extend(state: Column, start: Column) -> Column:
            end = start + WINDOW
            return F.struct(
                (state["n"] + end - F.greatest(state["end"], start)).alias("n"), end.alias("end")
            )

        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        count = F.aggregate(let(ordered, repeated), nothing, extend, lambda state: state["n"])
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(0)

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))))

    return let(hashes, lambda h: F.when(F.size(h) > WINDOW, let(windows(h), covered)).otherwise(0))


def text_measures(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).cast("long").alias("n_repeat_words"),
        )

    return let(words, counts)


def beta_prior(docs: int, failed: int, hosts: int, squares: float, sizes: float) -> tuple[float, float]:
    """Mean and weight, in documents, of the beta distribution that the hosts' failure rates follow.

    ``squares`` is the sum over hosts of failures squared by documents, and ``sizes`` that of
    documents squared. Hosts count by their documents. Of the variation between hosts, what
    chance would bring about is taken off, with one standard deviation more, so that hosts
    of one document say nothing about it. The weight is 2, that of a flat prior, at least.
    """
    mean = failed / docs if docs else 0.0
    if not 0 < mean < 1:
        return mean, 1e6
    free = hosts - 1
    beyond = (squares - docs * mean**2) / (mean * (1 - mean)) - free - (2 * free) ** 0.5
    if beyond <= 0:
        return mean, 1e6
    return mean, min(max((docs - sizes / docs - free) / beyond - 1, 2.0), 1e6)


def host_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    poor_host: float = 0.5,
) -> DataFrame:
    """Judge every document by rules of its own and by the record of its host.

    A document fails outright with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of its words in repeated windows. The share of such
    failures per host is shrunk towards the mean of all documents, by a beta prior fitted to
    the hosts' shares, so that a host with few documents is not condemned by them. On a host
    whose shrunk share reaches ``poor_host``, documents must also pass the strict rules:
    half the repeats, fewer than one symbol per two words, and no repeated lines.

    Returns one row per input row: the id, the counts, ``host_fail_rate``, ``base_failed``
    and ``kept``. Null and empty texts have no words and fail. Documents without a host are
    judged as one host. Other columns are ignored; repeated rows are judged one by one.
    """
    found = docs.select(
        F.col(id_col).alias(id_col), F.col(host_col).alias("host"), text_measures(F.col(text_col)).alias("m")
    ).select(id_col, "host", "m.*")
    repeats, words = F.col("n_repeat_words") * 100, F.col("n_words")
    measured = store(
        found.withColumn("base_failed", (words < min_words) | (repeats > words * max_repeat_percent)),
        "host_rules",
    )
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("docs"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    n, x = F.col("docs"), F.col("failed")
    sums = hosts.agg(F.sum(n), F.sum(x), F.count("*"), F.sum(x * x / n), F.sum(n * n)).first()
    mean, weight = beta_prior(*(v or 0 for v in sums))
    rates = hosts.select("host", ((F.col("failed") + mean * weight) / (F.col("docs") + weight)).alias("host_fail_rate"))
    strict = (
        (repeats * 2 > words * max_repeat_percent) | (F.col("n_symbols") * 2 > words) | (F.col("n_dup_lines") > 0)
    )
    doubtful = (F.col("host_fail_rate") >= poor_host) & strict
    return (
        spread_join(measured, rates, "host")
        .withColumn("kept", ~F.col("base_failed") & ~doubtful)
        .drop("host")
    )
