"""The operators applied to the whole ``documents`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.llm.bpe import decode, encode, read_tokenizer
from bizmetrics.llm.frames import documents
from bizmetrics.llm.host_rules import host_rules
from bizmetrics.llm.jaccard_join import similar_sets
from bizmetrics.llm.packing import pack
from bizmetrics.llm.passages import remove_repeated_passages
from bizmetrics.llm.personal_data import fit_tagger, personal_data
from bizmetrics.llm.quality_model import fit_quality, quality
from bizmetrics.llm.secrets import find_secrets
from bizmetrics.llm.simhash import near_duplicates
from bizmetrics.llm.suffix_runs import remove_repeated_bytes
from bizmetrics.llm.weighted_samples import compare_with_next
from bizmetrics.llm.word_runs import word_runs


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    return host_rules(documents(spark, data_dir))


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, with a digest of those that patterns alone find."""
    found = find_secrets(documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        _listed(F.col("spans")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups by fingerprints of four-word shingles, four bits apart at most."""
    return near_duplicates(documents(spark, data_dir), shingle=4, max_bits=4)


#: Labels of these documents, told by a checksum of the id, are never learnt from.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"
#: Scores from here on count as good.
GOOD = 0.7


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> tuple:
    """A quality model learnt from the labels that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_quality(docs, labels.filter(f"not {HELD_OUT}"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = documents(spark, data_dir)
    score = quality(F.col("text"), quality_model(spark, docs, data_dir))
    return docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    Lowers the session's number of rows per Arrow batch, as ids and decoded texts take
    several times the memory of the texts.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= 1000:
        spark.conf.set(rows, "1000")
    tokenizer = read_tokenizer("word_bpe_49k.json", tokenizer_dir)
    ids = documents(spark, data_dir).select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokenizer, words=False), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack(documents(spark, data_dir), read_tokenizer("byte_bpe_50k.json", tokenizer_dir))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of what patterns alone find."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", personal_data(F.col("text"), fit_tagger(docs)).alias("spans"))
    base = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how near they are."""
    return compare_with_next(documents(spark, data_dir))


def remove_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words found more than once."""
    out = remove_repeated_passages(documents(spark, data_dir))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def remove_shared_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes found more than once."""
    out = remove_repeated_bytes(documents(spark, data_dir))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def report_word_runs(docs: DataFrame) -> DataFrame:
    """Digests of the word runs in every text and of what is left without them.

    ``start``, ``length`` and ``period`` describe the run that repeats most often for its
    period; all are null in a text without runs.
    """
    found = docs.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), stronger)
    return found.select("doc_id", "runs", "collapsed", strongest.alias("r")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"r.{c}").alias(c) for c in ("start", "length", "period")),
        F.call_function("div", 1000 * F.col("r.length"), F.col("r.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def group_similar_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their four-word shingles."""
    return similar_sets(documents(spark, data_dir), shingle=4, percent=85)
