"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read
again before the next one. All but the last keep the columns of ``docs``. Null texts count as
empty, and repeated rows as copies of each other. Stages that score or change texts run at
once, so that they send small batches to Python whatever the session's setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.llm.bpe import read_tokenizer
from bizmetrics.llm.frames import documents, small_batches, store
from bizmetrics.llm.jobs import GOOD, quality_model
from bizmetrics.llm.packing import pack
from bizmetrics.llm.passages import remove_repeated_passages
from bizmetrics.llm.personal_data import fit_tagger, masked
from bizmetrics.llm.quality_model import quality
from bizmetrics.llm.simhash import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; empty ones get the score of a text without features."""
    model = quality_model(spark, docs, data_dir)
    with small_batches(spark):
        return store(docs.filter(quality(F.col("text"), model) >= GOOD), "good_documents")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the least id.

    Documents without an id come last; among equal ids, a hash of the text decides.
    """
    key = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", F.xxhash64("text").alias("hash"))
    keyed = docs.withColumn("_document", key)
    with small_batches(spark):
        groups = near_duplicates(keyed, id_col="_document", shingle=4, max_bits=4)
    first = groups.filter(F.col("_document") == F.col("component_id")).select("_document")
    return keyed.join(first, "_document", "left_semi").dropDuplicates(["_document"]).select(docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of 35 words or more that occur more than once; null texts become empty."""
    carry = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeated_passages(docs, carry=carry, keep_layout=True)
    return left.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("kept").cast("bigint")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; null texts stay null."""
    clean = docs.withColumn("text", masked(F.col("text"), fit_tagger(docs)))
    with small_batches(spark):
        return store(clean.withColumn("n_chars", F.length("text").cast("bigint")), "masked_documents")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024; an empty text is its end token."""
    with small_batches(spark):
        return pack(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_passages),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
