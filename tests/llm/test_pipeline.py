"""Stages of the corpus pipeline over small tables with odd rows. The texts are made up."""

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n_chars bigint, source string"


def test_one_document_of_each_group_stays(spark):
    one, two = " ".join(f"w{i}" for i in range(80)), " ".join(f"x{i}" for i in range(80))
    rows = [(4, one), (2, one), (2, one), (None, one), (None, two), (None, two), (7, None), (5, "")]
    docs = spark.createDataFrame([(i, t, len(t or ""), "a") for i, t in rows], SCHEMA)
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, two), (2, one), (5, "")]


def test_personal_data_is_masked_in_all_texts(spark):
    texts = [None, "", "plain", *(f"call +49 30 1234{i}567 or write to b{i}@example.org" for i in range(10, 60))]
    docs = spark.createDataFrame([(i, t, 0, "a") for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert [clean[i] for i in range(3)] == texts[:3]
    assert all(clean[i] == "call [phone] or write to [email]" for i in range(3, len(texts)))
