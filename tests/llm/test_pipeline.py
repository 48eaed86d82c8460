"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from usagelens.llm.common import read


def test_near_copies_leave_one_document(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, 0), (2, text, 0), (2, text, 0), (3, f"{text} more", 0), (4, "something else", 0), (4, "another text", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id > 3 else 0 for r in kept.collect()) == [0, 4, 4]


def test_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = first = read(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.dtypes == first.dtypes
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert 0 < docs.count() < first.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()
