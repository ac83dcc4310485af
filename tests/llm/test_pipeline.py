"""The pipeline over a small folder: stages narrow the documents, keep their columns and end in token ids."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tests.conftest import sample


def test_stages(spark):
    folder = sample("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] > sizes[3] > 0 and sizes[4] >= sizes[3]
    assert corpus_pipeline.encode(spark, docs, folder).count() == sizes[4]


def test_stages_keep_columns_of_any_name(spark):
    """The added names are those that operators give to their own results."""
    folder = sample("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("score", "rate", "copy", "copies", "tokens", "shares", "kept", "n_words", "document"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert found.where(" or ".join(f"{name} <> concat('{name}', doc_id)" for name in docs.columns[5:])).count() == 0
