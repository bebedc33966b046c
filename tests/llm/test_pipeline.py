"""The corpus pipeline over the smallest and the odd tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_drop_rows(spark, tables_root, tables):
    folder = str(tables_root / tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    if tables == "odd":
        docs = docs.withColumn("verdict", docs.lang).withColumn("found", docs.lang).limit(300)
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        assert 0 < docs.count() <= count, name
        count = docs.count()
        assert name == "encoding" or docs.columns == columns, name
