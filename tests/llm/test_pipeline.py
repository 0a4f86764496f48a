"""The whole corpus pipeline on documents with columns that its stages might use themselves."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sparkgrid.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, sf_small, tmp_out):
    names = ["score", "scores", "kept_text", "row_place", "place", "label", "c0"]
    docs = read_table(spark, sf_small, "documents")
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names}).limit(150)
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    read_table(spark, sf_small, "labels").write.parquet(f"{tmp_out}/labels.parquet")
    before = spark.read.parquet(f"{tmp_out}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, before, tmp_out).write.parquet(f"{tmp_out}/{name}")
        kept = spark.read.parquet(f"{tmp_out}/{name}")
        assert kept.columns == before.columns
        rows = {tuple(r) for r in before.collect()}
        assert 0 < kept.count() <= len(rows) and {tuple(r) for r in kept.collect()} <= rows
        before = kept
    packed = corpus_pipeline.run(spark, tmp_out).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept.select("doc_id").collect()}
    sequences = defaultdict(int)
    for r in packed:
        sequences[r.sequence_id] += r.length
    assert np.max(list(sequences.values())) <= 2048
