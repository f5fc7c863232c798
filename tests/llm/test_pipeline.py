"""The corpus pipeline from end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from longdoc.sources import storage

OWN = ("_share", "_row", "_times", "_file_path")


@pytest.fixture()
def folder(spark, data_dir, out_dir):
    """Documents with own columns of odd names, repeated and missing ids, and texts that share an id."""
    source = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumns({name: F.lit("own") for name in OWN})
    long = docs.where("length(text) > 1500 and doc_id < 400")
    shared = long.withColumns({"doc_id": F.lit(3).cast("long"), "text": F.reverse(F.split("text", " "))}).withColumn("text", F.array_join("text", " "))
    without = long.where("doc_id < 100").withColumns({"doc_id": F.lit(None).cast("long"), "text": F.array_join(F.shuffle(F.split("text", " "), F.lit(5)), " ")})
    docs.unionByName(shared).unionByName(without).write.parquet(f"{out_dir}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{out_dir}/benchmark.parquet")
    return out_dir


def test_stages_keep_columns_and_clean_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns + ["shard"] * (name == "sharding")
        assert {tuple(r) for r in docs.select(*OWN).distinct().collect()} == {("own",) * len(OWN)}
        if name in ("near_duplicates", "decontamination"):
            # Texts that share an id, or have none, are documents of their own.
            for own in ("doc_id = 3", "doc_id is null"):
                assert docs.where(own).count() > 0.8 * before.where(own).select("text").distinct().count()
    assert docs.select("text").distinct().join(before, "text", "left_anti").isEmpty()


def test_a_run_leaves_only_its_result(spark, folder):
    home = storage.job_path(spark)
    made = lambda: {f"{kind}/{name}" for kind in ("llm", "pipeline") for top in storage.list_names(spark, f"{home}/{kind}") for name in [f"{top}/{n}" for n in storage.list_names(spark, f"{home}/{kind}/{top}")]}
    before = made()
    result = corpus_pipeline.run(spark, folder)
    assert len(made() - before) == 1
    assert result.count() > 0 and result.columns[-1] == "shard"
