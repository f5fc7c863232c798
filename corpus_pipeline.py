"""From raw documents to a sharded training corpus, one stage at a time.

Each stage works on all that the one before it kept: documents in a known
language, one of each group of near duplicates, none that holds benchmark text,
mixed to the sources' target weights and dealt to shards. Stages are separated
by Parquet tables, so a failed stage starts again from its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.llm.contamination import without_benchmark_text
from longdoc.llm.languages import in_known_language
from longdoc.llm.mixing import mixed_documents
from longdoc.llm.near_duplicates import without_near_duplicates
from longdoc.llm.sharding import SHARDS, shard_of
from longdoc.llm.tables import read
from longdoc.sources import storage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_text(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ``shard`` (0 to 15) that each belongs to."""
    return docs.withColumn("shard", shard_of(F.col("doc_id").cast("string"), [1.0] * SHARDS))


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    Each stage's output is written once; it goes, with all that the stage wrote
    on the way, as soon as the next stage has its own. The last one stays.
    """
    docs, done = read(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = storage.output_path(spark, "pipeline", name)
        with storage.scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if done:
            storage.delete_own(spark, done)
        docs, done = spark.read.parquet(path), path
    return docs
