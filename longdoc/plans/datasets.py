"""Dataset layout jobs: JSON-lines round trips, per-split folders, single-file
exports, partitioning by id and pooling splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.operators import ordering as oo
from longdoc.operators.partitioning import partition_by_id
from longdoc.plans.counting import combine
from longdoc.schema import PAPER_COLUMNS, PAPER_SCHEMA, PAPER_WITH_SPLIT_SCHEMA
from longdoc.sources import jsonl, storage
from longdoc.sources.tables import read_papers, read_split

DEFAULT_PARTITIONS = 500

PAPERS_SQL = """SELECT article_id, article_text, abstract_text, labels, section_names, sections, split FROM papers"""

SINGLE_FILE_LINES_SQL = """SELECT split, CAST(row_number() OVER (PARTITION BY split ORDER BY md5('42:' || article_id), article_id) AS BIGINT) AS line_no,
  article_id FROM papers"""

ROWS_PER_ID_SQL = """SELECT article_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(1 AS BIGINT) AS n_partitions FROM papers GROUP BY article_id"""

COMBINED_SPLITS_SQL = """SELECT article_id, article_text, abstract_text, labels, section_names, sections, split AS source_split
FROM papers WHERE split IN ('val', 'test')"""


def jsonl_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the papers as JSON lines and read them back with the paper schema."""
    out = out or storage.output_path(spark, "jsonl_roundtrip", storage.scope_of(root), "papers")
    jsonl.write_jsonl(read_papers(spark, root), out)
    return jsonl.read_jsonl(spark, out, PAPER_WITH_SPLIT_SCHEMA)


def split_folders_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one JSON-lines folder per split and read the root back with the split column."""
    out = out or storage.output_path(spark, "split_folders_roundtrip", storage.scope_of(root), "splits")
    papers = read_papers(spark, root)
    jsonl.write_splits(papers, out)
    return jsonl.read_splits(spark, out, schema=PAPER_SCHEMA)


def single_file_export(
    spark: SparkSession, root: str, seed: int = oo.DEFAULT_SEED, out: str | None = None
) -> DataFrame:
    """Publish each split as one JSON-lines file in seeded order; returns its lines.

    Sorting a file by hash and id gives that order, so positions aren't computed.
    """
    out = out or storage.output_path(spark, "single_file_export", storage.scope_of(root), "files")
    hashed = read_papers(spark, root).withColumn("hash", oo.seed_hash(oo.known_id(), seed))
    jsonl.export_single_files(hashed, out, ["hash", "article_id"], columns=PAPER_COLUMNS)
    lines = jsonl.read_lines_numbered(spark, out)
    return lines.select(
        "split",
        "line_no",
        F.get_json_object("value", "$.article_id").alias("article_id"),
    )


def partition_by_id_check(spark: SparkSession, root: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Rows and distinct partitions per id after hash partitioning (always one partition)."""
    parted = partition_by_id(read_papers(spark, root), n)
    return (
        parted.select("article_id", F.spark_partition_id().alias("_p"))
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_p").alias("n_partitions"))
    )


def combine_splits(spark: SparkSession, root: str) -> DataFrame:
    """Val and test papers pooled by column name, each row keeping its source split."""
    test = read_split(spark, root, "test").withColumn("source_split", F.lit("test"))
    val = read_split(spark, root, "val").withColumn("source_split", F.lit("val"))
    # Columns in another order on one side: the union matches them by name.
    val = val.select(*reversed(val.columns))
    return combine(test, val).select(*PAPER_COLUMNS, "source_split")
