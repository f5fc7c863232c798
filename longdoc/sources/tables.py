"""Reading the Parquet tables a dataset is delivered as."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.schema import (
    COUNTED_SCHEMA,
    FEED_SCHEMA,
    FLAT_WITH_SPLIT_SCHEMA,
    PAPER_WITH_SPLIT_SCHEMA,
)

TABLE_SCHEMAS = {
    "papers": PAPER_WITH_SPLIT_SCHEMA,
    "counted_papers": COUNTED_SCHEMA,
    "flat_pairs": FLAT_WITH_SPLIT_SCHEMA,
    "paper_feed": FEED_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset folder with its explicit schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_papers(spark: SparkSession, root: str, splits=None) -> DataFrame:
    """Raw papers, optionally only some splits (the filter reaches the scan)."""
    df = read_table(spark, root, "papers")
    if splits is not None:
        df = df.where(F.col("split").isin(list(splits)))
    return df


def read_split(spark: SparkSession, root: str, split: str) -> DataFrame:
    """One split of the raw papers without its split column."""
    return read_papers(spark, root, [split]).drop("split")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and read it back.

    Cuts the lineage at a shared, durable table: later steps and retries read
    the files instead of recomputing (and re-tokenizing) the input.
    """
    schema = df.schema
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
