"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longdoc.sources.storage import run_path
from longdoc.sources.tables import table_path

def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then read a durable table instead of repeating the work, and a
    lost executor costs no more than its current tasks.
    """
    path = run_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a whole number of its own for every row.

    It follows from the row's file and place in it, so it is the same whenever
    the table is read. Rows that aren't read straight from Parquet files are
    written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = keep(docs, "rows")
    path, number = unused(docs, "_file_path"), unused(docs, "_file_number")
    # One row per file, so safe to order in one task and to broadcast.
    files = docs.select(F.col("_metadata.file_path").alias(path)).distinct()
    files = files.withColumn(number, F.row_number().over(Window.orderBy(path)).cast("long"))
    rows = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(name))
    rows = rows.join(F.broadcast(files), path)
    return rows.select(*docs.columns, (F.shiftleft(number, 40) + F.col(name)).alias(name))
