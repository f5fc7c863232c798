"""JSON Lines sources and sinks for paper tables.

A dataset on disk is JSON Lines: one paper object per line, one folder (or
one ``<split>.txt`` file) per split. Readers take an explicit schema; writers
replace their target folder and never write over their input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longdoc.schema import PAPER_SCHEMA, SPLITS
from longdoc.sources import storage

# Spark's folder name for rows whose partition value is null or empty.
_NULL_SPLIT = "__HIVE_DEFAULT_PARTITION__"


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = PAPER_SCHEMA) -> DataFrame:
    """Read one record per line, whatever the file extension.

    With ``schema=None`` the schema is inferred, which costs an extra pass.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_jsonl(df: DataFrame, path: str, single_file: bool = False, order_by: list[str] | None = None) -> None:
    """Write JSON lines, replacing the folder. Null fields are omitted.

    ``single_file`` writes one part file whose lines follow ``order_by``; all
    rows then pass through one task, so keep it for bounded outputs.
    """
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
    elif order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").json(path)


def read_split_lines(spark: SparkSession, root: str, splits: Iterable[str]) -> DataFrame:
    """The lines of the splits' text files, or folders of part files, as they are: (split, file_name, line).

    Only a line feed ends a line. A split without a file contributes none.
    """
    wanted = set(splits)
    out = spark.createDataFrame([], "split string, file_name string, line string")
    for entry in sorted(storage.list_names(spark, root)):
        if _split_of(entry) in wanted:
            lines = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{entry}")
            out = out.unionByName(lines.select(F.lit(_split_of(entry)).alias("split"), F.lit(entry).alias("file_name"), F.col("value").alias("line")))
    return out


def _sorted(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """The rows in order, over many tasks; the row number lets these share the copies of a frequent id."""
    return df.withColumn("_row", F.monotonically_increasing_id()).orderBy(*order_by, "_row")


def write_file(
    df: DataFrame, path: str, order_by: Sequence[str] = (), columns: Sequence[str] = (), one_file: bool = True
) -> None:
    """Write ``columns`` (default: all) of the rows as one new JSON-lines file.

    Null fields are written too, so every line names every column. In a folder
    that every machine mounts, all tasks write the file together. Other stores
    take it from one task; where that is too much, ``one_file=False`` writes a
    folder of part files under the same name.
    """
    spark = df.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists; write to a new file")
    if not one_file:
        rows = df.orderBy(*order_by) if order_by else df
        rows.select(*(columns or df.columns)).write.option("ignoreNullFields", "false").json(path)
        return
    folder, _, name = path.rpartition("/")
    staging = f"{folder}/_staging_{name}"
    if storage.joins_files(spark, staging):
        rows = _sorted(df, order_by) if order_by else df
    else:
        rows = df.repartition(1).sortWithinPartitions(*order_by) if order_by else df.coalesce(1)
    rows.select(*(columns or df.columns)).write.option("ignoreNullFields", "false").json(staging)
    storage.publish_part(spark, staging, path)


def write_splits(df: DataFrame, root: str, split_col: str = "split") -> None:
    """Write one JSON-lines folder per split, ``<root>/split=<name>/``."""
    df.write.mode("overwrite").partitionBy(split_col).json(root)


def _split_of(entry: str) -> str | None:
    """The split that a folder or file under a root holds, or None for other entries."""
    if entry.startswith("split="):
        return unquote(entry[len("split=") :])
    stem, dot, suffix = entry.rpartition(".")
    return stem if dot and suffix in ("txt", "jsonl") and not stem.startswith(("_", ".")) else None


def read_splits(
    spark: SparkSession,
    root: str,
    splits: Iterable[str] | None = None,
    schema: T.StructType = PAPER_SCHEMA,
) -> DataFrame:
    """Read the splits under one root into one table with a ``split`` column.

    Both layouts are read: ``split=<name>/`` folders and ``<name>.txt`` files.
    By default every split found is read, whatever its name; of the ``splits``
    asked for, a missing one contributes no rows.
    """
    wanted = None if splits is None else set(splits)
    parts = []
    for entry in sorted(storage.list_names(spark, root)):
        split = _split_of(entry)
        if split is not None and (wanted is None or split in wanted):
            # The path holds escapes such as %20 as they are; only the value is unescaped.
            part = read_jsonl(spark, f"{root.rstrip('/')}/{entry}", schema)
            parts.append(part.withColumn("split", F.lit(None if split == _NULL_SPLIT else split).cast("string")))
    if not parts:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("split", T.StringType())]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_single_files(
    df: DataFrame,
    root: str,
    order_cols: list[str],
    splits: Iterable[str] = SPLITS,
    split_col: str = "split",
    columns: Sequence[str] = (),
) -> None:
    """Write each split as exactly one JSON-lines file of ``columns`` (default: all), in ``order_cols`` order.

    In a folder that every machine mounts, tasks write shares of the order and
    put each file together. Other stores take a file from one task, which then
    sorts a whole split. A split without rows still gets an empty file.
    """
    joined = storage.joins_files(df.sparkSession, root)
    kept = [*(columns or [c for c in df.columns if c != split_col]), split_col]
    rows = _sorted(df, [split_col, *order_cols]) if joined else df.repartition(F.col(split_col)).sortWithinPartitions(split_col, *order_cols)
    rows.select(*kept).write.mode("overwrite").partitionBy(split_col).json(root)
    spark = df.sparkSession
    present = set(storage.list_names(spark, root))
    for folder in sorted(n for n in present if n.startswith(f"{split_col}=")):
        storage.join_parts(spark, f"{root.rstrip('/')}/{folder}")
    for split in splits:
        folder = f"{split_col}={split}"
        if folder not in present:
            storage.write_text_file(spark, f"{root.rstrip('/')}/{folder}/part-00000-empty.json", "")


def read_lines_numbered(spark: SparkSession, root: str, split_col: str = "split") -> DataFrame:
    """Read exported files back as (split, line_no, value) in file order.

    A file may be read in several blocks. The lines of each are counted first,
    which tells how many come before it; within a block, lines are read in
    order. So no line moves to be numbered.
    """
    lines = spark.read.text(root).select(
        F.regexp_extract("_metadata.file_path", f"{split_col}=([^/]+)/", 1).alias(split_col),
        F.col("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = lines.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a file, so safe to broadcast.
    starts = blocks.select("_file", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    numbered = lines.join(F.broadcast(starts), ["_file", "_block"])
    return numbered.select(split_col, (F.col("_row") + F.col("_shift")).cast("bigint").alias("line_no"), "value")
