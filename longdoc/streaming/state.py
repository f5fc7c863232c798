"""Versioned tables kept by streaming micro-batches.

Micro-batch ``N`` reads version ``N-1`` of a table, writes version ``N`` and
then moves the table's pointer to it. A batch replayed after a failure reads
the same input version and overwrites the same output version, so restarts
neither lose nor repeat rows. Readers follow the pointer.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from longdoc.sources import storage


def version_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/v={version:012d}"


def previous(spark: SparkSession, table_root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The newest committed version older than ``batch_id``, or an empty table."""
    names = storage.list_names(spark, table_root)
    versions = sorted(int(n[2:]) for n in names if n.startswith("v=") and int(n[2:]) < batch_id)
    for v in reversed(versions):
        path = version_path(table_root, v)
        if storage.exists(spark, f"{path}/_SUCCESS"):
            return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# Versions of a table that a running stream leaves in place, so that readers can finish.
KEPT_VERSIONS = 4
# Versions that this process has written, by table.
_written: dict[str, list[int]] = defaultdict(list)


def commit(spark: SparkSession, df: DataFrame, table_root: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` and point the table at it.

    Of the versions that this process wrote, all but the newest few are removed.
    """
    df.write.mode("overwrite").parquet(version_path(table_root, batch_id))
    storage.commit_pointer(spark, table_root, f"v={batch_id:012d}")
    own = _written[table_root]
    if batch_id not in own:
        own.append(batch_id)
    while len(own) > KEPT_VERSIONS:
        storage.delete_own(spark, version_path(table_root, own.pop(0)))


def read_current(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """The version the table's pointer names, or an empty table."""
    version = storage.current_version(spark, table_root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_root.rstrip('/')}/{version}")


def batch_path(table_root: str, batch_id: int) -> str:
    return f"{table_root.rstrip('/')}/batch={batch_id:012d}"


def append_batch(df: DataFrame, table_root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to an append-only log table.

    The folder is named after the batch, so a replayed batch replaces exactly
    its own rows: nothing is lost or written twice, and the write costs the
    batch, not the table.
    """
    df.write.mode("overwrite").parquet(batch_path(table_root, batch_id))


def _committed_batches(spark: SparkSession, table_root: str, after: int, upto: int | None) -> list[str]:
    out = []
    for name in sorted(storage.list_names(spark, table_root)):
        if not name.startswith("batch="):
            continue
        bid = int(name[len("batch=") :])
        if bid > after and (upto is None or bid <= upto):
            path = f"{table_root.rstrip('/')}/{name}"
            if storage.exists(spark, f"{path}/_SUCCESS"):
                out.append(path)
    return out


def read_log(
    spark: SparkSession, table_root: str, schema: T.StructType, after: int = -1, upto: int | None = None
) -> DataFrame:
    """Rows of the committed batches ``after < batch <= upto`` of a log table."""
    paths = _committed_batches(spark, table_root, after, upto)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_version_upto(spark: SparkSession, table_root: str, upto: int | None) -> int | None:
    """The newest committed numeric version at or before ``upto``."""
    best = None
    for name in storage.list_names(spark, table_root):
        if name.startswith("_POINTER.v="):
            v = int(name[len("_POINTER.v=") :])
            if (upto is None or v <= upto) and (best is None or v > best):
                best = v
    return best
