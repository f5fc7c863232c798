"""Keeping the counted table current without recounting.

Counts are cached by body: the SHA-256 digest and byte length of the joined
body. A run first finds out which bodies of the current input the cache lacks,
comparing digests only. It then fetches those texts and counts them chunk by
chunk (each chunk is its own committed write, so an interrupted run keeps its
finished chunks). Last, it rebuilds the counted table from the input and the
cache as a new version and moves the table's pointer to it in one rename. Rows
gone from the input are gone from the new version. An input whose files haven't
changed needs none of this.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longdoc.functions import headings as hf
from longdoc.functions import text as tf
from longdoc.functions import tokens as tk
from longdoc.operators.fetching import LOCATOR, fetch, located
from longdoc.operators.partitioning import salted_join, spread_for_udf
from longdoc.schema import COUNTED_SCHEMA, PAPER_COLUMNS
from longdoc.sources import storage
from longdoc.sources.tables import materialize, read_papers, table_path

# Text that every eight cores count between two commits, the most that an interrupted run repeats.
CHUNK_BYTES = 4 << 30


def body_key(body: Column) -> Column:
    return F.struct(F.sha2(body, 256).alias("sha"), F.octet_length(body).cast("long").alias("bytes"))


def _cache_schema(names) -> T.StructType:
    return T.StructType(
        [T.StructField("sha", T.StringType()), T.StructField("bytes", T.LongType())]
        + [T.StructField(n, T.IntegerType()) for n in names]
    )


def _in_chunks(pending: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add ``_chunk``: rows of the same or neighbouring files, about ``chunk_bytes`` of text each.

    Running sums are taken within each file, then over one row per file and
    chunk of it.
    """
    within = Window.partitionBy("_file").orderBy("_row")
    parts = pending.withColumn("_part", F.floor(F.sum("bytes").over(within) / chunk_bytes))
    sizes = parts.groupBy("_file", "_part").agg(F.sum("bytes").alias("_size"))
    chunk = F.floor(F.sum("_size").over(Window.orderBy("_file", "_part")) / chunk_bytes)
    return parts.join(sizes.select("_file", "_part", chunk.alias("_chunk")), ["_file", "_part"]).drop("_part")


def update_counted_table(
    spark: SparkSession,
    rows: DataFrame,
    table_root: str,
    counters: Mapping[str, tk.Counter],
    state: str = "",
) -> DataFrame:
    """Bring the counted table at ``table_root`` up to date with ``rows``, read from Parquet; returns it.

    ``state`` names the state of the input: nothing is read if it and the
    counters are those of the current version.
    """
    names = list(counters)
    schema = _cache_schema(names)
    state = state and f"{state}-{tk.fingerprint(counters)}"
    current = storage.current_version(spark, table_root)
    if state and current and storage.read_text_file(spark, f"{table_root}/{current}/_state") == state:
        return read_counted_table(spark, table_root, names)
    # Other counters give other counts, so each set of counters has a cache of its own.
    cache_root = f"{table_root}/cache-{tk.fingerprint(counters)}"
    body = tf.join_sentences("article_text")
    def cached() -> DataFrame:
        return spark.read.schema(schema).parquet(cache_root) if storage.list_names(spark, cache_root) else spark.createDataFrame([], schema)

    # Digests stand for bodies, and one row for all that share a body; no text moves to be compared.
    staging = f"{table_root}/_pending/{uuid.uuid4().hex}"
    keys = materialize(located(rows).select(*LOCATOR, body_key(body).alias("_key")).select(*LOCATOR, "_key.*"), f"{staging}/keys")
    bodies = keys.groupBy("sha", "bytes").agg(F.min(F.struct(*LOCATOR)).alias("_place")).select("sha", "bytes", "_place.*")
    pending = materialize(bodies.join(cached().select("sha", "bytes"), ["sha", "bytes"], "left_anti"), f"{staging}/bodies")
    if not pending.isEmpty():
        chunk_bytes = CHUNK_BYTES * max(1, spark.sparkContext.defaultParallelism // 8)
        chunks = materialize(_in_chunks(pending, chunk_bytes), f"{staging}/chunks")
        for (chunk,) in sorted(chunks.select("_chunk").distinct().collect()):
            part = fetch(rows, chunks.where(F.col("_chunk") == chunk)).select("sha", "bytes", body.alias("_body"))
            counted = tk.with_counts(spread_for_udf(part), {"body": F.col("_body")}, counters, lambda counter, _: counter)
            counted.drop("_body").write.mode("append").parquet(f"{cache_root}/run={uuid.uuid4().hex}")

    # Copies of one body may be a third of the rows: salt them in the join to the cache.
    counts = salted_join(keys, cached().dropDuplicates(["sha", "bytes"]), ["sha", "bytes"]).drop("sha", "bytes")
    version = storage.new_version()
    # The rows' places are spread evenly, whatever copies there are.
    table = fetch(rows, materialize(counts, f"{staging}/counts")).withColumn("section_names", hf.blank_heading_punctuation("section_names"))
    table.select(*PAPER_COLUMNS, *names).write.mode("overwrite").parquet(f"{table_root}/{version}")
    storage.delete_own(spark, staging)
    storage.write_text_file(spark, f"{table_root}/{version}/_state", state)
    storage.commit_pointer(spark, table_root, version)
    return read_counted_table(spark, table_root, names)


def read_counted_table(spark: SparkSession, table_root: str, names=("LEDtextT", "PXtextT")) -> DataFrame:
    version = storage.current_version(spark, table_root)
    schema = T.StructType(
        [f for f in COUNTED_SCHEMA.fields if f.name in PAPER_COLUMNS] + [T.StructField(n, T.IntegerType()) for n in names]
    )
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_root}/{version}")


def incremental_count_tokens(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    table_root: str | None = None,
) -> DataFrame:
    """The counted val and test table, counting only bodies not counted before."""
    table_root = table_root or storage.job_path(spark, "incremental_count_tokens", storage.scope_of(root))
    counters = counters or tk.default_counters()
    state = storage.input_state(spark, table_path(root, "papers"))
    rows = read_papers(spark, root, ["test", "val"]).select(*PAPER_COLUMNS)
    return update_counted_table(spark, rows, table_root, counters, state)
