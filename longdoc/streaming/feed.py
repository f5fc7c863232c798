"""Structured Streaming jobs over the delivery feed.

Each job reads the feed folder as a file stream (small files share a
micro-batch), keeps its progress in a checkpoint under its output folder and
writes through ``foreachBatch``: growing state (lines, counts, ids) goes to
append-only logs under per-batch folders and is merged when read, small state
(one row per delivery, the length histogram) to versioned tables (see
``longdoc.streaming.state``). Line counts per delivery are a stateful streaming
aggregation held in Spark's state store. Each micro-batch writes in proportion to its own
size; the current corpus is compacted every few batches to keep reads bounded. A stopped job started again resumes at the
first unfinished micro-batch; a replayed batch overwrites its own output, so
no line is lost or written twice. The registered jobs run with an
``availableNow`` trigger and return the table they maintain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from longdoc.functions import text as tf
from longdoc.functions import tokens as tk
from longdoc.operators import feed as fo
from longdoc.operators import ordering as oo
from longdoc.operators import profile as pr
from longdoc.operators import selection as so
from longdoc.operators.fetching import fetch
from longdoc.plans import curation
from longdoc.schema import FEED_SCHEMA, PAPER_COLUMNS
from longdoc.sources import feed as fs
from longdoc.sources import storage
from longdoc.sources.tables import table_path
from longdoc.streaming import state

PARSED_COLUMNS = ["line_id", "delivery_id", "file_name", "split"] + PAPER_COLUMNS


# Bytes of feed files that a registered job takes into one micro-batch. Each batch costs
# the same again for its state and its versions, so many small files share one.
BATCH_BYTES = 256 << 20


def feed_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """The delivered lines of a folder of Parquet files, as a stream.

    ``bytes_per_batch`` fills micro-batches by the size of the files instead of their number.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", glob).option(*limit).parquet(folder)


def run_batches(
    stream: DataFrame, out: str, handle: Callable[[DataFrame, int], None], available_now: bool = True
):
    """Run ``handle(batch, batch_id)`` on every micro-batch, checkpointing under ``out``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _registered_stream(spark: SparkSession, root: str) -> DataFrame:
    """The feed table as a stream, be it one file or a folder of part files."""
    path = table_path(root, "paper_feed")
    if storage.is_folder(spark, path):
        return feed_stream(spark, path, bytes_per_batch=BATCH_BYTES)
    return feed_stream(spark, root, glob="paper_feed.parquet", bytes_per_batch=BATCH_BYTES)


def _progress(spark: SparkSession, root: str, job: str, **settings: object) -> str:
    """Where a job keeps its progress: with other settings it starts afresh, as its old results don't hold."""
    parts = [storage.scope_of(root)]
    if settings:
        parts.append("set-" + hashlib.sha256(repr(sorted(settings.items())).encode("utf-8")).hexdigest()[:16])
    return storage.stream_path(spark, table_path(root, "paper_feed"), job, *parts)


# -- parse -------------------------------------------------------------------


def parse_batches(out: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = fs.classify(batch).persist()
        classified.where(F.col("status") == "ok").select(*PARSED_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/papers/batch={batch_id}"
        )
        classified.where(F.col("status") != "ok").select("line_id", "status").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}"
        )
        classified.unpersist()

    return handle


def stream_parse_feed(spark: SparkSession, root: str, out: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Parse the feed as it arrives: valid records to a paper table, others to a quarantine."""
    out = out or _progress(spark, root, "stream_parse_feed")
    run_batches(stream if stream is not None else _registered_stream(spark, root), out, parse_batches(out))
    return spark.read.schema(_parsed_schema()).parquet(f"{out}/papers").select(*PARSED_COLUMNS)


# -- status counts -------------------------------------------------------------

# The published per-delivery line counts.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("n_lines", T.LongType()),
    ]
)


def status_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: lines per (split, status, delivery), kept in Spark's state store."""
    classified = fs.classify(stream.select("line_id", "delivery_id", "file_name", "raw_line"))
    return classified.groupBy("split", "status", "delivery_id").agg(F.count(F.lit(1)).alias("n_lines"))


def stream_feed_status_counts(
    spark: SparkSession, root: str, out: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Running lines and distinct deliveries per (split, status) of the streamed feed.

    The per-delivery counts are a stateful streaming aggregation: Spark keeps
    them in its state store under the checkpoint, and every micro-batch
    publishes the complete, updated table as a new version. A restart resumes
    from the stored state, so no line is counted twice.
    """
    out = out or _progress(spark, root, "stream_feed_status_counts")
    table = f"{out}/counts"
    counts = status_counts_stream(stream if stream is not None else _registered_stream(spark, root))

    def publish(batch: DataFrame, batch_id: int) -> None:
        state.commit(batch.sparkSession, batch.select(*STATUS_SCHEMA.names), table, batch_id)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = state.read_current(spark, table, STATUS_SCHEMA)
    return current.groupBy("split", "status").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"), F.count(F.lit(1)).cast("bigint").alias("n_deliveries")
    )


# -- token counts --------------------------------------------------------------


def count_batches(out: str, counters: Mapping[str, tk.Counter]) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = fs.classify(batch).where((F.col("status") == "ok") & F.col("split").isin("val", "test"))
        bodies = valid.select("line_id", "article_id", tf.join_sentences("article_text").alias("body"))
        counted = tk.with_counts(bodies, {"body": F.col("body")}, counters, lambda counter, _: counter).drop("body")
        counted.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    return handle


def stream_count_tokens(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    out: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """LED and PEGASUS-X body counts of valid val and test lines as they arrive."""
    counters = counters or tk.default_counters()
    out = out or _progress(spark, root, "stream_count_tokens", counters=tk.fingerprint(counters))
    run_batches(stream if stream is not None else _registered_stream(spark, root), out, count_batches(out, counters))
    schema = T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("article_id", T.StringType())]
        + [T.StructField(name, T.IntegerType()) for name in counters]
    )
    return spark.read.schema(schema).parquet(f"{out}/counts").select(*schema.names)


# -- length profile ------------------------------------------------------------

HIST_SCHEMA = T.StructType(
    [
        T.StructField("tokenizer", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)
IDS_SCHEMA = T.StructType([T.StructField("article_id", T.StringType()), T.StructField("n", T.LongType())])


def profile_batches(out: str, counters: Mapping[str, tk.Counter]) -> Callable[[DataFrame, int], None]:
    names = pr.length_columns(list(counters))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = fs.classify(batch).where(F.col("status") == "ok")
        # Read twice below, so kept; the texts are not needed any more.
        lengths = pr.with_lengths(valid, "article_text", "abstract_text", counters).select("article_id", *names.values()).persist()
        stacked = lengths.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(t).alias("tokenizer"), F.lit(f).alias("field"), F.col(c).alias("length"))
                        for (t, f), c in names.items()
                    ]
                )
            )
        )
        hist = stacked.groupBy("tokenizer", "field", "length").agg(F.count(F.lit(1)).alias("n"))
        ids = lengths.where(F.col("article_id").isNotNull()).groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
        merged = (
            state.previous(spark, f"{out}/histogram", batch_id, HIST_SCHEMA)
            .unionByName(hist)
            .groupBy("tokenizer", "field", "length")
            .agg(F.sum("n").alias("n"))
        )
        state.commit(spark, merged, f"{out}/histogram", batch_id)
        state.append_batch(ids, f"{out}/ids", batch_id)
        lengths.unpersist()

    return handle


def profile_from_histogram(hist: DataFrame, ids: DataFrame) -> DataFrame:
    """Mean, exact median, min and max per (tokenizer, field) from length counts."""
    group = Window.partitionBy("tokenizer", "field")
    running = group.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumns({"cum": F.sum("n").over(running), "total": F.sum("n").over(group)})
    r1 = F.floor((F.col("total") + 1) / 2)
    r2 = F.floor(F.col("total") / 2) + 1
    stats = ranked.groupBy("tokenizer", "field").agg(
        (F.sum(F.col("length") * F.col("n")) / F.sum("n")).alias("mean"),
        ((F.min(F.when(F.col("cum") >= r1, F.col("length"))) + F.min(F.when(F.col("cum") >= r2, F.col("length")))) / 2).alias(
            "median"
        ),
        F.min("length").alias("min"),
        F.max("length").alias("max"),
    )
    id_stats = ids.agg(F.sum("n").alias("n_ids"), F.count(F.lit(1)).alias("n_distinct_ids")).first()
    return stats.select(
        "tokenizer",
        "field",
        F.lit(id_stats["n_ids"] or 0).cast("bigint").alias("n_ids"),
        F.lit(id_stats["n_distinct_ids"] or 0).cast("bigint").alias("n_distinct_ids"),
        F.col("mean").cast("double"),
        F.col("median").cast("double"),
        F.col("min").cast("int"),
        F.col("max").cast("int"),
    )


def stream_length_profile(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    out: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Running token-length profile of valid delivered records."""
    counters = counters or tk.report_counters()
    out = out or _progress(spark, root, "stream_length_profile", counters=tk.fingerprint(counters))
    run_batches(stream if stream is not None else _registered_stream(spark, root), out, profile_batches(out, counters))
    hist = state.read_current(spark, f"{out}/histogram", HIST_SCHEMA)
    ids = state.read_log(spark, f"{out}/ids", IDS_SCHEMA).groupBy("article_id").agg(F.sum("n").alias("n"))
    found = profile_from_histogram(hist, ids)
    # A tokenizer and field without any length yet have a row too, as in the batch profile.
    pairs = spark.createDataFrame(list(pr.length_columns(list(counters))), "tokenizer string, field string")
    zero = {"n_ids": 0, "n_distinct_ids": 0}
    return F.broadcast(pairs).join(found, ["tokenizer", "field"], "left").fillna(zero).select(*found.columns)


# -- current corpus and curation ----------------------------------------------

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def _parsed_schema() -> T.StructType:
    from longdoc.schema import PAPER_FIELDS

    return T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("delivery_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("split", T.StringType()),
        ]
        + PAPER_FIELDS
    )


# Compact the current-corpus log every this many micro-batches.
COMPACT_EVERY = 16


def _current_rows(
    spark: SparkSession, out: str, log: str, base: str, schema: T.StructType, upto: int | None, base_upto: int | None = None
) -> DataFrame:
    """Rows of each file's current delivery in a table kept as a log, as of micro-batch ``upto``.

    The table is merged on read: the newest compacted version below ``base``
    plus the log written since, semi-joined to the current deliveries. Rows of a
    superseded delivery can never become current again, so compaction drops them
    for good. ``base_upto`` caps the compacted version used (a compaction reads
    only older versions, never the one it rewrites).
    """
    delivery_version = state.latest_version_upto(spark, f"{out}/deliveries", upto)
    if delivery_version is None:
        return spark.createDataFrame([], schema)
    deliveries = spark.read.schema(DELIVERY_SCHEMA).parquet(state.version_path(f"{out}/deliveries", delivery_version))
    base_version = state.latest_version_upto(spark, f"{out}/{base}", upto if base_upto is None else base_upto)
    after = -1 if base_version is None else base_version
    rows = state.read_log(spark, f"{out}/{log}", schema, after=after, upto=upto)
    if base_version is not None:
        rows = spark.read.schema(schema).parquet(state.version_path(f"{out}/{base}", base_version)).unionByName(rows)
    return fo.keep_current(rows, fo.current_deliveries(deliveries)).select(*schema.names)


def current_corpus_view(spark: SparkSession, out: str, upto: int | None = None, base_upto: int | None = None) -> DataFrame:
    """Valid lines of each file's current delivery, as of micro-batch ``upto``."""
    return _current_rows(spark, out, "lines", "corpus", _parsed_schema(), upto, base_upto)


def update_corpus(batch: DataFrame, batch_id: int, out: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Fold one micro-batch into the delivery table and the line log; returns the current lines.

    The delivery table (one row per delivery) is merged into a new version;
    valid lines are appended to the log under the batch's own folder. Every
    ``compact_every`` batches the current lines are rewritten as a compacted
    version, so reads stay bounded.
    """
    spark = batch.sparkSession
    classified = fs.classify(batch).persist()
    seen = classified.select("delivery_id", "file_name", "created_at").distinct()
    deliveries = state.previous(spark, f"{out}/deliveries", batch_id, DELIVERY_SCHEMA).unionByName(seen).distinct()
    state.commit(spark, deliveries, f"{out}/deliveries", batch_id)
    state.append_batch(classified.where(F.col("status") == "ok").select(*PARSED_COLUMNS), f"{out}/lines", batch_id)
    classified.unpersist()
    if (batch_id + 1) % compact_every == 0:
        compacted = current_corpus_view(spark, out, batch_id, base_upto=batch_id - 1)
        state.commit(spark, compacted, f"{out}/corpus", batch_id)
    return current_corpus_view(spark, out, batch_id)


def corpus_batches(out: str, compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_corpus(batch, batch_id, out, compact_every)

    return handle


def stream_current_corpus(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    stream: DataFrame | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """The current paper set, upserted file by file as deliveries stream in."""
    out = out or _progress(spark, root, "stream_current_corpus")
    run_batches(stream if stream is not None else _registered_stream(spark, root), out, corpus_batches(out, compact_every))
    return current_corpus_view(spark, out)


# One narrow row per line that may be selected.
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("LEDtextT", T.IntegerType()),
        T.StructField("PXtextT", T.IntegerType()),
    ]
)
CHOSEN_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("split", T.StringType()),
    ]
)


def curate_batches(
    out: str, counters: Mapping[str, tk.Counter], cap: int, k: int, seed: int, compact_every: int = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    """Keep the selection current, batch by batch.

    Each batch counts only its own lines, into one narrow row each. The selection
    is made from those rows; papers are fetched and written only if it changes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        corpus = update_corpus(batch, batch_id, out, compact_every)
        arrived = state.read_log(spark, f"{out}/lines", _parsed_schema(), after=batch_id - 1, upto=batch_id)
        papers = arrived.where(F.col("split").isin("val", "test")).drop("file_name", "split")
        state.append_batch(curation.known_counts(papers, counters).select(*COUNT_SCHEMA.names), f"{out}/counts", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compacted = _current_rows(spark, out, "counts", "counted", COUNT_SCHEMA, batch_id, batch_id - 1)
            state.commit(spark, compacted, f"{out}/counted", batch_id)
        counted = _current_rows(spark, out, "counts", "counted", COUNT_SCHEMA, batch_id).drop("delivery_id")
        before = state.previous(spark, f"{out}/chosen", batch_id, CHOSEN_SCHEMA)
        chosen = curation.choose(counted, f"{out}/candidates", cap, k, seed).select(*CHOSEN_SCHEMA.names)
        if batch_id and chosen.exceptAll(before).isEmpty() and before.exceptAll(chosen).isEmpty():
            return
        papers = fetch(corpus.drop("split"), chosen, on=("line_id",))
        written = curation.with_blanked_headings(papers).select("line_id", *PAPER_COLUMNS, "split")
        written.write.mode("overwrite").partitionBy("split").parquet(state.version_path(f"{out}/curated", batch_id))
        state.commit(spark, chosen, f"{out}/chosen", batch_id)

    return handle


def stream_curate_feed(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    out: str | None = None,
    stream: DataFrame | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """The curated train, val and test selection, kept up to date as deliveries stream in."""
    counters = counters or tk.default_counters()
    out = out or _progress(spark, root, "stream_curate_feed", counters=tk.fingerprint(counters), cap=cap, k=k, seed=seed)
    run_batches(
        stream if stream is not None else _registered_stream(spark, root), out, curate_batches(out, counters, cap, k, seed, compact_every)
    )
    return state.read_current(spark, f"{out}/chosen", CHOSEN_SCHEMA)
