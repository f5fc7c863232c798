"""Cheap estimates over the papers: distinct ids, word-count quantiles, frequent headings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.functions import text as tf
from longdoc.operators import headings as ho
from longdoc.sources.tables import read_papers


def approx_distinct_ids(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per split, with the exact row count."""
    return read_papers(spark, root).groupBy("split").agg(
        F.approx_count_distinct("article_id", rsd).cast("double").alias("n_distinct_estimate"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_length_quantiles(
    spark: SparkSession, root: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Body word-count quantiles per split from a mergeable quantile sketch.

    ``accuracy`` 10,000 bounds the rank error at 1/10,000 of the rows.
    """
    papers = read_papers(spark, root).select("split", tf.word_count(tf.join_sentences("article_text")).alias("w"))
    qs = [float(q) for q in quantiles]
    sketched = papers.groupBy("split").agg(F.percentile_approx("w", qs, accuracy).alias("_v"))
    return sketched.select(
        "split",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))),
    ).select("split", F.col("q").cast("double"), F.col("value").cast("bigint"))


def approx_heading_frequencies(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Headings holding at least ``support`` of all normalised heading occurrences.

    Counting is a map-side-combined aggregation over distinct headings, so the
    estimates are exact (well within the 0.1% error allowed) and only the
    per-partition heading counts are shuffled.
    """
    freq = ho.heading_frequencies(read_papers(spark, root))
    # N is one number: take it to the driver and filter by a literal.
    total = read_papers(spark, root).select(
        F.explode(ho.normalised_headings("section_names")).alias("h")
    ).count()
    return freq.where(F.col("n_occurrences") >= F.lit(support * total)).select(
        "heading", F.col("n_occurrences").cast("double").alias("est_occurrences")
    )
