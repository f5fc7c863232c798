"""Keeping a stored corpus, and the dataset released from it, up to date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.functions import tokens as tk
from longdoc.operators import ordering as oo
from longdoc.operators import selection as so
from longdoc.operators.fetching import fetch, located
from longdoc.plans import curation, feed
from longdoc.schema import PAPER_COLUMNS
from longdoc.sources import jsonl, storage
from longdoc.sources.tables import materialize, read_papers


def refresh_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored papers with the current deliveries merged in.

    A delivered paper replaces every stored copy of its id, whatever the split;
    new papers are added and all others stay. The merged corpus is written
    apart from the stored one, and merging the same feed again changes nothing.
    """
    out = out or storage.output_path(spark, "refresh_corpus", storage.scope_of(root))
    columns = [*PAPER_COLUMNS, "split"]
    delivered = feed.current_feed_corpus(spark, root).select(*columns)
    kept = oo.exclude_ids(read_papers(spark, root), delivered)
    return materialize(kept.select(*columns).unionByName(delivered), f"{out}/papers")


def extend_release(
    spark: SparkSession,
    root: str,
    released: DataFrame | None = None,
    counters: Mapping[str, tk.Counter] | None = None,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    out: str | None = None,
) -> DataFrame:
    """Curate the refreshed corpus anew without moving a released paper to another split.

    ``released`` (article_id, split) is the former release; by default the
    curated corpus of the stored papers. Papers it holds keep their split. The
    others are split 80/10/10 among themselves in seeded order. Writes train,
    val and test outputs and returns each selected paper's id, split and
    whether it ``is_new``.
    """
    out = out or storage.output_path(spark, "extend_release", storage.scope_of(root))
    if released is None:
        released = curation.curate(spark, root, counters, cap, k, seed, f"{out}/released")
    former = released.groupBy("article_id").agg(F.min("split").alias("former"))
    papers = refresh_corpus(spark, root, f"{out}/corpus").where(F.col("split").isin("val", "test")).select(*PAPER_COLUMNS)
    counted = materialize(curation.known_counts(located(papers), counters), f"{out}/counts")
    chosen = curation.choose(counted, f"{out}/chosen", cap, k, seed)
    known = chosen.drop("position", "split").join(former, "article_id", "left")
    added = oo.assign_splits(known.where("former is null").drop("former"), seed=seed).drop("position")
    kept = known.where("former is not null").withColumnRenamed("former", "split")
    rows = kept.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))
    rows = materialize(rows, f"{out}/labels")
    jsonl.write_splits(curation.with_blanked_headings(fetch(papers, rows)).select(*PAPER_COLUMNS, "split"), f"{out}/splits")
    return rows.select("article_id", "split", "is_new")
