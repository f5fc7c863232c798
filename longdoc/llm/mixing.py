"""Mixing text sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents line up, each takes
as much room on the line as the copies expected of it, and one random offset
shifts the line: a document is emitted once for every whole number its room
covers. The copies of a source so differ from their expected number by less
than one. Documents line up by size, which keeps the words taken close to the
target even where a few long documents hold much of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longdoc.llm.ranks import with_rank
from longdoc.llm.tables import keep, numbered, read, unused

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2.0


def count_words(text: Column) -> Column:
    """Number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Target words per source from ``sizes(source_key, size)``.

    Sources in order of their key take the ``weights`` in turn and split
    ``share`` times all words by weight. No source gets more than ``most``
    times its own words; what it can't take goes to the others by weight. With
    sources sorted by how soon they fill up, the level at which the rest is
    shared follows from running sums. Returns (source_key, source_size, target).
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy("source_key")) - 1
    table = F.array(*(F.lit(float(w)) for w in weights))
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(table, F.pmod(turn, F.lit(len(weights)))))
        .withColumn("room", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    by_level = Window.orderBy(F.col("room") / F.col("weight"), "source_key")
    full = F.coalesce(F.sum("room").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.col("total") - full) / open_weight)
    # The first source that the level doesn't fill sets the level for all that follow.
    level = F.min(F.when(F.col("level") * F.col("weight") < F.col("room"), F.struct(F.col("room") / F.col("weight"), "source_key", "level")))
    return sources.withColumn("shared", level.over(everything)["level"]).select(
        "source_key",
        "source_size",
        F.least("room", F.coalesce(F.col("shared") * F.col("weight"), F.col("room"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 17,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, text, source)``.

    Returns one row per document: ``doc_id``, ``size`` (words; 0 for a null or
    blank text), ``source_size``, ``target`` (words asked of its source),
    ``copies`` and ``taken`` (size times copies). Documents without a source
    form a source of their own, the last in order. A source without words has
    target 0 and gives no copies. The seed and the data decide alone, so reruns
    agree. Columns named in ``keys`` come first in the result; others are
    ignored.
    """
    source_key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))
    size, text_hash = count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")
    sizes = keep(docs.select(*keys, "doc_id", source_key.alias("source_key"), size, text_hash), "sizes")
    targets = source_targets(sizes, weights, share, most)
    # Sizes within about 4 % of each other share a step of the line.
    step = F.floor(F.log2(F.col("size") + 1) * 16)
    ranked = with_rank(sizes, "source_key", [F.col("doc_id"), F.col("size"), F.col("text_hash")], "rank", coarse=step)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = (F.shiftrightunsigned(F.xxhash64("source_key", F.lit(seed)), 11)) / F.lit(float(1 << 53))
    crossed = F.floor((F.col("rank") + 1) * rate + offset) - F.floor(F.col("rank") * rate + offset)
    return (
        ranked.join(targets, "source_key")
        .withColumn("copies", F.least(crossed, F.ceil(F.lit(float(most)))).cast("long"))
        .select(*keys, "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document repeated as often as ``mix_sources`` takes it.

    All columns pass through. Rows are told apart by their place in the table,
    so documents without an id or with a repeated one get their own copies.
    """
    row, times = unused(docs, "_row"), unused(docs, "_times")
    rows = numbered(docs, row)
    copies = mix_sources(rows, **options, keys=(row,)).where("copies > 0").select(row, F.col("copies").alias(times))
    repeated = rows.join(copies, row).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))).alias(times))
    return repeated.select(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all sources of the ``documents`` table."""
    mix = mix_sources(read(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
