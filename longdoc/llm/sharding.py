"""Dealing documents to weighted shards by rendezvous hashing.

Each record key draws a number for every shard and goes to the shard with the
best draw. The draw of one shard doesn't depend on the others, so a new shard
only takes records over, about its fair part, and no record moves between the
old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.llm.ranks import with_rank
from longdoc.llm.tables import keep, read

SHARDS = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a record key among ``len(weights)`` weighted shards.

    A shard of twice the weight gets twice the records; weights must be above
    0. Null is a key like any other.
    """
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return best["shard"]


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and position of every document of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``
    (null for a null text), ``shard``, ``slot`` (position within the shard,
    gapless from 0) and ``grown_shard`` (the shard if there were one more).
    Documents with the same id, null included, share a shard. Other columns
    are ignored.
    """
    key = F.col("doc_id").cast("string")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    dealt = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        shard_of(key, [1.0] * shards).alias("shard"),
        shard_of(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    order = [F.col("doc_id"), F.col("size"), F.col("text_crc32")]
    return with_rank(keep(dealt, "shards"), "shard", order, "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of the ``documents`` table."""
    shards = assign_shards(read(spark, root, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
