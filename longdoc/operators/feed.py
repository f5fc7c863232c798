"""Delivery operators: which delivery of a file is current, and delivery history.

A file may be delivered again, identical or corrected. The current delivery of
a file is the one written last (greatest ``created_at``, ties to the greatest
``delivery_id``), whatever order deliveries arrive in. Decisions are taken on
a table of deliveries (one row per delivery), never on lines, so a delivery
holding a third of all lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: file, written time, first and last arrival, line counts."""
    aggs = [
        F.first("file_name").alias("file_name"),
        F.max("created_at").alias("created_at"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_lines"),
    ]
    if "status" in lines.columns:
        aggs.append(F.count_if(F.col("status") == "ok").alias("n_valid"))
    return lines.groupBy("delivery_id").agg(*aggs)


def current_deliveries(delivery_table: DataFrame) -> DataFrame:
    """The current delivery of each file: (file_name, delivery_id)."""
    newest = delivery_table.groupBy("file_name").agg(
        F.max(F.struct("created_at", "delivery_id")).alias("_newest")
    )
    return newest.select("file_name", F.col("_newest.delivery_id").alias("delivery_id"))


def with_delivery_flags(delivery_table: DataFrame) -> DataFrame:
    """Add ``is_current`` and ``arrived_late`` to a delivery table.

    A delivery arrived late when some newer delivery of the same file was
    first received before it. The window runs per file over deliveries only.
    """
    newest_first = Window.partitionBy("file_name").orderBy(F.col("created_at").desc(), F.col("delivery_id").desc())
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return delivery_table.withColumns(
        {
            "is_current": F.row_number().over(newest_first) == 1,
            "arrived_late": F.coalesce(F.min("first_received_at").over(newer) < F.col("first_received_at"), F.lit(False)),
        }
    )


# Current deliveries broadcast to the line join up to this many (8 bytes each).
BROADCAST_DELIVERIES = 1_000_000


def keep_current(lines: DataFrame, current: DataFrame, broadcast_limit: int = BROADCAST_DELIVERIES) -> DataFrame:
    """Semi-join lines to the current delivery ids.

    The id list is broadcast when its counted size is within the limit, so a
    delivery holding a third of all lines never lands in one join task;
    beyond the limit the join is left to the shuffle (and AQE's skew split).
    """
    return lines.join(small(current.select("delivery_id"), broadcast_limit), "delivery_id", "left_semi")


def small(table: DataFrame, limit: int = BROADCAST_DELIVERIES) -> DataFrame:
    """``table``, to be broadcast if it has at most ``limit`` rows."""
    return F.broadcast(table) if table.count() <= limit else table


def successions(delivery_table: DataFrame) -> DataFrame:
    """Each delivery with those of the same file written just before and just after it."""
    written = Window.partitionBy("file_name").orderBy("created_at", "delivery_id")
    return delivery_table.select(
        "delivery_id",
        F.lag("delivery_id").over(written).alias("previous_delivery_id"),
        F.lead("delivery_id").over(written).alias("next_delivery_id"),
    )


def changed_ids(records: DataFrame) -> DataFrame:
    """Ids that a delivery added, removed or changed against the one before it.

    ``records`` has a ``record`` (any value that is equal for equal records) per
    line, with its ``article_id``, ``file_name`` and the columns of
    ``successions``. Every record takes part in two comparisons, as the newer
    side with the delivery before and as the older side with the one after.
    Sets of records are compared record by record with mergeable aggregates, so
    an id with very many lines isn't gathered anywhere.
    """
    newer = F.struct("delivery_id", "previous_delivery_id", F.lit(True).alias("newer"))
    older = F.struct(
        F.col("next_delivery_id").alias("delivery_id"),
        F.col("delivery_id").alias("previous_delivery_id"),
        F.lit(False).alias("newer"),
    )
    step = ["delivery_id", "previous_delivery_id", "file_name", "article_id"]
    return (
        records.select("file_name", "article_id", "record", F.inline(F.array(newer, older)))
        .where("delivery_id is not null and previous_delivery_id is not null")
        .groupBy(*step, "record")
        .agg(F.bool_or("newer").alias("newer"), F.bool_or(~F.col("newer")).alias("older"))
        .groupBy(*step)
        .agg(
            F.bool_or("newer").alias("newer"),
            F.bool_or("older").alias("older"),
            F.bool_or(F.col("newer") != F.col("older")).alias("differs"),
        )
        .where("differs")
        .select(*step, F.when(~F.col("older"), "added").when(~F.col("newer"), "removed").otherwise("changed").alias("change"))
    )


def current_lines(lines: DataFrame, delivery_table: DataFrame | None = None) -> DataFrame:
    """Lines of current deliveries only; each file is replaced as a whole."""
    table = delivery_table if delivery_table is not None else deliveries(lines.select("delivery_id", "file_name", "created_at", "received_at"))
    return keep_current(lines, current_deliveries(table))
