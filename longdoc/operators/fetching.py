"""Choosing rows on narrow columns first, and fetching whole papers afterwards.

Texts make up nearly all of a paper's bytes, and most decisions don't need them.
A row's locator (its file and its place in it) stands for the row while ids,
counts and positions are sorted, ranked and joined. Only the rows chosen in the
end are read whole, from the files that hold them, and they stay where they are
read: nothing shuffles a text to find out whether it is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCATOR = ("_file", "_row")

# Rows of a chosen list that may be broadcast; a row takes some 200 bytes.
BROADCAST_ROWS = 500_000
# A list of at most this many files prunes the scan.
LISTED_FILES = 10_000
# Words of 64 bits in a bitmap of marked keys.
MARK_WORDS = 1 << 20


def located(table: DataFrame) -> DataFrame:
    """Add the locator columns to a table read from Parquet files."""
    return table.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})


def in_files_of(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Located ``rows`` without the files that hold none of ``chosen``, where those are few enough to list."""
    files = [r[0] for r in chosen.select("_file").distinct().limit(LISTED_FILES + 1).collect()]
    return rows.where(F.col("_file").isin(files)) if len(files) <= LISTED_FILES else rows


def marked(rows: DataFrame, keys: DataFrame, on: list[str], name: str) -> DataFrame:
    """Add a boolean column: true for every row whose ``on`` columns are in ``keys``, and few others.

    A join with ``keys`` can then leave most rows where they are instead of
    shuffling them all. The keys are marked in a bitmap of 67 million bits, kept
    as a table of at most ``MARK_WORDS`` rows, which is safe to broadcast. The
    more keys there are, the more other rows are marked too; none is missed, so
    an exact join must follow.
    """
    bit = F.pmod(F.xxhash64(*(F.col(c).cast("string") for c in on)), F.lit(64 * MARK_WORDS))
    word, place = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = keys.select(word.alias("_mark_word"), flag.alias("_mark")).groupBy("_mark_word").agg(F.bit_or("_mark").alias("_marks"))
    joined = rows.join(F.broadcast(words), word == F.col("_mark_word"), "left")
    return joined.select(*(rows[c] for c in rows.columns), F.coalesce(F.getbit("_marks", place) == 1, F.lit(False)).alias(name))


def are_few(rows: DataFrame, limit: int | None = None) -> bool:
    """Whether a table has at most ``limit`` rows (default: as many as may be broadcast)."""
    limit = BROADCAST_ROWS if limit is None else limit
    return rows.limit(limit + 1).count() <= limit


def fetch(table: DataFrame, chosen: DataFrame, on: tuple[str, ...] = LOCATOR) -> DataFrame:
    """The rows of ``table`` that ``chosen`` names, with the columns that only ``chosen`` has.

    Rows are named by their locator, or by other columns that identify a row.
    A short list is broadcast. With a longer one, only rows that may be on it
    are shuffled to be matched.
    """
    keys = list(on)
    rows = table
    if on == LOCATOR:
        rows = in_files_of(located(table), chosen)
    chosen = chosen.select(*keys, *(c for c in chosen.columns if c not in rows.columns))
    if are_few(chosen):
        found = rows.join(F.broadcast(chosen), keys)
    else:
        found = marked(rows, chosen, keys, "_wanted").where("_wanted").drop("_wanted").join(chosen, keys)
    return found.drop(*(k for k in keys if k not in table.columns))

