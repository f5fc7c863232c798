"""Seeded order, exact fractions and exact 80/10/10 splits.

The seeded order is the md5 hex digest of ``'<seed>:' || article_id``, then the
id. A row's position is 1 + the number of rows before it, so copies of an id
share a position and always land in the same split.

Positions are computed without a global sort: rows are first counted per id,
ids fall into 16^d buckets by the leading hex digits of their hash, the bucket
totals (a table of at most 16^d rows) give running offsets, and a position is
its bucket's offset plus the row count of earlier ids in the same bucket.
Buckets hold ids, not rows, so an id repeated a million times is one entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from longdoc.operators.fetching import are_few, marked
from longdoc.operators.partitioning import HOT_ROWS, SALT_WAYS, hot_keys, salted_join

DEFAULT_SEED = 42
BUCKET_DIGITS = 3


def seed_hash(key: Column | str = "article_id", seed: int | str = DEFAULT_SEED) -> Column:
    """Lower-case hex md5 of ``'<seed>:' || key``."""
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), col))


def known_id(key: str = "article_id") -> Column:
    """The id; a null one raises."""
    return F.when(F.col(key).isNull(), F.raise_error(F.lit(f"null {key} cannot be ordered"))).otherwise(F.col(key))


def id_counts(df: DataFrame, key: str = "article_id", within: tuple[str, ...] = ()) -> DataFrame:
    """Rows per id (per ``within`` group) as ``_n``; a null id raises."""
    return df.select(*within, known_id(key).alias(key)).groupBy(*within, key).agg(F.count(F.lit(1)).alias("_n"))


def id_positions(
    df: DataFrame,
    key: str = "article_id",
    seed: int | str = DEFAULT_SEED,
    bucket_digits: int = BUCKET_DIGITS,
    within: tuple[str, ...] = (),
    keep_counts: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """One row per id (per ``within`` group): ``key``, ``position`` and ``n_total``.

    With ``within`` columns (such as the split), positions restart at 1 in
    each group and ``n_total`` counts the group's rows.
    """
    groups = list(within)
    counts = id_counts(df, key, within) if counts is None else counts
    ids = counts.withColumn("_h", seed_hash(key, seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, bucket_digits), 16, 10).cast("int")
    )
    # At most 16^bucket_digits rows per group: small windows and a broadcast of checked size.
    buckets = ids.groupBy(*groups, "_b").agg(F.sum("_n").alias("_bn"))
    running = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        *groups,
        "_b",
        F.coalesce(F.sum("_bn").over(running), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*groups)).alias("n_total"),
    )
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_h", key).rowsBetween(Window.unboundedPreceding, -1)
    return ids.join(F.broadcast(offsets), [*groups, "_b"]).select(
        *groups,
        key,
        (F.col("_off") + F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)) + 1).cast("bigint").alias("position"),
        F.col("n_total").cast("bigint").alias("n_total"),
        *(["_n"] if keep_counts else []),
    )


def seeded_shuffle(
    df: DataFrame,
    key: str = "article_id",
    seed: int | str = DEFAULT_SEED,
    keep_total: bool = False,
    bucket_digits: int = BUCKET_DIGITS,
    within: tuple[str, ...] = (),
    hot_rows: int = HOT_ROWS,
    salt_ways: int = SALT_WAYS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``: the row's place in the seeded order, copies sharing one.

    Positions have one row per id; they are joined back with hot ids salted,
    so an id holding a third of the rows is spread over many tasks. ``counts``
    may give the rows per id, as ``id_counts`` does.
    """
    from longdoc.sources.storage import work_dir

    keys = [*within, key]
    # The per-id counts feed the hot-id list, the bucket totals and the ranks:
    # cut them to the shared checkpoint folder once instead of recounting.
    work_dir(df.sparkSession)
    counts = id_counts(df, key, within).checkpoint() if counts is None else counts
    positions = id_positions(df, key, seed, bucket_digits, within, counts=counts)
    hot = hot_keys(df, keys, hot_rows, counts=counts)
    out = salted_join(df, positions, keys, "inner", hot=hot, ways=salt_ways)
    return out if keep_total else out.drop("n_total")


def share(n: Column, fraction: float) -> Column:
    """Round-half-even of ``fraction * n``, as Python's ``round``."""
    return F.bround(F.lit(float(fraction)) * n.cast("double"), 0).cast("bigint")


def take_fraction(
    df: DataFrame, fraction: float = 0.8, key: str = "article_id", seed: int | str = DEFAULT_SEED
) -> DataFrame:
    """Rows whose position is at most round-half-even(fraction * n)."""
    out = seeded_shuffle(df, key, seed, keep_total=True)
    return out.where(F.col("position") <= share(F.col("n_total"), fraction)).drop("n_total")


def split_label(position: Column, n: Column, train: float = 0.8, val_of_rest: float = 0.5) -> Column:
    t = share(n, train)
    v = share(n - t, val_of_rest)
    return F.when(position <= t, "train").when(position <= t + v, "val").otherwise("test")


def assign_splits(
    df: DataFrame,
    key: str = "article_id",
    seed: int | str = DEFAULT_SEED,
    train: float = 0.8,
    val_of_rest: float = 0.5,
    split_col: str = "split",
) -> DataFrame:
    """Add ``position`` and an exact train / val / test label.

    train = round(0.8 n), val = round(0.5 (n - train)), test the rest.
    """
    out = seeded_shuffle(df, key, seed, keep_total=True)
    return out.withColumn(split_col, split_label(F.col("position"), F.col("n_total"), train, val_of_rest)).drop(
        "n_total"
    )


def split_of(
    counts: DataFrame,
    key: str = "article_id",
    seed: int | str = DEFAULT_SEED,
    train: float = 0.8,
    val_of_rest: float = 0.5,
) -> Column:
    """The split that ``assign_splits`` gives a row, told from its id alone.

    The seeded order is cut in two places. ``counts`` (rows per id) tells the
    last id of train and of val; a row's split follows from comparing its own
    (hash, id) with those two, so labelling whole papers moves none of them.
    """
    label = split_label(F.col("position"), F.col("n_total"), train, val_of_rest)
    place = F.struct(seed_hash(key, seed).alias("hash"), F.col(key).alias("id"))
    last = id_positions(counts, key, seed, counts=counts).select(label.alias("split"), place.alias("place")).groupBy("split").agg(F.max("place").alias("place"))
    cuts = {row.split: F.struct(F.lit(row.place.hash).alias("hash"), F.lit(row.place.id).alias("id")) for row in last.collect()}
    split = F.lit("test")
    for name in ("val", "train"):
        if name in cuts:
            split = F.when(place <= cuts[name], name).otherwise(split)
    return split


def exclude_ids(df: DataFrame, taken: DataFrame, key: str = "article_id", hot_rows: int = HOT_ROWS) -> DataFrame:
    """Rows whose id occurs nowhere in ``taken``.

    A short list of taken ids is broadcast. With a longer one, only rows whose id
    may be on it are shuffled (hot ids salted); all others stay where they are.
    """
    ids = taken.select(key).where(F.col(key).isNotNull()).distinct()
    if are_few(ids):
        return df.join(F.broadcast(ids), key, "left_anti").select(*df.columns)
    flagged = marked(df, ids, [key], "_maybe_taken")
    kept = flagged.where("not _maybe_taken").select(*df.columns)
    doubtful = flagged.where("_maybe_taken").select(*df.columns)
    return kept.unionByName(salted_join(doubtful, ids, [key], "left_anti", hot_rows=hot_rows))
