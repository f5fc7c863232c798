"""Selection operators: token budget, known heading and the longest k papers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from longdoc.functions.headings import KEYWORDS, has_known_heading

DEFAULT_CAP = 16384
DEFAULT_K = 5000
COUNT_COLUMNS = ("LEDtextT", "PXtextT")


def within_budget(cols: Sequence[str] = COUNT_COLUMNS, cap: int = DEFAULT_CAP) -> Column:
    """Both counts at most ``cap`` (inclusive); a null count fails.

    A null comparison is null, which ``where`` and ``count_if`` treat as false;
    keeping the plain comparison lets the filter reach the Parquet scan.
    """
    cond = None
    for c in cols:
        term = F.col(c) <= F.lit(cap)
        cond = term if cond is None else cond & term
    return cond


def within_token_budget(df: DataFrame, cols: Sequence[str] = COUNT_COLUMNS, cap: int = DEFAULT_CAP) -> DataFrame:
    return df.where(within_budget(cols, cap))


def with_known_section(df: DataFrame, col: str = "section_names", keywords=KEYWORDS) -> DataFrame:
    """Keep papers with a heading word among the section keywords."""
    return df.where(has_known_heading(col, keywords))


def drop_helpers(df: DataFrame, cols: Sequence[str] = COUNT_COLUMNS + ("match", "LEDtokens", "PXtokens")) -> DataFrame:
    """Drop count and flag columns; names that are absent are ignored."""
    return df.drop(*cols)


def drop_structure(df: DataFrame) -> DataFrame:
    """Drop labels, headings and sections, keeping every other column."""
    return df.drop("labels", "section_names", "sections")


def longest_order(by: Sequence[str] = COUNT_COLUMNS, key: str = "article_id") -> list[Column]:
    """Counts descending (nulls after numbers), then id ascending."""
    return [F.col(c).desc_nulls_last() for c in by] + [F.col(key).asc_nulls_last()]


def _sort_key(by: Sequence[str], key: str) -> Column:
    # Ascending struct order equal to longest_order: a null count is "greater".
    parts = []
    for c in by:
        parts += [F.col(c).isNull().alias(f"{c}_null"), (-F.col(c).cast("long")).alias(f"{c}_neg")]
    parts.append(F.col(key).alias(key))
    return F.struct(*parts)


def _before_and_equal(boundary, by: Sequence[str], key: str) -> tuple[Column, Column]:
    """Predicates for rows strictly before, and rows tied with, the boundary row."""
    before = F.lit(False)
    equal = F.lit(True)
    for c in by:
        v = boundary[c]
        if v is None:
            before_c = F.col(c).isNotNull()
        else:
            before_c = F.coalesce(F.col(c) > F.lit(v), F.lit(False))
        before = before | (equal & before_c)
        equal = equal & F.col(c).eqNullSafe(F.lit(v))
    before = before | (equal & F.coalesce(F.col(key) < F.lit(boundary[key]), F.lit(False)))
    equal = equal & F.col(key).eqNullSafe(F.lit(boundary[key]))
    return before, equal


def longest(df: DataFrame, k: int = DEFAULT_K, by: Sequence[str] = COUNT_COLUMNS, key: str = "article_id") -> DataFrame:
    """The first ``k`` rows by counts descending, then id ascending.

    Only the narrow sort columns go through the top-k merge, so full papers
    never meet in one task: the k-th row becomes a boundary, rows strictly
    before it are kept by a filter, and the rows tied with it fill the
    remaining places. All rows come back when there are fewer than ``k``.
    Runs one small action over ``df``, which should be a materialized table.
    """
    by = list(by)
    keys = df.select(*by, key).orderBy(*longest_order(by, key)).limit(k)
    # One small action: the k-th row's sort key, how many of the k share it, and k itself.
    grouped = keys.groupBy(_sort_key(by, key).alias("_s")).agg(F.count(F.lit(1)).alias("_c"))
    summary = grouped.agg(
        F.sum("_c").alias("n"), F.max("_s").alias("b"), F.max_by("_c", "_s").alias("ties")
    ).first()
    n = summary["n"] or 0
    if n < k:
        return df
    b = summary["b"]
    boundary = {c: (None if b[f"{c}_null"] else -b[f"{c}_neg"]) for c in by}
    boundary[key] = b[key]
    before, equal = _before_and_equal(boundary, by, key)
    return df.where(before).unionByName(df.where(equal).limit(summary["ties"]))


def with_rank(df: DataFrame, by: Sequence[str] = COUNT_COLUMNS, key: str = "article_id") -> DataFrame:
    """Rank rows of a bounded top-k result: 1 + rows strictly before, ties shared."""
    return df.withColumn("rank", F.rank().over(Window.orderBy(*longest_order(by, key))).cast("bigint"))
