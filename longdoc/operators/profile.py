"""Length profile and the 18-line length report.

The profile is a global aggregate: ids are counted apart from the length
statistics, so Spark never ships one exact-median buffer per distinct id.
The exact median keeps a count per distinct length, which grows with the
range of lengths, not with rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longdoc.functions.format import float_text, int_text

# Report labels: the tokenizer prefixes, in report order.
REPORT_TOKENIZERS = ("LED", "Pegasus-X")
# Field label in the profile and in the report, in report order.
REPORT_FIELDS = (("summary", "Summary"), ("text", "Text"))
STATISTICS = ("mean", "median", "min", "max")


def length_columns(tokenizers: Sequence[str] = REPORT_TOKENIZERS) -> dict[tuple[str, str], str]:
    """Column names of the four lengths, keyed by (tokenizer, field)."""
    return {(t, f): f"_{t}_{f}" for t in tokenizers for f, _ in REPORT_FIELDS}


def with_lengths(
    df: DataFrame,
    text_col: str,
    sum_col: str,
    counters: Mapping[str, object],
    text_of=None,
) -> DataFrame:
    """Add one length column per (tokenizer, field); ``text_of(df, name)`` gives the text."""
    from longdoc.functions.text import as_text
    from longdoc.functions.tokens import with_counts
    from longdoc.operators.partitioning import spread_for_udf

    text_of = text_of or as_text
    df = spread_for_udf(df)
    texts = {"summary": text_of(df, sum_col), "text": text_of(df, text_col)}
    names = length_columns(list(counters))
    return with_counts(df, texts, counters, lambda counter, text: names[counter, text])


def _wide_profile(df: DataFrame, key: str, names: Mapping[tuple[str, str], str]) -> DataFrame:
    stats = df.agg(
        *[
            agg
            for name in names.values()
            for agg in (
                F.avg(name).alias(f"{name}_mean"),
                F.median(name).alias(f"{name}_median"),
                F.min(name).alias(f"{name}_min"),
                F.max(name).alias(f"{name}_max"),
            )
        ]
    )
    ids = df.agg(F.count(key).alias("n_ids"), F.count_distinct(key).alias("n_distinct_ids"))
    # Two one-row aggregates side by side: a union and a max over two rows, no join.
    both = ids.unionByName(stats, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ids.columns + stats.columns])


def profile(df: DataFrame, key: str, names: Mapping[tuple[str, str], str]) -> DataFrame:
    """Four rows (tokenizer, field): id counts, mean, exact median, min and max.

    Empty input gives zero counts and null statistics.
    """
    wide = _wide_profile(df, key, names)
    rows = [
        F.struct(
            F.lit(tok).alias("tokenizer"),
            F.lit(field).alias("field"),
            F.col("n_ids").cast("bigint").alias("n_ids"),
            F.col("n_distinct_ids").cast("bigint").alias("n_distinct_ids"),
            F.col(f"{name}_mean").cast("double").alias("mean"),
            F.col(f"{name}_median").cast("double").alias("median"),
            F.col(f"{name}_min").cast("int").alias("min"),
            F.col(f"{name}_max").cast("int").alias("max"),
        )
        for (tok, field), name in names.items()
    ]
    return wide.select(F.inline(F.array(*rows)))


def report_lines_from_profile(prof: DataFrame, tokenizers: Sequence[str] = REPORT_TOKENIZERS) -> DataFrame:
    """The 18 report lines from the four profile rows, as (line_no, line).

    Lines 1-2 are the id counts; then, per tokenizer and per field (summary,
    then text), four lines: Avg, Median, Min and Max.
    """
    tok_index = F.array_position(F.array(*[F.lit(t) for t in tokenizers]), F.col("tokenizer")) - 1
    field_index = F.array_position(F.array(*[F.lit(f) for f, _ in REPORT_FIELDS]), F.col("field")) - 1
    label = F.when(F.col("field") == "summary", F.lit("Summary")).otherwise(F.lit("Text"))
    prefix = F.when(F.col("tokenizer") == "LED", F.lit("LED:")).otherwise(F.col("tokenizer"))
    base = 3 + tok_index * 8 + field_index * 4
    values = [
        ("Avg", float_text(F.col("mean"))),
        ("Median", float_text(F.col("median"))),
        ("Min", int_text(F.col("min"))),
        ("Max", int_text(F.col("max"))),
    ]
    stat_lines = [
        F.struct(
            (base + i).cast("int").alias("line_no"),
            F.concat(prefix, F.lit(f" {stat} "), label, F.lit(" Tokens:"), value).alias("line"),
        )
        for i, (stat, value) in enumerate(values)
    ]
    id_lines = [
        F.struct(F.lit(1).alias("line_no"), F.concat(F.lit("Total entries:"), int_text(F.col("n_ids"))).alias("line")),
        F.struct(
            F.lit(2).alias("line_no"),
            F.concat(F.lit("Distinct article_ids:"), int_text(F.col("n_distinct_ids"))).alias("line"),
        ),
    ]
    first = (tok_index == 0) & (field_index == 0)
    lines = F.concat(F.when(first, F.array(*id_lines)).otherwise(F.array_repeat(id_lines[0], 0)), F.array(*stat_lines))
    return prof.select(F.inline(lines))


def report_lines(df: DataFrame, key: str, names: Mapping[tuple[str, str], str]) -> DataFrame:
    """The report as (line_no, line): id counts, then four statistics per length."""
    tokenizers = list(dict.fromkeys(t for t, _ in names))
    return report_lines_from_profile(profile(df, key, names), tokenizers)


def write_report(lines: DataFrame, folder: str, file_name: str) -> str:
    """Write the report as one text file ``<folder>/<file_name>``; returns its path."""
    from longdoc.sources import storage

    spark = lines.sparkSession
    staging = f"{folder.rstrip('/')}/_staging_{file_name}"
    # One partition sorted locally: a global orderBy would sample, recomputing the lengths.
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(staging)
    target = f"{folder.rstrip('/')}/{file_name}"
    storage.publish_part(spark, staging, target)
    return target
