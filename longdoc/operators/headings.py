"""Heading operators: words, keyword hits and heading vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longdoc.functions.headings import (
    CLASS_ORDER,
    blank_heading_punctuation,
    heading_words,
    keyword_class,
    normalise_heading,
)


def explode_headings(df: DataFrame, col: str = "section_names", keep: tuple[str, ...] = ("article_id", "split")) -> DataFrame:
    """One row per heading of each non-null list: ``pos`` and ``heading`` (nulls kept)."""
    return df.select(*keep, F.posexplode(col).alias("pos", "heading")).withColumn("pos", F.col("pos").cast("int"))


def explode_words(headings: DataFrame, keep: tuple[str, ...] = ("article_id", "split", "pos")) -> DataFrame:
    """One row per word of each non-null heading: ``word_no`` and ``word``."""
    return (
        headings.where(F.col("heading").isNotNull())
        .select(*keep, F.posexplode(heading_words("heading")).alias("word_no", "word"))
        .withColumn("word_no", F.col("word_no").cast("int"))
    )


def keyword_hits(df: DataFrame, col: str = "section_names", keep: tuple[str, ...] = ("article_id", "split")) -> DataFrame:
    """Heading words that are section keywords, with their class; headings are blanked first."""
    blanked = df.select(*keep, blank_heading_punctuation(col).alias(col))
    words = explode_words(explode_headings(blanked, col, keep), keep + ("pos",))
    return words.withColumn("keyword_class", keyword_class("word")).where(F.col("keyword_class").isNotNull())


def hit_classes(col: Column | str) -> Column:
    """Classes of all keyword hits of a heading list, in heading and word order."""
    c = F.col(col) if isinstance(col, str) else col
    per_heading = F.transform(
        blank_heading_punctuation(c),
        lambda h: F.coalesce(
            F.filter(F.transform(heading_words(h), lambda w: keyword_class(w)), lambda k: k.isNotNull()),
            F.array().cast("array<string>"),
        ),
    )
    return F.coalesce(F.flatten(per_heading), F.array().cast("array<string>"))


def section_type(section_no: Column | str, headings: Column | str = "section_names") -> Column:
    """Class of the last keyword in the heading at a section's place, or ``none``."""
    names = F.col(headings) if isinstance(headings, str) else headings
    number = F.col(section_no) if isinstance(section_no, str) else section_no
    return F.coalesce(F.try_element_at(hit_classes(F.array(F.get(names, number))), F.lit(-1)), F.lit("none"))


def with_last_keyword_class(df: DataFrame, col: str = "section_names") -> DataFrame:
    """Add the class of the last keyword hit, the number of hits and the flag."""
    hits = hit_classes(col)
    return (
        df.withColumn("_hits", hits)
        .withColumn("keyword_class", F.try_element_at(F.col("_hits"), F.lit(-1)))
        .withColumn("n_hits", F.size("_hits").cast("int"))
        .withColumn("known", F.col("n_hits") > 0)
        .drop("_hits")
    )


def keyword_class_coverage(df: DataFrame, col: str = "section_names", key: str = "article_id") -> DataFrame:
    """Rows and distinct ids per hit class, plus ``none`` for rows without a hit.

    All six classes appear, with zeros when no row hits them.
    """
    classes = F.array_distinct(hit_classes(col))
    tagged = df.select(
        key,
        F.explode(F.when(F.size(classes) > 0, classes).otherwise(F.array(F.lit("none")))).alias("keyword_class"),
    )
    counts = tagged.groupBy("keyword_class").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_distinct_ids")
    )
    spark = df.sparkSession
    all_classes = spark.createDataFrame([(c,) for c in CLASS_ORDER + ("none",)], "keyword_class string")
    return all_classes.join(counts, "keyword_class", "left").select(
        "keyword_class",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_distinct_ids", F.lit(0)).cast("bigint").alias("n_distinct_ids"),
    )


def normalised_headings(col: Column | str) -> Column:
    """Normalised, non-empty headings of a list (null headings dropped)."""
    c = F.col(col) if isinstance(col, str) else col
    normed = F.transform(c, lambda h: normalise_heading(h))
    return F.coalesce(F.filter(normed, lambda h: h.isNotNull() & (h != "")), F.array().cast("array<string>"))


def heading_frequencies(df: DataFrame, col: str = "section_names") -> DataFrame:
    """Occurrences and rows per normalised heading; repeated rows count again."""
    per_row = df.select(normalised_headings(col).alias("_hs")).select(
        F.explode(
            F.transform(
                F.array_distinct("_hs"),
                lambda h: F.struct(h.alias("heading"), F.size(F.filter("_hs", lambda x: x == h)).alias("occ")),
            )
        ).alias("_p")
    )
    return per_row.groupBy(F.col("_p.heading").alias("heading")).agg(
        F.sum("_p.occ").cast("bigint").alias("n_occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )
