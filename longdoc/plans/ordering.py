"""Budget, top-k, seeded order, fraction and anti-join jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.operators import ordering as oo
from longdoc.operators import selection as so
from longdoc.plans.sql_parts import position_sql, within_sql
from longdoc.sources.tables import read_papers, read_table

TOKEN_BUDGET_SQL = f"""SELECT article_id, LEDtextT, PXtextT FROM counted_papers WHERE {within_sql(16384)}"""

LONGEST_K_SQL = """SELECT article_id, LEDtextT, PXtextT, rnk AS rank FROM (
  SELECT article_id, LEDtextT, PXtextT,
         CAST(rank() OVER (ORDER BY LEDtextT DESC NULLS LAST, PXtextT DESC NULLS LAST, article_id) AS BIGINT) AS rnk
  FROM counted_papers) WHERE rnk <= 5000"""

SEEDED_POSITION_SQL = f"""SELECT article_id, split, {position_sql()} AS position FROM papers"""

TAKE_FRACTION_SQL = f"""SELECT article_id, split, position FROM (
  SELECT article_id, split, {position_sql()} AS position, count(*) OVER () AS n FROM papers)
WHERE position <= round_even(0.8 * n, 0)"""

EXCLUDE_IDS_SQL = """SELECT article_id, split FROM papers p
WHERE split IN ('val', 'test')
  AND NOT EXISTS (SELECT 1 FROM papers t WHERE t.split = 'train' AND t.article_id = p.article_id)"""


def token_budget_filter(spark: SparkSession, root: str, cap: int = so.DEFAULT_CAP) -> DataFrame:
    """Counted papers whose two body counts fit the inclusive token cap."""
    counted = read_table(spark, root, "counted_papers")
    return so.within_token_budget(counted, cap=cap).select("article_id", "LEDtextT", "PXtextT")


def longest_k(spark: SparkSession, root: str, k: int = so.DEFAULT_K) -> DataFrame:
    """The k counted papers with the most LED, then PEGASUS-X tokens, ranked."""
    counted = read_table(spark, root, "counted_papers").select("article_id", "LEDtextT", "PXtextT")
    return so.with_rank(so.longest(counted, k))


def seeded_shuffle(spark: SparkSession, root: str, seed: int = oo.DEFAULT_SEED) -> DataFrame:
    """Every paper's position in the seeded hash order."""
    papers = read_papers(spark, root).select("article_id", "split")
    return oo.seeded_shuffle(papers, seed=seed).select("article_id", "split", "position")


def take_fraction(spark: SparkSession, root: str, fraction: float = 0.8, seed: int = oo.DEFAULT_SEED) -> DataFrame:
    """Exactly round-half-even(fraction * n) papers, taken in seeded order."""
    papers = read_papers(spark, root).select("article_id", "split")
    return oo.take_fraction(papers, fraction, seed=seed).select("article_id", "split", "position")


def exclude_ids(spark: SparkSession, root: str) -> DataFrame:
    """Val and test papers whose id never occurs among train papers."""
    papers = read_papers(spark, root).select("article_id", "split")
    held_out = papers.where(F.col("split").isin("val", "test"))
    train = papers.where(F.col("split") == "train")
    return oo.exclude_ids(held_out, train).select("article_id", "split")
