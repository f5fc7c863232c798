"""Selection, split, heading-cleaning and flattening jobs: the curation workflow.

The curation workflow is: count the val and test papers, keep those within
the token budget that have a known heading, take the longest k, order them by
a seeded hash and split them into exact 80/10/10 train, val and test outputs.
Papers are chosen on narrow rows and read whole only once they are chosen.
Every job writes its outputs apart from its input and returns what it wrote.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longdoc.functions import headings as hf
from longdoc.functions import text as tf
from longdoc.functions import tokens as tk
from longdoc.functions.alignment import section_of_sentences
from longdoc.operators import headings as ho
from longdoc.operators import ordering as oo
from longdoc.operators import selection as so
from longdoc.operators.fetching import LOCATOR, fetch, located
from longdoc.operators.partitioning import salted_join, spread_for_udf
from longdoc.plans import counting
from longdoc.plans.sql_parts import known_sql, position_sql, within_sql
from longdoc.schema import PAPER_COLUMNS, PAPER_FIELDS, PAPER_SCHEMA, SPLITS
from longdoc.sources import jsonl, storage
from longdoc.sources.tables import materialize, read_papers, read_table

POSITION_FIELD = T.StructField("position", T.LongType())

_SELECTED_CTE = f"""e AS (
  SELECT * FROM counted_papers WHERE {within_sql(16384)} AND {known_sql('section_names')}),
top AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (ORDER BY LEDtextT DESC, PXtextT DESC, article_id) AS rn FROM e)
  WHERE rn <= 5000),
pos AS (
  SELECT article_id, article_text, abstract_text, labels, section_names, sections,
         {position_sql()} AS position, count(*) OVER () AS n FROM top),
lab AS (
  SELECT *, round_even(0.8 * n, 0) AS t FROM pos),
splits AS (
  SELECT * EXCLUDE (t, n), CASE WHEN position <= t THEN 'train'
                          WHEN position <= t + round_even(0.5 * (n - t), 0) THEN 'val' ELSE 'test' END AS split
  FROM lab)"""

SELECTED_SAMPLES_SQL = f"""WITH {_SELECTED_CTE}
SELECT article_id, article_text, abstract_text, labels, section_names, sections, position FROM pos"""

SELECTED_SPLITS_SQL = f"""WITH {_SELECTED_CTE}
SELECT article_id, position, split FROM splits"""

FLAT_TRAINING_PAIRS_SQL = f"""WITH {_SELECTED_CTE}
SELECT article_id, split, position,
       coalesce(array_to_string(article_text, ' '), '') AS article_text,
       coalesce(array_to_string(abstract_text, ' '), '') AS abstract_text
FROM splits"""

SPLIT_DATASET_SQL = f"""WITH pos AS (
  SELECT article_id, split AS source_split, {position_sql()} AS position, count(*) OVER () AS n FROM papers),
lab AS (SELECT *, round_even(0.8 * n, 0) AS t FROM pos)
SELECT article_id, source_split, position,
       CASE WHEN position <= t THEN 'train' WHEN position <= t + round_even(0.5 * (n - t), 0) THEN 'val' ELSE 'test' END AS split
FROM lab"""

CLEANED_HEADINGS_SQL = """SELECT article_id, article_text, abstract_text, labels,
  list_transform(section_names, lambda h: replace(regexp_replace(regexp_replace(h, '\\[sec\\p{Nd}*\\]', '', 'g'),
                                                    '\\[sec:level\\p{Nd}*\\]', '', 'g'), '*', '')) AS section_names,
  sections, split
FROM papers"""

FLAT_PAIRS_SQL = """SELECT article_id, coalesce(array_to_string(article_text, ' '), '') AS article_text,
  coalesce(array_to_string(abstract_text, ' '), '') AS abstract_text, split
FROM papers"""


def eligible(df: DataFrame, cap: int = so.DEFAULT_CAP) -> DataFrame:
    """Rows within the budget under both counts and with a known heading."""
    return df.where(so.within_budget(cap=cap) & hf.has_known_heading("section_names"))


def choose(counted: DataFrame, path: str, cap: int = so.DEFAULT_CAP, k: int = so.DEFAULT_K, seed: int = oo.DEFAULT_SEED) -> DataFrame:
    """The k longest papers within the budget, with their seeded position and exact 80/10/10 split.

    ``counted`` names papers by their locator (or other columns that identify a
    row) beside ``article_id`` and the counts, which don't come back. The k rows
    are so narrow that one task can order them; they are written to ``path``.
    """
    names = [c for c in counted.columns if c not in so.COUNT_COLUMNS]
    order = so.longest_order() + [F.col(c) for c in names if c != "article_id"]
    best = so.within_token_budget(counted, cap=cap).orderBy(*order).limit(k)
    position = F.rank().over(Window.orderBy(oo.seed_hash(oo.known_id(), seed), "article_id")).cast("bigint")
    ordered = best.select(*names, position.alias("position"), F.count("*").over(Window.partitionBy()).alias("n"))
    return materialize(ordered.select(*names, "position", oo.split_label(F.col("position"), F.col("n")).alias("split")), path)


def choose_counted(
    counted: DataFrame, path: str, cap: int = so.DEFAULT_CAP, k: int = so.DEFAULT_K, seed: int = oo.DEFAULT_SEED
) -> DataFrame:
    """``choose`` among the papers of a counted table that have a known heading."""
    known = so.with_known_section(located(counted))
    return choose(known.select(*LOCATOR, "article_id", *so.COUNT_COLUMNS), path, cap, k, seed)


def _write_split_outputs(df: DataFrame, out: str, schema: T.StructType = PAPER_SCHEMA) -> DataFrame:
    jsonl.write_splits(df, out)
    return jsonl.read_splits(df.sparkSession, out, schema=schema)


def select_samples(
    spark: SparkSession,
    root: str,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    out: str | None = None,
) -> DataFrame:
    """Select samples from the counted papers and write them as JSON lines in position order."""
    out = out or storage.output_path(spark, "select_samples", storage.scope_of(root), "selected")
    counted = read_table(spark, root, "counted_papers")
    chosen = choose_counted(counted, f"{out}-chosen", cap, k, seed)
    papers = fetch(counted, chosen).select(*PAPER_COLUMNS, "position")
    papers.orderBy("position", "article_id").write.mode("overwrite").json(out)
    return jsonl.read_jsonl(spark, out, T.StructType(PAPER_FIELDS + [POSITION_FIELD]))


def split_dataset(spark: SparkSession, root: str, seed: int = oo.DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Divide all papers into exact 80/10/10 train, val and test outputs by seeded order.

    A paper's split follows from its id and two cut points, so papers are written
    from where they are read.
    """
    out = out or storage.output_path(spark, "split_dataset", storage.scope_of(root), "splits")
    storage.work_dir(spark)
    ids = read_papers(spark, root).select("article_id", F.col("split").alias("source_split"))
    counts = oo.id_counts(ids).checkpoint()
    split = oo.split_of(counts, seed=seed)
    jsonl.write_splits(read_papers(spark, root).withColumn("split", split), out)
    return oo.seeded_shuffle(ids, seed=seed, counts=counts).select("article_id", "source_split", "position", split.alias("split"))


def select_and_split(
    spark: SparkSession,
    root: str,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    out: str | None = None,
) -> DataFrame:
    """Select samples from the counted papers, then write exact train, val and test outputs."""
    out = out or storage.output_path(spark, "select_and_split", storage.scope_of(root), "splits")
    counted = read_table(spark, root, "counted_papers")
    chosen = choose_counted(counted, f"{out}-chosen", cap, k, seed)
    jsonl.write_splits(fetch(counted, chosen).select(*PAPER_COLUMNS, "split"), out)
    return chosen.select("article_id", "position", "split")


def known_counts(papers: DataFrame, counters: Mapping[str, tk.Counter] | None = None) -> DataFrame:
    """Body counts of the papers that have a known heading, as narrow rows.

    The heading test needs no counts, so other papers are never tokenized. Of
    the paper columns only ``article_id`` is kept, beside all others and the
    counts.
    """
    names = [c for c in papers.columns if c not in PAPER_COLUMNS]
    known = papers.where(hf.has_known_heading(hf.blank_heading_punctuation("section_names")))
    bodies = known.select(*names, "article_id", tf.join_sentences("article_text").alias("body"))
    return counting.with_token_counts(bodies, "body", counters or tk.default_counters()).drop("body")


def with_blanked_headings(papers: DataFrame) -> DataFrame:
    return papers.withColumn("section_names", hf.blank_heading_punctuation("section_names"))


def curate_papers(
    papers: DataFrame,
    out: str,
    counters: Mapping[str, tk.Counter] | None = None,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    on: tuple[str, ...] = LOCATOR,
) -> DataFrame:
    """Count, select, order and split the papers of a Parquet table.

    Counting and choosing keep narrow rows; only the chosen papers are then read
    whole and written to ``<out>/splits``, headings blanked. Papers that don't
    come straight from a table need columns ``on`` that name a row. Returns the
    chosen rows: what ``papers`` has beside the paper columns, ``article_id``,
    ``position`` and ``split``.
    """
    rows = located(papers) if on == LOCATOR else papers
    chosen = choose(materialize(known_counts(rows, counters), f"{out}/counts"), f"{out}/chosen", cap, k, seed)
    jsonl.write_splits(with_blanked_headings(fetch(papers, chosen, on)).select(*PAPER_COLUMNS, "split"), f"{out}/splits")
    return chosen.drop(*LOCATOR)


def curate(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    out: str | None = None,
) -> DataFrame:
    """The curation workflow end to end over the val and test papers; returns the written papers."""
    out = out or storage.output_path(spark, "curate_corpus", storage.scope_of(root))
    curate_papers(read_papers(spark, root, ["val", "test"]).select(*PAPER_COLUMNS), out, counters, cap, k, seed)
    return jsonl.read_splits(spark, f"{out}/splits")


def curate_corpus(spark: SparkSession, root: str, counters: Mapping[str, tk.Counter] | None = None) -> DataFrame:
    """Curated papers with their seeded position and split."""
    papers = read_papers(spark, root, ["val", "test"]).select(*PAPER_COLUMNS)
    return curate_papers(papers, storage.output_path(spark, "curate_corpus", storage.scope_of(root)), counters)


def flatten(df: DataFrame) -> DataFrame:
    """Plain (article, abstract) strings; labels, headings and sections dropped, tags kept."""
    return so.drop_structure(df).withColumns(
        {
            "article_text": tf.join_sentences("article_text"),
            "abstract_text": tf.join_sentences("abstract_text"),
        }
    )


def flat_training_pairs(
    spark: SparkSession,
    root: str,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    out: str | None = None,
) -> DataFrame:
    """Select and split the counted papers, then write them flattened, one folder per split."""
    out = out or storage.output_path(spark, "flat_training_pairs", storage.scope_of(root), "splits")
    counted = read_table(spark, root, "counted_papers")
    chosen = choose_counted(counted, f"{out}-chosen", cap, k, seed)
    flat = flatten(fetch(counted, chosen)).select(
        "article_id", "article_text", "abstract_text", "position", "split"
    )
    schema = T.StructType(
        [
            T.StructField("article_id", T.StringType()),
            T.StructField("article_text", T.StringType()),
            T.StructField("abstract_text", T.StringType()),
            POSITION_FIELD,
        ]
    )
    written = _write_split_outputs(flat, out, schema)
    return written.select("article_id", "split", "position", "article_text", "abstract_text")


def section_training_pairs(
    spark: SparkSession,
    root: str,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    out: str | None = None,
) -> DataFrame:
    """Training pairs for summarizing papers section by section.

    The selected and split papers' sections, each with the abstract sentences
    that match it best; sections that match none are left out. Writes one folder
    per split.
    """
    out = out or storage.output_path(spark, "section_training_pairs", storage.scope_of(root), "splits")
    counted = read_table(spark, root, "counted_papers")
    papers = fetch(counted, choose_counted(counted, f"{out}-chosen", cap, k, seed))
    matched = spread_for_udf(papers.select("article_id", "split", "section_names", "sections", "abstract_text")).withColumn(
        "best", section_of_sentences("sections", "abstract_text")
    )
    sections = matched.select("*", F.posexplode("sections").alias("section_no", "section"))
    sentences = F.filter(F.arrays_zip("abstract_text", "best"), lambda s: s["best"] == F.col("section_no"))
    pairs = sections.withColumn("sentences", sentences).where(F.size("sentences") > 0)
    pairs = pairs.select(
        "article_id",
        "split",
        "section_no",
        ho.section_type("section_no").alias("section_type"),
        tf.join_sentences("section").alias("section_text"),
        F.array_join(F.transform("sentences", lambda s: s["abstract_text"]), " ").alias("summary_text"),
    )
    written = _write_split_outputs(pairs, out, T.StructType([f for f in pairs.schema if f.name != "split"]))
    return written.select(*pairs.columns)


def repair_splits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New train, val and test outputs in which every paper stands exactly once.

    An id found in train leaves val and test, and one in val leaves test. Of its
    rows in the split where it stays, one is kept whole. Which rows are to go is
    found on ids and places alone.
    """
    out = out or storage.output_path(spark, "repair_splits", storage.scope_of(root), "splits")
    papers = located(read_papers(spark, root, SPLITS))
    rows = papers.select("article_id", F.struct(F.array_position(F.array(*map(F.lit, SPLITS)), F.col("split")).alias("rank"), *LOCATOR).alias("place"))
    repeated = rows.groupBy("article_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = salted_join(rows, repeated, ["article_id"]).where("place <> first")
    gone = materialize(gone.select(F.struct(*(F.col(f"place.{c}") for c in LOCATOR)).alias("place")), f"{out}-repeats")
    kept = oo.exclude_ids(papers.withColumn("place", F.struct(*LOCATOR)), gone, "place")
    return _write_split_outputs(kept.select(*PAPER_COLUMNS, "split"), out).select(*PAPER_COLUMNS, "split")


def clean_headings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove LaTeX section markers from every heading, one output per split."""
    out = out or storage.output_path(spark, "clean_headings", storage.scope_of(root), "splits")
    papers = read_papers(spark, root).withColumn("section_names", hf.strip_heading_markers("section_names"))
    return _write_split_outputs(papers, out).select(*PAPER_COLUMNS, "split")


def flatten_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten every paper to article and abstract strings, one output folder per split."""
    out = out or storage.output_path(spark, "flatten_pairs", storage.scope_of(root), "splits")
    flat = flatten(read_papers(spark, root))
    schema = T.StructType(
        [
            T.StructField("article_id", T.StringType()),
            T.StructField("article_text", T.StringType()),
            T.StructField("abstract_text", T.StringType()),
        ]
    )
    return _write_split_outputs(flat, out, schema).select("article_id", "article_text", "abstract_text", "split")
