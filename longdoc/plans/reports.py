"""Length reports and corpus checks.

All of these are aggregates: global ones finish in one task over partial
buffers, grouped ones shuffle only their small group keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from longdoc.functions import headings as hf
from longdoc.functions import text as tf
from longdoc.functions import tokens as tk
from longdoc.functions.alignment import new_sequences
from longdoc.operators import headings as ho
from longdoc.operators import profile as pr
from longdoc.operators import selection as so
from longdoc.operators.partitioning import spread_for_udf
from longdoc.plans.sql_parts import known_sql, within_sql
from longdoc.schema import SPLITS
from longdoc.sources import storage
from longdoc.sources.tables import materialize, read_papers, read_table


ID_COUNTS_SQL = """SELECT split, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(article_id) AS BIGINT) AS n_ids,
  CAST(count(DISTINCT article_id) AS BIGINT) AS n_distinct_ids FROM papers GROUP BY split"""

REPEATED_IDS_SQL = """SELECT article_id, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT to_json(struct_pack(article_id, article_text, abstract_text, labels, section_names, sections, split))) AS BIGINT) AS n_distinct_rows,
  list_sort(list_distinct(list(split))) AS splits
FROM papers GROUP BY article_id HAVING count(*) > 1"""

SPLIT_OVERLAP_SQL = """WITH per AS (
  SELECT article_id, count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'val') AS n_val, count(*) FILTER (WHERE split = 'test') AS n_test
  FROM papers GROUP BY article_id),
pairs AS (SELECT * FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) v(split_a, split_b)),
long AS (
  SELECT p.split_a, p.split_b,
         CASE p.split_a WHEN 'train' THEN n_train WHEN 'val' THEN n_val ELSE n_test END AS na,
         CASE p.split_b WHEN 'train' THEN n_train WHEN 'val' THEN n_val ELSE n_test END AS nb
  FROM pairs p, per)
SELECT split_a, split_b, CAST(count(*) FILTER (WHERE na > 0 AND nb > 0) AS BIGINT) AS n_shared_ids,
  CAST(coalesce(sum(na) FILTER (WHERE na > 0 AND nb > 0), 0) AS BIGINT) AS n_rows_left,
  CAST(coalesce(sum(nb) FILTER (WHERE na > 0 AND nb > 0), 0) AS BIGINT) AS n_rows_right
FROM long GROUP BY split_a, split_b"""

SELECTION_FUNNEL_SQL = f"""WITH c AS (
  SELECT {within_sql(16384)} AS w, {known_sql('section_names')} AS k FROM counted_papers)
SELECT * FROM (VALUES ('input', (SELECT count(*) FROM c)),
  ('within_budget', (SELECT count(*) FROM c WHERE w)),
  ('known_heading', (SELECT count(*) FROM c WHERE k)),
  ('eligible', (SELECT count(*) FROM c WHERE w AND k)),
  ('selected', (SELECT least(count(*), 5000) FROM c WHERE w AND k))) v(stage, n_rows)"""

TOKEN_BUDGET_BREAKDOWN_SQL = """WITH c AS (
  SELECT CASE WHEN LEDtextT IS NULL OR PXtextT IS NULL THEN 'null_count'
              WHEN LEDtextT > 16384 AND PXtextT > 16384 THEN 'over_both'
              WHEN LEDtextT > 16384 THEN 'over_led_only'
              WHEN PXtextT > 16384 THEN 'over_px_only' ELSE 'within_both' END AS category,
         coalesce(LEDtextT = 16384, false) OR coalesce(PXtextT = 16384, false) AS at_cap
  FROM counted_papers),
cats AS (SELECT * FROM (VALUES ('null_count'), ('over_both'), ('over_led_only'), ('over_px_only'), ('within_both')) v(category))
SELECT cats.category, CAST(count(c.category) AS BIGINT) AS n_rows,
  CAST(count(c.category) FILTER (WHERE c.at_cap) AS BIGINT) AS n_at_cap
FROM cats LEFT JOIN c USING (category) GROUP BY cats.category"""

BUDGET_SWEEP_SQL = f"""WITH caps AS (SELECT * FROM (VALUES (4096), (8192), (16384), (32768)) v(cap)),
c AS (SELECT LEDtextT, PXtextT, {known_sql('section_names')} AS k FROM counted_papers)
SELECT CAST(cap AS INTEGER) AS cap,
  CAST(count(*) FILTER (WHERE coalesce(LEDtextT <= cap AND PXtextT <= cap, false)) AS BIGINT) AS n_within,
  CAST(count(*) FILTER (WHERE coalesce(LEDtextT <= cap AND PXtextT <= cap, false) AND k) AS BIGINT) AS n_eligible,
  CAST(least(count(*) FILTER (WHERE coalesce(LEDtextT <= cap AND PXtextT <= cap, false) AND k), 5000) AS BIGINT) AS n_selected
FROM caps, c GROUP BY cap"""

CAP_FOR_K_SQL = f"""WITH m AS (
  SELECT greatest(LEDtextT, PXtextT) AS m FROM counted_papers
  WHERE LEDtextT IS NOT NULL AND PXtextT IS NOT NULL AND {known_sql('section_names')}),
kth AS (SELECT m FROM (SELECT m, row_number() OVER (ORDER BY m) AS rn FROM m) WHERE rn = 5000)
SELECT CAST((SELECT m FROM kth) AS INTEGER) AS min_cap,
  CAST(coalesce((SELECT count(*) FROM m WHERE m <= (SELECT m FROM kth)), 0) AS BIGINT) AS n_eligible_at_cap"""

LENGTH_HISTOGRAM_SQL = """SELECT counter, CAST(bucket_start AS INTEGER) AS bucket_start, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT 'LED' AS counter, 1024 * floor(LEDtextT / 1024) AS bucket_start FROM counted_papers WHERE LEDtextT IS NOT NULL
  UNION ALL
  SELECT 'PX', 1024 * floor(PXtextT / 1024) FROM counted_papers WHERE PXtextT IS NOT NULL)
GROUP BY counter, bucket_start"""


def _lengths(
    df: DataFrame, counters, text_col="article_text", sum_col="abstract_text", text_of=None
) -> tuple[DataFrame, dict]:
    counters = counters or tk.report_counters()
    names = pr.length_columns(list(counters))
    return pr.with_lengths(df, text_col, sum_col, counters, text_of), names


def length_profile(spark: SparkSession, root: str, counters: Mapping[str, tk.Counter] | None = None) -> DataFrame:
    """Id counts and mean, exact median, min and max of the four token lengths."""
    df, names = _lengths(read_papers(spark, root), counters)
    return pr.profile(df, "article_id", names)


def _report(spark, df, counters, input_name: str, report_type: str, out: str | None, **texts) -> DataFrame:
    lengths, names = _lengths(df, counters, **texts)
    lines = pr.report_lines(lengths, "article_id", names)
    folder = out or storage.run_path(spark, "length_report")
    path = pr.write_report(lines, folder, f"analysis_{report_type}_{input_name}")
    return (
        spark.read.text(path)
        .select(F.monotonically_increasing_id().alias("_r"), F.col("value").alias("line"))
        .select(F.row_number().over(Window.orderBy("_r")).cast("int").alias("line_no"), "line")
    )


def length_report(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    report_type: str = "papers",
    out: str | None = None,
) -> DataFrame:
    """The 18-line length report over the raw papers, written as one text file."""
    return _report(spark, read_papers(spark, root), counters, "papers", report_type, out)


def length_report_flat(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    report_type: str = "flat",
    out: str | None = None,
) -> DataFrame:
    """The 18-line report over flattened pairs; their strings are measured as they are."""
    return _report(spark, read_table(spark, root, "flat_pairs"), counters, "flat_pairs", report_type, out)


def report_text_file(
    spark: SparkSession,
    data_root: str,
    file: str,
    report_type: str,
    text_column: str = "article_text",
    summary_column: str = "abstract_text",
    counters: Mapping[str, tk.Counter] | None = None,
) -> DataFrame:
    """The 18-line report over a JSON-lines file, for the text and summary columns named.

    A field may hold a list of sentences, which are joined and lose their
    sentence tags, or a string, which is measured as it is; a missing one is
    empty. The report goes to ``analysis/analysis_<type>_<file>`` below the root.
    """
    root = data_root.rstrip("/")
    lines = spark.read.text(f"{root}/{file}")
    entries = lines.select(F.from_json("value", "article_id string").article_id.alias("article_id"), "value")
    return _report(
        spark,
        entries,
        counters,
        file,
        report_type,
        f"{root}/analysis",
        text_col=text_column,
        sum_col=summary_column,
        text_of=lambda _, name: tf.json_field_text("value", name),
    )


def section_length_profile(
    spark: SparkSession, root: str, counters: Mapping[str, tk.Counter] | None = None
) -> DataFrame:
    """Section lengths in tokens per section type and tokenizer, over all papers.

    A section's type is the class of the last keyword in its heading, or
    ``none``. All types appear; one without sections has null statistics.
    """
    counters = counters or tk.report_counters()
    sections = spread_for_udf(read_papers(spark, root)).select("section_names", F.posexplode("sections").alias("pos", "section"))
    texts = sections.select(
        ho.section_type("pos").alias("section_type"),
        tf.strip_sentence_tags("section").alias("text"),
    )
    lengths = tk.with_counts(texts, {"text": F.col("text")}, counters, lambda counter, _: counter).drop("text")
    per_type = lengths.groupBy("section_type").agg(
        F.count("*").alias("n"),
        *(
            F.struct(F.avg(c).alias("mean"), F.median(c).alias("median"), F.min(c).alias("min"), F.max(c).alias("max")).alias(name)
            for name in counters
            for c in [F.col(f"`{name}`")]
        ),
    )
    types = spark.createDataFrame([(c,) for c in (*hf.CLASS_ORDER, "none")], "section_type string")
    rows = [
        F.struct(
            F.lit(name).alias("tokenizer"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sections"),
            *(F.col(f"`{name}`")[s].alias(s) for s in ("mean", "median", "min", "max")),
        )
        for name in counters
    ]
    return types.join(per_type, "section_type", "left").select("section_type", F.inline(F.array(*rows)))


def summary_novelty(spark: SparkSession, root: str, longest: int = 4) -> DataFrame:
    """How abstractive the summaries of each split are.

    For word sequences of one to ``longest`` words: how many the summaries hold,
    how many of these their own paper's text doesn't, and the share.
    """
    papers = spread_for_udf(read_papers(spark, root).select("split", "abstract_text", "article_text"))
    summary, text = tf.strip_sentence_tags("abstract_text"), tf.strip_sentence_tags("article_text")
    counts = papers.select("split", F.explode_outer(new_sequences(summary, text, longest)).alias("found"))
    totals = counts.groupBy("split", F.col("found.n").alias("n")).agg(
        F.sum("found.sequences").cast("bigint").alias("n_ngrams"), F.sum("found.new").cast("bigint").alias("n_novel")
    )
    return totals.withColumn("novel_share", F.try_divide("n_novel", "n_ngrams"))


def split_reports(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    out: str | None = None,
) -> DataFrame:
    """The 18-line report for each curated split, one text file per split.

    Reports cover the rows the curation put in each split, whose article
    and abstract lists the curation leaves unchanged.
    """
    from longdoc.plans import curation

    counters = counters or tk.report_counters()
    kept = curation.curate(spark, root).select("article_id", "article_text", "abstract_text", "split")
    folder = out or storage.run_path(spark, "split_reports")
    measured, names = _lengths(kept, counters)
    # Measure once: a split filter cannot move below the tokenizer UDFs, so
    # three lazy reports would tokenize every split three times.
    lengths = materialize(measured.drop("article_text", "abstract_text"), f"{folder}/_lengths")
    parts = []
    for split in SPLITS:
        lines = pr.report_lines(lengths.where(F.col("split") == split), "article_id", names)
        path = pr.write_report(lines, folder, f"analysis_{split}_{split}.txt")
        parts.append(
            spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("_r"), F.col("value").alias("line"))
            .select(
                F.lit(split).alias("split"),
                F.row_number().over(Window.orderBy("_r")).cast("int").alias("line_no"),
                "line",
            )
        )
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def id_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null ids and distinct ids per split."""
    return read_papers(spark, root).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("article_id").alias("n_ids"),
        F.count_distinct("article_id").alias("n_distinct_ids"),
    )


def repeated_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by more than one row, with distinct row versions and their splits.

    Rows are compared by a SHA-256 digest of their JSON form (nulls equal), so
    only digests, not whole papers, are shuffled to count versions.
    """
    papers = read_papers(spark, root)
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in papers.columns])), 256)
    return (
        papers.select("article_id", "split", digest.alias("_d"))
        .groupBy("article_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("_d").alias("n_distinct_rows"),
            F.sort_array(F.collect_set("split")).alias("splits"),
        )
        .where(F.col("n_rows") > 1)
    )


def split_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Ids shared by each pair of splits, and the rows on each side carrying them."""
    per_id = (
        read_papers(spark, root)
        .groupBy("article_id")
        .agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in SPLITS])
    )
    pairs = [("train", "val"), ("train", "test"), ("val", "test")]
    aggs = []
    for a, b in pairs:
        both = (F.col(f"n_{a}") > 0) & (F.col(f"n_{b}") > 0)
        aggs += [
            F.count_if(both).alias(f"{a}_{b}_ids"),
            F.coalesce(F.sum(F.when(both, F.col(f"n_{a}"))), F.lit(0)).alias(f"{a}_{b}_left"),
            F.coalesce(F.sum(F.when(both, F.col(f"n_{b}"))), F.lit(0)).alias(f"{a}_{b}_right"),
        ]
    wide = per_id.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("split_a"),
            F.lit(b).alias("split_b"),
            F.col(f"{a}_{b}_ids").cast("bigint").alias("n_shared_ids"),
            F.col(f"{a}_{b}_left").cast("bigint").alias("n_rows_left"),
            F.col(f"{a}_{b}_right").cast("bigint").alias("n_rows_right"),
        )
        for a, b in pairs
    ]
    return wide.select(F.inline(F.array(*rows)))


def selection_funnel(spark: SparkSession, root: str, cap: int = so.DEFAULT_CAP, k: int = so.DEFAULT_K) -> DataFrame:
    """Rows surviving each selection step of the counted papers."""
    counted = read_table(spark, root, "counted_papers")
    within = so.within_budget(cap=cap)
    known = hf.has_known_heading("section_names")
    wide = counted.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(within).alias("within_budget"),
        F.count_if(known).alias("known_heading"),
        F.count_if(within & known).alias("eligible"),
    ).withColumn("selected", F.least(F.col("eligible"), F.lit(k).cast("bigint")))
    stages = ["input", "within_budget", "known_heading", "eligible", "selected"]
    rows = [F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n_rows")) for s in stages]
    return wide.select(F.inline(F.array(*rows)))


BUDGET_CATEGORIES = ("null_count", "over_both", "over_led_only", "over_px_only", "within_both")


def token_budget_breakdown(spark: SparkSession, root: str, cap: int = so.DEFAULT_CAP) -> DataFrame:
    """Counted papers by which budget they exceed, with rows exactly at the cap."""
    counted = read_table(spark, root, "counted_papers")
    led, px = F.col("LEDtextT"), F.col("PXtextT")
    category = (
        F.when(led.isNull() | px.isNull(), "null_count")
        .when((led > cap) & (px > cap), "over_both")
        .when(led > cap, "over_led_only")
        .when(px > cap, "over_px_only")
        .otherwise("within_both")
    )
    at_cap = F.coalesce(led == cap, F.lit(False)) | F.coalesce(px == cap, F.lit(False))
    tagged = counted.select(category.alias("c"), at_cap.alias("a"))
    aggs = []
    for c in BUDGET_CATEGORIES:
        aggs += [F.count_if(F.col("c") == c).alias(f"{c}_n"), F.count_if((F.col("c") == c) & F.col("a")).alias(f"{c}_a")]
    wide = tagged.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("category"),
            F.col(f"{c}_n").cast("bigint").alias("n_rows"),
            F.col(f"{c}_a").cast("bigint").alias("n_at_cap"),
        )
        for c in BUDGET_CATEGORIES
    ]
    return wide.select(F.inline(F.array(*rows)))


def budget_sweep(
    spark: SparkSession,
    root: str,
    caps: Sequence[int] = (4096, 8192, 16384, 32768),
    k: int = so.DEFAULT_K,
) -> DataFrame:
    """Rows within, eligible and selected under several token caps, in one pass."""
    counted = read_table(spark, root, "counted_papers")
    known = hf.has_known_heading("section_names")
    aggs = []
    for cap in caps:
        within = so.within_budget(cap=cap)
        aggs += [F.count_if(within).alias(f"w{cap}"), F.count_if(within & known).alias(f"e{cap}")]
    wide = counted.agg(*aggs)
    rows = [
        F.struct(
            F.lit(cap).cast("int").alias("cap"),
            F.col(f"w{cap}").cast("bigint").alias("n_within"),
            F.col(f"e{cap}").cast("bigint").alias("n_eligible"),
            F.least(F.col(f"e{cap}"), F.lit(k)).cast("bigint").alias("n_selected"),
        )
        for cap in caps
    ]
    return wide.select(F.inline(F.array(*rows)))


def cap_for_k(spark: SparkSession, root: str, k: int = so.DEFAULT_K) -> DataFrame:
    """The smallest cap at which at least k counted papers are eligible.

    Rows are reduced to a count per distinct larger-count value, a table
    bounded by the range of token counts; the running total over it finds the
    k-th smallest value exactly.
    """
    counted = read_table(spark, root, "counted_papers")
    m = F.greatest("LEDtextT", "PXtextT")
    values = (
        counted.where(F.col("LEDtextT").isNotNull() & F.col("PXtextT").isNotNull() & hf.has_known_heading("section_names"))
        .select(m.alias("m"))
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    running = values.withColumn("cum", F.sum("c").over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)))
    reached = running.where(F.col("cum") >= k).agg(F.min_by("m", "cum").alias("min_cap"), F.min("cum").alias("n"))
    return reached.select(
        F.col("min_cap").cast("int").alias("min_cap"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_eligible_at_cap"),
    )


def length_histogram(spark: SparkSession, root: str, width: int = 1024) -> DataFrame:
    """Counted papers per 1,024-token bucket of each body count."""
    counted = read_table(spark, root, "counted_papers")
    stacked = counted.select(
        F.inline(
            F.array(
                F.struct(F.lit("LED").alias("counter"), F.col("LEDtextT").alias("c")),
                F.struct(F.lit("PX").alias("counter"), F.col("PXtextT").alias("c")),
            )
        )
    ).where(F.col("c").isNotNull())
    bucket = (F.floor(F.col("c") / F.lit(width)) * F.lit(width)).cast("int")
    return stacked.groupBy("counter", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_rows"))
