"""Jobs over the delivery feed: line status, parsing, current corpus, curation.

The feed is a table of delivered JSON lines with the delivery and file each
came in. Lines are classified once and written; later steps read that table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longdoc.functions import tokens as tk
from longdoc.operators import feed as fo
from longdoc.operators import ordering as oo
from longdoc.operators import selection as so
from longdoc.schema import PAPER_COLUMNS, PAPER_FIELDS, SPLIT_FIELD
from longdoc.sources import feed as fs
from longdoc.sources import storage
from longdoc.sources.tables import materialize, read_table, table_path

LINE_META = ("line_id", "delivery_id", "file_name")
PARSED_COLUMNS = list(LINE_META) + ["split"] + PAPER_COLUMNS

# Reference SQL (DuckDB) for the feed jobs: line status from DuckDB's own JSON
# functions, evaluated only on lines that are valid JSON.
def _strings_ok_sql(path: str) -> str:
    return (f"(coalesce(json_type(s, '{path}') = 'NULL', true) OR (json_type(s, '{path}') = 'ARRAY' AND "
            f"len(list_filter(list_transform(json_extract(s, '{path}[*]'), lambda e: json_type(e)), "
            f"lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0))")

_TYPES_OK_SQL = " AND ".join([_strings_ok_sql("$.article_text"), _strings_ok_sql("$.abstract_text"), _strings_ok_sql("$.section_names")]) + """
  AND (coalesce(json_type(s, '$.sections') = 'NULL', true)
       OR (json_type(s, '$.sections') = 'ARRAY'
           AND len(list_filter(json_extract(s, '$.sections[*]'),
                 lambda g: NOT (json_type(g) = 'NULL' OR (json_type(g) = 'ARRAY'
                   AND len(list_filter(list_transform(json_extract(g, '$[*]'), lambda e: json_type(e)),
                                       lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0)))) = 0))
  AND coalesce(json_type(s, '$.labels') IN ('VARCHAR', 'NULL'), true)"""

_STATUS_CTE = f"""
t AS (
  SELECT line_id, delivery_id, file_name, split_part(file_name, '/', 1) AS split,
         trim(CASE WHEN starts_with(raw_line, chr(65279)) THEN substr(raw_line, 2) ELSE raw_line END,
              ' ' || chr(9) || chr(13) || chr(10)) AS s
  FROM paper_feed),
v AS (SELECT *, CASE WHEN s = '' THEN NULL ELSE json_valid(s) END AS ok_json FROM t),
j AS (SELECT line_id, s FROM v WHERE ok_json),
k0 AS (
  SELECT line_id, json_type(s) AS jt, json_type(s, '$.article_id') AS id_type,
         json_extract_string(s, '$.article_id') AS id_text
  FROM j),
k1 AS (
  SELECT j.line_id, ({_TYPES_OK_SQL}) AS types_ok
  FROM j JOIN k0 USING (line_id) WHERE k0.jt = 'OBJECT'),
k AS (SELECT v.*, k0.jt, k0.id_type, k0.id_text, k1.types_ok FROM v LEFT JOIN k0 USING (line_id) LEFT JOIN k1 USING (line_id)),
status AS (SELECT line_id, delivery_id, file_name, split, s,
    CASE
      WHEN s = '' THEN 'empty'
      WHEN NOT ok_json THEN 'malformed'
      WHEN jt <> 'OBJECT' THEN 'not_object'
      WHEN id_type IS DISTINCT FROM 'VARCHAR' OR id_text = '' THEN 'bad_id'
      WHEN NOT types_ok THEN 'bad_type'
      ELSE 'ok' END AS status
FROM k)"""

FEED_LINE_STATUS_SQL = f"""WITH {_STATUS_CTE}
SELECT line_id, delivery_id, file_name, split, status FROM status"""

FEED_STATUS_COUNTS_SQL = f"""WITH {_STATUS_CTE}
SELECT split, status, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT delivery_id) AS BIGINT) AS n_deliveries
FROM status GROUP BY split, status"""

_PAPER_JSON_TYPE = (
    '{"article_id": "VARCHAR", "article_text": ["VARCHAR"], "abstract_text": ["VARCHAR"], '
    '"labels": "VARCHAR", "section_names": ["VARCHAR"], "sections": [["VARCHAR"]]}'
)

_PARSED_CTE = f"""{_STATUS_CTE},
parsed AS (
  SELECT line_id, delivery_id, file_name, split, json_transform(s, '{_PAPER_JSON_TYPE}') AS p
  FROM status WHERE status = 'ok')"""

_PARSED_SELECT = """SELECT line_id, delivery_id, file_name, split, p.article_id, p.article_text, p.abstract_text,
  p.labels, p.section_names, p.sections"""

PARSE_FEED_SQL = f"""WITH {_PARSED_CTE}
{_PARSED_SELECT} FROM parsed"""

_CURRENT_CTE = """cur AS (
  SELECT file_name, arg_max(delivery_id, (created_at, delivery_id)) AS delivery_id
  FROM (SELECT DISTINCT file_name, delivery_id, created_at FROM paper_feed) GROUP BY file_name)"""

CURRENT_FEED_CORPUS_SQL = f"""WITH {_PARSED_CTE}, {_CURRENT_CTE}
{_PARSED_SELECT} FROM parsed WHERE delivery_id IN (SELECT delivery_id FROM cur)"""

DELIVERY_VERSIONS_SQL = f"""WITH {_STATUS_CTE}, {_CURRENT_CTE},
d AS (
  SELECT f.delivery_id, any_value(f.file_name) AS file_name, max(f.created_at) AS created_at,
         min(f.received_at) AS first_received_at, max(f.received_at) AS last_received_at,
         CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE st.status = 'ok') AS BIGINT) AS n_valid
  FROM paper_feed f JOIN status st USING (line_id) GROUP BY f.delivery_id)
SELECT d.delivery_id, d.file_name, timezone('UTC', d.created_at) AS created_at,
  timezone('UTC', d.first_received_at) AS first_received_at, timezone('UTC', d.last_received_at) AS last_received_at,
  d.n_lines, d.n_valid,
  d.delivery_id IN (SELECT delivery_id FROM cur) AS is_current,
  EXISTS (SELECT 1 FROM d o WHERE o.file_name = d.file_name
          AND (o.created_at > d.created_at OR (o.created_at = d.created_at AND o.delivery_id > d.delivery_id))
          AND o.first_received_at < d.first_received_at) AS arrived_late
FROM d"""


DELIVERY_CHANGES_SQL = f"""WITH {_PARSED_CTE},
d AS (SELECT delivery_id, any_value(file_name) AS file_name, max(created_at) AS created_at FROM paper_feed GROUP BY delivery_id),
steps AS (
  SELECT delivery_id, file_name,
         lag(delivery_id) OVER (PARTITION BY file_name ORDER BY created_at, delivery_id) AS previous_delivery_id
  FROM d),
r AS (
  SELECT delivery_id, p.article_id AS article_id, list_sort(list_distinct(list(CAST(to_json(p) AS VARCHAR)))) AS records
  FROM parsed GROUP BY delivery_id, p.article_id),
ids AS (
  SELECT s.*, r.article_id FROM steps s JOIN r USING (delivery_id)
  UNION
  SELECT s.*, r.article_id FROM steps s JOIN r ON r.delivery_id = s.previous_delivery_id)
SELECT i.delivery_id, i.previous_delivery_id, i.file_name, i.article_id,
       CASE WHEN older.records IS NULL THEN 'added' WHEN newer.records IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM ids i
LEFT JOIN r newer ON newer.delivery_id = i.delivery_id AND newer.article_id = i.article_id
LEFT JOIN r older ON older.delivery_id = i.previous_delivery_id AND older.article_id = i.article_id
WHERE i.previous_delivery_id IS NOT NULL AND newer.records IS DISTINCT FROM older.records"""

REFRESHED_CORPUS_SQL = f"""WITH {_PARSED_CTE}, {_CURRENT_CTE},
delivered AS (
  SELECT p.article_id, p.article_text, p.abstract_text, p.labels, p.section_names, p.sections, split
  FROM parsed WHERE delivery_id IN (SELECT delivery_id FROM cur))
SELECT article_id, article_text, abstract_text, labels, section_names, sections, split
FROM papers WHERE article_id NOT IN (SELECT article_id FROM delivered)
UNION ALL SELECT * FROM delivered"""


def feed_line_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of every delivered line: ok, or the first rule it breaks."""
    feed = read_table(spark, root, "paper_feed").select("line_id", "delivery_id", "file_name", "raw_line")
    return fs.classify(feed).select("line_id", "delivery_id", "file_name", "split", "status")


def parse_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid delivered records as a paper table; invalid lines are set aside with their reason."""
    out = out or storage.output_path(spark, "parse_feed", storage.scope_of(root))
    lines = fs.classify(read_table(spark, root, "paper_feed")).select(*PARSED_COLUMNS, "status")
    lines = lines.withColumn("valid", F.col("status") == "ok")
    # One write for both: valid=true holds the papers, valid=false the lines set aside with their reason.
    lines.write.mode("overwrite").partitionBy("valid").parquet(out)
    return spark.read.schema(lines.schema).parquet(out).where("valid").select(*PARSED_COLUMNS)


def feed_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct deliveries per (split, status)."""
    return (
        feed_line_status(spark, root)
        .groupBy("split", "status")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("delivery_id").alias("n_deliveries"))
    )


def delivery_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery with its line counts, whether it is current and whether it arrived late."""
    feed = read_table(spark, root, "paper_feed")
    statuses = fs.classify(feed.select("line_id", "delivery_id", "file_name", "created_at", "received_at", "raw_line"))
    table = fo.with_delivery_flags(fo.deliveries(statuses))
    return table.select(
        "delivery_id",
        "file_name",
        "created_at",
        "first_received_at",
        "last_received_at",
        F.col("n_lines").cast("bigint"),
        F.col("n_valid").cast("bigint"),
        "is_current",
        "arrived_late",
    )


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Papers that each redelivery of a file added, removed or changed against the delivery before it.

    Only files delivered more than once are parsed.
    """
    feed = read_table(spark, root, "paper_feed")
    steps = fo.successions(fo.deliveries(feed.select("delivery_id", "file_name", "created_at", "received_at")))
    steps = steps.where("previous_delivery_id is not null or next_delivery_id is not null")
    lines = feed.select("delivery_id", "file_name", "raw_line").join(fo.small(steps), "delivery_id")
    # JSON text leaves out null fields but keeps empty lists, so the two differ.
    record = F.sha2(F.to_json(F.struct(*PAPER_COLUMNS)), 256).alias("record")
    valid = fs.classify(lines).where(F.col("status") == "ok")
    return fo.changed_ids(valid.select(*steps.columns, "file_name", "article_id", record)).select(
        "delivery_id", "previous_delivery_id", "file_name", "article_id", "change"
    )


# Which parsed lines are current: the deliveries held and the run that parsed each.
HELD_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("digest", T.LongType()),
        T.StructField("run", T.StringType()),
    ]
)


def update_current_corpus(feed: DataFrame, table_root: str, state: str = "") -> None:
    """Bring the current paper set at ``table_root`` up to date with a feed.

    Valid lines are kept per run that parsed them; a version of the table lists
    the current deliveries and their runs. An update parses only deliveries
    that the last version doesn't hold as they are now, so superseded ones are
    never parsed and others only once. ``state`` names the state of the feed.
    """
    spark = feed.sparkSession
    version = storage.current_version(spark, table_root)
    held = spark.read.schema(HELD_SCHEMA).parquet(f"{table_root}/{version}") if version else spark.createDataFrame([], HELD_SCHEMA)
    digest = F.bit_xor(F.xxhash64("line_id", "raw_line"))
    current = fo.current_lines(feed).groupBy("delivery_id").agg(F.count("*").alias("n_lines"), digest.alias("digest"))
    run = storage.new_version().removeprefix("v=")
    now = current.join(held, ["delivery_id", "n_lines", "digest"], "left").withColumn("run", F.coalesce("run", F.lit(run)))
    new_version = f"v={run}"
    now = materialize(now.select(*HELD_SCHEMA.names), f"{table_root}/{new_version}")
    lines = fs.classify(fo.keep_current(feed, now.where(F.col("run") == run)))
    lines.where(F.col("status") == "ok").select(*PARSED_COLUMNS).write.mode("overwrite").parquet(f"{table_root}/lines/run={run}")
    storage.write_text_file(spark, f"{table_root}/{new_version}/_state", state)
    storage.commit_pointer(spark, table_root, new_version)


def read_current_corpus(spark: SparkSession, table_root: str) -> DataFrame:
    """The lines of the table that ``update_current_corpus`` keeps, as of its last version."""
    held = spark.read.schema(HELD_SCHEMA).parquet(f"{table_root}/{storage.current_version(spark, table_root)}")
    fields = [T.StructField("line_id", T.LongType()), T.StructField("delivery_id", T.LongType()), T.StructField("file_name", T.StringType())]
    schema = T.StructType([*fields, SPLIT_FIELD, *PAPER_FIELDS, T.StructField("run", T.StringType())])
    lines = spark.read.schema(schema).parquet(f"{table_root}/lines")
    return lines.join(fo.small(held), ["run", "delivery_id"], "left_semi").select(*PARSED_COLUMNS)


def current_feed_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current paper set: each file's newest-written delivery replaces the older ones.

    The set is one table that every run updates; a feed whose files haven't
    changed leaves it as it is.
    """
    out = out or storage.job_path(spark, "current_feed_corpus", storage.scope_of(root))
    state = storage.input_state(spark, table_path(root, "paper_feed"))
    version = storage.current_version(spark, out)
    if not version or storage.read_text_file(spark, f"{out}/{version}/_state") != state:
        update_current_corpus(read_table(spark, root, "paper_feed"), out, state)
    return read_current_corpus(spark, out)


def curate_from_feed(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    out: str | None = None,
) -> DataFrame:
    """The curation workflow over the current val and test records of the feed."""
    from longdoc.plans import curation

    out = out or storage.output_path(spark, "curate_from_feed", storage.scope_of(root))
    corpus = current_feed_corpus(spark, root)
    rows = corpus.where(F.col("split").isin("val", "test")).select("line_id", *PAPER_COLUMNS)
    return curation.curate_papers(rows, f"{out}/curated", counters, cap, k, seed, on=("line_id",))
