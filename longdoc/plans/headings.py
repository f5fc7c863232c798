"""Heading and abstract-text jobs over the raw papers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longdoc.functions import headings as hf
from longdoc.functions import text as tf
from longdoc.operators import headings as ho
from longdoc.plans.sql_parts import KEYWORDS_VALUES_SQL, blank_sql, known_sql, words_sql
from longdoc.sources.tables import read_papers, read_table

_HEADINGS_CTE = f"""
h AS (
  SELECT article_id, split, pos, {blank_sql('heading')} AS heading FROM (
    SELECT article_id, split,
           unnest(generate_series(0, len(section_names) - 1)) AS pos,
           unnest(section_names) AS heading
    FROM papers WHERE section_names IS NOT NULL))"""

_WORDS_CTE = f"""{_HEADINGS_CTE},
w AS (
  SELECT article_id, split, pos, word_no, word FROM (
    SELECT article_id, split, pos,
           unnest(generate_series(0, len({words_sql('heading')}) - 1)) AS word_no,
           unnest({words_sql('heading')}) AS word
    FROM h WHERE heading IS NOT NULL))"""

BLANKED_HEADINGS_SQL = f"""WITH {_HEADINGS_CTE}
SELECT article_id, split, CAST(pos AS INTEGER) AS pos, heading FROM h"""

HEADING_WORDS_SQL = f"""WITH {_WORDS_CTE}
SELECT article_id, split, CAST(pos AS INTEGER) AS pos, CAST(word_no AS INTEGER) AS word_no, word FROM w"""

KEYWORD_HITS_SQL = f"""WITH {_WORDS_CTE}
SELECT article_id, split, CAST(pos AS INTEGER) AS pos, CAST(word_no AS INTEGER) AS word_no, w.word, kw.keyword_class
FROM w JOIN {KEYWORDS_VALUES_SQL} ON w.word = kw.word"""

_ROW_HITS_CTE = f"""r AS (SELECT row_number() OVER () AS rid, * FROM papers),
{_WORDS_CTE.replace("FROM papers WHERE", "FROM r WHERE").replace("SELECT article_id, split", "SELECT rid, article_id, split")},
hits AS (
  SELECT rid, list(kw.keyword_class ORDER BY pos, word_no) AS classes
  FROM w JOIN {KEYWORDS_VALUES_SQL} ON w.word = kw.word GROUP BY rid)"""

LAST_KEYWORD_CLASS_SQL = f"""WITH {_ROW_HITS_CTE}
SELECT r.article_id, r.split, hits.classes[-1] AS keyword_class,
       CAST(coalesce(len(hits.classes), 0) AS INTEGER) AS n_hits,
       coalesce(len(hits.classes), 0) > 0 AS known
FROM r LEFT JOIN hits USING (rid)"""

KEYWORD_COVERAGE_SQL = f"""WITH {_ROW_HITS_CTE},
tagged AS (
  SELECT r.article_id, unnest(CASE WHEN hits.classes IS NULL THEN ['none'] ELSE list_distinct(hits.classes) END) AS keyword_class
  FROM r LEFT JOIN hits USING (rid)),
classes AS (SELECT * FROM (VALUES ('i'), ('l'), ('m'), ('r'), ('c'), ('d'), ('none')) v(keyword_class))
SELECT c.keyword_class, CAST(count(t.article_id) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT t.article_id) AS BIGINT) AS n_distinct_ids
FROM classes c LEFT JOIN tagged t USING (keyword_class) GROUP BY c.keyword_class"""

HEADING_FREQUENCIES_SQL = f"""WITH r AS (SELECT row_number() OVER () AS rid, * FROM papers),
h AS (SELECT rid, unnest(section_names) AS heading FROM r WHERE section_names IS NOT NULL),
n AS (SELECT rid, array_to_string({words_sql(blank_sql('heading'))}, ' ') AS heading FROM h WHERE heading IS NOT NULL)
SELECT heading, CAST(count(*) AS BIGINT) AS n_occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS n_rows
FROM n WHERE heading <> '' GROUP BY heading"""

KNOWN_SECTION_SQL = f"""SELECT article_id, LEDtextT, PXtextT FROM counted_papers WHERE {known_sql('section_names')}"""

STRIP_SENTENCE_TAGS_SQL = """SELECT article_id, split,
  regexp_replace(coalesce(array_to_string(abstract_text, ' '), ''), '</?S>', '', 'g') AS abstract_plain
FROM papers"""


def blank_heading_punctuation(spark: SparkSession, root: str) -> DataFrame:
    """Every heading with its punctuation blanked, one row per list element."""
    papers = read_papers(spark, root).select("article_id", "split", hf.blank_heading_punctuation("section_names").alias("h"))
    return ho.explode_headings(papers, "h")


def heading_words(spark: SparkSession, root: str) -> DataFrame:
    """The lower-case words of every blanked heading, the units the heading test compares."""
    papers = read_papers(spark, root).select("article_id", "split", hf.blank_heading_punctuation("section_names").alias("h"))
    return ho.explode_words(ho.explode_headings(papers, "h"))


def heading_keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Heading words that are section keywords, with the keyword's class."""
    return ho.keyword_hits(read_papers(spark, root)).select(
        "article_id", "split", "pos", "word_no", "word", "keyword_class"
    )


def last_keyword_class(spark: SparkSession, root: str) -> DataFrame:
    """Per paper: the class of its last keyword hit, the number of hits and the flag."""
    return ho.with_last_keyword_class(read_papers(spark, root)).select(
        "article_id", "split", "keyword_class", "n_hits", "known"
    )


def heading_keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids hitting each keyword class, plus rows with no hit."""
    return ho.keyword_class_coverage(read_papers(spark, root))


def heading_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each normalised heading occurs, and in how many rows."""
    return ho.heading_frequencies(read_papers(spark, root))


def known_section_filter(spark: SparkSession, root: str) -> DataFrame:
    """Counted papers with a heading word among the section keywords."""
    counted = read_table(spark, root, "counted_papers")
    return counted.where(hf.has_known_heading("section_names")).select("article_id", "LEDtextT", "PXtextT")


def strip_sentence_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each abstract as plain text without its sentence tags."""
    return read_papers(spark, root).select(
        "article_id", "split", tf.strip_sentence_tags("abstract_text").alias("abstract_plain")
    )
