"""Token-counting jobs.

Counting is the expensive step, so the counted table is written once and the
selection reads it back. Counts depend only on the joined body; identical
bodies in one Arrow batch are encoded once. The scan's byte-balanced splits
decide the tasks: there is no repartition by id, which would put the hot id's
copies in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.functions import headings as hf
from longdoc.functions import text as tf
from longdoc.functions import tokens as tk
from longdoc.operators.partitioning import spread_for_udf
from longdoc.schema import PAPER_COLUMNS
from longdoc.sources import storage
from longdoc.sources.tables import materialize, read_papers, read_split


def combine(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name, keeping duplicates; missing columns become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def with_token_counts(df: DataFrame, col: str, counters: Mapping[str, tk.Counter]) -> DataFrame:
    """Add one count column per counter over the joined sentences of ``col``.

    The text is joined once and handed to all tokenizers together.
    """
    return tk.with_counts(spread_for_udf(df), {"text": tf.join_sentences(col)}, counters, lambda counter, _: counter)


def annotate(df: DataFrame, counters: Mapping[str, tk.Counter]) -> DataFrame:
    """Blank heading punctuation and add one body count column per counter."""
    blanked = df.withColumn("section_names", hf.blank_heading_punctuation("section_names"))
    return with_token_counts(blanked, "article_text", counters)


def counted_papers(spark: SparkSession, root: str, counters: Mapping[str, tk.Counter] | None = None) -> DataFrame:
    """Val and test papers pooled by name, headings blanked, body counts added (lazy)."""
    counters = counters or tk.default_counters()
    pooled = combine(read_split(spark, root, "test"), read_split(spark, root, "val"))
    return annotate(pooled.select(*PAPER_COLUMNS), counters)


def count_tokens(
    spark: SparkSession,
    root: str,
    counters: Mapping[str, tk.Counter] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Count LED and PEGASUS-X body tokens of the val and test papers.

    The counted table is written as Parquet to ``out`` (replacing it) and
    returned from there, so later steps never recount.
    """
    out = out or storage.output_path(spark, "count_tokens", storage.scope_of(root), "counted")
    return materialize(counted_papers(spark, root, counters), out)


def count_tokens_with_tokenizer(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Count val and test bodies with a tokenizer given as a definition file."""
    import os

    tokenizer_file = tokenizer_file or os.path.join(tk.tokenizer_dir(), tk.BYTE_BPE_FILE)
    counter = tk.tokenizer_counter(tokenizer_file)
    papers = spread_for_udf(read_papers(spark, root, ["val", "test"]))
    return papers.select("article_id", "split", counter(tf.join_sentences("article_text")).cast("int").alias("n_tokens"))


def field_lengths(spark: SparkSession, root: str, counters: Mapping[str, tk.Counter] | None = None) -> DataFrame:
    """Summary and body token lengths of every paper under both report tokenizers."""
    counters = counters or tk.report_counters()
    papers = read_papers(spark, root).select("article_id", "split", "article_text", "abstract_text")
    texts = {"sum": tf.strip_sentence_tags("abstract_text"), "text": tf.strip_sentence_tags("article_text")}
    short = {"LED": "LED", "Pegasus-X": "PX"}
    measured = tk.with_counts(spread_for_udf(papers), texts, counters, lambda counter, text: short[counter] + text)
    return measured.select("article_id", "split", "LEDsum", "LEDtext", "PXsum", "PXtext")
