"""Estimating LED body token counts without running the tokenizer.

A robust (Huber) linear regression from cheap JVM-side text features to the
LED count is trained on counted papers with Spark MLlib, then applied to
papers not yet counted. Features depend only on the joined body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.functions import text as tf
from longdoc.sources.tables import read_papers, read_table

FEATURES = ("n_words", "n_chars", "n_symbols", "n_placeholders", "n_digits", "n_non_ascii")


def body_features(body: Column) -> dict[str, Column]:
    """Cheap counts of the text that track a byte-level BPE count."""
    return {
        "n_words": tf.word_count(body).cast("double"),
        "n_chars": F.length(body).cast("double"),
        "n_symbols": F.regexp_count(body, F.lit("[^\\p{L}\\p{N}\\s]")).cast("double"),
        "n_placeholders": F.regexp_count(body, F.lit("@x")).cast("double"),
        "n_digits": F.regexp_count(body, F.lit("\\p{N}")).cast("double"),
        "n_non_ascii": F.regexp_count(body, F.lit("[^\\x00-\\x7f]")).cast("double"),
    }


def with_features(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    body = tf.join_sentences("article_text")
    featured = df.withColumns(body_features(body))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured)


def fit_led_model(counted: DataFrame, label: str = "LEDtextT"):
    """Train the regression on rows with a non-null count."""
    from pyspark.ml.regression import LinearRegression

    train = with_features(counted.where(F.col(label).isNotNull())).withColumn("label", F.col(label).cast("double"))
    return LinearRegression(loss="huber", maxIter=200, regParam=0.0, epsilon=1.35).fit(train)


def estimate_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """LED body count estimates for the val and test papers, from a model trained on counted papers."""
    model = fit_led_model(read_table(spark, root, "counted_papers"))
    papers = with_features(read_papers(spark, root, ["val", "test"]))
    return model.transform(papers).select("article_id", "split", F.col("prediction").cast("double").alias("led_estimate"))
