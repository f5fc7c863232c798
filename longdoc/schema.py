"""Spark schemas of the paper tables.

A raw paper is one JSON object per line with six fields; the counted table adds
two body token counts; a flat pair keeps only plain strings. Reading with these
schemas skips inference and keeps ids as strings, so ``0704.0010`` and
``704.001`` never collide.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENTENCES = T.ArrayType(T.StringType(), containsNull=True)

PAPER_FIELDS = [
    T.StructField("article_id", T.StringType()),
    T.StructField("article_text", SENTENCES),
    T.StructField("abstract_text", SENTENCES),
    T.StructField("labels", T.StringType()),
    T.StructField("section_names", SENTENCES),
    T.StructField("sections", T.ArrayType(SENTENCES, containsNull=True)),
]

PAPER_COLUMNS = [f.name for f in PAPER_FIELDS]

PAPER_SCHEMA = T.StructType(PAPER_FIELDS)

SPLIT_FIELD = T.StructField("split", T.StringType())

PAPER_WITH_SPLIT_SCHEMA = T.StructType(PAPER_FIELDS + [SPLIT_FIELD])

COUNT_FIELDS = [
    T.StructField("LEDtextT", T.IntegerType()),
    T.StructField("PXtextT", T.IntegerType()),
]

COUNTED_SCHEMA = T.StructType(PAPER_FIELDS + COUNT_FIELDS)

FLAT_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("article_text", T.StringType()),
        T.StructField("abstract_text", T.StringType()),
    ]
)

FLAT_WITH_SPLIT_SCHEMA = T.StructType(FLAT_SCHEMA.fields + [SPLIT_FIELD])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw_line", T.StringType()),
    ]
)

SPLITS = ("train", "val", "test")
