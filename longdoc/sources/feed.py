"""Validation and parsing of delivered JSON lines.

Each delivered line is classified by the first rule it breaks: ``empty``,
``malformed`` (not exactly one JSON value), ``not_object``, ``bad_id``
(``article_id`` absent, null, not a string or empty) or ``bad_type`` (a known
field of the wrong JSON type); otherwise it is ``ok``. Strict JSON checking
needs a real parser, so a small per-line helper runs in an Arrow-batched
pandas UDF and re-emits the six known fields as canonical JSON; the JVM's
``from_json`` then decodes that with the explicit paper schema.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longdoc.schema import PAPER_COLUMNS, PAPER_SCHEMA

# UDF bodies of this module travel by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUSES = ("empty", "malformed", "not_object", "bad_id", "bad_type", "ok")

_CHECK_TYPE = T.StructType([T.StructField("status", T.StringType()), T.StructField("record", T.StringType())])


def classify_line(raw: str | None) -> tuple[str, str | None]:
    """Status of one delivered line and, when ``ok``, its canonical JSON record."""
    import json

    def reject_constant(name):
        raise ValueError(f"not JSON: {name}")

    def strings(v):
        return isinstance(v, list) and all(e is None or isinstance(e, str) for e in v)

    text = raw or ""
    if text.startswith("\ufeff"):
        text = text[1:]
    text = text.strip(" \t\r\n")
    if not text:
        return "empty", None
    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(value, dict):
        return "not_object", None
    article_id = value.get("article_id")
    if not isinstance(article_id, str) or article_id == "":
        return "bad_id", None
    for name in ("article_text", "abstract_text", "section_names"):
        v = value.get(name)
        if v is not None and not strings(v):
            return "bad_type", None
    sections = value.get("sections")
    if sections is not None and not (
        isinstance(sections, list) and all(g is None or strings(g) for g in sections)
    ):
        return "bad_type", None
    labels = value.get("labels")
    if labels is not None and not isinstance(labels, str):
        return "bad_type", None
    record = {name: value.get(name) for name in ("article_id", "article_text", "abstract_text", "labels", "section_names", "sections")}
    return "ok", json.dumps(record, ensure_ascii=True)


def _classify_batch(lines: pd.Series) -> pd.DataFrame:
    pairs = [classify_line(raw) for raw in lines.tolist()]
    return pd.DataFrame({"status": [p[0] for p in pairs], "record": [p[1] for p in pairs]})


# Marked non-deterministic so that a later filter on the status doesn't run it again.
_classify = F.pandas_udf(_classify_batch, _CHECK_TYPE).asNondeterministic()


def file_split(file_name: Column | str = "file_name") -> Column:
    """The split of a delivered file: its folder, the text before the first '/'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def classify(feed: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Add ``split``, ``status`` and the parsed paper fields (null unless ``ok``)."""
    checked = feed.withColumn("_check", _classify(F.col(line_col)))
    parsed = F.from_json(F.col("_check.record"), PAPER_SCHEMA)
    return checked.select(
        *[c for c in feed.columns],
        file_split().alias("split"),
        F.col("_check.status").alias("status"),
        parsed.alias("_paper"),
    ).select("*", *[F.col(f"_paper.{c}").alias(c) for c in PAPER_COLUMNS]).drop("_paper")
