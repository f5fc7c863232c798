"""Length profile and report formatting."""

from pyspark.sql import functions as F

from longdoc.functions.format import float_text
from longdoc.operators import profile as pr


def lengths_df(spark):
    rows = [("x", 1), ("x", 2), ("y", 4), (None, 10)]
    df = spark.createDataFrame(rows, "article_id string, n int")
    return df.select("article_id", *[F.col("n").alias(f"_{t}_{f}") for t in pr.REPORT_TOKENIZERS for f, _ in pr.REPORT_FIELDS])


def test_profile_statistics(spark):
    names = pr.length_columns()
    rows = pr.profile(lengths_df(spark), "article_id", names).collect()
    assert len(rows) == 4
    for r in rows:
        assert (r.n_ids, r.n_distinct_ids, r.mean, r.median, r.min, r.max) == (3, 2, 4.25, 3.0, 1, 10)


def test_empty_profile(spark):
    empty = lengths_df(spark).where("false")
    rows = pr.profile(empty, "article_id", pr.length_columns()).collect()
    assert [(r.n_ids, r.n_distinct_ids, r.mean, r.median, r.min, r.max) for r in rows] == [(0, 0, None, None, None, None)] * 4


def test_report_lines(spark):
    lines = pr.report_lines(lengths_df(spark), "article_id", pr.length_columns()).orderBy("line_no").collect()
    text = [r.line for r in lines]
    assert [r.line_no for r in lines] == list(range(1, 19))
    assert text[:6] == [
        "Total entries:3",
        "Distinct article_ids:2",
        "LED: Avg Summary Tokens:4.25",
        "LED: Median Summary Tokens:3.0",
        "LED: Min Summary Tokens:1",
        "LED: Max Summary Tokens:10",
    ]
    assert text[6] == "LED: Avg Text Tokens:4.25"
    assert text[10] == "Pegasus-X Avg Summary Tokens:4.25"
    assert text[17] == "Pegasus-X Max Text Tokens:10"


def test_float_text_matches_python_repr(spark):
    values = [0.0, 3.0, 4.25, 489.44, 1e7, 12345678.5, 1.5e16, 0.0005, 2.5e-7, -3.75, 1 / 3, 123456789012.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_report_never_overwrites(spark, out_dir):
    import pytest

    lines = pr.report_lines(lengths_df(spark), "article_id", pr.length_columns())
    pr.write_report(lines, out_dir, "analysis_x_y")
    with pytest.raises(FileExistsError):
        pr.write_report(lines, out_dir, "analysis_x_y")
    with open(f"{out_dir}/analysis_x_y", encoding="utf-8") as fh:
        assert fh.read().splitlines()[0] == "Total entries:3"
