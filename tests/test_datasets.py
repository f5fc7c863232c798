"""Sinks and sources: round trips, split folders, single-file exports."""

import os

import pytest
from pyspark.sql import functions as F

from longdoc.plans import approx, estimate, incremental
from longdoc.schema import PAPER_SCHEMA, PAPER_WITH_SPLIT_SCHEMA
from longdoc.sources import jsonl, storage
from longdoc.sources.tables import read_papers, read_table
from longdoc.functions import text as tf
from longdoc.functions import tokens as tk


def odd_rows(spark):
    # Made-up papers with the awkward values a corpus holds: nulls, empty lists,
    # null and empty elements, lower-case tags, Unicode spaces and non-Latin text.
    rows = [
        ("0704.0010", ["we study x .", None, ""], ["<S> x works . </S>"], None, ["1. Introduction", "[sec2]Results*"], [["we study x ."]], "train"),
        ("704.001", None, [], "0 1", None, None, "val"),
        ("dup", [], ["<s>lower</s>"], None, [None, ""], [[], ["a"]], "val"),
        ("dup", [], ["<s>lower</s>"], None, [None, ""], [[], ["a"]], "val"),
        ("ünï", ["結論と展望", "a b"], None, "", ["Zusammenfassung "], [], "test"),
    ]
    return spark.createDataFrame(rows, PAPER_WITH_SPLIT_SCHEMA)


def as_set(df):
    return sorted(map(repr, df.select(*PAPER_WITH_SPLIT_SCHEMA.names).collect()))


def test_jsonl_round_trip_keeps_every_value(spark, out_dir):
    df = odd_rows(spark)
    jsonl.write_jsonl(df, f"{out_dir}/papers")
    assert as_set(jsonl.read_jsonl(spark, f"{out_dir}/papers", PAPER_WITH_SPLIT_SCHEMA)) == as_set(df)


def test_split_folders_round_trip_and_missing_split(spark, out_dir):
    df = odd_rows(spark).where(F.col("split") != "test")
    jsonl.write_splits(df, f"{out_dir}/splits")
    back = jsonl.read_splits(spark, f"{out_dir}/splits", ("train", "val", "test"), PAPER_SCHEMA)
    assert as_set(back) == as_set(df)


def test_single_file_export_keeps_order_and_writes_empty_files(spark, out_dir):
    df = odd_rows(spark).where(F.col("split") != "test").withColumn("position", F.length("article_id"))
    jsonl.export_single_files(df, f"{out_dir}/files", ["position", "article_id"])
    for split in ("train", "val", "test"):
        files = [n for n in os.listdir(f"{out_dir}/files/split={split}") if not n.startswith((".", "_"))]
        assert len(files) == 1
    lines = jsonl.read_lines_numbered(spark, f"{out_dir}/files").orderBy("split", "line_no").collect()
    got = [(r.split, r.line_no, r.value.split('"article_id":"')[1].split('"')[0]) for r in lines]
    assert got == [("train", 1, "0704.0010"), ("val", 1, "dup"), ("val", 2, "dup"), ("val", 3, "704.001")]


@pytest.fixture()
def joined(monkeypatch):
    """How many tasks wrote each folder that was made into one file."""
    written, join = [], storage.join_parts

    def counted(spark, folder):
        written.append(sum(n.startswith("part-") for n in storage.list_names(spark, folder)))
        join(spark, folder)

    monkeypatch.setattr(storage, "join_parts", counted)
    return written


def test_all_tasks_write_a_single_file_together(spark, out_dir, joined):
    # The lengths differ, so that a part in a wrong place would break lines.
    rows = spark.range(0, 3000, 1, 12).select("id", F.repeat(F.lit("é"), F.col("id").cast("int") % 50).alias("text"))
    jsonl.write_file(rows, f"{out_dir}/all of it.txt")
    assert joined == [12]
    assert [n for n in os.listdir(out_dir) if not n.startswith(".")] == ["all of it.txt"]
    lines = spark.read.schema(rows.schema).json(f"{out_dir}/all of it.txt")
    assert sorted(lines.collect()) == rows.collect()
    assert [int(line.split(":")[1].split(",")[0]) for line in open(f"{out_dir}/all of it.txt")] == list(range(3000))


@pytest.fixture()
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tasks_share_the_order_of_an_exported_file(spark, out_dir, joined, many_partitions):
    # Half of the rows have the same id.
    number = F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id"))
    rows = spark.range(0, 2000, 1, 6).select(number.alias("n"), F.when(F.col("id") < 1500, "train").otherwise("val").alias("split"))
    jsonl.export_single_files(rows, f"{out_dir}/files", ["n"])
    assert min(joined) > 1 and max(joined) > 3
    lines = jsonl.read_lines_numbered(spark, f"{out_dir}/files").orderBy("split", "line_no").collect()
    assert [(r.split, r.value) for r in lines] == [(r.split, f'{{"n":{r.n}}}') for r in rows.orderBy("split", "n").collect()]


def test_tasks_share_the_order_of_a_written_file(spark, out_dir, joined, many_partitions):
    rows = spark.range(0, 2000, 1, 6).select((F.col("id") * 7 % 500).alias("n"))
    jsonl.write_file(rows, f"{out_dir}/sorted.txt", ["n"])
    assert joined[0] > 3
    assert open(f"{out_dir}/sorted.txt").read().splitlines() == [f'{{"n":{i // 4}}}' for i in range(2000)]


def test_lines_are_numbered_across_blocks(spark, out_dir):
    for split, n in (("a", 5000), ("b", 3)):
        os.makedirs(f"{out_dir}/split={split}")
        with open(f"{out_dir}/split={split}/part-0.json", "w") as f:
            f.writelines(f"{i} {'x' * (i % 90)}\n" for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = jsonl.read_lines_numbered(spark, out_dir)
        assert lines.rdd.getNumPartitions() > 5
        got = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5003 and all(r.value.startswith(f"{r.line_no} ") for r in got)


def test_scratch_tables_go_when_their_block_ends(spark):
    from longdoc.sources import storage

    paths = []
    with storage.scratch(spark):
        paths += [storage.run_path(spark, "made"), storage.run_path(spark, "made")]
        spark.range(3).write.parquet(paths[0])
        with storage.scratch(spark):
            inner = storage.run_path(spark, "made")
            spark.range(3).write.parquet(inner)
        assert storage.exists(spark, paths[0]) and not storage.exists(spark, inner)
    assert not any(storage.exists(spark, path) for path in paths)


def test_led_estimate_quality(spark, data_dir):
    counted = read_table(spark, f"{data_dir}/sf0.1", "counted_papers")
    model = estimate.fit_led_model(counted)
    scored = model.transform(estimate.with_features(counted.where(F.col("LEDtextT").isNotNull())))
    close = scored.select(
        F.avg((F.abs(F.col("prediction") - F.col("LEDtextT")) <= 0.15 * F.col("LEDtextT")).cast("double"))
    ).first()[0]
    assert close >= 0.9


def test_estimates_depend_only_on_the_body(spark, data_dir):
    est = estimate.estimate_token_counts(spark, f"{data_dir}/odd")
    assert est.count() == read_papers(spark, f"{data_dir}/odd", ["val", "test"]).count()


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {r.split: r.n for r in read_papers(spark, root).groupBy("split").agg(F.count_distinct("article_id").alias("n")).collect()}
    for r in approx.approx_distinct_ids(spark, root).collect():
        assert abs(r.n_distinct_estimate - exact[r.split]) <= 0.05 * exact[r.split]


def test_approx_quantiles_within_one_percent_rank(spark, data_dir):
    import math

    from longdoc.functions import text as tf

    root = f"{data_dir}/sf0.1"
    words = read_papers(spark, root).select("split", tf.word_count(tf.join_sentences("article_text")).alias("w")).collect()
    by_split = {}
    for r in words:
        by_split.setdefault(r.split, []).append(r.w)
    for r in approx.approx_length_quantiles(spark, root).collect():
        values = sorted(by_split[r.split])
        n = len(values)
        lo = values[max(0, math.ceil((r.q - 0.01) * n) - 1)]
        hi = values[min(n - 1, math.ceil((r.q + 0.01) * n) - 1)]
        assert lo <= r.value <= hi


def test_incremental_counts_resume_and_reuse(spark, data_dir, out_dir):
    root = f"{data_dir}/odd"
    counters = {"LEDtextT": tk.regex_counter("[^ ]+", 2), "PXtextT": tk.regex_counter("[^ ]{1,6}", 1)}
    table = f"{out_dir}/counted"
    first = incremental.incremental_count_tokens(spark, root, counters, table)
    cache = f"{table}/cache-{tk.fingerprint(counters)}"
    cache_parts = len(os.listdir(cache))
    second = incremental.incremental_count_tokens(spark, root, counters, table)
    assert len(os.listdir(cache)) == cache_parts
    want = sorted(map(tuple, first.select("article_id", "LEDtextT", "PXtextT").collect()))
    assert sorted(map(tuple, second.select("article_id", "LEDtextT", "PXtextT").collect())) == want
    n_input = read_papers(spark, root, ["val", "test"]).count()
    assert second.count() == n_input
    # The input hasn't changed, so the second run found all it needs in the table's own version.
    assert len([n for n in os.listdir(table) if n.startswith("v=")]) == 1
    other = counters | {"LEDtextT": tk.regex_counter("[^ ]", 0)}
    third = incremental.incremental_count_tokens(spark, root, other, table)
    letters = F.length(F.replace(tf.join_sentences("article_text"), F.lit(" "), F.lit("")))
    assert third.where(F.col("LEDtextT") != letters).isEmpty()


def test_incremental_counts_follow_a_changed_input(spark, data_dir, out_dir):
    counters = {"LEDtextT": tk.regex_counter("[^ ]+"), "PXtextT": tk.regex_counter("[^ ]")}
    papers = read_table(spark, f"{data_dir}/sf0.01", "papers").where("split <> 'train'").checkpoint()
    made = []
    for part in (papers.where("split = 'val'"), papers, papers.where("split = 'test'")):
        part.write.mode("overwrite").parquet(f"{out_dir}/papers.parquet")
        got = incremental.incremental_count_tokens(spark, out_dir, counters, f"{out_dir}/table")
        assert got.count() == part.count()
        assert got.where(F.col("PXtextT") != F.length(F.replace(tf.join_sentences("article_text"), F.lit(" "), F.lit("")))).isEmpty()
        made.append(len(os.listdir(f"{out_dir}/table/cache-{tk.fingerprint(counters)}")))
    # The last input held only bodies counted before.
    assert made[0] < made[1] == made[2]


def test_every_split_survives_the_round_trip(spark, out_dir):
    splits = ["train", "extra set", "a/b", None]
    papers = odd_rows(spark).limit(1).drop("split").crossJoin(spark.createDataFrame([(s,) for s in splits], "split string"))
    jsonl.write_splits(papers, f"{out_dir}/splits")
    back = jsonl.read_splits(spark, f"{out_dir}/splits")
    assert {r.split for r in back.collect()} == set(splits)
    assert [r.split for r in jsonl.read_splits(spark, f"{out_dir}/splits", ["train", "none"]).collect()] == ["train"]


def test_special_tokens_of_a_sentencepiece_model_are_whole(spark):
    texts = ["a </s> b", "a b", "", "</s></s>", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    counts = dict(map(tuple, rows.select("i", tk.pegasus_x_counter()(F.col("t"))).collect()))
    assert counts == {0: 4, 1: 3, 2: 1, 3: 3, 4: 1}


def test_a_run_leaves_earlier_outputs_readable(spark, data_dir):
    from longdoc.plans import curation

    first = curation.clean_headings(spark, f"{data_dir}/odd")
    n = first.count()
    curation.clean_headings(spark, f"{data_dir}/odd")
    assert len(first.collect()) == n


def test_interrupted_incremental_run_resumes_without_recounting(spark, data_dir, out_dir, monkeypatch):
    from pyspark.sql.functions import pandas_udf

    from longdoc.functions import text as tf

    monkeypatch.setattr(incremental, "CHUNK_BYTES", 100_000)
    root = f"{data_dir}/sf0.1"
    bodies = read_papers(spark, root, ["val", "test"]).select(tf.join_sentences("article_text").alias("b"))
    target = bodies.orderBy(F.length("b").desc()).first().b
    n_distinct = bodies.distinct().count()

    @pandas_udf("int")
    def flaky(s):
        if (s == target).any():
            raise ValueError("made-up failure for the test")
        return s.str.len()

    table = f"{out_dir}/counted"
    # Both sets of counters pass for the same, so the second run may use what the first has counted.
    monkeypatch.setattr(tk, "fingerprint", lambda counters: "same")
    broken = {"LEDtextT": lambda c: flaky(c), "PXtextT": lambda c: F.length(c)}
    with pytest.raises(Exception):
        incremental.incremental_count_tokens(spark, root, broken, table)
    cache = f"{table}/cache-same"
    done_before = spark.read.schema("sha string").parquet(cache).count() if os.path.exists(cache) else 0
    assert done_before < n_distinct

    working = {"LEDtextT": lambda c: F.length(c), "PXtextT": lambda c: F.length(c)}
    result = incremental.incremental_count_tokens(spark, root, working, table)
    assert spark.read.parquet(cache).count() == n_distinct
    check = result.select((F.col("LEDtextT") == F.length(tf.join_sentences("article_text"))).alias("ok"))
    assert check.where(~F.col("ok")).count() == 0
    assert result.count() == read_papers(spark, root, ["val", "test"]).count()


def test_approx_heading_frequencies_bounds(spark, data_dir):
    import pyarrow.parquet as pq

    from longdoc.functions.headings import PUNCT

    root = f"{data_dir}/sf0.1"
    counts = {}
    for p in pq.read_table(f"{root}/papers.parquet").to_pylist():
        for h in p["section_names"] or []:
            if h is None:
                continue
            norm = " ".join(h.translate({ord(c): " " for c in PUNCT}).lower().split())
            if norm:
                counts[norm] = counts.get(norm, 0) + 1
    total = sum(counts.values())
    got = {r.heading: r.est_occurrences for r in approx.approx_heading_frequencies(spark, root).collect()}
    for h, n in counts.items():
        if n >= 0.01 * total:
            assert h in got
        if n < 0.009 * total:
            assert h not in got
    for h, est in got.items():
        assert abs(est - counts[h]) <= 0.001 * total


def test_command_line_runs_a_job(spark, data_dir, out_dir, capsys):
    from longdoc.__main__ import main

    main(["id_counts", "--tables", f"{data_dir}/sf0.01", "--write", f"{out_dir}/ids"])
    assert "n_distinct_ids" in capsys.readouterr().out
    assert spark.read.parquet(f"{out_dir}/ids").count() == 3


def test_single_file_json_lines_keep_order(spark, out_dir):
    df = odd_rows(spark).withColumn("n", F.length("article_id"))
    jsonl.write_jsonl(df, f"{out_dir}/one", single_file=True, order_by=["n", "article_id"])
    parts = [n for n in os.listdir(f"{out_dir}/one") if n.startswith("part-")]
    assert len(parts) == 1
    with open(f"{out_dir}/one/{parts[0]}", encoding="utf-8") as fh:
        ids = [line.split('"article_id":"')[1].split('"')[0] for line in fh]
    assert ids == ["dup", "dup", "ünï", "704.001", "0704.0010"]
