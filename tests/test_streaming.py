"""Streaming jobs: stopped and restarted runs end equal to the batch jobs."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from longdoc.functions import text as tf
from longdoc.functions import tokens as tk
from longdoc.operators import profile as pr
from longdoc.plans import feed
from longdoc.streaming import feed as streaming


def write_arrival_files(folder, source, n_files):
    """Split the feed into files by arrival order: the order lines reach the stream."""
    table = pq.read_table(source).sort_by("received_at")
    step = -(-table.num_rows // n_files)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(n_files):
        path = os.path.join(folder, f"arrival-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged_feed(data_dir, tmp_path):
    source = f"{data_dir}/sf0.1/paper_feed.parquet"
    stage = tmp_path / "all"
    paths = write_arrival_files(str(stage), source, 6)
    return tmp_path, paths


def run_in_two_parts(spark, tmp_path, paths, job, **kwargs):
    """Start the job on the first half of the files, stop, then restart with all files."""
    live = tmp_path / "live"
    live.mkdir()
    out = str(tmp_path / "out")
    for p in paths[:3]:
        os.link(p, live / os.path.basename(p))
    job(spark, None, out=out, stream=streaming.feed_stream(spark, str(live)), **kwargs)
    for p in paths[3:]:
        os.link(p, live / os.path.basename(p))
    return job(spark, None, out=out, stream=streaming.feed_stream(spark, str(live)), **kwargs)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_stream_parse_feed_resumes(spark, data_dir, staged_feed):
    tmp_path, paths = staged_feed
    got = run_in_two_parts(spark, tmp_path, paths, streaming.stream_parse_feed)
    want = feed.parse_feed(spark, f"{data_dir}/sf0.1")
    assert sorted(r.line_id for r in got.collect()) == sorted(r.line_id for r in want.collect())


def test_stream_status_counts_resume(spark, data_dir, staged_feed):
    tmp_path, paths = staged_feed
    got = run_in_two_parts(spark, tmp_path, paths, streaming.stream_feed_status_counts)
    assert rows(got) == rows(feed.feed_status_counts(spark, f"{data_dir}/sf0.1"))


def test_stream_current_corpus_resumes(spark, data_dir, staged_feed):
    tmp_path, paths = staged_feed
    got = run_in_two_parts(spark, tmp_path, paths, streaming.stream_current_corpus)
    want = feed.current_feed_corpus(spark, f"{data_dir}/sf0.1")
    assert sorted(r.line_id for r in got.collect()) == sorted(r.line_id for r in want.collect())


def test_stream_curate_feed_ends_equal_to_batch(spark, data_dir, staged_feed):
    tmp_path, paths = staged_feed
    got = run_in_two_parts(spark, tmp_path, paths, streaming.stream_curate_feed)
    assert rows(got) == rows(feed.curate_from_feed(spark, f"{data_dir}/sf0.1"))


def test_compacted_corpus_equals_batch(spark, data_dir, staged_feed):
    tmp_path, paths = staged_feed
    got = run_in_two_parts(spark, tmp_path, paths, streaming.stream_current_corpus, compact_every=2)
    assert any(n.startswith("v=") for n in os.listdir(tmp_path / "out" / "corpus"))
    want = feed.current_feed_corpus(spark, f"{data_dir}/sf0.1")
    assert rows(got.select("line_id", "article_id", "section_names")) == rows(
        want.select("line_id", "article_id", "section_names")
    )


def test_stream_length_profile_equals_batch_profile(spark, data_dir, staged_feed):
    tmp_path, paths = staged_feed
    # Cheap stand-in counters keep the check fast; the streaming path is the same.
    counters = {"LED": tk.regex_counter("[^ ]+", 2), "Pegasus-X": tk.regex_counter("[^ ]{1,6}", 1)}
    got = run_in_two_parts(spark, tmp_path, paths, streaming.stream_length_profile, counters=counters)
    valid = feed.parse_feed(spark, f"{data_dir}/sf0.1")
    lengths = pr.with_lengths(valid, "article_text", "abstract_text", counters)
    want = pr.profile(lengths, "article_id", pr.length_columns(list(counters)))
    assert rows(got) == rows(want)


def test_replayed_compaction_batch_is_idempotent(spark, data_dir, tmp_path):
    from longdoc.plans import feed as batch_feed

    source = f"{data_dir}/sf0.1/paper_feed.parquet"
    batch = spark.read.parquet(source)
    out = str(tmp_path / "out")
    # Batch 1 closes a compaction interval of 2; running it twice is what a replay after a crash does.
    streaming.update_corpus(batch.limit(0), 0, out, compact_every=2)
    first = sorted(r.line_id for r in streaming.update_corpus(batch, 1, out, compact_every=2).collect())
    second = sorted(r.line_id for r in streaming.update_corpus(batch, 1, out, compact_every=2).collect())
    want = sorted(r.line_id for r in batch_feed.current_feed_corpus(spark, f"{data_dir}/sf0.1").collect())
    assert first == second == want


def test_streams_read_a_feed_of_many_files_and_notice_replaced_ones(spark, data_dir, tmp_path):
    root = tmp_path / "tables"
    paths = write_arrival_files(str(root / "paper_feed.parquet"), f"{data_dir}/sf0.1/paper_feed.parquet", 3)
    want = rows(feed.feed_status_counts(spark, f"{data_dir}/sf0.1"))
    assert rows(streaming.stream_feed_status_counts(spark, str(root))) == want
    assert rows(streaming.stream_feed_status_counts(spark, str(root))) == want
    table = pq.read_table(paths[0])
    pq.write_table(table.slice(0, 1), paths[0])
    assert rows(streaming.stream_feed_status_counts(spark, str(root))) == rows(feed.feed_status_counts(spark, str(root)))


def test_small_files_share_a_batch(spark, data_dir, tmp_path):
    write_arrival_files(str(tmp_path / "paper_feed.parquet"), f"{data_dir}/sf0.01/paper_feed.parquet", 5)
    out = str(tmp_path / "out")
    assert rows(streaming.stream_feed_status_counts(spark, str(tmp_path), out)) == rows(feed.feed_status_counts(spark, str(tmp_path)))
    assert [n for n in os.listdir(f"{out}/_checkpoint/commits") if n.isdigit()] == ["0"]


def test_length_profile_keeps_no_texts_in_memory(spark, data_dir, tmp_path, monkeypatch):
    batch = spark.read.parquet(f"{data_dir}/sf0.001/paper_feed.parquet")
    kept, persist = [], type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    counters = {"LED": tk.regex_counter("[^ ]+")}
    streaming.profile_batches(str(tmp_path), counters)(batch, 0)
    assert kept == [["article_id", "_LED_summary", "_LED_text"]]


def test_profile_of_a_feed_without_papers_has_four_rows(spark, data_dir, tmp_path):
    source = pq.read_table(f"{data_dir}/sf0.001/paper_feed.parquet")
    (tmp_path / "paper_feed.parquet").mkdir()
    pq.write_table(source.slice(0, 0), tmp_path / "paper_feed.parquet" / "none.parquet")
    got = streaming.stream_length_profile(spark, str(tmp_path)).collect()
    assert [(r.n_ids, r["mean"]) for r in got] == [(0, None)] * 4


def test_streams_respect_changed_settings(spark, data_dir, tmp_path, monkeypatch):
    root = str(tmp_path)
    shutil.copy(f"{data_dir}/sf0.1/paper_feed.parquet", root)
    counters = tk.stand_in_counters()
    for options in ({}, {"k": 3}, {"cap": 2000}, {"seed": 7}):
        got = streaming.stream_curate_feed(spark, root, counters, **options)
        assert rows(got) == rows(feed.curate_from_feed(spark, root, counters, **options))
    # With settings seen before, nothing is left to do.
    monkeypatch.setattr(streaming, "update_corpus", None)
    assert streaming.stream_curate_feed(spark, root, counters, k=3).count() == 3


def test_outputs_are_rewritten_only_when_the_selection_changes(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/sf0.1/paper_feed.parquet")
    handle = streaming.curate_batches(str(tmp_path), tk.stand_in_counters(), 16384, 20, 42)
    for batch_id, batch in enumerate([lines, lines.limit(0), lines.where("file_name like 'train/%'").limit(5)]):
        handle(batch, batch_id)
    assert [n for n in os.listdir(tmp_path / "curated") if n.startswith("v=")] == ["v=000000000000"]
    written = spark.read.parquet(str(tmp_path / "curated" / "v=000000000000"))
    chosen = streaming.state.read_current(spark, str(tmp_path / "chosen"), streaming.CHOSEN_SCHEMA)
    assert rows(written.select("line_id", "article_id", "split")) == rows(chosen.select("line_id", "article_id", "split"))
    assert written.count() == 20


def test_old_versions_are_removed_by_the_run_that_wrote_them(spark, tmp_path):
    table = str(tmp_path / "table")
    for batch_id in range(8):
        streaming.state.commit(spark, spark.range(batch_id), table, batch_id)
    left = sorted(n for n in os.listdir(table) if n.startswith("v="))
    assert left == [f"v={i:012d}" for i in range(4, 8)]
    assert streaming.state.read_current(spark, table, spark.range(1).schema).count() == 7


def test_stream_profiles_follow_their_counters(spark, data_dir, tmp_path):
    shutil.copy(f"{data_dir}/sf0.1/paper_feed.parquet", tmp_path / "paper_feed.parquet")
    valid = feed.parse_feed(spark, str(tmp_path))
    for pattern in ("[^ ]+", "[^ ]{1,3}"):
        counters = {"LED": tk.regex_counter(pattern), "Pegasus-X": tk.regex_counter("[a-z]+")}
        lengths = pr.with_lengths(valid, "article_text", "abstract_text", counters)
        want = pr.profile(lengths, "article_id", pr.length_columns(list(counters)))
        assert rows(streaming.stream_length_profile(spark, str(tmp_path), counters)) == rows(want)
        assert {(r.line_id, r.LED) for r in streaming.stream_count_tokens(spark, str(tmp_path), counters).collect()} == {
            (r.line_id, r.LED)
            for r in valid.where("split in ('val', 'test')").select("line_id", counters["LED"](tf.join_sentences("article_text")).alias("LED")).collect()
        }
