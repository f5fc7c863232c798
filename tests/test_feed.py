"""Feed line status, current deliveries and delivery history."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from longdoc.plans import feed
from longdoc.sources.feed import classify_line

# Made-up delivered lines covering each status.
LINES = [
    ("", "empty"),
    ("\ufeff  \r\n", "empty"),
    ('{"article_id": "1"', "malformed"),
    ('{"article_id": "1"} trailing', "malformed"),
    ('{"article_id": NaN}', "malformed"),
    ("null", "not_object"),
    ("[]", "not_object"),
    ("{}", "bad_id"),
    ('{"article_id": null}', "bad_id"),
    ('{"article_id": 904.0}', "bad_id"),
    ('{"article_id": ""}', "bad_id"),
    ('{"article_id": "1", "article_text": "one string"}', "bad_type"),
    ('{"article_id": "1", "section_names": [1]}', "bad_type"),
    ('{"article_id": "1", "sections": [["a"], "b"]}', "bad_type"),
    ('{"article_id": "1", "labels": 0}', "bad_type"),
    ('\ufeff{"article_id": "1", "version": 2}\r', "ok"),
    ('{"sections": [null, ["a", null]], "article_id": "\\u00e9", "article_text": [null, ""]}', "ok"),
]


@pytest.mark.parametrize("line,status", LINES)
def test_line_status(line, status):
    assert classify_line(line)[0] == status


def test_escaped_and_plain_text_parse_equal():
    a = json.loads(classify_line('{"article_id": "\\u00e9t\\u00e9"}')[1])
    b = json.loads(classify_line('{"article_id": "été"}')[1])
    assert a == b


def brute_current(folder):
    rows = pq.read_table(f"{folder}/paper_feed.parquet").to_pylist()
    best = {}
    for r in rows:
        key = (r["created_at"], r["delivery_id"])
        if r["file_name"] not in best or key > best[r["file_name"]]:
            best[r["file_name"]] = key
    current = {v[1] for v in best.values()}
    return sorted(r["line_id"] for r in rows if r["delivery_id"] in current and classify_line(r["raw_line"])[0] == "ok")


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_current_corpus_equals_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = sorted(r.line_id for r in feed.current_feed_corpus(spark, folder).collect())
    assert got == brute_current(folder)


def test_later_deliveries_update_the_current_corpus(spark, data_dir, out_dir, monkeypatch):
    lines = pq.read_table(f"{data_dir}/sf0.1/paper_feed.parquet").sort_by("received_at")
    os.mkdir(f"{out_dir}/paper_feed.parquet")
    table = f"{out_dir}/table"
    for part in range(4):
        step = -(-lines.num_rows // 4)
        pq.write_table(lines.slice(part * step, step), f"{out_dir}/paper_feed.parquet/{part}.parquet")
        pq.write_table(lines.slice(0, (part + 1) * step), f"{out_dir}/so_far.parquet")
        got = sorted(r.line_id for r in feed.current_feed_corpus(spark, out_dir, table).collect())
        os.makedirs(f"{out_dir}/{part}")
        os.rename(f"{out_dir}/so_far.parquet", f"{out_dir}/{part}/paper_feed.parquet")
        assert got == brute_current(f"{out_dir}/{part}")
    # A delivery is parsed again only if more of its lines arrive.
    parsed = spark.read.parquet(f"{table}/lines").groupBy("run", "delivery_id").count().groupBy("delivery_id").count()
    split_up = {r.delivery_id for r in parsed.where("count > 1").collect()}
    ids = lines.column("delivery_id").to_pylist()
    assert all(len({i // step for i, d in enumerate(ids) if d == own}) > 1 for own in split_up)
    monkeypatch.setattr(feed, "update_current_corpus", None)
    assert sorted(r.line_id for r in feed.current_feed_corpus(spark, out_dir, table).collect()) == got


def test_status_matches_line_helper(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = pq.read_table(f"{folder}/paper_feed.parquet").to_pylist()
    want = sorted((r["line_id"], classify_line(r["raw_line"])[0]) for r in rows)
    got = sorted((r.line_id, r.status) for r in feed.feed_line_status(spark, folder).collect())
    assert got == want


def test_delivery_versions_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = pq.read_table(f"{folder}/paper_feed.parquet").to_pylist()
    by = collections.defaultdict(list)
    for r in rows:
        by[r["delivery_id"]].append(r)
    info = {}
    for d, lines in by.items():
        info[d] = (lines[0]["file_name"], lines[0]["created_at"], min(l["received_at"] for l in lines))
    got = {r.delivery_id: r for r in feed.delivery_versions(spark, folder).collect()}
    assert set(got) == set(by)
    for d, (file_name, created, first) in info.items():
        same = [(c, e, f) for e, (fn, c, f) in info.items() if fn == file_name]
        newer = [f for c, e, f in same if (c, e) > (created, d)]
        assert got[d].is_current == (not newer)
        assert got[d].arrived_late == any(f < first for f in newer)
        assert got[d].n_lines == len(by[d])
