"""Refreshing the stored corpus and extending a release, against plain Python."""

import collections
import hashlib

import pytest

from longdoc.functions.tokens import stand_in_counters
from longdoc.plans import curation, releases
from longdoc.schema import FEED_SCHEMA
from longdoc.sources import jsonl
from longdoc.sources.tables import read_papers, read_table


def expected_splits(ids):
    """80/10/10 labels by seeded hash order, copies of an id sharing a position."""
    order = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i in ids)
    train = round(0.8 * len(ids))
    val = round(0.5 * (len(ids) - train))
    labels = {}
    for position, (_, i) in enumerate(order, 1):
        labels.setdefault(i, "train" if position <= train else "val" if position <= train + val else "test")
    return labels


def pairs(df):
    return collections.Counter((r.article_id, r.split) for r in df.collect())


def test_released_papers_keep_their_split(spark, data_dir, out_dir):
    root, counters = f"{data_dir}/sf0.1", stand_in_counters()
    released = curation.curate(spark, root, counters)
    former = {r.article_id: r.split for r in released.select("article_id", "split").distinct().collect()}
    rows = releases.extend_release(spark, root, released, counters, out=out_dir).collect()
    assert {r.is_new for r in rows} == {True, False}
    labels = expected_splits([r.article_id for r in rows if r.is_new])
    for r in rows:
        assert r.is_new == (r.article_id not in former)
        assert r.split == (labels if r.is_new else former)[r.article_id]
    written = jsonl.read_splits(spark, f"{out_dir}/splits")
    assert pairs(written) == collections.Counter((r.article_id, r.split) for r in rows)


@pytest.fixture()
def quiet_root(spark, data_dir, out_dir):
    """The papers with a feed that delivered nothing."""
    read_papers(spark, f"{data_dir}/sf0.01").write.parquet(f"{out_dir}/papers.parquet")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{out_dir}/paper_feed.parquet")
    return out_dir


def test_an_empty_feed_changes_nothing(spark, quiet_root):
    counters = stand_in_counters()
    papers = read_table(spark, quiet_root, "papers")
    refreshed = releases.refresh_corpus(spark, quiet_root)
    assert refreshed.exceptAll(papers).isEmpty() and papers.exceptAll(refreshed).isEmpty()
    extended = releases.extend_release(spark, quiet_root, counters=counters)
    assert extended.where("is_new").isEmpty()
    assert pairs(extended) == pairs(curation.curate(spark, quiet_root, counters))
