"""Seeded order and exact splits."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from longdoc.operators import ordering as oo

SIZES = [(0, 0, 0, 0), (1, 1, 0, 0), (3, 2, 0, 1), (5, 4, 0, 1), (10, 8, 1, 1), (13, 10, 2, 1), (25, 20, 2, 3), (125, 100, 12, 13), (5000, 4000, 500, 500)]


def ids_df(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "article_id string")


@pytest.mark.parametrize("n,train,val,test", SIZES)
def test_split_sizes(spark, n, train, val, test):
    labelled = oo.assign_splits(ids_df(spark, [f"id{i}" for i in range(n)]))
    counts = {r.split: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("val", 0), counts.get("test", 0)) == (train, val, test)


def brute_positions(ids, seed=42):
    order = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
    pos, out, prev = 0, {}, None
    for rank, i in enumerate(order, start=1):
        if i != prev:
            pos = rank
        out.setdefault(i, pos)
        prev = i
    return out


def test_positions_equal_a_global_rank_with_copies(spark):
    ids = [f"p{i % 37}" for i in range(200)] + ["hot"] * 300
    got = {r.article_id: r.position for r in oo.seeded_shuffle(ids_df(spark, ids)).collect()}
    assert got == brute_positions(ids)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="abc01", min_size=1, max_size=3), max_size=40))
def test_positions_property(spark, ids):
    df = ids_df(spark, ids).repartition(3)
    rows = oo.assign_splits(df).collect()
    assert len(rows) == len(ids)
    assert {r.article_id: r.position for r in rows} == brute_positions(ids)
    by_id = {}
    for r in rows:
        by_id.setdefault(r.article_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_id.values())


def test_positions_do_not_depend_on_partitioning(spark):
    ids = [f"q{i}" for i in range(300)]
    a = sorted(oo.seeded_shuffle(ids_df(spark, ids).repartition(1)).collect())
    b = sorted(oo.seeded_shuffle(ids_df(spark, ids).repartition(7)).collect())
    assert a == b


def test_take_fraction_rounds_half_to_even(spark):
    assert oo.take_fraction(ids_df(spark, [f"r{i}" for i in range(25)]), 0.5).count() == 12


def test_null_id_raises(spark):
    df = spark.createDataFrame([("a",), (None,)], "article_id string")
    with pytest.raises(Exception):
        oo.seeded_shuffle(df).collect()


def test_exclude_ids_is_exact(spark):
    held = spark.createDataFrame([("1503.01234v2",), ("1503.01234",), ("x",)], "article_id string")
    taken = spark.createDataFrame([("1503.01234",), (None,)], "article_id string")
    assert sorted(r.article_id for r in oo.exclude_ids(held, taken).collect()) == ["1503.01234v2", "x"]


def test_salted_hot_ids_keep_exact_positions(spark):
    ids = [f"p{i % 37}" for i in range(200)] + ["hot"] * 300
    df = ids_df(spark, ids).repartition(4)
    got = oo.seeded_shuffle(df, hot_rows=50, salt_ways=7).collect()
    assert len(got) == len(ids)
    assert {r.article_id: r.position for r in got} == brute_positions(ids)
    labelled = oo.assign_splits(df)
    assert labelled.count() == len(ids)


def test_salted_anti_join_is_exact(spark):
    held = ids_df(spark, ["hot"] * 120 + ["a", "b", "b", "c"] + ["warm"] * 60)
    taken = ids_df(spark, ["b", "warm", "warm", "zz"])
    got = sorted(r.article_id for r in oo.exclude_ids(held, taken, hot_rows=50).collect())
    assert got == sorted(["hot"] * 120 + ["a", "c"])
