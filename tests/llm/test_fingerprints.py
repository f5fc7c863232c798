"""Fingerprints against the full shingle sets they stand for."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from longdoc.llm import fingerprints as fp


def text(seed, n):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 9000, n))


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.fixture(scope="module")
def pairs(spark):
    long, other = text(1, 30_000), text(2, 3000)
    rows = [
        (0, long, " ".join(long.split()[:3000])),  # a part of a far longer text
        (1, long, f"{other} {long}"),
        (2, other, other.upper()),
        (3, text(3, 40), text(3, 80)),
        (4, long, text(4, 60)),
        (5, "two words", " two\twords\n"),
        (6, None, "  "),
        (7, None, other),
    ]
    texts = spark.createDataFrame(rows, "id int, a string, b string")
    return rows, texts.select("id", fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b"), fp.fingerprint(F.concat_ws(" | ", "a", "b")).alias("whole"))


def test_estimates_are_near_the_exact_shares(pairs):
    rows, prints = pairs
    a, b = F.col("a"), F.col("b")
    got = {r.id: r for r in prints.select("id", fp.likeness(a, b).alias("like"), fp.containment(a, b).alias("ab"), fp.containment(b, a).alias("ba")).collect()}
    for i, one, two in rows[:4]:
        x, y = shingles(one), shingles(two)
        assert got[i].like == pytest.approx(len(x & y) / len(x | y), abs=0.05)
        assert (got[i].ab, got[i].ba) == pytest.approx((len(x & y) / len(x), len(x & y) / len(y)), abs=0.05)
    assert (got[4].like, got[4].ab) == (0, 0)
    assert [got[i].like for i in (2, 5, 6, 7)] == [1, 1, 1, 0]
    assert [got[i].ab for i in (5, 6, 7)] == [1, None, None]


def test_short_texts_keep_all_their_hashes_and_long_ones_a_fixed_share(pairs):
    rows, prints = pairs
    sizes = {r.id: (r.a, r.b) for r in prints.select("id", F.size("a").alias("a"), F.size("b").alias("b")).collect()}
    assert sizes[3] == (36, fp.LEAST_RETAINED)
    assert sizes[0][0] == pytest.approx(30_000 * fp.RETAINED_SHARE, rel=0.1)
    assert sizes[6] == (0, 0)


def test_merged_fingerprints_stand_for_both_texts(pairs):
    _, prints = pairs
    for row in prints.select("id", "a", "b", "whole", fp.merged(F.col("a"), F.col("b")).alias("both")).collect():
        if row.id in (5, 6):
            continue
        # Joining the texts adds the few shingles that lie across the seam.
        assert row.both == sorted(set(row.both))
        assert len(set(row.both) - set(row.whole)) <= 6 and len(set(row.whole) - set(row.both)) <= 6


def test_as_string_tells_texts_apart(pairs):
    _, prints = pairs
    got = {r.id: r for r in prints.select("id", fp.as_string(F.col("a")).alias("a"), fp.as_string(F.col("b")).alias("b")).collect()}
    assert got[2].a == got[2].b != got[1].b
    assert got[6].a == "" and len(got[5].a) == 12
