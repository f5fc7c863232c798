"""Heading, text and selection expressions on small hand-made rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from longdoc.functions import headings as hf
from longdoc.functions import text as tf
from longdoc.operators import selection as so

HEADING_CASES = [
    ["1. Introduction", "1  Introduction", "1. Introduction"],
    ["[sec1]Methods", " sec1 Methods", "Methods"],
    ["[sec:level2]Results*", " sec level2 Results ", "Results"],
    ["[sec:intro]Setup", " sec intro Setup", "[sec:intro]Setup"],
    ["[sec]", " sec ", ""],
    ["[SEC1]x", " SEC1 x", "[SEC1]x"],
    ["[sec٣]x", " sec٣ x", "x"],
    ["[sec:le[sec1]vel2]x", " sec le sec1 vel2 x", "x"],
    ["[sec*1]x", " sec 1 x", "[sec1]x"],
    ["intro*duction", "intro duction", "introduction"],
    ['Q&A: "why?"', "Q A   why  ", 'Q&A: "why?"'],
    ["a\\b-c/d", "a\\b-c/d", "a\\b-c/d"],
]


def test_heading_cleaners(spark):
    df = spark.createDataFrame([([c[0], None],) for c in HEADING_CASES], "h array<string>")
    rows = df.select(hf.blank_heading_punctuation("h").alias("b"), hf.strip_heading_markers("h").alias("s")).collect()
    for case, row in zip(HEADING_CASES, rows):
        assert row.b == [case[1], None]
        assert row.s == [case[2], None]


def test_cleaners_keep_null_lists(spark):
    df = spark.createDataFrame([(None,), ([],)], "h array<string>")
    rows = df.select(hf.blank_heading_punctuation("h").alias("b"), hf.strip_heading_markers("h").alias("s")).collect()
    assert [(r.b, r.s) for r in rows] == [(None, None), ([], [])]


FILTER_CASES = [
    (["RELATED WORK"], True, True),
    (["Setup", "Results"], True, True),
    (["Background/Aims"], True, True),
    (["our method"], True, True),
    (["Conclusions."], False, True),
    (["[sec1]Methods"], False, True),
    (["Showcase"], False, False),
    (["Case-control design"], False, False),
    (["methods/results"], False, False),
    (["aims"], False, False),
    ([""], False, False),
    ([], False, False),
    (None, False, False),
    ([None], False, False),
    ([None, "Methods"], True, True),
]


def test_known_heading_before_and_after_blanking(spark):
    df = spark.createDataFrame([(c[0],) for c in FILTER_CASES], "h array<string>")
    rows = df.select(
        hf.has_known_heading("h").alias("raw"), hf.has_known_heading(hf.blank_heading_punctuation("h")).alias("blanked")
    ).collect()
    assert [(r.raw, r.blanked) for r in rows] == [(c[1], c[2]) for c in FILTER_CASES]


def test_heading_words_split_on_python_whitespace(spark):
    # Every character Python's str.split() breaks on, between two words.
    spaces = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    spaces += "\u2028\u2029\u202f\u205f\u3000"
    assert len(spaces) == 29
    heading = "A" + spaces.join(["b"] * 2) + "".join(f"x{s}" for s in spaces)
    df = spark.createDataFrame([(heading,)], "h string")
    got = df.select(hf.heading_words("h").alias("w")).first().w
    assert got == heading.lower().split()


JOIN_CASES = [
    (["<S> a . </S>", "<S> b . </S>"], "<S> a . </S> <S> b . </S>", " a .   b . "),
    (["<s>a</s>"], "<s>a</s>", "<s>a</s>"),
    ([], "", ""),
    (["a", None, "", "b"], "a  b", "a  b"),
    (None, "", ""),
]


def test_join_and_strip_tags(spark):
    df = spark.createDataFrame([(c[0],) for c in JOIN_CASES], "s array<string>")
    rows = df.select(tf.join_sentences("s").alias("j"), tf.strip_sentence_tags("s").alias("p")).collect()
    assert [(r.j, r.p) for r in rows] == [(c[1], c[2]) for c in JOIN_CASES]


def test_as_text_leaves_strings_alone(spark):
    df = spark.createDataFrame([("<S> a </S>",), (None,)], "s string")
    assert [r[0] for r in df.select(tf.as_text(df, "s")).collect()] == ["<S> a </S>", ""]


SELECTION_ROWS = [
    ("a1", 16384, 16384, ["Introduction"]),
    ("a2", 16385, 100, ["Introduction"]),
    ("a3", 100, 16385, ["Introduction"]),
    ("a4", 900, 800, ["Methods"]),
    ("a5", 900, 850, ["Setup", "Results"]),
    ("a6", 900, 800, ["Summary"]),
    ("a7", 5000, 5000, ["Preliminaries"]),
    ("a8", 5000, 5000, []),
    ("a9", None, 10, ["Methods"]),
]


@pytest.fixture()
def selection_df(spark):
    return spark.createDataFrame(
        SELECTION_ROWS, "article_id string, LEDtextT int, PXtextT int, section_names array<string>"
    )


def ordered_ids(df):
    return [r.article_id for r in so.with_rank(df).orderBy("rank", "article_id").collect()]


def test_selection_with_default_cap(selection_df):
    eligible = selection_df.where(so.within_budget() & hf.has_known_heading("section_names"))
    assert ordered_ids(so.longest(eligible, 5000)) == ["a1", "a5", "a4", "a6"]


def test_tie_at_the_cut_goes_to_the_smaller_id(selection_df):
    eligible = selection_df.where(so.within_budget() & hf.has_known_heading("section_names"))
    assert ordered_ids(so.longest(eligible, 3)) == ["a1", "a5", "a4"]


def test_longest_keeps_exactly_k_with_full_ties(spark):
    rows = [("x", 5, 5)] * 6 + [("y", 9, 9), ("z", 1, 1)]
    df = spark.createDataFrame(rows, "article_id string, LEDtextT int, PXtextT int")
    kept = so.longest(df, 4).collect()
    assert sorted(r.article_id for r in kept) == ["x", "x", "x", "y"]


def test_null_counts_sort_last(spark):
    rows = [("a", None, 3), ("b", 1, None), ("c", 1, 2), ("d", None, None)]
    df = spark.createDataFrame(rows, "article_id string, LEDtextT int, PXtextT int")
    assert [r.article_id for r in so.longest(df, 3).collect()] != []
    assert sorted(r.article_id for r in so.longest(df, 3).collect()) == ["a", "b", "c"]
    assert sorted(r.article_id for r in so.longest(df, 2).collect()) == ["b", "c"]


HEADING_TEXT = st.text(alphabet=st.sampled_from(list('[]*sec:level0123٣.,;!?&(){}|"aB \u00a0\u3000\\/-\'')), max_size=24)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), HEADING_TEXT), max_size=30))
def test_blanking_keeps_length_and_markers_stay_removed(spark, headings):
    df = spark.createDataFrame([(headings,)], "h array<string>")
    row = df.select(
        hf.blank_heading_punctuation("h").alias("b"),
        hf.strip_heading_markers(hf.blank_heading_punctuation("h")).alias("bs"),
        hf.strip_heading_markers("h").alias("s"),
    ).first()
    assert [None if h is None else len(h) for h in row.b] == [None if h is None else len(h) for h in headings]
    assert row.bs == row.b
    for raw, stripped in zip(headings, row.s):
        assert (raw is None) == (stripped is None)
        if stripped is not None:
            assert "*" not in stripped
