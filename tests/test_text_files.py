"""Jobs over JSON-lines text files."""

import collections
import hashlib
import json
import os
import re

import pytest

from longdoc.functions.headings import KEYWORD_CLASSES, PUNCT
from longdoc.functions.tokens import regex_counter, stand_in_counters
from longdoc.plans import curation, reports, text_files
from longdoc.schema import PAPER_COLUMNS, SPLITS
from longdoc.sources import jsonl
from longdoc.sources.tables import read_papers, read_table

WORDS = {"LED": regex_counter("[^ ]+"), "Pegasus-X": regex_counter("[^ ]")}


@pytest.fixture()
def text_root(spark, data_dir, out_dir):
    papers = read_papers(spark, f"{data_dir}/sf0.1")
    for split in SPLITS:
        jsonl.write_file(papers.where(papers.split == split).drop("split"), f"{out_dir}/{split}.txt")
    return out_dir


def section_type(heading):
    words = (heading or "").translate(dict.fromkeys(map(ord, PUNCT), " ")).lower().split()
    return ([KEYWORD_CLASSES[w] for w in words if w in KEYWORD_CLASSES] or ["none"])[-1]


def read_bytes(root):
    return {name: open(f"{root}/{name}.txt", "rb").read() for name in SPLITS}


def test_text_files_are_curated_like_the_table(spark, data_dir, text_root):
    before = read_bytes(text_root)
    out = f"{text_root}/new"
    got = text_files.curate_text_files(spark, text_root, out, stand_in_counters(), cap=9000, k=20, seed=7, partitions=3)
    want = curation.curate(spark, f"{data_dir}/sf0.1", stand_in_counters(), cap=9000, k=20, seed=7)
    rows = lambda df: collections.Counter(map(str, df.select(*got.columns).collect()))
    assert rows(got) == rows(want) and sum(rows(got).values()) == 20
    assert read_bytes(text_root) == before
    names = {"countedTokens.txt", "selectedSamples.txt", "train.txt", "val.txt", "test.txt"}
    assert {n for n in os.listdir(out) if not n.startswith(".")} == names
    with pytest.raises(FileExistsError):
        text_files.curate_text_files(spark, text_root, out, stand_in_counters())


def test_a_root_without_papers_gives_empty_files(spark, out_dir):
    for split in ("val", "test"):
        open(f"{out_dir}/{split}.txt", "w").close()
    got = text_files.curate_text_files(spark, out_dir, f"{out_dir}/new", stand_in_counters())
    assert got.count() == 0
    assert all(os.path.getsize(f"{out_dir}/new/{split}.txt") == 0 for split in SPLITS)


def test_report_reads_lists_and_strings(spark, out_dir):
    # Made-up lines: lists lose their sentence tags, strings keep them, other fields don't matter.
    lines = [
        {"article_id": "1", "body": ["<S> a b </S>", None, "c"], "short": "<S> x </S>"},
        {"extra": 1, "short": None, "body": "[ a ]", "article_id": "1"},
        {"article_id": None, "body": []},
    ]
    with open(f"{out_dir}/some.txt", "w") as f:
        f.write("".join(json.dumps(line) + "\n" for line in lines))
    report = reports.report_text_file(spark, out_dir, "some.txt", "made", "body", "short", WORDS)
    got = [r.line for r in report.orderBy("line_no").collect()]
    assert len(got) == 18
    assert got[:2] == ["Total entries:2", "Distinct article_ids:1"]
    assert got[2:10] == [
        "LED: Avg Summary Tokens:1.0",
        "LED: Median Summary Tokens:0.0",
        "LED: Min Summary Tokens:0",
        "LED: Max Summary Tokens:3",
        "LED: Avg Text Tokens:2.0",
        "LED: Median Text Tokens:3.0",
        "LED: Min Text Tokens:0",
        "LED: Max Text Tokens:3",
    ]
    assert open(f"{out_dir}/analysis/analysis_made_some.txt").read().splitlines() == got


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_section_lengths_equal_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    lengths = collections.defaultdict(list)
    for paper in read_papers(spark, root).collect():
        for pos, section in enumerate(paper.sections or []):
            text = re.sub("</?S>", "", " ".join(s for s in section or [] if s is not None))
            names = paper.section_names or []
            kind = section_type(names[pos] if pos < len(names) else None)
            lengths[kind].append(len(re.findall("[^ ]+", text)))
    got = reports.section_length_profile(spark, root, WORDS).collect()
    assert len(got) == 14
    for row in got:
        own = sorted(lengths[row.section_type])
        assert row.n_sections == len(own)
        if row.tokenizer == "LED" and own:
            middle = (own[(len(own) - 1) // 2] + own[len(own) // 2]) / 2
            assert (row.min, row.max, row.median) == (own[0], own[-1], middle)
            assert row.mean == pytest.approx(sum(own) / len(own))
        if not own:
            assert (row.mean, row.median, row.min, row.max) == (None,) * 4


# Made-up lines: two papers, and lines that are cut off, empty or no paper at all.
MIXED_LINES = [
    '{"article_id": "a", "section_names": ["[sec:level2]Results*", null], "article_text": ["x", null, "", "y"], "abstract_text": ["<S> z </S>"]}',
    '{"article_id": "b", "article_text": ["cut o',
    "",
    "[1, 2]",
    '{"article_id": 5}',
    '{"article_id": "b\\u2028", "labels": "1 0"}\r',
]


def broken_lines(out):
    parts = [f"{out}/broken_lines/{n}" for n in os.listdir(f"{out}/broken_lines") if n.startswith("part-")]
    found = [json.loads(line) for part in parts for line in open(part)]
    return sorted((r["file_name"], r["status"], r["line"]) for r in found)


@pytest.fixture()
def mixed_root(out_dir):
    with open(f"{out_dir}/val.txt", "w", newline="") as f:
        f.write("\n".join(MIXED_LINES) + "\n")
    open(f"{out_dir}/test.txt", "w").close()
    return out_dir


BROKEN = [("val.txt", status, MIXED_LINES[i]) for status, i in (("bad_id", 4), ("empty", 2), ("malformed", 1), ("not_object", 3))]


def test_broken_lines_are_set_aside_not_cleaned(spark, mixed_root):
    got = text_files.clean_text_files(spark, mixed_root, f"{mixed_root}/new", partitions=2)
    rows = {r.article_id: r for r in got.collect()}
    assert set(rows) == {"a", "b\u2028"} and {r.split for r in rows.values()} == {"val"}
    assert rows["a"].section_names == ["Results", None] and rows["a"].article_text == ["x", None, "", "y"]
    assert rows["b\u2028"].labels == "1 0" and rows["b\u2028"].section_names is None
    assert broken_lines(f"{mixed_root}/new") == BROKEN
    assert all(os.path.getsize(f"{mixed_root}/new/{split}.txt") == 0 for split in ("train", "test"))


def test_flattened_files(spark, mixed_root):
    got = text_files.flatten_text_files(spark, mixed_root)
    assert sorted(map(tuple, got.collect())) == [("a", "x  y", "<S> z </S>", "val"), ("b\u2028", "", "", "val")]
    out = f"{mixed_root}/processed/basic"
    assert broken_lines(out) == BROKEN
    keys = {key for n in os.listdir(f"{out}/val") if n.startswith("part-") for line in open(f"{out}/val/{n}") for key in json.loads(line)}
    assert keys == {"article_id", "article_text", "abstract_text"}


def test_broken_lines_are_no_papers_to_count(spark, mixed_root):
    text_files.curate_text_files(spark, mixed_root, f"{mixed_root}/new", stand_in_counters())
    counted = [json.loads(line) for line in open(f"{mixed_root}/new/countedTokens.txt")]
    assert sorted(r["article_id"] for r in counted) == ["a", "b\u2028"]
    assert broken_lines(f"{mixed_root}/new") == BROKEN


def test_selection_in_one_or_two_steps_equals_that_of_the_table(spark, data_dir, out_dir):
    counted = read_table(spark, f"{data_dir}/sf0.1", "counted_papers")
    jsonl.write_file(counted, f"{out_dir}/table/countedTokens.txt")
    with open(f"{out_dir}/countedTokens.txt", "w") as f:
        f.write(open(f"{out_dir}/table/countedTokens.txt").read())
        f.write('{"article_id": "cut", "LEDtextT": 9, "PXtextT": 9, "section_n')  # made up: a line cut off
    want = curation.select_and_split(spark, f"{data_dir}/sf0.1", cap=9000, k=30, seed=3)
    labels = lambda df: collections.Counter((r.article_id, r.split) for r in df.collect())
    both = text_files.select_text_file(spark, out_dir, f"{out_dir}/both", cap=9000, k=30, seed=3)
    assert labels(both) == labels(want) and both.columns == [*PAPER_COLUMNS, "split"]
    text_files.select_text_file(spark, out_dir, f"{out_dir}/one", cap=9000, k=30, seed=3, step="select")
    assert {n for n in os.listdir(f"{out_dir}/one") if not n.startswith(".")} == {"selectedSamples.txt", "broken_lines"}
    two = text_files.select_text_file(spark, f"{out_dir}/one", f"{out_dir}/two", seed=3, step="split", one_file=False)
    assert labels(two) == labels(want)
    for name in ("selectedSamples", "val"):
        ids = [json.loads(line)["article_id"] for line in open(f"{out_dir}/both/{name}.txt")]
        assert ids == sorted(ids, key=lambda i: (hashlib.md5(f"3:{i}".encode()).hexdigest(), i))
