"""The curation workflow and the length reports against plain Python."""

import collections
import hashlib
import re
import statistics

import pytest

from longdoc.functions.headings import KEYWORD_CLASSES, PUNCT
from longdoc.functions.tokens import regex_counter
from longdoc.plans import counting, curation, reports
from longdoc.sources import jsonl
from longdoc.sources.tables import read_papers

COUNTERS = {"LEDtextT": regex_counter("[^ ]+", 2), "PXtextT": regex_counter("[^ ]{1,6}", 1)}
REPORT = {"LED": COUNTERS["LEDtextT"], "Pegasus-X": COUNTERS["PXtextT"]}


def counts(text):
    return len(re.findall("[^ ]+", text)) + 2, len(re.findall("[^ ]{1,6}", text)) + 1


def joined(sentences):
    return " ".join(s for s in sentences or [] if s is not None)


def blanked(heading):
    return heading and heading.translate(dict.fromkeys(map(ord, PUNCT), " "))


@pytest.mark.parametrize("scale,cap,k", [("odd", 16384, 5000), ("sf0.1", 6000, 40)])
def test_curated_papers(spark, data_dir, out_dir, scale, cap, k):
    eligible = []
    for paper in read_papers(spark, f"{data_dir}/{scale}", ["val", "test"]).collect():
        led, px = counts(joined(paper.article_text))
        known = any(w in KEYWORD_CLASSES for h in paper.section_names or [] for w in (blanked(h) or "").lower().split())
        if known and max(led, px) <= cap:
            eligible.append((-led, -px, paper.article_id))
    ids = [i for _, _, i in sorted(eligible)[:k]]
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    train = round(0.8 * len(ids))
    val = round(0.5 * (len(ids) - train))
    want = []
    for i in ids:
        position = order.index(i) + 1
        want.append((i, position, "train" if position <= train else "val" if position <= train + val else "test"))
    papers = read_papers(spark, f"{data_dir}/{scale}", ["val", "test"]).drop("split")
    got = curation.curate_papers(papers, out_dir, COUNTERS, cap, k)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(want)
    written = jsonl.read_splits(spark, f"{out_dir}/splits").collect()
    assert collections.Counter((r.article_id, r.split) for r in written) == collections.Counter((i, s) for i, _, s in want)
    assert not any(c in (h or "") for r in written for h in r.section_names for c in PUNCT)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_lengths_profile_and_report(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    papers = read_papers(spark, root).collect()
    plain = lambda sentences: re.sub("</?S>", "", joined(sentences))
    rows = [(p.article_id, p.split, *(n for pair in zip(counts(plain(p.abstract_text)), counts(plain(p.article_text))) for n in pair)) for p in papers]
    got = counting.field_lengths(spark, root, REPORT)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(rows)

    ids = [p.article_id for p in papers]
    lengths = dict(zip([(t, f) for t in REPORT for f in ("summary", "text")], list(zip(*rows))[2:], strict=True))
    profile = {(r.tokenizer, r.field): r for r in reports.length_profile(spark, root, REPORT).collect()}
    lines = [f"Total entries:{len(ids)}", f"Distinct article_ids:{len(set(ids))}"]
    for (tokenizer, field), own in lengths.items():
        r = profile[tokenizer, field]
        assert (r.n_ids, r.n_distinct_ids, r.min, r.max) == (len(ids), len(set(ids)), min(own), max(own))
        assert (r["mean"], r["median"]) == pytest.approx((statistics.fmean(own), statistics.median(own)))
        name = f"{'LED:' if tokenizer == 'LED' else tokenizer} {{}} {field.capitalize()} Tokens:"
        lines += [name.format("Avg"), f"{name.format('Median')}{float(statistics.median(own))}", f"{name.format('Min')}{min(own)}", f"{name.format('Max')}{max(own)}"]
    report = [r.line for r in reports.length_report(spark, root, REPORT).orderBy("line_no").collect()]
    assert len(report) == 18 and all(line.startswith(want) for line, want in zip(report, lines, strict=True))
