"""Section pairs, summary novelty and repaired splits against plain Python."""

import collections
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from longdoc.functions.alignment import best_sections, common_length
from longdoc.functions.headings import KEYWORD_CLASSES, PUNCT
from longdoc.plans import curation, reports
from longdoc.schema import PAPER_COLUMNS, SPLITS
from longdoc.sources import jsonl
from longdoc.sources.tables import read_papers, read_table


def words(sentence):
    return re.sub("</?S>", "", sentence).lower().split()


def direct_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0] + [max(row[j] + 1 if x == y else 0, row[j + 1]) for j, y in enumerate(b)]
        for j in range(1, len(row)):
            row[j] = max(row[j], row[j - 1])
    return row[-1]


@given(st.text("abcd", max_size=70), st.text("abcd", max_size=70))
def test_common_length(a, b):
    places = collections.defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << i
    assert common_length(places, len(a), list(b)) == direct_length(a, b)


def direct_sections(sections, sentences):
    out = []
    for sentence in sentences:
        likeness = [
            max([direct_length(words(sentence), words(s)) / max(1, len(words(sentence)) + len(words(s))) for s in section or [] if s is not None], default=0)
            for section in sections
            if sentence is not None
        ]
        out.append(likeness.index(max(likeness)) if any(likeness) else None)
    return out


def test_sentences_find_their_section():
    sections = [["a b c", None], None, [], ["x y", "a b c d"], ["A B <S> C D"]]
    sentences = ["<S> a b c </S>", None, "a b c d", "", "q", "y"]
    assert best_sections(sections, sentences) == direct_sections(sections, sentences) == [0, None, 3, None, None, 3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_section_pairs_equal_plain_python(spark, data_dir, out_dir, scale):
    root = f"{data_dir}/{scale}"
    splits = collections.defaultdict(list)
    for r in curation.select_and_split(spark, root).collect():
        splits[r.article_id].append(r.split)
    want = []
    for paper in read_table(spark, root, "counted_papers").collect():
        if not splits[paper.article_id] or paper.LEDtextT is None or paper.PXtextT is None or max(paper.LEDtextT, paper.PXtextT) > 16384:
            continue
        names, sections = paper.section_names or [], paper.sections or []
        if not any(w in KEYWORD_CLASSES for h in names for w in (h or "").lower().split()):
            continue
        split, best = splits[paper.article_id][0], direct_sections(sections, paper.abstract_text or [])
        for number in sorted({b for b in best if b is not None}):
            heading = names[number] if number < len(names) and names[number] else ""
            kinds = [KEYWORD_CLASSES[w] for w in heading.translate(dict.fromkeys(map(ord, PUNCT), " ")).lower().split() if w in KEYWORD_CLASSES]
            received = [s for s, b in zip(paper.abstract_text, best) if b == number]
            text = " ".join(s for s in sections[number] if s is not None)
            want.append((paper.article_id, split, number, [*["none"], *kinds][-1], text, " ".join(received)))
    got = curation.section_training_pairs(spark, root, out=f"{out_dir}/pairs")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(want)
    assert want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_novelty_equals_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    counts = collections.defaultdict(lambda: [0, 0])
    for paper in read_papers(spark, root).collect():
        summary, text = (words(" ".join(s for s in column or [] if s is not None)) for column in (paper.abstract_text, paper.article_text))
        for n in range(1, 5):
            known = {tuple(text[i : i + n]) for i in range(len(text) - n + 1)}
            own = [tuple(summary[i : i + n]) for i in range(len(summary) - n + 1)]
            counts[paper.split, n][0] += len(own)
            counts[paper.split, n][1] += sum(g not in known for g in own)
    got = {(r.split, r.n): (r.n_ngrams, r.n_novel, r.novel_share) for r in reports.summary_novelty(spark, root).collect()}
    assert got == {key: (a, b, b / a if a else None) for key, (a, b) in counts.items()}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_repaired_splits_hold_every_paper_once(spark, data_dir, out_dir, scale):
    papers = read_papers(spark, f"{data_dir}/{scale}").collect()
    repaired = curation.repair_splits(spark, f"{data_dir}/{scale}", f"{out_dir}/new").collect()
    first = {}
    for row in sorted(papers, key=lambda r: SPLITS.index(r.split)):
        first.setdefault(row.article_id, row.split)
    assert sorted((r.article_id, r.split) for r in repaired) == sorted(first.items())
    assert {str(r) for r in repaired} <= {str(r) for r in papers}
    # Repairing the result changes nothing.
    jsonl.read_splits(spark, f"{out_dir}/new").select(*PAPER_COLUMNS, "split").write.parquet(f"{out_dir}/papers.parquet")
    again = curation.repair_splits(spark, out_dir, f"{out_dir}/again").collect()
    assert sorted(map(str, again)) == sorted(map(str, repaired))
