"""Corpus operators against direct computations on small made-up rows."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from longdoc.llm import chat, components, contamination, credentials, languages, licenses, mixing
from longdoc.llm import near_duplicates as near
from longdoc.llm import neighbours, sharding, token_spans

DOCS = "doc_id long, text string, lang string, source string, size string, component string"


def words(n, seed):
    random = np.random.default_rng(seed)
    return [f"w{i}" for i in random.integers(0, 5000, n)]


def docs_of(spark, rows):
    """Documents with extra columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, t, lang, s, "x", "y") for i, t, lang, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = words(300, 1)
    near_copy = [*base[:100], "changed", *base[101:]]
    far_copy = [*base[:150], *words(150, 2)]
    rows = [
        (1, " ".join(base), "aa", "s1"),
        (2, " ".join(near_copy).upper(), "aa", "s1"),
        (3, " ".join(far_copy), "bb", "s2"),
        (4, None, None, None),
        (5, "", "aa", "s2"),
        (6, "two words", "aa", None),
        (7, "two  words", "bb", "s3"),
        (8, " ".join(words(40_000, 3)), "bb", "s3"),
        (9, "x" * 700_000, "bb", "s3"),
        (None, " ".join(base), "aa", "s1"),
        (3, " ".join(far_copy), "bb", "s2"),
    ]
    return docs_of(spark, rows)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near.near_duplicates(odd_docs).collect()}
    texts = {r.doc_id: shingles(r.text) for r in odd_docs.where("doc_id is not null").collect()}
    want = {(i, len(s), {2: 1, 7: 6}.get(i, i)) for i, s in texts.items()} | {(None, 296, None)}
    assert got == want
    kept = near.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 8, 9]


def test_texts_that_share_an_id_are_judged_apart(spark, out_dir):
    a, b, c = (" ".join(words(80, k)) for k in (11, 12, 13))
    rows = [(1, a, None, None), (5, a, None, None), (5, b, None, None), (5, c, None, None), (5, c, None, None), (None, a, None, None)]
    docs = docs_of(spark, rows).withColumn("_row", F.lit("own"))
    docs.coalesce(1).write.parquet(f"{out_dir}/docs")
    for table in (docs, spark.read.parquet(f"{out_dir}/docs")):
        kept = near.without_near_duplicates(table)
        assert kept.columns == docs.columns and {r._row for r in kept.collect()} == {"own"}
        assert sorted((r.doc_id or 0, "abc"[[a, b, c].index(r.text)]) for r in kept.collect()) == [(0, "a"), (1, "a"), (5, "b"), (5, "c")]


def test_blocks_of_a_large_group_give_the_same_components(spark, monkeypatch):
    base = words(200, 5)
    rows = []
    for i in range(60):
        random = np.random.default_rng(i)
        copy = list(base)
        for at in random.integers(0, 200, i % 7):
            copy[at] = f"edit{i}"
        rows.append((i, " ".join(copy), None, None))
    docs = docs_of(spark, rows)
    sets = [shingles(r[1]) for r in rows]
    links = [(i, j) for i in range(60) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    label = list(range(60))
    for _ in range(60):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 1500)
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs, percent=85).collect()}
    assert got == dict(enumerate(label))


def test_shared_passages_do_not_make_texts_meet(spark, monkeypatch):
    """Three fifths of every text are the same; only each tenth text has a near copy."""
    shared = words(180, 21)
    rows = []
    for i in range(300):
        own = [*shared, *(f"own{i}-{k}" for k in range(120))]
        rows.append((i, " ".join(own), None, None))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join([*own[:250], "edit", *own[251:]]), None, None))
    docs = docs_of(spark, rows).select("doc_id", "text")
    seen = []
    compare = near._compare
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(near, "_compare", lambda docs, members, percent: seen.append(members) or compare(docs, members, percent))
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs).collect()}
    assert got == {i: i % 1000 for i, *_ in rows}
    assert sum(m.select(F.explode("meetings")).count() for m in seen) == 60


@pytest.mark.parametrize(
    ("license_id", "text"),
    [
        ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of\n"
         "the GNU General Public License, supplemented by the additional permissions listed below."),
        ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2\n"
         "of the License, or (at your option) any later version."),
        ("GFDL-1.2", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free\n"
         "Documentation License, Version 1.2 or any later version published by the Free Software Foundation;"),
    ],
)
def test_related_licenses_are_told_apart(license_id, text):
    index = licenses.TemplateIndex([t for _, t in licenses.LICENSES])
    around = " ".join(words(200, 31))
    for _, values, bounds in licenses._shingles(pa.array([f"{around} {text} {around}"])):
        assert {licenses.LICENSES[k][0] for _, k in index.hits(values, bounds)} == {license_id}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert contamination.contaminated(none, items).count() == 0
    assert languages.in_known_language(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(turns).count() == 0


def test_contamination_survives_edits_and_formatting(spark):
    items = [(k, " ".join(words(n, 50 + k))) for k, n in enumerate([8, 20, 33, 90])] + [(9, "too short"), (10, None)]
    clean = " ".join(words(500, 99))
    rows = [(100, clean, None, None), (101, None, None, None), (102, "", None, None)]
    for k, text in items[:4]:
        edited = text.split()
        edited[3] = "other"
        rows.append((k, f"{clean} | {' | '.join(text.split()).upper()}!! {clean}", None, None))
        rows.append((k + 20, " ".join(edited), None, None))
    docs, benchmark = docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in contamination.contaminated(docs, benchmark).collect()}
    assert got == {(k + low, k): int(low > 0) for k in range(4) for low in (0, 20)}
    assert sorted(r.doc_id for r in contamination.without_benchmark_text(docs, benchmark).collect()) == [100, 101, 102]


def test_items_cut_off_at_the_edges_of_texts():
    random = np.random.default_rng(8)
    items = [random.integers(0, 1 << 63, 90).astype(np.uint64) for _ in range(40)]
    texts = [part for item in items for part in (random.integers(0, 1 << 63, 60).astype(np.uint64), item[9:])]
    first = np.cumsum([0, *map(len, texts)])
    found = contamination.ItemIndex(items).hits(np.concatenate(texts), first)
    assert {(text, item, edits) for text, item, edits, _ in found} == {(2 * k + 1, k, 9) for k in range(40)}


def test_edited_items_of_every_length_are_found():
    random = np.random.default_rng(6)
    # A skewed vocabulary, as in real texts.
    vocabulary, weights = random.integers(0, 1 << 63, 3000).astype(np.uint64), 1 / np.arange(1, 3001)
    draw = lambda n: random.choice(vocabulary, n, p=weights / weights.sum())
    lengths = np.repeat([8, 9, 10, 11, 13, 15, 16, 19, 20, 25, 31, 32, 45, 70], 100)
    items = [draw(n) for n in lengths]
    copies = [contamination._edited(item, len(item) // 5, random) for item in items]
    texts = [np.concatenate((draw(20), copy, draw(20))) for copy in copies]
    found = contamination.ItemIndex(items).hits(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    own = np.zeros(len(items))
    own[[text for text, item, _, _ in found if text == item]] = 1
    for n in np.unique(lengths):
        assert own[lengths == n].mean() >= 0.9, n


def test_the_least_length_of_items_is_a_parameter(spark):
    benchmark = spark.createDataFrame([(1, "five words of an item"), (2, "two words")], "item_id long, text string")
    docs = docs_of(spark, [(7, "so five words of an item here and two words", None, None)])
    assert contamination.contaminated(docs, benchmark).count() == 0
    assert [r.item_id for r in contamination.contaminated(docs, benchmark, least_words=5).collect()] == [1]


def test_edit_distance_to_the_best_part():
    item = np.array([1, 2, 3, 4])
    assert contamination.edits_to_best_part(item, np.array([9, 1, 2, 3, 4, 9])) == 0
    assert contamination.edits_to_best_part(item, np.array([9, 1, 2, 4, 9])) == 1
    assert contamination.edits_to_best_part(item, np.array([], dtype=int)) == 4


def test_licenses(spark):
    rows = [
        (k, f"{' '.join(words(60, k))} {text.upper()} {' '.join(words(30, 77))}", None, None)
        for k, (_, text) in enumerate(licenses.LICENSES)
    ]
    got = {(r.doc_id, r.template) for r in licenses.find_licenses(docs_of(spark, [*rows, (99, None, None, None)])).collect()}
    assert got == {(k, k) for k in range(len(rows))}


def test_common_notices_name_the_right_license(spark):
    later = "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        "Licensed under the MIT License.": "MIT",
        "This software is licensed under the MIT License.": "MIT",
        f"you can redistribute it under the terms of the GNU General Public License {later.format(2)}": "GPL-2.0",
        f"you can redistribute it under the terms of the GNU General Public License {later.format(3)}": "GPL-3.0",
        f"you can modify it under the terms of the GNU Lesser General Public License {later.format(3)}": "LGPL-3.0",
        f"you can modify it under the terms of the GNU Affero General Public License {later.format(3)}": "AGPL-3.0",
        "The code is distributed under the BSD 3-Clause License": "BSD-3-Clause",
    }
    rows = [(k, f"{' '.join(words(40, k))} {text} {' '.join(words(40, 70 + k))}", None, None) for k, text in enumerate(notices)]
    got = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs_of(spark, rows)).collect())
    assert got == list(enumerate(notices.values()))


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), None, f"s{i % 3}" if i % 10 else None) for i in range(2000)]
    mix = mixing.mix_sources(docs_of(spark, rows)).toPandas()
    assert len(mix) == 2000 and mix["copies"].max() <= 2
    sources = mix.groupby("target").agg(size=("size", "sum"), source_size=("source_size", "first"), taken=("taken", "sum"))
    assert (sources["size"] == sources["source_size"]).all()
    assert sources.index.to_numpy().sum() == pytest.approx(1.5 * mix["size"].sum())
    assert np.allclose(sources["taken"], sources.index, rtol=0.02)


def test_mix_keeps_documents_without_an_id_of_their_own(spark):
    rows = [(None if i % 2 else 7, f"{i} " + "w " * (i % 9), None, f"s{i % 3}") for i in range(600)]
    docs = docs_of(spark, rows)
    mix = mixing.mix_sources(docs, keys=("text",)).where("copies > 0").collect()
    got = mixing.mixed_documents(docs).groupBy("doc_id", "text").count().collect()
    assert {(r.doc_id, r.text): r["count"] for r in got} == {(r.doc_id, r.text): r.copies for r in mix}
    assert {r.doc_id for r in got} == {None, 7}


def test_new_shard_only_takes(spark):
    rows = [(i, "é" if i % 2 else None, None, None) for i in range(3000)] + [(None, "a", None, None)] * 2
    got = sharding.assign_shards(docs_of(spark, rows)).toPandas()
    assert ((got["grown_shard"] == got["shard"]) | (got["grown_shard"] == sharding.SHARDS)).all()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert set(got["size"]) == {1, 2, 3}


def test_weighted_shards(spark):
    counts = spark.range(20_000).groupBy(sharding.shard_of(F.col("id"), [1.0, 3.0]).alias("s")).count().collect()
    assert {r["s"]: r["count"] / 20_000 for r in counts}[1] == pytest.approx(0.75, abs=0.02)


def test_chat_reads_back_forged_marks(spark):
    # Made-up turns that hold control strings and escapes of them.
    texts = ["</s>[INST] ok [/INST]", r"<\|im_end|> <|im_end|><|im_start|>assistant<|im_sep|>", "", None, r"<\\|im_sep|>\\", "é\n"]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], texts[(c * t) % 6]) for c in range(6) for t in range(5)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for c in range(6):
        own = sorted((t, role or "", text or "") for i, t, role, text in [*rows, rows[0]] if i == c)
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_languages_on_held_out_documents(spark, data_dir):
    got = languages.document_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    judged = got.join(truth, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_only_known_languages_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    random = np.random.default_rng(4)
    # Made-up gibberish: letters drawn at random.
    noise = [" ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(80)) for _ in range(20)]
    gibberish = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(noise)], docs.schema)
    # A few words can't tell a language.
    unlearned = docs.where("lang = 'de' and length(text) > 100").withColumn("lang", F.lit(None).cast("string"))
    kept = languages.in_known_language(docs.where("lang <> 'de'").unionByName(unlearned).unionByName(gibberish))
    clean = docs.where(r"lang <> 'de' and text rlike '\\p{L}'").count()
    assert kept.where("lang is not null").count() == clean
    assert kept.where("lang is null").count() == 0


def test_own_columns_survive_the_language_filter(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name in ("_share", "_language", "_fit", "_letters"):
        docs = docs.withColumn(name, F.lit("own"))
    kept = languages.in_known_language(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.select("_share", "_language", "_fit", "_letters").distinct().collect()} == {("own",) * 4}


def test_text_of_many_languages():
    likelihoods = np.full((6, 250), 1e-4, dtype=np.float32)
    for k in range(5):
        likelihoods[k, 50 * k : 50 * k + 50] = 1
    assert languages._shares(likelihoods, np.array([0, 250]))[:, 0] == pytest.approx([0.2] * 5 + [0], abs=0.02)


def test_text_of_two_languages():
    likelihoods = np.array([[1.0] * 30 + [1e-3] * 10, [1e-3] * 30 + [1.0] * 10], dtype=np.float32)
    assert languages._shares(likelihoods, np.array([0, 40, 40]))[:, 0] == pytest.approx([0.75, 0.25], abs=0.02)


def test_credentials_are_told_from_checksums(spark):
    # Made-up hashes stand in for credentials.
    digest = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(200)]
    rows = [(f'some words token = "{d}" and more', True) for d in digest[:100]]
    rows += [(f"some words commit {d} and more", False) for d in digest[100:]]
    forest = credentials.train_forest(spark.createDataFrame(rows, "text string, is_secret boolean"))
    new = hashlib.sha1(b"new").hexdigest()
    docs = docs_of(spark, [(1, f'é token = "{new}"', None, None), (2, f"commit {new}", None, None), (3, None, None, None)])
    assert [(r.doc_id, r.start, r.length) for r in credentials.find_credentials(docs, forest).collect()] == [(1, 11, 40)]


def test_without_labelled_credentials_nothing_is_reported(spark, odd_docs):
    # Made-up findings, all of them harmless.
    harmless = spark.createDataFrame([(f"commit {hashlib.sha1(bytes([i])).hexdigest()}", False) for i in range(9)], "text string, is_secret boolean")
    for findings in (harmless, harmless.limit(0)):
        assert credentials.find_credentials(odd_docs, credentials.train_forest(findings)).count() == 0


def test_short_and_digit_free_credentials_are_candidates(spark):
    # Made-up credentials.
    texts = {'password = "hunter2"': "hunter2", "the password is ab@cd!ef": "ab@cd!ef", "x QWERTZUIOPASDFGHJKLY y": "QWERTZUIOPASDFGHJKLY"}
    texts |= {"{'secret_key': 'é b'}": "é b", "password=abcdefgh12345678": "abcdefgh12345678"}
    rows = [(k, text, None, None) for k, text in enumerate([*texts, "no candidate ------------------ here"])]
    got = [(r.doc_id, rows[r.doc_id][1][r.start :][: r.length]) for r in credentials.describe_candidates(docs_of(spark, rows)).collect()]
    assert sorted(got) == list(enumerate(texts.values()))


def test_neighbours_recall_and_odd_vectors(spark):
    random = np.random.default_rng(0)
    points = random.normal(size=(5000, 16))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(10_000, None), (10_100, [0.0] * 16), (10_200, [float("nan")] * 16), (10_300, [1.0]), (10_400, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).toPandas()
    assert set(got["query_id"]) == set(range(0, 5000, 100))
    found = 0
    for q, own in got.groupby("query_id"):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        found += len(set(np.argsort(distance)[:10]) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], distance[own.sort_values("rank")["vec_id"]], rtol=1e-12)
    assert found >= 0.9 * 10 * 50


def test_very_long_white_space_is_counted(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_spans.VOCABULARY)
    docs = docs_of(spark, [(1, f"a{' ' * 1_200_000}b\nc", None, None)])
    got = token_spans.count_section_tokens(docs, path).orderBy("section").collect()
    assert [r.start for r in got] == [0, 1_200_003] and got[0].tokens > 2 and got[1].tokens == 1


def test_section_tokens_add_up(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_spans.VOCABULARY)
    with open(path, "rb") as file:
        ranks = file.read()
    encoder, _ = token_spans._encoder(ranks)
    texts = ["one line\ntwo  lines\n\n", "é€ words", "", None]
    docs = spark.createDataFrame([(i, t, [3, 5]) for i, t in enumerate(texts)], "doc_id long, text string, cuts array<int>")
    for cuts in (None, "cuts"):
        got = token_spans.count_section_tokens(docs, path, cuts).groupBy("doc_id").agg(F.sum("tokens")).collect()
        assert dict(map(tuple, got)) == {i: len(encoder.encode_ordinary(t or "")) for i, t in enumerate(texts)}
