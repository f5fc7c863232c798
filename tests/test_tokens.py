"""Token counters through the Arrow UDF path against direct tokenizer calls."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from longdoc.functions import text as tf
from longdoc.functions import tokens as tk
from longdoc.plans import counting, reports


@pytest.fixture(scope="module")
def byte_bpe_file(tmp_path_factory):
    """A byte-level BPE over the 256 byte symbols, no merges, framed by <s> and </s>."""
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers, processors

    alphabet = pre_tokenizers.ByteLevel.alphabet()
    vocab = {sym: i for i, sym in enumerate(sorted(alphabet))}
    vocab["<s>"] = len(vocab)
    vocab["</s>"] = len(vocab)
    tok = Tokenizer(models.BPE(vocab=vocab, merges=[]))
    tok.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tok.decoder = decoders.ByteLevel()
    tok.post_processor = processors.TemplateProcessing(
        single="<s> $A </s>", special_tokens=[("<s>", vocab["<s>"]), ("</s>", vocab["</s>"])]
    )
    path = tmp_path_factory.mktemp("tok") / "tokenizer.json"
    tok.save(str(path))
    return str(path)


def test_byte_bpe_count_is_bytes_plus_two(spark, data_dir, byte_bpe_file):
    counter = tk.tokenizer_counter(byte_bpe_file)
    papers = spark.read.parquet(f"{data_dir}/sf0.01/papers.parquet")
    body = tf.join_sentences("article_text")
    rows = papers.select((F.octet_length(body) + 2).alias("want"), counter(body).alias("got")).collect()
    assert len(rows) > 0
    assert all(r.want == r.got for r in rows)


def test_count_tokens_with_tokenizer_file(spark, data_dir, byte_bpe_file):
    df = counting.count_tokens_with_tokenizer(spark, f"{data_dir}/sf0.01", byte_bpe_file)
    papers = pq.read_table(f"{data_dir}/sf0.01/papers.parquet").to_pylist()
    want = sorted(
        (p["article_id"], p["split"], len(" ".join(s for s in (p["article_text"] or []) if s is not None).encode()) + 2)
        for p in papers
        if p["split"] in ("val", "test")
    )
    assert sorted(map(tuple, df.collect())) == want


def test_default_counters_equal_direct_calls(spark, data_dir):
    from tokenizers import Tokenizer
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    led = Tokenizer.from_file(os.path.join(folder, tk.BYTE_BPE_FILE))
    led.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, tk.PIECE_BPE_FILE))
    df = counting.count_tokens(spark, f"{data_dir}/odd")
    got = sorted((r.article_id, r.LEDtextT, r.PXtextT) for r in df.collect())
    papers = pq.read_table(f"{data_dir}/odd/papers.parquet").to_pylist()
    want = []
    for p in papers:
        if p["split"] not in ("val", "test"):
            continue
        body = " ".join(s for s in (p["article_text"] or []) if s is not None)
        # LED's special tokens in text are single tokens; everything else is byte-level BPE.
        n_led = 2
        import re

        for piece in re.split(r"(<s>|<pad>|</s>|<unk>|<mask>)", body):
            if piece in tk.LED_ADDED_TOKENS:
                n_led += 1
            elif piece:
                n_led += len(led.encode(piece, add_special_tokens=False).ids)
        want.append((p["article_id"], n_led, len(sp.encode(body)) + 1))
    assert got == sorted(want)


def test_counts_depend_only_on_the_body(spark, data_dir):
    df = counting.count_tokens(spark, f"{data_dir}/odd")
    bodies = df.select(tf.join_sentences("article_text").alias("b"), "LEDtextT", "PXtextT").distinct()
    assert bodies.count() == bodies.select("b").distinct().count()


def test_regex_counter(spark):
    df = spark.createDataFrame([("ab , c",), ("",)], "t string")
    counter = tk.regex_counter("[\\p{L}\\p{N}]+|[^\\p{L}\\p{N} \\t\\n\\r]", 2)
    assert [r[0] for r in df.select(counter(F.col("t"))).collect()] == [5, 2]


def test_memo_encodes_each_distinct_text_once(monkeypatch):
    import pandas as pd

    calls = []

    def encode_many(texts):
        calls.extend(texts)
        return [len(t) for t in texts]

    batches = [(pd.Series(["aa", "b", "aa", None]),), (pd.Series(["b", "ccc", "aa"]),)]
    out = [list(frame["c0_0"]) for frame in tk._memo_counts(iter(batches), [encode_many])]
    assert out == [[2, 1, 2, 0], [1, 3, 2]]
    assert sorted(calls) == ["", "aa", "b", "ccc"]


def test_memo_evicts_oldest_beyond_its_budget(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(tk, "MEMO_CHARS", 4)
    calls = []

    def encode_many(texts):
        calls.extend(texts)
        return [len(t) for t in texts]

    batches = [(pd.Series(["aaa"]),), (pd.Series(["bbb"]),), (pd.Series(["aaa"]),)]
    assert [list(frame["c0_0"]) for frame in tk._memo_counts(iter(batches), [encode_many])] == [[3], [3], [3]]
    assert calls == ["aaa", "bbb", "aaa"]


def test_memo_keeps_few_short_texts(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(tk, "MEMO_CHARS", 100)
    monkeypatch.setattr(tk, "MEMO_SHARE", 1 / 2)
    calls = []

    def encode_many(texts):
        calls.extend(texts)
        return [len(t) for t in texts]

    batches = [(pd.Series([text]),) for text in ("a", "b", "b", "c", "a")]
    assert [list(frame["c0_0"]) for frame in tk._memo_counts(iter(batches), [encode_many])] == [[1]] * 5
    assert calls == ["a", "b", "c", "a"]


def test_sections_are_sent_to_python_once(spark, data_dir):
    plan = reports.section_length_profile(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_stand_in_counters_run_in_the_jvm(spark, data_dir):
    df = counting.counted_papers(spark, f"{data_dir}/sf0.01", tk.stand_in_counters())
    assert "EvalPython" not in df._jdf.queryExecution().executedPlan().toString()
    row = spark.createDataFrame([(["ab , c", "xyzxyzxyz"],)], "article_text array<string>").select(
        *[c(tf.join_sentences("article_text")).alias(n) for n, c in tk.stand_in_counters().items()]
    ).first()
    assert (row.LEDtextT, row.PXtextT) == (4 + 2, 5 + 1)
