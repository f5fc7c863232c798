"""Token counters.

A counter is any function from a string Column to an int Column. Two kinds are
shipped:

* ``tokenizer_counter`` and ``sentencepiece_counter`` run a real tokenizer,
  loaded from a model file, inside an iterator pandas UDF. The file's bytes are
  broadcast once and the tokenizer is built once per task; texts are encoded in
  Arrow batches and counted whole, with truncation and padding off.
  ``with_counts`` runs several of them in one UDF.
* ``regex_counter`` counts regular-expression matches in the JVM. It is a cheap
  stand-in for quick estimates and checks, never a model count.

``led_counter`` and ``pegasus_x_counter`` build the default counters from a
folder of tokenizer files (``TOKENIZER_DIR`` unless given). LED uses the
byte-level BPE vocabulary of GPT-2, which its tokenizer shares, framed by
``<s> ... </s>``. The PEGASUS-X default is a SentencePiece model followed by
``</s>``; pass the real PEGASUS-X model file to get its exact counts.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# UDF bodies of this module travel by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Counter = Callable[[Column], Column]

# The special tokens of the LED / BART tokenizer, matched as single tokens in text.
LED_ADDED_TOKENS = ("<s>", "<pad>", "</s>", "<unk>", "<mask>")
LED_TEMPLATE = "<s> $A </s>"

# File names inside the tokenizer folder used by the default counters.
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"

# Texts handed to one encode call; bounds the tokenizer's memory on long papers.
ENCODE_CHUNK = 32
# Characters of recently counted texts whose counts are remembered per task, so copies
# of a body (a hot paper may fill a third of the rows) are encoded once per task.
MEMO_CHARS = 64_000_000
# A remembered text is known by a digest and takes some 300 bytes, however short or long
# it is. Counting each as at least this share keeps those of many short texts few, too.
MEMO_SHARE = 1 / 64_000


def _memo_counts(batches, encoders):
    """Count a stream of batches of text columns, encoding each distinct text once per task.

    Every encoder maps texts to one count per text. Yields a frame per batch
    with all counts of the first column, then those of the next. Remembered
    texts are evicted oldest first once their total length passes ``MEMO_CHARS``.
    """
    from collections import OrderedDict

    def known_as(text: str) -> bytes:
        return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()

    memo: OrderedDict = OrderedDict()
    held = 0
    for columns in batches:
        frame = {}
        for c, texts in enumerate(columns):
            texts = texts.fillna("").tolist()
            values = [known_as(t) for t in texts]
            todo = [(v, t) for v, t in dict(zip(values, texts)).items() if v not in memo]
            for start in range(0, len(todo), ENCODE_CHUNK):
                chunk = [t for _, t in todo[start : start + ENCODE_CHUNK]]
                for (v, text), *counts in zip(todo[start : start + ENCODE_CHUNK], *(encode(chunk) for encode in encoders)):
                    size = max(len(text), int(MEMO_CHARS * MEMO_SHARE))
                    memo[v] = (size, counts)
                    held += size
            for v in values:
                memo.move_to_end(v)
            for k in range(len(encoders)):
                frame[f"c{c}_{k}"] = pd.Series([memo[v][1][k] for v in values], dtype="int32")
            while held > MEMO_CHARS and len(memo) > 1:
                _, (size, _) = memo.popitem(last=False)
                held -= size
        yield pd.DataFrame(frame)


def _counting_udf(starts, n_columns: int):
    """A UDF over text columns that gives a struct with every encoder's count of every column."""

    def count_batches(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        # A single column comes as it is, several as a tuple.
        columns = ((batch,) if isinstance(batch, pd.Series) else batch for batch in batches)
        return _memo_counts(columns, [start() for start in starts])

    fields = ", ".join(f"c{c}_{k} int" for c in range(n_columns) for k in range(len(starts)))
    return F.pandas_udf(count_batches, fields).asNondeterministic()


def with_counts(df: DataFrame, texts: Mapping[str, Column], counters: Mapping[str, Counter], name: Callable[[str, str], str]) -> DataFrame:
    """Add the count of every text under every counter, as ``name(counter, text)``.

    All tokenizers share one UDF, so each text is built once and goes to Python
    once, however many of them count it.
    """
    inputs = {f"_text_{t}": column for t, column in texts.items()}
    df = df.withColumns(inputs)
    tokenizers = [c for c, counter in counters.items() if hasattr(counter, "start")]
    counts = {name(c, t): counter(F.col(f"_text_{t}")).cast("int") for c, counter in counters.items() for t in texts if c not in tokenizers}
    if tokenizers:
        udf = _counting_udf([counters[c].start for c in tokenizers], len(texts))
        df = df.withColumn("_counts", udf(*inputs))
        counts |= {name(c, t): F.col(f"_counts.c{i}_{k}") for k, c in enumerate(tokenizers) for i, t in enumerate(texts)}
    ordered = [name(c, t) for c in counters for t in texts]
    return df.withColumns({n: counts[n] for n in ordered}).drop(*inputs, "_counts")


def _broadcast_file(path: str):
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("an active SparkSession is needed to build a counter")
    with open(path, "rb") as fh:
        payload = fh.read()
    return spark.sparkContext.broadcast(payload)


def _tokenizer_counter(start: Callable[[], Callable[[list[str]], list[int]]], name: str, *parts: object) -> Counter:
    """A counter that runs a tokenizer, which ``start`` loads once per task.

    It is marked with a digest of all that its counts depend on.
    """
    udf = _counting_udf([start], 1)

    def counter(text: Column) -> Column:
        return udf(text)["c0_0"].alias(name)

    counter.start = start
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part if isinstance(part, bytes) else repr(part).encode("utf-8"))
        digest.update(b"\0")
    counter.fingerprint = digest.hexdigest()
    return counter


def fingerprint(counters: Mapping[str, Counter]) -> str:
    """A short name for a set of counters that changes with any of their files or options.

    A counter made elsewhere goes by its expression; give it a ``fingerprint``
    attribute where that doesn't tell its versions apart.
    """
    marks = [(name, getattr(c, "fingerprint", None) or str(c(F.col("text")))) for name, c in sorted(counters.items())]
    return hashlib.sha256(repr(marks).encode("utf-8")).hexdigest()[:16]


def tokenizer_counter(
    path: str,
    *,
    template: str | None = None,
    added_tokens: Sequence[str] = (),
    split_special_tokens: bool = False,
    name: str = "tokens",
) -> Counter:
    """Counter for a ``tokenizers`` definition file (``tokenizer.json``).

    The count is the length of the id sequence of the tokenizer's default
    encoding, post-processing special tokens included. ``template`` replaces
    the post-processor with a single-sequence template such as
    ``"<s> $A </s>"``; ``added_tokens`` are matched as whole tokens in text;
    ``split_special_tokens`` makes the file's own special-token strings
    ordinary text.
    """
    payload = _broadcast_file(path)
    added = tuple(added_tokens)

    def start() -> Callable[[list[str]], list[int]]:
        import os as _os

        # Spark already runs one task per core; a thread pool per task would oversubscribe.
        _os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer
        from tokenizers.processors import TemplateProcessing

        tok = Tokenizer.from_str(payload.value.decode("utf-8"))
        tok.no_truncation()
        tok.no_padding()
        if split_special_tokens:
            tok.encode_special_tokens = True
        if added:
            tok.add_tokens([AddedToken(t, special=False, normalized=False) for t in added])
        if template is not None:
            specials = [p for p in template.split() if p not in ("$A", "$0")]
            pairs = []
            for piece in dict.fromkeys(specials):
                tid = tok.token_to_id(piece)
                if tid is None:
                    tok.add_tokens([AddedToken(piece, special=False, normalized=False)])
                    tid = tok.token_to_id(piece)
                pairs.append((piece, tid))
            tok.post_processor = TemplateProcessing(single=template, special_tokens=pairs)

        return lambda texts: [len(e.ids) for e in tok.encode_batch(texts, add_special_tokens=True)]

    return _tokenizer_counter(start, name, "tokenizers", payload.value, template, added, split_special_tokens)


def sentencepiece_counter(path: str, *, add_eos: bool = True, name: str = "tokens") -> Counter:
    """Counter for a SentencePiece model file; ``add_eos`` adds one ``</s>``.

    The model's special tokens, such as ``</s>``, count as one token each where
    they stand in a text; spaces next to them don't count.
    """
    payload = _broadcast_file(path)
    extra = 1 if add_eos else 0

    def start() -> Callable[[list[str]], list[int]]:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=payload.value)
        special = [sp.id_to_piece(i) for i in range(sp.get_piece_size()) if sp.is_control(i) or sp.is_unknown(i)]
        names = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        pattern = re.compile(f" *(?:{names}) *" if names else "(?!)")

        def encode(texts: list[str]) -> list[int]:
            parts = [pattern.split(text) for text in texts]
            flat = iter(sp.encode([part for own in parts for part in own], num_threads=1))
            return [sum(len(next(flat)) for _ in own) + len(own) - 1 + extra for own in parts]

        return encode

    return _tokenizer_counter(start, name, "sentencepiece", payload.value, add_eos)


def regex_counter(pattern: str, specials: int = 0) -> Counter:
    """Stand-in counter: matches of ``pattern`` plus a fixed number of specials."""

    def counter(text: Column) -> Column:
        return (F.regexp_count(text, F.lit(pattern)) + F.lit(specials)).cast("int")

    return counter


# Patterns of the cheap stand-in counters: word-or-symbol runs for LED (plus its
# two special tokens), runs of up to six non-space characters for PEGASUS-X
# (plus its one). They approximate, and never replace, model counts.
LED_STAND_IN_PATTERN = "[\\p{L}\\p{N}]+|[^\\p{L}\\p{N} \\t\\n\\r]"
PX_STAND_IN_PATTERN = "[^ \\t\\n\\r]{1,6}"


def stand_in_counters() -> dict[str, Counter]:
    """JVM-only approximate counters for the two body-count columns."""
    return {
        "LEDtextT": regex_counter(LED_STAND_IN_PATTERN, 2),
        "PXtextT": regex_counter(PX_STAND_IN_PATTERN, 1),
    }


def tokenizer_dir(folder: str | None = None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("no tokenizer folder: pass one or set TOKENIZER_DIR")
    return folder


def led_counter(folder: str | None = None) -> Counter:
    """LED body counter: GPT-2 byte-level BPE framed by ``<s>`` and ``</s>``."""
    return tokenizer_counter(
        os.path.join(tokenizer_dir(folder), BYTE_BPE_FILE),
        template=LED_TEMPLATE,
        added_tokens=LED_ADDED_TOKENS,
        split_special_tokens=True,
        name="LED",
    )


def pegasus_x_counter(folder: str | None = None) -> Counter:
    """PEGASUS-X-style counter: a SentencePiece model plus ``</s>``."""
    return sentencepiece_counter(os.path.join(tokenizer_dir(folder), PIECE_BPE_FILE), name="PX")


def default_counters(folder: str | None = None) -> dict[str, Counter]:
    """Counters for the two body-count columns, keyed by column name."""
    return {"LEDtextT": led_counter(folder), "PXtextT": pegasus_x_counter(folder)}


def report_counters(folder: str | None = None) -> dict[str, Counter]:
    """Counters for the length report, keyed by report tokenizer label."""
    return {"LED": led_counter(folder), "Pegasus-X": pegasus_x_counter(folder)}
