"""Token counts of the sections of a text, from one encoding of the whole.

Encoding sections one by one gives other tokens than the text as a whole and
takes as many calls. Here a text is encoded once; the tokens' lengths give the
place of each, and the sections' starts are merged with those places. A token
that crosses a boundary belongs to the section in which it starts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.llm.tables import read

# The pattern by which the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# The encoder can't take much longer runs of white space in one piece.
LONGEST_SPACE = 500_000


@lru_cache(maxsize=4)
def _encoder(ranks: bytes):
    """An encoder and the byte length of every token, once per worker."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), lengths


def _line_starts(data: np.ndarray) -> np.ndarray:
    """Places of the lines of a text: its start and each one after a line break."""
    breaks = np.flatnonzero(data == 10) + 1
    return np.concatenate(([0], breaks[breaks < len(data)]))


def _pieces(text: str) -> Iterator[str]:
    """The text in one piece, or cut inside each run of white space that is too long for the encoder."""
    at = 0
    for run in re.finditer(rf"\s{{{LONGEST_SPACE},}}", text):
        for cut in range(run.start() + LONGEST_SPACE, run.end(), LONGEST_SPACE):
            yield text[at:cut]
            at = cut
    yield text[at:]


def section_tokens(text: str, starts: list[int] | None, ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, tokens, tokens that reach into a later section) of each section.

    ``starts`` are character offsets; text before the first belongs to it, and
    by default each line is a section.
    """
    encoder, lengths = _encoder(ranks)
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    if starts is None:
        at = _line_starts(data)
        starts_out = np.searchsorted(characters, at)
    else:
        starts_out = np.unique(np.clip(np.array([*starts, 0], dtype=np.int64), 0, len(characters) - 1))
        at = characters[starts_out]
    tokens = [token for piece in _pieces(text) for token in encoder.encode_ordinary(piece)]
    ends = np.cumsum(lengths[np.array(tokens, dtype=np.int64)])
    begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    section = np.searchsorted(at, begins, side="right") - 1
    last = np.searchsorted(at, ends - 1, side="right") - 1
    n = len(at)
    return starts_out, np.bincount(section, minlength=n), np.bincount(section[last > section], minlength=n)


def count_section_tokens(docs: DataFrame, vocabulary: str, sections: str | None = None) -> DataFrame:
    """Tokens of every section of ``docs(doc_id, text)``.

    ``vocabulary`` is the path of a tiktoken rank file, read here and sent to
    the tasks. ``sections`` may name an array column with the character offsets
    at which sections start; the start of the text always is one. By default
    every line is a section. Returns ``doc_id``, ``section`` (from 0), ``start``
    (character), ``tokens`` and ``crossing`` (those of its tokens that reach
    into the next section). The tokens of a text's sections add up to its own.
    Null and empty texts have one section without tokens; repeated rows are
    counted each; other columns are ignored. White space of over half a million
    characters in a row is encoded in pieces.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    starts = F.lit(None).cast("array<int>") if sections is None else F.col(sections).cast("array<int>")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", starts.alias("starts"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                found = [
                    section_tokens(text or "", starts and [s for s in starts if s is not None], ranks.value)
                    for text, starts in zip(
                        part.column("text").to_pylist(), part.column("starts").to_pylist(), strict=True
                    )
                ]
                sizes = [len(start) for start, _, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(np.repeat(np.arange(len(part)), sizes))),
                        pa.array(np.concatenate([np.arange(n) for n in sizes]).astype(np.int32)),
                        *(pa.array(np.concatenate(column).astype(np.int32)) for column in zip(*found, strict=True)),
                    ],
                    names=["doc_id", "section", "start", "tokens", "crossing"],
                )

    return docs.mapInArrow(count, "doc_id long, section int, start int, tokens int, crossing int")


def document_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of the ``documents`` table, by the vocabulary in ``TOKENIZER_DIR``."""
    return count_section_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
