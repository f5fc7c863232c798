"""Leaked credentials in documents, with a random forest against false alarms.

Long runs of key-like characters are candidates, and so are passwords in
addresses and whatever is assigned to or follows a word such as password,
secret, token or key. Most are harmless:
checksums, commit ids, paths, placeholders, names, plain words. A forest
trained on labelled findings tells them apart by the candidate's length and
make-up, by how much of it is dictionary words, by whether it is part of a path
or of embedded data and by the words around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longdoc.llm.tables import keep
from longdoc.llm.words import text_slices

LEAST_LENGTH = 16
CONTEXT = 80
TREES = 40
# At most this many labelled findings train the forest, the first by a hash of their text.
MOST_FINDINGS = 20_000

# Words that make up placeholders and names rather than random keys.
DICTIONARY = (
    "access account admin api app archive article asset auth build change client code config configuration content "
    "data database default demo description development document dummy example file font generated goes here home "
    "image index insert internal key library local long main manager minified module name number page password path "
    "placeholder private production project public release replace report sample script secret section server service "
    "session setting snapshot source static style summary table template test text token update user value version your"
).split()
SECRET_WORDS = (
    "access api apikey auth authorization bearer client credential credentials key passcode passphrase passwd password private pwd "
    "secret signing token"
).split()
HARMLESS_WORDS = (
    "asset build checksum commit digest etag file guid hash id integrity md5 order part reference revision serial "
    "sha sha1 sha256 trace uuid version"
).split()

_FEATURES = "doc_id long, start int, length int, features array<double>"
_KEY_BYTES = np.zeros(256, dtype=bool)
_KEY_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/=_-."]] = True
_LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
_LETTER_OR_DIGIT[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
# A value in quotes or up to the next space; the bound keeps unclosed quotes from costing much.
_NAMED = re.compile(
    rb"""(?i)(?:pass(?:word|wd|phrase|code)|pwd|secret|token|key|credential)\w*+(?=[\s"'`\]:=])"""
    rb"""(?=["'`\]]*+\s{0,3}+(?:(?::=|=>|={1,3}|:|is\s|was\s)\s{0,3}+)?+"""
    rb"""(?:"([^"\n]{1,4096})"|'([^'\n]{1,4096})'|`([^`\n]{1,4096})`|([^\s"'`]\S{0,4095})))"""
)
# The password in an address such as scheme://user:password@host.
_IN_ADDRESS = re.compile(rb"""://[^\s/:@"']{0,64}:([^\s/@"']{1,4096})@""")
_KNOWN = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_WORD = re.compile(r"[a-z]+[0-9]*")


def _kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isupper() else 3


def features(found: str, before: str, after: str) -> list[float]:
    """What the forest sees of a candidate and the text to both sides of it."""
    n = len(found)
    kinds = [_kind(c) for c in found]
    spread = -sum(c / n * math.log2(c / n) for c in Counter(found).values())
    steps = [abs(ord(a) - ord(b)) for a, b in zip(found, found[1:], strict=False)]
    covered = sum(len(m[0]) for m in _KNOWN.finditer(found.lower()))
    words = _WORD.findall(before.lower().replace("_", " "))[-4:]
    following = _WORD.findall(after.lower())[:2]
    address = before.rsplit(None, 1)[-1] if before and not before[-1].isspace() else ""
    return [
        float(n),
        spread,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        sum(steps) / n,
        *(kinds.count(k) / n for k in range(4)),
        float(all(c in "0123456789abcdef" for c in found.lower())),
        covered / n,
        float("/" in found or "/" in address),
        float("." in found or "://" in address),
        float(any(w in SECRET_WORDS for w in words)),
        float(any(w.rstrip("0123456789") in HARMLESS_WORDS or w in HARMLESS_WORDS for w in words)),
        float(any(w in HARMLESS_WORDS for w in following)),
        float(before.rstrip("\"' ")[-1:] in ("=", ":")),
        float(before[-1:] in ("\"", "'")),
        float(after[:1] == "@" and "://" in address),
        float(before.endswith("base64,")),
        # Signed web tokens open with an encoded JSON object.
        float(found.startswith("eyJ") and found.count(".") == 2),
    ]


def _named_values(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, first byte, end) of values that an address holds or a word for credentials announces."""
    held = data.tobytes()
    for text, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for match in _IN_ADDRESS.finditer(held, low, high):
            yield text, *match.span(1)
        for match in _NAMED.finditer(held, low, high):
            start, end = match.span(match.lastindex)
            if match.lastindex == 4:
                end = start + len(match[4].rstrip(b".,;:)]}>\"'`"))
            if end > start:
                yield text, start, end


def _candidates(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, first byte, end) of announced values and of other long key-like runs."""
    named = sorted(set(_named_values(data, offsets)))
    yield from named
    ends_at = {end: start for _, start, end in named}
    key = _KEY_BYTES[data]
    change = np.empty(len(data) + 1, dtype=bool)
    change[0] = change[-1] = True
    np.not_equal(key[1:], key[:-1], out=change[1:-1])
    change[offsets] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    long = key[starts] & (ends - starts >= LEAST_LENGTH)
    for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        own = np.flatnonzero(_LETTER_OR_DIGIT[data[start:end]])
        # Rules of dashes hold no key; a run that ends in an announced value, like password=..., is that value.
        if len(own) and not any(ends_at.get(e, -1) >= start for e in range(start + int(own[-1]) + 1, end + 1)):
            run = data[start:end].tobytes()
            bare = run.strip(b".=-")
            start += run.index(bare)
            yield int(np.searchsorted(offsets, start, side="right")) - 1, start, start + len(bare)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            if not len(data):
                continue
            texts, places, seen = [], [], []
            for text, start, end in _candidates(data, offsets):
                low, high = max(offsets[text], start - CONTEXT), min(offsets[text + 1], end + CONTEXT)
                before, found, after = (
                    data[a:b].tobytes().decode("utf-8", "ignore") for a, b in ((low, start), (start, end), (end, high))
                )
                character = int(((data[offsets[text] : start] & 0xC0) != 0x80).sum())
                texts.append(row + text)
                places.append((character, len(found)))
                seen.append(features(found, before, after))
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(texts)),
                        *(pa.array(column, type=pa.int32()) for column in zip(*places, strict=True)),
                        pa.array(seen, type=pa.list_(pa.float64())),
                    ],
                    names=["doc_id", "start", "length", "features"],
                )


def describe_candidates(docs: DataFrame) -> DataFrame:
    """Place and features of every candidate in ``docs(doc_id, text)``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_describe, _FEATURES)


def train_forest(findings: DataFrame, seed: int = 1) -> RandomForestClassificationModel | None:
    """Learn from ``findings(text, is_secret)``, texts that hold one labelled candidate each.

    Rows without text or label teach nothing; of a text with several
    candidates, each gets the row's label. Without any candidate labelled as a
    credential there is nothing to learn: None.
    """
    labelled = findings.where("text is not null and is_secret is not null")
    labelled = labelled.orderBy(F.xxhash64("text"), "text").limit(MOST_FINDINGS)
    coded = labelled.select(F.col("is_secret").cast("long").alias("doc_id"), "text")
    rows = describe_candidates(coded).select(
        F.col("doc_id").cast("double").alias("label"), array_to_vector("features").alias("features")
    )
    rows = keep(rows, "findings")
    if rows.where("label = 1").isEmpty():
        return None
    return RandomForestClassifier(numTrees=TREES, maxDepth=8, seed=seed).fit(rows)


def find_credentials(docs: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """Candidates in ``docs(doc_id, text)`` that the forest takes for credentials.

    Returns ``doc_id``, ``start`` (character), ``length`` and ``score`` (0 to
    1, at least ``least``), never the credential itself. Null and empty texts
    hold none; repeated rows are reported each; other columns are ignored.
    Without a forest nothing is known to be a credential.
    """
    if forest is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, start int, length int, score double")
    described = describe_candidates(docs).withColumn("features", array_to_vector("features"))
    judged = forest.transform(described).withColumn("score", vector_to_array("probability")[1])
    return judged.where(F.col("score") >= least).select("doc_id", "start", "length", "score")
