"""Document fingerprints that tell how much two texts share, however unequal they are.

A text's shingles are hashed, and every hash below a fixed threshold is retained:
one in sixteen, whatever the text. The same shingle is so retained in all texts or
in none, and the retained ones are a fair sample of what two texts share, be it a
note or a book. Fingerprints of parts can be merged into that of the whole.

One in sixteen is too few for short texts, so at least the 64 smallest hashes are
retained. A fingerprint thus holds all of its text's hashes up to some limit, and
two are compared up to the lower limit of both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from longdoc.llm.words import BETWEEN_SPACES, distinct_per_text, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
RETAINED_SHARE = 1 / 16
LEAST_RETAINED = 64
# Hashes are whole numbers below this.
_HASHES = 1 << 48
_THRESHOLD = int(_HASHES * RETAINED_SHARE)


def _sketch(column: pa.Array) -> pa.Array:
    hashes, lengths = [np.zeros(0, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    for _, data, offsets in text_slices(column):
        words, _, first = word_hashes(data, offsets, BETWEEN_SPACES)
        values, bounds = shingle_hashes(words, first, SHINGLE_WORDS)
        values, bounds = distinct_per_text(values >> np.uint64(16), bounds)
        place = np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))
        retained = (values < _THRESHOLD) | (place < LEAST_RETAINED)
        hashes.append(values[retained].astype(np.int64))
        lengths.append(np.diff(np.append(0, np.cumsum(retained))[bounds]))
    ends = np.cumsum(np.concatenate(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(hashes)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: retained hashes of its distinct five-word shingles, ascending.

    Words lie between ASCII white space, with A-Z lower-cased. A text of one to
    four words has one shingle, the whole of it. A null or blank text has an
    empty fingerprint. Equal texts have equal ones.
    """
    return F.arrow_udf(_sketch, "array<long>")(text)


def _limit(print_: Column) -> Column:
    """The hash up to which a fingerprint holds all that its text has."""
    last = F.coalesce(F.get(print_, F.size(print_) - 1), F.lit(0))
    return F.when(F.size(print_) < LEAST_RETAINED, F.lit(_HASHES)).otherwise(F.greatest(last, F.lit(_THRESHOLD)))


def _up_to(hashes: Column, limit: Column) -> Column:
    return F.filter(hashes, lambda h: h <= limit)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together, from theirs alone."""
    return F.array_sort(_up_to(F.array_union(a, b), F.least(_limit(a), _limit(b))))


def _counts(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Comparable hashes of a, of b, and of both."""
    limit = F.least(_limit(a), _limit(b))
    return tuple(F.size(_up_to(h, limit)) for h in (a, b, F.array_intersect(a, b)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of two texts' shingles that both have, 0 to 1; equal fingerprints have 1."""
    own, other, shared = _counts(a, b)
    return F.when(a == b, F.lit(1.0)).otherwise(shared / F.greatest(own + other - shared, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of a's text that b's has too, 0 to 1.

    Null where nothing tells: a blank text, or one so much shorter that no hash
    of it lies below the other's limit.
    """
    own, _, shared = _counts(a, b)
    return F.when(own > 0, shared / own)


def as_string(print_: Column) -> Column:
    """A fingerprint as text: twelve hexadecimal digits per hash."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.lower(F.hex(h)), 12, "0")), "")
