"""Language identification that allows for several languages in one text.

Every word has a likelihood under each language, from the language's frequencies
of byte trigrams. A text is a mixture: expectation-maximisation estimates which
share of its words each language wrote. Growing sets of languages are fitted,
and a further language has to raise the likelihood by more than a penalty that
grows with the logarithm of the word count.

Shares only compare the languages with each other. Whether any of them fits is
told by the mean log-likelihood per letter: in an unknown language or in
gibberish it lies far below that of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from longdoc.llm.tables import read, unused
from longdoc.llm.words import text_slices

UNDETERMINED = "und"
TRIGRAM_BUCKETS = 1 << 16
MOST_LANGUAGES = 500
# A text fits a language unless its letters are less likely than those of the language's labelled
# texts by more than a factor of 4.5, five quartile distances and an allowance for the chance in short texts.
_LEAST_GAP = 1.5
_QUARTILE_DISTANCES = 5.0
_SHORT_TEXT_GAP = 8.0
_ROUNDS = 8
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_BYTE = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)
_GATHERED_LETTERS = 1 << 20


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket around every letter, where words start among them, and each text's first word."""
    letters = np.flatnonzero(_LETTER[data])
    if not len(letters):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    codes = _BYTE[data]
    before = np.concatenate(([np.uint32(32)], codes[:-1]))
    after = np.concatenate((codes[1:], [np.uint32(32)]))
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = after[edges - 1] = 32
    starts = np.flatnonzero(before[letters] == 32)
    mixed = (before << np.uint32(16) | codes << np.uint32(8) | after)[letters] * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype(np.int64), starts, np.searchsorted(letters[starts], offsets)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language over all rows of a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        names, index = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        for row, data, offsets in text_slices(pc.utf8_lower(batch.column("text"))):
            buckets, starts, first = _trigrams(data, offsets)
            bounds = np.append(starts, len(buckets))[first]
            own = np.repeat(index[row : row + len(offsets) - 1], np.diff(bounds))
            for k in np.unique(own):
                seen = np.bincount(buckets[own == k], minlength=TRIGRAM_BUCKETS)
                totals[names[k]] = totals.get(names[k], 0) + seen
    for name, seen in totals.items():
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used)), pa.array(used.astype(np.int32)), pa.array(seen[used])],
            names=["lang", "bucket", "n"],
        )


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log-likelihoods of trigrams per language from all of ``labelled(text, lang)``.

    Returns the languages in order and a table of one row per trigram bucket
    and one column per language, at most 65,536 x 500 numbers. Rows without
    text or language are ignored.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(_counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.select("lang").distinct().limit(MOST_LANGUAGES + 1).count()
    if found > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values; is it a language column?")
    seen = counts.toPandas()
    languages = sorted(seen["lang"].unique())
    table = np.full((TRIGRAM_BUCKETS, len(languages)), 0.1)
    if languages:
        table[seen["bucket"], np.searchsorted(languages, seen["lang"])] += seen["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def _word_likelihoods(buckets: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likelihood of every word under each language, relative to its best, and the logarithm of that best.

    The likelihoods have one row per language.
    """
    logs = np.empty((table.shape[1], len(starts)), dtype=np.float32)
    ends = np.append(starts[1:], len(buckets))
    word = 0
    while word < len(starts):
        stop = max(word + 1, int(np.searchsorted(ends, starts[word] + _GATHERED_LETTERS, side="right")))
        own = buckets[starts[word] : ends[stop - 1]]
        for k in range(table.shape[1]):
            logs[k, word:stop] = np.add.reduceat(table[:, k][own], starts[word:stop] - starts[word])
        word = stop
    best = logs.max(axis=0)
    return np.exp(logs - best), best


def _fit(likelihoods: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Refine the language shares of texts of ``sizes`` words; returns them and the log-likelihoods."""
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    for _ in range(_ROUNDS):
        weighted = likelihoods * np.repeat(shares, sizes, axis=1)
        weighted /= np.maximum(weighted.sum(axis=0), np.float32(1e-30))
        shares = np.add.reduceat(weighted, starts, axis=1) / sizes.astype(np.float32)
    fitted = np.log(np.maximum((likelihoods * np.repeat(shares, sizes, axis=1)).sum(axis=0), np.float32(1e-30)))
    return shares, np.add.reduceat(fitted.astype(np.float64), starts)


def _shares(likelihoods: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language shares (one row per language) of each text under the set of languages that the penalty favours."""
    sizes = np.diff(first)
    n_languages = len(likelihoods)
    out = np.zeros((n_languages, len(sizes)), dtype=np.float32)
    texts = np.flatnonzero(sizes)
    if not len(texts):
        return out
    sizes = sizes[texts]
    everything, most = _fit(likelihoods, sizes, np.full((n_languages, len(texts)), 1 / n_languages, dtype=np.float32))
    place = np.argsort(np.argsort(-everything, axis=0, kind="stable"), axis=0, kind="stable")
    best = np.full(len(texts), -np.inf)
    for k in range(1, n_languages + 1):
        penalty = (k - 1) * (1 + np.log(sizes))
        # All languages together fit best; where even that gain is below the penalty, larger sets can't win.
        open_ = np.flatnonzero(most + 1e-3 * sizes - penalty > best)
        if not len(open_):
            break
        words = np.repeat(np.isin(np.arange(len(texts)), open_), sizes)
        allowed = np.where(place[:, open_] < k, everything[:, open_] + np.float32(1e-3), np.float32(0))
        allowed /= allowed.sum(axis=0)
        if k == 1:
            chosen = np.repeat(allowed.argmax(axis=0), sizes[open_])
            fitted = np.log(np.maximum(likelihoods[chosen, np.arange(len(chosen))], np.float32(1e-30)))
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            shares, fit = allowed, np.add.reduceat(fitted.astype(np.float64), starts)
        else:
            shares, fit = _fit(likelihoods[:, words], sizes[open_], allowed)
        better = fit - penalty[open_] > best[open_]
        out[:, texts[open_[better]]] = shares[:, better]
        best[open_[better]] = (fit - penalty[open_])[better]
    return out


def _letter_fit(likelihoods: np.ndarray, best: np.ndarray, first: np.ndarray, shares: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Mean log-likelihood per letter of each text under its mixture; 0 for a text without letters."""
    mixed = (likelihoods * np.repeat(shares, np.diff(first), axis=1)).sum(axis=0)
    sums = np.concatenate(([0.0], np.cumsum(np.log(np.maximum(mixed, np.float32(1e-30))) + best, dtype=np.float64)))
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(letters, 1)


def with_language(
    docs: DataFrame,
    languages: list[str],
    table: np.ndarray,
    name: str = "lang_pred",
    share: str = "score",
    fit: str | None = None,
    letters: str | None = None,
) -> DataFrame:
    """Add the main language of each ``text`` and its share of the words (0 to 1).

    A text that is null or has no letter gets ``und`` and 0, as does every text
    if no language was learned. Ties go to the first language in order. On
    request, ``fit`` names a column for the mean log-likelihood per letter and
    ``letters`` one for their number. All other columns pass through; columns
    of the new names are replaced.
    """
    new = [(name, StringType()), (share, DoubleType()), (fit, DoubleType()), (letters, LongType())]
    added = [StructField(n, kind) for n, kind in new if n]
    new_names = {f.name for f in added}
    model = docs.sparkSession.sparkContext.broadcast((languages, table))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = model.value
        names = np.array([*languages, UNDETERMINED], dtype=object)
        slice_bytes = max(1 << 16, (1 << 23) // (len(languages) + 1))
        for batch in batches:
            column = batch.column("text")
            known = pc.match_substring_regex(column, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            choice = np.full(len(batch), len(languages))
            score = np.zeros(len(batch))
            fits = np.zeros(len(batch))
            lengths = np.zeros(len(batch), dtype=np.int64)
            if languages:
                for row, data, offsets in text_slices(pc.utf8_lower(column), slice_bytes):
                    buckets, starts, first = _trigrams(data, offsets)
                    likelihoods, best = _word_likelihoods(buckets, starts, table)
                    shares = _shares(likelihoods, first)
                    own = slice(row, row + len(offsets) - 1)
                    lengths[own] = np.diff(np.append(starts, len(buckets))[first])
                    if fit:
                        fits[own] = _letter_fit(likelihoods, best, first, shares, lengths[own])
                    choice[own] = np.where(known[own], shares.argmax(axis=0), len(languages))
                    score[own] = np.where(known[own], np.minimum(shares.max(axis=0), 1), 0)
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in new_names]
            found = [(name, pa.array(names[choice], type=pa.string())), (share, pa.array(score))]
            found += [(n, pa.array(values)) for n, values in ((fit, fits), (letters, lengths)) if n]
            yield pa.RecordBatch.from_arrays([c for _, c in kept + found], names=[n for n, _ in kept + found])

    fields = [f for f in docs.schema.fields if f.name not in new_names]
    return docs.mapInArrow(predict, StructType(fields + added))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def least_fits(labelled: DataFrame, languages: list[str], table: np.ndarray) -> dict[str, float]:
    """Lowest mean log-likelihood per letter that a long text in each language may have.

    Learned from ``labelled(text, lang)``, texts that didn't teach the
    ``table``, as those fit it too well. Medians and quartiles keep mislabelled
    texts from mattering. A language without such texts has no limit.
    """
    texts = labelled.where("text is not null and lang is not null").select("text", "lang")
    judged = with_language(texts, languages, table, "_language", "_share", "_fit").where(F.col("_language") != UNDETERMINED)
    quartiles = judged.groupBy("lang").agg(F.percentile_approx("_fit", [0.25, 0.5, 0.75], 1000).alias("q")).collect()
    return {r["lang"]: r["q"][1] - _LEAST_GAP - _QUARTILE_DISTANCES * (r["q"][2] - r["q"][0]) for r in quartiles}


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents written mainly in a language that the labelled ones teach.

    Texts without letters go, and so do those in which no language wrote a
    third of the words and those that fit their main language far worse than
    labelled texts do: other languages and gibberish. Texts of a few words
    have to fit less well, as little can be told from them. Without any
    labelled document nothing can be told and all texts with letters stay.
    """
    held_out = is_held_out(F.col("doc_id"))
    languages, table = learn_languages(docs.where(~held_out))
    if not languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    main, share, fit, letters = (unused(docs, name) for name in ("_language", "_share", "_fit", "_letters"))
    least = F.lit(None).cast("double")
    limits = least_fits(docs.where(held_out), languages, table)
    if limits:
        least = F.create_map(*(F.lit(x) for pair in sorted(limits.items()) for x in pair))[F.col(main)]
    judged = with_language(docs, languages, table, main, share, fit, letters)
    fits = F.col(fit) >= least - _SHORT_TEXT_GAP / F.sqrt(letters)
    known = (F.col(main) != UNDETERMINED) & (F.col(share) >= 1 / 3) & F.coalesce(fits, F.lit(True))
    return judged.where(known).select(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from four fifths of them."""
    docs = read(spark, root, "documents")
    languages, table = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    texts = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return with_language(texts, languages, table).select("doc_id", "held_out", "lang_pred", "score")
