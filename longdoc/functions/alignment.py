"""Comparing summaries with the text they sum up, word by word."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# UDF bodies of this module travel by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _words(sentence: str) -> list[str]:
    return sentence.replace("<S>", "").replace("</S>", "").lower().split()


def common_length(places: dict[str, int], n: int, words: list[str]) -> int:
    """Length of the longest common subsequence of two word sequences.

    The first, of ``n`` words, is given by the places of each word as bits, so
    every word of the second takes a few operations on whole numbers.
    """
    full = (1 << n) - 1
    left = full
    for word in words:
        at = places.get(word, 0) & left
        if at:
            left = (left + at | left - at) & full
    return n - left.bit_count()


def best_sections(sections, sentences) -> list[int | None]:
    """For each sentence, the first section with the sentence most like it, or None.

    Likeness is the length of the longest common subsequence of words over
    the number of words of both.
    """
    split = [[_words(s) for s in section if s is not None] if section is not None else [] for section in sections]
    out = []
    for sentence in sentences:
        words = _words(sentence) if sentence is not None else []
        places: dict[str, int] = {}
        for i, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << i
        best, found = 0.0, None
        for number, section in enumerate(split):
            for other in section:
                # No pair can be more alike than this, whatever the order of the words.
                if other and min(len(words), len(other)) / (len(words) + len(other)) > best:
                    like = common_length(places, len(words), other) / (len(words) + len(other))
                    if like > best:
                        best, found = like, number
        out.append(found)
    return out


def _best_sections(sections: pd.Series, sentences: pd.Series) -> pd.Series:
    none: list = []
    pairs = zip(sections, sentences)
    return pd.Series([best_sections(none if a is None else a, none if b is None else b) for a, b in pairs], dtype=object)


def section_of_sentences(sections: Column | str, sentences: Column | str) -> Column:
    """The place of the best matching section for every sentence of a list."""
    return F.pandas_udf(_best_sections, "array<int>").asNondeterministic()(sections, sentences)


def count_new(summary: list[str], text: list[str], longest: int) -> list[dict[str, int]]:
    """For one to ``longest`` successive words: how many such sequences a summary has, and how many the text lacks."""
    out = []
    for n in range(1, longest + 1):
        known = set(zip(*(text[i:] for i in range(n))))
        own = list(zip(*(summary[i:] for i in range(n))))
        out.append({"n": n, "sequences": len(own), "new": sum(s not in known for s in own)})
    return out


def new_sequences(summary: Column, text: Column, longest: int) -> Column:
    """``count_new`` for a column of summaries and one of texts, as an array of structs."""

    def count(summaries: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([count_new(a.lower().split(), b.lower().split(), longest) for a, b in zip(summaries, texts)], dtype=object)

    kind = "array<struct<n:int,sequences:int,new:int>>"
    return F.pandas_udf(count, kind).asNondeterministic()(summary, text)
