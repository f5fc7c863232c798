"""Sentence-list to text expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longdoc.functions.headings import WHITESPACE_CLASS

# The sentence tags of the summarization corpus; only the upper-case forms are tags.
SENTENCE_TAG_PATTERN = "</?S>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_sentences(col: Column | str) -> Column:
    """Join a sentence list with single spaces.

    Null elements are skipped, empty strings keep their separators and a null
    list gives ``""`` (``array_join`` would give null).
    """
    return F.concat_ws(" ", _col(col))


def strip_sentence_tags(col: Column | str) -> Column:
    """Join a sentence list, then delete every ``<S>`` and ``</S>``.

    Case-sensitive; spaces are neither trimmed nor collapsed.
    """
    return F.regexp_replace(join_sentences(col), SENTENCE_TAG_PATTERN, "")


def as_text(df: DataFrame, name: str) -> Column:
    """Text of a column that holds either a sentence list or a string.

    A list is joined and loses its sentence tags; a string is measured as it
    is, tags included, and a null string becomes ``""``.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.ArrayType):
        return strip_sentence_tags(F.col(name))
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def json_field_text(line: Column | str, name: str) -> Column:
    """Text of one field of a JSON line that holds either a sentence list or a string.

    Measured as in ``as_text``, but decided for every line by itself.
    """
    quoted = "`" + name.replace("`", "``") + "`"
    sentences = F.from_json(_col(line), f"{quoted} array<string>").getField(name)
    string = F.from_json(_col(line), f"{quoted} string").getField(name)
    return F.when(sentences.isNotNull(), strip_sentence_tags(sentences)).otherwise(F.coalesce(string, F.lit("")))


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters in a string."""
    return F.regexp_count(_col(text), F.lit("[^" + WHITESPACE_CLASS[1:-1] + "]+"))
