"""Section-heading expressions.

Two different cleaners exist. ``blank_heading_punctuation`` is what the
token-counting job applies before the known-heading test, and the heading test
relies on it: ``Conclusions.`` only matches once the full stop is a space.
``strip_heading_markers`` removes LaTeX section markers from raw headings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 16 punctuation characters replaced by a space in headings.
PUNCT = '.,;:!?*&()[]{}|"'

# The 29 characters on which Python's str.split() breaks: Unicode white space
# plus the four information separators U+001C-U+001F. Java's \s is narrower.
WHITESPACE_CLASS = (
    "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# LaTeX section markers removed from headings, applied in this order, then '*'.
SECTION_MARKER_PATTERNS = ("\\[sec\\p{Nd}*\\]", "\\[sec:level\\p{Nd}*\\]")

# Section keywords and their classes: i introduction, l literature,
# m methods, r results, c conclusion, d limitations.
KEYWORD_CLASSES = {
    "introduction": "i",
    "case": "i",
    "purpose": "i",
    "objective": "i",
    "objectives": "i",
    "aim": "i",
    "summary": "i",
    "findings": "l",
    "background": "i",
    "background/aims": "i",
    "literature": "l",
    "studies": "l",
    "related": "l",
    "methods": "m",
    "method": "m",
    "techniques": "m",
    "methodology": "m",
    "results": "r",
    "result": "r",
    "experiment": "r",
    "experiments": "r",
    "experimental": "r",
    "discussion": "c",
    "limitations": "d",
    "conclusion": "c",
    "conclusions": "c",
    "concluding": "c",
}

KEYWORDS = tuple(KEYWORD_CLASSES)

CLASS_ORDER = ("i", "l", "m", "r", "c", "d")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keyword_array(keywords=KEYWORDS) -> Column:
    return F.array(*[F.lit(k) for k in keywords])


def _keyword_map(classes=None) -> Column:
    classes = KEYWORD_CLASSES if classes is None else classes
    pairs = []
    for word, cls in classes.items():
        pairs += [F.lit(word), F.lit(cls)]
    return F.create_map(*pairs)


def blank_one_heading(h: Column) -> Column:
    """Replace each of the 16 punctuation characters with one space."""
    return F.translate(h, PUNCT, " " * len(PUNCT))


def blank_heading_punctuation(col: Column | str) -> Column:
    """Blank punctuation in every heading; length, order and nulls are kept."""
    return F.transform(_col(col), blank_one_heading)


def strip_one_heading(h: Column) -> Column:
    for pattern in SECTION_MARKER_PATTERNS:
        h = F.regexp_replace(h, pattern, "")
    return F.replace(h, F.lit("*"), F.lit(""))


def strip_heading_markers(col: Column | str) -> Column:
    """Delete ``[sec<digits>]``, then ``[sec:level<digits>]``, then ``*``.

    Three ordered passes over every heading; case matters and nothing is
    trimmed. Null lists and null headings stay null.
    """
    return F.transform(_col(col), strip_one_heading)


def heading_words(h: Column | str) -> Column:
    """Lower-case a heading and split it on runs of white space, no empty words."""
    return F.array_remove(F.split(F.lower(_col(h)), WHITESPACE_CLASS + "+"), "")


def normalise_heading(h: Column | str) -> Column:
    """Blank, lower-case, collapse white space to one space and trim."""
    return F.array_join(heading_words(blank_one_heading(_col(h))), " ")


def keyword_class(word: Column | str, classes=None) -> Column:
    """Class letter of a keyword, or null for any other word."""
    return F.try_element_at(_keyword_map(classes), _col(word))


def has_known_heading(col: Column | str, keywords=KEYWORDS) -> Column:
    """True when some heading has a word equal to a keyword.

    Headings are used as given; null or empty lists, null headings and empty
    headings never match, so the result is never null.
    """
    kw = _keyword_array(keywords)
    hit = F.exists(
        _col(col),
        lambda h: F.coalesce(F.arrays_overlap(heading_words(h), kw), F.lit(False)),
    )
    return F.coalesce(hit, F.lit(False))
