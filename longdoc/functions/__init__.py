"""Column expressions: text joining, heading cleaning and token counters."""

from longdoc.functions.headings import (
    KEYWORD_CLASSES,
    KEYWORDS,
    PUNCT,
    WHITESPACE_CLASS,
    blank_heading_punctuation,
    has_known_heading,
    heading_words,
    keyword_class,
    normalise_heading,
    strip_heading_markers,
)
from longdoc.functions.text import as_text, join_sentences, strip_sentence_tags, word_count
from longdoc.functions.tokens import (
    default_counters,
    led_counter,
    pegasus_x_counter,
    report_counters,
    regex_counter,
    sentencepiece_counter,
    tokenizer_counter,
)

__all__ = [
    "KEYWORDS",
    "KEYWORD_CLASSES",
    "PUNCT",
    "WHITESPACE_CLASS",
    "as_text",
    "blank_heading_punctuation",
    "default_counters",
    "led_counter",
    "pegasus_x_counter",
    "report_counters",
    "has_known_heading",
    "heading_words",
    "join_sentences",
    "keyword_class",
    "normalise_heading",
    "regex_counter",
    "sentencepiece_counter",
    "strip_heading_markers",
    "strip_sentence_tags",
    "tokenizer_counter",
    "word_count",
]
