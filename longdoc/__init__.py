"""Spark jobs that prepare long-document summarization datasets.

Read paper corpora, clean headings, count tokens, keep the longest papers that
fit a token budget and have a recognisable section, split them reproducibly
into exact train / val / test sizes, flatten them to article and abstract
pairs and report token-length statistics.
"""

__version__ = "0.1.0"
