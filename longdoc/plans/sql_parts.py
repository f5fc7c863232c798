"""Shared pieces of the reference SQL used to check the jobs in DuckDB.

Each job module keeps, beside its code, a SQL statement over views named
after the tables (``papers``, ``counted_papers``, ...) that states what the
job returns. These fragments spell the heading rules in DuckDB's dialect.
"""

from __future__ import annotations

from longdoc.functions.headings import KEYWORD_CLASSES, PUNCT, WHITESPACE_CLASS

PUNCT_SQL = PUNCT.replace("'", "''")
BLANKS_SQL = " " * len(PUNCT)
WS_RUN_SQL = WHITESPACE_CLASS + "+"


def blank_sql(h: str) -> str:
    return f"translate({h}, '{PUNCT_SQL}', '{BLANKS_SQL}')"


def words_sql(h: str) -> str:
    return f"list_filter(string_split_regex(lower({h}), '{WS_RUN_SQL}'), lambda x: x <> '')"


KEYWORDS_VALUES_SQL = "(VALUES " + ", ".join(f"('{w}', '{c}')" for w, c in KEYWORD_CLASSES.items()) + ") kw(word, keyword_class)"

KEYWORD_LIST_SQL = "[" + ", ".join(f"'{w}'" for w in KEYWORD_CLASSES) + "]"


def known_sql(list_col: str) -> str:
    """DuckDB: some heading of the list has a keyword word (headings as given)."""
    return (
        f"coalesce(len(list_filter({list_col}, lambda h: h IS NOT NULL AND "
        f"len(list_intersect({words_sql('h')}, {KEYWORD_LIST_SQL})) > 0)) > 0, false)"
    )


def within_sql(cap: int) -> str:
    return f"coalesce(LEDtextT <= {cap} AND PXtextT <= {cap}, false)"


def position_sql(seed: int = 42, partition: str = "") -> str:
    over = f"PARTITION BY {partition} " if partition else ""
    return f"CAST(rank() OVER ({over}ORDER BY md5('{seed}:' || article_id), article_id) AS BIGINT)"
