"""Text cleaning expressions, as Spark SQL text.

Cleaning is written as SQL expression text and applied with
``selectExpr``: the whole rule set reaches the JVM in a few calls instead
of one call per expression node, and Spark parses and optimizes it as one
projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardstar.schema import NULL_TOKENS

# Unicode white space: tab, line breaks, the information separators, next
# line, and every space, line and paragraph separator character (which
# includes the no-break spaces).
WHITESPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
OUTER_WHITESPACE = rf"^{WHITESPACE}+|{WHITESPACE}+$"
OUTER_QUOTES = r'^"+|"+$'


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_regex(pattern: str) -> str:
    """A raw Spark SQL literal, so regex escapes reach Java unchanged."""
    quote = "'" if "'" not in pattern else '"'
    return f"r{quote}{pattern}{quote}"


_TOKENS = ", ".join(sql_string(t) for t in NULL_TOKENS)

# The code points of WHITESPACE one by one (tab to carriage return, the
# information separators, space, next line, no-break space, ogham space,
# the typographic spaces, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic spaces), for a hash lookup on the
# first and last character before any regex runs.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_WS_SET = ", ".join(f"'\\u{c:04x}'" for c in WHITESPACE_CODE_POINTS)


def strip_sql(x: str) -> str:
    """Remove outer Unicode white space; inner runs and case are kept.

    Most values have none, so the regex runs only when the first or last
    character is white space.
    """
    return (
        f"CASE WHEN substring({x}, 1, 1) IN ({_WS_SET}) OR substring({x}, -1, 1) IN ({_WS_SET}) "
        f"THEN regexp_replace({x}, {sql_regex(OUTER_WHITESPACE)}, '') ELSE {x} END"
    )


def null_if_token_sql(x: str) -> str:
    """NULL when the whole untrimmed value is a missing-value marker."""
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def strip_quotes_sql(x: str) -> str:
    """Remove every leading and trailing double quote, and nothing else."""
    return f"regexp_replace({x}, {sql_regex(OUTER_QUOTES)}, '')"


def strip_text(column: str) -> Column:
    return F.expr(strip_sql(column))


def null_if_token(column: str) -> Column:
    return F.expr(null_if_token_sql(column))
