"""Typed parsing of statement fields, exact and null-safe, as Spark SQL text."""

from __future__ import annotations

from pyspark.sql import types as T

from cardstar.functions.text import sql_regex, sql_string
from cardstar.schema import DEFAULT_INSTALLMENT

DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INSTALLMENT_TEXT = r"^([0-9]+)/([0-9]+)$"

# Wide enough to hold any amount that fits the warehouse exactly, with
# enough fraction digits that rounding to cents happens once.
_WIDE_DECIMAL = "DECIMAL(38,18)"


def day_first_date_sql(x: str) -> str:
    """DD/MM/YYYY with one- or two-digit day and month; invalid gives NULL."""
    return f"CASE WHEN {x} RLIKE {sql_regex(DATE_TEXT)} THEN try_to_date({x}, 'd/M/yyyy') END"


def _is_number(x: str) -> str:
    return f"translate({x}, ',', '.') RLIKE {sql_regex(NUMBER_TEXT)}"


def amount_sql(x: str, dtype: T.DecimalType, field: str) -> str:
    """Read trimmed amount text as an exact decimal of ``dtype``.

    NULL, empty, ``-`` and unparsable text give 0; a decimal comma is read
    as a point; values are rounded half away from zero.  A value that does
    not fit ``dtype`` stops the job instead of turning into a silent 0.
    """
    p, s = dtype.precision, dtype.scale
    wide = f"try_cast(translate({x}, ',', '.') AS {_WIDE_DECIMAL})"
    rounded = f"round({wide}, {s})"
    message = sql_string(f"{field} does not fit decimal({p},{s}): ")
    return (
        f"CAST(CASE WHEN {x} IS NULL OR {x} IN ('', '-') OR NOT ({_is_number(x)}) THEN 0 "
        f"WHEN {wide} IS NULL OR abs({rounded}) >= CAST({10 ** (p - s)} AS DECIMAL(38,0)) "
        f"THEN raise_error(concat({message}, {x})) "
        f"ELSE {rounded} END AS DECIMAL({p},{s}))"
    )


def unparsable_amount_sql(x: str) -> str:
    """True when present, non-empty, not ``-`` text is not a number."""
    return f"({x} IS NOT NULL AND {x} NOT IN ('', '-') AND NOT ({_is_number(x)}))"


def installment_text_sql(x: str) -> str:
    """Instalment text; a missing value means a single payment."""
    return f"coalesce({x}, {sql_string(DEFAULT_INSTALLMENT)})"


def installment_part_sql(text: str, group: int) -> str:
    """Number (group 1) or plan length (group 2) of instalment text.

    ``única`` in any case is (1, 1); ``x/y`` in ASCII digits is (x, y) with
    no range check; anything else is NULL.  A number beyond the int range
    is NULL.
    """
    pattern = sql_regex(INSTALLMENT_TEXT)
    return (
        f"CASE WHEN lower({text}) = 'única' THEN 1 "
        f"WHEN {text} RLIKE {pattern} THEN try_cast(regexp_extract({text}, {pattern}, {group}) AS INT) END"
    )
