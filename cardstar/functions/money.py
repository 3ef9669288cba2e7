"""Exact money aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardstar.schema import TOTAL


def debit(amount: Column) -> Column:
    return F.when(amount > 0, amount).otherwise(F.lit(0))


def credit(amount: Column) -> Column:
    return F.when(amount < 0, amount).otherwise(F.lit(0))


def total(amount: Column) -> Column:
    """Exact sum as decimal(22,2)."""
    return F.sum(amount).cast(TOTAL)


def debit_total(amount: Column) -> Column:
    """Sum of positive amounts; 0 when there are none."""
    return F.coalesce(F.sum(debit(amount)), F.lit(0)).cast(TOTAL)


def credit_total(amount: Column) -> Column:
    """Sum of negative amounts; 0 when there are none."""
    return F.coalesce(F.sum(credit(amount)), F.lit(0)).cast(TOTAL)


def exact_mean(amount: Column, places: int = 2, dtype=TOTAL) -> Column:
    """Exact sum over count, rounded half away from zero once.

    ``avg`` on decimals keeps a few extra places and rounding that again
    can move a cent, so the quotient is taken from the exact sum.
    """
    return F.round(F.try_divide(F.sum(amount), F.count(amount)), places).cast(dtype)
