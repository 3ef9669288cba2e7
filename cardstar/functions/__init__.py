"""Column expressions shared by the operators."""

from cardstar.functions.calendar import calendar_sql, month_index, month_start
from cardstar.functions.money import credit, credit_total, debit, debit_total, exact_mean, total
from cardstar.functions.parse import (
    amount_sql,
    day_first_date_sql,
    installment_part_sql,
    installment_text_sql,
    unparsable_amount_sql,
)
from cardstar.functions.text import (
    null_if_token_sql,
    sql_regex,
    sql_string,
    strip_quotes_sql,
    strip_sql,
)

__all__ = [
    "amount_sql",
    "calendar_sql",
    "credit",
    "credit_total",
    "day_first_date_sql",
    "debit",
    "debit_total",
    "exact_mean",
    "installment_part_sql",
    "installment_text_sql",
    "month_index",
    "month_start",
    "null_if_token_sql",
    "sql_regex",
    "sql_string",
    "strip_quotes_sql",
    "strip_sql",
    "total",
    "unparsable_amount_sql",
]
