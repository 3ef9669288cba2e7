"""Cleaning, staging and the new load's star schema, against their SQL statements."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck_rows, rows_of

from cardstar import jobs
from cardstar.operators import cleaning_sql

CASES = [
    "statement_csv_scan",
    "source_file_lineage",
    "null_tokens",
    "trim_text",
    "parse_purchase_date",
    "reject_invalid_dates",
    "calendar_parts",
    "calendar_names",
    "clean_holder",
    "clean_card",
    "clean_category",
    "clean_merchant",
    "parse_amounts",
    "default_installment",
    "parse_installment",
    "clean_statements",
    "line_quality_flags",
    "dim_date",
    "dim_card",
    "dim_category",
    "dim_merchant",
    "fact_transactions",
    "resolve_foreign_keys",
    "unresolved_key_counts",
    "drop_unresolved",
]


@pytest.mark.parametrize("name", CASES)
def test_cleaning_matches_sql(spark, mid_root, name):
    sql = getattr(cleaning_sql, f"{name.upper()}_SQL")
    actual = rows_of(getattr(jobs, name)(spark, mid_root))
    expected = duck_rows(sql, mid_root)
    assert_same(actual, expected)
