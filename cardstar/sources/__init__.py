"""Readers and writers: landing zone, statement CSV files, stored warehouse."""

from cardstar.sources.landing import (
    InvalidHeaderError,
    NoStatementsError,
    current_deliveries,
    current_lines,
    header_layout_sql,
    statement_scan,
    unique_deliveries,
)
from cardstar.sources.warehouse import Warehouse, read_table, read_warehouse, write_warehouse

__all__ = [
    "InvalidHeaderError",
    "NoStatementsError",
    "Warehouse",
    "current_deliveries",
    "current_lines",
    "header_layout_sql",
    "read_table",
    "read_warehouse",
    "statement_scan",
    "unique_deliveries",
    "write_warehouse",
]
