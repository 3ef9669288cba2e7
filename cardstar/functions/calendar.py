"""Calendar attributes of a purchase date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardstar.functions.text import sql_string
from cardstar.schema import MONTH_NAMES, WEEKDAY_NAMES


def calendar_sql(d: str) -> dict[str, str]:
    """Day, month, quarter, year, weekday (Monday 0 ... Sunday 6) and Portuguese names."""
    weekdays = ", ".join(sql_string(n) for n in WEEKDAY_NAMES)
    months = ", ".join(sql_string(n) for n in MONTH_NAMES)
    return {
        "dia": f"dayofmonth({d})",
        "mes": f"month({d})",
        "trimestre": f"quarter({d})",
        "ano": f"year({d})",
        "dia_semana": f"weekday({d})",
        "nome_dia": f"get(array({weekdays}), weekday({d}))",
        "nome_mes": f"get(array({months}), month({d}) - 1)",
    }


def month_start(year: Column, month: Column) -> Column:
    """First day of a calendar month."""
    return F.make_date(year, month, F.lit(1))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by 1."""
    return year * 12 + month - 1
