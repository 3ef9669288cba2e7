"""Inventory of the text formats in the raw statement fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstar.functions.text import WHITESPACE, sql_regex
from cardstar.schema import RAW_COLUMNS

#: Pattern and what stands for each match, in this order: digits, runs of letters and combining marks, runs of white space.
SHAPES = [("[0-9]", "9"), (r"[\p{L}\p{M}]+", "A"), (f"{WHITESPACE}+", " ")]


def format_sql(x: str) -> str:
    """The format of a text; NULL has the format 'NULL'."""
    for pattern, sign in SHAPES:
        x = f"regexp_replace({x}, {sql_regex(pattern)}, '{sign}')"
    return f"coalesce({x}, 'NULL')"


def field_formats(scan: DataFrame) -> DataFrame:
    """Every format of each raw field: its lines, its files, its first statement and an example as stored.

    Lines of a delivery are counted together first, so a format that fills whole
    files crosses the second shuffle once for each file.
    """
    fields = ", ".join(f"'{c}', {c}" for c in RAW_COLUMNS)
    values = scan.selectExpr("id_entrega", "data_fatura", f"stack({len(RAW_COLUMNS)}, {fields}) AS (coluna, valor)")
    shaped = values.selectExpr("id_entrega", "data_fatura", "coluna", f"{format_sql('valor')} AS formato", "valor")
    by_file = shaped.groupBy("coluna", "formato", "id_entrega").agg(
        F.count(F.lit(1)).alias("n"), F.min("data_fatura").alias("fatura"), F.min("valor").alias("valor")
    )
    return by_file.groupBy("coluna", "formato").agg(
        F.sum("n").alias("qtd_linhas"),
        F.count(F.lit(1)).alias("qtd_arquivos"),
        F.min("fatura").alias("primeira_fatura"),
        F.min("valor").alias("exemplo"),
    )
