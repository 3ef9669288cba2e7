"""Cleaning of raw statement lines into the typed staging table.

Every rule is a column expression over the scanned lines, so the whole
cleaning is one narrow projection that Spark fuses into a single
code-generated stage; the per-step functions only choose which columns
to show.  Order of the rules: null tokens first, then trimming, then each
field's defaults and parsing.  The rules are Spark SQL text applied with
``selectExpr`` (see ``cardstar.functions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstar.functions import (
    amount_sql,
    calendar_sql,
    day_first_date_sql,
    installment_part_sql,
    installment_text_sql,
    null_if_token_sql,
    sql_string,
    strip_quotes_sql,
    strip_sql,
    unparsable_amount_sql,
)
from cardstar.schema import (
    AMOUNT,
    DEFAULT_CARD,
    DEFAULT_CATEGORY,
    DEFAULT_HOLDER,
    DEFAULT_MERCHANT,
    RATE,
    RAW_COLUMNS,
)

KEY = ["id_entrega", "linha"]

STAGING_COLUMNS = [
    "id_entrega",
    "linha",
    "arquivo_origem",
    "data_compra",
    "dia",
    "mes",
    "trimestre",
    "ano",
    "dia_semana",
    "nome_dia",
    "nome_mes",
    "nome_titular",
    "final_cartao",
    "nome_categoria",
    "nome_estabelecimento",
    "valor_brl",
    "valor_usd",
    "cotacao",
    "parcela_texto",
    "num_parcela",
    "total_parcelas",
]

# Columns of the delivery that travel with each line.
LINE_CONTEXT = ["caminho", "nome_arquivo", "conta", "data_fatura"]

# Reasons a line goes to the quarantine list, in reporting order.
FLAG_RULES = [
    "data_invalida",
    "titular_ausente",
    "cartao_ausente",
    "categoria_ausente",
    "estabelecimento_ausente",
    "valor_invalido",
    "parcela_invalida",
]


def _context(scan: DataFrame) -> list[str]:
    return [f"`{c}`" for c in scan.columns if c not in RAW_COLUMNS]


def with_null_tokens(scan: DataFrame) -> DataFrame:
    """Raw fields with missing-value markers turned into NULL."""
    return scan.selectExpr(
        *_context(scan), *[f"{null_if_token_sql(c)} AS {c}" for c in RAW_COLUMNS]
    )


def with_trimmed_text(scan: DataFrame, keep_raw_date: bool = False) -> DataFrame:
    """Raw fields after null tokens, with outer white space removed."""
    raw_date = ["data_de_compra AS _data_bruta"] if keep_raw_date else []
    return scan.selectExpr(
        *_context(scan),
        *raw_date,
        *[f"{strip_sql(null_if_token_sql(c))} AS {c}" for c in RAW_COLUMNS],
    )


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ('', '-'))"


def clean_lines(scan: DataFrame) -> DataFrame:
    """Every scanned line, cleaned and typed, including those with invalid dates.

    Keeps the scan's identifying columns (``caminho``, ``nome_arquivo`` and
    any manifest columns carried along), adds ``arquivo_origem`` and the
    raw date text ``_data_bruta``, and boolean ``_*`` inputs of the flags.
    """
    trimmed = with_trimmed_text(scan, keep_raw_date=True)
    context = [c for c in trimmed.columns if c not in RAW_COLUMNS]
    lineage = ["nome_arquivo AS arquivo_origem"] if "nome_arquivo" in trimmed.columns else []
    cleaned = trimmed.selectExpr(
        *[f"`{c}`" for c in context],
        *lineage,
        f"{day_first_date_sql('data_de_compra')} AS data_compra",
        f"coalesce(nome_no_cartao, {sql_string(DEFAULT_HOLDER)}) AS nome_titular",
        "nome_no_cartao IS NULL AS _titular_ausente",
        f"coalesce(final_do_cartao, {sql_string(DEFAULT_CARD)}) AS final_cartao",
        "final_do_cartao IS NULL AS _cartao_ausente",
        f"CASE WHEN {_missing('categoria')} THEN {sql_string(DEFAULT_CATEGORY)} ELSE categoria END"
        " AS nome_categoria",
        f"{_missing('categoria')} AS _categoria_ausente",
        f"{strip_quotes_sql('descricao')} AS _sem_aspas",
        f"{amount_sql('valor_em_rs', AMOUNT, 'valor_em_rs')} AS valor_brl",
        f"{amount_sql('valor_em_usd', AMOUNT, 'valor_em_usd')} AS valor_usd",
        f"{amount_sql('cotacao_em_rs', RATE, 'cotacao_em_rs')} AS cotacao",
        f"{unparsable_amount_sql('valor_em_rs')} AS _valor_invalido",
        f"{installment_text_sql('parcela')} AS parcela_texto",
    )
    return cleaned.selectExpr(
        "*",
        f"CASE WHEN {_missing('_sem_aspas')} THEN {sql_string(DEFAULT_MERCHANT)} ELSE _sem_aspas END"
        " AS nome_estabelecimento",
        f"{_missing('_sem_aspas')} AS _estabelecimento_ausente",
        f"{installment_part_sql('parcela_texto', 1)} AS num_parcela",
        f"{installment_part_sql('parcela_texto', 2)} AS total_parcelas",
        *[f"{expr} AS {name}" for name, expr in calendar_sql("data_compra").items()],
    )


def staging(scan: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Staging table: lines with a valid purchase date, fully cleaned.

    ``keep`` lists extra scan columns to carry (for example ``caminho``).
    """
    extra = [c for c in (keep or []) if c not in STAGING_COLUMNS]
    return (
        clean_lines(scan)
        .where(F.col("data_compra").isNotNull())
        .select(*STAGING_COLUMNS, *extra)
    )


def rejected_lines(scan: DataFrame) -> DataFrame:
    """Lines without a valid purchase date, with their date text as stored."""
    return (
        clean_lines(scan)
        .where(F.col("data_compra").isNull())
        .select(*KEY, "arquivo_origem", F.col("_data_bruta").alias("data_de_compra"))
    )


_FLAG_CHECKS = [
    "data_compra IS NULL",
    "_titular_ausente",
    "_cartao_ausente",
    "_categoria_ausente",
    "_estabelecimento_ausente",
    "_valor_invalido",
    "num_parcela IS NULL",
]


def line_flags(scan: DataFrame) -> DataFrame:
    """Quarantine list: lines with at least one invalid or defaulted field."""
    flags = ", ".join(
        f"CASE WHEN {check} THEN '{name}' END" for name, check in zip(FLAG_RULES, _FLAG_CHECKS)
    )
    return (
        clean_lines(scan)
        .selectExpr(*KEY, f"filter(array({flags}), f -> f IS NOT NULL) AS flags")
        .where(F.size("flags") > 0)
    )


def distinct_dates(scan: DataFrame) -> DataFrame:
    """Distinct valid purchase dates of the scanned lines."""
    trimmed = with_trimmed_text(scan.select(*KEY, *RAW_COLUMNS))
    dates = trimmed.selectExpr(f"{day_first_date_sql('data_de_compra')} AS data_compra")
    return dates.where(F.col("data_compra").isNotNull()).distinct()
