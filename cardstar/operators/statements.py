"""Analyses of the statement lines themselves, before they reach the warehouse.

They read the current deliveries (or, for redeliveries, every delivery)
and the cleaned lines.  Repeated purchases are grouped by their cleaned
values; grouping treats NULL as equal to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions import credit_total, debit_total
from cardstar.operators import cleaning
from cardstar.operators.cleaning_sql import over_current_lines
from cardstar.schema import RAW_COLUMNS
from cardstar.session import reliable_checkpoint
from cardstar.sources import landing

IDENTICAL_LINE = [
    "data_compra",
    "nome_titular",
    "final_cartao",
    "nome_categoria",
    "nome_estabelecimento",
    "parcela_texto",
    "valor_brl",
    "valor_usd",
    "cotacao",
]


# Statement files whose lines one task groups: about half a million lines.
FILES_PER_TASK = 4000


def identical_line_groups(files: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Groups of two or more identical cleaned lines within one statement file.

    Nearly every line is a group of its own, so counting before the shuffle saves
    nothing and holds all lines that a task reads.  Whole files are dealt out
    first, to as many tasks as the manifest ``files`` asks for.
    """
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK + 1)
    return (
        cleaned.select("caminho", "linha", *IDENTICAL_LINE)
        .repartition(tasks, "caminho")
        .groupBy("caminho", *IDENTICAL_LINE)
        .agg(F.min("linha").alias("linha_min"), F.count(F.lit(1)).alias("qtd"))
        .where(F.col("qtd") >= 2)
        .select("caminho", "linha_min", "qtd", "nome_estabelecimento", "data_compra", "valor_brl")
    )


IDENTICAL_LINE_GROUPS_SQL = over_current_lines(
    f"""
SELECT caminho, min(linha) AS linha_min, count(*) AS qtd, nome_estabelecimento, data_compra, valor_brl
FROM staging GROUP BY caminho, {", ".join(IDENTICAL_LINE)}
HAVING count(*) >= 2
"""
)

REPEAT_KEY = [
    "conta",
    "data_compra",
    "nome_titular",
    "final_cartao",
    "nome_estabelecimento",
    "parcela_texto",
    "valor_brl",
]


def cross_statement_repeats(cleaned: DataFrame) -> DataFrame:
    """Purchases of one account that appear, identical, in two or more statement files."""
    return (
        cleaned.groupBy(*REPEAT_KEY)
        .agg(
            F.count_distinct("caminho").alias("qtd_arquivos"),
            F.count(F.lit(1)).alias("qtd_linhas"),
        )
        .where(F.col("qtd_arquivos") >= 2)
    )


CROSS_STATEMENT_REPEATS_SQL = over_current_lines(
    f"""
SELECT {", ".join(REPEAT_KEY)}, count(DISTINCT caminho) AS qtd_arquivos, count(*) AS qtd_linhas
FROM staging GROUP BY {", ".join(REPEAT_KEY)}
HAVING count(DISTINCT caminho) >= 2
"""
)

LATE_DAYS = 400


def late_line_report(cleaned: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Lines whose purchase date lies more than ``days`` before the statement date."""
    return (
        cleaned.select(
            "id_entrega",
            "linha",
            "data_compra",
            "data_fatura",
            F.datediff("data_fatura", "data_compra").alias("dias"),
        )
        .where(F.col("dias") > days)
    )


LATE_LINE_REPORT_SQL = over_current_lines(
    """
SELECT id_entrega, linha, data_compra, data_fatura, CAST(data_fatura - data_compra AS INTEGER) AS dias
FROM staging WHERE data_fatura - data_compra > 400
"""
)


def statement_totals(lines: DataFrame) -> DataFrame:
    """Per current delivery: lines read, rejected and loaded, and the loaded totals.

    ``lines`` are cleaned current lines including those with invalid dates.
    """
    loaded = F.col("data_compra").isNotNull()
    amount = F.when(loaded, F.col("valor_brl"))
    return (
        lines.groupBy("caminho", "id_entrega", "conta", "data_fatura")
        .agg(
            F.count(F.lit(1)).alias("qtd_linhas"),
            F.count_if(~loaded).alias("qtd_rejeitadas"),
            F.count_if(loaded).alias("qtd_carregadas"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias("total_brl"),
            debit_total(amount).alias("total_debitos"),
            credit_total(amount).alias("total_creditos"),
        )
        .orderBy("caminho")
    )


STATEMENT_TOTALS_SQL = over_current_lines(
    """
SELECT caminho, id_entrega, conta, data_fatura, count(*) AS qtd_linhas,
       count(*) FILTER (WHERE data_compra IS NULL) AS qtd_rejeitadas,
       count(*) FILTER (WHERE data_compra IS NOT NULL) AS qtd_carregadas,
       CAST(coalesce(sum(valor_brl) FILTER (WHERE data_compra IS NOT NULL), 0) AS DECIMAL(22,2)) AS total_brl,
       CAST(coalesce(sum(valor_brl) FILTER (WHERE data_compra IS NOT NULL AND valor_brl > 0), 0) AS DECIMAL(22,2)) AS total_debitos,
       CAST(coalesce(sum(valor_brl) FILTER (WHERE data_compra IS NOT NULL AND valor_brl < 0), 0) AS DECIMAL(22,2)) AS total_creditos
FROM cleaned GROUP BY caminho, id_entrega, conta, data_fatura
"""
)


def redelivery_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines removed and added between consecutive deliveries of the same path.

    Line contents are compared as multisets of the nine raw fields.  Only lines of
    files delivered more than once are read on, each tagged with the pair it
    belongs to and its side; one aggregation then counts both sides of every
    content, so no line is ever paired with another.
    """
    deliveries = landing.unique_deliveries(files).select("id_entrega", "caminho", "recebido_em")
    in_order = Window.partitionBy("caminho").orderBy("recebido_em", "id_entrega")
    pairs = deliveries.select(
        "caminho",
        F.col("id_entrega").alias("id_entrega_anterior"),
        F.lead("id_entrega").over(in_order).alias("id_entrega_nova"),
    ).where(F.col("id_entrega_nova").isNotNull())
    # Stored first, so that Spark knows its size and shuffles all lines only if it must.
    pairs = reliable_checkpoint(pairs)
    pair_key = ["caminho", "id_entrega_anterior", "id_entrega_nova"]
    sides = pairs.select(
        *pair_key,
        F.expr(
            "inline(array(struct(id_entrega_anterior AS id_entrega, 1L AS _antes, 0L AS _depois), "
            "struct(id_entrega_nova AS id_entrega, 0L AS _antes, 1L AS _depois)))"
        ),
    )
    side_by_side = (
        lines.join(sides, "id_entrega")
        .groupBy(*pair_key, *RAW_COLUMNS)
        .agg(F.sum("_antes").alias("_antes"), F.sum("_depois").alias("_depois"))
    )
    changes = side_by_side.groupBy(*pair_key).agg(
        F.sum("_antes").alias("qtd_linhas_anterior"),
        F.sum("_depois").alias("qtd_linhas_nova"),
        F.sum(F.greatest(F.col("_antes") - F.col("_depois"), F.lit(0))).alias("qtd_removidas"),
        F.sum(F.greatest(F.col("_depois") - F.col("_antes"), F.lit(0))).alias("qtd_incluidas"),
    )
    out = pairs.join(changes, pair_key, "left")
    return out.select(
        "caminho",
        "id_entrega_anterior",
        "id_entrega_nova",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("qtd_linhas_anterior", "qtd_linhas_nova", "qtd_removidas", "qtd_incluidas")
        ],
    ).orderBy("caminho", "id_entrega_anterior")


_RAW = ", ".join(RAW_COLUMNS)
_NULL_SAFE = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in RAW_COLUMNS)

REDELIVERY_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT id_entrega, caminho, recebido_em FROM statement_files),
pairs AS (
  SELECT * FROM (
    SELECT caminho, id_entrega AS id_entrega_anterior,
           lead(id_entrega) OVER (PARTITION BY caminho ORDER BY recebido_em, id_entrega) AS id_entrega_nova
    FROM d
  ) WHERE id_entrega_nova IS NOT NULL
),
c AS (SELECT id_entrega, {_RAW}, count(*) AS n FROM statement_lines GROUP BY id_entrega, {_RAW}),
a AS (SELECT p.id_entrega_anterior AS pa, p.id_entrega_nova AS pn, c.* FROM pairs p
      JOIN c ON c.id_entrega = p.id_entrega_anterior),
b AS (SELECT p.id_entrega_anterior AS pa, p.id_entrega_nova AS pn, c.* FROM pairs p
      JOIN c ON c.id_entrega = p.id_entrega_nova),
diffs AS (
  SELECT coalesce(a.pa, b.pa) AS pa, coalesce(a.pn, b.pn) AS pn,
         coalesce(a.n, 0) AS antes, coalesce(b.n, 0) AS depois
  FROM a FULL OUTER JOIN b ON a.pa = b.pa AND a.pn = b.pn AND {_NULL_SAFE}
),
totals AS (
  SELECT pa, pn, sum(antes) AS qa, sum(depois) AS qn,
         sum(greatest(antes - depois, 0)) AS rem, sum(greatest(depois - antes, 0)) AS inc
  FROM diffs GROUP BY pa, pn
)
SELECT p.caminho, p.id_entrega_anterior, p.id_entrega_nova,
       CAST(coalesce(t.qa, 0) AS BIGINT) AS qtd_linhas_anterior,
       CAST(coalesce(t.qn, 0) AS BIGINT) AS qtd_linhas_nova,
       CAST(coalesce(t.rem, 0) AS BIGINT) AS qtd_removidas,
       CAST(coalesce(t.inc, 0) AS BIGINT) AS qtd_incluidas
FROM pairs p LEFT JOIN totals t ON t.pa = p.id_entrega_anterior AND t.pn = p.id_entrega_nova
"""


# A bill payment line names a payment received ("PAGTO RECEBIDO", "PAGAMENTO ...").
PAYMENT_TEXT = r"(?i)^\W*PAG(TO|AMENTO)\b"


def statement_balance(cleaned: DataFrame) -> DataFrame:
    """Per current statement: purchases, refunds, bill payments and the amount due.

    ``valor_fatura`` is purchases plus refunds (the statement's amount due);
    ``saldo_apos_pagamento`` adds the bill payments recorded on it.
    """
    v = F.col("valor_brl")
    payment = (v < 0) & F.col("nome_estabelecimento").rlike(PAYMENT_TEXT)
    refund = (v < 0) & ~F.col("nome_estabelecimento").rlike(PAYMENT_TEXT)
    zero = F.lit(0)
    out = cleaned.groupBy("caminho", "id_entrega", "conta", "data_fatura").agg(
        F.count(F.lit(1)).alias("qtd_linhas"),
        F.sum(F.when(v > 0, v).otherwise(zero)).cast("decimal(22,2)").alias("total_compras"),
        F.sum(F.when(refund, v).otherwise(zero)).cast("decimal(22,2)").alias("total_estornos"),
        F.sum(F.when(payment, v).otherwise(zero)).cast("decimal(22,2)").alias("total_pagamentos"),
    )
    return out.select(
        "*",
        (F.col("total_compras") + F.col("total_estornos")).cast("decimal(22,2)").alias("valor_fatura"),
        (F.col("total_compras") + F.col("total_estornos") + F.col("total_pagamentos"))
        .cast("decimal(22,2)")
        .alias("saldo_apos_pagamento"),
    ).orderBy("caminho")


_PAYMENT_SQL = "regexp_matches(nome_estabelecimento, '^\\W*PAG(TO|AMENTO)\\b', 'i')"

STATEMENT_BALANCE_SQL = over_current_lines(
    f"""
SELECT caminho, id_entrega, conta, data_fatura, count(*) AS qtd_linhas,
       CAST(sum(CASE WHEN valor_brl > 0 THEN valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_compras,
       CAST(sum(CASE WHEN valor_brl < 0 AND NOT {_PAYMENT_SQL} THEN valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_estornos,
       CAST(sum(CASE WHEN valor_brl < 0 AND {_PAYMENT_SQL} THEN valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_pagamentos,
       CAST(sum(CASE WHEN valor_brl > 0 OR NOT {_PAYMENT_SQL} THEN valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS valor_fatura,
       CAST(sum(valor_brl) AS DECIMAL(22,2)) AS saldo_apos_pagamento
FROM staging GROUP BY caminho, id_entrega, conta, data_fatura
"""
)

SAMPLE_FRACTION = 0.01
# Number of equally likely values of a sampling draw.
DRAWS = 1 << 40


def statement_line_sample(scan: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 20250320) -> DataFrame:
    """Each current line kept independently with probability ``fraction``.

    Independent draws keep every statement month's share close to
    ``fraction`` of its lines, so the sample is stratified by month without
    collecting any stratum.  A draw is a hash of the line's key and ``seed``:
    a task that runs again, or another cluster, keeps the same lines.
    """
    draw = F.pmod(F.xxhash64("id_entrega", "linha", F.lit(seed)), F.lit(DRAWS))
    return scan.where(draw < F.lit(round(fraction * DRAWS))).select(
        "id_entrega", "linha", "data_fatura", *RAW_COLUMNS
    )


def cleaned_current_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned current lines, with invalid dates, carrying the delivery's context."""
    return cleaning.clean_lines(landing.current_lines(files, lines))


def cleaned_staging(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Staging rows of the current lines, carrying the delivery's context."""
    return cleaning.staging(landing.current_lines(files, lines), keep=cleaning.LINE_CONTEXT)
