"""Instalment plans followed from statement to statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions import month_index
from cardstar.operators.cleaning_sql import over_current_lines
from cardstar.sources import landing

#: What all instalments of a purchase repeat.
PURCHASE = ["conta", "nome_titular", "final_cartao", "nome_estabelecimento", "data_compra", "total_parcelas", "valor_brl"]
_INSTALMENT = "valor_brl > 0 AND total_parcelas > 1 AND num_parcela BETWEEN 1 AND total_parcelas"


def installment_chains(staging: DataFrame) -> DataFrame:
    """Each instalment line with its plan, the instalment before it and how many were skipped between.

    Identical purchases of one day are plans of their own: the nth line of each
    instalment number, in statement order, belongs to plan n.  Lines are
    shuffled once, by purchase; both windows work within that.
    """
    lines = staging.where(_INSTALMENT).select("id_entrega", "linha", "num_parcela", "data_fatura", "caminho", *PURCHASE).repartition(*PURCHASE)
    alike = Window.partitionBy(*PURCHASE, "num_parcela").orderBy("data_fatura", "caminho", "linha")
    planned = lines.withColumn("plano", F.row_number().over(alike))
    chain = Window.partitionBy(*PURCHASE, "plano").orderBy("num_parcela")
    before = planned.withColumn("parcela_anterior", F.lag("num_parcela").over(chain))
    skipped = F.coalesce(F.col("num_parcela") - F.col("parcela_anterior") - 1, F.lit(0)).alias("qtd_puladas")
    return before.select("id_entrega", "linha", "conta", "num_parcela", "total_parcelas", "plano", "parcela_anterior", skipped)


_PURCHASE = ", ".join(PURCHASE)

INSTALLMENT_CHAINS_SQL = over_current_lines(
    f"""
, planned AS (
  SELECT *, row_number() OVER (PARTITION BY {_PURCHASE}, num_parcela ORDER BY data_fatura, caminho, linha) AS plano
  FROM cleaned WHERE data_compra IS NOT NULL AND {_INSTALMENT}
), chained AS (
  SELECT *, lag(num_parcela) OVER (PARTITION BY {_PURCHASE}, plano ORDER BY num_parcela) AS anterior FROM planned
)
SELECT id_entrega, linha, conta, num_parcela, total_parcelas, CAST(plano AS INTEGER) AS plano, anterior AS parcela_anterior,
       CAST(coalesce(num_parcela - anterior - 1, 0) AS INTEGER) AS qtd_puladas
FROM chained
"""
)

#: Months that are spread out at once.
MONTHS_AT_ONCE = 12_000


def installment_commitments(files: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Amount already committed by running instalment plans, per account and coming month.

    Every running plan has a line in the account's latest statement, so only
    that one counts.  A month's amount is that of all plans with at least as many
    instalments left, so it stays the same between two lengths.  Such stretches
    are spread over their months last: first into parts, which are dealt to
    tasks, then into months, so no task holds all months of a very long plan.
    """
    latest = landing.current_deliveries(files).groupBy("conta").agg(F.max("data_fatura").alias("data_fatura"))
    running = cleaned.where("valor_brl > 0 AND num_parcela >= 1 AND num_parcela < total_parcelas")
    left = (F.col("total_parcelas") - F.col("num_parcela")).cast("long").alias("ate")
    plans = running.groupBy("conta", "data_fatura", left).agg(F.count(F.lit(1)).alias("qtd"), F.sum("valor_brl").alias("valor"))
    lasting = Window.partitionBy("conta").orderBy(F.desc("ate"))
    shorter = Window.partitionBy("conta").orderBy("ate")
    stretches = plans.join(latest, ["conta", "data_fatura"]).select(
        "conta",
        "ate",
        month_index(F.year("data_fatura"), F.month("data_fatura")).alias("faturado"),
        F.coalesce(F.lag("ate").over(shorter), F.lit(0)).alias("depois_de"),
        F.sum("qtd").over(lasting).alias("qtd_parcelas"),
        F.sum("valor").over(lasting).cast("decimal(22,2)").alias("total_brl"),
    )
    parts = stretches.withColumn("de", F.explode(F.expr(f"sequence(depois_de + 1, ate, {MONTHS_AT_ONCE}L)"))).repartition("conta", "de")
    months = parts.withColumn("n", F.explode(F.expr(f"sequence(de, least(ate, de + {MONTHS_AT_ONCE - 1}))")))
    due = F.col("faturado") + F.col("n")
    return months.select(
        "conta", F.floor(due / 12).cast("int").alias("ano"), (due % 12 + 1).cast("int").alias("mes"), "qtd_parcelas", "total_brl"
    )


INSTALLMENT_COMMITMENTS_SQL = over_current_lines(
    """
, due AS (
  SELECT c.conta, c.valor_brl,
         date_trunc('month', c.data_fatura) + to_months(CAST(unnest(range(1, c.total_parcelas - c.num_parcela + 1)) AS INTEGER)) AS m
  FROM cleaned c
  WHERE c.data_compra IS NOT NULL AND c.valor_brl > 0 AND c.num_parcela >= 1 AND c.num_parcela < c.total_parcelas
    AND c.data_fatura = (SELECT max(f.data_fatura) FROM current_files f WHERE f.conta = c.conta)
)
SELECT conta, CAST(year(m) AS INTEGER) AS ano, CAST(month(m) AS INTEGER) AS mes, count(*) AS qtd_parcelas,
       CAST(sum(valor_brl) AS DECIMAL(22,2)) AS total_brl
FROM due GROUP BY ALL
"""
)
