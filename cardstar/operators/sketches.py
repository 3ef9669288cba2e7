"""Approximate analyses with mergeable sketches.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are
aggregate functions with partial aggregation, so each task builds a small
sketch and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstar.operators.reports import star
from cardstar.schema import AMOUNT
from cardstar.session import reliable_checkpoint
from cardstar.sources.warehouse import Warehouse

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_merchant_counts(warehouse: Warehouse, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct merchants and cards active in each purchase month."""
    return (
        star(warehouse, "dim_data")
        .groupBy("ano", "mes")
        .agg(
            F.approx_count_distinct("id_estabelecimento", rsd).cast("double").alias("qtd_estabelecimentos"),
            F.approx_count_distinct("id_titular", rsd).cast("double").alias("qtd_cartoes"),
        )
        .orderBy("ano", "mes")
    )


def category_amount_quantiles(warehouse: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of debit amounts per category."""
    debits = star(warehouse, "dim_categoria").where(F.col("valor_brl") > 0)
    q = F.percentile_approx("valor_brl", [0.5, 0.9], accuracy)
    return (
        debits.groupBy("nome_categoria")
        .agg(F.count(F.lit(1)).alias("qtd_transacoes"), q.alias("_q"))
        .select(
            "nome_categoria",
            "qtd_transacoes",
            F.get("_q", 0).cast(AMOUNT).alias("mediana"),
            F.get("_q", 1).cast(AMOUNT).alias("p90"),
        )
        .orderBy("nome_categoria")
    )


HEAVY_HITTER_SHARE = 0.01


def frequent_merchants_sketch(warehouse: Warehouse, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Merchants holding at least ``share`` of all debit rows, with their counts.

    Per-merchant counts are combined in each task before the shuffle, so a
    merchant holding a large share of rows costs one row per task; the
    counts are exact, which meets any approximate bound.  The counts (one
    row per merchant) are checkpointed, so the total comes from them and
    the fact is read once.
    """
    debits = star(warehouse, "dim_estabelecimento").where(F.col("valor_brl") > 0)
    counts = reliable_checkpoint(
        debits.groupBy("nome_estabelecimento").agg(F.count(F.lit(1)).alias("qtd_estimada"))
    )
    n = counts.agg(F.sum("qtd_estimada").alias("n")).first()["n"] or 0
    return (
        counts.where(F.col("qtd_estimada") >= F.lit(share * n))
        .select("nome_estabelecimento", "qtd_estimada")
        .orderBy(F.desc("qtd_estimada"), "nome_estabelecimento")
    )
