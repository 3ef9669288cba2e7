"""Audit of the tax charged on foreign purchases, at the rate in force on each purchase's date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A tax line of the same card, merchant, date and statement.
GROUP = ["id_titular", "id_estabelecimento", "id_data", "arquivo_origem"]
#: Larger shares of the purchase are no tax but another purchase at home.
LARGEST_SHARE = "0.10"


def rate_by_date(dates: DataFrame, rates: DataFrame) -> DataFrame:
    """``dates`` with ``aliquota``: the rate of the latest ``vigente_desde`` up to ``data_compra``; NULL before the first.

    An as-of join over distinct dates, which are few, not over transactions.
    """
    in_force = rates.join(dates.select("data_compra").distinct(), F.col("vigente_desde") <= F.col("data_compra"))
    latest = in_force.groupBy("data_compra").agg(F.max_by("aliquota", "vigente_desde").alias("aliquota"))
    return dates.join(latest, "data_compra", "left")


def foreign_tax_audit(fact: DataFrame, dates: DataFrame, rates: DataFrame) -> DataFrame:
    """Each foreign purchase with the tax due, its tax line if there is one, and the difference.

    Within a group, a line of exactly the tax due goes to that purchase, equal
    ones in order of their ids.  The lines and purchases that are left are paired
    by size, largest first, so odd amounts are found too.  No line is used twice.
    Reversals are no purchases; a purchase without a date or rate has no tax due.
    All steps work within one shuffle by group.
    """
    due = F.round(F.col("valor_brl") * F.col("aliquota"), 2).cast("decimal(12,2)")
    rated = rate_by_date(dates.select("id_data", "data_compra"), rates)
    rows = fact.where("valor_brl > 0").select("id_transacao", "valor_brl", "valor_usd", *GROUP).join(rated, "id_data", "left")
    rows = rows.repartition(*GROUP).withColumn("compra", F.col("valor_usd") > 0).withColumn("imposto", F.when(F.col("compra"), due).otherwise(F.col("valor_brl")))
    group = Window.partitionBy(*GROUP)
    largest = F.max(F.when(F.col("compra"), F.col("valor_brl"))).over(group)
    rows = rows.withColumn("_largest", largest).where(F.col("compra") | (F.col("valor_brl") <= F.col("_largest") * F.lit(LARGEST_SHARE).cast("decimal(3,2)")))

    alike = Window.partitionBy(*GROUP, "imposto")
    others = F.when(F.col("compra"), F.count_if(~F.col("compra")).over(alike)).otherwise(F.count_if("compra").over(alike))
    exact = F.row_number().over(Window.partitionBy(*GROUP, "imposto", "compra").orderBy("id_transacao"))
    rows = rows.withColumn("_n", exact).withColumn("_exact", F.col("imposto").isNotNull() & (F.col("_n") <= others))
    by_size = F.row_number().over(Window.partitionBy(*GROUP, "_exact", "compra").orderBy(F.desc("imposto"), "id_transacao"))
    rows = rows.withColumn("_size", by_size).withColumn("_key", F.when(F.col("_exact"), F.col("imposto"))).withColumn("_n", F.when(F.col("_exact"), F.col("_n")).otherwise(F.col("_size")))

    bought = F.max(F.when(F.col("compra"), F.struct("id_transacao", "data_compra", "valor_usd", "valor_brl", "aliquota", "imposto"))).alias("c")
    charged = F.max(F.when(~F.col("compra"), F.struct("id_transacao", "valor_brl"))).alias("i")
    pairs = rows.groupBy(*GROUP, "_exact", "_key", "_n").agg(bought, charged).where("c IS NOT NULL")
    return pairs.select(
        "c.id_transacao",
        "id_titular",
        "id_estabelecimento",
        "arquivo_origem",
        "c.data_compra",
        "c.valor_usd",
        "c.valor_brl",
        "c.aliquota",
        F.col("c.imposto").alias("imposto_devido"),
        F.col("i.id_transacao").alias("id_transacao_imposto"),
        F.col("i.valor_brl").alias("imposto_cobrado"),
        (F.coalesce("i.valor_brl", F.lit(0)) - F.col("c.imposto")).cast("decimal(12,2)").alias("diferenca"),
    )
