"""Open-ended analyses: payments versus refunds, foreign tax pairing, merchant
aliases, spending anomalies, forecasts and card segments.

Each keeps to aggregations, equi-joins and windows over aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions import month_index, total
from cardstar.functions.text import OUTER_QUOTES, WHITESPACE
from cardstar.operators.foreign_tax import rate_by_date
from cardstar.operators.reports import star
from cardstar.operators.statements import PAYMENT_TEXT
from cardstar.schema import AMOUNT, TOTAL
from cardstar.session import reliable_checkpoint
from cardstar.sources.warehouse import Warehouse

# Any credit that is not a bill payment line is a refund from a merchant.
PAYMENT = "pagamento_fatura"
REFUND = "estorno"


def bill_payment_split(warehouse: Warehouse) -> DataFrame:
    """Every credit, labelled as a bill payment or a merchant refund."""
    credits = star(warehouse, "dim_estabelecimento").where(F.col("valor_brl") < 0)
    kind = F.when(F.col("nome_estabelecimento").rlike(PAYMENT_TEXT), F.lit(PAYMENT)).otherwise(F.lit(REFUND))
    return credits.select(
        "id_transacao", "nome_estabelecimento", "valor_brl", "arquivo_origem", kind.alias("tipo_credito")
    )


# Tax lines charged on foreign purchases.
TAX_TEXT = r"(?i)^IOF\b"
_PURCHASE_GROUP = ["caminho", "nome_titular", "final_cartao", "data_compra"]


def foreign_tax_pairing(staging: DataFrame, rates: DataFrame) -> DataFrame:
    """Each foreign purchase with the tax line charged on it in the same statement.

    A tax line belongs to a purchase of the same statement, card and date if
    it is the rate in force on that date times the purchase's amount, give or
    take a centavo of rounding.  ``rates`` has rows (vigente_desde, aliquota).  Equal purchases are paired with equal tax lines in line order,
    and no line is used twice.  Purchases without such a line keep NULL;
    refunds and reversals are no purchases.
    """
    is_purchase = (F.col("valor_usd") > 0) & (F.col("valor_brl") > 0)
    is_tax = F.col("nome_estabelecimento").rlike(TAX_TEXT) & (F.col("valor_usd") == 0) & (F.col("valor_brl") > 0)

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_r", F.row_number().over(Window.partitionBy(*_PURCHASE_GROUP, "valor_brl").orderBy("linha")))

    shown = ["nome_estabelecimento", "valor_usd", "valor_brl"]
    purchases = in_order(staging.where(is_purchase)).select(*_PURCHASE_GROUP, F.col("linha").alias("linha_compra"), *shown, "_r")
    taxes = in_order(staging.where(is_tax)).select(
        *_PURCHASE_GROUP, F.col("linha").alias("linha_iof"), F.col("valor_brl").alias("valor_iof"), "_r"
    )
    due = F.round(F.col("valor_brl") * F.col("_aliquota"), 2)
    near = F.explode(F.array(*[(due + F.lit(c).cast("decimal(3,2)")).cast("decimal(12,2)") for c in ("-0.01", "0.00", "0.01")]))
    by_date = rate_by_date(staging.select("data_compra").distinct(), rates).withColumnRenamed("aliquota", "_aliquota")
    fitting = purchases.join(by_date, "data_compra").withColumn("_due", due).withColumn("valor_iof", near).join(
        taxes.withColumn("valor_iof", F.col("valor_iof").cast("decimal(12,2)")), [*_PURCHASE_GROUP, "valor_iof", "_r"]
    )
    off = F.abs(F.col("valor_iof") - F.col("_due"))
    for line, other in (("linha_compra", "linha_iof"), ("linha_iof", "linha_compra")):
        best = F.row_number().over(Window.partitionBy("caminho", line).orderBy(off, other))
        fitting = fitting.withColumn("_best", best).where("_best = 1").drop("_best")
    paired = purchases.join(fitting.select("caminho", "linha_compra", "linha_iof", "valor_iof"), ["caminho", "linha_compra"], "left")
    return paired.select(
        "caminho", "linha_compra", "nome_titular", "final_cartao", "data_compra", *shown, "linha_iof", "valor_iof",
        F.round(F.try_divide(F.col("valor_iof"), F.col("valor_brl")), 4).cast("decimal(8,4)").alias("aliquota"),
    )


# Payment-facilitator prefix ("PGX*", "QPAY*") and trailing store code.
FACILITATOR_PREFIX = r"^[A-Z0-9]{2,5}\*"
STORE_CODE = r"\s+[0-9]{3,}$"


def merchant_alias_key(name):
    """Upper case, quotes and facilitator prefix removed, store code dropped, spaces collapsed."""
    text = F.upper(F.regexp_replace(name, OUTER_QUOTES, ""))
    text = F.regexp_replace(text, f"{WHITESPACE}+", " ")
    text = F.trim(text)
    text = F.regexp_replace(text, FACILITATOR_PREFIX, "")
    text = F.regexp_replace(text, STORE_CODE, "")
    return F.trim(text)


def merchant_alias_groups(merchants: DataFrame) -> DataFrame:
    """Stored merchant names grouped into one merchant per normalized name."""
    keyed = merchants.select(
        "id_estabelecimento", "nome_estabelecimento", merchant_alias_key(F.col("nome_estabelecimento")).alias("grupo")
    )
    sizes = keyed.groupBy("grupo").agg(F.count_distinct("nome_estabelecimento").alias("qtd_variantes"))
    return keyed.join(sizes, "grupo").select(
        "id_estabelecimento", "nome_estabelecimento", "grupo", "qtd_variantes"
    ).orderBy("grupo", "nome_estabelecimento", "id_estabelecimento")


# Robust z-score of the logarithm of the amount: distance from the card's
# median in units of its scaled median absolute deviation.  The floor lets a
# card with steady amounts flag an unusual one without flagging small changes.
MAD_SCALE = 1.4826
LEAST_SPREAD = 0.1
ANOMALY_THRESHOLD = 6.0
_CARD = ["nome_titular", "final_cartao"]


def spend_anomaly_flags(warehouse: Warehouse, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each debit by how far it lies above or below its card's usual amounts.

    ``desvio`` is the spread of the card's logarithmic amounts.
    """
    debits = star(warehouse, "dim_titular").where(F.col("valor_brl") > 0).select("id_transacao", *_CARD, "valor_brl")
    medians = reliable_checkpoint(debits.groupBy(*_CARD).agg(F.percentile_approx("valor_brl", 0.5, 10_000).alias("mediana")))
    away = debits.join(medians, _CARD).withColumn("_away", F.abs(F.ln(F.col("valor_brl") / F.col("mediana"))))
    spreads = reliable_checkpoint(away.groupBy(*_CARD).agg(F.percentile_approx("_away", 0.5, 10_000).alias("desvio")))
    score = F.col("_away") / F.greatest(F.col("desvio") * MAD_SCALE, F.lit(LEAST_SPREAD))
    return away.join(spreads, _CARD).select(
        "id_transacao", *_CARD, "valor_brl", F.col("mediana").cast(AMOUNT).alias("mediana"), "desvio", score.alias("pontuacao")
    ).withColumn("suspeito", F.col("pontuacao") > F.lit(threshold))


def spend_forecast(warehouse: Warehouse) -> DataFrame:
    """Next month's debit total per category: a least-squares trend over
    all months since its first debit, never below zero, beside the mean of the
    last three months.  A month without debits counts as zero.
    """
    monthly = (
        star(warehouse, "dim_categoria", "dim_data")
        .where(F.col("valor_brl") > 0)
        .groupBy("nome_categoria", "ano", "mes")
        .agg(total(F.col("valor_brl")).alias("total_brl"))
        .withColumn("_m", month_index(F.col("ano"), F.col("mes")))
    )
    last = monthly.agg(F.max("_m").alias("m")).first()["m"]
    if last is None:
        return monthly.select(
            "nome_categoria", "ano", "mes",
            F.lit(None).cast(TOTAL).alias("previsao_brl"),
            F.lit(None).cast(TOTAL).alias("media_3_meses"),
            F.lit(0).cast("bigint").alias("meses_historico"),
        )
    # The sums of a straight-line fit over every month from the first on; silent months add nothing to those with y.
    y, x = F.col("total_brl").cast("double"), F.lit(last) - F.col("_m")
    sums = monthly.groupBy("nome_categoria").agg(
        (F.lit(last + 1) - F.min("_m")).alias("_n"), F.sum(y).alias("_y"), F.sum(x * y).alias("_xy"),
        (F.sum(F.when(x < 3, y).otherwise(0.0)) / 3).alias("_mean3"), F.count(F.lit(1)).alias("meses_historico"),
    )
    n, mean_x = F.col("_n"), (F.col("_n") - 1) / 2
    slope = F.coalesce(F.try_divide(F.col("_xy") - mean_x * F.col("_y"), n * (n * n - 1) / 12), F.lit(0.0))
    # x counts months backwards, so next month is -1.
    fitted = sums.withColumn("_trend", F.col("_y") / n + slope * (F.lit(-1.0) - mean_x))
    target = last + 1
    return fitted.select(
        "nome_categoria",
        F.lit(target // 12).cast("int").alias("ano"),
        F.lit(target % 12 + 1).cast("int").alias("mes"),
        F.round(F.greatest(F.col("_trend"), F.lit(0.0)), 2).cast(TOTAL).alias("previsao_brl"),
        F.round("_mean3", 2).cast(TOTAL).alias("media_3_meses"),
        "meses_historico",
    ).orderBy("nome_categoria")


SEGMENTS = 4


def card_segmentation(warehouse: Warehouse, k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Cards clustered by the share of their debits in each category (k-means).

    Features are one share per category (the category list is one row per
    category); Spark ML's k-means runs distributed over the cards.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spend = reliable_checkpoint(
        star(warehouse, "dim_titular", "dim_categoria")
        .where(F.col("valor_brl") > 0)
        .groupBy(*_CARD, "nome_categoria")
        .agg(F.sum("valor_brl").alias("_total"))
    )
    card_total = F.sum("_total").over(Window.partitionBy(*_CARD))
    shares = spend.withColumn("_share", (F.col("_total") / card_total).cast("double"))
    categories = sorted(r[0] for r in spend.select("nome_categoria").distinct().collect())
    if not categories:
        return shares.select(*_CARD, F.lit(0).alias("segmento"), F.lit(None).cast("string").alias("categoria_principal"))
    wide = shares.groupBy(*_CARD).pivot("nome_categoria", categories).agg(F.first("_share")).fillna(0.0)
    columns = [f"_c{i}" for i in range(len(categories))]
    wide = wide.toDF(*_CARD, *columns)
    features = VectorAssembler(inputCols=columns, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segmento").fit(features)
    top = Window.partitionBy(*_CARD).orderBy(F.desc("_total"), "nome_categoria")
    main = spend.withColumn("_r", F.row_number().over(top)).where("_r = 1").select(
        *_CARD, F.col("nome_categoria").alias("categoria_principal"),
    )
    totals = spend.groupBy(*_CARD).agg(F.sum("_total").cast(TOTAL).alias("total_brl"))
    return (
        model.transform(features)
        .select(*_CARD, F.col("segmento").cast("int").alias("segmento"))
        .join(main, _CARD)
        .join(totals, _CARD)
        .orderBy(*_CARD)
    )
