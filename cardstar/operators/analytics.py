"""Further analyses of the stored warehouse.

Windows always run after an aggregation, over one row per month, category
or merchant of a group, so no window partition grows with the number of
transactions.  Matching credits to earlier debits is done by counting
debits per key and date and taking a running total, never by pairing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions import credit_total, debit_total, exact_mean, month_index, total
from cardstar.operators.reports import mean_sql, star
from cardstar.schema import AMOUNT, RATE, TOTAL
from cardstar.sources.warehouse import Warehouse


def _rows():
    return F.count(F.lit(1))


def _debits(df: DataFrame) -> DataFrame:
    return df.where(F.col("valor_brl") > 0)


STATEMENT_NAME = r"^Fatura_([0-9]{4})-([0-9]{2})-([0-9]{2})\.csv$"


def statement_month_totals(fact: DataFrame) -> DataFrame:
    """Totals per statement month, read from the source file name."""
    name = F.col("arquivo_origem")
    return (
        fact.where(name.rlike(STATEMENT_NAME))
        .groupBy(
            F.regexp_extract(name, STATEMENT_NAME, 1).cast("int").alias("ano_fatura"),
            F.regexp_extract(name, STATEMENT_NAME, 2).cast("int").alias("mes_fatura"),
        )
        .agg(
            _rows().alias("qtd_transacoes"),
            F.count_distinct(name).alias("qtd_arquivos"),
            total(F.col("valor_brl")).alias("total_brl"),
            debit_total(F.col("valor_brl")).alias("total_debitos"),
            credit_total(F.col("valor_brl")).alias("total_creditos"),
        )
        .orderBy("ano_fatura", "mes_fatura")
    )


STATEMENT_MONTH_TOTALS_SQL = """
SELECT CAST(regexp_extract(arquivo_origem, '^Fatura_([0-9]{4})-([0-9]{2})-([0-9]{2})\\.csv$', 1) AS INTEGER) AS ano_fatura,
       CAST(regexp_extract(arquivo_origem, '^Fatura_([0-9]{4})-([0-9]{2})-([0-9]{2})\\.csv$', 2) AS INTEGER) AS mes_fatura,
       count(*) AS qtd_transacoes, count(DISTINCT arquivo_origem) AS qtd_arquivos,
       CAST(sum(valor_brl) AS DECIMAL(22,2)) AS total_brl,
       CAST(sum(CASE WHEN valor_brl > 0 THEN valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_debitos,
       CAST(sum(CASE WHEN valor_brl < 0 THEN valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_creditos
FROM fato_transacao
WHERE regexp_full_match(arquivo_origem, 'Fatura_([0-9]{4})-([0-9]{2})-([0-9]{2})\\.csv')
GROUP BY 1, 2
"""


def merchant_category_conflicts(warehouse: Warehouse) -> DataFrame:
    """Merchants whose rows carry two or more distinct categories."""
    pairs = (
        star(warehouse, "dim_categoria", "dim_estabelecimento")
        .groupBy("nome_estabelecimento", "nome_categoria")
        .agg(_rows().alias("n"))
    )
    return (
        pairs.groupBy("nome_estabelecimento")
        .agg(
            _rows().alias("qtd_categorias"),
            F.array_sort(F.collect_list("nome_categoria")).alias("categorias"),
            F.sum("n").alias("qtd_transacoes"),
        )
        .where(F.col("qtd_categorias") >= 2)
        .orderBy("nome_estabelecimento")
    )


MERCHANT_CATEGORY_CONFLICTS_SQL = """
SELECT e.nome_estabelecimento, count(DISTINCT c.nome_categoria) AS qtd_categorias,
       list_sort(list(DISTINCT c.nome_categoria)) AS categorias, count(*) AS qtd_transacoes
FROM fato_transacao f JOIN dim_categoria c ON f.id_categoria = c.id_categoria
JOIN dim_estabelecimento e ON f.id_estabelecimento = e.id_estabelecimento
GROUP BY e.nome_estabelecimento
HAVING count(DISTINCT c.nome_categoria) >= 2
"""


def _monthly(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys, "ano", "mes")
        .agg(total(F.col("valor_brl")).alias("total_brl"))
        .withColumn("_m", month_index(F.col("ano"), F.col("mes")))
    )


def card_rolling_spend(warehouse: Warehouse) -> DataFrame:
    """Per card and month with debits: the month's total and the three-month total."""
    months = _monthly(
        _debits(star(warehouse, "dim_titular", "dim_data")), ["nome_titular", "final_cartao"]
    )
    last_three = (
        Window.partitionBy("nome_titular", "final_cartao").orderBy("_m").rangeBetween(-2, 0)
    )
    return (
        months.select(
            "nome_titular",
            "final_cartao",
            "ano",
            "mes",
            F.col("total_brl").alias("total_mes"),
            F.sum("total_brl").over(last_three).cast(TOTAL).alias("total_3_meses"),
        )
        .orderBy("nome_titular", "final_cartao", "ano", "mes")
    )


_MONTH_SQL = "(d.ano * 12 + d.mes - 1)"

CARD_ROLLING_SPEND_SQL = f"""
WITH m AS (
  SELECT t.nome_titular, t.final_cartao, d.ano, d.mes, {_MONTH_SQL} AS mi,
         CAST(sum(f.valor_brl) AS DECIMAL(22,2)) AS total_mes
  FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
  JOIN dim_data d ON f.id_data = d.id_data
  WHERE f.valor_brl > 0
  GROUP BY 1, 2, 3, 4, 5
)
SELECT a.nome_titular, a.final_cartao, a.ano, a.mes, a.total_mes,
       CAST(sum(b.total_mes) AS DECIMAL(22,2)) AS total_3_meses
FROM m a JOIN m b ON a.nome_titular = b.nome_titular AND a.final_cartao = b.final_cartao
 AND b.mi BETWEEN a.mi - 2 AND a.mi
GROUP BY a.nome_titular, a.final_cartao, a.ano, a.mes, a.total_mes
"""


def category_month_over_month(warehouse: Warehouse) -> DataFrame:
    """Debit total per category and month, with the previous calendar month's total."""
    months = _monthly(_debits(star(warehouse, "dim_categoria", "dim_data")), ["nome_categoria"])
    previous = Window.partitionBy("nome_categoria").orderBy("_m").rangeBetween(-1, -1)
    prior = F.sum("total_brl").over(previous).cast(TOTAL)
    return (
        months.withColumn("total_mes_anterior", prior)
        .select(
            "nome_categoria",
            "ano",
            "mes",
            "total_brl",
            "total_mes_anterior",
            (F.col("total_brl") - F.col("total_mes_anterior")).cast(TOTAL).alias("variacao"),
        )
        .orderBy("nome_categoria", "ano", "mes")
    )


CATEGORY_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT c.nome_categoria, d.ano, d.mes, {_MONTH_SQL} AS mi,
         CAST(sum(f.valor_brl) AS DECIMAL(22,2)) AS total_brl
  FROM fato_transacao f JOIN dim_categoria c ON f.id_categoria = c.id_categoria
  JOIN dim_data d ON f.id_data = d.id_data
  WHERE f.valor_brl > 0
  GROUP BY 1, 2, 3, 4
)
SELECT a.nome_categoria, a.ano, a.mes, a.total_brl, b.total_brl AS total_mes_anterior,
       CAST(a.total_brl - b.total_brl AS DECIMAL(22,2)) AS variacao
FROM m a LEFT JOIN m b ON a.nome_categoria = b.nome_categoria AND b.mi = a.mi - 1
"""


def top_merchants_per_holder(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Each holder's ``k`` merchants with the largest debit totals.

    The row-number filter lets Spark keep only the top ``k`` per holder in
    each task before the shuffle, so a holder with many merchants does not
    send them all to one task.
    """
    totals = (
        _debits(star(warehouse, "dim_titular", "dim_estabelecimento"))
        .groupBy("nome_titular", "nome_estabelecimento")
        .agg(_rows().alias("qtd_transacoes"), total(F.col("valor_brl")).alias("total_brl"))
    )
    order = Window.partitionBy("nome_titular").orderBy(
        F.desc("total_brl"), F.asc("nome_estabelecimento")
    )
    return (
        totals.withColumn("posicao", F.row_number().over(order))
        .where(F.col("posicao") <= k)
        .select("nome_titular", "posicao", "nome_estabelecimento", "qtd_transacoes", "total_brl")
        .orderBy("nome_titular", "posicao")
    )


TOP_MERCHANTS_PER_HOLDER_SQL = """
SELECT nome_titular, posicao, nome_estabelecimento, qtd_transacoes, total_brl FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY nome_titular
                 ORDER BY total_brl DESC, nome_estabelecimento) AS INTEGER) AS posicao
  FROM (
    SELECT t.nome_titular, e.nome_estabelecimento, count(*) AS qtd_transacoes,
           CAST(sum(f.valor_brl) AS DECIMAL(22,2)) AS total_brl
    FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
    JOIN dim_estabelecimento e ON f.id_estabelecimento = e.id_estabelecimento
    WHERE f.valor_brl > 0
    GROUP BY 1, 2
  )
) WHERE posicao <= 5
"""


def category_monthly_share(warehouse: Warehouse) -> DataFrame:
    """Each category's share of the month's debit total."""
    months = _monthly(_debits(star(warehouse, "dim_categoria", "dim_data")), ["nome_categoria"])
    month_total = F.sum("total_brl").over(Window.partitionBy("ano", "mes"))
    return months.select(
        "ano",
        "mes",
        "nome_categoria",
        "total_brl",
        (F.col("total_brl").cast("double") / month_total.cast("double")).alias("participacao"),
    ).orderBy("ano", "mes", F.desc("total_brl"), "nome_categoria")


CATEGORY_MONTHLY_SHARE_SQL = """
SELECT ano, mes, nome_categoria, total_brl,
       CAST(total_brl AS DOUBLE) / CAST(sum(total_brl) OVER (PARTITION BY ano, mes) AS DOUBLE) AS participacao
FROM (
  SELECT d.ano, d.mes, c.nome_categoria, CAST(sum(f.valor_brl) AS DECIMAL(22,2)) AS total_brl
  FROM fato_transacao f JOIN dim_categoria c ON f.id_categoria = c.id_categoria
  JOIN dim_data d ON f.id_data = d.id_data
  WHERE f.valor_brl > 0
  GROUP BY 1, 2, 3
)
"""


def foreign_spend_monthly(warehouse: Warehouse) -> DataFrame:
    """Foreign-currency spending per holder and purchase month."""
    return (
        star(warehouse, "dim_titular", "dim_data")
        .where(F.col("valor_usd") > 0)
        .groupBy("nome_titular", "ano", "mes")
        .agg(
            _rows().alias("qtd_transacoes"),
            total(F.col("valor_usd")).alias("total_usd"),
            total(F.col("valor_brl")).alias("total_brl"),
        )
        .orderBy("nome_titular", "ano", "mes")
    )


FOREIGN_SPEND_MONTHLY_SQL = """
SELECT t.nome_titular, d.ano, d.mes, count(*) AS qtd_transacoes,
       CAST(sum(f.valor_usd) AS DECIMAL(22,2)) AS total_usd,
       CAST(sum(f.valor_brl) AS DECIMAL(22,2)) AS total_brl
FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
JOIN dim_data d ON f.id_data = d.id_data
WHERE f.valor_usd > 0
GROUP BY 1, 2, 3
"""


def monthly_fx_rates(warehouse: Warehouse) -> DataFrame:
    """Exchange-rate range and exact mean per purchase month of foreign purchases."""
    return (
        star(warehouse, "dim_data")
        .where((F.col("valor_usd") > 0) & (F.col("cotacao") > 0))
        .groupBy("ano", "mes")
        .agg(
            _rows().alias("qtd_transacoes"),
            F.min("cotacao").alias("menor_cotacao"),
            F.max("cotacao").alias("maior_cotacao"),
            exact_mean(F.col("cotacao"), places=4, dtype=RATE).alias("cotacao_media"),
        )
        .orderBy("ano", "mes")
    )


MONTHLY_FX_RATES_SQL = f"""
SELECT d.ano, d.mes, count(*) AS qtd_transacoes, min(f.cotacao) AS menor_cotacao,
       max(f.cotacao) AS maior_cotacao, {mean_sql("f.cotacao", 4, "DECIMAL(8,4)")} AS cotacao_media
FROM fato_transacao f JOIN dim_data d ON f.id_data = d.id_data
WHERE f.valor_usd > 0 AND f.cotacao > 0
GROUP BY 1, 2
"""

FX_TOLERANCE = "0.05"


def fx_amount_mismatch(fact: DataFrame) -> DataFrame:
    """Foreign rows whose BRL amount is more than five centavos off USD times the rate."""
    expected = F.round(F.col("valor_usd") * F.col("cotacao"), 2).cast(TOTAL)
    return (
        fact.where((F.col("valor_usd") > 0) & (F.col("cotacao") > 0))
        .select("id_transacao", "valor_usd", "cotacao", "valor_brl", expected.alias("valor_esperado"))
        .withColumn("diferenca", (F.abs("valor_brl") - F.col("valor_esperado")).cast(TOTAL))
        .where(F.abs("diferenca") > F.lit(FX_TOLERANCE).cast("decimal(3,2)"))
    )


FX_AMOUNT_MISMATCH_SQL = """
SELECT * FROM (
  SELECT id_transacao, valor_usd, cotacao, valor_brl,
         CAST(round(valor_usd * cotacao, 2) AS DECIMAL(22,2)) AS valor_esperado,
         CAST(abs(valor_brl) - round(valor_usd * cotacao, 2) AS DECIMAL(22,2)) AS diferenca
  FROM fato_transacao WHERE valor_usd > 0 AND cotacao > 0
) WHERE abs(diferenca) > 0.05
"""

PLAN_KEY = ["id_titular", "id_estabelecimento", "id_data", "total_parcelas", "valor_brl"]


def installment_plan_progress(fact: DataFrame) -> DataFrame:
    """Instalments seen per plan and the balance still to be billed."""
    plans = (
        fact.where(
            (F.col("valor_brl") > 0) & (F.col("total_parcelas") > 1) & F.col("num_parcela").isNotNull()
        )
        .groupBy(*PLAN_KEY)
        .agg(
            F.count_distinct("num_parcela").alias("qtd_parcelas_vistas"),
            F.max("num_parcela").alias("maior_parcela"),
        )
    )
    remaining = F.greatest(F.col("total_parcelas") - F.col("maior_parcela"), F.lit(0))
    return plans.withColumn("parcelas_restantes", remaining.cast("int")).withColumn(
        "saldo_restante", (F.col("parcelas_restantes") * F.col("valor_brl")).cast(TOTAL)
    )


INSTALLMENT_PLAN_PROGRESS_SQL = """
SELECT id_titular, id_estabelecimento, id_data, total_parcelas, valor_brl,
       count(DISTINCT num_parcela) AS qtd_parcelas_vistas, max(num_parcela) AS maior_parcela,
       CAST(greatest(total_parcelas - max(num_parcela), 0) AS INTEGER) AS parcelas_restantes,
       CAST(greatest(total_parcelas - max(num_parcela), 0) * valor_brl AS DECIMAL(22,2)) AS saldo_restante
FROM fato_transacao
WHERE valor_brl > 0 AND total_parcelas > 1 AND num_parcela IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

CHARGE_KEY = ["nome_titular", "final_cartao", "nome_estabelecimento", "valor_brl"]


def recurring_charges(warehouse: Warehouse, min_run: int = 3) -> DataFrame:
    """Same card, merchant and single-payment amount in ``min_run``+ consecutive months.

    Gaps and islands over the distinct months of each charge: consecutive
    months share ``month - row_number``.
    """
    months = (
        star(warehouse, "dim_titular", "dim_estabelecimento", "dim_data")
        .where((F.col("valor_brl") > 0) & (F.col("total_parcelas") == 1))
        .select(*CHARGE_KEY, month_index(F.col("ano"), F.col("mes")).alias("_m"))
        .distinct()
    )
    in_order = Window.partitionBy(*CHARGE_KEY).orderBy("_m")
    runs = (
        months.withColumn("_island", F.col("_m") - F.row_number().over(in_order))
        .groupBy(*CHARGE_KEY, "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("_m").alias("_start"))
    )
    best = runs.groupBy(*CHARGE_KEY).agg(
        F.min(F.struct((-F.col("_len")).alias("neg"), F.col("_start").alias("start"))).alias("_best"),
        F.sum("_len").alias("qtd_meses"),
    )
    start = F.col("_best.start")
    return (
        best.select(
            *CHARGE_KEY,
            (-F.col("_best.neg")).cast("int").alias("maior_sequencia"),
            F.make_date(F.floor(start / 12).cast("int"), (start % 12 + 1).cast("int"), F.lit(1)).alias(
                "inicio_sequencia"
            ),
            F.col("qtd_meses").cast("bigint").alias("qtd_meses"),
        )
        .where(F.col("maior_sequencia") >= min_run)
        .orderBy(*CHARGE_KEY)
    )


RECURRING_CHARGES_SQL = """
WITH m AS (
  SELECT DISTINCT t.nome_titular, t.final_cartao, e.nome_estabelecimento, f.valor_brl,
         d.ano * 12 + d.mes - 1 AS mi
  FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
  JOIN dim_estabelecimento e ON f.id_estabelecimento = e.id_estabelecimento
  JOIN dim_data d ON f.id_data = d.id_data
  WHERE f.valor_brl > 0 AND f.total_parcelas = 1
), runs AS (
  SELECT nome_titular, final_cartao, nome_estabelecimento, valor_brl,
         mi - row_number() OVER (PARTITION BY nome_titular, final_cartao, nome_estabelecimento, valor_brl ORDER BY mi) AS isl,
         mi
  FROM m
), islands AS (
  SELECT nome_titular, final_cartao, nome_estabelecimento, valor_brl, isl, count(*) AS len, min(mi) AS start
  FROM runs GROUP BY 1, 2, 3, 4, 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nome_titular, final_cartao, nome_estabelecimento, valor_brl
                               ORDER BY len DESC, start) AS r,
         sum(len) OVER (PARTITION BY nome_titular, final_cartao, nome_estabelecimento, valor_brl) AS meses
  FROM islands
)
SELECT nome_titular, final_cartao, nome_estabelecimento, valor_brl, CAST(len AS INTEGER) AS maior_sequencia,
       make_date(CAST(start // 12 AS INTEGER), CAST(start % 12 + 1 AS INTEGER), 1) AS inicio_sequencia,
       CAST(meses AS BIGINT) AS qtd_meses
FROM ranked WHERE r = 1 AND len >= 3
"""

SUBSCRIPTION = ["nome_titular", "final_cartao", "nome_estabelecimento", "moeda"]


def subscription_price_changes(warehouse: Warehouse, min_run: int = 3) -> DataFrame:
    """Subscriptions whose monthly price changed from one month to the next.

    A price counts when it is charged in ``min_run`` or more consecutive
    months.  Charges in dollars are compared in dollars, so a new exchange
    rate is no new price.
    """
    foreign = F.coalesce(F.col("valor_usd") > 0, F.lit(False))
    months = (
        star(warehouse, "dim_titular", "dim_estabelecimento", "dim_data")
        .where((F.col("valor_brl") > 0) & (F.col("total_parcelas") == 1))
        .withColumn("moeda", F.when(foreign, "USD").otherwise("BRL"))
        .withColumn("preco", F.when(foreign, F.col("valor_usd")).otherwise(F.col("valor_brl")).cast("decimal(12,2)"))
        .select(*SUBSCRIPTION, "preco", month_index(F.col("ano"), F.col("mes")).alias("_m"))
        .distinct()
    )
    in_order = Window.partitionBy(*SUBSCRIPTION, "preco").orderBy("_m")
    runs = (
        months.withColumn("_island", F.col("_m") - F.row_number().over(in_order))
        .groupBy(*SUBSCRIPTION, "preco", "_island")
        .agg(F.min("_m").alias("_start"), F.max("_m").alias("_end"))
        .where(F.col("_end") - F.col("_start") + 1 >= min_run)
    )
    before = runs.select(*SUBSCRIPTION, F.col("preco").alias("preco_anterior"), (F.col("_end") + 1).alias("_start"))
    after = runs.select(*SUBSCRIPTION, F.col("preco").alias("preco_novo"), "_start")
    return before.join(after, [*SUBSCRIPTION, "_start"]).select(
        *SUBSCRIPTION,
        "preco_anterior",
        "preco_novo",
        F.floor(F.col("_start") / 12).cast("int").alias("ano"),
        (F.col("_start") % 12 + 1).cast("int").alias("mes"),
        (F.col("preco_novo") - F.col("preco_anterior")).cast("decimal(13,2)").alias("diferenca"),
    )


_MATCH_KEY = ["id_titular", "id_estabelecimento", "_valor"]


def refund_purchase_match(warehouse: Warehouse) -> DataFrame:
    """For each credit, the number of debits on the same card and merchant, with
    the same absolute amount, dated on or before it.

    Debits are counted per key and date, then a running total over the dates
    of each key gives every credit its count; rows are never paired.
    """
    rows = star(warehouse, "dim_data").select(
        "id_transacao", "id_titular", "id_estabelecimento", "valor_brl", "data_compra"
    )
    credits = rows.where(F.col("valor_brl") < 0).withColumn("_valor", F.abs("valor_brl"))
    credit_keys = credits.select(*_MATCH_KEY, "data_compra").distinct()
    debits = (
        rows.where(F.col("valor_brl") > 0)
        .withColumn("_valor", F.col("valor_brl"))
        .join(credit_keys.select(*_MATCH_KEY).distinct(), _MATCH_KEY, "left_semi")
        .groupBy(*_MATCH_KEY, "data_compra")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    events = (
        debits.unionByName(credit_keys.withColumn("_n", F.lit(0).cast("bigint")))
        .groupBy(*_MATCH_KEY, "data_compra")
        .agg(F.sum("_n").alias("_n"))
    )
    so_far = Window.partitionBy(*_MATCH_KEY).orderBy("data_compra").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = events.withColumn("candidatos", F.sum("_n").over(so_far))
    return credits.join(running, [*_MATCH_KEY, "data_compra"]).select(
        "id_transacao",
        "data_compra",
        "valor_brl",
        F.col("candidatos").cast("bigint").alias("candidatos"),
        (F.col("candidatos") > 0).alias("tem_compra"),
    )


REFUND_PURCHASE_MATCH_SQL = """
WITH r AS (
  SELECT f.id_transacao, f.id_titular, f.id_estabelecimento, f.valor_brl, d.data_compra
  FROM fato_transacao f JOIN dim_data d ON f.id_data = d.id_data
)
SELECT c.id_transacao, c.data_compra, c.valor_brl,
       (SELECT count(*) FROM r p WHERE p.id_titular = c.id_titular
          AND p.id_estabelecimento = c.id_estabelecimento
          AND p.valor_brl = abs(c.valor_brl) AND p.data_compra <= c.data_compra) AS candidatos,
       (SELECT count(*) FROM r p WHERE p.id_titular = c.id_titular
          AND p.id_estabelecimento = c.id_estabelecimento
          AND p.valor_brl = abs(c.valor_brl) AND p.data_compra <= c.data_compra) > 0 AS tem_compra
FROM r c WHERE c.valor_brl < 0
"""


def new_merchants_by_month(warehouse: Warehouse) -> DataFrame:
    """Merchants whose first transaction falls in each month, and merchants active then."""
    rows = star(warehouse, "dim_estabelecimento", "dim_data")
    first = (
        rows.groupBy("nome_estabelecimento")
        .agg(F.min("data_compra").alias("_first"))
        .groupBy(F.year("_first").alias("ano"), F.month("_first").alias("mes"))
        .agg(_rows().alias("qtd_novos"))
    )
    active = rows.groupBy("ano", "mes").agg(F.count_distinct("nome_estabelecimento").alias("qtd_ativos"))
    return first.join(active, ["ano", "mes"]).select("ano", "mes", "qtd_novos", "qtd_ativos").orderBy(
        "ano", "mes"
    )


NEW_MERCHANTS_BY_MONTH_SQL = """
WITH r AS (
  SELECT e.nome_estabelecimento, d.data_compra, d.ano, d.mes
  FROM fato_transacao f JOIN dim_estabelecimento e ON f.id_estabelecimento = e.id_estabelecimento
  JOIN dim_data d ON f.id_data = d.id_data
), firsts AS (
  SELECT CAST(year(min(data_compra)) AS INTEGER) AS ano, CAST(month(min(data_compra)) AS INTEGER) AS mes
  FROM r GROUP BY nome_estabelecimento
)
SELECT n.ano, n.mes, n.qtd_novos, a.qtd_ativos
FROM (SELECT ano, mes, count(*) AS qtd_novos FROM firsts GROUP BY 1, 2) n
JOIN (SELECT ano, mes, count(DISTINCT nome_estabelecimento) AS qtd_ativos FROM r GROUP BY 1, 2) a
  ON n.ano = a.ano AND n.mes = a.mes
"""


def card_activity_span(warehouse: Warehouse) -> DataFrame:
    """Per card: first and last purchase date, statements and transactions."""
    return (
        star(warehouse, "dim_titular", "dim_data")
        .groupBy("nome_titular", "final_cartao")
        .agg(
            F.min("data_compra").alias("primeira_compra"),
            F.max("data_compra").alias("ultima_compra"),
            F.count_distinct("arquivo_origem").alias("qtd_arquivos"),
            _rows().alias("qtd_transacoes"),
        )
        .orderBy("nome_titular", "final_cartao")
    )


CARD_ACTIVITY_SPAN_SQL = """
SELECT t.nome_titular, t.final_cartao, min(d.data_compra) AS primeira_compra,
       max(d.data_compra) AS ultima_compra, count(DISTINCT f.arquivo_origem) AS qtd_arquivos,
       count(*) AS qtd_transacoes
FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY 1, 2
"""
