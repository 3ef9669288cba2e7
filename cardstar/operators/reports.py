"""Business reports over the stored warehouse.

Each report inner-joins the fact to the dimensions it names, so fact rows
with an orphaned id drop out; groups are by dimension *names*, so a name
stored under two ids is one group.  Debits are positive ``valor_brl``,
credits negative (refunds and bill payments alike).  Means are the exact
sum over the count, rounded half away from zero once.

Every aggregation is a partial (map-side) hash aggregate followed by one
exchange on the group key, so a hot key is combined before the shuffle.

The ``*_SQL`` constants state the same reports in DuckDB SQL over views
named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions import credit_total, debit_total, exact_mean, total
from cardstar.schema import TOTAL
from cardstar.sources.warehouse import Warehouse

# Join key of each dimension.
_DIM_ID = {
    "dim_data": "id_data",
    "dim_titular": "id_titular",
    "dim_categoria": "id_categoria",
    "dim_estabelecimento": "id_estabelecimento",
}


def _rows():
    return F.count(F.lit(1))


def star(warehouse: Warehouse, *dims: str) -> DataFrame:
    """The fact inner-joined by id to the named dimensions."""
    out = warehouse.fato_transacao
    for dim in dims:
        out = out.join(warehouse.table(dim), _DIM_ID[dim])
    return out


def _debits(df: DataFrame) -> DataFrame:
    return df.where(F.col("valor_brl") > 0)


def _credits(df: DataFrame) -> DataFrame:
    return df.where(F.col("valor_brl") < 0)


def mean_sql(amount: str, places: int = 2, dtype: str = "DECIMAL(22,2)") -> str:
    """DuckDB: exact mean of a 2-place decimal, rounded half away from zero."""
    units = f"CAST(sum({amount}) * {10**places} AS HUGEINT)"
    n = f"count({amount})"
    rounded = f"(sign({units}) * ((2 * abs({units}) + {n}) // (2 * {n})))"
    unit = f"{10**-places:.{places}f}::DECIMAL(38,{places})"
    return f"CAST(CAST({rounded} AS DECIMAL(38,0)) * {unit} AS {dtype})"


def _sum_sql(expr: str) -> str:
    return f"CAST(sum({expr}) AS DECIMAL(22,2))"


_DEBITS_SQL = "CAST(coalesce(sum(CASE WHEN f.valor_brl > 0 THEN f.valor_brl ELSE 0 END), 0) AS DECIMAL(22,2))"
_CREDITS_SQL = "CAST(coalesce(sum(CASE WHEN f.valor_brl < 0 THEN f.valor_brl ELSE 0 END), 0) AS DECIMAL(22,2))"


def spend_by_card(warehouse: Warehouse) -> DataFrame:
    """Net, debit and credit totals per card (holder name and suffix)."""
    return (
        star(warehouse, "dim_titular")
        .groupBy("nome_titular", "final_cartao")
        .agg(
            _rows().alias("qtd_transacoes"),
            total(F.col("valor_brl")).alias("total_brl"),
            debit_total(F.col("valor_brl")).alias("total_debitos"),
            credit_total(F.col("valor_brl")).alias("total_creditos"),
            exact_mean(F.col("valor_brl")).alias("media_por_transacao"),
        )
        .orderBy(F.desc("total_brl"), "nome_titular", "final_cartao")
    )


SPEND_BY_CARD_SQL = f"""
SELECT t.nome_titular, t.final_cartao, count(*) AS qtd_transacoes,
       {_sum_sql("f.valor_brl")} AS total_brl, {_DEBITS_SQL} AS total_debitos,
       {_CREDITS_SQL} AS total_creditos, {mean_sql("f.valor_brl")} AS media_por_transacao
FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
GROUP BY t.nome_titular, t.final_cartao
"""


def holder_monthly_spend(warehouse: Warehouse) -> DataFrame:
    """Net spend per holder name and purchase month, cards merged."""
    return (
        star(warehouse, "dim_titular", "dim_data")
        .groupBy("nome_titular", "ano", "mes", "nome_mes")
        .agg(_rows().alias("qtd_transacoes"), total(F.col("valor_brl")).alias("total_brl"))
        .orderBy("nome_titular", "ano", "mes")
    )


HOLDER_MONTHLY_SPEND_SQL = f"""
SELECT t.nome_titular, d.ano, d.mes, d.nome_mes, count(*) AS qtd_transacoes,
       {_sum_sql("f.valor_brl")} AS total_brl
FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY t.nome_titular, d.ano, d.mes, d.nome_mes
"""


def _top_debits(warehouse: Warehouse, dim: str, name: str, k: int) -> DataFrame:
    return (
        _debits(star(warehouse, dim))
        .groupBy(name)
        .agg(
            _rows().alias("qtd_transacoes"),
            total(F.col("valor_brl")).alias("total_brl"),
            exact_mean(F.col("valor_brl")).alias("media_brl"),
        )
        .orderBy(F.desc("total_brl"), name)
        .limit(k)
    )


def top_categories(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` categories with the largest debit totals; ties by name."""
    return _top_debits(warehouse, "dim_categoria", "nome_categoria", k)


def _top_debits_sql(dim: str, key: str, name: str, k: int) -> str:
    return f"""
SELECT x.{name}, count(*) AS qtd_transacoes, {_sum_sql("f.valor_brl")} AS total_brl,
       {mean_sql("f.valor_brl")} AS media_brl
FROM fato_transacao f JOIN {dim} x ON f.{key} = x.{key}
WHERE f.valor_brl > 0
GROUP BY x.{name}
ORDER BY total_brl DESC, x.{name}
LIMIT {k}
"""


TOP_CATEGORIES_SQL = _top_debits_sql("dim_categoria", "id_categoria", "nome_categoria", 10)


def monthly_trend(warehouse: Warehouse) -> DataFrame:
    """Net, debit and credit totals per purchase month."""
    return (
        star(warehouse, "dim_data")
        .groupBy("ano", "mes", "nome_mes")
        .agg(
            _rows().alias("qtd_transacoes"),
            total(F.col("valor_brl")).alias("total_liquido"),
            debit_total(F.col("valor_brl")).alias("total_debitos"),
            credit_total(F.col("valor_brl")).alias("total_creditos"),
        )
        .orderBy("ano", "mes", "nome_mes")
    )


MONTHLY_TREND_SQL = f"""
SELECT d.ano, d.mes, d.nome_mes, count(*) AS qtd_transacoes,
       {_sum_sql("f.valor_brl")} AS total_liquido, {_DEBITS_SQL} AS total_debitos,
       {_CREDITS_SQL} AS total_creditos
FROM fato_transacao f JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano, d.mes, d.nome_mes
"""


def holder_comparison(warehouse: Warehouse) -> DataFrame:
    """Debit statistics per holder name, with the number of cards that have debits."""
    return (
        _debits(star(warehouse, "dim_titular"))
        .groupBy("nome_titular")
        .agg(
            _rows().alias("qtd_transacoes"),
            total(F.col("valor_brl")).alias("total_brl"),
            exact_mean(F.col("valor_brl")).alias("media_por_transacao"),
            F.min("valor_brl").alias("menor_valor"),
            F.max("valor_brl").alias("maior_valor"),
            F.count_distinct("final_cartao").alias("qtd_cartoes"),
        )
        .orderBy(F.desc("total_brl"), "nome_titular")
    )


HOLDER_COMPARISON_SQL = f"""
SELECT t.nome_titular, count(*) AS qtd_transacoes, {_sum_sql("f.valor_brl")} AS total_brl,
       {mean_sql("f.valor_brl")} AS media_por_transacao,
       min(f.valor_brl) AS menor_valor, max(f.valor_brl) AS maior_valor,
       count(DISTINCT t.final_cartao) AS qtd_cartoes
FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
WHERE f.valor_brl > 0
GROUP BY t.nome_titular
"""


def top_merchants(warehouse: Warehouse, k: int = 15) -> DataFrame:
    """The ``k`` merchants with the largest debit totals; ties by name."""
    return _top_debits(warehouse, "dim_estabelecimento", "nome_estabelecimento", k)


TOP_MERCHANTS_SQL = _top_debits_sql(
    "dim_estabelecimento", "id_estabelecimento", "nome_estabelecimento", 15
)

# Payment-type labels of the split report.
SINGLE_PAYMENT = "À vista (Única)"
INSTALMENT_PLAN = "Parcelado"
UNIDENTIFIED = "Não identificado"


def payment_type_split(warehouse: Warehouse) -> DataFrame:
    """Debits split into single payments, instalment plans and unidentified."""
    plan = F.col("total_parcelas")
    kind = (
        F.when(plan == 1, F.lit(SINGLE_PAYMENT))
        .when(plan > 1, F.lit(INSTALMENT_PLAN))
        .otherwise(F.lit(UNIDENTIFIED))
    )
    return (
        _debits(warehouse.fato_transacao)
        .groupBy(kind.alias("tipo_compra"))
        .agg(
            _rows().alias("qtd_transacoes"),
            total(F.col("valor_brl")).alias("total_brl"),
            exact_mean(F.col("valor_brl")).alias("media_brl"),
        )
        .orderBy(F.desc("total_brl"), "tipo_compra")
    )


PAYMENT_TYPE_SPLIT_SQL = f"""
SELECT CASE WHEN f.total_parcelas = 1 THEN '{SINGLE_PAYMENT}'
            WHEN f.total_parcelas > 1 THEN '{INSTALMENT_PLAN}'
            ELSE '{UNIDENTIFIED}' END AS tipo_compra,
       count(*) AS qtd_transacoes, {_sum_sql("f.valor_brl")} AS total_brl,
       {mean_sql("f.valor_brl")} AS media_brl
FROM fato_transacao f
WHERE f.valor_brl > 0
GROUP BY 1
"""


def installment_distribution(warehouse: Warehouse) -> DataFrame:
    """Debit counts and totals per plan length and instalment text."""
    return (
        _debits(warehouse.fato_transacao)
        .where(F.col("total_parcelas").isNotNull())
        .groupBy("total_parcelas", F.col("parcela_texto").alias("exemplo_parcela"))
        .agg(_rows().alias("qtd_transacoes"), total(F.col("valor_brl")).alias("total_brl"))
        .orderBy("total_parcelas", F.desc("qtd_transacoes"), "exemplo_parcela")
    )


INSTALLMENT_DISTRIBUTION_SQL = f"""
SELECT f.total_parcelas, f.parcela_texto AS exemplo_parcela, count(*) AS qtd_transacoes,
       {_sum_sql("f.valor_brl")} AS total_brl
FROM fato_transacao f
WHERE f.valor_brl > 0 AND f.total_parcelas IS NOT NULL
GROUP BY f.total_parcelas, f.parcela_texto
"""


def weekday_activity(warehouse: Warehouse) -> DataFrame:
    """Debit activity per weekday, busiest first."""
    return (
        _debits(star(warehouse, "dim_data"))
        .groupBy("dia_semana", "nome_dia")
        .agg(
            _rows().alias("qtd_transacoes"),
            total(F.col("valor_brl")).alias("total_brl"),
            exact_mean(F.col("valor_brl")).alias("media_brl"),
        )
        .orderBy(F.desc("qtd_transacoes"), "dia_semana")
    )


WEEKDAY_ACTIVITY_SQL = f"""
SELECT d.dia_semana, d.nome_dia, count(*) AS qtd_transacoes,
       {_sum_sql("f.valor_brl")} AS total_brl, {mean_sql("f.valor_brl")} AS media_brl
FROM fato_transacao f JOIN dim_data d ON f.id_data = d.id_data
WHERE f.valor_brl > 0
GROUP BY d.dia_semana, d.nome_dia
"""


def refunds_by_holder(warehouse: Warehouse) -> DataFrame:
    """Credits per holder name; the largest credit is the most negative value."""
    return (
        _credits(star(warehouse, "dim_titular"))
        .groupBy("nome_titular")
        .agg(
            _rows().alias("qtd_estornos"),
            total(F.col("valor_brl")).alias("total_estornos_brl"),
            F.min("valor_brl").alias("maior_estorno"),
        )
        .orderBy("total_estornos_brl", "nome_titular")
    )


REFUNDS_BY_HOLDER_SQL = f"""
SELECT t.nome_titular, count(*) AS qtd_estornos, {_sum_sql("f.valor_brl")} AS total_estornos_brl,
       min(f.valor_brl) AS maior_estorno
FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
WHERE f.valor_brl < 0
GROUP BY t.nome_titular
"""


def refunds_by_category(warehouse: Warehouse) -> DataFrame:
    """Credits per category."""
    return (
        _credits(star(warehouse, "dim_categoria"))
        .groupBy("nome_categoria")
        .agg(_rows().alias("qtd_estornos"), total(F.col("valor_brl")).alias("total_estornos_brl"))
        .orderBy("total_estornos_brl", "nome_categoria")
    )


REFUNDS_BY_CATEGORY_SQL = f"""
SELECT c.nome_categoria, count(*) AS qtd_estornos, {_sum_sql("f.valor_brl")} AS total_estornos_brl
FROM fato_transacao f JOIN dim_categoria c ON f.id_categoria = c.id_categoria
WHERE f.valor_brl < 0
GROUP BY c.nome_categoria
"""


def foreign_transactions(warehouse: Warehouse) -> DataFrame:
    """Row-level list of foreign-currency transactions (positive USD)."""
    return (
        star(warehouse, "dim_titular", "dim_data", "dim_estabelecimento")
        .where(F.col("valor_usd") > 0)
        .select(
            "nome_titular",
            "ano",
            "mes",
            "nome_mes",
            "nome_estabelecimento",
            "valor_usd",
            "cotacao",
            "valor_brl",
        )
        .orderBy("ano", "mes", "nome_titular", "nome_estabelecimento", "valor_brl")
    )


FOREIGN_TRANSACTIONS_SQL = """
SELECT t.nome_titular, d.ano, d.mes, d.nome_mes, e.nome_estabelecimento,
       f.valor_usd, f.cotacao, f.valor_brl
FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_estabelecimento e ON f.id_estabelecimento = e.id_estabelecimento
WHERE f.valor_usd > 0
"""


def category_rank_by_holder(warehouse: Warehouse) -> DataFrame:
    """Each holder's categories ranked by debit total; ties share a rank.

    The window runs after aggregation, over one row per category of a
    holder, so its partitions stay small however many lines there are.
    """
    totals = (
        _debits(star(warehouse, "dim_titular", "dim_categoria"))
        .groupBy("nome_titular", "nome_categoria")
        .agg(_rows().alias("qtd_transacoes"), total(F.col("valor_brl")).alias("total_brl"))
    )
    by_total = Window.partitionBy("nome_titular").orderBy(F.desc("total_brl"))
    return totals.withColumn("ranking", F.rank().over(by_total)).orderBy(
        "nome_titular", "ranking", "nome_categoria"
    )


CATEGORY_RANK_BY_HOLDER_SQL = f"""
SELECT nome_titular, nome_categoria, qtd_transacoes, total_brl,
       CAST(rank() OVER (PARTITION BY nome_titular ORDER BY total_brl DESC) AS INTEGER) AS ranking
FROM (
  SELECT t.nome_titular, c.nome_categoria, count(*) AS qtd_transacoes,
         {_sum_sql("f.valor_brl")} AS total_brl
  FROM fato_transacao f JOIN dim_titular t ON f.id_titular = t.id_titular
  JOIN dim_categoria c ON f.id_categoria = c.id_categoria
  WHERE f.valor_brl > 0
  GROUP BY t.nome_titular, c.nome_categoria
)
"""


def quarterly_category_spend(warehouse: Warehouse) -> DataFrame:
    """Debit totals per year, quarter and category."""
    return (
        _debits(star(warehouse, "dim_data", "dim_categoria"))
        .groupBy("ano", "trimestre", "nome_categoria")
        .agg(_rows().alias("qtd_transacoes"), total(F.col("valor_brl")).alias("total_brl"))
        .orderBy("ano", "trimestre", F.desc("total_brl"), "nome_categoria")
    )


QUARTERLY_CATEGORY_SPEND_SQL = f"""
SELECT d.ano, d.trimestre, c.nome_categoria, count(*) AS qtd_transacoes,
       {_sum_sql("f.valor_brl")} AS total_brl
FROM fato_transacao f JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_categoria c ON f.id_categoria = c.id_categoria
WHERE f.valor_brl > 0
GROUP BY d.ano, d.trimestre, c.nome_categoria
"""


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """One-row summary over the fact joined to all four dimensions."""
    v = F.col("valor_brl")
    positive = F.when(v > 0, v)
    return star(
        warehouse, "dim_data", "dim_titular", "dim_categoria", "dim_estabelecimento"
    ).agg(
        _rows().alias("total_registros"),
        F.count_distinct("data_compra").alias("total_dias"),
        F.count_distinct("id_titular").alias("total_titulares"),
        F.count_distinct("id_categoria").alias("total_categorias"),
        F.count_distinct("id_estabelecimento").alias("total_estabelecimentos"),
        total(v).alias("total_liquido_brl"),
        F.sum(F.when(v > 0, v).otherwise(0)).cast(TOTAL).alias("total_debitos_brl"),
        F.sum(F.when(v < 0, v).otherwise(0)).cast(TOTAL).alias("total_creditos_brl"),
        total(F.col("valor_usd")).alias("total_usd"),
        exact_mean(positive).alias("media_debito_brl"),
        F.min("data_compra").alias("primeira_transacao"),
        F.max("data_compra").alias("ultima_transacao"),
    )


WAREHOUSE_SUMMARY_SQL = f"""
SELECT count(*) AS total_registros, count(DISTINCT d.data_compra) AS total_dias,
       count(DISTINCT f.id_titular) AS total_titulares,
       count(DISTINCT f.id_categoria) AS total_categorias,
       count(DISTINCT f.id_estabelecimento) AS total_estabelecimentos,
       {_sum_sql("f.valor_brl")} AS total_liquido_brl,
       CAST(sum(CASE WHEN f.valor_brl > 0 THEN f.valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_debitos_brl,
       CAST(sum(CASE WHEN f.valor_brl < 0 THEN f.valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_creditos_brl,
       {_sum_sql("f.valor_usd")} AS total_usd,
       {mean_sql("CASE WHEN f.valor_brl > 0 THEN f.valor_brl END")} AS media_debito_brl,
       min(d.data_compra) AS primeira_transacao, max(d.data_compra) AS ultima_transacao
FROM fato_transacao f JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_titular t ON f.id_titular = t.id_titular
JOIN dim_categoria c ON f.id_categoria = c.id_categoria
JOIN dim_estabelecimento e ON f.id_estabelecimento = e.id_estabelecimento
"""
