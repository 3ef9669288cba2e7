"""All business reports from one pass over the fact.

The fact is joined to its four dimensions once and aggregated by all the column
sets that the reports need, in one shuffle.  These partial totals are few; every
report is then made from its own set.  The results equal those of
``cardstar.operators.reports``, one report at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions import credit, debit
from cardstar.operators import reports
from cardstar.schema import FACT_FOREIGN_KEYS, TOTAL
from cardstar.session import reliable_checkpoint
from cardstar.sources.warehouse import Warehouse

#: Columns of each set.  ``tem_*`` tells whether the dimension has the row: orphans stay out of the reports that join it.
SETS = {
    "card": ["tem_titular", "nome_titular", "final_cartao"],
    "holder_month": ["tem_titular", "tem_data", "nome_titular", "ano", "mes", "nome_mes"],
    "month": ["tem_data", "ano", "mes", "nome_mes"],
    "weekday": ["tem_data", "dia_semana", "nome_dia"],
    "category": ["tem_categoria", "nome_categoria"],
    "merchant": ["tem_estabelecimento", "nome_estabelecimento"],
    "instalment": ["total_parcelas", "parcela_texto"],
    "holder_category": ["tem_titular", "tem_categoria", "nome_titular", "nome_categoria"],
    "quarter": ["tem_data", "tem_categoria", "ano", "trimestre", "nome_categoria"],
    "all_by_date": ["completa", "data_compra"],
    "all_by_card": ["completa", "id_titular"],
    "all_by_category": ["completa", "id_categoria"],
    "all_by_merchant": ["completa", "id_estabelecimento"],
}
_COLUMNS = [*dict.fromkeys(c for columns in SETS.values() for c in columns)]


def partial_totals(warehouse: Warehouse) -> DataFrame:
    """Counts and sums of the fact for every row of every set; ``conjunto`` names the set."""
    rows, found = warehouse.fato_transacao, []
    for key, dim in FACT_FOREIGN_KEYS.items():
        flag = "tem_" + dim.removeprefix("dim_")
        rows = rows.join(warehouse.table(dim).withColumn(flag, F.lit(True)), key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
        found.append(F.col(flag))
    whole = found[0] & found[1] & found[2] & found[3]
    value = F.col("valor_brl")
    narrow = rows.withColumn("completa", whole).select(*_COLUMNS, "valor_brl", "valor_usd")
    grouped = narrow.groupingSets([[F.col(c) for c in columns] for columns in SETS.values()], *[F.col(c) for c in _COLUMNS]).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("qtd"),
        F.count_if(value > 0).alias("qtd_debitos"),
        F.count_if(value < 0).alias("qtd_creditos"),
        F.count("valor_brl").alias("qtd_valores"),
        F.sum("valor_brl").alias("soma"),
        F.sum(debit(value)).alias("debitos"),
        F.sum(credit(value)).alias("creditos"),
        F.sum("valor_usd").alias("usd"),
        F.min(F.when(value > 0, value)).alias("menor_debito"),
        F.max(F.when(value > 0, value)).alias("maior_debito"),
        F.min(F.when(value < 0, value)).alias("maior_credito"),
    )
    # The bit of a column is set where it is not part of the set; the first column has the highest.
    number = {name: int("".join("01"[c not in columns] for c in _COLUMNS), 2) for name, columns in SETS.items()}
    names = F.create_map(*[F.lit(x) for name, bits in number.items() for x in (bits, name)])
    return grouped.withColumn("conjunto", names[F.col("_set").cast("int")]).drop("_set")


def _count(column: str, name: str) -> Column:
    return F.sum(column).cast("bigint").alias(name)


def _total(column: str, name: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL).alias(name)


def _net(name: str) -> Column:
    return F.sum("soma").cast(TOTAL).alias(name)


def _mean(amount: str, count: str, name: str) -> Column:
    """Exact sum over count, rounded once."""
    return F.round(F.try_divide(F.sum(amount).cast(TOTAL), F.sum(count).cast("bigint")), 2).cast(TOTAL).alias(name)


def _summary(totals: DataFrame) -> DataFrame:
    """The one-row summary; distinct values are the rows of their sets."""
    rows = totals.where("completa")

    def of(name: str) -> Column:
        return F.col("conjunto") == f"all_by_{name}"

    by_date = rows.select(
        "*", *[F.when(of("date"), F.col(c)).alias(f"_{c}") for c in ("qtd", "soma", "debitos", "creditos", "usd", "qtd_debitos", "data_compra")]
    )
    return by_date.agg(
        F.coalesce(F.sum("_qtd"), F.lit(0)).cast("bigint").alias("total_registros"),
        F.count("_data_compra").alias("total_dias"),
        *[F.count_if(of(name)).alias(f"total_{label}") for name, label in (("card", "titulares"), ("category", "categorias"), ("merchant", "estabelecimentos"))],
        F.sum("_soma").cast(TOTAL).alias("total_liquido_brl"),
        F.sum("_debitos").cast(TOTAL).alias("total_debitos_brl"),
        F.sum("_creditos").cast(TOTAL).alias("total_creditos_brl"),
        F.sum("_usd").cast(TOTAL).alias("total_usd"),
        _mean("_debitos", "_qtd_debitos", "media_debito_brl"),
        F.min("_data_compra").alias("primeira_transacao"),
        F.max("_data_compra").alias("ultima_transacao"),
    )


def report_frames(totals: DataFrame) -> dict[str, DataFrame]:
    """Every report by name, made from ``partial_totals``."""

    def grouped(name: str, amounts: str | None, labels: list, *measures: Column) -> DataFrame:
        """Groups of one set that have rows of the kind ``amounts`` counts, orphans left out."""
        rows = totals.where(F.col("conjunto") == name)
        for flag in (c for c in SETS[name] if c.startswith("tem_")):
            rows = rows.where(F.col(flag))
        return (rows.where(F.col(amounts) > 0) if amounts else rows).groupBy(*labels).agg(*measures)

    debits = [_count("qtd_debitos", "qtd_transacoes"), _total("debitos", "total_brl")]
    credits = [_count("qtd_creditos", "qtd_estornos"), _total("creditos", "total_estornos_brl")]
    mean = _mean("debitos", "qtd_debitos", "media_brl")
    split = [_total("debitos", "total_debitos"), _total("creditos", "total_creditos")]
    kind = F.when(F.col("total_parcelas") == 1, reports.SINGLE_PAYMENT).when(F.col("total_parcelas") > 1, reports.INSTALMENT_PLAN).otherwise(reports.UNIDENTIFIED)
    by_holder = grouped("holder_category", "qtd_debitos", ["nome_titular", "nome_categoria"], *debits)

    def top(name: str, label: str, k: int) -> DataFrame:
        return grouped(name, "qtd_debitos", [label], *debits, mean).orderBy(F.desc("total_brl"), label).limit(k)

    return {
        "spend_by_card": grouped(
            "card", None, ["nome_titular", "final_cartao"], _count("qtd", "qtd_transacoes"), _net("total_brl"), *split, _mean("soma", "qtd_valores", "media_por_transacao")
        ),
        "holder_monthly_spend": grouped("holder_month", None, ["nome_titular", "ano", "mes", "nome_mes"], _count("qtd", "qtd_transacoes"), _net("total_brl")),
        "top_categories": top("category", "nome_categoria", 10),
        "monthly_trend": grouped("month", None, ["ano", "mes", "nome_mes"], _count("qtd", "qtd_transacoes"), _net("total_liquido"), *split),
        "holder_comparison": grouped(
            "card", "qtd_debitos", ["nome_titular"], *debits, _mean("debitos", "qtd_debitos", "media_por_transacao"),
            F.min("menor_debito").alias("menor_valor"), F.max("maior_debito").alias("maior_valor"), F.count("final_cartao").alias("qtd_cartoes"),
        ),
        "top_merchants": top("merchant", "nome_estabelecimento", 15),
        "payment_type_split": grouped("instalment", "qtd_debitos", [kind.alias("tipo_compra")], *debits, mean),
        "installment_distribution": grouped(
            "instalment", "qtd_debitos", ["total_parcelas", F.col("parcela_texto").alias("exemplo_parcela")], *debits
        ).where("total_parcelas IS NOT NULL"),
        "weekday_activity": grouped("weekday", "qtd_debitos", ["dia_semana", "nome_dia"], *debits, mean),
        "refunds_by_holder": grouped("card", "qtd_creditos", ["nome_titular"], *credits, F.min("maior_credito").alias("maior_estorno")),
        "refunds_by_category": grouped("category", "qtd_creditos", ["nome_categoria"], *credits),
        "category_rank_by_holder": by_holder.withColumn("ranking", F.rank().over(Window.partitionBy("nome_titular").orderBy(F.desc("total_brl")))),
        "quarterly_category_spend": grouped("quarter", "qtd_debitos", ["ano", "trimestre", "nome_categoria"], *debits),
        "warehouse_summary": _summary(totals),
    }


def figures(name: str, report: DataFrame) -> DataFrame:
    """One row per report row and measure: its bigint and decimal columns are measures, the others labels in their order."""
    measures = [c for c, kind in report.dtypes if kind == "bigint" or kind.startswith("decimal")]
    labels = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in report.columns if c not in measures]
    labels += [F.lit("")] * (4 - len(labels))
    values = F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).cast(TOTAL).alias("valor")) for m in measures])
    return report.select(F.lit(name).alias("relatorio"), *[x.alias(f"rotulo_{i}") for i, x in enumerate(labels, 1)], F.inline(values))


def report_pack(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write every report as a table below ``folder``, the list of foreign transactions too, and return all figures as one table."""
    spark = warehouse.fato_transacao.sparkSession
    frames = report_frames(reliable_checkpoint(partial_totals(warehouse)))
    for name, report in frames.items():
        report.coalesce(1).write.parquet(f"{folder}/{name}")
    reports.foreign_transactions(warehouse).write.parquet(f"{folder}/foreign_transactions")
    packed = [figures(name, spark.read.parquet(f"{folder}/{name}")) for name in frames]
    result = packed[0]
    for more in packed[1:]:
        result = result.union(more)
    return result
