"""Monthly, holder and category totals that follow the deliveries, without reading history again.

Between runs two small tables are stored: the totals, and which delivery of each
path they contain.  A run looks for paths whose latest delivery is another one,
adds its lines and takes back those of the delivery it replaces.  Only these
deliveries' lines are read; the stored fact is read for the first totals alone.
Both tables change together, as a new version, so a stopped run has done nothing
and the next one does its work.  The order and grouping of deliveries don't matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.functions import credit, debit
from cardstar.operators import cleaning
from cardstar.schema import TOTAL
from cardstar.sources import landing, versions
from cardstar.sources.warehouse import Warehouse

KEY = ["visao", "ano", "periodo", "nome"]
SUMS = ["total_liquido", "total_debitos", "total_creditos"]
_ARRIVAL = "struct(recebido_em, id_entrega)"


def view_totals(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Totals of rows (ano, mes, trimestre, nome_titular, nome_categoria, valor_brl) in all three views, times ``sign``.

    ``tem_titular`` and ``tem_categoria`` tell which of a row's names exist.
    """
    views = F.expr("""filter(array(
        struct('mes' AS visao, ano, mes AS periodo, '' AS nome, true AS tem),
        struct('titular' AS visao, ano, mes AS periodo, nome_titular AS nome, tem_titular AS tem),
        struct('categoria' AS visao, ano, trimestre AS periodo, nome_categoria AS nome, tem_categoria AS tem)), v -> v.tem)""")
    value = F.col("valor_brl")
    amounts = zip(SUMS, (value, debit(value), credit(value)), strict=True)
    return rows.select(F.inline(views), "valor_brl").groupBy(*KEY).agg(
        (F.count(F.lit(1)) * sign).alias("qtd_transacoes"), *[(F.coalesce(F.sum(x), F.lit(0)) * sign).cast(TOTAL).alias(name) for name, x in amounts]
    )


def _fact_rows(warehouse: Warehouse) -> DataFrame:
    """Stored transactions with a date; a missing holder or category only leaves them out of that view."""
    rows = warehouse.fato_transacao.join(warehouse.dim_data, "id_data")
    for key, dim, flag in (("id_titular", "dim_titular", "tem_titular"), ("id_categoria", "dim_categoria", "tem_categoria")):
        rows = rows.join(warehouse.table(dim).withColumn(flag, F.lit(True)), key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
    return rows


def _line_totals(files: DataFrame, lines: DataFrame, deliveries: DataFrame, sign: int) -> DataFrame:
    """Totals of the cleaned lines of some deliveries, one of each path at most."""
    chosen = files.join(deliveries.select("id_entrega"), "id_entrega", "left_semi")
    staged = cleaning.staging(landing.current_lines(chosen, landing.lines_of(chosen, lines)))
    return view_totals(staged.select("*", F.lit(True).alias("tem_titular"), F.lit(True).alias("tem_categoria")), sign)


def refresh_totals(spark: SparkSession, files: DataFrame, lines: DataFrame, warehouse: Callable[[], Warehouse], folder: str) -> DataFrame:
    """Bring the totals stored in ``folder`` up to date with the deliveries, and return them.

    ``warehouse`` gives the stored warehouse; it is asked only when ``folder`` has
    no totals yet.
    """
    before = versions.read_version(spark, folder)
    latest = landing.unique_deliveries(files).groupBy("caminho").agg(F.expr(f"max({_ARRIVAL}) AS ultima"))
    if before:
        totals = spark.read.parquet(*before.tables["totais"])
        contained = spark.read.parquet(*before.tables["entregas"])
    else:
        totals = view_totals(_fact_rows(warehouse()))
        contained = latest.limit(0)
    paths = latest.join(contained.withColumnRenamed("ultima", "contida"), "caminho", "full")
    changed = paths.where("ultima > contida OR contida IS NULL")
    if before and changed.isEmpty():
        return _shown(totals)

    number = versions.begin(spark, folder)
    tables = {name: [f"{versions.folder_of(folder, number)}/{name}"] for name in ("totais", "entregas")}
    kept = F.when(F.col("contida").isNull() | (F.col("ultima") > F.col("contida")), F.col("ultima")).otherwise(F.col("contida"))
    paths.select("caminho", kept.alias("ultima")).write.parquet(*tables["entregas"])
    added = _line_totals(files, lines, changed.select("ultima.id_entrega"), 1)
    taken_back = _line_totals(files, lines, changed.where("contida IS NOT NULL").select("contida.id_entrega"), -1)
    summed = totals.unionByName(added).unionByName(taken_back).groupBy(*KEY).agg(
        F.sum("qtd_transacoes").alias("qtd_transacoes"), *[F.sum(c).cast(TOTAL).alias(c) for c in SUMS]
    )
    summed.where("qtd_transacoes > 0").write.parquet(*tables["totais"])
    versions.publish(spark, folder, number, tables)
    return _shown(spark.read.parquet(*tables["totais"]))


def _shown(totals: DataFrame) -> DataFrame:
    return totals.select(*KEY, "qtd_transacoes", *SUMS)


def recomputed_totals(files: DataFrame, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """The same totals from the whole fact and all current lines, to check the stored ones."""
    staged = cleaning.staging(landing.current_lines(files, lines)).select("*", F.lit(True).alias("tem_titular"), F.lit(True).alias("tem_categoria"))
    used = ["ano", "mes", "trimestre", "nome_titular", "nome_categoria", "valor_brl", "tem_titular", "tem_categoria"]
    return _shown(view_totals(_fact_rows(warehouse).select(*used).unionByName(staged.select(*used))))
