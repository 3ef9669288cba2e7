"""Statement deliveries as a stream.

The manifest of deliveries is read with Spark's file stream source, in
file order, and every micro-batch is handled in ``foreachBatch``.  Each
batch writes only into folders named after its batch id, with overwrite,
so a batch replayed after a failure rewrites the same files: together with
the stream checkpoint this loses and repeats nothing.

A later delivery of a path replaces the earlier one.  Batches record their
deliveries; readers keep, per path, the latest delivery by arrival time
then delivery id, which makes the result independent of how arrivals were
cut into batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.operators import cleaning
from cardstar.operators.cleaning_sql import over_current_lines
from cardstar.schema import TOTAL
from cardstar.sources import landing

BATCH = "lote"

INGEST_COLUMNS = [
    "id_entrega",
    "caminho",
    "linha",
    "data_compra",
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
    "arquivo_origem",
]
DELIVERY_COLUMNS = ["id_entrega", "caminho", "recebido_em", "data_fatura"]


def delivery_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Manifest files landing in ``folder`` as a stream."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, output: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(output, table, f"{BATCH}={batch_id}"))


def _latest_in_batch(batch: DataFrame) -> DataFrame:
    """Deliveries of a batch, listed once, with a path's earlier deliveries dropped."""
    return landing.current_deliveries(batch)


def _cleaned(batch: DataFrame, lines: DataFrame) -> DataFrame:
    return cleaning.clean_lines(landing.current_lines(batch, landing.lines_of(batch, lines), check="lazy"))


def _record_deliveries(batch: DataFrame, output: str, batch_id: int) -> None:
    _write_batch(_latest_in_batch(batch).select(*DELIVERY_COLUMNS), output, "entregas", batch_id)


def ingest_batch(batch: DataFrame, lines: DataFrame, output: str, batch_id: int) -> None:
    """Record a batch's deliveries and their cleaned lines, those with an invalid date included."""
    _record_deliveries(batch, output, batch_id)
    cleaned = _cleaned(batch, lines).select(*INGEST_COLUMNS, F.col("_data_bruta").alias("data_de_compra"))
    _write_batch(cleaned, output, "linhas", batch_id)


def total_batch(batch: DataFrame, lines: DataFrame, output: str, batch_id: int) -> None:
    """Record a batch's deliveries and what each adds to the card-month totals; no line is written."""
    _record_deliveries(batch, output, batch_id)
    amount = F.col("valor_brl")
    valid = _cleaned(batch, lines).where(F.col("data_compra").isNotNull())
    partials = valid.groupBy("id_entrega", "caminho", "nome_titular", "final_cartao", "ano", "mes").agg(
        F.count(F.lit(1)).alias("qtd_transacoes"),
        F.sum(amount).cast(TOTAL).alias("total_brl"),
        F.sum(F.when(amount > 0, amount).otherwise(0)).cast(TOTAL).alias("total_debitos"),
        F.sum(F.when(amount < 0, amount).otherwise(0)).cast(TOTAL).alias("total_creditos"),
    )
    _write_batch(partials, output, "parciais", batch_id)


def run_ingest(deliveries: DataFrame, lines: DataFrame, output: str, checkpoint: str, record: Callable = ingest_batch) -> None:
    """Run a stream over all available deliveries, then stop.

    ``record`` handles a batch: ``ingest_batch`` or ``total_batch``.
    """
    query = (
        deliveries.writeStream.foreachBatch(lambda batch, batch_id: record(batch, lines, output, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_delivery_ids(spark: SparkSession, output: str) -> DataFrame:
    """The latest recorded delivery of each path, and the batch that first recorded it.

    A delivery may be listed again in a later batch; only its first record counts.
    """
    recorded = spark.read.parquet(os.path.join(output, "entregas"))
    latest = Window.partitionBy("caminho").orderBy(F.desc("recebido_em"), F.desc("id_entrega"), BATCH)
    return recorded.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select("id_entrega", BATCH)


def _current_ingest(spark: SparkSession, output: str) -> DataFrame:
    lines = spark.read.parquet(os.path.join(output, "linhas"))
    return lines.join(current_delivery_ids(spark, output), ["id_entrega", BATCH], "left_semi")


def ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    """Cleaned lines of the latest delivery of every path."""
    return _current_ingest(spark, output).where(F.col("data_compra").isNotNull()).select(*INGEST_COLUMNS)


def ingested_rejects(spark: SparkSession, output: str) -> DataFrame:
    """Lines with an invalid purchase date of the latest delivery of every path."""
    return _current_ingest(spark, output).where(F.col("data_compra").isNull()).select("id_entrega", "caminho", "linha", "data_de_compra")


def card_month_totals(spark: SparkSession, output: str) -> DataFrame:
    """Per card and purchase month totals over the latest delivery of every path.

    Sums the per-delivery partial totals written by each batch, so a
    replaced delivery's contribution simply drops out.
    """
    partials = spark.read.parquet(os.path.join(output, "parciais"))
    current = partials.join(current_delivery_ids(spark, output), ["id_entrega", BATCH], "left_semi")
    return (
        current.groupBy("nome_titular", "final_cartao", "ano", "mes")
        .agg(
            F.sum("qtd_transacoes").cast("bigint").alias("qtd_transacoes"),
            F.sum("total_brl").cast(TOTAL).alias("total_brl"),
            F.sum("total_debitos").cast(TOTAL).alias("total_debitos"),
            F.sum("total_creditos").cast(TOTAL).alias("total_creditos"),
        )
        .orderBy("nome_titular", "final_cartao", "ano", "mes")
    )


# Late deliveries ---------------------------------------------------------------

LATE_AFTER_DAYS = 30
ARRIVAL_COLUMNS = ["id_entrega", "caminho", "data_fatura", "recebido_em"]
_MICROS = "_us"


def _hour() -> Column:
    return F.date_trunc("hour", "recebido_em")


def mark_deliveries(deliveries: DataFrame, before: date | None = None) -> DataFrame:
    """Each delivery with ``marca``: the largest statement date among deliveries
    that arrived strictly earlier.

    ``before`` is the largest statement date of all that arrived before the
    hour of the first of ``deliveries``.  Two levels keep every window small:
    arrivals are bucketed by hour; a running maximum over the hourly maxima
    (one row per hour) gives what came before each hour, and a window inside
    each hour gives the rest.
    """
    d = landing.unique_deliveries(deliveries).select(
        *ARRIVAL_COLUMNS, F.unix_micros("recebido_em").alias(_MICROS), _hour().alias("_hora")
    )
    before_hour = Window.orderBy("_hora").rowsBetween(Window.unboundedPreceding, -1)
    hours = _hourly_maxima(deliveries).select("_hora", F.max("_max_hora").over(before_hour).alias("_antes_hora"))
    earlier_in_hour = (
        Window.partitionBy("_hora").orderBy(_MICROS).rangeBetween(Window.unboundedPreceding, -1)
    )
    mark = F.greatest(F.lit(before).cast("date"), "_antes_hora", F.max("data_fatura").over(earlier_in_hour))
    return d.join(hours, "_hora").select(*ARRIVAL_COLUMNS, mark.alias("marca"))


def _hourly_maxima(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(_hour().alias("_hora")).agg(F.max("data_fatura").alias("_max_hora"))


def detect_late_batch(batch: DataFrame, output: str, batch_id: int, days: int = LATE_AFTER_DAYS) -> None:
    """Route a batch's deliveries to the late or on-time output.

    Earlier batches recorded when their deliveries arrived, so the mark
    depends on arrival times alone, and a delivery listed again is skipped.
    Of these records, a batch reads the hourly maxima and the deliveries of
    its own range of ids and hours.  A replayed batch reads the same earlier
    records as the first time.
    """
    spark = batch.sparkSession
    new = seen = landing.unique_deliveries(batch).select(*ARRIVAL_COLUMNS)
    before = None
    if batch_id > 0:
        earlier, maxima = (
            spark.read.parquet(os.path.join(output, table)).where(F.col(BATCH) < batch_id).drop(BATCH) for table in ("marcas", "horas")
        )
        ids = new.agg(F.min("id_entrega"), F.max("id_entrega")).first()
        new = new.join(earlier.where(F.col("id_entrega").between(*ids)), "id_entrega", "left_anti")
        first, last = (
            F.timestamp_micros(F.lit(us).cast("bigint")) for us in new.agg(F.unix_micros(F.min(_hour())), F.unix_micros(F.max("recebido_em"))).first()
        )
        before = maxima.where(F.col("_hora") < first).agg(F.max("_max_hora")).first()[0]
        seen = earlier.where(F.col("recebido_em").between(first, last)).unionByName(new)
    marked = mark_deliveries(seen, before).join(new.select("id_entrega"), "id_entrega", "left_semi")
    behind = F.datediff("marca", "data_fatura")
    late = F.coalesce(behind > days, F.lit(False))
    _write_batch(marked.where(late).withColumn("dias_atraso", behind), output, "atrasadas", batch_id)
    _write_batch(marked.where(~late), output, "no_prazo", batch_id)
    _write_batch(new, output, "marcas", batch_id)
    _write_batch(_hourly_maxima(new), output, "horas", batch_id)


def run_late_detection(deliveries: DataFrame, output: str, checkpoint: str) -> None:
    query = (
        deliveries.writeStream.foreachBatch(lambda b, i: detect_late_batch(b, output, i))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def late_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output, "atrasadas")).drop(BATCH)


STATEMENT_STREAM_INGEST_SQL = over_current_lines(
    f"SELECT {', '.join(INGEST_COLUMNS)} FROM staging"
)

STREAM_CARD_MONTH_TOTALS_SQL = over_current_lines(
    """
SELECT nome_titular, final_cartao, ano, mes, count(*) AS qtd_transacoes,
       CAST(sum(valor_brl) AS DECIMAL(22,2)) AS total_brl,
       CAST(sum(CASE WHEN valor_brl > 0 THEN valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_debitos,
       CAST(sum(CASE WHEN valor_brl < 0 THEN valor_brl ELSE 0 END) AS DECIMAL(22,2)) AS total_creditos
FROM staging GROUP BY nome_titular, final_cartao, ano, mes
"""
)

STREAM_LATE_STATEMENT_DETECTION_SQL = """
WITH d AS (SELECT DISTINCT id_entrega, caminho, data_fatura, recebido_em FROM statement_files),
m AS (
  SELECT a.id_entrega, a.caminho, a.data_fatura, a.recebido_em,
         (SELECT max(b.data_fatura) FROM d b WHERE b.recebido_em < a.recebido_em) AS marca
  FROM d a
)
SELECT id_entrega, caminho, data_fatura, recebido_em, marca,
       CAST(marca - data_fatura AS INTEGER) AS dias_atraso
FROM m WHERE marca IS NOT NULL AND marca - data_fatura > 30
"""
