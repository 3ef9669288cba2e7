"""Watch for monthly statements that an account should have sent but has not.

The manifest and the lines are one stream, grouped by delivery: a delivery counts
once both have been seen.  Lines are combined before the shuffle, so the stream
keeps one small row for each delivery.  Every micro-batch records when its
deliveries arrived and reports the gaps that have become visible, each once.  It
writes only into folders named after its id, so a batch repeated after a stop
writes the same again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.functions import month_index

BATCH = "lote"
GAP = ["conta", "ano", "mes"]
_ARRIVALS = f"conta long, mes_fatura int, recebido_em timestamp, {BATCH} long"


def counted_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Deliveries (conta, mes_fatura, recebido_em) that have a line; both inputs may be streams."""
    month = month_index(F.year("data_fatura"), F.month("data_fatura")).alias("mes_fatura")
    listed = deliveries.select("id_entrega", "conta", month, "recebido_em", F.lit(False).alias("tem_linha"))
    filled = lines.select("id_entrega", F.lit(True).alias("tem_linha"))
    both = listed.unionByName(filled, allowMissingColumns=True).groupBy("id_entrega").agg(
        F.max("conta").alias("conta"), F.max("mes_fatura").alias("mes_fatura"), F.max("recebido_em").alias("recebido_em"), F.max("tem_linha").alias("tem_linha")
    )
    return both.where("tem_linha AND recebido_em IS NOT NULL").select("conta", "mes_fatura", "recebido_em")


def missing_statements(arrivals: DataFrame) -> DataFrame:
    """Months that were missing at some moment: (conta, ano, mes, alerta_em, chegou_em).

    A month is missing from the moment when both an earlier and a later one have
    arrived, unless its own statement was there by then.  One window over the
    months of an account finds these moments, also for months that never came.
    """
    firsts = arrivals.groupBy("conta", "mes_fatura").agg(F.min("recebido_em").alias("chegou"))
    months = Window.partitionBy("conta").orderBy("mes_fatura")
    seen = firsts.select(
        "*",
        F.min("chegou").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("antes"),
        F.min("chegou").over(months.rowsBetween(1, Window.unboundedFollowing)).alias("depois"),
        F.lead("mes_fatura").over(months).alias("seguinte"),
    )
    gaps = F.expr("""concat(
        if(chegou > greatest(antes, depois) AND antes IS NOT NULL AND depois IS NOT NULL,
            array(struct(mes_fatura AS m, greatest(antes, depois) AS alerta_em, chegou AS chegou_em)), array()),
        if(seguinte > mes_fatura + 1,
            transform(sequence(mes_fatura + 1, seguinte - 1), m -> struct(m, greatest(least(antes, chegou), depois) AS alerta_em, CAST(NULL AS timestamp) AS chegou_em)), array()))""")
    found = seen.select("conta", F.inline(gaps))
    year, month = F.floor(F.col("m") / 12).cast("int").alias("ano"), (F.col("m") % 12 + 1).cast("int").alias("mes")
    return found.select("conta", year, month, "alerta_em", "chegou_em")


def recorded_arrivals(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_ARRIVALS).parquet(os.path.join(output, "chegadas"))


def _watch_batch(batch: DataFrame, output: str, batch_id: int) -> None:
    """Record the arrivals of a batch, and report new gaps of its accounts."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(os.path.join(output, "chegadas", f"{BATCH}={batch_id}"))
    known = recorded_arrivals(spark, output).where(F.col(BATCH) <= batch_id)
    touched = known.where(F.col(BATCH) == batch_id).select("conta").distinct()
    gaps = missing_statements(known.join(touched, "conta", "left_semi"))
    if batch_id > 0:
        reported = spark.read.parquet(os.path.join(output, "alertas")).where(F.col(BATCH) < batch_id)
        gaps = gaps.join(reported, GAP, "left_anti")
    gaps.write.mode("overwrite").parquet(os.path.join(output, "alertas", f"{BATCH}={batch_id}"))


def watch(deliveries: DataFrame, lines: DataFrame, output: str, checkpoint: str) -> None:
    """Run the watch over everything that has arrived in both streams, then stop.

    ``alertas`` under ``output`` holds each gap as it was reported.
    """
    stream = counted_deliveries(deliveries, lines).writeStream.outputMode("update")
    stream = stream.foreachBatch(lambda batch, batch_id: _watch_batch(batch, output, batch_id))
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
