"""Active and returning cards for any range of months, from small stored summaries.

A summary is a theta sketch of the cards of one purchase month.  Sketches of the
same month add up, so each load stores those of its own rows and nothing is read
twice; a row that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: 2 to this power hashes are kept: a standard error of 0.8 %, in at most 128 KB a month.
SKETCH_SIZE = 14


def store_month_summaries(fact: DataFrame, dates: DataFrame, folder: str) -> None:
    """Add the summaries of some fact rows, such as those of one load, to the ones in ``folder``."""
    months = fact.select("id_data", "id_titular").join(dates.select("id_data", "ano", "mes"), "id_data")
    cards = months.groupBy(F.make_date("ano", "mes", F.lit(1)).alias("mes")).agg(F.theta_sketch_agg("id_titular", SKETCH_SIZE).alias("cartoes"))
    cards.coalesce(1).write.mode("append").parquet(folder)


def active_cards_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated cards active from month ``de`` to month ``ate``, and active in both, for all pairs of stored months."""
    stored = spark.read.schema("mes date, cartoes binary").parquet(folder)
    monthly = stored.groupBy("mes").agg(F.theta_union_agg("cartoes", SKETCH_SIZE).alias("cartoes"))
    # A few hundred months at most, whatever the number of cards.
    starts = [row["mes"] for row in stored.select("mes").distinct().orderBy("mes").collect()]
    if not starts:
        return spark.createDataFrame([], "de date, ate date, qtd_ativos double, qtd_retornaram double")
    ranges = monthly.withColumn("de", F.explode(F.filter(F.array(*[F.lit(m) for m in starts]), lambda m: m <= F.col("mes"))))
    so_far = Window.partitionBy("de").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = F.theta_intersection(F.first("cartoes").over(so_far), F.col("cartoes"))
    return ranges.select(
        "de",
        F.col("mes").alias("ate"),
        F.theta_sketch_estimate(F.theta_union_agg("cartoes", SKETCH_SIZE).over(so_far)).cast("double").alias("qtd_ativos"),
        F.theta_sketch_estimate(both).cast("double").alias("qtd_retornaram"),
    )
