"""Dense, deterministic row numbers in a global order, without one-task sorts.

An unpartitioned ``row_number()`` window sorts everything in one task.
Instead the rows are range-partitioned and sorted within partitions, each
row records its partition and position, and that layout is checkpointed so
the numbering pass sees exactly the layout that was counted (range
boundaries are sampled and could differ between two evaluations).  A
per-partition count (one row per partition, a proven size bound) gives
each partition's offset, which is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstar.session import reliable_checkpoint

_PART = "_part"
_POS = "_pos"
_OFFSET = "_offset"


def number_rows(
    df: DataFrame,
    order: list[str | Column],
    id_col: str,
    start: int | Column = 1,
    id_type: str = "bigint",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order over the rows for the ids to be
    reproducible.  Columns sort ascending with NULLs first and strings by
    code point (Spark's binary collation).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    laid_out = (
        df.repartitionByRange(n, *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    laid_out = reliable_checkpoint(laid_out)
    counts = laid_out.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = laid_out.join(F.broadcast(offsets), _PART).withColumn(
        id_col,
        (start_col + F.col(_OFFSET) + (F.col(_POS) - F.col("_first"))).cast(id_type),
    )
    return numbered.drop(_PART, _POS, _OFFSET, "_first")


def dense_ids(
    keys: DataFrame,
    key_cols: list[str],
    id_col: str,
    start: int | Column = 1,
    id_type: str = "bigint",
) -> DataFrame:
    """Distinct natural keys numbered densely in key order."""
    distinct = keys.select(*key_cols).distinct()
    numbered = number_rows(distinct, key_cols, id_col, start=start, id_type=id_type)
    return numbered.select(id_col, *key_cols)
