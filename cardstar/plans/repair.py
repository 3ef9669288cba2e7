"""Repair of a stored warehouse: dimension rows stored twice become one, and orphaned fact rows go to quarantine.

Each dimension is looked up once, by id: the kept id of a row is the smallest that
shares its natural key, and an id without a row is orphaned.  So the fact is
read, repointed and written in one pass.  The repaired tables become a new version
of the warehouse; until then, readers see the old one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.operators import quality
from cardstar.operators.star import NATURAL_KEYS, SURROGATE_KEYS
from cardstar.plans.full_load import IntegrityError
from cardstar.schema import FACT, TABLES
from cardstar.sources import versions
from cardstar.sources.warehouse import Warehouse, read_warehouse, write_warehouse


@dataclass
class Repair:
    """The repaired tables, the fact rows left out with the columns that have no dimension row, and what was done.

    ``report`` has one row per table: dimension rows merged into another, or fact
    rows in quarantine.
    """

    warehouse: Warehouse
    quarantine: DataFrame
    report: DataFrame


def _kept_ids(dimension: DataFrame, table: str) -> DataFrame:
    """Every row of a dimension with ``_kept``, the smallest id that shares its natural key."""
    same = Window.partitionBy(*NATURAL_KEYS[table])
    return dimension.withColumn("_kept", F.min(SURROGATE_KEYS[table]).over(same))


def repair(stored: Warehouse) -> Repair:
    """Plan the repair of ``stored``.  NULL ids of the fact stay as they are."""
    fact, lost, dimensions, merged = stored.fato_transacao, [], {}, []
    for table, key in SURROGATE_KEYS.items():
        rows = _kept_ids(stored.table(table), table)
        removed = F.col(key) != F.col("_kept")
        dimensions[table] = rows.where(~removed).drop("_kept")
        merged.append(rows.agg(F.lit(table).alias("tabela"), F.count_if(removed).alias("qtd_linhas")))
        fact = fact.join(rows.select(key, F.col("_kept").alias(f"_{key}")), key, "left")
        lost.append(F.when(F.col(key).isNotNull() & F.col(f"_{key}").isNull(), F.lit(key)))
    looked_up = fact.withColumn("colunas_sem_registro", F.array_compact(F.array(*lost)))
    repointed = [F.col(f"_{c}").alias(c) if c in SURROGATE_KEYS.values() else F.col(c) for c in TABLES[FACT].column_names]
    quarantine = looked_up.where(F.size("colunas_sem_registro") > 0).select(*TABLES[FACT].column_names, "colunas_sem_registro")
    report = quarantine.agg(F.lit(FACT).alias("tabela"), F.count(F.lit(1)).alias("qtd_linhas"))
    for counted in merged:
        report = report.union(counted)
    return Repair(Warehouse(**dimensions, fato_transacao=looked_up.where(F.size("colunas_sem_registro") == 0).select(*repointed)), quarantine, report)


def repair_warehouse(spark: SparkSession, root: str, output: str | None = None) -> int | None:
    """Publish the repaired warehouse of ``root`` as a new version, in ``output`` if that is given.

    Its folder also holds ``quarentena``, the fact rows left out, and
    ``relatorio/reparo``.  Raises, and leaves the old version current, if the
    repaired tables still break a key.  A sound warehouse stays as it is: then no
    version is made, and None returned.
    """
    plan, target = repair(read_warehouse(spark, root)), output or root
    report = plan.report.collect()
    if not output and not any(row["qtd_linhas"] for row in report):
        return None
    number = versions.begin(spark, target)
    folder = versions.folder_of(target, number)
    plan.quarantine.write.parquet(f"{folder}/quarentena")
    spark.createDataFrame(report, plan.report.schema).coalesce(1).write.parquet(f"{folder}/relatorio/reparo")
    paths, repaired = write_warehouse(plan.warehouse, target, number)
    if quality.check_unique_keys(repaired).count() or quality.check_foreign_keys(repaired).count():
        raise IntegrityError("the repaired warehouse still breaks its keys")
    versions.publish(spark, target, number, paths)
    return number


def _repair_sql() -> str:
    kept, joins, ids = [], [], {}
    for i, (table, key) in enumerate(SURROGATE_KEYS.items()):
        kept.append(f"k{i} AS (SELECT {key}, min({key}) OVER (PARTITION BY {', '.join(NATURAL_KEYS[table])}) AS kept FROM {table})")
        joins.append(f"JOIN k{i} ON k{i}.{key} = f.{key}")
        ids[key] = f"k{i}.kept AS {key}"
    columns = ", ".join(ids.get(c, f"f.{c}") for c in TABLES[FACT].column_names)
    return f"WITH {', '.join(kept)} SELECT {columns} FROM fato_transacao f {' '.join(joins)}"


# The repaired fact.
WAREHOUSE_REPAIR_SQL = _repair_sql()
