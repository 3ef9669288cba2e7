"""Stored warehouse tables: Parquet folders, read and written as whole versions.

See ``cardstar.sources.versions`` for how they are stored.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.schema import TABLES, WAREHOUSE_TABLES
from cardstar.sources import versions


@dataclass
class Warehouse:
    """The five warehouse tables as DataFrames."""

    dim_data: DataFrame
    dim_titular: DataFrame
    dim_categoria: DataFrame
    dim_estabelecimento: DataFrame
    fato_transacao: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.table(name)) for name in WAREHOUSE_TABLES]


def _read(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    spec = TABLES[name]
    return spark.read.schema(spec.schema).parquet(*paths).select(*spec.column_names)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the current version with its declared columns and types."""
    return _read(spark, name, versions.stored_tables(spark, root)[name])


def read_warehouse(spark: SparkSession, root: str, version: int | None = None) -> Warehouse:
    """All tables of one version, by default the current one; loads that end later don't change what it reads."""
    paths = versions.stored_tables(spark, root, version)
    return Warehouse(*[_read(spark, name, paths[name]) for name in WAREHOUSE_TABLES])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of a table in declared order and type."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in TABLES[name].columns])


def write_warehouse(warehouse: Warehouse, root: str, number: int) -> tuple[dict[str, list[str]], Warehouse]:
    """Write the tables of version ``number``, which is not current yet, and return their folders and the tables as stored."""
    spark, paths = warehouse.fato_transacao.sparkSession, {}
    for name, table in warehouse.items():
        paths[name] = [os.path.join(versions.folder_of(root, number), name)]
        conform(table, name).write.parquet(paths[name][0])
    return paths, read_folder(spark, versions.folder_of(root, number))


def read_folder(spark: SparkSession, folder: str) -> Warehouse:
    """The tables that one load has written into ``folder``."""
    return Warehouse(*[_read(spark, name, [os.path.join(folder, name)]) for name in WAREHOUSE_TABLES])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append") -> None:
    """Write a table to a relational database through JDBC, in batches."""
    df.write.option("batchsize", 10000).jdbc(url, table, mode=mode, properties=properties)
