"""Full reload of the warehouse from the current statement deliveries.

Order of work, chosen so that a failure leaves the stored warehouse as it
was: read and check the deliveries; clean every line once and checkpoint
the result (it feeds four dimensions, the fact and the counts); build the
dimensions and the fact as a new version; run the integrity checks on the
tables as stored; only then make that version current, all tables at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.operators import cleaning, quality, star
from cardstar.schema import DIM_CARD, DIM_CATEGORY, DIM_DATE, DIM_MERCHANT
from cardstar.session import reliable_checkpoint, session_settings
from cardstar.sources import landing, read_statement_csv, versions
from cardstar.sources.warehouse import Warehouse, write_warehouse


#: The cleaning rules give one method of generated code that is too long for the JVM to compile, which
#: then interprets it for every line.  Beyond this size Spark makes several short methods instead.
#: Statement files are small, so a task reads hundreds of them and not a few dozen.
CLEANING_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000", "spark.sql.files.openCostInBytes": "262144"}


class IntegrityError(RuntimeError):
    """The new tables break a key, foreign-key or column rule."""


@dataclass
class LoadResult:
    warehouse: Warehouse
    lines_read: int
    lines_rejected: int
    version: int
    violations: dict[str, int]
    row_counts: DataFrame | None = None
    control_totals: DataFrame | None = None
    rows_per_file: DataFrame | None = None


def cleaned_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every current line cleaned, materialized once for all later steps."""
    return _stored_cleaned(landing.current_lines(files, lines, check="eager"))


def _stored_cleaned(scan: DataFrame) -> DataFrame:
    cleaned = cleaning.clean_lines(scan).select(
        *cleaning.STAGING_COLUMNS, *cleaning.LINE_CONTEXT
    )
    with session_settings(scan.sparkSession, CLEANING_SETTINGS):
        return reliable_checkpoint(cleaned)


def build_warehouse(staging: DataFrame) -> Warehouse:
    """New dimensions and fact from staging rows (which carry ``caminho``)."""
    dims = {
        DIM_DATE: star.dim_date(staging),
        DIM_CARD: star.dim_card(staging),
        DIM_CATEGORY: star.dim_category(staging),
        DIM_MERCHANT: star.dim_merchant(staging),
    }
    fact = star.fact_transactions(staging, dims)
    return Warehouse(dims[DIM_DATE], dims[DIM_CARD], dims[DIM_CATEGORY], dims[DIM_MERCHANT], fact)


def full_load(files: DataFrame, lines: DataFrame, output_root: str) -> LoadResult:
    """Publish a load of the current deliveries as a new version of the warehouse under ``output_root``.

    Raises before writing anything when there is no delivery or a header is
    invalid.  When a check finds a violation it raises too, and the earlier
    version stays current.  The result carries the lines read and rejected, and
    row counts, control totals and rows per file of the tables as written; these
    three are also stored under ``relatorio`` in the version's folder.
    """
    return _new_version(cleaned_lines(files, lines), output_root)


def folder_load(spark: SparkSession, folder: str, output_root: str) -> LoadResult:
    """Publish a load of the statement CSV files below ``folder`` as ``full_load`` does.

    Every file counts, also those of equal names in different folders.
    """
    return _new_version(_stored_cleaned(read_statement_csv(spark, folder)), output_root)


def _new_version(cleaned: DataFrame, output_root: str) -> LoadResult:
    spark = cleaned.sparkSession
    counts = cleaned.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("data_compra").isNull()).alias("rejected")).first()
    warehouse = build_warehouse(cleaned.where(F.col("data_compra").isNotNull()))
    number = versions.begin(spark, output_root)
    paths, stored = write_warehouse(warehouse, output_root, number)
    violations = quality.violation_total(stored)
    if any(violations.values()):
        raise IntegrityError(f"the new warehouse breaks its rules: {violations}")
    result = LoadResult(stored, counts["read"], counts["rejected"], number, violations)
    result.row_counts = quality.table_row_counts(stored)
    result.control_totals = quality.control_totals(stored.fato_transacao)
    result.rows_per_file = quality.rows_per_file(stored.fato_transacao)
    for name in ("row_counts", "control_totals", "rows_per_file"):
        getattr(result, name).write.parquet(f"{versions.folder_of(output_root, number)}/relatorio/{name}")
    versions.publish(spark, output_root, number, paths)
    return result


def load_report(result: LoadResult) -> DataFrame:
    """The figures of a finished load in one table: section, item and value."""
    parts = [
        result.row_counts.selectExpr("'tabela' AS secao", "tabela AS item", "qtd_registros AS valor"),
        result.control_totals.selectExpr(
            "'controle' AS secao",
            "stack(4, 'total_brl', total_brl, 'total_debitos', total_debitos, 'total_creditos', total_creditos, "
            "'total_transacoes', CAST(total_transacoes AS DECIMAL(22,2))) AS (item, valor)",
        ),
        result.rows_per_file.selectExpr("'arquivo' AS secao", "arquivo_origem AS item", "qtd AS valor"),
    ]
    typed = [part.withColumn("valor", F.col("valor").cast("decimal(22,2)")) for part in parts]
    return typed[0].union(typed[1]).union(typed[2])
