"""Incremental merge of newly delivered statements into a stored warehouse.

Deliveries that arrived after a cutoff are cleaned like a full load.  A
natural key already stored keeps its stored id (the smallest, if stored
twice); unseen keys are numbered after the stored maximum in key order;
fact rows continue the stored fact ids in file and line order.  Stored rows
are never changed.

A merge writes only its new rows, and publishes a version of the warehouse that
consists of the stored folders and the new one.  After a stop before that, the
stored version is current and a rerun gives the same rows; after it, the version
names the merge, which is not repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.operators import cleaning, star
from cardstar.operators.cleaning_sql import CURRENT_LINES_CTE
from cardstar.operators.numbering import dense_ids
from cardstar.schema import DIM_DATE, FACT, WAREHOUSE_TABLES
from cardstar.session import reliable_checkpoint
from cardstar.sources import landing, versions
from cardstar.sources.warehouse import Warehouse, conform, read_folder, read_warehouse, write_warehouse


@dataclass
class MergeResult:
    new_rows: dict[str, DataFrame]

    @property
    def fact(self) -> DataFrame:
        return self.new_rows[FACT]


def load_id(since: datetime | str) -> str:
    """Name of the merge of deliveries after ``since``."""
    text = since.isoformat() if isinstance(since, datetime) else str(since)
    return "desde-" + "".join(ch if ch.isalnum() else "-" for ch in text)


def new_deliveries(files: DataFrame, since: datetime | str) -> DataFrame:
    """Deliveries received after ``since``."""
    return files.where(F.col("recebido_em") > F.lit(since).cast("timestamp"))


def _max_id(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column).alias("m")).first()["m"] or 0


def merge(files: DataFrame, lines: DataFrame, stored: Warehouse, since: datetime | str) -> MergeResult:
    """New dimension rows and fact rows for deliveries received after ``since``.

    The new lines are cleaned once and checkpointed; they feed four key
    lookups and the fact.
    """
    new = new_deliveries(files, since)
    scan = landing.current_lines(new, landing.lines_of(new, lines), check="lazy")
    staging = reliable_checkpoint(cleaning.staging(scan, keep=cleaning.LINE_CONTEXT))
    new_rows: dict[str, DataFrame] = {}
    lookups: dict[str, DataFrame] = {}
    for table, keys in star.NATURAL_KEYS.items():
        sk = star.SURROGATE_KEYS[table]
        lookup = star.stored_lookup(stored.table(table), table)
        unseen = staging.select(*keys).distinct().join(lookup, keys, "left_anti")
        start = _max_id(stored.table(table), sk) + 1
        added = dense_ids(unseen, keys, sk, start=start, id_type=star._id_type(table))
        if table == DIM_DATE:
            added = star.with_calendar(added)
        new_rows[table] = conform(added, table)
        lookups[table] = lookup.unionByName(added.select(sk, *keys))
    new_rows[FACT] = star.number_fact(staging, lookups, _max_id(stored.fato_transacao, "id_transacao") + 1)
    return MergeResult(new_rows)


def merge_into(
    spark: SparkSession, files: DataFrame, lines: DataFrame, root: str, since: datetime | str, output: str | None = None
) -> Warehouse:
    """Append the merge of deliveries after ``since`` to the warehouse at ``root``, and return its new rows as stored.

    With ``output``, the new rows and the new version go there and ``root`` is
    only read.  A merge that the current version contains is not repeated,
    because later merges may use its ids.
    """
    load, target = load_id(since), output or root
    current = versions.read_version(spark, target)
    if current is None or load not in current.loads:
        result = merge(files, lines, read_warehouse(spark, root), since)
        number = versions.begin(spark, target)
        before = versions.read_version(spark, root)
        paths, added = write_warehouse(Warehouse(*[result.new_rows[name] for name in WAREHOUSE_TABLES]), target, number)
        tables = {name: [*earlier, *paths[name]] for name, earlier in versions.stored_tables(spark, root).items()}
        loads = {load: {"versao": number, "linhas": {name: rows.count() for name, rows in added.items()}}}
        versions.publish(spark, target, number, tables, (before.loads if before else {}) | loads)
        return added
    return read_folder(spark, versions.folder_of(target, current.loads[load]["versao"]))


def _merge_sql(since: str) -> str:
    """DuckDB statement of the appended fact rows for deliveries after ``since``."""
    cte = CURRENT_LINES_CTE.replace(
        "FROM statement_files\n",
        f"FROM statement_files WHERE recebido_em > TIMESTAMPTZ '{since}+00'\n",
        1,
    )
    dims = []
    for name, table, sk, keys in (
        ("dd", "dim_data", "id_data", ["data_compra"]),
        ("dt", "dim_titular", "id_titular", ["nome_titular", "final_cartao"]),
        ("dc", "dim_categoria", "id_categoria", ["nome_categoria"]),
        ("de", "dim_estabelecimento", "id_estabelecimento", ["nome_estabelecimento"]),
    ):
        cols = ", ".join(keys)
        match = " AND ".join(f"d.{k} = s.{k}" for k in keys)
        dims.append(
            f"""{name} AS (
  SELECT {cols}, min({sk}) AS id FROM {table} GROUP BY {cols}
  UNION ALL
  SELECT {cols}, (SELECT coalesce(max({sk}), 0) FROM {table}) + row_number() OVER (ORDER BY {cols}) AS id
  FROM (SELECT DISTINCT {cols} FROM staging) s
  WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE {match})
)"""
        )
    return f"""WITH {cte}, {", ".join(dims)}
SELECT (SELECT coalesce(max(id_transacao), 0) FROM fato_transacao)
         + row_number() OVER (ORDER BY s.arquivo_origem, s.caminho, s.linha) AS id_transacao,
       CAST(dd.id AS INTEGER) AS id_data, CAST(dt.id AS BIGINT) AS id_titular,
       CAST(dc.id AS INTEGER) AS id_categoria, CAST(de.id AS BIGINT) AS id_estabelecimento,
       s.valor_brl, s.valor_usd, s.cotacao, s.parcela_texto, s.num_parcela, s.total_parcelas,
       s.arquivo_origem
FROM staging s
JOIN dd ON dd.data_compra = s.data_compra
JOIN dt ON dt.nome_titular = s.nome_titular AND dt.final_cartao = s.final_cartao
JOIN dc ON dc.nome_categoria = s.nome_categoria
JOIN de ON de.nome_estabelecimento = s.nome_estabelecimento
"""


# Appended fact rows of a merge of every delivery after the epoch.
WAREHOUSE_INCREMENTAL_MERGE_SQL = _merge_sql("1970-01-01 00:00:00")
