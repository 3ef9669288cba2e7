"""Full load and incremental merge, written to a fresh folder and read back."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import rows_of
from pyspark.sql import functions as F
from cardstar.plans import full_load, incremental
from cardstar.schema import STANDARD_HEADER
from cardstar.sources import landing, versions
from cardstar.sources.warehouse import read_warehouse


def _tables(spark, root):
    files = spark.read.parquet(os.path.join(root, "statement_files.parquet"))
    lines = spark.read.parquet(os.path.join(root, "statement_lines.parquet"))
    return files, lines


def _snapshot(spark, root):
    return {name: rows_of(table) for name, table in read_warehouse(spark, root).items()}


def test_full_load_fails_without_deliveries(spark, small_root):
    files, lines = _tables(spark, small_root)
    out = tempfile.mkdtemp(prefix="cardstar-empty-")
    with pytest.raises(landing.NoStatementsError):
        full_load.full_load(files.where(F.lit(False)), lines, out)
    assert os.listdir(out) == []


def test_merge_matches_sql(spark, mid_root):
    from conftest import assert_same, duck_rows

    from cardstar import jobs

    actual = rows_of(jobs.warehouse_incremental_merge(spark, mid_root))
    assert_same(actual, duck_rows(incremental.WAREHOUSE_INCREMENTAL_MERGE_SQL, mid_root))


def test_folder_of_statements(spark):
    # Statement files made up for the test: two layouts, quoted fields, an invalid date, equal names in two folders.
    folder, out = tempfile.mkdtemp(prefix="cardstar-csv-"), tempfile.mkdtemp(prefix="cardstar-wh-")
    with pytest.raises(landing.NoStatementsError):
        full_load.folder_load(spark, folder, out)
    standard = ";".join(STANDARD_HEADER)
    texts = {
        "conta=1/Fatura_2025-03-20.csv": f'{standard}\r\n03/03/2025;ANA;0042;Mercado;"Loja; ""Azul"" Sul";1/3;0;0;10.50\r\n31/02/2025;ANA;0042;-;X;Única;0;0;1\r\n',
        "conta=2/Fatura_2025-03-20.csv": f'{standard}\n04/03/2025;BIA;0001;-;"Duas\nlinhas";Única;0;0;-4.00',
        "conta=2/Fatura_2025-04-20.csv": "Descrição;Data de Compra;Nome no Cartão;Final do Cartão;Categoria;Parcela;Valor (em R$)\nCafé;05/04/2025;BIA;0001;Bar;Única;2.25\n",
        "conta=2/outro.csv": "not a statement",
    }
    for path, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
        with open(os.path.join(folder, path), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    result = full_load.folder_load(spark, folder, out)
    assert (result.lines_read, result.lines_rejected) == (4, 1)
    report = {(r["secao"], r["item"]): float(r["valor"]) for r in full_load.load_report(result).collect()}
    assert report == {
        ("tabela", "dim_data"): 3, ("tabela", "dim_titular"): 2, ("tabela", "dim_categoria"): 3,
        ("tabela", "dim_estabelecimento"): 3, ("tabela", "fato_transacao"): 3,
        ("controle", "total_brl"): 8.75, ("controle", "total_debitos"): 12.75, ("controle", "total_creditos"): -4,
        ("controle", "total_transacoes"): 3, ("arquivo", "Fatura_2025-03-20.csv"): 2, ("arquivo", "Fatura_2025-04-20.csv"): 1,
    }
    names = {r[0] for r in read_warehouse(spark, out).dim_estabelecimento.select("nome_estabelecimento").collect()}
    assert names == {'Loja; "Azul" Sul', "Duas\nlinhas", "Café"}

    with open(os.path.join(folder, "Fatura_2025-05-20.csv"), "w", encoding="utf-8") as file:
        file.write("Data;Valor\n01/05/2025;1\n")
    with pytest.raises(Exception, match="invalid statement header"):
        full_load.folder_load(spark, folder, out)
    assert read_warehouse(spark, out).fato_transacao.count() == 3


def _stored_plainly(spark, small_root):
    """A writable copy of the sample warehouse, with tables stored as ``<name>.parquet``."""
    root = tempfile.mkdtemp(prefix="cardstar-plain-")
    for name, table in read_warehouse(spark, small_root).items():
        table.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_merge_into_tables_stored_as_files(spark, small_root):
    files, lines = _tables(spark, small_root)
    root = _stored_plainly(spark, small_root)
    old = _snapshot(spark, root)
    added = incremental.merge_into(spark, files, lines, root, "1970-01-01 00:00:00")
    assert _snapshot(spark, root) == {name: old[name] + rows_of(rows) for name, rows in added.items()}


def test_versions_of_the_sample(spark, small_root):
    from cardstar import jobs

    out = tempfile.mkdtemp(prefix="cardstar-versions-")
    rows = {(r["versao"], r["tabela"]): r for r in jobs.warehouse_versions(spark, small_root, out, return_to=1).collect()}
    assert len(rows) == 10 and all(r["atual"] == (number == 1) for (number, _), r in rows.items())
    for number, warehouse in ((1, read_warehouse(spark, small_root)), (2, read_warehouse(spark, out, 2))):
        for name, table in warehouse.items():
            total = table.agg(F.sum("valor_brl")).first()[0] if name == "fato_transacao" else None
            assert (rows[number, name]["qtd_linhas"], rows[number, name]["total_brl"]) == (table.count(), total)


def _small_warehouse(spark, root):
    """Tables made up for the repair: names stored twice, an unused row, and orphans, one beyond the int range."""
    day, amounts = "CAST('2024-03-05' AS DATE)", "CAST(10.5 AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2)), CAST(0 AS DECIMAL(8,4)), 'Única', 1, 1, 'Fatura_2024-04-20.csv'"
    rows = {
        "dim_data": f"(4, {day}, 5, 3, 1, 2024, 1, 'Terça-feira', 'Março'), (2, {day}, 5, 3, 1, 2024, 1, 'Terça-feira', 'Março')",
        "dim_titular": "(10, 'ANA', '0001'), (11, 'ANA', '0002'), (12, 'ANA', '0001'), (13, 'ana', '0001')",
        "dim_categoria": "(1, 'Bar'), (2, 'Mercado')",
        "dim_estabelecimento": "(7, 'X'), (5, 'X'), (6, 'X'), (8, 'unused')",
        "fato_transacao": ", ".join(
            f"({i}, {date}, {card}, {category}, {merchant}, {amounts})"
            for i, date, card, category, merchant in
            [(1, 4, 12, 1, 7), (2, 4, 12, 1, 7), (3, 2, 13, 2, 5), (4, 9, 10, 1, 5_000_000_000), (5, 2, 11, 3, 6)]
        ),
    }
    for name, values in rows.items():
        columns = ", ".join(_columns(name))
        spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})").write.parquet(os.path.join(root, name))


def _columns(name):
    from cardstar.schema import TABLES

    return TABLES[name].column_names


def test_repair_matches_sql(spark, mid_root):
    from conftest import assert_same, duck_rows

    from cardstar import jobs
    from cardstar.plans.repair import WAREHOUSE_REPAIR_SQL

    assert_same(rows_of(jobs.warehouse_repair(spark, mid_root)), duck_rows(WAREHOUSE_REPAIR_SQL, mid_root))
