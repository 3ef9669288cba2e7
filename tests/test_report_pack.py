"""The reports made in one pass equal those made one at a time."""

from __future__ import annotations

import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from conftest import assert_same, rows_of

from cardstar import jobs
from cardstar.operators import reports
from cardstar.plans import report_pack
from cardstar.sources.warehouse import read_warehouse


@pytest.fixture(scope="module")
def pack(spark, mid_root):
    folder = tempfile.mkdtemp(prefix="cardstar-pack-") + "/reports"
    return folder, jobs.report_pack(spark, mid_root, folder).collect()


def test_every_report(spark, mid_root, pack):
    folder, rows = pack
    warehouse = read_warehouse(spark, mid_root)
    for name in {r["relatorio"] for r in rows} | {"foreign_transactions"}:
        expected = getattr(reports, name)(warehouse)
        stored = spark.read.parquet(f"{folder}/{name}")
        assert dict(stored.dtypes) == dict(expected.dtypes), name
        assert_same(rows_of(stored.select(*expected.columns)), rows_of(expected))


def test_figures(pack):
    _, rows = pack
    assert len({r["relatorio"] for r in rows}) == 14
    assert max(Counter(tuple(r)[:6] for r in rows).values()) == 1
    summary = {r["medida"]: r["valor"] for r in rows if r["relatorio"] == "warehouse_summary"}
    assert summary["total_liquido_brl"] == summary["total_debitos_brl"] + summary["total_creditos_brl"]
    assert all(None not in tuple(r)[:6] for r in rows) and any(isinstance(r["valor"], Decimal) for r in rows)


def test_the_fact_is_scanned_once(spark, small_root):
    plan = report_pack.partial_totals(read_warehouse(spark, small_root))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("id_transacao") <= 1 and plan.count("valor_usd") >= 1 and plan.count("Expand") == 1


def test_an_empty_warehouse(spark, small_root):
    warehouse = read_warehouse(spark, small_root)
    warehouse.fato_transacao = warehouse.fato_transacao.limit(0)
    figures = report_pack.report_pack(warehouse, tempfile.mkdtemp(prefix="cardstar-pack-") + "/reports").collect()
    assert {r["relatorio"] for r in figures} == {"warehouse_summary"}
