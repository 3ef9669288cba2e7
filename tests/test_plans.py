"""Physical plans keep the properties the design relies on."""

from __future__ import annotations

import contextlib
import io
import tempfile

from cardstar import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_prunes_and_pushes_down(spark, mid_root):
    plan = _plan(jobs.top_categories(spark, mid_root))
    fact_scan = next(block for block in plan.split("\n\n") if "fato_transacao" in block and "Scan parquet" in block)
    assert "GreaterThan(valor_brl,0.00)" in fact_scan
    assert "ReadSchema: struct<id_categoria:int,valor_brl:decimal(12,2)>" in fact_scan
    assert "TakeOrderedAndProject" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, mid_root):
    plan = _plan(jobs.spend_by_card(spark, mid_root))
    assert "partial_sum" in plan
    # Formatted plans list children after parents: the partial sum sits below the exchange.
    assert plan.index("partial_sum") > plan.index("Exchange")


def test_cleaning_stays_in_the_jvm(spark, mid_root):
    plan = _plan(jobs.clean_statements(spark, mid_root))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_top_k_per_holder_limits_before_the_shuffle(spark, mid_root):
    plan = _plan(jobs.top_merchants_per_holder(spark, mid_root))
    assert "WindowGroupLimit" in plan


def test_identical_lines_are_grouped_by_few_files_a_task(spark, small_root, monkeypatch):
    monkeypatch.setattr("cardstar.operators.statements.FILES_PER_TASK", 2)
    groups = jobs.identical_line_groups(spark, small_root)
    plan = _plan(groups)
    files = jobs.statement_tables(spark, small_root)[0].count()
    # The plan describes children first: no count comes before the one shuffle of lines, which deals out whole files.
    assert 0 < plan.index(f", {files // 2 + 1}), REPARTITION_BY_NUM") < plan.index("partial_count")
