"""Further analyses against their SQL statements, and the approximate ones against exact counts."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest
from conftest import assert_same, duck_rows, rows_of

from cardstar import jobs
from cardstar.operators import analytics, installments, statements
from cardstar.sources.warehouse import Warehouse

CASES = [
    ("statement_month_totals", analytics.STATEMENT_MONTH_TOTALS_SQL),
    ("merchant_category_conflicts", analytics.MERCHANT_CATEGORY_CONFLICTS_SQL),
    ("card_rolling_spend", analytics.CARD_ROLLING_SPEND_SQL),
    ("category_month_over_month", analytics.CATEGORY_MONTH_OVER_MONTH_SQL),
    ("top_merchants_per_holder", analytics.TOP_MERCHANTS_PER_HOLDER_SQL),
    ("category_monthly_share", analytics.CATEGORY_MONTHLY_SHARE_SQL),
    ("foreign_spend_monthly", analytics.FOREIGN_SPEND_MONTHLY_SQL),
    ("monthly_fx_rates", analytics.MONTHLY_FX_RATES_SQL),
    ("fx_amount_mismatch", analytics.FX_AMOUNT_MISMATCH_SQL),
    ("installment_plan_progress", analytics.INSTALLMENT_PLAN_PROGRESS_SQL),
    ("recurring_charges", analytics.RECURRING_CHARGES_SQL),
    ("refund_purchase_match", analytics.REFUND_PURCHASE_MATCH_SQL),
    ("new_merchants_by_month", analytics.NEW_MERCHANTS_BY_MONTH_SQL),
    ("card_activity_span", analytics.CARD_ACTIVITY_SPAN_SQL),
    ("identical_line_groups", statements.IDENTICAL_LINE_GROUPS_SQL),
    ("cross_statement_repeats", statements.CROSS_STATEMENT_REPEATS_SQL),
    ("late_line_report", statements.LATE_LINE_REPORT_SQL),
    ("statement_totals", statements.STATEMENT_TOTALS_SQL),
    ("statement_balance", statements.STATEMENT_BALANCE_SQL),
    ("installment_commitments", installments.INSTALLMENT_COMMITMENTS_SQL),
    ("installment_chains", installments.INSTALLMENT_CHAINS_SQL),
    ("redelivery_changes", statements.REDELIVERY_CHANGES_SQL),
]


# The sample tables hold no charge repeated with the same amount in three
# consecutive months and no purchase repeated across an account's files;
# tests of those rules use rows built in the test.
MAY_BE_EMPTY = {"recurring_charges", "cross_statement_repeats"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_analysis_matches_sql(spark, mid_root, name, sql):
    actual = rows_of(getattr(jobs, name)(spark, mid_root))
    expected = duck_rows(sql, mid_root)
    if name not in MAY_BE_EMPTY:
        assert actual, f"{name} returned no rows"
    assert_same(actual, expected)


def test_subscriptions_and_their_price_changes(spark):
    """Charges made up for the test: months are counted from January 2023, prices are (BRL, USD)."""
    charges = [("video", m, "10.00", None) for m in (10, 11, 12, 12)] + [("video", m, "12.00", None) for m in (13, 14, 15)]
    charges += [("cloud", m, f"{25 + m}.00", "5.00") for m in range(3)] + [("cloud", m, "40.00", "4.00") for m in range(3, 6)]
    charges += [("music", m, "7.00", None) for m in (0, 1, 2)] + [("music", m, "8.00", None) for m in (4, 5, 6)]  # a month without a charge
    charges += [("press", m, "3.00", None) for m in (0, 1, 2)] + [("press", m, "4.00", None) for m in (3, 4)]  # too short a run
    names = sorted({c[0] for c in charges})
    fact = spark.createDataFrame(
        [(1, names.index(n), m, brl, usd, 1) for n, m, brl, usd in charges],
        "id_titular long, id_estabelecimento long, id_data int, valor_brl string, valor_usd string, total_parcelas int",
    )
    warehouse = Warehouse(
        dim_data=spark.createDataFrame([(m, 2023 + m // 12, m % 12 + 1) for m in range(24)], "id_data int, ano int, mes int"),
        dim_titular=spark.createDataFrame([(1, "Ana", "1111")], "id_titular long, nome_titular string, final_cartao string"),
        dim_categoria=None,
        dim_estabelecimento=spark.createDataFrame(list(enumerate(names)), "id_estabelecimento long, nome_estabelecimento string"),
        fato_transacao=fact.withColumns({c: fact[c].cast("decimal(12,2)") for c in ("valor_brl", "valor_usd")}),
    )
    changes = {tuple(r)[2:] for r in analytics.subscription_price_changes(warehouse).collect()}
    assert changes == {
        ("video", "BRL", Decimal("10.00"), Decimal("12.00"), 2024, 2, Decimal("2.00")),
        ("cloud", "USD", Decimal("5.00"), Decimal("4.00"), 2023, 4, Decimal("-1.00")),
    }
    recurring = {(r[2], str(r[3]), r[4], r[5], r[6]) for r in analytics.recurring_charges(warehouse).collect()}
    assert recurring == {
        ("video", "10.00", 3, date(2023, 11, 1), 3), ("video", "12.00", 3, date(2024, 2, 1), 3), ("cloud", "40.00", 3, date(2023, 4, 1), 3),
        ("music", "7.00", 3, date(2023, 1, 1), 3), ("music", "8.00", 3, date(2023, 5, 1), 3), ("press", "3.00", 3, date(2023, 1, 1), 3),
    }


def test_approx_counts_within_five_percent(spark, mid_root):
    exact = duck_rows(
        """SELECT d.ano, d.mes, count(DISTINCT f.id_estabelecimento), count(DISTINCT f.id_titular)
           FROM fato_transacao f JOIN dim_data d ON f.id_data = d.id_data GROUP BY 1, 2""",
        mid_root,
    )
    exact = {(a, m): (e, c) for (a, m, e, c) in exact}
    got = jobs.approx_merchant_counts(spark, mid_root).collect()
    assert len(got) == len(exact)
    for row in got:
        e, c = exact[(row["ano"], row["mes"])]
        assert abs(row["qtd_estabelecimentos"] - e) <= 0.05 * e
        assert abs(row["qtd_cartoes"] - c) <= 0.05 * c


def test_quantiles_within_rank_error(spark, mid_root):
    import duckdb

    con = duckdb.connect()
    for t in ("fato_transacao", "dim_categoria"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{mid_root}/{t}.parquet'")
    got = jobs.category_amount_quantiles(spark, mid_root).collect()
    assert got
    for row in got:
        values = sorted(
            v
            for (v,) in con.execute(
                """SELECT f.valor_brl FROM fato_transacao f JOIN dim_categoria c
                   ON f.id_categoria = c.id_categoria WHERE f.valor_brl > 0 AND c.nome_categoria = ?""",
                [row["nome_categoria"]],
            ).fetchall()
        )
        n = len(values)
        assert row["qtd_transacoes"] == n
        for q, v in ((0.5, row["mediana"]), (0.9, row["p90"])):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_heavy_hitters(spark, mid_root):
    counts = duck_rows(
        """SELECT e.nome_estabelecimento, count(*) FROM fato_transacao f
           JOIN dim_estabelecimento e ON f.id_estabelecimento = e.id_estabelecimento
           WHERE f.valor_brl > 0 GROUP BY 1""",
        mid_root,
    )
    exact = {name: n for (name, n) in counts}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in jobs.frequent_merchants_sketch(spark, mid_root).collect()}
    must = {m for m, c in exact.items() if c >= 0.01 * n}
    assert must <= set(got)
    for m, c in got.items():
        assert exact[m] >= 0.009 * n
        assert abs(c - exact[m]) <= 0.001 * n


def test_line_sample_is_one_percent_per_month(spark, mid_root):
    scan = jobs.current_lines(spark, mid_root)
    sample = jobs.statement_line_sample(spark, mid_root)
    keys = [(r["id_entrega"], r["linha"]) for r in sample.select("id_entrega", "linha").collect()]
    assert len(keys) == len(set(keys))
    from pyspark.sql import functions as F

    per_month = {
        (r["y"], r["m"]): r["n"]
        for r in scan.groupBy(F.year("data_fatura").alias("y"), F.month("data_fatura").alias("m"))
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    got = {
        (r["y"], r["m"]): r["k"]
        for r in sample.groupBy(F.year("data_fatura").alias("y"), F.month("data_fatura").alias("m"))
        .agg(F.count(F.lit(1)).alias("k"))
        .collect()
    }
    for month, n in per_month.items():
        k = got.get(month, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    raw = scan.select("id_entrega", "linha", "data_de_compra", "valor_em_rs")
    assert sample.select("id_entrega", "linha", "data_de_compra", "valor_em_rs").exceptAll(raw).count() == 0
