"""Instalment plans, pseudonyms, field formats and activity summaries on rows worked out by hand."""

from __future__ import annotations

import hashlib
import hmac
import tempfile
from datetime import date
from decimal import Decimal

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from cardstar import jobs
from cardstar.operators import activity, formats, installments, sharing
from cardstar.schema import MANIFEST_SCHEMA, RAW_COLUMNS


def _plan_lines(spark, rows):
    """Rows (id_entrega, linha, statement month, instalment, length, amount) of one card's purchases of 3 March."""
    full = [
        (d, i, 1, date(2025, month, 20), f"conta=1/{month:02d}", "ANA", "0001", "Loja", date(2025, 3, 3), n, length, Decimal(amount))
        for d, i, month, n, length, amount in rows
    ]
    return spark.createDataFrame(
        full,
        "id_entrega long, linha int, conta long, data_fatura date, caminho string, nome_titular string, final_cartao string, "
        "nome_estabelecimento string, data_compra date, num_parcela int, total_parcelas int, valor_brl decimal(12,2)",
    )


def test_chains_keep_identical_plans_apart(spark):
    lines = _plan_lines(
        spark,
        [
            (1, 1, 3, 1, 4, "10"), (1, 2, 3, 1, 4, "10"),  # two identical purchases
            (2, 5, 4, 2, 4, "10"),  # one of them skips instalment 2
            (3, 1, 5, 3, 4, "10"), (3, 2, 5, 3, 4, "10"),
            (3, 3, 5, 4, 4, "11"),  # another amount: a plan of its own
            (3, 4, 5, 5, 4, "10"), (3, 5, 5, 1, 1, "10"), (3, 6, 5, 1, 4, "-10"),  # no instalments
        ],
    )
    found = {(r["id_entrega"], r["linha"]): (r["plano"], r["parcela_anterior"], r["qtd_puladas"]) for r in installments.installment_chains(lines).collect()}
    assert found == {
        (1, 1): (1, None, 0), (1, 2): (2, None, 0), (2, 5): (1, 1, 0), (3, 1): (1, 2, 0), (3, 2): (2, 1, 1), (3, 3): (1, None, 0)
    }


def test_commitments_of_plans_of_any_length(spark):
    files = spark.createDataFrame([(1, "conta=1/03", "f", 1, date(2025, 3, 20), None, "h"), (2, "conta=1/04", "f", 1, date(2025, 4, 20), None, "h")], MANIFEST_SCHEMA)
    lines = _plan_lines(spark, [(1, 1, 3, 1, 9, "99"), (2, 1, 4, 2, 4, "10"), (2, 2, 4, 2, 4, "5"), (2, 3, 4, 1, 2, "7"), (2, 4, 4, 4, 4, "3")])
    due = rows_of(installments.installment_commitments(files, lines))
    assert due == {(1, 2025, 5, 3, Decimal("22.00")): 1, (1, 2025, 6, 2, Decimal("15.00")): 1}
    # A plan of two billion months is spread as it is read.
    endless = installments.installment_commitments(files, _plan_lines(spark, [(2, 1, 4, 1, 2_000_000_000, "1"), (2, 2, 4, 1, 2500, "1")]))
    first = [tuple(r) for r in endless.take(3)]
    assert len({r[1:3] for r in first}) == 3 and all(r[3:] in [(1, Decimal("1.00")), (2, Decimal("2.00"))] for r in first)


def test_pseudonyms(spark):
    rows = [(1, 1, "ANA", "0001"), (1, 2, "ANA", "0002"), (1, 3, "ANA0", "001"), (1, 4, "", "-"), (2, 1, "ANA", "0001"), (2, 2, "João", "0001")]
    lines = spark.createDataFrame(rows, "id_entrega long, linha int, nome_titular string, final_cartao string").withColumn("data_compra", F.current_date())
    for column in sharing.SHARED_COLUMNS:
        lines = lines.withColumn(column, F.lit(column))
    shared = {(r["id_entrega"], r["linha"]): (r["titular"], r["cartao"]) for r in sharing.anonymized_statements(lines, "k" * 80).collect()}
    expected = hmac.new(b"k" * 80, "titular:João".encode(), hashlib.sha256).hexdigest()
    assert shared[2, 2][0] == f"titular-{expected}"
    assert shared[1, 1] == shared[2, 1] and len({holder for holder, _ in shared.values()}) == 4 and len({card for _, card in shared.values()}) == 5
    other = {(r["id_entrega"], r["linha"]): (r["titular"], r["cartao"]) for r in sharing.anonymized_statements(lines, "other").collect()}
    assert not {x for pair in shared.values() for x in pair} & {x for pair in other.values() for x in pair}
    twice = lines.union(lines.where("linha = 4").withColumn("nome_titular", F.lit(shared[1, 1][0])))
    with pytest.raises(sharing.RevealedNameError):
        sharing.anonymized_statements(twice, "k" * 80)
    assert sharing.anonymized_statements(twice, "other").count() == 7


def test_anonymized_sample_keeps_every_line(spark, small_root):
    kept = ["id_entrega", "linha", "data_compra", *sharing.SHARED_COLUMNS]
    shared = jobs.anonymized_statements(spark, small_root)
    assert rows_of(shared.select(*kept)) == rows_of(jobs.clean_statements(spark, small_root).select(*kept))


def test_formats(spark):
    values = ["03/07/2025", "R$ 12,00", "São  \tJosé", "SÃO x", None, "", "३ 7é8", "03/08/2025"]
    rows = [(1 + i % 2, date(2025, 3 + i % 2, 20), *[v] * 9) for i, v in enumerate(values)]
    scan = spark.createDataFrame(rows, "id_entrega long, data_fatura date, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    found = {(r["coluna"], r["formato"]): tuple(r)[2:] for r in formats.field_formats(scan).collect()}
    march, april = date(2025, 3, 20), date(2025, 4, 20)
    expected = {
        "99/99/9999": (2, 2, march, "03/07/2025"), "A$ 99,99": (1, 1, april, "R$ 12,00"), "A A": (2, 2, march, "SÃO x"),
        "NULL": (1, 1, march, None), "": (1, 1, april, ""), "३ 9A9": (1, 1, march, "३ 7é8"),
    }
    assert found == {(column, shape): value for column in RAW_COLUMNS for shape, value in expected.items()}


def test_formats_of_the_sample_cover_every_line(spark, small_root):
    lines = jobs.statement_csv_scan(spark, small_root).count()
    counted = jobs.field_formats(spark, small_root).groupBy("coluna").agg(F.sum("qtd_linhas")).collect()
    assert {tuple(r) for r in counted} == {(c, lines) for c in RAW_COLUMNS}


def test_activity_summaries(spark):
    folder = tempfile.mkdtemp(prefix="cardstar-activity-") + "/resumos"
    dates = spark.sql("SELECT id AS id_data, 2024 + id DIV 12 AS ano, 1 + id % 12 AS mes FROM range(24)")
    # Card c is active in months c % 5 and 11 + c % 3; the second load repeats rows of the first.
    rows = spark.range(40_000).selectExpr("id AS id_titular", "explode(array(id % 5, 11 + id % 3)) AS id_data")
    activity.store_month_summaries(rows.where("id_data < 12"), dates, folder)
    activity.store_month_summaries(rows.where("id_data > 3"), dates, folder)
    active = {m: set() for m in [*range(5), 11, 12, 13]}
    for card in range(40_000):
        active[card % 5].add(card)
        active[11 + card % 3].add(card)
    found = {(r["de"], r["ate"]): (r["qtd_ativos"], r["qtd_retornaram"]) for r in activity.active_cards_by_range(spark, folder).collect()}
    assert len(found) == 8 * 9 // 2
    for a in active:
        for b in (m for m in active if m >= a):
            either = len(set().union(*[cards for m, cards in active.items() if a <= m <= b]))
            some, both = found[tuple(date(2024 + m // 12, 1 + m % 12, 1) for m in (a, b))]
            assert abs(some - either) <= 0.05 * either
            assert abs(both - len(active[a] & active[b])) <= 0.05 * len(active[a] | active[b])
