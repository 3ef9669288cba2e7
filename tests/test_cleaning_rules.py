"""Cleaning rules on statement lines made up for the test, including odd values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardstar.operators import cleaning
from cardstar.schema import LINES_SCHEMA, MANIFEST_SCHEMA, STANDARD_HEADER
from cardstar.sources import landing

HEADER = ";".join(STANDARD_HEADER)
NO_FX_HEADER = ";".join(h for h in STANDARD_HEADER if h not in ("Valor (em US$)", "Cotação (em R$)"))
BASE = ["03/03/2025", "ANA", "0042", "Mercado", "Loja", "Única", "0", "0", "10.00"]
FIELDS = ["data", "holder", "card", "category", "merchant", "instalment", "usd", "rate", "brl"]


def _clean(spark, variants, header=HEADER):
    """Clean one made-up line per variant; each variant overrides fields of BASE."""
    files = spark.createDataFrame(
        [(1, "landing/conta=1/Fatura_2025-03-20.csv", "Fatura_2025-03-20.csv", 1, dt.date(2025, 3, 20),
          dt.datetime(2025, 3, 21, 10), header)],
        MANIFEST_SCHEMA,
    )
    rows = []
    for i, overrides in enumerate(variants, start=1):
        values = dict(zip(FIELDS, BASE))
        values.update(overrides)
        rows.append((1, i, *[values[f] for f in FIELDS]))
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    scan = landing.current_lines(files, lines)
    return [r.asDict() for r in cleaning.clean_lines(scan).orderBy("linha").collect()]


def test_dates(spark):
    values = ["03/03/2025", "3/3/2025", "29/02/2024", "29/02/2025", "2025-02-01", "01/02/25", None, " 5/6/2025 ", "003/03/2025"]
    got = [r["data_compra"] for r in _clean(spark, [{"data": v} for v in values])]
    assert got == [dt.date(2025, 3, 3), dt.date(2025, 3, 3), dt.date(2024, 2, 29), None, None, None, None,
                   dt.date(2025, 6, 5), None]


def test_calendar(spark):
    (row,) = _clean(spark, [{"data": "29/02/2024"}])
    assert (row["dia"], row["mes"], row["trimestre"], row["ano"], row["dia_semana"]) == (29, 2, 1, 2024, 3)
    assert (row["nome_dia"], row["nome_mes"]) == ("Quinta-feira", "Fevereiro")


def test_holder_and_card(spark):
    rows = _clean(spark, [{"holder": None, "card": None}, {"holder": "NA", "card": "42"}, {"holder": "  ", "card": "\t0042 "},
                          {"holder": "-", "card": " NA"}])
    assert [r["nome_titular"] for r in rows] == ["Não informado", "Não informado", "", "-"]
    assert [r["final_cartao"] for r in rows] == ["0000", "42", "0042", "NA"]


def test_category(spark):
    values = [None, "  ", "-", " - ", "--", "A - B", "null"]
    got = [r["nome_categoria"] for r in _clean(spark, [{"category": v} for v in values])]
    assert got == ["Não categorizado"] * 4 + ["--", "A - B", "Não categorizado"]


def test_merchant(spark):
    values = ["Loja  Azul  ", '" Loja "', None, "-", '"-"', '""', " ZAVRIX*MARKETPLACE"]
    got = [r["nome_estabelecimento"] for r in _clean(spark, [{"merchant": v} for v in values])]
    assert got == ["Loja  Azul", " Loja ", "Não informado", "Não informado", "Não informado", "Não informado",
                   "ZAVRIX*MARKETPLACE"]


def test_amounts(spark):
    values = ["52.99", " 10,5 ", "-98.00", "1e3", None, "", "-", "R$ 10", "1.234,56", "1.005", "-1.005", "1,234", "0.004", "abc"]
    rows = _clean(spark, [{"brl": v} for v in values])
    assert [r["valor_brl"] for r in rows] == [Decimal(x) for x in (
        "52.99", "10.50", "-98.00", "1000.00", "0", "0", "0", "0", "0", "1.01", "-1.01", "1.23", "0.00", "0")]
    assert [r["_valor_invalido"] for r in rows] == [False, False, False, False, False, False, False, True, True,
                                                    False, False, False, False, True]


def test_rate_has_four_places(spark):
    (row,) = _clean(spark, [{"usd": "12,5", "rate": "5.12345"}])
    assert row["valor_usd"] == Decimal("12.50") and row["cotacao"] == Decimal("5.1235")


def test_amount_overflow_fails(spark):
    with pytest.raises(Exception, match="does not fit"):
        _clean(spark, [{"brl": "99999999999"}])


def test_instalments(spark):
    values = [None, "Única", "ÚNICA", "única", "1/1", "2/10", " 01/03 ", "0/0", "5/3", "Unica", "1 / 3", "-", "  ", "2 de 5", "99999999999/2"]
    rows = _clean(spark, [{"instalment": v} for v in values])
    assert [r["parcela_texto"] for r in rows][:2] == ["Única", "Única"]
    assert rows[12]["parcela_texto"] == ""
    assert [(r["num_parcela"], r["total_parcelas"]) for r in rows] == [
        (1, 1), (1, 1), (1, 1), (1, 1), (1, 1), (2, 10), (1, 3), (0, 0), (5, 3),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, 2)]


def test_old_layout_has_no_foreign_values(spark):
    (row,) = _clean(spark, [{"usd": "10", "rate": "5"}], header=NO_FX_HEADER)
    assert row["valor_usd"] == Decimal("0.00") and row["cotacao"] == Decimal("0.0000")


def test_invalid_header_fails(spark):
    with pytest.raises(Exception, match="invalid statement header"):
        _clean(spark, [{}], header="Data;Valor")


def test_flags_in_order(spark):
    variants = [{"data": "31/02/2025", "holder": None, "brl": "abc", "instalment": "x"}, {}]
    flags = {r["linha"]: r["flags"] for r in cleaning.line_flags(_scan(spark, variants)).collect()}
    assert flags == {1: ["data_invalida", "titular_ausente", "valor_invalido", "parcela_invalida"]}


def _scan(spark, variants):
    files = spark.createDataFrame(
        [(1, "p/Fatura_2025-03-20.csv", "Fatura_2025-03-20.csv", 1, dt.date(2025, 3, 20), dt.datetime(2025, 3, 21), HEADER)],
        MANIFEST_SCHEMA,
    )
    rows = []
    for i, overrides in enumerate(variants, start=1):
        values = dict(zip(FIELDS, BASE))
        values.update(overrides)
        rows.append((1, i, *[values[f] for f in FIELDS]))
    return landing.current_lines(files, spark.createDataFrame(rows, LINES_SCHEMA))


def test_latest_delivery_of_a_path_wins(spark):
    files = spark.createDataFrame(
        [
            (1, "p/a.csv", "a.csv", 1, dt.date(2025, 3, 20), dt.datetime(2025, 3, 21), HEADER),
            (2, "p/a.csv", "a.csv", 1, dt.date(2025, 3, 20), dt.datetime(2025, 4, 1), HEADER),
            (2, "p/a.csv", "a.csv", 1, dt.date(2025, 3, 20), dt.datetime(2025, 4, 1), HEADER),
            (3, "p/b.csv", "b.csv", 1, dt.date(2025, 3, 20), dt.datetime(2025, 3, 21), HEADER),
        ],
        MANIFEST_SCHEMA,
    )
    lines = spark.createDataFrame(
        [(d, n, *BASE) for d, n in [(1, 1), (1, 2), (2, 1), (3, 1), (9, 1)]], LINES_SCHEMA
    )
    got = sorted((r["id_entrega"], r["linha"]) for r in landing.statement_scan(files, lines).collect())
    assert got == [(2, 1), (3, 1)]


def test_no_delivery_fails(spark):
    files = spark.createDataFrame([], MANIFEST_SCHEMA)
    lines = spark.createDataFrame([], LINES_SCHEMA)
    with pytest.raises(landing.NoStatementsError):
        landing.statement_scan(files, lines)
