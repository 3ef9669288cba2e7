"""Open-ended analyses: rules on rows built in the test, invariants on the sample tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardstar import jobs
from cardstar.operators import extras, foreign_tax
from cardstar.sources.warehouse import Warehouse, conform


def _warehouse(spark, facts, cards, merchants, categories=None, dates=None):
    """A small warehouse from rows built in the test."""
    dates = dates or [(1, dt.date(2025, 1, 15)), (2, dt.date(2025, 2, 15)), (3, dt.date(2025, 3, 15))]
    dim_data = spark.createDataFrame(
        [(i, d, d.day, d.month, (d.month + 2) // 3, d.year, d.weekday(), "x", "y") for i, d in dates],
        "id_data int, data_compra date, dia int, mes int, trimestre int, ano int, dia_semana int, nome_dia string, nome_mes string",
    )
    dim_titular = spark.createDataFrame(cards, "id_titular bigint, nome_titular string, final_cartao string")
    dim_categoria = spark.createDataFrame(categories or [(1, "Geral")], "id_categoria int, nome_categoria string")
    dim_estab = spark.createDataFrame(merchants, "id_estabelecimento bigint, nome_estabelecimento string")
    rows = [
        (i, d, t, c, e, Decimal(v), Decimal("0.00"), Decimal("0.0000"), "Única", 1, 1, "Fatura_2025-03-20.csv")
        for i, (d, t, c, e, v) in enumerate(facts, start=1)
    ]
    fact = spark.createDataFrame(
        rows,
        "id_transacao bigint, id_data int, id_titular bigint, id_categoria int, id_estabelecimento bigint, "
        "valor_brl decimal(12,2), valor_usd decimal(12,2), cotacao decimal(8,4), parcela_texto string, "
        "num_parcela int, total_parcelas int, arquivo_origem string",
    )
    return Warehouse(dim_data, dim_titular, dim_categoria, dim_estab, conform(fact, "fato_transacao"))


def test_bill_payments_and_refunds(spark):
    # Merchant names and amounts made up for the test.
    wh = _warehouse(
        spark,
        [(1, 1, 1, 1, "-500.00"), (1, 1, 1, 2, "-20.00"), (1, 1, 1, 2, "30.00"), (2, 1, 1, 3, "-7.00")],
        [(1, "ANA", "0001")],
        [(1, "PAGTO RECEBIDO - OBRIGADO"), (2, "LOJA AZUL"), (3, " PAGAMENTO EFETUADO")],
    )
    got = {r["id_transacao"]: r["tipo_credito"] for r in extras.bill_payment_split(wh).collect()}
    assert got == {1: extras.PAYMENT, 2: extras.REFUND, 4: extras.PAYMENT}


def test_merchant_aliases(spark):
    # Merchant names made up for the test.
    merchants = spark.createDataFrame(
        [(1, "PGX*LOJA AZUL 00000012"), (2, "LOJA  AZUL"), (3, '"Loja Azul"'), (4, "LOJA VERDE")],
        "id_estabelecimento bigint, nome_estabelecimento string",
    )
    got = {r["id_estabelecimento"]: (r["grupo"], r["qtd_variantes"]) for r in extras.merchant_alias_groups(merchants).collect()}
    assert got[1] == got[2] == got[3] == ("LOJA AZUL", 3)
    assert got[4] == ("LOJA VERDE", 1)


def test_anomaly_flags_outlier(spark):
    # Amounts made up for the test: steady spending and one outlier.
    facts = [(1, 1, 1, 1, f"{10 + (i % 5)}.00") for i in range(30)] + [(2, 1, 1, 1, "900.00")]
    wh = _warehouse(spark, facts, [(1, "ANA", "0001")], [(1, "LOJA")])
    rows = extras.spend_anomaly_flags(wh).collect()
    flagged = [r["valor_brl"] for r in rows if r["suspeito"]]
    assert flagged == [Decimal("900.00")]
    assert len(rows) == 31


def test_forecast_follows_a_linear_trend(spark):
    # Monthly totals made up for the test: 100, 200, 300 -> 400 next.
    facts = [(1, 1, 1, 1, "100.00"), (2, 1, 1, 1, "200.00"), (3, 1, 1, 1, "300.00")]
    wh = _warehouse(spark, facts, [(1, "ANA", "0001")], [(1, "LOJA")])
    (row,) = extras.spend_forecast(wh).collect()
    assert (row["ano"], row["mes"]) == (2025, 4)
    assert row["previsao_brl"] == Decimal("400.00")
    assert row["media_3_meses"] == Decimal("200.00")


def test_tax_pairing_fits_the_rate_and_uses_each_line_once(spark):
    day = dt.date(2025, 5, 2)

    def line(n, name, usd, brl, path="a"):
        return (path, n, "ANA", "1234", day, name, Decimal(usd), Decimal(brl))

    rows = [
        line(1, "HOTEL", "10.00", "100.00"), line(2, "HOTEL", "10.00", "100.00"), line(3, "IOF", "0.00", "3.38"), line(4, "IOF", "0.00", "3.39"),
        line(5, "BOOKS", "20.00", "200.00"), line(6, "IOF", "0.00", "5.00"), line(7, "BACK", "20.00", "-200.00"), line(8, "IOF", "0.00", "6.76", "b"),
    ]
    staging = spark.createDataFrame(
        rows, "caminho string, linha int, nome_titular string, final_cartao string, data_compra date, nome_estabelecimento string, "
        "valor_usd decimal(12,2), valor_brl decimal(12,2)",
    )
    rates = spark.createDataFrame([(dt.date(2024, 1, 1), Decimal("0.05")), (dt.date(2025, 1, 1), Decimal("0.0338")), (dt.date(2025, 5, 3), Decimal("0.0390"))], "vigente_desde date, aliquota decimal(6,4)")
    got = {r["linha_compra"]: r["linha_iof"] for r in extras.foreign_tax_pairing(staging, rates).collect()}
    assert got[5] is None and 7 not in got and got[1] == 3


def test_tax_audit_pairs_every_line_once(spark):
    # Purchases made up for the test: (id, card, day, statement, BRL, USD).
    rows = [
        (1, 1, 1, "a", "100", "20"), (2, 1, 1, "a", "100", "20"), (3, 1, 1, "a", "5.00", "0"), (4, 1, 1, "a", "5.00", "0"),  # equal purchases
        (5, 2, 1, "a", "1000", "200"), (6, 2, 1, "a", "200", "40"), (7, 2, 1, "a", "10.00", "0"), (8, 2, 1, "a", "47.00", "0"),  # one odd amount
        (9, 3, 2, "a", "100", "20"), (10, 3, 2, "b", "4.00", "0"), (11, 3, 1, "a", "4.00", "0"),  # another statement, another day
        (12, 4, 2, "a", "100", "20"), (13, 4, 2, "a", "4.00", "0"), (14, 4, 2, "a", "90", "0"),  # the rate has changed; a purchase at home
        (15, 5, 1, "a", "-100", "20"), (16, 6, 3, "a", "100", "20"),  # a reversal; a date before the first rate
    ]
    fact = spark.createDataFrame([(i, card, 1, day, path, Decimal(brl), Decimal(usd)) for i, card, day, path, brl, usd in rows],
        "id_transacao long, id_titular long, id_estabelecimento long, id_data int, arquivo_origem string, valor_brl decimal(12,2), valor_usd decimal(12,2)")
    dates = spark.createDataFrame([(1, dt.date(2024, 5, 9)), (2, dt.date(2024, 5, 10)), (3, dt.date(2020, 1, 1))], "id_data int, data_compra date")
    rates = spark.createDataFrame([(dt.date(2023, 1, 1), Decimal("0.05")), (dt.date(2024, 5, 10), Decimal("0.04"))], "vigente_desde date, aliquota decimal(6,4)")
    got = {r["id_transacao"]: (r["imposto_devido"], r["id_transacao_imposto"], r["diferenca"]) for r in foreign_tax.foreign_tax_audit(fact, dates, rates).collect()}
    assert got == {
        1: (5, 3, 0), 2: (5, 4, 0), 5: (50, 8, -3), 6: (10, 7, 0), 9: (4, None, -4), 12: (4, 13, 0), 16: (None, None, None)
    }


def test_tax_audit_of_the_sample(spark, mid_root):
    rows = jobs.foreign_tax_audit(spark, mid_root).collect()
    paired = [r for r in rows if r["id_transacao_imposto"]]
    assert len({r["id_transacao"] for r in rows}) == len(rows) and len({r["id_transacao_imposto"] for r in paired}) == len(paired)
    assert len(paired) > 0.9 * len(rows) and sum(abs(r["diferenca"]) <= Decimal("0.01") for r in paired) > 0.95 * len(paired)


def test_forecast_keeps_silent_categories(spark):
    dates = [(i, dt.date(2024 + i // 12, i % 12 + 1, 5)) for i in range(15)]
    facts = [(0, 1, 1, 1, "120.00")] + [(i, 1, 2, 1, "50.00") for i in range(15)]
    wh = _warehouse(spark, facts, [(1, "ANA", "1")], [(1, "X")], [(1, "Antiga"), (2, "Fixa")], dates)
    got = {r["nome_categoria"]: r for r in extras.spend_forecast(wh).collect()}
    assert got["Antiga"]["previsao_brl"] == 0 and got["Fixa"]["previsao_brl"] == 50
    assert (got["Fixa"]["ano"], got["Fixa"]["mes"]) == (2025, 4)


def test_card_segments(spark, small_root):
    rows = jobs.card_segmentation(spark, small_root).collect()
    cards = [(r["nome_titular"], r["final_cartao"]) for r in rows]
    assert rows and len(cards) == len(set(cards))
    assert all(0 <= r["segmento"] < extras.SEGMENTS for r in rows)
