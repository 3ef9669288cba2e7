"""Holder groups against a brute-force union-find; category model by held-out accuracy."""

from __future__ import annotations

import duckdb
from conftest import assert_same, rows_of

from cardstar import jobs
from cardstar.operators import inference
from cardstar.operators.cleaning_sql import over_current_lines
from cardstar.schema import DEFAULT_CATEGORY


def _staging_pairs(root: str):
    con = duckdb.connect()
    for t in ("statement_files", "statement_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(
        over_current_lines("SELECT DISTINCT nome_titular, conta, final_cartao FROM staging")
    ).fetchall()


def test_holder_groups_match_union_find(spark, mid_root):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = _staging_pairs(mid_root)
    for name, conta, card in edges:
        a, b = find(("n", name)), find(("c", conta, card))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for name, conta, card in edges:
        root = find(("n", name))
        g = groups.setdefault(root, (set(), set()))
        g[0].add(name)
        g[1].add((conta, card))
    expected = []
    for names, cards in groups.values():
        smallest = min(names, key=lambda s: [ord(ch) for ch in s])
        expected += [(n, smallest, len(names), len(cards)) for n in names]
    from collections import Counter

    assert_same(rows_of(jobs.holder_card_components(spark, mid_root)), Counter(expected))


def test_category_model_accuracy_and_labels(spark, mid_root):
    staging = jobs._cleaned_staging(spark, mid_root).cache()
    assert inference.labelled_accuracy(staging) >= 0.85
    predicted = inference.category_inference(staging)
    labels = {r[0] for r in staging.select("nome_categoria").distinct().collect()} - {DEFAULT_CATEGORY}
    rows = predicted.collect()
    targets = staging.where(staging.nome_categoria == DEFAULT_CATEGORY).count()
    assert len(rows) == targets
    assert all(r["categoria_prevista"] in labels for r in rows)
    staging.unpersist()


def test_category_model_on_unseen_merchants(spark):
    # Merchant names made up for the test.
    rows = [
        ("PADARIA SOL", "Padarias"),
        ("PADARIA LUA", "Padarias"),
        ("PADARIA MAR", "Padarias"),
        ("FARMACIA VIDA", "Farmácias"),
        ("FARMACIA BEM", "Farmácias"),
        ("POSTO RIO", "Combustível"),
    ]
    labelled = spark.createDataFrame(rows, "nome_estabelecimento string, nome_categoria string")
    model = inference.train(labelled)
    keys = spark.createDataFrame(
        [("PADARIA NOVA 0001",), ("FARMACIA   VIDA",), ("XYZ",)], "_key string"
    ).select(inference.merchant_key("_key").alias("_key"))
    got = {r["_key"]: r["categoria_prevista"] for r in inference.predict_keys(model, keys).collect()}
    assert got["PADARIA NOVA 0001"] == "Padarias"
    assert got["FARMACIA VIDA"] == "Farmácias"
    assert got["XYZ"] == "Padarias"


def test_components_of_a_long_chain(spark):
    from cardstar.operators.graph import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1000), (2000, 1999), (5, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 2000: 1999, 1999: 1999}
