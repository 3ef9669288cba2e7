"""Stored totals follow the deliveries in any grouping, and equal a full recomputation."""

from __future__ import annotations

import tempfile

import pytest
from conftest import assert_same, rows_of
from pyspark.sql import functions as F

from cardstar import jobs
from cardstar.plans.totals_refresh import recomputed_totals, refresh_totals
from cardstar.sources import versions
from cardstar.sources.warehouse import read_warehouse


def test_any_grouping_gives_the_recomputed_totals(spark, small_root, monkeypatch):
    files, lines = jobs.statement_tables(spark, small_root)
    expected = rows_of(recomputed_totals(files, lines, read_warehouse(spark, small_root)))
    assert_same(rows_of(jobs.report_totals_refresh(spark, small_root)), expected)

    asked = []

    def warehouse():
        asked.append(1)
        return read_warehouse(spark, small_root)

    folder = tempfile.mkdtemp(prefix="cardstar-totals-")
    cut = files.agg(F.percentile_approx("recebido_em", [0.4, 0.7])).first()[0]
    refresh_totals(spark, files.where(F.col("recebido_em") <= cut[0]), lines, warehouse, folder)
    before = versions.read_version(spark, folder)
    with monkeypatch.context() as patch:
        def stop(*_, **__):
            raise RuntimeError("stopped")

        patch.setattr(versions, "publish", stop)
        with pytest.raises(RuntimeError):
            refresh_totals(spark, files, lines, warehouse, folder)
    assert versions.read_version(spark, folder) == before
    # Later deliveries first: what replaces a path still wins.
    refresh_totals(spark, files.where(F.col("recebido_em") > cut[1]), lines, warehouse, folder)
    assert_same(rows_of(refresh_totals(spark, files, lines, warehouse, folder)), expected)
    current = versions.read_version(spark, folder)
    assert_same(rows_of(refresh_totals(spark, files, lines, warehouse, folder)), expected)
    assert versions.read_version(spark, folder) == current and asked == [1]
