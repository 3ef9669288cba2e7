"""Streams of deliveries: arrival batching, resuming from a checkpoint, replayed batches."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from conftest import assert_same, duck_rows, rows_of
from pyspark.sql import functions as F

from cardstar.session import shared_scratch
from cardstar.streaming import deliveries as stream


def _land_in_batches(root: str, parts: int) -> tuple[str, list[str]]:
    """Copy the manifest into ``parts`` files in arrival order, oldest file first."""
    table = pq.read_table(os.path.join(root, "statement_files.parquet")).sort_by(
        [("recebido_em", "ascending"), ("id_entrega", "ascending")]
    )
    folder = tempfile.mkdtemp(prefix="cardstar-landing-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"manifest-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return folder, paths


def test_ingest_resumes_and_matches_staging(spark, small_root):
    landing, paths = _land_in_batches(small_root, 6)
    held = tempfile.mkdtemp(prefix="cardstar-held-")
    for path in paths[3:]:
        os.rename(path, os.path.join(held, os.path.basename(path)))
    out = tempfile.mkdtemp(prefix="cardstar-ingest-")
    data, ckpt = os.path.join(out, "data"), os.path.join(out, "ckpt")
    lines = spark.read.parquet(os.path.join(small_root, "statement_lines.parquet"))

    totals, totals_ckpt = os.path.join(out, "totals"), os.path.join(out, "totals-ckpt")

    def run_both(files_per_trigger):
        stream.run_ingest(stream.delivery_stream(spark, landing, max_files_per_trigger=files_per_trigger), lines, data, ckpt)
        stream.run_ingest(stream.delivery_stream(spark, landing, max_files_per_trigger=files_per_trigger), lines, totals, totals_ckpt, stream.total_batch)

    run_both(1)
    first = sorted(os.listdir(os.path.join(data, "entregas")))
    assert len([d for d in first if d.startswith("lote=")]) == 3

    for name in sorted(os.listdir(held)):
        os.rename(os.path.join(held, name), os.path.join(landing, name))
    run_both(2)
    batches = [d for d in os.listdir(os.path.join(data, "entregas")) if d.startswith("lote=")]
    assert len(batches) == 5

    assert_same(
        rows_of(stream.ingested_lines(spark, data)),
        duck_rows(stream.STATEMENT_STREAM_INGEST_SQL, small_root),
    )
    assert_same(
        rows_of(stream.card_month_totals(spark, totals)),
        duck_rows(stream.STREAM_CARD_MONTH_TOTALS_SQL, small_root),
    )


def test_replayed_batch_changes_nothing(spark, small_root):
    out = tempfile.mkdtemp(prefix="cardstar-replay-")
    files = spark.read.parquet(os.path.join(small_root, "statement_files.parquet"))
    lines = spark.read.parquet(os.path.join(small_root, "statement_lines.parquet"))
    stream.ingest_batch(files, lines, out, 0)
    before = rows_of(stream.ingested_lines(spark, out))
    stream.ingest_batch(files, lines, out, 0)
    assert rows_of(stream.ingested_lines(spark, out)) == before


def test_late_detection_matches_brute_force(spark, mid_root):
    landing, _ = _land_in_batches(mid_root, 5)
    out = tempfile.mkdtemp(prefix="cardstar-late-")
    data, ckpt = os.path.join(out, "data"), os.path.join(out, "ckpt")
    stream.run_late_detection(stream.delivery_stream(spark, landing, max_files_per_trigger=1), data, ckpt)
    expected = duck_rows(stream.STREAM_LATE_STATEMENT_DETECTION_SQL, mid_root)
    assert expected
    assert_same(rows_of(stream.late_output(spark, data)), expected)
    on_time = spark.read.parquet(os.path.join(data, "no_prazo")).count()
    deliveries = spark.read.parquet(os.path.join(mid_root, "statement_files.parquet")).select("id_entrega").distinct().count()
    assert on_time + sum(expected.values()) == deliveries


def test_a_delivery_listed_again_counts_once(spark, small_root):
    files, lines = (spark.read.parquet(f"{small_root}/{t}.parquet") for t in ("statement_files", "statement_lines"))
    ids = [r[0] for r in files.select("id_entrega").distinct().orderBy("id_entrega").limit(6).collect()]
    first, again = files.where(F.col("id_entrega").isin(ids[:4])), files.where(F.col("id_entrega").isin(ids[2:]))
    results = []
    for batches in ([first.union(again)], [first, again]):
        output = shared_scratch(spark, "stream-test")
        for i, batch in enumerate(batches):
            stream.ingest_batch(batch, lines, output, i)
            stream.total_batch(batch, lines, output, i)
            stream.detect_late_batch(batch, output, i)
        late = stream.late_output(spark, output).select("id_entrega", "marca")
        results.append([sorted(map(tuple, d.collect())) for d in (stream.card_month_totals(spark, output), stream.ingested_lines(spark, output).select("id_entrega", "linha"), late)])
    assert results[0] == results[1]


def test_marks_across_batches_read_only_what_arrived_before(spark):
    # Made-up deliveries: one hour split over two batches, an equal arrival time, a late file, and one listed again.
    rows = [
        (1, "a", "2025-03-20", "2025-03-21 10:00:00"), (2, "b", "2025-06-20", "2025-06-21 10:05:00"),
        (3, "c", "2025-04-20", "2025-06-21 10:05:00"), (4, "d", "2025-04-20", "2025-06-21 10:30:00"),
        (5, "e", "2025-05-25", "2025-07-01 09:00:00"), (6, "f", "2025-05-20", "2025-07-01 09:00:01"),
    ]
    columns = "id_entrega long, caminho string, data_fatura string, recebido_em string"
    files = spark.createDataFrame(rows, columns).selectExpr("id_entrega", "caminho", "date(data_fatura) data_fatura", "timestamp(recebido_em) recebido_em")
    output = shared_scratch(spark, "marks-test")
    for i, ids in enumerate(([1, 2], [2, 3, 4], [], [1, 4], [5, 6])):
        stream.detect_late_batch(files.where(F.col("id_entrega").isin(ids)), output, i)
    marks = {r["id_entrega"]: str(r["marca"]) for t in ("atrasadas", "no_prazo") for r in spark.read.parquet(f"{output}/{t}").collect()}
    assert marks == {1: "None", 2: "2025-03-20", 3: "2025-03-20", 4: "2025-06-20", 5: "2025-06-20", 6: "2025-06-20"}
    late = {r["id_entrega"]: r["dias_atraso"] for r in stream.late_output(spark, output).collect()}
    assert late == {4: 61, 6: 31}
