"""Missing statements against a replay of all arrivals, and in streams cut in different ways."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import assert_same, rows_of

from cardstar import jobs
from cardstar.streaming import missing


def _replayed(arrivals):
    """Every account's arrivals moment by moment: (conta, month, recebido_em) -> gaps."""
    gaps, seen = {}, defaultdict(set)
    for moment in sorted({when for _, _, when in arrivals}):
        for account, month, when in arrivals:
            if when == moment:
                seen[account].add(month)
                if (account, month) in gaps and gaps[account, month][1] is None:
                    gaps[account, month][1] = when
        for account, months in seen.items():
            for month in range(min(months), max(months)):
                if month not in months:
                    gaps.setdefault((account, month), [moment, None])
    return Counter((account, month // 12, month % 12 + 1, *times) for (account, month), times in gaps.items())


def test_gaps_match_a_replay(spark):
    draw, start = random.Random(11), datetime(2025, 1, 1)
    arrivals = [
        (account, 24300 + draw.randrange(9), start + timedelta(days=draw.randrange(12)))
        for account in range(120) for _ in range(draw.randrange(1, 9))
    ]
    frame = spark.createDataFrame(arrivals, "conta long, mes_fatura int, recebido_em timestamp")
    assert_same(rows_of(missing.missing_statements(frame)), _replayed(arrivals))


def _landed(table, folder, parts):
    """A table in ``parts`` files, the first file the oldest."""
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_any_cut_of_the_streams_gives_the_same_gaps(spark, mid_root):
    expected = rows_of(jobs.missing_statement_alert(spark, mid_root))
    assert expected
    root, out = tempfile.mkdtemp(prefix="cardstar-streams-"), tempfile.mkdtemp(prefix="cardstar-missing-")
    files = pq.read_table(os.path.join(mid_root, "statement_files.parquet")).sort_by("recebido_em")
    lines = pq.read_table(os.path.join(mid_root, "statement_lines.parquet"))
    # A delivery without a line never counts.
    empty = files.slice(0, 1).set_column(0, "id_entrega", pa.array([-5], files.schema.field("id_entrega").type))
    _landed(pa.concat_tables([files, empty]), os.path.join(root, "statement_files"), 12)
    _landed(lines, os.path.join(root, "statement_lines"), 2)
    for files_at_once in (1, 1):  # the second run finds nothing new
        manifest = jobs.table_stream(spark, root, "statement_files", files_at_once)
        missing.watch(manifest, jobs.table_stream(spark, root, "statement_lines", files_at_once), f"{out}/data", f"{out}/checkpoint")
    assert_same(rows_of(missing.missing_statements(missing.recorded_arrivals(spark, f"{out}/data"))), expected)
    reported = [tuple(r) for r in spark.read.parquet(f"{out}/data/alertas").select(*missing.GAP).collect()]
    assert len(reported) == len(set(reported)) and {row[:3] for row in expected} <= set(reported)
    # Some gaps were reported while the statement was still missing.
    assert any(r["chegou_em"] is None for r in spark.read.parquet(f"{out}/data/alertas").collect())
