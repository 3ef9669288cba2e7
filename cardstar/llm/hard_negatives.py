"""Hard negatives: for an anchor and a positive, the best rows of other labels that score almost as high as the positive.

The score is the inner product with the anchor.  Vectors are stored in blocks,
dimension by dimension.  An anchor reads the dimensions of a block in the order of
its own magnitudes, largest first.  After every few of them, the smallest and
largest contributions that the remaining dimensions can make bound each row's
score, and rows that can no longer count leave the candidates.  The few that are
left at the end have exact scores.

Anchors are taken a bounded number at a time, each against all blocks: first for
their positives, then for the windows below these.  Tasks keep only the best rows
of each anchor or window, so what is shuffled does not grow with the blocks of a
task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstar.session import reliable_checkpoint, scratch_tables

#: Dimensions read before the candidates are judged again.
DIMENSIONS_AT_ONCE = 8
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_vectors(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """(vec_id, label, vector): the usable rows, each component rounded down to whole ``steps``-ths and given as their number.

    Rows without an id, label or vector, or with a component that is null or not
    finite, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))


def _blocks(vectors: DataFrame, width: int, count: int, parts: int) -> DataFrame:
    """Rows (ids, labels, columns): blocks of vectors of ``width`` components, stored dimension by dimension."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(vector=[tuple(v) for v in rows["vector"]]).sort_values(["vec_id", "label", "vector"])
        rows = rows.drop_duplicates("vec_id")
        table = np.zeros((width, len(rows)), np.int64)
        for i, vector in enumerate(rows["vector"]):
            table[: len(vector), i] = vector
        return pd.DataFrame([(rows["vec_id"].to_numpy().tobytes(), rows["label"].to_numpy().tobytes(), table.tobytes())], columns=["ids", "labels", "columns"])

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count))).repartitionByRange(parts, "block")
    return dealt.groupBy("block").applyInPandas(build, "ids binary, labels binary, columns binary")


def vertical_scan(anchor: np.ndarray, columns: np.ndarray, extremes: np.ndarray, rows: np.ndarray, may_count: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that may count, and their exact scores.

    ``extremes`` holds the smallest and largest value of each dimension;
    ``may_count`` judges rows by their lowest and highest possible score.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor * extremes, axis=0)[:, order]
    remaining = ends.sum(axis=1, keepdims=True) - np.cumsum(ends, axis=1)
    scores = np.zeros(len(rows), np.int64)
    for first in range(0, len(order), DIMENSIONS_AT_ONCE):
        read = order[first : first + DIMENSIONS_AT_ONCE]
        scores = scores + anchor[read] @ columns[read[:, None], rows]
        low, high = remaining[:, min(first + DIMENSIONS_AT_ONCE, len(order)) - 1]
        left = may_count(scores + low, scores + high)
        rows, scores = rows[left], scores[left]
        if not len(rows):
            break
    return rows, scores


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` rows with the highest scores, ties by smaller id."""
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _none() -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


class _Block:
    """A block as a task reads it."""

    def __init__(self, ids: bytes, labels: bytes, columns: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.columns = np.frombuffer(columns, np.int64).reshape(-1, len(self.ids))
        self.extremes = np.stack([self.columns.min(axis=1), self.columns.max(axis=1)])


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[_Block]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            yield _Block(row.ids, row.labels, row.columns)


def _positives(blocks: DataFrame, anchors: list, count: int) -> DataFrame:
    """The ``count`` rows (anchor_id, positive_id, positive_score) of each anchor's label with the highest scores."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {key: _none() for key, _, _ in anchors}
        for block in _read(batches):
            for key, label, vector in anchors:
                ids, scores = best[key]
                known = scores[-1] if len(scores) == count else None

                def may_count(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    least = np.partition(low, -count)[-count] if len(low) > count else low.min(initial=0)
                    return high >= (least if known is None else max(least, known))

                rows = np.flatnonzero((block.labels == label) & (block.ids != key))
                rows, found = vertical_scan(vector, block.columns, block.extremes, rows, may_count)
                best[key] = _best(np.append(ids, block.ids[rows]), np.append(scores, found), count)
        for key, (ids, scores) in best.items():
            yield pd.DataFrame({"anchor_id": key, "positive_id": ids, "positive_score": scores})

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = blocks.mapInPandas(scan, "anchor_id long, positive_id long, positive_score long")
    return found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count).drop("place")


def _negatives(blocks: DataFrame, anchors: list, positives: dict[int, list], count: int, percent: int) -> DataFrame:
    """Rows of ``RESULT``: the ``count`` best rows of other labels in the window below each positive."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {(key, positive): _none() for key, found in positives.items() for positive, _ in found}
        for block in _read(batches):
            for key, label, vector in anchors:
                # Only a positive score has a window below it; that of 0 is 0 alone.
                windows = [(positive, -(-percent * score // 100), score) for positive, score in positives.get(key, []) if score >= 0]
                if not windows:
                    continue
                lowest, highest = min(w[1] for w in windows), max(w[2] for w in windows)
                rows, found = vertical_scan(
                    vector, block.columns, block.extremes, np.flatnonzero(block.labels != label), lambda low, high: (high >= lowest) & (low <= highest)
                )
                for positive, least, most in windows:
                    inside = (found >= least) & (found <= most)
                    if inside.any():
                        ids, scores = best[key, positive]
                        best[key, positive] = _best(np.append(ids, block.ids[rows[inside]]), np.append(scores, found[inside]), count)
        rows = [(key, positive, i, s) for (key, positive), (ids, scores) in best.items() for i, s in zip(ids.tolist(), scores.tolist())]
        yield pd.DataFrame(rows, columns=["anchor_id", "positive_id", "negative_id", "negative_score"])

    spark = blocks.sparkSession
    pairs = [(key, positive, score) for key, found in positives.items() for positive, score in found]
    scored = spark.createDataFrame(pairs, "anchor_id long, positive_id long, positive_score long")
    found = blocks.mapInPandas(scan, "anchor_id long, positive_id long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.join(scored, ["anchor_id", "positive_id"]).select(*[column.split()[0] for column in RESULT.split(", ")])


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    block: int = 4096,
    anchors_at_once: int = 4096,
) -> DataFrame:
    """Hard negatives of every anchor and positive, as rows of ``RESULT``; ``rank`` counts from 1.

    ``vectors`` has rows (vec_id, label, vector) with whole numbers, as
    ``whole_vectors`` gives them; ``anchors`` is the SQL condition that picks the
    anchors among them.  An anchor's positives are the ``positives`` other rows
    of its label with the highest scores; its negatives for one of them are the
    ``negatives`` best rows of other labels that score at most as high and at
    least ``least_percent`` hundredths of it.  Ties go to the smaller id.

    Of rows that repeat an id only the first counts, by label and components.  A
    shorter vector ends in zeros.  Scores must stay under 2^63.  An anchor
    without positives, or a positive without negatives, gives no row.  Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "label", "vector")
    with scratch_tables(spark) as keep:
        size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.count_if(F.expr(anchors)).alias("anchors")).first()
        if not size["anchors"] or not size["width"]:
            return spark.createDataFrame([], RESULT)
        count = -(-size["rows"] // block)
        parts = min(count, max(3 * spark.sparkContext.defaultParallelism, count // 16))
        blocks = keep(_blocks(vectors, size["width"], count, parts))
        asked = keep(vectors.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")))
        chunks, results = -(-size["anchors"] // anchors_at_once), []
        for chunk in range(chunks):
            rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).select("vec_id", "row.*").collect()
            now = [(r["vec_id"], r["label"], np.pad(np.array(r["vector"], np.int64), (0, size["width"] - len(r["vector"])))) for r in rows]
            found: dict[int, list] = {}
            for r in _positives(blocks, now, positives).collect():
                found.setdefault(r["anchor_id"], []).append((r["positive_id"], r["positive_score"]))
            results.append(reliable_checkpoint(_negatives(blocks, now, found, negatives, least_percent)))
    return reduce(DataFrame.union, results)
