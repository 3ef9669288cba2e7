"""Quality of texts, learned from labelled ones by a naive Bayes support vector machine.

A text is the set of its n-grams: one to three characters as written, and words
said three times or more in a row.  Each n-gram is scaled by the logarithm of how
much more often it occurs in good texts than in bad ones, counted over all
texts given for training.  A linear machine with hinge loss is then fitted on a bounded
sample by dual coordinate descent, and its margins are turned into probabilities
on a part of the sample that it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SLICE_CHARS = 1 << 20
ECHOES = range(2, 8)


class QualityModel(NamedTuple):
    """``ratios`` scale the n-grams, ``weights`` (scaled too) and ``offset`` give the margin, ``slope`` and ``shift`` its log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    shift: float


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct bucket numbers of the n-grams of a whole text; long texts are read slice by slice."""
    text, seen = text or "", np.zeros(BUCKETS, bool)
    for start in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[max(0, start - 2) : start + SLICE_CHARS].encode("utf-32-le", "surrogatepass"), "<u4")
        key = codes
        for size in (1, 2, 3):
            seen[((key ^ (key >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(16)] = True
            key = key[:-1] * np.uint32(0x01000193) + codes[size:]
            if not len(key):
                break
        words = text[start : start + SLICE_CHARS].split()
        same = again = np.fromiter(map(str.__eq__, words, words[1:]), bool, max(len(words) - 1, 0))
        for times in ECHOES:
            again = again[:-1] & same[times - 1 :]
            if not again.any():
                break
            seen[times * 7919] = True
    return np.flatnonzero(seen)


def labelled_texts(documents: DataFrame, labels: DataFrame, per_label: int = 10_000) -> DataFrame:
    """(text, quality) of about ``per_label`` documents of each label, or of all if there are fewer.

    They are those whose id has a hash under a limit.  They are chosen among the
    labels, which are small, and sent to the documents; so no text is shuffled.
    """
    rows = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    sizes = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for label, size in sizes.items():
        chosen |= (F.col("quality") == label) & (part < min(1 << 30, (per_label << 30) // size))
    return documents.select("doc_id", "text").join(F.broadcast(rows.where(chosen)), "doc_id").select("text", "quality")


def _ratios(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratio of each n-gram, and the number of texts with label 0 and 1; all rows count."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["quality"]):
                counts[label, ngrams(text)] += 1
                counts[label, BUCKETS] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": used, "bad": counts[0, used], "good": counts[1, used]})

    totals = labelled.select("text", "quality").mapInPandas(count, "bucket long, bad long, good long")
    rows = totals.groupBy("bucket").agg(F.sum("bad"), F.sum("good")).collect()
    counts = np.zeros((2, BUCKETS + 1))
    for bucket, bad, good in rows:
        counts[:, bucket] = bad, good
    smooth = counts[:, :BUCKETS] + 1
    share = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return (share[1] - share[0]).astype("f4"), counts[:, BUCKETS]


def dual_coordinate_descent(
    texts: list[np.ndarray], sides: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 20
) -> tuple[np.ndarray, float]:
    """Weights and offset of the machine with hinge loss; each text is scaled to length 1, and the offset counts as one more n-gram."""
    weights, offset, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(texts))
    values = [ratios[t] / max(float(np.linalg.norm(ratios[t])), 1e-9) for t in texts]
    random = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(len(texts)):
            short = 1 - sides[i] * (float(weights[texts[i]] @ values[i]) + offset)
            step = min(max(dual[i] + short / 2, 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[texts[i]] += step * sides[i] * values[i]
                offset += step * sides[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, offset


def _margin(model: QualityModel, text: np.ndarray) -> float:
    length = float(np.linalg.norm(model.ratios[text]))
    return float(model.weights[text].sum()) / max(length, 1e-9) + model.offset


def _odds(margins: np.ndarray, good: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that tells good texts by their margins."""
    # Targets short of 0 and 1 keep the curve finite where margins separate the classes.
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (importance * (target - p)) - 1e-6 * at
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at = at + step / max(1.0, float(np.abs(step).max()))
    return float(at[0]), float(at[1])


def train(labelled: DataFrame, per_label: int = 1500) -> QualityModel:
    """Fit the classifier on ``text`` and ``quality`` (1 good, 0 bad) of ``labelled``.

    N-grams are counted over all rows.  The machine sees about ``per_label``
    distinct texts of each label, or all if there are fewer: those whose hash
    lies under a limit, so the sample spreads over all rows and does not depend
    on their order.  Rows without a label teach nothing; a null text is an empty
    one.  Without rows of both labels, every text gets the same score.
    """
    rows = labelled.where("quality in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("int"))
    ratios, sizes = _ratios(rows)
    unfit = QualityModel(ratios, np.zeros(BUCKETS, "f4"), 0.0, 0.0, float(np.log((sizes[1] + 1) / (sizes[0] + 1))))
    if not sizes.all():
        return unfit
    key = F.xxhash64("text")
    last = [int(-(1 << 63) + ((1 << 64) - 1) * min(1.0, per_label / size)) for size in sizes]
    chosen = rows.where(F.when(F.col("quality") == 1, key <= min(last[1], (1 << 63) - 1)).otherwise(key <= min(last[0], (1 << 63) - 1)))
    sample = chosen.groupBy("quality", key.alias("key")).agg(F.first("text").alias("text"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["quality", "key"]].assign(ngrams=[ngrams(t).astype("<u2").tobytes() for t in batch["text"]])

    found = sorted(tuple(r) for r in sample.mapInPandas(pack, "quality int, key long, ngrams binary").collect())
    good = np.array([label == 1 for label, _, _ in found])
    texts = [np.frombuffer(packed, "<u2").astype(np.int64) for _, _, packed in found]
    unseen = np.arange(len(found)) % 4 == 0
    if len({*good[unseen]}) < 2 or len({*good[~unseen]}) < 2:
        return unfit
    weights, offset = dual_coordinate_descent([t for t, u in zip(texts, unseen) if not u], np.where(good[~unseen], 1.0, -1.0), ratios)
    model = QualityModel(ratios, (weights * ratios).astype("f4"), offset, 1.0, 0.0)
    margins = np.array([_margin(model, t) for t, u in zip(texts, unseen) if u])
    # A sampled text stands for as many as its label has for each one sampled.
    importance = np.where(good[unseen], sizes[1] / good.sum(), sizes[0] / (~good).sum())
    slope, shift = _odds(margins, good[unseen], importance / importance.mean())
    return model._replace(slope=slope, shift=shift)


def quality_of(model: QualityModel, text: Column | str = "text") -> Column:
    """Probability (0 to 1) that a text is good.  Only the text is read; null counts as empty, and equal texts get equal scores."""
    shared = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            margins = np.array([_margin(shared, ngrams(t)) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(shared.slope * margins + shared.shift, -30, 30))))

    return score(text)
