"""Language identification in two steps: family first, then language.

A linear support vector machine for every pair of language families votes for
the family of a text; machines for every pair of languages of that family then
vote for the language.  All of them read one feature vector: the relative
frequencies of the hashed one- to three-letter sequences of the whole text,
so long texts are summed slice by slice and every character counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of closely related languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ca", "gl", "ro"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
    "uralic": ["fi", "et", "hu"],
}
UNDETERMINED = "und"
BUCKETS = 4096
SLICE_CHARS = 1 << 20


class LanguageModel(NamedTuple):
    """Weights of the pairwise machines: a column of ``weights`` for each pair of labels."""

    languages: list[str]
    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter sequences of a whole text; None if it has no letter."""
    total = np.zeros(BUCKETS)
    text = (text or "").lower()
    for start in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[max(0, start - 2) : start + SLICE_CHARS].encode("utf-32-le", "surrogatepass"), "<u4")
        letters = _letters()[codes]
        # One mark stands for every run of characters that are no letters.
        codes = np.where(letters, codes, 0)[letters | np.append(True, letters[:-1])].astype(np.uint32)
        if not codes.any():
            continue
        key = codes
        total += _counted(key[key > 0])
        for size in (1, 2):
            key = key[:-1] * np.uint32(0x01000193) + codes[size:]
            total += _counted(key)
    return total if total.any() else None


def _counted(keys: np.ndarray) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint32(15))) * np.uint32(0x9E3779B1)
    return np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)


def train(labelled: DataFrame, per_language: int = 400, penalty: float = 1e-4, steps: int = 150) -> LanguageModel:
    """Fit the machines on ``text`` and ``lang`` of ``labelled``.

    About ``per_language`` distinct texts of each language are used, or all if
    it has fewer: those whose hash lies under a limit set by the language's
    number of texts.  So the sample spreads over all rows, does not depend on
    their order, and no task gathers a language.  Rows without a text, a letter
    or a language teach nothing; without any usable row the model answers
    ``und`` for every text.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("key")).where("text is not null and lang is not null")
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts")).collect()
    last = {r["lang"]: -(1 << 63) + ((1 << 64) - 1) * min(per_language, r["texts"]) // r["texts"] for r in texts}
    if not last:
        return LanguageModel([], {}, [], np.zeros((BUCKETS, 0)), np.zeros(0))
    within = F.lit(False)
    for lang, key in last.items():
        within |= (F.col("lang") == lang) & (F.col("key") <= key)
    sample = rows.where(within).groupBy("lang", "key").agg(F.first("text").alias("text"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [letter_counts(t) for t in batch["text"]]
            kept = [i for i, c in enumerate(counts) if c is not None]
            packed = [(counts[i] / counts[i].sum()).astype("<f4").tobytes() for i in kept]
            yield pd.DataFrame({"lang": batch["lang"].iloc[kept].to_numpy(), "f": packed})

    rows = sorted(tuple(r) for r in sample.mapInPandas(features, "lang string, f binary").collect())
    if not rows:
        return LanguageModel([], {}, [], np.zeros((BUCKETS, 0)), np.zeros(0))
    spoken = np.array([lang for lang, _ in rows])
    table = np.frombuffer(b"".join(f for _, f in rows), "<f4").reshape(len(rows), BUCKETS)
    languages = sorted(last.keys() & set(spoken.tolist()))
    families: dict[str, list[str]] = {}
    for lang in languages:
        families.setdefault(family_of(lang), []).append(lang)
    duels = [((a, b), families[a], families[b]) for a, b in combinations(sorted(families), 2)]
    duels += [((a, b), [a], [b]) for members in families.values() for a, b in combinations(members, 2)]
    sides = np.array([np.isin(spoken, a) * 1.0 - np.isin(spoken, b) for _, a, b in duels]).reshape(len(duels), -1).T.astype("f4")
    weights, offsets = support_vectors(table, sides, penalty, steps)
    return LanguageModel(languages, families, [pair for pair, _, _ in duels], weights, offsets)


def support_vectors(table: np.ndarray, sides: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Linear support vector machines with squared hinge loss, one for each column of ``sides`` (1, -1, or 0 for no part).

    Accelerated gradient steps on standardised features; weights and offsets are for the features as given.
    """
    centre, spread = table.mean(axis=0), table.std(axis=0) + 1e-6
    x = np.column_stack([(table - centre) / spread / np.sqrt(table.shape[1]), np.ones(len(table), "f4")]).astype("f4")
    share = np.abs(sides) / np.maximum(np.abs(sides).sum(axis=0), 1)
    at = before = np.zeros((x.shape[1], sides.shape[1]), "f4")
    probe = np.ones(x.shape[1], "f4")
    for _ in range(10):
        probe = x.T @ (x @ (probe / np.linalg.norm(probe)))
    step = 1 / (2 * np.linalg.norm(probe) * share.max(initial=1e-9) + penalty)
    for k in range(steps):
        ahead = at + (k / (k + 3)) * (at - before)
        short = np.maximum(0, 1 - sides * (x @ ahead))
        before, at = at, (ahead + step * (x.T @ (2 * share * sides * short) - penalty * ahead)).astype("f4")
    weights = at[:-1] / spread[:, None] / np.sqrt(table.shape[1])
    return weights, at[-1] - centre @ weights


def _vote(margins: dict[tuple[str, str], float], labels: list[str]) -> tuple[str, float]:
    """The label with most won duels (then the largest margins), and how sure its closest duel is."""
    if len(labels) == 1:
        return labels[0], 1.0
    won = dict.fromkeys(labels, 0.0)
    closest = {}
    for (a, b), margin in margins.items():
        if a in won and b in won:
            for label, m in ((a, margin), (b, -margin)):
                won[label] += (m > 0) + 1e-3 * np.tanh(m)
                closest[label] = min(m, closest.get(label, m))
    best = max(labels, key=lambda x: won[x])
    return best, float(1 / (1 + np.exp(-2 * np.clip(closest[best], -30, 30))))


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """Language and certainty (0 to 1) of one text."""
    counts = letter_counts(text) if model.languages else None
    if counts is None:
        return UNDETERMINED, 0.0
    values = (counts / counts.sum()) @ model.weights + model.offsets
    between = len(model.families) * (len(model.families) - 1) // 2
    margins = list(zip(model.pairs, values, strict=True))
    family, sure = _vote(dict(margins[:between]), sorted(model.families))
    language, surer = _vote(dict(margins[between:]), model.families[family])
    return language, sure * surer


def language_of(model: LanguageModel, text: Column | str = "text") -> Column:
    """Struct column (lang_pred, score) for a text column.

    A text that is null or has no letter is ``und`` with score 0; equal texts
    get equal answers.  Only the text is read.
    """
    shared = model

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([predict(shared, t) for t in texts], columns=["lang_pred", "score"])

    return identify(text)
