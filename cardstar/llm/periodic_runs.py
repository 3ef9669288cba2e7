"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that holds at least four periods and six words, and that no
neighbouring word extends.  Generated pages, stuck transcripts and copied menus
are full of them.

A word of a run occurs at least four times in it.  So every word that is rarer
than that within its segment splits the segment; this is repeated until no
segment changes.  Ordinary prose is gone after a few steps.  What survives is
scanned for the lag at which its words recur, for all lags from ``p`` to
``2 p - 1`` at once: inside a run of period ``q``, the next occurrence of any
``2 p`` words is exactly ``q`` words away, and nowhere else for that long.  Sequences
of ``2 p`` words that are too rare split the segment again, and ``p`` doubles, so
a long segment takes a number of steps that grows with the logarithm of its
length, not a step for every lag.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PERIODS, WORDS = 4, 6
#: Texts are scanned together until they have this many words; a longer text is scanned alone.
WORDS_AT_ONCE = 1 << 18


def _split(place: np.ndarray, words: np.ndarray, segment: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept places; a segment ends where a place is missing."""
    place, words, segment = place[kept], words[kept], segment[kept]
    cut = (np.diff(place) > 1) | (np.diff(segment) > 0)
    return place, words, np.append(0, np.cumsum(cut))[: len(place)]


def _segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places that may lie in a run, with their words and segments.

    ``segment`` never decreases; a run lies within one segment.
    """
    place = np.arange(len(words))
    while len(words):
        _, which, counts = np.unique(segment * (words.max() + 1) + words, return_inverse=True, return_counts=True)
        kept = (counts[which] >= PERIODS) & (np.bincount(segment)[segment] >= WORDS)
        if kept.all():
            break
        place, words, segment = _split(place, words, segment, kept)
    return place, words, segment


def find_runs(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``words``, which are whole numbers from 0, by start, then period."""
    place, gram, segment = _segments(words, segment)
    found, low = [np.zeros((0, 3), np.int64)], 1
    while len(place):
        # gram: for each place a number for the next ``low`` words, -1 where its segment has fewer.
        sizes = np.bincount(segment)
        kept = sizes[segment] >= max(WORDS, PERIODS * low)
        place, gram, segment = place[kept], gram[kept], segment[kept]
        if not len(place):
            break
        left = np.searchsorted(segment, segment, side="right") - np.arange(len(segment))
        whole = np.flatnonzero(left >= 2 * low)
        pairs = gram[whole] * (gram.max() + 1) + gram[whole + low]
        _, pairs = np.unique(pairs, return_inverse=True)
        _, pairs = np.unique(segment[whole] * (pairs.max() + 1) + pairs, return_inverse=True)
        order = np.argsort(pairs, kind="stable")
        again = pairs[order[1:]] == pairs[order[:-1]]
        lag = np.zeros(len(place), np.int64)
        lag[whole[order[:-1][again]]] = (whole[order[1:]] - whole[order[:-1]])[again]
        lag[(lag < low) | (lag >= 2 * low)] = 0
        starts = np.flatnonzero(np.diff(lag, prepend=0))
        lengths = np.diff(starts, append=len(lag))
        period = lag[starts]
        length = lengths - 1 + period + 2 * low
        is_run = (period > 0) & (length >= np.maximum(WORDS, PERIODS * period))
        found.append(np.column_stack([place[starts], length, period])[is_run])
        gram = np.full(len(place), -1, np.int64)
        gram[whole] = pairs
        # In a run of a longer period these words start at least three times: rarer ones split the segment again.
        often = whole[np.bincount(pairs)[pairs] >= PERIODS - 1]
        covered = np.zeros(len(place) + 1, np.int64)
        covered[often] += 1
        covered[often + 2 * low] -= 1
        place, gram, segment = _split(place, gram, segment, np.cumsum(covered[:-1]) > 0)
        low *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(key: int | None, words: list[bytes], runs: np.ndarray) -> tuple:
    """One row of ``periodic_runs``."""
    kept = words
    best = (None, None, None, None)
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        start, length, period = min(runs.tolist(), key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))
        best = (start, length, period, 1000 * length // period)
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs.tolist())
    collapsed = b" ".join(kept)
    return (key, len(runs), *best, lines, collapsed.decode("utf-8", "replace"))


def _slices(batch: pd.DataFrame) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Keys and words of the batch's texts, about ``WORDS_AT_ONCE`` words at a time."""
    keys, texts, count = [], [], 0
    for key, text in zip(batch["doc_id"].astype(object), batch["text"]):
        keys.append(None if pd.isna(key) else int(key))
        texts.append((text or "").encode("utf-8", "surrogatepass").split())
        count += len(texts[-1])
        if count >= WORDS_AT_ONCE:
            yield keys, texts
            keys, texts, count = [], [], 0
    if keys:
        yield keys, texts


def _scanned(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of each text, which is a segment of its own at first."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for text in texts for word in text], np.int64)
    ends = np.cumsum([len(text) for text in texts])
    runs = find_runs(words, np.repeat(np.arange(len(texts)), [len(text) for text in texts]))
    first = np.append(0, ends[:-1])
    cuts = np.searchsorted(runs[:, 0], np.append(first, ends[-1]))
    for i, begin in enumerate(first):
        yield runs[cuts[i] : cuts[i + 1]] - [begin, 0, 0]


COLUMNS = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long"


def periodic_runs(docs: DataFrame, texts: bool = True) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its runs, the one repeated most, and the text without repetitions.

    Words are what stands between blanks, tabs and line breaks, exactly as
    written; they are numbered from 0.  ``start``, ``length``, ``period`` and
    ``exponent_milli`` (length over period in thousandths, rounded down) tell of
    the run with most repetitions, the earliest and then the shortest period if
    several have as many; they are null if there is no run.  ``runs`` lists all
    as lines ``start,length,period``.  ``collapsed`` keeps of every run only its
    first period, and joins the words by single blanks.  With ``texts`` false,
    ``runs_sha256`` and ``collapsed_sha256`` take the place of these two.

    A null or empty text has no word and no run.  Rows without an id and rows
    that repeat one are described like any other; other columns are ignored.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, split in _slices(batch):
                rows = [_described(key, words, runs) for key, words, runs in zip(keys, split, _scanned(split), strict=True)]
                if not texts:
                    rows = [(*row[:-2], *(hashlib.sha256(part.encode()).hexdigest() for part in row[-2:])) for row in rows]
                frame = pd.DataFrame(rows, columns=names)
                yield frame.astype(dict.fromkeys(names[:6], "Int64"))

    told = ["runs", "collapsed"] if texts else ["runs_sha256", "collapsed_sha256"]
    schema = COLUMNS + "".join(f", {name} string" for name in told)
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(describe, schema)
