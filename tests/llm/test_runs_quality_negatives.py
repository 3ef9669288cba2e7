"""Repeated words, quality scores and hard negatives against plain versions and built rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cardstar.llm import hard_negatives, periodic_runs, quality


def _plain_runs(words):
    """Every lag at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place + period < len(words):
            end = place
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - place
            run = words[place : place + length]
            shorter = any(run[q:] == run[:-q] for q in range(1, period))
            if end > place and length >= max(6, 4 * period) and not shorter:
                found.append((place, length, period))
            place = max(end, place) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_scan_of_every_lag():
    draw = random.Random(7)
    for _ in range(1500):
        words, letters = [], draw.choice([1, 2, 3, 6])
        while len(words) < draw.randrange(80):
            unit = [draw.randrange(letters) for _ in range(draw.randint(1, 9))]
            words += (unit * 7)[: draw.randint(1, 7 * len(unit))]
        cut = draw.randint(0, len(words))
        parts = _plain_runs(words[:cut]) + [(s + cut, length, q) for s, length, q in _plain_runs(words[cut:])]
        found = periodic_runs.find_runs(np.array(words, np.int64), np.repeat([0, 1], [cut, len(words) - cut]))
        assert [tuple(run) for run in found.tolist()] == parts


def test_described_runs(spark):
    # Texts made up for the test.
    texts = {
        1: "so it went on and on and on and on and on to the end",
        2: "ha ha ha ha ha ha\tha",
        3: " ".join(["a\u00a0b"] * 5),  # no-break spaces belong to a word: five equal words are too few
        4: None,
        5: " \n ",
        6: "x " * 300_000 + "y",
    }
    rows = [(i, text, "other") for i, text in texts.items()] + [(None, texts[2], "no id"), (2, texts[2], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs)
    assert len(found.columns) == 8
    got = sorted((tuple(r) for r in found.collect()), key=str)
    ha = (1, 0, 7, 1, 7000, "0,7,1\n", "ha")
    nothing = (0, None, None, None, None, "")
    assert got == sorted(
        [
            (1, 1, 3, 9, 2, 4500, "3,9,2\n", "so it went on and to the end"),
            (2, *ha), (2, *ha), (None, *ha),
            (3, *nothing, texts[3]), (4, *nothing, ""), (5, *nothing, ""),
            (6, 1, 0, 300_000, 1, 300_000_000, "0,300000,1\n", "x y"),
        ],
        key=str,
    )
    assert periodic_runs.periodic_runs(docs.limit(0), texts=False).count() == 0


def test_quality_of_texts_not_seen(spark):
    # Good texts are sentences, bad ones the same words with symbols, or one word over and over.
    draw = random.Random(3)
    words = ["river", "stone", "quiet", "morning", "walked", "letter", "garden", "under", "bright", "the", "a", "of"]

    def text(good: bool) -> str:
        chosen = [draw.choice(words) for _ in range(draw.randint(5, 60))]
        if good:
            return " ".join(chosen) + "."
        return " ".join(f"{w}$$" for w in chosen) if draw.random() < 0.5 else " ".join([chosen[0]] * 20 + chosen)

    rows = [(i, text(i % 5 > 0), int(i % 5 > 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, 1), (601, "unlabelled", None)], "doc_id long, text string, quality int")
    model = quality.train(table.where("doc_id < 400 or doc_id >= 600"))
    scored = table.where("doc_id between 400 and 599").select("quality", quality.quality_of(model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]) > 0.97

    odd = spark.createDataFrame([(None,), ("",), ("word " * 400_000,), ("a",)], "text string")
    scores = [r[0] for r in odd.select(quality.quality_of(model)).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    for few in (table.limit(0), table.where("quality = 1")):
        alike = {r[0] for r in odd.select(quality.quality_of(quality.train(few))).collect()}
        assert len(alike) == 1 and 0 < alike.pop() < 1


def test_labelled_texts_are_a_bounded_sample(spark):
    documents = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "1 AS quality")
    labels = spark.range(3000).selectExpr("id AS doc_id", "cast(if(id % 10 = 0, 0, if(id % 10 = 1, NULL, 1)) AS int) AS quality", "id AS text")
    whole = {(r["text"], r["quality"]) for r in quality.labelled_texts(documents, labels).collect()}
    assert whole == {(f"text {i}", int(i % 10 > 0)) for i in range(3000) if i % 10 != 1}
    some = quality.labelled_texts(documents, labels, per_label=200).groupBy("quality").count().collect()
    assert all(130 < r["count"] < 270 for r in some) and len(some) == 2
    assert quality.labelled_texts(documents, labels.limit(0)).count() == 0


def _plain_negatives(rows, anchors, least):
    found = set()
    for a, label, vector in rows:
        if not anchors(a):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            near = [s for s in scored if s[2] != label and least * -score <= 100 * -s[0] <= 100 * -score][:5]
            found |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("anchors_at_once", [4096, 20])
def test_hard_negatives_match_all_pairs(spark, anchors_at_once):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(400, 19)) + 0.7
    vectors[100:160] = vectors[100]  # many equal vectors
    table = [(i, i % 3, [float(x) for x in v]) for i, v in enumerate(vectors)]
    whole = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in table]
    unusable = [(None, 1, [1.0]), (900, None, [1.0]), (910, 1, None), (920, 1, [1.0, None]), (930, 1, [float("nan")]), (940, 1, [float("-inf")])]
    # A row that repeats an id counts once, by the smaller label.
    again = [(10, 2, [9.0] * 19)]
    frame = spark.createDataFrame([(*row, "x") for row in table + unusable + again], "vec_id long, label long, embedding array<double>, rank string")
    found = hard_negatives.hard_negatives(hard_negatives.whole_vectors(frame), "vec_id % 10 = 0", block=64, anchors_at_once=anchors_at_once)
    assert sorted(map(tuple, found.collect())) == sorted(_plain_negatives(whole, lambda i: i % 10 == 0, 80))


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, label long, embedding array<double>"
    for rows in ([], [(0, 1, [1.0])], [(1, 1, [1.0])], [(0, 1, []), (1, 1, [])], [(0, 1, [-1.0]), (1, 1, [1.0]), (2, 2, [1.0])]):
        vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, schema))
        assert hard_negatives.hard_negatives(vectors, "vec_id % 10 = 0").collect() == []
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0]), (2, 2, [0.5, 0.5]), (3, 2, [0.25, 0.5])]
    found = hard_negatives.hard_negatives(hard_negatives.whole_vectors(spark.createDataFrame(rows, schema)), "vec_id = 0")
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 65536)]
