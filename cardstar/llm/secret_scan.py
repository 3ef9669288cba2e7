"""Secret scan: long tokens and named values as candidates, a random forest against false positives.

A candidate is a run of at least 16 letters, digits and token symbols that is
more than a word in one case, or the whole value that follows the name of a
credential and = or :, however short and with any symbols.  The forest judges its length, the transitions
between its characters, how much of it dictionary words cover, its path and the
words beside it, and is trained from labelled findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.session import reliable_checkpoint

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}")
#: Common words of prose and of identifiers.
DICTIONARY = (
    "the and for with that this from have not are was value name file data user test example sample config setting report item note line "
    "service server client order number index page path code text type list table field token secret password key here your change api "
    "und der die das que les des para con une los message request response error version build release default public private local"
).split()
WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
NAMED = re.compile(r"pass(?:word|wd|phrase)?|pwd|secret|token|api_?key|bearer|credential|private_?key", re.I)
#: Groups 1 and 2 are values in quotes; group 3 runs up to white space, with the punctuation after the value.
ASSIGNED = re.compile(
    rf"""(?:{NAMED.pattern})[\w\-]{{0,40}}["']?[^\S\n]*(?::=|=>|[=:])[^\S\n]*"""
    r"""(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?([^\s"']\S*))""",
    re.I,
)
HARMLESS = re.compile(r"commit|sha\d*|md5|checksum|digest|uuid|etag|revision|build|order|number", re.I)
ASIDE = re.compile(r"test|fixture|example|docs?/|lock|vendor|\.min\.", re.I)
ISSUED = re.compile(r"AKIA|ASIA|gh[pousr]_|sk_live_|xox[abprs]-|AIza|eyJ")
REMOVED = "[removed]"


def candidates_in(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order; a token may lie within a named value."""
    spans = set()
    for m in ASSIGNED.finditer(text):
        value = m[m.lastindex].rstrip(",;.") if m.lastindex == 3 else m[m.lastindex]
        if value:
            spans.add((m.start(m.lastindex), m.start(m.lastindex) + len(value)))
    for found in CANDIDATE.finditer(text):
        value = found.group()
        if not (value.isalpha() and (value.islower() or value.isupper() or value.istitle())):
            spans.add(found.span())
    return sorted(spans)


def features(before: str, value: str, after: str, path: str) -> list[float]:
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
    n, counts = len(value), Counter(value)
    steps = max(n - 1, 1)
    moves = Counter(zip(kinds, kinds[1:]))
    return [
        float(n),
        -sum(k / n * math.log2(k / n) for k in counts.values()),
        sum(k for (a, b), k in moves.items() if a != b) / steps,
        moves["l", "d"] / steps, moves["d", "l"] / steps, moves["u", "d"] / steps, moves["l", "u"] / steps,
        kinds.count("d") / n, kinds.count("u") / n, kinds.count("s") / n,
        float(all(c in "0123456789abcdefABCDEF" for c in value)),
        sum(len(w.group()) for w in WORDS.finditer(value.lower())) / n,
        float(bool(NAMED.search(before))), float(bool(HARMLESS.search(before))), float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        float(after[:1] in ("\"", "'")), float(bool(ISSUED.match(value))), float(bool(ASIDE.search(path))),
    ]


def train(spark: SparkSession, findings: Sequence[tuple[str, str, str, str, bool]], trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (before, candidate, after, path, is_secret)."""
    rows = [(features(*row[:4]), float(row[4])) for row in findings]
    table = spark.createDataFrame(rows, "f array<double>, label double").select(array_to_vector("f").alias("features"), "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(table)


def secrets(docs: DataFrame, forest: RandomForestClassificationModel, path: str | None = "source", threshold: float = 0.5) -> DataFrame:
    """(doc_id, start, secret, score): every candidate that the forest takes for a secret.

    ``start`` counts characters from 0; ``score`` is the forest's probability.
    Whole texts are read.  Null and empty texts have no candidate; a null path
    is an empty one; repeated rows repeat their findings.
    """
    kept = "doc_id long, start long, secret string, f array<double>"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text, place in zip(batch["doc_id"].astype(object), batch["text"], batch["path"]):
                for start, end in candidates_in(text or ""):
                    near = text[max(0, start - 30) : start], text[start:end], text[end : end + 10]
                    found.append((None if pd.isna(key) else int(key), start, text[start:end], features(*near, place or "")))
            yield pd.DataFrame(found, columns=["doc_id", "start", "secret", "f"])

    place = F.col(path).cast("string") if path else F.lit("")
    found = docs.select("doc_id", "text", place.alias("path")).mapInPandas(scan, kept).withColumn("features", array_to_vector("f"))
    judged = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return judged.where(F.col("score") >= threshold).select("doc_id", "start", "secret", "score")


#: A found secret this long, with a digit in it, is no ordinary word: it is replaced wherever the text repeats it.
UNMISTAKABLE = "length(s) >= 16 AND s RLIKE '[0-9]'"


def without_secrets(docs: DataFrame, forest: RandomForestClassificationModel, **options) -> DataFrame:
    """All rows of ``docs``, with every secret in ``text`` replaced and ``n_chars`` counted anew.

    Secrets are replaced where they were found, so a short password that is also
    part of an ordinary word leaves that word alone.
    """
    # The key is the row's own content, so rows without an id are cleaned too.
    key = F.xxhash64("doc_id", "text")
    found = secrets(docs.withColumn("doc_id", key), forest, **options).withColumnRenamed("doc_id", "_row")
    places = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.length("secret")).alias("end"))))
    found = reliable_checkpoint(found.groupBy("_row").agg(places.alias("_places"), F.sort_array(F.collect_set("secret"), asc=False).alias("_secrets")))
    # Text between the places; of two that overlap, the second adds nothing but its end.
    cleaned = F.expr(f"""aggregate(_places, struct('' AS done, 0L AS at),
        (a, p) -> struct(if(p.start >= a.at, concat(a.done, substring(text, int(a.at) + 1, int(p.start - a.at)), '{REMOVED}'), a.done) AS done, greatest(a.at, p.end) AS at),
        a -> concat(a.done, substring(text, int(a.at) + 1)))""")
    everywhere = F.expr(f"aggregate(filter(_secrets, s -> {UNMISTAKABLE}), _cleaned, (t, s) -> replace(t, s, '{REMOVED}'))")
    joined = docs.withColumn("_row", key).join(found, "_row", "left").withColumn("_cleaned", F.when(F.col("_places").isNotNull(), cleaned))
    joined = joined.withColumn("text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(everywhere))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_places").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return joined.select(*docs.columns)
