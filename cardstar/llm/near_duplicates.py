"""Near-duplicate documents by probability-weighted MinHash.

Every five-word shingle of a document is an element whose weight is how often
it occurs.  Each element sends exponential arrivals at a rate equal to its
weight to random registers; a register keeps its earliest arrival, and a
document stops as soon as no later arrival can win.  Two documents agree in a
register with their probability Jaccard similarity, which is the plain Jaccard
similarity when no shingle repeats.

Registers are banded into buckets.  A bucket does not give all its pairs but
the spanning tree of its most similar ones, which connects whatever links
connect; the tree's edges are then compared exactly, shingle by shingle.
Estimates can mislead a tree, so buckets that still hold several classes are
searched once more, for every link between two classes: registers name the
documents that may have one, and these are compared exactly.  Copies are collapsed
before all this.  A very large bucket is dealt out in blocks, so no task holds
a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cardstar.operators.graph import connected_components
from cardstar.session import reliable_checkpoint, scratch_tables

SLICE_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    return np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def _word_hashes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    inside = _word_characters()[codes]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    codes, first = codes[inside], first[inside]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    return _uniform(np.add.reduceat(codes * _powers()[place & 0xFFFF], starts), 0)


def shingles(text: str | None, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of a whole text and their counts.

    Words are runs of letters and digits in lower case.  A text of fewer than
    ``size`` words is one shingle; without a word there is none.  Very long
    texts are read slice by slice, cut at a blank.
    """
    text, parts, start = (text or "").lower(), [], 0
    while start < len(text):
        end = start + SLICE_CHARS
        if end < len(text):
            end = text.rfind(" ", start + 1, end) + 1 or end
        parts.append(_word_hashes(text[start:end]))
        start = end
    hashed = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    if not len(hashed):
        return hashed, np.zeros(0, np.int64)
    width = min(size, len(hashed))
    mixed = np.zeros(len(hashed) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashed[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed, return_counts=True)


def _uniform(x: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
    """The hashes' ``turn``-th pseudo-random 64-bit numbers."""
    x = x + np.asarray(turn + 1, np.uint64) * np.uint64(0xD1342543DE82EF95)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signature(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element that arrives first in each register.

    Only arrivals up to a horizon are generated; it doubles until every
    register has one, so the result is that of the endless process.
    """
    arrivals = registers * (np.log(registers) + 4)
    while True:
        horizon = arrivals / weights.sum()
        first, winner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
        alive, rate, clock, turn, limit = elements, weights, np.zeros(len(elements)), 0, horizon
        while len(alive):
            # As many arrivals at once as an element is likely to have before the horizon.
            each = arrivals / len(alive)
            block = 1 if each < 0.2 else int(each + 4 * np.sqrt(each) + 2)
            draw = _uniform(alive[:, None], np.arange(turn, turn + block))
            wait = -np.log(((draw >> np.uint64(11)) + np.uint64(1)) / float(1 << 53)) / rate[:, None]
            times = clock[:, None] + np.cumsum(wait, axis=1)
            who, _ = early = np.nonzero(times < limit)
            place = ((draw[early] & np.uint64(2047)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
            order = np.argsort(-times[early])  # the earliest is written last
            place, who = place[order], who[order]
            best, by = np.full(registers, np.inf), np.zeros(registers, np.uint64)
            best[place], by[place] = times[early][order], alive[who]
            wins = best < first
            first[wins], winner[wins] = best[wins], by[wins]
            limit = min(horizon, first.max())
            going = times[:, -1] < limit
            alive, rate, clock, turn = alive[going], rate[going], times[going, -1], turn + block
            arrivals = float(((limit - clock) * rate).sum())
        if np.isfinite(first).all():
            return winner
        arrivals = 2 * horizon * weights.sum()


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Exact probability Jaccard similarity of sorted elements ``a``, ``b`` with weights ``x``, ``y``."""
    if not len(a) or not len(b):
        return 0.0
    if x.max() == 1 and y.max() == 1:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared / (len(a) + len(b) - shared)
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x, y = x.astype(float), y.astype(float)
    u, v = x[i], y[j]
    order = np.argsort(u / v, kind="stable")
    u, v = u[order], v[order]
    # For each common element: weights of x over those with a larger ratio, of y over the others.
    above = x.sum() - np.append(0, np.cumsum(u)[:-1])
    below = y.sum() - v.sum() + np.append(0, np.cumsum(v)[:-1])
    return float((1 / (above / u + below / v)).sum())


def _sketches(docs: DataFrame, bands: int, rows: int, size: int) -> DataFrame:
    """For each document: a digest of its content, its band keys, a byte of each register and its packed shingles."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                elements, counts = shingles(text, size)
                if not len(elements):
                    stripped = (text or "").strip()
                    out.append((key, "text:" + stripped if stripped else None, None, None, None))
                    continue
                won = signature(elements, counts.astype(float), bands * rows)
                keys = np.zeros(bands, np.uint64)
                for r in range(rows):
                    keys = _uniform(keys ^ won[r::rows], r)
                # Four bytes of a hash are enough to compare two documents.
                packed, places = np.unique((elements >> np.uint64(32)).astype("<u4"), return_inverse=True)
                weights = np.bincount(places, counts).astype("<u4")
                single = weights.max() == 1
                content = f"{int(_uniform(elements * np.uint64(3) + counts.astype(np.uint64), 1).sum()):x}:{int(elements.sum()):x}:{len(elements)}"
                out.append((key, content, keys.astype(np.int64), (_uniform(won, 7) >> np.uint64(56)).astype(np.uint8).tobytes(), packed.tobytes() + (b"" if single else weights.tobytes() + b"w")))
            yield pd.DataFrame(out, columns=["doc_id", "content", "bands", "registers", "shingles"])

    return docs.select("doc_id", "text").mapInPandas(sketch, "doc_id long, content string, bands array<long>, registers binary, shingles binary")


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    if len(packed) % 4:
        both = np.frombuffer(packed[:-1], "<u4").reshape(2, -1)
        return both[0], both[1]
    elements = np.frombuffer(packed, "<u4")
    return elements, np.ones(len(elements), "<u4")


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([probability_jaccard(*_unpacked(a), *_unpacked(b)) for a, b in zip(left, right)], dtype=float)


def _spanning_pairs(registers: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Edges of the spanning forest of the most similar rows, those under ``least`` left out."""
    best, near = np.full(len(registers), -1.0), np.zeros(len(registers), np.int64)
    waiting, now = np.ones(len(registers), bool), 0
    for _ in range(len(registers) - 1):
        waiting[now] = False
        alike = (registers == registers[now]).mean(axis=1)
        closer = alike > best
        best[closer], near[closer] = alike[closer], now
        now = int(np.argmax(np.where(waiting, best, -2.0)))
        if best[now] >= least:
            yield now, int(near[now])


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted batches cut anew so that no group of equal ``keys`` is split, each with the places where its groups start."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            starts = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1))
            rest = batch[starts[-1] :]  # its group may go on in the next batch
            if len(starts) > 1:
                yield batch[: starts[-1]], starts[:-1]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True), np.zeros(1, np.int64)


def _likely_pairs(members: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) worth an exact comparison, from rows (bucket, block, doc_id, registers)."""

    def pairs_of(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        registers = np.frombuffer(b"".join(frame["registers"]), np.uint8).reshape(len(frame), -1)
        sizes = np.diff(starts, append=len(frame))
        two = starts[sizes == 2]
        two = two[(registers[two] == registers[two + 1]).mean(axis=1) >= least]
        found = [np.column_stack([ids[two], ids[two + 1]])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            edges = list(_spanning_pairs(registers[start : start + size], least))
            found.append(ids[start + np.array(edges, np.int64).reshape(-1, 2)])
        ends = np.sort(np.concatenate(found), axis=1)
        return pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]}).drop_duplicates()

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in _whole_groups(batches, ["bucket", "block"]):
            yield pairs_of(frame, starts)

    dealt = members.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "doc_id")
    return dealt.mapInPandas(pairs, "a long, b long").where("a <> b").distinct()


def _cells(members: DataFrame, block: int) -> DataFrame:
    """Rows (bucket, x, y, band, doc_id, class_id): any two documents of a bucket and of different classes meet in a cell (x, y).

    Only buckets with several classes are dealt out.  The largest class of a
    bucket needs no comparison within itself, so its blocks meet only those of
    the other classes, which are few as a rule.
    """
    counts = members.groupBy("bucket", "class_id").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("bucket").agg(F.max(F.struct("n", "class_id")).alias("top"), F.sum("n").alias("n")).where("n > top.n")
    blocks = [F.ceil(n * 2 / block).alias(name) for n, name in ((F.col("top.n"), "most"), (F.col("n") - F.col("top.n"), "others"))]
    sizes = reliable_checkpoint(sizes.select("bucket", F.col("top.class_id").alias("largest"), *blocks))
    dealt = members.join(sizes, "bucket").withColumn("inside", F.expr("class_id = largest"))
    dealt = dealt.withColumn("part", F.expr("pmod(xxhash64(doc_id), if(inside, most, others))"))
    met = F.expr("""
        if(inside, transform(sequence(0L, others - 1), o -> struct(part AS x, o AS y)),
            concat(transform(sequence(0L, most - 1), m -> struct(m AS x, part AS y)),
                   transform(filter(sequence(0L, others - 1), o -> o <> part), o -> struct(-1 - least(o, part) AS x, greatest(o, part) AS y))))
    """)
    return dealt.select("bucket", "band", "doc_id", "class_id", F.inline(met))


def _with_likely_partner(cells: DataFrame, least: float) -> DataFrame:
    """The rows of ``cells`` whose registers resemble those of a document of another class in their cell."""
    columns = [c for c in cells.columns if c != "registers"]

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in _whole_groups(batches, ["bucket", "x", "y"]):
            registers = np.frombuffer(b"".join(frame["registers"]), np.uint8).reshape(len(frame), -1)
            named, found = frame["class_id"].to_numpy(), np.zeros(len(frame), bool)
            for start, end in zip(starts, [*starts[1:], len(frame)]):
                for i in range(start, end - 1):
                    other = np.flatnonzero(named[i + 1 : end] != named[i]) + i + 1
                    alike = other[(registers[other] == registers[i]).mean(axis=1) >= least]
                    found[alike] = True
                    found[i] |= len(alike) > 0
            yield frame.loc[found, columns]

    dealt = cells.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
    return dealt.mapInPandas(likely, dealt.select(columns).schema)


def _links_between_classes(cells: DataFrame, similarity: float, least: float) -> DataFrame:
    """Pairs (a, b) of classes that a link connects, from cells with the sketches of their documents.

    Documents that share several buckets are compared in the first of them.
    """

    def links_of(cell: pd.DataFrame) -> Iterator[tuple[int, int]]:
        registers = np.frombuffer(b"".join(cell["registers"]), np.uint8).reshape(len(cell), -1)
        bands, named, packed = np.stack(cell["bands"].to_list()), cell["class_id"].to_numpy(), cell["shingles"].to_list()
        now, band = named.copy(), cell["band"].iloc[0]
        for i in range(len(cell) - 1):
            likely = (now[i + 1 :] != now[i]) & ((registers[i + 1 :] == registers[i]).mean(axis=1) >= least)
            others = np.flatnonzero(likely) + i + 1
            for j in others[(bands[others] == bands[i]).argmax(axis=1) == band]:
                if now[i] != now[j] and probability_jaccard(*_unpacked(packed[i]), *_unpacked(packed[j])) >= similarity:
                    yield named[i], named[j]
                    now[now == now[j]] = now[i]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in _whole_groups(batches, ["bucket", "x", "y"]):
            found = [link for a, b in zip(starts, [*starts[1:], len(frame)]) for link in links_of(frame[a:b])]
            yield pd.DataFrame(found, columns=["a", "b"])

    dealt = cells.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
    return dealt.mapInPandas(links, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, bands: int = 24, rows: int = 4, size: int = 5, block: int = 2048
) -> DataFrame:
    """One row for each ``doc_id``: ``class_id``, the smallest id of its class.

    Documents whose similarity is at least ``similarity`` are linked; a class
    is what links connect.  Texts with the same shingles are copies.  Texts
    without a word are copies if they are equal after trimming; null and empty
    texts are in classes of their own.  A row that repeats an id joins the
    smallest class of that id; rows without an id are left out.  A pair at the
    threshold shares no bucket with a chance of about 3 in a million.
    """
    with scratch_tables(docs.sparkSession) as keep:
        sketches = keep(_sketches(docs.where("doc_id is not null"), bands, rows, size))
        own = F.concat(F.lit("id:"), F.col("doc_id").cast("string"))
        copies = reliable_checkpoint(sketches.select("doc_id", F.xxhash64(F.coalesce("content", own)).alias("content")))
        firsts = keep(copies.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
        sources = firsts.groupBy(F.col("first").alias("doc_id")).agg(F.max("copies").alias("copies"))
        distinct = sketches.where("bands is not null").join(sources, "doc_id")
        buckets = distinct.select("doc_id", "copies", F.posexplode("bands").alias("band", "key"))
        buckets = buckets.select("doc_id", "copies", "band", F.xxhash64("band", "key").alias("bucket"))
        sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.max_by("doc_id", "copies").alias("source")).where("n > 1")
        blocks = F.ceil(F.col("n") / block)
        members = keep(buckets.join(sizes, "bucket").select("bucket", "band", "doc_id", "source", blocks.alias("blocks")))
        spread = members.select("bucket", "doc_id", F.pmod(F.xxhash64("doc_id", "bucket"), "blocks").alias("block"))
        shared = members.where("blocks > 1 and doc_id = source").select(
            "bucket", "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
        )
        placed = spread.union(shared).distinct()
        # Estimates from the registers err by 0.04 at the threshold: four times that is left as a margin.
        margin = 4 * np.sqrt(similarity * (1 - similarity) / (bands * rows))
        least = similarity - margin
        pairs = keep(_likely_pairs(placed.join(sketches.select("doc_id", "registers"), "doc_id"), least))
        # Stored first, so that Spark knows its size and shuffles the wide sketches only if it must.
        ends = keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        packed = keep(sketches.join(ends, "doc_id", "left_semi").select("doc_id", "shingles"))
        compared = pairs.join(packed.toDF("a", "left"), "a").join(packed.toDF("b", "right"), "b")
        links = keep(compared.select("a", "b", _similarity("left", "right").alias("similarity")).where(F.col("similarity") >= similarity))
        labels = connected_components(links, "a", "b").toDF("doc_id", "label")
        classed = members.join(labels, "doc_id", "left").select("bucket", "band", "doc_id", F.coalesce("label", "doc_id").alias("class_id"))
        # Registers are short: they tell which documents are worth sending with all their shingles.
        likely = keep(_with_likely_partner(keep(_cells(classed, block)).join(sketches.select("doc_id", "registers"), "doc_id"), least))
        named = keep(likely.select("doc_id").distinct())
        cells = likely.join(keep(sketches.join(named, "doc_id", "left_semi").select("doc_id", "bands", "registers", "shingles")), "doc_id")
        merged = connected_components(keep(_links_between_classes(cells, similarity, least)), "a", "b").toDF("class_id", "merged")
        classes = firsts.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").select("content", F.coalesce("label", "first").alias("class_id"))
        classes = reliable_checkpoint(classes.join(merged, "class_id", "left").select("content", F.coalesce("merged", "class_id").alias("class_id")))
    return copies.join(classes, "content").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those documents that a kept one resembles: the smallest id of a class stays.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    classes = near_duplicates(docs, **options)
    gone = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
