"""Order-independent document fingerprints that can be added and subtracted.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo a power of two.  So the order of the
paragraphs does not matter, and inserting or deleting one adds or subtracts its
vector.  The first lanes are uniform hashes of whole paragraphs and tell
different texts apart; the others count, bit by bit, the hashes of the
paragraph's word pairs, from which the likeness of two documents is estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_LANES = 8
BITS = 64
#: Picks bit i and bit i + 32 of a hash into counters of 32 bits each.
TWO_BITS = 0x100000001


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, lanes): the fingerprint of all text under each key as an array<long>.

    Lanes are sums modulo 2^32: 8 for equality, then the number of word pairs
    and 64 counters.  Rows with one key are paragraphs of one document, a null
    key included.  Null, empty and blank texts have no paragraph: all lanes
    are 0.  White space around paragraphs does not count.
    """
    lines = F.expr("filter(transform(split(text, '\\n'), p -> trim(p)), p -> p <> '')")
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select("key", F.explode_outer(lines).alias("line"))
    pieces = pieces.select("key", "line", F.split("line", " ").alias("words")).withColumn("after", F.expr("slice(words, 2, size(words))"))
    pairs = pieces.select("key", "line", F.posexplode_outer(F.arrays_zip("words", "after")).alias("pos", "pair"))
    pairs = pairs.select("key", "line", "pos", F.when(F.col("pos").isNull(), 0).otherwise(F.xxhash64("pair.words", "pair.after")).alias("h"))
    exact = []
    for seed in range(EXACT_LANES // 2):
        hashed = F.when(F.col("pos") == 0, F.xxhash64(F.lit(seed), "line")).otherwise(0)
        exact += [F.sum(hashed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(hashed, 32))]
    counts = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(TWO_BITS)) for i in range(BITS // 2)]
    names = [f"s{i}" for i in range(len(exact) + len(counts))]
    sums = pairs.groupBy("key").agg(F.count("pos").alias("n"), *[c.alias(n) for c, n in zip(exact + counts, names, strict=True)])
    modulus = F.lit(1 << 32)
    low = [F.col(n) % modulus for n in [*names[:EXACT_LANES], "n", *names[EXACT_LANES:]]]
    high = [F.shiftrightunsigned(n, 32) for n in names[EXACT_LANES:]]
    return sums.select(F.col("key").alias(key), F.array(*low, *high).alias("lanes"))


def printed(lanes: str) -> Column:
    """A fingerprint as a string of hexadecimal lanes."""
    return F.expr(f"array_join(transform({lanes}, x -> lower(hex(x))), '.')")


def likeness(left: str, right: str) -> Column:
    """Estimated likeness (0 to 1) of two documents from their fingerprints.

    It is the cosine of their multisets of word pairs, with an error of about
    0.12; exactly 1 for equal fingerprints, two empty ones included, and 0 if
    only one of them is empty.
    """
    signs = "transform(slice({0}, 10, 64), x -> cast(2 * x - {0}[8] AS double))"
    dot = "aggregate(zip_with({0}, {1}, (x, y) -> x * y), 0D, (s, x) -> s + x)"
    a, b = signs.format(left), signs.format(right)
    norm = f"sqrt({dot.format(a, a)}) * sqrt({dot.format(b, b)})"
    return F.expr(
        f"CASE WHEN {left} = {right} THEN 1D WHEN {left}[8] = 0 OR {right}[8] = 0 THEN 0D "
        f"ELSE greatest(0D, least(1D, coalesce({dot.format(a, b)} / nullif({norm}, 0D), 0D))) END"
    )
