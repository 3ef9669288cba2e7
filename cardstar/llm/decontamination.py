"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question and its copy
with other values share one template.  Every window of template words of the
corpus is joined by its hash with the windows of the benchmark; matches on one
diagonal are one passage.  A passage with placeholders counts only if each
name of the question is replaced by the same name throughout.  Runs of the
question's own words and values are looked for besides, whatever their case.

Everything is a DataFrame operation.  Only hits leave the scan when the
benchmark's windows are few enough to be broadcast, which is counted first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstar.session import reliable_checkpoint, scratch_tables

UNITS = (
    "mm cm m km in ft mi mg g kg lb oz ml l s min h hr hours minutes seconds days weeks months years "
    "meters metres kilometers kilometres miles grams kilograms pounds liters litres degrees percent dollars euros cents"
)
#: Starts every word that is a value; the next character is its type.
MARK = "\x01"
BROADCAST_WINDOWS = 1_000_000


#: What the words of each type look like.  A name is a capitalised word that does not start a sentence; a unit follows a number.
#: Each pattern begins with the rarest character, which keeps the scan fast.
UNIT = rf"(\d )({'|'.join(UNITS.split())})\b"
NUMBER = r"\d(?<![\p{L}\p{N}]\d)"
NAME = r"\p{Lu}(?<=[\p{Ll}\p{N},;:] \p{Lu})(?=\p{Ll})"


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, rf"[^\p{{L}}\p{{N}}{MARK}]+"), "")


def _spaced(text: Column) -> Column:
    """The text without marks and with one blank for all white space between words, so that line breaks hide no value."""
    return F.regexp_replace(F.translate(text, f"{MARK}\t\n\v\f\r\xa0", " " * 7), "  +", " ")


def _plain_words(text: Column) -> Column:
    """The words and values themselves in lower case."""
    return _split(F.lower(F.translate(text, MARK, " ")))


def _words(text: Column) -> Column:
    """Words of a text; each value begins with its mark and type."""
    marked = F.regexp_replace(_spaced(text), UNIT, f"$1{MARK}u$2")
    marked = F.regexp_replace(marked, NUMBER, f"{MARK}d$0")
    return _split(F.regexp_replace(marked, NAME, f"{MARK}n$0"))


def _template(text: Column) -> Column:
    """The same words in lower case, with only the mark and type of each value."""
    rest = r"[\p{L}\p{N}]*"
    marked = F.regexp_replace(_spaced(text), UNIT, f"$1{MARK}u")
    marked = F.regexp_replace(marked, NUMBER + rest, f"{MARK}d")
    return _split(F.lower(F.regexp_replace(marked, NAME + rest, f"{MARK}n")))


def _windows(words: str, size: int | str, step: int = 1) -> Column:
    """Hash of the run of ``size`` words (a number or column) at every ``step``-th word, in order."""
    return F.expr(
        f"if(size({words}) >= {size}, transform(sequence(0, size({words}) - {size}, {step}), "
        f"i -> xxhash64(slice({words}, i + 1, {size}))), array())"
    )


def _repeated_runs(texts: DataFrame, items: DataFrame, window: int, least_words: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, item_id, n_words): runs of an item's own words and values that are long enough.

    Every run of n words holds a window that starts at a multiple of n - window + 1.
    Only texts in which one of those is known are read window by window.
    """
    length = F.size("words")
    needed = F.when(length < window, length).otherwise(F.greatest(F.lit(window), F.least(F.lit(least_words), length - 1)))
    valued = F.exists(_words(F.col("text")), lambda word: F.startswith(word, F.lit(MARK))).alias("valued")
    asked = items.select("item_id", _plain_words(F.col("text")).alias("words"), valued).where(length > 0).withColumn("needed", needed)
    asked = keep(asked.withColumn("width", F.least(F.lit(window), F.col("needed"))))
    steps = {r["width"]: r["step"] for r in asked.groupBy("width").agg(F.min(F.expr("needed - width + 1")).alias("step")).collect()} or {window: 1}
    runs = keep(asked.select("item_id", "needed", "width", F.posexplode(_windows("words", "width")).alias("item_pos", "key")))
    few = runs.count() <= BROADCAST_WINDOWS
    known, keys = (F.broadcast(t) if few else t for t in (runs, runs.select("key").distinct()))

    scanned = texts.select("doc_id", _plain_words(F.col("text")).alias("words"))
    sparse = F.concat(*[_windows("words", width, step) for width, step in steps.items()])
    near = keep(scanned.select("doc_id", F.explode(sparse).alias("key")).join(keys, "key", "left_semi").select("doc_id").distinct())
    close = texts.join(near, "doc_id", "left_semi").select("doc_id", _plain_words(F.col("text")).alias("words"))
    places = [close.select("doc_id", F.lit(width).alias("width"), F.posexplode(_windows("words", width)).alias("pos", "key")) for width in steps]
    hits = reduce(DataFrame.union, places).join(known, ["width", "key"])
    diagonal = ["doc_id", "item_id", "needed", "width", "shift"]
    hits = hits.withColumn("shift", F.col("pos") - F.col("item_pos")).select(*diagonal, "item_pos").distinct()
    # Neighbouring windows have the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy(*diagonal).orderBy("item_pos"))
    found = hits.withColumn("run", F.col("item_pos") - rank).groupBy(*diagonal, "run").agg((F.count("*") + F.col("width") - 1).alias("n_words"))
    found = keep(found.where("n_words >= needed").select("doc_id", "item_id", "n_words"))
    # A few words without a name or number may be anyone's: such an item must be a line of its own.
    common = asked.where((length < window) & ~F.col("valued")).select("item_id", "words").distinct()
    # Stored first, so that Spark knows how few they are and shuffles no texts.
    doubtful = keep(found.join(common, "item_id")).join(texts, "doc_id")
    alone = doubtful.where(F.exists(F.split("text", "[\\n\\r]+"), lambda line: _plain_words(line) == F.col("words")))
    return found.join(common, "item_id", "left_anti").unionByName(alone.select(*found.columns)).select("doc_id", "item_id", "n_words")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_words: int = 13) -> DataFrame:
    """(doc_id, item_id, n_words, exact): benchmark items whose text a document repeats.

    A passage is at least ``least_words`` words long, or the item's own length
    less one if that is shorter; items under ``window`` words must be repeated
    whole, and on a line of their own if they hold no name, number or unit.  ``exact`` is false if all passages have other values than the item.
    Items under ``window`` words, and runs in which placeholders outnumber
    words, are found only with their own values, but in any case.  Null
    and empty texts match nothing; rows without an id are ignored, and rows
    that repeat an id are read as one document.
    """
    with scratch_tables(docs.sparkSession) as keep:
        items = keep(benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct())
        runs = items.select("item_id", _template(F.col("text")).alias("template")).select(
            "item_id", "template", F.size("template").alias("length"), F.posexplode(_windows("template", window)).alias("item_pos", "key")
        )
        literal = f"size(filter(slice(template, item_pos + 1, {window}), w -> NOT startswith(w, '{MARK}'))) * 2 >= {window}"
        runs = keep(runs.where(literal).select("item_id", "length", "item_pos", "key").distinct())
        known = F.broadcast(runs) if runs.count() <= BROADCAST_WINDOWS else runs
        texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
        scanned = texts.select("doc_id", _template(F.col("text")).alias("template"))
        hits = scanned.select("doc_id", F.posexplode(_windows("template", window)).alias("pos", "key")).join(known, "key")
        passages = hits.groupBy("doc_id", "item_id", "length", (F.col("pos") - F.col("item_pos")).alias("shift")).agg(
            (F.count_distinct("item_pos") + window - 1).alias("n_words"), F.min("item_pos").alias("first"), F.max("item_pos").alias("last")
        )
        passages = keep(passages.where(F.col("n_words") >= F.greatest(F.lit(window), F.least(F.lit(least_words), F.col("length") - 1))))

        # Values are compared only where the item's passage has some.
        span = f"slice(words, first + 1, last - first + {window})"
        asked = passages.join(items.select("item_id", _words(F.col("text")).alias("words")), "item_id").withColumn("asked", F.expr(span)).drop("words")
        valued = F.expr(f"exists(asked, w -> startswith(w, '{MARK}'))")
        plain = asked.where(~valued).select("doc_id", "item_id", "n_words", F.lit(True).alias("exact"))
        open_ = keep(asked.where(valued))
        found = texts.join(open_, "doc_id").withColumn("words", _words(F.col("text")))
        found = found.withColumn("given", F.expr(f"slice(words, first + shift + 1, last - first + {window})"))
        swaps = F.expr(f"array_distinct(filter(arrays_zip(asked, given), p -> startswith(p.asked, '{MARK}')))")
        found = found.select("doc_id", "item_id", "n_words", swaps.alias("swaps"))
        # Equal numbers may stand for different things, so each may be replaced on its own.
        found = found.withColumn("names", F.expr(f"filter(swaps.asked, w -> startswith(w, '{MARK}n'))")).where("size(names) = size(array_distinct(names))")
        found = found.select("doc_id", "item_id", "n_words", F.expr("forall(swaps, p -> p.asked = p.given)").alias("exact"))
        repeated = _repeated_runs(texts, items, window, least_words, keep).withColumn("exact", F.lit(True))
        return reliable_checkpoint(plain.union(found).union(repeated).groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.max("exact").alias("exact")))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item; rows without an id stay."""
    leaks = benchmark_passages(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
