"""URL rules by a sort-merge range join over reversed hosts.

``www.example.com`` becomes ``com.example.www.``, so a host and its subdomains
are one interval of sorted keys, and intervals of rules nest.  URLs and rules
are dealt into key ranges; each range is swept once in order, with a stack of
the rules whose interval is open.  A host with very many URLs spans several
ranges, because a hash of the row follows its key.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUT = "page_id long, host string, path string, rule string, verdict string"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty without ``://``."""
    rest = F.expr(f"if(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), '')")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", ranges: int | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's; the longest rule
    wins, then the one with the longer host.  Of equal rules with different
    verdicts the alphabetically last counts (``block`` before ``allow``).
    Without a fitting rule ``rule`` is null and the verdict is ``otherwise``.
    Repeated rows repeat their result; rules with a null host, path or verdict are ignored.
    """
    spark = pages.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path("url")
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"), F.xxhash64("page_id", "url").alias("h"))
    urls = urls.select(F.concat(_key("host"), F.lit(" "), F.hex("h")).alias("key"), "page_id", "host", "path", "h")
    # A bounded sample with the smallest hashes only balances the ranges.
    sample = sorted(r[0] for r in urls.orderBy("h").select("key").limit(ranges * 20).collect())
    cuts = sorted(set(sample[20::20]))

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, k) for k in keys], dtype="int64")

    rules = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    opened = rules.withColumn("key", _key("host")).withColumn("last", F.expr("concat(left(key, length(key) - 1), '/')"))
    opened = opened.withColumns({"low": range_of("key"), "high": range_of("last")}).select(
        F.explode(F.sequence("low", "high")).alias("range"), "key", F.lit(None).cast("long").alias("page_id"), "host", "path", "verdict"
    )
    asked = urls.select(range_of("key").alias("range"), "key", "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, stack = None, []  # of (key, rules of that host by path)
        for batch in batches:
            out = []
            for part, key, page, host, path, verdict in zip(*(batch[c].astype(object) for c in batch.columns)):
                if part != now:
                    now, stack = part, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not pd.isna(verdict):
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}))
                    stack[-1][1][path] = (host + path, verdict)
                    continue
                best = (None, otherwise)
                for _, by_path in stack:
                    fitting = [p for p in {len(p) for p in by_path} if path[:p] in by_path and p <= len(path)]
                    if fitting and len((found := by_path[path[: max(fitting)]])[0]) >= len(best[0] or ""):
                        best = found
                out.append((None if pd.isna(page) else int(page), host, path, *best))
            yield pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"])

    dealt = asked.union(opened).repartition(ranges, "range").sortWithinPartitions("range", "key", F.col("verdict").isNull())
    return dealt.mapInPandas(sweep, OUT)
