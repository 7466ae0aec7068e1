"""Allow and block rules for URLs, by a sort-merge range join.

A rule names a host and the beginning of a path; it holds for the host, all
its subdomains and every path with that beginning.  With the labels of a host
reversed (``org.example.``), a host and its subdomains are one interval of the
sorted keys, and intervals are either nested or apart.  URLs are dealt into
sorted ranges, each rule goes to the ranges its interval touches, and a sweep
over each range keeps the stack of rules that are open at the current host.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import stored, table

#: URLs in one sorted range.
RANGE_ROWS = 250_000
#: What a URL without a matching rule gets.
DEFAULT = "allow"
#: Rules of the page filter: host, beginning of the path, verdict.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_LAST = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """The deciding rule of each URL of one range."""
    urls = urls.sort_values("key", kind="stable", ignore_index=True)
    rules = rules.sort_values("key", kind="stable")
    waiting = list(zip(rules["key"], rules["path"], rules["rule"], rules["verdict"], strict=True))
    rule, verdict = np.full(len(urls), None, dtype=object), np.full(len(urls), DEFAULT, dtype=object)
    stack: list[tuple[str, str, str, str]] = []
    at = 0
    for i, (key, path) in enumerate(zip(urls["key"], urls["path"], strict=True)):
        while at < len(waiting) and waiting[at][0] <= key:
            while stack and not waiting[at][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(waiting[at])
            at += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        # The longest rule wins; of two equal ones with different verdicts, the block.
        fits = [(len(r[2]), r[3], r[2]) for r in stack if path.startswith(r[1])]
        if fits:
            _, verdict[i], rule[i] = max(fits)
    return urls.assign(rule=rule, verdict=verdict)[["row", "host", "path", "rule", "verdict"]]


def judge_urls(urls: DataFrame, rules: DataFrame, row: str, url: str = "url", range_rows: int = RANGE_ROWS) -> DataFrame:
    """``(<row>, host, path, rule, verdict)`` for every row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  The longest rule (host and path together) that fits decides;
    ``rule`` is null and the verdict ``allow`` where none does, as for null
    URLs and those without ``://``.  Rules with a null field do not count.
    """
    host, path = url_parts(F.col(url))
    parts = urls.select(F.col(row).alias("row"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    number = max(1, -(-urls.count() // range_rows), int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # A busy host may fill several ranges, so its rows are ordered by row, too.
    ranges = stored(parts.repartitionByRange(number, "key", F.xxhash64("row", "path")).withColumn("range", F.spark_partition_id()), "url-ranges")
    edges = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("range").collect()  # one row per range
    numbers, firsts, lasts = ([e[c] for e in edges] for c in ("range", "first", "last"))

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, into = [], []
            for i, key in enumerate(batch["key"].to_pylist()):
                for at in range(bisect_left(lasts, key), bisect_right(firsts, key + _LAST)):
                    rows.append(i)
                    into.append(numbers[at])
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int32())).columns, pa.array(into, pa.int32())], names=[*batch.schema.names, "range"])

    known = rules.select("host", "path", "verdict").dropna().distinct()
    known = known.select(host_key(F.lower("host")).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict")
    known = known.mapInArrow(touched, "key string, path string, rule string, verdict string, range int")
    kind = urls.schema[row].dataType.simpleString()
    judged = ranges.groupBy("range").cogroup(known.groupBy("range")).applyInPandas(_sweep, f"row {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("row", row)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the page filter on the URL of every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules, row="page_id")
