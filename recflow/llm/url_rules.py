"""Allow and block rules for URLs, applied by a sort-merge range join.

A host's labels in reverse order make a key, ``www.example.org`` becoming
``org.example.www.``, so a rule's host and all its subdomains form one interval
of keys.  Rules and pages are sorted together by key over the cluster.  A sweep
over the sorted rows keeps the rules whose interval is open on a stack; a page
looks only at that stack.  Rules whose interval began in an earlier partition
are handed to the partitions that it reaches into.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.staging import ordered

# Host, path and verdict.  A rule covers its host, all subdomains, and every path it begins.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _OpenRules:
    """Rules of one host, by path."""

    def __init__(self, key: str):
        self.key, self.verdicts, self.lengths = key, {}, []

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":  # of two rules for the same place, block holds
            self.verdicts[path] = verdict
        self.lengths = sorted({*self.lengths, len(path)}, reverse=True)

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if len(path) >= n and path[:n] in self.verdicts),
                    None)


def _sweep(default: str):
    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_key", "_is_page"], kind="stable")
        stack: list[_OpenRules] = []
        out = []
        for page_id, host, path, verdict, key, is_page in zip(
                rows.page_id, rows.host, rows.path, rows.verdict, rows._key, rows._is_page):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if not is_page:
                if not stack or stack[-1].key != key:
                    stack.append(_OpenRules(key))
                stack[-1].add(path, verdict)
                continue
            rule, best = None, (default, -1)
            for level in reversed(stack):
                begins = level.longest(path)
                if begins is not None and len(level.key) - 1 + len(begins) > best[1]:
                    best = (level.verdicts[begins], len(level.key) - 1 + len(begins))
                    rule = ".".join(level.key[:-1].split(".")[::-1]) + begins
            out.append((page_id, host, path, rule, best[0]))
        return pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"])
    return judge


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """The verdict on every page's URL.

    ``pages`` needs ``page_id`` and ``url``, ``rules`` needs ``host``, ``path``
    and ``verdict`` (``allow`` or ``block``); other columns are ignored, and
    rules with a null are skipped.  A rule fits its host and all subdomains if
    the URL's path starts with the rule's; of several, the one with the longest
    host and path together holds, then the longer host.  Returns a row per
    page: ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null) and
    ``verdict`` (``default`` without a rule).  Null URLs and those without
    ``://`` have an empty host and path.
    """
    url = F.col("url")
    keyed = (pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(url).alias("host"),
                          url_path(url).alias("path"), F.lit(None).cast("string").alias("verdict"))
             .withColumn("_is_page", F.lit(True)))
    named = (rules.select(F.lit(None).cast("long").alias("page_id"), "host", "path", "verdict")
             .dropna(subset=["host", "path", "verdict"]).distinct()
             .withColumn("_is_page", F.lit(False)))
    # Path and id let a host with very many pages spread over several partitions.
    line = ordered(keyed.union(named).withColumn("_key", host_key(F.col("host"))),
                   [F.col("_key"), F.col("_is_page"), F.col("path"), F.col("page_id")], "urls")
    first = line.groupBy("_part").agg(F.min("_key").alias("_first"))
    labels = F.split("_first", r"\.")  # ends with an empty one
    above = first.select(
        F.col("_part").alias("_to"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                              lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."))))
        .alias("_above"))
    carried = (line.where(~F.col("_is_page"))
               .join(above, (F.col("_key") == F.col("_above")) & (F.col("_part") < F.col("_to")))
               .withColumn("_part", F.col("_to")).select(line.columns))
    return line.union(carried).groupBy("_part").applyInPandas(
        _sweep(default), "page_id long, host string, path string, rule string, verdict string")


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every URL of ``pages``, judged by :data:`RULES`."""
    pages = spark.read.parquet(os.path.join(tables, "pages.parquet")).select("page_id", "url")
    return judge_urls(pages, rule_table(spark))
