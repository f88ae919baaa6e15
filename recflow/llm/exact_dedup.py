"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Documents are split by their length and first bytes; every group of two or
more is split again by the bytes that follow, until a group has one document
left or its texts have ended.  Groups that end together are equal byte for
byte, so no digest decides.  Digits get wider from level to level, so a text
of any length ends after a few levels, and a document leaves as soon as it is
alone: only texts that still look alike are read on.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.staging import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
DIGIT_BYTES = 32  # of the first level
DIGIT_GROWTH = 32  # how much wider each next level's digit is
WIDEST_DIGIT = 1 << 20


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null is empty."""
    return F.coalesce(F.regexp_replace(text, WHITE_SPACE, ""), F.lit(""))


def _split(rows: DataFrame, digit: list[str], name: str) -> DataFrame:
    """Put rows that agree on ``digit`` in one group; rows that are alone get none.

    Group sizes are counted before any shuffle.  In the join a digit shared by
    many rows is one row on the other side, so Spark can split those rows.
    """
    groups = staged(rows.groupBy(*digit).count().where("count > 1").drop("count")
                    .withColumn("_next", F.monotonically_increasing_id()), f"{name}-groups")
    # The groups grow with the corpus: they are never broadcast, whatever they measure.
    groups = groups.select("_next", *[F.col(c).alias(f"_g{c}") for c in digit]).hint("merge")
    same = reduce(Column.__and__, [F.col(c) == F.col(f"_g{c}") for c in digit])
    return rows.join(groups, same, "left").drop(*[f"_g{c}" for c in digit])


def equal_texts(documents: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Needs ``doc_id`` and ``text``; of other columns, those named in ``carry``
    are returned too.  One row per input row: ``doc_id``, ``keep_id`` (the
    longest original text in characters, then the smallest ``doc_id``),
    ``group_size`` and ``kept``.  Null text counts as empty, and all empty
    texts are equal.  Rows that repeat a ``doc_id`` are separate documents, of
    which one stays; a null ``doc_id`` stays only if nothing else ties.
    """
    carry = carry or []
    body = F.encode(normalised(F.col("text")), "UTF-8")
    rows = documents.select(
        F.struct("doc_id", *carry).alias("_row"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("_chars"), body.alias("_body"))
    rows = rows.select("_row", "_chars", F.length("_body").alias("_length"),
                       F.substring("_body", 1, DIGIT_BYTES).alias("_digit"), "_body")
    level = _split(rows, ["_length", "_digit"], "radix-0")
    width, done = DIGIT_BYTES, []
    read = DIGIT_BYTES
    depth = 0
    while True:
        depth += 1
        # A document goes on while it has company and bytes left.
        rest = F.when(F.col("_next").isNotNull() & (F.col("_length") > read),
                      F.substring("_body", width + 1, (1 << 31) - 1 - width - 1))
        level = staged(level.select("_row", "_chars", "_length", F.col("_next").alias("_group"),
                                    rest.alias("_body"), F.lit(depth).alias("_level"),
                                    F.monotonically_increasing_id().alias("_tag")),
                       f"radix-{depth}")
        done.append(level.where("_body is null").drop("_body"))
        level = level.where("_body is not null")
        if level.isEmpty():
            break
        width = min(width * DIGIT_GROWTH, WIDEST_DIGIT)
        level = _split(level.withColumn("_digit", F.substring("_body", 1, width)),
                       ["_group", "_digit"], f"radix-{depth}")
        read += width
    return _choose(reduce(DataFrame.union, done), carry)


def _choose(rows: DataFrame, carry: list[str]) -> DataFrame:
    """Name the document of every group that stays."""
    best = F.min(F.struct((-F.col("_chars")).alias("chars"), F.col("_row.doc_id").isNull()
                          .alias("unnamed"), F.col("_row.doc_id").alias("doc_id"),
                          F.col("_tag").alias("tag")))
    groups = (rows.where("_group is not null").groupBy("_level", "_group")
              .agg(best.alias("_best"), F.count(F.lit(1)).alias("_size"))
              .select(F.col("_level").alias("_l"), F.col("_group").alias("_g"), "_best", "_size"))
    joined = rows.join(groups, (F.col("_level") == F.col("_l")) & (F.col("_group") == F.col("_g")),
                       "left")
    alone = F.col("_best").isNull()
    return joined.select(
        "_row.doc_id",
        F.when(alone, F.col("_row.doc_id")).otherwise(F.col("_best.doc_id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_best.tag") == F.col("_tag"))).alias("kept"),
        *[F.col(f"_row.{c}") for c in carry])


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents`` with its group of equal texts."""
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    digest = F.sha2(F.encode(normalised(F.col("text")), "UTF-8"), 256)
    return equal_texts(documents.withColumn("text_sha256", digest), ["text_sha256"])
