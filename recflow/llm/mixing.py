"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the corpus by its weight.  A source whose share
exceeds its size repeats documents, up to a limit; one whose share is smaller
leaves some out.  Each document of a source is expected
``target / source size`` times.  The expected copies are summed along the
source, ordered by document size; one random offset per source is added, and
a document is emitted once for every whole number its interval passes.  Sizes
rise along the order, so the words taken stay within about one document of the
target.

Everything is DataFrame operations.  The sort spreads a large source over
many tasks, and only rows without text are sorted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.staging import numbered, ordered, positions, running_totals, staged

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sources`` has ``source`` and ``source_size``.  Sources in code point
    order, null last, take the weights in turn.  Targets add up to all sizes;
    a target above ``max_repeats`` times its source stops there and the rest
    is shared again by weight.  That ends at one level ``target = level *
    weight`` for all sources below their limit, found by sorting the sources
    by limit per weight.
    """
    ranked = positions(ordered(sources, [F.col("source").asc_nulls_last()], "sources"), "_rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limits = ranked.select(
        "source", "source_size",
        F.get(cycle, (F.col("_rank") % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("limit"))
    by_level = ordered(limits.withColumn("level", F.col("limit") / F.col("weight")),
                       [F.col("level"), F.col("source").asc_nulls_last()], "source-levels")
    total = by_level.agg(F.sum("source_size").alias("all_words"),
                         F.sum("weight").alias("all_weights"))
    filled = (running_totals(by_level, {"limits": F.col("limit"), "weights": F.col("weight")})
              .crossJoin(F.broadcast(total)))  # one row
    # The share per weight left for a source once all before it are at their limit.
    free = ((F.col("all_words") - F.col("limits") + F.col("limit"))
            / (F.col("all_weights") - F.col("weights") + F.col("weight")))
    level = (filled.where(free <= F.col("level")).agg(F.min(F.struct("_part", "_place", free.alias("free")))
                                                      .alias("first"))
             .select(F.coalesce(F.col("first.free"), F.lit(0.0)).alias("free")))
    return (by_level.crossJoin(F.broadcast(level))  # one row
            .select("source", "source_size",
                    F.least("limit", F.col("free") * F.col("weight")).alias("target")))


def mix_plan(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS,
             max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns a row per input row with ``doc_id``, ``source``,
    ``size`` (words; 0 for null text), ``source_size``, ``target`` and
    ``copies``.  A source without words, and an empty table, take nothing.
    Null is a source of its own.  Repeated rows are separate documents.  The
    same rows and ``seed`` always give the same plan.
    """
    return _plan(documents, ["doc_id"], weights, max_repeats, seed)


def _plan(documents: DataFrame, keys: list[str], weights: tuple[int, ...] = WEIGHTS,
          max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """:func:`mix_plan` with the columns ``keys``, which also order documents of one size."""
    sized = staged(documents.select(
        *keys, "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes")
    sources = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                     "source-sizes")
    targets = staged(source_targets(sources, weights, max_repeats)
                     .withColumnRenamed("source", "_source"), "targets")
    line = positions(ordered(sized, [F.col("source").asc_nulls_last(), F.col("size"),
                                     *map(F.col, keys)], "documents-by-size"), "_at")
    first = line.groupBy(F.col("source").alias("_source")).agg(F.min("_at").alias("_first"))
    per_source = staged(targets.alias("t").join(
        first.alias("f"), F.col("t._source").eqNullSafe(F.col("f._source")))
        .select("t.*", "f._first"), "source-rates")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(),
                               F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.col("_at") - F.col("_first")
    passed = (F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)).cast("long")
    # Few sources: Spark broadcasts their measured table; many: it splits skewed ones.
    return (line.join(per_source, F.col("source").eqNullSafe(F.col("_source")))
            .select(*keys, "source", "size", "source_size", "target",
                    F.least(passed, F.lit(max_repeats)).alias("copies")))


def mix_documents(documents: DataFrame, rows: DataFrame | None = None, **options) -> DataFrame:
    """The mixed corpus: each document as many times as :func:`mix_plan` says.

    Columns are those of ``documents``.  Rows whose ``doc_id`` is null or
    repeated are separate documents.
    ``rows`` is :func:`numbered_files` of ``documents`` if files hold them; others are copied to number them.
    """
    rows = numbered(documents, "documents-to-mix") if rows is None else rows
    plan = _plan(rows.select("_row", *[F.col("_kept").getField(c).alias(c) for c in ("doc_id", "source", "text")]),
                 ["doc_id", "_row"], **options).where("copies > 0").select("_row", "copies")
    return (rows.join(plan, "_row")
            .select("_kept", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("_kept.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from every document of ``documents``."""
    plan = mix_plan(spark.read.parquet(os.path.join(tables, "documents.parquet")))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
