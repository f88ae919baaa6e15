"""Equi-joins that stay balanced when one key holds a large share of rows.

A sort-merge join sends every row of a key to one task.  When a single key
holds, say, a third of the big side, that task does a third of the work.
:func:`skew_join` finds such hot keys with one map-side-combined count,
spreads the big side's hot rows over ``salt_buckets`` salts (chosen by a
deterministic hash of the row, so a re-run after a lost executor routes
every row the same way), and copies only the hot keys' small-side rows to
every salt.  Cold keys join exactly as before.  AQE's skew-join splitting is
enabled as well; salting makes the balance independent of its thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: list[str], parts: int | None = None) -> DataFrame:
    """Keys holding more rows than one partition's fair share.

    At most ``parts`` keys can exceed ``total / parts`` rows, so the result
    has at most ``parts`` rows: it is collected and broadcast with a proven
    bound.  Null keys never match in an equi-join and are never hot.
    """
    spark: SparkSession = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = df.count()
    threshold = max(total // max(parts, 1), 1)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rows = (df.where(not_null).groupBy(*keys).count()
            .where(F.col("count") > threshold).select(*keys).collect())
    return spark.createDataFrame(rows, df.select(*keys).schema)


def hot_keys_from_counts(counts: DataFrame, keys: list[str], count_col: str,
                         parts: int | None = None) -> DataFrame:
    """Hot keys from a table that already holds a row count per key.

    Same rule and bound as :func:`hot_keys`, without another pass over the
    big side: a dictionary built by counting the ratings can name its own
    hot ids.
    """
    spark: SparkSession = counts.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    threshold = max(total // max(parts, 1), 1)
    rows = counts.where(F.col(count_col) > threshold).select(*keys).collect()
    return spark.createDataFrame(rows, counts.select(*keys).schema)


def skew_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
              salt_buckets: int = 32, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` salted.

    ``how`` is one of ``inner``, ``left``, ``left_semi``, ``left_anti``:
    the joins whose result is driven by the big (left) side.
    """
    if hot is None:
        hot = hot_keys(big, keys)
    hot = F.broadcast(hot.withColumn("_sj_hot", F.lit(True)))
    # Map columns cannot be hashed; every other column takes part.
    hashable = [c for c, t in big.dtypes if not t.startswith("map")] or keys
    row_hash = F.xxhash64(*[F.col(c) for c in hashable])
    big_s = (big.join(hot, keys, "left")
             .withColumn("_sj_salt", F.when(F.col("_sj_hot"),
                                            F.pmod(row_hash, F.lit(salt_buckets)))
                         .otherwise(F.lit(0)).cast("int"))
             .drop("_sj_hot"))
    small_s = (small.join(hot, keys, "left")
               .withColumn("_sj_salt", F.explode(
                   F.when(F.col("_sj_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                   .otherwise(F.array(F.lit(0)))))
               .drop("_sj_hot"))
    return big_s.join(small_s, keys + ["_sj_salt"], how).drop("_sj_salt")
