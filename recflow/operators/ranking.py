"""Global positions without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition runs in one task.
Instead the rows are range-partitioned and sorted (``orderBy``), each row is
tagged with its partition and its place in it, and the result is
checkpointed so the partition boundaries can no longer move.  One small
aggregate then gives the size of every partition; their running sums are the
offsets that turn local places into global positions.  The offsets table has
one row per partition, so broadcasting it is bounded by the partition count,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.session import checkpoint_root

_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | place


def global_positions(df: DataFrame, order: list[Column], name: str,
                     start: int = 1) -> DataFrame:
    """Add ``name``: the row's position under ``order``, from ``start``.

    ``order`` must be a total order over the rows (end it with a unique key)
    for the positions to be repeatable.  Requires a checkpoint directory.
    """
    checkpoint_root(df.sparkSession)  # raises early where no shared folder is known
    tagged = (df.orderBy(*order)
              .withColumn("_rk_part", F.spark_partition_id())
              .withColumn("_rk_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_size"))
    offsets = sizes.select(
        "_rk_part",
        (F.sum("_rk_size").over(Window.orderBy("_rk_part")) - F.col("_rk_size"))
        .alias("_rk_offset"))
    local = F.col("_rk_mono") - F.shiftleft(F.col("_rk_part").cast("long"), _SHIFT)
    return (tagged.join(F.broadcast(offsets), "_rk_part")
            .withColumn(name, (F.col("_rk_offset") + local + F.lit(start)).cast("int"))
            .drop("_rk_part", "_rk_mono", "_rk_offset"))
