"""Intermediate tables in the session's shared checkpoint folder.

A job that reads a result more than once, or depends on where Spark placed
its rows, writes it first.  The table survives lost executors and cuts the
lineage, so nothing is computed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recflow.session import scratch_path

_PLACE_BITS = 33  # monotonically_increasing_id = partition << 33 | place
_listed: ContextVar[list[str] | None] = ContextVar("staged_tables", default=None)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if _listed.get() is not None:
        _listed.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def listing_staged() -> Iterator[list[str]]:
    """The folders of the tables that the block stages, in order, for :func:`drop_staged`."""
    token = _listed.set([])
    try:
        yield _listed.get()
    finally:
        _listed.reset(token)


def drop_staged(spark: SparkSession, folders: list[str]) -> None:
    """Delete tables that :func:`listing_staged` listed, once nothing reads them any more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` staged as ``_kept``, a struct of all its columns, with a number for every row, ``_row``.

    Ids may be null or repeated; this number tells such rows apart, and stays
    the same however often the table is read.  No column's name can clash with it.
    """
    return staged(df.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_kept")), name)


def numbered_files(table: DataFrame) -> DataFrame:
    """What :func:`numbered` gives for a table just as Parquet files hold it, without a copy.

    A row's number is that of its file and its place there, so it stays the same
    however the files are split among tasks.
    """
    place = table.select(F.struct("*").alias("_kept"), F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_place"))
    names = sorted(row[0] for row in place.select("_file").distinct().collect())  # one per file
    files = table.sparkSession.createDataFrame(list(enumerate(names)), "_number long, _file string")
    return (place.join(F.broadcast(files), "_file")
            .select((F.shiftleft("_number", _PLACE_BITS) + F.col("_place")).alias("_row"), "_kept"))


def ordered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` sorted over all partitions and staged, with ``_part`` and ``_place``.

    Partition numbers rise with ``order``; places count from 0 within one.
    A key held by many rows spreads over partitions if ``order`` goes on with
    columns that tell its rows apart.
    """
    mono = F.monotonically_increasing_id()
    return staged(df.orderBy(*order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_place", mono.bitwiseAND((1 << _PLACE_BITS) - 1)), name)


def running_totals(table: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add, per entry of ``sums``, its total over the rows up to this one.

    ``table`` comes from :func:`ordered`.  Each partition is summed by itself;
    one row per partition then gives the totals before it, so the only rows
    that meet in one task are as many as there are partitions.
    """
    names = list(sums)
    parts = table.groupBy("_part").agg(*[F.sum(sums[n]).alias(n) for n in names])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_b_{n}")
                                    for n in names])
    inside = Window.partitionBy("_part").orderBy("_place")
    return (table.join(F.broadcast(parts), "_part")
            .withColumns({n: F.sum(sums[n]).over(inside) + F.col(f"_b_{n}") for n in names})
            .drop(*[f"_b_{n}" for n in names]))


def positions(table: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the row's place over all partitions of :func:`ordered`, from 0."""
    parts = table.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_b"))
    return (table.join(F.broadcast(parts), "_part")
            .withColumn(name, F.col("_b") + F.col("_place")).drop("_b"))
