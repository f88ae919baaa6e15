"""A small store of named tables on a shared filesystem.

Layout under ``root``::

    <name>/v=<version>/...            one complete copy per overwrite
    <name>/_commits/<version>         marker written after the copy completes
    <name>/log/batch_id=<id>/...      append-only log, one folder per batch
    _runs/<run>/<name>/...            tables published together by one run
    _runs/_commits/<run>              marker written after all of them

Readers resolve the newest committed version, so an overwrite replaces the
previous contents only once the new write has completed, and a multi-table
publish is seen all at once or not at all.  Appends are keyed by a batch id:
writing the same batch again replaces that batch, so replays add nothing.

Overwrites leave the copies they replace.  :meth:`TableStore.remove_replaced`
deletes those that the same store object wrote, once no reader needs them.

:class:`KeyedTable` keeps one row per key and takes new rows by merging; it
writes anew only the parts of the table that these fall into.

Non-file formats (for example a document-store connector) pass straight
through to ``DataFrameWriter.format(...).options(...)``.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

FILE_FORMATS = {"parquet", "orc", "json", "csv"}


def new_version() -> str:
    """Sortable, unique version id: UTC time to microseconds plus a suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under one root folder (or one external connector)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = options or {}
        self._written: dict[str, list[str]] = {}  # versions of each table that this object wrote

    # -- helpers ---------------------------------------------------------
    def _is_files(self) -> bool:
        return self.fmt in FILE_FORMATS

    def _external(self, name: str) -> dict[str, str]:
        return {**self.options, "collection": name}

    def _commit(self, folder: str, version: str) -> None:
        (self.spark.createDataFrame([(version,)], "version string")
         .coalesce(1).write.mode("overwrite").text(f"{folder}/_commits/{version}"))

    def _versions(self, folder: str) -> list[str]:
        """Committed versions under ``folder``, oldest first.

        Markers are found by listing files (``inputFiles``), which runs no
        Spark job.
        """
        try:
            files = self.spark.read.text(f"{folder}/_commits/*").inputFiles()
        except AnalysisException:
            return []
        marker = "/_commits/"
        return sorted({f.split(marker, 1)[1].split("/", 1)[0] for f in files if marker in f})

    # -- single tables ---------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, schema: T.StructType | None = None,
                  partition_by: list[str] | None = None) -> str:
        """Replace the contents of ``name``; returns the new version id.

        With ``schema`` the rows are written with exactly the declared
        columns, in order and with their declared types.
        """
        if schema is not None:
            df = conform(df, schema)
        if not self._is_files():
            (df.write.format(self.fmt).options(**self._external(name))
             .mode("overwrite").save())
            return ""
        version = new_version()
        writer = df.write.format(self.fmt).options(**self.options).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.root}/{name}/v={version}")
        self._commit(f"{self.root}/{name}", version)
        self._written.setdefault(name, []).append(version)
        return version

    def _delete(self, path: str) -> None:
        target, files = self._files(path)
        files.delete(target, True)

    def _files(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    @contextmanager
    def reading(self, name: str, schema=None) -> Iterator[DataFrame]:
        """:meth:`read`, with a promise that the copy stays until the block ends.

        The promise is a small file beside the table, so that it also holds for
        the store objects of other sessions.
        """
        version = self.current_version(name)
        lease, files = self._files(f"{self.root}/{name}/_readers/{version}/{uuid.uuid4().hex}")
        files.create(lease).close()
        try:
            yield self.read_version(name, version, schema)
        finally:
            files.delete(lease, False)

    def remove_replaced(self, name: str, keep: int = 1) -> list[str]:
        """Delete replaced copies of ``name`` that this object wrote; returns their versions.

        The ``keep`` newest replaced copies stay for readers that began before
        the last overwrites, and so do those that :meth:`reading` holds.  Copies
        that others wrote are theirs to delete.
        """
        replaced = self.versions(name)[:-1] if self._is_files() else []
        removed = []
        for version in replaced[:len(replaced) - keep]:
            readers, files = self._files(f"{self.root}/{name}/_readers/{version}")
            in_use = files.exists(readers) and len(files.listStatus(readers)) > 0
            if version in self._written.get(name, ()) and not in_use:
                self._delete(f"{self.root}/{name}/_commits/{version}")
                self._delete(f"{self.root}/{name}/v={version}")
                self._written[name].remove(version)
                removed.append(version)
        return removed

    def versions(self, name: str) -> list[str]:
        """The committed copies of ``name`` that are still there, oldest first."""
        return self._versions(f"{self.root}/{name}")

    def read_version(self, name: str, version: str, schema=None) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.options)
        return (reader if schema is None else reader.schema(schema)).load(f"{self.root}/{name}/v={version}")

    def current_version(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def read(self, name: str, schema=None) -> DataFrame:
        """Read the newest committed copy of ``name`` (or its log)."""
        if not self._is_files():
            reader = self.spark.read.format(self.fmt).options(**self._external(name))
            return (reader if schema is None else reader.schema(schema)).load()
        version = self.current_version(name)
        return self.read_log(name, schema) if version is None else self.read_version(name, version, schema)

    # -- append-only logs --------------------------------------------------
    def append(self, df: DataFrame, name: str, batch_id: int | str | None = None) -> None:
        """Add ``df`` to the log ``name`` without touching earlier batches.

        With a ``batch_id`` the write is idempotent: writing the same batch
        again replaces only that batch's folder.
        """
        if not self._is_files():
            (df.write.format(self.fmt).options(**self._external(name))
             .mode("append").save())
            return
        batch = str(batch_id) if batch_id is not None else str(time.time_ns() // 1000)
        df.write.format(self.fmt).options(**self.options).mode("overwrite") \
            .save(f"{self.root}/{name}/log/batch_id={batch}")

    def read_log(self, name: str, schema=None) -> DataFrame:
        """All batches of a log, with the ``batch_id`` they were written under."""
        reader = self.spark.read.format(self.fmt).options(**self.options)
        path = f"{self.root}/{name}/log"
        reader_schema = None
        if schema is not None:
            reader_schema = T.StructType(
                list(schema.fields) + [T.StructField("batch_id", T.LongType())])
            reader = reader.schema(reader_schema)
        try:
            return reader.option("basePath", path).load(f"{path}/batch_id=*")
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], reader_schema)

    # -- tables published together ----------------------------------------
    def begin_run(self) -> str:
        """Start a run; its tables stay invisible to readers until committed."""
        return new_version()

    def write_run_table(self, run: str, name: str, df: DataFrame,
                        partition_by: list[str] | None = None) -> None:
        writer = df.write.format(self.fmt).options(**self.options).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.root}/_runs/{run}/{name}")

    def commit_run(self, run: str) -> None:
        """Make every table of ``run`` visible at once."""
        self._commit(f"{self.root}/_runs", run)

    def publish(self, tables: dict[str, DataFrame]) -> str:
        """Write several tables as one run and make them visible together."""
        run = self.begin_run()
        for name, df in tables.items():
            self.write_run_table(run, name, df)
        self.commit_run(run)
        return run

    def current_run(self) -> str | None:
        runs = self._versions(f"{self.root}/_runs")
        return runs[-1] if runs else None

    def read_run(self, name: str, run: str | None = None) -> DataFrame:
        """Read ``name`` from a run (the newest committed one by default)."""
        run = run or self.current_run()
        if run is None:
            raise FileNotFoundError(f"no published run under {self.root}")
        return self.spark.read.format(self.fmt).options(**self.options) \
            .load(f"{self.root}/_runs/{run}/{name}")


class KeyedTable:
    """A stored table with one row per key, kept current by merging new rows.

    Rows lie in buckets by a hash of their key.  A merge reads and writes only the
    buckets that its rows fall into.  Its marker names the folder of every bucket,
    so readers see all of a merge or nothing.  Layout below the table's folder::

        merged/v=<version>/_bucket=<n>/...   the buckets that one merge wrote
        merged/_commits/<version>            where every bucket lies since then

    Of rows with one key, the one with the largest ``order`` stays.  Merging the
    same rows again, or in another order, therefore changes nothing.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType, keys: list[str],
                 order: Column, buckets: int = 64):
        self.store, self.schema, self.keys, self.order, self.buckets = store, schema, keys, order, buckets
        self.folder = f"{store.root}/{name}/merged"

    def _places(self) -> dict[int, str]:
        """The version that holds each bucket."""
        versions = self.store._versions(self.folder)
        if not versions:
            return {}
        lines = self.store.spark.read.text(f"{self.folder}/_commits/{versions[-1]}").collect()
        return {int(bucket): version for bucket, version in (line.value.split() for line in lines)}

    def _load(self, places: dict[int, str]) -> DataFrame:
        if not places:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).format(self.store.fmt).load(
            [f"{self.folder}/v={version}/_bucket={bucket}" for bucket, version in places.items()])

    def read(self) -> DataFrame:
        return self._load(self._places())

    def merge(self, rows: DataFrame) -> list[int]:
        """Merge ``rows`` into the table; returns the buckets that were written."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows = conform(rows, self.schema)
        touched = sorted(r[0] for r in rows.select(bucket).distinct().collect())  # as many as buckets
        if not touched:
            return []
        places = self._places()
        before = self._load({b: v for b, v in places.items() if b in touched})
        best = F.max_by(F.struct(*self.schema.names), self.order).alias("_best")
        version = new_version()
        (before.unionByName(rows).groupBy(*self.keys).agg(best).select("_best.*")
         .withColumn("_bucket", bucket).repartition("_bucket")
         .write.partitionBy("_bucket").format(self.store.fmt).save(f"{self.folder}/v={version}"))
        places |= dict.fromkeys(touched, version)
        (self.store.spark.createDataFrame([(f"{b} {v}",) for b, v in places.items()], "place string")
         .coalesce(1).write.text(f"{self.folder}/_commits/{version}"))
        return touched


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def export_json(df: DataFrame, path: str) -> None:
    """Write JSON lines into a new folder; fails without writing if it exists."""
    df.write.mode("errorifexists").json(path)


def query_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

