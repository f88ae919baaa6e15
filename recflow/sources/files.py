"""Batch readers for the raw exports and the input tables.

Every reader declares its schema.  Column pruning and filter pushdown then
reach the Parquet scan on their own: callers select and filter as usual and
Catalyst narrows the ``ReadSchema`` and fills ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.sources import schemas as S


def _tagged(df: DataFrame, category: str | None) -> DataFrame:
    if category is None:
        return df
    return df.withColumn("category", F.lit(category))


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet",
                 category: str | None = None) -> DataFrame:
    """Scan review records.

    ``fmt="json"`` reads the per-category JSON-lines exports; ``category``
    then tags every row with the export's label.  Parquet tables already
    carry a ``category`` column.
    """
    if fmt == "json":
        df = spark.read.schema(S.RAW_REVIEW_JSON_SCHEMA).json(path)
        df = _tagged(df, category or None)
        if category is None:
            df = df.withColumn("category", F.lit(None).cast("string"))
        return df.select(*S.REVIEW_SCHEMA.fieldNames())
    return _tagged(spark.read.schema(S.REVIEW_SCHEMA).format(fmt).load(path), category)


_LIST_FIELDS = ("image", "description")


def read_products(spark: SparkSession, path: str, fmt: str = "parquet",
                  category: str | None = None) -> DataFrame:
    """Scan product metadata records.

    For JSON exports, ``image`` and ``description`` may be a string or a list
    in the source; both are normalised to ``array<string>``.  The JSON type
    decides, so a text that starts with a bracket stays a text.
    """
    if fmt == "json":
        lists = ", ".join(f"{name} array<string>" for name in _LIST_FIELDS)
        df = (spark.read.text(path).where(F.trim("value") != "")
              .select(F.from_json("value", S.RAW_PRODUCT_JSON_SCHEMA).alias("_text"),
                      F.from_json("value", lists).alias("_list"))
              .select("_text.*", "_list"))
        for name in _LIST_FIELDS:
            text = F.when(F.col(name).isNotNull(), F.array(name))
            df = df.withColumn(name, F.coalesce(F.col(f"_list.{name}"), text))
        df = df.withColumn("category", F.lit(category).cast("string"))
        return df.select(*S.PRODUCT_SCHEMA.fieldNames())
    return _tagged(spark.read.schema(S.PRODUCT_SCHEMA).format(fmt).load(path), category)


class TableFolder:
    """A folder of input tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def reviews(self) -> DataFrame:
        return read_reviews(self.spark, self.path("product_reviews"))

    def products(self) -> DataFrame:
        return read_products(self.spark, self.path("product_meta"))

    def requests(self) -> DataFrame:
        return self.table("rec_requests", S.REQUEST_SCHEMA)

    def token_lines(self) -> DataFrame:
        return self.table("token_lines", S.LINE_SCHEMA)

    def vectors(self) -> DataFrame:
        """Stand-in item vectors: ``item_idx`` = vec_id, ``features`` as doubles."""
        return (self.table("embeddings", S.VECTOR_SCHEMA)
                .select(F.col("vec_id").alias("item_idx"),
                        F.col("embedding").cast("array<double>").alias("features")))
