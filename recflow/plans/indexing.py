"""Dictionaries of dense ids and the indexed ratings and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.operators import catalog as C
from recflow.operators import encoding as E
from recflow.session import scratch_path
from recflow.sources.files import TableFolder
from recflow.sources.store import TableStore


def item_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return E.item_dictionary(TableFolder(spark, tables).reviews())


ITEM_DICTIONARY_SQL = """
SELECT asin AS item_id,
       CAST(row_number() OVER (ORDER BY count(*) DESC, asin) - 1 AS INTEGER) AS item_idx,
       count(*) AS n_ratings
FROM product_reviews WHERE asin IS NOT NULL GROUP BY asin
"""


def user_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return E.user_dictionary(TableFolder(spark, tables).reviews())


USER_DICTIONARY_SQL = """
SELECT reviewerID AS user_id,
       CAST(row_number() OVER (ORDER BY count(*) DESC, reviewerID) - 1 AS INTEGER) AS user_idx,
       count(*) AS n_ratings
FROM product_reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""


def indexed_ratings(reviews: DataFrame, users: DataFrame | None = None,
                    items: DataFrame | None = None) -> DataFrame:
    """Ratings with both indices; rows with a null id are left out."""
    users = users if users is not None else E.user_dictionary(reviews)
    items = items if items is not None else E.item_dictionary(reviews)
    return E.index_ratings(C.project_ratings(reviews), users, items)


def index_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Store the indexed ratings table and return it as stored.

    ``indexed_ratings_summary`` beside it tells how many rows a null id left out.
    """
    reviews = TableFolder(spark, tables).reviews()
    dropped = reviews.where(F.col("reviewerID").isNull() | F.col("asin").isNull()).count()
    store = TableStore(spark, scratch_path(spark, "indexed"))
    store.overwrite(indexed_ratings(reviews), "indexed_ratings")
    store.overwrite(spark.createDataFrame([(dropped,)], "excluded_rows long"), "indexed_ratings_summary")
    return store.read("indexed_ratings")


INDEX_RATINGS_SQL = f"""
SELECT r.reviewerID AS user_id, r.asin AS item_id, r.overall AS rating, u.user_idx, i.item_idx
FROM product_reviews r
JOIN ({USER_DICTIONARY_SQL}) u ON u.user_id = r.reviewerID
JOIN ({ITEM_DICTIONARY_SQL}) i ON i.item_id = r.asin
"""


def rating_triples(spark: SparkSession, tables: str) -> DataFrame:
    return E.rating_triples(indexed_ratings(TableFolder(spark, tables).reviews()))


RATING_TRIPLES_SQL = f"""
SELECT user_idx, item_idx, rating FROM ({INDEX_RATINGS_SQL}) WHERE rating IS NOT NULL
"""


def index_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Store the catalog with item indices and return it as stored."""
    t = TableFolder(spark, tables)
    reviews = t.reviews()
    indexed = E.index_catalog(C.ingest_catalog(reviews, t.products()),
                              E.item_dictionary(reviews))
    store = TableStore(spark, scratch_path(spark, "indexed"))
    store.overwrite(indexed, "indexed_catalog")
    return store.read("indexed_catalog")


INDEX_CATALOG_SQL = f"""
SELECT c.category, c.item_id, c.image, c.title, c.description, i.item_idx
FROM (SELECT DISTINCT r.category, r.asin AS item_id, m.image, m.title, m.description
      FROM (SELECT DISTINCT category, asin FROM product_reviews) r
      LEFT JOIN product_meta m ON m.category = r.category AND m.asin = r.asin) c
LEFT JOIN ({ITEM_DICTIONARY_SQL}) i ON i.item_id = c.item_id
"""


def invalid_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    return E.invalid_training_rows(TableFolder(spark, tables).reviews())


INVALID_TRAINING_ROWS_SQL = """
SELECT category, reviewerID, asin, overall, unixReviewTime,
       concat_ws(',', CASE WHEN reviewerID IS NULL THEN 'reviewerID' END,
                      CASE WHEN asin IS NULL THEN 'asin' END,
                      CASE WHEN overall IS NULL OR isnan(overall) THEN 'overall' END) AS reason
FROM product_reviews
WHERE reviewerID IS NULL OR asin IS NULL OR overall IS NULL OR isnan(overall)
"""


def user_item_counts(spark: SparkSession, tables: str) -> DataFrame:
    return E.matrix_counts(TableFolder(spark, tables).reviews())


USER_ITEM_COUNTS_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT reviewerID) AS n_users,
       count(DISTINCT asin) AS n_items, count(DISTINCT (reviewerID, asin)) AS n_pairs
FROM product_reviews
WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL
"""
