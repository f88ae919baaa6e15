"""Ingest: per-category exports to a ratings table and a reviewed catalog,
plus the catalog-quality reports built on the same inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.operators import catalog as C
from recflow.sources.files import TableFolder
from recflow.sources.schemas import CATALOG_SCHEMA, RATING_SCHEMA
from recflow.sources.store import TableStore, export_json
from recflow.session import scratch_path


def ingest_job(reviews: DataFrame, products: DataFrame, store: TableStore) -> DataFrame:
    """Store ``ratings`` (every review row) and ``catalog``; return the catalog.

    The catalog holds, per category, every reviewed product joined to its
    metadata rows, whole-row duplicates removed.  Both tables replace their
    earlier contents only when the new write has completed.
    """
    store.overwrite(C.project_ratings(reviews), "ratings", RATING_SCHEMA)
    store.overwrite(C.ingest_catalog(reviews, products), "catalog", CATALOG_SCHEMA)
    return store.read("catalog", CATALOG_SCHEMA)


def ingest_exports(spark: SparkSession, exports: dict[str, tuple[str, str]],
                   store: TableStore, fmt: str = "json") -> DataFrame:
    """Ingest per-category exports: ``{category: (reviews_path, products_path)}``.

    Each export is read with its declared schema and tagged with its
    category; the categories are combined with UNION ALL and ingested in
    one plan by :func:`ingest_job`.
    """
    from recflow.sources.files import read_products, read_reviews
    reviews = C.union_all(*(read_reviews(spark, r, fmt, category=c)
                            for c, (r, _) in exports.items()))
    products = C.union_all(*(read_products(spark, p, fmt, category=c)
                             for c, (_, p) in exports.items()))
    return ingest_job(reviews, products, store)


def project_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """All review records as (user_id, item_id, rating) rows."""
    return C.project_ratings(TableFolder(spark, tables).reviews())


PROJECT_RATINGS_SQL = """
SELECT reviewerID AS user_id, asin AS item_id, CAST(overall AS DOUBLE) AS rating
FROM product_reviews
"""


def reviewed_products_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct reviewed ids per category left-joined to all metadata rows."""
    t = TableFolder(spark, tables)
    return C.reviewed_products(t.reviews(), t.products())


REVIEWED_PRODUCTS_BY_CATEGORY_SQL = """
SELECT r.category, r.asin AS item_id, m.image, m.title, m.description
FROM (SELECT DISTINCT category, asin FROM product_reviews) r
LEFT JOIN product_meta m ON m.category = r.category AND m.asin = r.asin
"""


def dedupe_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Metadata narrowed to the catalog columns, whole-row duplicates removed."""
    return C.dedupe_catalog(TableFolder(spark, tables).products().select(*C.META_COLUMNS))


DEDUPE_CATALOG_SQL = """
SELECT DISTINCT category, asin, image, title, description FROM product_meta
"""

INGEST_CATALOG_SQL = """
SELECT DISTINCT r.category, r.asin AS item_id, m.image, m.title, m.description
FROM (SELECT DISTINCT category, asin FROM product_reviews) r
LEFT JOIN product_meta m ON m.category = r.category AND m.asin = r.asin
"""


def ingest_reviews_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ingest job into a fresh store and return the stored catalog."""
    t = TableFolder(spark, tables)
    store = TableStore(spark, scratch_path(spark, "ingest"))
    return ingest_job(t.reviews(), t.products(), store)


def clean_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest-catalog rows with no null and a non-empty title."""
    t = TableFolder(spark, tables)
    return C.clean_catalog(C.ingest_catalog(t.reviews(), t.products()))


CLEAN_CATALOG_SQL = f"""
SELECT * FROM ({INGEST_CATALOG_SQL}) c
WHERE category IS NOT NULL AND item_id IS NOT NULL AND image IS NOT NULL
  AND title IS NOT NULL AND description IS NOT NULL AND title <> ''
"""


def clean_ratings_fan_out(spark: SparkSession, tables: str) -> DataFrame:
    """Complete ratings repeated once per matching cleaned catalog row."""
    t = TableFolder(spark, tables)
    reviews = t.reviews()
    cleaned = C.clean_catalog(C.ingest_catalog(reviews, t.products()))
    return C.clean_ratings(C.project_ratings(reviews), cleaned, fan_out=True)


CLEAN_RATINGS_FAN_OUT_SQL = f"""
SELECT r.reviewerID AS user_id, r.asin AS item_id, r.overall AS rating
FROM product_reviews r JOIN ({CLEAN_CATALOG_SQL}) c ON c.item_id = r.asin
WHERE r.reviewerID IS NOT NULL AND r.asin IS NOT NULL AND r.overall IS NOT NULL
  AND NOT isnan(r.overall)
"""


def clean_ingested_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned catalog and the cleaned ratings to their own tables.

    Returns the cleaned ratings as stored: complete ratings of products with
    at least one kept catalog row, each input rating once.
    """
    t = TableFolder(spark, tables)
    reviews = t.reviews()
    store = TableStore(spark, scratch_path(spark, "clean"))
    cleaned = C.clean_catalog(C.ingest_catalog(reviews, t.products()))
    store.overwrite(cleaned, "clean_catalog", CATALOG_SCHEMA)
    kept = store.read("clean_catalog", CATALOG_SCHEMA)
    store.overwrite(C.clean_ratings(C.project_ratings(reviews), kept), "clean_ratings",
                    RATING_SCHEMA)
    return store.read("clean_ratings", RATING_SCHEMA)


CLEAN_INGESTED_TABLES_SQL = f"""
SELECT r.reviewerID AS user_id, r.asin AS item_id, r.overall AS rating
FROM product_reviews r
WHERE r.reviewerID IS NOT NULL AND r.asin IS NOT NULL AND r.overall IS NOT NULL
  AND NOT isnan(r.overall)
  AND r.asin IN (SELECT item_id FROM ({CLEAN_CATALOG_SQL}) c)
"""


def distinct_reviewed_items(spark: SparkSession, tables: str) -> DataFrame:
    reviews = TableFolder(spark, tables).reviews()
    return C.distinct_ids(reviews.select(F.col("asin").alias("item_id")), ["item_id"])


DISTINCT_REVIEWED_ITEMS_SQL = "SELECT DISTINCT asin AS item_id FROM product_reviews"


def distinct_reviewers(spark: SparkSession, tables: str) -> DataFrame:
    reviews = TableFolder(spark, tables).reviews()
    return C.distinct_ids(reviews.select(F.col("reviewerID").alias("user_id")), ["user_id"])


DISTINCT_REVIEWERS_SQL = "SELECT DISTINCT reviewerID AS user_id FROM product_reviews"


def reviewed_items_missing_metadata(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return C.missing_metadata(t.reviews(), t.products())


REVIEWED_ITEMS_MISSING_METADATA_SQL = """
SELECT category, asin AS item_id, count(*) AS n_reviews
FROM product_reviews r
WHERE asin IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM product_meta m WHERE m.category = r.category AND m.asin = r.asin)
GROUP BY category, asin
"""


def conflicting_catalog_rows(spark: SparkSession, tables: str) -> DataFrame:
    return C.conflicting_rows(TableFolder(spark, tables).products())


CONFLICTING_CATALOG_ROWS_SQL = """
SELECT category, asin, count(*) AS n_variants,
       list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL))  AS titles_nn,
       bool_or(title IS NULL) AS has_null
FROM (SELECT DISTINCT category, asin, image, title, description FROM product_meta)
GROUP BY category, asin HAVING count(*) >= 2
"""
CONFLICTING_CATALOG_ROWS_SQL = f"""
SELECT category, asin, n_variants,
       CASE WHEN has_null THEN list_concat([NULL::VARCHAR], titles_nn) ELSE titles_nn END AS titles
FROM ({CONFLICTING_CATALOG_ROWS_SQL})
"""


def unreviewed_products(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return C.unreviewed_products(t.reviews(), t.products())


UNREVIEWED_PRODUCTS_SQL = """
SELECT DISTINCT category, asin FROM product_meta m
WHERE NOT EXISTS (SELECT 1 FROM product_reviews r
                  WHERE r.category = m.category AND r.asin = m.asin)
"""


def category_summary(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    return C.category_summary(t.reviews(), t.products())


CATEGORY_SUMMARY_SQL = """
WITH cats AS (SELECT category FROM product_reviews UNION SELECT category FROM product_meta),
rev AS (SELECT category, count(*) n_reviews, count(DISTINCT reviewerID) n_reviewers,
               count(DISTINCT asin) n_items, avg(overall) mean_rating
        FROM product_reviews GROUP BY category),
meta AS (SELECT category, count(*) n_meta_rows FROM product_meta GROUP BY category),
cov AS (SELECT r.category, count(*) n_items_with_meta
        FROM (SELECT DISTINCT category, asin FROM product_reviews WHERE asin IS NOT NULL) r
        WHERE EXISTS (SELECT 1 FROM product_meta m WHERE m.category = r.category AND m.asin = r.asin)
        GROUP BY r.category)
SELECT c.category, coalesce(n_reviews, 0) AS n_reviews, coalesce(n_reviewers, 0) AS n_reviewers,
       coalesce(n_items, 0) AS n_items, mean_rating, coalesce(n_meta_rows, 0) AS n_meta_rows,
       coalesce(n_items_with_meta, 0) AS n_items_with_meta
FROM cats c LEFT JOIN rev USING (category) LEFT JOIN meta USING (category)
LEFT JOIN cov USING (category)
"""


def export_reviewed_products_json(spark: SparkSession, tables: str,
                                  category: str = "luxury") -> DataFrame:
    """Export one category's reviewed products with all metadata as JSON lines.

    The export goes into a new folder (the write fails if it exists); the
    result is the export read back with the declared schema.
    """
    t = TableFolder(spark, tables)
    rows = C.export_rows(t.reviews(), t.products(), category)
    path = scratch_path(spark, "export") + "/json"
    export_json(rows, path)
    return spark.read.schema(rows.schema).json(path)


EXPORT_REVIEWED_PRODUCTS_JSON_SQL = """
SELECT r.asin, m.title, m.brand, m.price, m.image, m.description, m.feature,
       m.also_buy, m.also_view, m.salesRank, m.categories
FROM (SELECT DISTINCT asin FROM product_reviews WHERE category = 'luxury') r
LEFT JOIN (SELECT * FROM product_meta WHERE category = 'luxury') m ON m.asin = r.asin
"""


def overwrite_ratings_table(spark: SparkSession, tables: str) -> DataFrame:
    """Store the ratings twice over the same table and read back the result.

    The second write replaces the first, so the table holds exactly one copy
    of the ratings.
    """
    reviews = TableFolder(spark, tables).reviews()
    store = TableStore(spark, scratch_path(spark, "ratings"))
    for _ in range(2):
        store.overwrite(C.project_ratings(reviews), "ratings", RATING_SCHEMA)
    return store.read("ratings", RATING_SCHEMA)


def query_stored_tables(spark: SparkSession, tables: str,
                        sql: str | None = None) -> DataFrame:
    """Ingest into a store, register its tables as views and run SQL over them.

    The default SQL is the per-product review count of the statistics job.
    """
    from recflow.sources.store import query_tables
    t = TableFolder(spark, tables)
    store = TableStore(spark, scratch_path(spark, "sql"))
    ingest_job(t.reviews(), t.products(), store)
    views = {"ratings": store.read("ratings", RATING_SCHEMA),
             "catalog": store.read("catalog", CATALOG_SCHEMA)}
    sql = sql or ("SELECT item_id, count(item_id) AS n_ratings "
                  "FROM ratings GROUP BY item_id")
    return query_tables(spark, views, sql)
