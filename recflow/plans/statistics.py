"""Statistics: review counts, mean ratings, rankings and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recflow.operators import catalog as C
from recflow.operators import stats as St
from recflow.operators.ranking import global_positions
from recflow.sources.files import TableFolder
from recflow.sources.schemas import RATING_SCHEMA
from recflow.sources.store import TableStore
from recflow.session import scratch_path


def statistics_job(store: TableStore) -> DataFrame:
    """From the stored ``ratings``, store ``item_popularity`` (unsorted) and
    ``item_mean_rating`` (in rank order); return both with the rank."""
    ratings = store.read("ratings", RATING_SCHEMA)
    stats = St.item_statistics(ratings)
    ranked = global_positions(stats, St.rated_order(), "rank", start=1)
    store.overwrite(stats.select("item_id", "n_ratings"), "item_popularity")
    store.overwrite(ranked.orderBy("rank").select("item_id", "mean_rating"),
                    "item_mean_rating")
    return ranked.select("item_id", "n_ratings", "mean_rating", "rank")


def _ratings(spark: SparkSession, tables: str) -> DataFrame:
    return C.project_ratings(TableFolder(spark, tables).reviews())


def item_popularity(spark: SparkSession, tables: str) -> DataFrame:
    return St.item_popularity(_ratings(spark, tables))


ITEM_POPULARITY_SQL = """
SELECT asin AS item_id, count(asin) AS n_ratings FROM product_reviews GROUP BY asin
"""


def item_mean_rating(spark: SparkSession, tables: str) -> DataFrame:
    return St.item_mean_rating(_ratings(spark, tables))


ITEM_MEAN_RATING_SQL = """
SELECT asin AS item_id, avg(overall) AS mean_rating FROM product_reviews GROUP BY asin
"""


def top_rated_items(spark: SparkSession, tables: str) -> DataFrame:
    return St.top_rated_items(St.item_mean_rating(_ratings(spark, tables)))


TOP_RATED_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC NULLS LAST,
                                        item_id ASC NULLS LAST) AS INTEGER) AS rank,
       item_id, mean_rating
FROM ({ITEM_MEAN_RATING_SQL})
"""


def top_n_rated_items(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    return St.top_rated_items(St.item_mean_rating(_ratings(spark, tables)), limit=n)


TOP_N_RATED_ITEMS_SQL = f"SELECT * FROM ({TOP_RATED_ITEMS_SQL}) WHERE rank <= 20"


def most_popular_items(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    return St.most_popular_items(St.item_popularity(_ratings(spark, tables)), n)


MOST_POPULAR_ITEMS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, asin) AS INTEGER) AS rank,
         asin AS item_id, count(*) AS n_ratings
  FROM product_reviews WHERE asin IS NOT NULL GROUP BY asin)
WHERE rank <= 20
"""


def refresh_item_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Store ratings, then run the statistics job over the stored table."""
    store = TableStore(spark, scratch_path(spark, "stats"))
    store.overwrite(_ratings(spark, tables), "ratings", RATING_SCHEMA)
    return statistics_job(store)


REFRESH_ITEM_STATISTICS_SQL = """
SELECT item_id, n_ratings, mean_rating,
       CAST(row_number() OVER (ORDER BY mean_rating DESC NULLS LAST,
                                        item_id ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT asin AS item_id, count(asin) AS n_ratings, avg(overall) AS mean_rating
      FROM product_reviews GROUP BY asin)
"""


def item_statistics_by_category(spark: SparkSession, tables: str) -> DataFrame:
    return St.statistics_by_category(TableFolder(spark, tables).reviews())


ITEM_STATISTICS_BY_CATEGORY_SQL = """
SELECT category, asin AS item_id, count(*) AS n_ratings, avg(overall) AS mean_rating
FROM product_reviews WHERE asin IS NOT NULL GROUP BY category, asin
"""


def top_rated_items_by_category(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    stats = St.statistics_by_category(TableFolder(spark, tables).reviews())
    return St.top_rated_by_category(stats, n)


TOP_RATED_ITEMS_BY_CATEGORY_SQL = f"""
SELECT category, rank, item_id, mean_rating, n_ratings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
             ORDER BY mean_rating DESC, n_ratings DESC, item_id) AS INTEGER) AS rank
  FROM ({ITEM_STATISTICS_BY_CATEGORY_SQL}) WHERE mean_rating IS NOT NULL)
WHERE rank <= 10
"""


def popular_items_with_titles(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    t = TableFolder(spark, tables)
    top = St.most_popular_items(St.item_popularity(C.project_ratings(t.reviews())), n)
    return St.popular_with_titles(top, t.products())


POPULAR_ITEMS_WITH_TITLES_SQL = f"""
SELECT p.rank, p.item_id, p.n_ratings, m.category, m.title
FROM ({MOST_POPULAR_ITEMS_SQL}) p
LEFT JOIN (SELECT DISTINCT asin, category, title FROM product_meta) m ON m.asin = p.item_id
"""


def monthly_item_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return St.monthly_statistics(TableFolder(spark, tables).reviews())


MONTHLY_ITEM_STATISTICS_SQL = """
SELECT asin AS item_id,
       CAST(date_trunc('month', CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS n_ratings, avg(overall) AS mean_rating
FROM product_reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
GROUP BY 1, 2
"""


def repeated_ratings_report(spark: SparkSession, tables: str) -> DataFrame:
    return St.repeated_ratings(_ratings(spark, tables))


REPEATED_RATINGS_REPORT_SQL = """
SELECT reviewerID AS user_id, asin AS item_id, count(*) AS n_rows,
       count(DISTINCT overall) AS n_distinct_ratings,
       min(overall) AS min_rating, max(overall) AS max_rating
FROM product_reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
GROUP BY reviewerID, asin HAVING count(*) >= 2
"""


def catalog_with_statistics(spark: SparkSession, tables: str) -> DataFrame:
    t = TableFolder(spark, tables)
    reviews = t.reviews()
    catalog = C.ingest_catalog(reviews, t.products())
    return St.catalog_with_statistics(catalog, St.item_statistics(C.project_ratings(reviews)))


CATALOG_WITH_STATISTICS_SQL = """
SELECT c.category, c.item_id, c.title, coalesce(s.n_ratings, 0) AS n_ratings, s.mean_rating
FROM (SELECT DISTINCT r.category, r.asin AS item_id, m.image, m.title, m.description
      FROM (SELECT DISTINCT category, asin FROM product_reviews) r
      LEFT JOIN product_meta m ON m.category = r.category AND m.asin = r.asin) c
LEFT JOIN (SELECT asin, count(asin) AS n_ratings, avg(overall) AS mean_rating
           FROM product_reviews WHERE asin IS NOT NULL GROUP BY asin) s ON s.asin = c.item_id
"""


def rating_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Star breakdown per product, as shown beside a product's mean rating."""
    return St.rating_distribution(TableFolder(spark, tables).reviews())


RATING_DISTRIBUTION_SQL = """
SELECT asin AS item_id, overall AS stars, count(*) AS n FROM product_reviews
WHERE asin IS NOT NULL AND overall IS NOT NULL GROUP BY asin, overall
"""


def reviewer_activity(spark: SparkSession, tables: str) -> DataFrame:
    """How much each reviewer writes, over how many products and how long."""
    return St.reviewer_activity(TableFolder(spark, tables).reviews())


REVIEWER_ACTIVITY_SQL = """
SELECT reviewerID AS user_id, count(*) AS n_reviews, count(DISTINCT asin) AS n_items,
       avg(overall) AS mean_rating,
       min(CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS first_day,
       max(CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS last_day
FROM product_reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""


def verified_rating_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Whether verified purchases rate differently, per category."""
    return St.verified_rating_gap(TableFolder(spark, tables).reviews())


VERIFIED_RATING_GAP_SQL = """
SELECT category,
       count(*) FILTER (WHERE verified) AS n_verified,
       count(*) FILTER (WHERE verified IS NOT TRUE) AS n_other,
       avg(overall) FILTER (WHERE verified) AS mean_verified,
       avg(overall) FILTER (WHERE verified IS NOT TRUE) AS mean_other
FROM product_reviews GROUP BY category
"""


def category_monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Whether a category's ratings drift: reviews and mean rating per month."""
    return St.category_monthly_trend(TableFolder(spark, tables).reviews())


CATEGORY_MONTHLY_TREND_SQL = """
SELECT category,
       CAST(date_trunc('month', CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS n_reviews, avg(overall) AS mean_rating
FROM product_reviews WHERE unixReviewTime IS NOT NULL GROUP BY 1, 2
"""
