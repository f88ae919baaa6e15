"""Per-product statistics, rankings and rating reports.

All aggregations are plain ``groupBy`` with partial (map-side) aggregation,
so a product holding a large share of reviews is combined on the map side
before the shuffle.  Top-n results use ``orderBy().limit()`` (a bounded
``TakeOrderedAndProject``) or a per-group ``row_number`` filter, which Spark
turns into a ``WindowGroupLimit`` applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recflow.operators.ranking import global_positions


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Review rows per item over all history (the null group counts 0)."""
    return ratings.groupBy("item_id").agg(F.count("item_id").alias("n_ratings"))


def item_mean_rating(ratings: DataFrame) -> DataFrame:
    """Plain mean of the non-null ratings per item; no minimum support."""
    return ratings.groupBy("item_id").agg(F.avg("rating").alias("mean_rating"))


def item_statistics(ratings: DataFrame) -> DataFrame:
    """Count and mean per item in one aggregation."""
    return ratings.groupBy("item_id").agg(F.count("item_id").alias("n_ratings"),
                                          F.avg("rating").alias("mean_rating"))


def rated_order() -> list:
    """Mean rating descending (nulls last), then id ascending (null last)."""
    return [F.col("mean_rating").desc_nulls_last(), F.col("item_id").asc_nulls_last()]


def top_rated_items(means: DataFrame, limit: int | None = None) -> DataFrame:
    """Items by mean rating, best first, with a 1-based ``rank``.

    Ties go to the smaller id (code-point order), a null id last among
    equals.  Without ``limit`` every item is ranked with a distributed sort;
    with one, only the top rows are kept (bounded top-k).
    """
    if limit is not None:
        top = means.orderBy(*rated_order()).limit(limit)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*rated_order())))
        return ranked.select(F.col("rank").cast("int"), "item_id", "mean_rating")
    ranked = global_positions(means, rated_order(), "rank", start=1)
    return ranked.select("rank", "item_id", "mean_rating")


def most_popular_items(popularity: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most reviewed items (non-null ids), ranked 1..limit."""
    order = [F.col("n_ratings").desc(), F.col("item_id").asc()]
    top = popularity.where(F.col("item_id").isNotNull()).orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "item_id", "n_ratings")


def statistics_by_category(reviews: DataFrame) -> DataFrame:
    """Count and mean rating per (category, product)."""
    return (reviews.where(F.col("asin").isNotNull())
            .groupBy("category", F.col("asin").alias("item_id"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("overall").alias("mean_rating")))


def top_rated_by_category(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Per category, the ``limit`` best items by mean, then count, then id."""
    w = Window.partitionBy("category").orderBy(F.col("mean_rating").desc(),
                                               F.col("n_ratings").desc(),
                                               F.col("item_id").asc())
    return (stats.where(F.col("mean_rating").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= limit)
            .select("category", F.col("rank").cast("int"), "item_id",
                    "mean_rating", "n_ratings"))


def monthly_statistics(reviews: DataFrame) -> DataFrame:
    """Count and mean per product per UTC calendar month of the review."""
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    return (reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
            .groupBy(F.col("asin").alias("item_id"), F.trunc(day, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("overall").alias("mean_rating")))


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs rated more than once, with their rating spread."""
    return (ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            .groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("rating").alias("n_distinct_ratings"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"))
            .where(F.col("n_rows") >= 2))


def catalog_with_statistics(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Every catalog row with its product's review count and mean rating."""
    joined = catalog.select("category", "item_id", "title").join(
        stats.where(F.col("item_id").isNotNull()), "item_id", "left")
    return joined.select("category", "item_id", "title",
                         F.coalesce("n_ratings", F.lit(0).cast("long")).alias("n_ratings"),
                         "mean_rating")


def popular_with_titles(top: DataFrame, products: DataFrame) -> DataFrame:
    """Top items paired with every distinct (category, title) of their metadata.

    ``top`` is a bounded top-n table, so it is broadcast to filter the
    metadata before the distinct.
    """
    meta = (products.select(F.col("asin").alias("item_id"), "category", "title")
            .join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
            .distinct())
    return (F.broadcast(top).join(meta, "item_id", "left")
            .select("rank", "item_id", "n_ratings", "category", "title"))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Per product and star value, the number of reviews giving it."""
    return (reviews.where(F.col("asin").isNotNull() & F.col("overall").isNotNull())
            .groupBy(F.col("asin").alias("item_id"), F.col("overall").alias("stars"))
            .agg(F.count(F.lit(1)).alias("n")))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first and last day."""
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    return (reviews.where(F.col("reviewerID").isNotNull())
            .groupBy(F.col("reviewerID").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_distinct("asin").alias("n_items"),
                 F.avg("overall").alias("mean_rating"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day")))


def verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Per category: mean rating of verified and of other purchases."""
    verified = F.col("verified") == F.lit(True)
    return reviews.groupBy("category").agg(
        F.count(F.when(verified, 1)).alias("n_verified"),
        F.count(F.when(~verified | F.col("verified").isNull(), 1)).alias("n_other"),
        F.avg(F.when(verified, F.col("overall"))).alias("mean_verified"),
        F.avg(F.when(~verified | F.col("verified").isNull(), F.col("overall")))
        .alias("mean_other"))


def category_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Reviews and mean rating per category per UTC calendar month."""
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    return (reviews.where(F.col("unixReviewTime").isNotNull())
            .groupBy("category", F.trunc(day, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("mean_rating")))
