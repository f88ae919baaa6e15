"""Ratings and catalog: projection, per-category join, cleaning, reports.

The exports arrive per shop category.  Instead of one plan per category, the
operators join on ``(category, item_id)`` in a single plan, so one shuffle
serves all categories and a large category cannot serialise the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.operators.joins import skew_join

CATALOG_COLUMNS = ["category", "item_id", "image", "title", "description"]
META_COLUMNS = ["category", "asin", "image", "title", "description"]


def project_ratings(reviews: DataFrame) -> DataFrame:
    """Review records as rating rows; nothing is filtered."""
    return reviews.select(F.col("reviewerID").alias("user_id"),
                          F.col("asin").alias("item_id"),
                          F.col("overall").cast("double").alias("rating"))


def tag_category(df: DataFrame, label: str) -> DataFrame:
    """Tag every row of one export with its category label."""
    return df.withColumn("category", F.lit(label))


def union_all(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name (per-category ratings or catalogs)."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def distinct_ids(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values (or value combinations) of ``cols``, null included."""
    return df.select(*cols).distinct()


def reviewed_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, distinct reviewed ids left-joined to their metadata rows.

    A reviewed id without metadata stays with null metadata; an id with k
    metadata rows in the category gives k rows.  A null id matches nothing.
    The distinct ids are computed first (map-side combined), so a product
    with a huge share of reviews reaches the join as a single row.
    """
    ids = reviews.select("category", F.col("asin").alias("item_id")).distinct()
    meta = products.select("category", F.col("asin").alias("item_id"),
                           "image", "title", "description")
    return ids.join(meta, ["category", "item_id"], "left").select(*CATALOG_COLUMNS)


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """Drop whole-row duplicates; conflicting rows for one product both stay."""
    return catalog.distinct()


def ingest_catalog(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The catalog of reviewed products per category, duplicates removed."""
    return dedupe_catalog(reviewed_products(reviews, products))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Rows with no null (or NaN) in any column and a non-empty title.

    Empty arrays and titles of spaces only stay.
    """
    return catalog.na.drop(how="any").where(F.col("title") != "")


def clean_ratings(ratings: DataFrame, catalog: DataFrame, fan_out: bool = False) -> DataFrame:
    """Complete ratings of products present in the (cleaned) catalog.

    By default each rating appears once.  ``fan_out=True`` repeats a rating
    once per matching catalog row, as a left join followed by a null drop
    does.  Hot products are salted so no single task receives all of their
    ratings.
    """
    complete = ratings
    for column in ratings.columns:  # null only: na.drop would also drop NaN
        complete = complete.where(F.col(column).isNotNull())
    if fan_out:
        keys = catalog.select("item_id")
        return skew_join(complete, keys, ["item_id"], "inner") \
            .select("user_id", "item_id", "rating")
    keys = catalog.select("item_id").distinct()
    return skew_join(complete, keys, ["item_id"], "left_semi") \
        .select("user_id", "item_id", "rating")


def missing_metadata(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed ids with no metadata row in their category, with review counts."""
    counts = (reviews.where(F.col("asin").isNotNull())
              .groupBy("category", F.col("asin").alias("item_id"))
              .agg(F.count(F.lit(1)).alias("n_reviews")))
    meta = products.select("category", F.col("asin").alias("item_id")).distinct()
    return counts.join(meta, ["category", "item_id"], "left_anti")


def conflicting_rows(products: DataFrame) -> DataFrame:
    """Products with two or more distinct metadata rows within one category.

    ``titles`` lists the distinct titles, ascending by code point with a null
    title (if any) first.
    """
    rows = products.select(*META_COLUMNS).distinct()
    grouped = rows.groupBy("category", "asin").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sort_array(F.collect_set("title")).alias("_titles"),
        F.max(F.col("title").isNull().cast("int")).alias("_has_null"))
    titles = F.when(F.col("_has_null") == 1,
                    F.concat(F.array(F.lit(None).cast("string")), F.col("_titles"))) \
        .otherwise(F.col("_titles"))
    return (grouped.where(F.col("n_variants") >= 2)
            .select("category", "asin", "n_variants", titles.alias("titles")))


def unreviewed_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(category, asin) of metadata never reviewed in that category."""
    meta = products.select("category", "asin").distinct()
    seen = reviews.select("category", "asin").where(F.col("asin").isNotNull()).distinct()
    return meta.join(seen, ["category", "asin"], "left_anti")


def category_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: reviews, reviewers, products, mean rating, metadata coverage."""
    rev = reviews.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("reviewerID").alias("n_reviewers"),
        F.count_distinct("asin").alias("n_items"),
        F.avg("overall").alias("mean_rating"))
    meta_rows = products.groupBy("category").agg(F.count(F.lit(1)).alias("n_meta_rows"))
    reviewed = reviews.where(F.col("asin").isNotNull()).select("category", "asin").distinct()
    with_meta = (reviewed.join(products.select("category", "asin").distinct(),
                               ["category", "asin"], "left_semi")
                 .groupBy("category").agg(F.count(F.lit(1)).alias("n_items_with_meta")))
    out = rev.join(meta_rows, "category", "full").join(with_meta, "category", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "category",
        F.coalesce("n_reviews", zero).alias("n_reviews"),
        F.coalesce("n_reviewers", zero).alias("n_reviewers"),
        F.coalesce("n_items", zero).alias("n_items"),
        "mean_rating",
        F.coalesce("n_meta_rows", zero).alias("n_meta_rows"),
        F.coalesce("n_items_with_meta", zero).alias("n_items_with_meta"))


def export_rows(reviews: DataFrame, products: DataFrame, category: str) -> DataFrame:
    """One category's reviewed ids joined to every metadata row, no dedupe.

    Output columns are the asin and every metadata column but the category.
    """
    ids = reviews.where(F.col("category") == category).select("asin").distinct()
    meta = products.where(F.col("category") == category).drop("category")
    cols = [c for c in products.columns if c not in ("category", "asin")]
    return ids.join(meta, "asin", "left").select("asin", *cols)
