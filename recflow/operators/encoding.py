"""Dense integer ids for users and products, and the indexed tables.

A dictionary maps each distinct string id to its 0-based position when ids
are ordered by row count (descending) and then by id (code-point order).
This is what ``StringIndexer`` with ``frequencyDesc`` does, but built as a
distributed table: ``StringIndexer`` brings every label to the driver, which
does not hold at hundreds of millions of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.operators.joins import hot_keys_from_counts, skew_join
from recflow.operators.ranking import global_positions


def id_dictionary(df: DataFrame, id_col: str, out_id: str, out_idx: str) -> DataFrame:
    """``(out_id, out_idx, n_ratings)``: dense ids, most frequent first."""
    counts = (df.where(F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias(out_id))
              .agg(F.count(F.lit(1)).alias("n_ratings")))
    order = [F.col("n_ratings").desc(), F.col(out_id).asc()]
    ranked = global_positions(counts, order, out_idx, start=0)
    return ranked.select(out_id, out_idx, "n_ratings")


def item_dictionary(reviews: DataFrame) -> DataFrame:
    return id_dictionary(reviews, "asin", "item_id", "item_idx")


def user_dictionary(reviews: DataFrame) -> DataFrame:
    return id_dictionary(reviews, "reviewerID", "user_id", "user_idx")


def index_ratings(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Every rating with both ids present, plus ``user_idx`` and ``item_idx``.

    Rows with a null id cannot be indexed and are left out (see
    :func:`invalid_training_rows` for the quarantine).  The item join is
    salted: a product holding a third of all ratings is spread over many
    tasks instead of one; the dictionaries' own counts name the hot ids.
    """
    rows = ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    with_item = skew_join(rows, items.select("item_id", "item_idx"), ["item_id"], "inner",
                          hot=hot_keys_from_counts(items, ["item_id"], "n_ratings"))
    with_user = skew_join(with_item, users.select("user_id", "user_idx"), ["user_id"], "inner",
                          hot=hot_keys_from_counts(users, ["user_id"], "n_ratings"))
    return with_user.select("user_id", "item_id", "rating", "user_idx", "item_idx")


def rating_triples(indexed: DataFrame) -> DataFrame:
    """Training rows ``(user_idx, item_idx, rating)``; repeated pairs stay."""
    return (indexed.where(F.col("rating").isNotNull())
            .select("user_idx", "item_idx", F.col("rating").cast("double")))


def index_catalog(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """The catalog plus ``item_idx``; null for products nobody rated."""
    return catalog.join(items.select("item_id", "item_idx"), "item_id", "left") \
        .select(*catalog.columns, "item_idx")


def invalid_training_rows(reviews: DataFrame) -> DataFrame:
    """Review rows that cannot become training ratings, with the reason.

    ``reason`` names the failing fields in the order reviewerID, asin,
    overall, joined by commas; a NaN rating counts as missing.
    """
    bad_user = F.col("reviewerID").isNull()
    bad_item = F.col("asin").isNull()
    bad_rating = F.col("overall").isNull() | F.isnan(F.col("overall"))
    reason = F.concat_ws(",", F.when(bad_user, F.lit("reviewerID")),
                         F.when(bad_item, F.lit("asin")),
                         F.when(bad_rating, F.lit("overall")))
    return (reviews.where(bad_user | bad_item | bad_rating)
            .select("category", "reviewerID", "asin", "overall", "unixReviewTime",
                    reason.alias("reason")))


def training_rows(reviews: DataFrame) -> DataFrame:
    """Ratings usable for training: all three fields present and not NaN."""
    return (reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()
                          & F.col("overall").isNotNull() & ~F.isnan(F.col("overall")))
            .select(F.col("reviewerID").alias("user_id"), F.col("asin").alias("item_id"),
                    F.col("overall").alias("rating")))


def matrix_counts(reviews: DataFrame) -> DataFrame:
    """Size of the rating matrix training sees: ratings, users, items, pairs."""
    rows = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()
                         & F.col("overall").isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("n_ratings"),
                    F.count_distinct("reviewerID").alias("n_users"),
                    F.count_distinct("asin").alias("n_items"),
                    F.count_distinct("reviewerID", "asin").alias("n_pairs"))
