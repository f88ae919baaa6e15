"""What the shop knows about a person: a profile from reviews, visits from requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.operators.joins import skew_join

DAY = 86_400_000_000  # microseconds
LINKS = ("also_buy", "also_view")


def reviewer_profiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per reviewer: the latest ``name`` and the products linked to those reviewed.

    ``reviews`` has ``user_id``, ``item_id``, ``name`` and ``time``; of names with the latest time the
    smallest counts, and a row without a time is older than any other.  ``products`` has ``item_id`` and the
    lists :data:`LINKS`, whose ids come back sorted, without repeats and without the reviewer's own products.
    """
    latest = F.struct(F.col("time").isNull(), -F.col("time"), "name")
    names = (reviews.where("user_id is not null").groupBy("user_id")
             .agg(F.min(F.when(F.col("name").isNotNull(), latest)).alias("latest"))
             .select("user_id", "latest.name"))
    own = reviews.select("user_id", "item_id").dropna().distinct().checkpoint()

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda item: F.struct(F.lit(kind).alias("kind"), item.alias("linked")))

    links = (products.select("item_id", F.explode(F.array(*map(tagged, LINKS))).alias("links"))
             .select("item_id", F.inline("links"))
             .dropna().distinct())
    found = (skew_join(own, links, ["item_id"]).select("user_id", "kind", "linked").distinct()
             .join(own.withColumnRenamed("item_id", "linked"), ["user_id", "linked"], "left_anti"))

    def ids(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("linked")))).alias(kind)

    none = F.array().cast("array<string>")
    return (names.join(found.groupBy("user_id").agg(*map(ids, LINKS)), "user_id", "left")
            .select("user_id", "name", *[F.coalesce(kind, none).alias(kind) for kind in LINKS]))


def request_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: requests that follow one another in less than ``gap_minutes``.

    ``requests`` has ``user_id``, ``timestamp``, ``partition``, ``offset`` and ``item_idx``.  Returns
    ``user_id``, ``session_start``, ``session_end``, ``n_requests`` and ``items`` in order of time.

    Requests are first joined within each day of a user, so that someone with very many is spread over
    tasks; only the stretches found there are then put in line.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("timestamp")
    day = Window.partitionBy("user_id", "day").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(day) >= gap, F.lit(True))
    stretches = (requests.where("user_id is not null").withColumn("at", at).withColumn("day", F.floor(F.col("at") / DAY))
                 .withColumn("opens", opens.cast("int")).withColumn("stretch", F.sum("opens").over(day))
                 .groupBy("user_id", "day", "stretch")
                 .agg(F.min("at").alias("first"), F.max("at").alias("last"),
                      F.collect_list(F.struct("timestamp", "partition", "offset", "item_idx")).alias("visits")))
    line = Window.partitionBy("user_id").orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(line) >= gap, F.lit(True))
    return (stretches.withColumn("starts", starts)
            .withColumn("session", F.last(F.when(F.col("starts"), F.col("first")), ignorenulls=True).over(line))
            .groupBy("user_id", "session").agg(F.array_sort(F.flatten(F.collect_list("visits"))).alias("visits"))
            .select("user_id", F.col("visits")[0]["timestamp"].alias("session_start"),
                    F.element_at("visits", -1)["timestamp"].alias("session_end"),
                    F.size("visits").cast("long").alias("n_requests"),
                    F.transform("visits", lambda v: v["item_idx"]).alias("items")))
