"""Products that the same people review, counted without a model.

Every two products of a reviewer are a pair, and there are far more pairs than
reviews.  So pairs never travel: products are dealt into blocks, each reviewer's
products of two blocks meet as lists, and their pairs are made and counted where
the lists arrive.  More pairs mean more blocks, so no task counts very many.

A product is in very many lists, so these hold its place in its block, a small
number.  The ids of both blocks come once to where their pairs are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1_000_000  # about as many pairs are counted together, and at most as many items share a block


def co_reviewed(reviewed: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every two items with a common user, in both directions.

    ``reviewed`` has ``user_idx`` and ``item_idx``, ids of any type; repeats count
    once.  Returns ``item_idx``, ``rec_idx``, ``n_common`` (users of both) and
    ``score``, ``n_common`` divided by the root of the product of both items' users.
    """
    pairs = reviewed.select("user_idx", "item_idx").distinct().checkpoint()
    size = F.count(F.lit(1)).cast("double")
    total = pairs.groupBy("user_idx").agg((size * (size - 1) / 2).alias("n")).agg(F.sum("n")).first()[0] or 0
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    users = pairs.groupBy("item_idx").agg(F.count(F.lit(1)).alias("n_users")).checkpoint()
    blocks = math.ceil(max(math.sqrt(2 * max(total / chunk, cores)), users.count() / chunk))
    block = F.pmod(F.xxhash64("item_idx"), F.lit(blocks)).cast("int").alias("block")
    named = users.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("item_idx", "n_users"))).alias("items")).checkpoint()
    places = named.select("block", F.posexplode("items").alias("place", "item")).select("block", "place", "item.item_idx")
    parts = (pairs.join(places, "item_idx").repartition("user_idx")
             .groupBy("user_idx", "block").agg(F.collect_list("place").alias("places"))
             .groupBy("user_idx").agg(F.collect_list(F.struct("block", "places")).alias("parts")))
    met = (parts.select("parts", F.explode("parts").alias("left")).select("left", F.explode("parts").alias("right"))
           .where("left.block < right.block or left.block = right.block and size(left.places) > 1")
           .select(F.col("left.block").alias("lo"), F.col("right.block").alias("hi"),
                   F.col("left.places").alias("lefts"), F.col("right.places").alias("rights"))
           .repartition(blocks * (blocks + 1) // 2, "lo", "hi"))
    counts = (met.select("lo", "hi", "rights", F.explode("lefts").alias("a"))
              .select("lo", "hi", "a", F.explode("rights").alias("b")).where("lo < hi or a < b")
              .groupBy("lo", "hi", "a", "b").agg(F.count(F.lit(1)).alias("n_common")))
    lefts = named.select(F.col("block").alias("lo"), F.explode(F.sequence("block", F.lit(blocks - 1))).alias("hi"), "items")
    rights = named.select(F.explode(F.sequence(F.lit(0), "block")).alias("lo"), F.col("block").alias("hi"), "items")
    both = (counts.join(lefts.hint("shuffle_hash"), ["lo", "hi"])
            .select("lo", "hi", F.col("items")[F.col("a")].alias("a"), "b", "n_common")
            .join(rights.hint("shuffle_hash"), ["lo", "hi"])
            .select("a", F.col("items")[F.col("b")].alias("b"), "n_common"))
    score = F.col("n_common") / F.sqrt(F.col("a.n_users").cast("double") * F.col("b.n_users"))
    directions = F.array(F.struct(F.col("a.item_idx").alias("item_idx"), F.col("b.item_idx").alias("rec_idx")),
                         F.struct(F.col("b.item_idx").alias("item_idx"), F.col("a.item_idx").alias("rec_idx")))
    return (both.select(F.explode(directions).alias("pair"), "n_common", score.alias("score"))
            .select("pair.*", "n_common", "score"))
