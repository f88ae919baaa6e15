"""Item-to-item similarity over fixed item vectors.

These jobs read the ``embeddings`` table as stand-in item factors:
``vec_id`` plays the role of ``item_idx``.  The same operators run on the
factors that ALS learns (see :mod:`recflow.plans.training`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.operators import catalog as C
from recflow.operators import encoding as E
from recflow.operators import similarity as Sim
from recflow.sources.files import TableFolder

THRESHOLD = 0.4
TOP_K = 20


def similar_items(spark: SparkSession, tables: str) -> DataFrame:
    return Sim.similar_items(TableFolder(spark, tables).vectors(), THRESHOLD)


USABLE_VECTORS_SQL = """
SELECT vec_id AS item_idx, CAST(embedding AS DOUBLE[]) AS f
FROM embeddings
WHERE embedding IS NOT NULL AND len(embedding) > 0
  AND list_bool_and(list_transform(embedding,
        lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
  AND list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)) > 0
  AND NOT isinf(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)))
"""

SIMILAR_ITEMS_SQL = f"""
WITH v AS ({USABLE_VECTORS_SQL}),
s AS (SELECT a.item_idx, b.item_idx AS rec_idx,
             list_dot_product(a.f, b.f)
             / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) AS score
      FROM v a JOIN v b ON a.item_idx <> b.item_idx AND len(a.f) = len(b.f))
SELECT item_idx, rec_idx, score FROM s WHERE score > {THRESHOLD}
"""


def similar_items_top_k(spark: SparkSession, tables: str) -> DataFrame:
    return Sim.similar_items(TableFolder(spark, tables).vectors(), THRESHOLD, top_k=TOP_K)


SIMILAR_ITEMS_TOP_K_SQL = f"""
SELECT item_idx, rank, rec_idx, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_idx
                                    ORDER BY score DESC, rec_idx) AS INTEGER) AS rank
  FROM ({SIMILAR_ITEMS_SQL}))
WHERE rank <= {TOP_K}
"""


def neighbor_lists(spark: SparkSession, tables: str) -> DataFrame:
    return Sim.neighbor_lists(similar_items(spark, tables))


NEIGHBOR_LISTS_SQL = f"""
SELECT item_idx,
       list(struct_pack(rec_idx := rec_idx, score := score) ORDER BY score DESC, rec_idx) AS recs
FROM ({SIMILAR_ITEMS_SQL}) GROUP BY item_idx
"""


def lookup_neighbors(spark: SparkSession, tables: str, item_idx: int = 0) -> DataFrame:
    """One item's list; only this item is compared with the others."""
    wanted = spark.range(item_idx, item_idx + 1).withColumnRenamed("id", "item_idx")
    pairs = Sim.similar_to(TableFolder(spark, tables).vectors(), wanted, THRESHOLD)
    return Sim.lookup_neighbors(Sim.neighbor_lists(pairs), item_idx)


LOOKUP_NEIGHBORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, rec_idx) - 1 AS INTEGER) AS pos,
       rec_idx, score
FROM ({SIMILAR_ITEMS_SQL}) WHERE item_idx = 0
"""


def approx_similar_items(spark: SparkSession, tables: str) -> DataFrame:
    return Sim.approx_similar_items(TableFolder(spark, tables).vectors(), THRESHOLD)


def similar_items_with_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Top-k similar products by id and title, vectors standing in for factors.

    Titles are every distinct non-null title of the product's catalog rows,
    or null when it has none; a pair appears once per title combination.
    """
    t = TableFolder(spark, tables)
    reviews = t.reviews()
    items = E.item_dictionary(reviews)
    catalog = C.ingest_catalog(reviews, t.products())
    titles = (catalog.where(F.col("title").isNotNull())
              .select("item_id", "title").distinct())
    named = items.select("item_id", "item_idx").join(titles, "item_id", "left")
    top = Sim.similar_items(t.vectors(), THRESHOLD, top_k=TOP_K)
    left = named.select(F.col("item_idx").cast("long").alias("item_idx"), "item_id", "title")
    right = named.select(F.col("item_idx").cast("long").alias("rec_idx"),
                         F.col("item_id").alias("rec_item_id"),
                         F.col("title").alias("rec_title"))
    return (top.join(left, "item_idx").join(right, "rec_idx")
            .select("item_id", "title", "rank", "rec_item_id", "rec_title", "score"))


SIMILAR_ITEMS_WITH_TITLES_SQL = f"""
WITH d AS (SELECT asin AS item_id,
                  row_number() OVER (ORDER BY count(*) DESC, asin) - 1 AS item_idx
           FROM product_reviews WHERE asin IS NOT NULL GROUP BY asin),
c AS (SELECT DISTINCT r.category, r.asin AS item_id, m.title
      FROM (SELECT DISTINCT category, asin FROM product_reviews) r
      LEFT JOIN product_meta m ON m.category = r.category AND m.asin = r.asin),
t AS (SELECT DISTINCT item_id, title FROM c WHERE title IS NOT NULL),
n AS (SELECT d.item_id, d.item_idx, t.title FROM d LEFT JOIN t USING (item_id))
SELECT a.item_id, a.title, k.rank, b.item_id AS rec_item_id, b.title AS rec_title, k.score
FROM ({SIMILAR_ITEMS_TOP_K_SQL}) k
JOIN n a ON a.item_idx = k.item_idx JOIN n b ON b.item_idx = k.rec_idx
"""
