"""Jobs that describe people: what they review, and what they look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.operators import reviewers as R
from recflow.plans.serving import PARSE_REQUESTS_SQL
from recflow.session import scratch_path
from recflow.sources.files import TableFolder
from recflow.sources.store import TableStore
from recflow.streaming import jobs as J
from recflow.streaming.sources import read_message_stream, table_source


def reviewer_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Each reviewer's name and the products that others bought or viewed with those they reviewed."""
    t = TableFolder(spark, tables)
    return R.reviewer_profiles(
        t.reviews().select(F.col("reviewerID").alias("user_id"), F.col("asin").alias("item_id"),
                           F.col("reviewerName").alias("name"), F.col("unixReviewTime").alias("time")),
        t.products().select(F.col("asin").alias("item_id"), *R.LINKS))


REVIEWER_PROFILES_SQL = """
WITH r AS (SELECT reviewerID AS u, asin AS i, reviewerName AS name, unixReviewTime AS t FROM product_reviews
           WHERE reviewerID IS NOT NULL),
own AS (SELECT DISTINCT u, i FROM r WHERE i IS NOT NULL),
links AS (SELECT asin AS i, 'buy' AS kind, unnest(also_buy) AS linked FROM product_meta
          UNION SELECT asin, 'view', unnest(also_view) FROM product_meta),
found AS (SELECT DISTINCT u, kind, linked FROM own JOIN links USING (i)
          WHERE linked IS NOT NULL AND NOT EXISTS (FROM own o WHERE o.u = own.u AND o.i = linked)),
named AS (SELECT u, name FROM r WHERE name IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY u ORDER BY t DESC NULLS LAST, name) = 1)
SELECT u AS user_id, any_value(name) AS name,
       coalesce(list(linked ORDER BY linked) FILTER (kind = 'buy'), []) AS also_buy,
       coalesce(list(linked ORDER BY linked) FILTER (kind = 'view'), []) AS also_view
FROM (SELECT DISTINCT u FROM r) LEFT JOIN named USING (u) LEFT JOIN found USING (u) GROUP BY u
"""


def request_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Follow the request stream and return the visits that it is made of."""
    root = scratch_path(spark, "visits")
    store = TableStore(spark, root + "/store")
    messages = read_message_stream(spark, table_source(tables, "rec_requests"))
    J.start_visit_log(messages, store, root + "/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return J.read_sessions(store)


REQUEST_SESSIONS_SQL = f"""
WITH p AS (SELECT key AS u, p.* FROM ({PARSE_REQUESTS_SQL}) p
           JOIN (SELECT DISTINCT "partition", "offset", key FROM rec_requests) k USING ("partition", "offset")
           WHERE key IS NOT NULL),
s AS (SELECT *, coalesce("timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE, true) AS opens
      FROM p WINDOW w AS (PARTITION BY u ORDER BY "timestamp")),
n AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY u ORDER BY "timestamp") AS session FROM s)
SELECT u AS user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS n_requests,
       list(item_idx ORDER BY "timestamp", "partition", "offset") AS items
FROM n GROUP BY u, session
"""
