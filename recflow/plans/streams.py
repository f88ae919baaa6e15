"""Token and request counting over the line and message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recflow.operators import tokens as Tk
from recflow.session import scratch_path
from recflow.sources.files import TableFolder
from recflow.sources.store import TableStore
from recflow.streaming import jobs as J
from recflow.streaming.sources import read_line_stream, read_message_stream, table_source

ONCE = {"availableNow": True}


def tokenize_lines(spark: SparkSession, tables: str) -> DataFrame:
    return Tk.tokenize_lines(TableFolder(spark, tables).token_lines(), ",",
                             keep=["received_at"])


# DuckDB's string_split keeps trailing empty tokens; they are removed by
# splitting the line with its trailing delimiters stripped.
TOKENIZE_LINES_SQL = """
SELECT received_at, value AS line, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT received_at, value,
             CASE WHEN value = '' THEN [''::VARCHAR]
                  WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ','), ',') END AS tokens
      FROM token_lines) t,
     unnest(tokens) WITH ORDINALITY AS u(token, pos)
"""


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_line_stream(spark, table_source(tables, "token_lines"))


def running_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run the cumulative token count over the line stream; return the totals."""
    root = scratch_path(spark, "running-tokens")
    store = TableStore(spark, root + "/store")
    query = J.start_running_token_counts(_lines(spark, tables), store, root + "/checkpoint",
                                         trigger=ONCE)
    query.awaitTermination()
    return J.read_running_counts(store)


RUNNING_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n FROM ({TOKENIZE_LINES_SQL}) GROUP BY token
"""


def windowed_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts per 10-second window of arrival time."""
    root = scratch_path(spark, "window-tokens")
    store = TableStore(spark, root + "/store")
    query = J.start_windowed_counts(_lines(spark, tables), store, root + "/checkpoint",
                                    "received_at", "10 seconds", "window_counts", ",",
                                    trigger=ONCE)
    query.awaitTermination()
    return J.read_windowed_counts(store, "window_counts")


WINDOWED_TOKEN_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start, token, count(*) AS n
FROM ({TOKENIZE_LINES_SQL}) GROUP BY 1, 2
"""


def request_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Space-separated tokens of request values per 5-second window."""
    root = scratch_path(spark, "request-tokens")
    store = TableStore(spark, root + "/store")
    messages = read_message_stream(spark, table_source(tables, "rec_requests"))
    query = J.start_windowed_counts(messages, store, root + "/checkpoint", "timestamp",
                                    "5 seconds", "window_counts", " ", trigger=ONCE)
    query.awaitTermination()
    return J.read_windowed_counts(store, "window_counts")


REQUEST_TOKEN_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, "timestamp") AS window_start, token, count(*) AS n
FROM (SELECT "timestamp",
             CASE WHEN value = '' THEN [''::VARCHAR]
                  WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
      FROM rec_requests WHERE value IS NOT NULL) t,
     unnest(tokens) AS u(token)
GROUP BY 1, 2
"""


def running_item_request_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running count and latest time of parsed requests per item index."""
    root = scratch_path(spark, "item-requests")
    store = TableStore(spark, root + "/store")
    messages = read_message_stream(spark, table_source(tables, "rec_requests"))
    query = J.start_item_request_counts(messages, store, root + "/checkpoint", trigger=ONCE)
    query.awaitTermination()
    return J.read_item_request_counts(store)


def _item_request_counts_sql() -> str:
    from recflow.plans.serving import PARSE_REQUESTS_SQL
    return f"""
SELECT item_idx, count(*) AS n, max("timestamp") AS last_ts
FROM ({PARSE_REQUESTS_SQL}) GROUP BY item_idx
"""


RUNNING_ITEM_REQUEST_COUNTS_SQL = _item_request_counts_sql()
