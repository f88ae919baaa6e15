"""Declared schemas of every input and stored table.

Inputs are always read with these schemas, never inferred: inference costs a
full extra pass over the data and can change types from file to file.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_ARR = T.ArrayType(T.StringType())

# A review record as exported per shop category.
REVIEW_SCHEMA = T.StructType([
    T.StructField("category", _S),
    T.StructField("reviewerID", _S),
    T.StructField("asin", _S),
    T.StructField("overall", T.DoubleType()),
    T.StructField("vote", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("reviewTime", _S),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("style", T.MapType(_S, _S)),
    T.StructField("reviewerName", _S),
    T.StructField("reviewText", _S),
    T.StructField("summary", _S),
    T.StructField("imageUrl", _S),
])

# A product metadata record.
PRODUCT_SCHEMA = T.StructType([
    T.StructField("category", _S),
    T.StructField("asin", _S),
    T.StructField("title", _S),
    T.StructField("brand", _S),
    T.StructField("price", _S),
    T.StructField("image", _ARR),
    T.StructField("description", _ARR),
    T.StructField("feature", _ARR),
    T.StructField("also_buy", _ARR),
    T.StructField("also_view", _ARR),
    T.StructField("salesRank", _S),
    T.StructField("categories", _ARR),
])

# A recommendation request message (a message-log record).
REQUEST_SCHEMA = T.StructType([
    T.StructField("topic", _S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", _S),
    T.StructField("value", _S),
])

# A line of delimited tokens as received from a socket.
LINE_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", _S),
])

# Fixed-width item vectors (stand-in factors).
VECTOR_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

RATING_SCHEMA = T.StructType([
    T.StructField("user_id", _S),
    T.StructField("item_id", _S),
    T.StructField("rating", T.DoubleType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("category", _S),
    T.StructField("item_id", _S),
    T.StructField("image", _ARR),
    T.StructField("title", _S),
    T.StructField("description", _ARR),
])

NEIGHBOR_SCHEMA = T.StructType([
    T.StructField("item_idx", T.LongType()),
    T.StructField("recs", T.ArrayType(T.StructType([
        T.StructField("rec_idx", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]))),
])

# Raw JSON export: image and description may be a string or a list, so they
# are read as raw JSON text and normalised to array<string> afterwards.
RAW_PRODUCT_JSON_SCHEMA = T.StructType(
    [f if f.name not in ("image", "description") else T.StructField(f.name, _S)
     for f in PRODUCT_SCHEMA.fields if f.name != "category"])

RAW_REVIEW_JSON_SCHEMA = T.StructType(
    [f for f in REVIEW_SCHEMA.fields if f.name != "category"])
