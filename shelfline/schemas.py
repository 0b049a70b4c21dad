"""Declared schemas and keys of the shop's tables.

Every reader applies one of these explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
ARR = T.ArrayType(T.StringType())

PRODUCT = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("name", S),
        T.StructField("brandname", S),
        T.StructField("short_description", S),
        T.StructField("department", S),
        T.StructField("long_description_path", S),
        T.StructField("image_paths", ARR),
        T.StructField("video_paths", ARR),
        T.StructField("sku", S),
        T.StructField("upc", S),
        T.StructField("product_tags", ARR),
        T.StructField("rating_count", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("location_with_stock", ARR),
    ]
)
PRODUCT_COLUMNS = [f.name for f in PRODUCT.fields]
# Columns that hold sets, written as brace lists in CSV files.
PRODUCT_SET_COLUMNS = ("image_paths", "video_paths", "product_tags", "location_with_stock")

PRODUCT_LINES = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", S),
    ]
)

STOCK_LEVELS = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("location", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField(n, S)
        for n in ("street", "street2", "street3", "city", "postal_code", "state", "country", "phone_number")
    ]
)
ADDRESS_FIELDS = [f.name for f in ADDRESS.fields]

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", S),
        T.StructField("phone_number", S),
        T.StructField("email", S),
        T.StructField("firstname", S),
        T.StructField("lastname", S),
        T.StructField("addresses", T.MapType(S, ADDRESS)),
        T.StructField("sex", S),
        T.StructField("birth_date", T.DateType()),
        T.StructField("last_10_products_views", ARR),
        T.StructField("password", S),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("customer_id", S),
        T.StructField("review_date", S),
        T.StructField("title", S),
        T.StructField("comment", S),
        T.StructField("rating", T.IntegerType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

PREDICTION_SCORES = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("customer_id", S),
        T.StructField("prediction", T.DoubleType()),
    ]
)

EVENT_MESSAGES = T.StructType(
    [
        T.StructField("topic", S),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", S),
        T.StructField("msg_value", S),
        T.StructField("msg_time", T.TimestampNTZType()),
    ]
)
# A message is identified by its position in the topic.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

ROLLUP = T.StructType(
    [
        T.StructField("rollup_type", S),
        T.StructField("rollup_time", S),
        T.StructField("rollup_grouping_id", S),
        T.StructField("rollup_sub_grouping_id", S),
        T.StructField("rollup_value", T.LongType()),
    ]
)
ROLLUP_KEY = ["rollup_type", "rollup_time", "rollup_grouping_id", "rollup_sub_grouping_id"]
ROLLUP_COLUMNS = ROLLUP_KEY + ["rollup_value"]

# The stored rollup table keeps 32-bit counters; it is widened on read.
ROLLUP_STORE = T.StructType(
    [f if f.name != "rollup_value" else T.StructField("rollup_value", T.IntegerType()) for f in ROLLUP.fields]
)

ARCHIVE = T.StructType(
    [
        T.StructField("topic", S),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("uuid", S),
        T.StructField("record_type_code", S),
        T.StructField("value", S),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]

POSTINGS = T.StructType(
    [T.StructField("field", S), T.StructField("token", S), T.StructField("product_id", S)]
)

TABLES = {
    "product": PRODUCT,
    "product_lines": PRODUCT_LINES,
    "stock_levels": STOCK_LEVELS,
    "shoppers": SHOPPERS,
    "reviews": REVIEWS,
    "prediction_scores": PREDICTION_SCORES,
    "event_messages": EVENT_MESSAGES,
    "rollup_store": ROLLUP_STORE,
}
