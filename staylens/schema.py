"""Column lists and Spark schemas of the listing export and its companion tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen columns of the listing export, in export order.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("host_id", T.LongType()),
    ("host_name", T.StringType()),
    ("neighbourhood_group", T.StringType()),
    ("neighbourhood", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("room_type", T.StringType()),
    ("price", T.IntegerType()),
    ("minimum_nights", T.IntegerType()),
    ("number_of_reviews", T.IntegerType()),
    ("last_review", T.DateType()),
    ("reviews_per_month", T.DoubleType()),
    ("calculated_host_listings_count", T.IntegerType()),
    ("availability_365", T.IntegerType()),
]
LISTING_COLUMNS: list[str] = [name for name, _ in LISTING_FIELDS]
LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])

# The three text labels a listing must carry to enter the fact table.
LABEL_COLUMNS = ["neighbourhood_group", "neighbourhood", "room_type"]

# Columns an upsert of the change feed overwrites.
CHANGE_VALUE_COLUMNS = [
    "price",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
    "availability_365",
    "room_type",
]

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("number_of_reviews", T.IntegerType()),
        T.StructField("last_review", T.DateType()),
        T.StructField("reviews_per_month", T.DoubleType()),
        T.StructField("availability_365", T.IntegerType()),
        T.StructField("room_type", T.StringType()),
    ]
)
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("client_id", T.StringType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# The two lookup endpoints of the price service.
ENDPOINT_LABELS = "/average-price"
ENDPOINT_POINT = "/average-price-lat-long"

# The four room types of the export, spelled as published.
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]
