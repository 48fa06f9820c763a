"""Record schemas and column conventions shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a listing message on the listings topic, in message order.
LISTING_MESSAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("price", T.LongType()),
    ]
)

# Fields of a price request message: a listing without its price.
REQUEST_MESSAGE = T.StructType([f for f in LISTING_MESSAGE.fields if f.name != "price"])

# Fields of an answer message.
ANSWER_MESSAGE = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("prediction", T.DoubleType())]
)

# The envelope of one topic record, as Spark's Kafka source returns it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Columns of the stored listings table, in table order.
STORED_LISTING = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("price", T.LongType()),
        T.StructField("created_at", T.DateType()),
    ]
)

# Columns of the stored answers table.
STORED_ANSWER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("prediction", T.LongType()),
        T.StructField("created_at", T.DateType()),
    ]
)

LISTING_COLUMNS = [f.name for f in STORED_LISTING.fields if f.name != "created_at"]
STORED_LISTING_COLUMNS = STORED_LISTING.fieldNames()
STORED_ANSWER_COLUMNS = STORED_ANSWER.fieldNames()
POSITION_COLUMNS = ["partition", "offset"]

# A listing can train the model only when all of these are present.
REQUIRED_LISTING_FIELDS = ["city", "street", "floor", "rooms", "price"]
# A request can be answered only when all of these are present.
REQUIRED_REQUEST_FIELDS = ["city", "street", "floor", "rooms"]

# Location columns coded by frequency, and the names of their codes.
LOCATION_COLUMNS = ["city", "street"]
LOCATION_CODE_COLUMNS = ["city_index", "street_index"]
# Model features in training order: the numeric table columns, then the codes.
FEATURE_COLUMNS = ["floor", "rooms", "city_index", "street_index"]
LABEL_COLUMN = "price"

# The stored tables keep at most this many characters of text.
TEXT_LIMIT = 100

# Topic names used by the service.
LISTINGS_TOPIC = "new_data"
REQUESTS_TOPIC = "requests"
ANSWERS_TOPIC = "answers"
