"""Loader jobs and reports: from listing messages to the stored listings table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatcast import reference_sql as R
from flatcast.functions.codec import decode_messages, encode_messages
from flatcast.functions.columns import (
    all_present,
    assign_row_ids as add_row_ids,
    conform_listings,
    stamp_load_date as add_load_date,
    text_fits_all,
    too_long_reason,
    utc_today,
)
from flatcast.operators.joins import broadcast_if_small
from flatcast.schemas import (
    LISTING_COLUMNS,
    LISTING_MESSAGE,
    POSITION_COLUMNS,
    REQUIRED_LISTING_FIELDS,
    STORED_LISTING,
    STORED_LISTING_COLUMNS,
)
from flatcast.session import run_folder
from flatcast.sources.tables import LISTING_MESSAGES, LISTINGS_TABLE, read_in_date_ranges, read_parquet_table, read_table, row_count, table_path
from flatcast.streaming.batches import rows_of_batch, write_batch

TEXT_COLUMNS = ["city", "street"]

# Reference SQL (DuckDB) for the queries below, compared with them in tests.
DECODED_LISTINGS_SQL = R.decoded_listings()
DECODED_LISTING_FIELDS_SQL = f"""SELECT partition, "offset", id, city, street, floor, rooms, price FROM ({DECODED_LISTINGS_SQL}) d"""
LISTING_VALIDATION_SQL = f"""SELECT partition, "offset", malformed,
       (city IS NULL OR street IS NULL OR floor IS NULL OR rooms IS NULL OR price IS NULL) AS missing_required,
       (COALESCE(length(city) > 100, FALSE) OR COALESCE(length(street) > 100, FALSE)) AS too_long,
       NOT (city IS NULL OR street IS NULL OR floor IS NULL OR rooms IS NULL OR price IS NULL)
         AND NOT (COALESCE(length(city) > 100, FALSE) OR COALESCE(length(street) > 100, FALSE)) AS usable
FROM ({DECODED_LISTINGS_SQL}) d"""
STORED_LISTING_FIELDS_SQL = f"SELECT city, street, floor, rooms, price FROM ({DECODED_LISTINGS_SQL}) d"
LISTING_REQUESTS_SQL = f"SELECT id, city, street, floor, rooms FROM ({DECODED_LISTINGS_SQL}) d"
LISTINGS_STAMPED_TODAY_SQL = f"SELECT city, street, floor, rooms, price, CAST(timezone('UTC', now()) AS DATE) AS created_at FROM ({DECODED_LISTINGS_SQL}) d"
CONFORMED_LISTINGS_SQL = f"""SELECT partition, "offset", city, street, floor, rooms, price,
       COALESCE(length(city) <= 100, TRUE) AND COALESCE(length(street) <= 100, TRUE) AS accepted
FROM ({DECODED_LISTINGS_SQL}) d"""
LISTING_QUARANTINE_SQL = f"""SELECT d.partition, d."offset", m.value,
       CASE WHEN length(d.city) > 100 THEN 'city_too_long' ELSE 'street_too_long' END AS reason
FROM ({R.decoded_listings(("partition", '"offset"'))}) d
JOIN listing_messages m ON m.partition = d.partition AND m."offset" = d."offset"
WHERE COALESCE(length(d.city) > 100, FALSE) OR COALESCE(length(d.street) > 100, FALSE)"""
STORED_LISTING_COUNT_SQL = "SELECT count(*) AS row_count, count(*) = 0 AS is_empty FROM flat_listings"
STORED_LISTINGS_SQL = "SELECT city, street, floor, rooms, price, created_at FROM flat_listings"
DAILY_LOAD_COUNTS_SQL = """SELECT created_at, count(*) AS "rows",
       count(*) FILTER (WHERE city IS NOT NULL AND street IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL AND price IS NOT NULL) AS usable_rows
FROM flat_listings GROUP BY created_at"""
RESENT_LISTING_MESSAGES_SQL = """SELECT value, count(*) AS copies, count(DISTINCT partition) AS partitions,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM listing_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""
LATE_LISTING_MESSAGES_SQL = """SELECT partition, "offset", lag_seconds FROM (
  SELECT partition, "offset",
         (epoch_us(max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
  FROM listing_messages) t
WHERE lag_seconds > 3600"""
DUPLICATE_STORED_LISTINGS_SQL = """SELECT city, street, floor, rooms, price, created_at, count(*) AS copies
FROM flat_listings GROUP BY city, street, floor, rooms, price, created_at HAVING count(*) >= 2"""
LISTING_MESSAGES_SQL = f"""SELECT CAST(NULL AS BLOB) AS key,
       {R.json_object([("city", "VARCHAR"), ("street", "VARCHAR"), ("floor", "INTEGER"), ("rooms", "INTEGER"), ("price", "BIGINT")])} AS value
FROM flat_listings"""


def decoded_listings(records: DataFrame, malformed_column: str | None = None) -> DataFrame:
    """partition, offset and the six listing fields of each topic record."""
    return decode_messages(records, LISTING_MESSAGE, keep=POSITION_COLUMNS, malformed_column=malformed_column)


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LISTING_MESSAGES)


def _listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LISTINGS_TABLE).select(*STORED_LISTING_COLUMNS)


def decode_listing_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing message decoded with the fixed listing schema, broken ones as nulls."""
    return decoded_listings(_messages(spark, tables))


def validate_listings(decoded: DataFrame) -> DataFrame:
    """Flags per message: malformed, missing_required, too_long and usable."""
    missing = ~all_present(REQUIRED_LISTING_FIELDS)
    too_long = ~text_fits_all(TEXT_COLUMNS)
    return decoded.select(
        *POSITION_COLUMNS,
        "malformed",
        missing.alias("missing_required"),
        too_long.alias("too_long"),
        (~missing & ~too_long).alias("usable"),
    )


def validate_listing_messages(spark: SparkSession, tables: str) -> DataFrame:
    """A validation report line for each listing message."""
    return validate_listings(decoded_listings(_messages(spark, tables), malformed_column="malformed"))


def project_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded listings reduced to the stored columns; the message id is dropped."""
    return decoded_listings(_messages(spark, tables)).select(*LISTING_COLUMNS)


def project_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded listings turned into price requests by dropping the price."""
    return decoded_listings(_messages(spark, tables)).select("id", "city", "street", "floor", "rooms")


def stamp_load_date(spark: SparkSession, tables: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Decoded listings with the load date every stored row carries."""
    return add_load_date(decoded_listings(_messages(spark, tables)).select(*LISTING_COLUMNS), load_date)


def conform_listings_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded listings with `accepted`: false when city or street exceeds the text limit."""
    decoded = decoded_listings(_messages(spark, tables))
    return conform_listings(decoded.select(*POSITION_COLUMNS, *LISTING_COLUMNS), TEXT_COLUMNS)


def listing_rejects(decoded_with_value: DataFrame) -> DataFrame:
    """Messages the loader does not store: text over the limit, with the raw value and reason."""
    reason = too_long_reason(TEXT_COLUMNS)
    return decoded_with_value.where(reason.isNotNull()).select(*POSITION_COLUMNS, "value", reason.alias("reason"))


def quarantine_listing_rejects(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the loader's quarantine table and return its rows."""
    records = _messages(spark, tables)
    decoded = decode_messages(records, LISTING_MESSAGE, keep=[*POSITION_COLUMNS, "value"])
    target = path or run_folder(spark, "listing-quarantine")
    listing_rejects(decoded).write.mode("append").parquet(target)
    return spark.read.parquet(target).select(*POSITION_COLUMNS, "value", "reason")


def count_stored_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Row count of the listings table with an emptiness flag."""
    return row_count(_listings(spark, tables))


def read_listings_table(spark: SparkSession, tables: str, ranges: int = 8) -> DataFrame:
    """Every stored listing, all six columns, read in ranges of load dates; an empty table gives an empty frame."""
    return read_in_date_ranges(read_parquet_table(spark, table_path(tables, LISTINGS_TABLE), STORED_LISTING), ranges=ranges)


def daily_load_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows stored per load date, all rows and usable rows."""
    return _listings(spark, tables).groupBy("created_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(all_present(REQUIRED_LISTING_FIELDS)).alias("usable_rows")
    )


def assign_row_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored listing with a unique, non-consecutive 64-bit id."""
    return add_row_ids(_listings(spark, tables))


def encode_listing_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Stored listings as keyless JSON messages in the listing topic's format."""
    return encode_messages(_listings(spark, tables), LISTING_COLUMNS)


def append_listings(decoded: DataFrame, table_path: str, load_date: dt.date | str | None = None, batch_key: str | None = None) -> int:
    """Append decoded listings, stamped with the load date, to the listings table.

    Over-long text is rejected, not stored.  Existing rows are never touched:
    the new rows go to their own partition.  Returns the rows written.
    """
    rows = add_load_date(decoded.where(text_fits_all(TEXT_COLUMNS)).select(*LISTING_COLUMNS), load_date or utc_today())
    if rows.isEmpty():
        return 0
    # Not kept in memory: all rows have the same date and batch, so that tasks write them as they are decoded, unsorted.
    batch_key = batch_key or f"append-{uuid.uuid4().hex[:12]}"
    write_batch(rows, table_path, batch_key, ["created_at"])
    return rows_of_batch(decoded.sparkSession, table_path, batch_key)


def resent_messages(records: DataFrame) -> DataFrame:
    """Message values sent two or more times byte for byte, with how often and where.

    The loader stores every copy, so this sizes the duplicates in the listings
    table.  Counting is partial per task, so a value repeated very often (an
    empty object, say) is one partial row per task, not one hot task.
    """
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("partition").alias("partitions"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )


def resent_listing_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Listing messages whose exact bytes were sent more than once."""
    return resent_messages(_messages(spark, tables))


def late_messages(records: DataFrame, threshold_seconds: float = 3600.0, bucket_size: int = 100_000) -> DataFrame:
    """Messages created more than `threshold_seconds` before the newest earlier message of their partition.

    lag_seconds = newest create time among earlier offsets of the partition
    minus the message's own.  A running maximum over a whole topic partition
    would put that partition in one task, so it is taken in two levels:
    per-bucket maxima of `bucket_size` offsets (one small row per bucket),
    their running maximum over earlier buckets, and a running maximum within
    each bucket, whose window holds at most `bucket_size` rows.
    """
    micros = F.unix_micros(F.col("timestamp"))
    rows = records.select("partition", "offset", micros.alias("_t"), F.floor(F.col("offset") / bucket_size).alias("_bucket"))
    buckets = rows.groupBy("partition", "_bucket").agg(F.max("_t").alias("_bucket_max"))
    earlier = Window.partitionBy("partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("partition", "_bucket", F.max("_bucket_max").over(earlier).alias("_before_bucket"))
    within = Window.partitionBy("partition", "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("_t").over(within), F.col("_before_bucket"))
    lagged = (
        rows.join(broadcast_if_small(carried), ["partition", "_bucket"])
        .withColumn("lag_seconds", (newest - F.col("_t")) / F.lit(1_000_000.0))
    )
    return lagged.where(F.col("lag_seconds") > threshold_seconds).select("partition", "offset", "lag_seconds")


def late_listing_messages(spark: SparkSession, tables: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Listing messages created over an hour before the newest earlier message of their partition."""
    return late_messages(_messages(spark, tables), threshold_seconds)


def duplicate_rows(listings: DataFrame) -> DataFrame:
    """Stored rows held two or more times, all six columns equal (nulls equal), with their copies.

    Repeated rows weigh more in training, so this sizes that weight.  Rows are
    dealt out before they are counted: most occur once, so counting them where
    they are read would keep nearly all rows of a split in memory.
    """
    return (
        listings.repartition(*STORED_LISTING_COLUMNS)
        .groupBy(*STORED_LISTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_stored_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Stored listings held more than once."""
    return duplicate_rows(_listings(spark, tables))
