"""Running totals of the listing topic: new listings and average price of each city and day.

The stream keeps the number and the sum of prices for each day and city as state,
in its checkpoint.  There is no watermark, so a message counts on its own day
however late it arrives, and the state grows with days and cities, not messages.

Each micro-batch writes the new totals of the days and cities that it changed to
a part of its own.  The current totals are those of the latest batch that has
them.  A batch that is run again after a failure starts from the state before it
and replaces its own part, so no message counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatcast.functions.codec import decode_messages
from flatcast.functions.columns import utc_date
from flatcast.schemas import LISTING_MESSAGE
from flatcast.sources.tables import read_parquet_table
from flatcast.sources.topics import Topic
from flatcast.streaming.batches import start_for_each_batch, write_batch, writer_id

TOTALS_SCHEMA = "day date, city string, listings bigint, prices decimal(38,0), batch bigint"


def city_totals(records: DataFrame) -> DataFrame:
    """Number of listings and sum of prices of each day and city; works on batches and streams.

    Messages without a city or price are left out; those sent again count each time.
    """
    priced = decode_messages(records, LISTING_MESSAGE, keep=["timestamp"]).where(F.col("city").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy(utc_date(F.col("timestamp")).alias("day"), "city").agg(
        F.count(F.lit(1)).alias("listings"), F.sum(F.col("price").cast("decimal(20,0)")).cast("decimal(38,0)").alias("prices")
    )


def start_city_prices(
    spark: SparkSession, source: Topic, totals_path: str, checkpoint: str, trigger: dict | None = None, max_per_trigger: int | None = None
) -> StreamingQuery:
    """Start keeping totals; with no checkpoint yet it reads from the earliest message."""
    totals = city_totals(source.read_stream(spark, max_per_trigger=max_per_trigger))
    writer = writer_id(checkpoint)

    def store(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.withColumn("batch", F.lit(batch_id).cast("bigint")), totals_path, f"{writer}-{batch_id}")

    return start_for_each_batch(totals, store, checkpoint, trigger, output_mode="update")


def current_city_prices(spark: SparkSession, totals_path: str) -> DataFrame:
    """day, city, listings and average_price as of the last batch."""
    totals = read_parquet_table(spark, totals_path, spark.createDataFrame([], TOTALS_SCHEMA).schema)
    latest = totals.groupBy("day", "city").agg(F.max_by(F.struct("listings", "prices"), "batch").alias("now"))
    return latest.select(
        "day", "city", "now.listings", (F.col("now.prices").cast("double") / F.col("now.listings")).alias("average_price")
    )
