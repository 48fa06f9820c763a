"""Scorer jobs and reports: pricing request messages with the price model.

The model is the ridge pipeline of the trainer (codes fitted on the training
rows, regParam 0.1).  A request is answered when its city, street, floor and
rooms all decode; an unseen city or street gets the extra code, so it is
still answered.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast import reference_sql as R
from flatcast.functions.codec import decode_messages, encode_messages
from flatcast.functions.columns import all_present, conform_answers, date_literal, first_null_reason, utc_today
from flatcast.operators import selection
from flatcast.operators.categories import fit_location_codes, with_handling
from flatcast.plans.model import answerable, fit_price_model, load_model, predict, save_model
from flatcast.schemas import (
    ANSWER_MESSAGE,
    ANSWERS_TOPIC,
    POSITION_COLUMNS,
    REQUEST_MESSAGE,
    REQUIRED_REQUEST_FIELDS,
    STORED_LISTING_COLUMNS,
)
from flatcast.session import run_folder
from flatcast.sources.tables import LISTINGS_TABLE, REQUEST_MESSAGES, read_table
from flatcast.sources.topics import Topic
from flatcast.streaming.batches import rows_of_batch, write_batch

LOG = logging.getLogger(__name__)


# Reference SQL (DuckDB) for the queries below, compared with them in tests.
DECODED_REQUESTS_SQL = R.decoded_requests()
DECODED_REQUEST_FIELDS_SQL = f"""SELECT partition, "offset", id, city, street, floor, rooms FROM ({DECODED_REQUESTS_SQL}) d"""
REQUEST_VALIDATION_SQL = f"""SELECT partition, "offset", malformed,
       (city IS NOT NULL AND street IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL) AS answerable,
       id IS NULL AS id_missing
FROM ({DECODED_REQUESTS_SQL}) d"""
UNANSWERED_REQUESTS_SQL = f"""SELECT partition, "offset", id,
       CASE WHEN city IS NULL THEN 'city' WHEN street IS NULL THEN 'street' WHEN floor IS NULL THEN 'floor' ELSE 'rooms' END AS reason
FROM ({DECODED_REQUESTS_SQL}) d
WHERE city IS NULL OR street IS NULL OR floor IS NULL OR rooms IS NULL"""
_CODES = f"""codes AS ({R.location_codes(R.training_rows())}),
     n AS (SELECT "column", count(*) AS labels FROM codes GROUP BY "column")"""
REQUEST_CODES_KEEP_SQL = f"""WITH {_CODES}
SELECT d.partition, d."offset", d.city, d.street,
       CAST(COALESCE(c.code, (SELECT labels FROM n WHERE "column" = 'city')) AS DOUBLE) AS city_index,
       CAST(COALESCE(s.code, (SELECT labels FROM n WHERE "column" = 'street')) AS DOUBLE) AS street_index
FROM ({DECODED_REQUESTS_SQL}) d
LEFT JOIN codes c ON c."column" = 'city' AND c.label = d.city
LEFT JOIN codes s ON s."column" = 'street' AND s.label = d.street"""
REQUEST_CODES_SKIP_SQL = f"""WITH {_CODES}
SELECT d.partition, d."offset", CAST(c.code AS DOUBLE) AS city_index, CAST(s.code AS DOUBLE) AS street_index
FROM ({DECODED_REQUESTS_SQL}) d
JOIN codes c ON c."column" = 'city' AND c.label = d.city
JOIN codes s ON s."column" = 'street' AND s.label = d.street"""
UNSEEN_LOCATION_REQUESTS_SQL = f"""WITH t AS ({R.training_rows()})
SELECT partition, "offset", city, street,
       city NOT IN (SELECT city FROM t) AS city_unseen,
       street NOT IN (SELECT street FROM t) AS street_unseen
FROM ({DECODED_REQUESTS_SQL}) d
WHERE city IS NOT NULL AND street IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL
  AND (city NOT IN (SELECT city FROM t) OR street NOT IN (SELECT street FROM t))"""


def decoded_requests(records: DataFrame, malformed_column: str | None = None) -> DataFrame:
    """partition, offset and the five request fields of each topic record."""
    return decode_messages(records, REQUEST_MESSAGE, keep=POSITION_COLUMNS, malformed_column=malformed_column)


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return decoded_requests(read_table(spark, tables, REQUEST_MESSAGES))


def training_listings(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    listings = read_table(spark, tables, LISTINGS_TABLE).select(*STORED_LISTING_COLUMNS)
    return selection.training_rows(listings, selection.resolve_as_of(listings, as_of))


def ridge_model(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> PipelineModel:
    """The ridge price model fitted on the training rows of the listings table."""
    return fit_price_model(training_listings(spark, tables, as_of))


def saved_model(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, model_path: str | None = None) -> PipelineModel:
    """Load the model at `model_path`, or fit, save and load one when no path is given."""
    if model_path is None:
        model_path = run_folder(spark, "price-model")
        save_model(ridge_model(spark, tables, as_of), model_path)
    return load_model(model_path)


def decode_request_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every request message decoded with the fixed request schema."""
    return _requests(spark, tables)


def validate_requests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        *POSITION_COLUMNS,
        "malformed",
        all_present(REQUIRED_REQUEST_FIELDS).alias("answerable"),
        F.col("id").isNull().alias("id_missing"),
    )


def validate_request_messages(spark: SparkSession, tables: str) -> DataFrame:
    """A validation line per request message: malformed, answerable, id_missing."""
    return validate_requests(decoded_requests(read_table(spark, tables, REQUEST_MESSAGES), malformed_column="malformed"))


def unanswerable(decoded: DataFrame) -> DataFrame:
    """Requests that get no answer, with the first missing field as the reason."""
    return decoded.where(~all_present(REQUIRED_REQUEST_FIELDS)).select(
        *POSITION_COLUMNS, "id", first_null_reason(REQUIRED_REQUEST_FIELDS).alias("reason")
    )


def unanswered_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The scorer's reject output: request messages with no answer and why."""
    return unanswerable(_requests(spark, tables))


def index_categories_keep(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """City and street codes of every request; null and unseen values get the extra code."""
    codes = fit_location_codes(training_listings(spark, tables, as_of))
    return with_handling(codes, "keep").transform(_requests(spark, tables)).select(
        *POSITION_COLUMNS, "city", "street", "city_index", "street_index"
    )


def index_categories_skip(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """City and street codes of requests whose city and street are both known labels."""
    codes = fit_location_codes(training_listings(spark, tables, as_of))
    return with_handling(codes, "skip").transform(_requests(spark, tables)).select(
        *POSITION_COLUMNS, "city_index", "street_index"
    )


def unseen_location_requests(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Answerable requests whose city or street never occurs in the training rows.

    The fitted codes decide: a value is unseen exactly when it gets the extra
    code, so no join against the training rows is needed.
    """
    codes = fit_location_codes(training_listings(spark, tables, as_of))
    n_city, n_street = (len(labels) for labels in codes.labelsArray)
    coded = with_handling(codes, "keep").transform(answerable(_requests(spark, tables)))
    city_unseen = F.col("city_index") == float(n_city)
    street_unseen = F.col("street_index") == float(n_street)
    return coded.where(city_unseen | street_unseen).select(
        *POSITION_COLUMNS, "city", "street", city_unseen.alias("city_unseen"), street_unseen.alias("street_unseen")
    )


def price_requests(model: PipelineModel, decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Answers for the answerable requests: `keep` columns and the unrounded prediction."""
    return predict(model, answerable(decoded), keep)


def score_requests(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """id and prediction of every answerable request."""
    return price_requests(ridge_model(spark, tables, as_of), _requests(spark, tables), ["id"])


def score_requests_batch(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, model_path: str | None = None) -> DataFrame:
    """A whole table of request messages priced in one batch with the saved model."""
    model = saved_model(spark, tables, as_of, model_path)
    return price_requests(model, _requests(spark, tables), [*POSITION_COLUMNS, "id"])


def score_stored_listings(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, model_path: str | None = None) -> DataFrame:
    """Every usable stored listing, any date, priced by the saved model."""
    model = saved_model(spark, tables, as_of, model_path)
    listings = read_table(spark, tables, LISTINGS_TABLE).select(*STORED_LISTING_COLUMNS)
    return predict(model, selection.usable(listings), STORED_LISTING_COLUMNS)


def answer_messages(answers: DataFrame) -> DataFrame:
    """Keyless JSON messages of (id, prediction); a null id is left out of the object."""
    return encode_messages(answers, ["id", "prediction"])


def publish_answer_messages(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, topic: Topic | None = None) -> DataFrame:
    """Publish one JSON answer per answerable request to the answers topic; return what was sent."""
    target = topic or Topic(ANSWERS_TOPIC, path=run_folder(spark, "answers-topic"))
    answers = score_requests(spark, tables, as_of)
    target.publish(answer_messages(answers))
    return target.read(spark).select("key", "value") if not target.is_kafka else answer_messages(answers)


def decode_answers(records: DataFrame) -> DataFrame:
    return decode_messages(records, ANSWER_MESSAGE, keep=[])


def stored_answers(answers: DataFrame, write_date: dt.date | str | None = None) -> DataFrame:
    """Answers conformed to the answers table: id text, prediction rounded half to even, date."""
    conformed = conform_answers(answers)
    return conformed.select(
        F.col("stored_id").alias("id"), F.col("stored_prediction").alias("prediction"), date_literal(write_date).alias("created_at")
    )


def fan_out(
    answers: DataFrame, topic: Topic, table_path: str, write_date: dt.date | str | None = None, batch_key: str | None = None
) -> tuple[int, int]:
    """Deliver a scored batch to the answers topic and the answers table; returns and logs (sent, written).

    The batch is computed once (persisted) for both writes and released after.
    Both writes are keyed by `batch_key`, so repeating a batch replaces its
    own output.  The two writes are not atomic: a failure between them leaves
    the answer in the topic only, which the unanswered-request audit finds.
    """
    key, written = batch_key or f"fanout-{uuid.uuid4().hex[:12]}", 0
    answers = answers.persist()
    try:
        sent = topic.publish(answer_messages(answers), batch_key=key)
        if sent:
            write_batch(stored_answers(answers, write_date), table_path, key, ["created_at"])
            written = rows_of_batch(answers.sparkSession, table_path, key)
    finally:
        answers.unpersist()
    LOG.info("batch %s: %d answers sent to %s, %d rows written to %s", key, sent, topic.name, written, table_path)
    return sent, written


def fanout_answers(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, write_date: dt.date | str | None = None) -> DataFrame:
    """Compute the scored batch once, write it to the answers topic and table, and report both forms."""
    folder = run_folder(spark, "fanout")
    topic = Topic(ANSWERS_TOPIC, path=f"{folder}/answers-topic")
    answers = score_requests(spark, tables, as_of)
    fan_out(answers, topic, f"{folder}/answers-table", write_date)
    published = decode_answers(topic.read(spark))
    day = date_literal(write_date)
    conformed = conform_answers(published)
    return conformed.select(
        "id", "prediction", "stored_id", "stored_prediction", day.alias("created_at")
    )


def append_answers(answers: DataFrame, table_path: str, write_date: dt.date | str | None = None, batch_key: str | None = None) -> int:
    """Append answers, conformed and stamped with the write date, to the answers table.

    Returns and logs the rows written; earlier rows are never touched.
    """
    rows = stored_answers(answers, write_date or utc_today()).persist()
    try:
        written = rows.count()
        if written:
            write_batch(rows, table_path, batch_key or f"append-{uuid.uuid4().hex[:12]}", ["created_at"])
    finally:
        rows.unpersist()
    LOG.info("%d answers written to %s", written, table_path)
    return written
