"""Each query against its reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from flatcast.plans import audit, generator, levels, loader, market, scorer, streams, trainer
from tests.conftest import data_dir

PAIRS = {
    "decode_listing_messages": (loader.decode_listing_messages, loader.DECODED_LISTING_FIELDS_SQL),
    "validate_listing_messages": (loader.validate_listing_messages, loader.LISTING_VALIDATION_SQL),
    "project_listings": (loader.project_listings, loader.STORED_LISTING_FIELDS_SQL),
    "project_requests": (loader.project_requests, loader.LISTING_REQUESTS_SQL),
    "stamp_load_date": (loader.stamp_load_date, loader.LISTINGS_STAMPED_TODAY_SQL),
    "conform_listings_to_table": (loader.conform_listings_to_table, loader.CONFORMED_LISTINGS_SQL),
    "quarantine_listing_rejects": (loader.quarantine_listing_rejects, loader.LISTING_QUARANTINE_SQL),
    "count_stored_listings": (loader.count_stored_listings, loader.STORED_LISTING_COUNT_SQL),
    "read_listings_table": (loader.read_listings_table, loader.STORED_LISTINGS_SQL),
    "daily_load_counts": (loader.daily_load_counts, loader.DAILY_LOAD_COUNTS_SQL),
    "encode_listing_messages": (loader.encode_listing_messages, loader.LISTING_MESSAGES_SQL),
    "resent_listing_messages": (loader.resent_listing_messages, loader.RESENT_LISTING_MESSAGES_SQL),
    "late_listing_messages": (loader.late_listing_messages, loader.LATE_LISTING_MESSAGES_SQL),
    "duplicate_stored_listings": (loader.duplicate_stored_listings, loader.DUPLICATE_STORED_LISTINGS_SQL),
    "filter_recent_window": (trainer.filter_recent_window, trainer.RECENT_WINDOW_SQL),
    "filter_known_location": (trainer.filter_known_location, trainer.KNOWN_LOCATION_SQL),
    "training_set": (trainer.training_set, trainer.TRAINING_ROWS_SQL),
    "training_rejects": (trainer.training_rejects, trainer.TRAINING_REJECTS_SQL),
    "training_window_summary": (trainer.training_window_summary, trainer.WINDOW_SUMMARY_SQL),
    "select_feature_columns": (trainer.select_feature_columns, trainer.FEATURE_COLUMNS_SQL),
    "category_codes": (trainer.category_codes, trainer.LOCATION_CODES_SQL),
    "assemble_features": (trainer.assemble_features, trainer.ASSEMBLED_FEATURES_SQL),
    "hash_train_test_split": (trainer.hash_train_test_split, trainer.HASH_SPLIT_SQL),
    "decode_request_messages": (scorer.decode_request_messages, scorer.DECODED_REQUEST_FIELDS_SQL),
    "validate_request_messages": (scorer.validate_request_messages, scorer.REQUEST_VALIDATION_SQL),
    "unanswered_requests": (scorer.unanswered_requests, scorer.UNANSWERED_REQUESTS_SQL),
    "index_categories_keep": (scorer.index_categories_keep, scorer.REQUEST_CODES_KEEP_SQL),
    "index_categories_skip": (scorer.index_categories_skip, scorer.REQUEST_CODES_SKIP_SQL),
    "unseen_location_requests": (scorer.unseen_location_requests, scorer.UNSEEN_LOCATION_REQUESTS_SQL),
    "read_answers_table": (audit.read_answers_table, audit.STORED_ANSWERS_SQL),
    "repeated_answer_ids": (audit.repeated_answer_ids, audit.REPEATED_ANSWER_IDS_SQL),
    "requests_without_stored_answer": (audit.requests_without_stored_answer, audit.REQUESTS_WITHOUT_ANSWER_SQL),
    "scan_city_dictionary": (generator.scan_city_dictionary, generator.CITY_DICTIONARY_SQL),
    "scan_street_dictionary": (generator.scan_street_dictionary, generator.STREET_DICTIONARY_SQL),
    "dictionary_weights": (generator.dictionary_weights, generator.DICTIONARY_WEIGHTS_SQL),
    "listing_stream_source": (streams.listing_stream_source, streams.LISTING_STREAM_SQL),
    "ingest_listings_stream": (streams.ingest_listings_stream, streams.INGESTED_LISTINGS_TODAY_SQL),
    "refine_listings": (market.refine_listings, market.REFINED_LISTINGS_SQL),
    "price_slip_listings": (market.price_slip_listings, market.PRICE_SLIPS_SQL),
    "monthly_price_mart": (market.monthly_price_mart, market.MONTHLY_PRICES_SQL),
    "comparable_listings": (market.comparable_listings, market.COMPARABLE_LISTINGS_SQL),
    "live_city_prices": (streams.live_city_prices, streams.CITY_PRICES_SQL),
    "request_drift": (audit.request_drift, audit.REQUEST_DRIFT_SQL),
    "price_level_mart": (levels.price_level_mart, levels.PRICE_LEVELS_SQL),
    "suggest_dictionary_names": (audit.suggest_dictionary_names, audit.DICTIONARY_SUGGESTIONS_SQL),
    "committed_offsets": (streams.committed_offsets, streams.COMMITTED_OFFSETS_SQL),
}


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def folders():
    names = ["sf0.001", "odd"]
    return [f"{data_dir()}/{n}" for n in names if os.path.isdir(f"{data_dir()}/{n}")]


@pytest.fixture(scope="module", params=folders(), ids=lambda p: os.path.basename(p))
def warehouse(request):
    con = duckdb.connect()
    for name in os.listdir(request.param):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{request.param}/{name}'")
    return request.param, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_equals_reference_sql(spark, warehouse, name):
    folder, con = warehouse
    query, sql = PAIRS[name]
    frame = query(spark, folder)
    got = sorted((tuple(normalise(v) for v in r) for r in frame.collect()), key=repr)
    result = con.execute(sql)
    assert [c[0] for c in result.description] == frame.columns
    want = sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=repr)
    assert got == want
