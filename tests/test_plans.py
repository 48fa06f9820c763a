"""Physical plan checks: pushdown into the scan, no Python in row work, no shuffle when scoring."""

import datetime as dt

from flatcast.operators.selection import training_rows
from flatcast.plans import loader, scorer, trainer
from flatcast.plans.model import fit_price_model, predict
from flatcast.sources.tables import LISTING_MESSAGES, LISTINGS_TABLE, read_table


def plan(frame) -> str:
    spark = frame.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_window_and_null_filters_reach_the_scan(spark, tables):
    rows = training_rows(read_table(spark, tables, LISTINGS_TABLE), dt.date(2025, 6, 30))
    text = plan(rows)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "IsNotNull(price)" in text


def test_decoding_and_scoring_stay_in_the_jvm_without_shuffle(spark, tables):
    model = fit_price_model(training_rows(read_table(spark, tables, LISTINGS_TABLE), dt.date(2025, 6, 30)))
    scored = scorer.price_requests(model, scorer._requests(spark, tables), ["id"])
    text = plan(scored)
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    decoded = plan(loader.validate_listing_messages(spark, tables))
    assert "Exchange" not in decoded and "Python" not in decoded


def test_counting_reads_no_column(spark, tables):
    assert "ReadSchema: struct<>" in plan(loader.count_stored_listings(spark, tables))


def test_window_summary_reads_only_the_window(spark, tables):
    assert "GreaterThanOrEqual(created_at" in plan(trainer.training_window_summary(spark, tables))


def test_a_table_read_in_ranges_is_whole(spark, tables):
    whole = read_table(spark, tables, LISTINGS_TABLE)
    for ranges in (1, 3, 8):
        read = loader.read_listings_table(spark, tables, ranges)
        assert read.count() == whole.count()
        assert read.exceptAll(whole.select(*read.columns)).isEmpty()
    assert plan(loader.read_listings_table(spark, tables, 3)).count("Scan parquet") == 3


def test_each_message_is_parsed_once_even_under_filters(spark, tables):
    model = fit_price_model(training_rows(read_table(spark, tables, LISTINGS_TABLE), dt.date(2025, 6, 30)))
    scored = scorer.price_requests(model, scorer._requests(spark, tables), ["id"])
    assert plan(scored).count("from_json(") == 1
    assert plan(loader.project_listings(spark, tables).where("city IS NOT NULL AND price > 0")).count("from_json(") == 1


def test_stored_rows_are_dealt_out_before_they_are_counted(spark, tables):
    text = plan(loader.duplicate_stored_listings(spark, tables))
    assert text.count("Exchange") == 1 and text.rindex("HashAggregate") < text.index("Exchange")


def test_appended_listings_are_written_as_they_are_decoded(spark, tables, scratch, monkeypatch):
    written, write = [], loader.write_batch
    monkeypatch.setattr(loader, "write_batch", lambda rows, *args: written.append(plan(rows)) or write(rows, *args))
    decoded = loader.decoded_listings(read_table(spark, tables, LISTING_MESSAGES))
    assert loader.append_listings(decoded, scratch, "2025-07-01") == spark.read.parquet(scratch).count() > 0
    assert loader.append_listings(decoded.where("false"), scratch, "2025-07-02") == 0
    assert len(written) == 1 and "InMemoryTableScan" not in written[0]
