import datetime as dt

from pyspark.sql import functions as F

from flatcast.functions.columns import (
    assign_row_ids,
    conform_answers,
    first_null_reason,
    stamp_load_date,
    text_fits,
    too_long_reason,
)


def test_prediction_rounds_half_to_even_and_id_becomes_text(spark):
    rows = spark.createDataFrame([(1, 2.5), (2, 3.5), (None, None), (3, -2.5)], "id long, prediction double")
    out = {r["stored_id"]: r for r in conform_answers(rows).collect()}
    assert out["1"]["stored_prediction"] == 2
    assert out["2"]["stored_prediction"] == 4
    assert out["3"]["stored_prediction"] == -2
    assert out[None]["stored_prediction"] is None and out[None]["accepted"]


def test_text_limit_counts_code_points(spark):
    rows = spark.createDataFrame([("я" * 100,), ("я" * 101,), (None,), ("",)], "city string")
    got = [r[0] for r in rows.select(text_fits("city")).collect()]
    assert got == [True, False, True, True]
    reasons = [r[0] for r in rows.select(too_long_reason(["city"])).collect()]
    assert reasons == [None, "city_too_long", None, None]


def test_first_null_reason_follows_column_order(spark):
    rows = spark.createDataFrame([(None, None), ("a", None), ("a", "b")], "city string, street string")
    assert [r[0] for r in rows.select(first_null_reason(["city", "street"])).collect()] == ["city", "street", None]


def test_stamp_and_ids(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "city string").repartition(3)
    stamped = stamp_load_date(rows, dt.date(2025, 3, 1))
    assert {r["created_at"] for r in stamped.collect()} == {dt.date(2025, 3, 1)}
    ids = [r["id"] for r in assign_row_ids(rows).collect()]
    assert len(set(ids)) == 3 and all(i is not None for i in ids)
    assert assign_row_ids(rows).columns[0] == "id"
    assert stamp_load_date(rows).select(F.col("created_at").isNotNull()).first()[0]
