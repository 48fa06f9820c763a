import datetime as dt

from flatcast.functions.splits import hash_side, with_hash_side
from flatcast.operators.selection import recent_window, training_rejects, training_rows, window_summary

SCHEMA = "city string, street string, floor int, rooms int, price long, created_at date"
D = dt.date


def listings(spark):
    # Made-up stored listings around a window boundary, with nulls and a repeated row.
    rows = [
        ("A", "x", 1, 1, 100, D(2024, 1, 1)),
        ("A", "x", 1, 1, 100, D(2024, 1, 2)),
        ("A", "x", 1, 1, 100, D(2024, 1, 2)),
        ("", " ", 2, 2, 200, D(2024, 1, 30)),
        ("B", "y", 3, 3, 300, D(2024, 2, 5)),
        (None, "y", 3, 3, 300, D(2024, 1, 20)),
        ("B", None, None, 3, 300, D(2024, 1, 20)),
        ("B", "y", 3, None, None, D(2024, 1, 20)),
        ("B", "y", 3, 3, 300, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_window_keeps_29_dates_and_later(spark):
    kept = recent_window(listings(spark), D(2024, 1, 30)).collect()
    dates = sorted(r["created_at"] for r in kept)
    assert D(2024, 1, 1) not in dates and None not in dates
    assert dates.count(D(2024, 1, 2)) == 2 and D(2024, 2, 5) in dates


def test_training_rows_and_rejects(spark):
    frame = listings(spark)
    rows = training_rows(frame, D(2024, 1, 30)).collect()
    assert len(rows) == 4
    reasons = sorted(r["reason"] for r in training_rejects(frame, D(2024, 1, 30)).collect())
    assert reasons == ["city", "rooms", "street"]
    summary = window_summary(frame, D(2024, 1, 30)).first()
    assert (summary["table_rows"], summary["window_rows"], summary["located_rows"], summary["training_rows"]) == (9, 7, 5, 4)
    assert (summary["distinct_cities"], summary["distinct_streets"]) == (3, 3)


def test_hash_split_depends_only_on_row_values(spark):
    rows = [(f"c{i % 37}", f"s{i % 11}", i % 20, i % 5, 1000 + i, D(2024, 1, 1 + i % 28)) for i in range(20000)]
    frame = spark.createDataFrame(rows + rows[:500], SCHEMA)
    cols = frame.columns
    a = sorted(with_hash_side(frame.repartition(7), cols).collect())
    b = sorted(with_hash_side(frame.coalesce(1), cols).collect())
    assert a == b
    by_value = {}
    for r in a:
        by_value.setdefault(tuple(r[:6]), set()).add(r["side"])
    assert all(len(s) == 1 for s in by_value.values())
    share = frame.where(hash_side(cols) == "train").count() / frame.count()
    assert abs(share - 0.8) <= 0.01


def test_an_empty_table_has_an_empty_window(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert training_rows(empty, None).count() == 0
    assert training_rejects(empty, None).count() == 0
    summary = window_summary(empty, None).first()
    assert (summary["table_rows"], summary["window_rows"], summary["training_rows"]) == (0, 0, 0)


def test_late_messages_agree_across_bucket_sizes(spark):
    from flatcast.plans.loader import late_messages

    # Made-up message times for the test: a steady clock with a few messages dated hours back.
    base = dt.datetime(2025, 3, 1)
    rows = []
    for p in range(2):
        for o in range(500):
            t = base + dt.timedelta(seconds=10 * o)
            if o % 97 == 5:
                t -= dt.timedelta(hours=5)
            rows.append((p, o, t))
    frame = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    want = sorted((p, o) for p, o, _ in rows if o % 97 == 5)
    for size in (7, 64, 100_000):
        got = late_messages(frame, 3600, bucket_size=size).collect()
        assert sorted((r["partition"], r["offset"]) for r in got) == want
        assert all(abs(r["lag_seconds"] - (5 * 3600 - 10)) < 1e-6 for r in got)
