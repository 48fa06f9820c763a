"""Spellings, medians and the jobs on places, on small rows whose results can be worked out by hand."""

import datetime as dt
import random
import statistics
import unicodedata

import pytest
from pyspark.sql import functions as F

from flatcast.operators.medians import group_medians, rolling_medians, with_running_total
from flatcast.operators.names import with_city, with_street
from flatcast.plans.market import monthly_prices, most_similar, refine_messages, with_price_slips
from flatcast.schemas import TOPIC_RECORD

LISTING = "city string, street string, floor int, rooms int, price long, created_at date"
DAY = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def cities(spark):
    # Made-up dictionary: the usual spelling has most rows, the region is that of most rows that name one.
    rows = [("Йошкар", "South"), (" Йошкар", None), ("ЙОШКАР", "North"), ("г. Йошкар", "North"), ("Бор", None), (None, "East"), ("", None)]
    return spark.createDataFrame(rows, "city string, region string")


def test_case_spaces_and_unicode_form_do_not_matter(spark, cities):
    apart = unicodedata.normalize("NFD", "йошкар")
    names = ["Йошкар", f"\u00a0{apart} ", "г. ЙОШКАР", "Г. йошкар", "Бор\t", " Somewhere  else ", "", None]
    rows = spark.createDataFrame(list(enumerate(names)), "n int, city string")
    found = {r["n"]: (r["city"], r["region"]) for r in with_city(rows, cities, region="region").collect()}
    assert [found[k] for k in range(4)] == [("Йошкар", "North")] * 4
    assert [found[k] for k in range(4, 8)] == [("Бор", None), ("Somewhere  else", None), ("", None), (None, None)]
    streets = spark.createDataFrame([("г. Old",), ("new",)], "street_name string")
    roads = with_street(spark.createDataFrame([("OLD",), ("NEW ",)], "street string"), streets)
    assert sorted(r[0] for r in roads.collect()) == ["OLD", "new"]


def test_medians_and_running_totals(spark):
    choice = random.Random(4)
    # One group holds most rows, one has no value, and one has no name.
    rows = [(choice.choice(["hot"] * 8 + ["a", "b", None]), choice.randrange(-50, 50)) for _ in range(3_000)] + [("empty", None)]
    frame = spark.createDataFrame(rows, "g string, v long")
    found = {r["g"]: (r["rows"], r["median"]) for r in group_medians(frame, ["g"], "v").collect()}
    groups = {g: [v for h, v in rows if h == g] for g in ("hot", "a", "b", None)}
    assert found == {g: (len(v), statistics.median(v)) for g, v in groups.items()}
    numbers = spark.range(1_000).select(F.col("id"), (F.col("id") % 7).alias("n"))
    totals = {r["id"]: r["before"] for r in with_running_total(numbers, [F.col("id")], "n", "before", run_rows=90).collect()}
    assert totals == {k: sum(j % 7 for j in range(k)) for k in range(1_000)}


def test_price_slips_at_their_bounds(spark, cities):
    usual = [("Бор", "x", 1, 2, p, DAY) for p in (2_999_000, 3_000_000, 3_000_000, 3_000_000, 3_001_000)]
    odd = {-5: "negative", 1: "one", 0: None, 100_000_000: "hundredfold", 99_999_999: None, 900_000_000: "hundredfold",
           900_000_001: None, 1_000: "thousandth", 999: None, 9_000: "thousandth", 9_001: None}
    # Three low prices above 1 and three high ones leave the median where it is.
    rows = usual * 5 + [("г. БОР", "x", 1, 2, p, DAY) for p in odd] + [("Бор", "x", 1, None, p, DAY) for p in (-1, 1, 7)]
    found = with_price_slips(spark.createDataFrame(rows, LISTING), cities).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["rooms"] is None:
            assert (r["typical_price"], r["reason"]) == (None, {-1: "negative", 1: "one", 7: None}[r["price"]])
        else:
            assert (r["typical_price"], r["reason"]) == (3_000_000, odd.get(r["price"])), r


def test_price_change_needs_the_month_before(spark, cities):
    months = {1: [100, 300], 2: [400], 4: [0], 5: [500]}
    rows = [("Бор", str(k), 1, 2, p, dt.date(2025, m, 3)) for m, prices in months.items() for k, p in enumerate(prices)]
    found = monthly_prices(spark.createDataFrame(rows + rows, LISTING), cities).orderBy("month").collect()
    assert [(r["month"].month, r["listings"], r["median_price"], r["change"]) for r in found] == [
        (1, 2, 200.0, None), (2, 1, 400.0, 1.0), (4, 1, 0.0, None), (5, 1, 500.0, None),
    ]


def test_rolling_medians_equal_sorting_each_window(spark):
    choice = random.Random(6)
    values = [-4_000, -1, 0, 1, 2, 99, 100, 101, 102, 5_000_000, 5_000_001, 2**52]
    rows = [(choice.choice("aab"), DAY + dt.timedelta(choice.randrange(30)), choice.choice(values)) for _ in range(500)]
    rows += [("a", None, 1), (None, DAY, 1), ("a", DAY, None), ("late", DAY + dt.timedelta(90), 5)]
    frame = spark.createDataFrame(rows, "g string, day date, v long")
    for keys in (["g"], []):
        usable = [(r[0] if keys else "", r[1], r[2]) for r in rows if None not in (r[1:] if not keys else r)]
        want = {}
        for group, day in {r[:2] for r in usable}:
            before = [v for g, d, v in usable if g == group and 1 <= (day - d).days <= 7]
            if before:
                want[group, day] = statistics.median(before)
        found = rolling_medians(frame, keys, "day", "v", "m", 7).collect()
        assert len(found) == len(want) and {(r["g"] if keys else "", r["day"]): r["m"] for r in found} == want


def test_most_similar_equals_comparing_all(spark):
    choice = random.Random(5)
    offers = [("p" if k % 3 else "q", choice.randrange(3), choice.randrange(1, 9), choice.randrange(5), DAY - dt.timedelta(choice.randrange(3))) for k in range(600)]
    asked = [(0, k, choice.choice("pqr"), choice.randrange(4), choice.randrange(12)) for k in range(80)]
    found = most_similar(
        spark.createDataFrame(asked, "partition int, offset long, place string, rooms int, floor int"),
        spark.createDataFrame(offers, "place string, rooms int, floor int, price long, created_at date"),
        k=4,
    )
    want = []
    for part, offset, place, rooms, floor in asked:
        same = [(f, p, d) for town, r, f, p, d in offers if (town, r) == (place, rooms)]
        best = sorted(same, key=lambda o: (abs(o[0] - floor), -o[2].toordinal(), o[1], o[0]))[:4]
        want += [(part, offset, k + 1, *o) for k, o in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    joins = found._jdf.queryExecution().executedPlan().toString()
    # Only listings are put in order over tasks, not every listing for every request that it may suit.
    assert joins.split("== Initial Plan ==")[0].count("Window [") == 1
    assert "CartesianProduct" not in joins and "BroadcastNestedLoopJoin" not in joins


def test_unusable_messages_are_set_aside_with_their_bytes(spark, cities, scratch):
    # Made-up messages: one sent three times, one without a price, one broken, one null.
    good = b'{"id":1,"city":"\xd0\xb1\xd0\xbe\xd1\x80","street":"s","floor":1,"rooms":1,"price":5}'
    values = [(1, 4, good), (0, 9, good), (0, 7, good), (0, 1, b'{"id":2}'), (0, 2, b"{"), (0, 3, None)]
    now = dt.datetime(2025, 1, 1)
    records = spark.createDataFrame([(None, v, "new_data", p, o, now, 0) for p, o, v in values], TOPIC_RECORD)
    streets = spark.createDataFrame([("S",)], "street_name string")
    refine_messages(records, cities, streets, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/decoded")
    (row,) = spark.read.parquet(f"{scratch}/table").collect()
    assert (row["partition"], row["offset"], row["city"], row["street"], row["price"]) == (0, 7, "Бор", "S", 5)
    aside = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {(r["offset"], None if r["value"] is None else bytes(r["value"])) for r in aside} == {(1, b'{"id":2}'), (2, b"{"), (3, None)}
