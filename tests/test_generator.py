import pytest
from pyspark.sql import functions as F

from flatcast.operators.synthesis import synthesize

# Made-up dictionaries for the test; repeated rows weigh more, a null row gives a null.
CITIES = [("Alpha", "R1")] * 5 + [("Beta", "R2")] * 3 + [("Gamma", "R2"), (None, None)]
STREETS = [("first",)] * 2 + [("second",), ("",), ("third ",)]


def frames(spark, parts=1):
    cities = spark.createDataFrame(CITIES, "city string, region string").repartition(parts)
    streets = spark.createDataFrame(STREETS, "street_name string").repartition(parts)
    return cities, streets


def test_same_parameters_give_same_rows_under_any_partitioning(spark):
    a = synthesize(spark, *frames(spark, 1), 2000, seed=9, id_offset=500).collect()
    b = synthesize(spark, *frames(spark, 3), 2000, seed=9, id_offset=500).repartition(5).collect()
    assert sorted(a) == sorted(b)
    assert sorted(r["id"] for r in a) == list(range(500, 2500))
    assert sorted(a) != sorted(synthesize(spark, *frames(spark), 2000, seed=10, id_offset=500).collect())


def test_shares_and_bounds(spark):
    rows = synthesize(spark, *frames(spark, 2), 100_000, seed=1)
    n = 100_000
    cities = {r["city"]: r["count"] / n for r in rows.groupBy("city").count().collect()}
    for name, weight in [("Alpha", 0.5), ("Beta", 0.3), ("Gamma", 0.1), (None, 0.1)]:
        assert cities[name] == pytest.approx(weight, abs=0.005)
    streets = {r["street"]: r["count"] / n for r in rows.groupBy("street").count().collect()}
    assert streets["first"] == pytest.approx(0.4, abs=0.005) and streets[""] == pytest.approx(0.2, abs=0.005)
    stats = rows.agg(F.min("floor"), F.max("floor"), F.min("rooms"), F.max("rooms"), F.min("price"), F.max("price"), F.avg("price")).first()
    assert (stats[0], stats[1], stats[2], stats[3]) == (1, 20, 1, 5)
    assert stats[4] >= 1_000_000 and stats[5] <= 10_000_000
    assert stats[6] == pytest.approx(5_500_000, rel=0.005)
    for column, span in [("floor", 20), ("rooms", 5)]:
        shares = [r["count"] / n for r in rows.groupBy(column).count().collect()]
        assert len(shares) == span and all(abs(s - 1 / span) <= 0.005 for s in shares)


def test_requests_have_no_price_and_zero_rows_is_empty(spark):
    requests = synthesize(spark, *frames(spark), 10, with_price=False)
    assert requests.columns == ["id", "city", "street", "floor", "rooms"]
    assert synthesize(spark, *frames(spark), 0).count() == 0


def test_csv_dictionary_reads_values_exactly(spark, tables, scratch):
    from flatcast.plans.generator import scan_street_dictionary
    from flatcast.sources.dictionaries import read_dictionary

    import csv
    import os

    # A one-column CSV cannot hold a null, so the null row is left out; spaces,
    # quotes and repeats must come back exactly; an empty name reads as null,
    # as Spark's CSV reader treats empty fields by default.
    names = [r[0] for r in scan_street_dictionary(spark, tables).collect() if r[0] is not None]
    os.makedirs(scratch.replace("file:", ""), exist_ok=True)
    path = f"{scratch.replace('file:', '')}/streets.csv"
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle, quoting=csv.QUOTE_ALL, escapechar="\\", doublequote=False)
        writer.writerow(["street_name"])
        writer.writerows([n] for n in names)
    back = [r[0] for r in read_dictionary(spark, path, "street_name").collect()]
    want = [n if n != "" else None for n in names]
    assert sorted(back, key=repr) == sorted(want, key=repr)
