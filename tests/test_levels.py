"""Price levels, the models on them and price ranges, against values worked out without Spark."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from flatcast.operators.medians import group_percentiles
from flatcast.plans import levels
from flatcast.plans.market import with_price_slips
from flatcast.plans.trainer import before_and_after

LISTING = "city string, street string, floor int, rooms int, price long, created_at date"
DAY = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def market(spark):
    """Made-up listings of 70 days: most in one city, with repeated rows, missing fields and a place offered once."""
    choice = random.Random(8)
    rows = []
    for _ in range(1_500):
        city, street = choice.choice(["Бор"] * 6 + ["бор ", "Яр", "Луг"]), choice.choice("xyz")
        floor, rooms = choice.randrange(1, 20), choice.randrange(1, 4)
        base = {"Яр": 2_000_000, "Луг": 3_000_000}.get(city, 5_000_000) + 100_000 * "xyz".index(street)
        price = base + 700_000 * rooms + 20_000 * floor + choice.randrange(-90_000, 90_000)
        rows.append((city, street, floor, rooms, price, DAY - dt.timedelta(choice.randrange(70))))
    rows += rows[:40] + [("Бор", None, 1, 1, 9, DAY), ("Once", "x", 1, 1, 4_000_000, DAY), ("Бор", "x", 1, 1, 5_000_000, None)]
    cities = spark.createDataFrame([("Бор", None)], "city string, region string")
    streets = spark.createDataFrame([("x",)], "street_name string")
    return rows, spark.createDataFrame(rows, LISTING), cities, streets


def expected_levels(rows, city, street, day):
    if day is None:
        return None, None
    usable = [r for r in rows if None not in r and 1 <= (day - r[5]).days <= 28]
    town = [r for r in usable if r[0].strip().lower() == city.strip().lower()]
    median = lambda some, other: float(statistics.median(r[4] for r in some)) if some else other
    city_price = median(town, median(usable, None))
    return city_price, median([r for r in town if r[1] == street], city_price)


def test_levels_are_medians_of_the_four_weeks_before(market):
    rows, listings, cities, streets = market
    found = [tuple(r) for r in levels.with_price_levels(listings, cities, streets).collect()]
    want = [(*r, *expected_levels(rows, r[0], r[1], r[5])) for r in rows if None not in r[:5]]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_percentiles_equal_sorting(spark):
    choice = random.Random(9)
    groups = {g: [choice.randrange(40) / 8 for _ in range(n)] for g, n in (("a", 1), ("b", 30), ("c", 997))}
    frame = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = {r["g"]: (r["low"], r["all"]) for r in group_percentiles(frame, ["g"], "v", {"low": 10, "all": 100}).collect()}
    assert found == {g: (sorted(v)[-(-len(v) // 10) - 1], max(v)) for g, v in groups.items()}


def ridge(rows, features):
    """The standardised ridge fit, solved in closed form."""
    x, y = np.array([[r[f] for f in features] for r in rows], float), np.array([r["price"] for r in rows], float)
    z = (x - x.mean(0)) / x.std(0)
    w = np.linalg.solve(z.T @ z / len(y) + np.eye(len(features)) * 0.1 / y.std(), z.T @ (y - y.mean()) / len(y)) / x.std(0)
    return lambda row: y.mean() + (np.array([row[f] for f in features], float) - x.mean(0)) @ w


def test_level_model_and_ranges_equal_a_closed_form(market):
    _, listings, cities, streets = market
    day = DAY - dt.timedelta(7)
    rows = levels.model_rows(listings, cities, streets, day)
    fit_rows, test_rows = before_and_after(rows, day)
    price = ridge(fit_rows.collect(), levels.LEVEL_FEATURES)
    tested = test_rows.collect()
    fitted = levels._level_prediction(levels.fit_level_model(fit_rows))
    found = test_rows.select(fitted).collect()
    assert [r[0] for r in found] == pytest.approx([price(r) for r in tested], rel=1e-6)
    ranges = {r["rooms"]: (r["low"], r["high"]) for r in levels.price_ranges(test_rows, fitted).collect()}
    assert set(ranges) == {None, 1, 2, 3}
    for rooms, bounds in ranges.items():
        ratios = sorted(r["price"] / price(r) for r in tested if rooms in (None, r["rooms"]))
        assert bounds == pytest.approx([ratios[-(-len(ratios) * p // 100) - 1] for p in (10, 90)], rel=1e-6)


def test_code_models_get_the_same_listings_without_their_levels(market):
    _, listings, cities, streets = market
    day = DAY - dt.timedelta(7)
    found = levels.code_rows(with_price_slips(listings, cities), day)
    for end in (day, day - dt.timedelta(28)):
        for some, levelled in zip(before_and_after(found, end), before_and_after(levels.model_rows(listings, cities, streets, end), end)):
            assert sorted(some.collect()) == sorted(levelled.select(*some.columns).collect()) != []
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_streets_are_left_out_when_prices_are_put_in_order(market, monkeypatch):
    rows, listings, cities, streets = market
    ordered, medians = [], levels.group_medians
    monkeypatch.setattr(levels, "group_medians", lambda frame, groups, *args, **more: ordered.append(groups) or medians(frame, groups, *args, **more))
    found = {(r["_city"], r["_street"]): r["_level"] for r in levels.next_day_levels(listings, cities, streets).collect()}
    assert ordered == [["_city", "_day"]]
    after = DAY + dt.timedelta(1)
    for city, street in found:
        want = expected_levels(rows, city or "nowhere", street, after)[1]
        assert found[city, street] == want
    assert {(None, None), ("Бор", None), ("Бор", "x")} <= set(found)


@pytest.fixture(scope="module")
def market_folder(spark, market):
    from flatcast.session import run_folder

    folder = run_folder(spark, "test-market")
    _, listings, cities, streets = market
    for name, frame in (("flat_listings", listings), ("city_names", cities), ("street_names", streets)):
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_the_model_in_use_prices_requests_and_stays_if_it_is_best(spark, market, market_folder, scratch):
    rows, listings, cities, streets = market
    report = {r["model"]: r for r in levels.promote_best_price_model(spark, market_folder, path=scratch).collect()}
    assert [name for name, r in report.items() if r["in_use"]] == [min(report, key=lambda name: report[name]["rmse"])] == ["price_levels"]
    assert len({r["test_rows"] for r in report.values()}) == 1 and report["codes"]["fit_rows"] == report["price_levels"]["fit_rows"]

    requests = spark.createDataFrame([(1, " БОР", "y", 3, 2), (2, "nowhere", "x", 3, 2), (3, None, "x", 1, 1)], "id long, city string, street string, floor int, rooms int")
    priced = {r["id"]: r["prediction"] for r in levels.price_with_model_in_use(requests, scratch, cities, streets).collect()}
    day = DAY - dt.timedelta(7)
    price = ridge(before_and_after(levels.model_rows(listings, cities, streets, day), day)[0].collect(), levels.LEVEL_FEATURES)
    for key, place in ((1, ("Бор", "y")), (2, ("nowhere", "x"))):
        city_price, street_price = expected_levels(rows, *place, DAY + dt.timedelta(1))
        want = price({"floor": 3, "rooms": 2, "city_price": city_price, "street_price": street_price})
        assert priced.pop(key) == pytest.approx(want, rel=1e-6)
    assert not priced

    # Without later listings nothing can be measured, so the model in use stays.
    before = spark.read.parquet(f"{scratch}/in_use").collect()
    later = levels.promote_best_price_model(spark, market_folder, as_of=DAY, path=scratch).collect()
    assert [(r["model"], r["test_rows"], r["rmse"]) for r in later if r["in_use"]] == [("saved", 0, None)]
    assert spark.read.parquet(f"{scratch}/in_use").collect() == before


def test_a_code_model_can_be_in_use(spark, market, scratch):
    from flatcast.plans.model import fit_price_model, predict

    _, listings, cities, streets = market
    model = fit_price_model(listings.where("street is not null"))
    levels.put_in_use(model, None, scratch)
    requests = listings.select("city", "street", "floor", "rooms").where("street is not null").limit(5)
    found = levels.price_with_model_in_use(requests, scratch, cities, streets)
    assert sorted(found.collect()) == sorted(predict(model, requests).collect())
