import datetime as dt

import pytest
from pyspark.sql import functions as F

from flatcast.operators.regression import error_metrics
from flatcast.operators.selection import training_rows, usable
from flatcast.plans import scorer, trainer
from flatcast.plans.model import answerable, fit_price_model, indexer_of, load_model, predict, regressor_of
from flatcast.plans.scorer import decoded_requests
from flatcast.sources.tables import LISTINGS_TABLE, read_table


def listings(spark, tables):
    return read_table(spark, tables, LISTINGS_TABLE).select("city", "street", "floor", "rooms", "price", "created_at")


def test_backtest_matches_one_fit_per_week(spark, tables):
    frame = listings(spark, tables)
    got = {r["as_of"]: r for r in trainer.backtest(frame).collect()}
    weeks = sorted(got)
    assert all(w.weekday() == 6 for w in weeks)
    for as_of in (weeks[0], weeks[len(weeks) // 2], weeks[-1]):
        fit_rows = usable(frame).where((F.col("created_at") >= F.lit(as_of - dt.timedelta(days=28))) & (F.col("created_at") <= F.lit(as_of)))
        model = fit_price_model(fit_rows)
        test_rows = usable(frame).where((F.col("created_at") > F.lit(as_of)) & (F.col("created_at") <= F.lit(as_of + dt.timedelta(days=7))))
        want = error_metrics(predict(model, test_rows, ["price"]), count_name="test_rows").first()
        row = got[as_of]
        assert row["fit_rows"] == fit_rows.count()
        assert row["test_rows"] == want["test_rows"]
        assert row["rmse"] == pytest.approx(want["rmse"], rel=1e-7)
        assert row["mae"] == pytest.approx(want["mae"], rel=1e-7)
        assert row["r2"] == pytest.approx(want["r2"], rel=1e-6, abs=1e-9)


def test_metrics_match_their_definitions(spark):
    rows = spark.createDataFrame([(100, 110.0), (200, 190.0), (300, 330.0)], "price long, prediction double")
    m = error_metrics(rows).first()
    errs = [10.0, -10.0, 30.0]
    assert m["rows"] == 3
    assert m["rmse"] == pytest.approx((sum(e * e for e in errs) / 3) ** 0.5)
    assert m["mae"] == pytest.approx(50 / 3)
    assert m["r2"] == pytest.approx(1 - 1100 / 20000)
    empty = error_metrics(rows.limit(0)).first()
    assert empty["rows"] == 0 and empty["rmse"] is None and empty["r2"] is None


def test_grid_marks_exactly_one_setting(spark, tables):
    grid = trainer.tune_regression_grid(spark, tables).collect()
    assert len(grid) == 12 and sum(r["chosen"] for r in grid) == 1
    best = min(round(r["validation_rmse"], 2) for r in grid)
    first_best = next(r for r in grid if round(r["validation_rmse"], 2) == best)
    assert first_best["chosen"]


def test_training_job_saves_a_model_that_scores_like_the_report(spark, tables, scratch):
    report = trainer.train_price_model(spark, tables, model_path=scratch).first()
    assert report["fit_rows"] + report["holdout_rows"] == training_rows(listings(spark, tables), dt.date(2025, 6, 30)).count()
    saved = scorer.score_requests_batch(spark, tables, model_path=scratch)
    assert saved.count() > 0
    codes = trainer.category_codes(spark, tables, model_path=scratch)
    model = load_model(scratch)
    assert codes.count() == sum(map(len, indexer_of(model).labelsArray))
    stored = {(r["column"], r["label"]): r["code"] for r in codes.collect()}
    requests = answerable(decoded_requests(read_table(spark, tables, "request_messages")))
    unseen = {"city": len(indexer_of(model).labelsArray[0]), "street": len(indexer_of(model).labelsArray[1])}
    b, weights = regressor_of(model).intercept, regressor_of(model).coefficients
    prices = {(r["partition"], r["offset"]): r["prediction"] for r in saved.collect()}
    for r in requests.collect():
        coded = [r["floor"], r["rooms"], *(stored.get((c, r[c]), unseen[c]) for c in ("city", "street"))]
        assert prices.pop((r["partition"], r["offset"])) == pytest.approx(b + sum(w * x for w, x in zip(weights, coded)), rel=1e-9)
    assert not prices
    with pytest.raises(ValueError):
        trainer.train_price_model(spark, tables, as_of="2030-01-01")


def test_saved_model_predicts_like_the_fresh_one(spark, tables):
    loaded = {(r["city"], r["street"], r["floor"], r["rooms"], r["price"], r["created_at"]): r["prediction"] for r in trainer.load_model(spark, tables).collect()}
    rows = training_rows(listings(spark, tables), dt.date(2025, 6, 30))
    fresh = predict(fit_price_model(rows), rows, ["city", "street", "floor", "rooms", "price", "created_at"]).collect()
    assert all(loaded[tuple(r[:6])] == r["prediction"] for r in fresh)


def test_stream_and_batch_scoring_agree(spark, tables):
    batch = sorted((tuple(r) for r in scorer.score_requests_batch(spark, tables).collect()), key=repr)
    from flatcast.plans import streams

    direct = sorted((tuple(r) for r in streams.stream_score_direct(spark, tables).collect()), key=repr)
    assert batch == direct
    fanned = sorted((tuple(r) for r in streams.score_requests_stream(spark, tables).collect()), key=repr)
    assert fanned == sorted(((r[2], r[3]) for r in batch), key=repr)


def test_a_week_without_fit_rows_still_counts_its_test_rows(spark):
    day = dt.date(2024, 3, 1)
    late = [("A", "x", 1, r, 100 * r, day + dt.timedelta(days=30)) for r in range(1, 6)]
    bounds = [(None, None, 1, 1, 1, day - dt.timedelta(days=60)), (None, None, 1, 1, 1, day + dt.timedelta(days=40))]
    frame = spark.createDataFrame(late + bounds, "city string, street string, floor int, rooms int, price long, created_at date")
    got = {r["as_of"]: r for r in trainer.backtest(frame).collect()}
    only_tested = got[dt.date(2024, 3, 24)]
    assert (only_tested["fit_rows"], only_tested["test_rows"], only_tested["rmse"]) == (0, 5, None)
    assert sum(r["test_rows"] for r in got.values()) == 5
    nothing = trainer.backtest(frame.where("city IS NULL")).collect()
    assert nothing and all((r["fit_rows"], r["test_rows"]) == (0, 0) for r in nothing)


def test_training_sets_unusable_rows_aside(spark, tables, scratch):
    report = trainer.train_price_model(spark, tables, model_path=f"{scratch}/model", rejects_path=f"{scratch}/rejects").first()
    aside = sorted(map(tuple, spark.read.parquet(f"{scratch}/rejects").collect()), key=repr)
    assert aside == sorted(map(tuple, trainer.training_rejects(spark, tables).collect()), key=repr) and aside
    assert report["fit_rows"] + report["holdout_rows"] == trainer.training_set(spark, tables).count()
