"""Whole queries over a table folder, against brute-force versions and exact round trips."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatcast.functions.codec import decode_messages
from flatcast.plans import generator, market, scorer, streams, trainer
from flatcast.schemas import LISTING_MESSAGE, REQUEST_MESSAGE
from flatcast.sources.topics import Topic

FEATURES = ["floor", "rooms", "city_index", "street_index"]


@pytest.fixture(scope="module")
def brute_force(spark, tables):
    """Codes and ridge coefficients of the training rows, solved with numpy."""
    rows = trainer.training_set(spark, tables).toPandas()
    codes = trainer.category_codes(spark, tables).toPandas()
    maps = {c: dict(zip(codes[codes["column"] == c].label, codes[codes["column"] == c].code)) for c in ("city", "street")}
    rows["city_index"] = rows.city.map(maps["city"])
    rows["street_index"] = rows.street.map(maps["street"])
    x = rows[FEATURES].to_numpy(float)
    y = rows.price.to_numpy(float)
    mx, my = x.mean(0), y.mean()
    a = np.cov(x.T, bias=True) + np.diag(0.1 / y.std() * x.var(0))
    beta = np.linalg.solve(a, (x - mx).T @ (y - my) / len(y))
    return {"maps": maps, "b": my - mx @ beta, "beta": beta, "x": x, "y": y}


def brute_price(bf, city, street, floor, rooms):
    n_city, n_street = len(bf["maps"]["city"]), len(bf["maps"]["street"])
    codes = [floor, rooms, bf["maps"]["city"].get(city, n_city), bf["maps"]["street"].get(street, n_street)]
    return bf["b"] + float(np.dot(bf["beta"], codes))


def test_ridge_coefficients_and_metrics(spark, tables, brute_force):
    got = {r["term"]: r["coefficient"] for r in trainer.fit_linear_regression(spark, tables).collect()}
    assert got["intercept"] == pytest.approx(brute_force["b"], rel=1e-7)
    assert [got[t] for t in FEATURES] == pytest.approx(list(brute_force["beta"]), rel=1e-6)
    m = trainer.regression_metrics(spark, tables).first()
    err = brute_force["b"] + brute_force["x"] @ brute_force["beta"] - brute_force["y"]
    assert m["rows"] == len(err)
    assert m["rmse"] == pytest.approx(float(np.sqrt(np.mean(err**2))), rel=1e-7)
    assert m["mae"] == pytest.approx(float(np.mean(np.abs(err))), rel=1e-7)
    sst = np.sum((brute_force["y"] - brute_force["y"].mean()) ** 2)
    assert m["r2"] == pytest.approx(float(1 - np.sum(err**2) / sst), rel=1e-7)


def test_request_prices_match_the_brute_force_model(spark, tables, brute_force):
    requests = {(r["partition"], r["offset"]): r for r in scorer.decode_request_messages(spark, tables).collect()}
    answers = scorer.score_requests_batch(spark, tables).collect()
    answerable = [k for k, r in requests.items() if all(r[c] is not None for c in ("city", "street", "floor", "rooms"))]
    assert sorted((a["partition"], a["offset"]) for a in answers) == sorted(answerable)
    for a in answers:
        r = requests[(a["partition"], a["offset"])]
        assert a["prediction"] == pytest.approx(brute_price(brute_force, r["city"], r["street"], r["floor"], r["rooms"]), rel=1e-7)


def test_published_synthetic_messages_decode_to_the_generated_rows(spark, tables):
    rows = generator.synthesize_listings(spark, tables, n=3000, seed=5, id_offset=10)
    messages = generator.publish_synthetic_listings(spark, tables, n=3000, seed=5, id_offset=10)
    back = decode_messages(messages.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)), LISTING_MESSAGE, keep=[])
    assert sorted(back.collect(), key=repr) == sorted(rows.collect(), key=repr)
    requests = generator.publish_synthetic_requests(spark, tables, n=200, seed=5)
    back = decode_messages(requests.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)), REQUEST_MESSAGE, keep=[])
    assert sorted(back.collect(), key=repr) == sorted(generator.synthesize_requests(spark, tables, n=200, seed=5).collect(), key=repr)
    assert generator.publish_synthetic_listings(spark, tables, n=0).count() == 0


def test_published_answers_decode_to_the_scored_requests(spark, tables):
    published = scorer.decode_answers(scorer.publish_answer_messages(spark, tables)).collect()
    scored = scorer.score_requests(spark, tables).collect()
    assert sorted(map(tuple, published), key=repr) == sorted(map(tuple, scored), key=repr)


def test_fanout_rounds_half_to_even_and_keeps_the_double(spark, tables):
    out = scorer.fanout_answers(spark, tables, write_date="2025-07-01").collect()
    assert out and all(r["created_at"] == dt.date(2025, 7, 1) for r in out)
    for r in out:
        assert r["stored_prediction"] == round(r["prediction"])
        assert r["stored_id"] == (str(r["id"]) if r["id"] is not None else None)


def test_fanout_delivers_every_answer_to_topic_and_table(spark, tables, scratch, caplog):
    answers = scorer.score_requests(spark, tables)
    topic, table = Topic("answers", path=f"{scratch}/topic"), f"{scratch}/answers"
    want = sorted((tuple(r) for r in answers.collect()), key=repr)
    with caplog.at_level("INFO"):
        for _ in range(2):
            assert scorer.fan_out(answers, topic, table, "2025-07-01", batch_key="first") == (len(want), len(want))
    assert f"{len(want)} answers sent to answers, {len(want)} rows written to {table}" in caplog.text
    assert sorted((tuple(r) for r in scorer.decode_answers(topic.read(spark)).collect()), key=repr) == want
    stored = spark.read.parquet(table).select("id", "prediction", "created_at").collect()
    text = lambda key: str(key) if key is not None else None
    assert sorted(map(tuple, stored), key=repr) == sorted(((text(k), round(p), dt.date(2025, 7, 1)) for k, p in want), key=repr)
    assert scorer.fan_out(answers.limit(0), topic, table, "2025-07-01") == (0, 0)


def test_stream_batches_cover_every_message(spark, tables):
    reports = streams.stream_foreach_batch(spark, tables, max_per_trigger=1).collect()
    assert sum(r["rows"] for r in reports) == spark.read.parquet(f"{tables}/listing_messages.parquet").count()


def test_random_split_keeps_every_row_once(spark, tables):
    split = trainer.random_train_test_split(spark, tables).collect()
    rows = trainer.training_set(spark, tables).collect()
    assert sorted((tuple(r[:6]) for r in split), key=repr) == sorted((tuple(r) for r in rows), key=repr)
    assert {r["side"] for r in split} == {"train", "test"}


def prices_by_hand(fit, test):
    """The price of each row of `test` by the ridge model of `fit`, solved with numpy."""

    def labels(column):
        counts = fit[column].value_counts()
        return {label: k for k, label in enumerate(sorted(counts.index, key=lambda v: (-counts[v], v)))}

    codes = {c: labels(c) for c in ("city", "street")}
    coded = [rows.assign(**{f"{c}_index": rows[c].map(codes[c]).fillna(len(codes[c])) for c in codes})[FEATURES].to_numpy(float) for rows in (fit, test)]
    x, y = coded[0], fit.price.to_numpy(float)
    beta = np.linalg.solve(np.cov(x.T, bias=True) + np.diag(0.1 / y.std() * x.var(0)), (x - x.mean(0)).T @ (y - y.mean()) / len(y))
    return y.mean() + (coded[1] - x.mean(0)) @ beta


def metrics_by_hand(fit, test):
    """RMSE, MAE and R² of those prices."""
    price = test.price.to_numpy(float)
    err = prices_by_hand(fit, test) - price
    return [np.sqrt(np.mean(err**2)), np.mean(np.abs(err)), 1 - np.sum(err**2) / np.sum((price - price.mean()) ** 2)]


@pytest.fixture(scope="module")
def usable_listings(spark, tables):
    rows = spark.read.parquet(f"{tables}/flat_listings.parquet").toPandas()
    return rows.dropna(subset=["city", "street", "floor", "rooms", "price"])


def assert_priced(priced, fit, test):
    columns = ["city", "street", "floor", "rooms", "price", "created_at"]
    want = test.assign(prediction=prices_by_hand(fit, test)).sort_values(columns)
    got = priced.toPandas().sort_values(columns)
    assert len(got) and got[columns].to_numpy().tolist() == want[columns].to_numpy().tolist()
    assert got.prediction.to_numpy() == pytest.approx(want.prediction.to_numpy(), rel=1e-6)


def test_held_out_listings_are_priced_by_a_model_of_the_others(spark, tables):
    split = trainer.hash_train_test_split(spark, tables).toPandas()
    assert_priced(trainer.holdout_predictions(spark, tables), split[split.side == "train"], split[split.side == "test"])


def test_stored_listings_are_priced_by_the_saved_model(spark, tables, usable_listings):
    assert_priced(scorer.score_stored_listings(spark, tables), trainer.training_set(spark, tables).toPandas(), usable_listings)


@pytest.mark.parametrize("as_of", [None, dt.date(2025, 5, 31)])
def test_evaluation_on_later_listings(spark, tables, usable_listings, as_of):
    day = as_of or spark.read.parquet(f"{tables}/flat_listings.parquet").agg(F.max("created_at")).first()[0] - dt.timedelta(days=7)
    fit = usable_listings[(usable_listings.created_at <= day) & (usable_listings.created_at >= day - dt.timedelta(days=28))]
    test = usable_listings[usable_listings.created_at > day]
    rows, *metrics = trainer.evaluate_model_on_new_listings(spark, tables, as_of=as_of).first()
    assert rows == len(test) > 0
    assert metrics == pytest.approx(metrics_by_hand(fit, test), rel=1e-6)


def test_evaluation_without_rows_to_fit_or_test(spark, tables, usable_listings):
    last = usable_listings.created_at.max()
    assert trainer.evaluate_model_on_new_listings(spark, tables, as_of=last + dt.timedelta(days=1)).first()[:] == (0, None, None, None)
    assert trainer.evaluate_model_on_new_listings(spark, tables, as_of="2020-01-01").first()[:] == (len(usable_listings), None, None, None)


def test_training_without_slips(spark, tables, usable_listings):
    slips = {tuple(r[:6]) for r in market.price_slip_listings(spark, tables).collect()}
    ordinary = usable_listings[[tuple(r) not in slips for r in usable_listings.itertuples(index=False, name=None)]]
    day = spark.read.parquet(f"{tables}/flat_listings.parquet").agg(F.max("created_at")).first()[0] - dt.timedelta(days=7)
    window = lambda rows: rows[(rows.created_at <= day) & (rows.created_at >= day - dt.timedelta(days=28))]
    test = ordinary[ordinary.created_at > day]
    found = {r["model"]: r[1:] for r in trainer.compare_slip_free_training(spark, tables).collect()}
    assert found.keys() == {"all", "without_slips"}
    for model, rows in (("all", usable_listings), ("without_slips", ordinary)):
        assert found[model][:2] == (len(window(rows)), len(test))
        assert found[model][2:] == pytest.approx(metrics_by_hand(window(rows), test), rel=1e-6)


def test_forest_bins_cover_every_code(spark, tables):
    m = trainer.fit_random_forest(spark, tables).first()
    fit_side = trainer.hash_train_test_split(spark, tables).where(F.col("side") == "train")
    labels = fit_side.agg(F.count_distinct("city"), F.count_distinct("street")).first()
    assert m["max_bins"] >= max(labels) + 1
    assert (m["trees"], m["max_depth"]) == (20, 5)
    assert m["holdout_rows"] > 0 and np.isfinite(m["rmse"])
