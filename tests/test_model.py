import numpy as np
import pytest
from pyspark.sql import functions as F

from flatcast.operators.moments import moment_columns, solve_elastic_net
from flatcast.plans import trainer
from flatcast.plans.model import answerable, fit_price_model, indexer_of, load_model, predict, regressor_of, save_model, saved_codes
from flatcast.schemas import FEATURE_COLUMNS

# A hand-checkable market: price = 1,000,000 + 50,000 floor + 1,000,000 rooms
# + 200,000 city code + 10,000 street code, with codes A=0, B=1, C=2 and x=0, y=1.
LISTINGS = [
    ("A", "x", 1, 1, 2050000),
    ("A", "y", 5, 2, 3260000),
    ("A", "x", 9, 3, 4450000),
    ("A", "x", 2, 4, 5100000),
    ("B", "y", 3, 1, 2360000),
    ("B", "x", 7, 2, 3550000),
    ("B", "x", 20, 5, 7200000),
    ("C", "y", 4, 3, 4610000),
]
REQUESTS = [(101, "B", "y", 10, 2), (102, "Z", "x", 1, 1), (103, None, "x", 1, 1), (105, "B", "x", 2, 3)]
EXPECTED = {101: 3710000.0, 102: 2650000.0, 105: 4300000.0}
SCHEMA = "city string, street string, floor int, rooms int, price long"
REQUEST_SCHEMA = "id long, city string, street string, floor int, rooms int"


@pytest.fixture(scope="module")
def exact_model(spark):
    return fit_price_model(spark.createDataFrame(LISTINGS, SCHEMA), reg_param=0.0)


def test_exact_fit_recovers_the_market(exact_model):
    lr = regressor_of(exact_model)
    assert lr.intercept == pytest.approx(1_000_000, rel=1e-6)
    assert list(lr.coefficients) == pytest.approx([50_000, 1_000_000, 200_000, 10_000], rel=1e-6)


def test_requests_use_training_codes_and_order(spark, exact_model):
    requests = spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)
    got = {r["id"]: r["prediction"] for r in predict(exact_model, answerable(requests), ["id"]).collect()}
    assert set(got) == set(EXPECTED)
    for key, value in EXPECTED.items():
        assert got[key] == pytest.approx(value, rel=1e-6)


def test_a_price_does_not_depend_on_its_batch(spark, exact_model):
    alone = spark.createDataFrame(REQUESTS[:1], REQUEST_SCHEMA)
    together = spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)
    a = predict(exact_model, answerable(alone), ["id"]).first()["prediction"]
    b = {r["id"]: r["prediction"] for r in predict(exact_model, answerable(together), ["id"]).collect()}[101]
    assert a == b


def test_reloaded_model_predicts_identically(spark, exact_model, scratch):
    save_model(exact_model, scratch)
    save_model(exact_model, scratch)
    requests = answerable(spark.createDataFrame(REQUESTS, REQUEST_SCHEMA))
    before = sorted(predict(exact_model, requests, ["id"]).collect())
    after = sorted(predict(load_model(scratch), requests, ["id"]).collect())
    assert before == after


def test_the_latest_saved_model_is_loaded_and_earlier_ones_stay(spark, exact_model, scratch):
    other = fit_price_model(spark.createDataFrame(LISTINGS[:3], SCHEMA))
    first, second = save_model(exact_model, scratch), save_model(other, scratch)
    assert regressor_of(load_model(scratch)).coefficients == regressor_of(other).coefficients
    assert regressor_of(load_model(scratch, first)).coefficients == regressor_of(exact_model).coefficients
    # A save that was cut short leaves a pipeline without codes.
    other.save(f"{scratch}/pipelines/v9")
    for version, model in ((first, exact_model), (second, other), (None, other)):
        known = {(column, label): code for column, label, code in saved_codes(scratch, version).collect()}
        labels = zip(("city", "street"), indexer_of(model).labelsArray)
        assert known == {(column, label): code for column, names in labels for code, label in enumerate(names)}


def test_saving_keeps_other_files_in_the_folder(spark, exact_model, scratch):
    spark.range(3).write.parquet(f"{scratch}/notes")
    save_model(exact_model, scratch)
    assert spark.read.parquet(f"{scratch}/notes").count() == 3


def synthetic_market(seed=7, n=3000):
    rng = np.random.default_rng(seed)
    cities = rng.choice(["Север", "Юг", "Запад", "Восток", "Центр"], n, p=[0.4, 0.25, 0.15, 0.12, 0.08])
    streets = rng.choice([f"street {i}" for i in range(12)], n)
    floor = rng.integers(1, 26, n)
    rooms = rng.integers(0, 7, n)
    price = 900_000 + 40_000 * floor + 1_100_000 * rooms + rng.normal(0, 300_000, n)
    return [(str(c), str(s), int(f), int(r), int(p)) for c, s, f, r, p in zip(cities, streets, floor, rooms, price)]


def coded_arrays(rows, model):
    labels = model.stages[0].labelsArray
    maps = [{l: i for i, l in enumerate(ls)} for ls in labels]
    x = np.array([[f, r, maps[0][c], maps[1][s]] for c, s, f, r, _ in rows], dtype=float)
    y = np.array([p for *_, p in rows], dtype=float)
    return x, y


def objective(x, y, b, beta, reg, alpha):
    n = len(y)
    sx, sy = x.std(axis=0), y.std()
    resid = y - b - x @ beta
    return resid @ resid / (2 * n) + reg * (alpha * np.sum(sx * np.abs(beta)) + (1 - alpha) / (2 * sy) * np.sum(sx**2 * beta**2))


def coordinate_descent(x, y, reg, alpha, fit_intercept=True, steps=20000):
    mx, my, sx, sy = x.mean(0), y.mean(), x.std(0), y.std()
    if not fit_intercept:
        mx, my = np.zeros_like(mx), 0.0
    z, t = (x - mx) / sx, (y - my) / sy
    n, k = z.shape
    g, r = z.T @ z / n, z.T @ t / n
    lam = reg / sy
    w = np.zeros(k)
    for _ in range(steps):
        before = w.copy()
        for j in range(k):
            rho = r[j] - g[j] @ w + g[j, j] * w[j]
            w[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0.0) / (g[j, j] + lam * (1 - alpha))
        if np.array_equal(before, w):
            break
    beta = w * sy / sx
    return my - mx @ beta, beta


def test_ridge_matches_the_closed_form(spark):
    rows = synthetic_market()
    model = fit_price_model(spark.createDataFrame(rows, SCHEMA), reg_param=0.1)
    x, y = coded_arrays(rows, model)
    mx, my = x.mean(0), y.mean()
    a = np.cov(x.T, bias=True) + np.diag(0.1 / y.std() * x.var(0))
    beta = np.linalg.solve(a, (x - mx).T @ (y - my) / len(y))
    lr = regressor_of(model)
    assert list(lr.coefficients) == pytest.approx(list(beta), rel=1e-7)
    assert lr.intercept == pytest.approx(my - mx @ beta, rel=1e-7)


@pytest.mark.parametrize("alpha", [0.3, 1.0])
def test_elastic_net_reaches_the_objective_minimum(spark, alpha):
    rows = synthetic_market(seed=11)
    reg = 50_000.0
    model = fit_price_model(spark.createDataFrame(rows, SCHEMA), reg_param=reg, elastic_net_param=alpha)
    x, y = coded_arrays(rows, model)
    lr = regressor_of(model)
    spark_obj = objective(x, y, lr.intercept, lr.coefficients.toArray(), reg, alpha)
    b, beta = coordinate_descent(x, y, reg, alpha)
    best = objective(x, y, b, beta, reg, alpha)
    assert spark_obj <= best * (1 + 1e-6)
    assert list(lr.coefficients) == pytest.approx(list(beta), rel=1e-5, abs=1e-2)


def test_moments_ridge_matches_spark(spark):
    rows = synthetic_market(seed=3)
    frame = spark.createDataFrame(rows, SCHEMA)
    model = fit_price_model(frame, reg_param=0.1)
    m = model.stages[0].transform(frame).agg(*moment_columns(FEATURE_COLUMNS, "price")).first().asDict()
    b, beta = solve_elastic_net(m, 4, 0.1)
    lr = regressor_of(model)
    assert beta == pytest.approx(list(lr.coefficients), rel=1e-7)
    assert b == pytest.approx(lr.intercept, rel=1e-7)


def test_constant_feature_gets_zero(spark):
    rows = [(c, "one street", f, r, p) for c, _, f, r, p in synthetic_market(seed=5, n=500)]
    model = fit_price_model(spark.createDataFrame(rows, SCHEMA), reg_param=0.1)
    assert regressor_of(model).coefficients[3] == 0.0
    frame = spark.createDataFrame(rows, SCHEMA)
    m = model.stages[0].transform(frame).agg(*moment_columns(FEATURE_COLUMNS, "price")).first().asDict()
    assert solve_elastic_net(m, 4, 0.1)[1][3] == 0.0


def test_no_training_rows_is_an_error(spark):
    with pytest.raises(ValueError):
        fit_price_model(spark.createDataFrame([], SCHEMA))


@pytest.mark.parametrize("fit_intercept", [True, False])
@pytest.mark.parametrize("reg, alpha", [(0.1, 0.0), (0.1, 0.3), (200_000.0, 0.3), (200_000.0, 1.0)])
def test_settings_solved_from_sums_reach_the_minimum(spark, fit_intercept, reg, alpha):
    rows = synthetic_market(seed=13, n=800)
    frame = spark.createDataFrame(rows, SCHEMA)
    model = fit_price_model(frame)
    m = model.stages[0].transform(frame).agg(*moment_columns(FEATURE_COLUMNS, "price")).first().asDict()
    b, beta = solve_elastic_net(m, 4, reg, alpha, fit_intercept)
    want_b, want = coordinate_descent(*coded_arrays(rows, model), reg, alpha, fit_intercept)
    assert beta == pytest.approx(list(want), rel=1e-7, abs=1e-5)
    assert b == pytest.approx(want_b, rel=1e-7, abs=1e-5)


def test_tuning_picks_what_independent_fits_pick(spark, tables):
    codes = {(r["column"], r["label"]): r["code"] for r in trainer.category_codes(spark, tables).collect()}
    sides = {"train": [], "test": []}
    for r in trainer.hash_train_test_split(spark, tables).where(F.col("price").isNotNull()).collect():
        sides[r["side"]].append([r["floor"], r["rooms"], codes["city", r["city"]], codes["street", r["street"]], r["price"]])
    fit, held = (np.array(sides[s], dtype=float) for s in ("train", "test"))
    grid = trainer.tune_regression_grid(spark, tables).collect()
    want = []
    for r in grid:
        b, beta = coordinate_descent(fit[:, :4], fit[:, 4], r["reg_param"], r["elastic_net_param"], r["fit_intercept"])
        want.append(float(np.sqrt(np.mean((held[:, 4] - b - held[:, :4] @ beta) ** 2))))
    assert [r["validation_rmse"] for r in grid] == pytest.approx(want, abs=1e-4)
    rounded = [round(v, 2) for v in want]
    assert [r["chosen"] for r in grid].index(True) == rounded.index(min(rounded))
