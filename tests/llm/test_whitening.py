"""Whitened embeddings against an eigendecomposition of the covariance."""

import math

import numpy as np
import pytest

from flatcast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if c is None else float(c) for c in v], 0, "") for k, v in enumerate(vectors)], SCHEMA)


def check(spark, vectors, components, directions):
    """`directions`: in how many the vectors vary."""
    good = {k: v for k, v in enumerate(vectors) if v is not None and len(v) and all(c is not None and math.isfinite(c) for c in v)}
    x = {k: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for k, v in good.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    rows = whiten(frame(spark, vectors), components).collect()
    found = min(components, directions)
    assert sorted((r["vec_id"], r["component"]) for r in rows) == [(k, c + 1) for k in sorted(x) for c in range(found)]
    signs = {}
    for r in rows:
        c = r["component"] - 1
        place = (x[r["vec_id"]] - fit.mean(0)) @ axes[:, c] / math.sqrt(values[c])
        if abs(place) > 1e-6:
            signs.setdefault(c, set()).add(np.sign(place * r["whitened"]))
        assert abs(r["whitened"]) == pytest.approx(abs(place), abs=1e-9)
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r["n"] == len(fit) and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], fit.sum(0)))
    assert all(len(s) == 1 for s in signs.values())


def test_random_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    vectors = list(random.normal(size=(300, 12)) * np.linspace(0.2, 3, 12))
    # Repeated rows count once in the fit; broken ones are left out.
    vectors += [vectors[0]] * 200 + [None, [1.0] * 11 + [None], [math.nan] * 12, [math.inf] + [0.0] * 11]
    check(spark, vectors, 4, 12)


def test_few_directions(spark):
    random = np.random.default_rng(6)
    check(spark, list(random.normal(size=(3, 8))), 4, 2)


def test_equal_deviations_are_all_found(spark):
    # Along each of five axes the vectors vary alike, so any five orthogonal directions are components.
    vectors = [s * row for row in np.eye(5) for s in (-1.0, 1.0)]
    rows = whiten(frame(spark, vectors), 5).collect()
    assert len(rows) == 50 and {round(r["explained"], 9) for r in rows} == {0.2}
    assert max(r["identity_error"] for r in rows) < 1e-9


def test_no_variance(spark):
    for vectors in ([], [[1.0, 2.0]] * 5, [None], [[]]):
        assert whiten(frame(spark, vectors)).count() == 0
