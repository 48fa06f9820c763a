"""Penalised linear regression solved from aggregated moments.

The sums (count, sum x, sum y, sum x x', sum x y, sum y^2) of all rows, or of
each group of rows, come from one aggregation with map-side combining.  Only
those small sums reach the driver, where any number of penalty settings can be
solved from them: a tuning grid costs one pass instead of one per setting, and
a backtest one pass instead of one per week.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_columns(features: Sequence[str], label: str) -> list[Column]:
    k = len(features)
    y = F.col(label).cast("double")
    xs = [F.col(c).cast("double") for c in features]
    cols = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    cols += [F.sum(xs[j]).alias(f"sx{j}") for j in range(k)]
    cols += [F.sum(xs[j] * y).alias(f"sxy{j}") for j in range(k)]
    cols += [F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}") for i in range(k) for j in range(i, k)]
    return cols


def grouped_moments(rows: DataFrame, group: str, features: Sequence[str], label: str) -> DataFrame:
    return rows.groupBy(group).agg(*moment_columns(features, label))


def merged_moments(summed: int, constants: Sequence[str] = ()) -> list[Column]:
    """Aggregates that add up rows of moments over `summed` features.

    `constants` name columns that hold one value for all listings behind a row
    of moments.  They become further features, without touching the listings.
    """
    value = {summed + j: F.col(c).cast("double") for j, c in enumerate(constants)}
    k = summed + len(constants)

    def total(j: int) -> Column:
        return F.col(f"sx{j}") if j < summed else F.col("n") * value[j]

    cols = [F.sum(c).alias(c) for c in ("n", "sy", "syy")]
    cols += [F.sum(total(j)).alias(f"sx{j}") for j in range(k)]
    cols += [F.sum(F.col(f"sxy{j}") if j < summed else F.col("sy") * value[j]).alias(f"sxy{j}") for j in range(k)]
    cols += [
        F.sum(F.col(f"sxx{i}_{j}") if j < summed else total(i) * value[j]).alias(f"sxx{i}_{j}")
        for i in range(k)
        for j in range(i, k)
    ]
    return cols


def solve_elastic_net(
    moments: dict, k: int, reg_param: float, alpha: float = 0.0, fit_intercept: bool = True
) -> tuple[float, list[float]]:
    """Intercept and coefficients at the exact minimum of the standardised objective.

    (1/2n) sum (y - b - x.beta)^2
        + reg_param * (alpha * sum_j s_j |beta_j| + (1 - alpha) / (2 s_y) * sum_j s_j^2 beta_j^2)

    A constant feature gets a zero coefficient.  A constant label is all
    intercept; without an intercept its size stands in for s_y.

    With an absolute penalty the objective is quadratic for each choice of
    coefficient signs, so every choice is solved and the best consistent one
    taken.  That is 3^k small systems, meant for a handful of features.
    """
    n = float(moments["n"])
    mx = np.array([moments[f"sx{j}"] for j in range(k)], dtype=float) / n
    my = moments["sy"] / n
    second = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            second[i, j] = second[j, i] = moments[f"sxx{i}_{j}"] / n
    cross = np.array([moments[f"sxy{j}"] for j in range(k)], dtype=float) / n
    var_x = np.clip(np.diag(second) - mx * mx, 0.0, None)
    sd_y = np.sqrt(max(moments["syy"] / n - my * my, 0.0))
    if fit_intercept:
        second, cross = second - np.outer(mx, mx), cross - mx * my
    elif sd_y == 0:
        sd_y = abs(my)
    beta = np.zeros(k)
    live = var_x > 1e-12 * np.maximum(1.0, mx * mx)
    if sd_y > 0 and live.any():
        sd_x = np.sqrt(var_x[live])
        a = second[np.ix_(live, live)] / np.outer(sd_x, sd_x) + np.eye(len(sd_x)) * reg_param * (1 - alpha) / sd_y
        beta[live] = _least_penalised(a, cross[live] / sd_x, reg_param * alpha) / sd_x
    return float(my - mx @ beta) if fit_intercept else 0.0, [float(b) for b in beta]


def _least_penalised(a: np.ndarray, r: np.ndarray, weight: float) -> np.ndarray:
    """The w with the least w'aw / 2 - r'w + weight * sum |w_j|."""
    if weight == 0:
        return np.linalg.lstsq(a, r, rcond=None)[0]
    best, least = np.zeros(len(r)), 0.0
    for choice in product((-1.0, 0.0, 1.0), repeat=len(r)):
        signs = np.array(choice)
        used = signs != 0
        if not used.any():
            continue
        w = np.zeros(len(r))
        w[used] = np.linalg.lstsq(a[np.ix_(used, used)], (r - weight * signs)[used], rcond=None)[0]
        value = w @ a @ w / 2 - r @ w + weight * np.abs(w).sum()
        if np.all(w * signs >= 0) and value < least:
            best, least = w, value
    return best
