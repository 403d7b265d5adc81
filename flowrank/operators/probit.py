"""Win chances under normal utilities (the probit win model), without pairing runners.

Each runner's utility is ``u = x·β`` plus independent standard normal noise,
and its chance of winning is

    p_i = ∫ φ(t − u_i) Π_{j≠i} Φ(t − u_j) dt.

Per race the product over rivals is ``exp(S(t) − log Φ(t − u_i))`` with
``S(t) = Σ_j log Φ(t − u_j)`` over the whole field, so the work per race is
runners × nodes, never runners².  The integral uses the trapezoidal rule on
a grid of step ``GRID_STEP`` reaching ``TAIL`` standard deviations past the
race's extreme utilities.  The integrand is smooth and bell-shaped, and the
trapezoidal error for such a bump of width σ is about exp(−2π²σ²/h²); the
winner's density narrows as the field grows (σ ≈ 0.4 for two dozen runners),
and h = 0.25 keeps the error far below 1e-12 there.

The fit maximises the sum over valid races of log p of the winner.  Gradient
and Hessian are analytic and come from the same values on the grid, so a
Newton step is one pass over the race-partitioned rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowrank.functions.normal import log_cdf, log_pdf
from flowrank.operators.races import whole_races
from flowrank.operators.ranking import all_features_finite, valid_runners
from flowrank.params import FEATURES

GRID_STEP = 0.25
TAIL = 9.0


def _layout(race_ids: np.ndarray):
    new_race = np.ones(len(race_ids), dtype=bool)
    new_race[1:] = race_ids[1:] != race_ids[:-1]
    starts = np.flatnonzero(new_race)
    return starts, np.cumsum(new_race) - 1


def _grid(u: np.ndarray, starts: np.ndarray, group: np.ndarray):
    lo = np.minimum.reduceat(u, starts) - TAIL
    hi = np.maximum.reduceat(u, starts) + TAIL
    nodes = int(np.ceil((hi - lo).max() / GRID_STEP)) + 1
    t = lo[group][:, None] + GRID_STEP * np.arange(nodes)[None, :]
    return t


def race_win_chances(u: np.ndarray, race_ids: np.ndarray) -> np.ndarray:
    """p_win of every runner; rows must be grouped by race."""
    starts, group = _layout(race_ids)
    t = _grid(u, starts, group)
    d = t - u[:, None]
    a = log_cdf(d)
    s = np.add.reduceat(a, starts, axis=0)
    return GRID_STEP * np.exp(log_pdf(d) + s[group] - a).sum(axis=1)


def winner_terms(x: np.ndarray, race_ids: np.ndarray, winner: np.ndarray, beta: np.ndarray, curvature: bool = False):
    """Sum over races of log p(winner) and its gradient in β, and with ``curvature`` its Hessian.

    Rows are grouped by race, with one winner each.
    """
    starts, group = _layout(race_ids)
    u = x @ beta
    t = _grid(u, starts, group)
    d = t - u[:, None]
    a = log_cdf(d)
    s = np.add.reduceat(a, starts, axis=0)
    w = np.flatnonzero(winner)
    kern = np.exp(log_pdf(d[w]) + s - a[w])
    p = GRID_STEP * kern.sum(axis=1)
    # How the integrand's logarithm changes with each runner's utility, averaged over the nodes by their share of p.
    share = GRID_STEP * kern / p[:, None]
    slope = -np.exp(log_pdf(d) - a)
    bend = slope * (d - slope) if curvature else None
    slope[w] = d[w]
    weight = (share[group] * slope).sum(axis=1)
    found = float(np.log(p).sum()), weight @ x
    if not curvature:
        return found
    bend[w] = -1.0
    hessian = x.T @ ((share[group] * bend).sum(axis=1)[:, None] * x)
    # The spread of the gradient over the nodes of each race.
    for race, (start, end) in enumerate(zip(starts, [*starts[1:], len(x)], strict=True)):
        spread = (slope[start:end] - weight[start:end, None]).T @ x[start:end]
        hessian += spread.T @ (share[race][:, None] * spread)
    return *found, hessian


def probit_win_probabilities(features: DataFrame, beta: Sequence[float], feature_cols: Sequence[str] = FEATURES,
                             race: str = "race_id") -> DataFrame:
    """Each runner's probit chance of winning, for races whose runners all have finite features."""
    w = Window.partitionBy(race)
    ok = features.withColumn("_ok", F.min(F.when(all_features_finite(feature_cols), 1).otherwise(0)).over(w))
    scored = ok.where(F.col("_ok") == 1).select(
        "runner_id", race, sum((F.lit(float(b)) * F.col(f) for b, f in zip(beta, feature_cols)), F.lit(0.0)).alias("u"))

    def kernel(frames):
        for block in whole_races(frames, race):
            yield block[["runner_id", race]].assign(p_win=race_win_chances(block["u"].to_numpy(np.float64), block[race].to_numpy()))

    return scored.repartition(race).sortWithinPartitions(race, "runner_id").mapInPandas(kernel, f"runner_id bigint, {race} bigint, p_win double")


def prepare_winner_rows(features: DataFrame, feature_cols: Sequence[str] = FEATURES, race: str = "race_id") -> DataFrame:
    """Runners of valid races with a winner flag, partitioned by race and persisted for the fit."""
    rows = valid_runners(features, race, feature_cols).select(race, (F.col("rank") == 1).alias("winner"),
                                                             *feature_cols)
    return rows.repartition(race).sortWithinPartitions(race).persist(StorageLevel.MEMORY_AND_DISK)


def winner_totals(rows: DataFrame, beta: np.ndarray, feature_cols: Sequence[str] = FEATURES,
                  race: str = "race_id") -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and Hessian at ``beta``: one pass, one partial row per task."""
    k = len(feature_cols)

    def kernel(frames):
        ll, gradient, hessian = 0.0, np.zeros(k), np.zeros((k, k))
        for block in whole_races(frames, race):
            x, ids, win = block[list(feature_cols)].to_numpy(np.float64), block[race].to_numpy(), block["winner"].to_numpy(bool)
            terms = winner_terms(x, ids, win, beta, curvature=True)
            ll, gradient, hessian = ll + terms[0], gradient + terms[1], hessian + terms[2]
        yield pd.DataFrame({"ll": [ll], "gradient": [gradient.tolist()], "hessian": [hessian.tolist()]})

    parts = rows.select(race, "winner", *feature_cols).mapInPandas(
        kernel, "ll double, gradient array<double>, hessian array<array<double>>").collect()
    return (sum((p["ll"] for p in parts), 0.0), sum((np.array(p["gradient"]) for p in parts), np.zeros(k)),
            sum((np.array(p["hessian"]) for p in parts), np.zeros((k, k))))
