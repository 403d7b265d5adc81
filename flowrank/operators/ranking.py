"""The discounted rank-ordered logit as distributed aggregations.

For each valid race and stage s = 1, 2, 3 (discount λ_s = 1, 0.86, 0.65) the
risk set holds every runner not yet placed: all but ranks 1 .. s-1; runners
ranked 0 (did not finish) or above 3 stay in all stages.  With utilities
``λ_s x·β`` the chance of the runner placed s is a softmax over its risk set.
This is the Plackett-Luce model with discounted later places.

Every quantity of the fit is a sum over races and stages, so one fit step is
one pass: the risk-set rows are partitioned by ``race_id`` once and persisted,
each task reduces its races to one row of partial sums, and the driver adds
one row per partition.  No step shuffles runner rows.

Numerics: utilities are shifted by their risk-set maximum before ``exp``, and
variances are taken around the risk-set mean rather than as E[x²] − E[x]², so
the steps stay accurate even where the softmax is nearly one-hot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowrank.operators.races import whole_races
from flowrank.params import DISCOUNTS, DIRECT_FEATURES, FEATURES, INTERACTIONS
from flowrank.sources.runners import distinct_runners

OUTCOMES = ("null_value", "too_few_runners", "tied_place", "missing_place", "valid")


def feature_columns() -> list[Column]:
    """The fifteen features; no intercept, scaling or centring, and a null input gives a null feature."""
    return [*[F.col(c).cast("double").alias(c) for c in DIRECT_FEATURES], *[(F.col(a) * F.col(b)).alias(name) for name, a, b in INTERACTIONS]]


def runner_features(runners: DataFrame) -> DataFrame:
    """The fifteen-feature model row of every runner, with its race and finishing place."""
    return distinct_runners(runners).select("runner_id", "race_id", F.col("rank").cast("int").alias("rank"), *feature_columns())


def _finite(c: Column) -> Column:
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(math.inf)), F.lit(False))


def all_features_finite(features: Sequence[str] = FEATURES) -> Column:
    """True when every feature column is non-null and finite."""
    cond = F.lit(True)
    for f in features:
        cond = cond & _finite(F.col(f))
    return cond


def race_outcomes(features: DataFrame, race: str = "race_id", rank: str = "rank",
                  feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row per race: its number of runners and ``outcome``, the first failed check or ``valid``.

    A race is valid when every runner has a rank and finite features, it has
    at least three runners, and exactly one runner holds each of places 1-3.
    Checks run in the order null value, too few runners, tied place, missing
    place.  All checks are counts, so this is one aggregation with a map-side
    combine: even a race with very many rows reaches the shuffle as one row
    per map task.
    """
    row_ok = F.col(rank).isNotNull() & all_features_finite(feature_cols)
    per_race = features.groupBy(race).agg(
        F.count(F.lit(1)).alias("runners"),
        F.max(F.when(row_ok, 0).otherwise(1)).alias("_bad"),
        *[F.count(F.when(F.col(rank) == p, 1)).alias(f"_holders{p}") for p in (1, 2, 3)],
    )
    holders = [F.col(f"_holders{p}") for p in (1, 2, 3)]
    outcome = (
        F.when(F.col("_bad") == 1, "null_value")
        .when(F.col("runners") < 3, "too_few_runners")
        .when((holders[0] > 1) | (holders[1] > 1) | (holders[2] > 1), "tied_place")
        .when((holders[0] == 0) | (holders[1] == 0) | (holders[2] == 0), "missing_place")
        .otherwise("valid")
    )
    return per_race.select(race, "runners", outcome.alias("outcome"))


def with_race_outcome(features: DataFrame, race: str = "race_id", rank: str = "rank",
                      feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """Attach each runner's race ``outcome`` (see :func:`race_outcomes`), joined back by race."""
    return features.join(race_outcomes(features, race, rank, feature_cols).select(race, "outcome"), race)


def race_validation_report(features: DataFrame, race: str = "race_id") -> DataFrame:
    """Races and runners per outcome, counted before any fit."""
    return race_outcomes(features, race).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("races"), F.sum("runners").alias("runners"))


def valid_runners(features: DataFrame, race: str = "race_id", feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """Runners of valid races only."""
    judged = with_race_outcome(features, race, feature_cols=feature_cols)
    return judged.where(F.col("outcome") == "valid").drop("outcome")


def _stages(discounts: Sequence[float]) -> Column:
    return F.array(*[F.struct(F.lit(i + 1).alias("stage"), F.lit(float(d)).alias("discount"))
                     for i, d in enumerate(discounts)])


def risk_sets(valid: DataFrame, discounts: Sequence[float] = DISCOUNTS, rank: str = "rank") -> DataFrame:
    """One row per (runner, stage) still competing: everyone but the runners placed before the stage.

    Adds ``stage``, ``discount`` and ``placed`` (the runner's rank equals the stage).
    """
    exploded = valid.withColumn("_st", F.explode(_stages(discounts))).select("*", "_st.stage", "_st.discount").drop(
        "_st")
    still_in = ~((F.col(rank) >= 1) & (F.col(rank) < F.col("stage")))
    return exploded.where(still_in).withColumn("placed", F.col(rank) == F.col("stage"))


def prepare_fit_rows(features: DataFrame, discounts: Sequence[float] = DISCOUNTS, feature_cols: Sequence[str] = FEATURES,
                     race: str = "race_id") -> DataFrame:
    """Risk-set rows of the valid races, partitioned by race and persisted for the fit steps.

    Rows are hash-partitioned by race and sorted by (race, stage) once; every
    fit step then groups by (race, stage) without moving runner rows again.
    """
    valid = valid_runners(features, race, feature_cols)
    rows = risk_sets(valid, discounts).select(race, "stage", "discount", "placed", *feature_cols)
    return rows.repartition(race).sortWithinPartitions(race, "stage").persist(StorageLevel.MEMORY_AND_DISK)


def utility(beta: Sequence[float], feature_cols: Sequence[str]) -> Column:
    total = F.lit(0.0)
    for b, f in zip(beta, feature_cols):
        if b != 0.0:
            total = total + F.lit(float(b)) * F.col(f)
    return total


def _block_totals(pdf: pd.DataFrame, beta: np.ndarray, race: str, feature_cols: Sequence[str]) -> dict[str, np.ndarray]:
    """Totals of the risk-set rows of some whole races, sorted by race and stage."""
    x = pdf[list(feature_cols)].to_numpy(dtype=np.float64)
    lam = pdf["discount"].to_numpy(dtype=np.float64)
    placed = pdf["placed"].to_numpy(dtype=bool)
    new_group = np.ones(len(pdf), dtype=bool)
    new_group[1:] = np.any([pdf[c].to_numpy()[1:] != pdf[c].to_numpy()[:-1] for c in (race, "stage")], axis=0)
    starts = np.flatnonzero(new_group)
    group = np.cumsum(new_group) - 1
    u = lam * (x @ beta)
    m = np.maximum.reduceat(u, starts)
    w = np.exp(u - m[group])
    s0 = np.add.reduceat(w, starts)
    mean = np.add.reduceat(w[:, None] * x, starts, axis=0) / s0[:, None]
    dev = x - mean[group]
    scale = lam * lam * w / s0[group]
    lam_g = lam[starts]
    return {
        "ll": np.sum(u[placed]) - np.sum(m) - np.sum(np.log(s0)),
        "observed": (lam[placed, None] * x[placed]).sum(axis=0),
        "expected": (lam_g[:, None] * mean).sum(axis=0),
        "information": (dev * dev * scale[:, None]).sum(axis=0),
        "matrix": ((dev * scale[:, None]).T @ dev).ravel(),
    }


_TOTALS_SCHEMA = ("ll double, observed array<double>, expected array<double>, information array<double>, "
                  "matrix array<double>")


def stage_totals(rows: DataFrame, beta: Sequence[float], feature_cols: Sequence[str] = FEATURES,
                 race: str = "race_id", cross: bool = False) -> dict:
    """Totals over races and stages at coefficients ``beta``.

    Returns ``observed`` (Σ λ x of the placed runner), ``expected`` (Σ λ E[x]),
    ``information`` (Σ λ² Var[x], the diagonal), ``log_likelihood`` and, when
    ``cross`` is set, the full information matrix.  Expectations are under the
    risk-set softmax of ``λ x·β``.

    Each task reduces its race-partitioned rows with vectorised NumPy (an
    Arrow-batched ``mapInPandas``), some whole races at a time, to one row of
    partial sums, and the driver adds one row per partition.  Weights are ``exp`` of utilities less the
    risk-set maximum, and variances are taken around the risk-set mean, so
    neither overflow nor cancellation occurs.
    """
    k = len(feature_cols)
    b = np.asarray(beta, dtype=np.float64)
    cols = [race, "stage", "discount", "placed", *feature_cols]

    def kernel(frames):
        total = None
        for block in whole_races(frames, race):
            part = _block_totals(block, b, race, feature_cols)
            total = part if total is None else {name: total[name] + value for name, value in part.items()}
        if total is not None:
            yield pd.DataFrame([{name: value.tolist() for name, value in total.items()}])

    parts = rows.select(*cols).mapInPandas(kernel, _TOTALS_SCHEMA).collect()
    ll = 0.0
    observed, expected, information = np.zeros(k), np.zeros(k), np.zeros(k)
    matrix = np.zeros(k * k)
    for p in parts:
        ll += p["ll"]
        observed += np.asarray(p["observed"])
        expected += np.asarray(p["expected"])
        information += np.asarray(p["information"])
        matrix += np.asarray(p["matrix"])
    out = {
        "log_likelihood": float(ll),
        "observed": observed.tolist(),
        "expected": expected.tolist(),
        "information": information.tolist(),
    }
    if cross:
        out["information_matrix"] = matrix.reshape(k, k).tolist()
    return out


def win_probabilities(features: DataFrame, beta: Sequence[float], feature_cols: Sequence[str] = FEATURES,
                      race: str = "race_id") -> DataFrame:
    """Each runner's chance of winning: the softmax of ``x·β`` over its race.

    Only races whose every runner has finite features are scored; rank plays no part.
    """
    w = Window.partitionBy(race)
    ok = features.withColumn("_ok", F.min(F.when(all_features_finite(feature_cols), 1).otherwise(0)).over(w))
    scored = ok.where(F.col("_ok") == 1).withColumn("_u", utility(beta, feature_cols))
    scored = scored.withColumn("_e", F.exp(F.col("_u") - F.max("_u").over(w)))
    return scored.withColumn("p_win", F.col("_e") / F.sum("_e").over(w)).drop("_ok", "_e")
