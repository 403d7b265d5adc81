"""Ranking-model jobs: feature rows, race checks, fits and win chances.

Each job takes the session and a folder holding the ``runners`` table.  Fits
run a short loop on the driver over 15 coefficients; every step is one Spark
aggregation over the race-partitioned, persisted risk-set rows, and only a
row of totals is collected.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrank.operators import ranking
from flowrank.operators.races import forecast_places
from flowrank.params import DISCOUNTS, FEATURES, FIT_STEPS, TRAINING_ROWS
from flowrank.sources.runners import distinct_runners
from flowrank.sources.tables import read_table
from flowrank.sources.text import ENTRANT_SCHEMA, read_entrants_csv

log = logging.getLogger(__name__)

# A feature with less information than this has none that rounding leaves intact.
LEAST_INFORMATION = 1e-6

PREFIX_ORDER = ("date_value", "race_no", "race_id", "runner_id")


class NoMaximumError(RuntimeError):
    """The likelihood has no finite maximiser (it keeps rising along some direction)."""


def runners(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "runners")


def runner_features(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.runner_features(runners(spark, tables))


def race_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.race_validation_report(runner_features(spark, tables))


def race_risk_sets(spark: SparkSession, tables: str, discounts: Sequence[float] = DISCOUNTS) -> DataFrame:
    valid = ranking.valid_runners(runner_features(spark, tables))
    return ranking.risk_sets(valid, discounts).select("race_id", "stage", "runner_id", "discount", "placed")


def prefix_runners(df: DataFrame, n: int = TRAINING_ROWS, order: Sequence[str] = PREFIX_ORDER) -> DataFrame:
    """The first ``n`` distinct runners in ``order`` (a cut may split a race).

    ``orderBy().limit()`` plans as a top-n: each task keeps its best ``n`` rows
    and only those are merged, so the cost is bounded by ``n`` per task.
    """
    return distinct_runners(df).orderBy(*order).limit(n)


def training_prefix(spark: SparkSession, tables: str, n: int = TRAINING_ROWS) -> DataFrame:
    kept = prefix_runners(runners(spark, tables), n).select(*PREFIX_ORDER)
    w = Window.orderBy(*PREFIX_ORDER)
    return kept.select("runner_id", "race_id", "date_value", "race_no", F.row_number().over(w).cast("bigint").alias(
        "position"))


def _per_feature(spark: SparkSession, values: Sequence[float], column: str,
                 features: Sequence[str] = FEATURES) -> DataFrame:
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, values)],
                                 f"feature string, {column} double")


def _beta(beta: Sequence[float] | None, k: int = len(FEATURES)) -> list[float]:
    if beta is None:
        return [0.0] * k
    if len(beta) != k:
        raise ValueError(f"beta needs {k} values")
    return [float(b) for b in beta]


def _totals(features: DataFrame, beta: Sequence[float]) -> dict:
    rows = ranking.prepare_fit_rows(features)
    try:
        return ranking.stage_totals(rows, beta)
    finally:
        rows.unpersist()


def observed_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Σ over races and stages of λ × the feature of the runner placed at that stage."""
    t = _totals(runner_features(spark, tables), _beta(None))
    return _per_feature(spark, t["observed"], "observed")


def expected_totals(spark: SparkSession, tables: str, beta: Sequence[float] | None = None) -> DataFrame:
    """Σ over races and stages of λ × the model-expected feature of the placed runner."""
    t = _totals(runner_features(spark, tables), _beta(beta))
    return _per_feature(spark, t["expected"], "expected")


def information_diagonal(spark: SparkSession, tables: str, beta: Sequence[float] | None = None) -> DataFrame:
    """Σ over races and stages of λ² × the model variance of each feature in the risk set."""
    t = _totals(runner_features(spark, tables), _beta(beta))
    return _per_feature(spark, t["information"], "information")


def fell(trace: Sequence[tuple], k: int) -> bool:
    """Whether step ``k`` lowered the likelihood by more than rounding can."""
    if k == 0 or trace[k][0] == trace[k - 1][0]:
        return False
    return trace[k][1] < trace[k - 1][1] - 1e-6 * abs(trace[k - 1][1])


def diagonal_steps(rows: DataFrame, steps: int = FIT_STEPS, init: Sequence[float] | None = None,
                   feature_cols: Sequence[str] = FEATURES) -> list[tuple]:
    """Run ``steps`` simultaneous diagonal Newton updates; return ``(beta, log_likelihood)`` per iterate.

    β ← β + (observed − expected) / information, per feature; a feature with less
    than ``LEAST_INFORMATION`` keeps its value in that step.  There is no
    convergence test, as in the shipped model job; a fall of the likelihood is
    logged as a warning.
    """
    beta = _beta(init, len(feature_cols))
    trace = []
    for k in range(steps + 1):
        t = ranking.stage_totals(rows, beta, feature_cols)
        trace.append((list(beta), t["log_likelihood"]))
        if fell(trace, k):
            log.warning("log-likelihood fell at step %d: %.6f -> %.6f", k, trace[-2][1], t["log_likelihood"])
        if k == steps:
            break
        beta = [b + (o - e) / i if i >= LEAST_INFORMATION else b
                for b, o, e, i in zip(beta, t["observed"], t["expected"], t["information"])]
    return trace


def require_maximum(start: np.ndarray, end: np.ndarray, least: float = 1e-7) -> None:
    """Raise :class:`NoMaximumError` if information present at zero has vanished where the fit stopped.

    Along such a direction the likelihood still rises, only too little to be
    seen in double precision.  A direction without information from the start
    is flat and does no harm.
    """
    values, vectors = np.linalg.eigh(start)
    informed = values > 1e-12 * max(values.max(), 0.0)
    scaled = vectors[:, informed] / np.sqrt(values[informed])
    if informed.any() and np.linalg.eigvalsh(scaled.T @ end @ scaled).min() < least:
        raise NoMaximumError("the likelihood keeps rising along a direction: it has no finite maximiser")


def newton_fit(rows: DataFrame, init: Sequence[float] | None = None, tol: float = 1e-10, max_iter: int = 100,
               max_norm: float = 1e8, feature_cols: Sequence[str] = FEATURES) -> list[float]:
    """Maximise the log-likelihood with full Newton steps and step halving.

    Raises :class:`NoMaximumError` when the iterates run off to infinity or
    fail to settle, which is what happens when no finite maximiser exists.
    """
    beta = np.array(_beta(init, len(feature_cols)))
    t = ranking.stage_totals(rows, beta.tolist(), feature_cols, cross=True)
    at_zero = t if not beta.any() else ranking.stage_totals(rows, [0.0] * len(beta), feature_cols, cross=True)
    for _ in range(max_iter):
        grad = np.array(t["observed"]) - np.array(t["expected"])
        info = np.array(t["information_matrix"])
        try:
            step = np.linalg.solve(info, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(info, grad, rcond=None)[0]
        if not np.all(np.isfinite(step)):
            raise NoMaximumError("information matrix is singular along a rising direction")
        scale = 1.0
        while True:
            cand = beta + scale * step
            t_new = ranking.stage_totals(rows, cand.tolist(), feature_cols, cross=True)
            if t_new["log_likelihood"] >= t["log_likelihood"] - 1e-12 * abs(t["log_likelihood"]):
                break
            if scale < 1e-6:
                raise NoMaximumError("no step raises the likelihood")
            scale /= 2.0
        moved = np.max(np.abs(cand - beta))
        beta, t = cand, t_new
        if np.linalg.norm(beta) > max_norm:
            raise NoMaximumError("coefficients diverge: the likelihood has no finite maximiser")
        if moved <= tol * (1.0 + np.max(np.abs(beta))):
            require_maximum(np.array(at_zero["information_matrix"]), np.array(t["information_matrix"]))
            return beta.tolist()
    raise NoMaximumError(f"no convergence in {max_iter} Newton steps")


def report_races(features: DataFrame, report_dir: str | None = None) -> None:
    """Log how many races are kept and dropped before a fit, and store the counts in ``report_dir`` if given."""
    report = ranking.race_validation_report(features)
    if report_dir:
        report.write.mode("errorifexists").parquet(report_dir)
    for r in report.collect():
        log.info("races %s: %d (%d runners)", r["outcome"], r["races"], r["runners"])


def _fit_rows(features: DataFrame) -> DataFrame:
    return ranking.prepare_fit_rows(features)


def fit_rank_logit(spark: SparkSession, tables: str, steps: int = FIT_STEPS, report_dir: str | None = None) -> DataFrame:
    """Five diagonal Newton steps from zero over all valid races; one coefficient per feature.

    The race check runs first and its counts are logged (and written to
    ``report_dir`` when given), so dropped races are visible before the fit.
    """
    features = runner_features(spark, tables)
    report_races(features, report_dir)
    rows = _fit_rows(features)
    try:
        trace = diagonal_steps(rows, steps)
    finally:
        rows.unpersist()
    return _per_feature(spark, trace[-1][0], "coefficient")


def rank_logit_fit_trace(spark: SparkSession, tables: str, steps: int = FIT_STEPS) -> DataFrame:
    """Log-likelihood after each diagonal step, flagging any fall."""
    rows = _fit_rows(runner_features(spark, tables))
    try:
        trace = diagonal_steps(rows, steps)
    finally:
        rows.unpersist()
    out = [(k, ll, fell(trace, k)) for k, (_, ll) in enumerate(trace)]
    return spark.createDataFrame(out, "iteration int, log_likelihood double, fell boolean")


def converged_beta(features: DataFrame) -> list[float]:
    rows = _fit_rows(features)
    try:
        return newton_fit(rows)
    finally:
        rows.unpersist()


def fit_rank_logit_newton(spark: SparkSession, tables: str) -> DataFrame:
    """The maximum-likelihood coefficients over all valid races (full Newton to convergence)."""
    return _per_feature(spark, converged_beta(runner_features(spark, tables)), "coefficient")


def standard_errors(information: np.ndarray) -> np.ndarray | None:
    """Square roots of the diagonal of the inverse, or None if the matrix has no inverse.

    Rows and columns are first scaled to a unit diagonal, so that features of
    very different units do not pass for dependent ones.
    """
    size = np.sqrt(np.diag(information))
    if not np.all(size > 0):
        return None
    unit = information / np.outer(size, size)
    if np.linalg.matrix_rank(unit, hermitian=True) < len(size):
        return None
    return np.sqrt(np.diag(np.linalg.inv(unit))) / size


def rank_logit_standard_errors(spark: SparkSession, tables: str) -> DataFrame:
    """The converged coefficients with their standard errors and z-values; null errors if the information has no inverse."""
    rows = _fit_rows(runner_features(spark, tables))
    try:
        beta = newton_fit(rows)
        errors = standard_errors(np.array(ranking.stage_totals(rows, beta, cross=True)["information_matrix"]))
    finally:
        rows.unpersist()
    found = [None] * len(beta) if errors is None else errors.tolist()
    return spark.createDataFrame([(f, b, e, None if e is None else b / e) for f, b, e in zip(FEATURES, beta, found)],
                                 "feature string, coefficient double, standard_error double, z_value double")


def fit_rank_logit_prefix(spark: SparkSession, tables: str, n: int = TRAINING_ROWS, steps: int = FIT_STEPS) -> DataFrame:
    """The shipped job: cut the first ``n`` runners, then five diagonal steps over the races in the cut.

    A race split by the cut is judged on its kept rows only.
    """
    kept = prefix_runners(runners(spark, tables), n)
    rows = _fit_rows(ranking.runner_features(kept))
    try:
        trace = diagonal_steps(rows, steps)
    finally:
        rows.unpersist()
    return _per_feature(spark, trace[-1][0], "coefficient")


def win_probabilities(spark: SparkSession, tables: str, beta: Sequence[float] | None = None) -> DataFrame:
    """Each runner's chance of winning under the rank-ordered logit (default: the converged fit)."""
    features = runner_features(spark, tables)
    b = converged_beta(features) if beta is None else _beta(beta)
    return ranking.win_probabilities(features, b).select("runner_id", "race_id", "p_win")


def _race_picks(valid: DataFrame, beta: Sequence[float]) -> DataFrame:
    """Per race: the favourite (greatest x·β, ties to the smaller runner_id), its chance, and the winner."""
    scored = ranking.win_probabilities(valid, beta)
    return scored.groupBy("race_id").agg(
        F.max(F.struct(F.col("_u"), (-F.col("runner_id")).alias("neg_id"), F.col("p_win"))).alias("_pick"),
        F.max(F.when(F.col("rank") == 1, F.col("runner_id"))).alias("winner_runner_id"),
        F.max(F.when(F.col("rank") == 1, F.col("_u"))).alias("_winner_u"),
        F.count(F.lit(1)).alias("runners"),
    ).select(
        "race_id",
        (-F.col("_pick.neg_id")).alias("pick_runner_id"),
        F.col("_pick.p_win").alias("pick_p_win"),
        "winner_runner_id", "runners",
        # Measured from the favourite, whose chance is at least 1 / runners, so it never underflows.
        (F.col("_winner_u") - F.col("_pick._u") + F.log("_pick.p_win")).alias("winner_log_p"),
    ).withColumn("hit", F.col("pick_runner_id") == F.col("winner_runner_id"))


def predicted_winners(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid race's favourite under the converged fit, against the actual winner."""
    features = runner_features(spark, tables)
    beta = converged_beta(features)
    valid = ranking.valid_runners(features)
    return _race_picks(valid, beta).select("race_id", "pick_runner_id", "pick_p_win", "winner_runner_id", "hit")


def dated_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows with ``race_date``, the least date among the rows of the race."""
    raw = distinct_runners(runners(spark, tables))
    return ranking.runner_features(raw).join(raw.groupBy("race_id").agg(F.min("date_value").alias("race_date")), "race_id")


def race_forecasts(spark: SparkSession, tables: str, day: int = 20120901, report_dir: str | None = None) -> DataFrame:
    """Fit on the races before ``day`` and give each later runner's chances of the first three places.

    Later races need at least three runners, all with finite features; how they
    ended plays no part.  The training races are checked and reported first.
    """
    features = dated_features(spark, tables)
    past = features.where(F.col("race_date") < day)
    report_races(past, report_dir)
    beta = converged_beta(past)
    known = F.min(F.when(ranking.all_features_finite(), 1).otherwise(0))
    open_races = features.where(F.col("race_date") >= day).groupBy("race_id").agg(F.count(F.lit(1)).alias("_runners"), known.alias("_known"))
    starters = features.join(open_races.where("_runners >= 3 and _known = 1").select("race_id"), "race_id")
    return forecast_places(starters.select("runner_id", "race_id", ranking.utility(beta, FEATURES).alias("utility")))


def fit_runners_csv(spark: SparkSession, path: str, report_dir: str | None = None) -> DataFrame:
    """The maximum-likelihood coefficients from a runners export in CSV, which has no race or runner ids.

    Every line is a runner, even if two are equal, and a race is all lines with
    one meeting date and race number.  The races are checked and reported first.
    """
    lines = read_entrants_csv(spark, path, ENTRANT_SCHEMA)
    race = F.concat_ws("/", F.coalesce("date_value", F.lit("")), F.coalesce("race_no", F.lit("")))
    features = lines.select(race.alias("race_id"), "rank", *ranking.feature_columns())
    report_races(features, report_dir)
    return _per_feature(spark, converged_beta(features), "coefficient")


def holdout_evaluation(spark: SparkSession, tables: str, split_date: int = 20120901) -> DataFrame:
    """Fit on races before ``split_date`` and score the races from it on.

    Reports the test log-likelihood of the winners, how often the favourite
    won, and the accuracy of picking a runner at random.
    """
    features = dated_features(spark, tables)
    valid = ranking.valid_runners(features)
    train = valid.where(F.col("race_date") < split_date)
    test = valid.where(F.col("race_date") >= split_date)
    rows = ranking.prepare_fit_rows(train)
    try:
        beta = newton_fit(rows)
    finally:
        rows.unpersist()
    picks = _race_picks(test, beta)
    test_stats = picks.agg(
        F.count(F.lit(1)).alias("test_races"),
        F.sum("winner_log_p").alias("test_log_likelihood"),
        F.avg(F.col("hit").cast("double")).alias("top_pick_accuracy"),
        F.avg(1.0 / F.col("runners")).alias("chance_accuracy"),
    )
    train_races = train.select("race_id").distinct().count()
    return test_stats.select(
        F.lit(train_races).cast("bigint").alias("train_races"), "test_races", "test_log_likelihood",
        "top_pick_accuracy", "chance_accuracy")


# ---------------------------------------------------------------- probit win model


def probit_newton_fit(rows: DataFrame, feature_cols: Sequence[str] = FEATURES, init: Sequence[float] | None = None,
                      tol: float = 1e-9, max_iter: int = 60, max_norm: float = 1e6) -> list[float]:
    """Maximise Σ log p(winner) under the probit model by Newton steps with step halving.

    Each step takes the likelihood, its gradient and its Hessian from one pass.
    Raises :class:`NoMaximumError` when the coefficients run off or do not
    settle.
    """
    from flowrank.operators.probit import winner_totals

    k = len(feature_cols)
    beta = np.array(_beta(init, k))
    base_ll = None
    at_start = None
    step = np.zeros(k)
    scale = 1.0
    for _ in range(max_iter):
        ll, g, hess = winner_totals(rows, beta, feature_cols)
        if base_ll is not None and ll < base_ll - 1e-12 * abs(base_ll):
            if scale < 1e-6:
                raise NoMaximumError("no step raises the probit likelihood")
            scale /= 2.0
            beta = beta - scale * step
            continue
        base_ll = ll
        if at_start is None:
            at_start = -hess
        try:
            step = np.linalg.solve(-hess, g)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(-hess, g, rcond=None)[0]
        if not np.all(np.isfinite(step)) or g @ step <= 0:
            step = g / max(1.0, np.linalg.norm(g))
        scale = 1.0
        beta = beta + step
        if np.linalg.norm(beta) > max_norm:
            raise NoMaximumError("probit coefficients diverge: the likelihood has no finite maximiser")
        if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(beta))):
            require_maximum(at_start, -hess)
            return beta.tolist()
    raise NoMaximumError(f"probit fit did not converge in {max_iter} steps")


def probit_beta(features: DataFrame) -> list[float]:
    from flowrank.operators.probit import prepare_winner_rows

    rows = prepare_winner_rows(features)
    try:
        return probit_newton_fit(rows)
    finally:
        rows.unpersist()


def fit_probit(spark: SparkSession, tables: str) -> DataFrame:
    """Coefficients maximising the probit chance of each valid race's actual winner."""
    return _per_feature(spark, probit_beta(runner_features(spark, tables)), "coefficient")


def probit_win_probabilities(spark: SparkSession, tables: str, beta: Sequence[float] | None = None) -> DataFrame:
    """Each runner's probit chance of winning (default: the probit fit)."""
    from flowrank.operators.probit import probit_win_probabilities as chances

    features = runner_features(spark, tables)
    b = probit_beta(features) if beta is None else _beta(beta)
    return chances(features, b)
