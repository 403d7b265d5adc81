import math

import numpy as np
import pytest

from flowrank.operators import ranking
from flowrank.plans import model_jobs

# Three races with two features; race 2 has a runner ranked 0, who stays in every risk set.
RUNNERS = """
1,1,2,0
1,2,1,1
1,3,3,1
1,4,0,0
2,1,1,1
2,2,3,0
2,3,0,2
2,4,2,1
2,0,1,0
3,1,3,2
3,2,0,0
3,3,2,0
3,4,1,2
"""
X = ["x1", "x2"]


@pytest.fixture(scope="module")
def features(spark):
    rows = []
    for i, line in enumerate(RUNNERS.strip().splitlines()):
        race, rank, x1, x2 = (int(v) for v in line.split(","))
        rows.append((100 + i, race, rank, float(x1), float(x2)))
    return spark.createDataFrame(rows, "runner_id bigint, race_id bigint, rank int, x1 double, x2 double")


@pytest.fixture(scope="module")
def fit_rows(features):
    rows = ranking.prepare_fit_rows(features, feature_cols=X)
    yield rows
    rows.unpersist()


def test_totals_at_zero(fit_rows):
    t = ranking.stage_totals(fit_rows, [0.0, 0.0], X)
    grad = np.array(t["observed"]) - np.array(t["expected"])
    assert grad == pytest.approx([2.393333, 0.093333], abs=1e-6)
    assert t["information"] == pytest.approx([7.445972, 3.950044], abs=1e-6)
    assert t["log_likelihood"] == pytest.approx(-10.450452, abs=1e-6)


def test_diagonal_steps(fit_rows):
    trace = model_jobs.diagonal_steps(fit_rows, 5, feature_cols=X)
    assert trace[1][0] == pytest.approx([0.321427, 0.023628], abs=1e-6)
    assert trace[5][0] == pytest.approx([0.324409, 0.021626], abs=1e-6)
    assert trace[0][1] == pytest.approx(-10.450452, abs=1e-6)
    assert trace[5][1] == pytest.approx(-10.064249, abs=1e-6)
    # The first log-likelihood is minus the sum of log risk-set sizes: (4,3,2), (5,4,3), (4,3,2).
    assert trace[0][1] == pytest.approx(-(2 * math.log(24) + math.log(60)), abs=1e-12)


def test_newton_reaches_the_same_optimum(fit_rows):
    beta = model_jobs.newton_fit(fit_rows, feature_cols=X)
    assert beta == pytest.approx([0.324409, 0.021626], abs=1e-6)
    t = ranking.stage_totals(fit_rows, beta, X)
    assert np.array(t["observed"]) - np.array(t["expected"]) == pytest.approx([0.0, 0.0], abs=1e-9)


def test_standard_errors():
    information = np.array([[4.0, 1.0], [1.0, 9.0]])
    found = model_jobs.standard_errors(information)
    assert found == pytest.approx([math.sqrt(9 / 35), math.sqrt(4 / 35)])
    units = np.diag([1e6, 1e-3])
    assert model_jobs.standard_errors(units @ information @ units) == pytest.approx(found / [1e6, 1e-3])
    assert model_jobs.standard_errors(np.array([[1.0, 2.0], [2.0, 4.0]])) is None
    assert model_jobs.standard_errors(np.array([[1.0, 0.0], [0.0, 0.0]])) is None


def test_win_probabilities(features):
    p = ranking.win_probabilities(features, [0.324409, 0.021626], X)
    race1 = {r["rank"]: r["p_win"] for r in p.where("race_id = 1").collect()}
    assert [race1[k] for k in (1, 2, 3, 4)] == pytest.approx([0.272118, 0.201030, 0.384626, 0.142226], abs=1e-6)
    for r in p.groupBy("race_id").sum("p_win").collect():
        assert r[1] == pytest.approx(1.0, abs=1e-12)


def test_shift_within_race_changes_nothing(spark, features):
    from pyspark.sql import functions as F

    shifted = features.withColumn("x1", F.col("x1") + F.col("race_id") * 1000.0)
    a = ranking.win_probabilities(features, [0.5, -0.25], X)
    b = ranking.win_probabilities(shifted, [0.5, -0.25], X)
    pa = {r["runner_id"]: r["p_win"] for r in a.collect()}
    pb = {r["runner_id"]: r["p_win"] for r in b.collect()}
    assert pb == pytest.approx(pa, abs=1e-9)


def test_race_checks(spark):
    rows = [
        # a dead heat: two winners
        (1, 10, 1, 1.0, 1.0), (2, 10, 1, 2.0, 0.0), (3, 10, 3, 0.0, 1.0),
        # no third place
        (4, 11, 1, 1.0, 1.0), (5, 11, 2, 2.0, 0.0), (6, 11, 4, 0.0, 1.0),
        # a null feature
        (7, 12, 1, None, 1.0), (8, 12, 2, 2.0, 0.0), (9, 12, 3, 0.0, 1.0),
        # only two runners
        (10, 13, 1, 1.0, 1.0), (11, 13, 2, 2.0, 0.0),
        # a three-runner race, valid
        (12, 14, 1, 1.0, 1.0), (13, 14, 2, 2.0, 0.0), (14, 14, 3, 0.0, 1.0),
        # an infinite feature
        (15, 15, 1, float("inf"), 1.0), (16, 15, 2, 2.0, 0.0), (17, 15, 3, 0.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "runner_id bigint, race_id bigint, rank int, x1 double, x2 double")
    judged = {r["race_id"]: r["outcome"] for r in ranking.with_race_outcome(df, feature_cols=X).collect()}
    assert judged == {10: "tied_place", 11: "missing_place", 12: "null_value", 13: "too_few_runners", 14: "valid",
                      15: "null_value"}


def test_fit_with_huge_utilities_stays_finite(spark):
    rows = []
    for race in range(3):
        for j, rank in enumerate((1, 2, 3, 4)):
            rows.append((race * 10 + j, race, rank, 1e4 * (4 - j) + race, float(j % 2)))
    df = spark.createDataFrame(rows, "runner_id bigint, race_id bigint, rank int, x1 double, x2 double")
    fit = ranking.prepare_fit_rows(df, feature_cols=X)
    try:
        t = ranking.stage_totals(fit, [1.0, 1.0], X)
    finally:
        fit.unpersist()
    assert all(math.isfinite(v) for v in t["observed"] + t["expected"] + t["information"] + [t["log_likelihood"]])
