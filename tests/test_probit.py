import math

import numpy as np
import pytest

from flowrank.functions.normal import log_cdf
from flowrank.operators.probit import race_win_chances, winner_terms


def _phi_cdf(x):
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def test_log_cdf_against_erfc():
    xs = np.linspace(-25, 8, 3301)
    # For x > 0, log Φ(x) = log1p(−Q(x)) keeps its relative accuracy where Φ is close to 1.
    want = np.array([math.log1p(-0.5 * math.erfc(x / math.sqrt(2.0))) if x > 0 else math.log(_phi_cdf(x)) for x in xs])
    got = log_cdf(xs)
    big = np.abs(want) > 1e-10
    assert np.max(np.abs(got[big] - want[big]) / np.abs(want[big])) < 1e-12
    assert np.max(np.abs(got[~big] - want[~big])) < 1e-15


def test_known_win_chances():
    p = race_win_chances(np.array([1.0, 0.0]), np.array([1, 1]))
    assert p == pytest.approx([0.760250, 0.239750], abs=1e-6)
    assert p[0] == pytest.approx(_phi_cdf(1 / math.sqrt(2)), abs=1e-12)
    p = race_win_chances(np.array([1.0, 0.0, -1.0]), np.array([7, 7, 7]))
    assert p == pytest.approx([0.728751, 0.224098, 0.047151], abs=1e-6)


def _brute_force(u):
    # Gauss-Hermite with many nodes over the rivals' product, pair by pair.
    z, w = np.polynomial.hermite.hermgauss(160)
    out = []
    for i in range(len(u)):
        prod = np.ones_like(z)
        for j in range(len(u)):
            if j != i:
                prod *= np.array([_phi_cdf(u[i] - u[j] + math.sqrt(2) * zz) for zz in z])
        out.append((w * prod).sum() / math.sqrt(math.pi))
    return np.array(out)


def test_chances_match_brute_force_and_sum_to_one():
    rng = np.random.default_rng(3)
    u = np.concatenate([rng.normal(0, 1.5, 9), rng.normal(5, 3, 5), [40.0, 39.0, -30.0]])
    ids = np.array([1] * 9 + [2] * 5 + [3] * 3)
    p = race_win_chances(u, ids)
    for race in (1, 2, 3):
        sel = ids == race
        assert p[sel].sum() == pytest.approx(1.0, abs=1e-9)
    assert p[:9] == pytest.approx(_brute_force(u[:9]), abs=1e-9)
    assert p[9:14] == pytest.approx(_brute_force(u[9:14]), abs=1e-9)


def test_winner_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(12, 3))
    ids = np.array([1] * 5 + [2] * 4 + [3] * 3)
    winner = np.zeros(12, dtype=bool)
    winner[[2, 5, 11]] = True
    beta = np.array([0.3, -0.7, 0.2])
    ll, grad = winner_terms(x, ids, winner, beta)
    for k in range(3):
        e = np.zeros(3)
        e[k] = 1e-6
        up, _ = winner_terms(x, ids, winner, beta + e)
        down, _ = winner_terms(x, ids, winner, beta - e)
        assert grad[k] == pytest.approx((up - down) / 2e-6, rel=1e-6, abs=1e-8)


def test_winner_curvature_matches_finite_differences():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(12, 3))
    ids = np.array([1] * 5 + [2] * 4 + [3] * 3)
    winner = np.zeros(12, dtype=bool)
    winner[[0, 8, 10]] = True
    beta = np.array([0.3, -0.7, 0.2])
    hessian = winner_terms(x, ids, winner, beta, curvature=True)[2]
    for k, e in enumerate(np.eye(3) * 1e-5):
        up, down = (winner_terms(x, ids, winner, b)[1] for b in (beta + e, beta - e))
        assert hessian[k] == pytest.approx((up - down) / 2e-5, rel=1e-6, abs=1e-8)


def test_spark_fit_maximises_the_brute_force_likelihood(spark):
    from flowrank.operators.probit import prepare_winner_rows
    from flowrank.plans.model_jobs import probit_newton_fit

    rng = np.random.default_rng(11)
    rows, races = [], []
    runner = 0
    for race in range(40):
        n = int(rng.integers(3, 8))
        x = rng.normal(size=(n, 2))
        u = x @ np.array([0.8, -0.5]) + rng.normal(size=n)
        order = np.argsort(-u)
        ranks = np.empty(n, dtype=int)
        ranks[order] = np.arange(1, n + 1)
        for i in range(n):
            rows.append((runner, race, int(ranks[i]), float(x[i, 0]), float(x[i, 1])))
            runner += 1
        races.append((x, int(order[0])))
    df = spark.createDataFrame(rows, "runner_id bigint, race_id bigint, rank int, x1 double, x2 double")
    fit_rows = prepare_winner_rows(df, feature_cols=["x1", "x2"])
    try:
        beta = np.array(probit_newton_fit(fit_rows, feature_cols=["x1", "x2"]))
    finally:
        fit_rows.unpersist()

    def loglik(b):
        return sum(math.log(_brute_force(x @ b)[w]) for x, w in races)

    best = loglik(beta)
    for k in range(2):
        step = np.zeros(2)
        step[k] = 1e-3
        assert best >= loglik(beta + step) - 1e-9
        assert best >= loglik(beta - step) - 1e-9
