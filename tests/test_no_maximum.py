"""Fits must fail where the likelihood has no finite maximiser."""

import pytest

from flowrank.operators import ranking
from flowrank.operators.probit import prepare_winner_rows
from flowrank.params import FEATURES
from flowrank.plans.model_jobs import NoMaximumError, newton_fit, probit_newton_fit, require_maximum


def test_vanished_information_is_told_from_flat_directions():
    import numpy as np

    require_maximum(np.diag([4.0, 0.0]), np.diag([1.0, 0.0]))
    with pytest.raises(NoMaximumError):
        require_maximum(np.diag([4.0, 2.0]), np.diag([1.0, 1e-12]))


@pytest.fixture(scope="module")
def separable(spark):
    """Made-up races in which the first feature always picks the finishing order."""
    names = ", ".join(f"{f} double" for f in FEATURES)
    rows = [(race * 10 + place, race, place, *[float(-place)], *[0.0] * (len(FEATURES) - 1)) for race in range(1, 9) for place in range(1, 6)]
    return spark.createDataFrame(rows, f"runner_id long, race_id long, rank int, {names}")


def test_rank_logit_fails_on_separable_races(separable):
    with pytest.raises(NoMaximumError):
        newton_fit(ranking.prepare_fit_rows(separable))


def test_probit_fails_on_separable_races(separable):
    with pytest.raises(NoMaximumError):
        probit_newton_fit(prepare_winner_rows(separable))


def test_an_underflowing_winner_keeps_its_log_chance(spark):
    from flowrank.plans.model_jobs import _race_picks

    names = ", ".join(f"{f} double" for f in FEATURES)
    rows = [(runner, 1, rank, value, *[0.0] * (len(FEATURES) - 1)) for runner, rank, value in ((1, 1, 0.0), (2, 2, 1000.0))]
    row = _race_picks(spark.createDataFrame(rows, f"runner_id long, race_id long, rank int, {names}"), [1.0] + [0.0] * (len(FEATURES) - 1)).first()
    assert row["winner_log_p"] == pytest.approx(-1000.0)
