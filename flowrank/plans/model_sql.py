"""SQL restatements of the ranking-model jobs, for checking them with DuckDB.

Each constant is a complete DuckDB query over the ``runners`` table
registered as a view.  The totals are restated at β = 0, where the risk-set
softmax is a plain mean, so they need no iteration.
"""

from __future__ import annotations

from flowrank.params import DIRECT_FEATURES, FEATURES

_DIRECT = ", ".join(DIRECT_FEATURES)

_BASE = f"""
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY runner_id) AS copy_no FROM runners) WHERE copy_no = 1),
f AS (
    SELECT runner_id, race_id, CAST(rank AS INTEGER) AS rank, {_DIRECT},
           drawing * st AS draw_st, trump_card4 * t_ave_std_rank30 AS tump_rank
    FROM r
),
races AS (
    SELECT race_id, count(*) AS n,
           bool_and(rank IS NOT NULL AND {' AND '.join(f'coalesce(isfinite({c}), false)' for c in FEATURES)}) AS all_ok,
           count(*) FILTER (WHERE rank = 1) AS c1, count(*) FILTER (WHERE rank = 2) AS c2,
           count(*) FILTER (WHERE rank = 3) AS c3
    FROM f GROUP BY race_id
),
judged AS (
    SELECT race_id, n,
        CASE WHEN NOT all_ok THEN 'null_value'
             WHEN n < 3 THEN 'too_few_runners'
             WHEN c1 > 1 OR c2 > 1 OR c3 > 1 THEN 'tied_place'
             WHEN c1 = 0 OR c2 = 0 OR c3 = 0 THEN 'missing_place'
             ELSE 'valid' END AS outcome
    FROM races
),
valid AS (SELECT f.* FROM f JOIN judged j ON j.race_id = f.race_id WHERE j.outcome = 'valid'),
stages AS (SELECT * FROM (VALUES (1, 1.0::DOUBLE), (2, 0.86::DOUBLE), (3, 0.65::DOUBLE)) AS s(stage, discount)),
risk AS (
    SELECT v.*, s.stage, s.discount, v.rank = s.stage AS placed
    FROM valid v, stages s WHERE NOT (v.rank >= 1 AND v.rank < s.stage)
)"""


def _with(body: str) -> str:
    return f"WITH {_BASE},\nanswer AS (\n{body}\n)\nSELECT * FROM answer"


def _per_feature(select_sums: str, value: str) -> str:
    return _with(f"""
    WITH totals AS ({select_sums})
    SELECT feature, {value} FROM (UNPIVOT totals ON {', '.join(FEATURES)} INTO NAME feature VALUE {value})
""")


RUNNER_FEATURES = _with("SELECT * FROM f")

RACE_VALIDATION_REPORT = _with(
    "SELECT outcome, count(*) AS races, CAST(sum(n) AS BIGINT) AS runners FROM judged GROUP BY outcome")

TRAINING_PREFIX = _with("""
    SELECT runner_id, race_id, date_value, race_no,
           row_number() OVER (ORDER BY date_value, race_no, race_id, runner_id) AS position
    FROM r QUALIFY position <= 51654
""")

RACE_RISK_SETS = _with("SELECT race_id, stage, runner_id, discount, placed FROM risk")

OBSERVED_TOTALS = _per_feature(
    "SELECT " + ", ".join(f"sum(discount * {c}) AS {c}" for c in FEATURES) + " FROM risk WHERE placed", "observed")

EXPECTED_TOTALS_AT_ZERO = _per_feature(
    "SELECT " + ", ".join(f"sum(d * {c}) AS {c}" for c in FEATURES) + " FROM (SELECT race_id, stage, "
    + "any_value(discount) AS d, " + ", ".join(f"avg({c}) AS {c}" for c in FEATURES)
    + " FROM risk GROUP BY race_id, stage)", "expected")

INFORMATION_DIAGONAL_AT_ZERO = _per_feature(
    "SELECT " + ", ".join(f"sum(d * d * {c}) AS {c}" for c in FEATURES) + " FROM (SELECT race_id, stage, "
    + "any_value(discount) AS d, " + ", ".join(f"var_pop({c}) AS {c}" for c in FEATURES)
    + " FROM risk GROUP BY race_id, stage)", "information")
