"""Chances of the first three places, and the fit from a runners export."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowrank.operators.races import forecast_places, place_chances, whole_races
from flowrank.params import DISCOUNTS
from flowrank.plans import model_jobs
from flowrank.sources.text import ENTRANT_COLUMNS


def enumerated(utility):
    """Chances from every order of the first three, one by one."""
    out = np.zeros((len(utility), 3))
    for order in itertools.permutations(range(len(utility)), 3):
        chance, left = 1.0, set(range(len(utility)))
        for runner, discount in zip(order, DISCOUNTS):
            chance *= math.exp(discount * utility[runner]) / sum(math.exp(discount * utility[j]) for j in left)
            left.remove(runner)
        for place, runner in enumerate(order):
            out[runner, place] += chance
    return out


@pytest.mark.parametrize("n", [3, 4, 7])
def test_places_match_every_order(n):
    utility = np.random.default_rng(n).normal(size=n) * 3
    found = place_chances(utility)
    assert found == pytest.approx(enumerated(utility), abs=1e-12)
    assert found.sum(axis=0) == pytest.approx([1, 1, 1])
    if n == 3:
        assert found.sum(axis=1) == pytest.approx([1, 1, 1])


def test_dominant_runners_leave_the_others_their_places():
    found = place_chances(np.array([5000.0, 0.0, -3000.0, 0.0]))
    assert found == pytest.approx(np.array([[1, 0, 0], [0, .5, .5], [0, 0, 0], [0, .5, .5]]), abs=1e-12)


def test_a_large_field_sums_to_one():
    assert place_chances(np.random.default_rng(0).normal(size=700)).sum(axis=0) == pytest.approx([1, 1, 1])


def test_frames_never_end_within_a_race():
    rows = pd.DataFrame({"race_id": np.repeat([1, 2, 3, 4, 5], [3, 1, 9, 2, 4]), "n": range(19)})
    for size in (1, 2, 3, 5, 19):
        blocks = list(whole_races([rows[i:i + size] for i in range(0, 19, size)] + [rows[:0]], "race_id"))
        assert pd.concat(blocks, ignore_index=True).equals(rows)
        assert all(set(a["race_id"]).isdisjoint(b["race_id"]) for a, b in itertools.combinations(blocks, 2))


def test_forecasts_over_a_frame(spark):
    rng = np.random.default_rng(9)
    rows = [(race * 100 + i, race, float(u)) for race in range(30) for i, u in enumerate(rng.normal(size=3 + race % 5))]
    found = {r["runner_id"]: (r["p_first"], r["p_second"], r["p_third"]) for r in forecast_places(spark.createDataFrame(rows, "runner_id long, race_id long, utility double")).collect()}
    races = defaultdict(list)
    for runner, race, u in rows:
        races[race].append((runner, u))
    for own in races.values():
        assert np.array([found[r] for r, _ in own]) == pytest.approx(enumerated([u for _, u in own]), abs=1e-12)


def test_forecast_job_covers_later_races(spark, test_data_dir):
    tables = f"{test_data_dir}/sf0.01"
    found = model_jobs.race_forecasts(spark, tables)
    assert found.columns == ["runner_id", "race_id", "p_first", "p_second", "p_third"]
    races = found.groupBy("race_id").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in found.columns[2:]]).collect()
    dates = model_jobs.dated_features(spark, tables).groupBy("race_id").agg(F.min("race_date").alias("day"))
    assert races and {r["day"] >= 20120901 for r in dates.join(found.select("race_id").distinct(), "race_id").collect()} == {True}
    for race in races:
        assert race["n"] >= 3 and [race[c] for c in found.columns[2:]] == pytest.approx([1, 1, 1])


def test_fit_from_an_export_equals_the_fit_from_the_table(spark, test_data_dir, scratch_dir):
    tables = f"{test_data_dir}/sf0.01"
    columns = {old: "race_id" if old == "Raceno" else new for old, new in ENTRANT_COLUMNS.items()}
    # Whole races of one date only, since the export tells races apart by date and number.
    runners = model_jobs.runners(spark, tables).dropDuplicates(["runner_id"])
    one_date = runners.groupBy("race_id").agg(F.countDistinct("date_value").alias("dates")).where("dates = 1")
    rows = runners.join(one_date, "race_id", "left_semi")
    rows.select(*[F.col(new).alias(old) for old, new in columns.items()]).write.option("header", "true").option("nullValue", "NA").csv(f"{scratch_dir}/runners")
    found = {r["feature"]: r["coefficient"] for r in model_jobs.fit_runners_csv(spark, f"{scratch_dir}/runners", f"{scratch_dir}/races").collect()}
    beta = model_jobs.converged_beta(model_jobs.ranking.runner_features(rows))
    assert list(found.values()) == pytest.approx(beta, rel=1e-6)
    assert {r["outcome"] for r in spark.read.parquet(f"{scratch_dir}/races").collect()} >= {"valid"}


def test_equal_lines_are_different_runners(spark, scratch_dir):
    header = ",".join(ENTRANT_COLUMNS)
    lines = ["20120101,7," + ",".join(["1.5"] * 16) + f",{rank}" for rank in (1, 2, 3, 0, 0)]
    with open(f"{scratch_dir}/runners.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *lines, lines[0].replace("1.5", "NA", 1).replace(",7,", ",8,")]) + "\n")
    model_jobs.fit_runners_csv(spark, f"{scratch_dir}/runners.csv", f"{scratch_dir}/races")
    assert {(r["outcome"], r["races"], r["runners"]) for r in spark.read.parquet(f"{scratch_dir}/races").collect()} == {("valid", 1, 5), ("null_value", 1, 1)}
