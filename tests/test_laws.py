"""Relations that must hold between jobs, and the error bounds of the estimators."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowrank.plans import model_jobs as M
from flowrank.plans import transit_jobs as J
from flowrank.sources.tables import read_table


@pytest.fixture(scope="module")
def trips(spark, small_tables):
    return J.trips_table(spark, small_tables).cache()


def test_quality_report_adds_up(spark, small_tables):
    raw = read_table(spark, small_tables, "taps")
    outcomes = {r["outcome"]: r["rows"] for r in J.tap_quality_report(spark, small_tables).collect()}
    assert sum(outcomes.values()) == raw.count()
    assert outcomes["valid"] == J.ingest_taps(spark, small_tables).count()
    assert outcomes.get("duplicate", 0) == raw.count() - raw.select("tap_id").distinct().count()


def test_every_tap_id_is_clean_or_quarantined_once(spark, small_tables):
    clean = {r[0] for r in J.clean_taps(spark, small_tables).select("tap_id").collect()}
    held = [r[0] for r in J.quarantine(spark, small_tables).select("tap_id").collect()]
    assert len(held) == len(set(held)) and not clean & set(held)
    assert clean | set(held) == {r[0] for r in read_table(spark, small_tables, "taps").select("tap_id").collect()}


def test_unmatched_taps_close_the_balance(spark, small_tables, trips):
    clean = J.clean_taps(spark, small_tables).where(F.col("type").isin("21", "22")).count()
    unmatched = J.unmatched_taps(spark, small_tables).agg(F.sum("taps")).first()[0]
    assert clean == 2 * trips.count() + unmatched


def test_od_matrix_counts_every_trip(spark, small_tables, trips):
    assert J.od_matrix_daily(spark, small_tables).agg(F.sum("trips")).first()[0] == trips.count()


def test_station_in_out_full_contains_the_inner_rows(spark, small_tables):
    inner = set(tuple(r) for r in J.station_in_out(spark, small_tables).collect())
    full = set(tuple(r) for r in J.station_in_out_full(spark, small_tables).collect())
    assert inner <= full


def test_both_feeds_add_the_older_feed_trips(spark, small_tables, trips):
    from flowrank.operators.trips import build_trips as pair
    from flowrank.sources.calendar import load_calendar

    legacy = J.ingest_tap_lines(spark, small_tables).withColumnRenamed("record_no", "tap_id")
    legacy_trips = pair(legacy, J.stations(spark, small_tables), load_calendar(
        read_table(spark, small_tables, "festival_lines")))
    both = Counter(tuple(r) for r in J.build_trips_all_feeds(spark, small_tables).collect())
    assert both == Counter(tuple(r) for r in trips.collect()) + Counter(tuple(r) for r in legacy_trips.collect())


def test_day_pattern_matches_whole_dates(spark, small_tables, trips):
    assert J.trips_matching_days(spark, small_tables, "2017-04-0").count() == 0
    some = J.trips_matching_days(spark, small_tables, "2017-04-0[1-3]").select("date").distinct().collect()
    assert {r[0].day for r in some} <= {1, 2, 3}


def test_distinct_rider_estimates(spark, small_tables):
    clean = J.clean_taps(spark, small_tables).where(F.col("type") == "21")
    exact = {(r[0], r[1]): r[2] for r in clean.groupBy("tap_date", "station_id").agg(
        F.count_distinct("card_id")).collect()}
    est = {(r[0], r[1]): r[2] for r in J.approx_distinct_riders(spark, small_tables).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= (2 if n < 40 else 0.05 * n)


def test_duration_quantiles_are_real_ranks(spark, small_tables, trips):
    durations = defaultdict(list)
    for r in trips.select("origin_id", "duration_s").collect():
        durations[r[0]].append(r[1])
    for r in J.approx_duration_quantiles(spark, small_tables).collect():
        values = sorted(durations[r["origin_id"]])
        n = len(values)
        assert r["trips"] == n
        assert r["p50_s"] <= r["p90_s"] <= r["p99_s"]
        for q, v in ((0.5, r["p50_s"]), (0.9, r["p90_s"]), (0.99, r["p99_s"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_heavy_pairs(spark, small_tables, trips):
    n = trips.count()
    exact = Counter((r[0], r[1]) for r in trips.select("origin_id", "destination_id").collect())
    got = {(r[0], r[1]): r[2] for r in J.approx_heavy_od_pairs(spark, small_tables).collect()}
    for pair, c in exact.items():
        if c >= 0.005 * n:
            assert pair in got
        if c < 0.004 * n:
            assert pair not in got
    for pair, c in got.items():
        assert abs(c - exact[pair]) <= 0.001 * n


def test_sampled_daily_flow_bound(spark, small_tables):
    exact = {r["date"]: r["flow"] for r in J.daily_flow(spark, small_tables).collect()}
    counts = {r["date"]: r[1] for r in J.trips_table(spark, small_tables).groupBy("date").count().collect()}
    f = 0.05
    for r in J.sampled_daily_flow(spark, small_tables, f).collect():
        n = counts[r["date"]]
        bound = 4 * math.sqrt(n * (1 - f) / f) / 0.87 * 1.52 + 2
        assert abs(r["flow"] - exact[r["date"]]) <= bound


def test_risk_sets_have_one_placed_runner(spark, small_tables):
    sets = M.race_risk_sets(spark, small_tables)
    placed = sets.groupBy("race_id", "stage").agg(F.sum(F.col("placed").cast("int")).alias("n"))
    assert placed.where("n != 1").count() == 0


def test_win_chances_sum_to_one(spark, small_tables):
    probs = M.win_probabilities(spark, small_tables, beta=[0.01] * 15)
    sums = probs.groupBy("race_id").agg(F.sum("p_win").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_predictions_are_consistent(spark, small_tables):
    picks = M.predicted_winners(spark, small_tables).collect()
    assert picks and all(r["hit"] == (r["pick_runner_id"] == r["winner_runner_id"]) for r in picks)
    held = M.holdout_evaluation(spark, small_tables).first()
    if held["test_races"]:
        assert 0 <= held["top_pick_accuracy"] <= 1 and 0 < held["chance_accuracy"] <= 1
