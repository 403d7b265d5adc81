"""Each job against its SQL restatement, run by DuckDB over the same small tables."""

import os

import pytest

from flowrank.plans import model_jobs as M
from flowrank.plans import model_sql as MS
from flowrank.plans import transit_jobs as J
from flowrank.plans import transit_sql as S
from tests.helpers import assert_same_rows

CASES = [
    ("ingest_taps", J.ingest_taps, S.INGEST_TAPS),
    ("tap_quality_report", J.tap_quality_report, S.TAP_QUALITY_REPORT),
    ("duplicate_taps", J.duplicate_taps, S.DUPLICATE_TAPS),
    ("normalized_tap_times", J.normalized_tap_times, S.NORMALIZED_TAP_TIMES),
    ("split_tap_lines", J.split_tap_lines, S.SPLIT_TAP_LINES),
    ("ingest_tap_lines", J.ingest_tap_lines, S.INGEST_TAP_LINES),
    ("build_trips_all_feeds", J.build_trips_all_feeds, S.BUILD_TRIPS_ALL_FEEDS),
    ("load_calendar", J.load_calendar_job, S.LOAD_CALENDAR),
    ("date_day_types", J.date_day_types, S.DATE_DAY_TYPES),
    ("late_taps_report", J.late_taps_report, S.LATE_TAPS_REPORT),
    ("taps_by_station_day", J.taps_by_station_day, S.TAPS_BY_STATION_DAY),
    ("station_transition_counts", J.station_transition_counts, S.STATION_TRANSITION_COUNTS),
    ("build_trips", J.build_trips, S.BUILD_TRIPS),
    ("daily_flow", J.daily_flow, S.DAILY_FLOW),
    ("bucket_flow", J.bucket_flow, S.BUCKET_FLOW),
    ("bucket_flow_by_date", J.bucket_flow_by_date, S.BUCKET_FLOW_BY_DATE),
    ("average_daily_flow", J.average_daily_flow, S.AVERAGE_DAILY_FLOW),
    ("top_od", J.top_od, S.TOP_OD),
    ("top_od_peak", J.top_od_peak, S.TOP_OD_PEAK),
    ("top_od_busiest_bucket", J.top_od_busiest_bucket, S.TOP_OD_BUSIEST_BUCKET),
    ("top_od_rush_buckets", J.top_od_rush_buckets, S.TOP_OD_RUSH_BUCKETS),
    ("station_in_out", J.station_in_out, S.STATION_IN_OUT),
    ("station_in_out_full", J.station_in_out_full, S.STATION_IN_OUT_FULL),
    ("top_rush_stations", J.top_rush_stations, S.TOP_RUSH_STATIONS),
    ("zone_od", J.zone_od, S.ZONE_OD),
    ("zone_od_peak", J.zone_od_peak, S.ZONE_OD_PEAK),
    ("zone_in_out", J.zone_in_out, S.ZONE_IN_OUT),
    ("zone_in_out_peak", J.zone_in_out_peak, S.ZONE_IN_OUT_PEAK),
    ("traffic_zone_in_out", J.traffic_zone_in_out, S.TRAFFIC_ZONE_IN_OUT),
    ("od_matrix_daily", J.od_matrix_daily, S.OD_MATRIX_DAILY),
    ("line_daily_flow", J.line_daily_flow, S.LINE_DAILY_FLOW),
    ("station_hourly_profile", J.station_hourly_profile, S.STATION_HOURLY_PROFILE),
    ("trips_matching_days", J.trips_matching_days, S.TRIPS_MATCHING_DAYS),
    ("rush_period_trips", J.rush_period_trips, S.RUSH_PERIOD_TRIPS),
    ("trip_zones", J.trip_zones, S.TRIP_ZONES),
    ("trip_durations", J.trip_durations, S.TRIP_DURATIONS),
    ("unmatched_taps", J.unmatched_taps, S.UNMATCHED_TAPS),
    ("commute_pairs", J.commute_pairs, S.COMMUTE_PAIRS),
    ("frequent_riders", J.frequent_riders, S.FREQUENT_RIDERS),
    ("bucket_flow_sizes", J.bucket_flow_sizes, S.BUCKET_FLOW_SIZES),
    ("top_od_ties", J.top_od_ties, S.TOP_OD_TIES),
    ("traffic_zone_od", J.traffic_zone_od, S.TRAFFIC_ZONE_OD),
    ("refused_tap_lines", J.refused_tap_lines, S.REFUSED_TAP_LINES),
    ("network_occupancy", J.network_occupancy, S.NETWORK_OCCUPANCY),
    ("passenger_attributes", J.passenger_attributes, S.PASSENGER_ATTRIBUTES),
    ("daily_flow_revisions", J.daily_flow_revisions, S.DAILY_FLOW_REVISIONS),
    ("runner_features", M.runner_features, MS.RUNNER_FEATURES),
    ("race_validation_report", M.race_validation_report, MS.RACE_VALIDATION_REPORT),
    ("training_prefix", M.training_prefix, MS.TRAINING_PREFIX),
    ("race_risk_sets", M.race_risk_sets, MS.RACE_RISK_SETS),
    ("observed_totals", M.observed_totals, MS.OBSERVED_TOTALS),
    ("expected_totals", M.expected_totals, MS.EXPECTED_TOTALS_AT_ZERO),
    ("information_diagonal", M.information_diagonal, MS.INFORMATION_DIAGONAL_AT_ZERO),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, small_tables, name, job, sql):
    assert_same_rows(job(spark, small_tables), small_tables, sql)


ODD_CASES = [c for c in CASES if c[0] in {
    "ingest_taps", "tap_quality_report", "build_trips", "top_od", "station_in_out", "zone_in_out_peak",
    "network_occupancy", "passenger_attributes", "daily_flow_revisions", "unmatched_taps", "station_transition_counts", "race_validation_report", "observed_totals", "split_tap_lines",
}]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_odd_tables(spark, test_data_dir, name, job, sql):
    odd = os.path.join(test_data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(job(spark, odd), odd, sql)
