"""Physical-plan checks: no Python in the transit plans, no Cartesian products, pruned scans."""

from flowrank.operators.trips import build_trips
from flowrank.plans import reports
from flowrank.plans import transit_jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _trips(spark, tables):
    return build_trips(J.clean_taps(spark, tables), J.stations(spark, tables), J.calendar(spark, tables))


def test_report_plans_stay_in_the_jvm(spark, small_tables):
    trips = _trips(spark, small_tables)
    for df in (reports.top_od(trips), reports.station_in_out(trips),
               reports.zone_in_out_peak(trips, J.stations(spark, small_tables))):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_in_out_reports_pair_taps_once(spark, small_tables):
    trips, stations = _trips(spark, small_tables), J.stations(spark, small_tables)
    for df in (reports.station_in_out(trips), reports.zone_in_out(trips, stations), reports.station_hourly_profile(trips)):
        assert _plan(df).count("lead(") == 1


def test_tap_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(J.clean_taps(spark, small_tables))
    assert "extra" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_only_small_masters_are_broadcast(spark, small_tables):
    plan = _plan(reports.daily_flow(_trips(spark, small_tables)))
    # station names for both ends and the day-type list; the tap side is never broadcast
    assert plan.count("BroadcastExchange") <= 3
    assert "taps.parquet" not in "".join(part.split("BroadcastExchange")[1][:400]
                                         for part in plan.split("\n") if "BroadcastExchange" in part)


def test_heavy_cards_are_split_across_tasks(spark):
    import datetime

    from flowrank.operators.sequence import with_next

    start = datetime.datetime(2017, 4, 1)
    rows = [(i, "heavy" if i % 4 else f"card{i}", start + datetime.timedelta(minutes=i), "S1") for i in range(400)]
    df = spark.createDataFrame(rows, "tap_id bigint, card_id string, tap_time timestamp_ntz, station_id string")
    out = with_next(df, "card_id", "tap_time", ["tap_time", "tap_id"], ["tap_id"], rows_per_chunk=50)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # the heavy-card table is small and broadcast; the pairing window runs per (card, chunk)
    assert "BroadcastHashJoin" in plan
    assert "_chunk" in plan.split("Window")[1]
    got = {r["tap_id"]: (r["next"]["tap_id"] if r["next"] else None) for r in out.collect()}
    heavy = [i for i in range(400) if i % 4]
    assert all(got[a] == b for a, b in zip(heavy, heavy[1:]))
    assert got[heavy[-1]] is None


def test_only_repeated_taps_are_shuffled(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/taps.parquet")
    plan = J.tap_src.normalized_tap_times(raw)._jdf.queryExecution().executedPlan().toString()
    # Taps without copies pass an anti join with the few repeated ids; the only shuffle is that of the copies.
    assert "LeftAnti" in plan and plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") <= 2
