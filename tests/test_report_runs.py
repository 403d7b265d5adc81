import pytest

from flowrank.plans import transit_jobs as J


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_original_report_names_and_csv_output(spark, small_tables, scratch_dir):
    by_old_name = J.run_report(spark, small_tables, "subway_flow_day", f"{scratch_dir}/day", fmt="csv")
    assert _rows(by_old_name) == _rows(J.daily_flow(spark, small_tables))
    top = J.run_report(spark, small_tables, "subway_od_allday_avg_flow_top_i", f"{scratch_dir}/od", k=3)
    assert _rows(top) == _rows(J.top_od(spark, small_tables, k=3))


def test_day_pattern_restricts_the_report(spark, small_tables, scratch_dir):
    df = J.run_report(spark, small_tables, "daily_flow", f"{scratch_dir}/first_week", pattern="2017-04-0[1-7]")
    days = {r["date"].day for r in df.collect()}
    assert days and days <= set(range(1, 8))


def test_unknown_report_and_existing_output_are_errors(spark, small_tables, scratch_dir):
    with pytest.raises(ValueError):
        J.run_report(spark, small_tables, "no_such_report", f"{scratch_dir}/x")
    J.run_report(spark, small_tables, "average_daily_flow", f"{scratch_dir}/avg")
    with pytest.raises(Exception):
        J.run_report(spark, small_tables, "average_daily_flow", f"{scratch_dir}/avg")
