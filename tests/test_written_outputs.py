import os

import pytest

from flowrank.plans import transit_jobs as J


def test_ingest_writes_clean_taps_by_date_and_the_quarantine(spark, small_tables, scratch_dir):
    out = f"{scratch_dir}/ingest"
    clean = J.ingest_taps(spark, small_tables, out)
    dates = [d for d in os.listdir(f"{out}/clean_taps") if d.startswith("tap_date=")]
    assert len(dates) == clean.select("tap_date").distinct().count()
    held = spark.read.parquet(f"{out}/quarantine")
    assert held.count() == J.quarantine(spark, small_tables).count()
    assert set(held.columns) == {"tap_id", "received_at", "reason", "card_id", "deal_time", "station_id", "type"}
    with pytest.raises(Exception):
        J.ingest_taps(spark, small_tables, out)


def test_trips_are_written_by_date(spark, small_tables, scratch_dir):
    out = f"{scratch_dir}/trips"
    trips = J.trips_table(spark, small_tables, out)
    dates = [d for d in os.listdir(f"{out}/trips") if d.startswith("date=")]
    assert len(dates) == trips.select("date").distinct().count()
    assert trips.columns[:3] == ["card_id", "o_time", "d_time"]


def test_older_feed_writes_taps_and_quarantined_lines(spark, small_tables, scratch_dir):
    out = f"{scratch_dir}/legacy"
    taps = J.ingest_tap_lines(spark, small_tables, out)
    lines = spark.read.parquet(f"{out}/quarantine")
    split = J.split_tap_lines(spark, small_tables).count()
    kept_or_dropped = taps.count() + lines.count()
    # every non-empty line is either kept, quarantined, or a later copy of a kept record number
    assert kept_or_dropped <= split
    assert set(r[0] for r in lines.select("reason").distinct().collect()) <= {
        "bad_record", "bad_card", "bad_type", "bad_time", "bad_station"}
