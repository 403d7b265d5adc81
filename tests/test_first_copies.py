import datetime
from collections import Counter

from flowrank.plans.transit_jobs import _unmatched
from flowrank.sources.taps import clean_taps, first_copies, repeated_ids

RAW = "tap_id bigint, card_id string, deal_time string, station_id string, type string, received_at timestamp_ntz"


def _tap(tap_id, hour=0, card="660000001", time="2017-04-01 08:00:00", station="100", kind="21"):
    return tap_id, card, time, station, kind, datetime.datetime(2017, 4, 2, hour)


def test_first_copy_is_kept_however_often_a_tap_came(spark):
    # Made-up taps: single ones, pairs, ids with three to five copies, ids far apart and below zero.
    copies = {**dict.fromkeys(range(60, 70), 1), 64: 2, 66: 3, 127: 2, 128: 4, 190: 1, 191: 5, -1: 2, -64: 1, 1 << 40: 3}
    rows = [_tap(i, hour=h, station=str(h)) for i, n in copies.items() for h in range(n)]
    got = first_copies(spark.createDataFrame(rows, RAW)).select("tap_id", "station_id").collect()
    assert Counter(map(tuple, got)) == Counter((i, "0") for i in copies)


def test_repeated_neighbours_take_one_row(spark):
    rows = [_tap(i, hour=h) for i in range(128) for h in range(2)]
    found = {r["block"]: r["ids"] for r in repeated_ids(spark.createDataFrame(rows, RAW)).collect()}
    assert found == {0: -1, 1: -1}


def test_unmatched_taps_are_counted_in_one_pass_over_the_pairs(spark):
    day = "2017-04-01 "
    rows = [_tap(1, time=day + "07:00:00"), _tap(2, time=day + "08:00:00"), _tap(3, time=day + "09:00:00", station="200", kind="22"),
            _tap(4, time=day + "10:00:00", station="200", kind="22"), _tap(5, time=day + "23:59:00"),
            _tap(6, time="2017-04-02 00:10:00", station="200", kind="22")]
    left = _unmatched(clean_taps(spark.createDataFrame(rows, RAW)), "21", "22")
    assert left._jdf.queryExecution().sparkPlan().toString().count("Window [") == 1
    first = datetime.date(2017, 4, 1)
    assert sorted(map(tuple, left.collect())) == [(first, "100", "21", 1), (first, "200", "22", 1)]
