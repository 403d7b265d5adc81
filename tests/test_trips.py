import datetime
import random

import pandas as pd

from flowrank.operators.sequence import heavy_key_chunks, with_next
from flowrank.operators.trips import sequenced_taps, trip_legs
from flowrank.plans import transit_jobs

# Tap pairing cases: a plain commute (c1); a double entry, a foreign tap kind and a
# double exit (c2); unmatched taps and an overnight same-station trip (c3); a repeated
# tap and a tie in time between an exit and an entry (c4).
TAPS = """
c1,2017-04-05 07:00:00,1,21
c1,2017-04-05 07:30:00,2,22
c1,2017-04-05 17:00:00,2,21
c1,2017-04-05 17:20:00,1,22
c2,2017-04-05 08:00:00,1,21
c2,2017-04-05 08:05:00,3,21
c2,2017-04-05 08:10:00,3,31
c2,2017-04-05 08:25:00,2,22
c2,2017-04-05 08:26:00,2,22
c3,2017-04-05 06:00:00,1,22
c3,2017-04-05 23:50:00,1,21
c3,2017-04-06 00:10:00,1,22
c3,2017-04-06 09:00:00,2,21
c4,2017-04-05 10:00:00,1,21
c4,2017-04-05 10:00:00,1,21
c4,2017-04-05 10:10:00,2,22
c4,2017-04-05 10:10:00,2,21
c4,2017-04-05 10:40:00,9,22
"""

EXPECTED = {
    ("c1", "2017-04-05 07:00:00", "2017-04-05 07:30:00", "1", "2"),
    ("c1", "2017-04-05 17:00:00", "2017-04-05 17:20:00", "2", "1"),
    ("c2", "2017-04-05 08:05:00", "2017-04-05 08:25:00", "3", "2"),
    ("c3", "2017-04-05 23:50:00", "2017-04-06 00:10:00", "1", "1"),
    ("c4", "2017-04-05 10:00:00", "2017-04-05 10:10:00", "1", "2"),
    ("c4", "2017-04-05 10:10:00", "2017-04-05 10:40:00", "2", "9"),
}


def _clean(spark, lines):
    rows = []
    for i, line in enumerate(l for l in lines.strip().splitlines()):
        card, t, station, kind = line.split(",")
        rows.append((i + 1, card, datetime.datetime.fromisoformat(t), station, kind))
    return spark.createDataFrame(rows, "tap_id bigint, card_id string, tap_time timestamp_ntz, station_id string, type string")


def _legs(df):
    return {
        (r["card_id"], str(r["o_time"]), str(r["d_time"]), r["origin_id"], r["destination_id"])
        for r in df.collect()
    }


def test_pairing_cases(spark):
    assert _legs(trip_legs(_clean(spark, TAPS))) == EXPECTED


def test_pairing_cases_with_every_card_split(spark):
    assert _legs(trip_legs(_clean(spark, TAPS), rows_per_chunk=1)) == EXPECTED


def _random_taps(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    start = datetime.datetime(2017, 4, 1)
    tap_id = 0
    for card, n in (("heavy", 400), ("mid", 40), ("light", 3), ("single", 1)):
        for _ in range(n):
            tap_id += 1
            # Coarse times so that ties in time occur and must be broken by kind, station and id.
            t = start + datetime.timedelta(minutes=10 * rng.randrange(600))
            rows.append((tap_id, card, t, str(rng.randrange(4)), rng.choice(["21", "22", "21", "22", "31"])))
    return rows


def test_split_keys_match_brute_force(spark):
    rows = _random_taps(spark)
    df = spark.createDataFrame(rows, "tap_id bigint, card_id string, tap_time timestamp_ntz, station_id string, type string")
    order = ["tap_time", "tap_id"]
    plain = with_next(df, "card_id", "tap_time", order, ["tap_id"], rows_per_chunk=10**9)
    split = with_next(df, "card_id", "tap_time", order, ["tap_id"], rows_per_chunk=7)
    got_plain = {(r["tap_id"], r["next"]["tap_id"] if r["next"] else None) for r in plain.collect()}
    got_split = {(r["tap_id"], r["next"]["tap_id"] if r["next"] else None) for r in split.collect()}

    pdf = pd.DataFrame(rows, columns=["tap_id", "card_id", "tap_time", "station_id", "type"])
    pdf = pdf.sort_values(["card_id", "tap_time", "tap_id"])
    pdf["next_id"] = pdf.groupby("card_id")["tap_id"].shift(-1)
    expected = {(int(a), None if pd.isna(b) else int(b)) for a, b in zip(pdf["tap_id"], pdf["next_id"])}
    assert got_plain == expected
    assert got_split == expected


def test_trip_sequence_with_split_cards_matches_unsplit(spark):
    rows = _random_taps(spark, seed=11)
    df = spark.createDataFrame(rows, "tap_id bigint, card_id string, tap_time timestamp_ntz, station_id string, type string")
    assert _legs(trip_legs(df, rows_per_chunk=5)) == _legs(trip_legs(df))


def test_pairing_plan_has_no_cartesian_product_or_python(spark):
    df = _clean(spark, TAPS)
    plan = sequenced_taps(df, rows_per_chunk=2)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_taps_meet_the_next_of_their_card_without_their_kind_as_text(spark):
    plan = sequenced_taps(_clean(spark, TAPS))._jdf.queryExecution().sparkPlan().toString()
    window = next(line for line in plan.splitlines() if " Window " in f" {line} ")
    assert "_enters" in window and "type#" not in window


def test_card_bunched_in_minutes_is_split_by_rows(spark):
    start = datetime.datetime(2017, 4, 1, 8, 59)
    rows = [(i, "busy", start + datetime.timedelta(seconds=i // 5)) for i in range(600)]
    rows += [(1000, "busy", datetime.datetime(2017, 4, 20)), (1001, "busy", None), (1002, None, start), (1003, None, start)]
    df = spark.createDataFrame(rows, "tap_id bigint, card_id string, tap_time timestamp_ntz")
    chunks = heavy_key_chunks(df, "card_id", "tap_time", 50).selectExpr("inline(_chunks)").distinct()
    assert chunks.count() >= 12
    got = {r["tap_id"]: r["next"]["tap_id"] if r["next"] else None
           for r in with_next(df, "card_id", "tap_time", ["tap_time", "tap_id"], ["tap_id"], rows_per_chunk=50).collect()}
    order = [1001, *range(600), 1000]
    assert got == dict(zip(order, [*order[1:], None])) | {1002: 1003, 1003: None}


def test_trips_job_is_the_same_with_split_cards(spark, small_tables):
    whole = transit_jobs.build_trips(spark, small_tables)
    split = transit_jobs.build_trips(spark, small_tables, rows_per_chunk=20)
    assert whole.count() == split.count() > 0
    assert whole.exceptAll(split).isEmpty()
