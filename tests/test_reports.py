import datetime

import pytest

from flowrank.operators.trips import label_trips
from flowrank.plans import reports
from flowrank.sources.calendar import load_calendar

# Report cases: (entry time, origin, destination, repeat count), 168 trips in all.
TRIPS = [
    ("2017-04-04 06:59:59", "A", "B", 2),
    ("2017-04-05 07:00:00", "A", "B", 87),
    ("2017-04-05 08:59:59", "A", "B", 7),
    ("2017-04-05 09:00:00", "B", "A", 7),
    ("2017-04-05 17:00:00", "B", "A", 20),
    ("2017-04-05 20:00:00", "C", "A", 27),
    ("2017-04-06 07:14:59", "A", "B", 7),
    ("2017-04-06 07:15:00", "A", "D", 1),
    ("2017-04-06 19:59:59", "B", "A", 6),
    ("2017-04-08 08:00:00", "A", "B", 1),
    ("2017-04-08 08:00:00", "B", "A", 1),
    ("2017-04-08 08:00:00", "C", "A", 1),
    ("2017-04-30 23:59:59", "A", "A", 1),
]

CALENDAR = ["date,code", "2017-04-04,3", "2017-04-05,1", "2017-04-06,1", "2017-04-08,2"]


@pytest.fixture(scope="module")
def fixture(spark):
    legs = []
    n = 0
    for t, o, d, count in TRIPS:
        start = datetime.datetime.fromisoformat(t)
        for _ in range(count):
            n += 1
            legs.append((f"card{n}", start, start + datetime.timedelta(minutes=20), o, d))
    legs_df = spark.createDataFrame(legs, "card_id string, o_time timestamp_ntz, d_time timestamp_ntz, "
                                          "origin_id string, destination_id string")
    stations = spark.createDataFrame(
        [("A", "A", "L1", "T1", "N"), ("B", "B", "L1", "T2", "S"), ("C", "C", "L2", "T1", "N")],
        "station_id string, station_name string, line_name string, traffic_zone string, district string")
    calendar = load_calendar(spark.createDataFrame(list(enumerate(CALENDAR, start=1)), "line_no bigint, text string"))
    trips = label_trips(legs_df, stations, calendar).cache()
    return trips, stations


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _expect(text):
    return sorted(tuple(x.strip() for x in part.split(",")) for part in text.split(";"))


def test_daily_flow(fixture):
    trips, _ = fixture
    assert trips.count() == 168
    assert _rows(reports.daily_flow(trips)) == _expect(
        "-1,2017-04-30,1; holiday,2017-04-04,3; weekday,2017-04-05,258; weekday,2017-04-06,24; weekend,2017-04-08,5")
    assert [r["date"].day for r in reports.daily_flow(trips).collect()] == [4, 5, 6, 8, 30]


def test_bucket_flow(fixture):
    trips, _ = fixture
    assert _rows(reports.bucket_flow(trips)) == _expect(
        "06:45,3; 07:00,164; 07:15,1; 08:00,5; 08:45,12; 09:00,12; 17:00,34; 19:45,10; 20:00,47; 23:45,1")


def test_top_od(fixture):
    trips, _ = fixture
    assert _rows(reports.top_od(trips, k=2)) == _expect(
        "-1,A,A,1; holiday,A,B,2; weekday,A,B,58; weekday,C,A,31; weekend,A,B,1; weekend,B,A,1")


def test_top_od_peak(fixture):
    trips, _ = fixture
    assert _rows(reports.top_od_peak(trips, k=2)) == _expect(
        "06:00,holiday,A,B,2; 07:00,weekday,A,B,54; 08:00,weekend,A,B,1; 08:00,weekend,B,A,1; "
        "20:00,weekday,C,A,31; 23:00,-1,A,A,1")


def test_station_in_out(fixture):
    trips, _ = fixture
    df = reports.station_in_out(trips)
    assert _rows(df) == _expect("-1,A,1,1,2; weekday,A,58,34,92; weekday,B,18,58,76; weekend,A,1,2,3; weekend,B,1,1,2")
    totals = [r["total_avg"] for r in df.collect()]
    assert totals == sorted(totals, reverse=True)
    full = _rows(reports.station_in_out(trips, "full"))
    assert set(_rows(df)) <= set(full)


def test_top_rush_stations(fixture):
    trips, _ = fixture
    assert _rows(reports.top_rush_stations(trips, k=2)) == _expect(
        "weekday,A,mor,58; weekday,B,eve,14; weekend,A,mor,1; weekend,B,mor,1")


def test_average_daily_flow(fixture):
    trips, _ = fixture
    assert _rows(reports.average_daily_flow(trips)) == _expect("-1,1; holiday,3; weekday,141; weekend,5")


def test_zone_reports(fixture):
    trips, stations = fixture
    assert _rows(reports.zone_od(trips, stations)) == _expect(
        "-1,N,N,1; holiday,N,S,2; weekday,N,-1,1; weekday,N,N,31; weekday,N,S,58; weekday,S,N,18; "
        "weekend,N,N,1; weekend,N,S,1; weekend,S,N,1")
    assert _rows(reports.zone_od_peak(trips, stations)) == _expect(
        "weekday,eve,S,N,14; weekday,mor,N,-1,1; weekday,mor,N,S,58; weekend,mor,N,N,1; weekend,mor,N,S,1; "
        "weekend,mor,S,N,1")
    assert _rows(reports.zone_in_out(trips, stations)) == _expect(
        "-1,N,1,1,2; weekday,N,74,34,108; weekday,S,18,58,76; weekend,N,2,2,4; weekend,S,1,1,2")
    assert _rows(reports.zone_in_out_peak(trips, stations)) == _expect("weekend,mor,N,2,2,4; weekend,mor,S,1,1,2")


def test_unit_factors_sum_to_trip_count(fixture):
    trips, _ = fixture
    by_day = reports.daily_flow(trips, coverage=1.0, multiplier=1.0)
    by_bucket = reports.bucket_flow_by_date(trips, coverage=1.0, multiplier=1.0)
    assert sum(r["flow"] for r in by_day.collect()) == 168
    assert sum(r["flow"] for r in by_bucket.collect()) == 168


def test_scaling_keeps_the_order_of_operations(spark):
    from pyspark.sql import functions as F

    from flowrank.operators.measures import scaled

    df = spark.createDataFrame([(435,)], "n long")
    # 435 / 0.87 is 500 exactly in decimal but 499.99... in binary; the order of operations decides.
    assert df.select(scaled("n")).first()[0] == int(435 / 0.87)
    assert df.select((F.col("n") * (1 / 0.87)).cast("long")).first()[0] == int(435 * (1 / 0.87))


def test_occupancy_reads_the_trips_once(spark):
    trips = spark.createDataFrame([(datetime.datetime(2017, 4, 4, 8), datetime.datetime(2017, 4, 4, 8, 30))], "o_time timestamp_ntz, d_time timestamp_ntz")
    found = reports.network_occupancy(trips)
    assert [r["trips"] for r in found.collect()] == [1, 1]
    # What the days and the instants are made from is stored, so the plan holds no trip.
    assert "o_time" not in found._jdf.queryExecution().toString()
