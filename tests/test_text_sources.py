import datetime

from flowrank.functions.timeparse import parse_time
from flowrank.operators.trips import trip_legs
from flowrank.sources.calendar import load_calendar
from flowrank.sources.taps import clean_taps
from flowrank.sources.text import (
    TAP_RECORD_FIELDS,
    read_calendar_lines,
    read_delimited_taps,
    read_entrants_csv,
    taps_from_text,
)


def test_delimited_taps_by_position(spark, scratch_dir):
    path = f"{scratch_dir}/taps.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('660000001,2017-04-05 07:00:00,S1,21,x\n')
        fh.write('660000001,2017-04-05 07:30:00,S2,22,x,extra,fields\n')
        fh.write('660000002,2017-04-05 08:00:00,"S3\n')
        fh.write('660000003,,S1,21\n')
        fh.write('660000004\n')
    rows = [tuple(r) for r in read_delimited_taps(spark, path).collect()]
    assert rows[0] == ("660000001", "2017-04-05 07:00:00", "S1", "21", "x")
    assert rows[1] == ("660000001", "2017-04-05 07:30:00", "S2", "22", "x")
    assert rows[2] == ("660000002", "2017-04-05 08:00:00", '"S3', None, None)
    assert rows[3] == ("660000003", None, "S1", "21", None)
    assert rows[4] == ("660000004", None, None, None, None)
    legs = trip_legs(clean_taps(taps_from_text(read_delimited_taps(spark, path)))).collect()
    assert [(r["card_id"], r["origin_id"], r["destination_id"]) for r in legs] == [("660000001", "S1", "S2")]


def test_sample_record_layout(spark, scratch_dir):
    path = f"{scratch_dir}/records.txt"
    with open(path, "w", encoding="utf-8") as fh:
        # A made-up record in the eight-field layout of the gate feed.
        fh.write("1200345,660000042,555000111,22,2017-04-09T08:15:30.000Z,地铁二号线,湖贝,None\n")
    row = read_delimited_taps(spark, path, fields=TAP_RECORD_FIELDS).first()
    assert row["station_name"] == "湖贝" and row["extra"] == "None"
    df = read_delimited_taps(spark, path, fields=TAP_RECORD_FIELDS)
    assert df.select(parse_time("deal_time")).first()[0] == datetime.datetime(2017, 4, 9, 8, 15, 30)


def test_calendar_file(spark, scratch_dir):
    path = f"{scratch_dir}/festival.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("date,code\r\n2017-04-01,1\r\n2017-04-02,2\r\n2017-04-02,3\r\n")
    lines = read_calendar_lines(spark, path)
    assert [tuple(r) for r in lines.collect()] == [
        (1, "date,code"), (2, "2017-04-01,1"), (3, "2017-04-02,2"), (4, "2017-04-02,3")]
    cal = {r["date_text"]: r["day_type"] for r in load_calendar(lines).collect()}
    assert cal == {"2017-04-01": "weekday", "2017-04-02": "holiday"}


def test_entrants_csv(spark, scratch_dir):
    path = f"{scratch_dir}/entrants.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("DateValue,Raceno,DaySince,Drawing,ST,Rank\n20120101,3,NA,4,1.5,1\n20120101,3,12,2,1.5,2\n")
    df = read_entrants_csv(spark, path)
    assert {"date_value", "race_no", "day_since", "drawing", "st", "rank"} <= set(df.columns)
    rows = df.orderBy("rank").collect()
    assert rows[0]["day_since"] is None and rows[1]["day_since"] == 12


def test_custom_time_format(spark):
    df = spark.createDataFrame([("2017/04/05 07:08",), ("2017/04/31 07:08",), ("junk",)], "t string")
    got = [r[0] for r in df.select(parse_time("t", "yyyy/MM/dd HH:mm")).collect()]
    assert got == [datetime.datetime(2017, 4, 5, 7, 8), None, None]
