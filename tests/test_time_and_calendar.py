import datetime


from flowrank.functions.timeparse import bucket_label, parse_tap_time
from flowrank.sources.calendar import load_calendar, with_day_type


def test_tap_time_layouts_and_impossible_values(spark):
    texts = [
        ("2017-04-05 07:00:00", datetime.datetime(2017, 4, 5, 7, 0, 0)),
        ("2017-03-17T20:05:46.000Z", datetime.datetime(2017, 3, 17, 20, 5, 46)),
        ("2017-03-17T20:05:46Z", datetime.datetime(2017, 3, 17, 20, 5, 46)),
        ("20170427195147", datetime.datetime(2017, 4, 27, 19, 51, 47)),
        ("2017-04-31 08:15:00", None),
        ("2017-04-11 25:61:07", None),
        ("2017-04-11 10:00:60", None),
        ("0000-00-00 00:00:00", None),
        (" 2017-04-05 07:00:00", None),
        ("2017-04-05T07:00:00", None),
        ("2017/04/05 07:00:00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_tap_time("t")).collect()]
    assert got == [want for _, want in texts]


def test_bucket_labels(spark):
    df = spark.createDataFrame([(datetime.datetime(2017, 4, 5, 7, 14, 59),), (datetime.datetime(2017, 4, 5, 23, 59, 59),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(bucket_label("t", 15)).collect()] == ["07:00", "23:45"]
    assert [r[0] for r in df.select(bucket_label("t", 60)).collect()] == ["07:00", "23:00"]


def test_calendar_line_rules(spark):
    lines = [
        "date,code",
        "2017-04-01,1",
        "2017-04-02,2",
        "2017-04-03,01",
        "2017-04-04,1",
        "2017-04-04,3",
        "2017-04-05,",
        "2017-04-06,1,",
        "2017-04-07,1,x",
        "",
        "# a comment line",
        " 2017-04-09,2",
    ]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no bigint, text string")
    cal = {r["date_text"]: (r["code"], r["day_type"]) for r in load_calendar(df).collect()}
    assert cal["2017-04-01"] == ("1", "weekday")
    assert cal["2017-04-02"] == ("2", "weekend")
    assert cal["2017-04-03"] == ("01", "holiday")
    assert cal["2017-04-04"] == ("3", "holiday")
    assert "2017-04-05" not in cal
    assert cal["2017-04-06"] == ("1", "weekday")
    assert "2017-04-07" not in cal
    assert " 2017-04-09" in cal and "2017-04-09" not in cal

    days = spark.createDataFrame([(datetime.date(2017, 4, d),) for d in (1, 3, 4, 5, 6, 7, 9)], "date date")
    typed = {r["date"].day: r["day_type"] for r in with_day_type(days, load_calendar(df)).collect()}
    assert typed == {1: "weekday", 3: "holiday", 4: "holiday", 5: "-1", 6: "weekday", 7: "-1", 9: "-1"}


def test_durations_ignore_the_session_time_zone(spark):
    from flowrank.functions.timeparse import epoch_seconds, from_epoch_seconds

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; wall-clock arithmetic must not care.
        df = spark.createDataFrame([(datetime.datetime(2017, 3, 12, 1, 59), datetime.datetime(2017, 3, 12, 2, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select((epoch_seconds("b") - epoch_seconds("a")).alias("d"),
                        from_epoch_seconds(epoch_seconds("b")).alias("back")).first()
        assert row["d"] == 31 * 60
        assert row["back"] == datetime.datetime(2017, 3, 12, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
