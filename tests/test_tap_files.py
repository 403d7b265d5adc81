"""From tap text files to a written report, also on the command line."""

import pytest

from flowrank import cli
from flowrank.plans import transit_jobs as J

# Made-up taps: the first line of each pair is an entry, the second an exit.
LINES = [
    "660000001|21|2017-04-03 07:10:00|S1|x", "660000001|22|2017-04-03 07:40:00|S2|x",
    "660000002|21|2017-04-03T08:59:59.000Z|S1|x", "660000002|22|20170403091000|S3|x",
    "660000003|21|2017-04-03 18:00:00|S2|x", "660000003|22|2017-04-03 18:30:00|S1|x",
    "660000004|21|2017-05-01 07:10:00|S9|x", "660000004|22|2017-05-01 07:40:00|S1|x",
    "1|21|2017-04-03 07:10:00|S1|x", "", "660000005|21",
]
FIELDS = ["card_id", "type", "deal_time", "station_id", "a"]


@pytest.fixture
def master(spark):
    stations = spark.createDataFrame([("S1", "One", "L", "TZ001", "D"), ("S2", "Two", "L", "TZ001", "D")], "station_id string, station_name string, line_name string, traffic_zone string, district string")
    return stations, J.load_calendar(spark.createDataFrame([(1, "date,code"), (2, "2017-04-03,1")], "line_no long, text string"))


def write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def report(spark, path, master, **options):
    return sorted(tuple(r) for r in J.report_from_tap_files(spark, path, *master, sep="|", fields=FIELDS, **options).collect())


def test_report_from_text(spark, master, scratch_dir):
    path = write(f"{scratch_dir}/taps.txt", LINES)
    assert report(spark, path, master, out_dir=f"{scratch_dir}/rush") == [("weekday", "One", "mor", 2), ("weekday", "Two", "eve", 1)]
    assert spark.read.parquet(f"{scratch_dir}/rush").count() == 2
    late = [("noon", "09:00:00", "18:00:01")]
    assert report(spark, path, master, periods=late) == [("weekday", "Two", "noon", 1)]
    assert report(spark, path, master, report="average_daily_flow", pattern="2017-0[45]-.*") == [("-1", 1), ("weekday", 5)]


def test_repeated_and_reordered_lines_change_nothing(spark, master, scratch_dir):
    once, twice = write(f"{scratch_dir}/once.txt", LINES), write(f"{scratch_dir}/twice.txt", LINES[::-1] + LINES[:3])
    assert report(spark, once, master, report="top_od") == report(spark, twice, master, report="top_od")


def test_fields_must_name_what_a_report_needs(spark, master):
    with pytest.raises(ValueError, match="station_id"):
        J.report_from_tap_files(spark, "taps.txt", *master, fields=["card_id", "deal_time", "type"])


def test_command_line(spark, small_tables, scratch_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    path = write(f"{scratch_dir}/taps.txt", LINES)
    assert cli.main(["run-report", "--taps", path, "--sep", "|", "--fields", ",".join(FIELDS), "--tables", small_tables, "--report", "daily_flow", "--out", f"{scratch_dir}/out"]) == 0
    assert "wrote 2 rows" in capsys.readouterr().out
