"""Command line: run a transit report, all reports, or a model fit on a table folder.

    python -m flowrank.cli run-report --tables DIR --report daily_flow --out DIR [--pattern '2017-04-.*']
    python -m flowrank.cli run-report --taps 'FEED/*.txt' --fields card_id,deal_time,station_id,type,a --tables DIR --report top_od --out DIR
    python -m flowrank.cli all-reports --tables DIR --out DIR
    python -m flowrank.cli build-trips --tables DIR --out DIR
    python -m flowrank.cli fit --tables DIR [--solver diagonal|newton|probit]
    python -m flowrank.cli fit --runners runners.csv

With ``--taps`` a report reads delimited tap text files, and ``--tables`` only
needs the station master and the day-type list.  Report names may also be given by their original menu names (for example
``subway_flow_day``).  Outputs are Parquet folders; an existing folder is an
error.
"""

from __future__ import annotations

import argparse
import sys

from flowrank.params import RUSH_PERIODS
from flowrank.session import build_session
from flowrank.sources.text import TAP_TEXT_FIELDS


def rush_period(text: str) -> tuple[str, str, str]:
    """``(name, start, end)`` from ``NAME=START-END``."""
    name, equals, times = text.partition("=")
    start, dash, end = times.partition("-")
    if not (name and equals and dash):
        raise argparse.ArgumentTypeError(f"expected NAME=START-END, got {text!r}")
    return name, start, end


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flowrank")
    parser.add_argument("--master", default=None, help="Spark master; default: from the environment")
    sub = parser.add_subparsers(dest="command", required=True)

    rr = sub.add_parser("run-report", help="build trips and write one report")
    rr.add_argument("--tables", required=True)
    rr.add_argument("--taps", default=None, help="path of delimited tap text files to read instead of the taps table")
    rr.add_argument("--sep", default=",", help="separator of the tap text files")
    rr.add_argument("--fields", default=",".join(TAP_TEXT_FIELDS), help="their field names by position")
    rr.add_argument("--report", required=True)
    rr.add_argument("--out", required=True)
    rr.add_argument("--pattern", default=None, help="regular expression the trip date must match")
    rr.add_argument("--k", type=int, default=10)
    rr.add_argument("--size", default="15min", choices=["10min", "15min", "30min", "hour"])
    rr.add_argument("--level", default="district", choices=["district", "traffic_zone"])
    rr.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    rr.add_argument("--period", action="append", type=rush_period, metavar="NAME=START-END",
                    help="a rush period such as mor=07:00:00-09:00:00; may be given several times")

    ar = sub.add_parser("all-reports", help="build trips once and write all eleven reports")
    ar.add_argument("--tables", required=True)
    ar.add_argument("--out", required=True)

    bt = sub.add_parser("build-trips", help="write the trips table partitioned by date")
    bt.add_argument("--tables", required=True)
    bt.add_argument("--out", required=True)

    ft = sub.add_parser("fit", help="fit a ranking model and print its coefficients")
    source = ft.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--runners", help="a runners export in CSV, fitted to convergence")
    ft.add_argument("--solver", default="diagonal", choices=["diagonal", "newton", "probit"])

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    from flowrank.plans import model_jobs, transit_jobs

    if args.command == "run-report" and args.taps:
        df = transit_jobs.report_from_tap_files(
            spark, args.taps, transit_jobs.stations(spark, args.tables), transit_jobs.calendar(spark, args.tables), args.report, args.out, args.sep,
            args.fields.split(","), args.pattern, args.k, args.size, args.period or RUSH_PERIODS, args.level, args.format)
        print(f"wrote {df.count()} rows to {args.out}")
    elif args.command == "run-report":
        df = transit_jobs.run_report(spark, args.tables, args.report, args.out, args.pattern, args.k, args.size,
                                     periods=args.period or RUSH_PERIODS, level=args.level, fmt=args.format)
        print(f"wrote {df.count()} rows to {args.out}")
    elif args.command == "all-reports":
        for row in transit_jobs.all_reports_batch(spark, args.tables, args.out).collect():
            print(f"{row['report']}: {row['rows']} rows")
    elif args.command == "build-trips":
        df = transit_jobs.trips_table(spark, args.tables, args.out)
        print(f"wrote {df.count()} trips to {args.out}/trips")
    elif args.command == "fit":
        job = {"diagonal": model_jobs.fit_rank_logit, "newton": model_jobs.fit_rank_logit_newton,
               "probit": model_jobs.fit_probit}[args.solver]
        fitted = model_jobs.fit_runners_csv(spark, args.runners) if args.runners else job(spark, args.tables)
        for row in fitted.collect():
            print(f"{row['feature']}\t{row['coefficient']:.10g}")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
