"""Command line: run one report, or a table of report requests, with spark-submit.

    spark-submit --py-files transferlens.zip -m transferlens report \\
        --input-root s3a://transfer-store --output-root s3a://report-store \\
        --report TRANSFER_DETAILS_BY_HOUR --cutoff-days 14 --build-tag 1a2b3c4 --months 1

    spark-submit ... -m transferlens requests --requests s3a://schedules/report_requests.parquet
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from transferlens.functions.text import parse_iso_datetime
from transferlens.session import build_session


def read_datetime(spark: SparkSession, text: str | None) -> dt.datetime | None:
    """A date and time in any ISO 8601 form, by the rules that report requests follow."""
    if text is None:
        return None
    value = spark.createDataFrame([(text,)], "text string").select(parse_iso_datetime("text")).first()[0]
    if value is None:
        raise ValueError(f"not an ISO 8601 date: {text!r}")
    return value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="transferlens")
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="run one report and publish it")
    report.add_argument("--input-root", required=True)
    report.add_argument("--output-root", required=True)
    report.add_argument("--report", required=True)
    report.add_argument("--cutoff-days", type=int, required=True)
    report.add_argument("--build-tag", required=True)
    report.add_argument("--start")
    report.add_argument("--end")
    report.add_argument("--days", type=int)
    report.add_argument("--months", type=int)
    report.add_argument("--as-of", type=dt.date.fromisoformat)
    report.add_argument("--alert-enabled", action="store_true")
    report.add_argument("--no-email", action="store_true")

    requests = commands.add_parser("requests", help="run every request of a request table")
    requests.add_argument("--requests", required=True, help="Parquet table of report requests")
    requests.add_argument("--records", help="table to which the outcome records are added (Parquet)")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "report":
        from transferlens.plans.job import RunConfig, run_report

        config = RunConfig(
            input_root=args.input_root, output_root=args.output_root, report_name=args.report,
            cutoff_days=args.cutoff_days, build_tag=args.build_tag, start_datetime=read_datetime(spark, args.start),
            end_datetime=read_datetime(spark, args.end), number_of_days=args.days, number_of_months=args.months,
            alert_enabled=args.alert_enabled, send_email_notification=not args.no_email,
        )
        result = run_report(spark, config, as_of=args.as_of)
        print(json.dumps({"report": result.report_path, "manifest": result.manifest}))
        return 0
    from transferlens.plans.job import run_scheduled_report_requests

    records = run_scheduled_report_requests(spark, spark.read.parquet(args.requests))
    if args.records:
        records.write.mode("append").parquet(args.records)
    failed = records.where("status = 'failed'").count()
    print(json.dumps({"requests": records.count(), "failed": failed}))
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
