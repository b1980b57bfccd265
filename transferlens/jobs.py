"""Ready-made jobs over a data folder holding the transfer tables.

Each job takes a session and a folder with ``transfers.parquet`` (and, where
needed, ``report_requests.parquet`` and ``transfer_partitions.parquet``),
runs one operator or report over the whole tables with its default settings
and returns the result as a DataFrame.  They are the entry points a
scheduler or a notebook calls; the operators themselves take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.functions import columns as C
from transferlens.operators import aggregates as A
from transferlens.operators import analytics as AN
from transferlens.operators import conversations as CV
from transferlens.operators import histories as H
from transferlens.operators import identity as ID
from transferlens.operators import ordering as O
from transferlens.operators import practice_counts as PC
from transferlens.operators import quality as QL
from transferlens.operators import selection as SEL
from transferlens.operators import shares as W
from transferlens.operators.change_points import failure_rate_change_points as find_rate_shifts
from transferlens.operators.feed_profile import transfer_feed_profile as profile_feed
from transferlens.operators.hotspots import failure_hotspots as find_hotspots
from transferlens.operators.integration_curve import time_to_integration_curve as integration_curve
from transferlens.operators.practice_rank import practice_transfer_rank as rank_practices
from transferlens.operators.similar_names import similar_practice_names as find_similar_names
from transferlens.operators.supplier_at_time import supplier_at_request_time as find_suppliers
from transferlens.plans import reports as R
from transferlens.plans import requests as Q
from transferlens.plans import windows as WIN
from transferlens.session import checkpoint_root, scratch_path
from transferlens.sinks import csv as CSV
from transferlens.sinks import publish as P
from transferlens.sources import daily_files as D
from transferlens.sources.transfers import read_transfers


def _transfers(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    return read_transfers(spark, f"{data_dir.rstrip('/')}/transfers.parquet", with_order=with_order)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/report_requests.parquet")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/transfer_partitions.parquet")


# ------------------------------------------------------------- sources

def scan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer table, checked and cast to the working types."""
    return _transfers(spark, data_dir)


def scan_daily_partitions(
    spark: SparkSession, data_dir: str, cutoff_days: int = 14,
    start: dt.date = dt.date(2023, 7, 1), end: dt.date = dt.date(2024, 1, 1),
) -> DataFrame:
    """The read plan of one cutoff's window against the store listing."""
    window = WIN.custom_window(start, end)
    return D.scan_daily_partitions(spark, _listing(spark, data_dir), cutoff_days, window)


def missing_partitions(
    spark: SparkSession, data_dir: str, cutoff_days: int = 14,
    start: dt.date = dt.date(2023, 6, 1), end: dt.date = dt.date(2024, 1, 21),
) -> DataFrame:
    """Days of the window whose daily file the store listing lacks."""
    window = WIN.custom_window(start, end)
    return D.missing_partitions(spark, _listing(spark, data_dir), cutoff_days, window)


# ------------------------------------------------------------- windows

def window_custom(
    spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2023, 10, 1),
    end: dt.datetime = dt.datetime(2023, 10, 15),
) -> DataFrame:
    """Transfers requested inside an explicit window of whole days (default 2023-10-01 to 2023-10-15)."""
    return WIN.custom_window(start, end).restrict(_transfers(spark, data_dir))


def window_last_days(
    spark: SparkSession, data_dir: str, number_of_days: int = 30, cutoff_days: int = 14,
    as_of: dt.date = dt.date(2023, 12, 20),
) -> DataFrame:
    """Transfers of the last n days ending a cutoff before the run date (default 30 days, cutoff 14, 2023-12-20)."""
    return WIN.last_days_window(number_of_days, cutoff_days, as_of).restrict(_transfers(spark, data_dir))


def window_last_months(
    spark: SparkSession, data_dir: str, number_of_months: int = 3, as_of: dt.date = dt.date(2024, 1, 10)
) -> DataFrame:
    """Transfers of the n whole months before the run date's month (default 3 months before January 2024)."""
    return WIN.last_months_window(number_of_months, as_of).restrict(_transfers(spark, data_dir))


# ------------------------------------------------------------ requests

def resolve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report request validated, with its resolved cutoff, window label and bounds, or the reason it is invalid."""
    return Q.resolve_report_requests(_requests(spark, data_dir)).select(*Q.RESOLVED_COLUMNS)


def window_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid request and day of its window."""
    return Q.window_day_spine(Q.resolve_report_requests(_requests(spark, data_dir))).select("request_id", "day")


def request_input_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily input file every valid request must read, per window day."""
    return Q.request_input_paths(Q.resolve_report_requests(_requests(spark, data_dir)))


def request_missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request, the window days whose daily file the store listing lacks."""
    return Q.request_missing_partitions(Q.resolve_report_requests(_requests(spark, data_dir)), _listing(spark, data_dir))


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The path each valid request's report is published at."""
    return Q.publish_paths(Q.resolve_report_requests(_requests(spark, data_dir)))


# ------------------------------------------------------ selections, flags

def filter_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical and unclassified failures, all 21 columns."""
    return SEL.filter_failures(_transfers(spark, data_dir))


def filter_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers the requesting practice received (on time or process failure), all 21 columns."""
    return SEL.filter_received(_transfers(spark, data_dir))


def flag_failure_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer with its technical-failure and unclassified-failure flags."""
    return SEL.flag_failure_status(_transfers(spark, data_dir)).select(
        S.CONVERSATION_ID, S.DATE_REQUESTED, S.STATUS, "is_technical_failure", "is_unclassified_failure"
    )


def sla_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer's integration time banded within 3 days, within 8 days or beyond."""
    return _transfers(spark, data_dir).select(S.CONVERSATION_ID, S.SLA_DURATION, C.sla_band().alias("sla_band"))


def _received_flag(spark: SparkSession, data_dir: str, flag: F.Column) -> DataFrame:
    received = SEL.filter_received(_transfers(spark, data_dir))
    return received.select(S.CONVERSATION_ID, S.STATUS, S.FAILURE_REASON, S.SLA_DURATION, flag.alias("flag"))


def flag_within_3_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received transfers flagged 1 when integrated on time within three days."""
    return _received_flag(spark, data_dir, C.flag_within_3_days())


def flag_within_8_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received transfers flagged 1 when integrated on time after three and within eight days."""
    return _received_flag(spark, data_dir, C.flag_within_8_days())


def flag_not_within_8_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received transfers flagged 1 when integrated late or never integrated."""
    return _received_flag(spark, data_dir, C.flag_not_within_8_days())


def flag_integrated_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received transfers flagged 1 when integrated late."""
    return _received_flag(spark, data_dir, C.flag_integrated_late())


def flag_not_within_14_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received transfers flagged 1 when transferred but not integrated."""
    return _received_flag(spark, data_dir, C.flag_not_within_14_days())


def project_display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer under the technical-failures report's display names."""
    return SEL.project_display_columns(SEL.with_unique_errors(_transfers(spark, data_dir)), SEL.TECHNICAL_FAILURE_DISPLAY)


def quarantine_invalid_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every row with its quarantine problem and write the two tables; returns the labels."""
    usable, quarantined = QL.write_quarantine_split(spark, _transfers(spark, data_dir), scratch_path(spark, "quarantine"))
    return usable.unionByName(quarantined).select(S.CONVERSATION_ID, S.DATE_REQUESTED, S.STATUS, "problem")


# ---------------------------------------------------------- scalar maps

def describe_error_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct error code found in the error lists, with its description."""
    return AN.describe_error_codes(_transfers(spark, data_dir))


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer labelled with the hour it was requested in."""
    return _transfers(spark, data_dir).select(
        S.CONVERSATION_ID, S.DATE_REQUESTED, C.hour_bucket(S.DATE_REQUESTED).alias("hour")
    )


def unique_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transfer's three error lists rendered as text."""
    return _transfers(spark, data_dir).select(
        S.CONVERSATION_ID,
        C.unique_errors(S.FINAL_ERROR_CODES).alias("unique_final_errors"),
        C.unique_errors(S.SENDER_ERROR_CODES).alias("unique_sender_errors"),
        C.unique_errors(S.INTERMEDIATE_ERROR_CODES).alias("unique_intermediate_errors"),
    )


# ---------------------------------------------------------- aggregates

def technical_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run metric over the whole table: rows, technical failures, percentage and its two-place text."""
    return A.technical_failure_rate(_transfers(spark, data_dir))


def count_by_pathway_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per supplier pathway, status, reason and rendered error lists."""
    return A.count_by_pathway_outcome(_transfers(spark, data_dir))


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers, technical and unclassified failures per requested hour."""
    return A.count_by_hour(_transfers(spark, data_dir))


def practice_sla_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requesting practice: integration-time flag sums, transfers received and first-row names."""
    received = SEL.filter_received(_transfers(spark, data_dir, with_order=True))
    return A.practice_sla_totals(received, R.TABLE_ORDER)


def practice_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requesting practice: area name, area code and practice name of its first received row."""
    received = SEL.filter_received(_transfers(spark, data_dir, with_order=True))
    return A.practice_first_attributes(received, R.TABLE_ORDER)


def practice_sla_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requesting practice: flag sums with their percentages of transfers received."""
    return A.practice_sla_percentages(practice_sla_totals(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts with their share of all transfers."""
    return W.share_of_total(count_by_pathway_outcome(spark, data_dir))


def share_of_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts with their share of their supplier pathway."""
    return W.share_of_pathway(count_by_pathway_outcome(spark, data_dir))


def share_of_technical_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts with their share of all technical failures."""
    return W.share_of_technical_failures(count_by_pathway_outcome(spark, data_dir))


def sort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts in report order, numbered so the order is part of the result."""
    return O.with_row_number(count_by_pathway_outcome(spark, data_dir), O.outcome_order())


def sort_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integration-times report, numbered in report order."""
    return O.with_row_number(sub_icb_location_level_integration_times(spark, data_dir), O.practice_order())


def sort_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts, numbered by hour."""
    return O.with_row_number(count_by_hour(spark, data_dir), [F.col(A.HOUR).asc()])


# -------------------------------------------------------------- reports

def transfer_outcomes_per_supplier_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcomes-per-supplier-pathway report over the whole table."""
    return R.transfer_outcomes_per_supplier_pathway(_transfers(spark, data_dir))


def transfer_level_technical_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer-level technical failures report over the whole table, in table order."""
    return R.transfer_level_technical_failures(_transfers(spark, data_dir, with_order=True), R.TABLE_ORDER)


def sub_icb_location_level_integration_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integration-times report over the whole table."""
    return R.sub_icb_location_level_integration_times(_transfers(spark, data_dir, with_order=True), R.TABLE_ORDER)


def transfer_details_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfers-by-hour report over the whole table."""
    return R.transfer_details_by_hour(_transfers(spark, data_dir))


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outcomes report of the whole table as one CSV file; return its lines."""
    path = f"{scratch_path(spark, 'report-csv')}/transfer_outcomes_per_supplier_pathway.csv"
    CSV.write_report_csv(spark, transfer_outcomes_per_supplier_pathway(spark, data_dir), path)
    return CSV.read_csv_lines(spark, path)


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest a whole-table custom run over the second half of 2023 publishes, as key/value rows."""
    window = WIN.custom_window(dt.date(2023, 7, 1), dt.date(2024, 1, 1))
    transfers = window.restrict(_transfers(spark, data_dir))
    row = A.technical_failure_rate(transfers).first()
    manifest = P.run_manifest(
        metrics={
            "technical-failures-percentage": row.technical_failures_percentage_text or "None",
            "total-technical-failures": str(row.total_technical_failures),
            "total-transfers": str(row.total_transfers),
        },
        window=window, cutoff_days=14, number_of_months=None, number_of_days=None,
        start_datetime=window.start, end_datetime=window.end,
        report_name=S.TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY, build_tag="local", send_email_notification=True,
    )
    return spark.createDataFrame(list(manifest.items()), "key string, value string")


# ----------------------------------------------------------- monitoring

def daily_technical_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day: rows, technical failures and their percentage."""
    return AN.daily_technical_failure_rate(_transfers(spark, data_dir))


def technical_failure_alerts(
    spark: SparkSession, data_dir: str, threshold: float = 10.0, minimum_volume: int = 1
) -> DataFrame:
    """Request days whose technical failure percentage is above the threshold."""
    return AN.technical_failure_alerts(daily_technical_failure_rate(spark, data_dir), threshold, minimum_volume)


def monthly_pathway_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and supplier pathway: transfers, technical and unclassified failures, percentage."""
    return AN.monthly_pathway_failure_rates(_transfers(spark, data_dir))


def error_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per error list kind and code: transfers holding it and total occurrences."""
    return AN.error_code_frequency(_transfers(spark, data_dir))


def pathway_error_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical failures per supplier pathway and distinct final error code."""
    return AN.pathway_error_code_breakdown(_transfers(spark, data_dir))


def practice_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requesting practices seen under more than one name, with first and last names in table order."""
    return AN.practice_renames(_transfers(spark, data_dir, with_order=True))


def duplicate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation ids delivered more than once: rows, distinct variants, distinct statuses."""
    return CV.duplicate_conversations(_transfers(spark, data_dir))


def practice_supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requesting practice and supplier: first and last request seen, and rows."""
    return AN.practice_supplier_history(_transfers(spark, data_dir))


def top_failing_practices(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k requesting practices with most technical failures."""
    return AN.top_failing_practices(_transfers(spark, data_dir), k)


def area_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending and requesting Sub ICB Location: transfers and failures by kind."""
    return AN.area_transfer_flows(_transfers(spark, data_dir))


def sla_duration_percentiles_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of on-time integration seconds per practice."""
    return AN.sla_duration_percentiles_by_practice(_transfers(spark, data_dir))


def approx_distinct_practices_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct requesting practices per month and requesting supplier."""
    return AN.approx_distinct_practices_per_supplier(_transfers(spark, data_dir))


def practice_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice codes grouped with the codes and ASIDs they are linked to."""
    return ID.practice_identity_components(_transfers(spark, data_dir))


def build_practice_directory(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write one current entry per practice as a new table and return it.

    ``table_path`` must not exist yet; by default the table lies in the scratch folder.
    """
    path = table_path or scratch_path(spark, "practice-directory")
    H.practice_directory(_transfers(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def supplier_switch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical failure rates of practices before and after each move to another supplier."""
    return H.supplier_switch_impact(_transfers(spark, data_dir))


def practice_failure_streaks(spark: SparkSession, data_dir: str, minimum: int = 3) -> DataFrame:
    """Unbroken streaks of technical failures at a requesting practice."""
    return H.practice_failure_streaks(_transfers(spark, data_dir, with_order=True), minimum)


def outcome_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, first delivered outcomes against the latest ones."""
    return H.outcome_restatements(_transfers(spark, data_dir, with_order=True))


def upsert_latest_transfer_state(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the table's deliveries into the state table at ``table_path`` and return the state.

    Without a path the state table is a new one in the scratch folder.
    """
    checkpoint_root(spark)
    state = CV.upsert_latest_state(spark, _transfers(spark, data_dir, with_order=True), table_path or scratch_path(spark, "transfer-state"))
    return state.select(*S.TRANSFER_COLUMNS, CV.DELIVERIES)


def transfer_failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the technical-failure risk model on the table and score every transfer."""
    from transferlens.models.risk import score_transfers, train_risk_model

    transfers = _transfers(spark, data_dir)
    model = train_risk_model(transfers)
    return score_transfers(model.model, transfers)


def supplier_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer with the suppliers that both its practices used at the time."""
    return find_suppliers(_transfers(spark, data_dir))


def distinct_practices_any_window(spark: SparkSession, data_dir: str, sketches_path: str | None = None) -> DataFrame:
    """The number of distinct practices in the window of every valid report request.

    Daily sketches are read from ``sketches_path``; without one they are first
    written to the scratch folder.
    """
    if sketches_path is None:
        sketches_path = scratch_path(spark, "practice-sketches")
        PC.daily_practice_sketches(_transfers(spark, data_dir)).write.parquet(sketches_path)
    checkpoint_root(spark)
    windows = Q.resolve_report_requests(_requests(spark, data_dir)).filter("valid").select("request_id", "window_start", "window_end").checkpoint()
    counted = PC.distinct_practices(spark.read.parquet(sketches_path), windows)
    return counted.select("request_id", "window_start", "window_end", "practices")


def time_to_integration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier pathway, the share of transfers integrated within each number of days."""
    return integration_curve(_transfers(spark, data_dir, with_order=True))


def failure_rate_change_points(spark: SparkSession, data_dir: str, price: float = 8.0) -> DataFrame:
    """Per supplier pathway, periods of steady technical failure rate."""
    return find_rate_shifts(_transfers(spark, data_dir), price)


def similar_practice_names(spark: SparkSession, data_dir: str, least: float = 0.8) -> DataFrame:
    """Practices with different codes but nearly the same name."""
    return find_similar_names(H.practice_directory(_transfers(spark, data_dir)), least)


def practice_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each practice is to the flow of patient records."""
    return rank_practices(_transfers(spark, data_dir))


def failure_hotspots(spark: SparkSession, data_dir: str, least_volume: int = 50, least_score: float = 4.0) -> DataFrame:
    """Practices, suppliers, areas and times, alone or in pairs, that fail far more often than the whole."""
    checkpoint_root(spark)
    return find_hotspots(_transfers(spark, data_dir), least_volume, least_score)


def transfer_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty, distinct and new values of every column, month by month."""
    return profile_feed(_transfers(spark, data_dir))
