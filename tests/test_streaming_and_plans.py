"""Streaming jobs across restarts, plan properties of the reports, and the risk model."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from transferlens import jobs
from transferlens import schema as S
from transferlens.operators import analytics as AN
from transferlens.plans import reports as R
from transferlens.sources.transfers import TransferSchemaError, read_transfers
from transferlens.streaming import daily_rate


def _day_table(day: dt.date, n: int, status=S.TECHNICAL_FAILURE) -> pa.Table:
    rows = {f.name: [None] * n for f in S.TRANSFER_SCHEMA.fields}
    rows[S.CONVERSATION_ID] = [f"{day}-{i}" for i in range(n)]
    rows[S.DATE_REQUESTED] = [dt.datetime.combine(day, dt.time(i % 24)) for i in range(n)]
    rows[S.STATUS] = [status if i % 3 == 0 else S.INTEGRATED_ON_TIME for i in range(n)]
    schema = pa.schema(
        [pa.field(f.name, pa.string()) if f.dataType.simpleString() == "string"
         else pa.field(f.name, pa.timestamp("us")) if f.dataType.simpleString() == "timestamp_ntz"
         else pa.field(f.name, pa.int64()) if f.name == S.SLA_DURATION
         else pa.field(f.name, pa.list_(pa.int64())) for f in S.TRANSFER_SCHEMA.fields]
    )
    return pa.table(rows, schema=schema)


def test_daily_rate_stream_equals_batch_after_restarts(spark, tmp_path):
    src, work = str(tmp_path / "arrivals"), str(tmp_path / "work")
    os.makedirs(src)
    days = [dt.date(2023, 7, 1), dt.date(2023, 7, 2), dt.date(2023, 6, 1)]
    tables = [_day_table(d, 7) for d in days] + [_day_table(days[0], 5, S.PROCESS_FAILURE)]
    for i, t in enumerate(tables):
        pq.write_table(t, os.path.join(src, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(src, f"part-{i:03d}.parquet"), (1.6e9 - i * 1e7,) * 2)  # each looks much older than the last
        q = daily_rate.start_daily_rate(spark, src, f"{work}/rates", f"{work}/ckpt")
        q.awaitTermination()
    streamed = {tuple(r) for r in daily_rate.read_daily_rate(spark, f"{work}/rates").collect()}
    batch = AN.daily_technical_failure_rate(read_transfers(spark, src))
    assert streamed == {tuple(r) for r in batch.collect()}


def test_daily_rate_counts_are_kept_by_many_tasks(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    pq.write_table(_day_table(dt.date(2023, 7, 1), 30), tmp_path / "in" / "a.parquet")
    query = daily_rate.start_daily_rate(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "c"))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_daily_rate_stream_refuses_a_file_without_a_column(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    pq.write_table(_day_table(dt.date(2023, 7, 1), 3).drop_columns([S.STATUS]), tmp_path / "in" / "a.parquet")
    with pytest.raises(TransferSchemaError):
        daily_rate.start_daily_rate(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "c"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["transfer_outcomes_per_supplier_pathway", "transfer_level_technical_failures",
                                  "sub_icb_location_level_integration_times", "transfer_details_by_hour"])
def test_reports_run_without_python_and_prune_columns(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema" in plan


def test_failure_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.filter_failures(spark, small_dir))
    assert "PushedFilters: [In(status" in plan


def test_reports_do_not_depend_on_partitioning(spark, small_dir):
    base = read_transfers(spark, f"{small_dir}/transfers.parquet", with_order=True)
    shuffled = base.repartition(7, F.rand(seed=3))
    for name in S.REPORT_NAMES:
        a = R.generate_report(name, base, R.TABLE_ORDER).collect()
        b = R.generate_report(name, shuffled, R.TABLE_ORDER).collect()
        assert a == b, name


def test_risk_model_beats_chance_on_held_out_rows(spark):
    from transferlens.models.risk import score_transfers, train_risk_model

    # Made-up transfers: one supplier pathway fails far more often than the other.
    rows = []
    for i in range(4000):
        bad = i % 2 == 0
        status = S.TECHNICAL_FAILURE if (bad and i % 5 != 0) or (not bad and i % 10 == 0) else S.INTEGRATED_ON_TIME
        values = {f.name: None for f in S.TRANSFER_SCHEMA.fields}
        values.update({S.CONVERSATION_ID: f"C{i:05d}", S.DATE_REQUESTED: dt.datetime(2023, 7, 1 + i % 28, i % 24),
                       S.REQUESTING_SUPPLIER: "X" if bad else "Y", S.SENDING_SUPPLIER: "Z", S.STATUS: status})
        rows.append(tuple(values[c] for c in S.TRANSFER_COLUMNS))
    df = spark.createDataFrame(rows, S.TRANSFER_SCHEMA)
    model = train_risk_model(df)
    assert model.held_out_auc is not None and model.held_out_auc > 0.75
    scored = score_transfers(model.model, df)
    assert scored.count() == 4000
    assert scored.where(F.col("failure_probability").between(0, 1)).count() == 4000


def test_outcome_totals_are_a_one_row_broadcast(spark, small_dir):
    plan = _plan(jobs.transfer_outcomes_per_supplier_pathway(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "Broadcast" in plan


def test_aggregates_combine_before_the_shuffle(spark, small_dir):
    for job in (jobs.transfer_details_by_hour, jobs.daily_technical_failure_rate, jobs.area_transfer_flows,
                jobs.sub_icb_location_level_integration_times, jobs.duplicate_conversations):
        plan = _plan(job(spark, small_dir))
        assert "partial_" in plan, job.__name__


def test_latest_states_carry_only_the_columns_in_use(spark, small_dir):
    for job in (jobs.practice_failure_streaks, jobs.time_to_integration_curve):
        assert S.SENDING_PRACTICE_NAME not in _plan(job(spark, small_dir)), job.__name__


def test_rows_are_told_apart_by_short_digests(spark):
    from transferlens.operators.conversations import row_digest

    # Made-up rows that differ in a null, an empty text or list, a microsecond or where a text ends.
    at = dt.datetime(2023, 7, 1, 12, 0, 0, 1)
    changes = [{}, {S.STATUS: ""}, {S.FAILURE_REASON: ""}, {S.STATUS: "null"}, {S.DATE_REQUESTED: at}, {S.DATE_REQUESTED: at.replace(microsecond=2)},
               {S.LAST_SENDER_MESSAGE_TIMESTAMP: at}, {S.FINAL_ERROR_CODES: []}, {S.FINAL_ERROR_CODES: [None]}, {S.FINAL_ERROR_CODES: [None, 1]},
               {S.FINAL_ERROR_CODES: [1, None]}, {S.SENDER_ERROR_CODES: [1, None]}, {S.STATUS: 'a","failure_reason":"b'}, {S.STATUS: "a", S.FAILURE_REASON: "b"},
               {S.SENDING_PRACTICE_NAME: "long " * 500}]
    rows = [tuple(c.get(name) for name in S.TRANSFER_COLUMNS) for c in changes]
    digests = [bytes(r[0]) for r in spark.createDataFrame(rows + rows, S.TRANSFER_SCHEMA).select(row_digest()).collect()]
    assert {len(d) for d in digests} == {32}
    assert digests[: len(rows)] == digests[len(rows) :] and len(set(digests)) == len(rows)
