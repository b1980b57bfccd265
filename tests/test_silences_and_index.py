"""Silence alerts and the index of daily files, against plain-Python versions on invented transfers."""

from __future__ import annotations

import datetime as dt
import logging
import random

from pyspark.sql import functions as F

from transferlens import schema as S
from transferlens.operators import conversations
from transferlens.operators.conversations import upsert_latest_state
from transferlens.sources import id_index
from transferlens.streaming.silences import CORRECTED, RAISED, WITHDRAWN, read_silences, start_silence_alerts

START = dt.datetime(2024, 1, 1)


def expected_silences(rows, days):
    limit, found = dt.timedelta(days=days), set()
    clock = max(t for _, t, _ in rows if t)
    for code in {c for c, _, _ in rows} - {None}:
        signs = sorted({t for c, t, answered in rows if c == code and t and answered})
        found |= {(code, a, b) for a, b in zip(signs, signs[1:]) if b - a > limit}
        if signs and clock - signs[-1] > limit:
            found.add((code, signs[-1], None))
    return found


def test_silences_hold_after_every_stage_and_are_not_repeated(spark, make_transfers, scratch):
    rng = random.Random(9)
    rows = [
        (rng.choice(["A", "B", "C", None]), START + dt.timedelta(seconds=rng.randrange(90 * 86400)) if rng.random() < 0.95 else None, rng.random() < 0.9)
        for _ in range(60)
    ]
    rows += [("D", START, True), ("D", START + dt.timedelta(days=5), True), ("D", START + dt.timedelta(days=10, seconds=1), True)]
    source, work = scratch("arrivals"), scratch("silences")
    for stage in range(3):  # stopped and started again between stages
        for part in range(2):
            chunk = rows[(2 * stage + part) :: 6]
            made = [
                {S.SENDING_PRACTICE_ODS_CODE: c, S.DATE_REQUESTED: t, S.LAST_SENDER_MESSAGE_TIMESTAMP: START if answered else None} for c, t, answered in chunk
            ]
            make_transfers(*made).coalesce(1).write.mode("append").parquet(source)
        start_silence_alerts(spark, source, work, days=5).awaitTermination()
        arrived = [r for k in range(2 * stage + 2) for r in rows[k::6]]
        assert {tuple(r) for r in read_silences(spark, work).collect()} == expected_silences(arrived, 5)
    changes = [tuple(r) for r in spark.read.parquet(f"{work}/alerts").select("change", "sending_practice_ods_code", "silent_since").collect()]
    assert {c for c, *_ in changes} == {RAISED, CORRECTED, WITHDRAWN}
    raised, withdrawn = ([c[1:] for c in changes if c[0] == kind] for kind in (RAISED, WITHDRAWN))
    assert all(raised.count(x) <= withdrawn.count(x) + 1 for x in raised)


def test_index_names_every_file_that_holds_an_id(spark, make_transfers, scratch):
    rng = random.Random(2)
    root, paths, held = scratch("store"), [], {}
    for day in range(70):  # more days than one row of the index covers
        ids = [f"c{rng.randrange(400)}" for _ in range(rng.choice([0, 3, 60]))] + [None]
        date = (START + dt.timedelta(days=day)).date()
        paths.append(f"{root}/{date}-transfers.parquet")
        make_transfers(*[{S.CONVERSATION_ID: i} for i in ids]).write.parquet(paths[-1])
        for i in ids[:-1]:
            held[i, date] = held.get((i, date), 0) + 1
    index = scratch("index")
    # Spark writes folders; the day is in the folder's name here, so the rows' days are read from it.
    files = spark.read.parquet(*paths).select(S.CONVERSATION_ID, F.regexp_extract("_metadata.file_path", r"(\d{4}-\d\d-\d\d)-transfers", 1).cast("date").alias("day"))
    id_index.write_index(files.filter(f"{S.CONVERSATION_ID} IS NOT NULL"), index)
    sought = spark.createDataFrame([("c1",), ("c1",), ("c77",), ("C77",), (None,), ("never",)], f"{S.CONVERSATION_ID} string")
    possible = {tuple(r) for r in id_index.possible_days(spark.read.parquet(index), sought).collect()}
    true = {(i, day) for i, day in held if i in ("c1", "c77")}
    assert true <= possible and len(possible - true) <= 10


def test_sought_ids_are_worked_out_once(spark, make_transfers, scratch):
    path, index, asked = f"{scratch('store')}/2023-07-01-transfers.parquet", scratch("index"), spark.sparkContext.accumulator(0)
    make_transfers({S.CONVERSATION_ID: "c1"}, {S.CONVERSATION_ID: "c1"}).coalesce(1).write.parquet(path)
    id_index.write_index(spark.createDataFrame([("c1", START.date())], f"{S.CONVERSATION_ID} string, day date"), index)

    def count(batches):
        for batch in batches:
            asked.add(batch.num_rows)
            yield batch

    sought = spark.createDataFrame([("c1",), ("c2",)], f"{S.CONVERSATION_ID} string").mapInArrow(count, f"{S.CONVERSATION_ID} string")
    id_index.find_conversation_files(spark, index, [path], sought).collect()
    assert asked.value == 2


def test_merging_a_batch_again_changes_nothing(spark, make_transfers, scratch):
    path = scratch("deliveries")
    make_transfers(*[{S.CONVERSATION_ID: f"c{i % 7}", S.SLA_DURATION: i} for i in range(20)]).coalesce(1).write.parquet(path)
    rows = spark.read.parquet(path).withColumns({S.ORDER_FILE: F.lit("one"), S.ORDER_ROW: F.col("_metadata.row_index")})
    table = scratch("state")
    read = lambda: sorted(map(tuple, spark.read.parquet(table).select(S.CONVERSATION_ID, S.SLA_DURATION, "deliveries").collect()))
    upsert_latest_state(spark, rows.filter(f"{S.ORDER_ROW} < 12"), table)
    half = read()
    upsert_latest_state(spark, rows.filter(f"{S.ORDER_ROW} < 12"), table)
    assert read() == half and sum(n for *_, n in half) == 12
    for _ in range(2):
        upsert_latest_state(spark, rows.filter(f"{S.ORDER_ROW} >= 12"), table)
    assert read() == [(f"c{i}", max(range(i, 20, 7)), len(range(i, 20, 7))) for i in range(7)]


def test_deliveries_are_shuffled_once_for_the_state_table(spark, make_transfers):
    rows = make_transfers({}, {}).withColumns({S.ORDER_FILE: F.lit("one"), S.ORDER_ROW: F.lit(1), "bucket": F.lit(1)})
    merged = conversations.merge_latest_state(None, conversations.as_single_deliveries(rows), ["bucket"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_conversations_with_very_many_deliveries_are_combined_first(spark, make_transfers, scratch, monkeypatch):
    monkeypatch.setattr(conversations, "PART_ROWS", 5)
    rows = make_transfers(*[{S.CONVERSATION_ID: "often" if i % 2 else f"c{i}", S.SLA_DURATION: i} for i in range(40)])
    rows = rows.withColumns({S.ORDER_FILE: F.lit("one"), S.ORDER_ROW: F.col(S.SLA_DURATION)})
    table, expected = scratch("crowded"), {("often", 39, 20)} | {(f"c{i}", i, 1) for i in range(0, 40, 2)}
    for _ in range(2):
        state = upsert_latest_state(spark, rows, table, buckets=2)
        assert {tuple(r) for r in state.select(S.CONVERSATION_ID, S.SLA_DURATION, "deliveries").collect()} == expected
