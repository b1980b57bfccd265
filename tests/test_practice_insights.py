"""Queries on practices and pathways over time, against plain-Python versions over the whole small tables."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from transferlens import jobs
from transferlens.operators.change_points import cheapest_cut, misfit


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, pq.read_table(os.path.join(path, "transfers.parquet")).to_pylist()


def test_suppliers_are_those_last_seen(spark, table):
    path, rows = table
    clean = lambda x: (x or "").strip(" ") or None
    seen = defaultdict(list)
    for r in rows:
        for side in ("requesting", "sending"):
            code, supplier = r[f"{side}_practice_ods_code"], clean(r[f"{side}_supplier"])
            if code is not None and supplier and r["date_requested"]:
                seen[code].append((r["date_requested"], supplier))

    def at_time(r, side):
        if own := clean(r[f"{side}_supplier"]):
            return own
        earlier = [x for x in seen[r[f"{side}_practice_ods_code"]] if r["date_requested"] and x[0] <= r["date_requested"]]
        return min((s for t, s in earlier if t == max(earlier)[0]), default=None)

    expected = Counter((r["conversation_id"], r["date_requested"], at_time(r, "requesting"), at_time(r, "sending")) for r in rows)
    assert Counter(map(tuple, jobs.supplier_at_request_time(spark, path).collect())) == expected
    assert any(clean(r["requesting_supplier"]) is None and at_time(r, "requesting") for r in rows)


def test_suppliers_are_not_sorted_by_the_tasks_that_read_files(spark, small_dir):
    """Their memory would grow with the size of a file."""
    plan = jobs.supplier_at_request_time(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    sorted_by = [i for i, line in enumerate(plan) if "partial_min(supplier" in line]
    assert sorted_by
    for i in sorted_by:
        below = itertools.takewhile(lambda line: "Scan parquet" not in line, plan[i:])
        assert any("Exchange" in line for line in below)


def test_practices_of_any_window_are_counted_from_sketches(spark, table):
    path, rows = table
    got = jobs.distinct_practices_any_window(spark, path).collect()
    valid = {r.request_id for r in jobs.resolve_report_requests(spark, path).filter("valid").collect()}
    assert {r.request_id for r in got} == valid and len(got) == len(valid)
    for r in got:
        inside = [x for x in rows if x["date_requested"] and r.window_start <= x["date_requested"] < r.window_end]
        true = len({x[f"{side}_practice_ods_code"] for x in inside for side in ("requesting", "sending")} - {None})
        assert abs(r.practices - true) <= 0.05 * true


def test_integration_curve(spark, table):
    path, rows = table
    latest = {}
    for place, r in enumerate(rows):
        key = (r["last_sender_message_timestamp"] is not None, r["last_sender_message_timestamp"] or 0, place)
        if r["conversation_id"] is not None and (r["conversation_id"] not in latest or key > latest[r["conversation_id"]][0]):
            latest[r["conversation_id"]] = (key, r)
    now = max(r["date_requested"] for r in rows if r["date_requested"])
    days = defaultdict(list)
    for _, r in latest.values():
        if r["date_requested"] is None:
            continue
        done = r["status"] == "Integrated on time" or r["failure_reason"] == "Integrated late"
        if not done:
            day = (now - r["date_requested"]).days
        elif r["sla_duration"] is None or r["sla_duration"] < 0:
            continue
        else:
            day = math.ceil(r["sla_duration"] / 86400)
        days[r["requesting_supplier"], r["sending_supplier"]].append((day, done))
    expected = {}
    for pathway, found in days.items():
        still_open = 1.0
        for day in sorted({d for d, done in found if done}):
            integrated, at_risk = sum(d == day and done for d, done in found), sum(d >= day for d, _ in found)
            still_open *= 1 - integrated / at_risk
            expected[(*pathway, day)] = (integrated, at_risk, pytest.approx(1 - still_open))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.time_to_integration_curve(spark, path).collect()}
    assert got == expected


def test_cheapest_cut_equals_search_over_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(60):
        days, price = rng.integers(1, 10), rng.choice([0.0, 1.0, 4.0])
        rows = rng.integers(1, 30, days)
        failures = np.minimum(rows, rng.integers(0, 30, days) * rng.integers(0, 2, days))
        options = []
        for size in range(days):
            for inner in itertools.combinations(range(1, days), size):
                starts = [0, *inner]
                cost = sum(price + misfit(rows[a:b].sum(), failures[a:b].sum()) for a, b in zip(starts, [*inner, days], strict=True))
                options.append((float(cost), len(starts), starts))
        least = min(o[0] for o in options)
        assert cheapest_cut(rows, failures, price) == min(o[1:] for o in options if o[0] <= least + 1e-9)[1]


def test_periods_cover_every_day_of_a_pathway(spark, table):
    path, rows = table
    got = jobs.failure_rate_change_points(spark, path, 2.0).collect()
    counts, failures = Counter(), Counter()
    for r in rows:
        if r["date_requested"]:
            counts[r["requesting_supplier"], r["sending_supplier"]] += 1
            failures[r["requesting_supplier"], r["sending_supplier"]] += r["status"] == "Technical failure"
    summed, failed, last = Counter(), Counter(), {}
    for r in sorted(got, key=lambda r: r.period):
        assert r.first_day <= r.last_day and r.first_day > last.get(r[:2], r.first_day.min)
        last[r[:2]] = r.last_day
        summed[r[:2]] += r.transfers
        failed[r[:2]] += r.technical_failures
    assert summed == counts and failed == failures and len(got) > len(counts)


@pytest.mark.parametrize("least", [0.8, 0.3])
def test_similar_names_equal_all_pairs(spark, table, least):
    path, _ = table
    names = sorted((r.ods_code, r.practice_name) for r in jobs.build_practice_directory(spark, path).collect() if r.practice_name is not None)

    def pieces(name):
        plain = re.sub(" +", " ", name.lower())
        return {plain[i : i + 3] for i in range(len(plain) - 2)} or {plain}

    cut = {name: pieces(name) for _, name in names}
    expected = {}
    for (a, name_a), (b, name_b) in itertools.combinations(names, 2):
        similarity = len(cut[name_a] & cut[name_b]) / len(cut[name_a] | cut[name_b])
        if similarity >= least:
            expected[a, b] = (name_a, name_b, similarity)
    got = jobs.similar_practice_names(spark, path, least).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_ranks_equal_a_dense_walk(spark, table):
    path, rows = table
    pairs = [(r["sending_practice_ods_code"], r["requesting_practice_ods_code"]) for r in rows]
    codes = sorted({c for pair in pairs for c in pair} - {None})
    place = {c: i for i, c in enumerate(codes)}
    links = np.zeros((len(codes), len(codes)))
    for a, b in pairs:
        if a is not None and b is not None:
            links[place[a], place[b]] += 1
    leaving = links.sum(axis=1, keepdims=True)
    step = 0.85 * np.where(leaving > 0, links / np.maximum(leaving, 1), 1 / len(codes)) + 0.15 / len(codes)
    rank = np.full(len(codes), 1 / len(codes))
    for _ in range(300):
        rank = rank @ step
    got = {r.ods_code: r["rank"] for r in jobs.practice_transfer_rank(spark, path).collect()}
    assert set(got) == set(codes) and math.isclose(sum(got.values()), 1)
    assert all(math.isclose(got[c], rank[place[c]], rel_tol=1e-6) for c in codes)
