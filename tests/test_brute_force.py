"""Jobs without reference SQL, checked against plain-Python versions over the whole small tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from transferlens import jobs
from transferlens import schema as S


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table(request, data_root):
    path = os.path.join(data_root, request.param)
    frame = pq.read_table(os.path.join(path, "transfers.parquet")).to_pandas()
    frame["_pos"] = range(len(frame))
    return path, frame


def _rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_latest_transfer_state(spark, table):
    path, frame = table
    got = {r.conversation_id: r for r in jobs.upsert_latest_transfer_state(spark, path).collect()}
    expected = {}
    for cid, group in frame[frame[S.CONVERSATION_ID].notna()].groupby(S.CONVERSATION_ID):
        ts = group[S.LAST_SENDER_MESSAGE_TIMESTAMP]
        ranked = group.assign(_has=ts.notna(), _ts=ts.fillna(pd.Timestamp.min)).sort_values(["_has", "_ts", "_pos"])
        expected[cid] = (ranked.iloc[-1], len(group))
    assert set(got) == set(expected)
    for cid, (row, n) in expected.items():
        assert got[cid].deliveries == n
        assert got[cid].status == _key(row[S.STATUS])
        assert got[cid].failure_reason == _key(row[S.FAILURE_REASON])


def test_upsert_in_two_batches_equals_one_merge(spark, table, scratch):
    from pyspark.sql import functions as F

    from transferlens.operators.conversations import upsert_latest_state
    from transferlens.sources.transfers import read_transfers

    path, frame = table
    deliveries = read_transfers(spark, f"{path}/transfers.parquet", with_order=True)
    half = len(frame) // 2
    state_path = scratch("state")
    upsert_latest_state(spark, deliveries.where(F.col(S.ORDER_ROW) < half), state_path, buckets=8)
    merged = upsert_latest_state(spark, deliveries.where(F.col(S.ORDER_ROW) >= half), state_path, buckets=8)
    once = jobs.upsert_latest_transfer_state(spark, path)
    cols = [*S.TRANSFER_COLUMNS, "deliveries"]
    assert _rows(merged.select(*cols)) == _rows(once.select(*cols))


def test_practice_renames(spark, table):
    path, frame = table
    got = {r.requesting_practice_ods_code: tuple(r)[1:] for r in jobs.practice_renames(spark, path).collect()}
    named = frame[frame[S.REQUESTING_PRACTICE_ODS_CODE].notna() & frame[S.REQUESTING_PRACTICE_NAME].notna()]
    expected = {}
    for code, g in named.groupby(S.REQUESTING_PRACTICE_ODS_CODE):
        g = g.sort_values("_pos")
        names = g[S.REQUESTING_PRACTICE_NAME]
        if names.nunique() > 1:
            expected[code] = (names.nunique(), names.iloc[0], names.iloc[-1], len(g))
    assert got == expected


def test_practice_identity_components(spark, table):
    path, frame = table
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for side in ("requesting", "sending"):
        pairs = frame[[f"{side}_practice_ods_code", f"{side}_practice_asid"]].dropna()
        for code, asid in pairs.itertuples(index=False):
            a, b = find(("code", code)), find(("asid", asid))
            if a != b:
                parent[a] = b
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in members.values():
        codes = sorted(n[1] for n in nodes if n[0] == "code")
        asids = [n for n in nodes if n[0] == "asid"]
        for c in codes:
            expected[c] = (codes[0], len(codes), len(asids))
    got = {r.ods_code: (r.component, r.codes, r.asids) for r in jobs.practice_identity_components(spark, path).collect()}
    assert got == expected


def test_sla_percentiles_within_rank_tolerance(spark, table):
    path, frame = table
    on_time = frame[(frame[S.STATUS] == S.INTEGRATED_ON_TIME) & frame[S.SLA_DURATION].notna()]
    groups = {(_key(k) if not isinstance(k, float) else None): sorted(g[S.SLA_DURATION].astype("int64"))
              for k, g in on_time.groupby(S.REQUESTING_PRACTICE_ODS_CODE, dropna=False)}
    for r in jobs.sla_duration_percentiles_by_practice(spark, path).collect():
        values = groups[r.requesting_practice_ods_code]
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            allowed = {values[p - 1] for p in range(1, n + 1) if abs(p - target) <= 0.01 * n}
            assert got in allowed


def test_approx_distinct_practices_within_five_percent(spark, table):
    path, frame = table
    f = frame[frame[S.REQUESTING_PRACTICE_ODS_CODE].notna()].copy()
    f["month"] = f[S.DATE_REQUESTED].dt.to_period("M")
    exact = f.groupby(["month", S.REQUESTING_SUPPLIER], dropna=False)[S.REQUESTING_PRACTICE_ODS_CODE].nunique()
    exact = {(str(m) if not pd.isna(m) else None, _key(s)): n for (m, s), n in exact.items()}
    rows = jobs.approx_distinct_practices_per_supplier(spark, path).collect()
    assert len(rows) == len(exact)
    close = 0
    for r in rows:
        month = r.month.strftime("%Y-%m") if r.month else None
        truth = exact[(month, r.requesting_supplier)]
        assert r.practices >= 1
        close += abs(r.practices - truth) <= 0.05 * truth
    assert close >= 0.95 * len(rows)


def test_components_of_a_long_chain(spark):
    from transferlens.operators.identity import connected_components

    # Made-up links: a chain code0-asid0-code1-asid1-...-code59, plus one separate pair.
    links = [(f"C{i:03d}", f"A{i:03d}") for i in range(60)] + [(f"C{i + 1:03d}", f"A{i:03d}") for i in range(59)]
    links.append(("Z999", "Q999"))
    codes, asids = connected_components(spark.createDataFrame(links, "code string, asid string"))
    labels = {r.code: r.component for r in codes.collect()}
    assert labels == {**{f"C{i:03d}": "C000" for i in range(60)}, "Z999": "Z999"}
    assert {r.asid: r.component for r in asids.collect()}["A059"] == "C000"


def test_integration_times_per_practice(spark, table):
    path, frame = table
    received = frame[frame[S.STATUS].isin([S.INTEGRATED_ON_TIME, S.PROCESS_FAILURE])].sort_values("_pos")
    expected = {}
    for code, g in received.groupby(S.REQUESTING_PRACTICE_ODS_CODE, dropna=False):
        first = g.iloc[0]
        on_time = g[S.STATUS] == S.INTEGRATED_ON_TIME
        d = g[S.SLA_DURATION]
        reason = g[S.FAILURE_REASON]
        expected[_key(code) if isinstance(code, str) else None] = (
            _key(first[S.REQUESTING_PRACTICE_SICBL_NAME]), _key(first[S.REQUESTING_PRACTICE_SICBL_ODS_CODE]),
            _key(first[S.REQUESTING_PRACTICE_NAME]), int(g[S.CONVERSATION_ID].notna().sum()),
            int((on_time & (d <= 259200)).sum()), int((on_time & (d > 259200) & (d <= 691200)).sum()),
            int(reason.isin(["Integrated late", "Transferred, not integrated"]).sum()),
            int((reason == "Integrated late").sum()), int((reason == "Transferred, not integrated").sum()),
        )
    got = {}
    for r in jobs.sub_icb_location_level_integration_times(spark, path).collect():
        got[r["Requesting practice ODS"]] = (
            r["Sub ICB Location name"], r["Sub ICB Location ODS"], r["Requesting practice name"],
            r["GP2GP Transfers received"], r["Integrated within 3 days"], r["Integrated within 8 days"],
            r["Not integrated within 8 days (integrated late + not integrated)"], r["Integrated late"],
            r["Not integrated within 14 days"],
        )
    assert got == expected
