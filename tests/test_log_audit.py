"""Pair-log audits against plain pandas over the same rows."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from stored import table_root
from zonerate.plans import log_audit as L
from zonerate.plans import rate_docs as D


@pytest.fixture(scope="module")
def odd_root():
    return table_root("odd")


@pytest.fixture(scope="module")
def pairs(odd_root):
    return pd.read_parquet(f"{odd_root}/matchings.parquet")


def test_tick_summary(spark, odd_root, pairs):
    got = L.tick_summary(spark, odd_root).toPandas().set_index("matching_id").sort_index()
    g = pairs.groupby("matching_id")
    assert (got["pairs"] == g.size().sort_index()).all()
    assert (got["requests"] == g["request_id"].nunique().sort_index()).all()
    assert (got["drivers"] == g["driver_id"].nunique().sort_index()).all()
    matched = pairs[pairs.is_match].groupby("matching_id")["request_id"].nunique()
    assert (got["matched_requests"] == matched.reindex(got.index).fillna(0)).all()


def test_request_outcomes(spark, odd_root, pairs):
    got = L.request_outcomes(spark, odd_root).toPandas().set_index("request_id").sort_index()
    p = pairs[pairs.request_id != ""]
    g = p.groupby("request_id")
    assert len(got) == p.request_id.nunique()
    assert (got["ticks_seen"] == g["computed_at"].nunique().sort_index()).all()
    first_match = p[p.is_match].groupby("request_id")["computed_at"].min()
    want_wait = (first_match - g["computed_at"].min()).reindex(got.index)
    assert ((got["wait_s"] == want_wait) | (got["wait_s"].isna() & want_wait.isna())).all()


def test_duplicates_and_conflicts(spark, odd_root, pairs):
    cols = ["matching_id", "request_id", "request_latitude", "request_longitude", "driver_id",
            "driver_latitude", "driver_longitude", "is_match", "computed_at"]
    copies = pairs.groupby(cols, dropna=False).size()
    assert L.duplicate_pair_rows(spark, odd_root).count() == int((copies >= 2).sum())
    pos = pairs.groupby(["matching_id", "request_id", "driver_id"], dropna=False)[
        ["request_latitude", "request_longitude", "driver_latitude", "driver_longitude"]
    ].apply(lambda d: len(d.drop_duplicates()))
    assert L.conflicting_pair_positions(spark, odd_root).count() == int((pos >= 2).sum())


def test_tick_gaps(spark, odd_root, pairs):
    ticks = set(pairs.computed_at)
    t0, t1 = min(ticks), max(ticks)
    missing = [t for t in range(t0, t1 + 1, 10) if t not in ticks]
    gaps, start = [], None
    for t in missing:
        if start is None or t != prev + 10:
            if start is not None:
                gaps.append((start, prev))
            start = t
        prev = t
    if start is not None:
        gaps.append((start, prev))
    got = sorted((r.gap_start, r.gap_end) for r in L.engine_tick_gaps(spark, odd_root).collect())
    assert got == gaps


def test_late_rows(spark, odd_root, pairs):
    got = L.late_rows_by_period(spark, odd_root).toPandas()
    micros = pairs.received_at.dt.as_unit("us").astype("int64")
    delay = (micros - pairs.computed_at * 1_000_000) / 1e6
    assert got["rows"].sum() == len(pairs)
    assert got["late_rows"].sum() == int((delay > 120).sum())


def test_latest_p_rates_and_conflicts(spark):
    root = table_root("odd")
    docs = pd.read_parquet(f"{root}/rate_docs.parquet")
    got = D.latest_p_rates(spark, root, p=5).toPandas()
    want = docs.sort_values(["compute_at", "doc_id"], ascending=[False, True]).groupby(
        ["side", "polygon_name"], dropna=False).head(5)
    assert sorted(got.doc_id) == sorted(want.doc_id)
    conflicts = D.rate_doc_conflicts(spark, root).toPandas()
    sizes = docs.groupby(["side", "polygon_name", "compute_at"]).size()
    assert len(conflicts) == int((sizes >= 2).sum())
    assert (conflicts.replays == conflicts.docs - conflicts.distinct_docs).all()


def test_tick_gap_at_the_end_of_the_log(spark, tmp_path):
    """A gap counts up to the last tick time before the log's end."""
    for name, ticks, want in (("a", [0, 10, 47], [(20, 40, 3)]), ("b", [0, 10, 30], [(20, 20, 1)]), ("c", [5, 15, 16], [])):
        spark.createDataFrame([(t,) for t in ticks], "computed_at long").write.parquet(f"{tmp_path}/{name}/matchings.parquet")
        assert [tuple(r) for r in L.engine_tick_gaps(spark, f"{tmp_path}/{name}").collect()] == want


@pytest.mark.parametrize("query", ["conflicting_pair_positions", "duplicate_pair_rows"])
def test_pair_rows_are_shuffled_once_by_request(spark, query):
    plan = getattr(L, query)(spark, table_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert [re.findall(r"[a-z_]+(?=#)", keys) for keys in shuffles] == [["matching_id", "request_id"]]
