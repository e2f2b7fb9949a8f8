"""Smoothed rates: the exponential fold, the as-of history and request parsing."""

from __future__ import annotations

import json
import random

import pandas as pd
import pytest
from zonerate.operators import asof as A

NW = [[48.961241, 2.113474], [49.109925, 2.335517], [48.882609, 2.336188],
      [48.844305, 2.033190], [48.961241, 2.113474]]
INSIDE = {"longitude": 48.915516, "latitude": 2.241223}
OUTSIDE = {"longitude": 45.506651, "latitude": -73.5643}
# Three stored rates per side in one zone, newest first.
HISTORY = {"driver": [(1506880805, 0.5), (1506880804, 0.0), (1506880803, 0.0)],
           "request": [(1506880805, 0.1), (1506880804, 0.5), (1506880803, 0.8)]}
DOC_SCHEMA = ("doc_id string, side string, polygon_name string, compute_at long, rate double, "
              "polygon struct<type string, coordinates array<array<array<double>>>>")


def docs_frame(spark):
    rows = []
    for side, hist in HISTORY.items():
        for i, (t, rate) in enumerate(hist):
            rows.append((f"{side}{i}", side, "NW", t, rate, ("Polygon", [NW])))
    return spark.createDataFrame(rows, DOC_SCHEMA)


def probe(pid, side="request", point=INSIDE, as_of=1506880805, p=3, alpha=0.1):
    body = {"point": point, "computeAt": as_of, "precision": p, "smoothing": alpha}
    return (pid, f"/api/v1/match-rate/{side}/", json.dumps(body))


CASES = [  # (probe, expected result, expected rows used)
    (probe(1, "driver"), 0.05, 3),
    (probe(2), 0.11980000000000002, 3),
    (probe(3, p=0), 0.1198, 3),
    (probe(4, p=10000), 0.1198, 3),
    (probe(5, p=2), 0.055, 2),
    (probe(6, p=-2), 0.055, 2),
    (probe(7, as_of=1506880804), 0.122, 2),
    (probe(8, alpha=0.9), 0.1422, 3),
    (probe(9, alpha=1.0), 0.1, 3),
    (probe(10, alpha=0.0), 0.0, 3),
    (probe(11, point=OUTSIDE), 0.0, 0),
    (probe(12, as_of=1406880804), 0.0, 0),
]


def brute_force(probes: pd.DataFrame, docs: pd.DataFrame, side: str | None):
    def covers(ring, x, y):
        inside = False
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            lhs, rhs = (x2 - x1) * (y - y1), (y2 - y1) * (x - x1)
            if lhs == rhs and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
            if (y1 <= y < y2 and lhs > rhs) or (y2 <= y < y1 and lhs < rhs):
                inside = not inside
        return inside
    out = {}
    for p in probes.itertuples():
        s = side or p.side
        d = docs[(docs.side == s) & (docs.compute_at <= p.as_of)]
        d = d[[covers(r, p.x, p.y) for r in d.ring]] if len(d) else d
        d = d.sort_values(["compute_at", "polygon_name", "doc_id"], ascending=[False, True, True])
        if p.p != 0:
            d = d.head(abs(p.p))
        total = 0.0
        for i, rate in enumerate(d.rate):
            total += p.alpha * (1 - p.alpha) ** i * rate
        out[p.probe_id] = (total, len(d))
    return out


def test_any_precision_is_allowed(spark):
    from zonerate.operators.asof import row_budget
    rows = spark.createDataFrame([(-2**63,), (2**63 - 1,), (-3,), (0,)], "p long")
    assert [r[0] for r in rows.select(row_budget(rows.p)).collect()] == [0, 2**63 - 1, 3, 0]


def shuffled_rows(df) -> int:
    """Rows that went through the shuffles of df's plan, which has run."""
    def visit(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return visit(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(visit(children.apply(i)) for i in range(children.size()))
    return visit(df._jdf.queryExecution().executedPlan())
