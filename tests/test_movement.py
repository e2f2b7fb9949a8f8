"""Driver flows against SQL, unserved demand against a search cell by cell."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from stored import duck, table_root
from zonerate.operators.components import connect
from zonerate.plans import movement, movement_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_driver_flows_match_sql(spark, folder):
    root = table_root(folder)
    got = rows_of_spark(movement.driver_zone_flows(spark, root))
    assert got
    assert_same_rows(got, rows_of_duck(duck(root), movement_sql.DRIVER_ZONE_FLOWS_SQL), folder)


def plain_events(rows):
    requests, served = defaultdict(set), set()
    for request, x, y, match, t in rows:
        if request and x is not None and y is not None and abs(x) <= 180 and abs(y) <= 180:
            cell = (t - t % 300, math.floor(x / 0.05), math.floor(y / 0.05))
            requests[cell].add(request)
            if match:
                served.add(cell)
    left, events = set(requests) - served, []
    while left:
        found, front = [], [left.pop()]
        while front:
            t, x, y = front.pop()
            found.append((t, x, y))
            near = {(t, x + 1, y), (t, x - 1, y), (t, x, y + 1), (t, x, y - 1), (t + 300, x, y), (t - 300, x, y)} & left
            left -= near
            front += near
        events.append((*min(found), max(t for t, _, _ in found), len({c[1:] for c in found}), len(found),
                       len(set().union(*(requests[c] for c in found)))))
    return events


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unserved_events_match_search(spark, folder):
    root = table_root(folder)
    rows = spark.read.parquet(f"{root}/matchings.parquet").select(
        "request_id", "request_longitude", "request_latitude", "is_match", "computed_at").collect()
    want = plain_events(rows)
    assert len(want) > 10
    assert_same_rows(rows_of_spark(movement.unserved_demand_events(spark, root)), want, folder)


def test_events_at_the_edges_of_the_grid(spark, tmp_path):
    # Made-up requests at the grid's corners and at early and late times.
    rows = [(f"r{i}", x, y, False, t) for i, (x, y, t) in enumerate(
        (x, y, t) for x in (-180.0, 180.0, 179.99, -0.01, 0.01) for y in (-180.0, 180.0, 0.0) for t in (-10**13, -1, 0, 299, 300, 10**13))]
    rows += [(None, 0.0, 0.0, False, 0), ("", 0.0, 0.0, False, 0), ("a", None, 0.0, False, 0), ("b", 181.0, 0.0, False, 0)]
    spark.createDataFrame(rows, "request_id string, request_longitude double, request_latitude double, is_match boolean, computed_at long").write.parquet(
        str(tmp_path / "matchings.parquet"))
    assert_same_rows(rows_of_spark(movement.unserved_demand_events(spark, str(tmp_path))), plain_events(rows), "edges")


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 105), (105, 103), (7, 7)]
    got = {r.node: r.root for r in connect(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 103: 100, 105: 100}
