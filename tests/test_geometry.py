"""Zone validation and the exact covering test."""

from __future__ import annotations

import math
import re
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonerate.operators import rates as R
from zonerate.operators.points import match_points
from zonerate.operators.zone_join import _candidates, build_zone_index, zone_join
from zonerate.sources.zones import load_zones

# Four quadrilateral zones sharing vertex c, with x and y as the zone file
# writes them (x first). These coordinates are the classic test layout.
A, B, C, D = (48.961241, 2.113474), (49.109925, 2.335517), (48.882609, 2.336188), (48.844305, 2.033190)
E, F_, G_, H = (49.094375, 2.670597), (48.845178, 2.865739), (48.736498, 2.333281), (48.675603, 2.014737)
I_ = (48.628262, 2.767022)


def wkt(*pts):
    return "POLYGON((" + ",".join(f"{x} {y}" for x, y in pts) + "))"


FOUR_ZONES = [
    (wkt(A, B, C, D, A), "NW"), (wkt(B, E, F_, C, B), "NE"),
    (wkt(D, C, G_, H, D), "SW"), (wkt(C, F_, I_, G_, C), "SE"),
]


def test_zone_line_validation(spark):
    lines = [
        ("POLYGON((0 0,4 0,4 4,0 4,0 0))", "square"),
        ("POLYGON((0 0,4 0,4 4,0 4,0 0))", "square"),                 # repeated line
        ("polygon (( 10 0 , 14 0 , 14 4 , 10 4 , 10 0 ))", "blanks"),
        ("POLYGON((0 0,1 0,1 1,0 0))", "Twice"),
        ("POLYGON((5 5,6 5,6 6,5 5))", "Twice"),                       # same name, other shape
        ("MULTIPOLYGON(((0 0,1 0,1 1,0 0)))", "multi"),
        ("POLYGON((0 0,4 0,4 4,0 0),(1 1,2 1,2 2,1 1))", "holed"),
        ("POLYGON((0 0,4 0,4 4,0 4))", "open"),
        ("POLYGON EMPTY", "empty"),
        ("POLYGON((0 0,1 0,2 0,0 0))", "flat"),
        ("POLYGON((0 0,4 0,4 4,0 4,0 0))", None),
        ("POLYGON((0 0,4 0,4 4,0 4,0 0))", ""),
        ("POLYGON((0 0,4 0,4 x,0 4,0 0))", "junk"),
        ("POLYGON((0 0,4 0,4 4,0 4,0 0))", "square "),                # trailing blank: own name
    ]
    zones, rejected = load_zones(spark.createDataFrame(lines, "wkt string, zone string"))
    got = {r.zone: (r.n_vertices, r.min_x, r.max_x, r.min_y, r.max_y) for r in zones.collect()}
    assert got == {"square": (4, 0.0, 4.0, 0.0, 4.0), "blanks": (4, 10.0, 14.0, 0.0, 4.0),
                   "square ": (4, 0.0, 4.0, 0.0, 4.0)}
    reasons = {(r.zone, r.reason) for r in rejected.collect()}
    assert reasons == {
        ("Twice", "ambiguous_name"), ("multi", "not_polygon"), ("holed", "not_single_ring"),
        ("open", "unclosed_ring"), ("empty", "empty_polygon"), ("flat", "zero_area"),
        (None, "null_zone"), ("", "empty_zone"), ("junk", "unparsable"),
    }


def test_four_zone_rates(spark):
    """Seven pair rows over four zones: vertices count for every zone they
    touch, and the rate is taken over pair rows."""
    zones, _ = load_zones(spark.createDataFrame(FOUR_ZONES, "wkt string, zone string"))
    index = build_zone_index(zones)
    inside, outside = (48.915516, 2.241223), (45.506651, -73.5643)
    rows = [  # (request point, driver point, matched), all at one tick
        (inside, inside, True), (inside, inside, False), (E, E, True), (E, E, False),
        (E, A, True), (E, A, True), (outside, outside, False),
    ]
    ids = ["r1", "r2", "r3", "r4", "r3", "r4", "r4"]
    data = [("m", rid, rp[1], rp[0], "d" + rid[1:], dp[1], dp[0], match, 1506880804)
            for rid, (rp, dp, match) in zip(ids, rows)]
    pairs = spark.createDataFrame(data, "matching_id string, request_id string, request_latitude double, "
                                  "request_longitude double, driver_id string, driver_latitude double, "
                                  "driver_longitude double, is_match boolean, computed_at long")
    rates = {(r.side, r.zone): r.rate for r in R.tick_rates(zone_join(match_points(pairs), index)).collect()}
    assert rates == {("request", "NW"): 0.5, ("request", "NE"): 0.75,
                     ("driver", "NW"): 0.75, ("driver", "NE"): 0.5}


# A concave ring with integer vertices (exact in doubles), clockwise.
CONCAVE = [(0, 0), (0, 6), (3, 3), (6, 6), (6, 0), (0, 0)]


def exact_covers(ring, x, y):
    x, y = Fraction(x), Fraction(y)
    inside = False
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
        c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 <= y < y2 and c > 0) or (y2 <= y < y1 and c < 0):
            inside = not inside
    return inside


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-2, 16), st.integers(-2, 16)), min_size=20, max_size=60))
def test_covering_matches_exact_arithmetic(spark, cells):
    # Half-unit grid points include vertices, edge points and the notch.
    pts = [(x / 2.0, y / 2.0) for x, y in cells] + [(3.0, 3.0), (1.5, 4.5), (3.0, 4.0), (6.0, 3.0)]
    zones, _ = load_zones(spark.createDataFrame([(wkt(*CONCAVE), "V")], "wkt string, zone string"))
    index = build_zone_index(zones)
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    hit = {r.id for r in zone_join(df, index).collect()}
    expected = {i for i, (x, y) in enumerate(pts) if exact_covers(CONCAVE, x, y)}
    assert hit == expected


def test_points_a_rounding_step_from_slanted_edges(spark):
    rng = random.Random(3)
    ring = [(0.1, 0.2), (900.7, 313.3), (300.3, 700.9), (0.1, 0.2)]
    points = list(ring)
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        for _ in range(400):
            t = rng.random() ** 4
            x, y = x1 + t * (x2 - x1), y1 + t * (y2 - y1)
            points += [(x, y), (math.nextafter(x, 9999), y), (x, math.nextafter(y, -99)), (x + 1e-9, y)]
    # Points exactly on a slanted edge of a second, plainer ring.
    plain = [(0.0, 0.0), (3.0, 1.0), (0.0, 7.0), (0.0, 0.0)]
    points += [(3 * k / 64, k / 64) for k in range(65)] + [(3 * k / 64, math.nextafter(k / 64, -1)) for k in range(65)]
    zones, _ = load_zones(spark.createDataFrame([(wkt(*ring), "a"), (wkt(*plain), "b")], "wkt string, zone string"))
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "id long, x double, y double")
    want = {(i, name) for i, p in enumerate(points) for name, r in (("a", ring), ("b", plain)) if exact_covers(r, *p)}
    assert {(r.id, r.zone) for r in zone_join(df, build_zone_index(zones)).collect()} == want

    def rounded(r, x, y):  # the same test in plain double arithmetic
        sides = [((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1), x1, y1, x2, y2) for (x1, y1), (x2, y2) in zip(r, r[1:])]
        if any(s == 0 and min(a, c) <= x <= max(a, c) and min(b, d) <= y <= max(b, d) for s, a, b, c, d in sides):
            return True
        return sum((b <= y < d and s > 0) or (d <= y < b and s < 0) for s, a, b, c, d in sides) % 2 == 1
    assert sum(rounded(ring, *p) != exact_covers(ring, *p) for p in points) > 50


def test_null_coordinates_join_nothing(spark):
    zones, _ = load_zones(spark.createDataFrame([(wkt(*CONCAVE), "V")], "wkt string, zone string"))
    index = build_zone_index(zones)
    df = spark.createDataFrame([(1, None, 1.0), (2, 1.0, None), (3, 1.0, 1.0)], "id long, x double, y double")
    assert [r.id for r in zone_join(df, index).collect()] == [3]
    assert zone_join(df, index).where(F.col("zone") != "V").count() == 0


def test_shuffled_zone_join_equals_broadcast(spark):
    """Beyond the broadcast bound the index is joined by a shuffle; the rows
    must be the same."""
    zones, _ = load_zones(spark.createDataFrame(FOUR_ZONES, "wkt string, zone string"))
    pts = [(i, 48.6 + (i % 37) * 0.014, 2.0 + (i // 37) * 0.025) for i in range(37 * 37)]
    pts += [(10_000 + j, x, y) for j, (x, y) in enumerate([A, B, C, D, E, F_, G_, H, I_])]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    wide = zone_join(df, build_zone_index(zones))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        narrow = build_zone_index(zones, broadcast_max_bytes=0)
        assert not narrow.broadcastable
        shuffled = sorted((r.id, r.zone) for r in zone_join(df, narrow).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert shuffled == sorted((r.id, r.zone) for r in wide.collect())
    assert len([z for i, z in shuffled if i == 10_002]) == 4      # vertex c touches all four


@pytest.mark.parametrize("n", [40, 60, 500])
def test_many_vertices(spark, n):
    """Zones of any vertex count join exactly, also when only counted."""
    rng = random.Random(n)
    ring = []
    for k in range(n):  # a star, so that rays cross many edges
        r, turn = (10 if k % 2 else rng.uniform(3, 9)), 2 * math.pi * k / n
        ring.append((round(r * math.cos(turn), 3), round(r * math.sin(turn), 3)))
    ring.append(ring[0])
    zones, _ = load_zones(spark.createDataFrame([(wkt(*ring), "star")], "wkt string, zone string"))
    points = ring[:-1] + [(rng.uniform(-11, 11), rng.uniform(-11, 11)) for _ in range(1500)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "id long, x double, y double")
    joined = zone_join(df, build_zone_index(zones))
    expected = {i for i, (x, y) in enumerate(points) if exact_covers(ring, x, y)}
    assert {r.id for r in joined.collect()} == expected
    assert joined.count() == len(expected)


def square(x, y, size):
    return wkt((x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y))


def test_zones_of_very_different_size(spark):
    """A country-sized zone and a tiny one leave the candidates of the others alone."""
    cities = [(square(i % 30, i // 30, 1), f"city {i}") for i in range(900)]
    others = [(square(-500, -500, 1200), "country"), (square(3.25, 4.25, 0.001), "kiosk"), (square(3.5, 4, 12), "region")]
    points = spark.range(4000).select("id", (F.col("id") % 63 * 0.5).alias("x"), (F.col("id") / 133).alias("y")).union(
        spark.createDataFrame([(9000, 3.2505, 4.2505), (9001, 3.25, 4.251), (9002, -500.0, 700.0), (9003, -501.0, 0.0)], "id long, x double, y double"))
    alone, _ = load_zones(spark.createDataFrame(cities, "wkt string, zone string"))
    zones, _ = load_zones(spark.createDataFrame(cities + others, "wkt string, zone string"))
    index = build_zone_index(zones)
    assert len(index.cell_sizes) == 4 and index.cells.count() < 600_000
    candidates = _candidates(points, index, "x", "y", "inner").where("zone like 'city%'").count()
    assert candidates == _candidates(points, build_zone_index(alone), "x", "y", "inner").count()
    corners = {name: [float(v) for v in re.findall(r"-?[0-9.]+", text)] for text, name in cities + others}
    want = {(p.id, name) for p in points.collect() for name, c in corners.items() if c[0] <= p.x <= c[4] and c[1] <= p.y <= c[5]}
    assert {(r.id, r.zone) for r in zone_join(points, index).collect()} == want


def test_no_zones(spark):
    zones, _ = load_zones(spark.createDataFrame([(square(0, 0, 1), None)], "wkt string, zone string"))
    points = spark.createDataFrame([(1, 0.5, 0.5)], "id long, x double, y double")
    assert zone_join(points, build_zone_index(zones)).count() == 0
