"""Planar geometry as Spark column expressions.

Zones are rings of (x, y) positions. ``x`` is always the field the log calls
longitude and ``y`` the one it calls latitude; nothing is ever swapped.

Containment includes the boundary and is exact for the doubles given: double
arithmetic decides wherever its rounding can't change the answer, and sums
without rounding decide the few points left, all next to a slanted edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in WKT: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
WKT_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
# One "x y" position with any blanks around and between the two numbers.
WKT_POSITION = rf"^\s*({WKT_NUMBER})\s+({WKT_NUMBER})\s*$"
# A POLYGON with exactly one ring: keyword in any case, blanks anywhere.
WKT_ONE_RING = r"(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)\s*\)\s*$"
WKT_KEYWORD = r"^\s*([A-Za-z]+)"
WKT_EMPTY = r"(?i)^\s*POLYGON\s+EMPTY\s*$"

# Bit added per edge a point lies on; crossings add 1, so parity is untouched.
_ON_EDGE = 1 << 32
# Bit added per edge whose side double arithmetic can't tell for sure.
_DOUBTFUL = 1 << 48
# A difference of two products of differences is off by less than four roundings
# of 2^-53 of both products' sizes. Where that matters the two are nearly equal,
# so it is less than this share of one.
_ROUNDING = 9 * 2.0 ** -53
# Multiplying by this splits a double into two halves of 26 bits.
_HALVES = 2.0 ** 27 + 1


def wkt_ring_text(wkt: Column) -> Column:
    """The position list inside a one-ring POLYGON, or '' if it is not one."""
    return F.regexp_extract(wkt, WKT_ONE_RING, 1)


def wkt_positions_valid(ring_text: Column) -> Column:
    """True when every comma-separated item is an 'x y' pair of numbers."""
    return F.forall(F.split(ring_text, ","), lambda p: p.rlike(WKT_POSITION))


def wkt_ring(ring_text: Column) -> Column:
    """Parse the position list into array<struct<x double, y double>>."""
    return F.transform(
        F.split(ring_text, ","),
        lambda p: F.struct(
            F.regexp_extract(p, WKT_POSITION, 1).cast("double").alias("x"),
            F.regexp_extract(p, WKT_POSITION, 2).cast("double").alias("y"),
        ),
    )


def geojson_ring(coordinates: Column) -> Column:
    """Outer ring of GeoJSON polygon coordinates as array<struct<x, y>>."""
    return F.transform(
        F.get(coordinates, 0),
        lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")),
    )


def ring_to_positions(ring: Column) -> Column:
    """array<struct<x, y>> to GeoJSON positions array<array<double>>."""
    return F.transform(ring, lambda p: F.array(p["x"], p["y"]))


def ring_edges(ring: Column) -> Column:
    """Consecutive position pairs of a closed ring as (x1, y1, x2, y2)."""
    n = F.size(ring)
    return F.zip_with(
        F.slice(ring, 1, n - 1),
        F.slice(ring, 2, n - 1),
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"),
            b["x"].alias("x2"), b["y"].alias("y2"),
        ),
    )


def ring_twice_area(ring: Column) -> Column:
    """Signed doubled area (shoelace), taken relative to the first position
    so that axis-aligned degenerate rings give exactly 0."""
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]
    return F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + ((e["x1"] - x0) * (e["y2"] - y0) - (e["x2"] - x0) * (e["y1"] - y0)),
    )


def ring_bounds(ring: Column) -> dict[str, Column]:
    """Bounding box of a ring as four columns."""
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs), "max_x": F.array_max(xs),
        "min_y": F.array_min(ys), "max_y": F.array_max(ys),
    }


def _two_sum(a: Column, b: Column) -> tuple[Column, Column]:
    """The rounded sum of two doubles and what rounding took from it."""
    total = a + b
    return total, (a - (total - (total - a))) + (b - (total - a))


def exact_sign(products: list[tuple[Column, Column]]) -> Column:
    """Sign (-1.0, 0.0 or 1.0) of the sum of products of doubles, without rounding.

    Each product becomes two doubles that add up to it. They are added one by
    one to a list of doubles, ordered by size and without common bits, whose
    sum is the exact total: its last number other than 0 has the total's sign.
    """
    def high(v: Column) -> Column:
        return v * F.lit(_HALVES) - (v * F.lit(_HALVES) - v)

    def exact_product(p: Column) -> Column:
        a, b, a1, b1 = p["a"], p["b"], p["a1"], p["b1"]
        a2, b2 = a - a1, b - b1
        return F.array(a * b, a2 * b2 - (((a * b - a1 * b1) - a2 * b1) - a1 * b2))

    def add(total: Column, term: Column) -> Column:
        def carry_on(state: Column, v: Column) -> Column:
            carry, rest = _two_sum(state["carry"], v)
            return F.struct(carry.alias("carry"), F.concat(state["done"], F.array(rest)).alias("done"))
        start = F.struct(term.alias("carry"), none.alias("done"))
        return F.aggregate(total, start, carry_on, lambda state: F.concat(state["done"], F.array(state["carry"])))

    none = F.array().cast("array<double>")
    pairs = F.array(*[F.struct(a.alias("a"), b.alias("b"), high(a).alias("a1"), high(b).alias("b1")) for a, b in products])
    last = lambda total: F.signum(F.aggregate(total, F.lit(0.0), lambda found, v: F.when(v != 0, v).otherwise(found)))
    return F.aggregate(F.flatten(F.transform(pairs, exact_product)), none, add, last)


def covers(edges: Column, x: Column, y: Column, odd: Column | None = None) -> Column:
    """True when the closed polygon with these edges covers point (x, y).

    On an edge (collinear and inside the edge's box) counts as covered;
    otherwise a ray cast towards +x must cross an odd number of edges.
    ``odd`` tells whether the ray crosses an odd number of edges that are not
    in ``edges``. Null coordinates give false.
    """
    def edge_value(e: Column, side: Column) -> Column:
        """``side`` is positive for points left of the edge's way up."""
        on_edge = (side == 0) & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
        crosses = ((e["y1"] <= y) & (y < e["y2"]) & (side > 0)) | ((e["y2"] <= y) & (y < e["y1"]) & (side < 0))
        return F.when(on_edge, F.lit(_ON_EDGE)).when(crosses, F.lit(1)).otherwise(F.lit(0))

    def quick(e: Column) -> Column:
        lhs = (e["x2"] - e["x1"]) * (y - e["y1"])
        rhs = (e["y2"] - e["y1"]) * (x - e["x1"])
        doubtful = (F.abs(lhs - rhs) < F.abs(lhs) * F.lit(_ROUNDING)) & ((x != e["x2"]) | (y != e["y2"]))
        return F.when(doubtful, F.lit(_DOUBTFUL)).otherwise(edge_value(e, lhs - rhs))

    def exact(e: Column) -> Column:
        # The products of the two differences, multiplied out.
        side = exact_sign([(e["x2"], y), (-e["x2"], e["y1"]), (-e["x1"], y), (-e["y2"], x), (e["y2"], e["x1"]), (e["y1"], x)])
        return F.aggregate(F.array(side), F.lit(0).cast("bigint"), lambda _, s: edge_value(e, s).cast("bigint"))

    def total(value, finish) -> Column:
        def step(acc: Column, e: Column) -> Column:
            level = (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
            return F.when(level, acc + value(e)).otherwise(acc)
        return F.aggregate(edges, F.lit(0).cast("bigint"), step, finish)

    def inside(n: Column) -> Column:
        others = F.lit(0) if odd is None else odd.cast("int")
        return (n >= F.lit(_ON_EDGE)) | (F.pmod(n + others, F.lit(2)) == 1)

    covered = total(quick, lambda n: F.when(n >= F.lit(_DOUBTFUL), total(exact, inside)).otherwise(inside(n)))
    return F.coalesce(x.isNotNull() & y.isNotNull() & covered, F.lit(False))


def in_box(x: Column, y: Column, min_x: Column, max_x: Column,
           min_y: Column, max_y: Column) -> Column:
    """Cheap bounding-box pre-test, boundary included."""
    return (x >= min_x) & (x <= max_x) & (y >= min_y) & (y <= max_y)


def grid_cell(v: Column, size: Column | float) -> Column:
    """Index of the grid cell holding coordinate v: floor(v / size).

    Division is correctly rounded and so monotonic, which makes the cell of a
    point always lie within the cell range of any box containing it.
    """
    size_col = size if isinstance(size, Column) else F.lit(float(size))
    return F.floor(v / size_col).cast("bigint")
