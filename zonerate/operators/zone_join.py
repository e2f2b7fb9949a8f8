"""Spatial join of points to the zones covering them.

Spark has no spatial join strategy, so the join is made an equi-join:

1. Each zone's bounding box is cut into square grid cells; every (cell,
   zone) pair is one row of the zone index, carrying the zone's box and its
   edges.
2. Each point computes its own cell and joins the index rows of that cell
   (broadcast when the index is provably small, shuffled otherwise).
3. The exact covering test casts a ray towards +x and counts the edges it
   crosses. Edges that end left of the cell or above or below it are never
   crossed, and those right of it that span its whole height always are. An
   index row keeps neither: it holds the number of the latter, odd or even,
   and only the few edges that need a test. So the work per point, and the
   plan, don't grow with the number of a zone's vertices.

Cells are finer than the zones: 1/16 of the median box extent. Zones much wider
or narrower than most have a grid of their own, on a level with cells eight (or
64, ...) times as wide or narrow, and a point looks up one cell on each level
that has zones. So a country among districts costs every point one lookup more,
and the districts' cells stay as fine as they are.

A cell that no edge of a zone comes near lies
wholly inside or wholly outside that zone: the index keeps such a cell only
when it is inside, flagged ``interior``, and points there need no edge test.
Only cells crossed by a zone's boundary pay for the exact test, so its cost
follows the length of the borders, not the number of points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonerate.functions import geometry as G

# Largest zone index shipped whole to every task, and the bytes of an index
# row without its edges and of one edge.
BROADCAST_MAX_BYTES = 64 << 20
ROW_BYTES, EDGE_BYTES = 200, 48


@dataclass
class ZoneIndex:
    """Zones keyed by grid cell, plus how to join against them."""
    cells: DataFrame          # _level, _cx, _cy, zone, box, interior flag, odd flag, edges
    cell_sizes: dict[int, float]  # by level
    broadcastable: bool


CELLS_PER_EXTENT = 16
# Cells of the next level are so many times as wide; level 0 takes zones of up to
# 4 times the median extent.
LEVEL_FACTOR, LEVEL_REACH = 8, 4
# Safety margin (relative to the coordinate magnitude) around a cell when
# deciding that no edge comes near it; far above any rounding in x / size.
CELL_MARGIN = 1e-9


def with_levels(zones: DataFrame) -> tuple[DataFrame, dict[int, float], float]:
    """Zones with ``_level`` and ``_size`` (its cells' width), the widths of all
    levels in use, and an upper bound on the number of index rows.

    A zone of box w x h spans at most (w/s + 2)(h/s + 2) cells of size s.
    """
    w = F.col("max_x") - F.col("min_x")
    h = F.col("max_y") - F.col("min_y")
    extent = F.greatest(w, h)
    median = zones.select(F.percentile_approx(extent, 0.5)).first()[0] or 1.0
    level = F.ceil(F.log(extent / (LEVEL_REACH * median)) / math.log(LEVEL_FACTOR)).cast("int")
    # A power of two times the finest width is exact, here as in Python.
    size = F.lit(median / CELLS_PER_EXTENT) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_level"))
    leveled = zones.withColumn("_level", F.coalesce(level, F.lit(0))).withColumn("_size", size)
    row = leveled.agg(F.collect_set(F.struct("_level", "_size")).alias("levels"),
                      F.sum((w / F.col("_size") + 2) * (h / F.col("_size") + 2)).alias("bound")).first()
    return leveled, {each["_level"]: each["_size"] for each in row["levels"]}, row["bound"] or 0.0


def build_zone_index(zones: DataFrame, broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> ZoneIndex:
    """Cut zone boxes into grid cells, one index row per (cell, zone)."""
    leveled, sizes, bound = with_levels(zones)
    s = F.col("_size")
    cells = leveled.select(
        "zone", "edges", "min_x", "max_x", "min_y", "max_y", "_level", "_size",
        F.explode(F.sequence(G.grid_cell(F.col("min_x"), s), G.grid_cell(F.col("max_x"), s))).alias("_cx"),
        F.sequence(G.grid_cell(F.col("min_y"), s), G.grid_cell(F.col("max_y"), s)).alias("_cys"),
    ).select("*", F.explode("_cys").alias("_cy")).drop("_cys")
    # Expanded cell box: every point whose cell this is lies inside it.
    magnitude = F.greatest(F.abs("min_x"), F.abs("max_x"), F.abs("min_y"), F.abs("max_y"))
    m = (F.lit(1.0) + magnitude) * F.lit(CELL_MARGIN)
    bx0, bx1 = F.col("_cx") * s - m, (F.col("_cx") + 1) * s + m
    by0, by1 = F.col("_cy") * s - m, (F.col("_cy") + 1) * s + m
    touched = F.exists("edges", lambda e: (
        (F.least(e["x1"], e["x2"]) <= bx1) & (F.greatest(e["x1"], e["x2"]) >= bx0)
        & (F.least(e["y1"], e["y2"]) <= by1) & (F.greatest(e["y1"], e["y2"]) >= by0)))
    cx_mid = (F.col("_cx") + F.lit(0.5)) * s
    cy_mid = (F.col("_cy") + F.lit(0.5)) * s
    cells = cells.withColumn("_touched", touched).withColumn(
        "_mid_in", G.covers(F.col("edges"), cx_mid, cy_mid))
    def spans(e: Column) -> Column:
        """Right of the cell and from below it to above it."""
        return ((F.least(e["x1"], e["x2"]) > bx1) & (F.least(e["y1"], e["y2"]) < by0)
                & (F.greatest(e["y1"], e["y2"]) > by1))

    def to_test(e: Column) -> Column:
        return ((F.greatest(e["x1"], e["x2"]) >= bx0) & (F.least(e["y1"], e["y2"]) <= by1)
                & (F.greatest(e["y1"], e["y2"]) >= by0) & ~spans(e))
    cells = cells.where(F.col("_touched") | F.col("_mid_in")).select(
        "_level", "_cx", "_cy", "zone", "min_x", "max_x", "min_y", "max_y",
        (~F.col("_touched")).alias("interior"),
        (F.size(F.filter("edges", spans)) % 2 == 1).alias("odd"),
        F.when(F.col("_touched"), F.filter("edges", to_test)).alias("edges"))
    small = bound * ROW_BYTES <= broadcast_max_bytes
    if small:
        n_edges = cells.agg(F.sum(F.size("edges"))).first()[0] or 0
        small = bound * ROW_BYTES + n_edges * EDGE_BYTES <= broadcast_max_bytes
    return ZoneIndex(cells=cells, cell_sizes=sizes, broadcastable=small)


def _candidates(points: DataFrame, index: ZoneIndex, x: str, y: str, how: str) -> DataFrame:
    cells = F.broadcast(index.cells) if index.broadcastable else index.cells

    def own(level: int, size: float) -> list[Column]:
        return [F.lit(level).alias("_level"), G.grid_cell(F.col(x), size).alias("_cx"), G.grid_cell(F.col(y), size).alias("_cy")]
    levels = sorted(index.cell_sizes.items()) or [(0, 1.0)]
    if len(levels) == 1:
        keyed = points.select("*", *own(*levels[0]))
    else:
        keyed = points.select("*", F.inline(F.array(*[F.struct(*own(*each)) for each in levels])))
    return keyed.join(cells, ["_level", "_cx", "_cy"], how)


def zone_join(points: DataFrame, index: ZoneIndex, x: str = "x", y: str = "y") -> DataFrame:
    """One row per (point, covering zone); points in no zone drop out.

    A point on a shared border or vertex gives one row per zone; a point
    with a null coordinate joins none.
    """
    px, py = F.col(x), F.col(y)
    in_box = G.in_box(px, py, F.col("min_x"), F.col("max_x"), F.col("min_y"), F.col("max_y"))
    keep = [c for c in points.columns if c != "zone"]
    covered = F.when(F.col("interior"), True).when(in_box, G.covers(F.col("edges"), px, py, F.col("odd")))
    return _candidates(points, index, x, y, "inner").where(covered).select(*keep, "zone")


def covering_zones(points: DataFrame, index: ZoneIndex, key: list[str], x: str = "x",
                   y: str = "y", out: str = "zones") -> DataFrame:
    """One row per distinct ``key`` with ``out``: the sorted covering zone names.

    ``key`` must determine the position (e.g. a probe id, or (x, y)
    itself). Keys in no zone get an empty array.
    """
    hits = zone_join(points.select(*key, *[c for c in (x, y) if c not in key]), index, x, y)
    found = hits.groupBy(*key).agg(F.array_sort(F.collect_list("zone")).alias(out))
    return points.select(*key).distinct().join(found, key, "left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast("array<string>")))
