"""Inputs shared by many jobs: the validated zones and their grid index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonerate.operators.points import SIDES, match_points
from zonerate.operators.zone_join import ZoneIndex, build_zone_index, covering_zones, zone_join
from zonerate.sources.tables import read_matchings, read_zone_lines
from zonerate.sources.zones import load_zones


@dataclass
class Zones:
    zones: DataFrame
    rejected: DataFrame
    index: ZoneIndex


def zones_from_lines(lines: DataFrame) -> Zones:
    zones, rejected = load_zones(lines)
    return Zones(zones=zones, rejected=rejected, index=build_zone_index(zones))


def load_zone_context(spark: SparkSession, root: str) -> Zones:
    return zones_from_lines(read_zone_lines(spark, root))


def zoned_points(spark: SparkSession, root: str, keep: list[str] | None = None,
                 zones: Zones | None = None, sides: tuple[str, ...] = SIDES,
                 ticks: tuple[int, int] | None = None) -> DataFrame:
    """Request and/or driver points of the pair log, one row per covering zone.

    ``ticks`` (start, end) reads only pairs from start up to before end.
    """
    z = zones or load_zone_context(spark, root)
    pairs = read_matchings(spark, root)
    if ticks:
        pairs = pairs.where((F.col("computed_at") >= ticks[0]) & (F.col("computed_at") < ticks[1]))
    return zone_join(match_points(pairs, keep, sides), z.index)


def positions_with_zone_lists(spark: SparkSession, root: str, zones: Zones | None = None) -> DataFrame:
    """Request and driver positions with their row counts and covering zones.

    Points are first reduced to (side, x, y, rows); the covering test then
    runs once per distinct position and joins back on (x, y). Positions
    with a null coordinate keep a null ``zones``.
    """
    z = zones or load_zone_context(spark, root)
    pts = match_points(read_matchings(spark, root)).groupBy("side", "x", "y").agg(
        F.count(F.lit(1)).alias("rows"))
    positions = pts.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("x", "y").distinct()
    zoned = covering_zones(positions, z.index, key=["x", "y"])
    return pts.join(zoned, ["x", "y"], "left")
