"""Pair rows to request and driver points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINT_COLUMNS = ["side", "entity_id", "x", "y", "is_match", "computed_at"]


SIDES = ("request", "driver")


def match_points(pairs: DataFrame, keep: list[str] | None = None,
                 sides: tuple[str, ...] = SIDES) -> DataFrame:
    """Request and/or driver points of pair rows (see ``match_points_union``)."""
    if pairs.isStreaming and tuple(sides) == SIDES:
        return match_points_stacked(pairs, keep)
    return match_points_union(pairs, keep, sides)


def match_points_stacked(pairs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The same split as one ``stack`` generator in a single pass; used for
    streams, where a union would read the source twice."""
    extra = list(keep or [])
    return pairs.select(
        F.expr("stack(2, 'request', request_id, request_longitude, request_latitude, "
               "'driver', driver_id, driver_longitude, driver_latitude) as (side, entity_id, x, y)"),
        "is_match", "computed_at", *extra,
    )


def match_points_union(pairs: DataFrame, keep: list[str] | None = None,
                       sides: tuple[str, ...] = SIDES) -> DataFrame:
    """Each pair row gives a 'request' point and a 'driver' point.

    x is the longitude field and y the latitude field of that side; nothing
    is dropped or merged. ``keep`` carries extra input columns along.

    The two sides are a union of two projections. Each reads only its own
    side's columns from a columnar source (the flag and tick are shared),
    and a job that needs one side builds only that branch.
    """
    extra = list(keep or [])
    parts = [pairs.select(
        F.lit(side).alias("side"),
        F.col(f"{side}_id").alias("entity_id"),
        F.col(f"{side}_longitude").alias("x"),
        F.col(f"{side}_latitude").alias("y"),
        "is_match", "computed_at", *extra,
    ) for side in sides]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
