"""How drivers move between zones, and where demand stays unserved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonerate.operators.components import connect
from zonerate.operators.grids import square_cell
from zonerate.operators.rates import period_start
from zonerate.operators.zone_join import zone_join
from zonerate.plans.context import load_zone_context
from zonerate.session import fresh_dir
from zonerate.sources.tables import read_back, read_matchings

CELL_DEGREES = 0.05
PERIOD_SECONDS = 300
# Cell numbers of one axis, from -180 to 180 degrees, and the first of them.
_CELLS, _FIRST_CELL = 7201, -3600


def driver_zone_flows(spark: SparkSession, root: str) -> DataFrame:
    """Drivers' steps between zones per hour, and which of them are trips.

    A step leads from one tick at which a driver was seen to the next. Ticks at
    which an account shows several cars don't tell where it was and are skipped.
    A step that starts with a match is a trip. The log is first reduced to one
    row per driver and tick, so a task orders a driver's ticks, not its pairs.
    """
    index = load_zone_context(spark, root).index
    place = F.struct(F.col("driver_longitude").alias("x"), F.col("driver_latitude").alias("y"))
    seen = read_matchings(spark, root).where(
        "driver_id <> '' AND driver_longitude IS NOT NULL AND driver_latitude IS NOT NULL").groupBy("driver_id", "computed_at").agg(
        F.min(place).alias("place"), F.max(place).alias("other"), F.bool_or("is_match").alias("trip")).where("place = other")
    later = Window.partitionBy("driver_id").orderBy("computed_at")
    steps = seen.select("computed_at", "place.x", "place.y", "trip", F.lead("place").over(later).alias("to"),
                        (F.lead("computed_at").over(later) - F.col("computed_at")).alias("seconds")).where("to IS NOT NULL")
    steps = steps.select("*", F.col("to.x").alias("to_x"), F.col("to.y").alias("to_y")).drop("to")
    left = zone_join(steps, index).withColumnRenamed("zone", "from_zone")
    moved = zone_join(left, index, "to_x", "to_y").withColumnRenamed("zone", "to_zone")
    return moved.groupBy(period_start("computed_at", 3600).alias("hour_start"), "from_zone", "to_zone").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if("trip").alias("trips"), F.avg(F.when(F.col("trip"), F.col("seconds"))).alias("mean_trip_s"))


def unserved_demand_events(spark: SparkSession, root: str) -> DataFrame:
    """Connected grid cells and periods in which requests were tried and none matched.

    Unserved cells are connected to those beside them in the same period and to
    themselves in the periods before and after. One number stands for a cell and
    period, in the order of period, x and y, so an event's lowest number is its
    first member.
    """
    x, y = F.col("request_longitude"), F.col("request_latitude")
    cell_x, cell_y = square_cell(x, y, CELL_DEGREES)
    tried = read_matchings(spark, root).where((F.col("request_id") != "") & x.between(-180, 180) & y.between(-180, 180)).groupBy(
        period_start("computed_at", PERIOD_SECONDS).alias("period_start"), cell_x.alias("cell_x"), cell_y.alias("cell_y"), "request_id").agg(
        F.bool_or("is_match").alias("served"))
    period = F.expr(f"period_start div {PERIOD_SECONDS}")
    member = (period * _CELLS + F.col("cell_x") - _FIRST_CELL) * _CELLS + F.col("cell_y") - _FIRST_CELL
    tried = tried.withColumn("member", member)
    unserved = tried.groupBy("member", "period_start", "cell_x", "cell_y").agg(F.bool_or("served").alias("served")).where("NOT served").drop("served")
    path = fresh_dir(spark, "unserved-cells")
    unserved.write.parquet(path)
    unserved = read_back(unserved, path)

    onward = F.array(F.when(F.col("cell_y") < _CELLS + _FIRST_CELL - 1, F.col("member") + 1),
                     F.when(F.col("cell_x") < _CELLS + _FIRST_CELL - 1, F.col("member") + _CELLS), F.col("member") + _CELLS * _CELLS)
    links = unserved.select(F.col("member").alias("a"), F.explode(onward).alias("b")).join(
        unserved.select(F.col("member").alias("b")), "b", "left_semi")
    roots = connect(links.select("a", "b")).withColumnsRenamed({"node": "member", "root": "event"})
    members = unserved.join(roots, "member", "left").withColumn("event", F.coalesce("event", "member"))
    first = F.min(F.struct("period_start", "cell_x", "cell_y")).alias("first")
    events = members.groupBy("event").agg(first, F.max("period_start").alias("last_period"), F.count(F.lit(1)).alias("members"))
    cells = members.select("event", "cell_x", "cell_y").distinct().groupBy("event").agg(F.count(F.lit(1)).alias("cells"))
    requests = tried.select("member", "request_id").join(members.select("member", "event"), "member").select(
        "event", "request_id").distinct().groupBy("event").agg(F.count(F.lit(1)).alias("requests"))
    return events.join(cells, "event").join(requests, "event").select(
        "first.period_start", "first.cell_x", "first.cell_y", "last_period", "cells", "members", "requests")
