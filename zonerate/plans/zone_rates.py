"""Jobs: zones, zoned points and match rates from the typed pair log.

Each function takes (spark, root) where root holds the stored tables, and
returns a DataFrame. The shared shape of every plan is

    scan matchings -> stack into points -> grid-cell lookup of candidate zones
    (broadcast, size checked) -> exact covering test -> partial aggregate
    -> shuffle on (side, zone, period) -> final aggregate

so the only shuffle moves already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonerate.functions import geometry as G
from zonerate.operators import rates as R
from zonerate.operators.points import match_points
from zonerate.operators.zone_join import zone_join
from zonerate.plans.context import load_zone_context, positions_with_zone_lists, zoned_points
from zonerate.session import fresh_dir
from zonerate.sources.tables import read_back, read_matchings
from zonerate.sources.writers import write_rates_by_side
from zonerate.sources.zones import zone_summary

RATE_COLUMNS = ["side", "zone", "computed_at", "n_matched", "n_pairs", "rate"]


def load_zone_polygons(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Validated zone table: name, vertex count and bounding box.

    Rejected lines are written with their reason to ``rejects_path`` (a new
    folder under the work root when not given).
    """
    z = load_zone_context(spark, root)
    z.rejected.write.mode("overwrite").json(rejects_path or fresh_dir(spark, "zone-rejects"))
    return zone_summary(z.zones)


def match_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Every pair row as a request point and a driver point."""
    return match_points(read_matchings(spark, root))


def zone_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Every point with each zone covering it (boundary included)."""
    return zoned_points(spark, root).select(
        "side", "entity_id", "x", "y", "is_match", "computed_at", "zone")


def side_tick_rates(spark: SparkSession, root: str, side: str) -> DataFrame:
    z = zoned_points(spark, root, sides=(side,))
    return R.zone_rates(z, ["zone", "computed_at"]).select(
        "zone", "computed_at", "n_matched", "n_pairs", "rate")


def request_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of pair rows matched, per request zone and tick."""
    return side_tick_rates(spark, root, "request")


def driver_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of pair rows matched, per driver zone and tick."""
    return side_tick_rates(spark, root, "driver")


def tick_rates(spark: SparkSession, root: str) -> DataFrame:
    """Request and driver rates per zone and tick, both sides in one pass."""
    return R.tick_rates(zoned_points(spark, root)).select(*RATE_COLUMNS)


def matchings_to_rates(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Rates per side, zone and tick, stored partitioned by side.

    Writes to ``out_path`` (a new folder under the work root when not given)
    and returns the stored table.
    """
    path = out_path or fresh_dir(spark, "tick-rates")
    rates = tick_rates(spark, root)
    write_rates_by_side(rates, path)
    return read_back(rates, path)


def rates_with_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Tick rates carrying their zone's ring as [x, y] positions.

    The ring joins after aggregation (few rows), not through the shuffle.
    """
    z = load_zone_context(spark, root)
    rates = R.tick_rates(zoned_points(spark, root, zones=z))
    rings = z.zones.select("zone", G.ring_to_positions(F.col("ring")).alias("ring"))
    return rates.join(rings, "zone").select(
        "side", "zone", "computed_at", "rate", "ring")


def zone_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per side: points with a missing coordinate, in no, one or several zones."""
    pos = positions_with_zone_lists(spark, root)
    n = F.size("zones")
    has_pos = F.col("x").isNotNull() & F.col("y").isNotNull()

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("rows")).otherwise(F.lit(0))).cast("bigint")

    return pos.groupBy("side").agg(
        F.sum("rows").cast("bigint").alias("points"),
        rows_where(~has_pos).alias("null_points"),
        rows_where(has_pos & (n == 0)).alias("no_zone"),
        rows_where(has_pos & (n == 1)).alias("one_zone"),
        rows_where(has_pos & (n >= 2)).alias("multi_zone"),
    )


def border_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct positions covered by two or more zones, per side."""
    pos = positions_with_zone_lists(spark, root).where(F.size("zones") >= 2)
    return pos.select("side", "x", "y", "zones", F.size("zones").cast("int").alias("n_zones"),
                      F.col("rows").cast("bigint"))


def rate_5min(spark: SparkSession, root: str) -> DataFrame:
    """Rates per side, zone and epoch-aligned 5-minute period."""
    return R.period_rates(zoned_points(spark, root), 300).select(
        "side", "zone", "period_start", "n_matched", "n_pairs", "rate")


def night_rate_series(spark: SparkSession, root: str, start: int = 1773435600,
                      end: int = 1773464400) -> DataFrame:
    """Request and driver 5-minute rates side by side over [start, end)."""
    zoned = zoned_points(spark, root, ticks=(start, end))
    return R.side_by_side(R.period_rates(zoned, 300))


def hourly_rate_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rates per zone plus an all-zones total per side and hour."""
    return R.hourly_rollup(zoned_points(spark, root))


def top_zones_by_request_rate(spark: SparkSession, root: str, k: int = 3,
                              min_pairs: int = 30) -> DataFrame:
    """Per hour, the k zones with the highest request rate on enough pairs."""
    zoned = zoned_points(spark, root, sides=("request",))
    hourly = R.zone_rates(zoned.withColumn("hour_start", R.period_start("computed_at", 3600)),
                          ["hour_start", "zone"])
    return R.top_zones(hourly, "hour_start", k, min_pairs).select(
        "hour_start", F.col("rank").cast("int"), "zone", "rate", "n_pairs")


def rate_change_alerts(spark: SparkSession, root: str, min_pairs: int = 50) -> DataFrame:
    """Zones whose 5-minute rate fell under half of the previous period's."""
    rates = R.period_rates(zoned_points(spark, root), 300)
    return R.rate_drops(rates, "period_start", 300, min_pairs)


def supply_demand_by_zone_5min(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests and driver accounts per zone and 5-minute period."""
    zoned = zoned_points(spark, root).withColumn("period_start", R.period_start("computed_at", 300))
    counts = zoned.groupBy("zone", "period_start").agg(
        F.count_distinct(F.when(F.col("side") == "request", F.col("entity_id"))).alias("requests"),
        F.count_distinct(F.when(F.col("side") == "driver", F.col("entity_id"))).alias("drivers"),
    )
    return counts.select(
        "zone", "period_start",
        F.col("requests").cast("bigint"), F.col("drivers").cast("bigint"),
        F.when(F.col("requests") > 0, F.col("drivers") / F.col("requests")).alias("drivers_per_request"),
    )


def distinct_entity_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct requests or drivers matched per zone and period."""
    zoned = zoned_points(spark, root).withColumn("period_start", R.period_start("computed_at", 300))
    counts = zoned.groupBy("side", "zone", "period_start").agg(
        F.count_distinct(F.when(F.col("is_match"), F.col("entity_id"))).cast("bigint").alias("n_matched_entities"),
        F.count_distinct("entity_id").cast("bigint").alias("n_entities"),
    )
    return counts.withColumn("rate", F.col("n_matched_entities") / F.col("n_entities"))


def _square(c):
    return c * c


def match_distance_by_zone_hour(spark: SparkSession, root: str) -> DataFrame:
    """Planar request-driver distance of matched pairs per request zone and hour."""
    z = load_zone_context(spark, root)
    pairs = read_matchings(spark, root).where(
        F.col("is_match")
        & F.col("request_longitude").isNotNull() & F.col("request_latitude").isNotNull()
        & F.col("driver_longitude").isNotNull() & F.col("driver_latitude").isNotNull()
    ).select(
        F.col("request_longitude").alias("x"), F.col("request_latitude").alias("y"),
        F.sqrt(_square(F.col("request_longitude") - F.col("driver_longitude"))
               + _square(F.col("request_latitude") - F.col("driver_latitude"))).alias("distance"),
        R.period_start("computed_at", 3600).alias("hour_start"),
    )
    zoned = zone_join(pairs, z.index)
    return zoned.groupBy("zone", "hour_start").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def zone_to_zone_matches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs tried, matches and match rate per driver zone and request zone.

    Both lookups run before the only shuffle, which moves partial counts.
    """
    index = load_zone_context(spark, root).index
    pairs = read_matchings(spark, root).select(
        "driver_longitude", "driver_latitude", "request_longitude", "request_latitude", "is_match")
    served = zone_join(pairs, index, "driver_longitude", "driver_latitude").withColumnRenamed(
        "zone", "driver_zone")
    zoned = zone_join(served, index, "request_longitude", "request_latitude").withColumnRenamed(
        "zone", "request_zone")
    return R.zone_rates(zoned, ["driver_zone", "request_zone"])


def zone_rate_reliability(spark: SparkSession, root: str, thin_pairs: int = 5) -> DataFrame:
    """How much data stands behind each zone's tick rates, per side.

    ticks: ticks with at least one point in the zone; thin_ticks: those with
    fewer than ``thin_pairs`` pairs (their rates swing between 0 and 1);
    thin_share = thin_ticks / ticks; pairs_p50 and pairs_p90: approximate
    median and 90th percentile of pairs per tick; pairs: all points.
    """
    ticks = R.tick_rates(zoned_points(spark, root))
    q = F.percentile_approx("n_pairs", [0.5, 0.9], 10000)
    agg = ticks.groupBy("side", "zone").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("n_pairs") < thin_pairs).cast("bigint").alias("thin_ticks"),
        F.sum("n_pairs").cast("bigint").alias("pairs"),
        q.alias("_q"),
    )
    return agg.select(
        "side", "zone", "ticks", "thin_ticks", (F.col("thin_ticks") / F.col("ticks")).alias("thin_share"),
        "pairs", F.col("_q")[0].alias("pairs_p50"), F.col("_q")[1].alias("pairs_p90"))
