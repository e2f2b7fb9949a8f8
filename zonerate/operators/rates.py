"""Match rates over zoned points.

The rate of a group is the share of its pair rows that were matched; every
row counts, repeats included. Counts are kept beside the rate so partial
results (micro-batches, split writes) merge exactly by summing counts.
All aggregations are plain ``groupBy`` with map-side partial aggregation;
the group keys (side, zone, period) are few, so the shuffle is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_start(t: Column | str, seconds: int) -> Column:
    """Epoch-aligned period start: t - (t mod seconds), mod in [0, seconds)."""
    col = F.col(t) if isinstance(t, str) else t
    return col - F.pmod(col, F.lit(seconds))


def rate_counts() -> list[Column]:
    return [
        F.count_if(F.col("is_match")).cast("bigint").alias("n_matched"),
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", F.col("n_matched") / F.col("n_pairs"))


def zone_rates(zoned: DataFrame, keys: list[str]) -> DataFrame:
    """n_matched, n_pairs and rate per group of zoned points."""
    return with_rate(zoned.groupBy(*keys).agg(*rate_counts()))


def tick_rates(zoned: DataFrame) -> DataFrame:
    """Rates per side, zone and tick."""
    return zone_rates(zoned, ["side", "zone", "computed_at"])


def period_rates(zoned: DataFrame, seconds: int = 300, name: str = "period_start") -> DataFrame:
    """Rates per side, zone and epoch-aligned period."""
    return zone_rates(zoned.withColumn(name, period_start("computed_at", seconds)), ["side", "zone", name])


def merge_rate_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial rate rows (e.g. per micro-batch) by summing counts."""
    return with_rate(rows.groupBy(*keys).agg(
        F.sum("n_matched").cast("bigint").alias("n_matched"),
        F.sum("n_pairs").cast("bigint").alias("n_pairs"),
    ))


def hourly_rollup(zoned: DataFrame) -> DataFrame:
    """Hourly rates per side and zone plus an all-zones row (zone null).

    The total row sums the zone rows, so a point in two zones counts twice.
    Built with ``rollup`` on (side, hour, zone): one shuffle, one pass.
    """
    hourly = zoned.withColumn("hour_start", period_start("computed_at", 3600))
    rolled = hourly.rollup("side", "hour_start", "zone").agg(
        *rate_counts(), F.grouping_id().alias("_gid")
    ).where(F.col("_gid") <= 1).drop("_gid")
    return with_rate(rolled).select("side", "hour_start", "zone", "n_matched", "n_pairs", "rate")


def top_zones(rates: DataFrame, by: str, k: int, min_pairs: int) -> DataFrame:
    """Top-k zones per ``by`` value: rate desc, pairs desc, zone asc."""
    w = Window.partitionBy(by).orderBy(F.desc("rate"), F.desc("n_pairs"), F.asc("zone"))
    return (rates.where(F.col("n_pairs") >= min_pairs)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def rate_drops(rates: DataFrame, period: str = "period_start", seconds: int = 300,
               min_pairs: int = 50) -> DataFrame:
    """Rows whose rate fell under half of the previous period's rate.

    The previous period is joined by key (period - seconds), not by row
    order, so a missing period never pairs two distant ones.
    """
    prev = rates.select(
        "side", "zone",
        (F.col(period) + F.lit(seconds)).alias(period),
        F.col("rate").alias("prev_rate"),
        F.col("n_pairs").alias("prev_pairs"),
    )
    return (rates.join(prev, ["side", "zone", period], "inner")
            .where((F.col("n_pairs") >= min_pairs) & (F.col("prev_pairs") >= min_pairs)
                   & (F.col("prev_rate") > 0) & (F.col("rate") < F.col("prev_rate") / 2))
            .select("side", "zone", period, "prev_rate", "rate", "n_pairs"))


def side_by_side(period_rows: DataFrame, period: str = "period_start") -> DataFrame:
    """Pivot request and driver rates into one row per zone and period."""
    pivoted = period_rows.groupBy("zone", period).pivot("side", ["request", "driver"]).agg(
        F.first("n_pairs").alias("pairs"), F.first("rate").alias("rate"))
    return pivoted.select(
        "zone", period,
        F.coalesce(F.col("request_pairs"), F.lit(0)).cast("bigint").alias("request_pairs"),
        F.col("request_rate"),
        F.coalesce(F.col("driver_pairs"), F.lit(0)).cast("bigint").alias("driver_pairs"),
        F.col("driver_rate"),
    )
