"""Jobs auditing the pair log itself: runs, requests, drivers, duplicates,
conflicts, lateness and gaps. None needs the zones.

All are grouped aggregations with combinable aggregates, so a hot key (one
fleet account holding a tenth of the rows) is reduced map-side; distinct
counts are planned by Spark as a pre-aggregation on (key, value) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonerate.operators.rates import period_start
from zonerate.sources.tables import read_matchings

PAIR_COLUMNS = [
    "matching_id", "request_id", "request_latitude", "request_longitude", "driver_id",
    "driver_latitude", "driver_longitude", "is_match", "computed_at",
]
LATE_AFTER_SECONDS = 120


def delay_seconds() -> F.Column:
    """received_at minus computed_at in seconds, exact to the microsecond."""
    return (F.unix_micros(F.col("received_at")) - F.col("computed_at") * F.lit(1_000_000)) / F.lit(1e6)


def tick_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per matching run: tick span, pairs, distinct requests and drivers, matches."""
    m = read_matchings(spark, root)
    return m.groupBy("matching_id").agg(
        F.min("computed_at").alias("min_computed_at"),
        F.max("computed_at").alias("max_computed_at"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_if("is_match").cast("bigint").alias("matched_rows"),
        F.count_distinct(F.when(F.col("is_match"), F.col("request_id"))).alias("matched_requests"),
    )


def request_outcome_rows(m: DataFrame) -> DataFrame:
    per = m.where(F.col("request_id") != "").groupBy("request_id").agg(
        F.min("computed_at").alias("first_seen"),
        F.max("computed_at").alias("last_seen"),
        F.count_distinct("computed_at").alias("ticks_seen"),
        F.count(F.lit(1)).alias("pairs"),
        F.bool_or("is_match").alias("matched"),
        F.min(F.when(F.col("is_match"), F.col("computed_at"))).alias("first_match_at"),
    )
    return per.withColumn("wait_s", F.col("first_match_at") - F.col("first_seen"))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per request: first and last try, ticks waited, first match."""
    return request_outcome_rows(read_matchings(spark, root)).select(
        "request_id", "first_seen", "last_seen", "ticks_seen", "pairs", "matched",
        "first_match_at", "wait_s")


def request_wait_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of first appearance: requests, matched share and waits."""
    per = request_outcome_rows(read_matchings(spark, root)).withColumn(
        "hour_start", period_start("first_seen", 3600))
    return per.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("matched").cast("bigint").alias("matched_requests"),
        F.count_if(~F.col("matched")).cast("bigint").alias("unmatched_requests"),
        F.avg("wait_s").alias("mean_wait_s"),
        F.max("wait_s").alias("max_wait_s"),
    )


def driver_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per driver account: pairs, ticks, matches and most cars in one tick."""
    m = read_matchings(spark, root)
    per_tick = m.groupBy("driver_id", "computed_at").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("is_match").alias("matched_rows"),
        F.count_distinct(F.struct("driver_longitude", "driver_latitude")).alias("positions"),
    )
    return per_tick.groupBy("driver_id").agg(
        F.sum("pairs").cast("bigint").alias("pairs"),
        F.count(F.lit(1)).cast("bigint").alias("ticks_seen"),
        F.sum("matched_rows").cast("bigint").alias("matched_rows"),
        F.min("computed_at").alias("first_seen"),
        F.max("computed_at").alias("last_seen"),
        F.max("positions").cast("bigint").alias("max_positions"),
    )


def match_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Requests or driver accounts matched more than once within one tick."""
    matched = read_matchings(spark, root).where(F.col("is_match")).select(*PAIR_COLUMNS).distinct()
    sides = matched.select(
        F.expr("stack(2, 'request', request_id, driver_id, 'driver', driver_id, request_id) "
               "as (side, entity_id, partner_id)"),
        "computed_at",
    )
    return sides.groupBy("side", "entity_id", "computed_at").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count_distinct("partner_id").alias("partners"),
    ).where(F.col("n_matches") >= 2)


def by_request(m: DataFrame) -> DataFrame:
    """Pair rows shuffled once, the pairs of one request in one run together.

    Their long ids repeat next to each other, so the shuffled data packs well, and
    grouping by these ids and any other columns needs no further shuffle.
    """
    return m.repartition("matching_id", "request_id")


def duplicate_pair_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pair rows delivered more than once (equal apart from arrival time)."""
    m = by_request(read_matchings(spark, root))
    return m.groupBy(*PAIR_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).where(F.col("copies") >= 2)


def conflicting_pair_positions(spark: SparkSession, root: str) -> DataFrame:
    """(run, request, driver) pairs logged with more than one position set."""
    m = by_request(read_matchings(spark, root).drop("computed_at", "received_at"))
    positions = F.struct("request_latitude", "request_longitude", "driver_latitude", "driver_longitude")
    return m.groupBy("matching_id", "request_id", "driver_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(positions).alias("positions"),
        F.count_if("is_match").cast("bigint").alias("matched_rows"),
    ).where(F.col("positions") >= 2)


def late_rows_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per 5-minute tick period: rows, late rows and the worst delay."""
    m = read_matchings(spark, root).select(
        period_start("computed_at", 300).alias("period_start"), delay_seconds().alias("delay_s"))
    agg = m.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_s") > LATE_AFTER_SECONDS).cast("bigint").alias("late_rows"),
        F.max("delay_s").alias("max_delay_s"),
    )
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def engine_tick_gaps(spark: SparkSession, root: str, tick_seconds: int = 10,
                     bucket_seconds: int = 3600) -> DataFrame:
    """Runs of consecutive grid ticks with no rows at all.

    Present grid ticks are reduced to distinct values, then each is paired
    with the previous present tick. The pairing runs per hour bucket; the
    first tick of a bucket takes the last tick of the nearest earlier
    non-empty bucket from a small per-bucket summary.
    """
    m = read_matchings(spark, root).select("computed_at")
    t0, last = m.agg(F.min("computed_at"), F.max("computed_at")).first()
    if t0 is None:
        return spark.createDataFrame([], "gap_start bigint, gap_end bigint, missing_ticks bigint")
    on_grid = m.where(F.pmod(F.col("computed_at") - F.lit(t0), F.lit(tick_seconds)) == 0).distinct()
    # The first tick after the log's end closes a gap that reaches up to it.
    end = t0 + ((last - t0) // tick_seconds + 1) * tick_seconds
    on_grid = on_grid.unionByName(spark.range(1).select(F.lit(end).cast("bigint").alias("computed_at")))
    on_grid = on_grid.withColumn("bucket", F.floor(F.col("computed_at") / bucket_seconds))
    in_bucket = Window.partitionBy("bucket").orderBy("computed_at")
    with_prev = on_grid.withColumn("prev", F.lag("computed_at").over(in_bucket))
    buckets = on_grid.groupBy("bucket").agg(F.max("computed_at").alias("last_in_bucket"))
    prev_bucket = buckets.withColumn(
        "prev_bucket_last", F.lag("last_in_bucket").over(Window.orderBy("bucket"))
    ).select("bucket", "prev_bucket_last")
    joined = with_prev.join(prev_bucket, "bucket").withColumn(
        "prev", F.coalesce(F.col("prev"), F.col("prev_bucket_last")))
    gaps = joined.where(F.col("prev").isNotNull()
                        & (F.col("computed_at") - F.col("prev") > tick_seconds))
    return gaps.select(
        (F.col("prev") + tick_seconds).alias("gap_start"),
        (F.col("computed_at") - tick_seconds).alias("gap_end"),
        ((F.col("computed_at") - F.col("prev")) / tick_seconds - 1).cast("bigint").alias("missing_ticks"),
    )
