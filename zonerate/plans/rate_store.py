"""Jobs that fill the store of rate documents and check it against the pair log.

A rate document holds one side's rate in one zone at one tick, with the zone's
polygon and the counts behind the rate. The smoothing jobs answer requests
from such documents, so ``match_log_to_smoothed_rates`` runs from the raw pair
log to the answers.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonerate.functions import geometry as G
from zonerate.operators import rates as R
from zonerate.operators.points import match_points
from zonerate.operators.zone_join import zone_join
from zonerate.plans.context import Zones, load_zone_context, zoned_points
from zonerate.plans.smoothing import smoothed_rates
from zonerate.session import fresh_dir
from zonerate.sources.probes import accepted_probes
from zonerate.sources.tables import read_back, read_matchings, read_table

DOCUMENT_KEY = ["side", "polygon_name", "compute_at"]
RATE_TOLERANCE = 1e-9
SECONDS_PER_DAY = 86_400


def as_documents(rates: DataFrame, zones: DataFrame, *writer: Column) -> DataFrame:
    """Rates per side, zone and tick as documents with their zone's polygon.

    ``doc_id`` is a digest of side, tick, zone name and ``writer``: writing the
    same rates again gives the same ids.
    """
    polygons = zones.select("zone", F.struct(
        F.lit("Polygon").alias("type"),
        F.array(G.ring_to_positions(F.col("ring"))).alias("coordinates")).alias("polygon"))
    name = F.concat_ws("/", "side", "computed_at", "zone", *writer)
    return rates.join(polygons, "zone").select(
        F.substring(F.sha2(name, 256), 1, 24).alias("doc_id"), "side",
        F.col("zone").alias("polygon_name"), F.col("computed_at").alias("compute_at"), "rate",
        "polygon", "n_matched", "n_pairs", F.current_timestamp().alias("written_at"))


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per side, zone and tick of the pair log."""
    z = load_zone_context(spark, root)
    return as_documents(R.tick_rates(zoned_points(spark, root, zones=z)), z.zones)


def with_day(docs: DataFrame) -> DataFrame:
    """Documents with ``day``, the days from 1970 to their tick, which the store
    is partitioned by."""
    return docs.withColumn("day", F.floor(F.col("compute_at") / SECONDS_PER_DAY))


def create_store(docs: DataFrame, store: str) -> None:
    """Start a store with these documents."""
    with_day(docs).write.partitionBy("day").parquet(store)


def append_documents(docs: DataFrame, store: str) -> None:
    """Append the documents whose id the store doesn't hold yet.

    Only the store's partitions of the documents' own days are read. A run that
    stopped halfway, or a second run over the same log, adds only what is
    missing.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "new-documents")
    new = with_day(docs)
    new.write.parquet(path)
    new = read_back(new, path)
    days = [row[0] for row in new.select("day").distinct().collect()]
    known = read_back(new, store).where(F.col("day").isin(days)).select("day", "doc_id")
    new.join(known, ["day", "doc_id"], "left_anti").select(*new.columns).write.mode("append").partitionBy("day").parquet(store)


def append_rate_documents(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add the pair log's documents to a store; returns the whole store.

    ``store`` is a folder that ``create_store`` made. Without it a copy of the
    rate_docs table is extended, and the table stays as it is.
    """
    if store is None:
        store = fresh_dir(spark, "rate-store")
        create_store(read_table(spark, root, "rate_docs"), store)
    docs = rate_documents(spark, root)
    append_documents(docs, store)
    return read_back(with_day(docs), store).drop("day")


def append_daily_rates(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the pair log day by day into a table of rates; returns the table.

    Each run reads the rows received on one day (UTC) and replaces that day's
    partition, ``load_date``, so a repeated run changes nothing. A tick whose
    rows came on two days has a row for each; their counts add up.
    """
    table = table or fresh_dir(spark, "daily-rates")
    z = load_zone_context(spark, root)
    pairs = read_matchings(spark, root)
    days = sorted(row[0] for row in pairs.select(F.to_date("received_at")).distinct().collect())
    for day in days:
        load_day(pairs, day, z, table)
    columns = ["load_date", "side", "zone", "computed_at", "n_matched", "n_pairs", "rate"]
    return spark.read.parquet(table).select(columns) if days else day_rates(pairs, date(1970, 1, 1), z).select(columns)


def day_rates(pairs: DataFrame, day: date, zones: Zones) -> DataFrame:
    """Rates per side, zone and tick of the pairs received on one day (UTC)."""
    start, end = (F.lit(d).cast("timestamp") for d in (day, day + timedelta(days=1)))
    received = pairs.where((F.col("received_at") >= start) & (F.col("received_at") < end))
    return R.tick_rates(zone_join(match_points(received), zones.index)).withColumn("load_date", F.lit(day))


def load_day(pairs: DataFrame, day: date, zones: Zones, table: str) -> None:
    """Replace one day's partition of the table by the rates of that day."""
    (day_rates(pairs, day, zones).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(table))


def merged_documents(docs: DataFrame) -> DataFrame:
    """One document per side, zone and tick: counts summed, the newest polygon."""
    merged = docs.groupBy(*DOCUMENT_KEY).agg(
        F.max_by("polygon", "written_at").alias("polygon"), F.min("doc_id").alias("doc_id"),
        F.sum("n_matched").alias("n_matched"), F.sum("n_pairs").alias("n_pairs"))
    return merged.withColumn("rate", F.col("n_matched") / F.col("n_pairs"))


def answer_requests(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Smoothed rate of every accepted request, on its own side, from documents."""
    probes = accepted_probes(requests)
    return probes.select("probe_id", "side").join(smoothed_rates(probes, docs), "probe_id").select(
        "probe_id", "side", "result", "n_used")


def match_log_to_smoothed_rates(spark: SparkSession, root: str,
                                store: str | None = None) -> DataFrame:
    """Store the pair log's rate documents, then answer every accepted request
    from them: probe_id, side, result and the number of rates used.

    ``store`` is a new folder for the documents (one under the work root when
    not given).
    """
    store = store or fresh_dir(spark, "log-rates")
    docs = rate_documents(spark, root)
    docs.write.parquet(store)
    return answer_requests(read_table(spark, root, "probe_requests"), read_back(docs, store))


def stored_tick_rates(docs: DataFrame) -> DataFrame:
    """The rate that the stored documents of each side, zone and tick stand for.

    Copies (equal apart from id and write time) count once. Counts of split
    writes are summed; a single document without counts gives its own rate;
    several documents without counts give null.
    """
    distinct = docs.select(*DOCUMENT_KEY, "rate", "polygon", "n_matched", "n_pairs").distinct()
    counted = F.bool_and(F.col("n_matched").isNotNull() & F.col("n_pairs").isNotNull())
    groups = distinct.groupBy(*DOCUMENT_KEY).agg(
        (counted & (F.sum("n_pairs") > 0)).alias("_counted"),
        F.sum("n_matched").alias("_m"), F.sum("n_pairs").alias("_n"),
        F.count(F.lit(1)).alias("_docs"), F.max("rate").alias("_rate"))
    return groups.select(
        "side", F.col("polygon_name").alias("zone"), F.col("compute_at").alias("computed_at"),
        F.when(F.col("_counted"), F.try_divide("_m", "_n"))
        .when(F.col("_docs") == 1, F.col("_rate")).alias("stored_rate"))


def rate_store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Zone ticks where the store and the pair log disagree.

    status: missing (no document), surplus (no point in the log), unclear (the
    documents don't determine a rate) or different.
    """
    logged = R.tick_rates(zoned_points(spark, root)).select(
        "side", "zone", "computed_at", F.col("rate").alias("log_rate"), F.lit(True).alias("_logged"))
    stored = stored_tick_rates(read_table(spark, root, "rate_docs")).withColumn("_stored", F.lit(True))
    status = (F.when(F.col("_stored").isNull(), "missing")
              .when(F.col("_logged").isNull(), "surplus")
              .when(F.col("stored_rate").isNull(), "unclear")
              .when(F.abs(F.col("log_rate") - F.col("stored_rate")) > RATE_TOLERANCE, "different"))
    both = logged.join(stored, ["side", "zone", "computed_at"], "full")
    return both.withColumn("status", status).where("status is not null").select(
        "side", "zone", "computed_at", "status", "log_rate", "stored_rate")
