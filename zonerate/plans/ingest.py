"""Jobs over raw match lines: topic messages and bucket objects.

Lines are split, checked against the record grammar and decoded with column
expressions only; invalid lines are kept aside with the first reason they
fail rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonerate.functions.lines import DECODED_COLUMNS, typed_fields
from zonerate.operators import rates as R
from zonerate.operators.points import match_points
from zonerate.operators.zone_join import zone_join
from zonerate.plans.context import load_zone_context
from zonerate.session import fresh_dir
from zonerate.sources import match_lines as ML
from zonerate.sources.tables import read_back, read_table
from zonerate.sources.writers import publish_lines, write_rates_by_side

RATE_COLUMNS = ["side", "zone", "computed_at", "n_matched", "n_pairs", "rate"]


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_messages")


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_files")


def decode_match_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed match records of every topic message whose line is valid."""
    return ML.decode_messages(read_messages(spark, root))


def reject_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages whose line breaks the grammar, with the first reason."""
    return ML.reject_messages(read_messages(spark, root))


def dedupe_match_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct line text, with copies and the earliest copy."""
    return ML.dedupe_messages(read_messages(spark, root))


def match_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per '.csv' object: line counts and the tick span of valid lines."""
    return ML.file_audit(ML.csv_objects(read_listing(spark, root)))


def scan_first_n_files(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Lines of the first n '.csv' objects in key order."""
    chosen = ML.first_n_objects(ML.csv_objects(read_listing(spark, root)), n)
    return ML.object_lines(chosen)


def ingest_match_files_to_topic(spark: SparkSession, root: str,
                                target: dict | str | None = None) -> DataFrame:
    """Publish every line of every '.csv' object as a keyless message.

    Objects go out in key order and lines in file order (range-partitioned
    on (object_key, line_no), so the ordering work is spread over tasks).
    With no Kafka target the messages are stored under the work root and
    the stored messages are returned.
    """
    lines = ML.object_lines(ML.csv_objects(read_listing(spark, root)))
    ordered = lines.repartitionByRange("object_key", "line_no").sortWithinPartitions(
        "object_key", "line_no")
    path = target if target is not None else fresh_dir(spark, "published-lines")
    publish_lines(ordered, path)
    if isinstance(path, dict):
        return lines
    return spark.read.schema("object_key string, line_no bigint, value string").json(path)


def match_files_to_rates(spark: SparkSession, root: str, out_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Batch job: listed '.csv' objects -> decoded records -> zoned rates per tick."""
    lines = ML.object_lines(ML.csv_objects(read_listing(spark, root)))
    return lines_to_rates(spark, lines, root, out_path, quarantine_path)


def stored_files_to_rates(spark: SparkSession, prefix: str, root: str, out_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """The same job for '.csv' objects of any size under a storage prefix."""
    return lines_to_rates(spark, ML.read_csv_lines(spark, prefix), root, out_path, quarantine_path)


def lines_to_rates(spark: SparkSession, lines: DataFrame, root: str, out_path: str | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Request and driver rates per zone and tick from lines of objects.

    The lines are parsed once into a staging table partitioned by
    validity; invalid lines (object key, line number, reason) go to the
    quarantine and the rates are computed from the valid partition and
    stored partitioned by side.
    """
    staged_path = fresh_dir(spark, "staged-lines")
    staged = (ML.classify_lines(lines)
              .select("object_key", "line_no", "value", "reason", *typed_fields(F.col("_f")))
              .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("invalid")))
    staged.write.partitionBy("status").parquet(staged_path)
    staged = read_back(staged, staged_path)
    quarantine = quarantine_path or fresh_dir(spark, "quarantine")
    staged.where(F.col("status") == "invalid").select("object_key", "line_no", "value", "reason") \
        .write.mode("overwrite").json(quarantine)
    records = staged.where(F.col("status") == "valid").select(*DECODED_COLUMNS)
    z = load_zone_context(spark, root)
    rates = R.tick_rates(zone_join(match_points(records), z.index)).select(*RATE_COLUMNS)
    path = out_path or fresh_dir(spark, "file-rates")
    write_rates_by_side(rates, path)
    return read_back(rates, path)
