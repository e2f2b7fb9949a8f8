"""Match lines from a topic or from files in a bucket.

Topic messages arrive as (message_id, topic_partition, partition_offset,
published_at, value). Bucket objects are listed as (object_key, size_bytes,
last_modified, body), or read straight from storage: small ones whole with
``read_csv_objects``, those of any size in parts with ``read_csv_lines``.
Either way the lines go through the same grammar (``functions.lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonerate.functions.lines import (
    DECODED_COLUMNS, body_lines, fields_reason, fields_tick, split_fields, typed_fields,
)
from zonerate.operators.stages import stage_break
from zonerate.session import fresh_dir
from zonerate.sources.tables import read_back


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (null when the line is valid) and the split fields
    ``_f`` to a table of lines.

    The line is split once; the checks and conversions then read the field
    array in a separately compiled stage.
    """
    split = stage_break(lines.withColumn("_f", split_fields(F.col(value))))
    return split.withColumn("reason", fields_reason(F.col("_f"), F.col(value).isNull()))


def decode_lines(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Valid lines only, as typed match records plus the ``keep`` columns."""
    return classify_lines(lines, value).where(F.col("reason").isNull()).select(
        *keep, *typed_fields(F.col("_f")))


def split_valid_invalid(lines: DataFrame, keep: list[str], value: str = "value"
                        ) -> tuple[DataFrame, DataFrame]:
    """(decoded valid records, rejected lines with reason) in one definition.

    Both frames come from the same classified input; callers that need both
    should write them from a persisted or stored copy of ``lines``.
    """
    classified = classify_lines(lines, value)
    valid = classified.where(F.col("reason").isNull()).select(*keep, *typed_fields(F.col("_f")))
    invalid = classified.where(F.col("reason").isNotNull()).select(*keep, value, "reason")
    return valid, invalid


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed records of the valid topic messages, one per message."""
    return decode_lines(messages, ["message_id"]).select("message_id", *DECODED_COLUMNS)


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages whose line breaks the grammar, with the first reason."""
    return classify_lines(messages).where(F.col("reason").isNotNull()).select(
        "message_id", "value", "reason")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct line text with its copy count and earliest copy.

    The earliest copy is the minimum of (published_at, message_id), a
    combinable aggregate, so a line repeated millions of times is reduced
    map-side like any other.
    """
    first = F.min(F.struct("published_at", "message_id"))
    return messages.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("_first")
    ).select(
        "value", "copies",
        F.col("_first.message_id").alias("first_message_id"),
        F.col("_first.published_at").alias("first_published_at"),
    )


def csv_objects(listing: DataFrame) -> DataFrame:
    """Objects whose key ends with '.csv' (case-sensitive), at any depth."""
    return listing.where(F.col("object_key").endswith(".csv"))


def object_lines(objects: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line of each object: object_key, line_no (1-based), value."""
    extra = list(keep or [])
    return objects.select(
        "object_key", *extra,
        F.posexplode(body_lines(F.col("body"))).alias("_pos", "value"),
    ).select("object_key", *extra, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value")


def first_n_objects(objects: DataFrame, n: int) -> DataFrame:
    """The first n objects in ascending key byte order (-1 all, 0 none).

    Only keys travel through the top-n (each task keeps n keys); bodies are
    fetched by a semi-join afterwards.
    """
    if n < 0:
        return objects
    if n == 0:
        return objects.limit(0)
    keys = objects.select("object_key").orderBy("object_key").limit(n)
    return objects.join(keys, "object_key", "left_semi")


def read_csv_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """Read every '.csv' object under a storage prefix, recursively, as
    (object_key, last_modified, size_bytes, body): whole objects, one row
    each, so line numbers stay exact."""
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.csv")
           .load(prefix))
    return raw.select(
        F.col("path").alias("object_key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )


def read_csv_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Lines of every '.csv' object under a storage prefix, recursively:
    (object_key, line_no, value), as ``object_lines`` gives for whole objects.

    Large objects are split over tasks. Row ids grow along each split, so a
    line's number is its distance from the split's first id plus the lines of
    the splits before. The lines are written once, as ids may differ if an
    object is read again.
    """
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .option("lineSep", "\n").text(prefix))
    lines = text.select(
        F.col("_metadata.file_path").alias("object_key"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.regexp_replace("value", r"\r\z", "").alias("value"))
    path = fresh_dir(spark, "object-lines")
    lines.write.parquet(path)
    lines = read_back(lines, path)
    splits = lines.groupBy("object_key", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("object_key").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return lines.join(splits, ["object_key", "split"]).select(
        "object_key", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "value")


def file_audit(objects: DataFrame) -> DataFrame:
    """Per object: lines, valid and invalid lines, tick span of valid ones."""
    lines = objects.select(
        "object_key", "last_modified",
        F.explode_outer(body_lines(F.col("body"))).alias("value"),
    )
    classified = classify_lines(lines).withColumn(
        "_tick", F.when(F.col("reason").isNull(), fields_tick(F.col("_f"))))
    agg = classified.groupBy("object_key", "last_modified").agg(
        F.count("value").alias("lines"),
        F.count_if(F.col("value").isNotNull() & F.col("reason").isNull()).cast("bigint").alias("valid_lines"),
        F.min("_tick").alias("first_tick"),
        F.max("_tick").alias("last_tick"),
    )
    return agg.select(
        "object_key", "last_modified", "lines", "valid_lines",
        (F.col("lines") - F.col("valid_lines")).alias("invalid_lines"),
        "first_tick", "last_tick",
    )


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Stream of match lines from a Kafka topic, from the earliest offset by
    default: (topic_partition, partition_offset, published_at, value)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )


def read_message_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of topic messages stored as Parquet files in a folder (the
    offline stand-in for a topic), one file per trigger by default."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))
