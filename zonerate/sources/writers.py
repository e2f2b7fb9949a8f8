"""Writers for rate tables and JSON-line exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_rates_by_side(rates: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store rate rows partitioned by side, so a reader of one side only
    lists that side's files."""
    rates.write.mode(mode).partitionBy("side").parquet(path)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from a string column (e.g. a JSON document)."""
    df.select(column).write.mode("overwrite").text(path)


def publish_lines(lines: DataFrame, target: dict | str, value: str = "value") -> None:
    """Publish each line unchanged as one keyless message.

    ``target`` is either a dict of Kafka options (must include
    ``kafka.bootstrap.servers`` and ``topic``; every message is acknowledged
    by all in-sync replicas) or a folder path, where the messages are stored
    as JSON lines (null key, value and the line's provenance columns) for
    systems without a broker.
    """
    if isinstance(target, dict):
        options = {"kafka.acks": "all", **target}
        (lines.selectExpr(f"CAST({value} AS STRING) AS value")
         .write.format("kafka").options(**options).save())
    else:
        lines.write.mode("overwrite").json(target)
