"""Reading the stored tables of a deployment.

A deployment keeps one Parquet dataset per table under a root folder
(``<root>/<name>.parquet``). Readers select columns early so the scan only
decodes what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCHINGS_COLUMNS = [
    "matching_id", "request_id", "request_latitude", "request_longitude",
    "driver_id", "driver_latitude", "driver_longitude", "is_match",
    "computed_at", "received_at",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(root, name))


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table that ``df`` was written to, with its columns in their order.

    The table may hold no rows and so no schema of its own.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def read_matchings(spark: SparkSession, root: str) -> DataFrame:
    """The typed pair log: one row per tried (request, driver) pair."""
    return read_table(spark, root, "matchings")


def read_zone_lines(spark: SparkSession, root: str) -> DataFrame:
    """Zone reference lines: (wkt, zone)."""
    return read_table(spark, root, "zone_polygons").select("wkt", "zone")


def read_zone_file(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Zone reference file of ``WKT|name`` lines, no header, as (wkt, zone).

    Lines are split at the last separator so a WKT never loses characters.
    """
    from pyspark.sql import functions as F
    text = spark.read.text(path)
    return text.select(
        F.regexp_extract("value", rf"^(.*)\{sep}([^\{sep}]*)$", 1).alias("wkt"),
        F.regexp_extract("value", rf"^(.*)\{sep}([^\{sep}]*)$", 2).alias("zone"),
    )
