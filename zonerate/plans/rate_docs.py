"""Jobs over stored rate documents (one per side, zone, tick and write)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonerate.operators import asof as A
from zonerate.session import fresh_dir
from zonerate.sources.tables import read_table


def read_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_docs")


def scan_rates(spark: SparkSession, root: str, side: str = "driver") -> DataFrame:
    """One side's documents as a plain series, nothing merged."""
    return read_docs(spark, root).where(F.col("side") == side).select(
        "doc_id", "polygon_name", "compute_at", "rate", "n_matched", "n_pairs")


def rates_as_of(spark: SparkSession, root: str, t: int = 1773446403) -> DataFrame:
    """Documents computed at or before t (the filter reaches the Parquet scan)."""
    return read_docs(spark, root).where(F.col("compute_at") <= F.lit(t)).select(
        "doc_id", "side", "polygon_name", "compute_at", "rate")


def latest_p_rates(spark: SparkSession, root: str, p: int = 5) -> DataFrame:
    """Each series' |p| newest documents (all when p = 0).

    With a literal p Spark inserts a per-task group limit before the
    shuffle, so each task ships at most p rows per series.
    """
    docs = read_docs(spark, root)
    w = Window.partitionBy("side", "polygon_name").orderBy(F.desc("compute_at"), F.asc("doc_id"))
    ranked = docs.withColumn("rank", F.row_number().over(w))
    if p != 0:
        ranked = ranked.where(F.col("rank") <= abs(p))
    return ranked.select("side", "polygon_name", F.col("rank").cast("int"), "doc_id",
                         "compute_at", "rate")


def rate_doc_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Zone ticks stored in several documents: split writes vs replays.

    Copies (equal apart from doc_id and written_at) fold first, counting
    how many documents each distinct one stands for; the group step then
    sees distinct documents only.
    """
    docs = read_docs(spark, root)
    key = ["side", "polygon_name", "compute_at"]
    distinct = docs.groupBy(*key, "rate", "polygon", "n_matched", "n_pairs").agg(
        F.count(F.lit(1)).alias("copies"))
    counted_doc = F.col("n_matched").isNotNull() & F.col("n_pairs").isNotNull()
    groups = distinct.groupBy(*key).agg(
        F.sum("copies").alias("docs"),
        F.count(F.lit(1)).alias("distinct_docs"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.bool_and(counted_doc).alias("counted"),
        F.sum("n_matched").alias("_m"),
        F.sum("n_pairs").alias("_n"),
    ).where(F.col("docs") >= 2)
    return groups.select(
        *key, F.col("docs").cast("bigint"), F.col("distinct_docs").cast("bigint"),
        (F.col("docs") - F.col("distinct_docs")).cast("bigint").alias("replays"),
        "min_rate", "max_rate", "counted",
        F.when(F.col("counted") & (F.col("_n") > 0), F.col("_m") / F.col("_n")).alias("merged_rate"),
    )


def document_json(docs: DataFrame) -> DataFrame:
    """doc_id and the stored document as JSON with a GeoJSON polygon."""
    doc = F.struct(
        F.col("polygon_name").alias("polygonName"),
        F.col("compute_at").alias("computeAt"),
        F.col("rate").alias("rate"),
        F.struct(F.lit("Polygon").alias("type"),
                 F.col("polygon.coordinates").alias("coordinates")).alias("polygon"),
    )
    return docs.select("doc_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def rate_docs_geojson_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Every document as one JSON line, written as text files (one document
    per line) to ``out_path`` or a new folder under the work root."""
    docs = document_json(read_docs(spark, root))
    path = out_path or fresh_dir(spark, "rate-docs-geojson")
    docs.select("document").write.mode("overwrite").text(path)
    return docs


def smoothed_rate_tick_series(spark: SparkSession, root: str, alpha: float = 0.5,
                              p: int = 6) -> DataFrame:
    """Smoothed rate of every (side, zone) series at each of its own ticks.

    Each distinct tick is a probe of its own series: its newest usable row
    is the last document at that tick, so the seq range is known without a
    lookup; the kept documents are fetched by an equi-join on seq.
    """
    docs = read_docs(spark, root).select("doc_id", "side", "polygon_name", "compute_at", "rate")
    series = ["side", "polygon_name"]
    numbered = A.number_series(docs, series, [F.asc("compute_at"), F.desc("doc_id")])
    ticks = numbered.groupBy(*series, F.col("compute_at").alias("t")).agg(F.max("seq").alias("hi"))
    probes = ticks.withColumn("p", F.lit(p).cast("bigint")).withColumn("alpha", F.lit(alpha))
    rows = A.kept_rows(probes, numbered.drop("compute_at"), series)
    result = A.fold(rows.withColumn("i", F.col("hi") - F.col("seq")), series + ["t"])
    return result.select(
        *series, F.col("t").alias("compute_at"), F.col("result").alias("smoothed"),
        F.col("n_used").cast("bigint"))
