"""Zone reference lines to a validated zone table.

A line is usable when its name is non-null and non-empty (kept exactly, no
trimming) and its WKT is a POLYGON (keyword in any case, any blanks) with one
closed ring of at least four positions and non-zero area. Identical shapes
under one name count once; a name carried by two different usable shapes is
ambiguous and rejected on every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonerate.functions import geometry as G
from zonerate.operators.stages import stage_break

ZONE_COLUMNS = ["zone", "ring", "edges", "n_vertices", "min_x", "max_x", "min_y", "max_y"]


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse (wkt, zone) lines; adds ring and the first failing ``reason``."""
    ring_text = G.wkt_ring_text(F.col("wkt"))
    keyword = F.upper(F.regexp_extract(F.col("wkt"), G.WKT_KEYWORD, 1))
    parsed = lines.select(
        "wkt", "zone",
        keyword.alias("_keyword"),
        F.col("wkt").rlike(G.WKT_ONE_RING).alias("_one_ring"),
        ring_text.alias("_ring_text"),
    ).withColumn(
        "_positions_ok", G.wkt_positions_valid(F.col("_ring_text"))
    ).withColumn(
        "ring",
        F.when(F.col("_one_ring") & F.col("_positions_ok"), G.wkt_ring(F.col("_ring_text"))),
    )
    # Later filters on the reason must not be pushed back into the parse.
    parsed = stage_break(parsed)
    ring = F.col("ring")
    n = F.size(ring)
    closed = (F.get(ring, 0)["x"] == F.get(ring, n - 1)["x"]) & (
        F.get(ring, 0)["y"] == F.get(ring, n - 1)["y"])
    reason = (
        F.when(F.col("zone").isNull(), F.lit("null_zone"))
        .when(F.col("zone") == "", F.lit("empty_zone"))
        .when(F.col("wkt").isNull() | (F.col("_keyword") != "POLYGON"), F.lit("not_polygon"))
        .when(F.col("wkt").rlike(G.WKT_EMPTY), F.lit("empty_polygon"))
        .when(~F.col("_one_ring") & F.col("wkt").rlike(r"\)\s*,\s*\("), F.lit("not_single_ring"))
        .when(~F.col("_one_ring") | ~F.col("_positions_ok"), F.lit("unparsable"))
        .when(n < 4, F.lit("too_few_positions"))
        .when(~closed, F.lit("unclosed_ring"))
        .when(G.ring_twice_area(ring) == 0.0, F.lit("zero_area"))
    )
    return parsed.withColumn("reason", reason).drop(
        "_keyword", "_one_ring", "_ring_text", "_positions_ok")


def load_zones(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate zone lines. Returns (zones, rejected_lines).

    zones: one row per accepted zone with ring, edges, vertex count and box.
    rejected_lines: (wkt, zone, reason) for every unusable line.
    """
    parsed = parse_zone_lines(lines)
    usable = parsed.where(F.col("reason").isNull())
    # A name is ambiguous when its usable lines carry more than one ring;
    # repeated lines collapse into the set of rings per name (one shuffle).
    shapes = usable.groupBy("zone").agg(F.collect_set("ring").alias("_rings"))
    zones = shapes.where(F.size("_rings") == 1).select("zone", F.col("_rings")[0].alias("ring"))
    ambiguous = shapes.where(F.size("_rings") > 1).select("zone")

    bounds = G.ring_bounds(F.col("ring"))
    zones = zones.select(
        "zone", "ring",
        G.ring_edges(F.col("ring")).alias("edges"),
        (F.size("ring") - 1).cast("int").alias("n_vertices"),
        bounds["min_x"].alias("min_x"), bounds["max_x"].alias("max_x"),
        bounds["min_y"].alias("min_y"), bounds["max_y"].alias("max_y"),
    )
    rejected = parsed.join(
        ambiguous.withColumn("_ambiguous", F.lit(True)), "zone", "left"
    ).select(
        "wkt", "zone",
        F.coalesce(F.col("reason"), F.when(F.col("_ambiguous"), F.lit("ambiguous_name"))).alias("reason"),
    ).where(F.col("reason").isNotNull())
    return zones, rejected


def zone_summary(zones: DataFrame) -> DataFrame:
    """Public view of the zone table: name, vertex count and bounding box."""
    return zones.select("zone", "n_vertices", "min_x", "max_x", "min_y", "max_y")


def write_rejected_zone_lines(rejected: DataFrame, path: str) -> None:
    """Store rejected zone lines with their reason as JSON lines."""
    rejected.write.mode("overwrite").json(path)
