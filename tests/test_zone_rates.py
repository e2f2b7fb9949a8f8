"""Zone and rate jobs against their reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from stored import duck, table_root
from zonerate.plans import zone_rates as Z
from zonerate.plans import zone_rates_sql as S

CASES = [
    ("load_zone_polygons", S.LOAD_ZONE_POLYGONS_SQL),
    ("match_points_job", S.MATCH_POINTS_SQL),
    ("rates_with_geometry", S.RATES_WITH_GEOMETRY_SQL),
    ("zone_join_job", S.ZONE_JOIN_SQL),
    ("request_match_rate", S.REQUEST_MATCH_RATE_SQL),
    ("driver_match_rate", S.DRIVER_MATCH_RATE_SQL),
    ("tick_rates", S.TICK_RATES_SQL),
    ("zone_coverage_summary", S.ZONE_COVERAGE_SUMMARY_SQL),
    ("border_points", S.BORDER_POINTS_SQL),
    ("rate_5min", S.RATE_5MIN_SQL),
    ("night_rate_series", S.NIGHT_RATE_SERIES_SQL),
    ("hourly_rate_rollup", S.HOURLY_RATE_ROLLUP_SQL),
    ("top_zones_by_request_rate", S.TOP_ZONES_BY_REQUEST_RATE_SQL),
    ("rate_change_alerts", S.RATE_CHANGE_ALERTS_SQL),
    ("supply_demand_by_zone_5min", S.SUPPLY_DEMAND_BY_ZONE_5MIN_SQL),
    ("distinct_entity_rate", S.DISTINCT_ENTITY_RATE_SQL),
    ("match_distance_by_zone_hour", S.MATCH_DISTANCE_BY_ZONE_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = table_root(folder)
    got = rows_of_spark(getattr(Z, job)(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert_same_rows(got, want, f"{job} on {folder}")


def test_stored_rates_equal_computed(spark, tmp_path):
    root = table_root("sf0.001")
    stored = Z.matchings_to_rates(spark, root, out_path=str(tmp_path / "rates"))
    assert_same_rows(rows_of_spark(stored), rows_of_spark(Z.tick_rates(spark, root)), "stored")
    assert sorted(p.name for p in (tmp_path / "rates").iterdir() if p.is_dir()) == [
        "side=driver", "side=request"]


def test_points_law(spark):
    root = table_root("odd")
    n = spark.read.parquet(f"{root}/matchings.parquet").count()
    pts = Z.match_points_job(spark, root)
    assert pts.count() == 2 * n
    assert pts.where("side = 'request'").count() == n


def test_reliability_agrees_with_tick_rates(spark):
    root = table_root("sf0.001")
    ticks = Z.tick_rates(spark, root).toPandas()
    rel = Z.zone_rate_reliability(spark, root).toPandas().set_index(["side", "zone"]).sort_index()
    g = ticks.groupby(["side", "zone"])
    assert (rel["ticks"] == g.size().sort_index()).all()
    assert (rel["pairs"] == g["n_pairs"].sum().sort_index()).all()
    thin = ticks[ticks.n_pairs < 5].groupby(["side", "zone"]).size().reindex(rel.index).fillna(0)
    assert (rel["thin_ticks"] == thin).all()
