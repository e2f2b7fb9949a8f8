"""The rate store: filled from the pair log, checked against it, and used."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from stored import duck, table_root
from zonerate.plans import backtest, rate_store, rate_store_sql, zone_rates, zone_rates_sql


def test_second_run_adds_no_document(spark, tmp_path):
    root, store = table_root("sf0.001"), str(tmp_path / "store")
    old = spark.read.parquet(f"{root}/rate_docs.parquet")
    rate_store.create_store(old, store)
    first = rate_store.append_rate_documents(spark, root, store)
    new = zone_rates.tick_rates(spark, root)
    assert first.count() == old.count() + new.count()
    assert first.select("doc_id").distinct().count() == first.count()
    assert old.exceptAll(first.select(*old.columns)).isEmpty()
    assert rate_store.append_rate_documents(spark, root, store).count() == first.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_and_zone_pairs_match_sql(spark, folder):
    root = table_root(folder)
    for job, sql in ((rate_store.rate_store_reconciliation, rate_store_sql.RATE_STORE_RECONCILIATION_SQL),
                     (zone_rates.zone_to_zone_matches, zone_rates_sql.ZONE_TO_ZONE_MATCHES_SQL)):
        assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql), job.__name__)


def test_each_status_of_a_zone_tick(spark, tmp_path):
    # Made-up store: tick 1 agrees, 2 differs, 3 has two documents without
    # counts, 4 isn't in the log; the log's tick 5 has no document.
    square = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"
    spark.createDataFrame([(square, "a")], "wkt string, zone string").write.parquet(
        str(tmp_path / "zone_polygons.parquet"))
    pairs = [("m", "r", .5, .5, "d", 9., 9., t == 1, t) for t in (1, 2, 3, 5)]
    spark.createDataFrame(pairs, "matching_id string, request_id string, request_latitude double, "
                          "request_longitude double, driver_id string, driver_latitude double, "
                          "driver_longitude double, is_match boolean, computed_at long").write.parquet(
        str(tmp_path / "matchings.parquet"))
    docs = [(1, 1., 1, 1), (1, 1., 1, 1), (2, .5, None, None), (3, 0., None, None), (3, 1., None, None),
            (4, 0., 0, 1)]
    spark.createDataFrame(docs, "compute_at long, rate double, n_matched long, n_pairs long").withColumns({
        "side": F.lit("request"), "polygon_name": F.lit("a"), "polygon": F.lit("ring")}).write.parquet(
        str(tmp_path / "rate_docs.parquet"))
    got = rate_store.rate_store_reconciliation(spark, str(tmp_path)).collect()
    assert sorted((r.computed_at, r.status, r.log_rate, r.stored_rate) for r in got) == [
        (2, "different", 0., .5), (3, "unclear", 0., None), (4, "surplus", None, 0.), (5, "missing", 0., None)]


def test_a_series_cut_into_runs_is_smoothed_like_a_whole_one(spark):
    docs = spark.range(1, 1001).selectExpr("'request' side", "'a' polygon_name", "id seq",
                                           "(id * 37 % 101) / 101D rate")
    settings = [(9, 0), (7, 3)]
    whole = rows_of_spark(backtest.predictions(docs, settings), 14)
    assert len(whole) == 1000
    assert_same_rows(rows_of_spark(backtest.predictions(docs, settings, run=400), 14), whole)


def test_backtest_equals_plain_python(spark):
    root = table_root("sf0.001")
    series = {}
    for r in spark.read.parquet(f"{root}/rate_docs.parquet").collect():
        series.setdefault((r.side, r.polygon_name), []).append((-r.compute_at, r.doc_id, r.rate))
    errors = {}
    for (side, _), docs in series.items():
        docs.sort()
        for t, _, rate in docs:
            past = [d[2] for d in docs if d[0] > t]
            for tenths in backtest.ALPHA_TENTHS if past else ():
                for p in backtest.PRECISIONS:
                    a = tenths / 10
                    guess = sum(a * (1 - a) ** i * x for i, x in enumerate(past[:p] if p else past))
                    errors.setdefault((side, tenths, p), []).append(guess - rate)
    want = {k: (len(v), sum(map(abs, v)) / len(v), sum(v) / len(v)) for k, v in errors.items()}
    got = {(r.side, r.alpha_tenths, r.p): (r.n_scored, r.mean_abs_error, r.bias)
           for r in backtest.smoothing_backtest(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-12)


def test_an_append_reads_its_own_days_only(spark, tmp_path):
    root, store = table_root("sf0.001"), str(tmp_path / "store")
    docs = spark.read.parquet(f"{root}/rate_docs.parquet").limit(50)
    rate_store.create_store(docs.withColumn("compute_at", F.col("compute_at") - F.expr("int(rand(1) * 40)") * 86_400), store)
    stored = spark.read.parquet(store)
    day = stored.agg(F.max("day")).first()[0]
    others = stored.where(f"day < {day}").select("doc_id")
    # A file of another day that can't be read would stop an append that looks at it.
    for name in others.select(F.input_file_name()).distinct().collect():
        with open(name[0].removeprefix("file://"), "wb") as broken:
            broken.write(b"not Parquet")
    new = docs.limit(5).withColumns({"doc_id": F.concat(F.lit("new"), "doc_id"), "compute_at": F.lit(day * 86_400 + 7)})
    new.write.parquet(str(tmp_path / "new"))
    new = spark.read.parquet(str(tmp_path / "new"))
    for _ in range(2):
        rate_store.append_documents(new, store)
        assert spark.read.schema(stored.schema).parquet(store).where(f"day = {day} and doc_id like 'new%'").count() == 5


def test_days_add_up_to_the_log_and_can_be_repeated(spark, tmp_path):
    root, table = table_root("sf0.001"), str(tmp_path / "table")
    days = rate_store.append_daily_rates(spark, root, table)
    rows = rows_of_spark(days)
    keys = ["side", "zone", "computed_at"]
    total = days.groupBy(*keys).agg(F.sum("n_matched"), F.sum("n_pairs"))
    assert_same_rows(rows_of_spark(total), rows_of_spark(zone_rates.tick_rates(spark, root).select(*keys, "n_matched", "n_pairs")), "days")
    dates = {str(r[0]) for r in spark.read.parquet(f"{root}/matchings.parquet").select(F.to_date("received_at")).distinct().collect()}
    assert {str(r[0]) for r in rows} == dates and len(dates) > 1
    assert_same_rows(rows_of_spark(rate_store.append_daily_rates(spark, root, table)), rows, "again")
