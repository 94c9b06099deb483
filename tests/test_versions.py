"""Versioned tables, the refresh of changed days, and the model in production."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from railtrace.jobs import training as jobs
from railtrace.jobs import visits as visit_jobs
from railtrace.operators.eta import ETA_COLUMNS, ETA_FEATURES_SQL
from railtrace.operators.visits import STOP_VISITS_SQL
from railtrace.plans import layers
from railtrace.plans.versions import VersionedTable
from tests.sqlcheck import assert_same_rows


def _numbers(spark, *parts: tuple[str, int]):
    return spark.createDataFrame(list(parts), "day string, n int")


def test_parts_are_replaced_and_others_keep_their_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read("day string, n int").isEmpty() and table.version() == 0
    table.write(_numbers(spark, ("a", 1), ("b", 2), ("c", 3)), F.col("day"))
    before = table.parts()
    table.write(_numbers(spark, ("b", 20)), F.col("day"), replace=["b", "c"])
    assert {tuple(r) for r in table.read("day string, n int").collect()} == {("a", 1), ("b", 20)}
    assert table.parts()["a"] == before["a"] and table.version() == 2


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    layers.materialize(_numbers(spark, ("a", 1)), path)
    broken = _numbers(spark, ("a", 2)).withColumn("n", F.raise_error(F.lit("no space")).cast("int"))
    with pytest.raises(Exception, match="no space"):
        layers.materialize(broken, path)
    assert VersionedTable(spark, path).read("day string, n int").first().n == 1
    assert layers.materialize(_numbers(spark, ("a", 3)), path).first().n == 3


def test_changed_days(spark, sf001):
    assert assert_same_rows(visit_jobs.refresh_changed_days(spark, sf001), sf001, layers.REFRESH_CHANGED_DAYS_SQL)
    # Other sessions of the catalog see both tables, equal to a full rebuild.
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other.table("rail.stop_visits"), sf001, STOP_VISITS_SQL)
    assert_same_rows(other.table("rail.eta_features").select(*ETA_COLUMNS), sf001, ETA_FEATURES_SQL)


def test_a_refresh_touches_only_changed_days_and_survives_failure(spark, tiny, tmp_path):
    pings, times = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("vehicle_positions", "stop_times"))
    home, day = str(tmp_path), "20260305"
    middle = pings.where(F.col("start_date") == day).agg(F.percentile_approx("processing_timestamp", 0.5)).first()[0]
    is_late = F.coalesce((F.col("start_date") == day) & (F.col("processing_timestamp") > middle), F.lit(False))
    early, late = pings.where(~is_late), pings.where(is_late)
    # The late pings of that one day get the newest ingestion times.
    late = late.withColumn("processing_timestamp", F.lit("2026-04-01").cast("timestamp"))
    layers.refresh_changed_days(early, times, home)
    tables = [VersionedTable(spark, f"{home}/{name}") for name in ("stop_visits", "eta_features")]
    before = [table.parts() for table in tables]
    with pytest.raises(Exception, match="timetable is gone"):
        broken = times.withColumn("trip_id", F.raise_error(F.lit("timetable is gone")).cast("string"))
        layers.refresh_changed_days(early.unionByName(late), broken, home)
    assert tables[1].parts() == before[1] and tables[1].read("start_date string").count() > 0
    days = {r.start_date: r for r in layers.refresh_changed_days(early.unionByName(late), times, home).collect()}
    assert [d for d, r in days.items() if r.rebuilt] == [day] and days[day].new_pings == late.count()
    for table, old in zip(tables, before):
        assert {part for part, folder in table.parts().items() if old.get(part) != folder} == {day}
    versions = [table.version() for table in tables]
    again = layers.refresh_changed_days(early.unionByName(late), times, home)
    assert again.where("rebuilt").isEmpty() and [table.version() for table in tables] == versions


def test_only_a_better_model_is_promoted(spark, tiny, tmp_path):
    tables = shutil.copytree(tiny, tmp_path / "tables").as_posix()  # tables without a history of models
    with pytest.raises(ValueError, match="no model is in production"):
        jobs.score_production(spark, tables)
    # Few trees keep the test short. A model of one day's history can't beat one of eleven.
    worse = {r.role: r for r in jobs.promote_model(spark, tables, "20260313", "20260303", trees=5).collect()}
    assert worse["candidate"].rmse > worse["served"].rmse and worse["served"].in_production
    scores = jobs.score_production(spark, tables).orderBy("request_id").collect()
    assert all(math.isfinite(r.predicted_travel_time) for r in scores if r.valid)
    with pytest.raises(Exception):
        jobs.promote_model(spark, tables, trees=-1)
    assert jobs.score_production(spark, tables).orderBy("request_id").collect() == scores
    better = {r.role: r for r in jobs.promote_model(spark, tables, "20260303", "20260313", trees=5).collect()}
    assert better["candidate"].in_production and not better["served"].in_production
    assert better["candidate"].train_rows > better["served"].train_rows
    # Training is repeatable: this candidate is the model that was served at first.
    assert jobs.score_production(spark, tables).orderBy("request_id").collect() == scores


@pytest.mark.parametrize("job, options", [(jobs.train_linear, {}), (jobs.train_forest, {}), (jobs.train_boosted, {"trees": 5})])
def test_regressors_report_their_error(spark, tiny, job, options):
    row = job(spark, tiny, **options).first()
    train, test = jobs.split_rows(jobs.prepared_training(spark, tiny))
    assert row.test_rows == test.count() > 0
    assert 0 < row.mae <= row.rmse < math.inf and row.r2 <= 1


def test_grid_marks_the_lowest_error(spark, tiny):
    rows = jobs.grid_search(spark, tiny, trees=2).collect()
    assert sorted((r.max_depth, r.learning_rate) for r in rows) == [(d, r) for d in (3, 5, 7) for r in (0.01, 0.05, 0.1)]
    assert [r.grid_index for r in rows if r.is_best] == [min(rows, key=lambda r: (r.rmse, r.grid_index)).grid_index]
