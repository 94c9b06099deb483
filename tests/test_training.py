"""Training preparation and the historical-mean model against SQL; model invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railtrace.jobs import training as jobs
from railtrace.plans import models, training
from tests.sqlcheck import assert_same_but_for_rounding, assert_same_rows, duckdb_rows

CASES = [
    (jobs.training_set, training.TRAINING_SET_SQL),
    (jobs.cleaning_audit, training.CLEANING_AUDIT_SQL),
    (jobs.iqr_bounds, training.IQR_BOUNDS_SQL),
    (jobs.trip_dictionary, training.TRIP_DICTIONARY_SQL),
    (jobs.split_temporal, training.SPLIT_TEMPORAL_SQL),
    (jobs.baseline_evaluate, training.BASELINE_EVALUATE_SQL),
    (jobs.predicted_arrival, training.PREDICTED_ARRIVAL_SQL),
    (jobs.score_requests_baseline, training.SCORE_REQUESTS_BASELINE_SQL),
    (jobs.request_quality, training.REQUEST_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_matches_sql(spark, request, source, job, sql):
    tables_dir = request.getfixturevalue(source)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_backtest_learns_from_earlier_dates_only(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    found = jobs.rolling_backtest(spark, tables_dir)
    assert assert_same_but_for_rounding(found, "r2", tables_dir, training.ROLLING_BACKTEST_SQL) > 1


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_approx_bounds_within_rank_error(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    row = jobs.approx_iqr_bounds(spark, tables_dir).first()
    exact = duckdb_rows(
        tables_dir,
        f"WITH {training._PREP_CTE} SELECT count(travel), quantile_cont(travel, [0.24, 0.26, 0.74, 0.76]) FROM cleaned",
    )[0]
    n, (q24, q26, q74, q76) = exact
    assert row.values == n
    assert q24 <= row.q1 <= q26 and q74 <= row.q3 <= q76
    assert row.lower_fence == pytest.approx(row.q1 - 1.5 * (row.q3 - row.q1))
    assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))


def test_metrics_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (160.0, 140.0)], "travel_time_second double, prediction double")
    m = models.regression_metrics(df).first()
    assert (m.mae, round(m.rmse, 6), round(m.r2, 6)) == (15.0, 15.811388, 0.722222)


def test_metrics_constant_labels(spark):
    exact = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "travel_time_second double, prediction double")
    off = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "travel_time_second double, prediction double")
    assert models.regression_metrics(exact).first().r2 == 1.0
    assert models.regression_metrics(off).first().r2 == 0.0


def test_forest_and_linear_beat_the_mean(spark, sf001):
    prep = jobs.prepared_training(spark, sf001)
    train, test = jobs.split_rows(prep)
    mean = train.agg(F.avg("travel_time_second")).first()[0]
    base = models.regression_metrics(test.withColumn("prediction", F.lit(mean))).first().rmse
    lo, hi = train.agg(F.min("travel_time_second"), F.max("travel_time_second")).first()
    for name, est in [("forest", models.random_forest()), ("linear", models.linear_regression())]:
        model = models.fit_pipeline(est, train)
        scored = models.score(model, test)
        m = models.regression_metrics(scored).first()
        assert m.test_rows == test.count()
        assert m.rmse <= base, name
        preds = [r.prediction for r in scored.select("prediction").collect()]
        assert all(p == p and abs(p) != float("inf") for p in preds)
        if name == "forest":
            assert all(lo - 1e-9 <= p <= hi + 1e-9 for p in preds)


def test_grid_order():
    points = models.grid()
    assert [(p.index, p.depth, p.rate) for p in points][:2] == [(0, 3, 0.01), (1, 3, 0.05)]
    assert (points[8].depth, points[8].rate) == (7, 0.1)
    assert points[4].run_name == "Boosted md=5, lr=0.05"


def test_the_deepest_fits_start_first(spark, monkeypatch):
    begun = []

    class Cells:
        def __init__(self, train):
            pass

        def fit(self, estimator):
            begun.append(estimator.getMaxDepth())

        def release(self):
            pass

    monkeypatch.setattr(models, "TrainingCells", Cells)
    monkeypatch.setattr(models, "score", lambda model, test: test)
    rows = spark.createDataFrame([(100.0, 110.0)], "travel_time_second double, prediction double")
    results = models.fit_grid(models.grid(), rows, rows, parallelism=1)
    assert begun == [7, 7, 7, 5, 5, 5, 3, 3, 3]
    assert [point.index for point, _, _ in results] == list(range(9))


def test_mean_model_falls_back_to_the_overall_mean(spark):
    train = spark.createDataFrame(
        [("a", 100.0), ("a", 120.0), ("b", 200.0)], "k string, travel_time_second double"
    )
    test = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    model = models.fit_mean_model(train, keys=["k"])
    got = {r.k: r.prediction for r in model.predict(test).collect()}
    assert got == {"a": 110.0, "c": 140.0, None: 140.0}


def test_best_of_prefers_the_earlier_grid_point_on_ties():
    points = models.grid()
    results = [(points[2], None, {"rmse": 5.0}), (points[1], None, {"rmse": 5.0}), (points[0], None, {"rmse": 6.0})]
    assert models.best_of(results)[0].index == 1


def test_boosted_trees_learn_the_same_from_cells_as_from_rows(spark):
    # Made-up rows: few combinations of features, each with many different travel times.
    rows = spark.range(6000).select(
        (F.col("id") % 5).cast("int").alias("trip_id_encoded"),
        (F.col("id") % 7).cast("int").alias("current_stop_sequence"),
        F.lit(3).alias("day_of_week"),
        F.lit(9).alias("hour_of_day"),
        F.when(F.col("id") % 5 > 0, 60 * (F.col("id") % 5)).alias("scheduled_travel_time_second"),
        F.lit(30).alias("departure_delay_time_second"),
        (100 * (F.col("id") % 5) + 10 * (F.col("id") % 7) + F.col("id") % 11).cast("double").alias("travel_time_second"),
    )
    cells = models.TrainingCells(rows)
    assert cells.cells.count() == 35 and cells.cells.agg(F.sum("weight")).first()[0] == 6000
    found = models.score(cells.fit(models.boosted_trees(trees=5, rate=1.0, depth=6)), rows)
    means = found.groupBy("trip_id_encoded", "current_stop_sequence").agg(
        F.avg("travel_time_second").alias("mean"), F.min("prediction").alias("low"), F.max("prediction").alias("high")
    )
    assert all(r["low"] == pytest.approx(r["mean"]) == r["high"] for r in means.collect())
    cells.release()
