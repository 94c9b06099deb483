"""Boosted-tree training, selection, saving and scoring on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from railtrace.jobs import training as jobs
from railtrace.plans import models


@pytest.fixture(scope="module")
def runs(spark, sf001):
    return {r.run_name: r for r in jobs.train_and_select(spark, sf001).collect()}


def _mean_rmse(spark, sf001):
    train, test = jobs.split_rows(jobs.prepared_training(spark, sf001))
    mean = train.agg(F.avg("travel_time_second")).first()[0]
    return models.regression_metrics(test.withColumn("prediction", F.lit(mean))).first().rmse


def test_twelve_runs_and_the_best(spark, sf001, runs):
    assert len(runs) == 12
    grid = sorted((r for r in runs.values() if r.grid_index is not None), key=lambda r: r.grid_index)
    assert [g.grid_index for g in grid] == list(range(9))
    assert grid[0].run_name == "Boosted md=3, lr=0.01" and grid[8].run_name == "Boosted md=7, lr=0.1"
    best = min(grid, key=lambda r: (r.rmse, r.grid_index))
    chosen = runs["Best Model from Search"]
    assert (chosen.params, chosen.rmse, chosen.mae, chosen.r2) == (best.params, best.rmse, best.mae, best.r2)
    assert runs["Baseline Model"].params == {"model_type": "baseline"}
    assert runs["Boosted Model"].params == {"n_estimators": "100", "max_depth": "5", "learning_rate": "0.1"}
    baseline = jobs.baseline_evaluate(spark, sf001).first()
    assert runs["Baseline Model"].rmse == pytest.approx(baseline.rmse)
    assert runs["Boosted Model"].rmse <= _mean_rmse(spark, sf001)


def test_saved_model_scores_requests(spark, sf001, runs):
    scored = jobs.score_requests(spark, sf001).collect()
    requests = spark.read.parquet(f"{sf001}/prediction_requests.parquet")
    assert len(scored) == requests.count()
    for r in scored:
        if r.valid:
            assert r.predicted_travel_time is not None and math.isfinite(r.predicted_travel_time)
        else:
            assert r.predicted_travel_time is None
    invalid = requests.where(
        F.col("trip_id").isNull() | (F.col("current_stop_sequence") < 0) | ~F.col("day_of_week").between(0, 6)
        | ~F.col("hour_of_day").between(0, 23) | F.col("current_stop_sequence").isNull()
        | F.col("day_of_week").isNull() | F.col("hour_of_day").isNull()
    ).count()
    assert sum(not r.valid for r in scored) == invalid


def test_dwell_regressor_rows(spark, sf001):
    rows = {r.run_name: r for r in jobs.train_dwell_regressor(spark, sf001).collect()}
    assert set(rows) == {"Dwell Baseline", "Dwell Model"}
    assert rows["Dwell Baseline"].test_rows == rows["Dwell Model"].test_rows > 0
    assert all(math.isfinite(r.rmse) for r in rows.values())
