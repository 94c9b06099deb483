"""Boosted trees: how many jobs a fit takes, and the same trees from one task as from many."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railtrace.plans import models


@pytest.fixture(scope="module")
def visits(spark):
    # Made-up visits: travel time depends on the trip, the stop and the hour; a few lack their delay.
    n = F.col("id")
    return spark.range(3000).select(
        (n % 40).cast("int").alias("trip_id_encoded"),
        (n % 7).cast("int").alias("current_stop_sequence"),
        (n % 5).cast("int").alias("day_of_week"),
        (n % 24).cast("int").alias("hour_of_day"),
        (60 * (n % 7)).alias("scheduled_travel_time_second"),
        F.when(n % 100 > 0, n % 90).alias("departure_delay_time_second"),
        (50 * (n % 7) + 3 * (n % 40) + F.when(n % 24 > 16, 80).otherwise(0)).cast("double").alias("travel_time_second"),
    )


def test_a_fit_on_few_cells_does_not_run_a_job_per_level(spark, visits):
    cells = models.TrainingCells(visits)
    spark.sparkContext.setJobGroup("boosted-fit", "a boosted fit")
    model = cells.fit(models.boosted_trees(trees=10, depth=3))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosted-fit")
    spark.sparkContext.setJobGroup("other", "other tests")
    cells.release()
    assert 0 < len(jobs) < 10
    mean = visits.agg(F.avg("travel_time_second")).first()[0]
    rough = models.regression_metrics(visits.withColumn("prediction", F.lit(mean))).first().rmse
    assert models.regression_metrics(models.score(model, visits)).first().rmse < rough / 2


def test_cells_in_many_tasks_give_the_same_predictions(visits, monkeypatch):
    found = []
    for cells_per_task in (models.CELLS_PER_TASK, 1000):
        monkeypatch.setattr(models, "CELLS_PER_TASK", cells_per_task)
        cells = models.TrainingCells(visits)
        found.append(cells.cells.rdd.getNumPartitions())
        scored = models.score(cells.fit(models.boosted_trees(trees=4, depth=3)), visits)
        found.append(sorted(row["prediction"] for row in scored.collect()))
        cells.release()
    assert found[0] == 1 < found[2]
    assert found[1] == pytest.approx(found[3])
