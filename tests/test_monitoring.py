"""Monitoring views against their SQL statements, plus edge cases on made-up series."""

from __future__ import annotations

import datetime as dt

import pytest

from railtrace.functions.series import with_neighbours
from railtrace.jobs import monitoring as jobs
from railtrace.operators import monitoring
from tests.sqlcheck import assert_same_rows

CASES = [
    (jobs.throughput_rates, monitoring.THROUGHPUT_RATES_SQL),
    (jobs.metric_series, monitoring.METRIC_SERIES_SQL),
    (jobs.metric_hourly_rollup, monitoring.METRIC_HOURLY_ROLLUP_SQL),
    (jobs.scrape_gaps, monitoring.SCRAPE_GAPS_SQL),
    (jobs.sustained_alerts, monitoring.SUSTAINED_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_matches_sql(spark, request, source, job, sql):
    tables_dir = request.getfixturevalue(source)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _series(spark, values, start=dt.datetime(2026, 3, 1, 23, 55), step=15, gaps=()):
    rows, t = [], start
    for i, v in enumerate(values):
        if i in gaps:
            t += dt.timedelta(seconds=step)
        rows.append(("messages_in_per_sec", "b0", t, float(v)))
        t += dt.timedelta(seconds=step)
    return spark.createDataFrame(rows, "metric string, instance string, ts timestamp, value double")


def test_twenty_low_samples_do_not_fire_and_twenty_one_do(spark):
    assert monitoring.sustained_alerts(_series(spark, [500] * 20 + [2000])).count() == 0
    fired = monitoring.sustained_alerts(_series(spark, [500] * 21 + [2000])).collect()
    assert len(fired) == 1
    assert fired[0].fired_at - fired[0].started_at == dt.timedelta(seconds=300)
    assert fired[0].resolved_at - fired[0].last_low_at == dt.timedelta(seconds=15)


def test_missed_scrape_and_nan_end_a_stretch(spark):
    assert monitoring.sustained_alerts(_series(spark, [500] * 30, gaps=(15,))).count() == 0
    assert monitoring.sustained_alerts(_series(spark, [500] * 15 + [float("nan")] + [500] * 15)).count() == 0


def test_neighbours_cross_bucket_edges(spark):
    # The made-up series crosses midnight, so neighbours must cross buckets.
    df = _series(spark, range(50))
    rows = with_neighbours(df, ["instance"], "ts", carry=["value"]).orderBy("ts").collect()
    for a, b in zip(rows, rows[1:]):
        assert b._prev_ts == a.ts and a._next_ts == b.ts and b._prev_value == a.value
    assert rows[0]._prev_ts is None and rows[-1]._next_ts is None
