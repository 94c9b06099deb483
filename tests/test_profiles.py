"""Service and quality profiles against their SQL statements."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from railtrace.jobs import profiles as jobs
from railtrace.operators import profiles, quality
from tests.sqlcheck import assert_same_but_for_rounding, assert_same_rows, duckdb_rows

CASES = [
    (jobs.route_hour_delays, profiles.ROUTE_HOUR_DELAYS_SQL),
    (jobs.stop_dwell_profile, profiles.STOP_DWELL_PROFILE_SQL),
    (jobs.segment_travel_profile, profiles.SEGMENT_TRAVEL_PROFILE_SQL),
    (jobs.run_completeness, profiles.RUN_COMPLETENESS_SQL),
    (jobs.vehicle_day_summary, profiles.VEHICLE_DAY_SUMMARY_SQL),
    (jobs.station_headways, profiles.STATION_HEADWAYS_SQL),
    (jobs.late_visit_changes, profiles.LATE_VISIT_CHANGES_SQL),
    (jobs.unscheduled_runs, profiles.UNSCHEDULED_RUNS_SQL),
    (jobs.ping_quality_report, quality.PING_QUALITY_REPORT_SQL),
    (jobs.route_day_punctuality, profiles.ROUTE_DAY_PUNCTUALITY_SQL),
    (jobs.delay_propagation, profiles.DELAY_PROPAGATION_SQL),
    (jobs.segment_travel_anomalies, profiles.SEGMENT_TRAVEL_ANOMALIES_SQL),
    (jobs.feed_silence, profiles.FEED_SILENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_matches_sql(spark, request, source, job, sql):
    tables_dir = request.getfixturevalue(source)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_headway_regularity_matches_sql(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    found = jobs.headway_regularity(spark, tables_dir)
    assert_same_but_for_rounding(found, "headway_cv", tables_dir, profiles.HEADWAY_REGULARITY_SQL)


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_ingest_lag_percentiles_within_rank_error(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    got = {r.start_date: r for r in jobs.ingest_lag_percentiles(spark, tables_dir).collect()}
    lags = duckdb_rows(
        tables_dir,
        """SELECT start_date, epoch_us(processing_timestamp) / 1e6 - CAST(trim(vehicle_timestamp_str) AS BIGINT)
           FROM vehicle_positions
           WHERE start_date IS NOT NULL AND regexp_full_match(trim(vehicle_timestamp_str), '[0-9]+')
             AND TRY_CAST(trim(vehicle_timestamp_str) AS BIGINT) >= 946684800""",
    )
    by_date: dict[str, list[float]] = {}
    for d, lag in lags:
        by_date.setdefault(d, []).append(lag)
    assert set(got) == set(by_date)
    for d, values in by_date.items():
        values.sort()
        n = len(values)
        row = got[d]
        assert row.rows == n
        assert row.max_lag_second == pytest.approx(values[-1], abs=1e-6)
        for p, v in [(0.5, row.p50_lag_second), (0.95, row.p95_lag_second), (0.99, row.p99_lag_second)]:
            lo = values[max(0, int((p - 0.01) * (n - 1)))]
            hi = values[min(n - 1, int(-(-min(1.0, p + 0.01) * (n - 1) // 1)))]
            assert lo - 1e-6 <= v <= hi + 1e-6


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_profile_table_against_column_queries(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    got = {r.column_name: r for r in jobs.profile_table(spark, tables_dir).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{tables_dir}/vehicle_positions.parquet')")
    columns = [r[0] for r in con.execute("DESCRIBE t").fetchall()]
    assert set(got) == set(columns)
    for c in columns:
        rows, nulls, distinct = con.execute(f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM t').fetchone()
        r = got[c]
        assert (r.rows, r.nulls, r.distinct) == (rows, nulls, distinct), c
    lo, hi, mean, sd = con.execute(
        "SELECT min(producer_timestamp), max(producer_timestamp), avg(producer_timestamp), stddev_samp(producer_timestamp) FROM t"
    ).fetchone()
    r = got["producer_timestamp"]
    assert (r.min_num, r.max_num) == (lo, hi)
    assert r.mean == pytest.approx(mean, rel=1e-9) and r.stddev == pytest.approx(sd, rel=1e-6)
    assert got["trip_id"].min_text == con.execute("SELECT min(trip_id) FROM t").fetchone()[0]
    assert got["processing_timestamp"].min_num == con.execute("SELECT min(epoch_us(processing_timestamp)) / 1e6 FROM t").fetchone()[0]


def test_profile_counts_values_of_every_type(spark):
    rows = spark.sql(
        """SELECT * FROM VALUES (true, DATE'2026-03-01', X'FF'), (false, DATE'2026-03-02', X'FE'), (true, NULL, X'FF')
           AS t(flag, day, raw)"""
    )
    assert {r.column_name: r.distinct for r in quality.profile_table(rows).collect()} == {"flag": 2, "day": 2, "raw": 2}


def test_estimated_profile_is_close_to_exact(spark, sf001):
    from railtrace.operators.quality import profile_table

    pings = spark.read.parquet(f"{sf001}/vehicle_positions.parquet")
    exact = {r.column_name: r for r in profile_table(pings).collect()}
    rough = {r.column_name: r for r in profile_table(pings, exact_distinct=False).collect()}
    assert set(exact) == set(rough)
    for name, r in exact.items():
        e = rough[name]
        assert (e.rows, e.nulls, e.min_text, e.max_text) == (r.rows, r.nulls, r.min_text, r.max_text)
        assert abs(e.distinct - r.distinct) <= max(1, 0.05 * r.distinct)


def test_headways_of_a_busy_station_span_hours_and_days_without_a_route(spark):
    times = spark.createDataFrame([("t", 1, "A"), ("t", 2, "B")], "trip_id string, stop_sequence int, stop_id string")
    rows = [("20260301", "t", None, 1, 1_772_323_200 + s) for s in (0, 200, 600, 600, 8000)]
    visits = spark.createDataFrame(
        rows, "start_date string, trip_id string, route_id string, current_stop_sequence int, at long"
    ).withColumn("arrival_time", F.timestamp_seconds("at"))
    day = profiles.station_headways(visits, times).collect()
    assert [tuple(r)[2:] for r in day] == [(5, 4, 2000.0, 0, 7400)]
    hours = {r.local_hour: r for r in profiles.headway_regularity(visits, times).collect()}
    assert (hours[9].headways, hours[9].mean_headway_second, hours[9].towards) == (3, 200.0, "B")
    assert hours[9].headway_cv == pytest.approx((2 / 3) ** 0.5)
    assert (hours[11].headways, hours[11].mean_headway_second, hours[11].headway_cv) == (1, 7400.0, 0.0)
