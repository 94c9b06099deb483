"""Visits, the typed timetable and the ETA table against their SQL statements."""

from __future__ import annotations

import pytest

from railtrace.jobs import visits as jobs
from railtrace.operators import eta, timetable, visits
from railtrace.plans import layers
from railtrace.plans.versions import VersionedTable
from tests.sqlcheck import assert_same_rows

CASES = [
    (jobs.typed_positions, visits.TYPED_POSITIONS_SQL),
    (jobs.stop_visits, visits.STOP_VISITS_SQL),
    (jobs.typed_stop_times, timetable.TYPED_STOP_TIMES_SQL),
    (jobs.timetable_key_check, timetable.TIMETABLE_KEY_CHECK_SQL),
    (jobs.eta_features, eta.ETA_FEATURES_SQL),
    (jobs.eta_features_corrected, eta.ETA_FEATURES_CORRECTED_SQL),
    (jobs.refresh_layers, layers.REFRESH_LAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_matches_sql(spark, request, source, job, sql):
    tables_dir = request.getfixturevalue(source)
    assert assert_same_rows(job(spark, tables_dir), tables_dir, sql) > 0


def test_refresh_twice_gives_identical_layers(spark, sf001):
    from railtrace.plans.layers import LAYER_ORDER, refresh_layers
    from railtrace.session import run_folder

    sources = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("vehicle_positions", "stop_times", "stops")]
    a, b = run_folder(spark, "refresh"), run_folder(spark, "refresh")
    counts_a = {r.table_name: r.row_count for r in refresh_layers(spark, *sources, a).collect()}
    counts_b = {r.table_name: r.row_count for r in refresh_layers(spark, *sources, b).collect()}
    assert counts_a == counts_b and list(counts_a) == LAYER_ORDER
    for name in LAYER_ORDER:
        x, y = (VersionedTable(spark, f"{home}/{name}").read() for home in (a, b))
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_stored_gold_table_is_sorted_by_run(spark, sf001):
    import pyarrow.dataset as ds

    stored = jobs.eta_features(spark, sf001)
    path = stored.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    table = ds.dataset(path, format="parquet").to_table(columns=["start_date", "trip_id", "current_stop_sequence"])
    keys = [
        (d is not None, d or "", t is not None, t or "", s is not None, s if s is not None else 0)
        for d, t, s in zip(*(table.column(c).to_pylist() for c in table.column_names))
    ]
    assert keys == sorted(keys)


def test_refreshed_layers_are_queryable_by_name(spark, sf001):
    from railtrace.sources.tables import table_query

    jobs.refresh_layers(spark, sf001).collect()
    gold = table_query(spark, "gold_eta_features").count()
    assert gold == table_query(spark, "SELECT * FROM gold_eta_features WHERE true").count() > 0


def test_failed_layer_leaves_earlier_layers_readable(spark, sf001):
    from railtrace.plans.layers import refresh_layers
    from railtrace.session import run_folder

    pings = spark.read.parquet(f"{sf001}/vehicle_positions.parquet")
    broken_times = spark.read.parquet(f"{sf001}/stop_times.parquet").drop("arrival_time")
    stops = spark.read.parquet(f"{sf001}/stops.parquet")
    target = run_folder(spark, "refresh-broken")
    with pytest.raises(Exception):
        refresh_layers(spark, pings, broken_times, stops, target)
    for name in ["bronze_vehicle_positions", "bronze_stop_times", "bronze_stops", "silver_vehicle_positions"]:
        assert VersionedTable(spark, f"{target}/{name}").read().count() > 0


def test_recent_service_dates_refresh_matches_a_full_build(spark, sf001):
    from railtrace.plans.layers import refresh_service_dates
    from railtrace.session import run_folder

    pings = spark.read.parquet(f"{sf001}/vehicle_positions.parquet")
    times = spark.read.parquet(f"{sf001}/stop_times.parquet")
    full_path, step_path = run_folder(spark, "gold-full"), run_folder(spark, "gold-steps")
    full = refresh_service_dates(pings, times, full_path, "")
    early = pings.where("start_date < '20260310' OR start_date IS NULL")
    refresh_service_dates(early, times, step_path, "")
    stepped = refresh_service_dates(pings, times, step_path, "20260310")
    assert full.exceptAll(stepped).count() == 0 and stepped.exceptAll(full).count() == 0
    assert stepped.schema["start_date"].dataType.simpleString() == "string"
