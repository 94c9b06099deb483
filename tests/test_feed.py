"""Feed decoding, record guarding, flattening and source registration."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railtrace.jobs import feed as jobs
from railtrace.session import prepare
from tests.sqlcheck import duckdb_rows


def test_large_payloads_reach_python_in_small_batches(spark):
    # Made-up payloads of one megabyte each.
    payloads = prepare(spark).range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("payload"))
    sizes = payloads.mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) == 200 and max(r.n for r in sizes) <= 34


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_snapshot_publish_on_tables(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    out = jobs.snapshot_publish(spark, tables_dir).collect()
    total = duckdb_rows(tables_dir, "SELECT count(*) FROM feed_snapshots")[0][0]
    assert 0 < len(out) <= total
    for r in out:
        v = json.loads(r.value)
        assert r.entity_count == len(v["entity"]) > 0
        assert r.vehicle_count == sum(1 for e in v["entity"] if "vehicle" in e)
        assert r.feed_timestamp == v["header"]["timestamp"]


def test_register_sources_is_idempotent(spark, sf001):
    first = {r.table_name: (r.row_count, r.column_count) for r in jobs.register_sources(spark, sf001).collect()}
    again = {r.table_name: (r.row_count, r.column_count) for r in jobs.register_sources(spark, sf001).collect()}
    assert first == again
    assert {k: v[1] for k, v in first.items()} == {"vehicle_positions": 19, "stop_times": 10, "stops": 4}
    for name, (rows, _) in first.items():
        assert rows == duckdb_rows(sf001, f"SELECT count(*) FROM {name}")[0][0]


def test_csv_sources_stay_text(spark, tmp_path):
    from railtrace.sources.catalog import Source, register_sources

    path = tmp_path / "stop_times.txt"
    path.write_text("trip_id,arrival_time,stop_id,stop_sequence\nT1,25:10:00,07012,1\n")
    out = register_sources(spark, [Source("stop_times_csv", str(path), "csv")], "csv_check").collect()
    assert out[0].row_count == 1 and out[0].column_count == 4
    row = spark.table("csv_check.stop_times_csv").first()
    assert (row.arrival_time, row.stop_id) == ("25:10:00", "07012")


def test_text_csv_reader_keeps_text_and_picks_by_name(spark, tmp_path):
    from railtrace.sources.tables import read_text_csv

    # A made-up timetable file with its columns in an unusual order.
    path = tmp_path / "stop_times.txt"
    path.write_text("stop_sequence,stop_id,trip_id,arrival_time\n1,001,T1,5:00:00\n2,07012,T1,25:10:00\n")
    rows = read_text_csv(spark, str(path), ["trip_id", "arrival_time", "stop_id", "stop_sequence"]).collect()
    assert [tuple(r) for r in rows] == [("T1", "5:00:00", "001", "1"), ("T1", "25:10:00", "07012", "2")]


def test_only_whole_json_objects_count(spark):
    """Broken and trailing text is made up for the test."""
    from railtrace.functions.parsing import is_json_object

    cases = {
        b'{"a": 1}': True,
        b' {"a": 1, "a": 2} ': True,
        b'{"a": 1} x': False,
        b'{"a": 1}]': False,
        b'{"a": 1}}': False,
        b'{"a": 1}, {}': False,
        b"[1]": False,
        b'{"a": "\xff"}': False,
        b"": False,
        None: False,
    }
    prepare(spark)
    rows = spark.createDataFrame([(bytearray(k) if k is not None else None,) for k in cases], "value binary")
    got = [r[0] for r in rows.coalesce(1).select(is_json_object(rows.value)).collect()]
    assert got == list(cases.values())


def test_a_record_is_parsed_once_to_judge_it(spark):
    from railtrace.functions.parsing import is_json_object

    # Made-up records; all but the first hold something after the object.
    texts = [' {"a": [1]}\n', '{}],[{}', '{},"x"],[{}', '{}},{"v":{}', '{} {}']
    rows = spark.createDataFrame([(n, bytearray(t.encode())) for n, t in enumerate(texts)], "n int, value binary")
    judged = rows.select("n", is_json_object(rows.value).alias("good"))
    assert [r.n for r in judged.where("good").collect()] == [0]
    assert str(is_json_object(rows.value)).count("parse_json") == 1
