"""Timetable archives: what lands, what is reported, and what an edition changes."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railtrace.jobs import archives as jobs
from railtrace.operators.editions import timetable_changes
from railtrace.operators.timetable import typed_stop_times
from railtrace.sources.archives import unpack_timetables
from tests.sqlcheck import as_bag, duckdb_rows


def seconds(clock: str):
    parts = clock.strip().split(":")
    return int(parts[0]) * 3600 + int(parts[1]) * 60 + int(parts[2]) if len(parts) == 3 else None


def readable_editions(tables_dir):
    """Per line, the (archive id, stops by trip) of its readable archives in order."""
    lines = defaultdict(list)
    sql = "SELECT archive_id, line, content FROM timetable_archives ORDER BY fetched_at, archive_id"
    for archive_id, line, content in duckdb_rows(tables_dir, sql):
        try:
            text = zipfile.ZipFile(io.BytesIO(content or b"")).read("stop_times.txt").decode("utf-8-sig")
        except zipfile.BadZipFile:
            continue
        trips = defaultdict(set)
        for r in csv.DictReader(io.StringIO(text, newline="")):
            stop = (int(r["stop_sequence"]), r["stop_id"], seconds(r["arrival_time"]), seconds(r["departure_time"]))
            trips[r["trip_id"]].add(stop)
        lines[line].append((archive_id, trips))
    return lines


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_changes_between_editions(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    expected = []
    for line, editions in readable_editions(tables_dir).items():
        for (_, old), (archive_id, new) in zip(editions, editions[1:]):
            for trip in old.keys() | new.keys():
                a, b = old.get(trip, set()), new.get(trip, set())
                if a == b:
                    continue
                shift = None
                if not a or not b:
                    change = "removed" if a else "added"
                elif {s[:2] for s in a} == {s[:2] for s in b}:
                    change = "retimed"
                    shift = max(abs(x[i] - y[i]) for x in a for y in b if x[0] == y[0] for i in (2, 3))
                else:
                    change = "rerouted"
                expected.append((archive_id, line, trip, change, shift))
    assert as_bag(tuple(r) for r in jobs.timetable_changes(spark, tables_dir).collect()) == as_bag(expected)
    assert source == "odd" or {r[3] for r in expected} == {"added", "removed", "retimed", "rerouted"}


def test_trips_of_one_line_are_compared_in_several_tasks(spark):
    """A made-up line with two editions; every trip leaves a minute later in the second."""
    editions = spark.createDataFrame(
        [(n, "L", dt.datetime(2026, 3, n)) for n in (1, 2)], "archive_id long, line string, fetched_at timestamp"
    )
    at = F.timestamp_seconds(F.lit(3600) + 60 * F.col("archive_id"))
    times = spark.range(400).select(
        (F.col("id") % 2 + 1).alias("archive_id"),
        F.floor(F.col("id") / 2).cast("string").alias("trip_id"),
        F.lit(1).alias("stop_sequence"),
        F.lit("007").alias("stop_id"),
        at.alias("scheduled_arrival_time"),
        at.alias("scheduled_departure_time"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        changes = timetable_changes(editions, times).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(changes) == 200 and {(r.change, r.max_shift_second) for r in changes} == {("retimed", 60)}
    assert len({r.task for r in changes}) > 1


def packed(times: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("stop_times.txt", times)
        z.writestr("stops.txt", '﻿stop_name,stop_id\r\n"North, upper",007\r\n')
    return bytearray(out.getvalue())


def test_damaged_archives_are_reported_and_skipped(spark, tmp_path):
    """The archives are made up for the test; one is cut short and one has a changed byte."""
    head = "stop_id,trip_id,stop_sequence,arrival_time,departure_time\n"
    good, late = packed(head + "007,T,1,5:00:00,5:00:00\n"), packed(head + "007,T,1,05:02:00,5:01:00\n")
    changed = bytearray(good)
    changed[changed.index(b"007,T")] ^= 1
    contents = [(1, good), (2, good[:-30]), (3, changed), (4, None), (5, late)]
    rows = [(n, "L", dt.datetime(2026, 3, n), content) for n, content in contents]
    archives = spark.createDataFrame(rows, "archive_id long, line string, fetched_at timestamp, content binary")
    landed = {r.table_name: (r.archives, r.rows) for r in unpack_timetables(archives, str(tmp_path)).collect()}
    assert landed == {"stop_times": (2, 2), "stops": (2, 2), "unreadable_archives": (3, 3)}
    stops = spark.read.parquet(f"{tmp_path}/stops").where("archive_id = 1").first()
    assert (stops.stop_id, stops.stop_name, stops.stop_lat) == ("007", "North, upper", None)
    times = typed_stop_times(spark.read.parquet(f"{tmp_path}/stop_times"), "archive_id")
    changes = timetable_changes(archives.where(F.col("archive_id").isin(1, 5)), times).collect()
    assert [tuple(r) for r in changes] == [(5, "L", "T", "retimed", 120)]
