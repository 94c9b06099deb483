"""A hand-worked service day (Tokyo clocks) through visits, ETA features and cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railtrace.operators.eta import eta_features
from railtrace.operators.timetable import typed_stop_times
from railtrace.operators.visits import stop_visits
from railtrace.plans.training import prepare_training

DAY = "20250210"  # a Monday
MIDNIGHT_TOKYO = 1739113200

PING_SCHEMA = (
    "gtfs_realtime_version string, incrementality string, feed_timestamp string, producer_timestamp double, "
    "source_id string, event_type string, entity_id string, trip_id string, start_date string, "
    "schedule_relationship string, latitude double, longitude double, current_stop_sequence string, "
    "current_status string, vehicle_timestamp_str string, vehicle_id string, processing_timestamp timestamp, "
    "route_id string, speed double"
)
TIMES_SCHEMA = (
    "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string, "
    "stop_headsign string, pickup_type string, drop_off_type string, shape_dist_traveled string, timepoint string"
)


def _clock(text: str) -> int:
    h, m, s = (int(x) for x in text.split(":"))
    return h * 3600 + m * 60 + s


# (trip, sequence, scheduled arrival, scheduled departure, ping clocks); made up for the test.
SERVICE = [
    ("A", 1, "10:00:00", "10:00:30", ["10:00:10", "10:00:50"]),
    ("A", 2, "10:02:00", "10:02:30", ["10:02:20", "10:02:20"]),
    ("A", 3, "10:04:00", "10:04:30", []),
    ("A", 4, "10:06:00", "10:06:30", ["10:06:40"]),
    ("B", 1, "06:00:00", "06:00:30", ["06:00:40"]),
    ("B", 2, "06:03:00", "06:03:30", ["06:03:30"]),
    ("C", 1, "23:58:00", "23:58:30", ["23:58:40"]),
    ("C", 2, "24:01:00", "24:01:30", ["24:01:50"]),
    ("D", 1, None, None, ["12:05:00"]),
    ("D", 2, None, None, ["12:04:00"]),
]

# trip, seq -> (travel, compat scheduled travel, compat delay, corrected scheduled travel, corrected delay)
EXPECTED = {
    ("A", 1): (130, 120, -20, 120, 20),
    ("A", 2): (260, 240, 10, 240, -10),
    ("A", 4): (None, None, -10, None, 10),
    ("B", 1): (170, 180, 86390, 180, 10),
    ("B", 2): (None, None, 86400, None, 0),
    ("C", 1): (190, -86220, -10, 180, 10),
    ("C", 2): (None, None, -20, None, 20),
    ("D", 1): (-60, None, None, None, None),
    ("D", 2): (None, None, None, None, None),
}


@pytest.fixture(scope="module")
def frames(spark):
    pings, times = [], []
    for trip, seq, arr, dep, clocks in SERVICE:
        for i, c in enumerate(clocks):
            t = MIDNIGHT_TOKYO + _clock(c)
            pings.append(
                ("2.0", "FULL_DATASET", str(t), t + 5.75, "src", "vehicle_position", f"{trip}{seq}{i}", trip, DAY,
                 "SCHEDULED", 35.0, 139.0, str(seq), "STOPPED_AT", str(t), f"V{trip}", None, None, None)
            )
        if arr is not None:
            times.append((trip, arr, dep, f"0{seq}", str(seq), None, "0", "0", None, "1"))
    return spark.createDataFrame(pings, PING_SCHEMA), spark.createDataFrame(times, TIMES_SCHEMA)


@pytest.mark.parametrize("mode", ["compat", "corrected"])
def test_eta_features(frames, mode):
    pings, times = frames
    rows = eta_features(stop_visits(pings), typed_stop_times(times), mode).collect()
    got = {(r.trip_id, r.current_stop_sequence): r for r in rows}
    assert set(got) == set(EXPECTED)
    for key, (travel, c_sched, c_delay, k_sched, k_delay) in EXPECTED.items():
        r = got[key]
        assert r.travel_time_second == travel, key
        assert r.scheduled_travel_time_second == (c_sched if mode == "compat" else k_sched), key
        assert r.departure_delay_time_second == (c_delay if mode == "compat" else k_delay), key
    assert got[("A", 1)].producer_timestamp.timestamp() == MIDNIGHT_TOKYO + _clock("10:00:50") + 5


def test_cleaning_fences_codes_and_calendar(frames):
    pings, times = frames
    prep = prepare_training(eta_features(stop_visits(pings), typed_stop_times(times), "compat"))
    assert (prep.fences.q1, prep.fences.q3) == (160.0, 207.5)
    assert (prep.fences.lower, prep.fences.upper) == (88.75, 278.75)
    rows = {(r.trip_id, r.current_stop_sequence): r for r in prep.training_set().collect()}
    assert set(rows) == {("A", 1), ("A", 2), ("B", 1), ("C", 1)}
    assert {k[0]: r.trip_id_encoded for k, r in rows.items()} == {"A": 0, "B": 1, "C": 2}
    assert (rows[("A", 1)].day_of_week, rows[("A", 1)].hour_of_day) == (0, 1)
    assert (rows[("B", 1)].day_of_week, rows[("B", 1)].hour_of_day) == (6, 21)
    assert (rows[("C", 1)].day_of_week, rows[("C", 1)].hour_of_day) == (0, 14)


def test_exact_quartiles_and_fences(spark):
    from railtrace.functions.ordering import dense_codes, exact_quantiles

    first = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 7]], "travel_time_second double")
    second = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 8]], "travel_time_second double")
    for df, kept in [(first, 7.0), (second, None)]:
        _, (q1, q3) = exact_quantiles(df, "travel_time_second", [0.25, 0.75])
        assert (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) == (-1.0, 7.0)
        inside = [r[0] for r in df.where(F.col("travel_time_second").between(-1.0, 7.0)).collect()]
        assert (max(inside) == 7.0) if kept else (8.0 not in inside)
    trips = spark.createDataFrame([("T2",), ("T10",), ("T1",), (None,), ("T2",)], "trip_id string")
    assert {r.trip_id: r.code for r in dense_codes(trips, "trip_id", "code").collect()} == {"T1": 0, "T10": 1, "T2": 2}
