"""Service profiles over visits and runs: delays, dwell, travel, headways, coverage.

Every profile is a hash aggregation with Spark's partial (map-side)
aggregation, so a hot route or trip is pre-combined in each task before the
shuffle. Exact medians use Spark's ``percentile``, which also merges partial
value counts; per group its state is bounded by the number of distinct whole
seconds, not by rows. Windows are partitioned by run, which a timetable bounds,
or by station and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.parsing import (
    epoch_digits_to_timestamp,
    epoch_text_to_timestamp,
    local_hour,
    utc_instant,
    whole_number,
)
from railtrace.functions.series import with_neighbours
from railtrace.operators.eta import SERVICE_ZONE_OFFSET_SECONDS
from railtrace.operators.features import keyed_visits, visit_stations
from railtrace.operators.visits import RUN_KEY, VISIT_KEY, dwell_time, visit_pings

#: Vehicle clocks before this instant (2000-01-01 00:00 UTC) are treated as unset.
MIN_VALID_EPOCH_SECONDS = 946684800


#: Visit-level aggregate that lets each run's route ride along with its visits.
VISIT_ROUTE = "_visit_route"


def visit_route_agg() -> Column:
    """Smallest route among a visit's pings (an aggregate over pings)."""
    return F.min("route_id").alias(VISIT_ROUTE)


def with_run_route(rows: DataFrame) -> DataFrame:
    """Adds ``route_id``: the smallest visit route of the row's run (null keys form one run).

    Rows are already partitioned by run for the ETA window, so this adds no
    shuffle and no second pass over the pings.
    """
    return rows.withColumn("route_id", F.min(VISIT_ROUTE).over(Window.partitionBy(*RUN_KEY))).drop(VISIT_ROUTE)


def route_hour_delays(eta_corrected: DataFrame) -> DataFrame:
    """Arrival delay per (route, local scheduled hour); rows carry their run's ``route_id``."""
    rows = eta_corrected.where(F.col("arrival_time").isNotNull() & F.col("scheduled_arrival_time").isNotNull())
    joined = rows.select(
        "route_id",
        local_hour(rows["scheduled_arrival_time"], SERVICE_ZONE_OFFSET_SECONDS).alias("local_hour"),
        (F.unix_seconds(rows["arrival_time"]) - F.unix_seconds(rows["scheduled_arrival_time"])).alias("delay"),
    )
    return joined.groupBy("route_id", "local_hour").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("delay").alias("mean_delay_second"),
        F.min("delay").alias("min_delay_second"),
        F.max("delay").alias("max_delay_second"),
    )


def stop_dwell_profile(visits: DataFrame, typed_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Visit count, mean, median and longest dwell per station."""
    dwell = dwell_time(keyed_visits(visits)).join(visit_stations(typed_times), ["trip_id", "current_stop_sequence"])
    per_stop = (
        dwell.where(F.col("stop_id").isNotNull() & F.col("dwell_second").isNotNull())
        .groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.avg("dwell_second").alias("mean_dwell_second"),
            F.percentile("dwell_second", 0.5).alias("median_dwell_second"),
            F.max("dwell_second").alias("max_dwell_second"),
        )
    )
    return per_stop.join(stops.select("stop_id", "stop_name"), "stop_id", "left").select(
        "stop_id", "stop_name", "visits", "mean_dwell_second", "median_dwell_second", "max_dwell_second"
    )


def segment_travel_profile(eta_rows: DataFrame) -> DataFrame:
    """Travel-time profile per (trip, sequence) across service days."""
    rows = eta_rows.where(
        F.col("trip_id").isNotNull()
        & F.col("current_stop_sequence").isNotNull()
        & F.col("travel_time_second").isNotNull()
    )
    return rows.groupBy("trip_id", "current_stop_sequence").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("travel_time_second").alias("mean_travel_second"),
        F.percentile("travel_time_second", 0.5).alias("median_travel_second"),
        F.min("travel_time_second").alias("min_travel_second"),
        F.max("travel_time_second").alias("max_travel_second"),
        F.avg("scheduled_travel_time_second").alias("mean_scheduled_second"),
    )


def run_completeness(visits: DataFrame, typed_times: DataFrame) -> DataFrame:
    """Timetabled stops observed per run, extra stops, and segments that skip a stop."""
    trips = typed_times.select("trip_id").distinct()
    planned = (
        typed_times.where(F.col("stop_sequence").isNotNull())
        .select("trip_id", F.col("stop_sequence").alias("current_stop_sequence"))
        .distinct()
    )
    planned = planned.withColumn(
        "stop_rank", F.row_number().over(Window.partitionBy("trip_id").orderBy("current_stop_sequence"))
    )
    scheduled = planned.groupBy("trip_id").agg(F.count(F.lit(1)).alias("scheduled_stops"))
    runs = (
        visits.where(F.col("start_date").isNotNull() & F.col("trip_id").isNotNull())
        .select(*VISIT_KEY)
        .join(trips, "trip_id", "left_semi")
    )
    matched = runs.join(planned, ["trip_id", "current_stop_sequence"], "left")
    prev_rank = F.lag("stop_rank").over(
        Window.partitionBy(*RUN_KEY).orderBy(F.col("stop_rank").asc_nulls_last())
    )
    flagged = matched.select(
        *RUN_KEY,
        "current_stop_sequence",
        "stop_rank",
        (F.col("stop_rank") - prev_rank > 1).alias("skips"),
    )
    per_run = flagged.groupBy(*RUN_KEY).agg(
        F.count("stop_rank").alias("observed_stops"),
        F.count(F.when(F.col("stop_rank").isNull(), F.col("current_stop_sequence"))).alias("extra_stops"),
        F.count(F.when(F.col("skips"), F.lit(1))).alias("skipped_segments"),
    )
    result = per_run.join(scheduled, "trip_id", "left").select(
        *RUN_KEY,
        F.coalesce(F.col("scheduled_stops"), F.lit(0)).alias("scheduled_stops"),
        "observed_stops",
        "extra_stops",
        "skipped_segments",
    )
    return result.withColumn(
        "observed_share", F.try_divide(F.col("observed_stops").cast("double"), F.col("scheduled_stops"))
    )


def ingest_lag_percentiles(pings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Report-to-ingestion lag per service date: exact count and max, approximate percentiles.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot service
    date costs no more memory than a quiet one; ``accuracy`` of 10000 bounds
    the rank error at 0.01% of rows.
    """
    vt = epoch_digits_to_timestamp("vehicle_timestamp_str")
    lag = (F.unix_micros("processing_timestamp") - F.unix_micros(vt)) / 1e6
    rows = pings.select("start_date", vt.alias("vt"), lag.alias("lag")).where(
        F.col("start_date").isNotNull() & (F.unix_seconds("vt") >= MIN_VALID_EPOCH_SECONDS)
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        rows.groupBy("start_date")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("lag").alias("max_lag_second"))
        .select(
            "start_date",
            "rows",
            F.col("q")[0].alias("p50_lag_second"),
            F.col("q")[1].alias("p95_lag_second"),
            F.col("q")[2].alias("p99_lag_second"),
            "max_lag_second",
        )
    )


def vehicle_day_summary(pings: DataFrame) -> DataFrame:
    """Pings, runs served and first and last report per (service date, vehicle)."""
    vt = epoch_digits_to_timestamp("vehicle_timestamp_str")
    return (
        pings.where(F.col("start_date").isNotNull() & F.col("vehicle_id").isNotNull())
        .select("start_date", "vehicle_id", "trip_id", vt.alias("vt"))
        .groupBy("start_date", "vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_distinct("trip_id").alias("runs"),
            F.min("vt").alias("first_report"),
            F.max("vt").alias("last_report"),
        )
    )


def arrival_gaps(visits: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct arrivals per ``keys``, with their ``visits`` and the ``gap`` in seconds since the arrival before.

    Arrivals are compared hour by hour, so a busy station is spread over tasks.
    Null keys count as values.
    """
    arrivals = visits.groupBy(F.struct(*keys).alias("_series"), "arrival_time").agg(F.count(F.lit(1)).alias("visits"))
    near = with_neighbours(arrivals, ["_series"], "arrival_time", bucket_seconds=3600)
    gap = F.unix_seconds("arrival_time") - F.unix_seconds("_prev_ts")
    return near.select("_series.*", "arrival_time", "visits", gap.alias("gap"))


def station_headways(visits: DataFrame, typed_times: DataFrame) -> DataFrame:
    """Intervals between consecutive arrivals per (station, service day)."""
    located = (
        keyed_visits(visits)
        .where(F.col("arrival_time").isNotNull())
        .join(visit_stations(typed_times), ["trip_id", "current_stop_sequence"])
        .where(F.col("stop_id").isNotNull())
    )
    gaps = arrival_gaps(located, ["stop_id", "start_date"])
    together = F.when(F.col("visits") > 1, F.lit(0))  # trains that arrive in the same second
    per_day = gaps.groupBy("stop_id", "start_date").agg(
        F.sum("visits").alias("visits"),
        F.sum("gap").alias("_span"),
        F.min(F.coalesce(together, "gap")).alias("min_headway_second"),
        F.max(F.coalesce("gap", together)).alias("max_headway_second"),
    )
    headways = F.col("visits") - 1
    return per_day.select(
        "stop_id",
        "start_date",
        "visits",
        headways.alias("headways"),
        F.when(headways > 0, F.coalesce("_span", F.lit(0)) / headways).alias("mean_headway_second"),
        "min_headway_second",
        "max_headway_second",
    )


def headway_regularity(visits: DataFrame, typed_times: DataFrame) -> DataFrame:
    """How evenly trains follow each other per route, station, next station and local hour.

    ``visits`` carry their run's ``route_id``. ``headway_cv`` is the deviation of
    the headways as a share of their mean: 0 for perfectly even service.
    """
    by_sequence = Window.partitionBy("trip_id").orderBy("current_stop_sequence")
    stations = visit_stations(typed_times).withColumn("towards", F.lead("stop_id").over(by_sequence))
    located = (
        keyed_visits(visits)
        .where(F.unix_seconds("arrival_time") >= MIN_VALID_EPOCH_SECONDS)
        .join(stations, ["trip_id", "current_stop_sequence"])
        .where(F.col("stop_id").isNotNull())
    )
    gaps = arrival_gaps(located, ["start_date", "route_id", "stop_id", "towards"])
    gap = F.col("gap").cast("double")
    hours = gaps.groupBy(
        "route_id", "stop_id", "towards", local_hour("arrival_time", SERVICE_ZONE_OFFSET_SECONDS).alias("local_hour")
    ).agg(
        (F.sum("visits") - F.count_if(F.col("gap").isNull())).alias("headways"),
        F.coalesce(F.sum(gap), F.lit(0.0)).alias("_sum"),
        F.coalesce(F.sum(gap * gap), F.lit(0.0)).alias("_squares"),
    )
    n = F.col("headways")
    spread = F.sqrt(F.greatest(n * F.col("_squares") - F.col("_sum") * F.col("_sum"), F.lit(0.0)))
    return hours.where(n > 0).select(
        "route_id",
        "stop_id",
        "towards",
        "local_hour",
        "headways",
        (F.col("_sum") / n).alias("mean_headway_second"),
        F.when(F.col("_sum") > 0, spread / F.col("_sum")).alias("headway_cv"),
    )


def late_visit_changes(pings: DataFrame, as_of) -> DataFrame:
    """Visits that appeared or moved because pings were ingested after ``as_of``.

    ``as_of`` is a datetime (naive values are read as UTC) or text in the
    session's zone.

    Early and final visits come out of one aggregation: the early values are
    the same aggregates restricted to rows ingested by ``as_of``. One scan,
    one shuffle, no self-join.
    """
    early_row = F.col("processing_timestamp") <= utc_instant(as_of)
    rows = visit_pings(pings, "processing_timestamp").withColumn("_early", early_row)
    visits = rows.groupBy(*VISIT_KEY).agg(
        F.min("vehicle_time").alias("arrival_final"),
        F.max("vehicle_time").alias("departure_final"),
        F.min(F.when(F.col("_early"), F.col("vehicle_time"))).alias("arrival_early"),
        F.max(F.when(F.col("_early"), F.col("vehicle_time"))).alias("departure_early"),
        F.max(F.col("_early").cast("int")).alias("_seen_early"),
    )
    change = (
        F.when(F.coalesce(F.col("_seen_early"), F.lit(0)) == 0, F.lit("new"))
        .when(
            ~F.col("arrival_early").eqNullSafe(F.col("arrival_final"))
            | ~F.col("departure_early").eqNullSafe(F.col("departure_final")),
            F.lit("moved"),
        )
    )
    return (
        visits.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            *VISIT_KEY,
            "change",
            F.when(F.col("change") == "new", None).otherwise(F.col("arrival_early")).alias("arrival_early"),
            "arrival_final",
            F.when(F.col("change") == "new", None).otherwise(F.col("departure_early")).alias("departure_early"),
            "departure_final",
        )
    )


def unscheduled_runs(pings: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Runs whose trip has no timetable rows, with size and time span.

    Pings are reduced to runs first (partial aggregation), so the anti-join
    against the timetable's trip ids moves runs, not pings.
    """
    seq = whole_number("current_stop_sequence")
    vt = epoch_text_to_timestamp("vehicle_timestamp_str")
    runs = (
        pings.where(F.col("trip_id").isNotNull())
        .select(*RUN_KEY, seq.alias("seq"), vt.alias("vt"))
        .groupBy(*RUN_KEY)
        .agg(
            F.count(F.lit(1)).alias("pings"),
            (F.count_distinct("seq") + F.max(F.col("seq").isNull().cast("int"))).alias("visits"),
            F.min("vt").alias("first_vehicle_time"),
            F.max("vt").alias("last_vehicle_time"),
        )
    )
    trips = stop_times.select("trip_id").distinct()
    return runs.join(trips, "trip_id", "left_anti").select(
        *RUN_KEY, "pings", "visits", "first_vehicle_time", "last_vehicle_time"
    )


#: A visit within this many seconds of its scheduled arrival is on time.
ON_TIME_SECONDS = 60


def route_day_punctuality(eta_corrected: DataFrame, window_seconds: int = ON_TIME_SECONDS) -> DataFrame:
    """Visits per (route, service day) early, on time (within ``window_seconds``) or late.

    Rows carry their run's ``route_id``.
    """
    rows = eta_corrected.where(F.col("arrival_time").isNotNull() & F.col("scheduled_arrival_time").isNotNull())
    delay = F.unix_seconds(rows["arrival_time"]) - F.unix_seconds(rows["scheduled_arrival_time"])
    joined = rows.select("route_id", "start_date", delay.alias("delay"))
    return (
        joined.groupBy("route_id", "start_date")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.abs("delay") <= window_seconds).alias("on_time"),
            F.count_if(F.col("delay") < -window_seconds).alias("early"),
            F.count_if(F.col("delay") > window_seconds).alias("late"),
        )
        .withColumn("on_time_share", F.col("on_time") / F.col("visits"))
    )


def delay_propagation(eta_corrected: DataFrame) -> DataFrame:
    """Arrival delay at both ends of each observed segment and the delay the segment added.

    Segments join consecutive visits of a run (by sequence, then schedule)
    that both have an arrival and a scheduled arrival; a negative
    ``delay_added_second`` means time was recovered.
    """
    rows = eta_corrected.where(
        F.col("start_date").isNotNull()
        & F.col("trip_id").isNotNull()
        & F.col("current_stop_sequence").isNotNull()
        & F.col("arrival_time").isNotNull()
        & F.col("scheduled_arrival_time").isNotNull()
    ).select(
        *VISIT_KEY,
        "scheduled_arrival_time",
        (F.unix_seconds("arrival_time") - F.unix_seconds("scheduled_arrival_time")).alias("arrival_delay_second"),
    )
    w = Window.partitionBy(*RUN_KEY).orderBy("current_stop_sequence", "scheduled_arrival_time")
    return (
        rows.select(
            *VISIT_KEY,
            F.lead("current_stop_sequence").over(w).alias("next_stop_sequence"),
            "arrival_delay_second",
            F.lead("arrival_delay_second").over(w).alias("next_arrival_delay_second"),
        )
        .where(F.col("next_stop_sequence").isNotNull())
        .withColumn("delay_added_second", F.col("next_arrival_delay_second") - F.col("arrival_delay_second"))
    )

#: Scale from the median absolute deviation to a normal standard deviation.
MAD_TO_SD = 1.4826
#: Robust z-scores beyond this mark a travel time as anomalous.
ANOMALY_Z = 3.5


def segment_travel_anomalies(eta_rows: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """Observed segments whose travel time is far from that segment's usual travel time.

    Per (trip, sequence) across service days: the median travel time and the
    median absolute deviation (MAD); a row is anomalous when its robust
    z-score, |x - median| / (1.4826 * MAD), exceeds ``threshold``. Segments
    whose MAD is 0 flag every value that differs from the median. Two
    grouped exact medians (bounded per group by distinct whole seconds) and
    one join back by segment key.
    """
    rows = eta_rows.where(
        F.col("trip_id").isNotNull()
        & F.col("current_stop_sequence").isNotNull()
        & F.col("travel_time_second").isNotNull()
    ).select(*VISIT_KEY, "travel_time_second")
    seg = ["trip_id", "current_stop_sequence"]
    medians = rows.groupBy(*seg).agg(F.percentile("travel_time_second", 0.5).alias("median_travel_second"))
    with_median = rows.join(medians, seg)
    mads = with_median.groupBy(*seg).agg(
        F.percentile(F.abs(F.col("travel_time_second") - F.col("median_travel_second")), 0.5).alias("mad_second")
    )
    scored = with_median.join(mads, seg).withColumn(
        "robust_z",
        F.when(
            F.col("mad_second") > 0,
            F.abs(F.col("travel_time_second") - F.col("median_travel_second")) / (MAD_TO_SD * F.col("mad_second")),
        ),
    )
    anomalous = F.coalesce(
        F.col("robust_z") > threshold,
        (F.col("mad_second") == 0) & (F.col("travel_time_second") != F.col("median_travel_second")),
    )
    return scored.where(anomalous).select(
        *VISIT_KEY, "travel_time_second", "median_travel_second", "mad_second", "robust_z"
    )

#: A vehicle silent for longer than three one-minute polls has dropped out.
SILENCE_SECONDS = 180


def feed_silence(pings: DataFrame, gap_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Stretches longer than ``gap_seconds`` between consecutive reports of a vehicle on a service day.

    Reports are the distinct vehicle times (trimmed digits) per (service
    date, vehicle); repeated pings count once. A day has a bounded number of
    distinct seconds, however many pings a vehicle sends.
    """
    reports = (
        pings.select("start_date", "vehicle_id", epoch_digits_to_timestamp("vehicle_timestamp_str").alias("report"))
        .where(F.col("start_date").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("report").isNotNull())
        .distinct()
    )
    following = F.lead("report").over(Window.partitionBy("start_date", "vehicle_id").orderBy("report"))
    gap = F.unix_seconds("_next_ts") - F.unix_seconds("report")
    return reports.withColumn("_next_ts", following).where(gap > gap_seconds).select(
        "start_date",
        "vehicle_id",
        F.col("report").alias("silent_from"),
        F.col("_next_ts").alias("silent_until"),
        gap.alias("silence_second"),
    )


# Equivalent statements of the profiles above, in DuckDB SQL, for tests.
_ROUTES = "routes AS (SELECT start_date, trip_id, min(route_id) AS route_id FROM vehicle_positions GROUP BY ALL)"
_STATIONS = "stations AS (SELECT trip_id, seq, min(stop_id) AS stop_id FROM times WHERE seq IS NOT NULL GROUP BY ALL)"
_KEYED_VISITS = (
    "kv AS (SELECT * FROM visits WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND seq IS NOT NULL)"
)

ROUTE_HOUR_DELAYS_SQL = f"""WITH {_q.eta_cte('corrected')}, {_ROUTES}
SELECT r.route_id, CAST({_q.pmod('e.sa + 32400', 86400)} // 3600 AS INTEGER) AS local_hour,
       count(*) AS visits, avg(e.arr - e.sa) AS mean_delay_second,
       min(e.arr - e.sa) AS min_delay_second, max(e.arr - e.sa) AS max_delay_second
FROM eta e LEFT JOIN routes r
  ON e.start_date IS NOT DISTINCT FROM r.start_date AND e.trip_id IS NOT DISTINCT FROM r.trip_id
WHERE e.arr IS NOT NULL AND e.sa IS NOT NULL
GROUP BY 1, 2"""

STOP_DWELL_PROFILE_SQL = f"""WITH {_q.VISITS_CTE}, {_q.TIMES_CTE}, {_STATIONS}, {_KEYED_VISITS},
d AS (
    SELECT st.stop_id, kv.dep - kv.arr AS dwell
    FROM kv JOIN stations st ON kv.trip_id = st.trip_id AND kv.seq = st.seq
    WHERE st.stop_id IS NOT NULL AND kv.dep - kv.arr IS NOT NULL
)
SELECT d.stop_id, s.stop_name, count(*) AS visits, avg(dwell) AS mean_dwell_second,
       quantile_cont(dwell, 0.5) AS median_dwell_second, max(dwell) AS max_dwell_second
FROM d LEFT JOIN stops s ON d.stop_id = s.stop_id
GROUP BY d.stop_id, s.stop_name"""

SEGMENT_TRAVEL_PROFILE_SQL = f"""WITH {_q.eta_cte('compat')}
SELECT trip_id, seq AS current_stop_sequence, count(*) AS runs, avg(travel) AS mean_travel_second,
       quantile_cont(travel, 0.5) AS median_travel_second, min(travel) AS min_travel_second,
       max(travel) AS max_travel_second, avg(sched_travel) AS mean_scheduled_second
FROM eta
WHERE trip_id IS NOT NULL AND seq IS NOT NULL AND travel IS NOT NULL
GROUP BY 1, 2"""

RUN_COMPLETENESS_SQL = f"""WITH {_q.VISITS_CTE}, {_q.TIMES_CTE},
planned AS (SELECT DISTINCT trip_id, seq FROM times WHERE seq IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY seq) AS r FROM planned),
runs AS (
    SELECT v.start_date, v.trip_id, v.seq FROM visits v
    WHERE v.start_date IS NOT NULL AND v.trip_id IS NOT NULL
      AND v.trip_id IN (SELECT trip_id FROM stop_times)
),
m AS (
    SELECT runs.*, ranked.r FROM runs LEFT JOIN ranked ON runs.trip_id = ranked.trip_id AND runs.seq = ranked.seq
),
obs AS (
    SELECT *, r - lag(r) OVER (PARTITION BY start_date, trip_id ORDER BY r ASC NULLS LAST) AS step FROM m
),
per_run AS (
    SELECT start_date, trip_id, count(r) AS observed_stops,
           count(CASE WHEN r IS NULL THEN seq END) AS extra_stops,
           count(CASE WHEN step > 1 THEN 1 END) AS skipped_segments
    FROM obs GROUP BY 1, 2
),
sched AS (SELECT trip_id, count(*) AS n FROM planned GROUP BY 1)
SELECT p.start_date, p.trip_id, coalesce(s.n, 0) AS scheduled_stops, p.observed_stops, p.extra_stops,
       p.skipped_segments, CASE WHEN coalesce(s.n, 0) > 0 THEN p.observed_stops / s.n END AS observed_share
FROM per_run p LEFT JOIN sched s ON p.trip_id = s.trip_id"""

VEHICLE_DAY_SUMMARY_SQL = f"""SELECT start_date, vehicle_id, count(*) AS pings, count(DISTINCT trip_id) AS runs,
       {_q.ts(f"min({_q.digits('vehicle_timestamp_str')})")} AS first_report,
       {_q.ts(f"max({_q.digits('vehicle_timestamp_str')})")} AS last_report
FROM vehicle_positions
WHERE start_date IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY 1, 2"""

STATION_HEADWAYS_SQL = f"""WITH {_q.VISITS_CTE}, {_q.TIMES_CTE}, {_STATIONS}, {_KEYED_VISITS},
located AS (
    SELECT st.stop_id, kv.start_date, kv.arr FROM kv JOIN stations st ON kv.trip_id = st.trip_id AND kv.seq = st.seq
    WHERE kv.arr IS NOT NULL AND st.stop_id IS NOT NULL
),
gaps AS (
    SELECT stop_id, start_date, arr - lag(arr) OVER (PARTITION BY stop_id, start_date ORDER BY arr) AS h FROM located
)
SELECT stop_id, start_date, count(*) AS visits, count(*) - 1 AS headways, avg(h) AS mean_headway_second,
       min(h) AS min_headway_second, max(h) AS max_headway_second
FROM gaps GROUP BY 1, 2"""

HEADWAY_REGULARITY_SQL = f"""WITH {_q.VISITS_CTE}, {_q.TIMES_CTE},
routes AS (SELECT start_date, trip_id, min(route_id) AS route_id FROM vehicle_positions GROUP BY 1, 2),
places AS (SELECT trip_id, seq, min(stop_id) AS stop_id FROM times WHERE seq IS NOT NULL GROUP BY 1, 2),
ahead AS (SELECT *, lead(stop_id) OVER (PARTITION BY trip_id ORDER BY seq) AS towards FROM places),
located AS (
    SELECT v.start_date, r.route_id, a.stop_id, a.towards, v.arr
    FROM visits v JOIN ahead a ON v.trip_id = a.trip_id AND v.seq = a.seq
    JOIN routes r ON v.start_date = r.start_date AND v.trip_id = r.trip_id
    WHERE v.arr >= {MIN_VALID_EPOCH_SECONDS} AND a.stop_id IS NOT NULL
),
gaps AS (
    SELECT *, arr - lag(arr) OVER (PARTITION BY start_date, route_id, stop_id, towards ORDER BY arr) AS h FROM located
)
SELECT route_id, stop_id, towards, CAST({_q.pmod('arr + 32400', 86400)} // 3600 AS INTEGER) AS local_hour,
       count(*) AS headways, avg(h) AS mean_headway_second,
       CASE WHEN avg(h) > 0 THEN stddev_pop(h) / avg(h) END AS headway_cv
FROM gaps WHERE h IS NOT NULL GROUP BY 1, 2, 3, 4"""

LATE_VISIT_CHANGES_SQL = f"""WITH {_q.PINGS_CTE},
early AS (
    SELECT start_date, trip_id, seq, min(vt) AS arr, max(vt) AS dep FROM pings
    WHERE {_q.utc('processing_timestamp')} <= TIMESTAMP '2026-03-15 00:00:00' GROUP BY ALL
),
final AS (SELECT start_date, trip_id, seq, min(vt) AS arr, max(vt) AS dep FROM pings GROUP BY ALL),
j AS (
    SELECT f.start_date, f.trip_id, f.seq, e.seq IS NULL AND e.trip_id IS NULL AND e.start_date IS NULL AS absent,
           e.arr AS ea, f.arr AS fa, e.dep AS ed, f.dep AS fd,
           (SELECT count(*) FROM early x WHERE x.start_date IS NOT DISTINCT FROM f.start_date
              AND x.trip_id IS NOT DISTINCT FROM f.trip_id AND x.seq IS NOT DISTINCT FROM f.seq) AS n_early
    FROM final f LEFT JOIN early e ON f.start_date IS NOT DISTINCT FROM e.start_date
        AND f.trip_id IS NOT DISTINCT FROM e.trip_id AND f.seq IS NOT DISTINCT FROM e.seq
)
SELECT start_date, trip_id, seq AS current_stop_sequence,
       CASE WHEN n_early = 0 THEN 'new' ELSE 'moved' END AS change,
       {_q.ts('ea')} AS arrival_early, {_q.ts('fa')} AS arrival_final,
       {_q.ts('ed')} AS departure_early, {_q.ts('fd')} AS departure_final
FROM j
WHERE n_early = 0 OR ea IS DISTINCT FROM fa OR ed IS DISTINCT FROM fd"""

UNSCHEDULED_RUNS_SQL = f"""WITH {_q.PINGS_CTE}
SELECT start_date, trip_id, count(*) AS pings,
       count(DISTINCT seq) + max(CASE WHEN seq IS NULL THEN 1 ELSE 0 END) AS visits,
       {_q.ts('min(vt)')} AS first_vehicle_time, {_q.ts('max(vt)')} AS last_vehicle_time
FROM pings
WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM stop_times)
GROUP BY 1, 2"""

ROUTE_DAY_PUNCTUALITY_SQL = f"""WITH {_q.eta_cte('corrected')}, {_ROUTES}
SELECT r.route_id, e.start_date, count(*) AS visits,
       count(*) FILTER (WHERE abs(e.arr - e.sa) <= 60) AS on_time,
       count(*) FILTER (WHERE e.arr - e.sa < -60) AS early,
       count(*) FILTER (WHERE e.arr - e.sa > 60) AS late,
       count(*) FILTER (WHERE abs(e.arr - e.sa) <= 60) / count(*) AS on_time_share
FROM eta e LEFT JOIN routes r
  ON e.start_date IS NOT DISTINCT FROM r.start_date AND e.trip_id IS NOT DISTINCT FROM r.trip_id
WHERE e.arr IS NOT NULL AND e.sa IS NOT NULL
GROUP BY 1, 2"""

DELAY_PROPAGATION_SQL = f"""WITH {_q.eta_cte('corrected')},
rows AS (
    SELECT start_date, trip_id, seq, sa, arr - sa AS d FROM eta
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND seq IS NOT NULL AND arr IS NOT NULL AND sa IS NOT NULL
),
nxt AS (
    SELECT *, lead(seq) OVER w AS next_seq, lead(d) OVER w AS next_d
    FROM rows WINDOW w AS (PARTITION BY start_date, trip_id ORDER BY seq, sa)
)
SELECT start_date, trip_id, seq AS current_stop_sequence, next_seq AS next_stop_sequence, d AS arrival_delay_second,
       next_d AS next_arrival_delay_second, next_d - d AS delay_added_second
FROM nxt WHERE next_seq IS NOT NULL"""

SEGMENT_TRAVEL_ANOMALIES_SQL = f"""WITH {_q.eta_cte('compat')},
rows AS (SELECT start_date, trip_id, seq, travel FROM eta WHERE trip_id IS NOT NULL AND seq IS NOT NULL AND travel IS NOT NULL),
med AS (SELECT trip_id, seq, quantile_cont(travel, 0.5) AS m FROM rows GROUP BY 1, 2),
wm AS (SELECT rows.*, med.m FROM rows JOIN med USING (trip_id, seq)),
mad AS (SELECT trip_id, seq, quantile_cont(abs(travel - m), 0.5) AS mad FROM wm GROUP BY 1, 2),
sc AS (
    SELECT wm.*, mad.mad, CASE WHEN mad.mad > 0 THEN abs(travel - m) / (1.4826 * mad.mad) END AS z
    FROM wm JOIN mad USING (trip_id, seq)
)
SELECT start_date, trip_id, seq AS current_stop_sequence, travel AS travel_time_second, m AS median_travel_second,
       mad AS mad_second, z AS robust_z
FROM sc WHERE coalesce(z > 3.5, mad = 0 AND travel <> m)"""

FEED_SILENCE_SQL = f"""WITH r AS (
    SELECT DISTINCT start_date, vehicle_id, {_q.digits('vehicle_timestamp_str')} AS t FROM vehicle_positions
),
k AS (SELECT * FROM r WHERE start_date IS NOT NULL AND vehicle_id IS NOT NULL AND t IS NOT NULL),
n AS (SELECT *, lead(t) OVER (PARTITION BY start_date, vehicle_id ORDER BY t) AS nt FROM k)
SELECT start_date, vehicle_id, {_q.ts('t')} AS silent_from, {_q.ts('nt')} AS silent_until, nt - t AS silence_second
FROM n WHERE nt - t > 180"""
