"""Per-visit features for travel-time models.

All features are window or join steps over visits, never over raw pings:
windows are partitioned by run (one row per observed stop) or by station
and day, so every window partition stays as small as a timetable.
Station coordinates come from the station table, a dimension that does not
grow with the feed; Spark broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.geo import haversine_m
from railtrace.functions.parsing import local_hour
from railtrace.operators.eta import SERVICE_ZONE_OFFSET_SECONDS
from railtrace.operators.visits import RUN_KEY, VISIT_KEY, dwell_time

#: Labels for the local hour of arrival: (label, first hour, last hour).
TIME_OF_DAY_BANDS = [("morning", 5, 11), ("afternoon", 12, 16), ("evening", 17, 20)]
#: Hours outside every band above.
NIGHT = "night"
#: Order of the one-hot time-of-day vector.
TIME_OF_DAY_ORDER = ["morning", "afternoon", "evening", "night"]


def keyed_visits(visits: DataFrame) -> DataFrame:
    """Visits whose run key and sequence are all present."""
    return visits.where(
        F.col("start_date").isNotNull() & F.col("trip_id").isNotNull() & F.col("current_stop_sequence").isNotNull()
    )


def by_run() -> Window:
    return Window.partitionBy(*RUN_KEY).orderBy("current_stop_sequence")


def arrival_delay(eta_rows: DataFrame) -> DataFrame:
    """Actual minus scheduled arrival, in seconds (late is positive)."""
    return eta_rows.select(
        *VISIT_KEY,
        "scheduled_arrival_time",
        "arrival_time",
        (F.unix_seconds("arrival_time") - F.unix_seconds("scheduled_arrival_time")).alias("arrival_delay_second"),
    )


def previous_dwell(visits: DataFrame) -> DataFrame:
    """Dwell at the run's previous observed stop, else the mean dwell of earlier stops."""
    dwell = dwell_time(keyed_visits(visits))
    w = by_run()
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return dwell.select(
        *VISIT_KEY,
        F.coalesce(F.lag("dwell_second").over(w).cast("double"), F.avg("dwell_second").over(earlier)).alias(
            "previous_dwell_second"
        ),
    )


def visit_stations(typed_times: DataFrame) -> DataFrame:
    """One station per timetable key (trip, sequence); repeated keys collapse."""
    return (
        typed_times.where(F.col("stop_sequence").isNotNull())
        .groupBy("trip_id", F.col("stop_sequence").alias("current_stop_sequence"))
        .agg(F.min("stop_id").alias("stop_id"))
    )


def with_stations(visits: DataFrame, typed_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Keyed visits with their station id and coordinates (null when unknown)."""
    coords = stops.select("stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon"))
    return (
        keyed_visits(visits)
        .join(visit_stations(typed_times), ["trip_id", "current_stop_sequence"], "left")
        .join(coords, "stop_id", "left")
    )


def distance_to_next(
    visits: DataFrame, typed_times: DataFrame, stops: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Great-circle metres from each visit's station to the next observed visit's station.

    Also carries ``arrival_time``, ``next_arrival_time`` and any ``carry``
    columns of the visits, for features built on top.
    """
    w = by_run()
    located = with_stations(visits, typed_times, stops).select(
        *VISIT_KEY,
        "arrival_time",
        *carry,
        "stop_id",
        "lat",
        "lon",
        F.lead("stop_id").over(w).alias("next_stop_id"),
        F.lead("lat").over(w).alias("next_lat"),
        F.lead("lon").over(w).alias("next_lon"),
        F.lead("arrival_time").over(w).alias("next_arrival_time"),
    )
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"))
    return located.select(
        *VISIT_KEY,
        "stop_id",
        "next_stop_id",
        distance.alias("distance_m"),
        "arrival_time",
        "next_arrival_time",
        *carry,
    )


def segment_speed(distances: DataFrame) -> DataFrame:
    """Mean reported ping speed, else distance to the next stop over travel time.

    ``distances`` is :func:`distance_to_next` carrying ``reported_speed``.
    """
    travel = F.unix_seconds("next_arrival_time") - F.unix_seconds("arrival_time")
    derived = F.when(F.col("distance_m").isNotNull() & (travel > 0), F.col("distance_m") / travel)
    return distances.select(
        *VISIT_KEY,
        "distance_m",
        F.coalesce(F.col("reported_speed"), derived).alias("speed_mps"),
        F.when(F.col("reported_speed").isNotNull(), F.lit("reported"))
        .when(derived.isNotNull(), F.lit("derived"))
        .alias("speed_source"),
    )


def reported_speed_agg() -> F.Column:
    """Mean of non-null, non-negative reported speeds (an aggregate over pings)."""
    return F.avg(F.when(F.col("speed") >= 0, F.col("speed"))).alias("reported_speed")


def time_of_day_label(hour: F.Column) -> F.Column:
    label = None
    for name, first, last in TIME_OF_DAY_BANDS:
        cond = hour.between(first, last)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return F.when(hour.isNotNull(), label.otherwise(F.lit(NIGHT)))


def time_of_day(
    visits: DataFrame, offset_seconds: int = SERVICE_ZONE_OFFSET_SECONDS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Local hour of arrival and its morning / afternoon / evening / night label, with the columns in ``carry``."""
    hour = local_hour("arrival_time", offset_seconds)
    return visits.select(*VISIT_KEY, *carry, hour.alias("local_hour"), time_of_day_label(hour).alias("time_of_day"))


def one_hot_features(labelled: DataFrame) -> DataFrame:
    """One-hot arrays of the run's route and the visit's time of day.

    ``labelled`` is the output of :func:`time_of_day` with its run's ``route_id``;
    it is read twice, so pass stored rows. Route categories, in code point order,
    are gathered into a one-row frame (routes are a small, fixed dimension) and
    broadcast to every task.
    """
    categories = labelled.agg(F.sort_array(F.collect_set("route_id")).alias("route_categories"))
    tod = F.array(*[F.lit(x) for x in TIME_OF_DAY_ORDER])
    return labelled.crossJoin(F.broadcast(categories)).select(
        *VISIT_KEY,
        "route_id",
        F.transform("route_categories", lambda c: F.coalesce((c == F.col("route_id")).cast("int"), F.lit(0))).alias(
            "route_onehot"
        ),
        F.transform(tod, lambda c: F.coalesce((c == F.col("time_of_day")).cast("int"), F.lit(0))).alias(
            "time_of_day_onehot"
        ),
    )


def scale_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Z-scores (sample deviation) and min-max scaling, fitted on ``df`` itself.

    ``columns`` maps an input column to the prefix of its two outputs. The
    statistics are one global aggregation (partial per task, one row out),
    broadcast back as a one-row frame.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.avg(c).alias(f"_{c}_mean"),
            F.stddev_samp(c).alias(f"_{c}_sd"),
            F.min(c).alias(f"_{c}_min"),
            F.max(c).alias(f"_{c}_max"),
        ]
    stats = F.broadcast(df.agg(*aggs))
    outputs = []
    for c, prefix in columns.items():
        x, mean, sd = F.col(c), F.col(f"_{c}_mean"), F.col(f"_{c}_sd")
        lo, hi = F.col(f"_{c}_min"), F.col(f"_{c}_max")
        z = F.when(x.isNotNull(), F.when((sd.isNull()) | (sd == 0), F.lit(0.0)).otherwise((x - mean) / sd))
        mm = F.when(x.isNotNull(), F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)))
        outputs += [z.alias(f"{prefix}_z"), mm.alias(f"{prefix}_minmax")]
    return df.crossJoin(stats).select(*[c for c in df.columns if c not in columns], *outputs)


# Equivalent statements of the features above, in DuckDB SQL, for tests.
_KEYED = "start_date IS NOT NULL AND trip_id IS NOT NULL AND seq IS NOT NULL"
_HAVERSINE = (
    "2 * 6371000.0 * asin(sqrt(pow(sin(radians(next_lat - lat) / 2), 2) "
    "+ cos(radians(lat)) * cos(radians(next_lat)) * pow(sin(radians(next_lon - lon) / 2), 2)))"
)
_SPEED_VISITS = f"""{_q.PINGS_CTE},
visits AS (
    SELECT start_date, trip_id, seq, min(vt) AS arr, max(vt) AS dep, max(pt) AS pt,
           avg(CASE WHEN speed >= 0 THEN speed END) AS reported
    FROM pings GROUP BY start_date, trip_id, seq
),
{_q.TIMES_CTE},
stations AS (SELECT trip_id, seq, min(stop_id) AS stop_id FROM times WHERE seq IS NOT NULL GROUP BY trip_id, seq),
located AS (
    SELECT v.*, st.stop_id, s.stop_lat AS lat, s.stop_lon AS lon
    FROM visits v LEFT JOIN stations st ON v.trip_id = st.trip_id AND v.seq = st.seq
    LEFT JOIN stops s ON st.stop_id = s.stop_id
    WHERE v.start_date IS NOT NULL AND v.trip_id IS NOT NULL AND v.seq IS NOT NULL
),
nxt AS (
    SELECT *, lead(stop_id) OVER w AS next_stop_id, lead(lat) OVER w AS next_lat, lead(lon) OVER w AS next_lon,
           lead(arr) OVER w - arr AS travel
    FROM located WINDOW w AS (PARTITION BY start_date, trip_id ORDER BY seq)
),
dist AS (SELECT *, {_HAVERSINE} AS distance_m FROM nxt),
speeds AS (
    SELECT *, coalesce(reported, CASE WHEN distance_m IS NOT NULL AND travel > 0 THEN distance_m / travel END) AS speed_mps,
           CASE WHEN reported IS NOT NULL THEN 'reported'
                WHEN distance_m IS NOT NULL AND travel > 0 THEN 'derived' END AS speed_source
    FROM dist
)"""

ARRIVAL_DELAY_SQL = f"""WITH {_q.eta_cte('corrected')}
SELECT start_date, trip_id, seq AS current_stop_sequence, {_q.ts('sa')} AS scheduled_arrival_time,
       {_q.ts('arr')} AS arrival_time, arr - sa AS arrival_delay_second
FROM eta"""

DWELL_TIME_SQL = f"""WITH {_q.VISITS_CTE}
SELECT start_date, trip_id, seq AS current_stop_sequence, dep - arr AS dwell_second FROM visits"""

PREVIOUS_DWELL_SQL = f"""WITH {_q.VISITS_CTE},
kv AS (SELECT start_date, trip_id, seq, dep - arr AS dwell FROM visits WHERE {_KEYED})
SELECT start_date, trip_id, seq AS current_stop_sequence,
       coalesce(CAST(lag(dwell) OVER (PARTITION BY start_date, trip_id ORDER BY seq) AS DOUBLE),
                avg(dwell) OVER (PARTITION BY start_date, trip_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS previous_dwell_second
FROM kv"""

DISTANCE_TO_NEXT_SQL = f"""WITH {_SPEED_VISITS}
SELECT start_date, trip_id, seq AS current_stop_sequence, stop_id, next_stop_id, distance_m FROM dist"""

SEGMENT_SPEED_SQL = f"""WITH {_SPEED_VISITS}
SELECT start_date, trip_id, seq AS current_stop_sequence, speed_mps, speed_source FROM speeds"""

STANDARDIZE_FEATURES_SQL = f"""WITH {_SPEED_VISITS},
stats AS (
    SELECT avg(distance_m) AS dm, stddev_samp(distance_m) AS dsd, min(distance_m) AS dlo, max(distance_m) AS dhi,
           avg(speed_mps) AS sm, stddev_samp(speed_mps) AS ssd, min(speed_mps) AS slo, max(speed_mps) AS shi
    FROM speeds
)
SELECT start_date, trip_id, seq AS current_stop_sequence,
       CASE WHEN distance_m IS NOT NULL THEN CASE WHEN dsd IS NULL OR dsd = 0 THEN 0.0 ELSE (distance_m - dm) / dsd END END,
       CASE WHEN distance_m IS NOT NULL THEN CASE WHEN dhi = dlo THEN 0.0 ELSE (distance_m - dlo) / (dhi - dlo) END END,
       CASE WHEN speed_mps IS NOT NULL THEN CASE WHEN ssd IS NULL OR ssd = 0 THEN 0.0 ELSE (speed_mps - sm) / ssd END END,
       CASE WHEN speed_mps IS NOT NULL THEN CASE WHEN shi = slo THEN 0.0 ELSE (speed_mps - slo) / (shi - slo) END END
FROM speeds, stats"""

_LOCAL_HOUR = f"CAST({_q.pmod('arr + 32400', 86400)} // 3600 AS INTEGER)"
_TOD = (
    f"CASE WHEN arr IS NULL THEN NULL WHEN {_LOCAL_HOUR} BETWEEN 5 AND 11 THEN 'morning' "
    f"WHEN {_LOCAL_HOUR} BETWEEN 12 AND 16 THEN 'afternoon' WHEN {_LOCAL_HOUR} BETWEEN 17 AND 20 THEN 'evening' "
    "ELSE 'night' END"
)

TIME_OF_DAY_SQL = f"""WITH {_q.VISITS_CTE}
SELECT start_date, trip_id, seq AS current_stop_sequence, {_LOCAL_HOUR} AS local_hour, {_TOD} AS time_of_day
FROM visits"""

ONE_HOT_FEATURES_SQL = f"""WITH {_q.VISITS_CTE},
routes AS (SELECT start_date, trip_id, min(route_id) AS route_id FROM vehicle_positions GROUP BY start_date, trip_id),
rows AS (
    SELECT v.start_date, v.trip_id, v.seq, r.route_id, {_TOD} AS tod
    FROM visits v LEFT JOIN routes r
      ON v.start_date IS NOT DISTINCT FROM r.start_date AND v.trip_id IS NOT DISTINCT FROM r.trip_id
),
cats AS (SELECT list_sort(list_distinct(list(route_id) FILTER (WHERE route_id IS NOT NULL))) AS c FROM rows)
SELECT start_date, trip_id, seq AS current_stop_sequence, route_id,
       list_transform(c, lambda x: CASE WHEN x = route_id THEN 1 ELSE 0 END) AS route_onehot,
       list_transform(['morning', 'afternoon', 'evening', 'night'], lambda x: CASE WHEN x = tod THEN 1 ELSE 0 END)
           AS time_of_day_onehot
FROM rows, cats"""
