"""The parsing rules and shared steps spelled in plain SQL (DuckDB dialect).

Queries that can be stated in SQL carry a ``*_SQL`` constant next to their
Spark code. Tests run that SQL in DuckDB over the same tables and compare
results, so every rule here must say exactly what the Spark expressions in
:mod:`railtrace.functions.parsing` say.
"""

from __future__ import annotations


def whole(expr: str, type_name: str = "INTEGER") -> str:
    """Trimmed optional-minus-and-digits text as a number, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({expr}), '-?[0-9]+') "
        f"THEN TRY_CAST(trim({expr}) AS {type_name}) END)"
    )


def digits(expr: str) -> str:
    """Trimmed digits-only text as BIGINT, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({expr}), '[0-9]+') THEN TRY_CAST(trim({expr}) AS BIGINT) END)"


def clock(expr: str) -> str:
    """Seconds after service midnight of an H:MM:SS or HH:MM:SS clock, else NULL."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]') THEN "
        f"CAST(split_part({t}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({t}, ':', 2) AS BIGINT) * 60 "
        f"+ CAST(split_part({t}, ':', 3) AS BIGINT) END)"
    )


def ts(seconds: str) -> str:
    """Epoch seconds as a naive UTC timestamp."""
    return f"make_timestamp(CAST(({seconds}) AS BIGINT) * 1000000)"


def utc(expr: str) -> str:
    """A stored instant as a naive UTC timestamp."""
    return f"({expr} AT TIME ZONE 'UTC')"


def epoch_seconds(expr: str) -> str:
    """Whole epoch seconds of a naive UTC timestamp."""
    return f"CAST(epoch({expr}) AS BIGINT)"


def service_day(expr: str) -> str:
    """Epoch seconds of a yyyyMMdd service date at 00:00 UTC."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') "
        f"THEN CAST(epoch(try_strptime({expr}, '%Y%m%d')) AS BIGINT) END)"
    )


def pmod(expr: str, modulus: int) -> str:
    return f"(((({expr}) % {modulus}) + {modulus}) % {modulus})"


#: Typed pings: sequence, vehicle seconds and producer seconds.
PINGS_CTE = f"""pings AS (
    SELECT *,
           {whole('current_stop_sequence')} AS seq,
           {whole('vehicle_timestamp_str', 'BIGINT')} AS vt,
           TRY_CAST(trunc(producer_timestamp) AS BIGINT) AS pt
    FROM vehicle_positions
)"""

#: Stop visits in seconds: one row per (start_date, trip_id, seq).
VISITS_CTE = f"""{PINGS_CTE},
visits AS (
    SELECT start_date, trip_id, seq, min(vt) AS arr, max(vt) AS dep, max(pt) AS pt
    FROM pings
    GROUP BY start_date, trip_id, seq
)"""

#: The typed timetable in seconds.
TIMES_CTE = f"""times AS (
    SELECT trip_id, {whole('stop_sequence')} AS seq, {clock('arrival_time')} AS s_arr,
           {clock('departure_time')} AS s_dep, stop_id
    FROM stop_times
)"""


def eta_cte(mode: str) -> str:
    """Visits, timetable and the ETA table in seconds, as CTEs ending in ``eta``."""
    if mode == "compat":
        sa = f"d + {pmod('s_arr', 86400)} - 32400"
        sd = f"d + {pmod('s_dep', 86400)} - 32400"
        delay = f"d + {pmod('s_dep - 32400', 86400)} - dep"
    else:
        sa = "d + s_arr - 32400"
        sd = "d + s_dep - 32400"
        delay = "dep - (d + s_dep - 32400)"
    return f"""{VISITS_CTE},
{TIMES_CTE},
based AS (
    SELECT v.start_date, v.trip_id, v.seq, v.arr, v.dep, v.pt, t.s_arr, t.s_dep, t.stop_id,
           {service_day('v.start_date')} AS d
    FROM visits v LEFT JOIN times t ON v.trip_id = t.trip_id AND v.seq = t.seq
),
sched AS (
    SELECT *, {sa} AS sa, {sd} AS sd, {delay} AS delay FROM based
),
eta AS (
    SELECT *, lead(arr) OVER w AS next_arr, lead(sa) OVER w AS next_sa,
           lead(arr) OVER w - arr AS travel, lead(sa) OVER w - sa AS sched_travel
    FROM sched
    WINDOW w AS (PARTITION BY start_date, trip_id
                 ORDER BY seq ASC NULLS FIRST, s_arr ASC NULLS FIRST, s_dep ASC NULLS FIRST)
)"""


def eta_select(mode: str) -> str:
    """The 13 ETA columns as the stored table has them."""
    return f"""WITH {eta_cte(mode)}
SELECT start_date, trip_id, seq AS current_stop_sequence,
       {ts('arr')} AS arrival_time, {ts('dep')} AS departure_time, {ts('next_arr')} AS next_arrival_time,
       travel AS travel_time_second,
       {ts('sa')} AS scheduled_arrival_time, {ts('sd')} AS scheduled_departure_time,
       {ts('next_sa')} AS next_scheduled_arrival_time, sched_travel AS scheduled_travel_time_second,
       delay AS departure_delay_time_second, {ts('pt')} AS producer_timestamp
FROM eta"""
