"""Stored layers: raw copies, stop visits, typed timetable and ETA features.

Layers are written in order (raw, then silver, then gold) and every later layer
is computed from the stored earlier one, which cuts its lineage. Each write makes
a new version of its table (:mod:`railtrace.plans.versions`), so whatever fails,
all tables stay complete and readable.

A run never crosses its service date. New pings therefore change only the dates
they belong to, and :func:`refresh_changed_days` rebuilds only those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.parsing import utc_instant
from railtrace.operators.eta import eta_features, run_order_columns, sort_by_run
from railtrace.operators.timetable import typed_stop_times
from railtrace.operators.visits import stop_visits
from railtrace.plans.versions import VersionedTable
from railtrace.streaming.sinks import day_part

LAYER_ORDER = [
    "bronze_vehicle_positions",
    "bronze_stop_times",
    "bronze_stops",
    "silver_vehicle_positions",
    "silver_stop_times",
    "gold_eta_features",
]


def materialize(df: DataFrame, path: str, sort_runs: str | None = None) -> DataFrame:
    """Make ``df`` the contents of the versioned table at ``path`` and return the stored table.

    ``sort_runs="global"`` stores rows in one total order by date, trip and
    sequence (a range-partitioned sort); ``"local"`` only sorts each file,
    which clusters runs for compression and min/max statistics without a
    shuffle.
    """
    if sort_runs == "global":
        out = sort_by_run(df)
    elif sort_runs == "local":
        out = df.sortWithinPartitions(*run_order_columns())
    else:
        out = df
    table = VersionedTable(df.sparkSession, path)
    table.write(out)
    return table.read(df.schema)


def refresh_layers(
    spark: SparkSession,
    pings: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    target: str,
    mode: str = "compat",
    views: bool = True,
) -> DataFrame:
    """Rebuild the six layers below ``target``; returns (table_name, row_count).

    With ``views`` each stored layer is also named as a temporary view (for
    example ``gold_eta_features``), so ad hoc SQL can query it.
    """
    target = target.rstrip("/")
    stored: dict[str, DataFrame] = {}
    stored["bronze_vehicle_positions"] = materialize(pings, f"{target}/bronze_vehicle_positions")
    stored["bronze_stop_times"] = materialize(stop_times, f"{target}/bronze_stop_times")
    stored["bronze_stops"] = materialize(stops, f"{target}/bronze_stops")
    stored["silver_vehicle_positions"] = materialize(
        stop_visits(stored["bronze_vehicle_positions"]), f"{target}/silver_vehicle_positions", sort_runs="local"
    )
    stored["silver_stop_times"] = materialize(
        typed_stop_times(stored["bronze_stop_times"]), f"{target}/silver_stop_times"
    )
    stored["gold_eta_features"] = materialize(
        eta_features(stored["silver_vehicle_positions"], stored["silver_stop_times"], mode),
        f"{target}/gold_eta_features",
        sort_runs="global",
    )
    if views:
        for name, table in stored.items():
            table.createOrReplaceTempView(name)
    counts = None
    for name in LAYER_ORDER:
        part = stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _write_days(pings: DataFrame, stop_times: DataFrame, home: str, days: list[str] | None) -> None:
    """Build the visit and ETA rows of ``days``, or of all days if None."""
    part = day_part(F.col("start_date"))

    def store(rows: DataFrame, name: str) -> DataFrame:
        """Each day in a few files, with runs together."""
        table = VersionedTable(rows.sparkSession, f"{home}/{name}")
        dealt = rows.repartition(part, F.xxhash64("trip_id") % 8).sortWithinPartitions(*run_order_columns())
        table.write(dealt, part, days)
        return table.read(rows.schema)

    def chosen(rows: DataFrame) -> DataFrame:
        return rows if days is None else rows.where(part.isin(days))

    visits = store(stop_visits(chosen(pings)), "stop_visits")
    store(eta_features(chosen(visits), typed_stop_times(stop_times), "compat"), "eta_features")


def refresh_changed_days(pings: DataFrame, stop_times: DataFrame, home: str, until: dt.datetime | None = None) -> DataFrame:
    """Bring the visit and ETA tables below ``home`` up to date with ``pings``; one row per service date.

    Only the dates of pings ingested since the last refresh are rebuilt, from all
    of their pings; ``until`` leaves out pings ingested later than that. Without
    new pings nothing is written. Dates that are not ``yyyyMMdd``, null
    included, are rebuilt together. A refresh that fails is simply run again.
    """
    spark = pings.sparkSession
    if until is not None:
        pings = pings.where(F.col("processing_timestamp") <= utc_instant(until))
    progress = VersionedTable(spark, f"{home}/progress")
    before = progress.read("through_us long").first()
    ingested = F.unix_micros("processing_timestamp")
    is_new = F.lit(True) if before is None else ingested > before["through_us"]
    part = day_part(F.col("start_date")).alias("part")
    arrived = pings.where(is_new).groupBy(part).agg(F.max(ingested).alias("latest")).collect()  # one row per day
    if arrived:
        _write_days(pings, stop_times, home, None if before is None else [row["part"] for row in arrived])
        progress.write(spark.createDataFrame([(max(row["latest"] for row in arrived),)], "through_us long").coalesce(1))
    visits, eta = (VersionedTable(spark, f"{home}/{name}").read("start_date string") for name in ("stop_visits", "eta_features"))
    counts = [
        pings.select("start_date", is_new.cast("long").alias("new_pings")),
        visits.select("start_date", F.lit(1).alias("visits")),
        eta.select("start_date", F.lit(1).alias("feature_rows")),
    ]
    rows = counts[0].unionByName(counts[1], True).unionByName(counts[2], True)
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("new_pings", "visits", "feature_rows")]
    return rows.groupBy("start_date").agg(*totals).select(
        "start_date", "new_pings", (F.col("new_pings") > 0).alias("rebuilt"), "visits", "feature_rows"
    )


def name_tables(spark: SparkSession, home: str, database: str = "rail") -> None:
    """Let every session query the two refreshed tables by name."""
    for name in ("stop_visits", "eta_features"):
        VersionedTable(spark, f"{home}/{name}").name_as(f"{database}.{name}")


def refresh_service_dates(
    pings: DataFrame,
    stop_times: DataFrame,
    target: str,
    since: str,
    mode: str = "compat",
) -> DataFrame:
    """Rebuild the ETA table only for service dates on or after ``since`` (``yyyyMMdd``).

    A run never crosses its service date, so visits, the next-visit window
    and travel times of one date depend only on that date's pings. The
    table at ``target`` is partitioned by ``start_date``; only the rebuilt
    dates' partitions are replaced (dynamic partition overwrite), and the
    date predicate reaches the ping scan, so a daily refresh reads a day,
    not the history. Rows with a null service date are rebuilt only by a
    full refresh (``since=""``).
    """
    recent = pings.where(F.col("start_date") >= F.lit(since)) if since else pings
    gold = eta_features(stop_visits(recent), typed_stop_times(stop_times), mode)
    # The run window already partitions rows by (date, trip): each task writes
    # its share of each date, so a busy date is spread over many tasks.
    (
        gold.sortWithinPartitions(*run_order_columns())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("start_date")
        .parquet(target)
    )
    return gold.sparkSession.read.schema(gold.schema).parquet(target).select(*gold.columns)

# Equivalent statement of the layer row counts, in DuckDB SQL, for tests.
REFRESH_LAYERS_SQL = f"""WITH {_q.eta_cte('compat')}
SELECT 'bronze_vehicle_positions' AS table_name, (SELECT count(*) FROM vehicle_positions) AS row_count
UNION ALL SELECT 'bronze_stop_times', (SELECT count(*) FROM stop_times)
UNION ALL SELECT 'bronze_stops', (SELECT count(*) FROM stops)
UNION ALL SELECT 'silver_vehicle_positions', (SELECT count(*) FROM visits)
UNION ALL SELECT 'silver_stop_times', (SELECT count(*) FROM times)
UNION ALL SELECT 'gold_eta_features', (SELECT count(*) FROM eta)"""

# The refreshed dates after pings ingested since 2026-03-15 00:00 UTC, in DuckDB SQL, for tests.
REFRESH_CHANGED_DAYS_SQL = f"""WITH {_q.eta_cte('compat')},
counted AS (
    SELECT start_date, count(*) FILTER (WHERE {_q.utc('processing_timestamp')} > TIMESTAMP '2026-03-15') AS new_pings
    FROM vehicle_positions GROUP BY 1
)
SELECT start_date, new_pings, new_pings > 0 AS rebuilt,
       (SELECT count(*) FROM visits v WHERE v.start_date IS NOT DISTINCT FROM c.start_date) AS visits,
       (SELECT count(*) FROM eta e WHERE e.start_date IS NOT DISTINCT FROM c.start_date) AS feature_rows
FROM counted c"""
