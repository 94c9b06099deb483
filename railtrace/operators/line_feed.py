"""What one line's polls say beyond positions: alerts, crowding and arrival forecasts.

Polls are decoded once into one row per entity; everything after that is
DataFrame work on the entity's fields.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtrace.functions.parsing import local_hour, seconds_to_timestamp
from railtrace.operators.eta import SERVICE_ZONE_OFFSET_SECONDS
from railtrace.sources import feed_codec

cloudpickle.register_pickle_by_value(feed_codec)

_TEXTS = "struct<translation:array<struct<text:string,language:string>>>"
#: The fields read from an entity. 64-bit numbers arrive as text.
ENTITY_SCHEMA = f"""
    id string,
    trip_update struct<
        trip:struct<trip_id:string,start_date:string,route_id:string>,
        stop_time_update:array<struct<stop_sequence:long,arrival:struct<time:string>>>>,
    vehicle struct<
        trip:struct<route_id:string>, timestamp:string, occupancy_status:string, occupancy_percentage:long,
        multi_carriage_details:array<struct<occupancy_percentage:long>>>,
    alert struct<
        active_period:array<struct<start:string,end:string>>,
        informed_entity:array<struct<route_id:string,stop_id:string>>,
        cause:string, effect:string, header_text:{_TEXTS}>
"""
#: Occupancy levels at which riders have to stand.
CROWDED = ["STANDING_ROOM_ONLY", "CRUSHED_STANDING_ROOM_ONLY", "FULL"]
LEAD_SECONDS = 300


def poll_entities(polls: DataFrame) -> DataFrame:
    """One row per entity of every poll; a poll that fails to decode gives one row with ``error``."""
    decoded = polls.select("poll_id", "fetched_at", "payload").mapInPandas(
        feed_codec.entity_batches,
        "poll_id long, fetched_at timestamp, feed_timestamp string, position int, entity string, error string",
    )
    return decoded.withColumn("entity", F.from_json("entity", ENTITY_SCHEMA))


def _bound(periods: Column, name: str, pick) -> Column:
    """The outermost bound of all periods; null when one of them is open."""
    seconds = F.transform(periods, lambda p: p[name].try_cast("bigint"))
    return F.when(~F.exists(seconds, lambda s: s.isNull()), seconds_to_timestamp(pick(seconds)))


def _ids(entities: Column, name: str) -> Column:
    """Distinct ids in code-point order."""
    ids = F.filter(F.transform(entities, lambda e: e[name]), lambda i: i.isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(ids)), F.array().cast("array<string>"))


def service_alerts(entities: DataFrame) -> DataFrame:
    """One row per alert id: how long it has been shown, and its latest wording and scope."""
    latest = F.struct("fetched_at", "poll_id", -F.col("position"))
    alerts = (
        entities.where("entity.alert IS NOT NULL")
        .groupBy(F.col("entity.id").alias("alert_id"), "poll_id", "fetched_at")
        .agg(F.max_by("entity.alert", -F.col("position")).alias("alert"), F.max(latest).alias("latest"))
        .groupBy("alert_id")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.max_by("alert", "latest").alias("alert"),
        )
    )
    texts = F.col("alert.header_text.translation")
    english = F.filter(texts, lambda t: t["language"] == "en")
    unnamed = F.filter(texts, lambda t: F.coalesce(t["language"], F.lit("")) == "")
    return alerts.select(
        "alert_id",
        "polls",
        "first_seen",
        "last_seen",
        "alert.cause",
        "alert.effect",
        _bound(F.col("alert.active_period"), "start", F.array_min).alias("active_from"),
        _bound(F.col("alert.active_period"), "end", F.array_max).alias("active_to"),
        _ids(F.col("alert.informed_entity"), "route_id").alias("route_ids"),
        _ids(F.col("alert.informed_entity"), "stop_id").alias("stop_ids"),
        F.coalesce(*[F.get(found, F.lit(0))["text"] for found in (english, unnamed, texts)]).alias("header"),
    )


def crowding_profile(entities: DataFrame) -> DataFrame:
    """Occupancy per route and local hour, and how unevenly a train's carriages fill."""
    vehicle = F.col("entity.vehicle")
    shares = F.filter(
        F.transform(vehicle["multi_carriage_details"], lambda c: c["occupancy_percentage"]), lambda share: share >= 0
    )
    reports = entities.where(vehicle.isNotNull()).select(
        vehicle["trip"]["route_id"].alias("route_id"),
        local_hour(seconds_to_timestamp(vehicle["timestamp"].try_cast("bigint")), SERVICE_ZONE_OFFSET_SECONDS).alias(
            "local_hour"
        ),
        vehicle["occupancy_percentage"].alias("percentage"),
        vehicle["occupancy_status"].isin(CROWDED).alias("crowded"),
        F.when(F.size(shares) >= 2, F.array_max(shares) - F.array_min(shares)).alias("spread"),
    )
    return reports.groupBy("route_id", "local_hour").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("percentage").alias("mean_percentage"),
        F.max("percentage").try_cast("int").alias("max_percentage"),
        F.count_if("crowded").alias("crowded_reports"),
        F.avg("spread").alias("mean_carriage_spread"),
    )


def forecast_accuracy(entities: DataFrame, visits: DataFrame) -> DataFrame:
    """Error of forecast arrivals per route and five-minute step of how far ahead they were made."""
    trip = F.col("entity.trip_update.trip")
    forecasts = (
        entities.where("entity.trip_update IS NOT NULL")
        .select(
            trip["start_date"].alias("start_date"),
            trip["trip_id"].alias("trip_id"),
            trip["route_id"].alias("route_id"),
            F.col("feed_timestamp").try_cast("bigint").alias("made"),
            F.explode("entity.trip_update.stop_time_update").alias("stop"),
        )
        .select(
            "start_date",
            "trip_id",
            "route_id",
            "made",
            F.col("stop.stop_sequence").alias("current_stop_sequence"),
            F.col("stop.arrival.time").try_cast("bigint").alias("forecast"),
        )
        .where("forecast IS NOT NULL AND made IS NOT NULL")
    )
    observed = visits.where("arrival_time IS NOT NULL").select(
        "start_date",
        "trip_id",
        F.col("current_stop_sequence").cast("long").alias("current_stop_sequence"),
        F.unix_seconds("arrival_time").alias("observed"),
    )
    lead = F.col("observed") - F.col("made")
    error = F.col("forecast").cast("double") - F.col("observed")
    return (
        forecasts.join(observed, ["start_date", "trip_id", "current_stop_sequence"])
        .where(lead > 0)
        .select("route_id", (F.floor(lead / LEAD_SECONDS) * 5).cast("int").alias("lead_minute"), error.alias("error"))
        .groupBy("route_id", "lead_minute")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.avg("error").alias("mean_error_second"),
            F.avg(F.abs("error")).alias("mae_second"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse_second"),
        )
    )
