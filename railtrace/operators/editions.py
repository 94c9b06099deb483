"""What each new edition of a line's timetable changes.

Stops of both editions meet by key and are compared with aggregates. They are
dealt over tasks by edition and trip, so a task never holds a whole line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CLOCKS = ["arrival", "departure"]


def _furthest(clock: str):
    """The largest shift of a clock between the editions at one stop sequence."""
    later = F.max(f"new_{clock}_max") - F.min(f"old_{clock}_min")
    earlier = F.max(f"old_{clock}_max") - F.min(f"new_{clock}_min")
    return F.greatest(later, earlier)


def timetable_changes(editions: DataFrame, typed_times: DataFrame) -> DataFrame:
    """Trips that each edition adds, removes, retimes or reroutes against the one before it.

    ``editions`` has ``archive_id``, ``line`` and ``fetched_at`` of the readable
    archives; ``typed_times`` are their typed stop times with ``archive_id``.
    A retimed trip calls at the same stops; ``max_shift_second`` says how far it
    moved at most.
    """
    order = Window.partitionBy("line").orderBy("fetched_at", "archive_id")
    pairs = editions.select("archive_id", "line", F.lag("archive_id").over(order).alias("previous")).where(
        "previous IS NOT NULL"
    )
    sides = pairs.select("line", F.col("archive_id").alias("edition"), F.col("archive_id"), F.lit(True).alias("new")).unionByName(
        pairs.select("line", F.col("archive_id").alias("edition"), F.col("previous").alias("archive_id"), F.lit(False).alias("new"))
    )
    trip = ["edition", "line", "trip_id"]
    stops = (
        typed_times.select(
            "archive_id",
            "trip_id",
            "stop_sequence",
            "stop_id",
            F.unix_seconds("scheduled_arrival_time").alias("arrival"),
            F.unix_seconds("scheduled_departure_time").alias("departure"),
        )
        .join(F.broadcast(sides), "archive_id")  # two short rows per edition
        .repartition("edition", "trip_id")
        .groupBy(*trip, "stop_sequence", "stop_id", *_CLOCKS)
        .agg(F.bool_or("new").alias("in_new"), F.bool_or(~F.col("new")).alias("in_old"))
    )
    spans = [
        pick(F.when(F.col(f"in_{side}"), F.col(clock))).alias(f"{side}_{clock}_{name}")
        for side in ("new", "old")
        for clock in _CLOCKS
        for name, pick in (("min", F.min), ("max", F.max))
    ]
    places = stops.groupBy(*trip, "stop_sequence", "stop_id").agg(
        F.bool_or("in_new").alias("in_new"),
        F.bool_or("in_old").alias("in_old"),
        F.bool_or(F.col("in_new") != F.col("in_old")).alias("differs"),
        *spans,
    )
    sequences = places.groupBy(*trip, "stop_sequence").agg(
        F.bool_or("in_new").alias("in_new"),
        F.bool_or("in_old").alias("in_old"),
        F.bool_or("differs").alias("differs"),
        F.bool_and(F.col("in_new") == F.col("in_old")).alias("same_places"),
        F.greatest(*[_furthest(clock) for clock in _CLOCKS]).alias("shift"),
    )
    trips = sequences.groupBy(*trip).agg(
        F.bool_or("in_new").alias("in_new"),
        F.bool_or("in_old").alias("in_old"),
        F.bool_or("differs").alias("differs"),
        F.bool_and("same_places").alias("same_places"),
        F.max("shift").alias("shift"),
    )
    change = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(F.col("same_places"), "retimed")
        .otherwise("rerouted")
    )
    return (
        trips.where("differs")
        .withColumn("change", change)
        .select(
            F.col("edition").alias("archive_id"),
            "line",
            "trip_id",
            "change",
            F.when(F.col("change") == "retimed", F.col("shift")).alias("max_shift_second"),
        )
    )
