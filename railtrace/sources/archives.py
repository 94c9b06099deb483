"""Landing timetable files from many ZIP archives.

Archives come as rows with their bytes, spread over tasks. Members are parsed
by header inside tasks; columns are then picked by header name and kept as
text, exactly as a header-only CSV read would.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtrace.operators.timetable import TIMETABLE_COLUMNS
from railtrace.sources import archive_codec

cloudpickle.register_pickle_by_value(archive_codec)

STATION_COLUMNS = ["stop_id", "stop_name", "stop_lat", "stop_lon"]
#: Member file name -> landed table name and the columns it keeps.
TIMETABLE_MEMBERS = {
    "stop_times.txt": ("stop_times", TIMETABLE_COLUMNS),
    "stops.txt": ("stops", STATION_COLUMNS),
}
#: Archives that could not be read completely, with the reason.
FAILURES = "unreadable_archives"


def unpack_timetables(archives: DataFrame, target: str) -> DataFrame:
    """Land each member of :data:`TIMETABLE_MEMBERS` as a Parquet table below ``target``.

    ``archives`` has ``archive_id`` and ``content``. Landed rows carry their
    ``archive_id``; columns a file lacks are null. Returns one row per table,
    :data:`FAILURES` among them: the archives it came from and its rows.
    """
    tasks = archives.sparkSession.sparkContext.defaultParallelism
    rows = (
        archives.select("archive_id", "content")
        .repartition(tasks)  # packed archives are small, so many lie in one file
        .mapInPandas(
            lambda batches: archive_codec.member_rows(batches, tuple(TIMETABLE_MEMBERS)),
            "archive_id long, member string, line long, fields map<string,string>, error string",
        )
        .checkpoint()
    )
    for member, (table, columns) in TIMETABLE_MEMBERS.items():
        fields = [F.try_element_at("fields", F.lit(c)).alias(c) for c in columns]
        rows.where(F.col("member") == member).select("archive_id", *fields).write.mode("overwrite").parquet(f"{target}/{table}")
    rows.where("error IS NOT NULL").select("archive_id", "error").write.mode("overwrite").parquet(f"{target}/{FAILURES}")
    tables = F.create_map(*[F.lit(x) for member, (table, _) in TIMETABLE_MEMBERS.items() for x in (member, table)])
    return rows.groupBy(F.coalesce(F.try_element_at(tables, F.col("member")), F.lit(FAILURES)).alias("table_name")).agg(
        F.count_distinct("archive_id").alias("archives"), F.count(F.lit(1)).alias("rows")
    )
