"""Stored tables whose readers never see an unfinished write.

The parts of a table lie in folders that are written once and never changed. A
version is a small list of the folders that make up the table. It is written
after all data, and readers take the latest complete list. A write that fails
halfway therefore leaves the table as it was, and parts that a refresh does not
touch keep their files. One job at a time may write a table. Folders of earlier
versions stay for readers that are still at work, and for going back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.functions.storage import list_names, path_exists

PART = "_part"


class VersionedTable:
    """The table at ``path``. A part is named by text; tables written whole have one part."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """The latest complete version, 0 before the first."""
        versions = f"{self.path}/versions"
        complete = [n for n in list_names(self.spark, versions) if path_exists(self.spark, f"{versions}/{n}/_SUCCESS")]
        return max(map(int, complete), default=0)

    def parts(self) -> dict[str, str]:
        """The folder of every part in the latest version."""
        version = self.version()
        if not version:
            return {}
        rows = self.spark.read.parquet(f"{self.path}/versions/{version:09d}").collect()  # one row per part
        return {row["part"]: row["folder"] for row in rows}

    def read(self, schema=None) -> DataFrame:
        """The rows of the latest version; without a ``schema`` it is taken from the files, of which there must be some."""
        folders = sorted(self.parts().values())
        if not folders and schema is not None:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    def write(self, rows: DataFrame, part: Column | None = None, replace: list[str] | None = None) -> None:
        """Store ``rows`` as the new contents of the parts in ``replace``, or of the whole table.

        ``part`` names each row's part. A replaced part without rows is gone
        afterwards.
        """
        folder = f"{self.path}/data/{uuid.uuid4().hex[:12]}"
        if part is None:
            rows.write.parquet(folder)
            parts = {"all": folder}
        else:
            rows.withColumn(PART, part).write.partitionBy(PART).parquet(folder)
            names = [n.partition("=")[2] for n in list_names(self.spark, folder) if n.startswith(f"{PART}=")]
            parts = {name: f"{folder}/{PART}={name}" for name in names}
            if replace is not None:
                parts |= {name: kept for name, kept in self.parts().items() if name not in replace}
        listed = self.spark.createDataFrame(list(parts.items()), "part string, folder string").coalesce(1)
        begun = list_names(self.spark, f"{self.path}/versions")  # unfinished ones too
        listed.write.parquet(f"{self.path}/versions/{max(map(int, begun), default=0) + 1:09d}")

    def name_as(self, name: str) -> None:
        """Make the latest version readable as ``name`` (``database.table``) for every session of the catalog."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
        files = [f"SELECT * FROM parquet.`{folder}`" for folder in sorted(self.parts().values())]
        if files:
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS " + " UNION ALL ".join(files))
