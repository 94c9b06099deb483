"""Session settings and shared storage locations.

Jobs never invent a machine-local folder. Anything they write (tables, model
artifacts, stream checkpoints, lineage cuts) goes below the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a laptop or
a test) does :func:`storage_root` pick a folder inside the session's warehouse
and register it as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

#: Settings every entry point applies to the session it is given.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Polls and archives are large; a batch of 10,000 of them would not fit a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
    # An object that repeats a field name is still a JSON object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str = "local[*]", app: str = "railtrace", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A session for local runs and tests; clusters pass their own.

    In local mode the driver JVM is also the only executor, so its heap
    (``driver_memory``) is what cached training rows and concurrent model
    fits share.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC clock above all)."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, tables and checkpoints.

    The configured ``spark.checkpoint.dir`` comes first, so separate
    applications (a training job, then a scoring job) find each other's
    outputs; a checkpoint folder set on the running context comes next.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_railtrace"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return str(root).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared root."""
    return f"{storage_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def home_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The lasting folder of one job over one source folder.

    Running the job again finds its earlier tables, stream checkpoints and
    models there, whatever has been added to the sources since.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{name}-{tag}"


def object_store_settings(endpoint: str, path_style: bool = True) -> dict[str, str]:
    """Settings that let sources and sinks use ``s3a://`` paths on an S3-compatible store.

    Credentials are not set here; the default provider chain picks them up
    from the environment or instance profile. Pass the result to
    ``SparkSession.builder.config(map=...)`` (the S3A connector must be on
    the classpath).
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
