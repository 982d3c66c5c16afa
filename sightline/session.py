"""Session settings the library relies on, and a builder for local use."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that make payload parsing follow JSON semantics: with duplicate keys allowed the last
# occurrence wins, as in PostgreSQL JSONB; otherwise Spark rejects such objects.
JSON_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for a job on a cluster: adaptive execution re-plans joins and partition counts at run
# time and splits skewed join partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that payload parsing needs; safe to call repeatedly."""
    for key, value in JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def configure_for(df: DataFrame) -> DataFrame:
    """Apply `configure` to the session a DataFrame belongs to and return the DataFrame."""
    configure(df.sparkSession)
    return df


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sightline") -> SparkSession:
    """A session for local runs and tests: UTC clock, no web UI, adaptive execution on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "4g")  # in local mode the driver runs all tasks
    )
    for key, value in {**ADAPTIVE_SETTINGS, **JSON_SETTINGS}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It comes from `spark.checkpoint.dir`. Only a local-mode session may fall back to a fresh
    folder of its own, because there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="sightline-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint folder for one job's intermediate tables."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
