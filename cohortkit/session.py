"""Session settings and the shared work folder.

The jobs in this package rely on adaptive query execution: it coalesces small
shuffle partitions, splits skewed join partitions and turns a sort-merge join
into a broadcast join once the small side is measured. `configure` turns those
features on for a session the caller already has; it never lowers a setting
the cluster chose.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here expects. They are Spark's defaults in recent
# versions; stating them keeps behaviour the same on older clusters.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Turn on adaptive execution and pin the session time zone to UTC."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for trying the jobs on one machine.

    The web UI is off, and the checkpoint folder is a fresh temporary folder,
    because a local run has no shared file system to name.
    """
    partitions = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cohortkit")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    work_dir(spark)
    return configure(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the cluster's `spark.checkpoint.dir`, which names storage every
    executor can reach, unless `setCheckpointDir` has named another. A session
    that runs on this machine alone and has neither gets a temporary
    folder; on a cluster that is an error, because executors could not read it.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="cohortkit-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """`df` computed once and saved in the shared work folder, its lineage cut.

    For plans that read one intermediate table several times (a per-key
    lookup reads its table twice, a quantile search reads its values in
    several passes, a model fit in several stages): without it, Spark would
    recompute the table, shuffles included, for every reader. The rows are a
    reliable checkpoint in `spark.checkpoint.dir`, so losing an executor
    later does not lose them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet in the shared work folder and read back.

    Every reader then prunes columns and pushes filters into the files, and a
    lost executor costs a reread instead of a recomputation.
    """
    path = f"{work_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
