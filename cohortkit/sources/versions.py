"""Stored tables that are replaced whole and never seen half written.

Every write goes to a new folder under `data/`; one row added to `log/` then
makes it the table's current version. A run that stops in between changes
nothing for readers, and running it again gives the same table. Nothing is
overwritten or removed, so running readers keep their version.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import work_dir


def table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the table `name`, made of the tables in `data_dir`, is kept in the shared work folder."""
    return f"{work_dir(spark)}/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def latest_version(spark: SparkSession, table_dir: str) -> Row | None:
    """Log row of the current version, or None if there is none yet."""
    try:
        log = spark.read.parquet(f"{table_dir}/log")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return log.orderBy(F.desc("version"), F.desc("committed_at")).first()


def read_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current version of the table, or None if there is none yet."""
    latest = latest_version(spark, table_dir)
    return None if latest is None else spark.read.parquet(f"{table_dir}/{latest['folder']}")


def replace_table(
    table: DataFrame,
    table_dir: str,
    partition_by: str | None = None,
    describe: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write `table` as the next version and return it as written.

    `table` may read the current version. `describe` gets the old version and
    the new one, and returns one row of further columns for the log.
    """
    spark = table.sparkSession
    latest = latest_version(spark, table_dir)
    folder = f"data/{uuid.uuid4().hex}"
    writer = table.write.partitionBy(partition_by) if partition_by else table.write
    writer.parquet(f"{table_dir}/{folder}")
    written = spark.read.schema(table.schema).parquet(f"{table_dir}/{folder}").select(*table.columns)
    old = None if latest is None else spark.read.parquet(f"{table_dir}/{latest['folder']}")
    notes = describe(old, written) if describe else spark.range(1).drop("id")
    version = F.lit(0 if latest is None else latest["version"] + 1).cast("bigint").alias("version")
    entry = notes.select(version, F.lit(folder).alias("folder"), F.current_timestamp().alias("committed_at"), "*")
    entry.write.mode("append").parquet(f"{table_dir}/log")
    return written
