"""Places of stored rows, the same in every run and however Spark splits the files.

A row's place in its Parquet file is part of the file's metadata. Added to the
rows of all files before it, it is the row's place in the whole table. Nothing
is sorted or shuffled but one row per file.

A table written in sorted order is numbered in the same way: Spark deals the
rows to tasks by ranges of all sort keys, sorts within these, and numbers the
files by range. So no task holds more than its share, however common a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(stored: DataFrame, name: str = "position") -> DataFrame:
    """`stored`, read from Parquet files, with each row's place from 1: by file, then as in the file.

    Files go by their path, shorter ones first, as Spark numbers them.
    The table with a row per file is broadcast: it is as long as the list of
    files that the driver holds to plan any scan. An empty table stays empty.
    """
    placed = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    sizes = placed.groupBy(F.col("_file").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(F.length("_of"), "_of").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_of", F.coalesce(before, F.lit(0)).alias("_start"))
    joined = placed.join(F.broadcast(starts), F.col("_file") == F.col("_of"))
    return joined.select(*stored.columns, (F.col("_start") + F.col("_index") + 1).alias(name))
