"""Merging later export lines into stored passenger tables.

One whole row wins per passenger, by an order in which no two sources tie: a
known label first, then the latest load. Taking the greatest row does not
depend on how often or in which order lines are merged, so a run that was
stopped is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_where
from cohortkit.session import work_dir
from cohortkit.sources.manifest import read_manifest_lines, write_manifest_load
from cohortkit.sources.passengers import INPUT_NAMES, LABEL, conform, read_passengers
from cohortkit.sources.versions import replace_table

UPDATES = "manifest_updates"
SOURCE_TYPES = {"file": "string", "line_no": "bigint", "loaded_at": "timestamp"}
MERGED_COLUMNS = ["split", *INPUT_NAMES, *SOURCE_TYPES]


def merge_passengers(passengers: DataFrame, classified: DataFrame) -> DataFrame:
    """The winning row of every PassengerId among `passengers` and parsed export lines.

    split is 'train' if the label is known, else 'test'. file, line_no and
    loaded_at tell the line a row came from; for a stored row they are as
    stored, null if it has none. Rows without a PassengerId are left out.
    """
    stored_source = [(F.col(c) if c in passengers.columns else F.lit(None)).cast(kind).alias(c) for c, kind in SOURCE_TYPES.items()]
    stored = passengers.select(*INPUT_NAMES, *stored_source)
    lines = classified.where(F.col("kind") == "row").select(*INPUT_NAMES, *SOURCE_TYPES)
    rows = stored.unionByName(lines).where(F.col("PassengerId").isNotNull())
    order = F.struct(F.col(LABEL).isNotNull().alias("labelled"), "loaded_at", "file", "line_no", *INPUT_NAMES)
    winners = rows.groupBy("PassengerId").agg(F.max(order).alias("row")).select("row.*")
    return winners.withColumn("split", F.when(F.col("labelled"), "train").otherwise("test")).select(*MERGED_COLUMNS)


def write_passenger_merge(train: DataFrame, test: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge `lines` into both tables under `out_dir`; returns the merged rows as written.

    Writes the tables `lines`, with the lines that cannot be read in `kind=bad`,
    and `passengers`, with the labelled ones in `split=train` and the others in
    `split=test`. Each is replaced whole, so running again after a stop loses
    and repeats nothing.
    """
    classified = write_manifest_load(lines, f"{out_dir}/lines")
    merged = merge_passengers(conform(train).unionByName(conform(test)), classified)
    return replace_table(merged, f"{out_dir}/passengers", partition_by="split")


def passenger_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored passenger tables with the later exports merged in."""
    out_dir = f"{work_dir(spark)}/passenger-merge-{uuid.uuid4().hex}"
    return write_passenger_merge(*read_passengers(spark, data_dir), read_manifest_lines(spark, data_dir, UPDATES), out_dir)


def column_changes(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Per column, how many stored passengers gain, lose, change or keep their value; '' counts as missing."""
    names = [name for name in INPUT_NAMES if name != "PassengerId"]
    after = merged.select(F.col("PassengerId").alias("merged_id"), *(F.col(name).alias(f"new_{name}") for name in names))
    both = stored.join(after, F.col("PassengerId") == F.col("merged_id"))

    def changes(name: str):
        old, new = F.col(name), F.col(f"new_{name}")
        has_old, has_new = (F.coalesce(c.cast("string") != "", F.lit(False)) for c in (old, new))
        filled, cleared, changed = ~has_old & has_new, has_old & ~has_new, has_old & has_new & (old != new)
        counts = {"filled": filled, "cleared": cleared, "changed": changed, "unchanged": ~(filled | cleared | F.coalesce(changed, F.lit(False)))}
        return F.struct(*(count_where(condition).alias(kind) for kind, condition in counts.items())).alias(name)

    totals = both.agg(*map(changes, names))
    rows = F.array(*(F.struct(F.lit(name).alias("column"), *(F.col(f"{name}.{kind}").alias(kind) for kind in ("filled", "cleared", "changed", "unchanged"))) for name in names))
    return totals.select(F.inline(rows))


def passenger_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the later exports would change in the stored passengers, per column."""
    train, test = read_passengers(spark, data_dir)
    stored = conform(train).unionByName(conform(test)).distinct()
    return column_changes(stored, passenger_table_merge(spark, data_dir))
