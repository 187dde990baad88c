"""Large CSV files read by many tasks, also where quoted text holds line breaks.

Whether a line starts a record depends on all quotes before it: after an odd
number of them it lies within quoted text. So the lines with an odd number are
counted for each split of a file first. Running totals over the splits then
tell every task where it stands, and it counts on from there. Only the lines of
records with line breaks are shuffled, to be put together again.

Quotes must be used as in RFC 4180: around a whole field, and doubled within it.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACED_SCHEMA = "file string, split_start bigint, place bigint, line string, odd_before bigint, odd boolean, first boolean"


def _count_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in the order of their files, with the number of odd lines before each in its whole file."""
    last, base, seen = -1, 0, 0
    for batch in batches:
        odd = pc.bit_wise_and(pc.count_substring(batch.column("line"), '"'), 1).to_numpy(zero_copy_only=False).astype(np.int64)
        split = batch.column("split").to_numpy()
        starts = np.flatnonzero(np.diff(split, prepend=last))
        before = seen + np.cumsum(odd) - odd
        # What the count so far lacks to that of the file, from the start of each split on.
        lacks = np.concatenate([[base], batch.column("split_odd_before").to_numpy()[starts] - before[starts]])
        total = before + lacks[np.searchsorted(starts, np.arange(len(split)), side="right")]
        first = np.zeros(len(split), bool)
        first[starts] = batch.column("split_start").to_numpy()[starts] == 0
        if len(split):
            last, base, seen = split[-1], lacks[-1], before[-1] + odd[-1]
        columns = [*(batch.column(name) for name in ("file", "split_start", "place", "line")), pa.array(total), pa.array(odd == 1), pa.array(first)]
        yield pa.RecordBatch.from_arrays(columns, ["file", "split_start", "place", "line", "odd_before", "odd", "first"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """file, record and first for every record of the CSV files at `path`; first marks the head of a file.

    Blank lines between records are left out, those within quoted text stay. The table with a row per split is broadcast: the driver holds
    the splits to plan the scan.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    before = F.sum("odd").over(Window.partitionBy("file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1))
    splits = lines.groupBy("file", "split_start").agg(F.sum(odd).alias("odd")).select(
        "file", "split_start", F.coalesce(before, F.lit(0)).alias("split_odd_before"), F.monotonically_increasing_id().alias("split")
    )
    placed = lines.join(F.broadcast(splits), ["file", "split_start"]).mapInArrow(_count_on, PLACED_SCHEMA)
    whole = (F.col("odd_before") % 2 == 0) & ~F.col("odd")
    alone = placed.where(whole).select("file", F.col("line").alias("record"), "first")
    # The first and all further lines of a record have the same number of whole pairs of odd lines before them.
    pieces = placed.where(~whole).groupBy("file", F.floor(F.col("odd_before") / 2).alias("pair")).agg(
        F.sort_array(F.collect_list(F.struct("split_start", "place", "line"))).alias("pieces"), F.max("first").alias("first")
    )
    broken = pieces.select("file", F.array_join("pieces.line", "\n").alias("record"), "first")
    # Where lines end with a carriage return as well, all become plain line breaks, as Spark's own reader does it.
    plain = F.replace(F.expr("left(record, length(record) - 1)"), F.lit("\r\n"), F.lit("\n"))
    record = F.when(F.endswith("record", F.lit("\r")), plain).otherwise(F.col("record"))
    return alone.unionByName(broken).withColumn("record", record).where("record != ''")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the CSV files at `path` as text, named by the header of the first file.

    Every file starts with a header. An empty folder gives no columns.
    """
    records = csv_records(spark, path)
    header = records.where("first").orderBy("file").select("record").first()
    if header is None:
        return spark.createDataFrame([], "")
    names = next(csv.reader([header["record"].removeprefix("﻿")]))
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    fields = F.from_csv("record", schema, {"escape": '"', "multiLine": "true"})
    return records.where(~F.col("first")).select(fields.alias("fields")).select("fields.*")
