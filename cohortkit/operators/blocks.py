"""Positions in a stack of sequences, such as the lines of many files, computed in blocks.

A window over a whole sequence would put it into one task, and one sequence may
hold most rows. Rows are counted within blocks of places instead; running totals
over the blocks of a sequence, and over the sequences, tell where each block
begins. The join back uses the partitioning that the first window made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 65_536


def stack_positions(df: DataFrame, group: str, sequence: str, place: str, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """`df` with `position` from 1 by `group`, then `sequence`, then `place`, all ascending.

    A sequence belongs to one group. `place` is a whole number, no two of which
    are equal in a sequence; gaps take no position.
    """
    rows = df.withColumn("_block", F.floor(F.col(place) / block))
    rows = rows.withColumn("_row", F.row_number().over(Window.partitionBy(sequence, "_block").orderBy(place)))
    blocks = rows.groupBy(sequence, "_block").agg(F.count(F.lit(1)).alias("_n"), F.min(group).alias("_group"))
    earlier = Window.partitionBy(sequence).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("_group", sequence).rowsBetween(Window.unboundedPreceding, -1)
    sequences = blocks.groupBy(sequence).agg(F.min("_group").alias("_group"), F.sum("_n").alias("_total"))
    sequences = sequences.select(sequence, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    starts = blocks.select(sequence, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")).join(sequences, sequence)
    position = F.col("_before") + F.col("_earlier") + F.col("_row")
    return rows.join(starts, [sequence, "_block"]).select(*df.columns, position.alias("position"))
