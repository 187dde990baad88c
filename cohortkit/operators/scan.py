"""The smallest later value in an ordered sequence, computed in blocks.

`later_minimum` gives each row the minimum of `value` over the rows of its
sequence that come after it. A window over the whole sequence would put a
sequence into one task, and one sequence may hold most of the rows. Instead
the sequence is cut into blocks of `block` positions and blocks of blocks:

* within a block, a window (at most `block` rows) gives the minimum of the
  later rows of the same block;
* per block, a `groupBy` gives the block minimum, and a window over the blocks
  of the same super-block gives the minimum of the later blocks there;
* per super-block the same again, over the whole sequence, on a table
  `block` squared times smaller than the input.

The three partial minima meet on the block table, which joins back to the
rows on the partitioning the first window already made. Positions need not be
dense; they only need to be whole numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024


def later_minimum(
    df: DataFrame, sequence: str, position: str, value: str, *, out: str = "later_min", block: int = DEFAULT_BLOCK
) -> DataFrame:
    """`df` plus `out`: min of `value` over rows of the same `sequence` with a greater `position`."""
    b1 = F.floor(F.col(position) / block).alias("_b1")
    rows = df.withColumn("_b1", b1)
    after = Window.partitionBy(sequence, "_b1").orderBy(position).rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("_in_block", F.min(value).over(after))

    blocks = rows.groupBy(sequence, "_b1").agg(F.min(value).alias("_m1")).withColumn(
        "_b2", F.floor(F.col("_b1") / block)
    )
    later_blocks = Window.partitionBy(sequence, "_b2").orderBy("_b1").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.withColumn("_in_super", F.min("_m1").over(later_blocks))

    supers = blocks.groupBy(sequence, "_b2").agg(F.min("_m1").alias("_m2"))
    later_supers = Window.partitionBy(sequence).orderBy("_b2").rowsBetween(1, Window.unboundedFollowing)
    supers = supers.withColumn("_in_sequence", F.min("_m2").over(later_supers)).select(sequence, "_b2", "_in_sequence")

    outside = blocks.join(supers, [sequence, "_b2"], "left").select(
        sequence, "_b1", F.least("_in_super", "_in_sequence").alias("_outside")
    )
    joined = rows.join(outside, [sequence, "_b1"], "left")
    return joined.withColumn(out, F.least("_in_block", "_outside")).drop("_b1", "_in_block", "_outside")
