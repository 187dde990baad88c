"""Ordered rows: the first ones by a sort key, or all of them, numbered.

`first_rows` is a top-k: Spark keeps the best `n` rows per task and merges
those, so no task sorts the whole table. Numbering then runs over at most `n`
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import null_safe_equal
from cohortkit.operators.quantiles import count_below

BLOCKS = 256


def sort_keys(keys: Sequence[str | Column]) -> list[Column]:
    """Ascending keys with missing values last, as the analysis sorts."""
    return [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]


def first_rows(df: DataFrame, keys: Sequence[str | Column], n: int) -> DataFrame:
    """The first `n` rows by `keys`, with `position` 1 to n in that order.

    Give a unique last key, such as an id, for a result that does not depend on
    how ties happen to fall.
    """
    order = sort_keys(keys)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, group: str, key: str, blocks: int = BLOCKS) -> DataFrame:
    """All rows with `position` from 1, by `group` descending, missing last, then `key` ascending.

    `group` has few distinct values and `key` is a number. Rows are numbered
    within ranges of `key`, so no task sorts a whole group; the sizes of the
    ranges, at most `blocks` per group, then tell where each begins. `df` is read
    twice, so it should be a stored table.
    """
    grid = [i / blocks for i in range(1, blocks)]
    bounds = df.agg(F.percentile_approx(key, grid, 8 * blocks)).scalar()
    ranged = df.withColumn("_bounds", bounds).withColumn("_block", F.coalesce(count_below(F.col("_bounds"), F.col(key), len(grid)), F.lit(0))).drop("_bounds")
    sizes = ranged.groupBy(F.col(group).alias("_g"), F.col("_block").alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn("_start", F.sum("_n").over(Window.orderBy(F.col("_g").desc_nulls_last(), "_b")) - F.col("_n"))
    in_block = Window.partitionBy(group, "_block").orderBy(F.col(key).asc_nulls_first())
    numbered = ranged.withColumn("_row", F.row_number().over(in_block))
    joined = numbered.join(F.broadcast(starts), null_safe_equal([F.col(group), F.col("_block")], [F.col("_g"), F.col("_b")]))
    return joined.select(*df.columns, (F.col("_start") + F.col("_row")).alias("position"))
