"""Counting different values per group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_where
from cohortkit.operators.lookup import attach_by_key


def distinct_counts(rows: DataFrame, group: str, columns: dict[str, str], size: str) -> DataFrame:
    """Per `group`: its rows as `size`, and per column its different values, a missing one included.

    `columns` maps each column to the name of its count. Each value of a group
    is counted in a task of its own and these counts are combined before they
    meet, so a group that holds most rows, or very many values, fills no task.
    """
    values = F.array(*(F.struct(F.lit(c).alias("of"), F.col(c).cast("string").alias("value")) for c in columns))
    each = rows.select(group, F.inline(values)).groupBy(group, "of", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = [count_where(F.col("of") == c).alias(name) for c, name in columns.items()]
    first = next(iter(columns))
    return each.groupBy(group).agg(F.sum(F.when(F.col("of") == first, F.col("n"))).alias(size), *totals)


def attach_distinct_counts(rows: DataFrame, group: str, columns: dict[str, str], size: str) -> DataFrame:
    """Every row with the counts of its group; a missing group is one too. `rows` are read twice."""
    return attach_by_key(rows, distinct_counts(rows, group, columns, size), [group], weight=size, values=[size, *columns.values()])
