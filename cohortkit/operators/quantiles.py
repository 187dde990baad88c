"""Exact and approximate quantiles, and binning at quantile breaks.

Exact quantiles use R's default definition (type 7): the quantile at p lies at
position 1 + p(n - 1) of the sorted values, interpolated linearly between the
two order statistics around it.

Spark's `percentile` aggregate is exact but keeps a map of every distinct value
in one task. `exact_quantiles` finds the order statistics in a distributed way
instead:

1. Count each distinct value (`groupBy`, combined map-side).
2. Split the distinct values into `buckets` ranges at approximate quantiles of
   the distinct values themselves, so each range holds about the same number
   of distinct values.
3. Total the counts per range (one row per range) and take running totals
   over those few rows.
4. Only the ranges holding a wanted rank are opened: a window ordered by value
   within each gives exact ranks, and the wanted ones are picked out.

No step holds more than one range of distinct values in a task, and nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
APPROX_ACCURACY = 10_000


def value_counts(df: DataFrame, value: str | Column, weight: str | Column | None = None) -> DataFrame:
    """Distinct non-null values `v` (as double) with their total weight `c`."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    w = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight) if isinstance(weight, str) else weight)
    return df.where(v.isNotNull()).groupBy(v.alias("v")).agg(w.cast("bigint").alias("c"))


def _positions(n: Column, probs: Sequence[float]) -> list[Column]:
    """Places of the quantiles among `n` sorted values, from 1; whole where only rounding makes them fractions."""
    places = [F.lit(1.0) + F.lit(float(p)) * (n.cast("double") - F.lit(1.0)) for p in probs]
    return [F.when(F.abs(x - F.round(x)) <= F.lit(1e-15) * n, F.round(x)).otherwise(x) for x in places]


def count_below(bounds: Column, x: Column, size: int) -> Column:
    """How many of the `size` sorted `bounds` are below `x`, by binary search.

    Built as nested CASE expressions, so it compiles with the rest of the stage
    and costs log2(size) comparisons per row.
    """

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(F.element_at(bounds, mid) < x, search(mid, hi)).otherwise(search(lo, mid - 1))

    return search(0, size)


def quantiles_of_counts(counts: DataFrame, probs: Sequence[float], *, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row with `q0`, `q1`, ... : exact type-7 quantiles of weighted values.

    `counts` has one row per distinct value: `v` DOUBLE and its weight `c`.
    All columns are null when there are no values.
    """
    probs = [float(p) for p in probs]
    grid = [i / buckets for i in range(1, buckets)]
    # Range bounds only need to be roughly even, so a coarse sketch will do.
    bounds = counts.agg(F.percentile_approx("v", grid, 8 * buckets)).scalar()
    bucketed = counts.withColumn("bounds", bounds).select(
        "v", "c", F.coalesce(count_below(F.col("bounds"), F.col("v"), len(grid)), F.lit(0)).alias("b")
    )
    per_bucket = bucketed.groupBy("b").agg(F.sum("c").alias("bc"))
    # One row per range, so unpartitioned windows over them stay small.
    everything = Window.partitionBy()
    upto = (
        per_bucket.withColumn("cum", F.sum("bc").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("cum") - F.col("bc"))
        .withColumn("n", F.sum("bc").over(everything))
    )
    positions = _positions(F.col("n"), probs)
    ranks = F.array(*[x for pos in positions for x in (F.floor(pos), F.ceil(pos))])
    wanted = upto.select(
        "b",
        "start",
        "n",
        F.explode(F.array_distinct(F.filter(ranks, lambda r: (r > F.col("start")) & (r <= F.col("cum"))))).alias("r"),
    )
    opened = bucketed.join(F.broadcast(wanted.select("b", "start").distinct()), "b")
    ranked = opened.withColumn(
        "hi",
        F.col("start")
        + F.sum("c").over(Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)),
    ).withColumn("lo", F.col("hi") - F.col("c"))
    at_rank = ranked.join(
        F.broadcast(wanted.select(F.col("b").alias("wb"), "r", "n")),
        (F.col("b") == F.col("wb")) & (F.col("r") > F.col("lo")) & (F.col("r") <= F.col("hi")),
    ).select("r", "v", "n")

    picks = [F.max("n").alias("n")]
    for i, pos in enumerate(positions):
        picks.append(F.max(F.when(F.col("r") == F.floor(pos), F.col("v"))).alias(f"lo{i}"))
        picks.append(F.max(F.when(F.col("r") == F.ceil(pos), F.col("v"))).alias(f"hi{i}"))
    row = at_rank.agg(*picks)
    out = []
    for i, pos in enumerate(_positions(F.col("n"), probs)):
        frac = pos - F.floor(pos)
        out.append((F.col(f"lo{i}") + frac * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"q{i}"))
    return row.select(*out)


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    *,
    weight: str | Column | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row with `q0`, `q1`, ...: exact quantiles of the non-null `value`s."""
    return quantiles_of_counts(value_counts(df, value, weight), probs, buckets=buckets)


def approx_quantiles(
    df: DataFrame, value: str | Column, probs: Sequence[float], *, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """One row with `q0`, `q1`, ...: approximate quantiles in one pass.

    Each is a value of the column whose rank is within n / `accuracy` of the
    exact rank; p = 0 and p = 1 give the exact minimum and maximum.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    inner = [float(p) for p in probs if 0.0 < p < 1.0]
    approx = F.percentile_approx(v, inner, accuracy) if inner else F.array()
    row = df.agg(F.min(v).alias("mn"), F.max(v).alias("mx"), approx.alias("qs"))
    cols, k = [], 0
    for i, p in enumerate(probs):
        if p <= 0.0:
            cols.append(F.col("mn").alias(f"q{i}"))
        elif p >= 1.0:
            cols.append(F.col("mx").alias(f"q{i}"))
        else:
            cols.append(F.element_at("qs", k + 1).alias(f"q{i}"))
            k += 1
    return row.select(*cols)


def quantile_columns(quantile_row: DataFrame) -> list[Column]:
    """The columns of a one-row frame as values usable in another query.

    They come from one scalar subquery returning a struct, so the quantile
    search behind them runs once however many of its values are used.
    """
    row = quantile_row.select(F.struct(*[F.col(c) for c in quantile_row.columns]).alias("q")).scalar()
    return [row.getField(c) for c in quantile_row.columns]


def breaks_array(quantile_row: DataFrame) -> DataFrame:
    """The quantile columns of a one-row frame as one array column `breaks`."""
    return quantile_row.select(F.array(*[F.col(c) for c in quantile_row.columns]).alias("breaks"))


def bin_at_breaks(df: DataFrame, value: str, breaks: Column, *, include_lowest: bool = False) -> DataFrame:
    """Right-closed bins at sorted `breaks`: bin k holds breaks[k-1] < x <= breaks[k].

    Adds `bin` (1 to len(breaks) - 1), `lower` and `upper`. A value equal to the
    lowest break gets a null bin unless `include_lowest`; so does a null value.
    Raises when two breaks are equal, since the bins would then be ambiguous.
    """
    x = F.col(value)
    n_breaks = F.size(breaks)
    checked = F.when(
        F.size(F.array_distinct(breaks)) < n_breaks,
        F.raise_error(F.lit("quantile breaks are not unique")),
    ).otherwise(F.size(F.filter(breaks, lambda b: b < x)))
    k = F.when(x.isNull(), None).otherwise(checked)
    if include_lowest:
        k = F.when(x == F.element_at(breaks, 1), F.lit(1)).otherwise(k)
    out = df.withColumn("bin", F.when((k >= 1) & (k < n_breaks), k).cast("int"))
    has_bin = F.col("bin").isNotNull()
    return out.withColumn("lower", F.when(has_bin, F.try_element_at(breaks, F.col("bin")))).withColumn(
        "upper", F.when(has_bin, F.try_element_at(breaks, F.col("bin") + 1))
    )
