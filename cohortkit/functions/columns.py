"""Null-aware column helpers.

Each returns a `Column` built from Spark's own expressions, so it stays inside
whole-stage code generation. They spell out the missing-value rules the
analysis depends on, which differ from SQL's defaults in a few places.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_values(c: str | Column, values: Iterable) -> Column:
    """Membership that is false, never null, for a missing value."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def first_match(c: str | Column, pattern: str) -> Column:
    """The first whole match of `pattern`, or null when there is none."""
    return F.regexp_substr(col(c), F.lit(pattern))


def matches(c: str | Column, pattern: str) -> Column:
    """Whether `pattern` occurs anywhere in the text."""
    return col(c).rlike(pattern)


def first_decimal_is_five(c: str | Column) -> Column:
    """Whether the first digit after the decimal point is 5; false for a missing number.

    Read off the shortest text that names the number. As a decimal it is written
    out in full, where Spark prints a large double in scientific notation.
    """
    text = col(c).try_cast("decimal(38,18)").cast("string")
    return F.coalesce(text.rlike(r"^-?[0-9]+\.5[0-9]*$"), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows where `cond` is true, as BIGINT; 0 when there are none."""
    return F.count(F.when(cond, F.lit(1)))


def rate(positive: Column, known: Column) -> Column:
    """Share of known rows that are positive; null when no row is known."""
    return F.try_divide(count_where(known & positive).cast("double"), count_where(known))


def label_rate(label: str = "Survived") -> Column:
    """Mean of the label over rows that have one; null if none do."""
    return F.avg(col(label).cast("double"))


def any_null(columns: Iterable[str | Column]) -> Column:
    """Whether any of the columns is null on the row."""
    checks = [col(c).isNull() for c in columns]
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def null_safe_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """Conjunction of `<=>` over paired columns: missing keys match each other."""
    pairs = [a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    out = pairs[0]
    for pair in pairs[1:]:
        out = out & pair
    return out
