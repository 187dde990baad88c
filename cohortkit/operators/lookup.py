"""Attaching per-key values to rows when a few keys hold most of the rows.

A grouped value such as a ticket's size is computed with `groupBy`, which
combines rows map-side before the shuffle, so a hot key costs nothing there.
Putting the value back on every row is a join on that key, and a plain
shuffle join would send all rows of a hot key to one task. `attach_by_key`
reads the rows once and joins them twice:

* hot keys, the heaviest at most `max_hot_keys` keys with at least `hot_rows`
  rows each, are joined by broadcast, in the task that reads the row;
* then one shuffle join on (key, spread) brings the values of the other
  keys. A row of a cold key has spread 0 and finds its key's row; a row of a
  hot key has a nonzero spread taken from a hash of the row, so it matches
  nothing and its key's rows are scattered over all tasks instead of one.
  No cold key holds more than `hot_rows` rows unless more than
  `max_hot_keys` keys are that heavy, and then each holds at most
  1/`max_hot_keys` of the rows.

The broadcast side is bounded by `max_hot_keys` rows whatever the data. When
the whole table is small, adaptive execution turns the shuffle join into a
broadcast at run time, and no row moves at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, MapType

from cohortkit.functions.columns import null_safe_equal

HOT_ROWS = 10_000
MAX_HOT_KEYS = 10_000


def hot_keys(table: DataFrame, weight: str, keys: Sequence[str] = (), *, hot_rows: int = HOT_ROWS,
             max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """The heaviest keys of `table` with at least `hot_rows` rows, at most `max_hot_keys`.

    Ties are broken by the keys, so a recomputed stage picks the same keys.
    """
    return (
        table.where(F.col(weight) >= hot_rows)
        .orderBy(F.col(weight).desc(), *[F.col(k).asc_nulls_first() for k in keys])
        .limit(max_hot_keys)
    )


def attach_by_key(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    weight: str,
    values: Sequence[str] | None = None,
    hot_rows: int = HOT_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join `values` of `table` onto `rows` by `keys`, missing keys matching.

    `table` has one row per key, and `weight` is the number of `rows` rows that
    carry the key. Rows whose key is absent from `table` get nulls.
    """
    keys = list(keys)
    values = list(values) if values is not None else [
        c for c in table.columns if c not in keys and c != weight
    ]
    clash = set(values) & set(rows.columns)
    if clash:
        raise ValueError(f"rows already have columns {sorted(clash)}")

    hot_side = hot_keys(table, weight, keys, hot_rows=hot_rows, max_hot_keys=max_hot_keys).select(
        *[F.col(k).alias(f"__hk{i}") for i, k in enumerate(keys)],
        *[F.col(v).alias(f"__hv{i}") for i, v in enumerate(values)],
        F.lit(True).alias("__hot"),
    )
    marked = rows.join(
        F.broadcast(hot_side),
        null_safe_equal([rows[k] for k in keys], [hot_side[f"__hk{i}"] for i in range(len(keys))]),
        "left",
    )
    hashable = [F.col(f.name) for f in rows.schema.fields if isinstance(f.dataType, AtomicType)] or [
        F.col(f.name) for f in rows.schema.fields if not isinstance(f.dataType, MapType)
    ]
    spread = F.when(F.col("__hot"), F.xxhash64(*hashable).bitwiseOR(F.lit(1))).otherwise(F.lit(0).cast("long"))
    marked = marked.withColumn("__spread", spread)
    cold_side = table.select(
        *[F.col(k).alias(f"__ck{i}") for i, k in enumerate(keys)],
        *[F.col(v).alias(f"__cv{i}") for i, v in enumerate(values)],
        # Zero for every key, written so that the optimizer keeps it a join key.
        (F.col(weight) - F.col(weight)).cast("long").alias("__cs"),
    )
    on = null_safe_equal(
        [F.col(k) for k in keys], [cold_side[f"__ck{i}"] for i in range(len(keys))]
    ) & (F.col("__spread") == cold_side["__cs"])
    joined = marked.join(cold_side, on, "left")
    hot = F.col("__hot").isNotNull()
    return joined.select(
        *rows.columns,
        *[F.when(hot, F.col(f"__hv{i}")).otherwise(F.col(f"__cv{i}")).alias(v) for i, v in enumerate(values)],
    )
