"""Keeping a written feature table current as the passenger tables change.

A change to one passenger can alter two groups of rows: those on the same
ticket, through its counts and flags, and those without an age in the same title
and class, through the mean that stands in for it.

So the table is stored in parts by a hash of the ticket. Each part has a digest
of the input rows it was made of, and the sums of its known ages per title and
class. A refresh compares digests, which takes one narrow aggregate over the
passenger tables, and rewrites only the parts that differ. The sums of all parts
give the means, which readers put in for missing ages: a few numbers sent to
every task instead of a rewrite of every row that lacks an age.

The list of parts is replaced as a whole, and its log holds the counts of
changed rows. A run that stops before has no effect, and the table does not
depend on how many runs the changes were spread over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_where
from cohortkit.operators.lookup import attach_by_key
from cohortkit.plans import features as ft
from cohortkit.session import materialize
from cohortkit.sources.passengers import INPUT_NAMES, combine_splits, conform, read_passengers
from cohortkit.sources.versions import read_table, replace_table, table_folder

PARTS = 256


def _part(parts: int) -> F.Column:
    return F.pmod(F.xxhash64("Ticket"), F.lit(parts)).cast("int")


def _digests(train: DataFrame, test: DataFrame, parts: int) -> DataFrame:
    """One row per part: what its input rows add up to, in any order."""
    row = F.xxhash64(*INPUT_NAMES).cast("decimal(20,0)")
    stacked = conform(train).unionByName(conform(test))
    return stacked.groupBy(_part(parts).alias("part")).agg(F.sum(row).alias("digest"), F.count(F.lit(1)).alias("n_inputs"))


def _row_and_ticket_features(combined: DataFrame, parts: int | None = None) -> DataFrame:
    """All features but those that need other tickets' rows: ages stay missing, titles as collapsed.

    With `parts`, rows of a `part` are brought together. What a row tells by
    itself is added last, so that it is not moved.
    """
    counts = ["group_size", "num_na_survived", "num_survived"]
    counted = attach_by_key(combined, ft.ticket_stats(combined), ["Ticket"], weight="group_size", values=counts)
    if parts is not None:
        # Rows of a part go to one file, or to several if one ticket has very many.
        counted = counted.withColumn("part", _part(parts)).hint("rebalance", "part")
    return ft.row_features(ft.titled(ft.shared_fate_flags(counted))).select(*ft.FEATURE_COLUMNS, *([] if parts is None else ["part"]))


def _stored_rows(spark: SparkSession, table_dir: str, parts: DataFrame | None) -> DataFrame:
    """The rows of some parts as they are stored. There are at most as many paths as parts."""
    places = [] if parts is None else parts.select("folder", "part").collect()
    if not places:
        return _row_and_ticket_features(combine_splits(*[conform(spark.createDataFrame([], "PassengerId bigint"))] * 2))
    return spark.read.parquet(*(f"{table_dir}/{place['folder']}/part={place['part']}" for place in places))


def read_feature_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current feature table, with missing ages imputed."""
    parts = read_table(spark, table_dir)
    if parts is None:
        raise FileNotFoundError(f"no committed feature table under {table_dir}")
    sums = parts.select(F.explode("ages").alias("age")).select("age.*").groupBy("title", "Pclass")
    means = sums.agg((F.sum("total") / F.sum("n_known")).alias("mean_age"), F.sum("n_rows").alias("n_rows"))
    return ft.impute_ages(_stored_rows(spark, table_dir, parts), means).select(*ft.FEATURE_COLUMNS)


def change_counts(old: DataFrame, new: DataFrame, key: str = "PassengerId") -> DataFrame:
    """One row: rows added, replaced, removed and unchanged, matching rows by `key`."""
    a, b = (df.select(key, F.xxhash64(*ft.FEATURE_COLUMNS).alias("h")).alias(side) for df, side in ((old, "a"), (new, "b")))
    joined = a.join(b, F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
    had, has, same = F.col("a.h").isNotNull(), F.col("b.h").isNotNull(), F.col("a.h") == F.col("b.h")
    return joined.agg(
        count_where(~had & has).alias("added"),
        count_where(had & has & ~same).alias("replaced"),
        count_where(had & ~has).alias("removed"),
        count_where(had & has & same).alias("unchanged"),
    )


def _n_rows(entries: DataFrame) -> F.Column:
    """The number of table rows in some parts, as the list of parts has it."""
    return F.coalesce(entries.select(F.explode("ages.n_rows").alias("n")).agg(F.sum("n")).scalar(), F.lit(0))


def refresh_feature_table(train: DataFrame, test: DataFrame, table_dir: str, parts: int = PARTS) -> DataFrame:
    """Bring the feature table in `table_dir` up to date with `train` and `test`; returns it as written.

    `parts` must stay the same for a table. The log counts rows whose own or
    ticket's values changed; a new mean age alone replaces no row.
    """
    spark = train.sparkSession
    old, digests = read_table(spark, table_dir), materialize(_digests(train, test, parts))
    same = digests.limit(0) if old is None else digests.join(old.select("part", "digest", "n_inputs"), ["part", "digest", "n_inputs"])
    changed = [row["part"] for row in digests.join(same, "part", "left_anti").select("part").collect()]
    kept = None if old is None else old.join(same.select("part"), "part", "left_semi")
    if old is not None and not changed and kept.count() == old.count():
        return read_feature_table(spark, table_dir)

    rows = combine_splits(train, test).where(_part(parts).isin(changed))
    folder = f"parts/{uuid.uuid4().hex}"
    _row_and_ticket_features(rows, parts).write.partitionBy("part").parquet(f"{table_dir}/{folder}")
    written = spark.createDataFrame([(part, folder) for part in changed], "part int, folder string")
    new = _stored_rows(spark, table_dir, written)

    ages = new.groupBy(_part(parts).alias("part"), "title", "Pclass").agg(
        F.sum("Age").alias("total"), F.count("Age").alias("n_known"), F.count(F.lit(1)).alias("n_rows")
    )
    ages = ages.groupBy("part").agg(F.collect_list(F.struct("title", "Pclass", "total", "n_known", "n_rows")).alias("ages"))
    entries = digests.join(written, "part").join(ages, "part").select("part", "digest", "n_inputs", "folder", "ages")
    replaced = _stored_rows(spark, table_dir, None if old is None else old.join(same.select("part"), "part", "left_anti"))
    if old is None:
        # All rows of a first load are added. The list of parts counts them, so they aren't read again to be compared.
        counts = change_counts(replaced, new.limit(0))
        replace_table(entries, table_dir, describe=lambda _, listed: counts.withColumn("added", _n_rows(listed)))
    else:
        counts = change_counts(replaced, new).withColumn("unchanged", F.col("unchanged") + _n_rows(kept))
        replace_table(entries.unionByName(kept.select(*entries.columns)), table_dir, describe=lambda *_: counts)
    return read_feature_table(spark, table_dir)


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored feature table of the passenger tables under `data_dir` up to date; returns it."""
    return refresh_feature_table(*read_passengers(spark, data_dir), table_folder(spark, data_dir, "feature-table-parts"))
