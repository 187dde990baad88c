"""Survival by decile of the fare paid per group member.

The party fare is divided by the ticket's group size, counted over both splits
before any filter. Rows with a missing or zero fare are then left out, and
the 11 decile breaks of the rest are shared by both sexes and both splits.
Bins are right-closed, so the cheapest fare falls in no bin, as in the
analysis; `include_lowest` puts it in the first.

The exact breaks come from `exact_quantiles`; the approximate variant takes
them from one sketch pass, for inputs where even a distributed exact pass is
not worth its cost. The breaks reach every row as a scalar subquery, never
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import label_rate
from cohortkit.operators.lookup import attach_by_key
from cohortkit.operators.quantiles import approx_quantiles, bin_at_breaks, breaks_array, exact_quantiles
from cohortkit.plans import features as ft
from cohortkit.session import materialize
from cohortkit.sources.passengers import load_combined

DECILES = [i / 10 for i in range(11)]


def per_person_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerId, Sex, Survived and the fare per member of the ticket's group, where that fare is not zero."""
    combined = ft.stored_combined(spark, data_dir, ["Ticket", "Fare", "Sex"])
    sizes = combined.groupBy("Ticket").agg(F.count(F.lit(1)).alias("group_size"))
    paid = combined.where(F.col("Fare").isNotNull() & (F.col("Fare") != 0))
    rows = attach_by_key(paid, sizes, ["Ticket"], weight="group_size", values=["group_size"])
    return rows.select("PassengerId", "Sex", "Survived", (F.col("Fare") / F.col("group_size")).alias("per_person"))


def fare_bins(rows: DataFrame, *, approximate: bool = False, include_lowest: bool = False) -> DataFrame:
    quant = (approx_quantiles if approximate else exact_quantiles)(rows, "per_person", DECILES)
    breaks = breaks_array(quant).scalar()
    binned = bin_at_breaks(rows.withColumn("breaks", breaks), "per_person", F.col("breaks"),
                           include_lowest=include_lowest)
    return binned.drop("breaks")


def stored_per_person_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """`per_person_fares`, materialized: the quantile passes and the binning all read it."""
    return materialize(per_person_fares(spark, data_dir))


def fare_decile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    binned = fare_bins(stored_per_person_fares(spark, data_dir))
    return binned.select("PassengerId", "per_person", "bin", "lower", "upper")


def survival_by_bin(binned: DataFrame) -> DataFrame:
    return binned.groupBy("bin", "Sex", "lower", "upper").agg(label_rate().alias("survival_rate")).select(
        "bin", "Sex", "lower", "upper", "survival_rate"
    )


def fare_decile_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_by_bin(fare_bins(stored_per_person_fares(spark, data_dir)))


def fare_decile_survival_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_by_bin(fare_bins(stored_per_person_fares(spark, data_dir), approximate=True))


_FARE_CTES = """, kept AS (
  SELECT *, Fare / group_size AS per_person FROM features WHERE Fare IS NOT NULL AND Fare <> 0
), br AS (
  SELECT quantile_cont(per_person, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS breaks FROM kept
), binned AS (
  SELECT kept.*, nullif(CAST(len(list_filter(br.breaks, lambda x: x < kept.per_person)) AS INTEGER), 0) AS bin,
         br.breaks FROM kept, br
), bounded AS (
  SELECT *, breaks[bin] AS lower, breaks[bin + 1] AS upper FROM binned
)"""


def _fares_sql(select: str) -> str:
    return ft.with_features("").rstrip() + _FARE_CTES + "\n" + select


FARE_DECILE_BINS_SQL = _fares_sql("SELECT PassengerId, per_person, bin, lower, upper FROM bounded")
FARE_DECILE_SURVIVAL_SQL = _fares_sql(
    "SELECT bin, Sex, lower, upper, avg(Survived::DOUBLE) AS survival_rate FROM bounded GROUP BY bin, Sex, lower, upper"
)
