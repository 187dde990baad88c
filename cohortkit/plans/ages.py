"""Age profiles: raw ages before imputation, imputed ages after, and the title checks.

Medians and quartiles come from `exact_quantiles`, which spreads the work
across tasks instead of holding every distinct age in one. Quantiles are
attached to the other statistics as scalar subqueries of one-row results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import patterns
from cohortkit.functions.columns import count_where, matches
from cohortkit.operators.lookup import attach_by_key
from cohortkit.operators.quantiles import approx_quantiles, exact_quantiles, quantile_columns
from cohortkit.plans import features as ft
from cohortkit.session import materialize
from cohortkit.sources.passengers import load_combined

QUARTILES = [0.25, 0.5, 0.75]


def master_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, median, mean, sample sd, min and max of raw ages of names titled Master."""
    rows = materialize(load_combined(spark, data_dir, ["Name", "Age"]).where(matches("Name", patterns.MASTER)).select("Age"))
    (median,) = quantile_columns(exact_quantiles(rows, "Age", [0.5]))
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("Age").alias("mean"),
        F.stddev_samp("Age").alias("sd"),
        F.min("Age").alias("min"),
        F.max("Age").alias("max"),
    ).select("n", median.alias("median"), "mean", "sd", "min", "max")


MASTER_AGE_STATS_SQL = ft.with_combined(
    r"SELECT count(*) AS n, median(Age) AS median, avg(Age) AS mean, stddev_samp(Age) AS sd, "
    r"min(Age) AS min, max(Age) AS max FROM tagged WHERE regexp_matches(Name, 'Master\.')"
)


def boys_without_title(spark: SparkSession, data_dir: str) -> DataFrame:
    combined = load_combined(spark, data_dir, ["Name", "Sex", "Age"])
    return combined.where(
        (F.col("Sex") == "male") & (F.col("Age") <= 15) & ~matches("Name", patterns.MASTER)
    ).select("PassengerId", "Name", "Age")


BOYS_WITHOUT_TITLE_SQL = ft.with_combined(
    r"SELECT PassengerId, Name, Age FROM tagged WHERE Sex = 'male' AND Age <= 15 "
    r"AND NOT regexp_matches(Name, 'Master\.')"
)


def masters_missing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ft.titled(load_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass"]))
    return rows.where((F.col("title") == "Master.") & F.col("Age").isNull()).select("PassengerId", "Name", "Pclass")


MASTERS_MISSING_AGE_SQL = ft.with_titled(
    "SELECT PassengerId, Name, Pclass FROM titled WHERE title = 'Master.' AND Age IS NULL"
)


def mean_age_by_title_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputation table: mean known raw age per collapsed title and class."""
    return ft.age_means(ft.titled(load_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass"]))).select("title", "Pclass", "mean_age", "n_known")


MEAN_AGE_BY_TITLE_CLASS_SQL = ft.with_titled(
    "SELECT title, Pclass, avg(Age) AS mean_age, count(Age) AS n_known FROM titled GROUP BY title, Pclass"
)


def imputation_errors(titled: DataFrame) -> DataFrame:
    """How far known ages lie from the mean that would replace them, per title and class.

    Each known age is compared with the mean of the others: those of its title
    and class (mean_error) and all (baseline_error). With n ages of sum s, that
    distance is |n * age - s| / (n - 1), so counts per distinct age suffice.
    """
    counts = materialize(titled.groupBy("title", "Pclass", "Age").agg(F.count(F.lit(1)).alias("c")))
    known = F.when(F.col("Age").isNotNull(), F.col("c"))
    n, total = F.coalesce(F.sum(known), F.lit(0)), F.sum(F.col("Age") * F.col("c"))
    missing = F.coalesce(F.sum(F.when(F.col("Age").isNull(), F.col("c"))), F.lit(0))
    groups = counts.groupBy("title", "Pclass").agg(F.count(F.lit(1)).alias("n_ages"), n.alias("n_known"), total.alias("total"), missing.alias("n_missing"))
    everyone = counts.agg(n.alias("n"), total.alias("total")).select(F.struct("n", "total")).scalar()
    rows = attach_by_key(counts, groups, ["title", "Pclass"], weight="n_ages", values=["n_known", "total", "n_missing"])
    rows = rows.withColumn("everyone", everyone)

    def mean_distance(size: Column, total: Column) -> Column:
        distance = F.try_divide(F.abs(size * F.col("Age") - total), size - 1)
        return F.try_divide(F.sum(known * distance), F.sum(known))

    return rows.groupBy("title", "Pclass").agg(
        F.max("n_missing").alias("n_missing"),
        F.max("n_known").alias("n_known"),
        mean_distance(F.col("n_known"), F.col("total")).alias("mean_error"),
        mean_distance(F.col("everyone.n"), F.col("everyone.total")).alias("baseline_error"),
    )


def age_imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether title and class help to fill missing ages, measured on the known ones."""
    return imputation_errors(ft.titled(load_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass"])))


AGE_IMPUTATION_ERROR_SQL = ft.with_titled(
    "SELECT title, Pclass, count(*) - count(Age) AS n_missing, count(Age) AS n_known, "
    "avg(abs(Age - (s - Age) / nullif(n - 1, 0))) AS mean_error, avg(abs(Age - (t - Age) / nullif(m - 1, 0))) AS baseline_error "
    "FROM (SELECT title, Pclass, Age, sum(Age) OVER g AS s, count(Age) OVER g AS n, sum(Age) OVER () AS t, count(Age) OVER () AS m "
    "FROM titled WINDOW g AS (PARTITION BY title, Pclass)) GROUP BY title, Pclass"
)


def summary(rows: DataFrame, value: str, *, approximate: bool = False) -> DataFrame:
    """min, q1, median, mean, q3 and max of the non-null values, in one row."""
    q = quantile_columns((approx_quantiles if approximate else exact_quantiles)(rows, value, QUARTILES))
    v = F.col(value).cast("double")
    return rows.agg(F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max")).select(
        "min", q[0].alias("q1"), q[1].alias("median"), "mean", q[2].alias("q3"), "max"
    )


def master_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of imputed ages of passengers titled Master., with ages still missing."""
    rows = ft.imputed(ft.stored_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass"])).where(F.col("title") == "Master.")
    # The ages are read by the null count, the quantile passes and the summary, so they are stored once.
    rows = materialize(rows.select("Age"))
    n_null = rows.agg(count_where(F.col("Age").isNull())).scalar()
    return summary(rows, "Age").withColumn("n_null", n_null)


MASTER_AGE_SUMMARY_SQL = ft.with_features(
    "SELECT min(Age) AS min, quantile_cont(Age, 0.25) AS q1, median(Age) AS median, avg(Age) AS mean, "
    "quantile_cont(Age, 0.75) AS q3, max(Age) AS max, count(*) FILTER (WHERE Age IS NULL) AS n_null "
    "FROM features WHERE title = 'Master.'"
)


def girl_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ft.imputed(ft.stored_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass"]))
    female = F.col("Sex") == "female"
    return rows.agg(
        count_where(female & (F.col("Age") <= ft.GIRL_MAX_AGE)).alias("n_rule"),
        count_where(F.col("title") == ft.GIRL_TITLE).alias("n_girl"),
        count_where(female & F.col("title").isNull()).alias("n_female_null_title"),
    )


GIRL_RECODE_AUDIT_SQL = ft.with_features(
    "SELECT count(*) FILTER (WHERE Sex = 'female' AND Age <= 14.5) AS n_rule, "
    "count(*) FILTER (WHERE title = 'Girl') AS n_girl, "
    "count(*) FILTER (WHERE Sex = 'female' AND title IS NULL) AS n_female_null_title FROM features"
)


def estimate_flag_fill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per estimated-age flag after filling; missing ages show as 'imputed'."""
    # The filled flag depends on the raw age alone, so imputation is not needed.
    rows = ft.flagged(load_combined(spark, data_dir, ["Age"])).withColumn(
        "age_estimated", F.coalesce(F.col("age_estimated"), F.lit("imputed"))
    )
    return rows.groupBy("age_estimated").agg(F.count(F.lit(1)).alias("n"))


ESTIMATE_FLAG_FILL_CHECK_SQL = ft.with_features(
    "SELECT age_estimated, count(*) AS n FROM features GROUP BY age_estimated"
)
