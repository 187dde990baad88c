"""Data-quality checks on the passenger tables: missing values, flags and domains.

Every check is one aggregate pass, or a few passes combined with scalar
subqueries of one-row results, so no check moves rows to the driver. The
value-domain checks of `passenger_table_checks` read the stored tables as
they are, copies included, since copies are one of the things they count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import patterns
from cohortkit.functions.columns import any_null, count_where, first_decimal_is_five, matches
from cohortkit.plans import features as ft
from cohortkit.sources.passengers import INPUT_COLUMNS, INPUT_NAMES, LABEL, conform, load_combined, read_passengers


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: its name and how many rows hold null there.

    One aggregate computes every count in a single pass; `unpivot` then turns
    that one wide row into rows.
    """
    wide = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column", "n_null")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ft.flagged(load_combined(spark, data_dir))
    return null_counts(rows, [*INPUT_NAMES, "train_test", "age_na", "age_estimated"])


NULL_PROFILE_SQL = ft.with_titled(
    "UNPIVOT (SELECT " + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
        for c in [*INPUT_NAMES, "train_test", "age_na", "age_estimated"]
    ) + " FROM flagged) ON COLUMNS(*) INTO NAME \"column\" VALUE n_null"
)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with any missing input value, with and without the label."""
    combined = load_combined(spark, data_dir)
    others = [c for c in INPUT_NAMES if c != LABEL]
    return combined.agg(
        count_where(any_null(INPUT_NAMES)).alias("incomplete"),
        count_where(any_null(others)).alias("incomplete_without_label"),
    )


INCOMPLETE_ROWS_SQL = ft.with_combined(
    "SELECT count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in INPUT_NAMES) + ") AS incomplete, "
    "count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in INPUT_NAMES if c != LABEL)
    + ") AS incomplete_without_label FROM tagged"
)


def missing_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_combined(spark, data_dir, ["Fare"]).where(F.col("Fare").isNull()).select("PassengerId", "train_test")


MISSING_FARE_ROWS_SQL = ft.with_combined("SELECT PassengerId, train_test FROM tagged WHERE Fare IS NULL")


def missing_age_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    combined = load_combined(spark, data_dir, ["Age"])
    missing = count_where(F.col("Age").isNull())
    return combined.groupBy("train_test").agg(
        F.count(F.lit(1)).alias("n_rows"),
        missing.alias("n_missing_age"),
        (missing / F.count(F.lit(1))).alias("missing_share"),
    )


MISSING_AGE_BY_SPLIT_SQL = ft.with_combined(
    "SELECT train_test, count(*) AS n_rows, count(*) FILTER (WHERE Age IS NULL) AS n_missing_age, "
    "(count(*) FILTER (WHERE Age IS NULL))::DOUBLE / count(*) AS missing_share FROM tagged GROUP BY train_test"
)


def flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (age_estimated, age_na) pairs before imputation."""
    return ft.flagged(load_combined(spark, data_dir, ["Age"])).select("age_estimated", "age_na").distinct()


FLAG_CONSISTENCY_SQL = ft.with_titled("SELECT DISTINCT age_estimated, age_na FROM flagged")


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four checks that flag counts and split sizes agree with the raw data."""
    train, test = read_passengers(spark, data_dir)
    rows = ft.flagged(load_combined(spark, data_dir, ["Age"]))
    age = F.col("Age")
    counts = rows.agg(
        count_where(age.isNotNull() & first_decimal_is_five(age)).alias("estimated_expected"),
        count_where(F.col("age_estimated") == "YES").alias("estimated_actual"),
        count_where(age.isNull()).alias("missing_expected"),
        count_where(F.col("age_na") == "YES").alias("missing_actual"),
        count_where(F.col("train_test") == "train").alias("train_actual"),
        count_where(F.col("train_test") == "test").alias("test_actual"),
    )
    stored_train = train.agg(F.count(F.lit(1))).scalar()
    stored_test = test.agg(F.count(F.lit(1))).scalar()
    def check(name: str, expected, actual: str):
        return F.struct(
            F.lit(name).alias("check"), expected.cast("bigint").alias("expected"), F.col(actual).alias("actual")
        )

    checks = F.array(
        check("estimated_flag", F.col("estimated_expected"), "estimated_actual"),
        check("missing_flag", F.col("missing_expected"), "missing_actual"),
        check("train_rows", stored_train, "train_actual"),
        check("test_rows", stored_test, "test_actual"),
    )
    return counts.select(F.inline(checks)).withColumn("ok", F.col("expected") == F.col("actual"))


RECONCILE_COUNTS_SQL = ft.with_titled("""
SELECT 'estimated_flag' AS "check",
       count(*) FILTER (WHERE Age IS NOT NULL AND regexp_matches(CAST(Age AS VARCHAR), '^-?[0-9]+[.]5[0-9]*$'))
         AS expected,
       count(*) FILTER (WHERE age_estimated = 'YES') AS actual FROM flagged
UNION ALL SELECT 'missing_flag', count(*) FILTER (WHERE Age IS NULL), count(*) FILTER (WHERE age_na = 'YES')
  FROM flagged
UNION ALL SELECT 'train_rows', (SELECT count(*) FROM passenger_train),
  count(*) FILTER (WHERE train_test = 'train') FROM flagged
UNION ALL SELECT 'test_rows', (SELECT count(*) FROM passenger_test),
  count(*) FILTER (WHERE train_test = 'test') FROM flagged
""").replace("SELECT 'estimated_flag'", "SELECT *, expected = actual AS ok FROM (SELECT 'estimated_flag'") + ")"


def family_group_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether SibSp + Parch + 1 equals the ticket's group size on every row."""
    combined = ft.stored_combined(spark, data_dir, ["SibSp", "Parch", "Ticket"])
    rows = ft.attach_ticket_stats(ft.with_family_size(combined), ft.ticket_stats(combined))
    differ = ~F.col("family_size").eqNullSafe(F.col("group_size"))
    return rows.agg(count_where(differ).alias("n_differ")).select(
        (F.col("n_differ") == 0).alias("all_agree"), "n_differ"
    )


FAMILY_GROUP_AGREEMENT_SQL = ft.with_features(
    "SELECT count(*) FILTER (WHERE family_size IS DISTINCT FROM group_size) = 0 AS all_agree, "
    "count(*) FILTER (WHERE family_size IS DISTINCT FROM group_size) AS n_differ FROM features"
)


def cabin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    cabin = F.col("Cabin")
    return load_combined(spark, data_dir, ["Cabin"]).agg(
        count_where(cabin.isNull()).alias("n_null_cabin"),
        count_where(cabin.isNotNull() & (cabin != "")).alias("n_nonempty_cabin"),
    )


CABIN_COVERAGE_SQL = ft.with_combined(
    "SELECT count(*) FILTER (WHERE Cabin IS NULL) AS n_null_cabin, "
    "count(*) FILTER (WHERE Cabin IS NOT NULL AND Cabin <> '') AS n_nonempty_cabin FROM tagged"
)


def deck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_combined(spark, data_dir, ["Cabin"]).where(F.col("Cabin") != "")
    return rows.select(F.substring("Cabin", 1, 1).alias("deck")).distinct()


DECK_VALUES_SQL = ft.with_combined("SELECT DISTINCT substr(Cabin, 1, 1) AS deck FROM tagged WHERE Cabin <> ''")


# --- value domains of the stored tables -------------------------------------------------

CHECKS = [
    "survived_domain",
    "pclass_domain",
    "sex_domain",
    "age_range",
    "fare_range",
    "family_range",
    "embarked_domain",
    "repeated_rows",
    "id_conflict",
    "id_in_other_table",
    "no_title",
]
# Checks that only describe the data; any other failing check fails the run.
INFORMATIONAL_CHECKS = {"repeated_rows", "no_title"}


def _fails(cond) -> F.Column:
    """A domain check fails where its condition is not true, nulls included."""
    return ~F.coalesce(cond, F.lit(False))


def table_checks(table: DataFrame, other: DataFrame, name: str, *, labelled: bool) -> DataFrame:
    """Rows of (table, check, failing) for one stored table."""
    t = conform(table)
    names = INPUT_NAMES if labelled else [c for c in INPUT_NAMES if c != LABEL]
    c = F.col
    domain = t.agg(
        (count_where(_fails(c("Survived").isin(0, 1))) if labelled else F.lit(None).cast("bigint")).alias(
            "survived_domain"
        ),
        count_where(_fails(c("Pclass").isin(1, 2, 3))).alias("pclass_domain"),
        count_where(_fails(c("Sex").isin("male", "female"))).alias("sex_domain"),
        count_where(c("Age") < 0).alias("age_range"),
        count_where(c("Fare") < 0).alias("fare_range"),
        count_where(_fails((c("SibSp") >= 0) & (c("Parch") >= 0))).alias("family_range"),
        count_where(_fails(c("Embarked").isin("S", "C", "Q", ""))).alias("embarked_domain"),
        count_where(_fails(matches("Name", patterns.TITLE))).alias("no_title"),
    )
    # Copies beyond the first of each distinct row.
    copies = t.groupBy(*names).agg(F.count(F.lit(1)).alias("k")).agg(
        F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("bigint")
    ).scalar()
    # Rows whose id also carries other values: min and max of the whole row
    # differ within the id. Both are bounded, map-side aggregates.
    row = F.struct(*[c(n) for n in names])
    conflicts = t.groupBy("PassengerId").agg(
        F.count(F.lit(1)).alias("k"), F.min(row).alias("lo"), F.max(row).alias("hi")
    ).agg(count_where_sum()).scalar()
    shared = t.select("PassengerId").join(
        conform(other).select("PassengerId").distinct(), "PassengerId", "left_semi"
    ).agg(F.count(F.lit(1))).scalar()
    metrics = domain.select(
        *[c(k) for k in CHECKS if k not in ("repeated_rows", "id_conflict", "id_in_other_table")],
        copies.alias("repeated_rows"),
        conflicts.alias("id_conflict"),
        shared.alias("id_in_other_table"),
    )
    # The label check applies to the labelled table only.
    checks = CHECKS if labelled else [k for k in CHECKS if k != "survived_domain"]
    stacked = metrics.unpivot([], checks, "check", "failing").withColumn("table", F.lit(name))
    return stacked.select("table", "check", "failing")


def count_where_sum() -> F.Column:
    return F.coalesce(F.sum(F.when(~F.col("lo").eqNullSafe(F.col("hi")), F.col("k"))), F.lit(0)).cast("bigint")


def passenger_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every domain check on both stored tables: 21 rows of (table, check, failing)."""
    train, test = read_passengers(spark, data_dir)
    return table_checks(train, test, "passenger_train", labelled=True).unionByName(
        table_checks(test, train, "passenger_test", labelled=False)
    )


def assert_tables_valid(checks: DataFrame) -> DataFrame:
    """Fail when a check other than the informational ones has failing rows."""
    bad = checks.where(~F.col("check").isin(sorted(INFORMATIONAL_CHECKS)) & (F.col("failing") > 0))
    found = bad.collect()  # one row per check at most
    if found:
        detail = ", ".join(f"{r['table']}.{r['check']}={r['failing']}" for r in found)
        raise ValueError(f"passenger tables fail domain checks: {detail}")
    return checks


def _domain_sql(table: str, other: str, labelled: bool) -> str:
    cols = ", ".join(n for n, _ in INPUT_COLUMNS if labelled or n != LABEL)
    surv = (
        "count(*) FILTER (WHERE NOT coalesce(Survived IN (0, 1), false))" if labelled else "0"
    )
    return f"""
SELECT '{table}' AS "table", "check", failing FROM (
  SELECT {surv}::BIGINT AS survived_domain,
    count(*) FILTER (WHERE NOT coalesce(Pclass IN (1, 2, 3), false)) AS pclass_domain,
    count(*) FILTER (WHERE NOT coalesce(Sex IN ('male', 'female'), false)) AS sex_domain,
    count(*) FILTER (WHERE Age < 0) AS age_range,
    count(*) FILTER (WHERE Fare < 0) AS fare_range,
    count(*) FILTER (WHERE NOT coalesce(SibSp >= 0 AND Parch >= 0, false)) AS family_range,
    count(*) FILTER (WHERE NOT coalesce(Embarked IN ('S', 'C', 'Q', ''), false)) AS embarked_domain,
    (SELECT coalesce(sum(k - 1), 0)::BIGINT FROM (SELECT count(*) AS k FROM {table} GROUP BY {cols}))
      AS repeated_rows,
    (SELECT coalesce(sum(k), 0)::BIGINT FROM (
       SELECT PassengerId, count(*) AS k, count(DISTINCT ({cols})) AS d FROM {table} GROUP BY PassengerId)
     WHERE d > 1) AS id_conflict,
    (SELECT count(*) FROM {table} WHERE PassengerId IN (SELECT PassengerId FROM {other})) AS id_in_other_table,
    count(*) FILTER (WHERE NOT coalesce(regexp_matches(Name, '[A-Za-z]+\\.'), false)) AS no_title
  FROM {table}
) UNPIVOT (failing FOR "check" IN ({", ".join(k for k in CHECKS if labelled or k != "survived_domain")}))"""


PASSENGER_TABLE_CHECKS_SQL = (
    _domain_sql("passenger_train", "passenger_test", True)
    + "\nUNION ALL"
    + _domain_sql("passenger_test", "passenger_train", False)
)
