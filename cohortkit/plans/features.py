"""The per-passenger feature table, built in stages.

Statement order matters to the features: the age flags describe the raw ages,
imputation uses titles collapsed to four values, the 'Girl' title follows
imputation, and ticket counts span both splits. Each stage is a function from
`DataFrame` to `DataFrame`; queries take the earliest stage that has what
they need, so a query about decks never pays for the imputation join.

    combined ─ flagged ─ titled ─ imputed ─ features
                                            (ticket counts attached)

Shuffles in `feature_table`: one to remove copied rows (hashing all columns),
the small title-by-class and per-ticket aggregates (combined map-side), and
one join that brings ticket counts back to rows whose ticket is not hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import patterns
from cohortkit.functions.columns import count_where, first_decimal_is_five, first_match, in_values
from cohortkit.operators.lookup import attach_by_key
from cohortkit.session import materialize
from cohortkit.sources.passengers import INPUT_NAMES, load_combined
from cohortkit.sources.versions import replace_table, table_folder

FEATURE_COLUMNS = [
    *INPUT_NAMES,
    "train_test",
    "age_na",
    "age_estimated",
    "title",
    "group_size",
    "family_size",
    "deck",
    "last_name",
    "num_na_survived",
    "num_survived",
    "all_survived",
    "all_died",
]

# What `ticket_stats` counts per ticket, and the flags that follow from the counts.
TICKET_COUNTS = ["group_size", "num_na_survived", "num_survived"]
TICKET_FLAGS = ["all_survived", "all_died"]

# Titles the collapse keeps, by sex, and the title given otherwise.
KEPT_TITLES = {"male": ["Mr.", "Master."], "female": ["Miss.", "Mrs."]}
DEFAULT_TITLE = {"male": "Mr.", "female": "Mrs."}
GIRL_TITLE = "Girl"
GIRL_MAX_AGE = 14.5


def stored_combined(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """`load_combined`, materialized, for plans that read the stacked table more than once.

    Imputing ages or attaching ticket counts reads it three times (the rows and
    both sides of the lookup); stored, it is de-duplicated by one shuffle
    instead of three.
    """
    return materialize(load_combined(spark, data_dir, columns))


def flag_ages(df: DataFrame, age: str = "Age") -> DataFrame:
    """`age_na` and, before imputation, `age_estimated` (null where age is)."""
    a = F.col(age)
    return df.withColumn("age_na", F.when(a.isNull(), "YES").otherwise("NO")).withColumn(
        "age_estimated", F.when(a.isNull(), None).when(first_decimal_is_five(a), "YES").otherwise("NO")
    )


def collapse_title(name: str = "Name", sex: str = "Sex") -> F.Column:
    """First title in the name, collapsed to Mr., Master., Miss. or Mrs. by sex.

    A row of another sex keeps the raw title, which may be null.
    """
    raw = first_match(name, patterns.TITLE)
    s = F.col(sex)
    return (
        F.when((s == "male") & ~in_values(raw, KEPT_TITLES["male"]), DEFAULT_TITLE["male"])
        .when((s == "female") & ~in_values(raw, KEPT_TITLES["female"]), DEFAULT_TITLE["female"])
        .otherwise(raw)
    )


def add_title(df: DataFrame) -> DataFrame:
    return df.withColumn("title", collapse_title())


def flagged(combined: DataFrame) -> DataFrame:
    """Combined rows plus the age flags of the raw ages."""
    return flag_ages(combined)


def titled(combined: DataFrame) -> DataFrame:
    """Flagged rows plus the collapsed title, before the 'Girl' step."""
    return add_title(flagged(combined))


def age_means(df: DataFrame, keys=("title", "Pclass"), age: str = "Age") -> DataFrame:
    """Unrounded mean known age per group, with the group's row count."""
    return df.groupBy(*keys).agg(
        F.avg(age).alias("mean_age"),
        F.count(age).alias("n_known"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def impute_group_mean(df: DataFrame, keys=("title", "Pclass"), age: str = "Age", means: DataFrame | None = None) -> DataFrame:
    """Fill missing ages with their group's mean; a group with no known age stays null.

    The mean table has one row per group, and groups are few and large, so the
    lookup broadcasts them and leaves the rows where they are. `means`, if
    given, has the keys, mean_age and n_rows.
    """
    means = (age_means(df, keys, age) if means is None else means).select(*keys, "mean_age", "n_rows")
    joined = attach_by_key(df, means, list(keys), weight="n_rows", values=["mean_age"])
    return joined.withColumn(age, F.coalesce(F.col(age), F.col("mean_age"))).drop("mean_age")


def recode_girls(df: DataFrame, age: str = "Age", sex: str = "Sex") -> DataFrame:
    """Females aged at most 14.5 become 'Girl'; females of unknown age get a null title."""
    a, s = F.col(age), F.col(sex)
    return df.withColumn(
        "title",
        F.when((s == "female") & a.isNull(), None)
        .when((s == "female") & (a <= GIRL_MAX_AGE), GIRL_TITLE)
        .otherwise(F.col("title")),
    )


def imputed(combined: DataFrame) -> DataFrame:
    """Titled rows with ages imputed, 'Girl' titles set and the estimate flag filled."""
    return impute_ages(titled(combined))


def impute_ages(rows: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """What `imputed` adds to titled rows, by their own mean ages or by given ones."""
    out = recode_girls(impute_group_mean(rows, means=means))
    return out.withColumn("age_estimated", F.coalesce(F.col("age_estimated"), F.lit("imputed")))


def ticket_stats(df: DataFrame, key: str = "Ticket", label: str = "Survived") -> DataFrame:
    """One row per ticket: rows, unlabelled rows, survivors and the shared-fate flags.

    The counts include each row's own label, so the flags describe a group's
    outcome; they are not fit to predict a member's label.
    """
    y = F.col(label)
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("group_size"),
        count_where(y.isNull()).alias("num_na_survived"),
        count_where(y == 1).alias("num_survived"),
    )
    return shared_fate_flags(stats)


def shared_fate_flags(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "all_survived", F.when(F.col("num_survived") == F.col("group_size"), "YES").otherwise("NO")
    ).withColumn(
        "all_died",
        F.when((F.col("num_na_survived") == 0) & (F.col("num_survived") == 0), "YES").otherwise("NO"),
    )


def with_family_size(df: DataFrame) -> DataFrame:
    """Siblings and spouses, plus parents and children, plus the passenger."""
    return df.withColumn("family_size", F.col("SibSp") + F.col("Parch") + F.lit(1))


def with_surname(df: DataFrame) -> DataFrame:
    """The surname: the leading run of letters, bars and apostrophes of the name."""
    return df.withColumn("last_name", first_match("Name", patterns.SURNAME))


def row_features(df: DataFrame) -> DataFrame:
    """Family size, deck letter and surname: values of the row alone."""
    return with_surname(with_family_size(df).withColumn("deck", F.substring(F.col("Cabin"), 1, 1)))


def attach_ticket_stats(df: DataFrame, stats: DataFrame | None = None, values: Sequence[str] = (*TICKET_COUNTS, *TICKET_FLAGS)) -> DataFrame:
    stats = stats if stats is not None else ticket_stats(df)
    return attach_by_key(df, stats, ["Ticket"], weight="group_size", values=values)


def feature_table(combined: DataFrame) -> DataFrame:
    """Every input column plus all derived features, one row per combined row.

    Attaching ticket counts moves the rows, so what follows from the counts or
    from the row itself is derived afterwards.
    """
    counted = attach_ticket_stats(imputed(combined), ticket_stats(combined), TICKET_COUNTS)
    out = shared_fate_flags(row_features(counted))
    return out.select(*FEATURE_COLUMNS, *[c for c in out.columns if c not in FEATURE_COLUMNS])


def passenger_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of both passenger tables under `data_dir`, written and read back.

    The stacked, de-duplicated table is read by the rows and by both lookups
    (age means, ticket counts), so it is materialized once: one de-duplicating
    shuffle instead of one per reader.
    """
    features = feature_table(stored_combined(spark, data_dir)).select(*FEATURE_COLUMNS)
    return replace_table(features, table_folder(spark, data_dir, "passenger-features"))


# Reference SQL (DuckDB dialect) for the stages above, over views named
# passenger_train and passenger_test. Queries append their own SELECT.
COMBINED_SQL = """
combined AS (
  SELECT DISTINCT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare,
         Cabin, Embarked
  FROM (
    SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin,
           Embarked FROM passenger_train
    UNION ALL
    SELECT PassengerId, CAST(NULL AS INTEGER), Pclass, Name, Sex, Age, SibSp, Parch, Ticket,
           Fare, Cabin, Embarked FROM passenger_test)
), tagged AS (
  SELECT *, CASE WHEN Survived IS NULL THEN 'test' ELSE 'train' END AS train_test FROM combined
)"""

TITLED_SQL = COMBINED_SQL + r""", flagged AS (
  SELECT *, CASE WHEN Age IS NULL THEN 'YES' ELSE 'NO' END AS age_na,
         CASE WHEN Age IS NULL THEN NULL
              WHEN regexp_matches(CAST(Age AS VARCHAR), '^-?[0-9]+[.]5[0-9]*$') THEN 'YES'
              ELSE 'NO' END AS age_estimated,
         nullif(regexp_extract(Name, '[A-Za-z]+\.'), '') AS raw_title
  FROM tagged
), titled AS (
  SELECT * EXCLUDE (raw_title),
         CASE WHEN Sex = 'male' AND coalesce(raw_title IN ('Mr.', 'Master.'), false) = false THEN 'Mr.'
              WHEN Sex = 'female' AND coalesce(raw_title IN ('Miss.', 'Mrs.'), false) = false THEN 'Mrs.'
              ELSE raw_title END AS title
  FROM flagged
)"""

FEATURES_SQL = TITLED_SQL + r""", means AS (
  SELECT title, Pclass, avg(Age) AS mean_age FROM titled GROUP BY title, Pclass
), imputed AS (
  SELECT t.* EXCLUDE (Age, title, age_estimated),
         coalesce(t.Age, m.mean_age) AS Age,
         coalesce(t.age_estimated, 'imputed') AS age_estimated,
         CASE WHEN t.Sex = 'female' AND coalesce(t.Age, m.mean_age) IS NULL THEN NULL
              WHEN t.Sex = 'female' AND coalesce(t.Age, m.mean_age) <= 14.5 THEN 'Girl'
              ELSE t.title END AS title
  FROM titled t LEFT JOIN means m
    ON t.title IS NOT DISTINCT FROM m.title AND t.Pclass IS NOT DISTINCT FROM m.Pclass
), tickets AS (
  SELECT Ticket, count(*) AS group_size,
         count(*) FILTER (WHERE Survived IS NULL) AS num_na_survived,
         count(*) FILTER (WHERE Survived = 1) AS num_survived
  FROM tagged GROUP BY Ticket
), features AS (
  SELECT i.PassengerId, i.Survived, i.Pclass, i.Name, i.Sex, i.Age, i.SibSp, i.Parch, i.Ticket,
         i.Fare, i.Cabin, i.Embarked, i.train_test, i.age_na, i.age_estimated, i.title,
         k.group_size, i.SibSp + i.Parch + 1 AS family_size, substr(i.Cabin, 1, 1) AS deck,
         nullif(regexp_extract(i.Name, '^[A-Za-z|'']+'), '') AS last_name,
         k.num_na_survived, k.num_survived,
         CASE WHEN k.num_survived = k.group_size THEN 'YES' ELSE 'NO' END AS all_survived,
         CASE WHEN k.num_na_survived = 0 AND k.num_survived = 0 THEN 'YES' ELSE 'NO' END AS all_died
  FROM imputed i LEFT JOIN tickets k ON i.Ticket IS NOT DISTINCT FROM k.Ticket
)"""


def with_features(select: str) -> str:
    """A full query: the feature CTEs followed by `select`."""
    return "WITH " + FEATURES_SQL + "\n" + select


def with_titled(select: str) -> str:
    return "WITH " + TITLED_SQL + "\n" + select


def with_combined(select: str) -> str:
    return "WITH " + COMBINED_SQL + "\n" + select


PASSENGER_FEATURE_TABLE_SQL = with_features("SELECT * FROM features")


def combine_splits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both passenger tables stacked, each distinct row once, tagged by split."""
    return load_combined(spark, data_dir)


COMBINE_SPLITS_SQL = with_combined("SELECT * FROM tagged")
