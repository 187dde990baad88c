"""Survival rates and counts across cohorts of the stacked passenger table.

A rate here is the mean of the label over the rows that have one, null when no
row of the cohort has one. Each query is a single grouped aggregate, so Spark
combines rows map-side and shuffles one partial row per group and task,
whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_where, label_rate
from cohortkit.operators.lookup import attach_by_key
from cohortkit.operators.rank import first_rows
from cohortkit.plans import features as ft
from cohortkit.sources.passengers import conform, load_combined, read_passengers



def cohort_rates(df: DataFrame, keys: list[str], label: str = "Survived") -> DataFrame:
    """Rows, labelled rows, survivors and rate per cohort; a null key is a cohort."""
    y = F.col(label)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(y).alias("n_labelled"),
        count_where(y == 1).alias("n_survived"),
        F.try_divide(count_where(y == 1).cast("double"), F.count(y)).alias("survival_rate"),
    )


def outcome_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count per combination of `keys`, the label's null being a value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def with_deck(combined: DataFrame) -> DataFrame:
    return combined.withColumn("deck", F.substring(F.col("Cabin"), 1, 1))


# --- queries over the stacked table -----------------------------------------------------


def outcome_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_counts(load_combined(spark, data_dir, ["Pclass"]), ["Pclass", "Survived"])


OUTCOME_COUNTS_BY_CLASS_SQL = ft.with_combined(
    "SELECT Pclass, Survived, count(*) AS n FROM tagged GROUP BY Pclass, Survived"
)


def outcome_counts_by_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_counts(load_combined(spark, data_dir, ["Sex", "Pclass"]), ["Sex", "Pclass", "Survived"])


OUTCOME_COUNTS_BY_SEX_CLASS_SQL = ft.with_combined(
    "SELECT Sex, Pclass, Survived, count(*) AS n FROM tagged GROUP BY Sex, Pclass, Survived"
)


def rate_by_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by sex and class over labelled rows."""
    train = load_combined(spark, data_dir, ["Sex", "Pclass"]).where(F.col("train_test") == "train")
    return train.groupBy("Sex", "Pclass").agg(
        label_rate().alias("survival_rate"), F.count(F.lit(1)).alias("n")
    )


RATE_BY_SEX_CLASS_SQL = ft.with_combined(
    "SELECT Sex, Pclass, avg(Survived::DOUBLE) AS survival_rate, count(*) AS n "
    "FROM tagged WHERE train_test = 'train' GROUP BY Sex, Pclass"
)


def rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline rate by sex over the labelled table alone, copies once."""
    train, _ = read_passengers(spark, data_dir)
    # Rows that share an id are copies, so these columns tell them apart.
    return conform(train).select("PassengerId", "Sex", "Survived").distinct().groupBy("Sex").agg(
        F.avg((F.col("Survived") == 1).cast("double")).alias("survival_rate"), F.count(F.lit(1)).alias("n")
    )


RATE_BY_SEX_SQL = """
SELECT Sex, avg(CAST(Survived = 1 AS DOUBLE)) AS survival_rate, count(*) AS n
FROM (SELECT DISTINCT * FROM passenger_train) GROUP BY Sex
"""


def zero_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    combined = load_combined(spark, data_dir, ["Name", "Sex", "Pclass", "Ticket", "Fare"])
    return combined.where(F.col("Fare") == 0).select("PassengerId", "Name", "Sex", "Pclass", "Ticket")


ZERO_FARE_ROWS_SQL = ft.with_combined(
    "SELECT PassengerId, Name, Sex, Pclass, Ticket FROM tagged WHERE Fare = 0"
)


# --- decks ------------------------------------------------------------------------------


def count_by_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    decks = with_deck(load_combined(spark, data_dir, ["Cabin"])).where(F.col("deck") != "")
    return decks.groupBy("deck").agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_DECK_SQL = ft.with_features(
    "SELECT deck, count(*) AS n FROM features WHERE deck <> '' GROUP BY deck"
)


def rate_by_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    decks = with_deck(load_combined(spark, data_dir, ["Cabin"])).where(F.col("deck") != "")
    return decks.groupBy("deck").agg(label_rate().alias("survival_rate"), F.count(F.lit(1)).alias("n"))


RATE_BY_DECK_SQL = ft.with_features(
    "SELECT deck, avg(Survived::DOUBLE) AS survival_rate, count(*) AS n FROM features "
    "WHERE deck <> '' GROUP BY deck"
)


def count_by_class_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    decks = with_deck(load_combined(spark, data_dir, ["Pclass", "Cabin"])).where(F.col("deck") != "")
    return decks.groupBy("Pclass", "deck").agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_CLASS_DECK_SQL = ft.with_features(
    "SELECT Pclass, deck, count(*) AS n FROM features WHERE deck <> '' GROUP BY Pclass, deck"
)


def rate_by_class_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    decks = with_deck(load_combined(spark, data_dir, ["Pclass", "Sex", "Cabin"])).where(F.col("deck") != "")
    return decks.groupBy("Pclass", "deck").agg(
        label_rate().alias("survival_rate"),
        F.avg((F.col("Sex") == "female").cast("double")).alias("female_share"),
    )


RATE_BY_CLASS_DECK_SQL = ft.with_features(
    "SELECT Pclass, deck, avg(Survived::DOUBLE) AS survival_rate, "
    "avg(CASE WHEN Sex = 'female' THEN 1.0 WHEN Sex IS NULL THEN NULL ELSE 0.0 END) AS female_share "
    "FROM features WHERE deck <> '' GROUP BY Pclass, deck"
)


def rate_by_class_sex_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    decks = with_deck(load_combined(spark, data_dir, ["Pclass", "Sex", "Cabin"]))
    return decks.groupBy("Pclass", "Sex", "deck").agg(label_rate().alias("survival_rate"))


RATE_BY_CLASS_SEX_DECK_SQL = ft.with_features(
    "SELECT Pclass, Sex, deck, avg(Survived::DOUBLE) AS survival_rate FROM features "
    "GROUP BY Pclass, Sex, deck"
)


def deck_preview(spark: SparkSession, data_dir: str, deck: str = "C", n: int = 20) -> DataFrame:
    """The first `n` passengers on `deck` by PassengerId, numbered from 1."""
    decks = with_deck(load_combined(spark, data_dir, ["Name", "Pclass", "Cabin"])).where(F.col("deck") == deck)
    return first_rows(decks, ["PassengerId"], n).select("position", "PassengerId", "Name", "Pclass", "Cabin")


DECK_PREVIEW_SQL = ft.with_features(
    "SELECT CAST(row_number() OVER (ORDER BY PassengerId) AS INTEGER) AS position, PassengerId, Name, "
    "Pclass, Cabin FROM features WHERE deck = 'C' ORDER BY PassengerId LIMIT 20"
)


# --- titles, after imputation -----------------------------------------------------------


def female_outcomes_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ft.imputed(ft.stored_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass"])).where(F.col("Sex") == "female")
    return outcome_counts(rows, ["title", "Survived"])


FEMALE_OUTCOMES_BY_TITLE_SQL = ft.with_features(
    "SELECT title, Survived, count(*) AS n FROM features WHERE Sex = 'female' GROUP BY title, Survived"
)


def cohort_rates_by_sex_class_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, survivors and rate per (Sex, Pclass, title)."""
    return cohort_rates(ft.imputed(ft.stored_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass"])), ["Sex", "Pclass", "title"])


COHORT_RATES_SQL = ft.with_features(
    "SELECT Sex, Pclass, title, count(*) AS n_rows, count(Survived) AS n_labelled, "
    "count(*) FILTER (WHERE Survived = 1) AS n_survived, "
    "(count(*) FILTER (WHERE Survived = 1))::DOUBLE / nullif(count(Survived), 0) AS survival_rate "
    "FROM features GROUP BY Sex, Pclass, title"
)


LONE_PARENT_TITLES = ["Mr.", "Mrs.", "Miss."]


def lone_parent_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate by sex of labelled adults with children aboard and no spouse or siblings."""
    rows = ft.imputed(ft.stored_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass", "SibSp", "Parch"])).where(
        F.col("Survived").isNotNull()
        & (F.col("SibSp") == 0)
        & (F.col("Parch") > 0)
        & F.col("title").isin(LONE_PARENT_TITLES)
    )
    return rows.groupBy("Sex").agg(
        F.avg((F.col("Survived") == 1).cast("double")).alias("survival_rate"), F.count(F.lit(1)).alias("n")
    )


LONE_PARENT_RATE_SQL = ft.with_features(
    "SELECT Sex, avg(CAST(Survived = 1 AS DOUBLE)) AS survival_rate, count(*) AS n "
    "FROM features WHERE Survived IS NOT NULL AND SibSp = 0 AND Parch > 0 "
    "AND title IN ('Mr.', 'Mrs.', 'Miss.') GROUP BY Sex"
)


# --- fares, which need the ticket's group size -----------------------------------------------


def fare_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max of the party fare and of the fare per group member, by class."""
    combined = ft.stored_combined(spark, data_dir, ["Pclass", "Ticket", "Fare"])
    stats = ft.ticket_stats(combined).select("Ticket", "group_size")
    rows = attach_by_key(
        combined.select("Pclass", "Ticket", "Fare"), stats, ["Ticket"], weight="group_size",
        values=["group_size"],
    )
    ind = F.try_divide(F.col("Fare"), F.col("group_size"))
    return rows.groupBy("Pclass").agg(
        F.avg("Fare").alias("mean_total"),
        F.min("Fare").alias("min_total"),
        F.max("Fare").alias("max_total"),
        F.avg(ind).alias("mean_ind"),
        F.min(ind).alias("min_ind"),
        F.max(ind).alias("max_ind"),
    )


FARE_STATS_BY_CLASS_SQL = ft.with_features(
    "SELECT Pclass, avg(Fare) AS mean_total, min(Fare) AS min_total, max(Fare) AS max_total, "
    "avg(Fare / group_size) AS mean_ind, min(Fare / group_size) AS min_ind, "
    "max(Fare / group_size) AS max_ind FROM features GROUP BY Pclass"
)


# --- further cohorts --------------------------------------------------------------------


def rate_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate, labelled rows and all rows per family size (SibSp + Parch + 1)."""
    rows = ft.with_family_size(load_combined(spark, data_dir, ["SibSp", "Parch"]))
    return rows.groupBy("family_size").agg(
        label_rate().alias("survival_rate"),
        F.count("Survived").alias("n_labelled"),
        F.count(F.lit(1)).alias("n"),
    )


RATE_BY_FAMILY_SIZE_SQL = ft.with_features(
    "SELECT family_size, avg(Survived::DOUBLE) AS survival_rate, count(Survived) AS n_labelled, count(*) AS n "
    "FROM features GROUP BY family_size"
)


def rate_by_embarked_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate and row counts per port of embarkation and class; '' is a port of its own."""
    rows = load_combined(spark, data_dir, ["Embarked", "Pclass"])
    return rows.groupBy("Embarked", "Pclass").agg(
        label_rate().alias("survival_rate"),
        F.count("Survived").alias("n_labelled"),
        F.count(F.lit(1)).alias("n"),
    )


RATE_BY_EMBARKED_CLASS_SQL = ft.with_combined(
    "SELECT Embarked, Pclass, avg(Survived::DOUBLE) AS survival_rate, count(Survived) AS n_labelled, "
    "count(*) AS n FROM tagged GROUP BY Embarked, Pclass"
)


def rate_by_title_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate and labelled rows per final title ('Girl' included) and class.

    Titles are those of the feature table: collapsed, then 'Girl' for females
    aged at most 14.5 after imputation; a female of unknown age has no title.
    """
    rows = ft.imputed(ft.stored_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass"]))
    labelled = rows.where(F.col("Survived").isNotNull())
    return labelled.groupBy("title", "Pclass").agg(
        label_rate().alias("survival_rate"), F.count(F.lit(1)).alias("n_labelled")
    )


RATE_BY_TITLE_CLASS_SQL = ft.with_features(
    "SELECT title, Pclass, avg(Survived::DOUBLE) AS survival_rate, count(*) AS n_labelled "
    "FROM features WHERE Survived IS NOT NULL GROUP BY title, Pclass"
)


def group_vs_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (family_size, group_size): where relatives aboard and ticket parties disagree.

    The ticket's size comes back to its rows through `attach_by_key`, and the
    result is one grouped aggregate over the small pair of sizes.
    """
    combined = ft.stored_combined(spark, data_dir, ["SibSp", "Parch", "Ticket"])
    rows = ft.attach_ticket_stats(ft.with_family_size(combined), ft.ticket_stats(combined))
    return rows.groupBy("family_size", "group_size").agg(
        F.count(F.lit(1)).alias("n"), F.count("Survived").alias("n_labelled")
    )


GROUP_VS_FAMILY_SIZE_SQL = ft.with_features(
    "SELECT family_size, group_size, count(*) AS n, count(Survived) AS n_labelled "
    "FROM features GROUP BY family_size, group_size"
)
