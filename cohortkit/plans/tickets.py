"""Ticket groups: shapes and prefixes of ticket codes, group sizes and shared fates.

A ticket identifies a travelling party, but one shared ticket can hold a large
share of all rows. Everything per ticket is therefore a `groupBy`, which
combines rows map-side, and per-row ticket values come back through
`attach_by_key`, which broadcasts hot tickets' values and spreads their rows
over all tasks of the join.
Counts of people per group size need no join at all: a ticket of size s adds
s people to size s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import patterns
from cohortkit.functions.columns import count_where, first_match, label_rate
from cohortkit.operators.rank import first_rows
from cohortkit.plans import features as ft
from cohortkit.sources.passengers import load_combined



def _y():
    return F.col("Survived")


def ticket_initial(c: str = "Ticket"):
    return first_match(c, patterns.LEAD_UPPER)


def ticket_digit(c: str = "Ticket"):
    return first_match(c, patterns.LEAD_DIGIT)


def ticket_length(c: str = "Ticket"):
    return F.length(F.col(c)).cast("int")


def grouped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined rows with ticket counts, row features and collapsed titles.

    Ticket queries use this instead of the full feature table: none of them
    reads imputed ages, so the imputation join is left out.
    """
    combined = ft.stored_combined(spark, data_dir, ["Name", "Ticket", "SibSp", "Parch", "Cabin"])
    return ft.attach_ticket_stats(ft.row_features(combined), ft.ticket_stats(combined))


# --- ticket codes -------------------------------------------------------------------


def ticket_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    combined = load_combined(spark, data_dir, ["Ticket"])
    return combined.select(
        "PassengerId",
        ticket_initial().alias("initial"),
        ticket_digit().alias("digit"),
        ticket_length().alias("ticket_length"),
    )


TICKET_SHAPE_SQL = ft.with_combined(
    "SELECT PassengerId, nullif(regexp_extract(Ticket, '^[A-Z]'), '') AS initial, "
    "nullif(regexp_extract(Ticket, '^[0-9]'), '') AS digit, CAST(length(Ticket) AS INTEGER) AS ticket_length "
    "FROM tagged"
)


def ticket_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_combined(spark, data_dir, ["Ticket"]).select(ticket_initial().alias("initial")).distinct()


TICKET_INITIALS_SQL = ft.with_combined(
    "SELECT DISTINCT nullif(regexp_extract(Ticket, '^[A-Z]'), '') AS initial FROM tagged"
)


def lettered_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_combined(spark, data_dir, ["Ticket"]).where(F.col("Ticket").rlike(patterns.LEAD_UPPER)).select("Ticket").distinct()


LETTERED_TICKETS_SQL = ft.with_combined(
    "SELECT DISTINCT Ticket FROM tagged WHERE regexp_matches(Ticket, '^[A-Z]')"
)


def lettered_ticket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket starting with a capital: size, survivors, rate; fully labelled tickets only."""
    rows = load_combined(spark, data_dir, ["Ticket"]).where(F.col("Ticket").rlike(patterns.LEAD_UPPER))
    per_ticket = rows.groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("group_size"),
        count_where(_y() == 1).alias("n_survived"),
        count_where(_y().isNull()).alias("n_na_survived"),
        label_rate().alias("survival_rate"),
    )
    return per_ticket.where(F.col("n_na_survived") == 0)


LETTERED_TICKET_OUTCOMES_SQL = ft.with_combined(
    "SELECT * FROM (SELECT Ticket, count(*) AS group_size, count(*) FILTER (WHERE Survived = 1) AS n_survived, "
    "count(*) FILTER (WHERE Survived IS NULL) AS n_na_survived, avg(Survived::DOUBLE) AS survival_rate "
    "FROM tagged WHERE regexp_matches(Ticket, '^[A-Z]') GROUP BY Ticket) WHERE n_na_survived = 0"
)


def prefix_outcomes(combined: DataFrame) -> DataFrame:
    rows = combined.withColumn("prefix", first_match("Ticket", patterns.TICKET_PREFIX)).where(
        F.col("prefix").isNotNull()
    )
    return rows.groupBy("prefix").agg(
        F.count(_y()).alias("n_labelled"),
        count_where(_y() == 1).alias("n_survived"),
        count_where(_y().isNotNull() & (F.col("Sex") == "female")).alias("n_labelled_female"),
        F.try_divide(count_where(_y() == 1).cast("double"), F.count(_y())).alias("survival_rate"),
    )


def ticket_prefix_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_outcomes(load_combined(spark, data_dir, ["Ticket", "Sex"]))


PREFIX_SQL = r"nullif(regexp_extract(Ticket, '^.+/([A-Za-z]+|\d+)|^[A-Za-z]+'), '')"
PREFIX_OUTCOMES_SQL = (
    f"SELECT {PREFIX_SQL} AS prefix, count(Survived) AS n_labelled, "
    "count(*) FILTER (WHERE Survived = 1) AS n_survived, "
    "count(*) FILTER (WHERE Survived IS NOT NULL AND Sex = 'female') AS n_labelled_female, "
    "(count(*) FILTER (WHERE Survived = 1))::DOUBLE / nullif(count(Survived), 0) AS survival_rate "
    f"FROM tagged WHERE {PREFIX_SQL} IS NOT NULL GROUP BY prefix"
)
TICKET_PREFIX_OUTCOMES_SQL = ft.with_combined(PREFIX_OUTCOMES_SQL)


def ticket_prefix_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean labelled rows and survivors over prefixes, each prefix weighing once."""
    per_prefix = prefix_outcomes(load_combined(spark, data_dir, ["Ticket", "Sex"]))
    return per_prefix.agg(
        F.avg("n_labelled").alias("avg_n"), F.avg("n_survived").alias("avg_survived")
    ).withColumn("prop_survived", F.try_divide(F.col("avg_survived"), F.col("avg_n")))


TICKET_PREFIX_OVERALL_SQL = ft.with_combined(
    "SELECT avg(n_labelled) AS avg_n, avg(n_survived) AS avg_survived, "
    f"avg(n_survived) / nullif(avg(n_labelled), 0) AS prop_survived FROM ({PREFIX_OUTCOMES_SQL})"
)


def class_counts(cond=None) -> list:
    cond = F.lit(True) if cond is None else cond
    return [count_where(cond & (F.col("Pclass") == k)).alias(f"nclass{k}") for k in (1, 2, 3)]


def numeric_ticket_length_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """By length of tickets starting with a digit, counting labelled rows only."""
    rows = load_combined(spark, data_dir, ["Ticket", "Sex", "Pclass"]).where(F.col("Ticket").rlike(patterns.LEAD_DIGIT))
    known = _y().isNotNull()
    return rows.groupBy(ticket_length().alias("ticket_length")).agg(
        F.count(_y()).alias("n_labelled"),
        count_where(_y() == 1).alias("n_survived"),
        count_where(known & (F.col("Sex") == "female")).alias("n_labelled_female"),
        F.try_divide(count_where(_y() == 1).cast("double"), F.count(_y())).alias("survival_rate"),
        *class_counts(known),
    )


NUMERIC_TICKET_LENGTH_LABELLED_SQL = ft.with_combined(
    "SELECT CAST(length(Ticket) AS INTEGER) AS ticket_length, count(Survived) AS n_labelled, "
    "count(*) FILTER (WHERE Survived = 1) AS n_survived, "
    "count(*) FILTER (WHERE Survived IS NOT NULL AND Sex = 'female') AS n_labelled_female, "
    "(count(*) FILTER (WHERE Survived = 1))::DOUBLE / nullif(count(Survived), 0) AS survival_rate, "
    "count(*) FILTER (WHERE Survived IS NOT NULL AND Pclass = 1) AS nclass1, "
    "count(*) FILTER (WHERE Survived IS NOT NULL AND Pclass = 2) AS nclass2, "
    "count(*) FILTER (WHERE Survived IS NOT NULL AND Pclass = 3) AS nclass3 "
    "FROM tagged WHERE regexp_matches(Ticket, '^[0-9]') GROUP BY ticket_length"
)


def length_outcomes_all_rows(rows: DataFrame) -> DataFrame:
    """By ticket length: all rows, survivors, survivors over all rows, rows per class."""
    return rows.groupBy(ticket_length().alias("ticket_length")).agg(
        F.count(F.lit(1)).alias("n"),
        count_where(_y() == 1).alias("n_survived"),
        (count_where(_y() == 1) / F.count(F.lit(1))).alias("rate_all_rows"),
        *class_counts(),
    )


def numeric_ticket_length_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_outcomes_all_rows(load_combined(spark, data_dir, ["Ticket", "Pclass"]).where(F.col("Ticket").rlike(patterns.LEAD_DIGIT)))


LENGTH_ALL_SQL = (
    "SELECT CAST(length(Ticket) AS INTEGER) AS ticket_length, count(*) AS n, "
    "count(*) FILTER (WHERE Survived = 1) AS n_survived, "
    "(count(*) FILTER (WHERE Survived = 1))::DOUBLE / count(*) AS rate_all_rows, "
    "count(*) FILTER (WHERE Pclass = 1) AS nclass1, count(*) FILTER (WHERE Pclass = 2) AS nclass2, "
    "count(*) FILTER (WHERE Pclass = 3) AS nclass3 FROM tagged {where} GROUP BY ticket_length"
)
NUMERIC_TICKET_LENGTH_ALL_SQL = ft.with_combined(LENGTH_ALL_SQL.format(where="WHERE regexp_matches(Ticket, '^[0-9]')"))


def ticket_length_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_outcomes_all_rows(load_combined(spark, data_dir, ["Ticket", "Pclass"]))


TICKET_LENGTH_ALL_SQL = ft.with_combined(LENGTH_ALL_SQL.format(where=""))


def ticket_length_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and survivors by ticket length, as long-format series for one chart."""
    wide = length_outcomes_all_rows(load_combined(spark, data_dir, ["Ticket", "Pclass"]))
    return wide.select(
        "ticket_length",
        F.explode(
            F.array(
                F.struct(F.lit("n").alias("series"), F.col("n").alias("value")),
                F.struct(F.lit("nsurvived").alias("series"), F.col("n_survived").alias("value")),
            )
        ).alias("s"),
    ).select("ticket_length", "s.series", "s.value")


TICKET_LENGTH_SERIES_SQL = ft.with_combined(
    "SELECT ticket_length, 'n' AS series, n AS value FROM ("
    + LENGTH_ALL_SQL.format(where="")
    + ") UNION ALL SELECT ticket_length, 'nsurvived', n_survived FROM ("
    + LENGTH_ALL_SQL.format(where="")
    + ")"
)


def count_by_leading_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_combined(spark, data_dir, ["Ticket"]).where(F.col("Ticket").rlike(patterns.LEAD_DIGIT))
    return rows.groupBy(ticket_digit().alias("digit")).agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_LEADING_DIGIT_SQL = ft.with_combined(
    "SELECT substr(Ticket, 1, 1) AS digit, count(*) AS n FROM tagged "
    "WHERE regexp_matches(Ticket, '^[0-9]') GROUP BY digit"
)


def tickets_starting_with_four(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_combined(spark, data_dir, ["Ticket", "Name"]).where(F.col("Ticket").startswith("4"))
    return rows.select("PassengerId", "Ticket", "Name", "Survived")


TICKETS_STARTING_WITH_FOUR_SQL = ft.with_combined(
    "SELECT PassengerId, Ticket, Name, Survived FROM tagged WHERE starts_with(Ticket, '4')"
)


def distinct_ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets, a missing ticket counting as one value."""
    combined = load_combined(spark, data_dir, ["Ticket"])
    return combined.agg(
        (F.count_distinct("Ticket") + F.max(F.col("Ticket").isNull().cast("int"))).cast("bigint").alias("n_tickets")
    )


DISTINCT_TICKET_COUNT_SQL = ft.with_combined(
    "SELECT count(DISTINCT Ticket) + max(CASE WHEN Ticket IS NULL THEN 1 ELSE 0 END) AS n_tickets FROM tagged"
)


def distinct_ticket_count_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ count of distinct tickets; with rsd 0.005 a 2% error is four standard errors."""
    combined = load_combined(spark, data_dir, ["Ticket"])
    return combined.agg(
        (F.approx_count_distinct("Ticket", rsd) + F.max(F.col("Ticket").isNull().cast("int"))).cast("bigint").alias("n_tickets")
    )


# --- group sizes ------------------------------------------------------------------------


def ticket_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.ticket_stats(load_combined(spark, data_dir, ["Ticket"]))


TICKET_GROUP_SUMMARY_SQL = ft.with_features(
    "SELECT DISTINCT Ticket, group_size, num_na_survived, num_survived, all_survived, all_died FROM features"
)


def count_by_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = ft.ticket_stats(load_combined(spark, data_dir, ["Ticket"]))
    return stats.groupBy("group_size").agg(F.sum("group_size").cast("bigint").alias("n"))


COUNT_BY_GROUP_SIZE_SQL = ft.with_features(
    "SELECT group_size, count(*) AS n FROM features GROUP BY group_size"
)


def people_by_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people (`c`) travel in groups of each size (`v`).

    n people have at most about the square root of 2n different group sizes, so
    one task can hold this table at any scale.
    """
    stats = ft.ticket_stats(load_combined(spark, data_dir, ["Ticket"]))
    return stats.groupBy(F.col("group_size").cast("double").alias("v")).agg(F.sum("group_size").cast("bigint").alias("c"))


def _size_range() -> list:
    return [F.min("v").alias("min"), (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"), F.max("v").alias("max")]


def group_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of group size over people: each ticket weighs by its size."""
    quartiles = F.percentile("v", [0.25, 0.5, 0.75], F.col("c")).alias("q")
    row = people_by_group_size(spark, data_dir).agg(*_size_range(), quartiles)
    return row.select("min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), "mean", F.col("q")[2].alias("q3"), "max")


GROUP_SIZE_SUMMARY_SQL = ft.with_features(
    "SELECT min(group_size)::DOUBLE AS min, quantile_cont(group_size, 0.25) AS q1, "
    "median(group_size)::DOUBLE AS median, avg(group_size) AS mean, "
    "quantile_cont(group_size, 0.75) AS q3, max(group_size)::DOUBLE AS max FROM features"
)


def group_size_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As `group_size_summary`, with quartiles that are group sizes themselves, not interpolated between two."""
    upto = Window.orderBy("v")
    ranked = people_by_group_size(spark, data_dir).select("v", "c", F.sum("c").over(upto).alias("upto"), F.sum("c").over(Window.partitionBy()).alias("n"))

    def quartile(p: float):
        return F.min(F.when(F.col("upto") >= F.round(1 + p * (F.col("n") - 1)), F.col("v")))

    row = ranked.agg(*_size_range(), quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"))
    return row.select("min", "q1", "median", "mean", "q3", "max")


def roster_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    top = first_rows(grouped_features(spark, data_dir), ["Name", "PassengerId"], 20)
    return top.select("position", "PassengerId", "Name", "Ticket", "group_size")


ROSTER_BY_NAME_SQL = ft.with_features(
    "SELECT CAST(row_number() OVER (ORDER BY Name, PassengerId) AS INTEGER) AS position, "
    "PassengerId, Name, Ticket, group_size FROM features ORDER BY Name, PassengerId LIMIT 20"
)


def roster_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    top = first_rows(grouped_features(spark, data_dir), ["Ticket", "PassengerId"], 20)
    return top.select("position", "PassengerId", "Ticket", "Name", "group_size", "family_size")


ROSTER_BY_TICKET_SQL = ft.with_features(
    "SELECT CAST(row_number() OVER (ORDER BY Ticket, PassengerId) AS INTEGER) AS position, "
    "PassengerId, Ticket, Name, group_size, family_size FROM features "
    "ORDER BY Ticket, PassengerId LIMIT 20"
)


def large_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = grouped_features(spark, data_dir).where(F.col("group_size") >= 3)
    return rows.select("PassengerId", "group_size", "Ticket", "Name", "Survived")


LARGE_GROUPS_SQL = ft.with_features(
    "SELECT PassengerId, group_size, Ticket, Name, Survived FROM features WHERE group_size >= 3"
)


def shared_ticket_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = grouped_features(spark, data_dir).where(F.col("group_size") >= 2)
    return rows.select("PassengerId", "group_size", "Ticket", "last_name", "family_size")


SHARED_TICKET_ROSTER_SQL = ft.with_features(
    "SELECT PassengerId, group_size, Ticket, last_name, family_size FROM features WHERE group_size >= 2"
)


def all_survived_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = grouped_features(spark, data_dir).where(F.col("all_survived") == "YES")
    return rows.select("PassengerId", "group_size", "Ticket")


ALL_SURVIVED_GROUPS_SQL = ft.with_features(
    "SELECT PassengerId, group_size, Ticket FROM features WHERE all_survived = 'YES'"
)


def shared_fate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = grouped_features(spark, data_dir).where(
        (F.col("group_size") >= 2) & ((F.col("all_survived") == "YES") | (F.col("all_died") == "YES"))
    )
    return rows.select("PassengerId", "group_size", "Ticket", "all_survived", "all_died")


SHARED_FATE_GROUPS_SQL = ft.with_features(
    "SELECT PassengerId, group_size, Ticket, all_survived, all_died FROM features "
    "WHERE group_size >= 2 AND (all_survived = 'YES' OR all_died = 'YES')"
)
