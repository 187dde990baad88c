"""The whole passenger list in the order of travelling parties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.lookup import attach_by_key
from cohortkit.operators.rank import sort_keys
from cohortkit.plans import features as ft
from cohortkit.sources.positions import with_positions
from cohortkit.sources.versions import replace_table, table_folder

ROSTER_COLUMNS = ["PassengerId", "group_size", "family_size", "Ticket", "last_name", "ticket_surnames", "Name"]


def distinct_per_group(df: DataFrame, group: str, value: str, name: str, size: str) -> DataFrame:
    """One row per group: `name`, its distinct values, a null counting as one, and `size`, its rows.

    Equal values are combined before and after they are dealt out by group and
    value, so a group's rows never meet in one task; only the number of its
    values and their rows are added up.
    """
    values = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    return values.groupBy(group).agg(F.count(F.lit(1)).alias(name), F.sum("_n").alias(size))


def write_roster(combined: DataFrame, table_dir: str) -> DataFrame:
    """Write all passengers by party size, ticket and surname, and return them with `position` from 1.

    Rows lie in the stored table in this order, and their positions follow from
    their places in its files. `combined` is read twice, so it should be stored.
    """
    rows = ft.with_surname(ft.with_family_size(combined))
    parties = distinct_per_group(rows, "Ticket", "last_name", "ticket_surnames", "group_size")
    listed = attach_by_key(rows, parties, ["Ticket"], weight="group_size", values=["group_size", "ticket_surnames"])
    order = sort_keys(["group_size", "Ticket", "last_name", "PassengerId"])
    written = replace_table(listed.select(*ROSTER_COLUMNS).orderBy(*order), table_dir)
    return with_positions(written).select("position", *ROSTER_COLUMNS)


def passenger_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who travels with whom: every passenger of both tables, one party after the other."""
    combined = ft.stored_combined(spark, data_dir, ["Name", "SibSp", "Parch", "Ticket"])
    return write_roster(combined, table_folder(spark, data_dir, "passenger-roster"))


PASSENGER_ROSTER_SQL = ft.with_features("""
SELECT row_number() OVER (ORDER BY group_size, Ticket, last_name NULLS LAST, PassengerId) AS position,
       PassengerId, group_size, family_size, Ticket, last_name, ticket_surnames, Name
FROM features JOIN (SELECT Ticket, count(DISTINCT last_name) + max(CASE WHEN last_name IS NULL THEN 1 ELSE 0 END)
                    AS ticket_surnames FROM features GROUP BY Ticket) USING (Ticket)""")
