"""Married couples: two passengers sharing a surname, a ticket and nothing else.

A surname group marks a couple when it has exactly two rows, two titles, two
sexes and one ticket; each member must also have a spouse or sibling aboard
and an adult title. Surnames are heavily skewed, so the test is one grouped
aggregate per surname whose state is bounded: a row count plus the smallest
and largest row (as structs). When the count is 2 those two structs are the
whole group, so everything else, including each member's candidacy, is read
off the aggregate. Spark combines this map-side, a common surname costs one
partial row per task, and no row is joined back by surname.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.distinct import attach_distinct_counts
from cohortkit.plans import features as ft
from cohortkit.session import materialize
from cohortkit.sources.passengers import load_combined

# Titles that rule a row out of being a spouse.
NOT_SPOUSE_TITLES = ["Girl", "Miss.", "Master."]
MEMBER_FIELDS = ["PassengerId", "title", "Sex", "Ticket", "SibSp", "Survived"]


def _differ(a: Column, b: Column, field: str) -> Column:
    return ~a.getField(field).eqNullSafe(b.getField(field))


def _eligible(member: Column) -> Column:
    """A member may be a spouse: SibSp not 0 and a title other than the young ones."""
    sibsp_ok = F.coalesce(member.getField("SibSp") != 0, F.lit(False))
    title_ok = ~F.coalesce(member.getField("title").isin(NOT_SPOUSE_TITLES), F.lit(False))
    return sibsp_ok & title_ok


def pair_groups(rows: DataFrame, key: str = "last_name") -> DataFrame:
    """One row per two-row `key` group: both members and whether each is a candidate.

    `rows` needs `key` and the fields of `MEMBER_FIELDS`. A null key is a group.
    """
    member = F.struct(*[F.col(c) for c in MEMBER_FIELDS])
    groups = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min(member).alias("a"), F.max(member).alias("b")
    ).where(F.col("n") == 2)
    a, b = F.col("a"), F.col("b")
    shape = _differ(a, b, "title") & _differ(a, b, "Sex") & ~_differ(a, b, "Ticket")
    return groups.select(
        key,
        "a",
        "b",
        (shape & _eligible(a)).alias("a_candidate"),
        (shape & _eligible(b)).alias("b_candidate"),
    )


def _members(groups: DataFrame, key: str) -> DataFrame:
    """The two members of each group as rows, with their candidacy."""
    sides = F.array(
        F.struct(F.col("a").alias("m"), F.col("a_candidate").alias("candidate")),
        F.struct(F.col("b").alias("m"), F.col("b_candidate").alias("candidate")),
    )
    return groups.select(key, "complete", "pair_survivors", F.inline(sides))


def complete_pairs(rows: DataFrame, key: str = "last_name") -> DataFrame:
    """Groups whose two members are both candidates and both labelled."""
    groups = pair_groups(rows, key)
    a, b = F.col("a"), F.col("b")
    labelled = a.getField("Survived").isNotNull() & b.getField("Survived").isNotNull()
    survivors = (a.getField("Survived") == 1).cast("int") + (b.getField("Survived") == 1).cast("int")
    return groups.withColumn("complete", F.col("a_candidate") & F.col("b_candidate") & labelled).withColumn(
        "pair_survivors", F.when(labelled, survivors)
    )


def couple_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with surname, final title and the columns the couple test reads."""
    columns = ["Name", "Sex", "Age", "Pclass", "Ticket", "SibSp"]
    rows = ft.with_surname(ft.imputed(ft.stored_combined(spark, data_dir, columns)))
    return rows.select("last_name", *MEMBER_FIELDS)


def candidates(rows: DataFrame) -> DataFrame:
    """The rows that are one half of a couple; `rows` are as for `pair_groups`."""
    members = _members(complete_pairs(rows), "last_name")
    return members.where("candidate").select(
        F.col("m.PassengerId").alias("PassengerId"), "last_name",
        F.col("m.Ticket").alias("Ticket"), F.col("m.Sex").alias("Sex"),
    )


def couple_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates(couple_rows(spark, data_dir))


def surname_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger with the size of the surname's group and its different titles, sexes and tickets.

    They tell families from namesakes, also where more than two share a surname.
    """
    rows = materialize(couple_rows(spark, data_dir).select("PassengerId", "last_name", "title", "Sex", "Ticket"))
    counted = attach_distinct_counts(rows, "last_name", {"title": "n_titles", "Sex": "n_sexes", "Ticket": "n_tickets"}, size="surname_size")
    return counted.select("PassengerId", "last_name", "surname_size", "n_titles", "n_sexes", "n_tickets")


SURNAME_GROUPS_SQL = ft.with_features("""
SELECT PassengerId, last_name, count(*) OVER g AS surname_size,
       count(DISTINCT coalesce('=' || title, '')) OVER g AS n_titles, count(DISTINCT coalesce('=' || Sex, '')) OVER g AS n_sexes,
       count(DISTINCT coalesce('=' || Ticket, '')) OVER g AS n_tickets
FROM features WINDOW g AS (PARTITION BY last_name)""")


def complete_couples(spark: SparkSession, data_dir: str) -> DataFrame:
    members = _members(complete_pairs(couple_rows(spark, data_dir)).where("complete"), "last_name")
    return members.select(
        F.col("m.PassengerId").alias("PassengerId"), "last_name", F.col("m.Sex").alias("Sex"),
        F.col("m.Survived").alias("Survived"), F.col("pair_survivors").cast("int").alias("pair_survivors"),
    )


def couple_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in complete couples where both, neither or one partner survived.

    These count people, two per couple, so each total is even.
    """
    pairs = complete_pairs(couple_rows(spark, data_dir)).where("complete")
    s = F.col("pair_survivors")

    def people(k: int) -> Column:
        return (2 * F.count(F.when(s == k, F.lit(1)))).cast("bigint")

    return pairs.agg(
        people(2).alias("people_both_survived"),
        people(0).alias("people_both_died"),
        people(1).alias("people_one_survived"),
    )


def discordant_couple_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """In couples with exactly one survivor: the surviving men, and all people."""
    pairs = complete_pairs(couple_rows(spark, data_dir)).where(F.col("complete") & (F.col("pair_survivors") == 1))

    def man_survived(m: Column) -> Column:
        return ((m.getField("Sex") == "male") & (m.getField("Survived") == 1)).cast("int")

    return pairs.agg(
        F.coalesce(F.sum(man_survived(F.col("a")) + man_survived(F.col("b"))), F.lit(0)).cast("bigint").alias(
            "men_survived"
        ),
        (2 * F.count(F.lit(1))).cast("bigint").alias("people"),
    )


_COUPLE_CTES = """, g AS (
  SELECT last_name, count(*) AS n,
         count(DISTINCT title) + (count(*) > count(title))::INT AS nt,
         count(DISTINCT Sex) + (count(*) > count(Sex))::INT AS ns,
         count(DISTINCT Ticket) + (count(*) > count(Ticket))::INT AS nk
  FROM features GROUP BY last_name
), cand AS (
  SELECT f.* FROM features f JOIN g ON f.last_name IS NOT DISTINCT FROM g.last_name
  WHERE g.n = 2 AND g.nt = 2 AND g.ns = 2 AND g.nk = 1 AND f.SibSp <> 0
    AND NOT coalesce(f.title IN ('Girl', 'Miss.', 'Master.'), false)
), pairs AS (
  SELECT last_name, count(*) FILTER (WHERE Survived = 1) AS pair_survivors FROM cand
  GROUP BY last_name HAVING count(*) = 2 AND count(Survived) = 2
), complete AS (
  SELECT c.*, p.pair_survivors FROM cand c JOIN pairs p ON c.last_name IS NOT DISTINCT FROM p.last_name
)"""


def _couples_sql(select: str) -> str:
    return ft.with_features("").rstrip() + _COUPLE_CTES + "\n" + select


COUPLE_CANDIDATES_SQL = _couples_sql("SELECT PassengerId, last_name, Ticket, Sex FROM cand")
COMPLETE_COUPLES_SQL = _couples_sql(
    "SELECT PassengerId, last_name, Sex, Survived, CAST(pair_survivors AS INTEGER) AS pair_survivors FROM complete"
)
COUPLE_OUTCOMES_SQL = _couples_sql(
    "SELECT count(*) FILTER (WHERE pair_survivors = 2) AS people_both_survived, "
    "count(*) FILTER (WHERE pair_survivors = 0) AS people_both_died, "
    "count(*) FILTER (WHERE pair_survivors = 1) AS people_one_survived FROM complete"
)
DISCORDANT_COUPLE_SURVIVORS_SQL = _couples_sql(
    "SELECT count(*) FILTER (WHERE Sex = 'male' AND Survived = 1) AS men_survived, count(*) AS people "
    "FROM complete WHERE pair_survivors = 1"
)
