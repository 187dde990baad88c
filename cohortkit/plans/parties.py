"""What the fate of companions tells about a passenger, and how features relate to it.

Companions share a ticket. All that matters about a ticket fits in one row of
counts, so these jobs aggregate by ticket, which Spark combines map-side, and
never bring the members of a ticket together. Only `party_outlook`, which
reports passengers, puts counts back on rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import patterns
from cohortkit.functions.columns import count_where, first_match
from cohortkit.operators.rank import number_rows
from cohortkit.plans import features as ft
from cohortkit.plans.tickets import PREFIX_SQL
from cohortkit.session import materialize
from cohortkit.sources.passengers import load_combined

CHILD_TITLES = ["Master.", "Girl"]
ADULT_TITLES = ["Mr.", "Mrs.", "Miss."]
# Numbers of companions from here on are one class.
MANY_COMPANIONS = 3
COMPARED_FEATURES = ["Sex", "Pclass", "Embarked", "title", "deck", "family_size", "group_size", "age_na", "age_estimated"]
RELEVANT_FEATURES = [*COMPARED_FEATURES, "ticket_prefix"]


def _outcome(n: Column, survived: Column) -> Column:
    """What became of `n` people of whom `survived` survived."""
    return F.when(n == 0, "none").when(survived == n, "all_survived").when(survived == 0, "all_died").otherwise("mixed")


def _rate() -> Column:
    return (F.col("n_survived") / F.col("n_labelled")).alias("survival_rate")


def party_outcome_rates(stats: DataFrame) -> DataFrame:
    """Survival of labelled passengers by number and outcome of their labelled companions.

    `stats` has one row per ticket. A survivor's companions are all other
    labelled members, one survivor fewer; a victim's include every survivor. So
    two rows per ticket stand for all its members.
    """
    labelled, survived = F.col("group_size") - F.col("num_na_survived"), F.col("num_survived")
    members = F.array(
        F.struct(survived.alias("n"), survived.alias("n_lived"), (survived - 1).alias("others_survived")),
        F.struct((labelled - survived).alias("n"), F.lit(0).cast("bigint").alias("n_lived"), survived.alias("others_survived")),
    )
    rows = stats.select((labelled - 1).alias("others"), F.inline(members)).where("n > 0")
    by_outcome = rows.groupBy(
        F.least("others", F.lit(MANY_COMPANIONS)).cast("int").alias("companions"), _outcome(F.col("others"), F.col("others_survived")).alias("outcome")
    )
    totals = by_outcome.agg(F.sum("n").alias("n_labelled"), F.sum("n_lived").alias("n_survived"))
    return totals.select("companions", "outcome", "n_labelled", "n_survived", _rate())


def survival_by_party_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a passenger is to survive, given that the others on the ticket did or did not."""
    return party_outcome_rates(ft.ticket_stats(load_combined(spark, data_dir, ["Ticket"])))


_PARTY_RATES_SQL = f""", others AS (
  SELECT *, group_size - num_na_survived - (Survived IS NOT NULL)::INT AS n_others,
         num_survived - coalesce(Survived = 1, false)::INT AS others_survived FROM features
), outcomes AS (
  SELECT *, CAST(least(n_others, {MANY_COMPANIONS}) AS INTEGER) AS companions,
         CASE WHEN n_others = 0 THEN 'none' WHEN others_survived = n_others THEN 'all_survived'
              WHEN others_survived = 0 THEN 'all_died' ELSE 'mixed' END AS outcome FROM others
), rates AS (
  SELECT companions, outcome, count(*) AS n_labelled, count(*) FILTER (WHERE Survived = 1) AS n_survived,
         avg((Survived = 1)::INT) AS survival_rate
  FROM outcomes WHERE Survived IS NOT NULL GROUP BY ALL
)"""
SURVIVAL_BY_PARTY_OUTCOME_SQL = ft.with_features("").rstrip() + _PARTY_RATES_SQL + "\nSELECT * FROM rates"


def party_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled passengers, first those whose companions' fate promises most.

    The rate is that of labelled passengers with the same number and outcome of
    companions; there are ten such classes at most, so they are broadcast.
    """
    combined = ft.stored_combined(spark, data_dir, ["Ticket"])
    stats = materialize(ft.ticket_stats(combined))
    rates = party_outcome_rates(stats).select(F.col("companions").alias("class"), "outcome", "survival_rate")
    rows = ft.attach_ticket_stats(combined, stats).where(F.col("Survived").isNull())
    rows = rows.select("PassengerId", "Ticket", (F.col("group_size") - F.col("num_na_survived")).alias("companions"), F.col("num_survived").alias("companions_survived"))
    rows = rows.withColumn("class", F.least("companions", F.lit(MANY_COMPANIONS)).cast("int")).withColumn("outcome", _outcome(F.col("companions"), F.col("companions_survived")))
    rated = materialize(rows.join(F.broadcast(rates), ["class", "outcome"], "left").drop("class", "outcome"))
    numbered = number_rows(rated, "survival_rate", "PassengerId")
    return numbered.select("position", "PassengerId", "Ticket", "companions", "companions_survived", "survival_rate")


PARTY_OUTLOOK_SQL = ft.with_features("").rstrip() + _PARTY_RATES_SQL + """
SELECT row_number() OVER (ORDER BY r.survival_rate DESC NULLS LAST, PassengerId) AS position, PassengerId, Ticket,
       n_others AS companions, others_survived AS companions_survived, r.survival_rate
FROM outcomes o LEFT JOIN rates r ON o.companions = r.companions AND o.outcome = r.outcome WHERE o.Survived IS NULL"""


def _family_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with parents or children aboard, with their final titles."""
    combined = ft.stored_combined(spark, data_dir, ["Name", "Sex", "Age", "Pclass", "SibSp", "Parch", "Ticket"])
    return ft.imputed(combined).where(F.col("Parch") > 0)


def parent_rate_by_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a parent is to survive, given that their children on the ticket did or did not."""
    rows = _family_rows(spark, data_dir).where(F.col("Survived").isNotNull())
    parent, child, lived = F.col("title").isin(ADULT_TITLES), F.col("title").isin(CHILD_TITLES), F.col("Survived") == 1
    by_sex = rows.groupBy("Ticket", "Sex").agg(
        count_where(parent).alias("n"), count_where(parent & lived).alias("n_lived"), count_where(child).alias("young"), count_where(child & lived).alias("young_lived")
    )
    # One entry per sex and ticket.
    tickets = by_sex.groupBy("Ticket").agg(
        F.sum("young").alias("young"), F.sum("young_lived").alias("young_lived"), F.collect_list(F.struct("Sex", "n", "n_lived")).alias("parents")
    )
    parents = tickets.where("young > 0").select(_outcome(F.col("young"), F.col("young_lived")).alias("children"), F.inline("parents")).where("n > 0")
    totals = parents.groupBy("Sex", "children").agg(F.sum("n").alias("n_parents"), F.sum("n_lived").alias("n_survived"))
    return totals.withColumn("survival_rate", F.col("n_survived") / F.col("n_parents"))


PARENT_RATE_BY_CHILDREN_SQL = ft.with_features("""
, family AS (SELECT * FROM features WHERE Survived IS NOT NULL AND Parch > 0
), young AS (
  SELECT Ticket, CASE WHEN min(Survived) = 1 THEN 'all_survived' WHEN max(Survived) = 0 THEN 'all_died' ELSE 'mixed' END AS children
  FROM family WHERE title IN ('Master.', 'Girl') GROUP BY Ticket
)
SELECT f.Sex, y.children, count(*) AS n_parents, count(*) FILTER (WHERE Survived = 1) AS n_survived,
       avg((Survived = 1)::INT) AS survival_rate
FROM family f JOIN young y ON f.Ticket IS NOT DISTINCT FROM y.Ticket
WHERE f.title IN ('Mr.', 'Mrs.', 'Miss.') GROUP BY ALL""")


def wife_rate_by_family_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a wife is to survive, given whether her husband and a child of theirs survived.

    A family is a ticket with exactly one wife and one husband. With one of
    each, the largest label among wives is the wife's own.
    """
    spouse, label, title = F.col("SibSp") > 0, F.col("Survived"), F.col("title")
    wife, husband = spouse & (title == "Mrs."), spouse & (title == "Mr.")
    families = _family_rows(spark, data_dir).groupBy("Ticket").agg(
        count_where(wife).alias("wives"),
        count_where(husband).alias("husbands"),
        F.max(F.when(wife, label)).alias("wife"),
        F.max(F.when(husband, label)).alias("husband"),
        F.max(F.when(title.isin(CHILD_TITLES), label)).alias("child"),
    )
    known = families.where("wives = 1 AND husbands = 1 AND wife IS NOT NULL AND husband IS NOT NULL AND child IS NOT NULL")
    by_fate = known.groupBy((F.col("husband") == 1).alias("husband_survived"), (F.col("child") == 1).alias("child_survived"))
    totals = by_fate.agg(F.count(F.lit(1)).alias("n_wives"), count_where(F.col("wife") == 1).alias("n_survived"))
    return totals.withColumn("survival_rate", F.col("n_survived") / F.col("n_wives"))


WIFE_RATE_BY_FAMILY_OUTCOME_SQL = ft.with_features("""
, family AS (
  SELECT Ticket, list(Survived) FILTER (WHERE title = 'Mrs.' AND SibSp > 0) AS wives,
         list(Survived) FILTER (WHERE title = 'Mr.' AND SibSp > 0) AS husbands,
         max(Survived) FILTER (WHERE title IN ('Master.', 'Girl')) AS child
  FROM features WHERE Parch > 0 GROUP BY Ticket
)
SELECT husbands[1] = 1 AS husband_survived, child = 1 AS child_survived, count(*) AS n_wives,
       count(*) FILTER (WHERE wives[1] = 1) AS n_survived, avg((wives[1] = 1)::INT) AS survival_rate
FROM family WHERE len(wives) = 1 AND len(husbands) = 1 AND wives[1] IS NOT NULL AND husbands[1] IS NOT NULL AND child IS NOT NULL
GROUP BY ALL""")


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger with all features, the ticket prefix included."""
    columns = ["Name", "Sex", "Age", "Pclass", "SibSp", "Parch", "Ticket", "Cabin", "Embarked"]
    combined = ft.stored_combined(spark, data_dir, columns)
    rows = ft.attach_ticket_stats(ft.row_features(ft.imputed(combined)), ft.ticket_stats(combined))
    return rows.withColumn("ticket_prefix", first_match("Ticket", patterns.TICKET_PREFIX))


def _feature_values(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    """(feature, value, train_test, Survived) of every row and feature, values as text."""
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value")) for name in features))
    return feature_rows(spark, data_dir).select("train_test", "Survived", F.inline(pairs))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike labelled and unlabelled passengers are, feature by feature.

    feature_distance is half the summed difference of the value shares: 0 for
    equal splits, 1 for splits that share no value.
    """
    values = _feature_values(spark, data_dir, COMPARED_FEATURES).groupBy("feature", "value")
    counts = values.agg(*(count_where(F.col("train_test") == split).alias(f"n_{split}") for split in ("train", "test")))
    in_feature = Window.partitionBy("feature")  # one row per value
    shares = counts.select("*", *(F.try_divide(f"n_{split}", F.sum(f"n_{split}").over(in_feature)).alias(f"{split}_share") for split in ("train", "test")))
    return shares.withColumn("feature_distance", F.sum(F.abs(F.col("train_share") - F.col("test_share"))).over(in_feature) / 2)


def _values_sql(features: list[str]) -> str:
    parts = (f"SELECT '{name}' AS feature, CAST({name} AS VARCHAR) AS value, train_test, Survived FROM prefixed" for name in features)
    return f"\n, prefixed AS (SELECT *, {PREFIX_SQL} AS ticket_prefix FROM features\n), vals AS (" + "\nUNION ALL ".join(parts) + ")"


SPLIT_BALANCE_SQL = ft.with_features(_values_sql(COMPARED_FEATURES) + """, counts AS (
  SELECT feature, value, count(*) FILTER (WHERE train_test = 'train') AS n_train,
         count(*) FILTER (WHERE train_test = 'test') AS n_test FROM vals GROUP BY feature, value
), shares AS (
  SELECT *, n_train / nullif(sum(n_train) OVER (PARTITION BY feature), 0) AS train_share,
         n_test / nullif(sum(n_test) OVER (PARTITION BY feature), 0) AS test_share FROM counts
)
SELECT *, sum(abs(train_share - test_share)) OVER (PARTITION BY feature) / 2 AS feature_distance FROM shares""")


def _entropy(positive: Column, n: Column) -> Column:
    """Entropy in bits of a two-way outcome; 0 if only one occurs."""
    p = positive / n
    return F.when((positive > 0) & (positive < n), -p * F.log2(p) - (1 - p) * F.log2(1 - p)).otherwise(0.0)


def feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature tells about survival: its information gain in bits over labelled rows."""
    labelled = _feature_values(spark, data_dir, RELEVANT_FEATURES).where(F.col("Survived").isNotNull())
    values = labelled.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"), count_where(F.col("Survived") == 1).alias("k"))
    totals = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum(F.col("n") * _entropy(F.col("k"), F.col("n"))).alias("within")
    )
    gain = F.greatest(_entropy(F.col("k"), F.col("n")) - F.col("within") / F.col("n"), F.lit(0.0))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, RELEVANT_FEATURES))).alias("feature"))
    found = names.join(totals.select("feature", "n_values", gain.alias("information_gain")), "feature", "left")
    return found.select("feature", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"), "information_gain")


FEATURE_RELEVANCE_SQL = ft.with_features(_values_sql(RELEVANT_FEATURES) + """, counts AS (
  SELECT feature, value, count(*) AS n, entropy(Survived) AS h FROM vals WHERE Survived IS NOT NULL GROUP BY feature, value
), whole AS (SELECT entropy(Survived) AS h FROM features WHERE Survived IS NOT NULL)
SELECT feature, count(*) AS n_values, greatest((SELECT h FROM whole) - sum(n * h) / sum(n), 0) AS information_gain
FROM counts GROUP BY feature""")
