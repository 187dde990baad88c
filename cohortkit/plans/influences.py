"""Which features matter for survival: cohorts that stand out, and effects beyond sex and class.

Both jobs count labelled passengers once per combination of feature values.
Everything after that works on these counts, whose number depends on how many
values the features have, not on how many passengers there are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_where, null_safe_equal
from cohortkit.plans import couples
from cohortkit.plans import features as ft
from cohortkit.plans.parties import RELEVANT_FEATURES, feature_rows
from cohortkit.plans.tickets import PREFIX_SQL
from cohortkit.session import materialize

MAX_COHORT_FEATURES = 3
ADJUSTED_FEATURES = ["Embarked", "title", "deck", "family_size", "group_size", "ticket_prefix", "couple"]
STRATA = ["Sex", "Pclass"]
COUPLE_KEY = ["PassengerId", "last_name", "Sex"]


def _pairs(features: list[str]) -> F.Column:
    return F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value")) for name in features))


def search_cohorts(rows: DataFrame, features: list[str], label: str = "Survived") -> DataFrame:
    """Every cohort of labelled rows with the same values in one to three of `features`.

    `score` tells how far a cohort's survivors differ from the number expected
    at the overall rate, in relation to chance: positive where more survived.
    It is null if all rows have one outcome.
    """
    names = sorted(features)
    counts = rows.where(F.col(label).isNotNull()).groupBy(*names).agg(F.count(F.lit(1)).alias("n"), count_where(F.col(label) == 1).alias("s"))
    counts = materialize(counts)
    chosen = [list(places) for size in range(1, MAX_COHORT_FEATURES + 1) for places in combinations(range(len(names)), size)]
    places = F.explode(F.array(*(F.array(*map(F.lit, some)) for some in chosen))).alias("places")
    split = counts.select("n", "s", _pairs(names).alias("pairs"), places)
    parts = [F.get("pairs", F.get("places", F.lit(k))) for k in range(MAX_COHORT_FEATURES)]
    keys = [part.getField(field).alias(f"{field}_{k}") for k, part in enumerate(parts, start=1) for field in ("feature", "value")]
    cohorts = split.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    totals = counts.agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))  # one row
    n, s, all_n, all_s = (F.col(c).cast("decimal(18,0)") for c in ("n", "s", "all_n", "all_s"))
    spread = F.sqrt(F.col("n").cast("double") * F.col("all_s") * (F.col("all_n") - F.col("all_s")))
    score = F.try_divide((s * all_n - n * all_s).cast("double"), spread)
    return cohorts.crossJoin(F.broadcast(totals)).select(
        *(f"{field}_{k}" for k in range(1, MAX_COHORT_FEATURES + 1) for field in ("feature", "value")),
        "n", "s", (F.col("s") / F.col("n")).alias("survival_rate"), score.alias("score"),
    )


def cohort_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cohorts of up to three features, with how much their survival stands out."""
    return search_cohorts(feature_rows(spark, data_dir), RELEVANT_FEATURES)


def _values_sql(features: list[str], source: str) -> str:
    return "\nUNION ALL ".join(f"SELECT r, Sex, Pclass, Survived, '{name}' AS feature, CAST({name} AS VARCHAR) AS value FROM {source}" for name in features)


COHORT_SEARCH_SQL = ft.with_features(f""", labelled AS MATERIALIZED (
  SELECT *, {PREFIX_SQL} AS ticket_prefix, row_number() OVER () AS r FROM features WHERE Survived IS NOT NULL
), vals AS MATERIALIZED ({_values_sql(RELEVANT_FEATURES, "labelled")}
), cohorts AS (
  SELECT feature AS feature_1, value AS value_1, NULL AS feature_2, NULL AS value_2, NULL AS feature_3, NULL AS value_3, Survived FROM vals
  UNION ALL SELECT a.feature, a.value, b.feature, b.value, NULL, NULL, a.Survived FROM vals a JOIN vals b ON a.r = b.r AND a.feature < b.feature
  UNION ALL SELECT a.feature, a.value, b.feature, b.value, c.feature, c.value, a.Survived
  FROM vals a JOIN vals b ON a.r = b.r AND a.feature < b.feature JOIN vals c ON a.r = c.r AND b.feature < c.feature
), counts AS (
  SELECT * EXCLUDE (Survived), count(*) AS n, count(*) FILTER (WHERE Survived = 1) AS s FROM cohorts GROUP BY ALL
), whole AS (SELECT count(*) AS all_n, count(*) FILTER (WHERE Survived = 1) AS all_s FROM labelled)
SELECT counts.*, s / n AS survival_rate,
       (s * all_n - n * all_s) / nullif(sqrt(n::DOUBLE * all_s * (all_n - all_s)), 0) AS score FROM counts, whole""")


def adjusted_rates(rows: DataFrame, features: list[str], strata: list[str], label: str = "Survived") -> DataFrame:
    """Per value of each feature: its survivors, and those expected from the rates of its `strata`.

    A ratio above 1 means that more survived than the strata explain. For each
    feature, expected and actual survivors have the same total.
    """
    known = rows.where(F.col(label).isNotNull()).select(*(F.col(c).alias(f"stratum_{c}") for c in strata), label, F.inline(_pairs(features)))
    keys = [f"stratum_{c}" for c in strata]
    counts = known.groupBy("feature", "value", *keys).agg(F.count(F.lit(1)).alias("n"), count_where(F.col(label) == 1).alias("s"))
    stratum = Window.partitionBy("feature", *keys)  # one row per value
    expected = F.col("n") * F.sum("s").over(stratum) / F.sum("n").over(stratum)
    totals = counts.withColumn("expected", expected).groupBy("feature", "value").agg(
        F.sum("n").alias("n_labelled"), F.sum("s").alias("n_survived"), F.sum("expected").alias("expected_survivors")
    )
    return totals.withColumn("ratio", F.try_divide(F.col("n_survived").cast("double"), "expected_survivors"))


def with_couple(rows: DataFrame) -> DataFrame:
    """`rows` with `couple`: 'YES' for one half of a married couple on one ticket, else 'NO'."""
    found = couples.candidates(rows).select(*(F.col(c).alias(f"couple_{c}") for c in COUPLE_KEY), F.lit("YES").alias("found"))
    same = null_safe_equal([F.col(c) for c in COUPLE_KEY], [F.col(f"couple_{c}") for c in COUPLE_KEY])
    return rows.join(found, same, "left").select(*rows.columns, F.coalesce("found", F.lit("NO")).alias("couple"))


def adjusted_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether port, title, deck, family, ticket or marriage matter beyond sex and class.

    Finding couples moves rows by surname and id. Each feature is counted by
    itself, so only what the couples need is moved, and the other features are
    counted where the rows lie.
    """
    of_rows = [name for name in ADJUSTED_FEATURES if name != "couple"]
    needed = dict.fromkeys([*STRATA, *of_rows, *COUPLE_KEY, *couples.MEMBER_FIELDS])
    rows = materialize(feature_rows(spark, data_dir).select(*needed))
    return adjusted_rates(rows, of_rows, STRATA).unionByName(adjusted_rates(with_couple(rows), ["couple"], STRATA))


ADJUSTED_SURVIVAL_SQL = ft.with_features(f""", labelled AS MATERIALIZED (
  SELECT f.*, {PREFIX_SQL.replace("Ticket", "f.Ticket")} AS ticket_prefix, 0 AS r, CASE WHEN c.found THEN 'YES' ELSE 'NO' END AS couple
  FROM features f LEFT JOIN (SELECT *, true AS found FROM ({couples.COUPLE_CANDIDATES_SQL})) c
    ON f.PassengerId IS NOT DISTINCT FROM c.PassengerId AND f.last_name IS NOT DISTINCT FROM c.last_name AND f.Sex IS NOT DISTINCT FROM c.Sex
  WHERE f.Survived IS NOT NULL
), rates AS (SELECT Sex, Pclass, avg((Survived = 1)::INT) AS rate FROM labelled GROUP BY ALL
), vals AS ({_values_sql(ADJUSTED_FEATURES, "labelled")})
SELECT feature, value, count(*) AS n_labelled, count(*) FILTER (WHERE Survived = 1) AS n_survived, sum(rate) AS expected_survivors,
       count(*) FILTER (WHERE Survived = 1) / nullif(sum(rate), 0) AS ratio
FROM vals v JOIN rates r ON v.Sex IS NOT DISTINCT FROM r.Sex AND v.Pclass IS NOT DISTINCT FROM r.Pclass GROUP BY ALL""")
