"""Whether knowing a passenger's ticket companions improves the prediction of survival.

Labelled passengers are dealt to folds by their id, and each fold is predicted
by models that learned from the others: one from the passenger's own values,
one that also knows the ticket group. What happened to companions is counted
per ticket and fold, so a fold's labels can be taken out of every count again,
and so can a passenger's own. A passenger's own values are the same for every
model, so they become a vector once, which is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_where
from cohortkit.operators.lookup import attach_by_key
from cohortkit.plans import features as ft
from cohortkit.session import materialize, stored
from cohortkit.sources.passengers import load_combined

FOLDS = 5
PERSON = ["Sex", "title", "Pclass", "deck", "Embarked", "age_na", "Age", "SibSp", "Parch", "Fare"]
# Labelled companions are told apart up to this many.
MOST_KNOWN = 3
TICKET = ["group_size", "alone", "in_company", *(f"known_{k}" for k in range(MOST_KNOWN + 1)), "companions_fate"]
FEATURE_SETS = {"person": ["person"], "person_and_ticket": ["person", *TICKET]}
# Places of a passenger's own hashed values; the categories are few, so collisions are rare.
HASHED_FEATURES = 1024


def _labelled_rows(combined: DataFrame) -> DataFrame:
    """Labelled passengers with fold, own values, and labels and survivors of their ticket by fold."""
    fold, label = F.pmod("PassengerId", F.lit(FOLDS)).cast("int"), F.col("Survived")
    of_fold = [fold == k for k in range(FOLDS)]
    stats = stored(combined.groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.array(*(count_where(here & label.isNotNull()) for here in of_fold)).alias("labels"),
        F.array(*(count_where(here & (label == 1)) for here in of_fold)).alias("survivors"),
    ), "ticket-outcomes")
    rows = ft.row_features(ft.titled(combined)).where(label.isNotNull() & fold.isNotNull()).withColumn("fold", fold)
    attached = attach_by_key(rows, stats, ["Ticket"], weight="group_size", values=["group_size", "labels", "survivors"])
    numbers = [F.col(c).cast("double").alias(c) for c in ("Age", "SibSp", "Parch", "Fare", "group_size")]
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in ("Sex", "title", "Pclass", "deck", "Embarked", "age_na")]
    values = attached.select("fold", label.cast("double").alias("label"), "labels", "survivors", *numbers, *texts)
    hasher = FeatureHasher(inputCols=PERSON, outputCol="person", numFeatures=HASHED_FEATURES)
    return hasher.transform(values).select("fold", "label", "labels", "survivors", "group_size", "person")


def _without_fold(rows: DataFrame, fold: int) -> DataFrame:
    """`rows` with what is known of companions if the labels of `fold` are not."""

    def others(counts: str, own: Column) -> Column:
        of_others = (F.get(counts, F.lit(k)) for k in range(FOLDS) if k != fold)
        return reduce(Column.__add__, of_others) - F.when(F.col("fold") == fold, 0).otherwise(own)

    rows = rows.select("*", others("labels", F.lit(1)).alias("known"), others("survivors", F.col("label").cast("int")).alias("survived"))
    known, survived, alone = F.col("known"), F.col("survived"), F.col("group_size") == 1
    return rows.select(
        "fold", "label", "person", "group_size",
        alone.cast("double").alias("alone"),
        (~alone).cast("double").alias("in_company"),
        *((F.least(known, F.lit(MOST_KNOWN)) == k).cast("double").alias(f"known_{k}") for k in range(MOST_KNOWN + 1)),
        # From -1, all died, to 1, all survived; nearer to 0 where few are known.
        ((2 * survived - known) / (known + 1)).alias("companions_fate"),
    )


def compare_feature_sets(combined: DataFrame) -> DataFrame:
    """Per feature set and fold: its passengers, and how many a model and a plain guess got right.

    The guess is the commoner outcome of the other folds; it gets nobody right
    if both are equally common. Neither does a model without other folds to
    learn from. Passengers without an id are in no fold.
    """
    rows = stored(_labelled_rows(combined), "labelled-vectors")
    counts = materialize(rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), count_where(F.col("label") == 1).alias("s")))
    folds = sorted(row["fold"] for row in counts.select("fold").collect())  # five at most
    scored = []
    for fold in folds if len(folds) > 1 else []:
        known = _without_fold(rows, fold)
        for name, columns in FEATURE_SETS.items():
            vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(known).select("fold", "label", "features")
            model = LogisticRegression(maxIter=30, regParam=0.01).fit(vectors.where(F.col("fold") != fold))
            # Only predictions are counted, so probabilities need not be worked out.
            model.setRawPredictionCol("").setProbabilityCol("")
            correct = model.transform(vectors.where(F.col("fold") == fold)).agg(count_where(F.col("prediction") == F.col("label")).alias("n_correct"))
            scored.append(correct.select(F.lit(name).alias("features"), F.lit(fold).alias("fold"), "n_correct"))
    everyone = Window.partitionBy()  # one row per fold
    other_n, other_s = (F.sum(c).over(everyone) - F.col(c) for c in ("n", "s"))
    guessed = F.when(2 * other_s > other_n, F.col("s")).when(2 * other_s < other_n, F.col("n") - F.col("s")).otherwise(0)
    names = F.explode(F.array(*map(F.lit, FEATURE_SETS))).alias("features")
    report = counts.select("fold", F.col("n").alias("n_passengers"), guessed.alias("n_correct_baseline")).select("*", names)
    if scored:
        report = report.join(reduce(DataFrame.unionByName, scored), ["features", "fold"], "left")
    else:
        report = report.withColumn("n_correct", F.lit(0))
    return report.select("features", "fold", *(F.col(c).cast("bigint").alias(c) for c in ("n_passengers", "n_correct_baseline", "n_correct")))


def ticket_feature_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well survival is predicted with and without the ticket group."""
    return compare_feature_sets(stored(load_combined(spark, data_dir), "all-passengers"))
