"""Prediction with and without ticket companions. All passengers are made up for the tests."""

import random

from pyspark.sql import functions as F

from cohortkit.plans import ticket_benefit
from cohortkit.plans.ticket_benefit import compare_feature_sets
from cohortkit.sources.passengers import tag_split
from fixture import TRAIN_SCHEMA


def _passengers(spark, n=1500):
    """Parties of three that share one fate, which their own values do not tell."""
    rng, rows = random.Random(6), []
    for party in range(n // 3):
        fate = rng.random() < 0.4
        for k in range(3):
            sex = rng.choice(["male", "female"])
            rows.append((3 * party + k, int(fate), rng.choice([1, 2, 3]), f"Moss, {'Mr.' if sex == 'male' else 'Mrs.'} A", sex, None if k else 30.0, 0, 0, f"T{party}", 9.0, ""))
    return tag_split(spark.createDataFrame(rows, TRAIN_SCHEMA).withColumn("Embarked", F.lit("S")))


def _totals(report):
    return {row["features"]: tuple(row)[1:] for row in report.groupBy("features").agg(F.sum("n_passengers"), F.sum("n_correct_baseline"), F.sum("n_correct")).collect()}


def test_companions_help_where_parties_share_a_fate(spark):
    passengers = _passengers(spark)
    report = compare_feature_sets(passengers)
    assert report.count() == 10
    totals = _totals(report)
    n, guessed, correct = totals["person_and_ticket"]
    assert n == 1500 and correct > 0.95 * n
    assert abs(totals["person"][2] - guessed) < 0.1 * n


def test_a_fold_never_learns_its_own_labels(spark):
    # Everyone on a ticket is in one fold, so nothing is known of companions.
    passengers = _passengers(spark, 900).withColumn("PassengerId", F.expr("5 * PassengerId + cast(substr(Ticket, 2) as int) % 5"))
    totals = _totals(compare_feature_sets(passengers))
    assert totals["person_and_ticket"][2] < 0.75 * 900


def test_too_few_passengers(spark):
    one = _passengers(spark, 3).where("PassengerId = 1")
    assert [tuple(row)[1:] for row in compare_feature_sets(one).collect()] == [(1, 1, 0, 0)] * 2
    assert compare_feature_sets(one.limit(0)).count() == 0


def test_own_values_are_hashed_once_for_all_models(spark, monkeypatch):
    made, plain = [], ticket_benefit.FeatureHasher

    def hasher(**settings):
        made.append(settings["inputCols"])
        return plain(**settings)

    monkeypatch.setattr(ticket_benefit, "FeatureHasher", hasher)
    assert compare_feature_sets(_passengers(spark, 60)).count() == 10
    assert made == [ticket_benefit.PERSON]
