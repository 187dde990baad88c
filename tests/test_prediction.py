from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import functions as F

from cohortkit.plans import features as ft
from cohortkit.plans import manifest, prediction
from cohortkit.plans.prediction import fit_survival_model, model_frame, predict
from cohortkit.sources.passengers import combine_splits, load_combined
from fixture import fixture_tables


def test_held_out_accuracy_beats_the_majority_class(spark, data_root):
    frame = model_frame(ft.feature_table(load_combined(spark, f"{data_root}/sf0.01")))
    labelled = frame.where(F.col("label").isNotNull())
    held_out = F.abs(F.xxhash64("PassengerId")) % 5 == 0
    model = fit_survival_model(labelled.where(~held_out))
    scored = predict(model, labelled.where(held_out)).join(labelled.select("PassengerId", "label"), "PassengerId")
    stats = scored.agg(
        F.avg((F.col("Survived") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_share"),
    ).first()
    majority = max(stats["positive_share"], 1 - stats["positive_share"])
    assert stats["accuracy"] > majority + 0.02


def test_accuracy_query_holds_out_a_fifth_and_beats_the_baseline(spark, data_root):
    from cohortkit.plans.prediction import survival_prediction_accuracy

    folder = f"{data_root}/sf0.01"
    row = survival_prediction_accuracy(spark, folder).first()
    n_labelled = load_combined(spark, folder).where(F.col("Survived").isNotNull()).count()
    assert row["n_fitted"] + row["n_held_out"] == n_labelled
    assert 0.1 < row["n_held_out"] / n_labelled < 0.3
    assert row["held_out_accuracy"] > row["majority_accuracy"] + 0.02


def test_scores_of_exported_passengers(spark, data_root):
    rows = prediction.manifest_survival_scoring(spark, f"{data_root}/sf0.001").collect()
    merged = manifest.manifest_passenger_upsert(spark, f"{data_root}/sf0.001")
    assert sorted((r["file"], r["line_no"]) for r in rows) == sorted((r["file"], r["line_no"]) for r in merged.collect())
    assert all(0 <= r["survival_probability"] <= 1 and r["predicted"] == (r["survival_probability"] >= 0.5) for r in rows)
    known = [r for r in rows if r["actual"] is not None]
    survived = sum(r["actual"] for r in known)
    assert sum(r["actual"] == r["predicted"] for r in known) > max(survived, len(known) - survived)


def test_predictions_are_graded_by_known_labels(spark):
    # Made-up predictions; nothing is known of the third passenger, and the fourth was not predicted.
    predictions = spark.createDataFrame([(1, 0.9, 1), (2, 0.7, 1), (3, 0.1, 0)], "PassengerId bigint, survival_probability double, predicted int")
    passengers = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 1)], "PassengerId bigint, Survived int")
    graded = prediction.grade_predictions(predictions, passengers).orderBy("PassengerId")
    assert [tuple(row)[2:] for row in graded.collect()] == [(1, 1, True), (1, 0, False), (0, None, None)]


def test_all_categories_are_counted_in_one_pass(spark):
    model = fit_survival_model(model_frame(ft.feature_table(combine_splits(*fixture_tables(spark)))))
    indexers = [stage for stage in model.stages if isinstance(stage, StringIndexerModel)]
    assert [stage.getInputCols() for stage in indexers] == [prediction.CATEGORICAL]
