"""Predicting survival of unlabelled passengers from the feature table.

A Spark ML pipeline: categorical features are indexed and one-hot encoded,
missing ages and fares are filled with medians learnt from the labelled rows,
and a logistic regression is fitted on the labelled rows. Training and
scoring run as distributed Spark jobs; nothing is collected.

The ticket outcome features (`num_survived`, `all_survived`, `all_died`, ...)
are left out on purpose: they include each row's own label, so they would
leak it into the model.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans import features as ft
from cohortkit.plans.manifest import upsert_passengers
from cohortkit.plans.merge import passenger_table_merge
from cohortkit.session import stored, work_dir
from cohortkit.sources.manifest import classify_lines, read_manifest_lines
from cohortkit.sources.passengers import conform, load_combined, read_passengers, tag_split

CATEGORICAL = ["Sex", "title", "deck", "Embarked", "age_estimated"]
NUMERIC = ["Pclass", "Age", "SibSp", "Parch", "Fare", "family_size", "group_size"]


def model_frame(features: DataFrame, *keep: str) -> DataFrame:
    """The model's inputs: numbers as doubles; null and empty categories get names of their own.

    Columns named in `keep` come along unchanged.
    """

    def category(c: str) -> F.Column:
        return F.when(F.col(c).isNull(), "(missing)").when(F.col(c) == "", "(empty)").otherwise(F.col(c))

    out = features.select(
        "PassengerId",
        F.col("Survived").cast("double").alias("label"),
        *[category(c).alias(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *keep,
    )
    return out


def feature_pipeline() -> Pipeline:
    """From the columns of `model_frame` to one vector; the categories are counted in one pass."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC], outputCol="features"
    )
    return Pipeline(stages=[indexer, encoder, imputer, assembler])


def fit_survival_model(labelled: DataFrame, max_iter: int = 50, reg_param: float = 0.01) -> PipelineModel:
    """Fit features and regression on rows of `model_frame` that have a label.

    The regression reads its input several times, so the vectors are stored.
    """
    labelled = labelled.where(F.col("label").isNotNull())
    to_features = feature_pipeline().fit(labelled)
    vectors = stored(to_features.transform(labelled).select("label", "features"), "survival-features")
    model = LogisticRegression(maxIter=max_iter, regParam=reg_param, labelCol="label", featuresCol="features").fit(vectors)
    return PipelineModel(stages=[*to_features.stages, model])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """PassengerId, the predicted probability of survival and the 0/1 prediction."""
    scored = model.transform(rows)
    return scored.select(
        "PassengerId",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("Survived"),
    )


def stored_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model inputs of the tables under `data_dir`, stored once.

    Fitting reads its input for the categories, for the medians and for the
    vectors; reading a stored frame keeps those passes from rebuilding the
    feature table each time.
    """
    return stored(model_frame(ft.feature_table(load_combined(spark, data_dir))), "model-inputs")


def survival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted survival for every unlabelled passenger of the tables under `data_dir`."""
    frame = stored_model_frame(spark, data_dir)
    model = fit_survival_model(frame)
    return predict(model, frame.where(F.col("label").isNull()))


HOLD_OUT_FOLDS = 5


def held_out(column: str = "PassengerId", folds: int = HOLD_OUT_FOLDS) -> F.Column:
    """One passenger in `folds`, chosen by a hash of the id: the same on every run and layout."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(folds)) == 0


def survival_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the survival model predicts labelled passengers it was not fitted on.

    Every labelled passenger is used: one in five (by `held_out`) is kept out
    of fitting and scored, the rest fit the model. One row: the number of rows
    fitted and held out, accuracy on each, the held-out share of survivors, and
    the accuracy of always guessing the held-out rows' commoner outcome, the
    baseline a useful model beats. Scoring is one transform and one aggregate.
    """
    frame = stored_model_frame(spark, data_dir)
    labelled = frame.where(F.col("label").isNotNull()).withColumn("held_out", held_out())
    model = fit_survival_model(labelled.where(~F.col("held_out")))
    scored = model.transform(labelled)
    correct = (F.col("prediction") == F.col("label")).cast("double")
    test, fit = F.col("held_out"), ~F.col("held_out")
    share = F.avg(F.when(test, F.col("label")))
    return scored.agg(
        F.count(F.when(fit, 1)).alias("n_fitted"),
        F.count(F.when(test, 1)).alias("n_held_out"),
        F.avg(F.when(fit, correct)).alias("fitted_accuracy"),
        F.avg(F.when(test, correct)).alias("held_out_accuracy"),
        share.alias("held_out_survivor_share"),
        F.greatest(share, 1 - share).alias("majority_accuracy"),
    )


def score_exports(model: PipelineModel, merged: DataFrame) -> DataFrame:
    """Survival of every merged export row by `model`; labels are only passed on, as `actual`."""
    rows = model_frame(ft.feature_table(tag_split(merged)), "split", "file", "line_no")
    scored = model.transform(rows).withColumn("survival_probability", vector_to_array("probability")[1])
    return scored.select(
        "split", "file", "line_no", "PassengerId", F.col("label").cast("int").alias("actual"),
        "survival_probability", (F.col("survival_probability") >= 0.5).cast("int").alias("predicted"),
    )


def manifest_survival_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn survival from the stored labelled passengers and score those of the raw exports.

    The fitted model is saved in the work folder and loaded again for scoring,
    as a job that scores later exports would.
    """
    train, _ = read_passengers(spark, data_dir)
    labelled = stored(tag_split(conform(train).distinct()), "labelled-passengers")
    path = f"{work_dir(spark)}/survival-model-{uuid.uuid4().hex}"
    fit_survival_model(stored(model_frame(ft.feature_table(labelled)), "model-inputs")).write().save(path)
    merged = stored(upsert_passengers(classify_lines(read_manifest_lines(spark, data_dir))), "exported-passengers")
    return score_exports(PipelineModel.load(path), merged)


def grade_predictions(predictions: DataFrame, passengers: DataFrame) -> DataFrame:
    """`predictions` beside what is known by now; `actual` and `correct` are null where nothing is."""
    known = passengers.where(F.col("Survived").isNotNull()).select("PassengerId", F.col("Survived").alias("actual"))
    graded = predictions.join(known, "PassengerId", "left")
    return graded.select("PassengerId", "survival_probability", "predicted", "actual", (F.col("predicted") == F.col("actual")).alias("correct"))


def prediction_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the unlabelled passengers, graded by the labels that later exports brought.

    The predictions are written before the exports are read, so these can't influence them.
    """
    probability = F.col("probability")
    predicted = survival_prediction(spark, data_dir).select(
        "PassengerId", probability.alias("survival_probability"), (probability >= 0.5).cast("int").alias("predicted")
    )
    return grade_predictions(stored(predicted, "predictions"), passenger_table_merge(spark, data_dir))
