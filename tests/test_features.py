import re

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import features as ft
from cohortkit.sources.passengers import INPUT_COLUMNS, combine_splits
from fixture import fixture_tables

# (PassengerId, title, Age, age_estimated, group_size, family_size, deck, last_name, all_survived, all_died)
EXPECTED = [
    (1, "Mr.", 40.0, "NO", 2, 2, "C", "Alder", "NO", "NO"),
    (2, "Mrs.", 36.0, "NO", 2, 2, "C", "Alder", "NO", "NO"),
    (3, "Mr.", 50.0, "NO", 2, 2, "", "O'Birch", "YES", "NO"),
    (4, "Mrs.", 44.5, "YES", 2, 2, "", "O'Birch", "YES", "NO"),
    (5, "Mr.", 31.375, "imputed", 2, 2, "", "Cedar", "NO", "YES"),
    (6, "Mrs.", 30.0, "NO", 2, 2, "", "Cedar", "NO", "YES"),
    (7, "Mrs.", 34.0, "NO", 4, 4, "G", "Dunn", "NO", "NO"),
    (8, "Master.", 0.75, "NO", 4, 4, "G", "Dunn", "NO", "NO"),
    (9, "Girl", 14.5, "YES", 4, 4, "G", "Dunn", "NO", "NO"),
    (10, "Mr.", 15.0, "NO", 2, 2, "", "Elm", "NO", "NO"),
    (11, "Girl", 4.0, "NO", 2, 2, "", "Elm", "NO", "NO"),
    (12, "Mr.", 60.0, "NO", 1, 1, "T", "van", "NO", "YES"),
    (13, "Mr.", 28.5, "YES", 2, 1, "F", "Gum", "NO", "YES"),
    (14, "Mr.", 21.0, "NO", 2, 1, "", "Ivy", "NO", "YES"),
    (15, "Mr.", 32.0, "NO", 2, 2, "", "Juniper", "NO", "NO"),
    (16, "Mrs.", 29.0, "NO", 2, 2, "", "Juniper", "NO", "NO"),
    (17, "Master.", 0.75, "imputed", 4, 4, "G", "Dunn", "NO", "NO"),
    (18, "Girl", 9.25, "imputed", 1, 1, "", "Kale", "NO", "NO"),
    (19, "Mr.", 61.0, "NO", 1, 1, "", "Larch", "NO", "NO"),
    (20, "Master.", None, "imputed", 1, 1, "", "Maple", "NO", "NO"),
    (21, "Mr.", 45.0, "NO", 2, 2, "B", "Nettle", "NO", "NO"),
    (22, "Mrs.", 36.0, "imputed", 2, 2, "B", "Nettle", "NO", "NO"),
]


@pytest.fixture(scope="module")
def features(spark):
    train, test = fixture_tables(spark)
    return ft.feature_table(combine_splits(train, test)).cache()


def test_feature_rows_match_hand_computed_values(features):
    got = features.select(
        "PassengerId", "title", "Age", "age_estimated", "group_size", "family_size", "deck",
        "last_name", "all_survived", "all_died",
    ).orderBy("PassengerId").collect()
    assert [tuple(r) for r in got] == EXPECTED


def test_schema_and_row_count(features):
    assert features.columns[: len(ft.FEATURE_COLUMNS)] == ft.FEATURE_COLUMNS
    assert features.count() == 22
    types = dict(features.dtypes)
    assert types["group_size"] == "bigint" and types["family_size"] == "int" and types["Age"] == "double"


def test_imputation_never_changes_known_ages(spark, features):
    train, test = fixture_tables(spark)
    raw = combine_splits(train, test).select("PassengerId", F.col("Age").alias("raw"))
    changed = features.join(raw, "PassengerId").where(F.col("raw").isNotNull() & (F.col("raw") != F.col("Age")))
    assert changed.count() == 0


def test_no_group_is_both_all_survived_and_all_died(features):
    assert features.where((F.col("all_survived") == "YES") & (F.col("all_died") == "YES")).count() == 0


def test_copied_rows_count_once(spark):
    train, test = fixture_tables(spark)
    doubled = train.unionByName(train.limit(3))
    assert combine_splits(doubled, test).count() == 22


def test_female_with_unknown_age_gets_null_title(spark):
    train, test = fixture_tables(spark)
    # A made-up passenger whose title-and-class group has no known age.
    extra = spark.createDataFrame(
        [(99, 2, "Zed, Miss. Ora", "female", None, 0, 0, "Z9", 10.0, "", "S")],
        "PassengerId BIGINT, Pclass INT, Name STRING, Sex STRING, Age DOUBLE, SibSp INT, Parch INT, "
        "Ticket STRING, Fare DOUBLE, Cabin STRING, Embarked STRING",
    )
    out = ft.feature_table(combine_splits(train, test.unionByName(extra)))
    row = out.where("PassengerId = 99").first()
    assert row["Age"] is None and row["title"] is None and row["age_estimated"] == "imputed"


def test_null_keys_join_each_other(spark):
    from cohortkit.operators.lookup import attach_by_key

    rows = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "id INT, k STRING")
    table = spark.createDataFrame([(None, 10, 2), ("a", 20, 1)], "k STRING, v INT, n BIGINT")
    got = attach_by_key(rows, table, ["k"], weight="n", values=["v"]).orderBy("id").collect()
    assert [r["v"] for r in got] == [10, 20, 10]


def test_derived_columns_are_not_moved_to_their_tickets(spark):
    plan = ft.feature_table(combine_splits(*fixture_tables(spark)))._jdf.queryExecution().optimizedPlan().toString()
    after, before = re.split(r"Join LeftOuter, .*Ticket#\d+ <=> ", plan, maxsplit=1)
    for name in ("last_name", "deck", "family_size", "all_survived", "all_died"):
        assert f" AS {name}#" in after and f" AS {name}#" not in before


def test_features_of_missing_and_empty_values(spark):
    train, test = fixture_tables(spark)
    # Made-up rows: all values missing, an id that comes twice, and empty texts. The first and last have no title or class, so they share a mean age.
    odd = spark.createDataFrame(
        [(None,) * 12, (1, 1, 3, None, "female", None, None, 0, None, None, None, None), (98, 0, None, "", "", 5.5, 0, 0, "", 0.0, "", "")],
        ", ".join(f"{name} {kind}" for name, kind in INPUT_COLUMNS),
    )
    out = ft.feature_table(combine_splits(train.unionByName(odd), test))
    got = out.where("Name IS NULL OR Name = ''").orderBy("PassengerId").select(
        "PassengerId", "Age", "age_estimated", "title", "family_size", "deck", "last_name", *ft.TICKET_COUNTS, *ft.TICKET_FLAGS
    )
    assert [tuple(row) for row in got.collect()] == [
        (None, 5.5, "imputed", None, None, None, None, 2, 1, 1, "NO", "NO"),
        (1, 32.0, "imputed", "Mrs.", None, None, None, 2, 1, 1, "NO", "NO"),
        (98, 5.5, "YES", None, 1, "", None, 1, 0, 0, "NO", "YES"),
    ]
    assert out.count() == 25
