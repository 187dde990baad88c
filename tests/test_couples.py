from itertools import groupby

from cohortkit.plans import features as ft
from cohortkit.plans.couples import NOT_SPOUSE_TITLES, complete_pairs, pair_groups
from cohortkit.sources.passengers import combine_splits
from fixture import fixture_tables


def brute_force_candidates(rows):
    """Candidates by direct reading of the rule, on Python rows."""
    out = set()
    keyed = sorted(rows, key=lambda r: (r["last_name"] is None, r["last_name"] or ""))
    for _, group in groupby(keyed, key=lambda r: r["last_name"]):
        group = list(group)
        if len(group) != 2:
            continue
        if len({r["title"] for r in group}) != 2 or len({r["Sex"] for r in group}) != 2:
            continue
        if len({r["Ticket"] for r in group}) != 1:
            continue
        for r in group:
            if r["SibSp"] not in (None, 0) and r["title"] not in NOT_SPOUSE_TITLES:
                out.add(r["PassengerId"])
    return out


def test_pairs_on_the_fixture(spark):
    train, test = fixture_tables(spark)
    rows = ft.row_features(ft.imputed(combine_splits(train, test)))
    groups = pair_groups(rows).collect()
    got = set()
    for g in groups:
        if g["a_candidate"]:
            got.add(g["a"]["PassengerId"])
        if g["b_candidate"]:
            got.add(g["b"]["PassengerId"])
    assert got == brute_force_candidates(rows.collect())
    pairs = complete_pairs(rows).where("complete")
    totals = {r["last_name"]: r["pair_survivors"] for r in pairs.collect()}
    assert totals == {"Alder": 1, "O'Birch": 2, "Cedar": 0, "Juniper": 1}


def test_null_surname_is_a_group(spark):
    # Two made-up rows with no surname match form one group of two.
    rows = spark.createDataFrame(
        [(1, None, "Mr.", "male", "T1", 1, 1), (2, None, "Mrs.", "female", "T1", 1, 0)],
        "PassengerId BIGINT, last_name STRING, title STRING, Sex STRING, Ticket STRING, SibSp INT, Survived INT",
    )
    pairs = complete_pairs(rows).where("complete").collect()
    assert len(pairs) == 1 and pairs[0]["pair_survivors"] == 1


def test_pair_totals_are_even(spark, data_root):
    from cohortkit.plans.couples import couple_outcomes

    row = couple_outcomes(spark, f"{data_root}/sf0.001").first()
    assert all(v % 2 == 0 for v in row)
