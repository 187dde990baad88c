"""Known results on the small made-up fixture, derived by hand from the rules."""

import pytest
from cohortkit.plans import ages, cohorts, couples, fares, quality, tickets
from fixture import fixture_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("fixture"))
    train, test = fixture_tables(spark)
    train.write.parquet(f"{base}/passenger_train.parquet")
    test.write.parquet(f"{base}/passenger_test.parquet")
    return base


def test_incomplete_rows(spark, folder):
    assert tuple(quality.incomplete_rows(spark, folder).first()) == (7, 6)


def test_null_profile(spark, folder):
    got = {r["column"]: r["n_null"] for r in quality.null_profile(spark, folder).collect()}
    assert got["Age"] == 5 and got["age_estimated"] == 5 and got["Survived"] == 6 and got["Fare"] == 1
    assert all(v == 0 for k, v in got.items() if k not in ("Age", "age_estimated", "Survived", "Fare"))


def test_missing_fare_and_agreement_and_tickets(spark, folder):
    assert [r["PassengerId"] for r in quality.missing_fare_rows(spark, folder).collect()] == [19]
    assert tuple(quality.family_group_agreement(spark, folder).first()) == (False, 2)
    assert tickets.distinct_ticket_count(spark, folder).first()[0] == 12
    assert tuple(quality.cabin_coverage(spark, folder).first()) == (0, 10)


def test_rate_by_sex_class(spark, folder):
    got = {(r["Sex"], r["Pclass"]): r["survival_rate"] for r in cohorts.rate_by_sex_class(spark, folder).collect()}
    assert got == pytest.approx({
        ("female", 1): 1.0, ("female", 2): 0.5, ("female", 3): 0.75,
        ("male", 1): 0.0, ("male", 2): 1.0, ("male", 3): 0.2,
    })


def test_master_age_stats(spark, folder):
    r = ages.master_age_stats(spark, folder).first()
    assert r["n"] == 3 and r["median"] == r["mean"] == r["min"] == r["max"] == 0.75 and r["sd"] is None


def test_ticket_prefix_overall(spark, folder):
    r = tickets.ticket_prefix_overall(spark, folder).first()
    assert (r["avg_n"], r["avg_survived"], r["prop_survived"]) == pytest.approx((1.5, 1 / 3, 2 / 9))


def test_numeric_ticket_lengths(spark, folder):
    all_rows = {r["ticket_length"]: (r["n"], r["n_survived"]) for r in tickets.numeric_ticket_length_all(spark, folder).collect()}
    labelled = {r["ticket_length"]: r["n_labelled"] for r in tickets.numeric_ticket_length_labelled(spark, folder).collect()}
    assert all_rows == {3: (2, 0), 4: (5, 3), 5: (4, 3), 6: (1, 0)}
    assert labelled == {3: 0, 4: 4, 5: 3, 6: 0}


def test_couples(spark, folder):
    assert tuple(couples.couple_outcomes(spark, folder).first()) == (2, 2, 4)
    assert tuple(couples.discordant_couple_survivors(spark, folder).first()) == (1, 4)


def test_fare_deciles(spark, folder):
    from cohortkit.operators.quantiles import exact_quantiles

    rows = fares.per_person_fares(spark, folder)
    breaks = list(exact_quantiles(rows, "per_person", fares.DECILES).first())
    binned = fares.fare_bins(rows)
    assert breaks == pytest.approx([6.5, 6.95, 7, 7.525, 8, 9, 12.5, 18.3, 29.8, 46.5, 60])
    counts = {r["bin"]: r["count"] for r in binned.groupBy("bin").count().collect()}
    want = {None: 2, 2: 4, 4: 3, 5: 2, 6: 2, 7: 1, 8: 2, 9: 2, 10: 2}
    assert counts == want
