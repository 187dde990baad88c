"""Approximate queries against their exact counterparts, within the stated bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.plans import fares, tickets


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_ticket_count_within_two_percent(spark, folder):
    exact = tickets.distinct_ticket_count(spark, folder).first()[0]
    approx = tickets.distinct_ticket_count_approx(spark, folder).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_group_size_quartiles_within_rank_bound(spark, folder):
    sizes = np.sort(np.array([r[0] for r in tickets.grouped_features(spark, folder).select("group_size").collect()]))
    n = len(sizes)
    row = tickets.group_size_summary_approx(spark, folder).first()
    assert row["min"] == sizes[0] and row["max"] == sizes[-1]
    assert row["mean"] == pytest.approx(sizes.mean())
    for p, value in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        target = 1 + p * (n - 1)
        ranks = np.nonzero(sizes == value)[0] + 1
        assert np.min(np.abs(ranks - target)) <= 0.001 * n + 1
    assert row["q1"] <= row["median"] <= row["q3"]


def test_approximate_fare_bins_are_exact_given_their_breaks(spark, folder):
    out = fares.fare_decile_survival_approx(spark, folder).collect()
    rows = fares.per_person_fares(spark, folder).select("per_person", "Sex", "Survived").collect()
    values = np.sort([r["per_person"] for r in rows])
    bounds = sorted({(r["bin"], r["lower"], r["upper"]) for r in out if r["bin"] is not None})
    assert bounds[0][1] == values[0] and bounds[-1][2] == values[-1]
    for r in out:
        if r["bin"] is None:
            members = [x for x in rows if x["per_person"] == values[0]]
        else:
            members = [x for x in rows if r["lower"] < x["per_person"] <= r["upper"]]
        members = [x for x in members if x["Sex"] == r["Sex"]]
        labels = [x["Survived"] for x in members if x["Survived"] is not None]
        want = sum(labels) / len(labels) if labels else None
        assert (r["survival_rate"] is None and want is None) or r["survival_rate"] == pytest.approx(want)


def test_exact_fare_breaks_match_numpy(spark, folder):
    rows = fares.per_person_fares(spark, folder)
    values = np.array([r[0] for r in rows.select("per_person").collect()])
    binned = fares.fare_bins(rows).where(F.col("bin").isNotNull()).select("lower", "upper").distinct().collect()
    breaks = sorted({b for r in binned for b in (r["lower"], r["upper"])})
    assert breaks == pytest.approx(list(np.quantile(values, fares.DECILES)))
