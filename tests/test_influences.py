from pyspark.sql import functions as F

from cohortkit.plans import influences
from cohortkit.plans.parties import feature_rows
from fixture import fixture_tables


def test_adjusted_survival_keeps_only_the_columns_it_counts(spark, scratch_dir, monkeypatch):
    train, test = fixture_tables(spark)
    # Made-up rows: copies, an id that comes twice, and a couple without name or ticket.
    odd = train.limit(2).unionByName(train.limit(1).withColumn("Name", F.lit("Alder, Mr. Jim")))
    nameless = train.where("PassengerId <= 2").withColumns({"PassengerId": F.col("PassengerId") + 50, "Name": F.lit(None), "Ticket": F.lit(None)})
    train.unionByName(odd).unionByName(nameless).write.parquet(f"{scratch_dir}/passenger_train.parquet")
    test.write.parquet(f"{scratch_dir}/passenger_test.parquet")
    kept = []
    monkeypatch.setattr(influences, "materialize", lambda rows: kept.append(rows.columns) or rows)

    def rounded(rates):
        return sorted(map(str, rates.withColumns({c: F.round(c, 9) for c in ("expected_survivors", "ratio")}).collect()))

    got = rounded(influences.adjusted_survival(spark, scratch_dir))
    assert not {"Name", "Cabin", "Age", "all_survived"} & set(kept[0])
    whole = influences.with_couple(feature_rows(spark, scratch_dir))
    assert got == rounded(influences.adjusted_rates(whole, influences.ADJUSTED_FEATURES, ["Sex", "Pclass"]))
    assert any("feature='couple', value='YES'" in row for row in got)
