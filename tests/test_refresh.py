from pyspark.sql import functions as F

from cohortkit.plans import features as ft
from cohortkit.plans import refresh
from cohortkit.plans.refresh import _row_and_ticket_features, read_feature_table, refresh_feature_table
from cohortkit.sources.passengers import combine_splits
from cohortkit.sources.versions import read_table
from fixture import fixture_tables


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ft.FEATURE_COLUMNS).collect())


def test_refresh_follows_additions_replacements_and_removals(spark, scratch_dir):
    train, test = fixture_tables(spark)
    table = f"{scratch_dir}/features"
    first_train = train.where("PassengerId <= 12")
    refresh_feature_table(first_train, test, table)
    # Replace one row (a new age), remove another, and add the rest.
    changed_train = train.where("PassengerId != 3").withColumn(
        "Age", F.when(F.col("PassengerId") == 6, F.lit(20.0)).otherwise(F.col("Age"))
    )
    refresh_feature_table(changed_train, test, table)
    want = ft.feature_table(combine_splits(changed_train, test))
    assert _rows(read_feature_table(spark, table)) == _rows(want)
    log = spark.read.parquet(f"{table}/log").orderBy("version").collect()
    assert [r["version"] for r in log] == [0, 1]
    assert log[1]["removed"] == 1 and log[1]["added"] == 4 and log[1]["replaced"] >= 1


def test_refresh_result_does_not_depend_on_the_number_of_runs(spark, scratch_dir):
    train, test = fixture_tables(spark)
    once, twice = f"{scratch_dir}/once", f"{scratch_dir}/twice"
    refresh_feature_table(train, test, once)
    refresh_feature_table(train.where("PassengerId < 8"), test.where("PassengerId < 20"), twice)
    refresh_feature_table(train, test, twice)
    assert _rows(read_feature_table(spark, once)) == _rows(read_feature_table(spark, twice))


def test_one_changed_passenger_rewrites_only_the_parts_of_its_tickets(spark, scratch_dir):
    train, test = fixture_tables(spark)
    table = f"{scratch_dir}/features"
    refresh_feature_table(train, test, table)
    before = {row["part"]: row["folder"] for row in read_table(spark, table).collect()}
    assert len(before) > 5
    # Made-up changes: one passenger moves to another ticket and has an age now, which shifts a mean.
    one = F.col("PassengerId") == 6
    changed = train.withColumn("Ticket", F.when(one, "NEW 1").otherwise(F.col("Ticket"))).withColumn("Age", F.when(one, 33.0).otherwise(F.col("Age")))
    refresh_feature_table(changed, test, table)
    after = {row["part"]: row["folder"] for row in read_table(spark, table).collect()}
    tickets = [row["Ticket"] for row in train.where(one).collect()] + ["NEW 1"]
    touched = {row[0] for row in spark.createDataFrame([(t,) for t in tickets], "Ticket string").select(F.expr("cast(pmod(xxhash64(Ticket), 256) as int)")).collect()}
    assert {part for part in before | after if before.get(part) != after.get(part)} == touched
    assert _rows(read_feature_table(spark, table)) == _rows(ft.feature_table(combine_splits(changed, test)))
    # Nothing changed since, so nothing is written.
    refresh_feature_table(changed, test, table)
    assert spark.read.parquet(f"{table}/log").count() == 2


def test_refresh_to_and_from_empty_tables(spark, scratch_dir):
    train, test = fixture_tables(spark)
    table = f"{scratch_dir}/features"
    assert refresh_feature_table(train.limit(0), test.limit(0), table).count() == 0
    refresh_feature_table(train, test, table)
    assert _rows(read_feature_table(spark, table)) == _rows(ft.feature_table(combine_splits(train, test)))
    assert refresh_feature_table(train.limit(0), test.limit(0), table).count() == 0


def test_what_a_row_tells_by_itself_is_not_moved(spark):
    rows = _row_and_ticket_features(combine_splits(*fixture_tables(spark)), parts=8)
    after, before = rows._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    for name in ("title", "last_name", "deck", "age_na", "all_survived"):
        assert f" AS {name}#" in after and f" AS {name}#" not in before


def test_a_first_load_compares_no_rows(spark, scratch_dir, monkeypatch):
    compared, count = [], refresh.change_counts
    monkeypatch.setattr(refresh, "change_counts", lambda old, new: compared.append(new) or count(old, new))
    train, test = fixture_tables(spark)
    # Made-up rows: copies, an id that comes twice, and a passenger without id and ticket.
    odd = train.limit(2).unionByName(train.limit(1).withColumn("Ticket", F.lit("NEW 1")))
    odd = odd.unionByName(train.limit(1).withColumn("PassengerId", F.lit(None)).withColumn("Ticket", F.lit(None)))
    table = f"{scratch_dir}/features"
    assert refresh_feature_table(train.unionByName(odd), test, table).count() == 24
    assert [new.isEmpty() for new in compared] == [True]
    log = spark.read.parquet(f"{table}/log").select("added", "replaced", "removed", "unchanged").collect()
    assert [tuple(row) for row in log] == [(24, 0, 0, 0)]
