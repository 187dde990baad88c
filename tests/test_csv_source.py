import random

import pytest

from cohortkit.plans import cohorts, features
from cohortkit.sources.csv_records import csv_records, read_csv_text
from cohortkit.sources.passengers import INPUT_NAMES, conform, import_passenger_csv, read_passenger_csv
from fixture import fixture_tables


def test_csv_round_trip_keeps_blanks_and_missing_values(spark, scratch_dir):
    train, test = fixture_tables(spark)
    # Missing numbers are written as NA, as the exports do; blank cabins stay blank.
    train.write.option("header", True).option("escape", "\"").option("nullValue", "NA").option("emptyValue", '""').csv(f"{scratch_dir}/train")
    test.write.option("header", True).option("escape", "\"").option("nullValue", "NA").option("emptyValue", '""').csv(f"{scratch_dir}/test")
    for original, folder in ((train, "train"), (test, "test")):
        back = read_passenger_csv(spark, f"{scratch_dir}/{folder}")
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, conform(original).collect()))


def test_text_na_is_missing_and_all_digit_tickets_stay_text(spark, scratch_dir):
    path = f"{scratch_dir}/odd.csv"
    # Made-up lines: an all-digit ticket, an NA cabin, an unparseable age and a quoted comma.
    with open(path, "w") as f:
        f.write("PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n")
        f.write('1,3,"Oak, Mr. Al",male,abc,0,0,0012,7.5,NA,S\n')
        f.write('2,3,"Elm, Mrs. Bo ""B""",female,,0,0,A/5 1,,,\n')
    rows = {r["PassengerId"]: r for r in read_passenger_csv(spark, path).collect()}
    assert rows[1]["Ticket"] == "0012" and rows[1]["Cabin"] is None and rows[1]["Age"] is None
    assert rows[2]["Name"] == 'Elm, Mrs. Bo "B"' and rows[2]["Cabin"] == "" and rows[2]["Fare"] is None
    assert rows[2]["Survived"] is None
    assert read_passenger_csv(spark, path).columns == INPUT_NAMES


def test_jobs_run_on_imported_csv_files(spark, scratch_dir):
    # Made-up passengers; one name holds a line break, a backslash and outer spaces, one row comes twice.
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
    name = ' "Ash"\\,\nMrs. Io '
    with open(f"{scratch_dir}/train.csv", "w") as f:
        quoted = name.replace('"', '""')
        f.write(header + f'1,1,2,"{quoted}",female,0.1,0,0,T 1,7.123456789012345,,S\n' + '2,0,2,"Bay, Miss. Oo",female,,0,0,T 1,3,B2,S\n' * 2)
    with open(f"{scratch_dir}/test.csv", "w") as f:
        f.write(header.replace("Survived,", "") + '3,2,"Cob, Miss. Ee",female,30,0,0,T 1,3,B2,S\n')
    tables = f"{scratch_dir}/tables"
    rows = {row["PassengerId"]: row for row in import_passenger_csv(spark, f"{scratch_dir}/train.csv", f"{scratch_dir}/test.csv", tables).collect()}
    assert len(rows) == 3 and rows[1]["Name"] == name and rows[1]["Fare"] == 7.123456789012345
    assert (rows[2]["Age"], rows[3]["Survived"], rows[3]["train_test"]) == (None, None, "test")
    (rate,) = cohorts.rate_by_sex_class(spark, tables).collect()
    assert (rate["Sex"], rate["Pclass"], rate["survival_rate"]) == ("female", 2, 0.5)
    assert {row["group_size"] for row in features.passenger_feature_table(spark, tables).collect()} == {3}


@pytest.fixture()
def small_splits(spark):
    """Splits of a few lines each, so that quoted text goes on over several of them."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_across_splits(spark, scratch_dir, small_splits, end):
    draw = random.Random(4)
    # Made-up fields: line breaks, doubled quotes, commas, blank lines and long texts over several splits.
    parts = ["a", "é", ",", '""', end, end * 2, " ", "word " * 30]
    for file in range(3):
        with open(f"{scratch_dir}/{file}.csv", "w", newline="") as f:
            f.write(f'id,"note, of{end}two lines",last{end}')
            for i in range(200):
                text = "".join(draw.choice(parts) for _ in range(draw.randrange(12)))
                f.write(f'{file * 1000 + i},"{text}",{draw.choice(["", "x", "NA", chr(34) * 2])}{end}' + end * (i % 50 == 0))
    found = read_csv_text(spark, scratch_dir)
    whole = spark.read.options(header=True, escape='"', multiLine=True).csv(scratch_dir)
    assert found.columns == whole.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert found.count() == 600
    assert csv_records(spark, scratch_dir).rdd.getNumPartitions() > 20
