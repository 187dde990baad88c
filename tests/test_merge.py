"""Merging export lines into stored tables. All passengers and lines are made up for the tests."""

from datetime import datetime

import pytest
from cohortkit.plans import merge
from cohortkit.sources.manifest import classify_lines, quarantined
from cohortkit.sources.passengers import conform
from cohortkit.sources.versions import read_table
from fixture import fixture_tables

TRAIN = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
TEST = TRAIN.replace("Survived,", "")
LINES = [
    ("test-1-1.csv", 1, TEST, 1),
    ("test-1-1.csv", 2, '1,1,"Alder, Mr. Tom",male,41,1,0,QX 100,120,C10,S', 9),  # no label: the stored one stays
    ("train-1-1.csv", 1, TRAIN, 1),
    ("train-1-1.csv", 2, '18,1,3,"Kale, Miss. Una",female,22,0,0,512345,7.75,E4,S', 2),  # label and age found
    ("train-1-1.csv", 3, '2,1,1,"Alder, Mrs. Tom (Ann Lee)",female,,1,0,QX 100,120,,S', 3),  # age and cabin withdrawn
    ("train-1-1.csv", 4, '2,1,1,"Alder, Mrs. Tom (Ann Lee)",female,37,1,0,QX 100,120,,S', 2),
    ("train-1-1.csv", 5, '900,0,3,"Oakes, Mr. New",male,30,0,0,LATE 7,8,,Q', 2),
    ("train-1-1.csv", 6, ',0,3,"Nobody, Mr. No",male,30,0,0,LATE 8,8,,Q', 2),
    ("train-1-1.csv", 7, "901,0,3,short", 2),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, file, no, text, datetime(2026, 4, day)) for i, (file, no, text, day) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string, loaded_at timestamp")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_and_its_summary(spark, lines, scratch_dir):
    train, test = fixture_tables(spark)
    merged = merge.write_passenger_merge(train, test, lines, scratch_dir)
    by_id = {row["PassengerId"]: row for row in merged.collect()}
    assert len(by_id) == merged.count() == 23
    assert (by_id[1]["Age"], by_id[1]["Survived"], by_id[1]["file"]) == (40, 0, None)
    assert (by_id[18]["split"], by_id[18]["Age"], by_id[18]["line_no"]) == ("train", 22, 2)
    assert (by_id[2]["Age"], by_id[2]["Cabin"], by_id[2]["line_no"]) == (None, "", 3)
    assert by_id[900]["split"] == "train" and by_id[17]["split"] == "test"
    assert [row["reason"] for row in quarantined(read_table(spark, f"{scratch_dir}/lines")).collect()] == ["field_count"]

    changes = {row["column"]: tuple(row)[1:] for row in merge.column_changes(conform(train).unionByName(conform(test)), merged).collect()}
    assert len(changes) == 11 and all(sum(counts) == 22 for counts in changes.values())
    assert changes["Age"] == (1, 1, 0, 20) and changes["Cabin"] == (1, 1, 0, 20) and changes["Survived"] == (1, 0, 0, 21)


def test_merging_in_batches_and_again_gives_the_same(spark, lines, scratch_dir):
    train, test = fixture_tables(spark)
    stored = conform(train).unionByName(conform(test))
    classified = classify_lines(lines)
    whole = _rows(merge.merge_passengers(stored, classified))
    later = merge.merge_passengers(stored, classified.where("line_no > 3"))
    both = merge.merge_passengers(later, classified.where("line_no <= 3"))
    assert _rows(both) == whole
    assert _rows(merge.merge_passengers(both, classified)) == whole
