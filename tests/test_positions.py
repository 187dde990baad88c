"""Positions of rows, in stored tables and in stacks of files."""

import random

from pyspark.sql import functions as F

from cohortkit.operators.blocks import stack_positions
from cohortkit.plans.roster import write_roster
from cohortkit.sources.passengers import conform
from cohortkit.sources.positions import with_positions


def test_positions_do_not_depend_on_how_files_are_split(spark, scratch_dir):
    spark.range(5_000).withColumn("position", F.lit("x")).repartition(7).write.parquet(f"{scratch_dir}/t")

    def numbered():
        return {row["id"]: row["place"] for row in with_positions(spark.read.parquet(f"{scratch_dir}/t"), "place").collect()}

    found = numbered()
    assert sorted(found.values()) == list(range(1, 5_001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert numbered() == found
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stack_of_sequences_with_gaps(spark):
    draw = random.Random(1)
    rows = [(group, f"{group}-{name}", place) for group in (0, 1) for name in "ba" for place in draw.sample(range(1_000), 150)]
    # One sequence holds most rows.
    rows += [(0, "0-c", place) for place in range(0, 4_000, 3)]
    draw.shuffle(rows)
    found = stack_positions(spark.createDataFrame(rows, "split int, file string, line bigint"), "split", "file", "line", block=64)
    assert sorted(tuple(row) for row in found.collect()) == [(*row, i) for i, row in enumerate(sorted(rows), 1)]


def test_roster_with_one_very_common_ticket(spark, scratch_dir):
    draw = random.Random(2)
    # Made-up passengers; a third travel on one ticket, and some names have no surname.
    people = [(i, "SHARED" if i % 3 == 0 else f"T{draw.randrange(300)}", draw.choice(["Ash, Mr. A", "Bay, Mrs. B", "Élm", "cob, Miss. C"])) for i in range(900)]
    table = conform(spark.createDataFrame(people, "PassengerId bigint, Ticket string, Name string"))
    rows = write_roster(table, f"{scratch_dir}/roster").collect()
    tickets = [ticket for _, ticket, _ in people]
    surnames = {i: None if name == "Élm" else name.split(",")[0] for i, _, name in people}
    order = sorted(people, key=lambda p: (tickets.count(p[1]), p[1], surnames[p[0]] is None, surnames[p[0]] or "", p[0]))
    found = sorted((row["position"], row["PassengerId"], row["ticket_surnames"]) for row in rows)
    assert found == [(k, i, len({surnames[j] for j, other, _ in people if other == ticket})) for k, (i, ticket, _) in enumerate(order, 1)]
