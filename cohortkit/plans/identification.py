"""Finding the passengers that export lines without a PassengerId mean."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.lookup import attach_by_key
from cohortkit.plans.merge import UPDATES, write_passenger_merge
from cohortkit.session import stored, work_dir
from cohortkit.sources.manifest import read_manifest_lines
from cohortkit.sources.passengers import read_passengers
from cohortkit.sources.versions import read_table

KEYS = ["name_key", "ticket_key"]
WHITE_SPACE = r"[\s\pZ\x0B\x{1C}-\x{1F}\x{85}]+"


def comparable(texts: pa.Array) -> pa.Array:
    """Texts in composed letters, lower case and single spaces; null if nothing is left."""
    plain = pc.utf8_normalize(pc.utf8_lower(pc.utf8_normalize(texts, "NFC")), "NFC")
    plain = pc.utf8_trim(pc.replace_substring_regex(plain, WHITE_SPACE, " "), " ")
    return pc.if_else(pc.equal(plain, ""), pa.scalar(None, plain.type), plain)


def with_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """The given columns, and Name and Ticket as they are compared. Spark has no function that composes letters."""
    kept = rows.select(*columns, F.col("Name").alias("name_key"), F.col("Ticket").alias("ticket_key"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [comparable(batch.column(name)) if name in KEYS else batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(values, batch.schema.names)

    return kept.mapInArrow(compose, kept.schema)


def identify(rows: DataFrame, passengers: DataFrame) -> DataFrame:
    """For each of `rows` (file, line_no, Name, Ticket), how many passengers have its name and ticket.

    PassengerId is that passenger if there is exactly one. A missing name or
    ticket matches nobody. Passengers and rows are counted by name and ticket
    first, so neither repeated lines nor namesakes meet in one task.
    """
    lines = stored(with_keys(rows, "file", "line_no"), "unidentified-lines")
    wanted = lines.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_lines"))
    people = with_keys(passengers, "PassengerId").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.min("PassengerId").alias("one"))
    found = stored(wanted.join(people, KEYS), "identified-names")
    matched = attach_by_key(lines, found, KEYS, weight="n_lines", values=["n", "one"])
    return matched.select("file", "line_no", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_matches"), F.when(F.col("n") == 1, F.col("one")).alias("PassengerId"))


def unidentified_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom the later export lines without a PassengerId mean, among all merged passengers."""
    out_dir = f"{work_dir(spark)}/identification-{uuid.uuid4().hex}"
    merged = write_passenger_merge(*read_passengers(spark, data_dir), read_manifest_lines(spark, data_dir, UPDATES), out_dir)
    lines = read_table(spark, f"{out_dir}/lines")
    return identify(lines.where("kind = 'row' AND PassengerId IS NULL"), merged)
