"""Quality of the exports, day by day, from a stored summary per day of loading.

A summary is small whatever the day held: row counts and two sketches, one of
the distinct tickets and one of the fares' order. Summaries of several days
merge into that of all their rows. So a new day is parsed alone, and what holds
up to any day comes from the stored summaries.

A day is summarised again only if its stored files were replaced or added to,
or if the header of one of its export files arrived since. To tell, the file,
the load time and the metadata of all lines are read, but not their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_where
from cohortkit.sources.manifest import classify_lines, read_manifest_lines
from cohortkit.sources.versions import read_table, replace_table, table_folder

# Standard error of the ticket counts 0.4 %; of ranks of fares under 0.0004 of the rows.
TICKET_SKETCH_BITS = 16
FARE_SKETCH_SIZE = 16_000
QUARTILES = {"fare_q1": 0.25, "fare_median": 0.5, "fare_q3": 0.75}


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def source_states(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per day: a hash of all that its summary depends on, and the range of load times in microseconds."""
    stored_file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    time = F.unix_micros("loaded_at")
    places = lines.select("file", utc_day("loaded_at").alias("day"), time.alias("time"), stored_file.alias("stored_file"))
    parts = places.groupBy("day", "file", "stored_file").agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
    known = parts.join(headers.groupBy("file").agg(F.max("line").alias("header")), "file", "left")
    state = F.bit_xor(F.xxhash64("file", "stored_file", "n", "header")).alias("state")
    return known.groupBy("day").agg(state, F.min("first").alias("first"), F.max("last").alias("last"))


def summarise_days(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One mergeable summary per day on which passenger rows were loaded."""
    rows = classify_lines(lines, headers).where("kind = 'row'")
    # As a number, since the sketch would pass over an empty text.
    ticket = F.when(F.col("Ticket").isNotNull(), F.xxhash64("Ticket"))
    return rows.groupBy(utc_day("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(F.col("Age").isNull()).alias("missing_age"),
        count_where(F.col("Fare").isNull()).alias("missing_fare"),
        F.hll_sketch_agg(ticket, TICKET_SKETCH_BITS).alias("tickets"),
        F.kll_sketch_agg_double("Fare", FARE_SKETCH_SIZE).alias("fares"),
    )


def refresh_summaries(lines: DataFrame, table_dir: str) -> DataFrame:
    """Bring the summaries in `table_dir` up to date with `lines`, which are read from files.

    Days without passenger rows are stored as well, so they are not parsed again.
    """
    headers = lines.where("line_no = 1").select("file", "line")
    states = source_states(lines, headers).persist()
    old = read_table(lines.sparkSession, table_dir)
    new = states if old is None else states.join(old.select("day", "state"), ["day", "state"], "left_anti")
    span = new.agg(F.min("first"), F.max("last")).first()
    unchanged = None if old is None else old.join(states.select("day", "state"), ["day", "state"], "left_semi")
    if span[0] is None and unchanged is not None and unchanged.count() == old.count():
        states.unpersist()
        return old
    # The range reaches the scan, which passes over files and row groups of other days.
    first, last = (F.timestamp_micros(F.lit(micros)) for micros in (span[0] or 0, span[1] or 0))
    days = F.broadcast(new.select(F.col("day").alias("new_day")))  # at most a row per day of the calendar
    added = lines.where(F.col("loaded_at").between(first, last)).join(days, utc_day("loaded_at") == F.col("new_day"), "left_semi")
    summaries = new.select("day", "state").join(summarise_days(added, headers), "day", "left")
    stored = replace_table(summaries if unchanged is None else unchanged.unionByName(summaries), table_dir)
    states.unpersist()
    return stored


def quality_up_to_each_day(summaries: DataFrame) -> DataFrame:
    """Per day with rows: counts, distinct tickets and fare quartiles of all rows loaded until then.

    The window holds one summary per day, not the rows behind them.
    """
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["n_rows", "missing_age", "missing_fare"]
    merged = summaries.where("n_rows > 0").select(
        "day",
        *[F.sum(name).over(until).alias(name) for name in counts],
        F.hll_union_agg("tickets").over(until).alias("tickets"),
        F.kll_merge_agg_double("fares").over(until).alias("fares"),
    )
    has_fares = F.col("n_rows") > F.col("missing_fare")
    return merged.select(
        "day",
        *counts,
        F.hll_sketch_estimate("tickets").alias("n_tickets"),
        *[F.when(has_fares, F.kll_sketch_get_quantile_double("fares", F.lit(p))).alias(name) for name, p in QUARTILES.items()],
    )


def export_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete the exports were up to each day, and how their tickets and fares developed."""
    folder = table_folder(spark, data_dir, "export-days")
    return quality_up_to_each_day(refresh_summaries(read_manifest_lines(spark, data_dir), folder))
