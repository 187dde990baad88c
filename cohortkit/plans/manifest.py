"""Jobs over the raw export lines: parsing, quarantine, lateness, merging and features.

All of them start from `classify_lines`, which labels each line once. The
per-file report and the merge are grouped aggregates with bounded state
(counts, minima, and the maximum of a struct), so a file holding most lines
costs one partial row per task. Late lines come from `later_minimum`, which
works in blocks rather than over a whole file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import count_where
from cohortkit.operators.blocks import stack_positions
from cohortkit.operators.scan import later_minimum
from cohortkit.plans import features as ft
from cohortkit.session import work_dir
from cohortkit.sources.manifest import classify_lines, parsed_rows, quarantined, read_manifest_lines, write_manifest_load
from cohortkit.sources.passengers import INPUT_NAMES, LABEL, tag_split
from cohortkit.sources.versions import read_table, replace_table, table_folder

SPLIT_PREFIXES = {"train": "train-", "test": "test-"}


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad export lines under `data_dir`, parsed, written and read back."""
    return write_manifest_load(read_manifest_lines(spark, data_dir), table_folder(spark, data_dir, "manifest-lines"))


def load_manifest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed passenger rows of every good data line, keyed by file and line number."""
    return parsed_rows(load_lines(spark, data_dir))


def manifest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be parsed, with their text and the first reason that applies."""
    return quarantined(load_lines(spark, data_dir))


def missing_values(rows: DataFrame) -> DataFrame:
    """Where values are missing in parsed rows: position, column, file and line_no.

    Positions count all rows from 1, those of labelled files first, then by file
    name and line. Files without labels don't miss them.
    """
    splits = F.when(F.startswith("file", F.lit(SPLIT_PREFIXES["train"])), 0).when(F.startswith("file", F.lit(SPLIT_PREFIXES["test"])), 1)
    absent = [F.when(F.col(name).isNull() & ((splits == 0) | F.lit(name != LABEL)), F.lit(name)) for name in INPUT_NAMES]
    narrow = rows.select(splits.alias("split"), "file", "line_no", F.array_compact(F.array(*absent)).alias("missing"))
    placed = stack_positions(narrow.where("split is not null"), "split", "file", "line_no")
    return placed.select("position", F.explode("missing").alias("column"), "file", "line_no")


def missing_value_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing value of the exports, found again by its row's position."""
    return missing_values(load_manifest_csv(spark, data_dir))


def late_line_rows(lines: DataFrame) -> DataFrame:
    """Lines loaded after some later line of the same file, and by how many seconds."""
    scanned = later_minimum(lines.select("file", "line_no", "loaded_at"), "file", "line_no", "loaded_at")
    delay = (F.unix_micros("loaded_at") - F.unix_micros("later_min")) / F.lit(1_000_000.0)
    return scanned.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > 0).select(
        "file", "line_no", "loaded_at", "delay_seconds"
    )


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_line_rows(read_manifest_lines(spark, data_dir))


def load_report(lines: DataFrame) -> DataFrame:
    """Per file: lines by outcome, repeated and late lines, and the load-time range.

    The parsed lines are read once: a first aggregate per (file, line text)
    counts each outcome and the copies of a data line, and a second one per
    file totals them. Both combine map-side, so a file or a line text that
    repeats very often costs one partial row per task.
    """
    classified = classify_lines(lines)
    kind = F.col("kind")
    per_text = classified.groupBy("file", "line").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(kind == "header").alias("h"),
        count_where(kind == "blank").alias("b"),
        count_where(kind == "row").alias("r"),
        count_where(kind == "bad").alias("x"),
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
    )
    per_file = per_text.groupBy("file").agg(
        F.sum("n").alias("lines"),
        F.sum("h").alias("header_lines"),
        F.sum("b").alias("blank_lines"),
        F.sum("r").alias("parsed_rows"),
        F.sum("x").alias("bad_lines"),
        # Copies of a data line beyond its first, whether it parsed or not.
        F.sum(F.greatest(F.col("r") + F.col("x") - 1, F.lit(0))).alias("repeated_lines"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )
    late = late_line_rows(lines).groupBy("file").agg(F.count(F.lit(1)).alias("late_lines"))
    report = per_file.join(late, "file", "left")
    return report.select(
        "file",
        *[F.col(c).cast("bigint").alias(c) for c in ("lines", "header_lines", "blank_lines", "parsed_rows", "bad_lines")],
        F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        "first_loaded_at", "last_loaded_at",
    )


def manifest_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_report(read_manifest_lines(spark, data_dir))


def split_of(file: F.Column) -> F.Column:
    """'train' or 'test' from the export file's name; null for other files."""
    out = None
    for split, prefix in SPLIT_PREFIXES.items():
        cond = file.startswith(prefix)
        out = F.when(cond, split) if out is None else out.when(cond, split)
    return out


def upsert_passengers(classified: DataFrame) -> DataFrame:
    """One row per (split, PassengerId): the values of its latest line.

    Latest means greatest loaded_at, then file name, then line number. The
    maximum of a struct is order-insensitive and idempotent, so applying the
    same lines again, in any order or batches, gives the same rows.
    """
    rows = classified.where(F.col("kind") == "row").withColumn("split", split_of(F.col("file")))
    return latest_rows(rows.where(F.col("split").isNotNull()))


def latest_rows(rows: DataFrame) -> DataFrame:
    """The latest row of each (split, PassengerId)."""
    latest = F.max(F.struct("loaded_at", "file", "line_no", *INPUT_NAMES)).alias("w")
    merged = rows.groupBy("split", "PassengerId").agg(latest)
    return merged.select(
        "split", "PassengerId",
        *[F.col(f"w.{c}").alias(c) for c in INPUT_NAMES if c != "PassengerId"],
        F.col("w.file").alias("file"), F.col("w.line_no").alias("line_no"), F.col("w.loaded_at").alias("loaded_at"),
    )


def write_passenger_upsert(classified: DataFrame, table_dir: str) -> DataFrame:
    """Merge parsed lines into the passengers stored under `table_dir`; returns them as written.

    Labelled passengers lie in `split=train`, unlabelled ones in `split=test`.
    Lines that were merged before change nothing, so a stopped run is simply
    run again.
    """
    merged = upsert_passengers(classified)
    stored = read_table(classified.sparkSession, table_dir)
    if stored is not None:
        merged = latest_rows(merged.unionByName(stored))
    return replace_table(merged, table_dir, partition_by="split")


def manifest_passenger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines under `data_dir` merged into new passenger tables, bad lines set aside."""
    return write_passenger_upsert(load_lines(spark, data_dir), f"{work_dir(spark)}/manifest-passengers-{uuid.uuid4().hex}")


def manifest_features(upserted: DataFrame) -> DataFrame:
    """Every feature of the passenger feature table over merged export rows.

    Train rows keep their label, test rows get none; train_test follows the
    label. Rows are not deduplicated: each merged row stays one row, keyed by
    the file and line it came from.
    """
    rows = upserted.withColumn(
        "Survived", F.when(F.col("split") == "train", F.col("Survived")).cast("int")
    ).select(*INPUT_NAMES, "file", "line_no")
    out = ft.feature_table(tag_split(rows))
    return out.select(*ft.FEATURE_COLUMNS, "file", "line_no")


def write_manifest_build(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the parsed and the bad lines, the passenger tables and the feature table; returns the last.

    They are the tables `lines`, `passengers` and `features` under `out_dir`.
    Lines of earlier runs stay merged into the passengers.
    """
    merged = write_passenger_upsert(write_manifest_load(lines, f"{out_dir}/lines"), f"{out_dir}/passengers")
    return replace_table(manifest_features(merged), f"{out_dir}/features")


def manifest_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the export lines under `data_dir` to a written feature table, in a folder of its own."""
    return write_manifest_build(read_manifest_lines(spark, data_dir), f"{work_dir(spark)}/manifest-build-{uuid.uuid4().hex}")


# Reference SQL (DuckDB dialect) over a view named manifest_lines.
def _unquote_sql(f: str) -> str:
    inner, rest = (f"regexp_extract({f}, {_QUOTED_SQL}, {group})" for group in (1, 2))
    return f"CASE WHEN regexp_matches({f}, {_QUOTED_SQL}) THEN replace({inner}, '\"\"', '\"') || {rest} ELSE {f} END"


_QUOTED_SQL = "'(?s)^\"([^\"]*(?:\"\"[^\"]*)*)\"(.*)$'"
_FIELD_SQL = "',(\"[^\"]*(?:\"\"[^\"]*)*\"[^,]*|[^,]*)'"
_NUMERIC_SQL = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def _classified_sql() -> str:
    from cohortkit.sources.manifest import DECIMAL_TEXT, INTEGER_TEXT
    from cohortkit.sources.passengers import INPUT_COLUMNS

    pos = ",\n    ".join(
        f"coalesce(list_position(hf, '{n}'), 0) AS pos_{n}" for n, _ in INPUT_COLUMNS
    )
    raws = ",\n    ".join(
        f"CASE WHEN h.pos_{n} > 0 THEN {_unquote_sql(f'l.fields[h.pos_{n}]')} END AS raw_{n}" for n, _ in INPUT_COLUMNS
    )
    values, bads = [], []
    for n, kind in INPUT_COLUMNS:
        if kind in _NUMERIC_SQL:
            pat = INTEGER_TEXT if kind != "double" else DECIMAL_TEXT
            val = (f"CASE WHEN raw_{n} IS NULL OR raw_{n} = '' OR raw_{n} = 'NA' THEN NULL "
                   f"WHEN regexp_matches(raw_{n}, '{pat}') THEN TRY_CAST(raw_{n} AS {_NUMERIC_SQL[kind]}) END")
            values.append(f"{val} AS {n}")
            bads.append(f"(raw_{n} IS NOT NULL AND raw_{n} <> '' AND raw_{n} <> 'NA' AND ({val}) IS NULL)")
        else:
            values.append(f"CASE WHEN raw_{n} <> 'NA' THEN raw_{n} END AS {n}")
    return f"""
WITH l0 AS (
  SELECT file, line_no, line, timezone('UTC', loaded_at) AS loaded_at,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS t
  FROM manifest_lines
), l AS (SELECT *, regexp_extract_all(',' || t, {_FIELD_SQL}, 1) AS fields FROM l0
), h0 AS (
  SELECT file, max(t) FILTER (WHERE line_no = 1) AS header_text FROM l0 GROUP BY file
), h1 AS (
  SELECT *, list_transform(regexp_extract_all(',' || header_text, {_FIELD_SQL}, 1),
                           lambda f: {_unquote_sql('f')}) AS hf FROM h0
), h AS (
  SELECT file, header_text, len(hf) AS n_fields,
    {pos}
  FROM h1
), r AS (
  SELECT l.file, l.line_no, l.line, l.loaded_at, l.t, l.fields, h.header_text, h.n_fields,
    {raws}
  FROM l LEFT JOIN h ON l.file = h.file
), v AS (
  SELECT file, line_no, line, loaded_at, t, fields, header_text, n_fields,
    {", ".join(values)},
    {" OR ".join(bads)} AS any_bad
  FROM r
), classified AS (
  SELECT *,
    CASE WHEN line_no = 1 OR t = header_text THEN 'header' WHEN t = '' THEN 'blank'
         WHEN (length(t) - length(replace(t, '"', ''))) % 2 = 1 THEN 'bad'
         WHEN len(fields) <> n_fields THEN 'bad' WHEN any_bad THEN 'bad' ELSE 'row' END AS kind,
    CASE WHEN (length(t) - length(replace(t, '"', ''))) % 2 = 1 THEN 'unbalanced_quote'
         WHEN len(fields) <> n_fields THEN 'field_count' WHEN any_bad THEN 'bad_number' END AS reason0
  FROM v
)"""


_CLASSIFIED_SQL = _classified_sql()
LOAD_MANIFEST_CSV_SQL = _CLASSIFIED_SQL + "\nSELECT file, line_no, " + ", ".join(INPUT_NAMES) + (
    " FROM classified WHERE kind = 'row'"
)
MANIFEST_QUARANTINE_SQL = _CLASSIFIED_SQL + (
    "\nSELECT file, line_no, line, reason0 AS reason FROM classified WHERE kind = 'bad'"
)
MISSING_VALUE_POSITIONS_SQL = _CLASSIFIED_SQL + """, placed AS (
  SELECT *, row_number() OVER (ORDER BY starts_with(file, 'test-'), file, line_no) AS position
  FROM classified WHERE kind = 'row'
)
""" + "\nUNION ALL ".join(
    f"SELECT position, '{name}' AS \"column\", file, line_no FROM placed WHERE {name} IS NULL"
    + " AND starts_with(file, 'train-')" * (name == LABEL)
    for name in INPUT_NAMES
)
_LATE_SQL = """
SELECT file, line_no, loaded_at,
       (epoch_us(loaded_at) - epoch_us(later_min)) / 1000000.0 AS delay_seconds
FROM (SELECT file, line_no, timezone('UTC', loaded_at) AS loaded_at,
             min(timezone('UTC', loaded_at)) OVER (PARTITION BY file ORDER BY line_no
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
      FROM manifest_lines)
WHERE later_min < loaded_at"""
LATE_LINES_SQL = _LATE_SQL
MANIFEST_LOAD_REPORT_SQL = _CLASSIFIED_SQL + f""", late AS ({_LATE_SQL}
), rep AS (
  SELECT file, sum(k - 1) AS repeated_lines FROM (
    SELECT file, line, count(*) AS k FROM classified WHERE kind IN ('row', 'bad') GROUP BY file, line)
  GROUP BY file
)
SELECT c.file, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'row') AS parsed_rows,
       count(*) FILTER (WHERE kind = 'bad') AS bad_lines,
       coalesce(any_value(rep.repeated_lines), 0)::BIGINT AS repeated_lines,
       coalesce((SELECT count(*) FROM late WHERE late.file = c.file), 0) AS late_lines,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM classified c LEFT JOIN rep ON c.file = rep.file GROUP BY c.file"""
MANIFEST_PASSENGER_UPSERT_SQL = _CLASSIFIED_SQL + """, ranked AS (
  SELECT *, CASE WHEN starts_with(file, 'train-') THEN 'train' WHEN starts_with(file, 'test-') THEN 'test' END
           AS split FROM classified WHERE kind = 'row'
)
SELECT split, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
       file, line_no, loaded_at
FROM ranked WHERE split IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY split, PassengerId ORDER BY loaded_at DESC, file DESC, line_no DESC) = 1"""
