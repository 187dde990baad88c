"""Parsing raw CSV export lines into typed passenger rows, setting bad lines aside.

The exports arrive as one table row per physical line: file name, line number,
text and load time. Parsing is a projection over lines, so it scales with the
number of lines and never groups a file into one task. The only per-file input
is the header, taken from the first lines, with per-file line counts from a
`groupBy(file)` that Spark combines map-side. It is attached with
`attach_by_key`, which broadcasts large files' headers and spreads their lines
over all tasks, so no file is parsed in one task.

Line rules:

* a leading byte-order mark and one trailing carriage return are removed;
* line 1 of a file is its header, and later lines equal to it are header
  copies; header copies and empty lines are neither rows nor bad lines;
* fields are separated by commas; a field in double quotes may hold commas,
  and a doubled quote inside it stands for one quote;
* an empty field or `NA` is null for a number; an empty text field stays '',
  and text `NA` is null;
* a line is bad, with the first reason that applies, if it has an odd number
  of double quotes (`unbalanced_quote`), a field count other than the
  header's (`field_count`), or a numeric field that is not a number of its
  column's type (`bad_number`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.lookup import attach_by_key
from cohortkit.sources.passengers import INPUT_COLUMNS
from cohortkit.sources.versions import replace_table

LINE_COLUMNS = ["line_id", "file", "line_no", "line", "loaded_at"]
# A quoted text with doubled quotes inside. It repeats per doubled quote, not per
# character, so that a long one does not exhaust the regex engine's stack.
QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
# One CSV field after a comma: a quoted text and what may follow it, or a run of non-commas.
FIELD = rf',({QUOTED}[^,]*|[^,]*)'
# Text of an integer, and of a decimal number with an optional exponent.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NUMERIC_TYPES = {"bigint", "int", "double"}
REASONS = ["unbalanced_quote", "field_count", "bad_number"]
PARSED_COLUMNS = ["file", "line_no", *[name for name, _ in INPUT_COLUMNS]]


def read_manifest_lines(spark: SparkSession, data_dir: str, table: str = "manifest_lines") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*LINE_COLUMNS)


def clean_text(line: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\uFEFF", ""), r"\r\z", "")


def split_fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """A quoted field's inner text with doubled quotes made single, and any text after it; others unchanged."""
    parts = rf"(?s)^{QUOTED}(.*)$"
    inner = F.replace(F.regexp_extract(field, parts, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.rlike(parts), F.concat(inner, F.regexp_extract(field, parts, 2))).otherwise(field)


def header_table(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """One row per file: its line count, cleaned header and each column's field position.

    The header is line 1 of `lines`, or, when given, the `line` of the file in
    `header_lines` (file, line), as when headers arrived in earlier batches.
    """
    # Line counts are a hash aggregate of the file column alone; the header text
    # is taken from the first lines only, so no aggregate holds every line's text.
    if header_lines is None:
        header_lines = lines.where(F.col("line_no") == 1).select("file", "line")
    counts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"))
    known = header_lines.groupBy("file").agg(F.max("line").alias("header_line"))
    headers = counts.join(known, "file", "left")
    fields = F.transform(split_fields(clean_text(F.col("header_line"))), unquote)
    out = headers.select(
        "file",
        "n_lines",
        clean_text(F.col("header_line")).alias("header_text"),
        F.size(fields).alias("n_fields"),
        *[F.array_position(fields, name).cast("int").alias(f"pos_{name}") for name, _ in INPUT_COLUMNS],
    )
    return out


def _number(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, is_bad) for a numeric field."""
    missing = raw.isNull() | (raw == "") | (raw == "NA")
    pattern = INTEGER_TEXT if kind in ("int", "bigint") else DECIMAL_TEXT
    value = F.when(raw.rlike(pattern), raw.try_cast(kind))
    return F.when(~missing, value), ~missing & value.isNull()


def classify_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Every line with `kind` ('header', 'waiting', 'blank', 'row' or 'bad'), `reason` and parsed values.

    `header_lines`, if given, supplies each file's header (file, line) instead
    of line 1 of `lines`.
    """
    meta = header_table(lines, header_lines)
    values = ["header_text", "n_fields", *[f"pos_{name}" for name, _ in INPUT_COLUMNS]]
    # Everything that depends on the line alone is computed before the header
    # is joined on. Filters on the result are pushed down into that join, and
    # they then refer to these columns instead of repeating the splitting.
    # Fields are unquoted once, as an array, which also keeps the generated
    # code within its size limit.
    text = clean_text(F.col("line"))
    prepared = lines.select(*LINE_COLUMNS).withColumn("_text", text).withColumn(
        "_fields", F.transform(split_fields(F.col("_text")), unquote)
    )
    prepared = prepared.withColumn("_n", F.size(F.col("_fields"))).withColumn(
        "_quotes", F.length(F.col("_text")) - F.length(F.regexp_replace(F.col("_text"), '"', ""))
    )
    joined = attach_by_key(prepared, meta, ["file"], weight="n_lines", values=values)
    raws = joined.select(
        *LINE_COLUMNS,
        "_text",
        "header_text",
        "_n",
        "_quotes",
        "n_fields",
        *[
            F.when(
                F.col(f"pos_{name}") > 0,
                F.try_element_at(F.col("_fields"), F.when(F.col(f"pos_{name}") > 0, F.col(f"pos_{name}"))),
            ).alias(f"_raw_{name}")
            for name, _ in INPUT_COLUMNS
        ],
    )

    parsed, bad_numbers = [], []
    for name, kind in INPUT_COLUMNS:
        raw = F.col(f"_raw_{name}")
        if kind in NUMERIC_TYPES:
            value, bad = _number(raw, kind)
            bad_numbers.append(F.coalesce(bad, F.lit(False)))
        else:
            value = F.when(raw != "NA", raw)
        parsed.append(value.cast(kind).alias(name))
    any_bad_number = bad_numbers[0]
    for b in bad_numbers[1:]:
        any_bad_number = any_bad_number | b
    typed = raws.select(
        *LINE_COLUMNS, "_text", "header_text", "_n", "_quotes", "n_fields", any_bad_number.alias("_bad_number"),
        *parsed,
    )

    quotes = F.col("_quotes")
    is_header = (F.col("line_no") == 1) | (F.col("_text") == F.col("header_text"))
    reason = (
        F.when(quotes % 2 == 1, "unbalanced_quote")
        .when(F.col("_n") != F.col("n_fields"), "field_count")
        .when(F.col("_bad_number"), "bad_number")
    )
    # Without its header a line cannot be read; it waits for one, as in the stream.
    waits = F.col("header_text").isNull()
    kind = F.when(is_header, "header").when(waits, "waiting").when(F.col("_text") == "", "blank").when(reason.isNull(), "row").otherwise("bad")
    return typed.select(
        *LINE_COLUMNS,
        kind.alias("kind"),
        F.when(kind == "bad", reason).alias("reason"),
        *[name for name, _ in INPUT_COLUMNS],
    )


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed passenger rows of the good data lines, keyed by file and line number."""
    return classified.where(F.col("kind") == "row").select(*PARSED_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Bad lines with their stored text and the first reason that applies."""
    return classified.where(F.col("kind") == "bad").select("file", "line_no", "line", "reason")


def write_manifest_load(lines: DataFrame, table_dir: str) -> DataFrame:
    """Parse `lines` and write good rows (kind=row) and bad lines (kind=bad) in one pass.

    Returns both as written, for `parsed_rows` and `quarantined`. Only bad
    lines keep their text.
    """
    kept = classify_lines(lines).where(F.col("kind").isin("row", "bad"))
    return replace_table(kept.withColumn("line", F.when(F.col("kind") == "bad", F.col("line"))), table_dir, partition_by="kind")
