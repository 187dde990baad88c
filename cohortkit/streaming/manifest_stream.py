"""Loading export lines as they arrive, with Structured Streaming.

Lines can arrive days late and out of line order, and a data line can arrive
before its file's header. Each micro-batch, in `foreachBatch`:

1. records the header lines it brought (one small row per file);
2. takes its own lines plus the lines still waiting from earlier batches,
   deals them to all tasks, and parses once those whose file header is now
   known, by the same rules as the batch job (`classify_lines`);
3. writes the parsed rows and the quarantined lines of this batch, and the
   lines still waiting for a header, each under `batch=<id>`.

Every write overwrites its own batch folder, so a batch that is run again
after a stop replaces what it wrote before: with the checkpoint, no line is
lost or counted twice. `read_parsed` merges the batch folders into the
current table, one row per (file, line_no), which after all lines have
arrived equals the batch parse of the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.sources.manifest import LINE_COLUMNS, PARSED_COLUMNS, classify_lines, parsed_rows, quarantined
from cohortkit.sources.versions import read_table, replace_table, table_folder

LINE_SCHEMA = "line_id BIGINT, file STRING, line_no BIGINT, line STRING, loaded_at TIMESTAMP"
TABLES = ("headers", "parsed", "quarantine", "pending")
# A backlog is loaded in this many batches or fewer, so a stop loses at most one such share of the work.
BACKLOG_BATCHES = 4


def _batch_path(out_dir: str, table: str, batch_id: int) -> str:
    return f"{out_dir}/{table}/batch={batch_id}"


def _read_batches(spark: SparkSession, out_dir: str, table: str, upto: int, schema: str) -> DataFrame:
    """Rows a table holds for batches up to `upto`; empty before the first batch."""
    try:
        df = spark.read.option("basePath", f"{out_dir}/{table}").parquet(f"{out_dir}/{table}/batch=*")
    except Exception as err:  # no batch folder yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch") <= upto).drop("batch")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch of lines; see the module notes."""
    spark = batch.sparkSession
    lines = batch.select(*LINE_COLUMNS)
    lines.where(F.col("line_no") == 1).select("file", "line").write.mode("overwrite").parquet(
        _batch_path(out_dir, "headers", batch_id)
    )
    headers = _read_batches(spark, out_dir, "headers", batch_id, "file STRING, line STRING")
    # The last batch already holds all lines that earlier ones left waiting.
    waiting = spark.read.schema(LINE_SCHEMA).parquet(_batch_path(out_dir, "pending", batch_id - 1)) if batch_id > 0 else None
    candidates = lines if waiting is None else lines.unionByName(waiting.select(*LINE_COLUMNS))
    # Few large files would be read, and so parsed, by few tasks.
    candidates = candidates.repartition(spark.sparkContext.defaultParallelism).persist()
    known = headers.select("file").distinct()
    ready = candidates.join(known, "file", "left_semi")
    still_waiting = candidates.join(known, "file", "left_anti")

    classified = classify_lines(ready, headers).where(F.col("kind").isin("row", "bad"))
    classified = classified.withColumn("line", F.when(F.col("kind") == "bad", F.col("line"))).persist()
    try:
        parsed_rows(classified).write.mode("overwrite").parquet(_batch_path(out_dir, "parsed", batch_id))
        quarantined(classified).write.mode("overwrite").parquet(_batch_path(out_dir, "quarantine", batch_id))
        still_waiting.write.mode("overwrite").parquet(_batch_path(out_dir, "pending", batch_id))
    finally:
        classified.unpersist()
        candidates.unpersist()


def start_incremental_load(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    base_path: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over export-line Parquet files at `source` (a folder or a glob).

    Files are taken oldest first, `files_per_batch` per micro-batch. The
    checkpoint lives beside the output, so restarting with the same `out_dir`
    resumes where the last committed batch ended.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    stream = reader.parquet(source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current parsed table: one row per (file, line_no), from its latest batch."""
    rows = spark.read.option("basePath", f"{out_dir}/parsed").parquet(f"{out_dir}/parsed/batch=*")
    values = [c for c in PARSED_COLUMNS if c not in ("file", "line_no")]
    latest = rows.groupBy("file", "line_no").agg(F.max(F.struct("batch", *values)).alias("w"))
    return latest.select("file", "line_no", *[F.col(f"w.{c}").alias(c) for c in values])


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.option("basePath", f"{out_dir}/quarantine").parquet(f"{out_dir}/quarantine/batch=*")
    latest = rows.groupBy("file", "line_no").agg(F.max(F.struct("batch", "line", "reason")).alias("w"))
    return latest.select("file", "line_no", "w.line", "w.reason")


def resumable_folder(spark: SparkSession, source: str, base_dir: str) -> str:
    """The output folder of the load of `source` under `base_dir`.

    It stays the same while files are only added, so a load that was stopped,
    or that finds new files, goes on where it ended. If a file that an earlier
    call saw was replaced or removed, a new load begins in a folder of its own.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    seen = read_table(spark, f"{base_dir}/sources")
    load = uuid.uuid4().hex
    if seen is not None and (first := seen.first()) and seen.drop("load").exceptAll(files).isEmpty():
        load = first["load"]
    replace_table(files.withColumn("load", F.lit(load)), f"{base_dir}/sources")
    return f"{base_dir}/{load}"


def manifest_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored export lines under `data_dir` that no earlier call has loaded, and return the parsed table."""
    base = data_dir.rstrip("/")
    source = f"{base}/manifest_lines.parquet*"
    out_dir = resumable_folder(spark, source, table_folder(spark, data_dir, "manifest-stream"))
    n_files = spark.read.format("binaryFile").load(source).select("path").count()
    query = start_incremental_load(spark, source, out_dir, base_path=base, files_per_batch=max(1, -(-n_files // BACKLOG_BATCHES)))
    query.awaitTermination()
    return read_parsed(spark, out_dir)
