"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts_of(documents: DataFrame) -> DataFrame:
    """Only the id and the text of each document; a null text is an empty one.

    Operators start here, so other columns of a table never clash with theirs.
    """
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
