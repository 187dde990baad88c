"""Reading the labelled and unlabelled passenger tables and stacking them.

Both tables are Parquet with the columns in `INPUT_COLUMNS`; the unlabelled one
lacks `Survived`. Columns are selected and cast by name, so a file that stores
them in another order or width still yields the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.csv_records import read_csv_text

# Input columns and their Spark types, in table order.
INPUT_COLUMNS: list[tuple[str, str]] = [
    ("PassengerId", "bigint"),
    ("Survived", "int"),
    ("Pclass", "int"),
    ("Name", "string"),
    ("Sex", "string"),
    ("Age", "double"),
    ("SibSp", "int"),
    ("Parch", "int"),
    ("Ticket", "string"),
    ("Fare", "double"),
    ("Cabin", "string"),
    ("Embarked", "string"),
]
INPUT_NAMES = [name for name, _ in INPUT_COLUMNS]
LABEL = "Survived"
SPLIT = "train_test"


def conform(df: DataFrame) -> DataFrame:
    """Select the input columns by name and type; a missing one becomes null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(name) if name in present else F.lit(None)).cast(kind).alias(name)
            for name, kind in INPUT_COLUMNS
        ]
    )


def read_passenger_table(spark: SparkSession, path: str) -> DataFrame:
    """One stored passenger table, conformed to the input schema."""
    return conform(spark.read.parquet(path))


def read_passengers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The labelled and unlabelled tables stored under `data_dir`."""
    base = data_dir.rstrip("/")
    return (
        read_passenger_table(spark, f"{base}/passenger_train.parquet"),
        read_passenger_table(spark, f"{base}/passenger_test.parquet"),
    )


def tag_split(df: DataFrame, label: str = LABEL) -> DataFrame:
    """`train_test` is 'train' where the label is known, else 'test'."""
    return df.withColumn(SPLIT, F.when(F.col(label).isNull(), "test").otherwise("train"))


def combine_splits(
    train: DataFrame, test: DataFrame, *, distinct: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """Stack both splits by column name, each distinct row once, tagged by split.

    Unlabelled rows get a null label. Removing copies is one shuffle that hashes
    the compared columns, so no single value can crowd one task.

    `columns` keeps only the named input columns (PassengerId and Survived are
    always kept). Within a table, rows that share a PassengerId are copies of
    each other, so comparing (table, PassengerId, columns) removes exactly the
    same rows as comparing whole rows, while the scan reads only those columns.
    """
    if columns is None:
        stacked = conform(train).unionByName(conform(test))
        return tag_split(stacked.distinct() if distinct else stacked)
    keep = [c for c in INPUT_NAMES if c in {"PassengerId", LABEL, *columns}]
    parts = [
        conform(t).select(*keep, F.lit(source).alias("_source"))
        for t, source in ((train, "train"), (test, "test"))
    ]
    stacked = parts[0].unionByName(parts[1])
    if distinct:
        stacked = stacked.distinct()
    return tag_split(stacked.drop("_source"))


def load_combined(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """`combine_splits` over the tables stored under `data_dir`."""
    return combine_splits(*read_passengers(spark, data_dir), columns=columns)


def read_passenger_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Passenger CSV files with a header row, read by the rules of the original exports.

    Blank text stays '' and text `NA` is missing; numbers are missing when blank
    or `NA`, and a number that does not parse is missing too. Fields may be
    double-quoted, with doubled quotes inside. Every column is read as text
    first, so no inference pass is made and all-digit tickets stay text. A file
    without `Survived` gives null labels. Quoted text may hold line breaks, and
    large files are still split among tasks; if it has none, `line_breaks=False`
    saves counting quotes.
    """
    raw = read_csv_text(spark, path) if line_breaks else spark.read.options(header=True, escape='"', inferSchema=False).csv(path)
    present = set(raw.columns)
    cols = []
    for name, kind in INPUT_COLUMNS:
        if name not in present:
            cols.append(F.lit(None).cast(kind).alias(name))
            continue
        c = F.col(name)
        if kind == "string":
            text = F.coalesce(c, F.lit(""))
            cols.append(F.when(text != "NA", text).alias(name))
        else:
            cols.append(F.when(c != "NA", c.try_cast(kind)).alias(name))
    return raw.select(*cols)


def import_passenger_csv(spark: SparkSession, train_csv: str, test_csv: str, tables_dir: str) -> DataFrame:
    """Turn two passenger CSV files into the tables that every job reads from a folder.

    `tables_dir` must not hold these tables yet. Returns both stacked, as `combine_splits` does.
    """
    for path, name in ((train_csv, "passenger_train"), (test_csv, "passenger_test")):
        read_passenger_csv(spark, path).write.parquet(f"{tables_dir}/{name}.parquet")
    return load_combined(spark, tables_dir)
