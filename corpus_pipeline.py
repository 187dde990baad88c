"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the tables. All but the last return documents with the columns they
came with. `run` writes every stage's result to the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import decontamination, lines, near_duplicates, packing, tables, toxicity
from cohortkit.session import stored

# Numbers of dropped rows that are sent to every task, eight bytes each.
MAX_BROADCAST_ROWS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model passes; it learns from all labelled documents but a held-out quarter."""
    labels = tables.read_table(spark, sf_dir, "labels").where(~toxicity.is_held_out())
    model = toxicity.fit_toxicity(tables.read_table(spark, sf_dir, "documents"), labels)
    numbered = _numbered(docs)
    toxic = toxicity.score_toxicity(_texts(numbered), model).where("score >= 0.3")
    return _without(numbered, toxic.select(F.col("doc_id").alias("row")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that occurred before; a document left without any line goes."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near-duplicates.

    Rows are told apart by a number of their own, so rows that share an id or
    have none are judged by their texts. A row without an id stays only if
    no row of its group has one.
    """
    numbered = _numbered(docs)
    groups = near_duplicates.near_duplicate_groups(_texts(numbered), shingle_words=4, max_distance=4).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")
    members = stored(groups.join(numbered.select("row", order.alias("place")), "row"), "group-members")
    firsts = members.groupBy("component_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    others = members.join(firsts, "component_id").where(F.col("place.row") != F.col("first.row")).select("row")
    return _without(numbered, others)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, each row judged by its own text."""
    numbered = _numbered(docs)
    found = decontamination.find_contamination(_texts(numbered), tables.read_table(spark, sf_dir, "benchmark"))
    return _without(numbered, found.select(F.col("doc_id").alias("row")).distinct())


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each, as ids may be missing or repeated."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("row").alias("doc_id"), "document.text")


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """All documents but some. The numbers of these are stored and counted first: unless they are very many, no text is shuffled."""
    dropped = stored(rows, "dropped-rows")
    if dropped.count() <= MAX_BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return numbered.join(dropped, "row", "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all pieces in training sequences of 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer_file, capacity=4096, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
