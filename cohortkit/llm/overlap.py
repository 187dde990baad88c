"""Documents that share most of their n-grams, by a sparse matrix product in blocks.

Documents are rows and n-grams columns of an incidence matrix. Its product with
its own transpose counts the n-grams that two documents share. Nearly all of
that product is empty or too small to matter, so rows are dropped and dealt to
blocks before anything is multiplied:

1. A row must share most of its n-grams with other texts. The smallest hashes
   of each row suffice to rule out nearly all texts that are no near copies.
2. Sort the columns of each remaining row from rare to common. Rows that are
   similar enough share one of the first columns; those that such columns
   connect are one block.
3. Blocks are multiplied one by one. Overlap counts below what the sizes of both
   rows ask for are discarded, and of the others only as many are kept as connect
   the rows.

Hashes of 64 bits stand for n-grams and for whole rows. Equal rows are one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, texts_of
from cohortkit.operators.components import connected_components
from cohortkit.operators.lookup import attach_by_key
from cohortkit.session import stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Texts whose keys are sent to every task; more of them are joined by a shuffle.
MAX_BROADCAST_TEXTS = 1_000_000
# Entries of a block that one task multiplies; larger blocks are cut.
BLOCK_ENTRIES = 4_000_000
# Terms of a product that are held at once, but for those of a single row.
PRODUCT_TERMS = 4_000_000


def grams_of(text: str, gram_words: int) -> np.ndarray:
    """Sorted hashes of the different n-grams of a text, or that of all its words if they are fewer. A-Z count as a-z."""
    words = WORD.findall(text.encode().lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(gram_words, len(words))
    # The sequences of fewer words are told apart from n-grams by the number they start with.
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def least_overlap(size: int, percent: int) -> int:
    """N-grams that a row of this size shares at least with any row similar to it, whose size this is at least, too."""
    return -(-size * percent // 100)


def _rows(texts: DataFrame, gram_words: int, percent: int, whole: bool) -> DataFrame:
    """The columns of `texts` less the text, with size, row (a hash of the n-grams, null without any) and grams.

    Unless `whole`, grams are the smallest ones only. Of any two similar rows,
    these hold `least_common` equal ones at least.
    """
    others = [name for name in texts.columns if name != "text"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams_of(text.as_py(), gram_words) for text in batch.column("text")]
            keys = pa.array([xxhash.xxh64_intdigest(grams) if len(grams) else None for grams in sets], pa.uint64())
            sizes = [len(grams) for grams in sets]
            if not whole:
                sets = [grams[: size - least_overlap(size, percent) + least_common(size)] for grams, size in zip(sets, sizes, strict=True)]
            ends = np.cumsum([0, *map(len, sets)])
            grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))
            columns = [*(batch.column(name) for name in others), pa.array(sizes, pa.int64()), keys.view(pa.int64()), grams]
            yield pa.RecordBatch.from_arrays(columns, [*others, "size", "row", "grams"])

    return texts.mapInArrow(build, ", ".join([*(f"{name} bigint" for name in others), "size bigint, row bigint, grams array<bigint>"]))


def least_common(size: int) -> int:
    """Equal ones among the smallest n-grams of a row of this size and of any similar row that is no smaller."""
    return 1 + size // 5


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """text_key of one text for each row that may be similar to another one, judged by its smallest n-grams."""
    holders = rows.select("row", F.explode("grams").alias("gram")).groupBy("gram").agg(F.min("row").alias("row"), F.max("row").alias("last"))
    alone = holders.where("row = last").groupBy("row").agg(F.count(F.lit(1)).alias("n_alone"))
    distinct = rows.where("row is not null").groupBy("row").agg(F.min("text_key").alias("text_key"), F.max("size").alias("size"), F.max(F.size("grams")).alias("n"))
    partner = F.ceil(F.col("size") * percent / 100)
    shared = F.col("n") - F.coalesce("n_alone", F.lit(0))
    return distinct.join(alone, "row", "left").where(shared >= 1 + F.floor(partner / 5)).select("text_key")


def _incidence(rows: DataFrame, percent: int) -> DataFrame:
    """row, size and columns, the n-grams that other rows have as well, rare ones first; rows with too few of them go."""
    entries = rows.select("row", "size", F.explode("grams").alias("gram"))
    common = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1").withColumn("holders", F.col("n_rows"))
    attached = attach_by_key(entries, common, ["gram"], weight="n_rows", values=["holders"]).where("holders is not null")
    members = attached.groupBy("row", "size").agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("columns"))
    return members.where(F.size("columns") * 100 >= F.col("size") * percent).select("row", "size", F.col("columns.gram").alias("columns"))


def _first_columns(percent: int) -> Column:
    """Those among which similar rows have one in common. The n-grams of a single row are the rarest and come before them."""
    n = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.size("columns"))
    return F.slice("columns", F.lit(1), F.greatest(n, F.lit(0)).cast("int"))


def connecting_pairs(columns: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar rows that connect all rows which such pairs connect.

    Rows that were reached are multiplied, some at a time, by those that were
    not, so near copies of one text are all found by its first row.
    """
    lengths = np.array([len(column) for column in columns])
    _, flat = np.unique(np.concatenate(columns), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    waiting, reached, left, right = np.arange(len(columns)), np.zeros(0, np.int64), [], []
    transposed: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
    while len(waiting):
        if not len(reached):
            reached, waiting = waiting[:1], waiting[1:]
            continue
        if transposed is None or len(transposed[0]) > 2 * len(waiting):
            # The waiting rows column by column.
            entries = _spans(starts[waiting], lengths[waiting])
            order = np.argsort(flat[entries], kind="stable")
            by_column = np.repeat(np.arange(len(waiting)), lengths[waiting])[order]
            transposed = waiting, by_column, np.searchsorted(flat[entries][order], np.arange(flat.max() + 2))
        others, by_column, column_starts = transposed
        # Each row meets every entry of the waiting rows at most once.
        block, reached = np.split(reached, [max(1, PRODUCT_TERMS // len(by_column))])
        terms = flat[_spans(starts[block], lengths[block])]
        counts = np.diff(column_starts)[terms]
        of = np.repeat(np.repeat(np.arange(len(block)), lengths[block]), counts)
        overlap = np.bincount(of * len(others) + by_column[_spans(column_starts[terms], counts)], minlength=len(block) * len(others)).reshape(len(block), -1)
        similar = (100 + percent) * overlap >= percent * (sizes[block][:, None] + sizes[others])
        found = similar.any(0) & np.isin(others, waiting)
        left.append(block[similar.argmax(0)[found]])
        right.append(others[found])
        reached = np.concatenate([reached, others[found]])
        waiting = waiting[~np.isin(waiting, others[found])]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places from each start on, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _links(members: DataFrame, percent: int, block_entries: int) -> DataFrame:
    """Links a, b between the rows of each block.

    A block with too many entries is cut into parts, and every two of them are
    multiplied.
    """
    sizes = members.groupBy("block").agg(F.sum(F.size("columns")).alias("entries"), F.count(F.lit(1)).alias("n")).where("n > 1")
    cut = attach_by_key(members, sizes.withColumn("parts", F.ceil(F.col("entries") / block_entries)), ["block"], weight="n", values=["parts"])
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    placed = cut.where("parts is not null").withColumn("part", part).withColumn("other", F.explode(others))
    keys = ["block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]

    def multiply(block: pa.Table) -> pa.Table:
        columns = [column.values.to_numpy() for column in block.column("columns")]
        pairs = connecting_pairs(columns, block.column("size").to_numpy(), percent)
        return pa.table([block.column("row").take(pa.array(side)) for side in pairs], ["a", "b"])

    return placed.groupBy(*keys).applyInArrow(multiply, "a bigint, b bigint")


def overlap_groups(documents: DataFrame, gram_words: int = 5, percent: int = 80, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """doc_id, n_shingles (different n-grams) and component_id of every document.

    Documents are linked if the n-grams they share are at least `percent` of
    all that either has; component_id is the smallest id that links lead to.
    A text with fewer words than an n-gram is one n-gram; texts without words,
    null ones included, have none and no links. One row per row; a null id
    never names a group that has another id.
    """
    texts = texts_of(documents).withColumn("text_key", F.xxhash64("text"))
    rows = stored(_rows(texts, gram_words, percent, whole=False), "smallest-grams")
    keys = stored(_candidates(rows, percent), "similar-texts")
    if keys.count() <= MAX_BROADCAST_TEXTS:
        keys = F.broadcast(keys)
    some = _rows(texts.select("text", "text_key").join(keys, "text_key", "left_semi"), gram_words, percent, whole=True)
    members = stored(_incidence(stored(some.dropDuplicates(["row"]), "similar-rows"), percent), "incidence")
    blocks = connected_components(members.select(F.col("row").alias("a"), F.explode(_first_columns(percent)).alias("b")))
    members = members.join(blocks.select(F.col("vertex").alias("row"), F.col("component").alias("block")), "row")
    classes = connected_components(_links(stored(members, "blocks"), percent, block_entries))

    named = rows.where("row is not null").groupBy("row").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    named = named.join(classes.withColumnRenamed("vertex", "row"), "row", "left").withColumn("class", F.coalesce("component", "row"))
    named = stored(named.select("row", "class", "first_id", "n"), "named-rows")
    firsts = named.groupBy("class").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n_rows"))
    named = attach_by_key(named, firsts, ["class"], weight="n_rows", values=["component_id"])
    found = attach_by_key(rows.select("doc_id", "size", "row"), named.select("row", "n", "component_id"), ["row"], weight="n", values=["component_id"])
    component = F.when(F.col("row").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))


def document_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share four fifths of their five-word n-grams."""
    return overlap_groups(read_table(spark, data_dir, "documents"), gram_words=5, percent=80)
