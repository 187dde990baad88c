"""Near-duplicate documents by SimHash fingerprints.

Each bit of a 64-bit fingerprint is the majority vote of the hashes of a text's
shingles, so similar texts differ in few bits. To find fingerprints at most d
bits apart without comparing all, they are cut into d // 2 + 1 segments: one of
these differs by one bit at most. Each segment is indexed once for each of its
bits, with that bit left out, and equal entries are candidates.

Copies share a fingerprint and are one entry. Within an entry's bucket only as
many links are kept as connect it, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.runs import whole_runs
from cohortkit.llm.tables import read_table, texts_of
from cohortkit.operators.components import connected_components
from cohortkit.session import stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BITS = 64
HASH_SEED = 42
# Shingles whose hashes are counted at once, so a long text needs no more memory.
HASHES_AT_ONCE = 50_000
# Buckets with more fingerprints are cut finer.
LARGE_BUCKET = 20_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's shingles, repeats included; 0 without words. A-Z count as a-z."""
    words = WORD.findall(text.encode().lower())
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        ends = range(start, min(n, start + HASHES_AT_ONCE))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in ends]
        votes += np.unpackbits(np.array(hashes, ">u8").view("u1").reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the fingerprint of every document as a signed number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return texts_of(documents).mapInArrow(compute, "doc_id bigint, bits bigint")


def segments(parts: int) -> list[tuple[int, int]]:
    """First bit and end of each of `parts` segments of a fingerprint."""
    cuts = [BITS * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:], strict=False))


def _mask(bits: Iterable[int]) -> int:
    """A signed number with these bits set."""
    number = sum(1 << bit for bit in bits)
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _entries(prints: DataFrame, max_distance: int, *others: str) -> DataFrame:
    """Each fingerprint once for every bit, with the segment around that bit less the bit."""
    variants = [
        F.struct(F.lit(bit).alias("variant"), F.col("bits").bitwiseAND(F.lit(_mask({*range(start, end)} - {bit}))).alias("rest"))
        for start, end in segments(max_distance // 2 + 1)
        for bit in range(start, end)
    ]
    entries = prints.select("bits", *others, F.explode(F.array(*variants)).alias("entry"))
    return entries.select("entry.variant", "entry.rest", F.lit(0).cast("bigint").alias("part"), "bits", *others)


def _cut_large_buckets(entries: DataFrame, prints: DataFrame, max_distance: int, large_bucket: int) -> DataFrame:
    """`entries` with those of large buckets dealt to smaller ones, by the bits outside the segment.

    These differ in `max_distance` bits at most, so one of `max_distance` + 1
    parts of them is equal. Large buckets are told by the common values of whole
    segments.
    """
    cuts = segments(max_distance // 2 + 1)
    values = F.array(*(F.col("bits").bitwiseAND(F.lit(_mask(range(start, end)))) for start, end in cuts))
    shared = prints.select(F.posexplode(values).alias("segment", "bits")).groupBy("segment", "bits").count()
    common = stored(shared.where(F.col("count") > large_bucket // 2), "common-segments")
    if common.isEmpty():
        return entries
    segment = reduce(lambda case, i: case.when(F.col("variant") < cuts[i][1], F.lit(i)), range(1, len(cuts)), F.when(F.col("variant") < cuts[0][1], F.lit(0)))
    large = _entries(common.select("bits", F.col("segment").alias("of")), max_distance, "of").where(segment == F.col("of")).select("variant", "rest").distinct()
    parts = F.when(F.lit(False), F.array(F.lit(0).cast("bigint")))
    for i, (start, end) in enumerate(cuts):
        others = [bit for bit in range(BITS) if not start <= bit < end]
        masks = [_mask(others[k :: max_distance + 1]) for k in range(max_distance + 1)]
        parts = parts.when(segment == i, F.array(*(F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(mask))) for k, mask in enumerate(masks))))
    marked = entries.drop("part").join(large.withColumn("large", F.lit(True)), ["variant", "rest"], "left")
    part = F.explode(F.when(F.col("large"), parts).otherwise(F.array(F.lit(0).cast("bigint")))).alias("part")
    return marked.select("variant", "rest", part, "bits")


def connecting_pairs(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within `max_distance` bits that connect all of `prints` which such pairs connect.

    Each fingerprint is compared with those not reached yet, so a dense bucket
    shrinks fast and gives fewer pairs than it has members.
    """
    waiting, reached, left, right = prints, [], [], []
    while len(waiting) or reached:
        if not reached:
            reached, waiting = [waiting[:1]], waiting[1:]
        current = reached.pop()
        for one in current:
            near = np.bitwise_count(waiting ^ one) <= max_distance
            if near.any():
                found, waiting = waiting[near], waiting[~near]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.append(found)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(entries: DataFrame, max_distance: int) -> DataFrame:
    """Links a, b between the fingerprints of each bucket."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, bits), starts in whole_runs(batches, n_keys=3):
            prints, sizes = bits.view(np.uint64), np.diff(starts)
            twos = starts[:-1][sizes == 2]
            near = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_distance]
            found = [(prints[near], prints[near + 1])]
            found += [connecting_pairs(prints[starts[i] : starts[i + 1]], max_distance) for i in np.flatnonzero(sizes > 2)]
            sides = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(sides, ["a", "b"])

    keys = ["variant", "rest", "part"]
    return entries.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(find, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int, max_distance: int, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked if their fingerprints differ in at most `max_distance`
    bits; component_id is the smallest id that links lead to. Texts without
    words, null ones included, have fingerprint 0 and are linked like others.
    One row per row; a null id never names a group that has another id.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    entries = _cut_large_buckets(_entries(distinct, max_distance), distinct, max_distance, large_bucket)
    components = connected_components(_links(entries, max_distance))
    named = distinct.join(components.withColumnRenamed("vertex", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(ids, "component").select("bits", "component_id")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(groups, "bits").select("doc_id", text.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four bits apart."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
