"""Removing lines that occurred before, also with a few characters changed.

Two lines at most t edits apart share one of t + 1 segments of the shorter one,
shifted by t characters at most. Every line is indexed by its segments, under
its length, and looks for the segments of lines as long or up to t shorter at
the places where they can lie. Equal entries are candidates. Those whose letter
counts rule out so few edits go, and a banded bit-parallel edit distance
decides on the others.

Lines that very many others share a segment with are not paired one by one.
Their texts are brought together, and only as many links are kept as connect
those that are close.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.runs import whole_runs
from cohortkit.llm.tables import read_table, texts_of
from cohortkit.operators.components import connected_components
from cohortkit.operators.lookup import attach_by_key
from cohortkit.session import stored

HASH_SEED = 42  # that of Spark's xxhash64
# Candidate lines whose ids are sent to every task; more of them are joined by a shuffle.
MAX_BROADCAST_LINES = 1_000_000
# Lines that share a segment; more of them are compared where their texts are.
MAX_PAIRED = 50
# Groups over this size are compared by parts of their letter counts.
LARGE_GROUP = 10_000


def within(a: str, b: str, limit: int) -> bool:
    """Whether at most `limit` edits turn one text into the other.

    Only the diagonals within `limit` of the main one can matter. Their cells
    in a column are held in two bit vectors, which slide down by one cell for
    every character of the longer text.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b), strict=False)) if x != y), len(a))
    a, b = a[: len(a) - end], b[: len(b) - end]
    width = 2 * limit + 1
    band = (1 << width) - 1
    # Bit k stands for row j - limit + k of column j; the distance is that of the lowest row in the band.
    at: dict[str, int] = {}
    for i, char in enumerate(a):
        at[char] = at.get(char, 0) | 1 << (i + limit)
    rises, falls, distance = band >> limit << limit, 0, min(limit, len(a))
    for j, char in enumerate(b):
        same = at.get(char, 0) >> j & band
        diagonal = (((same & rises) + rises) ^ rises | same | falls) & band
        right_up = (falls | ~(diagonal | rises)) & band
        right_down = diagonal & rises
        if j + limit < len(a):
            distance += not diagonal >> (width - 1) & 1
        else:
            # The last row has come into the band; follow it to the right.
            row = len(a) - 1 - j + limit
            distance += (right_up >> row & 1) - (right_down >> row & 1)
        rises = (right_down | ~(diagonal >> 1 | right_up)) & band
        falls = diagonal >> 1 & right_up
    return distance <= limit


@functools.lru_cache(100_000)
def _pieces(length: int, limit: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """What a line of this length is indexed by, and what it looks for: seed, start and end."""

    def cut(size: int) -> list[int]:
        return [size * i // (limit + 1) for i in range(limit + 2)]

    own = cut(length)
    indexed = [(length * (limit + 1) + i, own[i], own[i + 1]) for i in range(limit + 1)]
    sought = []
    for shorter in range(max(limit + 1, length - limit), length + 1):
        cuts, surplus = cut(shorter), length - shorter
        for i in range(limit + 1):
            size = cuts[i + 1] - cuts[i]
            # At most i edits lie before a match of segment i, and at most limit - i behind it.
            low = max(0, cuts[i] - i, cuts[i] + surplus - (limit - i))
            high = min(length - size, cuts[i] + i, cuts[i] + surplus + (limit - i))
            sought += [(shorter * (limit + 1) + i, start, start + size) for start in range(low, high + 1)]
    return indexed, sought


def _letter_parity(line: np.ndarray) -> int:
    """Bits 1 to 63: whether a group of characters occurs an odd number of times. One edit turns two at most."""
    odd = np.bincount(line % 63, minlength=63) & 1
    return int.from_bytes(np.packbits(odd, bitorder="little").tobytes(), "little") << 1


def _segment_entries(documents: DataFrame, limit: int, min_chars: int) -> DataFrame:
    """key, line (its hash) and letters; the lowest bit of letters marks what is looked for."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, lines, letters, sizes = [], [], [], []
            for text in batch.column("text"):
                for line in text.as_py().split("\n"):
                    if len(line) < min_chars or (number := xxhash.xxh64_intdigest(line.encode(), HASH_SEED)) in seen:
                        continue
                    seen.add(number)
                    wide = memoryview(line.encode("utf-32-le"))
                    indexed, sought = _pieces(len(line), limit)
                    keys += [xxhash.xxh64_intdigest(wide[4 * a : 4 * b], seed) for seed, a, b in indexed]
                    keys += [xxhash.xxh64_intdigest(wide[4 * a : 4 * b], seed) for seed, a, b in sought]
                    parity = _letter_parity(np.frombuffer(wide, "<u4"))
                    lines += (number, number)
                    letters += (parity, parity | 1)
                    sizes += (len(indexed), len(sought))
            columns = [np.array(keys, np.uint64), np.repeat(np.array(lines, np.uint64), sizes), np.repeat(np.array(letters, np.uint64), sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["key", "line", "letters"])

    return texts_of(documents).mapInArrow(entries, "key bigint, line bigint, letters bigint")


def _close_pairs(lines: np.ndarray, letters: np.ndarray, starts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an indexed and a looked-for line within each group, less those whose letters differ too much."""
    sizes = np.repeat(np.diff(starts), np.diff(starts))
    places = np.arange(len(lines)) - np.repeat(starts[:-1], np.diff(starts))
    left, right = [], []
    rows = np.flatnonzero(sizes > 1)
    for step in range(1, int(sizes.max(initial=1))):
        rows = rows[places[rows] + step < sizes[rows]]
        difference = letters[rows] ^ letters[rows + step]
        near = rows[(difference & 1 == 1) & (np.bitwise_count(difference >> np.uint64(1)) <= 2 * limit) & (lines[rows] != lines[rows + step])]
        left.append(lines[near])
        right.append(lines[near + step])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _candidates(entries: DataFrame, limit: int, max_paired: int) -> DataFrame:
    """Pairs a < b of lines that share a segment and may be within `limit` edits.

    Of a segment that more than `max_paired` entries share, each line is given
    alone as a, with the segment's key as `shared` and its letters.
    """

    def rows(first: np.ndarray, *others: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.nulls(len(first), pa.int64()) if column is None else pa.array(column.view(np.int64)) for column in (first, *others)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "shared", "letters"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, starts in whole_runs(batches, n_keys=1):
            keys, lines, letters = (column.view(np.uint64) for column in columns)
            sizes = np.diff(starts)
            paired = np.repeat(sizes <= max_paired, sizes)
            left, right = _close_pairs(lines[paired], letters[paired], np.concatenate([[0], np.cumsum(sizes[sizes <= max_paired])]), limit)
            yield rows(np.minimum(left, right), np.maximum(left, right), None, None)
            # Without the bit that marks what is looked for, a line comes once for each segment.
            yield rows(lines[~paired], None, keys[~paired], letters[~paired] & ~np.uint64(1))

    found = entries.repartition("key").sortWithinPartitions("key").mapInArrow(find, "a bigint, b bigint, shared bigint, letters bigint")
    return found.distinct()


def connecting_lines(lines: list[int], texts: list[str], letters: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Pairs of lines within `limit` edits that connect all which such pairs connect.

    Each line is compared with those not reached yet, so near copies of one
    line are all found by the first of them.
    """
    waiting, reached = np.arange(len(lines)), []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        one = reached.pop()
        near = np.bitwise_count(letters[waiting] ^ letters[one]) <= 2 * limit
        close = [other for other in waiting[near] if within(texts[one], texts[other], limit)]
        yield from ((lines[one], lines[other]) for other in close)
        reached += close
        waiting = waiting[~np.isin(waiting, close)]


def _links_of_shared(shared: DataFrame, texts: DataFrame, limit: int, large_group: int) -> DataFrame:
    """Links a, b between the lines that share a common segment: columns line, shared and letters."""
    sizes = shared.groupBy(F.col("shared").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    # Of 2 * limit + 1 parts of the letter bits, one is equal in any pair that counts.
    masks = np.array([sum(1 << bit for bit in range(1 + part, 64, 2 * limit + 1)) for part in range(2 * limit + 1)], np.uint64)
    parts = F.array(*(F.xxhash64(F.lit(i), F.col("letters").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks.view(np.int64).tolist())))
    whole = F.array(F.lit(0).cast("bigint"))
    dealt = shared.join(sizes, F.col("shared") == F.col("key")).withColumn("part", F.explode(F.when(F.col("n") > large_group, parts).otherwise(whole)))

    def compare(group: pa.Table) -> pa.Table:
        pairs = list(connecting_lines(group["line"].to_pylist(), group["line_text"].to_pylist(), group["letters"].to_numpy().view(np.uint64), limit))
        sides = zip(*pairs, strict=True) if pairs else ([], [])
        return pa.table([pa.array(side, pa.int64()) for side in sides], ["a", "b"])

    return dealt.select("shared", "part", "line", "letters").join(texts, "line").groupBy("shared", "part").applyInArrow(compare, "a bigint, b bigint")


def _occurrences(documents: DataFrame, min_chars: int, *columns: str) -> DataFrame:
    """doc_id, document, line_no (from 0) and line (its hash) of every line that is long enough and not blank."""
    lines = texts_of(documents).select("doc_id", _document().alias("document"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line_text"))
    lines = lines.where((F.length("line_text") >= min_chars) & F.col("line_text").rlike(r"[^\x20\x09-\x0D]"))
    return lines.select("doc_id", "document", "line_no", F.xxhash64("line_text").alias("line"), *columns)


def _document(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells documents apart by id and text, since ids may repeat."""
    return F.xxhash64(F.col(doc_id).cast("bigint"), F.coalesce(text, F.lit("")))


def similar_lines(documents: DataFrame, max_edits: int, min_chars: int, max_paired: int = MAX_PAIRED, large_group: int = LARGE_GROUP) -> DataFrame:
    """Links a, b between the hashes of different lines at most `max_edits` edits apart."""
    found = stored(_candidates(_segment_entries(documents, max_edits, min_chars), max_edits, max_paired), "line-pairs")
    pairs, shared = found.where("shared is null").select("a", "b"), found.where("shared is not null").select(F.col("a").alias("line"), "shared", "letters")
    wanted = found.select(F.explode(F.array("a", "b")).alias("line")).where("line is not null").distinct()
    if found.count() <= MAX_BROADCAST_LINES // 2:
        wanted = F.broadcast(wanted)
    texts = stored(_occurrences(documents, min_chars, "line_text").join(wanted, "line", "left_semi").select("line", "line_text").dropDuplicates(["line"]), "line-texts")
    sides = [texts.select(F.col("line").alias(side), F.col("line_text").alias(f"text_{side}")) for side in "ab"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(name) for name in ("text_a", "text_b"))
            yield batch.select(["a", "b"]).filter(pa.array([within(x.as_py(), y.as_py(), max_edits) for x, y in zip(a, b, strict=True)], pa.bool_()))

    links = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a bigint, b bigint")
    return links.unionByName(_links_of_shared(shared, texts, max_edits, large_group))


def repeated_lines(documents: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """doc_id, document, n_lines, n_removed and removed_lines (numbers from 0) of every document.

    `document` is a hash of the id and the text, which tells apart texts that
    share an id.

    Lines at most `max_edits` edits apart are one class, also through other
    lines. The first line of a class stays, by document id and line number, and
    the others are to be removed. In lines under `min_chars` characters a few
    edits make another text, so only equal ones are copies. Blank lines stay.
    The limit is the same at every length: a long line in which a whole word was
    exchanged is no copy.
    One row per row; documents without an id lose nothing, and rows with the
    same id and text count as one document.
    """
    places = stored(_occurrences(documents.where(F.col("doc_id").isNotNull()), 1), "lines")
    classes = connected_components(similar_lines(documents, max_edits, min_chars)).select(F.col("vertex").alias("line"), "component")
    placed = places.join(classes, "line", "left").select("doc_id", "document", "line_no", F.coalesce("component", "line").alias("class"))
    place = F.struct("doc_id", "document", "line_no")
    firsts = placed.groupBy("class").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = attach_by_key(placed, firsts, ["class"], weight="n", values=["first"]).where(place != F.col("first"))
    removed = later.groupBy("document").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    sizes = texts_of(documents).select("doc_id", _document().alias("document"), F.size(F.split("text", "\n", -1)).alias("n_lines"))
    found = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return sizes.join(removed, "document", "left").select("doc_id", "document", "n_lines", F.size(found).alias("n_removed"), found.alias("removed_lines"))


def drop_repeated_lines(documents: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """`documents` with all their columns, without their repeated lines.

    A document goes if no word is left of one that had some: all it said stands
    elsewhere. Those that lose nothing, empty ones included, stay as they are.
    """
    repeated = repeated_lines(documents, max_edits, min_chars).where("n_removed > 0")
    repeated = repeated.select(F.col("document").alias("repeated_in"), "removed_lines").distinct()
    joined = documents.select(F.struct("*").alias("document")).join(repeated, _document("document.doc_id", "document.text") == F.col("repeated_in"), "left")
    lines = F.filter(F.split("document.text", "\n", -1), lambda _, number: ~F.array_contains("removed_lines", number))
    text = F.when(F.col("removed_lines").isNull(), F.col("document.text")).otherwise(F.array_join(lines, "\n")).alias("text")
    rest = joined.where(F.col("removed_lines").isNull() | (F.trim(text) != ""))
    return rest.select(*(text if name == "text" else F.col(f"document.`{name}`") for name in documents.columns))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of all documents."""
    return repeated_lines(read_table(spark, data_dir, "documents"))
