"""Documents that contain items of a benchmark, whole or with a few words changed.

Edits are counted in words. An item may differ by a fixed share of its words,
its error budget k. If it is cut into k + 1 pieces, at least one piece stands
unchanged in any text within the budget. So one Aho-Corasick automaton looks
for all pieces, and only around a hit Myers' bit-parallel algorithm measures
the distance of the whole item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, texts_of

WORD = re.compile(r"\w+")
# Items whose pieces one automaton holds; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000
MATCH_SCHEMA = "doc_id bigint, item_id bigint, distance int, start_word bigint, end_word bigint"


def nearest(pattern: list[str], text: list[str]) -> tuple[int, int]:
    """The least number of word edits between `pattern` and a part of `text`, and where that part ends.

    Bit i of the two bit vectors says whether the distance rises or falls by one
    from row i of a column of the edit table to the next.
    """
    size = len(pattern)
    if not size:
        return 0, 0
    everywhere, last = (1 << size) - 1, 1 << (size - 1)
    at: dict[str, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        at[word] |= 1 << i
    rises, falls, distance = everywhere, 0, size
    best = (size, 0)
    for column, word in enumerate(text, 1):
        same = at.get(word, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        right_up = falls | ~(diagonal | rises) & everywhere
        right_down = rises & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1, right_down << 1
        rises = (right_down | ~(diagonal | right_up)) & everywhere
        falls = right_up & diagonal & everywhere
        best = min(best, (distance, column))
    return best


class ItemSearch:
    """Finds items of a benchmark within their error budgets."""

    def __init__(self, items: list[tuple[int, str]], max_error: float, min_words: int):
        self.items: dict[int, tuple[list[str], int]] = {}
        self.pieces = ahocorasick.Automaton()
        holders = defaultdict(list)
        for item_id, text in items:
            words = WORD.findall(text.lower())
            if not words:
                continue
            budget = int(max_error * len(words)) if len(words) >= min_words else 0
            number = len(self.items)
            self.items[number] = item_id, words, budget
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                holders[" ".join(words[a:b])].append((number, a))
        for piece, places in holders.items():
            self.pieces.add_word(f" {piece} ", places)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item id, distance, first word and end of each item's best match in the text."""
        if not self.items:
            return []
        words = WORD.findall(text.lower())
        line = " ".join(["", *words, ""])
        starts = defaultdict(set)
        position = word = 0
        for end, places in self.pieces.iter(line):
            # Hits come in the order of their ends, so words are counted once.
            word += line.count(" ", position, end)
            position = end
            length = None
            for number, offset in places:
                if length is None:
                    length = self._piece_length(number, offset)
                starts[number].add(word - length - offset)
        found = []
        for number, diagonals in starts.items():
            item_id, item, budget = self.items[number]
            best, reach = (budget + 1, 0, 0), -1
            for start in sorted(diagonals):
                if start <= reach:
                    continue  # the last window covers this start too
                reach = start + budget
                low = max(0, start - budget)
                distance, end = nearest(item, words[low : start + len(item) + 2 * budget])
                best = min(best, (distance, low + max(0, end - len(item)), low + end))
            if best[0] <= budget:
                found.append((item_id, *best))
        return found

    def _piece_length(self, number: int, offset: int) -> int:
        _, words, budget = self.items[number]
        cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
        return cuts[cuts.index(offset) + 1] - offset


def find_contamination(documents: DataFrame, benchmark: DataFrame, max_error: float = 0.2, min_words: int = 8) -> DataFrame:
    """Each document and benchmark item found in it: doc_id, item_id, distance, start_word, end_word.

    An item is found if a passage differs from it by at most `max_error` of its
    words; case and punctuation do not count. Items under `min_words` words count
    only if no word differs, and items without words are never found. The
    benchmark is a set of queries: it is read in passes of a bounded number of
    items, each against all documents. Rows that share an id are searched each
    for itself, and null ids stay null.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    passes = 1 + items.count() * 5 // (4 * ITEMS_PER_PASS)
    texts = texts_of(documents)

    def matches(search: ItemSearch) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                    for match in search.find(text.as_py())
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                names = ["doc_id", "item_id", "distance", "start_word", "end_word"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        return texts.mapInArrow(find, MATCH_SCHEMA)

    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        search = ItemSearch([(row["item_id"], row["text"]) for row in part], max_error, min_words)
        if search.items or found is None:
            found = matches(search) if found is None else found.unionByName(matches(search))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
