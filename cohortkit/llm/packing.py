"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized and cut only where they exceed a sequence. Which piece
goes where depends on the piece lengths alone, of which there are at most as
many as a sequence has tokens. So the plan is made from the histogram of
lengths, in groups of equal sequences, and its size does not grow with the
number of documents:

1. Dominance reduction: while the longest piece has a partner that no other
   filling of its sequence can beat, the two are fixed together for good.
   That holds if they fill the sequence exactly, if only one more piece fits
   beside the longest, or if no two pieces that fit are longer together.
2. Best fit for the rest, longest first: each piece goes to the fullest open
   sequence that still has room.

Spark then numbers the pieces within each length and looks their places up.
"""

from __future__ import annotations

import bisect
import functools
import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, texts_of
from cohortkit.session import stored

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
# Distinct words that a worker remembers; later ones are tokenized again each time.
REMEMBERED_WORDS = 700_000
# Pieces numbered in one task, so that a length which many pieces share is spread.
PIECES_PER_BLOCK = 1_000_000


class WordIds(dict):
    """Token ids of each space-separated word, as little-endian 32-bit numbers.

    For tokenizers that drop white space and split words where letters end:
    there a text's ids are its words' ids in a row.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

        @functools.cache
        def letter(char: str) -> str:
            """The letter as the model's vocabulary writes it; empty if its lower case is no single letter."""
            lower = self.tokenizer.normalizer.normalize_str(char)
            return to_bytes.pre_tokenize_str(lower)[0][0] if len(lower) == 1 and lower.isalpha() else ""

        self.letter = letter

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        letters = [self.letter(char) for char in stem] if stem.isalpha() and unicodedata.is_normalized("NFC", stem) else []
        if stem.isalpha() and stem != word and self.letter(stem[-1]):
            # Not after letters whose lower case ends in a combining mark: the mark belongs with the punctuation.
            ids = self[stem] + self[word[len(stem) :]]
        elif letters and all(letters):
            # A run of letters is one unit of the model, which takes it without the steps before.
            found = [token.id for token in self.tokenizer.model.tokenize("".join(letters))]
            ids = np.array(found, "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of each document's tokens, `end_id` after the last, at most `capacity` long."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = words.of_text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return texts_of(documents).mapInArrow(cut, PIECE_SCHEMA)


class Placement(NamedTuple):
    """Where pieces of one length go, from the piece numbered `rank` on.

    The first `per_sequence` pieces lie side by side from `offset` on in
    sequence `sequence`, the next ones in the following sequence.
    """

    length: int
    rank: int
    sequence: int
    per_sequence: int
    offset: int


class _Plan:
    """Placements, and the open sequences by the room they have left."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.capacity = capacity
        self.used: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.placements: list[Placement] = []
        self.rooms: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)

    def start(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def place(self, length: int, n: int, sequence: int, per_sequence: int, offset: int) -> None:
        self.placements.append(Placement(length, self.used[length], sequence, per_sequence, offset))
        self.used[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)

    def offer(self, room: int, sequence: int, n: int) -> None:
        if n and room:
            if room not in self.open:
                bisect.insort(self.rooms, room)
            self.open[room].append((sequence, n))

    def partner(self, longest: int) -> int | None:
        """The length that dominates every other filling beside `longest`; 0 if nothing fits."""
        room = self.capacity - longest
        fits = [x for x in self.lengths[: bisect.bisect_right(self.lengths, room)] if x != longest or self.left[x] > 1]
        if not fits:
            return 0
        best = fits[-1]
        if best == room:
            return best
        smallest = [x for x in fits[:3] for _ in range(min(3, self.left[x] - (x == longest)))][:3]
        if len(smallest) < 2 or smallest[0] + smallest[1] > room:
            return best
        if len(smallest) == 3 and sum(smallest) <= room:
            return None
        pairs = 0
        for i, x in enumerate(fits):
            j = bisect.bisect_right(fits, room - x) - 1
            if j == i and self.left[x] - (x == longest) < 2:
                j -= 1
            if j >= 0:
                pairs = max(pairs, x + fits[j])
        return best if best >= pairs else None

    def reduce(self) -> None:
        for longest in reversed(list(self.lengths)):
            while longest in self.left:
                other = self.partner(longest)
                if other is None:
                    break
                n = self.left[longest] if not other else self.left[longest] // 2 if other == longest else min(self.left[longest], self.left[other])
                first = self.start(n)
                if other == longest:
                    self.place(longest, 2 * n, first, 2, 0)
                else:
                    self.place(longest, n, first, 1, 0)
                    if other:
                        self.place(other, n, first, 1, longest)
                # Where a fixed pair leaves room, best fit may still use it.
                self.offer(self.capacity - longest - other, first, n)

    def fill(self) -> None:
        for length in reversed(list(self.lengths)):
            while length in self.left:
                at = bisect.bisect_left(self.rooms, length)
                if at < len(self.rooms):
                    room = self.rooms[at]
                    first, n = self.open[room].pop()
                    if not self.open[room]:
                        del self.open[room]
                        self.rooms.pop(at)
                else:
                    room = self.capacity
                    n = -(-self.left[length] // (room // length))
                    first = self.start(n)
                each = room // length
                full = min(n, self.left[length] // each)
                if full:
                    self.place(length, full * each, first, each, self.capacity - room)
                    self.offer(room - each * length, first, full)
                rest = self.left.get(length, 0) if full < n else 0
                if rest:
                    self.place(length, rest, first + full, rest, self.capacity - room)
                    self.offer(room - rest * length, first + full, 1)
                self.offer(room, first + full + bool(rest), n - full - bool(rest))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Places for `counts[length]` pieces of each length, in as few sequences as the method finds."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.fill()
    return plan.placements


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Columns: doc_id, piece, start, length, ids_crc32 (of the ids as unsigned
    32-bit numbers), sequence_id, offset. Null and empty texts are one piece
    that holds only `end_id`. Repeated rows are packed like any others.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, capacity, end_id), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # `capacity` rows at most
    places = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    blocks = 64 + sum(counts.values()) // PIECES_PER_BLOCK

    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    in_length = Window.partitionBy("length").orderBy("block")
    before = (
        blocked.groupBy("length", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "block", (F.sum("n").over(in_length) - F.col("n")).alias("before"))
    )
    in_block = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = (
        blocked.withColumn("rank", F.row_number().over(in_block) - 1)
        .join(before, ["length", "block"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 1 << 44  # more than the pieces of one length
        keys = places[:, 0] * shift + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            _, first, sequence, each, offset = places[np.searchsorted(keys, length * shift + rank, "right") - 1].T
            nth = rank - first
            added = [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *added], [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(look_up, PIECE_SCHEMA + ", sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, id 1 after each document."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file, capacity=4096, end_id=1)
