"""Removing passages that an earlier document holds, by FM-indexes over shards.

A passage is a fixed number of words in a row. Equal passages must meet in one
shard, though nobody compares all documents with all shards. So texts are cut
by content: neighbouring passages whose lowest short-run hash, their anchor, is
the same form a stretch, and a stretch goes where its anchor is dealt. Anchors
of a single document are dropped, and equal stretches are one.

Each shard holds a compressed full-text index of its stretches: their
Burrows-Wheeler transform in a wavelet matrix of packed bits. The stretches are
then streamed through it by backward search, all at once and word by word. For
each passage that gives the range of suffixes that start with it, and so the
first document that holds it.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, texts_of
from cohortkit.session import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ANCHOR_WORDS = 8
# Passages of one stretch; longer runs with one anchor are cut.
STRETCH_PASSAGES = 128
# Words in one index, beyond which a shard starts another.
INDEX_WORDS = 500_000
# Distinct words whose hash a worker remembers.
REMEMBERED_WORDS = 1_000_000
# Different stretches of one anchor, beyond which its passages are dealt one by one.
CROWDED_ANCHOR = 20_000
STRETCH_COLUMNS = ["doc_id", "start", "passages", "anchor", "stretch"]
STRETCH_SCHEMA = ", ".join(f"{name} bigint" for name in STRETCH_COLUMNS)
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        number = xxhash.xxh64_intdigest(word.encode())
        if len(self) < REMEMBERED_WORDS:
            self[word] = number
        return number


@functools.cache
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _lowest(values: np.ndarray, window: int) -> np.ndarray:
    """The least of each `window` neighbours."""
    reach = 1
    while 2 * reach <= window:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (window - reach)], values[window - reach :])


def cut_stretches(hashes: np.ndarray, passage_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First passage, number of passages and anchor of each stretch of a text, from its word hashes."""
    runs, length = hashes, 1
    for odd in ODD[:3]:  # 2, 4 and 8 words
        runs = runs[:-length] * odd + runs[length:]
        length *= 2
    runs = (runs ^ (runs >> np.uint64(31))) * ODD[3]
    anchors = _lowest(runs, passage_words - length + 1)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    sizes = np.diff(np.append(starts, len(anchors)))
    if sizes.max() > STRETCH_PASSAGES:
        parts = -(-sizes // STRETCH_PASSAGES)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.repeat(starts + sizes, parts)
        starts = np.repeat(starts, parts) + nth * STRETCH_PASSAGES
        sizes = np.minimum(STRETCH_PASSAGES, ends - starts)
    return starts, sizes, anchors[starts]


def _name(hashes: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(hashes)


def _hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))


def _stretches(texts: DataFrame, passage_words: int) -> DataFrame:
    """doc_id, start, passages, anchor and stretch (a hash of its words) of every stretch."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int64)] for _ in range(5)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = WORD.findall(text.as_py())
                if len(words) < passage_words:
                    continue
                hashes = _hashes(words)
                starts, sizes, anchors = cut_stretches(hashes, passage_words)
                ends = (starts + sizes + passage_words - 1).tolist()
                names = np.array([_name(hashes[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)], np.uint64).view(np.int64)
                for column, values in zip(found, [np.full(len(starts), doc_id), starts, sizes, anchors.view(np.int64), names], strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], STRETCH_COLUMNS)

    return texts.mapInArrow(cut, STRETCH_SCHEMA)


def _single_passages(texts: DataFrame, stretches: DataFrame, passage_words: int) -> DataFrame:
    """The given stretches cut into their passages, each a stretch with an anchor of its own."""
    wanted = stretches.groupBy("doc_id").agg(F.collect_set(F.struct("start", "passages", "stretch")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted"), strict=True):
                hashes = _hashes(WORD.findall(text.as_py()))
                starts = []
                for part in wanted.as_py():
                    end = part["start"] + part["passages"]
                    if _name(hashes[part["start"] : end + passage_words - 1]) == part["stretch"] % (1 << 64):  # else another text has the same id
                        starts += range(part["start"], end)
                names = np.array([_name(hashes[at : at + passage_words]) for at in starts], np.uint64).view(np.int64)
                columns = [np.full(len(starts), doc_id), np.array(starts, np.int64), np.ones(len(starts), np.int64), names, names]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], STRETCH_COLUMNS)

    return texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(cut, STRETCH_SCHEMA)


class WaveletMatrix:
    """Counts how often a symbol occurs in any prefix of a sequence, from packed bits."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            bits = (symbols >> level & 1).astype(np.uint8)
            packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(bits) - int(before[-1])
            self.levels.append((level, packed, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Occurrences of symbols[i] before position ends[i]."""
        starts = np.zeros_like(ends)
        both = np.stack([starts, ends])
        for level, packed, before, zeros in self.levels:
            block = both >> 6
            below = (np.uint64(1) << (both & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            both = np.where(symbols >> level & 1, zeros + ones, both - ones)
        return both[1] - both[0]


class PassageIndex:
    """An FM-index of stretches for passages of up to `passage_words` words.

    Suffixes are sorted by that many words, which is as far as a search goes.
    """

    def __init__(self, stretches: list[np.ndarray], owners: np.ndarray, passage_words: int):
        self.passage_words = passage_words
        text = np.concatenate([part for stretch in stretches for part in (stretch, [0])])
        owner = np.repeat(owners, [len(stretch) + 1 for stretch in stretches])
        shorter = self._ranks(text, passage_words - 1)
        ranks = self._join(shorter, np.append(text[passage_words - 1 :], np.zeros(passage_words - 1, np.int64)))
        order = np.argsort(ranks, kind="stable")
        self.transform = WaveletMatrix(text[order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Suffixes with the same first words stand together.
        self.context_start, self.context_end = self._groups(shorter[order])
        start, _ = self._groups(ranks[order])
        firsts = np.unique(start)
        self.first_owner = np.zeros(len(text), np.int64)
        self.first_owner[firsts] = np.minimum.reduceat(owner[order], firsts)

    @staticmethod
    def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs."""
        return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]

    def _ranks(self, text: np.ndarray, words: int) -> np.ndarray:
        """Ranks of all suffixes by their first `words` words."""
        ranks, known = text, 1
        while known < words:
            step = min(known, words - known)
            ranks = self._join(ranks, np.append(ranks[step:], np.zeros(step, np.int64)))
            known += step
        return ranks

    @staticmethod
    def _groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the run of equal ranks around each position."""
        starts = np.concatenate([[0], np.flatnonzero(ranks[1:] != ranks[:-1]) + 1])
        sizes = np.diff(np.append(starts, len(ranks)))
        return np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)

    def first_owners(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """For each passage of the given indexed stretches, the smallest owner of a stretch that holds it."""
        sizes = np.array([len(stretch) for stretch in stretches])
        order = np.argsort(-sizes, kind="stable")
        widest = int(sizes.max())
        table = np.zeros((len(stretches), widest), np.int64)
        for row, i in enumerate(order):
            table[row, widest - sizes[i] :] = stretches[i]
        found = np.zeros(table.shape, np.int64)
        low, high = np.zeros(len(stretches), np.int64), np.full(len(stretches), len(self.first_owner))
        for column in reversed(range(widest)):
            live = int(np.searchsorted(-sizes[order], column - widest, "right"))
            words, depth = table[:live, column], widest - column
            if depth > self.passage_words:
                # Forget the last word, so that the next one makes a passage again.
                low[:live], high[:live] = self.context_start[low[:live]], self.context_end[low[:live]]
            ranks = self.transform.rank(np.tile(words, 2), np.concatenate([low[:live], high[:live]]))
            low[:live], high[:live] = self.smaller[words] + ranks[:live], self.smaller[words] + ranks[live:]
            if depth >= self.passage_words:
                found[:live, column] = self.first_owner[low[:live]]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return [found[row, widest - size : widest - self.passage_words + 1] for row, size in zip(back, sizes, strict=True)]


def _shared(stretches: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs in more than one document; two readers need all of them."""
    stretches = stored(stretches, "all-stretches")
    anchors = stretches.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return stretches.join(anchors.where("first != last").select("anchor"), "anchor", "left_semi")


def _kinds(stretches: DataFrame) -> DataFrame:
    """Each different stretch once, with its first place."""
    return stretches.groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "start", "passages")).alias("place"))


def _with_words(texts: DataFrame, kinds: DataFrame, passage_words: int) -> DataFrame:
    """anchor, stretch, owner (its first document) and words of each different stretch."""
    wanted = kinds.groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("anchor", "stretch", "place.start", "place.passages")).alias("wanted"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted"), strict=True):
                words = WORD.findall(text.as_py())
                for part in wanted.as_py():
                    some = words[part["start"] : part["start"] + part["passages"] + passage_words - 1]
                    if _name(_hashes(some)) == part["stretch"] % (1 << 64):  # else another text has the same id
                        rows.append((part["anchor"], part["stretch"], doc_id, " ".join(some)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "stretch", "owner", "words"])

    return texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(pick, "anchor bigint, stretch bigint, owner bigint, words string")


def _first_holders(stretches: DataFrame, passage_words: int) -> DataFrame:
    """anchor, stretch and `held`: ranges of its passages with the first document that holds them."""

    def search(rows: list[tuple[int, int, int, str]]) -> pa.RecordBatch:
        codes: dict[str, int] = {}
        coded = [np.array([codes.setdefault(word, len(codes) + 1) for word in words.split(" ")], np.int64) for *_, words in rows]
        index = PassageIndex(coded, np.array([row[2] for row in rows], np.int64), passage_words)
        held = []
        for firsts in index.first_owners(coded):
            starts = np.concatenate([[0], np.flatnonzero(firsts[1:] != firsts[:-1]) + 1])
            ranges = zip(starts.tolist(), [*starts[1:].tolist(), len(firsts)], firsts[starts].tolist(), strict=True)
            held.append([{"low": low, "high": high, "first": first} for low, high, first in ranges])
        kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64()), ("first", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows]), pa.array([row[1] for row in rows]), pa.array(held, kind)], ["anchor", "stretch", "held"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, str]] = []
        n_words = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if n_words > INDEX_WORDS and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, n_words = [], 0
                rows.append(row)
                n_words += row[3].count(" ") + 1
        if rows:
            yield search(rows)

    dealt = stretches.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(index, "anchor bigint, stretch bigint, held array<struct<low:bigint,high:bigint,first:bigint>>")


def remove_repeated_passages(documents: DataFrame, passage_words: int = 50, crowded_anchor: int = CROWDED_ANCHOR) -> DataFrame:
    """Every document without the passages that a document with a smaller id holds.

    Columns: doc_id, n_words, n_removed, text (the words that stay, joined by
    one space). Passages are judged on the input, not on what is left. One row
    per row: documents without an id stay whole and take nothing from others,
    rows with one id take nothing from each other, null texts have no words.
    """
    texts = texts_of(documents)
    known = texts.where(F.col("doc_id").isNotNull())
    stretches = stored(_shared(_stretches(known, passage_words)), "stretches")
    kinds = stored(_kinds(stretches), "stretch-kinds")
    crowded = stored(kinds.groupBy("anchor").count().where(F.col("count") > crowded_anchor).select("anchor"), "crowded-anchors")
    if not crowded.isEmpty():
        single = _single_passages(known, stretches.join(crowded, "anchor", "left_semi"), passage_words)
        single = stored(_shared(single), "single-passages")
        stretches = stretches.join(crowded, "anchor", "left_anti").unionByName(single)
        kinds = kinds.join(crowded, "anchor", "left_anti").unionByName(_kinds(single))
    holders = _first_holders(_with_words(known, kinds, passage_words), passage_words)
    held = stretches.join(holders, ["anchor", "stretch"]).select("doc_id", "start", F.explode("held").alias("held")).where("held.first < doc_id")
    cover = F.struct((F.col("start") + F.col("held.low")).alias("low"), (F.col("start") + F.col("held.high") + passage_words - 1).alias("high"))
    covered = held.groupBy("doc_id").agg(F.collect_list(cover).alias("covered"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, covered in zip(batch.column("text"), batch.column("covered"), strict=True):
                words = WORD.findall(text.as_py())
                n_words = len(words)
                if covered.is_valid:
                    stays = np.ones(n_words, bool)
                    for part in covered.as_py():
                        stays[part["low"] : part["high"]] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                rows.append((n_words, n_words - len(words), " ".join(words)))
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            found = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.string()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "n_words", "n_removed", "text"])

    return texts.join(covered, "doc_id", "left").select("doc_id", "text", "covered").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents less their repeated passages of 50 words, the kept text as a checksum."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), passage_words=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
