"""Phrases whose words stand together more often than they do apart.

Phrases of two, three and four words are counted one length after the other, as
only a phrase whose shorter parts are all frequent can be frequent itself. What
is counted for two and three words is final and goes on as one row a phrase. For
four words, all suffixes of the texts that may start with a frequent phrase are
cut after their fourth word and dealt to tasks by their first three words, so
that every phrase is counted in one place.

There, a quicksort with several keys parts the suffixes into those whose next
word is smaller, equal or larger than that of a pivot. The equal ones are the
occurrences of a phrase and are sorted on by the word after it; parts with too
few occurrences are left unsorted.

Words and phrases are told apart by 64-bit hashes that include the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.runs import whole_runs
from cohortkit.llm.tables import read_table
from cohortkit.session import stored

# Punctuation and line breaks end a piece of text; blanks end a word.
TOKEN = re.compile(rb"[.,;:!?\x0A-\x0D]|[^\x20\x09.,;:!?\x0A-\x0D]+")
GAP = re.compile(rb"[\x20\x09.,;:!?\x0A-\x0D]")
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
# Columns for the words of a phrase.
WORDS = ["a", "b", "c", "d"]
# Words that are sorted and counted at once, about, unless a single text has more.
WORDS_AT_ONCE = 1_000_000
BYTES_PER_WORD = 5
# Bytes of text whose words are hashed at once.
BYTES_AT_ONCE = 1 << 17
# A number for each byte of a word, 0 for all others; BASE times INVERSE is 1 in 64 bits.
LETTERS = np.array([0 if GAP.match(bytes([code])) else xxhash.xxh64_intdigest(bytes([code])) for code in range(256)], np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Longer words, in bytes, are hashed one by one.
LONG_WORD = 64
# Bits of the table that tells which words can start a frequent phrase. Chance hits only cost time.
TABLE_BITS = 1 << 26
# Parts in which the phrases of a language are ranked before they are ranked together.
RANKING_PARTS = 64


def _hashes(text: bytes, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Where words and ends of pieces start in a text, and the hashes of the words; 0 for the end of a piece."""
    seed, places, hashes, start = np.uint64(xxhash.xxh64_intdigest(lang.encode())), [], [], 0
    while start < len(text):
        # Parts end in front of a blank or a punctuation mark, so no word is cut.
        gap = GAP.search(text, start + BYTES_AT_ONCE)
        end = gap.start() if gap else len(text)
        codes = np.frombuffer(text, np.uint8, end - start, start)
        inside = LETTERS[codes] > 0
        begins = ENDS_PIECE[codes] | inside
        begins[1:] &= ~(inside[1:] & inside[:-1])
        at = np.flatnonzero(begins)
        if len(at):
            # The sum of a word's letters, each times a power of BASE that tells its place in the word.
            powers, inverses = (np.full(len(codes), base).cumprod() for base in (BASE, INVERSE))
            found = np.add.reduceat(LETTERS[codes] * powers, at) * inverses[at]
            for i in np.flatnonzero(np.diff(at, append=len(codes)) > LONG_WORD).tolist():
                # Such sums may be equal for different words of a thousand letters.
                word = TOKEN.match(text, start + int(at[i]))[0]
                if len(word) > LONG_WORD:
                    found[i] = xxhash.xxh64_intdigest(word)
            found = (found ^ seed) * BASE
            found = (found ^ found >> np.uint64(32)) * BASE
            places.append(at + start)
            hashes.append(np.where(inside[at], np.maximum(found ^ found >> np.uint64(29), np.uint64(1)), np.uint64(0)))
        start = end
    return np.concatenate(places), np.concatenate(hashes)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, np.ndarray, np.ndarray]]:
    """A language, whole texts in lower case, and places and hashes of their words, with 0 between pieces and three of them at the end."""
    for batch in batches:
        langs, texts = batch.column("lang").to_pylist(), batch.column("text")
        for lang, rows in groupby(sorted(range(len(langs)), key=langs.__getitem__), langs.__getitem__):
            held, size = [], 0
            for row in rows:
                held.append(texts[row].as_py().encode().lower())
                size += len(held[-1])
                if size > WORDS_AT_ONCE * BYTES_PER_WORD:
                    joined = b"\n".join([*held, b"\n\n"])
                    held, size = [], 0
                    yield lang, joined, *_hashes(joined, lang)
            if held:
                joined = b"\n".join([*held, b"\n\n"])
                held = []
                yield lang, joined, *_hashes(joined, lang)


def phrase_id(*words: np.ndarray) -> np.ndarray:
    """One number for each sequence of word hashes; that of a single word is its hash."""
    found = words[0]
    for word in words[1:]:
        found = (found ^ found >> np.uint64(29)) * BASE + word
    return found


def _word_counts(texts: DataFrame) -> DataFrame:
    """id, lang, word and n, the number of times it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text, places, sequence in _sequences(batches):
            # The first is 0, which each sequence ends with.
            found, firsts, counts = (column[1:] for column in np.unique(sequence, return_index=True, return_counts=True))
            words = [TOKEN.match(text, place)[0].decode() for place in places[firsts].tolist()]
            columns = [pa.array(found.view(np.int64)), pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "word", "n"])

    counted = texts.mapInArrow(count, "id bigint, lang string, word string, n bigint")
    return counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def _ids(sequence: np.ndarray, places: np.ndarray, n_words: int) -> np.ndarray:
    return phrase_id(*(sequence[places + i] for i in range(n_words)))


def _listed(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the bit of each phrase is set."""
    bits = ids & np.uint64(64 * len(table) - 1)
    return table[bits >> np.uint64(6)] >> (bits & np.uint64(63)).astype(np.int64) & 1 == 1


def _possible(sequence: np.ndarray, table: np.ndarray, n_words: int) -> np.ndarray:
    """Places at which so many words stand together, all shorter parts of which may be frequent."""
    places = np.flatnonzero(sequence)
    for length in range(2, n_words + 1):
        known = np.zeros(len(sequence) + 1, bool)
        known[places] = True
        places = places[known[places + 1]]
        if length < n_words:
            places = places[_listed(table, _ids(sequence, places, length))]
    return places


def _phrase_counts(texts: DataFrame, table: np.ndarray, n_words: int) -> DataFrame:
    """Words of phrases that may be frequent, from a on, and n, how often some of the texts hold them.

    `table` must hold all frequent phrases of two words or more that are shorter.
    """
    names = [*WORDS[:n_words], "n"]

    def count(sequence: np.ndarray) -> pa.RecordBatch:
        places = _possible(sequence, table, n_words)
        _, firsts, counts = np.unique(_ids(sequence, places, n_words), return_index=True, return_counts=True)
        places = places[firsts]
        return pa.RecordBatch.from_arrays([*(pa.array(sequence[places + i].view(np.int64)) for i in range(n_words)), pa.array(counts)], names)

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Nothing of one sequence is held while the next one is made.
        return map(count, map(itemgetter(-1), _sequences(batches)))

    return texts.mapInArrow(count_all, ", ".join(f"{name} bigint" for name in names))


def _frequent(counts: DataFrame, min_count: int) -> DataFrame:
    """Each frequent phrase once, n being the number of times it occurs."""
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _phrase_ids(phrases: DataFrame) -> DataFrame:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = phrase_id(*(column.to_numpy(zero_copy_only=False).view(np.uint64) for column in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64))], ["id"])

    return phrases.drop("n").mapInArrow(number, "id bigint")


def _with_bits(table: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """`table` with a bit set for the id of each phrase."""
    bit = F.pmod("id", F.lit(TABLE_BITS))
    set_bit = F.expr(f"shiftleft(1L, cast(pmod(id, {TABLE_BITS}) % 64 as int))")
    found = phrases.groupBy(F.floor(bit / 64).alias("place")).agg(F.bit_or(set_bit).alias("bits")).toArrow()
    added = table.copy()
    added[found.column("place").to_numpy()] |= found.column("bits").to_numpy()
    return added


def frequent_sequences(words: np.ndarray, counts: np.ndarray, min_count: int) -> Iterator[tuple[int, int, int]]:
    """A row, a number of words and a count for all that at least `min_count` rows begin with.

    `words` has a row for each suffix, with 0 after its end, and `counts` says
    how often it occurs.
    """
    parts = [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        if counts[rows].sum() < min_count:
            continue
        keys = words[rows, depth]
        pivot = keys[len(keys) // 2]
        parts += [(rows[keys < pivot], depth), (rows[keys > pivot], depth)]
        equal = rows[keys == pivot]
        total = int(counts[equal].sum())
        if pivot and total >= min_count:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))


def _frequent_phrases(suffixes: DataFrame, min_count: int) -> DataFrame:
    """id, a (the count) and words of frequent phrases, with the ids of their parts.

    firsts and rests are what a cut after each word leaves, inner the shorter
    phrases of two words or more that a phrase holds.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*words, counts), _ in whole_runs(batches, n_keys=3):
            matrix, found = np.stack(words, axis=1).view(np.uint64), []
            sizes = np.count_nonzero(matrix, axis=1)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                # Shorter phrases have rows of their own, so they are not counted here.
                for row, length, total in frequent_sequences(matrix[rows], counts[rows], min_count):
                    if length == size:
                        phrase = matrix[rows[row] : rows[row] + 1, :length].T
                        part = {(i, j): phrase_id(*phrase[i:j]).view(np.int64)[0] for i in range(length) for j in range(i + 1, length + 1)}
                        found.append(
                            {
                                "id": part[0, length],
                                "a": total,
                                "words": phrase[:, 0].view(np.int64),
                                "firsts": [part[0, k] for k in range(1, length)],
                                "rests": [part[k, length] for k in range(1, length)],
                                "inner": [number for (i, j), number in part.items() if 2 <= j - i < length],
                            }
                        )
            yield pa.RecordBatch.from_pylist(found, schema)

    numbers = pa.list_(pa.int64())
    schema = pa.schema([("id", pa.int64()), ("a", pa.int64()), ("words", numbers), ("firsts", numbers), ("rests", numbers), ("inner", numbers)])
    dealt = suffixes.repartition("a", "b", "c").sortWithinPartitions("a", "b", "c")
    return dealt.mapInArrow(mine, "id bigint, a bigint, words array<bigint>, firsts array<bigint>, rests array<bigint>, inner array<bigint>")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """id, l, r and score of every phrase, cut where the two parts hold together least."""
    cuts = phrases.select("id", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("k", "parts"))
    for side, part in (("l", "firsts"), ("r", "rests")):
        cuts = cuts.join(counts.select(F.col("id").alias(part), F.col("n").alias(side)), F.col(f"parts.{part}") == F.col(part)).drop(part)
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0))) as bigint)")
    return cuts.groupBy("id").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("id", "cut.score", "cut.l", "cut.r")


def collocations(documents: DataFrame, min_count: int = 30, top: int = 2_000, held_percent: int = 80) -> DataFrame:
    """The phrases of each language whose words belong together most.

    lang; rank from 1; phrase, two to four words; a, how often it occurs; l and
    r, how often the parts do that remain when it is cut at its weakest place; n,
    all words of the language; score, two million times a over l + r, rounded
    down. The `top` best scores are given, the more frequent phrase first and
    then in the order of bytes.

    A phrase occurs `min_count` times at least. It is left out if a longer one
    that holds it occurs `held_percent` percent as often or more. A-Z count as
    a-z, and phrases don't go beyond punctuation or line breaks. Documents
    without a language count as `und`; null and empty texts have no words, and
    repeated rows count each time.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    words = stored(_word_counts(texts), "words")
    table, frequent_parts = np.zeros(TABLE_BITS // 64, np.int64), []
    for n_words in range(2, len(WORDS)):
        frequent_parts.append(stored(_frequent(_phrase_counts(texts, table, n_words), min_count), f"frequent-{n_words}-words"))
        table = _with_bits(table, _phrase_ids(frequent_parts[-1]))
    suffixes = _phrase_counts(texts, table, len(WORDS))
    for part in frequent_parts:
        suffixes = suffixes.unionByName(part.withColumns({word: F.lit(0).cast("bigint") for word in WORDS if word not in part.columns}))
    phrases = stored(_frequent_phrases(suffixes, min_count), "frequent-phrases")

    frequent = words.where(F.col("n") >= min_count)
    scores = _weakest_cuts(phrases, frequent.select("id", "n").unionByName(phrases.select("id", F.col("a").alias("n"))))
    longer = phrases.select("a", F.explode("inner").alias("id")).groupBy("id").agg(F.max("a").alias("longer"))
    held = F.coalesce(100 * F.col("longer") >= held_percent * F.col("a"), F.lit(False))
    kept = phrases.join(longer, "id", "left").where(~held).select("id", "a", "words")

    spelled = kept.select("id", "a", F.posexplode("words").alias("place", "word_id")).join(frequent.select(F.col("id").alias("word_id"), "lang", "word"), "word_id")
    spelled = spelled.groupBy("id", "lang", "a").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    ranked = spelled.join(scores, "id").withColumn("phrase", F.array_join("words.word", " "))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for part in ([F.pmod("id", F.lit(RANKING_PARTS))], []):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *part).orderBy(*order))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest phrases of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
