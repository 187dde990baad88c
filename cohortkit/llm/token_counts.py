"""Token counts by byte-pair merging, without producing token ids.

A text's count is the number of its characters less the merges that apply.
Merging keeps adjacent symbols in a linked list and candidate pairs in a heap,
and always takes the best-ranked pair, the leftmost one among equals. A
character that the vocabulary lacks costs one token per UTF-8 byte.

Texts are cut into words first: no piece of the vocabulary continues over a
word's start, so words merge independently and each distinct word is counted
once per Python worker.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.tables import read_table, texts_of

SPACE = "▁"  # how the vocabulary writes a space
WORD = re.compile(r" *[^ \n]+| +|\n")
WHOLE_TEXT = re.compile(r".+", re.S)
# Distinct words that a worker remembers; later ones are counted again each time.
REMEMBERED_WORDS = 1_000_000


def merged_length(word: str, ranks: dict[str, float]) -> int:
    """Tokens left of `word` when no further pair of neighbours is in `ranks`."""
    size = len(word)
    symbols, before, after = list(word), list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := word[i : i + 2]) in ranks]
    heapq.heapify(heap)
    merges = 0

    def offer(left: int, right: int) -> None:
        pair = symbols[left] + symbols[right]
        if pair in ranks:
            heapq.heappush(heap, (ranks[pair], left, pair))

    while heap:
        _, left, pair = heapq.heappop(heap)
        right = after[left]
        if right == size or not symbols[left] or symbols[left] + symbols[right] != pair:
            continue  # one of the two has been merged since
        symbols[left], symbols[right] = pair, ""
        after[left] = after[right]
        merges += 1
        if after[left] < size:
            before[after[left]] = left
            offer(left, after[left])
        if before[left] >= 0:
            offer(before[left], left)
    unknown = sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in ranks)
    return size - merges + unknown


class WordCounts(dict):
    """Token count of each word, computed when first asked for."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.neighbours = {piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)}
        crossing = any(pair[1] == SPACE != pair[0] or "\n" in pair for pair in self.neighbours)
        self.words = WHOLE_TEXT if crossing else WORD

    def __missing__(self, word: str) -> int:
        text = word.replace(" ", SPACE)
        # Two characters that stand side by side in no piece are never merged.
        cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.neighbours]
        if cuts:
            count = sum(self[text[a:b]] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True))
        else:
            count = merged_length(text, self.ranks)
        if len(self) < REMEMBERED_WORDS:
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words.findall(" " + text.replace(SPACE, " "))))


@functools.cache
def word_counts(model_file: str) -> WordCounts:
    """The counter for a sentencepiece BPE model with byte fallback and a leading space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return WordCounts({model.id_to_piece(i): -model.get_score(i) for i in plain})


def count_tokens(documents: DataFrame, model_file: str, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of every document.

    One row per row, repeated rows and null ids included. Null and empty texts
    have no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(model_file)
        for batch in batches:
            texts = batch.column("text")
            tokens = pa.array([counts.of_text(text.as_py()) for text in texts], pa.int64())
            size = pc.cast(pc.binary_length(texts), pa.int64())
            columns = [batch.column("doc_id"), size, tokens, pc.greater(tokens, limit)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return texts_of(documents).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, marking those over a context of 4096 tokens."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model_file, limit=4096)
