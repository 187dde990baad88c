"""Token counts and packing against the tokenizer libraries."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.llm.packing import pack_documents, plan_sequences, word_ids
from cohortkit.llm.token_counts import count_tokens, merged_length


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_merging_takes_the_best_pair_first():
    ranks = {"a": 9, "b": 9, "ab": 2, "bc": 1, "abc": 3}
    assert merged_length("abc", ranks) == 1  # bc first, then a + bc
    assert merged_length("aab", ranks) == 2
    assert merged_length("é", ranks) == 2  # unknown: one token per byte


def test_counts_equal_the_library(odd_documents, odd_rows, folder):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(folder, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    got = Counter(tuple(row) for row in count_tokens(odd_documents, file, limit=100).collect())
    sizes = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in odd_rows]
    assert got == Counter((*size, size[2] > 100) for size in sizes)


def test_packed_ids_equal_the_library(odd_documents, odd_rows, folder):
    from tokenizers import Tokenizer

    file, capacity = os.path.join(folder, "word_bpe_49k.json"), 256
    tokenizer = Tokenizer.from_file(file)
    want = Counter()
    for doc_id, text in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            want[doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    rows = pack_documents(odd_documents, file, capacity, end_id=1).collect()
    assert Counter(tuple(row)[:5] for row in rows) == want
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= sum(row["length"] for row in rows) / capacity * 1.1 + 1


def test_ids_of_odd_words_equal_the_library(folder):
    from tokenizers import Tokenizer

    file = os.path.join(folder, "word_bpe_49k.json")
    tokenizer, words, rng = Tokenizer.from_file(file), word_ids(file), random.Random(5)
    # Made-up strings of letters with unusual lower cases, combining marks and punctuation.
    signs = "İIıßẞΣςéÉǅﬁ日本កំab" + "\u0301\u0307\u0323" + ".,-' 12\n\t"
    for text in ["BELEDİYESİ.", *("".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(20_000))]:
        assert words.of_text(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_empty_table(no_documents, folder):
    assert count_tokens(no_documents, os.path.join(folder, "piece_bpe_32k.model"), 10).count() == 0
    assert pack_documents(no_documents, os.path.join(folder, "word_bpe_49k.json"), 256, 1).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = {int(length): int(n) for length, n in zip(rng.integers(1, 101, 40), rng.integers(1, 500, 40), strict=True)}
    used, numbered = defaultdict(int), Counter()
    plan = sorted(plan_sequences(counts, 100))
    for i, place in enumerate(plan):
        following = plan[i + 1] if i + 1 < len(plan) and plan[i + 1].length == place.length else None
        n = (following.rank if following else counts[place.length]) - place.rank
        assert n > 0
        numbered[place.length] += n
        for k in range(n):
            used[place.sequence + k // place.per_sequence] += place.length
    assert numbered == counts
    assert max(used.values()) <= 100
    assert len(used) <= 1.05 * sum(length * n for length, n in counts.items()) / 100 + sum(n for length, n in counts.items() if length > 50) * 0.5 + 1
