"""Collocations against counting every phrase in memory."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, source string, id bigint, word string, n int"


def counted(rows):
    """Occurrences of all phrases of up to four words in each language."""
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return found


def expected(rows, min_count, top):
    out = []
    for lang, counts in counted(rows).items():
        n, some = sum(c for p, c in counts.items() if len(p) == 1), []
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        for phrase, a in frequent.items():
            score, _, l, r = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            inside = (b for longer, b in frequent.items() if len(longer) > len(phrase) and phrase in {longer[i : i + len(phrase)] for i in range(len(longer))})
            if not any(100 * b >= 80 * a for b in inside):
                some.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(some)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    """Random texts of few words, with some set phrases among them."""
    draw = random.Random(seed)
    fixed = ["New York city", "as well as", "größer als", "à la carte menu", "one two three four five"]
    rows = []
    for i in range(n):
        words = [draw.choice([*"abcdefgh", "The", "of", *fixed]) + draw.choice(["", "", "", ".", ",", "\n", "\t"]) for _ in range(draw.randrange(60))]
        rows.append((draw.choice(["en", "en", "de", None]), " ".join(words)))
    return rows


@pytest.mark.parametrize(("at_once", "top"), [(2_000_000, 2_000), (50, 20)])
def test_phrases_equal_counts_in_memory(spark, monkeypatch, at_once, top):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", at_once)
    rows = [*made_up(1, 300), ("en", None), ("en", ""), ("en", " . ,\n"), ("xx", "alone"), *[("fr", "un deux trois")] * 40]
    table = spark.createDataFrame([(i, text, lang, "made up", 1, "x", 2) for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(3)
    got = sorted(tuple(row) for row in phrases.collocations(table, min_count=12, top=top).collect())
    assert got == expected(rows, 12, top)
    assert len(got) > 30


def test_words_have_hashes_of_their_own_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 20)
    # Two made-up words of 4,096 letters, in which plain sums of powers would be equal.
    even = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    odd = even.translate(str.maketrans("ab", "ba"))
    text = f"  ab ba, ab\t{even}. {odd} größer\x00 ab {odd}  \n{even} ba\n\n\n".encode()
    places, hashes = phrases._hashes(text, "en")
    tokens = [(match.start(), match[0]) for match in phrases.TOKEN.finditer(text)]
    assert places.tolist() == [place for place, _ in tokens]
    assert [number == 0 for number in hashes.tolist()] == [token in (b",", b".", b"\n") for _, token in tokens]
    pairs = {(token, number) for (_, token), number in zip(tokens, hashes.tolist(), strict=True) if number}
    assert len(pairs) == len({token for token, _ in pairs}) == len({number for _, number in pairs}) == 5
    assert not {number for _, number in pairs} & set(phrases._hashes(text, "de")[1].tolist())


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_full_table_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TABLE_BITS", 64)
    rows = made_up(2, 100)
    table = spark.createDataFrame([(i, text, lang, "made up", 1, "x", 2) for i, (lang, text) in enumerate(rows)], SCHEMA)
    assert sorted(tuple(row) for row in phrases.collocations(table, min_count=5).collect()) == expected(rows, 5, 2_000)


def test_each_pair_is_dealt_out_once_however_long_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 50)
    dealt, mine = [], phrases._frequent_phrases
    monkeypatch.setattr(phrases, "_frequent_phrases", lambda suffixes, min_count: dealt.append(suffixes) or mine(suffixes, min_count))
    rows = made_up(3, 200)
    table = spark.createDataFrame([(i, text, lang, "made up", 1, "x", 2) for i, (lang, text) in enumerate(rows)], SCHEMA)
    phrases.collocations(table, min_count=12)
    pairs = sorted(row.n for row in dealt[0].where("c = 0").collect())
    assert pairs == sorted(a for counts in counted(rows).values() for phrase, a in counts.items() if len(phrase) == 2 and a >= 12)


def test_phrases_of_three_words_are_dealt_out_once_and_longer_ones_only_if_their_parts_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 50)
    dealt, mine = [], phrases._frequent_phrases
    monkeypatch.setattr(phrases, "_frequent_phrases", lambda suffixes, min_count: dealt.append(suffixes) or mine(suffixes, min_count))
    rows = made_up(3, 200)
    table = spark.createDataFrame([(i, text, lang, "made up", 1, "x", 2) for i, (lang, text) in enumerate(rows)], SCHEMA)
    phrases.collocations(table, min_count=12)
    every = [(phrase, a, counts) for counts in counted(rows).values() for phrase, a in counts.items()]
    triples = sorted(row.n for row in dealt[0].where("c != 0 and d = 0").collect())
    assert triples == sorted(a for phrase, a, _ in every if len(phrase) == 3 and a >= 12)
    longer = sorted(row.n for row in dealt[0].where("d != 0").groupBy("a", "b", "c", "d").agg({"n": "sum"}).toDF("a", "b", "c", "d", "n").collect())
    assert longer == sorted(a for phrase, a, counts in every if len(phrase) == 4 and min(counts[phrase[:3]], counts[phrase[1:]]) >= 12)
    assert len(triples) > 10 and len(longer) > 10


def test_sorting_finds_all_frequent_beginnings():
    draw = np.random.default_rng(1)
    words = draw.integers(1, 4, (500, 4)).astype(np.uint64)
    words[draw.random(500) < 0.2, 3] = 0
    counts = draw.integers(1, 5, 500)
    wanted = Counter()
    for row, count in zip(words.tolist(), counts.tolist(), strict=True):
        for length in range(1, 5 if row[3] else 4):
            wanted[tuple(row[:length])] += count
    found = {tuple(words[row, :length].tolist()): total for row, length, total in phrases.frequent_sequences(words, counts, 20)}
    assert found == {phrase: count for phrase, count in wanted.items() if count >= 20}
