"""Groups of documents with common n-grams against brute force over all pairs."""

import random
import re

import numpy as np
import pytest
from tests_prose import prose

from cohortkit.llm.overlap import connecting_pairs, overlap_groups


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def groups(rows, percent=80):
    sets = [shingles(text) for _, text in rows]
    name = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = name[i], name[j]
                name = [new if one == old else one for one in name]
    ids = {}
    for one, (doc_id, _) in zip(name, rows, strict=True):
        ids[one] = min((i for i in (ids.get(one), doc_id) if i is not None), default=None)
    return sorted(((doc_id, len(s), ids[one]) for (doc_id, _), s, one in zip(rows, sets, name, strict=True)), key=str)


def near_copies(seed, n_texts, n_copies):
    """Copies of some texts with up to a few words exchanged, so that some are linked only through others."""
    draw, rows = random.Random(seed), []
    for text in range(n_texts):
        words = prose(seed + text, draw.choice([6, 30, 120])).split(" ")
        for _ in range(n_copies):
            copy = list(words)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = f"word{draw.randrange(4)}"
            rows.append((len(rows) + 100 * seed, " ".join(copy)))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_entries", [4_000_000, 700])
def test_groups_equal_brute_force(make_documents, odd_rows, block_entries):
    passage = prose(99, 60)
    rows = odd_rows + near_copies(1, 8, 14) + [(5_000 + i, f"{prose(700 + i, 12)} {passage}") for i in range(12)]
    got = overlap_groups(make_documents(rows), block_entries=block_entries)
    assert sorted((tuple(row) for row in got.collect()), key=str) == groups(rows)


def test_no_documents(no_documents):
    assert overlap_groups(no_documents).count() == 0


def test_pairs_of_a_block_connect_what_is_similar():
    draw = random.Random(3)
    for _ in range(30):
        base = draw.sample(range(1000), 40)
        rows = [np.array(sorted({draw.randrange(1000) if draw.random() < 0.12 else x for x in base})) for _ in range(draw.randrange(2, 25))]
        sizes = np.array([len(row) for row in rows])
        name = list(range(len(rows)))
        for a, b in zip(*connecting_pairs(rows, sizes, 80), strict=True):
            assert 100 * len(set(rows[a]) & set(rows[b])) >= 80 * len(set(rows[a]) | set(rows[b]))
            assert name[a] != name[b]
            name = [name[a] if one == name[b] else one for one in name]
        for i, a in enumerate(rows):
            for j in range(i):
                if 100 * len(set(a) & set(rows[j])) >= 80 * len(set(a) | set(rows[j])):
                    assert name[i] == name[j]
