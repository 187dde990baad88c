"""Repeated passages, lines and near-duplicate documents against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from tests_prose import prose

from cohortkit.llm.lines import drop_repeated_lines, repeated_lines, similar_lines, within
from cohortkit.llm.near_duplicates import connecting_pairs, fingerprint, near_duplicate_groups
from cohortkit.llm.substrings import remove_repeated_passages
from cohortkit.operators.components import connected_components


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def without_passages(rows, n):
    first, out = {}, Counter()
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, w in words:
        for at in range(len(w) - n + 1 if i is not None else 0):
            key = tuple(w[at : at + n])
            first[key] = min(i, first.get(key, i))
    for i, w in words:
        stays = [True] * len(w)
        for at in range(len(w) - n + 1 if i is not None else 0):
            if first[tuple(w[at : at + n])] < i:
                stays[at : at + n] = [False] * n
        out[i, len(w), len(w) - sum(stays), " ".join(x for x, s in zip(w, stays, strict=True) if s)] += 1
    return out


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_passages_equal_brute_force(odd_documents, odd_rows, crowded):
    got = remove_repeated_passages(odd_documents, passage_words=20, crowded_anchor=crowded)
    assert Counter(tuple(row) for row in got.collect()) == without_passages(odd_rows, 20)


def components_of(vertices, linked):
    group = {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)] + [(7, 7)]
    got = {row["vertex"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = components_of({v for link in links for v in link}, links)
    assert got == {v: c for v, c in want.items() if any(v in link and link[0] != link[1] for link in links)}


@pytest.mark.parametrize("large_bucket", [20_000, 2])
def test_groups_equal_brute_force(make_documents, odd_rows, large_bucket):
    rng = random.Random(3)
    base = prose(9, 300).split()
    rows = [row for row in odd_rows if row[0] != 11]
    for i in range(40):
        changed = list(base)
        for _ in range(rng.randint(0, 6)):
            changed[rng.randrange(len(changed))] = "changed"
        rows.append((100 + i, " ".join(changed)))
    prints = {i: fingerprint(t or "", 4) for i, t in rows if i is not None}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert len(linked) > 40
    want = components_of(prints, linked)
    got = near_duplicate_groups(make_documents(rows), 4, 4, large_bucket).where("doc_id is not null").collect()
    assert {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_connecting_pairs_connect_without_listing_all():
    prints = np.array([i ^ i >> 1 for i in range(500)], np.uint64)  # neighbours differ in one bit
    left, right = connecting_pairs(prints, 1)
    assert len(left) == len(prints) - 1
    assert (np.bitwise_count(left ^ right) <= 1).all()


def test_edit_limit_equals_brute_force():
    rng = random.Random(4)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(2))
        for limit in (1, 2, 3):
            assert within(a, b, limit) == (distance(a, b) <= limit)


def test_lines_equal_brute_force(make_documents):
    rng = random.Random(6)
    lines = [prose(50 + i, 6) for i in range(12)]
    rows = []
    for i in range(30):
        own = []
        for line in rng.sample(lines, 4):
            chars = list(line)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(chars))
                chars[at : at + 1] = rng.choice([[], ["x"], [chars[at], "y"]])
            own.append("".join(chars))
        rows.append((i, "\n".join([*own, "short", f"short{i % 7}", " ", ""])))
    rows += [(40, None), (41, ""), (None, rows[0][1]), (42, rows[0][1])]
    places = [(i, n, line) for i, t in rows if i is not None for n, line in enumerate((t or "").split("\n")) if line.strip()]
    texts = sorted({line for *_, line in places})
    group = components_of(texts, [(a, b) for a in texts for b in texts if a < b and min(len(a), len(b)) >= 20 and distance(a, b) <= 2])
    first = {}
    for i, n, line in sorted(places):
        first.setdefault(group[line], (i, n))
    want = {i: [n for j, n, line in places if j == i and first[group[line]] != (i, n)] for i, _ in rows}
    documents = make_documents(rows)
    got = {row["doc_id"]: row for row in repeated_lines(documents).collect()}
    assert {i: row["removed_lines"] for i, row in got.items()} == want
    assert all(row["n_removed"] == len(row["removed_lines"]) for row in got.values())
    kept = {row["doc_id"]: row["text"] for row in drop_repeated_lines(documents).collect()}
    for i, text in rows:
        left = text if not want[i] else "\n".join(line for n, line in enumerate(text.split("\n")) if n not in want[i])
        assert kept.get(i, "gone") == left or (i not in kept and want[i] and not left.strip())


def test_empty_table(no_documents):
    assert remove_repeated_passages(no_documents).count() == 0
    assert repeated_lines(no_documents).count() == 0
    assert near_duplicate_groups(no_documents, 4, 4).count() == 0


def test_links_of_common_lines_connect_the_same_lines(make_documents):
    rng = random.Random(8)
    lines = []
    for seed in range(4):
        base = prose(80 + seed, 6)
        lines += [base[:at] + rng.choice("xyz") + base[at + 1 :] for at in rng.sample(range(len(base)), 15)]
    documents = make_documents(list(enumerate(sorted(set(lines)))))
    want = None
    for max_paired, large_group in ((1_000, 1_000), (3, 1_000), (3, 5)):
        groups = sorted(tuple(row) for row in connected_components(similar_lines(documents, 2, 20, max_paired, large_group)).collect())
        want = want or groups
        assert groups == want


def test_two_texts_under_one_id_keep_their_own_lines(make_documents):
    one, two, three = (prose(90 + i, 8) for i in range(3))
    rows = [(1, one), (5, f"{one}\n{two}"), (5, f"{three}\n{two}"), (None, f"{one}\n{two}")]
    kept = sorted((row["doc_id"] or 0, row["text"]) for row in drop_repeated_lines(make_documents(rows)).collect())
    # Of the two texts with id 5, either may keep the line that both have.
    assert kept in (
        sorted([(1, one), (5, two), (5, three), (0, f"{one}\n{two}")]),
        sorted([(1, one), (5, f"{three}\n{two}"), (0, f"{one}\n{two}")]),
    )


def test_lines_of_odd_documents(odd_documents, odd_rows):
    assert repeated_lines(odd_documents).count() >= len(odd_rows)
