"""Toxicity, decontamination, quality, licences and surrogates."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests_prose import prose

from cohortkit.llm import surrogates
from cohortkit.llm.decontamination import find_contamination, nearest
from cohortkit.llm.licenses import evaluate, parse_expression, scan_licenses, scan_text
from cohortkit.llm.quality import COMMON_WORDS, judge_quality
from cohortkit.llm.surrogates import replace_private_data, surrogate
from cohortkit.llm.toxicity import ToxicityModel, drop_toxic_documents, fit_toxicity, score_toxicity


def test_toxicity_finds_documents_and_sentences(spark, make_documents):
    # Made-up insults, in one sentence of each toxic document.
    rows = [(i, prose(i, 60) + (f". You are a {'blarg' if i % 8 else 'blargish'} fool. " if i % 4 == 0 else ". ") + prose(-i - 1, 30)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    documents = make_documents([*rows, (900, None), (901, "")])
    model = fit_toxicity(documents, labels)
    scores = {row["doc_id"]: row for row in score_toxicity(documents, model).collect()}
    unseen = range(300, 400)
    assert sum((scores[i]["score"] >= 0.3) == (i % 4 == 0) for i in unseen) >= 98
    worst = scores[304]["offending"][0]
    assert "blarg" in dict(rows)[304][worst["start"] : worst["end"]]
    assert scores[900]["score"] == scores[901]["score"] == 0
    kept = drop_toxic_documents(documents, model, 0.3)
    assert kept.columns == documents.columns
    assert {900, 901} <= {row["doc_id"] for row in kept.select("doc_id").collect()}


def test_flagged_documents_name_their_worst_sentence():
    model = ToxicityModel({"bad": 3.0, "worse": 3.5}, -4.0)  # made-up weights
    text = "All bad. Much worse. All bad."
    score, offending = model.judge(text, 0.5, 0.3)
    assert score > 0.3
    assert [text[part["start"] : part["end"]] for part in offending] == [" Much worse."]
    assert model.judge("All bad.", 0.5, 0.3)[1] == model.judge("Fine.", 0.5, 0.3)[1] == []


def test_toxicity_without_examples(odd_documents, no_documents, odd_rows, spark):
    model = fit_toxicity(odd_documents, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {row["score"] < 0.01 for row in score_toxicity(odd_documents, model).collect()} == {True}
    assert score_toxicity(no_documents, model).count() == 0


def test_nearest_equals_brute_force():
    rng = random.Random(1)
    for _ in range(2000):
        pattern, text = ([rng.choice("abc") for _ in range(rng.randint(1, 9))] for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(pattern, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert nearest(pattern, text) == (min(row), row.index(min(row)))


def test_items_are_found_within_their_budget(spark, make_documents, no_documents):
    items = {i: prose(i + 70, 30).replace(".", "") for i in range(5)}
    benchmark = spark.createDataFrame([*items.items(), (8, None), (9, "too short"), (0, items[0])], "item_id bigint, text string")
    rng, rows = random.Random(2), []
    for i in range(60):
        words = items[i % 5].split()
        edits = i // 5
        for at in rng.sample(range(30), edits):
            words[at] = "other"
        rows.append((i, f"{prose(i, 25)} {' '.join(words).upper()}, {prose(-i - 1, 25)}"))
    found = find_contamination(make_documents([*rows, (98, None), (99, "")]), benchmark).collect()
    assert {(row["doc_id"], row["item_id"], row["distance"]) for row in found} == {(i, i % 5, i // 5) for i in range(60) if i // 5 <= 6}
    assert all(row["start_word"] == 25 for row in found if row["distance"] == 0)
    short = benchmark.limit(1).selectExpr("item_id", "'Blue whale sings' as text")
    texts = [(1, "a blue whale sings."), (2, "a blue whale sang"), (None, "Blue whale\nsings")]
    assert sorted(str(row["doc_id"]) for row in find_contamination(make_documents(texts), short).collect()) == ["1", "None"]
    assert find_contamination(no_documents, benchmark).count() == 0
    assert find_contamination(make_documents(rows), benchmark.where("false")).count() == 0


def test_quality_counts_equal_brute_force(odd_documents, odd_rows, no_documents):
    want = Counter()
    for i, text in odd_rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed] += 1
    rows = judge_quality(odd_documents).collect()
    assert Counter(tuple(row)[:7] for row in rows) == want
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert judge_quality(no_documents).count() == 0


def test_quality_rejects_what_is_unlike_its_language(make_documents):
    shouted = " ".join(f"{word.upper()}!!" for word in prose(5, 200).split())
    rows = judge_quality(make_documents([(i, prose(i, 200)) for i in range(60)] + [(99, shouted)])).collect()
    assert {row["doc_id"] for row in rows if not row["kept"]} == {99}


def test_quality_rejects_texts_without_common_words(make_documents):
    def worded(i, n):
        # Made-up prose with the function words of English in every third place.
        rng = random.Random(i)
        return " ".join(rng.choice(["the", "of", "and", "to", "in", "is"]) if k % 3 == 0 else word for k, word in enumerate(prose(i, n).split()))

    def listed(i, n):
        return " | ".join(word for word in prose(i, n).split() if word not in COMMON_WORDS)

    good = [(i, worded(i, 40 + 10 * i)) for i in range(60)]
    bad = [(100 + i, listed(i, 50 + 40 * i)) for i in range(6)]  # made-up word lists
    documents = make_documents(good + bad)
    nameless = documents.where("doc_id in (1, 101)").withColumn("lang", F.lit(None).cast("string"))
    rows = judge_quality(documents.where("doc_id not in (1, 101)").unionByName(nameless)).collect()
    assert {row["doc_id"] for row in rows if not row["kept"]} == {i for i, _ in bad}
    assert all(row["character_distance"] <= 0.3 for row in rows)


@pytest.mark.parametrize(
    ("text", "licences", "free"),
    [
        ("MIT", {"mit"}, 1.0),
        ("MIT OR GPL-3.0-only", {"mit"}, 1.0),
        ("MIT AND GPL-3.0-only", {"mit", "gpl-3.0-only"}, 0.4),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT OR Apache-2.0", {"apache-2.0"}, 1.0),
        ("(MIT OR GPL-3.0-only) AND AGPL-3.0-only", {"mit", "agpl-3.0-only"}, 0.3),
        ("MIT AND", {"mit"}, 1.0),
        ("MIT AND (", {"mit"}, 1.0),
        ("", set(), 0.0),
    ],
)
def test_licence_expressions(text, licences, free):
    assert evaluate(parse_expression(text)) == (free, licences)


def test_licence_scan(make_documents, odd_documents, odd_rows, no_documents):
    text = "Released under the MIT License; see the mit-license.\nSPDX-License-Identifier: Apache-2.0 OR GPL-3.0"
    row = scan_licenses(make_documents([(1, text)])).first()
    assert tuple(row)[1:7] == (19, 2, 3, 7, "mit", "apache-2.0,mit")
    assert scan_licenses(odd_documents).count() == len(odd_rows)
    assert scan_licenses(no_documents).count() == 0


@pytest.mark.parametrize(
    ("text", "labels", "free"),
    [
        ("Copyright X. All rights reserved. Redistribution and use in source and binary forms, with or without", "bsd", 1.0),
        ("All rights reserved.", "proprietary", 0.0),
        ("This file was sent to you cc by Anna.", "", 0.0),
        ("Text under CC BY-SA 4.0, pictures under CC-BY license", "cc-by,cc-by-sa", 0.5),
        ("SPDX-License-Identifier: MIT\n" * 20_000, "mit", 1.0),
    ],
)
def test_licence_labels(text, labels, free):
    assert scan_text(text)[-2:] == (labels, free)


def test_base_phrases_equal_a_plain_search():
    rng = random.Random(3)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    parts = ["MIT", "License", "license", "apache", "general", "Public", "smit", "é", "license1"]
    for _ in range(2_000):
        text = "".join(part + rng.choice([" ", "-", "\n", ". ", ""]) for part in rng.choices(parts, k=rng.randint(0, 30)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        found = [(i, name) for i in range(len(words)) for phrase, name in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase]
        places = [i for i, _ in found]
        want = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({name for _, name in found})))
        assert scan_text(text)[:5] == want, text


# Made-up values of each kind.
PRIVATE = {
    "email": "ann.lee7@mail.shop.org",
    "phone": "+1 (212) 555-0187",
    "card": "4111 1111 1111 1111",
    "ip": "10.20.30.40",
    "ssn": "123-45-6789",
    "secret": "0123456789abcdef0123456789abcdef",
}


@pytest.mark.parametrize("kind", PRIVATE)
def test_surrogates_keep_the_format_and_stay_distinct(kind):
    value = PRIVATE[kind]
    new = surrogate(b"key", kind, value)
    assert new != value and new == surrogate(b"key", kind, value) and new != surrogate(b"other", kind, value)
    assert surrogates.ENTITY.fullmatch(new).lastgroup == kind
    if kind != "ip":
        assert re.sub(r"\w", "x", new) == re.sub(r"\w", "x", value)


def test_permutation_is_one_to_one():
    moved = [tuple(surrogates.permute(b"key", "k", [a, b, c], [3, 5, 7])) for a in range(3) for b in range(5) for c in range(7)]
    plain = [(a, b, c) for a in range(3) for b in range(5) for c in range(7)]
    assert sorted(moved) == plain
    assert all(x != y for x, y in zip(moved, plain, strict=True))


def test_private_data_is_replaced_everywhere_alike(make_documents, odd_documents, odd_rows, no_documents):
    text = "Mrs. Anna Smith wrote; " + ", ".join(PRIVATE.values())
    rows = {row["doc_id"]: row for row in replace_private_data(make_documents([(1, text), (2, "Mr. Smith " + text), (3, None)]), b"key").collect()}
    assert not any(value in rows[i]["text"] for i in (1, 2) for value in [*PRIVATE.values(), "Anna", "Smith"])
    assert rows[1]["text"] in rows[2]["text"]
    surnames = re.findall(r"Mrs?\. (?:\w+na )?(\w+)", rows[2]["text"])
    assert len(set(surnames)) == 1 and len(surnames) == 2
    assert rows[3]["text"] == ""
    clean = Counter((row["doc_id"], row["text"]) for row in replace_private_data(odd_documents, b"key").collect())
    assert clean == Counter((i, t or "") for i, t in odd_rows)
    assert replace_private_data(no_documents, b"key").count() == 0


# Made-up people.
@pytest.mark.parametrize(
    ("text", "private", "shape"),
    [
        ("Mrs. Anna Smith wrote. Later Smith said, and SMITH's note", "Anna Smith SMITH", r"Mrs\. (\w+) (?P<last>\w+) wrote\. Later (?P=last) said, and [A-Z]+'s note"),
        ("Smith came. Mr. J. Smith left", "J. Smith", r"(?P<last>\w+) came\. Mr\. [A-Z]\. (?P=last) left"),
        ("Mr O'Brien's car; O’Brien", "Brien", r"Mr (?P<first>\w)'(?P<last>\w+)'s car; (?P=first)’(?P=last)"),
        ("Mr van der Berg and Berg", "Berg", r"Mr van der (?P<last>\w+) and (?P=last)"),
        ("Dr. Smith met Prof. Dr. Anna Lee; Mrs Anna Lee", "Smith Anna Lee", r"Dr\. \w+ met Prof\. Dr\. (?P<name>\w+na \w+); Mrs (?P=name)"),
        ("Mr John F. Kennedy", "John F. Kennedy", r"Mr \w+ [A-Z]\. \w+"),
        ("I told Mr. Smith I would. Monsieur le Directeur", "Smith", r"I told Mr\. \w+ I would\. Monsieur le Directeur"),
    ],
)
def test_names_are_replaced_at_every_mention(make_documents, text, private, shape):
    new = replace_private_data(make_documents([(1, text)]), b"key").first()["text"]
    assert re.fullmatch(shape, new), new
    assert not set(private.split()) & set(re.findall(r"\w+\.?", new)), new


def test_names_get_surrogates_of_their_own(make_documents):
    # Made-up names: all of four letters, and some in other scripts.
    names = ["Q" + "".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(17_576)]
    names += ["Łukasz", "Zoë", "Zoe", "Anna", "Ann", "Annna", "Анна", "Иван", "Мария", "Γιώργος", "Ελένη", "Արամ", "O'Brien", "Obrien", "Øst", "Ost"]
    text = "\n".join(f"Mr {name}" for name in names)
    new = [line[3:] for line in replace_private_data(make_documents([(1, text)]), b"key").first()["text"].split("\n")]
    assert len({name.casefold() for name in new}) == len(names)
    assert not any(a == b for a, b in zip(names, new, strict=True))
    assert all((a[-1] == "a") == (b[-1] == "a") for a, b in zip(names, new, strict=True))


def test_surrogates_of_names_depend_on_the_name_alone(make_documents):
    # Made-up people.
    alone = replace_private_data(make_documents([(1, "Mrs Anna Smith")]), b"key").first()["text"]
    others = [(1, "Mrs Anna Smith"), (2, "Dr Anna Smith"), (3, "Mr Smith Anna"), *((9 + i, f"Mr Sm{chr(97 + i)}th") for i in range(26))]
    rows = {row["doc_id"]: row["text"] for row in replace_private_data(make_documents(others), b"key").collect()}
    _, first, last = alone.split()
    assert (rows[1], rows[2], rows[3]) == (alone, f"Dr {first} {last}", f"Mr {last} {first}")
    assert replace_private_data(make_documents(others), b"other").where("doc_id = 1").first()["text"] != alone
