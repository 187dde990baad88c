"""Licences that documents name, by notice phrase and by identifier tag.

One Aho-Corasick automaton finds every notice phrase and tag in a single pass
over the words of a text. What follows a tag is a licence expression such as
`(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause`, which a
shunting-yard parser evaluates.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.tables import read_table, texts_of

# Letters and digits, A-Z in lower case; other ASCII characters part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "public domain": "public-domain",
    "all rights reserved": "proprietary",
}
# "CC BY" is also plain text; it names a licence where a version or the word licence follows.
CC_TERMS = ["by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd"]
CC_ENDINGS = ["1", "2", "3", "4", "license", "licence"]
NOTICE_PHRASES |= {f"cc {terms} {ending}": f"cc {terms}".replace(" ", "-") for terms in CC_TERMS for ending in CC_ENDINGS}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"SPDX-License-Identifier\W+([^\n]*)", re.I)
TOKEN = re.compile(r"[()]|[\w.+-]+")

# How freely a text under each licence may be reused, from 0 to 1. Families are found by prefix.
FREEDOM = {
    "public-domain": 1.0, "mit": 1.0, "bsd": 1.0, "apache": 1.0, "cc0": 1.0, "isc": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.1
BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    """The figure for the longest licence family that begins the label."""
    return max(((len(k), v) for k, v in FREEDOM.items() if label.startswith(k)), default=(0, UNKNOWN_FREEDOM))[1]


def parse_expression(text: str) -> list[str]:
    """The leading licence expression of `text` in postfix order, operators in lower case.

    Reading stops where the text no longer continues the expression.
    """
    output: list[str] = []
    held: list[str] = []
    wants_name = True
    for token in TOKEN.findall(text):
        word = token.lower()
        if wants_name and word == "(":
            held.append(word)
        elif wants_name and word not in BINDS and word != ")":
            output.append(word)
            wants_name = False
        elif not wants_name and word in BINDS:
            while held and held[-1] != "(" and BINDS[held[-1]] >= BINDS[word]:
                output.append(held.pop())
            held.append(word)
            wants_name = True
        elif not wants_name and word == ")" and "(" in held:
            while (operator := held.pop()) != "(":
                output.append(operator)
        else:
            break
    if wants_name:  # the last operator has no right side
        while held and held.pop() == "(":
            pass
    return output + [operator for operator in reversed(held) if operator != "("]


def evaluate(postfix: list[str]) -> tuple[float, set[str]]:
    """How freely the expression allows reuse, and the licences to follow for that.

    Of two licences joined by OR the freer one counts; under AND both bind, and
    the stricter one decides. An exception (WITH) leaves its licence in place.
    """
    stack: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token not in BINDS:
            stack.append((freedom(token), {token}))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(left)
        elif token == "or":
            stack.append(max(left, right, key=lambda side: side[0]))
        else:
            left[1].update(right[1])
            stack.append((min(left[0], right[0]), left[1]))
    return stack[-1] if stack else (0.0, set())


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> tuple:
    """One result row, without the id."""
    words = text.encode().translate(WORD_BYTES).split()
    line = b" ".join([b"", *words, b""]).decode()
    places, base, labels = [], set(), set()
    n_read = at = 0  # words before the character `at`
    tagged = False
    for end, phrase in _automaton().iter(line):
        n_read += line.count(" ", at, end)
        at = end
        if phrase in BASE_PHRASES:
            places.append(n_read - len(phrase.split()))
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICE_PHRASES[phrase])
    for expression in TAG_LINE.findall(text) if tagged else []:
        labels |= evaluate(parse_expression(expression))[1]
    labels |= base
    if len(labels) > 1:  # notices that grant a licence reserve all other rights
        labels.discard("proprietary")
    score = min(map(freedom, labels), default=0.0)
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score


FIELDS = {
    "n_words": (pa.int64(), "bigint"),
    "n_base": (pa.int64(), "bigint"),
    "first_word": (pa.int64(), "bigint"),
    "last_word": (pa.int64(), "bigint"),
    "base_labels": (pa.string(), "string"),
    "labels": (pa.string(), "string"),
    "score": (pa.float64(), "double"),
}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences named by every document, one row per row.

    n_base counts the places of the three base phrases, first_word and last_word
    are the words where the first and the last of them start (null if none).
    labels adds what other notices and tags name; `proprietary` stands only where
    rights are reserved and no licence is granted. score is the reuse that the
    strictest licence allows, 0 if none is named. Null texts count as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(text.as_py()) for text in batch.column("text")]
            columns = zip(*rows, strict=True) if rows else [[]] * len(FIELDS)
            found = [pa.array(c, kind) for c, (kind, _) in zip(columns, FIELDS.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", *FIELDS])

    return texts_of(documents).mapInArrow(scan, "doc_id bigint, " + ", ".join(f"{name} {kind}" for name, (_, kind) in FIELDS.items()))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
