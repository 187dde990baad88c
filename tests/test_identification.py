"""Export lines without an id, matched to passengers. All names and tickets are made up."""

import re
import unicodedata
from collections import Counter

from cohortkit.plans.identification import identify

PEOPLE = [
    (1, "Örn, Mr. Åke", "QX 1"), (2, "Orn, Mr. Ake", "QX 1"), (3, "Tarn, Miss. Ida", "77"), (4, "TARN,  Miss. Ida ", "77"),
    (5, "Moss, Dr. Una", ""), (6, "Moss, Dr. Una", None), (7, None, "88"), (8, "Fell, Mr. Bo", "K/9  4"),
]
LINES = [
    ("Örn, Mr. Åke", "qx 1"), (unicodedata.normalize("NFD", " örn,\tMr.  Åke"), "QX 1"), ("Orn, Mr. Ake", "QX 1"), ("tarn, miss. ida", "77"),
    ("Moss, Dr. Una", ""), ("Moss, Dr. Una", " "), (None, "88"), ("", ""), ("Fell, Mr. Bo", "k/9 4"), ("Fell, Mr. Bo", "K/94"), *[("Fell, Mr. Bo", "K/9 4")] * 30,
]


def plain(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text or "").lower()).strip()


def test_lines_find_their_passengers(spark):
    people = spark.createDataFrame(PEOPLE, "PassengerId bigint, Name string, Ticket string")
    lines = spark.createDataFrame([("train-1-1.csv", i, *line) for i, line in enumerate(LINES)], "file string, line_no bigint, Name string, Ticket string")
    want = Counter()
    for i, (name, ticket) in enumerate(LINES):
        same = [p for p, n, t in PEOPLE if plain(name) and plain(ticket) and (plain(n), plain(t)) == (plain(name), plain(ticket))]
        want["train-1-1.csv", i, len(same), same[0] if len(same) == 1 else None] += 1
    assert Counter(tuple(row) for row in identify(lines, people).collect()) == want
    assert identify(lines.limit(0), people).count() == 0
