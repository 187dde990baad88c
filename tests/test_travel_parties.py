"""Travelling parties against a plain search from passenger to passenger."""

import random
import re

from cohortkit.plans.travel_parties import travelling_parties

SCHEMA = "PassengerId bigint, Name string, Ticket string, Cabin string"


def plain_parties(rows):
    surname = {i: re.match(r"[A-Za-z|']+", name or "") for i, name, _, _ in rows}
    links = {}
    for i, _, ticket, cabin in rows:
        links.setdefault(("ticket", ticket), set()).add(i)
        if surname[i] and cabin:
            links.setdefault((surname[i][0], cabin), set()).add(i)
    party = {i: {i} for i, *_ in rows}
    for members in links.values():
        merged = set().union(*(party[i] for i in members))
        for i in merged:
            party[i] = merged
    tickets = {i: ticket for i, _, ticket, _ in rows}
    return {(i, min(p), len(p), len({tickets[j] for j in p})) for i, p in party.items()}


def test_parties_equal_a_plain_search(spark):
    rng = random.Random(4)
    names = ["Moss, Mr. A", "Tarn, Mrs. B", "O'Fell, Dr. C", "(nobody)", None]  # made up
    rows = []
    for i in range(1, 601):
        ticket = "common" if i % 3 == 0 else rng.choice([None, "", *map(str, range(250))])
        rows.append((i, rng.choice(names), ticket, rng.choice(["", "", None, *(f"C{k}" for k in range(90))]) if i % 3 else ""))
    # A chain of relatives, each sharing a ticket with one and a cabin with the next.
    rows += [(1000 + i, "Link, Mr. D", f"T{i // 2}", f"K{(i + 1) // 2}") for i in range(60)]
    rng.shuffle(rows)
    got = [tuple(row) for row in travelling_parties(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(rows)
    assert set(got) == plain_parties(rows)
    assert (1059, 1000, 60, 30) in got


def test_no_passengers(spark):
    assert travelling_parties(spark.createDataFrame([], SCHEMA)).count() == 0
