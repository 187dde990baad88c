"""Different values per group against a plain count, with one group that holds a third of the rows."""

import random
from collections import Counter

from cohortkit.operators.distinct import attach_distinct_counts


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(8)
    rows = [(i, "common" if i % 3 == 0 else rng.choice([None, "", *map(str, range(200))]), rng.choice([None, "", "a", "b"]), rng.choice([None, *range(500)])) for i in range(30_000)]
    groups = {}
    for _, group, text, number in rows:
        size, texts, numbers = groups.setdefault(group, ([], set(), set()))
        size.append(1)
        texts.add(text)
        numbers.add(number)
    frame = spark.createDataFrame(rows, "id bigint, key string, text string, number int")
    got = attach_distinct_counts(frame, "key", {"text": "n_texts", "number": "n_numbers"}, size="n")
    assert Counter(map(tuple, got.collect())) == Counter((*row, *map(len, groups[row[1]])) for row in rows)
    assert attach_distinct_counts(frame.limit(0), "key", {"text": "n_texts"}, size="n").count() == 0
