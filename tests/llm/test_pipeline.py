"""Stages of the corpus pipeline."""

import os

import pytest
from tests_prose import prose

from corpus_pipeline import drop_contaminated, drop_near_duplicates, drop_repeated_lines, drop_toxic, pack


def kept_rows(stage, spark, documents, folder=""):
    kept = stage(spark, documents, folder)
    assert kept.columns == documents.columns
    return sorted((row["doc_id"] or 0, row["text"]) for row in kept.collect())


def test_one_row_of_each_group_stays(spark, make_documents):
    copied, twice, nameless = (prose(i, 200) for i in (1, 2, 3))
    rows = [(5, copied), (3, copied), (3, copied), (None, copied), (3, twice), (None, nameless), (None, nameless)]
    found = kept_rows(drop_near_duplicates, spark, make_documents(rows))
    assert found == sorted([(3, copied), (3, twice), (0, nameless)])


def test_only_rows_with_benchmark_items_go(spark, make_documents, tmp_path):
    item = prose(1, 20)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [prose(i, 50) for i in (2, 3)]
    rows = [(1, f"{clean[0]} {item}"), (1, clean[1]), (None, item), (None, clean[0]), (2, None)]
    found = drop_contaminated(spark, make_documents(rows), str(tmp_path)).collect()
    assert sorted((row["doc_id"] or 0, row["text"] or "") for row in found) == sorted([(1, clean[1]), (0, clean[0]), (2, "")])


def test_repeated_lines_go(spark, make_documents):
    first, second = prose(1, 12), prose(2, 12)
    assert kept_rows(drop_repeated_lines, spark, make_documents([(1, first), (2, f"{first}\n{second}"), (3, first)])) == [(1, first), (2, second)]


def test_toxic_documents_go(spark, make_documents, tmp_path):
    # Made-up insults in every fourth document.
    rows = [(i, f"{prose(i, 40)}. {'You blarg fool' if i % 4 == 0 else 'Good day'}. {prose(-i - 1, 20)}") for i in range(300)]
    documents = make_documents(rows)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [i for i, _ in kept_rows(drop_toxic, spark, documents, str(tmp_path))] == [i for i in range(300) if i % 4]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_sequences_are_full_and_gapless(spark, make_documents):
    rows = pack(spark, make_documents([(i, prose(i, 40 * (i % 50))) for i in range(100)]), "").collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert {row["doc_id"] for row in rows} == set(range(100))
