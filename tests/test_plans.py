"""Plan shape: the properties that keep the jobs fast on large, skewed inputs."""

import re

import pytest

from cohortkit.plans import couples, features, manifest, tickets
from cohortkit.sources.manifest import classify_lines, read_manifest_lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _windows(plan):
    return re.findall(r"Window \[.*?\], \[(.*?)\]", plan)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _computed_features(spark, folder):
    """The feature table before it is written; what the job returns only reads the result."""
    return features.feature_table(features.stored_combined(spark, folder))


def test_no_python_in_any_plan(spark, folder):
    for df in (
        _computed_features(spark, folder),
        couples.couple_outcomes(spark, folder),
        classify_lines(read_manifest_lines(spark, folder)),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feature_table_has_no_window_and_bounded_broadcasts(spark, folder):
    plan = _plan(_computed_features(spark, folder))
    assert "Window" not in plan
    # Each broadcast carries either the bounded set of hot keys or a small aggregate.
    assert plan.count("TakeOrderedAndProject(limit=10000") >= 2


def test_couples_use_one_grouped_aggregate_and_no_window(spark, folder):
    plan = _plan(couples.couple_outcomes(spark, folder))
    assert "Window" not in plan
    assert "hashpartitioning(last_name" in plan


def test_ticket_counts_never_partition_rows_by_ticket_in_a_window(spark, folder):
    plan = _plan(tickets.large_groups(spark, folder))
    assert "Window" not in plan


def test_export_parse_has_no_window_by_file(spark, folder):
    plan = _plan(classify_lines(read_manifest_lines(spark, folder)))
    assert "Window" not in plan


def test_late_lines_windows_are_blocked(spark, folder):
    plan = _plan(manifest.late_lines(spark, folder))
    partitions = _windows(plan)
    assert partitions, plan
    # Only the top level, over super-blocks, is partitioned by file alone.
    assert sum(1 for p in partitions if "_b" not in p) <= 1


def test_feature_table_reads_the_stored_stack_instead_of_the_files(spark, folder):
    # The stacked table is de-duplicated once and stored; the rows and both
    # lookups read that copy, so no branch scans and re-de-duplicates the files.
    plan = _plan(_computed_features(spark, folder))
    assert "FileScan parquet" not in plan


def test_export_lines_are_scanned_whole_once(spark, folder):
    # Other scans of the lines read only the file column or the first lines.
    plan = _plan(classify_lines(read_manifest_lines(spark, folder)))
    whole = [s for s in re.findall(r"FileScan parquet \[(.*?)\]", plan) if "line#" in s and "loaded_at" in s]
    assert len(whole) == 1, plan
