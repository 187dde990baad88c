"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from cohortkit.plans import ages, cohorts, couples, fares, features, influences, manifest, parties, quality, roster, tickets

PAIRS = {
    "cohort_search": (influences.cohort_search, influences.COHORT_SEARCH_SQL),
    "adjusted_survival": (influences.adjusted_survival, influences.ADJUSTED_SURVIVAL_SQL),
    "passenger_roster": (roster.passenger_roster, roster.PASSENGER_ROSTER_SQL),
    "missing_value_positions": (manifest.missing_value_positions, manifest.MISSING_VALUE_POSITIONS_SQL),
    "outcome_counts_by_class": (cohorts.outcome_counts_by_class, cohorts.OUTCOME_COUNTS_BY_CLASS_SQL),
    "outcome_counts_by_sex_class": (cohorts.outcome_counts_by_sex_class, cohorts.OUTCOME_COUNTS_BY_SEX_CLASS_SQL),
    "female_outcomes_by_title": (cohorts.female_outcomes_by_title, cohorts.FEMALE_OUTCOMES_BY_TITLE_SQL),
    "count_by_deck": (cohorts.count_by_deck, cohorts.COUNT_BY_DECK_SQL),
    "rate_by_deck": (cohorts.rate_by_deck, cohorts.RATE_BY_DECK_SQL),
    "count_by_class_deck": (cohorts.count_by_class_deck, cohorts.COUNT_BY_CLASS_DECK_SQL),
    "rate_by_class_deck": (cohorts.rate_by_class_deck, cohorts.RATE_BY_CLASS_DECK_SQL),
    "rate_by_class_sex_deck": (cohorts.rate_by_class_sex_deck, cohorts.RATE_BY_CLASS_SEX_DECK_SQL),
    "deck_preview": (cohorts.deck_preview, cohorts.DECK_PREVIEW_SQL),
    "rate_by_sex_class": (cohorts.rate_by_sex_class, cohorts.RATE_BY_SEX_CLASS_SQL),
    "rate_by_sex": (cohorts.rate_by_sex, cohorts.RATE_BY_SEX_SQL),
    "zero_fare_rows": (cohorts.zero_fare_rows, cohorts.ZERO_FARE_ROWS_SQL),
    "cohort_rates": (cohorts.cohort_rates_by_sex_class_title, cohorts.COHORT_RATES_SQL),
    "lone_parent_rate": (cohorts.lone_parent_rate, cohorts.LONE_PARENT_RATE_SQL),
    "fare_stats_by_class": (cohorts.fare_stats_by_class, cohorts.FARE_STATS_BY_CLASS_SQL),
    "rate_by_family_size": (cohorts.rate_by_family_size, cohorts.RATE_BY_FAMILY_SIZE_SQL),
    "rate_by_embarked_class": (cohorts.rate_by_embarked_class, cohorts.RATE_BY_EMBARKED_CLASS_SQL),
    "rate_by_title_class": (cohorts.rate_by_title_class, cohorts.RATE_BY_TITLE_CLASS_SQL),
    "group_vs_family_size": (cohorts.group_vs_family_size, cohorts.GROUP_VS_FAMILY_SIZE_SQL),
    "master_age_stats": (ages.master_age_stats, ages.MASTER_AGE_STATS_SQL),
    "boys_without_title": (ages.boys_without_title, ages.BOYS_WITHOUT_TITLE_SQL),
    "masters_missing_age": (ages.masters_missing_age, ages.MASTERS_MISSING_AGE_SQL),
    "mean_age_by_title_class": (ages.mean_age_by_title_class, ages.MEAN_AGE_BY_TITLE_CLASS_SQL),
    "age_imputation_error": (ages.age_imputation_error, ages.AGE_IMPUTATION_ERROR_SQL),
    "master_age_summary": (ages.master_age_summary, ages.MASTER_AGE_SUMMARY_SQL),
    "girl_recode_audit": (ages.girl_recode_audit, ages.GIRL_RECODE_AUDIT_SQL),
    "estimate_flag_fill_check": (ages.estimate_flag_fill_check, ages.ESTIMATE_FLAG_FILL_CHECK_SQL),
    "ticket_shape": (tickets.ticket_shape, tickets.TICKET_SHAPE_SQL),
    "ticket_initials": (tickets.ticket_initials, tickets.TICKET_INITIALS_SQL),
    "lettered_tickets": (tickets.lettered_tickets, tickets.LETTERED_TICKETS_SQL),
    "lettered_ticket_outcomes": (tickets.lettered_ticket_outcomes, tickets.LETTERED_TICKET_OUTCOMES_SQL),
    "ticket_prefix_outcomes": (tickets.ticket_prefix_outcomes, tickets.TICKET_PREFIX_OUTCOMES_SQL),
    "ticket_prefix_overall": (tickets.ticket_prefix_overall, tickets.TICKET_PREFIX_OVERALL_SQL),
    "numeric_ticket_length_labelled": (
        tickets.numeric_ticket_length_labelled, tickets.NUMERIC_TICKET_LENGTH_LABELLED_SQL
    ),
    "numeric_ticket_length_all": (tickets.numeric_ticket_length_all, tickets.NUMERIC_TICKET_LENGTH_ALL_SQL),
    "ticket_length_all": (tickets.ticket_length_all, tickets.TICKET_LENGTH_ALL_SQL),
    "ticket_length_series": (tickets.ticket_length_series, tickets.TICKET_LENGTH_SERIES_SQL),
    "count_by_leading_digit": (tickets.count_by_leading_digit, tickets.COUNT_BY_LEADING_DIGIT_SQL),
    "tickets_starting_with_four": (tickets.tickets_starting_with_four, tickets.TICKETS_STARTING_WITH_FOUR_SQL),
    "distinct_ticket_count": (tickets.distinct_ticket_count, tickets.DISTINCT_TICKET_COUNT_SQL),
    "ticket_group_summary": (tickets.ticket_group_summary, tickets.TICKET_GROUP_SUMMARY_SQL),
    "count_by_group_size": (tickets.count_by_group_size, tickets.COUNT_BY_GROUP_SIZE_SQL),
    "group_size_summary": (tickets.group_size_summary, tickets.GROUP_SIZE_SUMMARY_SQL),
    "roster_by_name": (tickets.roster_by_name, tickets.ROSTER_BY_NAME_SQL),
    "roster_by_ticket": (tickets.roster_by_ticket, tickets.ROSTER_BY_TICKET_SQL),
    "large_groups": (tickets.large_groups, tickets.LARGE_GROUPS_SQL),
    "shared_ticket_roster": (tickets.shared_ticket_roster, tickets.SHARED_TICKET_ROSTER_SQL),
    "all_survived_groups": (tickets.all_survived_groups, tickets.ALL_SURVIVED_GROUPS_SQL),
    "shared_fate_groups": (tickets.shared_fate_groups, tickets.SHARED_FATE_GROUPS_SQL),
    "combine_splits": (features.combine_splits_table, features.COMBINE_SPLITS_SQL),
    "passenger_feature_table": (features.passenger_feature_table, features.PASSENGER_FEATURE_TABLE_SQL),
    "fare_decile_bins": (fares.fare_decile_bins, fares.FARE_DECILE_BINS_SQL),
    "fare_decile_survival": (fares.fare_decile_survival, fares.FARE_DECILE_SURVIVAL_SQL),
    "couple_candidates": (couples.couple_candidates, couples.COUPLE_CANDIDATES_SQL),
    "surname_groups": (couples.surname_groups, couples.SURNAME_GROUPS_SQL),
    "complete_couples": (couples.complete_couples, couples.COMPLETE_COUPLES_SQL),
    "couple_outcomes": (couples.couple_outcomes, couples.COUPLE_OUTCOMES_SQL),
    "discordant_couple_survivors": (couples.discordant_couple_survivors, couples.DISCORDANT_COUPLE_SURVIVORS_SQL),
    "passenger_table_checks": (quality.passenger_table_checks, quality.PASSENGER_TABLE_CHECKS_SQL),
    "reconcile_counts": (quality.reconcile_counts, quality.RECONCILE_COUNTS_SQL),
    "incomplete_rows": (quality.incomplete_rows, quality.INCOMPLETE_ROWS_SQL),
    "null_profile": (quality.null_profile, quality.NULL_PROFILE_SQL),
    "missing_fare_rows": (quality.missing_fare_rows, quality.MISSING_FARE_ROWS_SQL),
    "missing_age_by_split": (quality.missing_age_by_split, quality.MISSING_AGE_BY_SPLIT_SQL),
    "flag_consistency": (quality.flag_consistency, quality.FLAG_CONSISTENCY_SQL),
    "family_group_agreement": (quality.family_group_agreement, quality.FAMILY_GROUP_AGREEMENT_SQL),
    "cabin_coverage": (quality.cabin_coverage, quality.CABIN_COVERAGE_SQL),
    "deck_values": (quality.deck_values, quality.DECK_VALUES_SQL),
    "load_manifest_csv": (manifest.load_manifest_csv, manifest.LOAD_MANIFEST_CSV_SQL),
    "manifest_quarantine": (manifest.manifest_quarantine, manifest.MANIFEST_QUARANTINE_SQL),
    "survival_by_party_outcome": (parties.survival_by_party_outcome, parties.SURVIVAL_BY_PARTY_OUTCOME_SQL),
    "party_outlook": (parties.party_outlook, parties.PARTY_OUTLOOK_SQL),
    "parent_rate_by_children": (parties.parent_rate_by_children, parties.PARENT_RATE_BY_CHILDREN_SQL),
    "wife_rate_by_family_outcome": (parties.wife_rate_by_family_outcome, parties.WIFE_RATE_BY_FAMILY_OUTCOME_SQL),
    "split_balance": (parties.split_balance, parties.SPLIT_BALANCE_SQL),
    "feature_relevance": (parties.feature_relevance, parties.FEATURE_RELEVANCE_SQL),
    "late_lines": (manifest.late_lines, manifest.LATE_LINES_SQL),
    "manifest_load_report": (manifest.manifest_load_report, manifest.MANIFEST_LOAD_REPORT_SQL),
    "manifest_passenger_upsert": (manifest.manifest_passenger_upsert, manifest.MANIFEST_PASSENGER_UPSERT_SQL),
}
TABLES = ["passenger_train", "passenger_test", "manifest_lines"]


def _normal(rows):
    out = [tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _folders(root):
    names = ["sf0.001"]
    odd = os.path.join(root, "odd")
    return [f"{root}/{n}" for n in names] + ([odd] if os.path.isdir(odd) else [])


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, data_root, name):
    query, sql = PAIRS[name]
    for folder in _folders(data_root):
        got = _normal(tuple(r) for r in query(spark, folder).collect())
        want = _normal(_duck(folder, sql))
        assert got == want, f"{name} differs on {folder}"
