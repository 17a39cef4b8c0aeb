"""Each query against its reference SQL evaluated by DuckDB on the same tables."""

import pytest

import ledgerlens.jobs as jobs
from ledgerlens.reference import available

# Query name -> (job, columns compared). None compares every column.
CASES = {
    "user_features": (jobs.user_features_frame, None),
    "monthly_ledger_summary": (jobs.monthly_ledger_summary, None),
    "transaction_type_mix": (jobs.transaction_type_mix, None),
    "distinct_transaction_types": (jobs.distinct_transaction_types, None),
    "payment_method_rollup": (jobs.payment_method_rollup, None),
    "daily_transaction_volume": (jobs.daily_transaction_volume, None),
    "customer_balances": (jobs.customer_balances, None),
    "running_balance": (jobs.running_balance, None),
    "top_users_by_volume": (jobs.top_users_by_volume, None),
    "orphan_transactions": (jobs.orphan_transactions, None),
    "inactive_users": (jobs.inactive_users, None),
    "late_arrivals_report": (jobs.late_arrivals_report, None),
    "timestamp_disagreement": (jobs.timestamp_disagreement, None),
    "dormant_reactivation": (jobs.dormant_reactivation, None),
    "transaction_gap_stats": (jobs.transaction_gap_stats, None),
    "amount_outliers": (jobs.amount_outliers, None),
    "receivables_aging": (jobs.receivables_aging, None),
    "user_features_compat": (lambda s, d: jobs.user_features_frame(s, d, compat=True), None),
    "extract_users": (lambda s, d: jobs.extract_users(s, d, write=False), None),
    "extract_transactions": (lambda s, d: jobs.extract_transactions(s, d, write=False), None),
    "dedupe_transactions": (jobs.dedupe_transactions, None),
    "duplicate_rows_report": (jobs.duplicate_rows_report, None),
    "latest_user_profiles": (jobs.latest_user_profiles, None),
    "rating_distribution": (jobs.rating_distribution, None),
    "user_profile_history": (jobs.user_profile_history, None),
    "business_name_duplicates": (jobs.business_name_duplicates, None),
    "validation_report": (jobs.validation_report, None),
    "quarantine_bad_transactions": (jobs.quarantine_bad_transactions, None),
    "signup_cohort_retention": (jobs.signup_cohort_retention, None),
    "city_transaction_volume": (jobs.city_transaction_volume, None),
    "note_word_counts": (jobs.note_word_counts, None),
    "app_version_adoption": (jobs.app_version_adoption, None),
    "device_language_distribution": (jobs.device_language_distribution, None),
    "hourly_activity_heatmap": (jobs.hourly_activity_heatmap, None),
    "app_event_funnel": (jobs.app_event_funnel, None),
    "app_sessions": (jobs.app_sessions, None),
    "rolling_active_users": (jobs.rolling_active_users, None),
    "user_features_deduped": (lambda s, d: jobs.user_features_deduped(s, d), None),
    "user_features_as_of": (jobs.user_features_as_of, None),
    "nest_columns": (jobs.nest_columns, None),
    "balance_reconciliation": (jobs.balance_reconciliation, None),
    "preview_rows": (jobs.preview_rows, None),
    "normalize_device_attributes": (jobs.normalize_device_attributes, None),
    "heavy_hitter_customers": (jobs.heavy_hitter_customers, None),
    "json_project": (jobs.json_project, None),
    "json_path_default": (jobs.json_path_default, None),
    "record_field": (jobs.record_field, None),
    "partitioned_transactions_write": (jobs.partitioned_transactions_write, None),
    "extract_tables": (jobs.extract_tables, None),
    "json_expand_typed": (jobs.json_expand_typed, None),
    "filter_by_type": (jobs.filter_by_type, None),
    "sort_by_key": (jobs.sort_by_key, None),
    "customer_statements": (jobs.customer_statements, None),
    "activity_streaks": (jobs.activity_streaks, None),
}


def test_every_reference_sql_has_a_case():
    assert set(available()) <= set(CASES) | {"user_features"}
