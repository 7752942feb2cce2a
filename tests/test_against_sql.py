"""Each job against an independent DuckDB statement of its result, on the
small tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck, tables_dir
from ledgerline import jobs
from ledgerline.operators import align, staging
from ledgerline.plans import (
    allowance_pricing,
    analysis,
    dimensions,
    fact,
    history_billing,
    ingest,
    monitoring,
    publish,
    quality,
    refresh,
    reports,
    subscribers,
)

CASES = {
    "stage_calls": staging.STAGE_CALLS_SQL,
    "stage_messages": staging.STAGE_MESSAGES_SQL,
    "stage_internet": staging.STAGE_INTERNET_SQL,
    "dedupe_usage_records": staging.LATEST_CALL_VERSIONS_SQL,
    "align_usage_feeds": align.ALIGN_USAGE_FEEDS_SQL,
    "feed_combination_counts": align.FEED_COMBINATION_COUNTS_SQL,
    "monthly_usage": fact.MONTHLY_USAGE_SQL,
    "excess_usage": fact.EXCESS_USAGE_SQL,
    "rate_revenue": fact.RATE_REVENUE_SQL,
    "build_fact": fact.BUILD_FACT_SQL,
    "dim_users": dimensions.DIM_USERS_SQL,
    "dim_plans": dimensions.DIM_PLANS_SQL,
    "dim_date": dimensions.DIM_DATE_SQL,
    "user_plan_history": dimensions.USER_PLAN_HISTORY_SQL,
    "plan_changes": dimensions.PLAN_CHANGES_SQL,
    "upsert_dim_users": dimensions.DIM_USERS_SQL,
    "revenue_by_plan": reports.REVENUE_BY_PLAN_SQL,
    "top_plans": reports.TOP_PLANS_SQL,
    "revenue_by_plan_month": reports.REVENUE_BY_PLAN_MONTH_SQL,
    "revenue_by_plan_year": reports.REVENUE_BY_PLAN_YEAR_SQL,
    "revenue_components_by_plan": reports.REVENUE_COMPONENTS_BY_PLAN_SQL,
    "usage_by_plan_month": reports.USAGE_BY_PLAN_MONTH_SQL,
    "overage_rates_by_plan": reports.OVERAGE_RATES_BY_PLAN_SQL,
    "top_users_by_revenue": reports.TOP_USERS_BY_REVENUE_SQL,
    "monthly_revenue_trend": reports.MONTHLY_REVENUE_TREND_SQL,
    "idle_users": reports.IDLE_USERS_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_type_bounds": quality.CHECK_TYPE_BOUNDS_SQL,
    "check_primary_key": quality.CHECK_PRIMARY_KEY_SQL,
    "check_usage_key_unique": quality.CHECK_USAGE_KEY_UNIQUE_SQL,
    "check_foreign_keys": quality.CHECK_FOREIGN_KEYS_SQL,
    "check_partition_coverage": quality.CHECK_PARTITION_COVERAGE_SQL,
    "fact_violations": quality.FACT_VIOLATIONS_SQL,
    "raw_feed_quality": monitoring.RAW_FEED_QUALITY_SQL,
    "late_usage_by_month": monitoring.LATE_USAGE_BY_MONTH_SQL,
    "usage_after_churn": monitoring.USAGE_AFTER_CHURN_SQL,
    "unbilled_usage": monitoring.UNBILLED_USAGE_SQL,
    "usage_reconciliation": monitoring.USAGE_RECONCILIATION_SQL,
    "top_callers_by_month": analysis.TOP_CALLERS_BY_MONTH_SQL,
    "reprice_usage_all_plans": analysis.REPRICE_USAGE_ALL_PLANS_SQL,
    "cheapest_plan_by_user_month": analysis.CHEAPEST_PLAN_BY_USER_MONTH_SQL,
    "publish_valid_fact": publish.ACCEPTED_FACT_SQL,
    "fact_month_range": publish.FACT_MONTH_RANGE_SQL,
    "merge_staged_usage": staging.STAGE_CALLS_SQL,
    "ingest_since_watermark": "SELECT * FROM messages",
    "stream_ingest_usage": "SELECT * FROM calls",
    "stream_stage_usage": staging.STAGE_CALLS_SQL,
    "warehouse_refresh": refresh.REFRESHED_REPORT_SQL,
    "daily_refresh": refresh.REFRESHED_REPORT_SQL,
    "plan_switch_savings": analysis.PLAN_SWITCH_SAVINGS_SQL,
    "churn_revenue_at_risk": analysis.CHURN_REVENUE_AT_RISK_SQL,
    "ingest_raw_parquet": ingest.CALLS_LOAD_AUDIT_SQL,
    "ingest_raw_repeatable": ingest.INTERNET_LOAD_SQL,
    "scan_parquet": "SELECT * FROM calls",
    "scan_named_table": staging.STAGE_CALLS_SQL,
    "append_raw": "SELECT * FROM calls",
    "load_audit": ingest.CALLS_LOAD_AUDIT_SQL,
    "load_with_retry": ingest.INTERNET_LOAD_SQL,
    "ingest_parquet": ingest.CALLS_LOAD_AUDIT_SQL,
    "write_month_partitioned": fact.BUILD_FACT_SQL,
    "filter_year": reports.FACT_IN_2025_SQL,
    "filter_month_range": publish.FACT_MONTH_RANGE_SQL,
    "join_calls_messages": align.JOIN_CALLS_MESSAGES_SQL,
    "join_internet": align.ALIGN_USAGE_FEEDS_SQL,
    "join_users": reports.USAGE_WITH_CUSTOMER_PLAN_SQL,
    "join_plans": fact.MONTHLY_USAGE_SQL,
    "project_usage": fact.MONTHLY_USAGE_SQL,
    "join_fact_plans": reports.FACT_WITH_KNOWN_PLAN_SQL,
    "aggregate_revenue": reports.REVENUE_BY_PLAN_ALL_YEARS_SQL,
    "sort_by_avg_revenue": reports.REVENUE_BY_PLAN_ALL_YEARS_SQL,
    "conform_types": fact.BUILD_FACT_SQL,
    "apply_defaults": fact.USAGE_WITH_DEFAULTS_SQL,
    "arpu_by_tenure": analysis.ARPU_BY_TENURE_SQL,
    "suspect_bills": history_billing.SUSPECT_BILLS_SQL,
    "cohort_retention": subscribers.COHORT_RETENTION_SQL,
    "recoverable_revenue": subscribers.RECOVERABLE_REVENUE_SQL,
    "line_survival_by_plan": subscribers.LINE_SURVIVAL_BY_PLAN_SQL,
    "overage_revenue_curve": allowance_pricing.OVERAGE_REVENUE_CURVE_SQL,
    "feed_arrival_gaps": monitoring.FEED_ARRIVAL_GAPS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    where = tables_dir(folder)
    df = getattr(jobs, name)(spark, where)
    assert_same_rows(df.collect(), duck(CASES[name], where), f"{name} on {folder}")
