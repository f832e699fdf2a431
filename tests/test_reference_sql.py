"""Each job against an independent DuckDB statement of the same result, over the test
tables and over the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dealflow import jobs
from dealflow.operators import activity, checks, history, marts, snapshot
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, table_dir

CASES = {
    "build_conversion_funnel": (jobs.build_conversion_funnel, marts.CONVERSION_FUNNEL_SQL),
    "funnel_by_vertical": (jobs.funnel_by_vertical, marts.FUNNEL_BY_VERTICAL_SQL),
    "build_stage_velocity": (jobs.build_stage_velocity, marts.STAGE_VELOCITY_SQL),
    "velocity_by_vertical": (jobs.velocity_by_vertical, marts.VELOCITY_BY_VERTICAL_SQL),
    "velocity_by_owner": (jobs.velocity_by_owner, marts.VELOCITY_BY_OWNER_SQL),
    "forecast_by_vertical": (jobs.forecast_by_vertical, marts.FORECAST_BY_VERTICAL_SQL),
    "forecast_accuracy": (jobs.forecast_accuracy, marts.FORECAST_ACCURACY_SQL),
    "build_rep_performance": (jobs.build_rep_performance, marts.REP_PERFORMANCE_SQL),
    "rep_performance_as_of": (jobs.rep_performance_as_of, marts.REP_PERFORMANCE_AS_OF_SQL),
    "rep_leaderboard": (jobs.rep_leaderboard, marts.REP_LEADERBOARD_SQL),
    "weighted_current_deals": (jobs.weighted_current_deals, marts.WEIGHTED_CURRENT_DEALS_SQL),
    "build_revenue_forecast": (jobs.build_revenue_forecast, marts.REVENUE_FORECAST_SQL),
    "forecast_by_owner": (jobs.forecast_by_owner, marts.FORECAST_BY_OWNER_SQL),
    "open_forecast": (jobs.open_forecast, marts.OPEN_FORECAST_SQL),
    "forecast_for_display": (jobs.forecast_for_display, marts.FORECAST_FOR_DISPLAY_SQL),
    "win_rate_by_vertical": (jobs.win_rate_by_vertical, marts.WIN_RATE_BY_VERTICAL_SQL),
    "headline_figures": (jobs.headline_figures, marts.HEADLINE_FIGURES_SQL),
    "history_column_tests": (jobs.history_column_tests, checks.HISTORY_COLUMN_TESTS_SQL),
    "transition_column_tests": (jobs.transition_column_tests, checks.TRANSITION_COLUMN_TESTS_SQL),
    "check_one_current": (jobs.check_one_current, checks.CHECK_ONE_CURRENT_SQL),
    "check_funnel_monotone": (jobs.check_funnel_monotone, checks.CHECK_FUNNEL_MONOTONE_SQL),
    "check_value_buckets": (jobs.check_value_buckets, checks.CHECK_VALUE_BUCKETS_SQL),
    "mart_column_tests": (jobs.mart_column_tests, checks.MART_COLUMN_TESTS_SQL),
    "lost_without_transition": (jobs.lost_without_transition, checks.LOST_WITHOUT_TRANSITION_SQL),
    "current_flag_check": (jobs.current_flag_check, checks.CURRENT_FLAG_CHECK_SQL),
    "history_tiling_check": (jobs.history_tiling_check, checks.HISTORY_TILING_CHECK_SQL),
    "illegal_moves": (jobs.illegal_moves, checks.ILLEGAL_MOVES_SQL),
    "unknown_mart_stages": (jobs.unknown_mart_stages, checks.UNKNOWN_MART_STAGES_SQL),
    "build_deal_history": (jobs.build_deal_history, history.DEAL_HISTORY_SQL),
    "build_stage_transitions": (jobs.build_stage_transitions, history.STAGE_TRANSITIONS_SQL),
    "staged_events_view": (jobs.staged_events_view, history.STAGED_EVENTS_SQL),
    "current_deal_versions": (jobs.current_deal_versions, history.CURRENT_VERSIONS_SQL),
    "deal_state_as_of": (jobs.deal_state_as_of_job, history.DEAL_STATE_AS_OF_SQL),
    "build_daily_snapshot": (jobs.build_daily_snapshot, snapshot.DAILY_SNAPSHOT_SQL),
    "stage_value_by_day": (jobs.stage_value_by_day, snapshot.STAGE_VALUE_BY_DAY_SQL),
    "owner_open_value_by_day": (jobs.owner_open_value_by_day, snapshot.OWNER_OPEN_VALUE_BY_DAY_SQL),
    "value_change_log": (jobs.value_change_log, activity.VALUE_CHANGE_LOG_SQL),
    "owner_handoffs": (jobs.owner_handoffs, activity.OWNER_HANDOFFS_SQL),
    "duplicate_content_events": (jobs.duplicate_content_events, activity.DUPLICATE_CONTENT_EVENTS_SQL),
    "deal_activity_summary": (jobs.deal_activity_summary, activity.DEAL_ACTIVITY_SUMMARY_SQL),
    "open_deal_aging": (jobs.open_deal_aging, activity.OPEN_DEAL_AGING_SQL),
    "stalled_deals": (jobs.stalled_deals, activity.STALLED_DEALS_SQL),
    "deal_cycle_time": (jobs.deal_cycle_time, activity.DEAL_CYCLE_TIME_SQL),
    "monthly_cohort_conversion": (jobs.monthly_cohort_conversion, activity.MONTHLY_COHORT_CONVERSION_SQL),
    "stage_transition_matrix": (jobs.stage_transition_matrix, activity.STAGE_TRANSITION_MATRIX_SQL),
    "stage_path_counts": (jobs.stage_path_counts, activity.STAGE_PATH_COUNTS_SQL),
    "weekly_stage_entries": (jobs.weekly_stage_entries, activity.WEEKLY_STAGE_ENTRIES_SQL),
    "stage_aging_distribution": (jobs.stage_aging_distribution, activity.STAGE_AGING_DISTRIBUTION_SQL),
    "owner_reassignment_outcomes": (jobs.owner_reassignment_outcomes, activity.REASSIGNMENT_OUTCOMES_SQL),
    "quote_response_time": (jobs.quote_response_time, activity.QUOTE_RESPONSE_TIME_SQL),
    "stage_backflow": (jobs.stage_backflow, activity.STAGE_BACKFLOW_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = table_dir(folder)
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert_same_rows(got, want)
