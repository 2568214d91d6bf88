"""Reference SQL of the queries whose result plain SQL can state.

The statements are written for DuckDB over the tables registered as views
under their names, with the newest snapshot and the standard thresholds as
parameters.  They are defined beside the operators they describe and are
collected here by query name; tests compare each query with its statement.
"""

from cohortlens.operators import catalogue, cohorts, cube, evaluate, history, maturity, missing, orders, prepare, sales, snapshots

REFERENCE_SQL: dict[str, str] = {
    "scan_partition": prepare.SCAN_PARTITION_SQL,
    "prepare_enrolments": prepare.PREPARE_ENROLMENTS_SQL,
    "recode_location": prepare.RECODE_LOCATION_SQL,
    "clean_sentinels": prepare.CLEAN_SENTINELS_SQL,
    "override_channel": prepare.OVERRIDE_CHANNEL_SQL,
    "lesson_weeks": prepare.LESSON_WEEKS_SQL,
    "stringify_money": prepare.STRINGIFY_MONEY_SQL,
    "cohort_order": cube.COHORT_ORDER_SQL,
    "path_catalogue_check": catalogue.PATH_CATALOGUE_CHECK_SQL,
    "path_cube": cube.PATH_CUBE_SQL,
    "cube_null_keys": cube.CUBE_NULL_KEYS_SQL,
    "cell_shares": cube.CELL_SHARES_SQL,
    "parent_child_pairs": cube.PARENT_CHILD_PAIRS_SQL,
    "history_windows": history.HISTORY_WINDOWS_SQL,
    "history_start_mode": history.HISTORY_START_MODE_SQL,
    "history_rollup": history.HISTORY_ROLLUP_SQL,
    "current_vs_history": history.CURRENT_VS_HISTORY_SQL,
    "headline": history.HEADLINE_SQL,
    "change_trigger": history.CHANGE_TRIGGER_SQL,
    "new_and_vanished_values": history.NEW_AND_VANISHED_VALUES_SQL,
    "support_fallback": evaluate.SUPPORT_FALLBACK_SQL,
    "root_fallback_overall": evaluate.ROOT_FALLBACK_OVERALL_SQL,
    "rate_triplet": evaluate.RATE_TRIPLET_SQL,
    "js_term": evaluate.JS_TERM_SQL,
    "js_surprise": evaluate.JS_SURPRISE_SQL,
    "js_gate": evaluate.JS_GATE_SQL,
    "contributions": evaluate.CONTRIBUTIONS_SQL,
    "cohort_totals": cohorts.COHORT_TOTALS_SQL,
    "cohort_revenue": cohorts.COHORT_REVENUE_SQL,
    "completion_counts": cohorts.COMPLETION_COUNTS_SQL,
    "lesson_dropoff": cohorts.LESSON_DROPOFF_SQL,
    "equal_age_conversion": maturity.EQUAL_AGE_CONVERSION_SQL,
    "missing_value_shift": missing.MISSING_VALUE_SHIFT_SQL,
    "gmv_change_drivers": sales.GMV_CHANGE_DRIVERS_SQL,
    "gmv_forecast": sales.GMV_FORECAST_SQL,
    "gmv_alerts": sales.GMV_ALERTS_SQL,
    "cohort_rate_series": cohorts.COHORT_RATE_SERIES_SQL,
    "weeks_level_totals": cohorts.WEEKS_LEVEL_TOTALS_SQL,
    "channel_mix_shift": cohorts.CHANNEL_MIX_SHIFT_SQL,
    "depart_rollup": cohorts.DEPART_ROLLUP_SQL,
    "camp_funnel": cohorts.CAMP_FUNNEL_SQL,
    "teacher_conversion": cohorts.TEACHER_CONVERSION_SQL,
    "roster_drift": cohorts.ROSTER_DRIFT_SQL,
    "label_coverage": cohorts.LABEL_COVERAGE_SQL,
    "member_repeat_enrolment": cohorts.MEMBER_REPEAT_ENROLMENT_SQL,
    "duplicate_rows_report": snapshots.DUPLICATE_ROWS_REPORT_SQL,
    "late_enrolments": snapshots.LATE_ENROLMENTS_SQL,
    "snapshot_changes": snapshots.SNAPSHOT_CHANGES_SQL,
    "enrolment_latest_state": snapshots.ENROLMENT_LATEST_STATE_SQL,
    "order_net_amounts": orders.ORDER_NET_AMOUNTS_SQL,
    "cohort_net_sales": orders.COHORT_NET_SALES_SQL,
    "conversion_lag": orders.CONVERSION_LAG_SQL,
    "order_reconciliation": orders.ORDER_RECONCILIATION_SQL,
    "order_stream_dedup": orders.ORDER_STREAM_DEDUP_SQL,
    "order_stream_net_sales": orders.ORDER_STREAM_NET_SALES_SQL,
}
