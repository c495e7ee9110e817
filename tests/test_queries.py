"""Compare each built-in query with its DuckDB reference SQL on normal, edge-case and empty data."""

import pytest

from tests.helpers import assert_matches_sql, get_physical_plan
from trailhouse.queries import (
    audience,
    audits,
    cleaning,
    lake,
    models,
    reports,
    star,
    trends,
)

KEYS = ("visitorkey", "datekey")

# Each case lists a query, its reference SQL, and any columns the SQL cannot reproduce.
CASES = [
    (cleaning.clean_visitors, cleaning.CLEAN_VISITORS_SQL),
    (cleaning.clean_searches, cleaning.CLEAN_SEARCHES_SQL),
    (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    (cleaning.rejected_value_patterns, cleaning.REJECTED_VALUE_PATTERNS_SQL),
    (cleaning.quarantine_bad_rows, cleaning.QUARANTINE_BAD_ROWS_SQL),
    (cleaning.drop_resent_visits, cleaning.DROP_RESENT_VISITS_SQL),
    (reports.searches_by_location, reports.DAILY_SEARCH_REPORT_SQL),
    (reports.daily_search_report, reports.DAILY_SEARCH_REPORT_SQL),
    (reports.report_for_dates, reports.REPORT_FOR_DATES_SQL),
    (reports.report_preview, reports.REPORT_PREVIEW_SQL),
    (reports.last_visit_time, reports.LAST_VISIT_TIME_SQL),
    (reports.latest_visit, reports.LATEST_VISIT_SQL),
    (reports.attributed_searches, reports.ATTRIBUTED_SEARCHES_SQL),
    (reports.report_single_location, reports.REPORT_SINGLE_LOCATION_SQL),
    (reports.report_last_known_location, reports.REPORT_LAST_KNOWN_LOCATION_SQL),
    (reports.report_at_search_time, reports.REPORT_AT_SEARCH_TIME_SQL),
    (star.dim_visitor, star.VISITOR_MEMBERS_SQL, "visitorkey"),
    (star.dim_date, star.DIM_DATE_SQL),
    (star.dim_geo, star.GEO_MEMBERS_SQL, "geokey"),
    (star.fact_visitors, cleaning.CLEAN_VISITORS_SQL, *KEYS),
    (star.fact_searches, cleaning.CLEAN_SEARCHES_SQL, *KEYS),
    (star.report_by_surrogate_keys, reports.DAILY_SEARCH_REPORT_SQL),
    (star.reconcile_counts, star.RECONCILE_COUNTS_SQL),
    (star.search_only_members, star.SEARCH_ONLY_MEMBERS_SQL),
    (star.build_star_schema, star.STAR_TABLE_SIZES_SQL),
    (star.resume_star_build, star.DAILY_ACTIVITY_SQL),
    (star.merge_late_members, star.MERGED_MEMBERS_SQL, "visitorkey"),
    (star.extend_date_dimension, star.EXTENDED_DATES_SQL),
    (star.rebalance_dimensions, star.EXTENDED_MEMBERS_SQL, "surrogate_key", "range_no"),
    (star.fact_visitor_day, star.VISITOR_DAYS_SQL, *KEYS, "geokey"),
    (star.visitor_location_history, star.LOCATION_HISTORY_SQL),
    (lake.loaded_files, lake.LOADED_FILES_SQL),
    (lake.new_files, lake.NEW_FILES_SQL),
    (lake.files_since, lake.FILES_SINCE_SQL),
    (lake.raw_zone_batch_scan, lake.BATCH_RANGE_SQL),
    (lake.load_profile, lake.LOAD_PROFILE_SQL, "partitions"),
    (lake.compact_raw_zone, lake.BATCH_CONTENTS_SQL, "data_files", "stored_bytes"),
    (lake.schema_drift, lake.SCHEMA_DRIFT_SQL),
    (lake.archive_reconciliation, lake.ARCHIVE_RECONCILIATION_SQL),
    (lake.missing_batches, lake.MISSING_BATCHES_SQL),
    (lake.rollback_batch, lake.REPORT_WITHOUT_BATCH_SQL),
    (audits.attribution_audit, audits.ATTRIBUTION_AUDIT_SQL),
    (audits.report_restatements, audits.REPORT_RESTATEMENTS_SQL),
    (audits.report_without_resends, audits.REPORT_WITHOUT_RESENDS_SQL),
    (audits.late_arrival_profile, audits.LATE_ARRIVAL_PROFILE_SQL),
    (audits.late_member_waits, audits.LATE_MEMBER_WAITS_SQL),
    (audits.split_visitor_ids, audits.SPLIT_VISITOR_IDS_SQL),
    (audits.heavy_visitors, audits.HEAVY_VISITORS_SQL),
    (trends.report_rollup, trends.REPORT_ROLLUP_SQL),
    (trends.top_regions_daily, trends.TOP_REGIONS_DAILY_SQL),
    (trends.country_search_trend, trends.COUNTRY_SEARCH_TREND_SQL),
    (trends.search_volume_alerts, trends.SEARCH_VOLUME_ALERTS_SQL),
    (audience.visitor_profile, audience.VISITOR_PROFILE_SQL),
    (audience.active_visitors, audience.ACTIVE_VISITORS_SQL),
    (audience.retention_cohorts, audience.RETENTION_COHORTS_SQL),
    (audience.search_rate_by_location, audience.SEARCH_RATE_BY_LOCATION_SQL),
    (audience.engagement_by_login, audience.ENGAGEMENT_BY_LOGIN_SQL),
    (audience.search_sessions, audience.SEARCH_SESSIONS_SQL),
    (audience.confusable_location_groups, audience.CONFUSABLE_LOCATION_GROUPS_SQL),
    (models.visitor_segments, models.VISITOR_BEHAVIOUR_SQL, "segment"),
    (models.search_volume_forecast, models.FORECAST_WEEK_ACTUALS_SQL, "forecast"),
    (models.return_visit_model, models.RETURN_OUTCOMES_SQL, "probability"),
    (
        models.impute_search_location,
        models.SEARCH_DAY_COUNTRIES_SQL,
        "predicted_country",
    ),
    (
        models.classify_partner_visitors,
        models.PARTNER_LABELS_SQL,
        "held_out",
        "probability",
    ),
]


@pytest.mark.parametrize("tables", ["odd", "small", "empty"], indirect=True)
@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_query_matches_reference_sql(spark, case, tables):
    query, sql, *excluded_columns = case
    result = query(spark, tables)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert expensive_operator not in get_physical_plan(result)
    assert_matches_sql(result, tables, sql, excluded_columns)
