"""Each query against independent reference SQL run by DuckDB over the same tables.

Uses the small copy of the tables with nulls, repeated rows and repeated keys
when it is present next to the scale folders, else sf0.01.
"""

import os

import pytest
from compare import diff

from lotflow import jobs
from lotflow.plans import auctions_sql, views_sql
from lotflow.sources import feeds_sql

CASES = {
    "anti_join_exact": views_sql.ANTI_JOIN_EXACT_SQL,
    "anti_join_normalized": auctions_sql.ANTI_JOIN_NORMALIZED_SQL,
    "anti_join_null_safe": auctions_sql.ANTI_JOIN_NULL_SAFE_SQL,
    "anti_join_scoped": views_sql.ANTI_JOIN_SCOPED_SQL,
    "any_true": auctions_sql.ANY_TRUE_SQL,
    "archive_partitioned_write": views_sql.ARCHIVE_PARTITIONED_WRITE_SQL,
    "archive_scan": auctions_sql.ARCHIVE_SCAN_SQL,
    "array_first_non_null": feeds_sql.ARRAY_FIRST_NON_NULL_SQL,
    "assign_surrogate_keys": auctions_sql.ASSIGN_SURROGATE_KEYS_SQL,
    "auction_feed_scan": feeds_sql.AUCTION_FEED_SCAN_SQL,
    "auction_flatten": auctions_sql.AUCTION_FLATTEN_SQL,
    "auction_typed_projection": auctions_sql.AUCTION_TYPED_PROJECTION_SQL,
    "audit_columns": views_sql.AUDIT_COLUMNS_SQL,
    "daily_views_by_make": views_sql.DAILY_VIEWS_BY_MAKE_SQL,
    "dealer_first_batch_wins": views_sql.DEALER_FIRST_BATCH_WINS_SQL,
    "dedup_all_columns": views_sql.DEDUP_ALL_COLUMNS_SQL,
    "dedup_keep_first": auctions_sql.DEDUP_KEEP_FIRST_SQL,
    "distinct_rows": auctions_sql.DISTINCT_ROWS_SQL,
    "drop_missing_vehicle": feeds_sql.DROP_MISSING_VEHICLE_SQL,
    "feed_page_cutoff": feeds_sql.FEED_PAGE_CUTOFF_SQL,
    "feed_response_check": feeds_sql.FEED_RESPONSE_CHECK_SQL,
    "first_non_null_merge": views_sql.FIRST_NON_NULL_MERGE_SQL,
    "flag_to_boolean": auctions_sql.FLAG_TO_BOOLEAN_SQL,
    "flag_to_date": auctions_sql.FLAG_TO_DATE_SQL,
    "json_path_get": feeds_sql.JSON_PATH_GET_SQL,
    "landing_auctions": auctions_sql.LANDING_AUCTIONS_SQL,
    "landing_cast_rejects": auctions_sql.LANDING_CAST_REJECTS_SQL,
    "landing_csv_export": views_sql.LANDING_CSV_EXPORT_SQL,
    "landing_views_carguru": views_sql.LANDING_VIEWS_CARGURU_SQL,
    "landing_views_cars_com": views_sql.LANDING_VIEWS_CARS_COM_SQL,
    "load_auction_makes": auctions_sql.LOAD_AUCTION_MAKES_SQL,
    "load_auction_models": auctions_sql.LOAD_AUCTION_MODELS_SQL,
    "load_auction_vehicles": auctions_sql.LOAD_AUCTION_VEHICLES_SQL,
    "load_auctions": auctions_sql.LOAD_AUCTIONS_SQL,
    "load_odometer": auctions_sql.LOAD_ODOMETER_SQL,
    "load_report_makes": views_sql.LOAD_REPORT_MAKES_SQL,
    "load_report_models": views_sql.LOAD_REPORT_MODELS_SQL,
    "load_report_vehicles": views_sql.LOAD_REPORT_VEHICLES_SQL,
    "load_report_views": views_sql.LOAD_REPORT_VIEWS_SQL,
    "load_vin_stats_views": views_sql.LOAD_VIN_STATS_VIEWS_SQL,
    "make_lookup": auctions_sql.MAKE_LOOKUP_SQL,
    "make_model_catalog_refresh": auctions_sql.MAKE_MODEL_CATALOG_REFRESH_SQL,
    "make_model_dimension": views_sql.MAKE_MODEL_DIMENSION_SQL,
    "make_model_lookup": views_sql.MAKE_MODEL_LOOKUP_SQL,
    "max_survivorship": auctions_sql.MAX_SURVIVORSHIP_SQL,
    "normalize_name": auctions_sql.NORMALIZE_NAME_SQL,
    "odometer_miles": auctions_sql.ODOMETER_MILES_SQL,
    "pack_list": feeds_sql.PACK_LIST_SQL,
    "parse_boolean": auctions_sql.PARSE_BOOLEAN_SQL,
    "parse_integer": views_sql.PARSE_INTEGER_SQL,
    "parse_money": auctions_sql.PARSE_MONEY_SQL,
    "parse_timestamp": auctions_sql.PARSE_TIMESTAMP_SQL,
    "parse_us_date": auctions_sql.PARSE_US_DATE_SQL,
    "rename_columns": feeds_sql.RENAME_COLUMNS_SQL,
    "report_archive_merge": views_sql.REPORT_ARCHIVE_MERGE_SQL,
    "require_not_null": auctions_sql.REQUIRE_NOT_NULL_SQL,
    "sanitize_text": auctions_sql.SANITIZE_TEXT_SQL,
    "select_columns": views_sql.SELECT_COLUMNS_SQL,
    "sentinel_coalesce": auctions_sql.SENTINEL_COALESCE_SQL,
    "stage_auctions": auctions_sql.STAGE_AUCTIONS_SQL,
    "stamp_lineage": feeds_sql.STAMP_LINEAGE_SQL,
    "stringify_columns": views_sql.STRINGIFY_COLUMNS_SQL,
    "table_append": views_sql.TABLE_APPEND_SQL,
    "union_by_name": auctions_sql.UNION_BY_NAME_SQL,
    "unpack_list": auctions_sql.UNPACK_LIST_SQL,
    "vehicle_dimension_view": views_sql.VEHICLE_DIMENSION_VIEW_SQL,
    "vehicle_report_flatten": views_sql.VEHICLE_REPORT_FLATTEN_SQL,
    "vehicle_report_scan": feeds_sql.VEHICLE_REPORT_SCAN_SQL,
    "vin_stats_archive_merge": views_sql.VIN_STATS_ARCHIVE_MERGE_SQL,
    "vin_stats_scan": views_sql.VIN_STATS_SCAN_SQL,
}


@pytest.fixture(scope="module")
def tables(data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.exists(os.path.join(candidate, "feed_pages.parquet")):
            return candidate
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    report = diff(getattr(jobs, name)(spark, tables), tables, CASES[name])
    assert report == "", report
