"""Every job with reference SQL equals it, on the smallest scale and on the
odd copy of the tables (NULLs, repeated rows and repeated keys)."""

import os

import pytest

from platewise import jobs
from platewise import reference_sql as R
from tests.compare import diff, duck_connection

PAIRS = {
    "landing_file_listing": R.LANDING_FILE_LISTING,
    "csv_header_columns": R.CSV_HEADER_COLUMNS,
    "parse_landing_lines": R.PARSE_LANDING_LINES,
    "infer_column_types": R.INFER_COLUMN_TYPES,
    "validate_landing_files": R.VALIDATE_LANDING_FILES,
    "load_manifest": R.LOAD_MANIFEST,
    "header_variants": R.HEADER_VARIANTS,
    "transaction_id_check": R.TRANSACTION_ID_CHECK,
    "duplicate_deliveries": R.DUPLICATE_DELIVERIES,
    "trim_names": R.TRIM_NAMES,
    "round_cost": R.ROUND_COST,
    "incomplete_rows_report": R.INCOMPLETE_ROWS_REPORT,
    "surrogate_keys": R.SURROGATE_KEYS,
    "incremental_new_rows": R.INCREMENTAL_NEW_ROWS_ALL,
    "dim_restaurant": R.DIM_RESTAURANT,
    "dim_customer": R.DIM_CUSTOMER,
    "dim_food": R.DIM_FOOD,
    "dim_source": R.DIM_SOURCE,
    "restaurant_visits": R.RESTAURANT_VISITS,
    "restaurant_earnings": R.RESTAURANT_EARNINGS,
    "food_sales": R.FOOD_SALES,
    "customer_visits": R.CUSTOMER_VISITS,
    "food_totals": R.FOOD_TOTALS,
    "customer_totals": R.CUSTOMER_TOTALS,
    "restaurant_list": R.RESTAURANT_LIST,
    "filter_restaurant": R.CUSTOMER_VISITS,
    "top_food_per_restaurant": R.TOP_FOOD_PER_RESTAURANT,
    "most_popular_dish_fresh_build": R.MOST_POPULAR_DISH,
    "top_revenue_food_per_restaurant": R.TOP_REVENUE_FOOD_PER_RESTAURANT,
    "top_customer_per_restaurant": R.TOP_CUSTOMER_PER_RESTAURANT,
    "favorite_restaurant_per_customer": R.FAVORITE_RESTAURANT_PER_CUSTOMER,
    "most_visited_restaurant": R.MOST_VISITED_RESTAURANT,
    "most_unique_visitors": R.MOST_UNIQUE_VISITORS,
    "top_earning_restaurant": R.TOP_EARNING_RESTAURANT,
    "top_selling_food": R.TOP_SELLING_FOOD,
    "top_revenue_food": R.TOP_REVENUE_FOOD,
    "most_frequent_customer": R.MOST_FREQUENT_CUSTOMER,
    "customer_with_most_restaurants": R.CUSTOMER_WITH_MOST_RESTAURANTS,
    "ranked_food_sales": R.RANKED_FOOD_SALES,
    "ranked_customer_visits": R.RANKED_CUSTOMER_VISITS,
    "sorted_dimensions": R.SORTED_DIMENSIONS,
    "kpi_panel": R.KPI_PANEL_ALL_RESTAURANTS,
    "kpi_panel_all_selections": R.KPI_PANEL_ALL_SELECTIONS,
    "restaurant_series": R.RESTAURANT_SERIES_ALL,
    "restaurant_scorecard": R.RESTAURANT_SCORECARD,
    "batch_load_report": R.BATCH_LOAD_REPORT,
    "data_quality_report": R.DATA_QUALITY_REPORT,
    "parse_sale_messages": R.PARSE_SALE_MESSAGES,
    "quarantine_bad_messages": R.QUARANTINE_BAD_MESSAGES,
    "dedupe_sale_messages": R.DEDUPE_SALE_MESSAGES,
    "message_sales": R.MESSAGE_SALES,
    "late_messages": R.LATE_MESSAGES,
    "windowed_restaurant_sales": R.WINDOWED_RESTAURANT_SALES,
    "message_restaurant_summary": R.MESSAGE_RESTAURANT_SUMMARY,
    "refresh_warehouse": R.REFRESH_WAREHOUSE,
    "sales_by_channel": R.SALES_BY_CHANNEL,
    "name_variants": R.NAME_VARIANTS,
    "order_payload_lines": R.ORDER_PAYLOAD_LINES,
    "order_payload_totals": R.ORDER_PAYLOAD_TOTALS,
}
ODD = ["parse_landing_lines", "load_manifest", "duplicate_deliveries", "dim_source", "customer_visits",
       "ranked_customer_visits", "kpi_panel_all_selections", "parse_sale_messages", "dedupe_sale_messages",
       "late_messages", "infer_column_types", "header_variants", "order_payload_lines", "order_payload_totals"]


@pytest.fixture(scope="module")
def small(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return root, duck_connection(root)


@pytest.fixture(scope="module")
def odd(data_dir):
    root = os.path.join(data_dir, "odd")
    return root, duck_connection(root)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, small, name):
    root, con = small
    assert diff(getattr(jobs, name)(spark, root), con, PAIRS[name]) is None


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    root, con = odd
    assert diff(getattr(jobs, name)(spark, root), con, PAIRS[name]) is None


def test_drills_match_fact_per_batch(spark, small):
    root, con = small
    for drill in (jobs.restart_after_stop, jobs.retry_failed_batch):
        assert diff(drill(spark, root), con, R.FACT_ROWS_PER_BATCH) is None


def test_payloads_on_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    totals = jobs.order_payload_totals(spark, root)
    assert totals.count() == totals.select("payload_id").distinct().count()
    lines = jobs.order_payload_lines(spark, root)
    valid = totals.where("valid")
    per_payload = lines.groupBy("payload_id").count()
    joined = valid.join(per_payload, "payload_id", "left").where("coalesce(count, 0) != orders")
    assert joined.count() == 0
