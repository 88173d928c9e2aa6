"""Reporting jobs against hand-written DuckDB SQL over the same tables."""

import pytest

from compare import assert_same, duck, sql_text
from tindahan.plans import accounts as A
from tindahan.plans import reporting as R
from tindahan.plans import upkeep as U

CASES = [
    ("product_breakdown", R.product_breakdown_job, {}, False),
    ("units_sold", R.units_sold_job, {}, False),
    ("units_sold_first_match", R.units_sold_first_match_job, {}, False),
    ("available_stock", R.available_stock_job, {}, False),
    ("low_stock", R.low_stock_job, {}, False),
    ("oversold_products", R.oversold_products_job, {}, False),
    ("refunded_total", R.refunded_total_job, {}, False),
    ("dashboard_summary", R.dashboard_summary_job, {}, False),
    ("order_cancel_status", R.order_cancel_status_job, {}, False),
    ("order_lines", R.order_lines_job, {}, False),
    ("filter_category", R.filter_category_job, {"category": " SEWN"}, False),
    ("filter_date_range", R.filter_date_range_job, {"start": "2025-03-01", "end": "2025-03-31", "tz": "Asia/Manila"}, False),
    ("sales_export_rows", R.sales_export_rows_job, {}, True),
    ("sales_log_enriched", R.sales_log_enriched_job, {}, False),
    ("transaction_first_row", R.transaction_first_row_job, {}, False),
    ("scan_products", R.scan_products_job, {}, True),
    ("scan_sales_log", R.scan_sales_log_job, {}, False),
    ("cart_totals", U.cart_totals_job, {}, False),
    ("check_foreign_keys", U.check_foreign_keys_job, {}, False),
    ("check_unique_keys", U.check_unique_keys_job, {}, False),
    ("check_row_constraints", U.check_row_constraints_job, {}, False),
    ("monthly_dashboard_summary", R.monthly_dashboard_summary_job, {}, False),
    ("authorize_requests", A.authorize_requests_job, {}, False),
    ("username_taken", A.username_taken_job, {}, False),
    ("image_resize_plan", U.image_resize_plan_job, {}, False),
    ("user_directory", A.user_directory_job, {"as_of": "2026-07-01 00:00:00"}, True),
    ("visible_profiles", A.visible_profiles_job, {}, False),
    ("admin_roster", A.admin_roster_job, {}, False),
    ("refund_rate_by_product", R.refund_rate_by_product_job, {}, False),
    ("category_summary", R.category_summary_job, {}, False),
    ("storefront_availability", R.storefront_availability_job, {}, False),
    ("bought_together", R.bought_together_job, {}, False),
    ("revenue_gap", R.revenue_gap_job, {}, False),
    ("sold_out_periods", R.sold_out_periods_job, {}, False),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,params,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, params, ordered):
    assert_same(job(spark, sf001, **params), con, sql_text("tindahan.operators", name), ordered=ordered)
