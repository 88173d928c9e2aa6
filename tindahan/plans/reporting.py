"""Reporting and stock jobs over a folder of shop tables.

Each function takes ``(spark, tables_dir)`` plus the report filter and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tindahan.operators import filters, insights, lines, reports, stock
from tindahan.sources.tables import read_table, scan_orders, scan_products, scan_sales_log


def _shop(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "sales_log"),
    )


def product_breakdown_job(spark, tables_dir, category="all", start=None, end=None, tz="UTC", match="all") -> DataFrame:
    products, orders, _ = _shop(spark, tables_dir)
    return reports.product_breakdown(products, orders, category, start, end, tz, match)


def dashboard_summary_job(spark, tables_dir, category="all", start=None, end=None, tz="UTC") -> DataFrame:
    return reports.dashboard_summary(*_shop(spark, tables_dir), category, start, end, tz)


def refunded_total_job(spark, tables_dir, category="all", start=None, end=None, tz="UTC") -> DataFrame:
    return reports.refunded_total(read_table(spark, tables_dir, "sales_log"), category, start, end, tz)


def monthly_dashboard_summary_job(spark, tables_dir, category="all", tz="UTC") -> DataFrame:
    return reports.monthly_dashboard_summary(*_shop(spark, tables_dir), category, tz)


def category_summary_job(spark, tables_dir, start=None, end=None, tz="UTC") -> DataFrame:
    return reports.category_summary(*_shop(spark, tables_dir), start, end, tz)


def sales_log_enriched_job(spark, tables_dir, category="all", start=None, end=None, tz="UTC") -> DataFrame:
    products, _, log = _shop(spark, tables_dir)
    return reports.sales_log_enriched(log, products, category, start, end, tz)


def transaction_first_row_job(spark, tables_dir, category="all", start=None, end=None, tz="UTC") -> DataFrame:
    _, orders, log = _shop(spark, tables_dir)
    return reports.transaction_first_row(log, orders, category, start, end, tz)


def sales_export_rows_job(spark, tables_dir, category="all", start=None, end=None, tz="UTC") -> DataFrame:
    return reports.sales_export_rows(read_table(spark, tables_dir, "sales_log"), category, start, end, tz)


def order_cancel_status_job(spark, tables_dir) -> DataFrame:
    return reports.order_cancel_status(read_table(spark, tables_dir, "shop_orders"))


def order_total_quantiles_job(spark, tables_dir) -> DataFrame:
    return reports.order_total_quantiles(read_table(spark, tables_dir, "shop_orders"))


def distinct_products_sold_approx_job(spark, tables_dir) -> DataFrame:
    return reports.distinct_products_sold_approx(read_table(spark, tables_dir, "shop_orders"))


def catalog_listing_job(spark, tables_dir, tz="UTC") -> DataFrame:
    return reports.catalog_listing(read_table(spark, tables_dir, "products"), tz)


def units_sold_job(spark, tables_dir, start=None, end=None, tz="UTC") -> DataFrame:
    return stock.units_sold(read_table(spark, tables_dir, "shop_orders"), start, end, tz)


def units_sold_first_match_job(spark, tables_dir, start=None, end=None, tz="UTC") -> DataFrame:
    return stock.units_sold_first_match(read_table(spark, tables_dir, "shop_orders"), start, end, tz)


def available_stock_job(spark, tables_dir, match="all") -> DataFrame:
    products, orders, _ = _shop(spark, tables_dir)
    return stock.available_stock(products, orders, match)


def low_stock_job(spark, tables_dir, threshold=2) -> DataFrame:
    products, orders, _ = _shop(spark, tables_dir)
    return stock.low_stock(products, orders, threshold)


def oversold_products_job(spark, tables_dir) -> DataFrame:
    products, orders, _ = _shop(spark, tables_dir)
    return stock.oversold_products(products, orders)


def storefront_availability_job(spark, tables_dir, category="all") -> DataFrame:
    products, orders, _ = _shop(spark, tables_dir)
    return stock.storefront_availability(
        products, orders, read_table(spark, tables_dir, "cart_lines"), read_table(spark, tables_dir, "cart_events"),
        category,
    )


def order_lines_job(spark, tables_dir) -> DataFrame:
    return lines.order_lines(read_table(spark, tables_dir, "shop_orders"))


def filter_category_job(spark, tables_dir, category="all") -> DataFrame:
    return filters.filter_category(read_table(spark, tables_dir, "products"), category)


def filter_date_range_job(spark, tables_dir, start=None, end=None, tz="UTC") -> DataFrame:
    return filters.filter_date_range(read_table(spark, tables_dir, "sales_log"), "sold_at", start, end, tz)


def scan_products_job(spark, tables_dir) -> DataFrame:
    return scan_products(spark, tables_dir)


def scan_orders_job(spark, tables_dir) -> DataFrame:
    return scan_orders(spark, tables_dir)


def scan_sales_log_job(spark, tables_dir) -> DataFrame:
    return scan_sales_log(spark, tables_dir)


def order_log_reconcile_job(spark, tables_dir) -> DataFrame:
    _, orders, log = _shop(spark, tables_dir)
    return reports.order_log_reconcile(orders, log)


def refund_rate_by_product_job(spark, tables_dir) -> DataFrame:
    return stock.refund_rate_by_product(read_table(spark, tables_dir, "shop_orders"))


def bought_together_job(spark, tables_dir, partners=5) -> DataFrame:
    products, orders, _ = _shop(spark, tables_dir)
    return insights.bought_together(products, orders, partners)


def revenue_gap_job(spark, tables_dir) -> DataFrame:
    return insights.revenue_gap(*_shop(spark, tables_dir))


def sold_out_periods_job(spark, tables_dir) -> DataFrame:
    products, _, log = _shop(spark, tables_dir)
    return insights.sold_out_periods(products, log)


def checkout_price_audit_job(spark, tables_dir) -> DataFrame:
    products, orders, _ = _shop(spark, tables_dir)
    return insights.checkout_price_audit(read_table(spark, tables_dir, "checkout_deliveries"), products, orders)


def cash_book_job(spark, tables_dir, tz="Asia/Manila") -> DataFrame:
    return insights.cash_book(read_table(spark, tables_dir, "sales_log"), tz)
