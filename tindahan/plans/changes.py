"""Bringing the shop tables up to date from the change feed in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tindahan.operators import changes, quality, reports
from tindahan.plans.sales import commit
from tindahan.session import new_work_dir
from tindahan.sources import backup, ingest
from tindahan.sources.tables import read_table


def apply_changes(spark, tables_dir: str, out: str) -> DataFrame:
    """Apply the whole feed; writes the current tables and the quarantine.

    Returns ``(table_name, key, present, winning_seq)`` per changed key.
    """
    products, orders, log, feed = [
        read_table(spark, tables_dir, n) for n in ("products", "shop_orders", "sales_log", "change_feed")
    ]
    accepted, malformed = ingest.change_feed_ingest(feed)
    malformed.write.parquet(f"{out}/quarantine")
    changes.winners(accepted).write.parquet(f"{out}/winners")
    win = spark.read.parquet(f"{out}/winners")
    cur_products, cur_orders, cur_log = changes.current_tables(products, orders, log, win)
    cur_products.write.parquet(f"{out}/products")
    cur_orders.write.parquet(f"{out}/shop_orders")
    cur_log.write.parquet(f"{out}/sales_log")
    return win.drop("after")


def apply_changes_batch_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    return apply_changes(spark, tables_dir, out_dir or new_work_dir(spark, "apply-changes"))


def weekly_refresh_job(spark, tables_dir, start, end, tz="UTC", out_dir: str | None = None) -> DataFrame:
    """Bring the shop up to date from the change feed, audit it, back it up and publish the week's figures.

    Everything lands in one new folder: the quarantined changes, the current
    tables, the findings of both audits, the backup, the summary and the
    breakdown, which is returned. ``_COMMITTED`` is written last; a folder
    without it is not a refresh, so the current tables count together or not at all.
    """
    out = out_dir or new_work_dir(spark, "weekly-refresh")
    apply_changes(spark, tables_dir, out)
    products, orders, log = [spark.read.parquet(f"{out}/{n}") for n in ("products", "shop_orders", "sales_log")]
    admins, buyers = read_table(spark, tables_dir, "admins"), read_table(spark, tables_dir, "buyers")
    quality.check_row_constraints(products, orders, log, admins, buyers).write.parquet(f"{out}/row_findings")
    reports.order_log_reconcile(orders, log).write.parquet(f"{out}/order_log_findings")
    backup.backup_export(products, orders, log, f"{out}/backup", compression="gzip")
    reports.product_breakdown(products, orders, "all", start, end, tz).write.parquet(f"{out}/product_breakdown")
    breakdown = spark.read.parquet(f"{out}/product_breakdown")
    reports.summary_from(breakdown, reports.refunded_total(log, "all", start, end, tz)).write.parquet(f"{out}/summary")
    commit(spark, out, "weekly refresh")
    return breakdown
