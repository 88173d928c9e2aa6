"""Dashboard export: Summary, Product Stock Breakdown and Sales & Order Log.

The three sheets are written as CSV datasets with headers under a folder
named by the UTC date of the export. The breakdown is written first and the
summary is computed from what was written, so the two cannot disagree and
the breakdown is not computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan.functions.dates import as_instant, _as_date
from tindahan.operators import reports

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
SHEETS = ("summary", "product_stock_breakdown", "sales_and_order_log")


#: Options under which text comes back as it was: outer white space, quotes, backslashes and line breaks included.
CSV_OPTIONS = {
    "header": "true", "timestampFormat": CSV_TIMESTAMP, "timeZone": "UTC", "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(df: DataFrame):
    return df.write.options(**CSV_OPTIONS)


def read_sheet(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)


def export_folder(root: str, as_of) -> str:
    """``<root>/<yyyy-MM-dd of as_of in UTC>``."""
    return f"{root.rstrip('/')}/{as_instant(as_of).date().isoformat()}"


def _date_text(value) -> str:
    d = _as_date(value)
    return d.isoformat() if d is not None else "(none)"


def report_export(
    products: DataFrame, orders: DataFrame, log: DataFrame, root: str, as_of, category: str | None = "all",
    start=None, end=None, tz: str = "UTC",
) -> DataFrame:
    """Write the three sheets for one filter; returns the Summary row read back."""
    spark = products.sparkSession
    folder = export_folder(root, as_of)
    breakdown = reports.product_breakdown(products, orders, category, start, end, tz)
    csv_writer(breakdown).csv(f"{folder}/product_stock_breakdown")
    written = read_sheet(spark, f"{folder}/product_stock_breakdown", breakdown.schema)
    summary = reports.summary_from(written, reports.refunded_total(log, category, start, end, tz)).select(
        *reports.SUMMARY_COLUMNS,
        F.lit(category).alias("category_filter"),
        F.lit(_date_text(start)).alias("start_text"),
        F.lit(_date_text(end)).alias("end_text"),
        F.lit(as_instant(as_of)).alias("exported_at"),
    )
    csv_writer(summary.coalesce(1)).csv(f"{folder}/summary")
    rows = reports.sales_export_rows(log, category, start, end, tz)
    csv_writer(rows).csv(f"{folder}/sales_and_order_log")
    return read_sheet(spark, f"{folder}/summary", summary.schema)
