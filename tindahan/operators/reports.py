"""Sales reporting: the product breakdown, the five dashboard figures, the
on-screen and exported sales log, order status and approximate statistics.

Dashboard revenue is units times the *current* catalog price, never the price
paid; the refunded figure is the amount paid on refunded log lines, filtered
by the logged category and the sale time. Stock is all-time and ignores the
date filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tindahan import schemas
from tindahan.functions.dates import format_local, in_day_range, local_month
from tindahan.functions.text import blank_to_null, category_matches, html_escape, norm_category
from tindahan.operators.lines import counted_items
from tindahan.operators.stock import product_units

SUMMARY_COLUMNS = ["total_revenue", "total_units", "total_refunded", "total_stock", "product_count"]


def _wide(col: Column) -> Column:
    return col.cast(schemas.WIDE_MONEY)


def _zero_money() -> Column:
    return F.lit(0).cast(schemas.WIDE_MONEY)


def product_breakdown(
    products: DataFrame, orders: DataFrame, category: str | None = "all", start=None, end=None, tz: str = "UTC",
    match: str = "all",
) -> DataFrame:
    """Per catalog product: units sold in range, revenue at catalog price, stock left.

    One aggregate over the order items sums both in-range and all-time live
    units per product; the catalog is then left-joined to that small result.
    """
    return breakdown_from(products, product_units(orders, start, end, tz, match), category)


def breakdown_from(products: DataFrame, units: DataFrame, category: str | None = "all") -> DataFrame:
    """The product breakdown from units per product, as ``product_units`` counts them."""
    cat = products.select("id", "title", "category", "price", "stock", "date_added").filter(
        category_matches(F.col("category"), category)
    )
    joined = cat.join(units, cat["id"] == units["product_id"], "left")
    sold = F.coalesce(F.col("units_in_range"), F.lit(0)).cast("bigint")
    left = F.greatest(F.lit(0), F.col("stock").cast("bigint") - F.coalesce(F.col("units_all"), F.lit(0))).cast("int")
    return joined.select(
        "id", "title", "category", "price",
        left.alias("stock_available"),
        sold.alias("total_sold"),
        "date_added",
        _wide(sold * F.col("price")).alias("total_revenue"),
    )


def dedupe_log(log: DataFrame, *columns: str) -> DataFrame:
    """One row per sale: repeated log rows are identical copies of one sale.

    Only ``columns`` (plus ``sale_id``) travel through the shuffle, and
    ``distinct`` over them keeps the de-duplication a hash aggregate on
    grouping keys (no per-column ``first`` buffers, no sort).
    """
    keep = ["sale_id"] + [c for c in columns if c != "sale_id"]
    return log.select(*keep).distinct()


def _log_filter(category, start, end, tz) -> Column:
    return category_matches(F.col("category"), category) & in_day_range(F.col("sold_at"), start, end, tz)


def refunded_total(log: DataFrame, category: str | None = "all", start=None, end=None, tz: str = "UTC") -> DataFrame:
    """One row: amount paid on refunded lines, by logged category and sale time."""
    kept = log.filter(F.col("refunded") & _log_filter(category, start, end, tz))
    once = dedupe_log(kept, "total_revenue")
    return once.agg(F.coalesce(_wide(F.sum("total_revenue")), _zero_money()).alias("total_refunded"))


def _summarise_breakdown(breakdown: DataFrame) -> DataFrame:
    return breakdown.agg(
        _wide(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("total_sold").cast("bigint").alias("total_units"),
        F.lit(None).cast(schemas.WIDE_MONEY).alias("total_refunded"),
        F.sum("stock_available").cast("bigint").alias("total_stock"),
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
    )


def _final_summary(parts: DataFrame) -> DataFrame:
    """Add up partial one-row summaries, zero where a figure is missing."""
    return parts.agg(
        F.coalesce(_wide(F.sum("total_revenue")), _zero_money()).alias("total_revenue"),
        F.coalesce(F.sum("total_units"), F.lit(0)).cast("bigint").alias("total_units"),
        F.coalesce(_wide(F.sum("total_refunded")), _zero_money()).alias("total_refunded"),
        F.coalesce(F.sum("total_stock"), F.lit(0)).cast("bigint").alias("total_stock"),
        F.coalesce(F.sum("product_count"), F.lit(0)).cast("bigint").alias("product_count"),
    )


def summary_from(breakdown: DataFrame, refunded: DataFrame) -> DataFrame:
    """The five figures from a breakdown and a refunded-total row."""
    refund_part = refunded.select(
        F.lit(None).cast(schemas.WIDE_MONEY).alias("total_revenue"),
        F.lit(None).cast("bigint").alias("total_units"),
        "total_refunded",
        F.lit(None).cast("bigint").alias("total_stock"),
        F.lit(None).cast("bigint").alias("product_count"),
    )
    return _final_summary(_summarise_breakdown(breakdown).unionByName(refund_part))


def dashboard_summary(
    products: DataFrame, orders: DataFrame, log: DataFrame, category: str | None = "all", start=None, end=None,
    tz: str = "UTC",
) -> DataFrame:
    """Revenue, units, refunded, stock and product count for one filter."""
    breakdown = product_breakdown(products, orders, category, start, end, tz)
    return summary_from(breakdown, refunded_total(log, category, start, end, tz))


def monthly_dashboard_summary(
    products: DataFrame, orders: DataFrame, log: DataFrame, category: str | None = "all", tz: str = "UTC"
) -> DataFrame:
    """The five figures for every calendar month in ``tz`` of the order history.

    Sales are aggregated once by (month, product) rather than re-running the
    dashboard per month. The month list is generated from the order date
    range, so months without sales appear with zero sales.
    """
    cat = products.select("id", "price", "stock", "category").filter(category_matches(F.col("category"), category))
    month = local_month(F.col("order_date"), tz)
    items = orders.select(month.alias("month"), F.explode(counted_items(F.col("items"))).alias("c"))
    by_month_product = (
        items.filter(F.col("c.id").isNotNull())
        .groupBy("month", F.col("c.id").alias("product_id"))
        .agg(F.sum("c.quantity").cast("bigint").alias("units"))
    )
    all_time = by_month_product.groupBy("product_id").agg(F.sum("units").alias("units_all"))
    stock_row = (
        cat.join(all_time, cat["id"] == all_time["product_id"], "left")
        .agg(
            F.sum(F.greatest(F.lit(0), F.col("stock").cast("bigint") - F.coalesce("units_all", F.lit(0))))
            .cast("bigint")
            .alias("total_stock"),
            F.count(F.lit(1)).cast("bigint").alias("product_count"),
            F.lit(None).cast("date").alias("first_month"),
            F.lit(None).cast("date").alias("last_month"),
        )
    )
    span_row = orders.agg(
        F.lit(None).cast("bigint").alias("total_stock"),
        F.lit(None).cast("bigint").alias("product_count"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    )
    frame = stock_row.unionByName(span_row).agg(
        F.coalesce(F.sum("total_stock"), F.lit(0)).cast("bigint").alias("total_stock"),
        F.coalesce(F.sum("product_count"), F.lit(0)).cast("bigint").alias("product_count"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    )
    months = frame.select(
        F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month"),
        "total_stock",
        "product_count",
    )
    sales = (
        by_month_product.join(cat.select("id", "price"), F.col("product_id") == F.col("id"), "inner")
        .groupBy("month")
        .agg(
            _wide(F.sum(F.col("units") * F.col("price"))).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
        )
    )
    refunds = dedupe_log(
        log.filter(F.col("refunded") & category_matches(F.col("category"), category)), "total_revenue", "sold_at"
    )
    refunded = refunds.groupBy(local_month(F.col("sold_at"), tz).alias("month")).agg(
        _wide(F.sum("total_revenue")).alias("refunded")
    )
    out = months.join(sales, "month", "left").join(refunded, "month", "left")
    return out.select(
        "month",
        F.coalesce("revenue", _zero_money()).alias("total_revenue"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("total_units"),
        F.coalesce("refunded", _zero_money()).alias("total_refunded"),
        "total_stock",
        "product_count",
    )


CATEGORY_CHOICES = ("all", "sewn", "crochet")


def category_summary(
    products: DataFrame, orders: DataFrame, log: DataFrame, start=None, end=None, tz: str = "UTC"
) -> DataFrame:
    """The five figures for each category choice: all, sewn and crochet.

    One breakdown and one pass over the log feed conditional sums per choice;
    the single wide row is then unpivoted into three rows.
    """
    breakdown = product_breakdown(products, orders, "all", start, end, tz).withColumn(
        "norm", norm_category(F.col("category"))
    )
    kept = log.filter(F.col("refunded") & in_day_range(F.col("sold_at"), start, end, tz))
    refunds = dedupe_log(kept, "total_revenue", "category").withColumn("norm", norm_category(F.col("category")))

    def pick(choice: str) -> Column:
        return F.lit(True) if choice == "all" else (F.col("norm") == F.lit(choice))

    sales_aggs, refund_aggs = [], []
    for ch in CATEGORY_CHOICES:
        sales_aggs += [
            _wide(F.sum(F.when(pick(ch), F.col("total_revenue")))).alias(f"rev_{ch}"),
            F.sum(F.when(pick(ch), F.col("total_sold"))).cast("bigint").alias(f"units_{ch}"),
            F.lit(None).cast(schemas.WIDE_MONEY).alias(f"ref_{ch}"),
            F.sum(F.when(pick(ch), F.col("stock_available"))).cast("bigint").alias(f"stock_{ch}"),
            F.count(F.when(pick(ch), F.lit(1))).cast("bigint").alias(f"count_{ch}"),
        ]
        refund_aggs += [
            F.lit(None).cast(schemas.WIDE_MONEY).alias(f"rev_{ch}"),
            F.lit(None).cast("bigint").alias(f"units_{ch}"),
            _wide(F.sum(F.when(pick(ch), F.col("total_revenue")))).alias(f"ref_{ch}"),
            F.lit(None).cast("bigint").alias(f"stock_{ch}"),
            F.lit(None).cast("bigint").alias(f"count_{ch}"),
        ]
    parts = breakdown.agg(*sales_aggs).unionByName(refunds.agg(*refund_aggs))
    totals = []
    for ch in CATEGORY_CHOICES:
        totals += [
            F.coalesce(_wide(F.sum(f"rev_{ch}")), _zero_money()).alias(f"rev_{ch}"),
            F.coalesce(F.sum(f"units_{ch}"), F.lit(0)).cast("bigint").alias(f"units_{ch}"),
            F.coalesce(_wide(F.sum(f"ref_{ch}")), _zero_money()).alias(f"ref_{ch}"),
            F.coalesce(F.sum(f"stock_{ch}"), F.lit(0)).cast("bigint").alias(f"stock_{ch}"),
            F.coalesce(F.sum(f"count_{ch}"), F.lit(0)).cast("bigint").alias(f"count_{ch}"),
        ]
    wide = parts.agg(*totals)
    rows = ", ".join(
        f"'{ch}', rev_{ch}, units_{ch}, ref_{ch}, stock_{ch}, count_{ch}" for ch in CATEGORY_CHOICES
    )
    return wide.selectExpr(
        f"stack({len(CATEGORY_CHOICES)}, {rows}) as (category_filter, total_revenue, total_units, "
        "total_refunded, total_stock, product_count)"
    )


def sales_log_enriched(
    log: DataFrame, products: DataFrame, category: str | None = "all", start=None, end=None, tz: str = "UTC"
) -> DataFrame:
    """The on-screen log: filtered on the raw category, names falling back to the catalog."""
    kept = dedupe_log(
        log.filter(_log_filter(category, start, end, tz)),
        "transaction_id", "product_id", "product_name", "category", "quantity", "price", "total_revenue",
        "sold_at", "refunded",
    )
    cat = products.select(
        F.col("id").alias("cat_id"), F.col("title").alias("cat_title"), F.col("category").alias("cat_category"),
        F.col("image").alias("cat_image"),
    )
    joined = kept.join(cat, kept["product_id"] == cat["cat_id"], "left")
    return joined.select(
        "sale_id", "transaction_id", "product_id",
        F.coalesce(blank_to_null(F.col("product_name")), F.col("cat_title"), F.lit("Deleted Product")).alias(
            "display_name"
        ),
        F.coalesce(blank_to_null(F.col("category")), F.col("cat_category"), F.lit("N/A")).alias("display_category"),
        F.col("cat_image").alias("image"),
        "quantity", "price", "total_revenue", "sold_at", "refunded",
    )


def order_cancel_status(orders: DataFrame) -> DataFrame:
    """``(order_id, fully_cancelled)``: at least one item and every item refunded."""
    flags = F.col("items")["refunded"]
    every = F.forall(flags, lambda r: F.coalesce(r, F.lit(False)))
    cancelled = (F.coalesce(F.size(flags), F.lit(0)) > 0) & F.coalesce(every, F.lit(False))
    return orders.select("order_id", cancelled.alias("fully_cancelled"))


def transaction_first_row(
    log: DataFrame, orders: DataFrame, category: str | None = "all", start=None, end=None, tz: str = "UTC"
) -> DataFrame:
    """Mark the first displayed row of each order in the filtered, newest-first log.

    The log is partitioned once by transaction: repeated rows are dropped and
    the first row is found within the same partitions, so no second shuffle
    is needed between the two steps.
    """
    kept = (
        log.filter(_log_filter(category, start, end, tz))
        .select("sale_id", "transaction_id", "sold_at")
        .repartition("transaction_id")
        .dropDuplicates(["transaction_id", "sale_id"])
    )
    order = Window.partitionBy("transaction_id").orderBy(F.col("sold_at").desc(), F.col("sale_id").asc())
    marked = kept.withColumn("is_first", F.row_number().over(order) == 1)
    status = order_cancel_status(orders)
    joined = marked.join(status, marked["transaction_id"] == status["order_id"], "left")
    return joined.select(
        "sale_id", "transaction_id", "sold_at", "is_first",
        F.coalesce(F.col("fully_cancelled"), F.lit(False)).alias("fully_cancelled"),
    )


def sales_export_rows(log: DataFrame, category: str | None = "all", start=None, end=None, tz: str = "UTC") -> DataFrame:
    """Rows of the exported sales sheet, raw logged names, newest first."""
    kept = dedupe_log(
        log.filter(_log_filter(category, start, end, tz)),
        "transaction_id", "sold_at", "product_name", "category", "quantity", "price", "total_revenue", "refunded",
    )
    return kept.select(
        "sale_id",
        F.col("transaction_id").alias("order_id"),
        "sold_at",
        F.col("product_name").alias("product_purchased"),
        "category",
        F.col("quantity").alias("qty_sold"),
        F.col("price").alias("unit_price"),
        F.col("total_revenue").alias("total_paid"),
        F.when(F.col("refunded"), "Refunded").otherwise("Active").alias("status"),
    ).orderBy(F.col("sold_at").desc(), F.col("sale_id").asc())


QUANTILES = (0.5, 0.9, 0.99)


def order_total_quantiles(orders: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order totals over orders that have items.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so the cost does not grow with the number of orders per task.
    """
    with_items = orders.filter(F.coalesce(F.size("items"), F.lit(0)) > 0)
    qs = [float(q) for q in quantiles]
    approx = with_items.agg(F.percentile_approx("total", qs, accuracy).alias("v"))
    q_arr = F.array(*[F.lit(q) for q in qs])
    rows = approx.select(
        F.inline(
            F.transform(
                "v", lambda x, i: F.struct(F.element_at(q_arr, i + 1).alias("quantile"), x.cast(schemas.MONEY).alias("total"))
            )
        )
    )
    return rows


def distinct_products_sold_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products with live sales per UTC month (HyperLogLog++)."""
    items = orders.select(local_month(F.col("order_date"), "UTC").alias("month"), F.explode(counted_items(F.col("items"))).alias("c"))
    return items.groupBy("month").agg(F.approx_count_distinct("c.id", rsd).cast("bigint").alias("products_sold"))


def catalog_listing(products: DataFrame, tz: str = "UTC") -> DataFrame:
    """Display feed of the catalog: escaped text, peso price, stock and date text."""
    return products.select(
        "id",
        html_escape(F.col("title")).alias("title_html"),
        F.coalesce(html_escape(blank_to_null(F.col("category"))), F.lit("N/A")).alias("category_html"),
        F.concat(F.lit("₱"), F.format_number(F.col("price"), 2)).alias("price_text"),
        F.concat(F.col("stock").cast("string"), F.lit(" Units")).alias("stock_text"),
        F.coalesce(format_local(F.col("date_added"), "MMM d, yyyy", tz), F.lit("N/A")).alias("date_text"),
    )


def order_log_reconcile(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Disagreements between order items and log rows: ``(transaction_id, product_id, issue)``.

    Items are reduced to the first element per (order, product) with an
    element count, then full-outer joined with the de-duplicated log on the
    same key, so both sides are partitioned once by (order, product).
    """
    elements = orders.select("order_id", F.posexplode("items").alias("pos", "it")).filter(F.col("it").isNotNull())
    firsts = elements.groupBy(F.col("order_id").alias("transaction_id"), F.col("it.id").alias("product_id")).agg(
        F.min(F.struct("pos", F.col("it.quantity").alias("q"), F.col("it.price").alias("p"), F.col("it.refunded").alias("r"))).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = log.dropDuplicates(["sale_id"]).select(
        "transaction_id", "product_id", F.col("quantity").alias("lq"), F.col("price").alias("lp"),
        F.col("refunded").alias("lr"), F.lit(True).alias("in_log"),
    )
    pairs = firsts.join(rows, ["transaction_id", "product_id"], "full_outer")
    has_el = F.col("first").isNotNull()
    has_row = F.coalesce(F.col("in_log"), F.lit(False))
    both = has_el & has_row
    issues = F.array_compact(
        F.array(
            F.when(has_el & ~has_row, F.lit("missing_in_log")),
            F.when(~has_el & has_row, F.lit("missing_in_order")),
            F.when(F.col("n") > 1, F.lit("repeated_item")),
            F.when(both & (F.coalesce(F.col("first.r"), F.lit(False)) != F.col("lr")), F.lit("refund_mismatch")),
            F.when(both & (F.coalesce(F.col("first.q"), F.lit(0)) != F.col("lq")), F.lit("quantity_mismatch")),
            F.when(both & ~F.col("first.p").eqNullSafe(F.col("lp")), F.lit("price_mismatch")),
        )
    )
    pair_issues = pairs.select("transaction_id", "product_id", F.explode(issues).alias("issue"))
    line_sum = F.aggregate(
        F.coalesce(F.col("items"), F.array().cast(T.ArrayType(schemas.ITEM))),
        F.lit(0).cast(T.DecimalType(38, 2)),
        lambda acc, x: (acc + F.coalesce(x["price"] * F.coalesce(x["quantity"], F.lit(0)), F.lit(0))).cast(T.DecimalType(38, 2)),
    )
    totals = orders.filter(~F.col("total").eqNullSafe(line_sum)).select(
        F.col("order_id").alias("transaction_id"), F.lit(None).cast("bigint").alias("product_id"), F.lit("total_mismatch").alias("issue")
    )
    return pair_issues.unionByName(totals).distinct()
