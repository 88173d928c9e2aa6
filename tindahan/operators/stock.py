"""Units sold and available stock.

Stock in the catalog is the initial stock and is never decremented; what is
available is ``max(0, stock - all-time live units)`` per product, whatever
date filter a report uses. Units are aggregated to one row per product
before any join with the catalog (partial aggregation on the map side, one
small shuffle on product id), so a best-selling product cannot skew a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan.functions.dates import in_day_range
from tindahan.functions.text import blank_to_null, category_matches
from tindahan.operators.lines import item_counts, sold_units


def units_sold(orders: DataFrame, start=None, end=None, tz: str = "UTC", match: str = "all") -> DataFrame:
    """``(product_id, units)``: live quantities per product of orders in range.

    Products no longer in the catalog are included. The date filter applies
    to the order before its items are unnested, so it reaches the scan.
    """
    kept = orders.filter(in_day_range(F.col("order_date"), start, end, tz))
    units = sold_units(kept, match).filter(F.col("product_id").isNotNull())
    return units.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def units_sold_first_match(orders: DataFrame, start=None, end=None, tz: str = "UTC") -> DataFrame:
    """Units per product counting only the first live element per order and product."""
    return units_sold(orders, start, end, tz, match="first")


def product_units(orders: DataFrame, start=None, end=None, tz: str = "UTC", match: str = "all") -> DataFrame:
    """``(product_id, units_in_range, units_all)`` in one aggregate over the items."""
    lines = sold_units(orders, match, in_day_range(F.col("order_date"), start, end, tz))
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum(F.when(F.col("in_range"), F.col("quantity")).otherwise(0)).cast("bigint").alias("units_in_range"),
            F.sum("quantity").cast("bigint").alias("units_all"),
        )
    )


def _floored(stock, units):
    return F.greatest(F.lit(0), stock.cast("bigint") - F.coalesce(units, F.lit(0))).cast("int")


def available_stock(products: DataFrame, orders: DataFrame, match: str = "all") -> DataFrame:
    """Every catalog product with ``available_stock = max(0, stock - live units)``."""
    return stock_from(products, units_sold(orders, match=match))


def stock_from(products: DataFrame, units: DataFrame) -> DataFrame:
    """Available stock from all-time live ``units`` per ``product_id``."""
    cat = products.select("id", "title", "category", "price", "stock", "date_added")
    joined = cat.join(units, cat["id"] == units["product_id"], "left")
    return joined.select(
        "id", "title", "category", "price", "stock", "date_added",
        _floored(F.col("stock"), F.col("units")).alias("available_stock"),
    )


def stock_levels(products: DataFrame, orders: DataFrame) -> DataFrame:
    """``(id, available_stock)`` for every catalog product, all elements counting."""
    return available_stock(products, orders).select("id", "available_stock")


def low_stock(products: DataFrame, orders: DataFrame, threshold: int = 2) -> DataFrame:
    """Catalog products flagged when two (``threshold``) or fewer are available."""
    return stock_levels(products, orders).withColumn("is_low", F.col("available_stock") <= F.lit(threshold))


def oversold_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Catalog products whose all-time live units exceed their stored stock."""
    units = units_sold(orders)
    cat = products.select("id", "title", "stock")
    joined = cat.join(units, cat["id"] == units["product_id"], "inner")
    return joined.filter(F.col("units") > F.col("stock")).select(
        "id", "title", "stock", "units", (F.col("units") - F.col("stock")).cast("bigint").alias("oversold_by")
    )


def storefront_availability(
    products: DataFrame, orders: DataFrame, cart_lines: DataFrame, cart_events: DataFrame, category: str | None = "all"
) -> DataFrame:
    """Card state of each viewed product in each open cart.

    Views are the distinct ``(cart_id, product_id)`` pairs of the storefront
    events whose product is in the catalog and passes the category filter.
    """
    catalog = products.filter(category_matches(F.col("category"), category)).select("id", "category")
    stock = stock_levels(products, orders)
    views = cart_events.select("cart_id", "product_id").distinct()
    in_cart = (
        cart_lines.dropDuplicates(["cart_id", "pos"])
        .groupBy("cart_id", "product_id")
        .agg(F.sum("quantity").cast("int").alias("in_cart"))
    )
    shown = views.join(catalog, views["product_id"] == catalog["id"], "inner").join(
        stock.withColumnRenamed("id", "stock_id"), F.col("product_id") == F.col("stock_id"), "inner"
    )
    shown = shown.join(in_cart, ["cart_id", "product_id"], "left")
    available = F.col("available_stock")
    in_cart_q = F.coalesce(F.col("in_cart"), F.lit(0))
    max_add = (available - in_cart_q).cast("int")
    return shown.select(
        "cart_id",
        "product_id",
        available.alias("available"),
        in_cart_q.alias("in_cart"),
        max_add.alias("max_addable"),
        F.when(max_add > 0, "Add to Cart").when(available == 0, "Sold Out").otherwise("Max Limit").alias("state"),
        F.when(available > 0, F.concat(available.cast("string"), F.lit(" units available")))
        .otherwise("Out of Stock")
        .alias("stock_label"),
        F.coalesce(blank_to_null(F.col("category")), F.lit("General")).alias("category_label"),
    )


def refund_rate_by_product(orders: DataFrame) -> DataFrame:
    """Per product id in the order items: units sold, units refunded, and their ratio.

    Every element counts (a null quantity adds 0, a null flag is not
    refunded); deleted products are included. ``refund_rate`` is null when
    no units were sold. One aggregate with map-side partial sums.
    """
    items = orders.select(F.explode(item_counts(F.col("items"))).alias("it")).filter(F.col("it.id").isNotNull())
    q = F.coalesce(F.col("it.quantity"), F.lit(0)).cast("bigint")
    per = items.groupBy(F.col("it.id").alias("product_id")).agg(
        F.sum(q).alias("units_sold"),
        F.sum(F.when(F.coalesce(F.col("it.refunded"), F.lit(False)), q).otherwise(0)).alias("units_refunded"),
    )
    return per.select(
        "product_id", "units_sold", "units_refunded",
        F.when(F.col("units_sold") != 0, F.col("units_refunded") / F.col("units_sold")).alias("refund_rate"),
    )
