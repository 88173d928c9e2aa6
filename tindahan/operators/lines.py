"""Order items: flattening and the choice of which items count as sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_MODES = ("all", "first")


def _live(item: Column) -> Column:
    """An item is live unless its refunded flag is true; null counts as false."""
    return ~F.coalesce(item["refunded"], F.lit(False))


def order_lines(orders: DataFrame) -> DataFrame:
    """One typed row per order item with its 0-based position.

    Orders with null or empty items give no rows; a repeated product gives
    one row per element. ``refunded`` is read with null as false.
    """
    exploded = orders.select("order_id", "order_date", F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "order_id",
        "order_date",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.id").alias("product_id"),
        F.col("item.title").alias("title"),
        F.col("item.category").alias("category"),
        F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
        F.coalesce(F.col("item.refunded"), F.lit(False)).alias("refunded"),
    )


def item_counts(items: Column) -> Column:
    """The items as ``array<struct<id, quantity, refunded>>``.

    Built from the field arrays ``items.id`` etc., so the Parquet scan reads
    only those three nested fields and skips titles and categories.
    """
    return F.arrays_zip(
        items["id"].alias("id"), items["quantity"].alias("quantity"), items["refunded"].alias("refunded")
    )


def counted_items(items: Column, match: str = "all") -> Column:
    """The live elements of an items array that count as sold.

    ``match='all'`` keeps every live element. ``match='first'`` keeps, per
    product, only the live element with the lowest position: the live
    elements are tagged with their position, sorted by (id, position) and
    kept where the id differs from the previous one. The work stays inside
    the row, so no shuffle by order is needed.
    """
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}, got {match!r}")
    items = item_counts(items)
    if match == "all":
        return F.transform(
            F.filter(items, _live),
            lambda x: F.struct(x["id"].alias("id"), F.coalesce(x["quantity"], F.lit(0)).alias("quantity")),
        )
    tagged = F.filter(
        F.transform(
            items,
            lambda x, i: F.struct(
                x["id"].alias("id"),
                i.alias("pos"),
                F.coalesce(x["quantity"], F.lit(0)).alias("quantity"),
                _live(x).alias("live"),
            ),
        ),
        lambda x: x["live"],
    )
    # The sorted array is an element of its own, so that it is sorted once and not for every item.
    firsts = F.get(
        F.transform(
            F.array(F.array_sort(tagged)),
            lambda ordered: F.filter(ordered, lambda x, i: (i == 0) | ~x["id"].eqNullSafe(F.element_at(ordered, i)["id"])),
        ),
        F.lit(0),
    )
    return F.transform(firsts, lambda x: F.struct(x["id"].alias("id"), x["quantity"].alias("quantity")))


def sold_units(orders: DataFrame, match: str = "all", in_range: Column | None = None) -> DataFrame:
    """Exploded counted items: ``(product_id, quantity, in_range)`` per element.

    ``in_range`` is an order-level predicate (on ``order_date``) carried along
    so that one pass can sum both in-range and all-time units.
    """
    flag = in_range if in_range is not None else F.lit(True)
    base = orders.select(counted_items(F.col("items"), match).alias("counted"), flag.alias("in_range"))
    return base.select(F.explode("counted").alias("c"), "in_range").select(
        F.col("c.id").alias("product_id"), F.col("c.quantity").alias("quantity"), "in_range"
    )
