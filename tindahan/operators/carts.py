"""Open carts: totals, reconciliation with the catalog, and event replay.

Carts reserve nothing, so an event's outcome depends only on the line of its
own (cart, product) and on that product's available stock. Event replay is
therefore a fold per (cart, product) key in ``seq`` order. The events are
hash-partitioned by key and sorted within partitions, and one pass of
``mapInPandas`` walks each partition as a stream of Arrow batches, carrying
one key's state at a time, so no key's events are ever gathered into one
in-memory group.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tindahan import schemas
from tindahan.operators.stock import stock_levels

ACTIONS = ("add", "adjust")

# The event fold runs in Python workers; ship this module's code with the
# task instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cart_totals(cart_lines: DataFrame) -> DataFrame:
    """Item count and amount due per cart, lines taken as stored."""
    return cart_lines.groupBy("cart_id").agg(
        F.sum("quantity").cast("bigint").alias("total_items"),
        F.sum(F.col("quantity") * F.col("price")).cast(schemas.WIDE_MONEY).alias("grand_total"),
    )


def catalog_availability(products: DataFrame, orders: DataFrame) -> DataFrame:
    """``(product_id, available, title, category, price, image)`` for catalog products."""
    levels = stock_levels(products, orders)
    details = products.select("id", "title", "category", "price", "image")
    return details.join(levels, "id", "inner").select(
        F.col("id").alias("product_id"), F.col("available_stock").alias("available"), "title", "category", "price",
        "image",
    )


def cart_reconcile(cart_lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Carts brought in line with the catalog, with a per-cart changed flag."""
    lines = cart_lines.dropDuplicates(["cart_id", "pos"])
    cat = catalog_availability(products, orders).select(
        "product_id", "available", F.col("title").alias("c_title"), F.col("category").alias("c_category"),
        F.col("price").alias("c_price"), F.col("image").alias("c_image"),
    )
    joined = lines.join(cat, "product_id", "left")
    in_catalog = F.col("available").isNotNull()
    new_qty = F.least(F.col("quantity"), F.coalesce(F.col("available"), F.lit(0)))
    dropped = ~in_catalog | (new_qty <= 0)
    differs = (
        ~F.col("quantity").eqNullSafe(new_qty)
        | ~F.col("title").eqNullSafe(F.col("c_title"))
        | ~F.col("category").eqNullSafe(F.col("c_category"))
        | ~F.col("price").eqNullSafe(F.col("c_price"))
        | ~F.col("image").eqNullSafe(F.col("c_image"))
    )
    changed = F.max((dropped | differs).cast("int")).over(Window.partitionBy("cart_id")) > 0
    flagged = joined.withColumn("cart_changed", changed).withColumn("_dropped", dropped)
    return flagged.filter(~F.col("_dropped")).select(
        "cart_id", "pos", "product_id",
        F.col("c_title").alias("title"), F.col("c_category").alias("category"), F.col("c_price").alias("price"),
        F.col("c_image").alias("image"), new_qty.cast("int").alias("quantity"), "cart_changed",
    )


_FOLD_OUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("cart_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("created_seq", T.LongType()),
    ]
)


def _num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
        return None
    return int(v)


def _fold_cart_events(batches):
    """Walk events sorted by (cart_id, product_id, seq), one key's state at a time."""
    key = None
    exists, qty, created = False, 0, None
    out = []

    def close():
        if key is not None and exists:
            out.append(("line", None, key[0], key[1], None, None, qty, created))

    for pdf in batches:
        for r in pdf.itertuples(index=False):
            k = (r.cart_id, _num(r.product_id))
            if k != key:
                close()
                key = k
                init = _num(r.init_qty)
                exists, qty, created = init is not None, init or 0, None
            q, avail = _num(r.quantity), _num(r.available) or 0
            status, reason = "applied", None
            if r.action not in ACTIONS:
                status, reason = "rejected", "invalid_action"
            elif q is None:
                status, reason = "rejected", "invalid_quantity"
            elif r.action == "add":
                if q < 1:
                    status, reason = "rejected", "invalid_quantity"
                elif not bool(r.in_catalog):
                    status = "noop"
                elif qty + q > avail:
                    status, reason = "rejected", "insufficient_stock"
                else:
                    if not exists:
                        created = _num(r.seq)
                    exists, qty = True, qty + q
            else:
                if not exists:
                    status = "noop"
                elif qty + q > avail:
                    status, reason = "rejected", "insufficient_stock"
                elif qty + q <= 0:
                    exists, qty, created = False, 0, None
                else:
                    qty = qty + q
            out.append(("event", r.request_id, r.cart_id, k[1], status, reason, None, None))
        if out:
            yield pd.DataFrame(out, columns=_FOLD_OUT.names)
            out = []
    close()
    if out:
        yield pd.DataFrame(out, columns=_FOLD_OUT.names)


def _staged_events(cart_lines: DataFrame, events: DataFrame, cat: DataFrame) -> DataFrame:
    once = events.dropDuplicates(["request_id"]).select("request_id", "seq", "cart_id", "action", "product_id", "quantity")
    start = (
        cart_lines.dropDuplicates(["cart_id", "pos"])
        .groupBy("cart_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("init_qty"))
    )
    return (
        once.join(cat.select("product_id", "available"), "product_id", "left")
        .withColumn("in_catalog", F.col("available").isNotNull())
        .join(start, ["cart_id", "product_id"], "left")
    )


def fold_cart_events(cart_lines: DataFrame, events: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Event outcomes (``kind='event'``) and final touched lines (``kind='line'``)."""
    staged = _staged_events(cart_lines, events, catalog_availability(products, orders))
    return (
        staged.repartition("cart_id", "product_id")
        .sortWithinPartitions("cart_id", "product_id", "seq")
        .mapInPandas(_fold_cart_events, _FOLD_OUT)
    )


def fold_results(
    folded: DataFrame, cart_lines: DataFrame, events: DataFrame, products: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, resulting cart lines)`` from a (materialized) fold."""
    lines = cart_lines.dropDuplicates(["cart_id", "pos"])
    cat = products.select(F.col("id").alias("product_id"), "title", "category", "price", "image")
    outcomes = folded.filter(F.col("kind") == "event").select("request_id", "cart_id", "status", "reason")
    final = folded.filter(F.col("kind") == "line").select("cart_id", "product_id", "quantity", "created_seq")
    touched = events.select("cart_id", "product_id").distinct()
    untouched = lines.join(touched, ["cart_id", "product_id"], "left_anti")
    kept = final.filter(F.col("created_seq").isNull()).join(
        lines.drop("quantity"), ["cart_id", "product_id"], "inner"
    ).select(*[c for c in schemas.CART_LINES.names if c != "quantity"], F.col("quantity").cast("int").alias("quantity"))
    last_pos = lines.groupBy("cart_id").agg(F.max("pos").alias("_max_pos"))
    created = (
        final.filter(F.col("created_seq").isNotNull())
        .join(cat, "product_id", "inner")
        .join(last_pos, "cart_id", "left")
        .withColumn(
            "pos",
            (F.coalesce(F.col("_max_pos"), F.lit(-1))
             + F.row_number().over(Window.partitionBy("cart_id").orderBy("created_seq"))).cast("int"),
        )
        .select("cart_id", "pos", "product_id", "title", "category", "price", "image",
                F.col("quantity").cast("int").alias("quantity"))
    )
    result = untouched.select(*schemas.CART_LINES.names).unionByName(kept).unionByName(created)
    return outcomes, result


def replay_cart_events(
    cart_lines: DataFrame, events: DataFrame, products: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replay add/adjust events; returns ``(outcomes, resulting cart lines)``."""
    folded = fold_cart_events(cart_lines, events, products, orders)
    return fold_results(folded, cart_lines, events, products, orders)


def cart_apply_events(cart_lines: DataFrame, events: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome of every cart event: ``(request_id, cart_id, status, reason)``."""
    return replay_cart_events(cart_lines, events, products, orders)[0]
