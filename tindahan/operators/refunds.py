"""Refunds and cancellations, applied to order items and the sales log together.

Applying requests one at a time in ``seq`` order has a closed form, so no
serial loop is needed. Whether a request is authorized and whether its order
exists never change during the batch. After that, each (order, product) key
that still has live elements goes to the earliest valid request covering it:
a refund of that product or a cancel of that order. A refund is applied when
it wins its key, else it is a no-op; a cancel is applied when it wins at
least one key, else it is rejected as already cancelled. An applied cancel
refunds every live element of its order, so at most one cancel per order
applies. Both copies of each sale are then rewritten from the same decision
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan import schemas

ACTIONS = ("refund", "cancel")


def refund_requests(shop_requests: DataFrame, actions=ACTIONS) -> DataFrame:
    """Refund and cancel requests of the given actions, one row per request id."""
    return (
        shop_requests.filter(F.col("action").isin(*actions))
        .dropDuplicates(["request_id"])
        .select("request_id", "seq", "ts", "actor_id", "action", "transaction_id", "product_id")
    )


def requested(table: DataFrame, requests: DataFrame, order_col: str) -> DataFrame:
    """The rows of ``table`` whose order a request names, so that no later step shuffles the others."""
    asked = requests.select(F.col("transaction_id").alias(order_col)).distinct()
    return table.join(asked, order_col, "left_semi").select(*table.columns)


def _screen(requests: DataFrame, orders: DataFrame, admins: DataFrame) -> DataFrame:
    """Attach the state-independent rejection, if any, to every request."""
    staff = admins.select(F.col("id").alias("admin_id")).distinct()
    shape = orders.select(
        F.col("order_id").alias("o_id"),
        F.col("items").isNotNull().alias("has_items"),
        (F.coalesce(F.size("items"), F.lit(0)) == 0).alias("is_empty"),
    )
    joined = requests.join(staff, requests["actor_id"] == staff["admin_id"], "left").join(
        shape, requests["transaction_id"] == shape["o_id"], "left"
    )
    reason = (
        F.when(F.col("admin_id").isNull(), "not_authorized")
        .when(F.col("o_id").isNull() | ~F.col("has_items"), "order_not_found")
        .when((F.col("action") == "refund") & F.col("is_empty"), "empty_order")
    )
    return joined.select("request_id", "seq", "ts", "action", "transaction_id", "product_id", reason.alias("screen"))


def decide(requests: DataFrame, orders: DataFrame, admins: DataFrame) -> DataFrame:
    """``(request_id, seq, ts, action, transaction_id, product_id, status, reason)``."""
    screened = _screen(requests, orders, admins)
    valid = screened.filter(F.col("screen").isNull())
    touched = orders.join(
        valid.select(F.col("transaction_id").alias("order_id")).distinct(), "order_id", "left_semi"
    )
    live_keys = (
        touched.select("order_id", F.explode("items").alias("it"))
        .filter(~F.coalesce(F.col("it.refunded"), F.lit(False)))
        .select("order_id", F.col("it.id").alias("pid"))
        .distinct()
    )
    refunds = valid.filter(F.col("action") == "refund")
    cancels = valid.filter(F.col("action") == "cancel")
    by_refund = refunds.join(
        live_keys,
        (refunds["transaction_id"] == live_keys["order_id"]) & (refunds["product_id"] == live_keys["pid"]),
        "inner",
    ).select("order_id", "pid", "seq", "request_id")
    by_cancel = cancels.join(live_keys, cancels["transaction_id"] == live_keys["order_id"], "inner").select(
        "order_id", "pid", "seq", "request_id"
    )
    winners = (
        by_refund.unionByName(by_cancel)
        .groupBy("order_id", "pid")
        .agg(F.min(F.struct("seq", "request_id")).alias("w"))
        .select(F.col("w.request_id").alias("request_id"))
        .distinct()
        .withColumn("won", F.lit(True))
    )
    out = screened.join(winners, "request_id", "left")
    won = F.coalesce(F.col("won"), F.lit(False))
    status = (
        F.when(F.col("screen").isNotNull(), "rejected")
        .when(won, "applied")
        .when(F.col("action") == "refund", "noop")
        .otherwise("rejected")
    )
    reason = F.when(F.col("screen").isNotNull(), F.col("screen")).when(
        ~won & (F.col("action") == "cancel"), "already_cancelled"
    )
    return out.select(
        "request_id", "seq", "ts", "action", "transaction_id", "product_id", status.alias("status"), reason.alias("reason")
    )


def changed_orders(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """The orders whose items change, with live covered elements refunded.

    A live element is refunded when its order has an applied cancel or its
    product has an applied refund in that order.
    """
    applied = decisions.filter(F.col("status") == "applied")
    per_order = applied.groupBy(F.col("transaction_id").alias("order_id")).agg(
        F.bool_or(F.col("action") == "cancel").alias("cancelled"),
        F.collect_set(F.when(F.col("action") == "refund", F.col("product_id"))).alias("refunded_ids"),
    )
    joined = orders.join(per_order, "order_id", "inner")
    items = F.transform(
        "items",
        lambda x: x.withField(
            "refunded",
            F.when(
                ~F.coalesce(x["refunded"], F.lit(False))
                & (F.col("cancelled") | F.coalesce(F.array_contains("refunded_ids", x["id"]), F.lit(False))),
                F.lit(True),
            ).otherwise(x["refunded"]),
        ),
    )
    return joined.select("order_id", "order_date", items.alias("items"), "total")


def changed_log_rows(log: DataFrame, decisions: DataFrame) -> DataFrame:
    """Log rows flipped to refunded, dated by the earliest applied request covering them."""
    applied = decisions.filter(F.col("status") == "applied")
    by_product = applied.filter(F.col("action") == "refund").select(
        F.col("transaction_id").alias("t_id"), F.col("product_id").alias("p_id"), F.struct("seq", "ts").alias("r")
    )
    by_order = applied.filter(F.col("action") == "cancel").select(
        F.col("transaction_id").alias("c_id"), F.struct("seq", "ts").alias("c")
    )
    live = log.filter(~F.col("refunded")).dropDuplicates(["sale_id"])
    joined = live.join(
        by_product, (live["transaction_id"] == by_product["t_id"]) & (live["product_id"] == by_product["p_id"]), "left"
    ).join(by_order, live["transaction_id"] == by_order["c_id"], "left")
    first = F.least(F.col("r"), F.col("c"))
    hit = joined.filter(first.isNotNull())
    return hit.select(
        *[c for c in schemas.SALES_LOG.names if c not in ("refunded", "refunded_at")],
        F.lit(True).alias("refunded"),
        first["ts"].alias("refunded_at"),
    ).select(*schemas.SALES_LOG.names)


def apply_upserts(base: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``base`` with the rows of ``changed`` replacing those with the same key."""
    return base.join(changed.select(key), key, "left_anti").unionByName(changed.select(*base.columns))
