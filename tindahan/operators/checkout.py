"""Checkout: validating carts, deciding competing carts without overselling,
and turning applied carts into orders and sales-log rows.

Deciding carts in request order is a serial problem: a rejected cart takes
no stock, so a plain running sum per product is wrong, and a fold per
product is wrong too, because a cart that fails on one product frees its
other lines. The allocation runs in rounds instead. In each round, for every
line of an undecided cart, ``lo`` is the units taken by earlier accepted
carts of the same product and ``hi`` adds the units of earlier undecided
carts. A cart whose every line has ``hi + qty <= available`` is accepted; a
cart with a line where ``lo + qty > available`` is rejected; the rest wait.
The earliest undecided cart always has ``lo = hi``, so every round decides
at least one cart. Each round's state is written as a table under the
session's checkpoint folder, which cuts the lineage and survives executor
loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tindahan import schemas
from tindahan.functions.dates import format_local
from tindahan.functions.ordering import preceding_sums
from tindahan.operators.stock import available_stock
from tindahan.session import RoundStore


#: A request's demand for one resource.
LINE = ("request_id", "seq", "product_id", "quantity", "available")


def _money_max() -> Column:
    return F.lit(schemas.MONEY_MAX).cast(schemas.MONEY)


def checkout_requests(shop_requests: DataFrame) -> DataFrame:
    """Checkout requests, one row per request id (retried copies dropped)."""
    return shop_requests.filter(F.col("action") == "checkout").dropDuplicates(["request_id"]).select(
        "request_id", "seq", "ts", "actor_id", "items"
    )


def stock_snapshot(products: DataFrame, orders: DataFrame) -> DataFrame:
    """``(product_id, available, taken, title, category, price)`` for catalog products.

    ``taken`` counts units sold since the snapshot, 0 here: carts are checked on their
    own against ``available`` and compete for what is left of it.
    """
    return available_stock(products, orders).select(
        F.col("id").alias("product_id"), F.col("available_stock").alias("available"), F.lit(0).cast("bigint").alias("taken"),
        "title", "category", "price",
    )


def request_lines(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row per cart line with the product's snapshot and the line's own error."""
    lines = requests.select(
        "request_id", "seq", F.posexplode("items").alias("pos", "it")
    ).select("request_id", "seq", "pos", F.col("it.id").alias("product_id"), F.col("it.quantity").alias("quantity"))
    joined = lines.join(snapshot, "product_id", "left")
    upto = Window.partitionBy("request_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.coalesce(F.col("price") * F.col("quantity"), F.lit(0))).over(upto)
    error = (
        F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "invalid_quantity")
        .when(F.col("product_id").isNull() | F.col("available").isNull(), "unknown_product")
        .when(F.col("quantity") > F.col("available"), "insufficient_stock")
        .when(running > _money_max(), "total_overflow")
    )
    return joined.withColumn("line_error", error)


def own_errors(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """``(request_id, seq, ts, reason)``: each cart's first error on its own, or null."""
    first = lines.groupBy("request_id").agg(
        F.min(F.when(F.col("line_error").isNotNull(), F.struct("pos", "line_error"))).alias("first_bad")
    )
    ids = F.transform("items", lambda x: x["id"])
    repeated = F.size(F.array_distinct(ids)) < F.size(ids)
    base = requests.select("request_id", "seq", "ts", F.coalesce(F.size("items"), F.lit(0)).alias("n_items"), repeated.alias("repeated"))
    joined = base.join(first, "request_id", "left")
    reason = (
        F.when(F.col("n_items") <= 0, "empty_cart")
        .when(F.col("first_bad").isNotNull(), F.col("first_bad.line_error"))
        .when(F.col("repeated"), "duplicate_product")
    )
    return joined.select("request_id", "seq", "ts", reason.alias("reason"))


def checkout_validate(shop_requests: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Each cart checked alone against the stock snapshot: status 'ok' or 'rejected'."""
    reqs = checkout_requests(shop_requests)
    lines = request_lines(reqs, stock_snapshot(products, orders))
    errs = own_errors(reqs, lines)
    return errs.select(
        "request_id", F.when(F.col("reason").isNull(), "ok").otherwise("rejected").alias("status"), "reason"
    )


def _allocation_round(lines: DataFrame) -> DataFrame:
    """One round over the lines of undecided carts and of those that the last round accepted.

    Returns the undecided carts' lines with their new ``status``; units of the
    accepted carts are added to ``taken`` of the lines after them, and so need
    not be looked at again.
    """
    waiting = F.col("status") == "undecided"
    split = lines.withColumns({"new_q": F.when(waiting, 0).otherwise(F.col("quantity")), "und_q": F.when(waiting, F.col("quantity")).otherwise(0)})
    sums = preceding_sums(split, "product_id", ["seq", "request_id"], {"new_q": "new_before", "und_q": "und_before"})
    undecided = sums.filter(waiting).withColumn("taken", F.col("taken") + F.col("new_before"))
    verdict = undecided.groupBy("request_id").agg(
        F.bool_and(F.col("taken") + F.col("und_before") + F.col("quantity") <= F.col("available")).alias("fits"),
        F.bool_or(F.col("taken") + F.col("quantity") > F.col("available")).alias("short"),
    )
    status = F.when(F.col("short"), "rejected").when(F.col("fits"), "accepted").otherwise("undecided")
    return undecided.join(verdict, "request_id").select(*LINE, "taken", status.alias("status"))


def allocate_lines(candidate_lines: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Serial-equivalent accept/reject of requests competing for limited units.

    ``candidate_lines``: ``(request_id, seq, product_id, quantity, available)``,
    one row per request and resource; equal ``seq`` go by ``request_id``.
    Returns the lines with their final ``status`` ('accepted' or 'rejected').
    A round reads and writes only what is not decided yet; only whether
    anything is left reaches the driver.
    """
    keep = RoundStore(candidate_lines.sparkSession, "allocation").keep
    lines = keep(candidate_lines.select(*LINE), "lines")
    state = lines.withColumns({"taken": F.lit(0).cast("bigint"), "status": F.lit("undecided")})
    decided = []
    while not state.filter(F.col("status") == "undecided").isEmpty():
        if max_rounds is not None and len(decided) >= max_rounds:
            raise RuntimeError(f"allocation undecided after {max_rounds} rounds; split the batch by seq")
        after = keep(_allocation_round(state), "round")
        decided.append(after.filter(F.col("status") != "undecided").select("request_id", "status"))
        state = after.filter(F.col("status") != "rejected")
    if not decided:
        return lines.withColumn("status", F.lit("accepted"))
    return lines.join(reduce(DataFrame.unionAll, decided).distinct(), "request_id").select(*LINE, "status")


def allocate(candidate_lines: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(request_id, accepted)`` per request; see ``allocate_lines``."""
    state = allocate_lines(candidate_lines, max_rounds)
    return state.groupBy("request_id").agg(F.bool_and(F.col("status") == "accepted").alias("accepted"))


def taken_before(lines: DataFrame) -> DataFrame:
    """Final lines with ``taken`` = units held by earlier accepted requests of the same resource."""
    acc = lines.withColumn("acc_q", F.when(F.col("status") == "accepted", F.col("quantity")).otherwise(0))
    return preceding_sums(acc, "product_id", ["seq", "request_id"], {"acc_q": "taken"}).drop("acc_q")


def checkout_decisions(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``(request_id, seq, ts, status, reason)`` for deduplicated checkout requests."""
    lines = request_lines(requests, snapshot)
    errs = own_errors(requests, lines)
    ok = errs.filter(F.col("reason").isNull()).select("request_id")
    candidates = lines.join(ok, "request_id", "left_semi").select(
        "request_id", "seq", "product_id", "quantity", (F.col("available") - F.col("taken")).alias("available")
    )
    verdict = allocate(candidates)
    out = errs.join(verdict, "request_id", "left")
    applied = F.col("reason").isNull() & F.coalesce(F.col("accepted"), F.lit(False))
    return out.select(
        "request_id", "seq", "ts",
        F.when(applied, "applied").otherwise("rejected").alias("status"),
        F.when(applied, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("reason"), F.lit("insufficient_stock"))).alias("reason"),
    )


def shortages(requests: DataFrame, decisions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What short stock cost the shop, per product that a refused cart asked too much of.

    A line of a cart refused for ``insufficient_stock`` is short when it asks
    for more than the carts applied before it had left. ``units_missing`` is
    what lacked, ``carts_value`` what those carts as a whole would have brought;
    a cart short of several products counts in full for each.
    """
    refused = F.col("reason").eqNullSafe("insufficient_stock")
    counted = decisions.filter((F.col("status") == "applied") | refused).select("request_id", refused.alias("refused"))
    items = requests.select("request_id", "seq", F.posexplode("items").alias("pos", "item"))
    lines = items.select("request_id", "seq", "pos", F.col("item.id").alias("product_id"), F.col("item.quantity").alias("quantity"))
    known = lines.filter(F.col("quantity") > 0).join(counted, "request_id").join(snapshot, "product_id").select(
        "request_id", "seq", "pos", "product_id", "quantity", "refused", "price",
        (F.col("available") - F.col("taken")).alias("at_start"), F.when(F.col("refused"), 0).otherwise(F.col("quantity")).alias("sold"),
    )
    sums = preceding_sums(known, "product_id", ["seq", "request_id", "pos"], {"sold": "sold_before"}).filter("refused")
    left = F.col("at_start") - F.col("sold_before")
    short = sums.filter(F.col("quantity") > left).groupBy("product_id", "request_id").agg(
        F.sum("quantity").alias("asked"), F.sum(F.col("quantity") - left).alias("missing")
    )
    worth = known.filter("refused").groupBy("request_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("worth"))
    return short.join(worth, "request_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("refused_carts"), F.sum("asked").cast("bigint").alias("units_asked"),
        F.sum("missing").cast("bigint").alias("units_missing"), F.sum("worth").cast(T.DecimalType(38, 2)).alias("carts_value"),
    )


def checkout_allocate(shop_requests: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Competing carts decided as if applied one at a time in ``seq`` order."""
    decisions = checkout_decisions(checkout_requests(shop_requests), stock_snapshot(products, orders))
    return decisions.select("request_id", "seq", "status", "reason")


def order_id_for(request_id: Column, ts: Column) -> Column:
    """``ORD-<yyMMddHHmmss of ts in UTC>-<upper-case MD5 of the request id>``."""
    return F.concat(
        F.lit("ORD-"), format_local(ts, "yyMMddHHmmss", "UTC"), F.lit("-"), F.upper(F.md5(F.encode(request_id, "UTF-8")))
    )


def orders_build(applied: DataFrame, products: DataFrame) -> DataFrame:
    """Orders for applied carts (``request_id, ts, items``), priced from the catalog."""
    lines = applied.select("request_id", "ts", F.posexplode("items").alias("pos", "it"))
    cat = products.select(F.col("id").alias("cat_id"), "title", "category", "price")
    priced = lines.join(cat, F.col("it.id") == F.col("cat_id"), "inner")
    grouped = priced.groupBy("request_id", "ts").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("pos"), F.col("it.id").alias("id"), "title", "category", "price",
                    F.col("it.quantity").alias("quantity"),
                )
            )
        ).alias("lines")
    )
    items = F.transform(
        "lines",
        lambda x: F.struct(
            x["id"].alias("id"), x["title"].alias("title"), x["category"].alias("category"),
            x["price"].alias("price"), x["quantity"].alias("quantity"), F.lit(False).alias("refunded"),
        ),
    )
    total = F.aggregate(
        "lines", F.lit(0).cast(T.DecimalType(38, 2)), lambda acc, x: (acc + x["price"] * x["quantity"]).cast(T.DecimalType(38, 2))
    )
    return grouped.select(
        "request_id",
        order_id_for(F.col("request_id"), F.col("ts")).alias("order_id"),
        F.col("ts").alias("order_date"),
        items.cast(T.ArrayType(schemas.ITEM)).alias("items"),
        total.cast(schemas.MONEY).alias("total"),
    )


def sales_log_build(built_orders: DataFrame) -> DataFrame:
    """One log row per item of the built orders."""
    items = built_orders.select("order_id", "order_date", F.explode("items").alias("it"))
    return items.select(
        F.concat(F.col("order_id"), F.lit("-"), F.col("it.id").cast("string")).alias("sale_id"),
        F.col("order_id").alias("transaction_id"),
        F.col("it.id").alias("product_id"),
        F.col("it.title").alias("product_name"),
        F.col("it.category").alias("category"),
        F.col("it.quantity").alias("quantity"),
        F.col("it.price").alias("price"),
        (F.col("it.price") * F.col("it.quantity")).cast(schemas.MONEY).alias("total_revenue"),
        F.col("order_date").alias("sold_at"),
        F.lit(False).alias("refunded"),
        F.lit(None).cast("timestamp").alias("refunded_at"),
    )


def applied_requests(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    return requests.join(decisions.filter(F.col("status") == "applied").select("request_id"), "request_id", "left_semi")
