"""Findings for the shop keeper: products bought together, revenue gaps, times without stock, changed prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tindahan import schemas
from tindahan.functions.dates import local_time
from tindahan.functions.ordering import preceding_sums, serial_number
from tindahan.operators.checkout import applied_requests, checkout_decisions, stock_snapshot
from tindahan.operators.lines import counted_items
from tindahan.operators.reports import dedupe_log, product_breakdown



def bought_together(products: DataFrame, orders: DataFrame, partners: int = 5) -> DataFrame:
    """For each catalog product, the products that most orders hold together with it.

    An order holds the products of its live items. Each pair of an order is
    counted once, in one direction, with partial counts before the shuffle;
    the counts are mirrored afterwards. Ties go to the smaller partner id.
    """
    held = F.array_sort(F.array_distinct(F.transform(counted_items(F.col("items")), lambda x: x["id"])))
    ids = orders.select(held.alias("ids"))
    pairs = ids.select("ids", F.explode("ids").alias("a")).select(
        "a", F.explode(F.filter("ids", lambda b: b > F.col("a"))).alias("b")
    )
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders"))
    for side in ("a", "b"):
        shared = shared.join(products.select(F.col("id").alias(side)), side, "left_semi").select("a", "b", "shared_orders")
    a, b = F.col("a"), F.col("b")
    sides = [F.struct(x.alias("product_id"), y.alias("partner_id")) for x, y in ((a, b), (b, a))]
    both = shared.select(F.inline(F.array(*sides)), "shared_orders")
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "partner_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners)
    return ranked.select("product_id", "rank", "partner_id", "shared_orders")


def revenue_gap(products: DataFrame, orders: DataFrame, log: DataFrame) -> DataFrame:
    """Per product, what customers paid less the revenue at today's catalog price.

    Products that left the catalog have no revenue at a catalog price.
    """
    sales = dedupe_log(log.where(~F.col("refunded")), "product_id", "total_revenue")
    paid = sales.groupBy("product_id").agg(F.sum("total_revenue").alias("paid"))
    priced = product_breakdown(products, orders).select("id", "total_revenue")
    zero = F.lit(0).cast(schemas.WIDE_MONEY)
    joined = priced.join(paid, F.col("id") == F.col("product_id"), "full").select(
        F.coalesce("id", "product_id").alias("product_id"),
        F.col("id").isNotNull().alias("in_catalog"),
        F.coalesce(F.col("paid").cast(schemas.WIDE_MONEY), zero).alias("revenue_paid"),
        F.coalesce("total_revenue", zero).alias("revenue_dashboard"),
    )
    return joined.withColumn("gap", (F.col("revenue_paid") - F.col("revenue_dashboard")).cast(schemas.WIDE_MONEY))


def sold_out_periods(products: DataFrame, log: DataFrame) -> DataFrame:
    """Each longest period in which a catalog product had no unit available.

    A sale holds its units from its time until its refund. The changes of a
    product are summed by microsecond and then in parts of a day, so a best
    seller's history is spread over many tasks; only the moments at which it
    runs out or comes back meet in one window. A null start means that the
    product never had stock, a null end that it is still sold out.
    """
    sales = dedupe_log(log, "product_id", "quantity", "sold_at", "refunded", "refunded_at")
    holding = sales.where(~F.col("refunded") | (F.col("refunded_at") > F.col("sold_at")))
    taken = F.struct(F.col("sold_at").alias("at"), F.col("quantity").cast("bigint").alias("units"))
    returned = F.struct(F.col("refunded_at").alias("at"), (-F.col("quantity")).cast("bigint").alias("units"))
    moves = holding.select("product_id", F.inline(F.when(F.col("refunded"), F.array(taken, returned)).otherwise(F.array(taken))))
    changes = moves.groupBy("product_id", "at").agg(F.sum("units").alias("units")).where("units <> 0")
    timed = preceding_sums(changes.withColumn("micros", F.unix_micros("at")), "product_id", "micros", {"units": "held"})
    stock = products.select(F.col("id").alias("product_id"), F.col("stock").cast("bigint").alias("stock"))
    levels = timed.join(stock, "product_id").select(
        "product_id", "at", (F.col("stock") <= F.col("held")).alias("was_out"),
        (F.col("stock") <= F.col("held") + F.col("units")).alias("is_out"),
    )
    turns = levels.where("was_out <> is_out").select("product_id", "at", "is_out").union(
        stock.where("stock <= 0").select("product_id", F.lit(None).cast("timestamp"), F.lit(True))
    )
    in_time = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("at"))
    periods = turns.withColumn("sold_out_to", F.lead("at").over(in_time)).where("is_out")
    return periods.select(
        "product_id", F.row_number().over(in_time).alias("period"), F.col("at").alias("sold_out_from"), "sold_out_to"
    )


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per checkout request, as first delivered, with ``seq`` made unique and gapless in (seq, request id) order."""
    first = deliveries.groupBy("request_id").agg(F.min_by(F.struct("seq", "ts", "items"), "delivery").alias("first"))
    return serial_number(first.select("request_id", "first.*"), ["seq", "request_id"], "n").withColumn("seq", F.col("n")).drop("n")


def checkout_price_audit(deliveries: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of applied checkouts whose customer saw another price than the catalog price that was charged."""
    requests = first_deliveries(deliveries)
    applied = applied_requests(requests, checkout_decisions(requests, stock_snapshot(products, orders)))
    seen = applied.select("request_id", F.explode("items").alias("it")).select(
        "request_id", F.col("it.id").alias("product_id"), F.col("it.quantity").alias("quantity"), F.col("it.price").alias("price_seen")
    )
    charged = products.select(F.col("id").alias("product_id"), F.col("price").alias("price_charged"))
    overcharge = (F.col("price_charged") - F.col("price_seen")) * F.col("quantity")
    return seen.join(charged, "product_id").where("price_seen <> price_charged").select(
        "request_id", "product_id", "quantity", "price_seen", "price_charged", overcharge.cast(schemas.WIDE_MONEY).alias("overcharge")
    )


def cash_book(log: DataFrame, tz: str = "Asia/Manila") -> DataFrame:
    """Money taken on the local day of sale and returned on that of refund, with the running balance.

    Every calendar day from the first movement to the last has a row. A refund
    without a time of its own is dated like its sale. The log is summed by day
    before days are put in order, so the balance runs over one row per day.
    """
    sales = dedupe_log(log, "total_revenue", "sold_at", "refunded", "refunded_at")
    sold, refunded = F.col("sold_at"), F.coalesce("refunded_at", "sold_at")
    none = F.lit(0).cast(schemas.MONEY)
    taken = F.struct(F.to_date(local_time(sold, tz)).alias("day"), F.col("total_revenue").alias("taken"), none.alias("returned"))
    returned = F.struct(F.to_date(local_time(refunded, tz)).alias("day"), none.alias("taken"), F.col("total_revenue").alias("returned"))
    moves = sales.select(F.inline(F.when(F.col("refunded"), F.array(taken, returned)).otherwise(F.array(taken))))
    by_day = moves.groupBy("day").agg(*[F.sum(c).cast(schemas.WIDE_MONEY).alias(c) for c in ("taken", "returned")])
    days = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    filled = days.join(by_day, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0).cast(schemas.WIDE_MONEY)).alias(c) for c in ("taken", "returned")]
    )
    net = (F.col("taken") - F.col("returned")).cast(schemas.WIDE_MONEY)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("net", net).withColumn("balance", F.sum("net").over(so_far).cast(schemas.WIDE_MONEY))
