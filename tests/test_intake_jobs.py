"""Ingest, intake, audit and archive jobs against plain Python over the same tables."""

import json
import math
from collections import defaultdict

import pytest

from serial_models import load, once_by
from tindahan.plans import reporting, upkeep


def live(item):
    return not item["refunded"]


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_order_log_reconcile(spark, sf001):
    want = set()
    log = {(r["transaction_id"], r["product_id"]): r for r in once_by(load(sf001, "sales_log"), "sale_id")}
    first = {}
    for o in load(sf001, "shop_orders"):
        for item in o["items"] or []:
            key = (o["order_id"], item["id"])
            if key in first:
                want.add((*key, "repeated_item"))
            first.setdefault(key, item)
        if o["total"] != sum(i["price"] * (i["quantity"] or 0) for i in o["items"] or []):
            want.add((o["order_id"], None, "total_mismatch"))
    want |= {(*k, "missing_in_log") for k in first.keys() - log.keys()} | {(*k, "missing_in_order") for k in log.keys() - first.keys()}
    for k in first.keys() & log.keys():
        item, row = first[k], log[k]
        differs = {
            "refund_mismatch": bool(item["refunded"]) != row["refunded"], "quantity_mismatch": (item["quantity"] or 0) != row["quantity"],
            "price_mismatch": item["price"] != row["price"],
        }
        want |= {(*k, issue) for issue, there in differs.items() if there}
    assert {tuple(r) for r in reporting.order_log_reconcile_job(spark, sf001).collect()} == want


def test_order_total_quantiles(spark, sf001):
    totals = sorted(o["total"] for o in load(sf001, "shop_orders") if o["items"])
    got = {r["quantile"]: r["total"] for r in reporting.order_total_quantiles_job(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, total in got.items():
        ranks = [r for r, t in enumerate(totals, 1) if t == total]
        assert min(abs(r - q * len(totals)) for r in ranks) <= 0.01 * len(totals) + 1


def test_distinct_products_sold_approx(spark, sf001):
    sold = defaultdict(set)
    for o in load(sf001, "shop_orders"):
        for item in filter(live, o["items"] or []):
            sold[o["order_date"].date().replace(day=1)].add(item["id"])
    got = {r["month"]: r["products_sold"] for r in reporting.distinct_products_sold_approx_job(spark, sf001).collect()}
    assert got.keys() == sold.keys()
    assert all(abs(got[m] - len(ids)) <= max(2, 0.05 * len(ids)) for m, ids in sold.items())


def test_product_intake(spark, sf001):
    """The cleaned form input is tested on its own; here, who may add products, the photo size and the new ids."""
    admins = {a["id"] for a in load(sf001, "admins")}
    products = load(sf001, "products")
    clean = {r["request_id"] for r in upkeep.product_feed_clean_job(spark, sf001).where("status = 'clean'").collect()}
    accepted = [
        s["request_id"] for s in sorted(load(sf001, "product_submissions"), key=lambda s: s["seq"])
        if s["actor_id"] in admins and s["request_id"] in clean and (s["image_bytes"] or 0) <= 10_485_760
    ]
    got = {r["request_id"]: r["id"] for r in upkeep.product_intake_job(spark, sf001).collect()}
    top = max(p["id"] for p in products)
    assert got == {request: top + n for n, request in enumerate(accepted, 1)} and got
