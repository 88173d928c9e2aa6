"""Price audit, numbering and the weekly refresh against plain models."""

import random
from serial_models import load
from tindahan.functions.ordering import serial_number
from tindahan.plans import reporting
from tindahan.sources.tables import read_table


def test_numbering_of_sparse_values(spark):
    """Time-sized serial values, far apart, with ties that the second column settles."""
    rng = random.Random(3)
    rows = [(rng.randrange(10**15, 2 * 10**15) // 10**12 * 10**12, i) for i in range(3000)]
    got = serial_number(spark.createDataFrame(rows, "seq bigint, id bigint"), ["seq", "id"]).collect()
    assert [(r["seq"], r["id"]) for r in sorted(got, key=lambda r: r["n"])] == sorted(rows)
    assert sorted(r["n"] for r in got) == list(range(1, 3001))


def test_price_audit_follows_serial_checkout(spark, sf0001):
    """Requests applied one at a time in order, then every line's seen price held against the catalog."""
    first = {}
    for r in sorted(load(sf0001, "checkout_deliveries"), key=lambda r: r["delivery"]):
        first.setdefault(r["request_id"], r)
    catalog = {p["id"]: p["price"] for p in load(sf0001, "products")}
    left = {r["id"]: r["available_stock"] for r in reporting.available_stock_job(spark, sf0001).collect()}
    want = set()
    for r in sorted(first.values(), key=lambda r: (r["seq"], r["request_id"])):
        items = r["items"] or []
        ids = [i["id"] for i in items]
        fits = all(i["id"] in left and (i["quantity"] or 0) > 0 and i["quantity"] <= left[i["id"]] for i in items)
        total = sum(catalog.get(i["id"], 0) * (i["quantity"] or 0) for i in items)
        if not items or not fits or len(set(ids)) < len(ids) or total >= 10**8:
            continue
        for i in items:
            left[i["id"]] -= i["quantity"]
            charged = catalog[i["id"]]
            if i["price"] is not None and i["price"] != charged:
                want.add((r["request_id"], i["id"], i["quantity"], i["price"], charged, (charged - i["price"]) * i["quantity"]))
    got = [tuple(r) for r in reporting.checkout_price_audit_job(spark, sf0001).collect()]
    assert want and len(got) == len(want) and set(got) == want
