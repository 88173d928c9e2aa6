"""A hand-sized shop with known answers: four products, four orders, one
deleted product (9, Pouch). All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tindahan import schemas

UTC = dt.timezone.utc
ADDED = dt.datetime(2024, 1, 1, tzinfo=UTC)
REFUNDED_AT = dt.datetime(2024, 3, 5, tzinfo=UTC)

PRODUCTS = [
    (1, "Tote Bag", "Sewn", D("250.00"), 10, None, ADDED),
    (2, "Bunny", "Crochet", D("400.00"), 3, None, ADDED),
    (3, "Scrunchie", "Sewn", D("35.50"), 2, None, ADDED),
    (4, "Coaster", "Crochet", D("60.00"), 5, None, ADDED),
]
NAMES = {1: ("Tote Bag", "Sewn"), 2: ("Bunny", "Crochet"), 3: ("Scrunchie", "Sewn"), 9: ("Pouch", "Sewn")}

T_A = dt.datetime(2024, 3, 1, tzinfo=UTC)
T_B = dt.datetime(2024, 3, 2, 23, 59, 59, 999500, tzinfo=UTC)
T_C = dt.datetime(2024, 3, 3, tzinfo=UTC)
T_D = dt.datetime(2024, 3, 2, 12, tzinfo=UTC)

# (order, time, [(product, quantity, price paid, refunded flag in the item, refunded in the log)])
ORDER_LINES = [
    ("A", T_A, [(1, 2, D("200.00"), False, False), (2, 1, D("400.00"), False, False)]),
    ("B", T_B, [(1, 3, D("250.00"), True, True), (3, 3, D("35.50"), None, False)]),
    ("C", T_C, [(1, 1, D("250.00"), False, False), (9, 1, D("100.00"), False, False)]),
    ("D", T_D, [(2, 2, D("400.00"), True, True), (9, 1, D("100.00"), True, True)]),
]


def orders_rows(extra=()):
    rows = []
    for oid, ts, lines in list(ORDER_LINES) + list(extra):
        items = [(p, NAMES.get(p, ("X", "Sewn"))[0], NAMES.get(p, ("X", "Sewn"))[1], price, q, r) for p, q, price, r, _ in lines]
        total = sum((price * q for p, q, price, _, _ in lines), D("0.00"))
        rows.append((oid, ts, items, total))
    return rows


def log_rows():
    rows = []
    for oid, ts, lines in ORDER_LINES:
        for p, q, price, _, logged in lines:
            name, cat = NAMES[p]
            if (oid, p) == ("C", 9):
                name, cat = "", None
            rows.append((f"{oid}-{p}", oid, p, name, cat, q, price, price * q, ts, logged, REFUNDED_AT if logged else None))
    return rows


def shop(spark, extra_orders=()):
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    orders = spark.createDataFrame(orders_rows(extra_orders), schemas.ORDERS)
    log = spark.createDataFrame(log_rows(), schemas.SALES_LOG)
    return products, orders, log
