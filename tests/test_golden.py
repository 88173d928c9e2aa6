"""Known answers on the hand-sized golden shop and its edge cases."""

import datetime as dt
from decimal import Decimal as D

import pytest

import golden
from tindahan import schemas
from tindahan.operators import accounts, carts, catalog, checkout, refunds, reports, stock

UTC = dt.timezone.utc
TS = dt.datetime(2024, 4, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def gshop(spark):
    return golden.shop(spark)


def test_breakdown_and_low_stock(spark, gshop):
    products, orders, _ = gshop
    rows = {r.id: (r.total_sold, r.stock_available, r.total_revenue) for r in reports.product_breakdown(products, orders).collect()}
    assert rows == {1: (3, 7, D("750.00")), 2: (1, 2, D("400.00")), 3: (3, 0, D("106.50")), 4: (0, 5, D("0.00"))}
    low = {r.id: r.is_low for r in stock.low_stock(products, orders).collect()}
    assert low == {1: False, 2: True, 3: True, 4: False}


@pytest.mark.parametrize(
    "category,start,end,want",
    [
        ("all", None, None, (D("1256.50"), 7, D("1650.00"), 14, 4)),
        ("all", "2024-03-01", "2024-03-02", (D("1006.50"), 6, D("1650.00"), 14, 4)),
        ("Sewn", None, None, (D("856.50"), 6, D("850.00"), 7, 2)),
        ("Sewn", "2024-03-03", None, (D("250.00"), 1, D("0.00"), 7, 2)),
        ("all", "2024-03-05", None, (D("0.00"), 0, D("0.00"), 14, 4)),
    ],
)
def test_dashboard_summary(spark, gshop, category, start, end, want):
    row = reports.dashboard_summary(*gshop, category, start, end).collect()
    assert len(row) == 1
    assert tuple(row[0]) == want


def test_summary_of_empty_tables_is_zeros(spark):
    empty = [spark.createDataFrame([], s) for s in (schemas.PRODUCTS, schemas.ORDERS, schemas.SALES_LOG)]
    assert tuple(reports.dashboard_summary(*empty).collect()[0]) == (D("0.00"), 0, D("0.00"), 0, 0)


def test_first_match_counts_one_element_per_order(spark):
    extra = [("E", golden.T_C, [(4, 1, D("60.00"), False, False), (4, 2, D("60.00"), False, False)])]
    products, orders, _ = golden.shop(spark, extra)
    every = {r.product_id: r.units for r in stock.units_sold(orders).collect()}
    first = {r.product_id: r.units for r in stock.units_sold_first_match(orders).collect()}
    assert every[4] == 3 and first[4] == 1


def test_log_views_for_a_deleted_product(spark, gshop):
    products, orders, log = gshop
    enriched = {r.sale_id: r for r in reports.sales_log_enriched(log, products).collect()}
    assert (enriched["C-9"].display_name, enriched["C-9"].display_category) == ("Deleted Product", "N/A")
    exported = {r.sale_id: r for r in reports.sales_export_rows(log).collect()}
    assert (exported["C-9"].product_purchased, exported["C-9"].category) == ("", None)
    assert exported["D-2"].status == "Refunded" and exported["A-1"].status == "Active"


def test_only_d_is_fully_cancelled(spark):
    extra = [("F", golden.T_C, [])]
    _, orders, _ = golden.shop(spark, extra)
    status = {r.order_id: r.fully_cancelled for r in reports.order_cancel_status(orders).collect()}
    assert status == {"A": False, "B": False, "C": False, "D": True, "F": False}


def test_first_row_marks_follow_the_filter(spark, gshop):
    _, orders, log = gshop
    rows = reports.transaction_first_row(log, orders).collect()
    firsts = sorted(r.sale_id for r in rows if r.is_first)
    assert firsts == ["A-1", "B-1", "C-1", "D-2"]
    crochet = reports.transaction_first_row(log, orders, "crochet").collect()
    assert sorted(r.sale_id for r in crochet if r.is_first) == ["A-2", "D-2"]
    assert {r.transaction_id: r.fully_cancelled for r in rows}["D"] is True


def _events(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", i, TS, None, cart, action, pid, q) for i, (cart, action, pid, q) in enumerate(rows, 1)],
        schemas.CART_EVENTS,
    )


def test_cart_events_fold(spark, gshop):
    products, orders, _ = gshop
    lines = spark.createDataFrame([], schemas.CART_LINES)
    events = _events(spark, [("k", "add", 2, 2), ("k", "adjust", 2, 1), ("k", "adjust", 2, -2), ("k", "adjust", 2, 1)])
    outcomes, result = carts.replay_cart_events(lines, events, products, orders)
    got = [(r.status, r.reason) for r in sorted(outcomes.collect(), key=lambda r: r.request_id)]
    assert got == [("applied", None), ("rejected", "insufficient_stock"), ("applied", None), ("noop", None)]
    assert result.count() == 0


def test_cart_events_rules(spark, gshop):
    products, orders, _ = gshop
    lines = spark.createDataFrame([("k", 0, 1, "Tote Bag", "Sewn", D("250.00"), None, 2)], schemas.CART_LINES)
    events = _events(spark, [
        ("k", "ADD", 1, 1), ("k", "add", 1, None), ("k", "add", 1, 0), ("k", "add", 9, 1),
        ("k", "add", 1, 5), ("k", "add", 1, 6), ("k", "add", 4, 1),
    ])
    outcomes, result = carts.replay_cart_events(lines, events, products, orders)
    got = [(r.status, r.reason) for r in sorted(outcomes.collect(), key=lambda r: int(r.request_id[1:]))]
    assert got == [
        ("rejected", "invalid_action"), ("rejected", "invalid_quantity"), ("rejected", "invalid_quantity"),
        ("noop", None), ("applied", None), ("rejected", "insufficient_stock"), ("applied", None),
    ]
    final = {(r.product_id, r.pos): r.quantity for r in result.collect()}
    assert final == {(1, 0): 7, (4, 1): 1}


def test_cart_reconcile_and_totals(spark, gshop):
    products, orders, _ = gshop
    lines = spark.createDataFrame(
        [("k", 0, 1, "Tote Bag", "Sewn", D("200.00"), None, 9), ("k", 1, 3, "Scrunchie", "Sewn", D("35.50"), None, 1),
         ("k", 2, 9, "Pouch", "Sewn", D("100.00"), None, 1)],
        schemas.CART_LINES,
    )
    fixed = carts.cart_reconcile(lines, products, orders).collect()
    assert [(r.product_id, r.quantity, r.price, r.cart_changed) for r in fixed] == [(1, 7, D("250.00"), True)]
    totals = carts.cart_totals(spark.createDataFrame([tuple(r)[:8] for r in fixed], schemas.CART_LINES)).collect()
    assert (totals[0].total_items, totals[0].grand_total) == (7, D("1750.00"))


def _checkouts(spark, carts_):
    return spark.createDataFrame(
        [(f"r{i}", i, TS, None, "checkout", items, None, None) for i, items in enumerate(carts_, 1)], schemas.SHOP_REQUESTS
    )


def test_checkout_own_errors(spark, gshop):
    products, orders, _ = gshop
    reqs = _checkouts(spark, [[], [(1, 0)], [(9, 1)], [(2, 3), (1, 0)], [(1, 1), (1, 1)], [(1, None)], None])
    got = {r.request_id: r.reason for r in checkout.checkout_validate(reqs, products, orders).collect()}
    assert got == {
        "r1": "empty_cart", "r2": "invalid_quantity", "r3": "unknown_product", "r4": "insufficient_stock",
        "r5": "duplicate_product", "r6": "invalid_quantity", "r7": "empty_cart",
    }


def test_checkout_total_overflow(spark):
    big = spark.createDataFrame([(5, "Quilt", "Sewn", D("99999999.99"), 10, None, golden.ADDED)], schemas.PRODUCTS)
    orders = spark.createDataFrame([], schemas.ORDERS)
    got = checkout.checkout_validate(_checkouts(spark, [[(5, 1)], [(5, 2)]]), big, orders).collect()
    assert sorted((r.request_id, r.reason) for r in got) == [("r1", None), ("r2", "total_overflow")]


@pytest.mark.parametrize(
    "carts_,want",
    [
        ([[(4, 4)], [(4, 3)], [(4, 1)]], ["applied", "rejected", "applied"]),
        ([[(4, 5), (2, 3)], [(4, 5)]], ["rejected", "applied"]),
        ([[(4, 3), (2, 1)], [(2, 2)], [(4, 2), (2, 1)], [(4, 2)]], ["applied", "rejected", "applied", "rejected"]),
        ([[(4, 3), (2, 1)], [(2, 2)], [(4, 3)], [(4, 2), (2, 1)]], ["applied", "rejected", "rejected", "applied"]),
    ],
)
def test_allocation_in_request_order(spark, gshop, carts_, want):
    products, orders, _ = gshop
    got = {r.request_id: r.status for r in checkout.checkout_allocate(_checkouts(spark, carts_), products, orders).collect()}
    assert [got[f"r{i}"] for i in range(1, len(carts_) + 1)] == want


def test_orders_build_prices_from_catalog(spark, gshop):
    products, _, _ = gshop
    reqs = _checkouts(spark, [[(3, 1), (1, 2)]])
    built = checkout.orders_build(reqs, products).collect()[0]
    assert [(i.id, i.price, i.quantity, i.refunded) for i in built.items] == [(3, D("35.50"), 1, False), (1, D("250.00"), 2, False)]
    assert built.total == D("535.50")
    assert built.order_id.startswith("ORD-240401000000-") and len(built.order_id) == len("ORD-240401000000-") + 32
    log = checkout.sales_log_build(spark.createDataFrame([built[1:]], "order_id string, order_date timestamp, items array<struct<id:bigint,title:string,category:string,price:decimal(10,2),quantity:int,refunded:boolean>>, total decimal(10,2)")).collect()
    assert sorted((r.sale_id.split("-")[-1], r.total_revenue) for r in log) == [("1", D("500.00")), ("3", D("35.50"))]


def _refund_reqs(spark, rows):
    return spark.createDataFrame(
        [(f"q{i}", i, TS + dt.timedelta(minutes=i), actor, action, tid, pid) for i, (actor, action, tid, pid) in enumerate(rows, 1)],
        "request_id string, seq bigint, ts timestamp, actor_id string, action string, transaction_id string, product_id bigint",
    )


def test_refunds_and_cancels(spark, gshop):
    products, orders, log = gshop
    admins = spark.createDataFrame([("boss", "super_admin", TS)], schemas.ADMINS)
    reqs = _refund_reqs(spark, [
        ("boss", "refund", "A", 1), ("boss", "refund", "A", 1), ("boss", "refund", "A", 4), ("boss", "refund", "Z", 1),
        (None, "refund", "A", 2), ("boss", "cancel", "B", None), ("boss", "cancel", "D", None),
    ])
    decisions = refunds.decide(reqs, orders, admins)
    got = {r.request_id: (r.status, r.reason) for r in decisions.collect()}
    assert got == {
        "q1": ("applied", None), "q2": ("noop", None), "q3": ("noop", None), "q4": ("rejected", "order_not_found"),
        "q5": ("rejected", "not_authorized"), "q6": ("applied", None), "q7": ("rejected", "already_cancelled"),
    }
    new_orders = refunds.apply_upserts(orders, refunds.changed_orders(orders, decisions), "order_id")
    new_log = refunds.apply_upserts(log, refunds.changed_log_rows(log, decisions), "sale_id")
    left = {r.id: r.available_stock for r in stock.stock_levels(products, new_orders).collect()}
    assert left[1] == 9 and left[3] == 2
    a_total = [r.total for r in new_orders.collect() if r.order_id == "A"][0]
    assert a_total == D("800.00")
    by_sale = {r.sale_id: r for r in new_log.collect()}
    assert by_sale["B-1"].refunded_at == golden.REFUNDED_AT.replace(tzinfo=None)
    assert by_sale["B-3"].refunded and by_sale["A-1"].refunded


def test_product_form_cleaning(spark):
    subs = spark.createDataFrame(
        [(f"s{i}", i, TS, "boss", "Bag", "Sewn", price, stock_, None, None, None, None)
         for i, (price, stock_) in enumerate([("0", "1"), ("abc", "1"), ("100000000", "1"), ("0.50", "-3"), ("12abc", "3.7"),
                                              (" 1e3", "1e2"), ("1,200.00", None), ("₱300", "5"), ("0.005", "99999999999")], 1)],
        schemas.PRODUCT_SUBMISSIONS,
    )
    got = {r.request_id: (r.status, r.price, r.stock) for r in catalog.product_feed_clean(subs).collect()}
    assert got == {
        "s1": ("rejected", None, None), "s2": ("rejected", None, None), "s3": ("rejected", None, None),
        "s4": ("clean", D("0.50"), 0), "s5": ("clean", D("12.00"), 3), "s6": ("clean", D("1000.00"), 1),
        "s7": ("clean", D("1.00"), 0), "s8": ("rejected", None, None), "s9": ("clean", D("0.01"), 0),
    }


def test_photo_resize_plan(spark):
    subs = spark.createDataFrame(
        [(f"s{i}", i, TS, "boss", "Bag", "Sewn", "1", "1", None, w, h, b)
         for i, (w, h, b) in enumerate([(1800, 1200, 5), (600, 1800, 5), (900, 900, 5), (100, 100, 10_485_761), (100, 100, 10_485_760)], 1)],
        schemas.PRODUCT_SUBMISSIONS,
    )
    got = {r.request_id: (r.rejected, r.target_width, r.target_height) for r in catalog.image_resize_plan(subs).collect()}
    assert got == {"s1": (False, 900, 600), "s2": (False, 300, 900), "s3": (False, 900, 900), "s4": (True, None, None),
                   "s5": (False, 100, 100)}


def test_append_continues_after_high_water_mark(spark, gshop):
    products, _, _ = gshop
    subs = spark.createDataFrame(
        [("s2", 20, TS, "boss", "B", "Sewn", "5", "1", None, None, None, None),
         ("s1", 10, TS, "boss", "A", "Crochet", "7", "2", None, None, None, None),
         ("s3", 30, TS, "boss", "", "Sewn", "5", "1", None, None, None, None)],
        schemas.PRODUCT_SUBMISSIONS,
    )
    new_catalog, mark = catalog.product_append(products, catalog.product_feed_clean(subs), last_id=9)
    assert mark == 11
    assert sorted((r.id, r.title) for r in new_catalog.filter("id > 4").collect()) == [(10, "A"), (11, "B")]


def _account_reqs(spark, rows):
    return spark.createDataFrame(
        [(f"a{i}", i, TS, actor, action, uid, email, name, contact, banned)
         for i, (actor, action, uid, email, name, contact, banned) in enumerate(rows, 1)],
        schemas.ACCOUNT_REQUESTS,
    )


def test_signup_rules(spark):
    users = spark.createDataFrame([("u1", "old@example.com", None, TS, None)], schemas.USERS)
    buyers = spark.createDataFrame([("u1", "Taken", "09170000000", "old@example.com", TS)], schemas.BUYERS)
    reqs = _account_reqs(spark, [
        (None, "signup", None, "a@example.com", "ab", "09171234567", None),
        (None, "signup", None, "b@example.com", "bobby", "12-34-56", None),
        (None, "signup", None, "c@example.com", "carla", "123-4567", None),
        (None, "signup", None, "d@example.com", " taken ", "09171234567", None),
        (None, "signup", None, "OLD@example.com", "newname", "09171234567", None),
        (None, "signup", None, "e@example.com", "Carla", "09171234567", None),
        (None, "signup", None, "C@example.com", "zed", "09171234567", None),
        (None, "signup", None, "", "zed2", "09171234567", None),
    ])
    got = {r.request_id: r.reason for r in accounts.signup_validate(reqs, buyers, users).collect()}
    assert got == {"a1": "short_username", "a2": "invalid_contact", "a3": None, "a4": "username_taken",
                   "a5": "email_taken", "a6": "username_taken", "a7": "email_taken", "a8": "missing_field"}


def test_buyer_profiles_from_metadata(spark):
    users = spark.createDataFrame(
        [("k1", "kim@example.com", None, TS, None), ("k2", "Kim@example.org", None, TS + dt.timedelta(seconds=1), None),
         ("m1", "max@example.com", None, TS, {"username": "Maxi", "contact_number": "0917"})],
        schemas.USERS,
    )
    buyers = spark.createDataFrame([], schemas.BUYERS)
    got = {r.id: (r.status, r.username) for r in accounts.buyer_profiles_derive(users, buyers).collect()}
    assert got == {"k1": ("applied", "kim"), "k2": ("rejected", "Kim"), "m1": ("applied", "Maxi")}


def test_main_admin_cannot_be_demoted_banned_or_deleted(spark):
    users = spark.createDataFrame([("boss", "b@x.com", None, TS, None), ("co", "c@x.com", None, TS, None)], schemas.USERS)
    admins = spark.createDataFrame([("boss", "super_admin", TS), ("co", "admin", TS)], schemas.ADMINS)
    buyers = spark.createDataFrame([("co", "co", None, "c@x.com", TS)], schemas.BUYERS)
    reqs = _account_reqs(spark, [
        ("boss", "demote", "boss", None, None, None, None), ("boss", "set_banned", "boss", None, None, None, True),
        ("boss", "delete", "boss", None, None, None, None), ("co", "set_banned", "boss", None, None, None, True),
        ("boss", "demote", "co", None, None, None, None), ("boss", "demote", "co", None, None, None, None),
        ("boss", "set_banned", "co", None, None, None, True), ("boss", "delete", "co", None, None, None, None),
        ("boss", "delete", "co", None, None, None, None), ("boss", "promote", None, "C@X.COM", None, None, None),
        ("boss", "promote", None, "nobody@x.com", None, None, None),
    ])
    demote, remaining = accounts.admins_demote(reqs, admins)
    assert {r.request_id: r.status for r in demote.collect()} == {"a1": "noop", "a5": "applied", "a6": "noop"}
    assert [r.id for r in remaining.collect()] == ["boss"]
    banned, new_users = accounts.users_set_banned(reqs, admins, users)
    assert {r.request_id: (r.status, r.reason) for r in banned.collect()} == {
        "a2": ("rejected", "self"), "a4": ("rejected", "not_authorized"), "a7": ("applied", None)
    }
    assert {r.id: r.banned_until is not None for r in new_users.collect()} == {"boss": False, "co": True}
    deleted, u, a, b = accounts.users_delete_cascade(reqs, admins, users, buyers)
    assert {r.request_id: (r.status, r.reason) for r in deleted.collect()} == {
        "a3": ("rejected", "self"), "a8": ("applied", None), "a9": ("noop", None)
    }
    assert [r.id for r in u.collect()] == ["boss"] and b.count() == 0
    promoted, _ = accounts.admins_promote(reqs, admins, users)
    assert {r.request_id: (r.status, r.reason) for r in promoted.collect()} == {
        "a10": ("rejected", "already_admin"), "a11": ("rejected", "user_not_found")
    }
