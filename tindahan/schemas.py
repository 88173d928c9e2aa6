"""Declared schemas of the shop tables, request logs and the change feed.

Money is ``decimal(10,2)`` as in the shop database; timestamps are instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(38, 2)

# Largest amount a numeric(10,2) column can hold.
MONEY_MAX = "99999999.99"

# The two categories the catalog allows, spelled exactly as stored.
CATEGORIES = ("Sewn", "Crochet")

# Admin roles the admins table allows.
ROLES = ("admin", "super_admin")

ITEM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("refunded", T.BooleanType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("stock", T.IntegerType()),
        T.StructField("image", T.StringType()),
        T.StructField("date_added", T.TimestampType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("total", MONEY),
    ]
)

SALES_LOG = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("total_revenue", MONEY),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("refunded", T.BooleanType()),
        T.StructField("refunded_at", T.TimestampType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("banned_until", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("raw_user_meta_data", T.MapType(T.StringType(), T.StringType())),
    ]
)

ADMINS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BUYERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("contact_number", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CART_LINES = T.StructType(
    [
        T.StructField("cart_id", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("image", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

_REQUEST_HEAD = [
    T.StructField("request_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("actor_id", T.StringType()),
]

CART_EVENTS = T.StructType(
    _REQUEST_HEAD
    + [
        T.StructField("cart_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

CHECKOUT_ITEM = T.StructType([T.StructField("id", T.LongType()), T.StructField("quantity", T.IntegerType())])

SHOP_REQUESTS = T.StructType(
    _REQUEST_HEAD
    + [
        T.StructField("action", T.StringType()),
        T.StructField("items", T.ArrayType(CHECKOUT_ITEM)),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
    ]
)

PRODUCT_SUBMISSIONS = T.StructType(
    _REQUEST_HEAD
    + [
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("stock", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("image_width", T.IntegerType()),
        T.StructField("image_height", T.IntegerType()),
        T.StructField("image_bytes", T.LongType()),
    ]
)

ACCOUNT_REQUESTS = T.StructType(
    _REQUEST_HEAD
    + [
        T.StructField("action", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("contact_number", T.StringType()),
        T.StructField("banned", T.BooleanType()),
    ]
)

CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
    ]
)

CHECKOUT_DELIVERIES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [T.StructField("id", T.LongType()), T.StructField("quantity", T.IntegerType()), T.StructField("price", MONEY)]
                )
            ),
        ),
    ]
)

OUTCOMES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

VIOLATIONS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("rule", T.StringType()),
    ]
)

# Stored table name -> declared schema.
TABLES = {
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "sales_log": SALES_LOG,
    "shop_users": USERS,
    "admins": ADMINS,
    "buyers": BUYERS,
    "cart_lines": CART_LINES,
    "cart_events": CART_EVENTS,
    "shop_requests": SHOP_REQUESTS,
    "product_submissions": PRODUCT_SUBMISSIONS,
    "account_requests": ACCOUNT_REQUESTS,
    "change_feed": CHANGES,
    "checkout_deliveries": CHECKOUT_DELIVERIES,
}
