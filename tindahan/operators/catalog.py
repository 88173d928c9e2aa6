"""Catalog upkeep: cleaning submitted products, id assignment, deletion and
the photo resize plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan import schemas
from tindahan.functions.ordering import serial_number
from tindahan.functions.text import strip_ws

# The storefront's "no image" placeholder; it is stored as a null image.
PLACEHOLDER_IMAGE = "data:image/svg+xml;utf8,%3Csvg%20class%3D%22noimg%22%2F%3E"

# Largest original upload accepted: 10 MiB.
MAX_IMAGE_BYTES = 10 * 1024 * 1024

# Leading decimal number as a browser's parseFloat reads it, and leading integer as parseInt does.
_LEADING_DECIMAL = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_LEADING_INTEGER = r"^([+-]?[0-9]+)"
_LEADING_WS = r"^[\s\p{Z}\x{FEFF}]+"

INT_MAX = 2147483647


def parse_price(raw: Column) -> Column:
    """Price from form text, rounded half-up to cents; null when unreadable or out of range."""
    text = F.regexp_replace(F.coalesce(raw, F.lit("")), _LEADING_WS, "")
    number = F.regexp_extract(text, _LEADING_DECIMAL, 1)
    decimal = F.round(_try_decimal(number), 2)
    ok = (decimal > 0) & (decimal <= F.lit(schemas.MONEY_MAX).cast(schemas.MONEY))
    return F.when(ok, decimal.cast(schemas.MONEY))


def _try_decimal(text: Column) -> Column:
    return F.when(text != "", text.try_cast("decimal(38,28)"))


def parse_stock(raw: Column) -> Column:
    """Stock from form text: leading integer, else 0; negative or too large becomes 0."""
    text = F.regexp_replace(F.coalesce(raw, F.lit("")), _LEADING_WS, "")
    digits = F.regexp_extract(text, _LEADING_INTEGER, 1)
    value = F.when(digits != "", digits.try_cast("decimal(38,0)"))
    ok = value.isNotNull() & (value >= 0) & (value <= INT_MAX)
    return F.when(ok, value.cast("int")).otherwise(F.lit(0))


def product_feed_clean(submissions: DataFrame) -> DataFrame:
    """Classify each submission as clean or rejected, with the cleaned fields."""
    price = parse_price(F.col("price"))
    reason = (
        F.when(F.col("title").isNull() | (strip_ws(F.col("title")) == ""), "missing_title")
        .when(~F.coalesce(F.col("category").isin(*schemas.CATEGORIES), F.lit(False)), "unknown_category")
        .when(price.isNull(), "invalid_price")
    )
    staged = submissions.select(
        "request_id", "seq", "ts", "actor_id", "image_bytes", reason.alias("reason"),
        F.col("title").alias("_title"), F.col("category").alias("_category"), price.alias("_price"),
        parse_stock(F.col("stock")).alias("_stock"),
        F.when(F.col("image") != F.lit(PLACEHOLDER_IMAGE), F.col("image")).alias("_image"),
    )
    clean = F.col("reason").isNull()
    return staged.select(
        "request_id", "seq", "ts", "actor_id", "image_bytes",
        F.when(clean, "clean").otherwise("rejected").alias("status"),
        "reason",
        F.when(clean, F.col("_title")).alias("title"),
        F.when(clean, F.col("_category")).alias("category"),
        F.when(clean, F.col("_price")).alias("price"),
        F.when(clean, F.col("_stock")).alias("stock"),
        F.when(clean, F.col("_image")).alias("image"),
    )


CLEAN_COLUMNS = ["request_id", "status", "reason", "title", "category", "price", "stock", "image"]


def id_high_water_mark(products: DataFrame) -> int:
    """The largest product id, or 1 for an empty catalog (a single scalar)."""
    top = products.agg(F.max("id").alias("m")).first()["m"]
    return max(1, int(top)) if top is not None else 1


def assign_ids(clean: DataFrame, last_id: int) -> DataFrame:
    """Give clean rows ids ``last_id + 1, + 2, ...`` in ``seq`` order, without gaps."""
    numbered = serial_number(clean, "seq", "_n")
    return numbered.withColumn("id", (F.lit(int(last_id)) + F.col("_n")).cast("bigint")).drop("_n")


def new_products(clean: DataFrame, last_id: int) -> DataFrame:
    """Catalog rows (plus request_id) for the clean submissions."""
    with_ids = assign_ids(clean.filter(F.col("status") == "clean"), last_id)
    return with_ids.select(
        "request_id", "id", "title", "category", "price", "stock", "image", F.col("ts").alias("date_added")
    )


def product_append(products: DataFrame, clean: DataFrame, last_id: int | None = None) -> tuple[DataFrame, int]:
    """The catalog with the clean submissions appended, and the new id high-water mark."""
    base = id_high_water_mark(products) if last_id is None else int(last_id)
    added = new_products(clean, base).drop("request_id")
    count = clean.filter(F.col("status") == "clean").count()
    catalog = products.select(*[f.name for f in schemas.PRODUCTS.fields]).unionByName(added)
    return catalog, base + count


def product_delete(products: DataFrame, ids: DataFrame) -> DataFrame:
    """The catalog without the given ids (column ``id``); sales history is untouched."""
    gone = ids.select(F.col("id").alias("gone_id")).filter(F.col("gone_id").isNotNull()).distinct()
    return products.join(gone, products["id"] == gone["gone_id"], "left_anti")


def deleted_ids_from_feed(changes: DataFrame) -> DataFrame:
    """Product ids deleted on the change feed, keys read as integers."""
    return changes.filter((F.col("table_name") == "products") & (F.col("op") == "DELETE")).select(
        F.col("key").try_cast("bigint").alias("id")
    )


def image_resize_plan(submissions: DataFrame, max_dim: int = 900) -> DataFrame:
    """Reject photos over 10 MiB; otherwise fit the longer side in ``max_dim``, never enlarging."""
    photos = submissions.filter(
        F.col("image_bytes").isNotNull() & F.col("image_width").isNotNull() & F.col("image_height").isNotNull()
    )
    w, h = F.col("image_width").cast("double"), F.col("image_height").cast("double")
    m = F.lit(float(max_dim))
    rejected = F.col("image_bytes") > F.lit(MAX_IMAGE_BYTES)
    fits = (F.col("image_width") <= max_dim) & (F.col("image_height") <= max_dim)
    wide = F.col("image_width") > F.col("image_height")
    tw = F.when(fits, F.col("image_width")).when(wide, F.lit(max_dim)).otherwise(F.floor(w * m / h + 0.5).cast("int"))
    th = F.when(fits, F.col("image_height")).when(wide, F.floor(h * m / w + 0.5).cast("int")).otherwise(F.lit(max_dim))
    return photos.select(
        "request_id",
        rejected.alias("rejected"),
        F.when(~rejected, tw.cast("int")).alias("target_width"),
        F.when(~rejected, th.cast("int")).alias("target_height"),
    )
