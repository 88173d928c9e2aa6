"""Catalog, cart and audit jobs over a folder of shop tables.

Jobs that publish datasets write them under a fresh folder (``out_dir``, by
default a new folder under the session's checkpoint root) and return a
DataFrame read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tindahan.operators import carts, catalog, quality
from tindahan.session import new_work_dir
from tindahan.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def check_row_constraints_job(spark, tables_dir) -> DataFrame:
    return quality.check_row_constraints(*_tables(spark, tables_dir, "products", "shop_orders", "sales_log", "admins", "buyers"))


def check_unique_keys_job(spark, tables_dir) -> DataFrame:
    return quality.check_unique_keys(*_tables(spark, tables_dir, "products", "shop_orders", "sales_log", "admins", "buyers"))


def check_foreign_keys_job(spark, tables_dir) -> DataFrame:
    return quality.check_foreign_keys(*_tables(spark, tables_dir, "sales_log", "shop_orders", "admins", "buyers", "shop_users"))


def product_feed_clean_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Clean submissions; rejected ones are written with their reason."""
    out = out_dir or new_work_dir(spark, "product-feed-clean")
    cleaned = catalog.product_feed_clean(read_table(spark, tables_dir, "product_submissions"))
    cleaned.select(*catalog.CLEAN_COLUMNS).write.parquet(f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    written.filter(F.col("status") == "rejected").select("request_id", "reason").write.parquet(f"{out}/rejected")
    return written


def product_append_job(spark, tables_dir, last_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Append clean submissions with rising ids; writes the catalog and the new mark."""
    out = out_dir or new_work_dir(spark, "product-append")
    products, subs = _tables(spark, tables_dir, "products", "product_submissions")
    new_catalog, mark = catalog.product_append(products, catalog.product_feed_clean(subs), last_id)
    new_catalog.write.parquet(f"{out}/products")
    spark.createDataFrame([(mark,)], "last_id bigint").write.parquet(f"{out}/last_id")
    return spark.read.parquet(f"{out}/products")


def product_delete_job(spark, tables_dir) -> DataFrame:
    products, changes = _tables(spark, tables_dir, "products", "change_feed")
    return catalog.product_delete(products, catalog.deleted_ids_from_feed(changes))


def image_resize_plan_job(spark, tables_dir, max_dim: int = 900) -> DataFrame:
    return catalog.image_resize_plan(read_table(spark, tables_dir, "product_submissions"), max_dim)


def product_intake_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Clean, refuse oversized photos and non-admin actors, append with new ids.

    Writes the rejected submissions, the new catalog and the new id mark.
    """
    out = out_dir or new_work_dir(spark, "product-intake")
    products, subs, admins = _tables(spark, tables_dir, "products", "product_submissions", "admins")
    cleaned = catalog.product_feed_clean(subs)
    staff = admins.select(F.col("id").alias("admin_id")).distinct()
    tagged = cleaned.join(staff, cleaned["actor_id"] == staff["admin_id"], "left").withColumn(
        "reason",
        F.when(F.col("admin_id").isNull(), "not_authorized")
        .when(F.col("status") != "clean", F.col("reason"))
        .when(F.col("image_bytes") > F.lit(catalog.MAX_IMAGE_BYTES), "image_too_large"),
    )
    tagged = tagged.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("rejected"))
    tagged.write.parquet(f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    decided.filter(F.col("status") == "rejected").select("request_id", "reason").write.parquet(f"{out}/rejected")
    base = catalog.id_high_water_mark(products)
    added = catalog.new_products(decided, base)
    added.write.parquet(f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    products.unionByName(added.drop("request_id")).write.parquet(f"{out}/products")
    mark = added.agg(F.max("id")).first()[0]
    spark.createDataFrame([(int(mark) if mark is not None else base,)], "last_id bigint").write.parquet(f"{out}/last_id")
    return added


def cart_totals_job(spark, tables_dir) -> DataFrame:
    return carts.cart_totals(read_table(spark, tables_dir, "cart_lines"))


def cart_reconcile_job(spark, tables_dir) -> DataFrame:
    return carts.cart_reconcile(*_tables(spark, tables_dir, "cart_lines", "products", "shop_orders"))


def cart_apply_events_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Replay cart events; writes the outcomes and the resulting cart lines."""
    out = out_dir or new_work_dir(spark, "cart-events")
    lines, events, products, orders = _tables(spark, tables_dir, "cart_lines", "cart_events", "products", "shop_orders")
    carts.fold_cart_events(lines, events, products, orders).write.parquet(f"{out}/fold")
    folded = spark.read.parquet(f"{out}/fold")
    outcomes, result = carts.fold_results(folded, lines, events, products, orders)
    outcomes.write.parquet(f"{out}/outcomes")
    result.write.parquet(f"{out}/cart_lines")
    return spark.read.parquet(f"{out}/outcomes")
