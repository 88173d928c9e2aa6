"""Change streams against their batch jobs, and output folders that hold all of a job's tables or none."""

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import golden
from tindahan.operators import accounts, catalog, refunds, reports
from tindahan.operators.stock import available_stock
from tindahan.plans import changes


def rows(df):
    return Counter(str(r) for r in df.select(*sorted(df.columns)).collect())


@pytest.fixture(scope="module")
def halves(sf0001, tmp_path_factory):
    """The change feed as two files, the first of which lies in the feed folder."""
    feed = pq.read_table(f"{sf0001}/change_feed.parquet")
    folder = tmp_path_factory.mktemp("halves")
    for n, part in enumerate((feed.slice(0, len(feed) // 2), feed.slice(len(feed) // 2))):
        pq.write_table(part, folder / f"{n}.parquet")
    return folder


@pytest.fixture(scope="module")
def batch(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("batch"))
    return changes.apply_changes(spark, sf0001, f"{out}/all"), f"{out}/all"


def in_two_runs(job, spark, sf0001, halves, scratch):
    os.makedirs(f"{scratch}/feed")
    for n in (0, 1):
        shutil.copy(halves / f"{n}.parquet", f"{scratch}/feed")
        result = job(spark, sf0001, f"{scratch}/out", feed_dir=f"{scratch}/feed")
    return result


def test_only_requested_orders_are_read_on(spark):
    _, orders, log = golden.shop(spark)
    asked = spark.createDataFrame([("A",), ("A",), ("none",), (None,)], "transaction_id string")
    assert [r.order_id for r in refunds.requested(orders, asked, "order_id").collect()] == ["A"]
    left = refunds.requested(log, asked, "transaction_id")
    assert left.columns == log.columns and sorted(r.sale_id for r in left.collect()) == ["A-1", "A-2"]


def test_catalog_listing_and_deletion(spark):
    products = golden.shop(spark)[0]
    odd = products.withColumns({"title": F.lit("<b>\"Tote\" & 'Co'</b>"), "category": F.lit(""), "price": F.lit(1234.5).cast("decimal(10,2)")})
    row = reports.catalog_listing(odd.where("id = 1")).first()
    assert (row.category_html, row.price_text, row.stock_text, row.date_text) == ("N/A", "₱1,234.50", "10 Units", "Jan 1, 2024")
    assert "<" not in row.title_html and row.title_html.startswith("&lt;b&gt;&quot;Tote&quot; &amp; ")
    gone = spark.createDataFrame([(2,), (2,), (77,), (None,)], "id bigint")
    assert sorted(r.id for r in catalog.product_delete(products, gone).collect()) == [1, 3, 4]


def test_user_search(spark):
    """Accounts made up for the test."""
    people = [
        ("1", "Kay@example.org", "super_admin", "kay", False), ("2", "lee@example.org", None, "Okapi", False),
        ("3", "ann@example.org", None, None, True), ("4", None, "Admin", "100%ka_", True),
    ]
    directory = spark.createDataFrame(people, "id string, email string, admin_role string, username string, banned boolean")

    def found(*args):
        return [r.id for r in accounts.user_search(directory, *args).orderBy("id").collect()]

    assert found(" KA ") == ["1", "2", "4"] and found("%") == ["4"] and found(None) == ["1", "2", "3", "4"]
    assert found("", "admin") == ["1"] and found("", "buyer", "disabled") == ["3", "4"] and found("ka", "all", "active") == ["1", "2"]
