"""Typed scans of tables in many part files, one of which may be bad."""

import pytest

import golden
from tindahan.sources import tables

SCANS = {"products": tables.scan_products, "shop_orders": tables.scan_orders, "sales_log": tables.scan_sales_log}


@pytest.fixture
def shop_dir(spark, scratch):
    """The golden shop with each table in several part files of two writes."""
    for name, df in zip(SCANS, golden.shop(spark), strict=True):
        for _ in range(2):
            df.repartition(3).write.mode("append").parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_good_files_are_all_read(spark, shop_dir):
    for (name, scan), df in zip(SCANS.items(), golden.shop(spark), strict=True):
        assert scan(spark, shop_dir).count() == 2 * df.count()
    orders = tables.scan_orders(spark, shop_dir)
    assert orders.where("items is null").count() == 0
    assert orders.columns == ["order_id", "order_date", "items", "total"]


def test_one_footer_stands_for_a_write():
    one, two = "0123abcd-0000-1111-2222-333344445555", "9999abcd-0000-1111-2222-333344445555"
    files = [f"s3://b/t/part-{n:05d}-{i}-c000.snappy.parquet" for i in (one, two) for n in range(50)] + ["s3://b/t/x.parquet", "s3://b/t/part-1.parquet"]
    assert len(tables.one_file_per_write(files)) == 4
