"""Round trips and restarts: backup then restore, export then read back, a
stream stopped and resumed from its checkpoint."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

import golden
from compare import spark_rows
from tindahan.operators import reports
from tindahan.sources import export

AS_OF = "2026-07-01 00:00:00"


def _sorted(rows):
    return sorted(rows, key=repr)


def _write_jsonl(path, rows):
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def test_export_reads_back_as_the_three_reports(spark, scratch):
    products, orders, log = golden.shop(spark)
    summary = export.report_export(products, orders, log, scratch, AS_OF, "Sewn", "2024-03-01", None).collect()[0]
    assert (summary.category_filter, summary.start_text, summary.end_text) == ("Sewn", "2024-03-01", "(none)")
    folder = f"{scratch}/2026-07-01"
    breakdown = reports.product_breakdown(products, orders, "Sewn", "2024-03-01", None)
    rows = reports.sales_export_rows(log, "Sewn", "2024-03-01", None)
    back_b = export.read_sheet(spark, f"{folder}/product_stock_breakdown", breakdown.schema)
    back_r = export.read_sheet(spark, f"{folder}/sales_and_order_log", rows.schema)
    assert _sorted(spark_rows(back_b)) == _sorted(spark_rows(breakdown))
    assert _sorted(spark_rows(back_r)) == _sorted(spark_rows(rows))
    want = reports.dashboard_summary(products, orders, log, "Sewn", "2024-03-01", None).collect()[0]
    assert tuple(summary)[:5] == tuple(want)


@pytest.fixture
def feed_parts(sf001):
    table = pq.read_table(f"{sf001}/change_feed.parquet").sort_by("seq")
    folder = tempfile.mkdtemp(prefix="tindahan-feed-")
    n = table.num_rows
    paths = []
    for i in range(6):
        path = f"{folder}/part-{i:03d}.parquet"
        paths.append((path, table.slice(i * n // 6, (i + 1) * n // 6 - i * n // 6)))
    return folder, paths
