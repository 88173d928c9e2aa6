"""Refresh bursts against a plain loop over the feed."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from tindahan.streaming import bursts

GAP = dt.timedelta(milliseconds=400)
FOLLOWED = {"storefront": {"products", "orders"}, "dashboard": {"products", "orders", "sales_log"}}


def plain_bursts(changes):
    once = {r["seq"]: r for r in changes}.values()
    found = []
    for view, tables in FOLLOWED.items():
        times = sorted(r["ts"] for r in once if r["table_name"] in tables)
        for n, ts in enumerate(times):
            if n == 0 or ts - times[n - 1] > GAP:
                found.append([view, ts, ts, 0])
            found[-1][2], found[-1][3] = ts, found[-1][3] + 1
    return sorted(map(tuple, found))


def test_bursts_over_slice_edges(spark):
    """Made-up changes around the edges of slices of ten seconds, some exactly a gap apart, one burst over several slices."""
    start = dt.datetime(2026, 7, 1)
    offsets = [9.8, 10.2, 10.6, 11.001, 19.999, *[25 + k * 0.4 for k in range(80)], 90.0, 90.0, 129.7, 130.1]
    rows = [{"seq": n, "ts": start + dt.timedelta(seconds=s), "table_name": ("orders", "sales_log")[n % 7 == 3]} for n, s in enumerate(offsets)]
    changes = spark.createDataFrame([(r["seq"], r["ts"], r["table_name"]) for r in rows], "seq bigint, ts timestamp, table_name string")
    got = bursts.fold_bursts(bursts.single_changes(changes), slice_seconds=10)
    assert sorted(tuple(r) for r in got.collect()) == plain_bursts(rows)
