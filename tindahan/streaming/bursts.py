"""Refresh bursts: changes folded into one refresh per view.

The storefront follows products and orders; the dashboard follows all three
shop tables. Within a view a change more than ``gap`` after the previous one
starts a new burst, and a change exactly ``gap`` apart stays in it.

There are only two views, so bursts are not built view by view: they are folded
within slices of time first, and then joined across the edges of slices, of
which there is one row each. A burst and a single change are both spans of
time, so a micro-batch folds its changes together with the bursts still open.
Changes may come up to two hours late: a burst that ended earlier than that is
closed and not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tindahan.streaming import store

STOREFRONT_TABLES = ("products", "orders")
DASHBOARD_TABLES = ("products", "orders", "sales_log")

BURSTS = T.StructType(
    [
        T.StructField("view_name", T.StringType()),
        T.StructField("burst_start", T.TimestampType()),
        T.StructField("burst_end", T.TimestampType()),
        T.StructField("changes", T.LongType()),
    ]
)
SEEN = T.StructType([T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType())])
#: Length of a slice in seconds.
SLICE = 3600


def view_names(table: str = "table_name"):
    t = F.col(table)
    return F.array_compact(
        F.array(
            F.when(t.isin(*STOREFRONT_TABLES), F.lit("storefront")),
            F.when(t.isin(*DASHBOARD_TABLES), F.lit("dashboard")),
        )
    )


def single_changes(changes: DataFrame) -> DataFrame:
    """Each change as a burst of its own in every view that follows its table."""
    return changes.select(
        F.explode(view_names()).alias("view_name"), F.col("ts").alias("burst_start"), F.col("ts").alias("burst_end"), F.lit(1).cast("bigint").alias("changes")
    )


def fold_bursts(spans: DataFrame, gap: str = "400 milliseconds", slice_seconds: int = SLICE) -> DataFrame:
    """Bursts (``BURSTS``) from shorter ones that are at most ``gap`` apart or overlap."""

    def apart(start: Column, before: Column) -> Column:
        return before.isNull() | (start > before + F.expr(f"interval {gap}"))

    sliced = spans.withColumn("slice", F.floor(F.unix_seconds("burst_start") / slice_seconds))
    earlier = Window.partitionBy("view_name", "slice").orderBy("burst_start").rowsBetween(Window.unboundedPreceding, -1)
    marked = sliced.withColumn("new", apart(F.col("burst_start"), F.max("burst_end").over(earlier)).cast("int"))
    islands = marked.withColumn("n", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0))).groupBy("view_name", "slice", "n").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("changes").alias("changes")
    )
    slices = Window.partitionBy("view_name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        islands.groupBy("view_name", "slice").agg(F.min("burst_start").alias("first"), F.max("burst_end").alias("last"), F.max("n").alias("held"))
        .withColumn("goes_on", F.when(apart(F.col("first"), F.max("last").over(slices)), 0).otherwise(1))
        .withColumn("before", F.coalesce(F.sum(F.col("held") - F.col("goes_on")).over(slices), F.lit(0)) - F.col("goes_on"))
    )
    whole = islands.join(edges.select("view_name", "slice", "before"), ["view_name", "slice"]).groupBy("view_name", (F.col("before") + F.col("n")).alias("burst"))
    return whole.agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("changes").cast("bigint").alias("changes")
    ).select(*BURSTS.names)


class ChangeBursts:
    """``foreachBatch`` handler keeping the bursts of a change feed; a repeated delivery of a ``seq`` counts once."""

    def __init__(self, spark: SparkSession, out: str, gap: str = "400 milliseconds", lateness: dt.timedelta = dt.timedelta(hours=2, minutes=5)):
        self.spark, self.gap, self.lateness = spark, gap, lateness
        self.seen_root, self.open_root, self.closed_root = f"{out}/seen", f"{out}/open", f"{out}/closed"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        first = batch.agg(F.min("ts")).first()[0]
        seen = store.read_batches(spark, self.seen_root, SEEN, below=batch_id)
        if first is not None:
            seen = seen.where(F.col("ts") >= first)
        new = batch.dropDuplicates(["seq"]).join(seen.select("seq"), "seq", "left_anti")
        store.write_batch(new.select("seq", "ts", "table_name"), self.seen_root, batch_id)
        new = spark.read.parquet(f"{self.seen_root}/batch={batch_id}")
        still_open = store.read_version(spark, self.open_root, store.latest_before(spark, self.open_root, batch_id), BURSTS)
        folded = fold_bursts(still_open.unionByName(single_changes(new)), self.gap)
        store.write_batch(folded, f"{self.open_root}-folded", batch_id)
        folded = spark.read.schema(BURSTS).parquet(f"{self.open_root}-folded/batch={batch_id}")
        latest = folded.agg(F.max("burst_end")).first()[0]
        closed = F.lit(False) if latest is None else F.col("burst_end") < F.lit(latest - self.lateness)
        store.write_batch(folded.where(closed), self.closed_root, batch_id)
        store.write_version(folded.where(~closed), self.open_root, batch_id)

    def bursts(self) -> DataFrame:
        """All bursts so far, closed and open."""
        versions = store.committed_versions(self.spark, self.open_root)
        last = versions[-1] if versions else None
        closed = store.read_batches(self.spark, self.closed_root, BURSTS, below=-1 if last is None else last + 1)
        return closed.unionByName(store.read_version(self.spark, self.open_root, last, BURSTS))
