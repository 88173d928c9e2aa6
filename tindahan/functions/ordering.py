"""Serial numbering and running sums that scale past one partition.

A plain ``row_number()`` or running ``sum()`` over a window with no
partition (or over one hot key) pulls every row into a single task. Here rows
are numbered and summed inside ranges that hold about as many rows each,
whatever the values of the order columns are; the offset of each range comes
from a running total over one row per range (and key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tindahan.session import RoundStore


def serial_number(df: DataFrame, order: str | list[str], out_col: str = "n") -> DataFrame:
    """Add ``out_col`` = 1, 2, ... in ascending ``order`` (one column or several, unique together) over the whole table.

    Rows are dealt out by ranges of the order, which hold about as many rows
    each whatever the values are, and are written, so that both the counts and
    the numbers come from the same ranges.
    """
    by = [order] if isinstance(order, str) else order
    ranged = RoundStore(df.sparkSession, "numbering").keep(
        df.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()), "ranges"
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt")).select(
        "_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off")
    )
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*by))
    numbered = ranged.withColumn("_within", within).join(offsets, "_part")
    return numbered.withColumn(out_col, (F.col("_off") + F.col("_within")).cast("bigint")).drop("_part", "_within", "_off")


def preceding_sums(df: DataFrame, key: str, order: str | list[str], values: dict[str, str]) -> DataFrame:
    """Add, for each ``value -> out`` pair, the sum of ``value`` over earlier rows of the same ``key``.

    Exclusive running sums per key. A key that holds most rows is spread over
    as many ranges as its rows need. ``order`` must be unique within a key.
    """
    by = [order] if isinstance(order, str) else order
    ranged = RoundStore(df.sparkSession, "sums").keep(
        df.repartitionByRange(key, *by).withColumn("_part", F.spark_partition_id()), "ranges"
    )
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(key, "_part").agg(*[F.sum(v).alias(f"_tot_{o}") for v, o in values.items()])
    offsets = totals.select(key, "_part", *[F.coalesce(F.sum(f"_tot_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in values.values()])
    earlier = Window.partitionBy("_part", key).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumns({f"_in_{o}": F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v, o in values.items()})
    return inside.join(offsets, ["_part", key]).select(
        *df.columns, *[(F.col(f"_off_{o}") + F.col(f"_in_{o}")).alias(o) for o in values.values()]
    )
