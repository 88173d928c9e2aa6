"""Small helpers that the corpus operators share: written intermediates, one-off value binding, running totals."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tindahan.session import new_work_dir

#: The six ASCII white space characters; everything else belongs to a word.
WHITE = " \t\n\x0b\x0c\r"


def without(text: Column, chars: str, instead: str = "") -> Column:
    """``text`` with each of ``chars`` replaced; byte searches, far quicker than a character map."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(instead)), chars, text)


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation and both readers of an intermediate see
    the same rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def local_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of driver-side settings as a literal inside the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in the one-column table ``ids``; a null id matches a null id.

    The ids are hashed in each task, so the texts are shuffled once and never sorted.
    """
    wanted = ids.toDF("kept_id").hint("shuffle_hash")
    return whole(docs).join(wanted, F.col("row")[id_col].eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")


def whole(docs: DataFrame) -> DataFrame:
    """The rows as one column ``row``, so that no working column clashes with a column of theirs."""
    return docs.select(F.struct(*[F.col(f"`{c.replace('`', '``')}`").alias(c) for c in docs.columns]).alias("row"))


def running_totals(rows: DataFrame, by: list[str], order: list[str], values: dict[str, str]) -> DataFrame:
    """Add, for each ``value: out`` pair, the sum of ``value`` over earlier rows of the same ``by`` group.

    Rows are dealt out by ranges of ``by`` and ``order``, so a group that holds
    most rows is spread over many partitions; each partition is summed on its
    own and shifted by the totals of the partitions before it. ``by`` columns
    may be null. Rows that tie in ``order`` follow their other columns; rows
    equal in every column are interchangeable.
    """
    others = [c for c in rows.columns if c not in by + order]
    ranged = stored(rows.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy(*by, "_part").agg(*[F.sum(v).alias(f"_sum_{o}") for v, o in values.items()])
    earlier_parts = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_part").alias("_offset_part"),
        *[F.col(c).alias(f"_by_{c}") for c in by],
        *[F.coalesce(F.sum(f"_sum_{o}").over(earlier_parts), F.lit(0)).alias(f"_off_{o}") for o in values.values()],
    )
    earlier_rows = Window.partitionBy("_part", *by).orderBy(*order, *others).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumns({f"_in_{o}": F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)) for v, o in values.items()})
    same = F.col("_part") == F.col("_offset_part")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return inside.join(offsets, same).select(
        *rows.columns, *[(F.col(f"_in_{o}") + F.col(f"_off_{o}")).alias(o) for o in values.values()]
    )
