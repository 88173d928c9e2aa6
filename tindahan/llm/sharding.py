"""Cutting a corpus into contiguous shards of equal bytes.

Documents lie in id order. Each partition of that order is summed on its own,
the totals of earlier partitions give every document its place in the bytes of
the whole corpus, and the corpus is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import running_totals, stored


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    ``size`` is the text's UTF-8 bytes plus one for a separator; a null text is
    empty. A document goes to the shard in which its middle byte falls, so a
    shard misses its target by less than a document at either end; a document
    larger than a target can leave shards empty. Repeated rows are sharded like
    any others, null ids come first, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = stored(
        docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit(1).alias("one"),
        ),
        "sizes",
    )
    placed = running_totals(sized, [], ["doc_id"], {"size": "bytes_before", "one": "rows_before"})
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]
    middle = F.col("bytes_before") + F.col("size") / 2
    cut = stored(placed.withColumn("shard", F.floor(middle * shards / F.lit(total)).cast("int")), "shards")
    first = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return cut.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot")
    )
