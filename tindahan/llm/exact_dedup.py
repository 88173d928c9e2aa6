"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is
reduced to one row per distinct text, matched with the index by a sort-merge
anti-join, and only digests that the index lacks are appended. Texts are never
shuffled: a digest stands for each.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tindahan.llm.tables import stored, whole
from tindahan.session import new_work_dir


@dataclass(frozen=True)
class DigestIndex:
    """Where an index lies and how it is bucketed; the same values open it again in another session."""

    path: str
    buckets: int

    def table(self, spark: SparkSession) -> str:
        """The index as a catalog table of this session, created empty on first use."""
        name = "digest_index_" + uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, first_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )
        return name


def new_index(spark: SparkSession, buckets: int | None = None) -> DigestIndex:
    """An empty index in a fresh shared folder, with as many buckets as the session's shuffles have partitions."""
    return DigestIndex(new_work_dir(spark, "digests"), buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Append the batch's new texts to ``index`` and tell, for each row, which row holds its text.

    Texts are equal when their UTF-8 bytes are; a null text counts as empty.
    Returns ``doc_id``, ``keep_id`` (the row that stays: the one an earlier
    batch indexed, else the largest id of this batch), ``group_size`` (rows of
    this batch with the text), ``kept`` and ``text_sha256``. Running a batch
    again changes neither the index nor the answer. Rows that repeat both id
    and text are one document and share one answer; a null id stays only where
    no other row has the text. Other columns are ignored.
    """
    spark = docs.sparkSession
    digests = stored(
        docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
        ),
        "batch-digests",
    )
    # Written, or Spark would move the anti-join below the grouping, where all copies of a text meet in one task.
    groups = stored(
        digests.groupBy("digest").agg(F.max("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")), "groups"
    )
    name = index.table(spark)
    fresh = groups.join(spark.table(name).select("digest").hint("merge"), "digest", "left_anti")
    fresh.select("digest", "first_id").repartition(index.buckets, "digest").write.insertInto(name)
    # Written first, so that the last join shuffles both sides and Spark can split a text that many rows share.
    holders = stored(groups.drop("first_id").join(spark.table(name).hint("merge"), "digest"), "holders")
    return digests.join(holders, "digest").select(
        "doc_id",
        F.col("first_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of rows that repeat id and text, one."""
    kept = deduplicate(docs, index, id_col, text_col).where("kept").select("doc_id", "text_sha256").distinct()
    rows = whole(docs).withColumn("sha256", F.sha2(F.coalesce(F.col("row")[text_col], F.lit("")), 256))
    matched = F.col("row")[id_col].eqNullSafe(F.col("doc_id")) & (F.col("sha256") == F.col("text_sha256"))
    first = rows.join(kept.hint("shuffle_hash"), matched, "left_semi").withColumn("id", F.col("row")[id_col])
    return first.dropDuplicates(["id", "sha256"]).select("row.*")
