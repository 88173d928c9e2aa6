"""Requests decided as they stream in, with the outcomes of the serial batch.

Requests carry a dense serial number ``seq``, whose smallest value is known at
the start. A micro-batch advances a *frontier*: the largest ``seq`` up to which
every request has arrived. Requests up to the frontier are decided, in one
batch job, against the state left by earlier ones; a request that arrives
before an earlier one waits, also over a stop and restart, however long the
earlier one takes. Only when the caller says that the feed has ended are
requests behind a gap decided too. Splitting requests by ``seq`` and carrying
state forward gives the same result as one batch, so the stream ends where the
batch job does.

The state is what waits, the frontier and the last micro-batch taken in. It is
written after a step's outputs, so a step that broke off is repeated and one
that was finished is not. A request that comes again is known by its id and
changes nothing. The frontier is found with the bucketed serial numbering (the
``n``-th waiting ``seq`` is contiguous when it equals ``frontier + n``), never
by gathering requests in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tindahan.functions.ordering import serial_number
from tindahan.streaming import store

STATE = T.StructType([T.StructField("frontier", T.LongType()), T.StructField("batch", T.LongType())])
DECIDED = T.StructType([T.StructField("seq", T.LongType()), T.StructField("request_id", T.StringType())])


def contiguous_end(pending: DataFrame, frontier: int) -> int:
    """Largest ``seq`` such that every seq in ``(frontier, seq]`` is pending."""
    seqs = pending.select("seq").filter(F.col("seq") > frontier).distinct()
    numbered = serial_number(seqs, "seq", "n")
    top = numbered.filter(F.col("seq") == F.lit(frontier) + F.col("n")).agg(F.max("seq")).first()[0]
    return int(top) if top is not None else frontier


class SerialRequests:
    """``foreachBatch`` handler deciding requests up to the frontier.

    ``decide(requests, step)`` receives the newly decidable requests, one row
    each, and must write its outputs under folders keyed by ``step``. Outputs
    of a step count once its state is written (``steps`` tells how many do).
    """

    def __init__(
        self, spark: SparkSession, out: str, schema: T.StructType, decide: Callable[[DataFrame, int], None], first_seq: int = 1
    ):
        self.spark, self.schema, self.decide, self.first_seq = spark, schema, decide, first_seq
        self.waiting_root, self.decided_root, self.state_root = f"{out}/waiting", f"{out}/decided", f"{out}/frontier"

    def steps(self) -> int:
        """Steps that are complete; the next one has this number."""
        versions = store.committed_versions(self.spark, self.state_root)
        return versions[-1] + 1 if versions else 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.step(batch.select(*self.schema.names).dropDuplicates(["request_id"]), batch_id)

    def _new(self, arrived: DataFrame, waiting: DataFrame, frontier: int, number: int) -> DataFrame:
        """The arrived requests that neither wait nor are decided. Only those behind the frontier can be decided."""
        new = arrived.join(waiting.select("request_id"), "request_id", "left_anti").select(*self.schema.names)
        earliest = arrived.where(F.col("seq") <= frontier).agg(F.min("seq")).first()[0]
        if earliest is None:
            return new
        decided = store.read_batches(self.spark, self.decided_root, DECIDED, below=number).where(F.col("seq") >= earliest)
        return new.join(decided.select("request_id"), "request_id", "left_anti").select(*self.schema.names)

    def step(self, arrived: DataFrame | None, batch_id: int = -1) -> None:
        """Take in a micro-batch, or with None decide all that waits."""
        spark, number = self.spark, self.steps()
        before, last_batch = self.first_seq - 1, -1
        if number:
            before, last_batch = store.read_version(spark, self.state_root, number - 1, STATE).first()
        if arrived is not None and batch_id <= last_batch:
            return
        pending = store.read_version(spark, self.waiting_root, number - 1 if number else None, self.schema)
        if arrived is not None:
            store.write_batch(pending.unionByName(self._new(arrived, pending, before, number)), f"{self.waiting_root}-arrived", number)
            pending = spark.read.schema(self.schema).parquet(f"{self.waiting_root}-arrived/batch={number}")
        top = pending.agg(F.max("seq")).first()[0]
        after = before if top is None else max(before, top) if arrived is None else contiguous_end(pending, before)
        ready = pending.where(F.col("seq") <= after)
        if not ready.isEmpty():
            self.decide(ready, number)
        store.write_batch(ready.select(*DECIDED.names), self.decided_root, number)
        store.write_version(pending.where(F.col("seq") > after), self.waiting_root, number)
        store.write_version(spark.createDataFrame([(after, max(batch_id, last_batch))], STATE), self.state_root, number)


def read_request_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_serial(stream: DataFrame, handler: SerialRequests, checkpoint: str, ended: bool = False) -> None:
    """Take in what is available and stop. With ``ended``, nothing more will come, and gaps no longer hold requests back."""
    query = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if ended:
        handler.step(None)
