"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents are cut into blocks. A source of weight w owes its
i-th block between the release time i / w and the deadline (i + 1) / w, in
slots of one block. Serving, at every slot, the released block with the
earliest deadline keeps each source within one block of its share at every
point of the mix. Release times and deadlines follow from the exact weight and
the block's number, for any number of sources.

The schedule is one short list of slots; the documents are placed by it in
parallel. A mix has at most a fixed number of slots: where a table needs more
blocks than that, its blocks are larger.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import local_rows, running_totals, stored, whole

#: Documents in a block, at least.
BLOCK = 32
#: Slots that the longest-lasting source may need, and so the finest grain of a mix.
SLOTS = 2**18
#: Units in which weights are measured.
UNITS = 2**60
#: Default weights are document counts to this power: small sources are raised, large ones lowered.
TEMPERATURE = 0.8


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks, in order, until every source has been served its ``blocks``.

    At each slot the released block with the earliest deadline is served; ties go by name.
    """
    total = sum(weights.values())
    units = {s: max(1, int(UNITS * (w / total))) for s, w in weights.items()}
    whole_units = sum(units.values())
    slots: dict[str, list[int]] = {s: [] for s in weights}
    waiting = [(0, s) for s in weights]
    ready: list[tuple[int, str]] = []
    owed, slot = sum(1 for n in blocks.values() if n), 0
    while owed:
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[source]) + 1) * whole_units // units[source]), source))
        source = heapq.heappop(ready)[1]
        slots[source].append(slot)
        owed -= len(slots[source]) == blocks[source]
        heapq.heappush(waiting, (len(slots[source]) * whole_units // units[source], source))
        slot += 1
    return slots


def _source(source: Column) -> Column:
    """Name of a source as a key: a null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source", block: int = BLOCK
) -> DataFrame:
    """Places of the documents in the mix: ``position`` (gapless from 0), ``doc_id``, ``source``, ``epoch``.

    Every document appears; the mix ends once the source that lasts longest has
    been served in full, and sources that run out before start again, with
    ``epoch`` counting their rounds. Without ``weights``, each source weighs its
    number of documents to the power 0.8. A source with documents must have a
    positive weight; there is one weight for each source, so both fit the driver.
    Documents of a source come in a fixed random order. Rows that repeat an id
    within a source take one place together; a null source and a null id count
    as values. Texts are not looked at, so their length plays no part. An empty
    table gives an empty mix. Other columns are ignored.
    """
    ids = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(source_col).cast("string").alias("source")).distinct()
    ordered = ids.withColumns({"key": _source(F.col("source")), "shuffled": F.xxhash64("doc_id"), "one": F.lit(1)})
    numbered = stored(running_totals(ordered, ["key"], ["shuffled"], {"one": "nth"}), "numbered")
    counts = {r["key"]: r["count"] for r in numbered.groupBy("key").count().collect()}
    if not counts:
        return numbered.select(F.col("nth").alias("position"), "doc_id", "source", F.col("nth").alias("epoch"))
    named = {k: n**TEMPERATURE if weights is None else weights[k[1:] if k else None] for k, n in counts.items()}
    longest = max(n * sum(named.values()) / named[k] for k, n in counts.items())
    block = max(block, int(-(-longest // SLOTS)))
    slots = schedule(named, {k: -(-n // block) for k, n in counts.items()})
    served = local_rows(
        docs.sparkSession, [{"key": k, "docs": n, "served": len(slots[k]) * block} for k, n in counts.items()], "key string, docs bigint, served bigint"
    )
    lists = local_rows(docs.sparkSession, [{"key": k, "slots": at} for k, at in slots.items()], "key string, slots array<bigint>")
    places = lists.select("key", F.posexplode("slots").alias("block", "slot"))
    taken = (
        numbered.join(F.broadcast(served), "key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr("(served - 1 - nth) div docs"))))
        .withColumn("at", F.col("nth") + F.col("epoch") * F.col("docs"))
        .withColumn("block", F.expr(f"cast(at div {block} as int)"))
    )
    position = F.col("slot") * block + F.col("at") % block
    return taken.join(F.broadcast(places), ["key", "block"]).select(position.alias("position"), "doc_id", "source", "epoch")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The documents in the order of the mix, all columns; partitions follow one another.

    Written as files, the table keeps that order: the files in the order of their
    names, the rows in that of each file (see ``written_order``). Odd rows are
    treated as in ``mix``; repeated rows follow one another.
    """
    places = mix(docs, weights, id_col, source_col)
    row = F.col("row")
    same = row[id_col].eqNullSafe(F.col("doc_id")) & row[source_col].eqNullSafe(F.col("source"))
    return whole(docs).join(places, same).repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def written_order(docs: DataFrame) -> Column:
    """The place of each row in a table read from Parquet files: by the number in a file's name, then by row.

    Rows that do not come straight from files are taken in the order in which Spark has them.
    """
    try:
        docs.select("_metadata.row_index").schema
    except AnalysisException:
        return F.monotonically_increasing_id()
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("bigint")
    return F.coalesce(file, F.lit(0)) * F.lit(2**40) + F.col("_metadata.row_index")
