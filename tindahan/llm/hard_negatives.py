"""Hard negatives for contrastive training: close vectors of another label, but not so close that they may be right.

For an anchor and one of its positives, a negative's score must lie in a window
below the positive's score. The windows of an anchor's positives overlap, so
they are not searched one by one: their upper limits cut all scores into
disjoint slots, every task keeps the best few per slot, and a window's answer
is the best of its own slot and those below it.

Anchors are a stated set that grows with the table. They are taken in blocks of
bounded size, and each block meets all rows in one pass over the written
vectors; rows are never shuffled, only the best few per anchor and slot are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tindahan.llm.tables import stored
from tindahan.llm.vectors import matrix, products, scaled
from tindahan.session import new_work_dir

#: Anchors that meet the rows in one pass, and anchors and rows compared at a time in a task.
BLOCK, ANCHORS_AT_ONCE, ROWS_AT_ONCE = 8192, 512, 4096
#: The best candidates of a task: anchor (its number in the block), slot, score and id.
FOUND = "anchor int, slot int, score bigint, vec_id bigint"
NONE = np.iinfo(np.int64).min

#: From the scores of some anchors (rows) and vectors (columns), their labels and ids: each score's slot, 0 for none.
Slots = Callable[[slice, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def keep_best(anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """The first ``k`` of each anchor and slot: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, slot, anchor))
    anchor, slot, score, ids = (x[order] for x in (anchor, slot, score, ids))
    first = np.r_[True, (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1])] if len(anchor) else np.zeros(0, bool)
    group = np.maximum.accumulate(np.where(first, np.arange(len(anchor)), 0))
    kept = np.arange(len(anchor)) - group < k
    return [x[kept] for x in (anchor, slot, score, ids)]


def growing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices that double in length, so that early rows set a bar which most later ones miss."""
    seen = 64
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            part = batch.slice(at, min(seen, ROWS_AT_ONCE))
            yield part
            at += part.num_rows
            seen += part.num_rows


def nearest_per_slot(vectors: DataFrame, anchors: np.ndarray, slots_of: Slots, slots: int, k: int) -> DataFrame:
    """For each anchor and slot, the ``k`` best-scoring vectors of the whole table."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64) for _ in range(4)]
        worst = np.full((2, len(anchors), slots + 1), NONE)
        for batch in growing(batches):
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            rows = matrix(batch.column("vector"), anchors.shape[1])
            found = [best]
            for at in range(0, len(anchors), ANCHORS_AT_ONCE):
                some = slice(at, at + ANCHORS_AT_ONCE)
                scores = products(anchors[some], rows)
                slot = slots_of(some, scores, labels, ids)
                score, last_id = (np.take_along_axis(w[some], slot, axis=1) for w in worst)
                a, r = np.nonzero((slot > 0) & ((scores > score) | ((scores == score) & (ids < last_id))))
                found.append(keep_best(a + at, slot[a, r], scores[a, r], ids[r], k))
            best = keep_best(*[np.concatenate(x) for x in zip(*found, strict=True)], k)
            kth = np.arange(k - 1, len(best[0]))
            kth = kth[(best[0][kth] == best[0][kth - k + 1]) & (best[1][kth] == best[1][kth - k + 1])]
            worst[:, best[0][kth], best[1][kth]] = best[2][kth], best[3][kth]
        yield pa.record_batch(
            {"anchor": pa.array(best[0], pa.int32()), "slot": pa.array(best[1], pa.int32()), "score": pa.array(best[2]), "vec_id": pa.array(best[3])}
        )

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return vectors.mapInArrow(search, FOUND).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    dimensions: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and positive, its hard negatives: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A score is the inner product with the anchor, in whole numbers
    ``floor(scale * x)``. An anchor's positives are its ``positives`` best
    other rows of the same label; its negatives for one of them are the best
    ``negatives`` rows of another label that score between ``window`` percent
    of the positive. Ties go to the smaller id. ``is_anchor`` is a condition on
    ``vec_id``.

    Rows with a null id or label, or a vector that is null, of another length
    or holds a null or non-finite component take no part. Ids should be unique:
    an anchor that repeats is mined once, other repeated rows count each on its
    own. Anchors without positives or negatives give no rows; an empty table
    gives an empty result. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector")
    ).where("vec_id is not null and label is not null")
    usable = stored(scaled(rows, "vector", scale, dimensions), "vectors")
    anchors = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.*")
    anchors = stored(anchors, "anchors")
    blocks = -(-anchors.count() // BLOCK)
    results = new_work_dir(vectors.sparkSession, "negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).collect()
        if block:
            _mine_block(usable, block, positives, negatives, window).write.mode("append").parquet(results)
    if not blocks:
        return usable.sparkSession.createDataFrame([], schema)
    return vectors.sparkSession.read.schema(schema).parquet(results)


def _mine_block(vectors: DataFrame, block: list, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of one block of anchors."""
    anchor_ids, anchor_labels = np.array([a["vec_id"] for a in block]), np.array([a["label"] for a in block])
    matrix_of_anchors = np.array([a["vector"] for a in block], np.int64)

    def same_label(some: slice, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return ((anchor_labels[some, None] == labels) & (anchor_ids[some, None] != ids)).astype(np.int64)

    close = nearest_per_slot(vectors, matrix_of_anchors, same_label, 1, positives).collect()
    upper = np.full((len(block), positives), NONE)
    lower = np.full((len(block), positives), NONE)
    for p in close:
        low, high = -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100
        if low <= high:
            upper[p["anchor"], p["place"] - 1], lower[p["anchor"], p["place"] - 1] = high, low
    least = np.where(upper > NONE, lower, np.iinfo(np.int64).max).min(axis=1)

    def below_limits(some: slice, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
        slot = (scores[:, :, None] <= upper[some, None, :]).sum(axis=2)
        slot[(anchor_labels[some, None] == labels) | (scores < least[some, None])] = 0
        return slot

    found = nearest_per_slot(vectors, matrix_of_anchors, below_limits, positives, negatives)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "slot")))
    per_anchor = found.groupBy("anchor").agg(ranked.alias("best"))
    wanted = [
        (p["anchor"], int(anchor_ids[p["anchor"]]), p["vec_id"], p["score"], p["place"], int(lower[p["anchor"], p["place"] - 1]))
        for p in close
        if upper[p["anchor"], p["place"] - 1] > NONE
    ]
    windows = vectors.sparkSession.createDataFrame(wanted, "anchor int, anchor_id bigint, positive_id bigint, positive_score bigint, place int, lowest bigint")
    inside = F.filter("best", lambda n: (n["slot"] >= F.col("place")) & (-n["below"] >= F.col("lowest")))
    answers = windows.join(per_anchor, "anchor").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)))
    return answers.select(
        "anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("negative_id"), "positive_score",
        (-F.col("col.below")).alias("negative_score"),
    )
