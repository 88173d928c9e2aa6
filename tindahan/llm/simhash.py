"""Near-duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Two fingerprints that differ in at most two bits agree in four of six blocks
of bits, whichever they are. So each distinct fingerprint is sent to the 15
choices of four blocks, and fingerprints that agree in a choice meet in one
task. At most 22 bits are left free by a choice, which bounds every group to
four million distinct fingerprints, however the documents are distributed.

Within a task the fingerprints lie in Gray-code order, in which close patterns
are neighbours. A tree over runs of that order keeps in each node the bits
that all fingerprints below it share; bits already held by an upper node are
taken out of the lower ones. A search walks down from the top for all queries
at once, adds up the differing bits, and drops a whole run as soon as the sum
is over the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.llm.components import connected_components
from tindahan.llm.tables import keep_ids, stored

SEED = 42
#: Bits of the six blocks, from the top.
BLOCKS = (11, 11, 11, 11, 10, 10)
MAX_DISTANCE = 2
FANOUT = 8
#: Fingerprints indexed together, and queries that search together, in one task.
CHUNK, SLICE = 200_000, 4096
#: Shingles whose bits are counted at once, so that a very long text needs little memory.
COUNTED = 1 << 15


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; zero for a text without words.

    A-Z are lower-cased and words are divided by ASCII white space. A text
    with fewer words than a shingle is one shingle.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    n = max(1, len(parts) - words + 1)
    last = min(words, len(parts)) - 1
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, COUNTED):
        to = min(n, at + COUNTED)
        hashes = np.fromiter(
            (digest(joined[s : e - 1], SEED) for s, e in zip(starts[at:to], ends[at + last : to + last], strict=True)), ">u8", to - at
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed bigint) of every row."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(marks.view(np.int64))})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(mark, "doc_id bigint, fingerprint bigint")


def gray_rank(bits: Column) -> Column:
    """Place of a 64-bit pattern in Gray-code order, from the top bit down."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def block_masks() -> list[int]:
    """For each choice of blocks that a close pair may share, the mask of their bits."""
    edges = [0, *accumulate(BLOCKS)]
    blocks = [((1 << (b - a)) - 1) << (64 - b) for a, b in pairwise(edges)]
    return [sum(chosen) for chosen in combinations(blocks, len(BLOCKS) - MAX_DISTANCE)]


class GrayTree:
    """Hierarchical index over fingerprints in Gray-code order."""

    def __init__(self, codes: np.ndarray):
        """``levels``, from the top: the patterns of a level's nodes, and the shared bits that no upper node holds."""
        shared, ones = np.full(len(codes), ~np.uint64(0)), codes
        below = [(shared, ones)]
        while len(ones) > FANOUT:
            runs = np.arange(0, len(ones), FANOUT)
            every_one = np.bitwise_and.reduceat(ones & shared, runs)
            shared, ones = every_one | np.bitwise_and.reduceat(~ones & shared, runs), every_one
            below.append((shared, ones))
        upper = np.zeros(len(below[-1][0]), np.uint64)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for shared, ones in reversed(below):
            self.levels.append((ones, shared & ~upper[: len(shared)]))
            upper = np.repeat(shared, FANOUT)

    def near(self, queries: np.ndarray, fixed: np.uint64, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, place of a code) that agree in the ``fixed`` bits and differ in at most ``limit`` others."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        spent = np.zeros(len(query), np.int64)
        for depth, (pattern, own) in enumerate(self.levels):
            if depth:
                query, spent = np.repeat(query, FANOUT), np.repeat(spent, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(own)
                query, node, spent = query[there], node[there], spent[there]
            differing = (queries[query] ^ pattern[node]) & own[node]
            spent = spent + np.bitwise_count(differing)
            alive = (spent <= limit) & (differing & fixed == 0)
            query, node, spent = query[alive], node[alive], spent[alive]
        return query, node


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least place reachable from each place, given earlier labels and new links."""
    while len(a):
        x, y = label[a], label[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (jumped := label[label]).tobytes() != label.tobytes():
            label = jumped
    return label


def _links(codes: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each code to the least place of its cluster; codes must be distinct and sorted by masked bits."""
    fixed = np.uint64(mask)
    keys = codes & fixed
    same = keys[1:] == keys[:-1]
    codes = codes[np.append(same, False) | np.append(False, same)]
    label = np.arange(len(codes))
    if len(codes):
        tree = GrayTree(codes)
        for at in range(0, len(codes), SLICE):
            query, place = tree.near(codes[at : at + SLICE], fixed, MAX_DISTANCE)
            later = place > query + at
            label = _join(label, query[later] + at, place[later])
    moved = label != np.arange(len(codes))
    return codes[moved], codes[label[moved]]


def close_links(codes: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that connect all pairs within two bits."""
    masks = block_masks()
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choice, code = np.empty(0, np.int32), np.empty(0, np.uint64)

        def found(upto: int) -> Iterator[pa.RecordBatch]:
            for c in np.unique(choice[:upto]):
                a, b = _links(code[:upto][choice[:upto] == c], masks[c])
                yield pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

        for batch in batches:
            choice = np.append(choice, batch.column(0).to_numpy())
            code = np.append(code, batch.column(1).to_numpy().view(np.uint64))
            if len(code) >= CHUNK:
                keys = code & np.array(masks, np.uint64)[choice]
                breaks = np.flatnonzero((keys[1:] != keys[:-1]) | (choice[1:] != choice[:-1]))
                if len(breaks):
                    upto = breaks[-1] + 1
                    yield from found(upto)
                    choice, code = choice[upto:], code[upto:]
        yield from found(len(code))

    sent = codes.select(F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])), "fingerprint")
    return (
        sent.repartition("pos", "col").withColumn("rank", gray_rank(F.col("fingerprint")))
        .sortWithinPartitions("pos", "col", "rank").select("pos", "fingerprint").mapInArrow(search, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked, and a
    component is all that links reach; its id is the least document id in it.
    Texts without words (null, empty, white space) have fingerprint zero and
    link like any other. Repeated rows each get a row; a component whose ids
    are all null has a null id. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(codes.select("fingerprint")))
    rooted = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that lead their component, all columns."""
    leaders = near_duplicates(docs, words, id_col, text_col).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return keep_ids(docs, leaders.select("doc_id").distinct(), id_col)
