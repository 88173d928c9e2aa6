"""Packing tokenised documents into training sequences as a vector bin packing.

A sequence has limits on its tokens, its segments and its loss-bearing tokens.
An open sequence takes, of the examples that still fit, the one whose demands
have the largest dot product with what the sequence has left, and is closed
when nothing fits. A document longer than a sequence fills whole sequences
first; only its rest is packed with others.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import stored

#: How the vocabulary's pre-tokeniser splits a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of two characters or more that holds a space: not a place where a text can simply be cut.
WIDE_SPACE = re.compile(r" (?:\s|(?<=\s ))")
#: Id that ends every document.
END = 1
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Examples packed together in a task.
WINDOW = 16_384


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. By default only tokens bind; instruction data sets the others."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def added_tokens(ranks_path: str) -> dict[str, int]:
    """Tokens that the vocabulary adds to its pieces, from the tokenizer file of the same name beside the ranks, if there is one."""
    path = os.path.splitext(ranks_path)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


class Words(dict):
    """Token ids (little-endian, 32 bits) of words with the space before them, worked out once per worker."""

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ordinary = encoding.encode_ordinary
        self.added = added_tokens(ranks_path)
        self.marks = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.merge = encoding._core_bpe.encode_single_piece

    def encode(self, text: str) -> list[int]:
        """Ids of a text of any kind; an added token has its own id and parts the text before it from that after it."""
        ids, at = [], 0
        for mark in self.marks.finditer(text):
            ids += [*self.ordinary(text[at : mark.start()]), self.added[mark.group()]]
            at = mark.end()
        return ids + self.ordinary(text[at:])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        stem = word.rstrip(".,")
        if not stem.isalpha():
            ids = _packed(self.encode(" " + word))
        elif stem == word:
            ids = _packed(self.merge((" " + word).encode()))
        else:
            ids = self[stem] + _packed(self.encode(word[len(stem) :]))
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of a text. No token reaches from a word into the white space after it, so single spaces cut the text."""
        if WIDE_SPACE.search(text) or self.marks.search(text):
            return _packed(self.encode(text))
        first, *rest = text.split(" ")
        return _packed(self.encode(first)) + b"".join(map(self.__getitem__, rest))


@cache
def _words(ranks_path: str) -> Words:
    return Words(ranks_path)


def tokenise(
    docs: DataFrame, ranks_path: str, length: int, id_col: str = "doc_id", text_col: str = "text", place: Column | None = None
) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and the document's ``place``.

    A document's ids end with one end id; a null text is empty and so has that
    id alone. ``ranks_path`` is a file of byte-level BPE ranks which every
    executor can read.
    """
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, place bigint"
    end = END.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(ranks_path)
        for batch in batches:
            rows = []
            for doc_id, text, at_place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                ids = words.ids(text.as_py() or "") + end
                total = len(ids) // 4
                for at in range(0, total, length):
                    piece = ids[4 * at : 4 * (at + length)]
                    rows.append((doc_id, at, len(piece) // 4, zlib.crc32(piece), total, at_place))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=arrow_schema)

    arrow_schema = pa.schema([(c.split()[0], pa.int64()) for c in schema.split(", ")])
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col), (F.lit(None) if place is None else place).cast("bigint").alias("place"))
    return rows.mapInArrow(cut, schema)


def fill(tokens: np.ndarray, loss: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each example and its offset there. Equal demands are one kind, so each choice is over kinds."""
    sequence, offset = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
    kinds, kind = np.unique(np.stack([tokens, loss], axis=1), axis=0, return_inverse=True)
    waiting = np.argsort(kind.ravel(), kind="stable")
    left = np.bincount(kind.ravel(), minlength=len(kinds))
    nexts = np.cumsum(left) - left
    demand = np.column_stack([kinds[:, 0] / limits.tokens, np.full(len(kinds), 1 / limits.segments), kinds[:, 1] / limits.loss_tokens])
    number, rest = 0, np.ones(3)
    space, segments, lossy = limits.tokens, limits.segments, limits.loss_tokens
    open_kinds = np.arange(len(kinds))
    for _ in range(len(tokens)):
        while True:
            fits = open_kinds[(kinds[open_kinds, 0] <= space) & (kinds[open_kinds, 1] <= lossy)] if segments else open_kinds[:0]
            if len(fits):
                break
            number, rest = number + 1, np.ones(3)
            space, segments, lossy = limits.tokens, limits.segments, limits.loss_tokens
        best = fits[np.argmax(demand[fits] @ rest)]
        example = waiting[nexts[best]]
        sequence[example], offset[example] = number, limits.tokens - space
        nexts[best] += 1
        left[best] -= 1
        if not left[best]:
            open_kinds = open_kinds[open_kinds != best]
        space, segments, lossy = space - kinds[best, 0], segments - 1, lossy - kinds[best, 1]
        rest = rest - demand[best]
    return sequence, offset


def pack(examples: DataFrame, limits: Limits, order: list[str] | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to examples with a ``length`` and a ``loss_tokens`` column.

    Both must be within ``limits``. Examples are packed in blocks of 16,384;
    each block's last sequence may be part empty. With ``order``, a block holds
    neighbours in the order of these columns and sequence ids rise with it;
    without, examples are dealt by a hash of all their columns. Sequence ids are
    unique, not gapless.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []
        number = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            table = pa.Table.from_batches(waiting)
            sequence, offset = fill(table["length"].to_numpy(), table["loss_tokens"].to_numpy(), limits)
            ids = pa.array(task + number + sequence)
            number += int(sequence.max()) + 1
            waiting.clear()
            yield from table.append_column("sequence_id", ids).append_column("offset", pa.array(offset)).combine_chunks().to_batches()

        for batch in batches:
            while batch.num_rows:
                room = WINDOW - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in waiting) == WINDOW:
                    yield from placed()
        if waiting:
            yield from placed()

    if order:
        dealt = examples.repartitionByRange(*order).sortWithinPartitions(*order)
    else:
        dealt = examples.repartition(*examples.columns).sortWithinPartitions(*examples.columns)
    return dealt.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(
    docs: DataFrame, ranks_path: str, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", place: Column | None = None
) -> DataFrame:
    """Tokenise documents, cut them to sequence length and pack the pieces; one row per piece.

    In plain text every token bears loss. Texts of any length are packed whole.
    With ``place``, a number for each document, sequences follow that order and
    pieces carry it; without, neighbours are random. Repeated rows are packed
    each on its own; other columns are ignored. An empty table gives an empty result.
    """
    longest = min(limits.tokens, limits.loss_tokens)
    pieces = stored(tokenise(docs, ranks_path, longest, id_col, text_col, place), "pieces").withColumn("loss_tokens", F.col("length"))
    if place is None:
        return pack(pieces.drop("place"), limits).drop("loss_tokens")
    return pack(pieces, limits, ["place", "start"]).drop("loss_tokens")
