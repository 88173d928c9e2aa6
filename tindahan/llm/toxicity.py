"""Toxicity scores from a small convolutional text classifier.

Words are hashed and looked up in a table of embeddings; filters over one, two
and three words in a row slide over the whole text, and the strongest response
of each filter anywhere in it decides. A single insult in a long text therefore
counts as much as in a short one. The network learns from all labelled texts,
however long, but for one in four. These set the score at which a text counts as
toxic, for each language, told from the text itself.

Labelled texts are dealt into shares that one task can hold. The first share
trains the network from scratch; then all shares go on from there side by side,
and the mean of what each has learnt is the next network.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import stored

#: Texts and words in a share of the labelled texts, about.
SHARE_TEXTS, SHARE_WORDS = 8000, 20_000_000
#: Learnt texts that must hold a word before it gets an embedding of its own; the most common words that do.
MIN_TEXTS, VOCABULARY = 4, 30_000
#: Size of an embedding, filters of each width, and the widths in words.
SIZE, FILTERS, WIDTHS = 12, 6, (1, 2, 3)
#: Texts that the first share is trained on, repeats counted, and how often it is gone through at most.
FIRST_TEXTS, MOST_PASSES = 32_000, 50
#: Texts in a gradient step, and how far a step goes.
TEXTS_AT_ONCE, RATE = 32, 0.05
#: Times that all shares are then learnt from, and weights that are averaged together.
ROUNDS, BLOCK = 2, 4096
#: One text of this many sets thresholds and is not learnt from.
CALIBRATING = 4
#: Toxic texts of a language needed to give it a threshold of its own.
MIN_TOXIC = 15
#: Steps to one unit of the network's output in which thresholds are told apart, and the largest output.
FINE, LARGEST = 256, 30
#: The score given to a text right at its language's threshold.
THRESHOLD = 0.7
#: Words of a text that are held and filtered at a time, and characters split at a time.
WORDS_AT_ONCE, CHARACTERS_AT_ONCE = 1 << 16, 1 << 20
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
SEED = 11

#: Frequent words that tell languages apart.
LANGUAGES = {
    "en": "the of and to is that it was for with are this",
    "de": "der die und das ist nicht von mit den sich ein auf",
    "es": "el los las que por con para del una como más su",
    "fr": "le les et des une dans est pour qui sur pas avec",
}
MARKS = re.compile(r"[^\w]+|_")
BREAK = re.compile(r"\s")


def word_hash(word: str) -> int:
    """Hash of a word, blind to case and to marks around or inside it; 0 for marks alone."""
    bare = MARKS.sub("", word.lower())
    return zlib.crc32(bare.encode("utf-8", "replace")) if bare else 0


def split(text: str) -> Iterator[list[str]]:
    """The words of a text, in lists of bounded length."""
    at = 0
    while at < len(text):
        stop = BREAK.search(text, at + CHARACTERS_AT_ONCE)
        end = stop.start() if stop else len(text)
        yield text[at:end].split()
        at = end


class Remembered(dict):
    """Number of each word, worked out once per worker: its hash, or its place in a vocabulary (0: not there)."""

    def __init__(self, places: dict[int, int] | None = None):
        super().__init__()
        self.places = places

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = word_hash(word)
        if self.places is not None:
            number = self.places.get(number, 0)
        self[word] = number
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        kind = np.int64 if self.places is None else np.int32
        parts = [np.fromiter(map(self.__getitem__, words), kind, len(words)) for words in split(text or "")]
        return np.concatenate(parts) if parts else np.zeros(0, kind)


@dataclass(frozen=True)
class Model:
    """The hashes that have an embedding, the embeddings, the network's weights, and a threshold per language."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    thresholds: np.ndarray

    def places(self) -> dict[int, int]:
        return {h: i + 1 for i, h in enumerate(self.hashes.tolist())}

    def language_of_place(self) -> np.ndarray:
        known = self.places()
        of = np.zeros(len(self.hashes) + 1, np.int8)
        for n, words in enumerate(LANGUAGES.values(), 1):
            of[[known[word_hash(w)] for w in words.split()]] = n
        return of

    def output_of(self, table: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
        """The network's output for each text; ``table`` holds the ``contributions`` of its words."""
        return np.maximum(strongest(table, self.bias.astype(np.float32), texts), 0) @ self.output[:-1] + self.output[-1]


def responses(table: np.ndarray, bias: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Response of every filter at every word. ``table``: what each word adds at each place under a filter.

    ``words`` ends with as many empty words as a filter reaches beyond the first.
    """
    n = len(words) - len(table) + 1
    total = table[0][words[:n]] + bias
    for offset in range(1, len(table)):
        total += table[offset][words[offset : n + offset]]
    return total


def contributions(embeddings: np.ndarray, filters: np.ndarray) -> np.ndarray:
    return np.einsum("ve,oef->ovf", embeddings, filters, optimize=True).astype(np.float32)


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, parted by empty words, and where each starts and ends; an empty text is one empty word."""
    gap = np.zeros(max(WIDTHS), np.int32)
    words = np.concatenate([x for t in texts for x in (t if len(t) else gap[:1], gap)])
    lengths = np.array([max(len(t), 1) for t in texts])
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    return words, np.column_stack([starts, starts + lengths])


def strongest(table: np.ndarray, bias: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """The strongest response of every filter in each text, however long."""
    pieces = [t[at : at + WORDS_AT_ONCE + max(WIDTHS) - 1] for t in texts for at in range(0, max(len(t), 1), WORDS_AT_ONCE)]
    of_text = np.cumsum([0] + [max(1, -(-len(t) // WORDS_AT_ONCE)) for t in texts])
    found = []
    at = 0
    while at < len(pieces):
        end, held = at, 0
        while end < len(pieces) and (end == at or held + len(pieces[end]) <= WORDS_AT_ONCE):
            held += len(pieces[end])
            end += 1
        words, spans = laid_out(pieces[at:end])
        found.append(np.maximum.reduceat(responses(table, bias, words), spans.ravel(), axis=0)[::2])
        at = end
    return np.maximum.reduceat(np.concatenate(found), of_text[:-1], axis=0)


def languages(of_place: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Number of each text's language: that of most of its frequent words; 0 without any."""
    counts = np.array([np.bincount(of_place[t], minlength=len(LANGUAGES) + 1)[1:] for t in texts])
    return np.where(counts.any(axis=1), counts.argmax(axis=1) + 1, 0)


def peaks(table: np.ndarray, bias: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in a text every filter responds most, and how much. ``words`` ends as for ``responses``."""
    where, most = np.zeros(len(bias), int), np.full(len(bias), -np.inf)
    for at in range(0, len(words) - len(table) + 1, WORDS_AT_ONCE):
        response = responses(table, bias, words[at : at + WORDS_AT_ONCE + len(table) - 1])
        here = response.argmax(axis=0)
        found = response[here, np.arange(len(bias))]
        where, most = np.where(found > most, at + here, where), np.maximum(found, most)
    return where, most


def reach() -> np.ndarray:
    """1 for the places that a filter of each width looks at, 0 for those beyond."""
    return (np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS)).astype(float)[:, None, :]


def untrained(words: int) -> list[np.ndarray]:
    """Embeddings, filters, bias and output weights to start from."""
    rng = np.random.default_rng(SEED)
    total = FILTERS * len(WIDTHS)
    embeddings = rng.normal(0, 0.1, (words + 1, SIZE))
    embeddings[0] = 0
    filters = rng.normal(0, 0.3, (max(WIDTHS), SIZE, total)) * reach()
    return [embeddings, filters, np.full(total, 0.1), np.append(rng.normal(0, 0.3, total), 0.0)]


def train(weights: list[np.ndarray], squares: list[np.ndarray], texts: list[np.ndarray], toxic: np.ndarray, passes: int) -> None:
    """Adaptive gradient steps on the log loss, in place. ``squares``: sums of the squared steps so far."""
    embeddings, filters, bias, output = weights
    rng, looked_at, gap = np.random.default_rng(SEED), reach(), np.zeros(max(WIDTHS), np.int32)
    drawn = np.concatenate([rng.permutation(len(texts)) for _ in range(passes)])
    for at in range(0, len(drawn), TEXTS_AT_ONCE):
        some = drawn[at : at + TEXTS_AT_ONCE]
        # Only words of these texts are looked up and changed; the first is the empty word.
        kinds, laid = np.unique(np.concatenate([x for i in some for x in (texts[i], gap)]), return_inverse=True)
        own = embeddings[kinds]
        table, floor = contributions(own, filters), bias.astype(np.float32)
        under, peak, start = [], [], 0
        for length in [len(texts[i]) for i in some]:
            words = laid[start : start + max(length, 1) + len(filters) - 1]
            where, most = peaks(table, floor, words)
            under.append([words[where + offset] for offset in range(len(filters))])
            peak.append(most)
            start += length + len(gap)
        under, peak = np.array(under), np.maximum(peak, 0).astype(float)
        error = (1 / (1 + np.exp(-(peak @ output[:-1] + output[-1]))) - toxic[some]) / len(some)
        back = error[:, None] * output[:-1] * (peak > 0)
        steps = [np.zeros_like(own), np.zeros_like(filters), back.sum(axis=0), np.append(error @ peak, error.sum())]
        for offset in range(len(filters)):
            np.add.at(steps[0], under[:, offset], back[:, :, None] * filters[offset].T)
            steps[1][offset] = np.einsum("tfe,tf->ef", own[under[:, offset]], back)
        steps[0][0] = 0
        steps[1] *= looked_at
        for weight, square, step, rows in zip(weights, squares, steps, (kinds, ..., ..., ...), strict=True):
            square[rows] += step**2
            weight[rows] -= RATE * step / np.sqrt(square[rows])


def flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def learn_from_shares(shares: DataFrame, hashes: np.ndarray, weights: list[np.ndarray], squares: list[np.ndarray], texts: int) -> None:
    """Train on each of the ``shares`` on its own, then move the weights by the mean of what was learnt.

    Each share is gone through until ``texts`` have been seen, at least once. A
    weight counts only where it changed, so that a word in few shares is learnt as well.
    """

    def learnt(table: pa.Table) -> pa.Table:
        places = [places_of(hashes, np.frombuffer(w, np.uint32)) for w in table["words"].to_pylist()]
        order = sorted(range(len(places)), key=lambda i: (table["doc_id"][i].as_py(), table["label"][i].as_py(), places[i].tobytes()))
        new, new_squares = [w.copy() for w in weights], [q.copy() for q in squares]
        toxic = table["label"].to_numpy().astype(float)[order]
        train(new, new_squares, [places[i] for i in order], toxic, min(MOST_PASSES, -(-texts // len(places))))
        change = np.stack([flat(new) - flat(weights), flat(new_squares) - flat(squares)])
        blocks = [change[:, at : at + BLOCK].tobytes() for at in range(0, change.shape[1], BLOCK)]
        share = np.full(len(blocks), table["share"][0].as_py())
        return pa.table({"share": pa.array(share, pa.int64()), "block": pa.array(np.arange(len(blocks))), "change": pa.array(blocks, pa.binary())})

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        total, changed = 0, 0
        for change in rows.sort_values("share")["change"]:
            one = np.frombuffer(change).reshape(2, -1)
            total, changed = total + one, changed + (one[1] > 0)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "change": [(total / np.maximum(changed, 1)).tobytes()]})

    changes = shares.groupBy("share").applyInArrow(learnt, "share bigint, block bigint, change binary")
    means = changes.groupBy("block").applyInPandas(mean, "block bigint, change binary").collect()
    change = np.concatenate([np.frombuffer(r["change"]).reshape(2, -1) for r in sorted(means, key=lambda r: r["block"])], axis=1)
    for arrays, moved in ((weights, change[0]), (squares, change[1])):
        ends = np.cumsum([a.size for a in arrays])
        for array, part in zip(arrays, np.split(moved, ends[:-1]), strict=True):
            array += part.reshape(array.shape)


def places_of(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word hash in the vocabulary, from 1; 0 for others."""
    at = np.searchsorted(hashes, words).clip(max=len(hashes) - 1)
    return np.where(hashes[at] == words, at + 1, 0).astype(np.int32)


def best_threshold(counts: pd.DataFrame) -> float:
    """The threshold with the best balance of precision and recall, halfway between two outputs.

    ``counts``: ``texts`` and how many of them are ``toxic`` for each ``step`` of the output.
    """
    falling = counts.groupby("step")[["texts", "toxic"]].sum().sort_index(ascending=False)
    balance = 2 * falling["toxic"].cumsum() / (falling["texts"].cumsum() + falling["toxic"].sum())
    at, steps = int(np.argmax(balance)), falling.index.to_numpy()
    return float(steps[at] + steps[at + 1]) / 2 / FINE if at + 1 < len(steps) else float(steps[at]) / FINE - 1


def vocabulary(hashed: DataFrame) -> np.ndarray:
    """Hashes of the most common words by the number of texts that hold them, and of those that tell languages apart."""

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.unique(np.frombuffer(w.as_py(), np.uint32)) for w in batch.column(0)]
            kinds, counts = np.unique(np.concatenate(texts) if texts else np.zeros(0, np.uint32), return_counts=True)
            yield pa.record_batch({"word": pa.array(kinds.astype(np.int64)), "texts": pa.array(counts.astype(np.int64))})

    counts = hashed.select("words").mapInArrow(held, "word bigint, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))
    common = counts.where((F.col("texts") >= MIN_TEXTS) & (F.col("word") > 0)).orderBy(F.desc("texts"), "word").limit(VOCABULARY)
    always = [word_hash(w) for words in LANGUAGES.values() for w in words.split()]
    return np.unique(np.array([r["word"] for r in common.collect()] + always, np.uint32))


def fit(labelled: DataFrame) -> Model:
    """Learn from all rows of ``doc_id``, ``text`` and ``label`` (0 or 1). Without a text of each label all scores are equal."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered()
        for batch in batches:
            words = [known.numbers(t.as_py()).astype(np.uint32).tobytes() for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "words": pa.array(words, pa.binary()), "label": batch.column(2)})

    rows = labelled.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("label").cast("int").alias("label"))
    known = stored(rows.mapInArrow(hashed, "doc_id bigint, words binary, label int"), "labelled")
    dealt = F.xxhash64("doc_id")
    calibrating = F.pmod(dealt, F.lit(CALIBRATING)) == 0
    learning = known.where(~calibrating)
    size = learning.agg(
        F.count(F.lit(1)).alias("texts"), (F.sum(F.length("words").cast("bigint")) / 4).alias("words"), F.countDistinct("label").alias("labels")
    ).first()
    hashes = vocabulary(known)
    weights = untrained(len(hashes))
    if size["labels"] < 2:
        return Model(hashes, *[np.zeros_like(w) for w in weights], np.full(len(LANGUAGES) + 1, 1.0))
    squares = [np.full_like(w, 1e-4) for w in weights]
    shares = max(1, round(size["texts"] / SHARE_TEXTS), round(size["words"] / SHARE_WORDS))
    parted = learning.withColumn("share", F.pmod(F.floor(dealt / CALIBRATING), F.lit(shares)))
    learn_from_shares(parted.where("share = 0"), hashes, weights, squares, FIRST_TEXTS)
    for _ in range(ROUNDS if shares > 1 else 0):
        learn_from_shares(parted, hashes, weights, squares, 1)
    fitted = Model(hashes, *weights, np.zeros(len(LANGUAGES) + 1))
    return replace(fitted, thresholds=thresholds(known.where(calibrating), fitted))


def thresholds(judged: DataFrame, model: Model) -> np.ndarray:
    """The threshold of each language; one with few toxic texts gets that of all texts."""
    table, of_place = contributions(model.embeddings, model.filters), model.language_of_place()

    def stepped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [places_of(model.hashes, np.frombuffer(w.as_py(), np.uint32)) for w in batch.column(0)]
                step = np.rint(np.clip(model.output_of(table, texts), -LARGEST, LARGEST) * FINE).astype(np.int64)
                yield pa.record_batch({"language": pa.array(languages(of_place, texts).astype(np.int64)), "step": pa.array(step), "label": batch.column(1)})

    steps = judged.select("words", "label").mapInArrow(stepped, "language bigint, step bigint, label int")
    counts = steps.groupBy("language", "step").agg(F.count(F.lit(1)).alias("texts"), F.sum("label").alias("toxic")).toPandas()
    overall = best_threshold(counts) if counts["toxic"].sum() else 0.0
    by_language = [counts[counts["language"] == n] for n in range(len(LANGUAGES) + 1)]
    return np.array([best_threshold(c) if c["toxic"].sum() >= MIN_TOXIC else overall for c in by_language])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``language`` (null if none is told) and ``score`` from 0 to 1; 0.7 is the threshold of every language."""
    table = contributions(model.embeddings, model.filters)
    names, level = [None, *LANGUAGES], np.log(THRESHOLD / (1 - THRESHOLD))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, of_place = Remembered(model.places()), model.language_of_place()
        for batch in batches:
            texts = [known.numbers(t.as_py()) for t in batch.column(1)]
            if not texts:
                continue
            language = languages(of_place, texts)
            chance = 1 / (1 + np.exp(-np.clip(model.output_of(table, texts) - model.thresholds[language] + level, -30, 30)))
            yield pa.record_batch({"doc_id": batch.column(0), "language": pa.array([names[n] for n in language], pa.string()), "score": pa.array(chance)})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col))
    return rows.mapInArrow(scored, "doc_id bigint, language string, score double")


def learn_and_score(docs: DataFrame, labels: DataFrame, held_out: Column, label_col: str = "toxic") -> DataFrame:
    """Fit on all labelled documents outside ``held_out`` (a condition on ``doc_id``) and score all, whole texts.

    A null text is empty, and an empty text has a score like any other.
    Repeated rows are scored each on its own; a null id is scored but never
    learnt from, nor is a null label. Only the text is looked at; other columns
    play no part. An empty table gives an empty result.
    """
    known = labels.where(~held_out & F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).alias("label"))
    # Labels are hashed in each task, so texts are never sorted, however many labels there are.
    texts = docs.where(~held_out).select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id")
    return score(docs, fit(texts)).withColumn("held_out", held_out)
