"""Quality scores for texts: a Gaussian kernel over document statistics, fitted as a ridge regression.

Random Fourier features turn the kernel into a fixed number of cosines, so the
fit needs only sums over labelled documents: each partition adds up its share
of the normal equations, and a matrix of that fixed size is solved. Isotonic
regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.llm.line_quality import SYMBOLS, solid_length, words_of
from tindahan.llm.tables import WHITE, bind, stored, without

#: Cosines that stand for the kernel, its width in standard deviations, and the ridge penalty per document.
COSINES, WIDTH, RIDGE = 256, 3.0, 1e-4
#: Numbers that describe a text.
STATISTICS = 11
#: Raw scores are calibrated in steps of one part in this many.
STEPS = 1000
SEED = 7


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text; a null text is empty. All are bounded or logarithmic."""
    text = F.coalesce(text, F.lit(""))
    solid = F.greatest(solid_length(text), F.lit(1))

    def share(found: Column) -> Column:
        return found / solid

    def count(chars: str) -> Column:
        return F.length(text) - F.length(without(text, chars))

    words = bind(
        words_of(text),
        lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("kinds"), F.size(F.array_distinct(F.transform(w, F.length))).alias("lengths")),
    )
    uppers = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))
    return {
        "words": words,
        "uppers": share(uppers),
        "symbols": share(count(SYMBOLS)),
        "marks": share(count("!?")),
        "stops": share(count(".,;:")),
        "digits": share(count("0123456789")),
        "lines": F.log1p(count("\n")),
        "white": count(WHITE) / F.greatest(F.length(text), F.lit(1)),
    }


def described(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``features``, an array of doubles, for every row."""
    stats = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *[c.alias(n) for n, c in statistics(F.col(text_col)).items()])
    n = F.greatest(F.col("words.n"), F.lit(1))
    numbers = [
        F.log1p("words.n"), F.log1p("words.kinds"), F.col("words.kinds") / n, F.col("words.lengths") / F.sqrt(n),
        F.col("uppers"), F.col("symbols"), F.col("marks"), F.col("stops"), F.col("digits"), F.col("lines"), F.col("white"),
    ]
    return stats.select("doc_id", F.array(*[x.cast("double") for x in numbers]).alias("features"))


@dataclass(frozen=True)
class Model:
    """Scales of the statistics, the random directions, the ridge weights, and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def cosines(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.sqrt(2 / COSINES) * np.cos(z @ self.directions + self.phases), np.ones(len(z))])

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.cosines(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(features), self.edges, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(weight: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Least-squares rising fit to weighted values: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for w, v in zip(weight, value, strict=True):
        pools.append([w, v, 1])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            w2, v2, n2 = pools.pop()
            w1, v1, n1 = pools.pop()
            pools.append([w1 + w2, (w1 * v1 + w2 * v2) / (w1 + w2), n1 + n2])
    return np.repeat([p[1] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame) -> Model:
    """Fit to rows of ``features`` and ``label`` (0 or 1). Without a row, or with one label only, scores are constant."""
    labelled = stored(labelled.where("label in (0, 1)").select("features", F.col("label").cast("double").alias("label")), "labelled")
    if labelled.isEmpty():
        flat = np.zeros(STATISTICS)
        return Model(flat, flat + 1, np.zeros((STATISTICS, COSINES)), np.zeros(COSINES), np.zeros(COSINES + 1), np.ones(1), np.full(1, 0.5))
    columns = [F.col("features")[i] for i in range(STATISTICS)]
    moments = labelled.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    mean, scale = np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:])
    rng = np.random.default_rng(SEED)
    plain = Model(
        mean, np.where(scale > 1e-9, scale, 1), rng.normal(0, 1 / WIDTH, (STATISTICS, COSINES)), rng.uniform(0, 2 * np.pi, COSINES),
        np.zeros(COSINES + 1), np.zeros(1), np.zeros(1),
    )

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            x = plain.cosines(_matrix(batch.column(0)))
            total += np.column_stack([x.T @ x, x.T @ batch.column(1).to_numpy()])
        yield pa.record_batch({"row": pa.array(np.arange(len(total))), "sums": pa.array(list(total))})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [np.sum(rows["sums"].to_list(), axis=0)]})

    sums = labelled.mapInArrow(partial, "row bigint, sums array<double>").groupBy("row").applyInPandas(add, "row bigint, sums array<double>")
    equations = np.array([r.sums for r in sums.orderBy("row").collect()])
    n = equations[-1, -2]
    weights = np.linalg.solve(equations[:, :-1] + RIDGE * n * np.eye(COSINES + 1), equations[:, -1])
    fitted = Model(plain.mean, plain.scale, plain.directions, plain.phases, weights, plain.edges, plain.levels)

    def stepped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.rint(np.clip(fitted.raw(_matrix(batch.column(0))), -1, 2) * STEPS).astype(np.int64)
            yield pa.record_batch({"step": pa.array(step), "label": batch.column(1)})

    steps = (
        labelled.mapInArrow(stepped, "step bigint, label double").groupBy("step")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("label")).orderBy("step").toPandas()
    )
    levels = isotonic(steps["n"].to_numpy(float), steps["label"].to_numpy(float))
    return Model(plain.mean, plain.scale, plain.directions, plain.phases, weights, steps["step"].to_numpy(float) / STEPS, levels)


def score(features: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``: the probability of label 1, from 0 to 1."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(_matrix(batch.column(1))) if batch.num_rows else np.zeros(0)
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(values)})

    return features.select("doc_id", "features").mapInArrow(scored, "doc_id bigint, score double")


def learn_and_score(docs: DataFrame, labels: DataFrame, held_out: Column, label_col: str = "quality") -> DataFrame:
    """Fit on the labelled documents outside ``held_out`` (a condition on ``doc_id``) and score all.

    Only the text is described; other columns play no part. Null and empty
    texts are scored like any other. Repeated rows are scored each on its own;
    a null id is scored but never learnt from, nor is a null label.
    """
    features = stored(described(docs), "features")
    known = labels.select("doc_id", F.col(label_col).alias("label"))
    model = fit(features.where(~held_out).join(known, "doc_id"))
    return score(features, model).withColumn("held_out", held_out)
