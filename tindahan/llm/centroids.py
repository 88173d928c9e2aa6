"""K-means over whole-number vectors with a distance matrix that is updated, not computed anew.

Every vector keeps its exact inner products with all centroids. When centroids
move, the products change only by the vector's components where a centroid
changed, so a round adds those differences and takes the nearest centroid
again; late rounds, in which little moves, touch few components. Each round's
state is a table in shared storage, from which a lost executor's part is read
again. Only the centroids, a fixed number of vectors, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import local_rows, stored
from tindahan.llm.vectors import matrix, products, scaled

#: The state of a vector: its components, squared length, products with the centroids, and nearest centroid.
STATE = "vec_id bigint, vector array<int>, length bigint, products array<bigint>, cluster int, distance bigint"
ARROW_STATE = pa.schema([
    ("vec_id", pa.int64()), ("vector", pa.list_(pa.int32())), ("length", pa.int64()),
    ("products", pa.list_(pa.int64())), ("cluster", pa.int32()), ("distance", pa.int64()),
])


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def advance(state: DataFrame, centroids: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """The state under new ``centroids``, which differ by ``moved`` from those of ``state`` (None: no products yet)."""
    size = (centroids**2).sum(axis=1)
    k, dimensions = centroids.shape

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"), dimensions)
            if moved is None:
                length, dots = (vectors**2).sum(axis=1), products(vectors, centroids)
            else:
                length, dots = batch.column("length").to_numpy(), matrix(batch.column("products"), k).copy()
                for c in np.flatnonzero(moved.any(axis=1)):
                    at = np.flatnonzero(moved[c])
                    dots[:, c] += products(vectors[:, at], moved[c : c + 1, at])[:, 0]
            apart = size - 2 * dots
            nearest = apart.argmin(axis=1)
            distance = length + apart[np.arange(len(apart)), nearest]
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("vector"), pa.array(length), _lists(dots, pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance)],
                schema=ARROW_STATE,
            )

    return state.mapInArrow(assign, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster's vectors; an empty cluster keeps its centroid."""
    sums = state.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("vector")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]).alias("sums")
    )
    new = centroids.copy()
    for row in sums.collect():
        new[row["cluster"]] = [int(s) // row["n"] for s in row["sums"]]
    return new


def cluster(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    scale: int = 64,
    dimensions: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors: ``vec_id``, ``cluster`` and ``distance`` (squared, to the final centroid), and the centroids.

    Components become ``floor(scale * x)``. The ``k`` vectors whose ids hash
    lowest with ``seed`` are the first centroids; each round assigns all
    vectors to the nearest (ties: the smaller number) and moves the centroids
    to the rounded-down means. Vectors that are null, of another length, or
    hold a null or non-finite component are left out. Repeated rows count each
    on its own; a null id is clustered like any other but starts no centroid
    while others can. With fewer than ``k`` vectors there are fewer centroids;
    an empty table gives an empty result. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = stored(scaled(rows, "vector", scale, dimensions), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = [r["vector"] for r in usable.orderBy(order, "vector").limit(k).collect()]
    if not first:
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, dimensions), np.int64)
    centroids = np.array(first, np.int64)
    state = stored(advance(usable, centroids, None), "distances")
    for _ in range(rounds):
        new = means(state, centroids)
        state, centroids = stored(advance(state, new, new - centroids), "distances"), new
    return state.select("vec_id", "cluster", "distance"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each cluster's and the whole table's sum of distances, and a digest of the cluster's centroid."""
    per_cluster = {r["cluster"]: int(r["sum"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    facts = [
        {
            "cluster": c, "cluster_inertia": inertia, "inertia": sum(per_cluster.values()),
            "centroid_sha256": hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest(),
        }
        for c, inertia in per_cluster.items()
    ]
    table = local_rows(assigned.sparkSession, facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
