"""Groups of near-duplicate embeddings, by a pigeonhole join over subspaces.

Two unit vectors are similar if their squared distance is small. Rotated at random and split into blocks of a
few dimensions, at least one block then has no more than its proportional share of that distance. Vectors
within that range of each other in any block are candidates; they are verified on the original values.

Equal vectors are one class. Classes are dealt into zones of bounded size, and every two zones are joined by a
task of its own, which returns sums and the local groups, not the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.components import connected_components
from repeatwise.llm.tables import read, written
from repeatwise.llm.zones import paired_zones, smallest_reached

LEAST_COSINE = 0.9
BLOCK_DIMENSIONS = 16
#: Numbers in the vectors of one zone. Larger zones mean fewer copies of each vector, and more memory of a task.
ZONE_VALUES = 1 << 20
#: Rows compared at a time; so few that their products stay in the processor's cache.
_STRIP = 64


def similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per row of `vectors`: vec_id, n_links (other vectors with that cosine at least), component_id, kept.

    `component_id` is the smallest id that links lead to. Vectors that are null, empty or zero, hold null or
    non-finite values or have no id are linked with nothing, nor are vectors of different lengths. Rows that
    repeat an id and a vector are one vector.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = written(rows.withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    classes = written(
        rows.dropna().groupBy("vector").agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies")).withColumn("length", F.size("vector")), "classes"
    )
    posted = paired_zones(classes, ["length"], "id", F.greatest(F.lit(1), F.floor(F.lit(ZONE_VALUES) / F.col("length"))), few_groups=True)
    # With a given number of partitions, Spark doesn't merge them; by their size it would, but two zones take long to compare.
    posted = posted.repartition(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "length", "low", "high")
    found = written(posted.groupBy("length", "low", "high").applyInArrow(_joiner(least_cosine), "id long, linked long, least long"), "links")

    same_id = rows.dropna().join(classes.select("vector", "id"), "vector").select("vec_id", "id")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")).unionByName(same_id.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))))
    linked = classes.join(found.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left").select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        rows.join(linked, "vector", "left")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _joiner(least_cosine: float):
    """Joins two zones, or one with itself: for each linked class the vectors linked to it and the smallest id of its local group."""

    def join(table: pa.Table) -> pa.Table:
        ids, copies, zone = (table.column(c).to_numpy() for c in ("id", "copies", "zone"))
        length = table.column("length")[0].as_py()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, length)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        first = zone == zone.min()
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        inner = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        if inner:
            right = left
        pairs = _pairs(vectors[left], vectors[right], least_cosine) if len(left) and len(right) else np.zeros((2, 0), dtype=int)
        a, b = left[pairs[0]], right[pairs[1]]
        if inner:
            a, b = a[a < b], b[a < b]
        linked = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        least = smallest_reached(ids, a, b)
        some = linked > 0
        return pa.table({"id": ids[some], "linked": linked[some].astype(np.int64), "least": least[some]})

    return join


def _pairs(left: np.ndarray, right: np.ndarray, least_cosine: float) -> np.ndarray:
    """Row numbers of all pairs of unit vectors with that cosine at least."""
    length = left.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]
    blocks = max(1, length // BLOCK_DIMENSIONS)
    # Half of a block's share of the squared distance, with room for single precision.
    budget = (1 - least_cosine) / blocks + 1e-5
    half = lambda part: (part * part).sum(axis=1, keepdims=True) / 2
    one = lambda part: np.ones((len(part), 1))
    # Two more columns make each product what is left of the budget: a.b - b.b/2 - a.a/2 + budget.
    parts = [
        (np.hstack([a, one(a), budget - half(a)]).astype(np.float32), np.ascontiguousarray(np.hstack([b, -half(b), one(b)]).T, dtype=np.float32))
        for a, b in zip(np.array_split(left @ rotation, blocks, axis=1), np.array_split(right @ rotation, blocks, axis=1), strict=True)
    ]
    found = []
    for low in range(0, len(left), _STRIP):
        most, *others = (a[low : low + _STRIP] @ b for a, b in parts)
        for rest in others:
            np.maximum(most, rest, out=most)
        i, j = np.divmod(np.flatnonzero(most >= 0), len(right))
        for at in range(0, len(i), 1 << 17):  # bounds the memory where most pairs are candidates
            x, y = i[at : at + (1 << 17)] + low, j[at : at + (1 << 17)]
            close = np.einsum("ij,ij->i", left[x], right[y]) >= least_cosine
            found.append(np.stack([x[close], y[close]]))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=int)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of `embeddings` with a cosine of 0.9 or more."""
    return similar_vectors(read(spark, folder, "embeddings"))
