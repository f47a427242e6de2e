"""Exact centroid clustering of embeddings that keeps every vector's dot products between rounds.

The squared distance of a vector to a centroid is ``|v|² - 2 v·c + |c|²``, so
the products ``v·c`` decide which centroid is nearest.  They are kept beside
each vector.  After a round only some components of some centroids differ, and
each product changes by ``v`` times just those differences.  Components are whole
numbers and so are all sums: results do not depend on the order of rows or on
how often a task is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from carefeed.llm.text import read
from carefeed.session import checkpoint_dir

#: Rounds after which the kept products are written to the checkpoint folder, which bounds what a lost executor costs.
ROUNDS_PER_CHECKPOINT = 20


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down.

    Left out are null vectors, those of another length, and those with a
    component that is null, infinite or not a number.  A component over 2^27
    would take squared distances out of the range of whole numbers
    and stops the job.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    # Numbers that are no numbers count as greater than infinity, so the test leaves them out too.
    kept = embeddings.where((F.size(x) == dimensions) & finite)
    too_large = F.raise_error(F.lit("A component is too large for exact distances; choose a smaller scale"))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    exact = F.transform(whole, lambda c: F.when(c.between(-2 ** 27, 2 ** 27), c).otherwise(too_large).cast("int"))
    return kept.select("vec_id", exact.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; fewer if there are fewer vectors."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    rows = vectors.orderBy(F.sha2(name, 256), "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def updated(vectors: DataFrame, change: np.ndarray) -> DataFrame:
    """``vec_id, vector, products`` after the centroids changed by ``change`` (one row each).

    Vectors without products get those of the change alone, as if all centroids had been zero.
    """
    moved = np.flatnonzero(change.any(axis=0))
    step = np.ascontiguousarray(change[:, moved].T)
    schema = StructType([vectors.schema["vec_id"], StructField("vector", ArrayType(IntegerType())),
                         StructField("products", ArrayType(LongType()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column("vector")
            products = _rows(vector, change.shape[1])[:, moved] @ step
            if "products" in batch.schema.names:
                products += _rows(batch.column("products"), len(change))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), vector, _lists(products, pa.int64())], names=schema.names)

    return vectors.mapInArrow(add, schema)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, their nearest centroids (the first of equally near ones) and the squared distances."""
    vectors = _rows(batch.column("vector"), centroids.shape[1])
    apart = (centroids ** 2).sum(axis=1) - 2 * _rows(batch.column("products"), len(centroids))
    cluster = apart.argmin(axis=1)
    return vectors, cluster, (vectors ** 2).sum(axis=1) + apart[np.arange(len(apart)), cluster]


def cluster_totals(products: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, component sums and summed distance of every cluster.

    Each task adds up its own vectors, so that a row per task and cluster is all that is shuffled.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            vectors, cluster, distance = _nearest(batch, centroids)
            for c in np.unique(cluster):
                mine = cluster == c
                totals[c] += np.concatenate([[mine.sum(), distance[mine].sum()], vectors[mine].sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), _lists(totals, pa.int64())], names=["cluster", "totals"])

    parts = products.mapInArrow(add, "cluster long, totals array<long>").select("cluster", F.posexplode("totals"))
    totals = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    for r in parts.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect():
        totals[r["cluster"], r["pos"]] = r["total"]
    return totals[:, 0], totals[:, 2:], totals[:, 1]


def cluster_embeddings(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                       seed: int = 3) -> DataFrame:
    """Cluster vectors around centroids by exact whole-number distances.

    Every round puts each vector to its nearest centroid and moves centroids to
    their vectors' mean, rounded down; those without vectors stay.  Returns
    ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for
    every usable vector (see :func:`whole_vectors`): its cluster and squared
    distance after the last round, that distance summed over the cluster and
    over all vectors, and the SHA-256 of the centroid's components, written as
    decimal numbers and joined by commas.

    Repeated rows and ids count as often as they occur.  With fewer vectors than
    ``clusters`` each is a centroid.  Without any there are no rows.
    """
    checkpoint_dir(embeddings.sparkSession)
    schema = StructType([embeddings.schema["vec_id"], StructField("cluster", IntegerType()),
                         *[StructField(c, LongType()) for c in ("distance", "cluster_inertia", "inertia")],
                         StructField("centroid_sha256", StringType())])
    vectors = whole_vectors(embeddings, dimensions, scale)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return embeddings.sparkSession.createDataFrame([], schema)
    products = updated(vectors, centroids).persist(StorageLevel.DISK_ONLY)
    count, sums, distances = cluster_totals(products, centroids)
    for number in range(1, rounds + 1):
        moved = np.where(count[:, None] > 0, sums // np.maximum(count, 1)[:, None], centroids)
        if (moved == centroids).all():
            break
        before, products = products, updated(products, moved - centroids)
        products = products.persist(StorageLevel.DISK_ONLY) if number % ROUNDS_PER_CHECKPOINT else products.checkpoint()
        centroids = moved
        count, sums, distances = cluster_totals(products, centroids)
        before.unpersist()
    result = _described(products, centroids, distances, schema).checkpoint()
    products.unpersist()
    return result


def _described(products: DataFrame, centroids: np.ndarray, inertia: np.ndarray, schema: StructType) -> DataFrame:
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                 pa.array(np.full(len(cluster), inertia.sum())), pa.array(names[cluster].tolist(), pa.string())],
                names=schema.names)

    return products.mapInArrow(describe, schema)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 8 clusters, after 10 rounds."""
    return cluster_embeddings(read(spark, folder, "embeddings"))
