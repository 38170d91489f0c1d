"""K-means over whole-number vectors, exact and repeatable on any layout of the rows.

Dimensions are cut into blocks.  The vectors of a chunk of rows are stored as a
dictionary of the distinct subvectors of each block and one code per vector and
block; nothing is lost.  In each round a chunk works out the distance of every
subvector to every centroid once, and a vector's distance is the sum of what
its codes point to.  Chunks hold a bounded number of rows, so their
dictionaries are bounded too; copies of a vector add only codes.

The chunks lie in the shared work folder.  Only the sums of each cluster, one
number for each of its dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import fresh_dir
from martlake.sources.extracts import read_extract

BLOCK = 2
# Distances between vectors with larger components could pass 64 bits.
LARGEST = 2**26
COUNT, INERTIA = -1, -2


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` with ``floor(scale * x)`` for each component.

    Leaves out vectors that are NULL or of another length, and those with a
    component that is NULL, not finite, or 2**26 or more after scaling.
    """
    vector = F.transform(vectors[f"`{vector_column}`"], lambda x: x.cast("double") * scale)
    rows = vectors.select(vectors[f"`{id_column}`"].alias("id"), vector.alias("vector")).where(
        (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
    return rows.select("id", F.transform("vector", lambda x: F.floor(x)).alias("vector"))


def _subvectors(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a block, and for each row which of them it is."""
    first, codes = np.zeros(1, np.int64), np.zeros(len(block), np.int64)
    for column in block.T:
        _, own = np.unique(column, return_inverse=True)
        _, first, codes = np.unique(codes * (own.max() + 1) + own, return_index=True, return_inverse=True)
    return block[first], codes


def _encoder(dimensions: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            table = batch.column("vector").flatten().to_numpy().reshape(n, dimensions)
            parts = [_subvectors(table[:, at: at + BLOCK]) for at in range(0, dimensions, BLOCK)]
            words = [np.ascontiguousarray(w).ravel() for w, _ in parts]
            codes = np.concatenate([c for _, c in parts]).astype(np.int32)

            def lists(values, sizes) -> pa.Array:
                inner = pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), values)
                return pa.ListArray.from_arrays([0, len(inner)], inner)

            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, n], batch.column("id")),
                 lists(np.concatenate(words), [len(w) for w in words]), lists(codes, [n] * len(parts))],
                ["ids", "words", "codes"])
    return encode


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
    """For each chunk: ids, blocks of (subvectors, codes), nearest centroids and distances."""
    for ids, words, codes in zip(*(batch.column(c) for c in ("ids", "words", "codes"))):
        total, blocks = np.zeros((len(ids), len(centroids)), np.int64), []
        for i, (block, code) in enumerate(zip(words.values, codes.values)):
            part = centroids[:, i * BLOCK: (i + 1) * BLOCK]
            block = block.values.to_numpy().reshape(-1, part.shape[1])
            code = code.values.to_numpy()
            total += ((block[:, None] - part) ** 2).sum(axis=2)[code]
            blocks.append((block, code))
        nearest = total.argmin(axis=1)
        yield ids.values, blocks, nearest, total[np.arange(len(total)), nearest]


def _totals(centroids: np.ndarray):
    """Sums of each cluster and dimension, with its rows and summed distances as two more places."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        for batch in batches:
            rows = []
            for _, blocks, nearest, distance in _assigned(batch, centroids):
                place = 0
                for block, code in blocks:
                    uses = np.bincount(nearest * len(block) + code, minlength=k * len(block)).reshape(k, -1)
                    for sums in (uses @ block).T:
                        rows += [(c, place, s) for c, s in enumerate(sums.tolist())]
                        place += 1
                for c in np.unique(nearest).tolist():
                    own = distance[nearest == c].tolist()
                    rows += [(c, COUNT, len(own)), (c, INERTIA, sum(own))]
            if rows:
                cluster, place, total = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(total, pa.decimal128(38, 0))],
                    ["cluster", "place", "total"])
    return add


def _members(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, nearest, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *,
                    dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    Components become ``floor(scale * x)`` (see ``whole_vectors`` for what is
    left out).  The first centroids are the vectors with the smallest SHA-256
    of ``seed:id``.  Each round moves a centroid to the floor of its vectors'
    mean; one without vectors stays.  Ties go to the smaller number.

    Returns ``id``, ``cluster`` and ``distance`` (squared) for each vector, and
    ``cluster``, ``size``, ``inertia`` (summed distances; NULL beyond 64 bits)
    and ``centroid`` for each cluster.  Repeated rows each count; a NULL id
    hashes like an empty one.  Fewer vectors than ``clusters`` give as many
    centroids as there are vectors, none gives two empty tables.  Other columns
    are left out.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_column, vector_column, dimensions, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    seeds = whole.orderBy(key, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in seeds], np.int64).reshape(-1, dimensions)

    kind = whole.schema["id"].dataType.simpleString()
    folder = fresh_dir(spark, "vector-chunks")
    schema = f"ids array<{kind}>, words array<array<bigint>>, codes array<array<int>>"
    whole.mapInArrow(_encoder(dimensions), schema).write.parquet(folder)
    chunks = spark.read.schema(schema).parquet(folder)

    def totals() -> dict[tuple[int, int], int]:
        sums = chunks.mapInArrow(_totals(centroids), "cluster int, place int, total decimal(38,0)")
        return {(r[0], r[1]): int(r[2]) for r in sums.groupBy("cluster", "place").agg(F.sum("total")).collect()}

    for _ in range(rounds):
        sums = totals()
        centroids = np.array([[sums[c, i] // sums[c, COUNT] for i in range(dimensions)] if (c, COUNT) in sums
                              else old.tolist() for c, old in enumerate(centroids)], np.int64).reshape(-1, dimensions)
    sums = totals()
    inertia = [sums.get((c, INERTIA), 0) for c in range(len(centroids))]
    table = [(c, sums.get((c, COUNT), 0), inertia[c] if inertia[c] < 2**63 else None, centroid)
             for c, centroid in enumerate(centroids.tolist())]
    return (chunks.mapInArrow(_members(centroids), f"id {kind}, cluster int, distance bigint"),
            spark.createDataFrame(table, "cluster int, size bigint, inertia bigint, centroid array<bigint>"))


def run_centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding of the folder, with the quality of the clusters and a digest of their centroids."""
    members, clusters = cluster_vectors(read_extract(spark, folder, "embeddings"))
    whole = clusters.agg(F.try_sum("inertia").alias("inertia"))
    # One row for each of the 16 clusters.
    clusters = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"),
                               F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")).join(whole)
    return members.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
