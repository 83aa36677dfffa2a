"""Nearest vectors by cosine, found with one-bit codes under a random rotation.

Each vector is scaled to length 1 and rotated at random; its code keeps one bit
for the sign of every coordinate, packed, and a correction scalar: the inner
product of the vector with its own code. From these follow an estimate of its
cosine with any query and a bound on the error. A query takes the k-th largest
lower bound as its threshold, and only vectors whose upper bound reaches it
are compared exactly, in double precision.

Queries and vectors meet in blocks of bounded size. Each pair of blocks gives
the k nearest of its vectors, from which the k nearest of all follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .tables import stored

VECTOR_BLOCK = 1 << 15
QUERY_BLOCK = 1 << 12
QUERIES_AT_ONCE = 64
WIDTH = 4.0  # of the error bound, in standard deviations
SEED = 7


def rotation(size: int) -> np.ndarray:
    """The random orthogonal matrix for vectors of ``size`` components."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _units(x: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares stay in range.
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, and their correction scalars."""
    turned = _units(vectors) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, own: np.ndarray,
                     query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Arrays of query id, vector id and cosine: the k nearest of the block for each query.

    Rows with the same id count as one vector, the nearest of them.
    """
    size = vectors.shape[1]
    distinct, firsts = len(np.unique(ids)), None
    if distinct < len(ids):
        order = np.argsort(ids, kind="stable")
        ids, vectors, codes, own = ids[order], vectors[order], codes[order], own[order]
        firsts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    scale = (1 / (np.sqrt(size) * own)).astype(np.float32)[:, None]
    error = (WIDTH * np.sqrt(np.maximum(1 - own ** 2, 0) / own ** 2 / max(size - 1, 1))
             + 1e-5).astype(np.float32)[:, None]
    units, query_units = _units(vectors), _units(queries)
    turned = (query_units @ rotation(size)).astype(np.float32).T
    out: list[tuple] = []
    for lo in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(lo, lo + QUERIES_AT_ONCE)
        estimate = signs @ turned[:, some] * scale
        estimate[ids[:, None] == query_ids[None, some]] = -np.inf  # not its own neighbour
        lower = estimate - error
        if firsts is not None:
            lower = np.maximum.reduceat(lower, firsts, axis=0)
        least = np.partition(lower, -k, axis=0)[-k] if distinct > k else np.full(
            lower.shape[1], -np.inf, np.float32)
        hopeful = (estimate + error >= least) & (estimate > -np.inf)
        for j in range(hopeful.shape[1]):
            at = np.flatnonzero(hopeful[:, j])
            cosine = (units[at] * query_units[lo + j]).sum(1)
            best = np.lexsort((ids[at], -cosine))
            if firsts is not None:
                best = best[np.sort(np.unique(ids[at[best]], return_index=True)[1])]
            best = best[:k]
            out.append((np.full(len(best), query_ids[lo + j]), ids[at[best]], cosine[best]))
    return [np.concatenate(x) for x in zip(*out)]


def build_index(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Every usable vector with its code: id, vector, size, code and own.

    Vectors that are null, empty or zero, or that hold a null or non-finite component,
    take no part, nor do rows without an id.
    """
    x: Column = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(
        "array<double>").alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists(x, lambda v: v != 0))

    def add_codes(batches):
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                codes, own = encode(_matrix(rows["vector"]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(own)], ["id", "vector", "size", "code", "own"])

    return usable.withColumn("size", F.size("vector")).mapInArrow(
        add_codes, "id long, vector array<double>, size int, code binary, own double")


def search(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of every query: query_id, rank, vec_id and score.

    ``queries`` is a part of ``index`` (which is best stored first). Vectors
    are compared with those of the same length only, and never with rows of
    their own id. Ties go to the smaller id; repeated ids count as one vector,
    the nearest. With fewer than k vectors, all are returned.
    """
    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("size").agg(F.ceil(F.count("*") / size).alias(name))

    # One row for each length of vector.
    sizes = stored(blocks(index, VECTOR_BLOCK, "parts").join(
        blocks(queries, QUERY_BLOCK, "query_parts"), "size"), "search-blocks")
    part, query_part = F.pmod(F.xxhash64("id"), "parts"), F.pmod(F.xxhash64("id"), "query_parts")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    left = index.join(sizes, "size").withColumn("part", part).withColumn(
        "query_part", every("query_parts")).drop("parts", "query_parts")
    right = queries.select("id", "vector", "size").join(sizes, "size").select(
        F.col("id").alias("query_id"), F.col("vector").alias("query"), F.col("size").alias("of_size"),
        query_part.alias("of_query_part"), every("parts").alias("of_part"))

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(rows) and len(asked):
            rows, asked = rows.combine_chunks(), asked.combine_chunks()
            codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8)
            found = nearest_in_block(
                rows["id"].to_numpy(), _matrix(rows["vector"].chunk(0)),
                codes.reshape(len(rows), -1), rows["own"].to_numpy(), asked["query_id"].to_numpy(),
                _matrix(asked["query"].chunk(0)), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    near = (left.groupBy("size", "part", "query_part")
            .cogroup(right.groupBy("of_size", "of_part", "of_query_part"))
            .applyInArrow(compare, "query_id long, vec_id long, score double"))
    best = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
