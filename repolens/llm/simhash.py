"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's 64-bit fingerprint takes each bit from the majority of its
shingle hashes. Two documents are linked when their fingerprints differ in at
most ``radius`` bits, and a group is everything reachable over links.

Distinct fingerprints are laid out in tiles by the population counts of their
two halves. Two fingerprints differ in at least as many bits as their counts
do, so a tile only meets tiles whose counts lie within the radius; inside a
pair of large tiles the same test is repeated on quarters and eighths. What is
left is compared with exclusive-or and bit counts. Tiles are cut into chunks of
bounded size, and a task reports a spanning forest of the links that it finds,
not every pair, so that a large group of copies stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from .tables import stored

SEED = 42  # of the shingle hash
HASHES_AT_ONCE = 1 << 18  # of one text, when bits are counted
CHUNK_ROWS = 1 << 15  # fingerprints of a tile that are handled together
DIRECT_PAIRS = 1 << 18  # comparisons made at once without looking for a finer tile


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as an unsigned 64-bit number.

    Only A-Z are lower-cased, words are separated by ASCII white space, and
    repeated shingles count as often as they occur. A text with fewer words
    than a shingle is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], gaps + 1))[:n]
    ends = np.concatenate((gaps, [len(joined)]))[-n:]
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, HASHES_AT_ONCE):
        hi = lo + HASHES_AT_ONCE
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[lo:hi].tolist(), ends[lo:hi].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    majority = np.packbits(2 * ones > n, bitorder="little")
    return int(majority.view(np.uint64)[0])


def fingerprint_column(text: str, shingle_words: int):
    """The fingerprint of column ``text`` as a signed long with the same bits."""
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle_words) for t in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))
    return F.arrow_udf(of, "long")(text)


def _parts(values: np.ndarray, bits: int) -> np.ndarray:
    """Population counts of each part of ``bits`` bits, one row per value."""
    return np.bitwise_count(values.view(f"u{bits // 8}").reshape(len(values), -1)).astype(np.int16)


def _tiles(values: np.ndarray, at: np.ndarray, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The finer tiles of the rows ``at``: their population counts and their rows."""
    keys, which = np.unique(_parts(values[at], bits), axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    cuts = np.cumsum(np.bincount(which.ravel()))[:-1]
    return keys, np.split(at[order], cuts)


def _links(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with at most ``radius`` differing bits between a[i] and b[j]."""
    todo = [(np.arange(len(a)), np.arange(len(b)), 16)]
    while todo:
        i, j, bits = todo.pop()
        if len(i) * len(j) > 16 * DIRECT_PAIRS and bits >= 8:
            (ka, ia), (kb, jb) = _tiles(a, i, bits), _tiles(b, j, bits)
            for key, rows in zip(ka, ia):
                near = np.flatnonzero(np.abs(kb - key).sum(1) <= radius)
                todo += [(rows, jb[k], bits // 2) for k in near]
            continue
        step = max(1, DIRECT_PAIRS // len(j))
        for lo in range(0, len(i), step):
            rows = i[lo:lo + step]
            x, y = np.nonzero(np.bitwise_count(a[rows, None] ^ b[j]) <= radius)
            if len(x):
                yield rows[x], j[y]


def _forest(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join the same nodes as (i, j): each node to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate((i, j)), return_inverse=True)
    i, j = ends[:len(i)], ends[len(i):]
    low = np.arange(len(nodes))
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    moved = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[moved], nodes[low[moved]]


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect what is within ``radius`` between two tiles (or within one)."""
    both = np.concatenate((a, b))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for i, j in _links(a, b, radius):
        edge = _forest(i, j + len(a))
        found.append(edge)
        size += len(edge[0])
        if size > 4 * len(both):  # many rounds found the same groups: merge them
            found = [_forest(*map(np.concatenate, zip(*found)))]
            size = len(found[0][0])
    if not found:
        return np.empty((0, 2), np.uint64)
    i, j = _forest(*map(np.concatenate, zip(*found)))
    return np.stack((both[i], both[j]), 1)


def near_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints that differ in at most ``radius`` bits.

    ``distinct`` has column fp (long) without repeats. The result has src and
    dst; it holds a connected subset of the links of each group, not all.
    """
    half = 0xFFFFFFFF
    placed = distinct.select(
        "fp", F.bit_count(F.col("fp").bitwiseAND(F.lit(half))).alias("p"),
        F.bit_count(F.shiftrightunsigned("fp", 32)).alias("q"))
    # At most 33 x 33 tiles, whatever the number of fingerprints.
    chunks = placed.groupBy("p", "q").agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks"))
    tiles = stored(
        placed.join(F.broadcast(chunks), ["p", "q"])
        .groupBy("p", "q", F.pmod(F.xxhash64("fp"), "chunks").alias("chunk"))
        .agg(F.collect_list("fp").alias("fps")), "simhash-tiles")
    steps = [(dp, dq) for dp in range(radius + 1) for dq in range(-radius, radius + 1)
             if dp + abs(dq) <= radius and (dp, dq) >= (0, 0)]
    offsets = F.array(*[F.struct(F.lit(a).alias("dp"), F.lit(b).alias("dq")) for a, b in steps])
    left = (tiles.withColumn("step", F.explode(offsets))
            .select(F.col("chunk").alias("a_chunk"), F.col("fps").alias("a"), "step",
                    (F.col("p") + F.col("step.dp")).alias("p"),
                    (F.col("q") + F.col("step.dq")).alias("q")))
    same = (F.col("step.dp") == 0) & (F.col("step.dq") == 0)
    pairs = (left.join(tiles, ["p", "q"]).where(~same | (F.col("a_chunk") <= F.col("chunk")))
             .select("a", F.col("fps").alias("b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                a, b = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (a, b))
                edges = tile_links(a, b, radius).view(np.int64)
                edges = edges[edges[:, 0] != edges[:, 1]]
                if len(edges):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["src", "dst"])

    return pairs.mapInArrow(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per row of ``docs``: the id, text_key (a hash of the text,
    which tells rows with the same id apart), fp (the fingerprint as a signed
    long) and component_id, the smallest id of the group. Null and blank texts
    have fingerprint 0 and are compared like any other. Repeated rows stay
    repeated; a null id is in its group but never names it unless all are null.
    An empty table gives an empty table. Other columns of ``docs`` are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"),
                                F.xxhash64(text_col).alias("text_key"),
                                fingerprint_column(text_col, shingle_words).alias("fp")),
                    "simhash-fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                      "simhash-distinct")
    labels = component_labels(near_fingerprints(distinct.select("fp"), radius))
    member = (distinct.join(labels, distinct["fp"] == labels["node"], "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    first = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(member.join(first, "component").select("fp", "component_id"),
                    "simhash-groups")
    return prints.join(groups, "fp").select("doc_id", "text_key", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each group stays.

    The row with the smallest id stays; of rows that share it, one does.
    Columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius, id_col, text_col)
    kept = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp"))
                          .alias("unnamed")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("k"))
    keys = ["kept_id_", "kept_key_"]  # shared by join and repeats, so texts are moved once
    kept = stored(kept.select(F.xxhash64("k.doc_id").alias(keys[0]),
                              F.col("k.text_key").alias(keys[1])), "simhash-kept")
    keyed = docs.withColumns({keys[0]: F.xxhash64(id_col), keys[1]: F.xxhash64(text_col)})
    return keyed.join(kept.hint("merge"), keys, "left_semi").dropDuplicates(keys).select(
        *docs.columns)
