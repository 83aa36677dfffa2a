"""Token ids in binary shards with constant-time access by document key.

Shards hold the ids of documents in ascending order of their key, each document
closed by an end id, as raw little-endian integers without any other bytes. Next
to a shard lies its index: a minimal perfect hash gives every key its own slot,
where the offset, length and a fingerprint of the key are stored. A look-up
reads one slot; the fingerprint tells keys that were never written.

The hash has levels of bits. A key whose bit at a level is its alone has its
slot there, at the number of set bits before it; keys that collide go on to the
next level.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .bpe import RunEncoder, Vocabulary
from .files import located, new_name
from .tables import stored

SPREAD = 2  # bits of a level for each key that reaches it
READ_IDS = 1 << 22  # ids of a shard that are read together
MANIFEST = "first_key long, shard string, docs long, ids long, width int"
MAGIC = b"IDXMPH1\0"


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit keys, different for every salt."""
    x = keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # booleans
        self.before = np.cumsum([0, *(x.sum() for x in levels)])
        self.ranks = [np.cumsum(x) - x for x in levels]

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            at = _mixed(keys, len(levels)) % np.uint64(SPREAD * len(keys) + 1)
            alone = np.bincount(at.astype(np.int64), minlength=SPREAD * len(keys) + 1) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for keys that are not in the hash."""
        out = np.full(len(keys), -1)
        todo = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            at = (_mixed(keys[todo], i) % np.uint64(len(level))).astype(np.int64)
            hit = level[at]
            out[todo[hit]] = self.before[i] + self.ranks[i][at[hit]]
            todo = todo[~hit]
        return out


class ShardIndex:
    """Offsets and lengths of a shard's documents by key."""

    SLOT = np.dtype([("print", "<u4"), ("length", "<u4"), ("offset", "<u8")])

    def __init__(self, hashed: PerfectHash, slots: np.ndarray):
        self.hash, self.slots = hashed, slots

    @classmethod
    def over(cls, keys: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> ShardIndex:
        hashed = PerfectHash.over(keys)
        slots = np.empty(len(keys), cls.SLOT)
        at = hashed.slots(keys)
        slots["print"][at] = _mixed(keys, 1 << 20).astype(np.uint32)
        slots["offset"][at], slots["length"][at] = offsets, lengths
        return cls(hashed, slots)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and lengths, in ids; -1 for keys that the shard does not hold."""
        at = self.hash.slots(keys)
        known = (at >= 0) & (self.slots["print"][at] == _mixed(keys, 1 << 20).astype(np.uint32)) \
            if len(self.slots) else np.zeros(len(keys), bool)
        return tuple(np.where(known, self.slots[c][at].astype(np.int64) if len(self.slots) else -1,
                              -1) for c in ("offset", "length"))

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.slots), *map(len, self.hash.levels)], "<u8")
        return b"".join([MAGIC, np.uint64(len(sizes)).tobytes(), sizes.tobytes(),
                         *(np.packbits(x).tobytes() for x in self.hash.levels),
                         self.slots.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        if data[:8] != MAGIC:
            raise ValueError("not an index of a token shard")
        sizes = np.frombuffer(data, "<u8", int(np.frombuffer(data, "<u8", 1, 8)[0]), 16)
        at, levels = 16 + 8 * len(sizes), []
        for n in map(int, sizes[1:]):
            packed = np.frombuffer(data, np.uint8, -(-n // 8), at)
            levels.append(np.unpackbits(packed, count=n).astype(bool))
            at += len(packed)
        return cls(PerfectHash(levels), np.frombuffer(data, cls.SLOT, int(sizes[0]), at))


def document_keys(ids: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Keys of documents in order: the id's bits, mixed with a count for repeated ids."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    repeat = (np.arange(len(ids)) - first).astype(np.uint64) * np.uint64(2) + missing
    return np.where(repeat == 0, ids.view(np.uint64),
                    _mixed(ids.view(np.uint64) ^ _mixed(repeat, 1), 2))


def _library_encoder(path: str, vocabulary: Vocabulary) -> RunEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return RunEncoder(encode, vocabulary)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode column text of ``docs`` and write shards in ascending order of doc_id.

    Returns the manifest, a row for each shard: first_key, shard (its file
    name), docs, ids and width (bytes of an id: 2 where the vocabulary fits, else 4).
    A null text is empty. Rows with a null id come first, and repeated ids lie
    side by side. An empty table gives no shard. Tasks that are run again write
    new files; the manifest names only those of the attempt that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, keys, lengths = None, None, [], []
        for batch in batches:
            if encoder is None:
                vocabulary = Vocabulary(tokenizer)
                encoder = _library_encoder(tokenizer, vocabulary)
                name = new_name(folder, ".ids")
                system, path = located(f"{folder}/{name}")
                out = system.open_output_stream(path)
                kind = np.dtype("<u2" if max(*vocabulary.bytes, end_id) < 1 << 16 else "<u4")
            keys.append(batch["doc_id"])
            for ends, ids in encoder(batch["text"]):
                lengths.append(np.diff(ends, prepend=0) + 1)
                out.write(np.insert(ids, ends, end_id).astype(kind).tobytes())
        if encoder is None:
            return
        out.close()
        ids, sizes = pa.chunked_array(keys), np.concatenate(lengths)
        missing = ids.is_null().to_numpy().astype(np.uint64)
        plain = ids.fill_null(0).to_numpy()
        index = ShardIndex.over(document_keys(plain, missing), np.cumsum(sizes) - sizes, sizes)
        for suffix, data in ((".mph", index.to_bytes()), (".keys", plain.astype("<i8").tobytes()),
                             (".null", missing.astype(np.uint8).tobytes())):
            with system.open_output_stream(path + suffix) as f:
                f.write(data)
        yield pa.RecordBatch.from_pylist([{
            "first_key": ids[0].as_py(), "shard": name, "docs": len(sizes),
            "ids": int(sizes.sum()), "width": kind.itemsize}], pa.schema([
                ("first_key", pa.int64()), ("shard", pa.string()), ("docs", pa.int64()),
                ("ids", pa.int64()), ("width", pa.int32())]))

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the shards, each found by its key: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it, n_tokens includes the end
    id, and ids_crc32 is the checksum of its ids as 32-bit integers.
    """
    # One row per shard, so the running total is over a small table.
    before = W.orderBy(F.col("first_key").asc_nulls_first()).rowsBetween(W.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    count = max(1, manifest.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            system, path = located(f"{folder}/{shard['shard']}")
            parts = []
            for suffix in (".mph", ".keys", ".null"):
                with system.open_input_stream(path + suffix) as f:
                    parts.append(f.read())
            keys, missing = np.frombuffer(parts[1], "<i8"), np.frombuffer(parts[2], np.uint8)
            starts, lengths = ShardIndex.from_bytes(parts[0]).find(
                document_keys(keys, missing.astype(np.uint64)))
            if (starts < 0).any():
                raise ValueError(f"the index of {shard['shard']} lacks some of its documents")
            width = shard["width"]
            with system.open_input_file(path) as f:
                lo = 0
                while lo < len(keys):
                    hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + READ_IDS)))
                    size = starts[hi - 1] + lengths[hi - 1] - starts[lo]
                    data = np.frombuffer(f.read_at(int(size) * width, int(starts[lo]) * width),
                                         f"<u{width}").astype("<u4")
                    at = starts[lo:hi] - starts[lo]
                    sums = [zlib.crc32(data[a:a + n]) for a, n in zip(at, lengths[lo:hi])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[lo:hi], mask=missing[lo:hi].astype(bool)),
                         pa.array(starts[lo:hi] + shard["base"]), pa.array(lengths[lo:hi]),
                         pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    lo = hi

    return shards.repartition(count, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
