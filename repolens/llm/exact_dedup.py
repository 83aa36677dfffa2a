"""Exact duplicates: fingerprints counted in quotient filters, then texts compared whole.

Texts are equal when they are identical without their white space. Every partition
counts its fingerprints in counting quotient filters, one for each range of
fingerprints. The filters of a range meet in one task, which merges them without
loss; a range holds about as many fingerprints at every size of the corpus. Only
texts whose fingerprint has a count above one are compared by their bytes: equal
texts are collapsed within every partition before they are shuffled, so that a
large group of copies costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import quotient_filter
from .tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
RANGE_ROWS = 1 << 20  # fingerprints of a range, about
FILTER_ROWS = 1 << 22  # fingerprints that a task holds before it writes them to filters


def normalised(text: str) -> Column:
    """Column ``text`` without ASCII white space; null is an empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """The fingerprints (column fp, long) that occur more than once, with their count.

    ``rows`` is the number of rows, by which the ranges are laid out.
    """
    top = max(0, (rows // RANGE_ROWS).bit_length())  # bits that tell the range
    bits = 64 - top

    def filters(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = quotient_filter.counted(np.concatenate(held))
        ranges = (found >> np.uint64(bits)).astype(np.int64) if top else np.zeros(len(found), int)
        names, starts = np.unique(ranges, return_index=True)
        rest = found & np.uint64((1 << bits) - 1)
        made = [quotient_filter.build(rest[a:b], counts[a:b], bits)
                for a, b in zip(starts, [*starts[1:], len(found)])]
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int64()), pa.array(made, pa.binary())], ["range", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch["fp"].to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= FILTER_ROWS:
                yield filters(held)
                held = []
        if held:
            yield filters(held)

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        found, counts = quotient_filter.merge(table["filter"].to_pylist())
        found = found[counts > 1] | np.uint64((key[0].as_py() << bits) % (1 << 64))
        return pa.table({"fp": found.view(np.int64), "copies": counts[counts > 1]})

    return (prints.select("fp").mapInArrow(count, "range long, filter binary")
            .groupBy("range").applyInArrow(merged, "fp long, copies long"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The group of equal texts that every document is in.

    Returns one row per row of ``docs``: doc_id, keep_id (of the row that stays:
    the one with the most characters before normalisation, then the smallest id),
    group_size, kept and text_sha256 (of the normalised text). A null text is
    equal to an empty or blank one. A null id stays only if the longest texts of
    its group have no other. Rows that share the id that stays are all marked as
    kept. An empty table gives an empty table. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("bare"),
                       F.coalesce(F.length(text_col), F.lit(0)).alias("length"))
    rows = rows.withColumn("fp", F.xxhash64("bare"))
    narrow = stored(rows.select("doc_id", "fp", "length", F.sha2("bare", 256).alias("sha")),
                    "exact-fingerprints")
    repeated = stored(repeated_fingerprints(narrow, narrow.count()), "exact-repeated")
    # Byte comparison. Grouping by the text, not by the fingerprint that dealt the rows,
    # lets Spark collapse copies before the shuffle and split a fingerprint that many share.
    equal = (rows.join(repeated, "fp", "left_semi").groupBy("bare", "length")
             .agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    groups = (equal.select(F.xxhash64("bare").alias("fp"), F.sha2("bare", 256).alias("sha"),
                           "n", "length", "first")
              .groupBy("fp", "sha")
              .agg(F.sum("n").alias("n"),
                   F.max(F.struct("length", F.col("first").isNotNull().alias("named"),
                                  (-F.col("first")).alias("least"))).alias("k")))
    groups = stored(groups.select("fp", "sha", "n", (-F.col("k.least")).alias("first")),
                    "exact-groups")
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return (narrow.join(groups, ["fp", "sha"], "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"),
                    F.col("sha").alias("text_sha256")))
