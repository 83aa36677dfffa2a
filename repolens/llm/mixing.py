"""Interleaving sources to target weights by proportionate-fair scheduling.

Documents of a source are taken in blocks, and the mix in cycles of about
CYCLE_SLOTS blocks. A source's turns in a cycle are whole, and what rounding
leaves over is carried into the next cycle, so the shares follow the exact
weights however long the mix is; a source with a small weight has no turn in
most cycles. With n turns in a cycle of c slots, turn j is released at slot
floor(j * c / n) and due at slot ceil((j + 1) * c / n); in every slot the
released block that is due first comes next.

Within a cycle every source is less than one block from its share of the cycle.
Where cycles meet it is off its exact weight by half a block, and by its weight
times half a block for every source, at most. When a source has run out, the
others go on in the same order, so every document appears once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .tables import stored

CYCLE_SLOTS = 1000  # about
BLOCK_ROWS = 16
BUCKET_ROWS = 1000  # rows of a source that are numbered together
SCHEDULE_TASKS = 32  # that work out the cycles
BLOCKS_AT_ONCE = 4096  # in one array, when blocks are listed


def _source_key(source: str) -> Column:
    # Rows without a source form a source of their own.
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """Weights in proportion to a power of each source's number of rows.

    Powers below 1 give small sources more than their share of the rows.
    Returns one row per source: source and weight.
    """
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.pow(F.count("*"), F.lit(power)).alias("weight"))


def block_slots(sizes: DataFrame, weights: DataFrame, slots: int = CYCLE_SLOTS) -> DataFrame:
    """The slot of every block, earliest deadline first within each cycle.

    ``sizes`` has source_key_ and whole_ (its number of whole blocks), ``weights``
    has source and a weight above 0. Returns source_key_, block, release, due and
    slot, for the blocks of each source up to the end of its last cycle.
    """
    known = sizes.join(weights.select(_source_key("source").alias("source_key_"), "weight"),
                       "source_key_")
    # Block j lies in the cycle in which the source's exact share reaches j + 1/2.
    sources = known.join(known.groupBy().agg(F.sum("weight").alias("all")), F.lit(True)).select(
        "source_key_", "whole_", (F.col("weight") / F.col("all") * slots).alias("quota")
    ).withColumn("end", F.col("whole_") + F.ceil("quota") + 1)
    blocks = sources.withColumn("part", F.explode(F.expr(
        f"sequence(0L, end div {BLOCKS_AT_ONCE})"))).withColumn("block", F.explode(F.expr(
            f"sequence(part * {BLOCKS_AT_ONCE}, least(end, (part + 1) * {BLOCKS_AT_ONCE} - 1))")))
    turns = (blocks.withColumn("cycle", F.expr("ceil((block + 0.5D) / quota) - 1"))
             .where("cycle <= ceil((whole_ + 0.5D) / quota) - 1")
             .groupBy("cycle", "source_key_")
             .agg(F.min("block").alias("first"), F.count("*").alias("turns")))
    cycles = stored(turns.groupBy("cycle").agg(
        F.sort_array(F.collect_list(F.struct(F.col("source_key_").alias("key"), "turns", "first")))
        .alias("sources"), F.sum("turns").alias("size")), "mix-cycles")
    # One row for each cycle, without its sources.
    starts = cycles.select("cycle", F.coalesce(F.sum("size").over(
        W.orderBy("cycle").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    # State: turns taken so far by each source, and the source and turn of each slot so far.
    placed = cycles.join(starts, "cycle").repartition(SCHEDULE_TASKS, "cycle")
    return placed.selectExpr("sources", "size", "start", """
        aggregate(sequence(0L, size - 1),
          named_struct('taken', transform(sources, s -> 0L),
                       'order', cast(array() as array<struct<i: int, turn: bigint>>)),
          (state, slot) -> transform(array(array_min(
              filter(
                transform(sources, (s, i) -> named_struct(
                  'late', state.taken[i] * size div s.turns > slot or state.taken[i] = s.turns,
                  'due', ((state.taken[i] + 1) * size + s.turns - 1) div s.turns,
                  'i', i)),
                x -> not x.late))), next -> named_struct(
              'taken', transform(state.taken, (n, i) -> if(i = next.i, n + 1, n)),
              'order', concat(state.order, array(
                named_struct('i', next.i, 'turn', state.taken[next.i])))))[0]
        ).order as order""").select(
        "sources", "size", "start", F.posexplode("order").alias("slot", "next")).selectExpr(
        "sources[next.i] as source", "next.turn as turn", "size", "start", "slot").selectExpr(
        "source.key as source_key_", "source.first + turn as block",
        "start + turn * size div source.turns as release",
        "start + ((turn + 1) * size + source.turns - 1) div source.turns as due",
        "start + slot as slot")


def schedule(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source",
             order_col: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with the place of every row in the mix.

    Adds block (number within the source), release, due and slot (of the
    block), place (of the row in its block) and balanced (whether all sources
    still last in this slot). Order by slot and place to read the mix.

    ``weights`` has source and weight; without it, sources count by the square
    root of their rows. Sources that it leaves out or gives no weight above 0
    follow after the mix, with null slots. Rows without a source are one source.
    Repeated rows, null ids and other columns are kept; an empty table gives an
    empty table. Within a source, rows are dealt by a hash of ``order_col``.
    """
    weights = tempered_weights(docs, source_col) if weights is None else weights
    key = _source_key(source_col)
    hashed = F.xxhash64(order_col)
    sizes = stored(docs.groupBy(key.alias("source_key_")).agg(
        F.floor(F.count("*") / block_rows).alias("whole_"),
        F.ceil(F.count("*") / BUCKET_ROWS).alias("buckets_")), "mix-sizes")
    slots = stored(block_slots(sizes, weights.where("weight > 0")), "mix-slots")
    bucket = F.pmod(hashed, F.col("buckets_"))
    keyed = docs.withColumn("source_key_", key).join(sizes, "source_key_").withColumn(
        "bucket_", bucket)
    before = W.partitionBy("source_key_").orderBy("bucket_").rowsBetween(
        W.unboundedPreceding, -1)
    starts = stored(keyed.groupBy("source_key_", "bucket_").agg(F.count("*").alias("n")).select(
        "source_key_", "bucket_", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start_")),
        "mix-starts")
    in_bucket = W.partitionBy("source_key_", "bucket_").orderBy(hashed, order_col)
    numbered = (keyed.withColumn("number_", F.row_number().over(in_bucket) - 1)
                .join(starts, ["source_key_", "bucket_"])
                .withColumn("number_", F.col("number_") + F.col("start_"))
                .withColumn("block", F.expr(f"number_ div {block_rows}"))
                .withColumn("place", (F.col("number_") % block_rows).cast("int")))
    # The first slot whose source has no whole block left ends the balanced part.
    last = (sizes.select("source_key_", F.col("whole_").alias("block"))
            .join(slots, ["source_key_", "block"])
            .groupBy().agg(F.min("slot").alias("balanced_until_")))
    return (numbered.join(slots, ["source_key_", "block"], "left")
            .join(F.broadcast(last), F.lit(True), "left")
            .withColumn("balanced", F.coalesce(F.col("slot") < F.col("balanced_until_"),
                                               F.lit(False)))
            .select(*docs.columns, "block", "release", "due", "slot", "place", "balanced"))


def mixed(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source",
          order_col: str = "doc_id", block_rows: int = BLOCK_ROWS,
          place_col: str | None = None) -> DataFrame:
    """The rows and columns of ``docs`` in the order of the mix, as ``schedule`` deals them.

    With ``place_col``, that column is added: a number that grows along the mix and is
    null after it, to sort by once the rows have been stored.
    """
    placed = schedule(docs, weights, source_col, order_col, block_rows)
    place = [] if place_col is None else [
        (F.col("slot") * block_rows + F.col("place")).alias(place_col)]
    return placed.orderBy(F.col("slot").asc_nulls_last(), "block", "place").select(
        *docs.columns, *place)
