"""Repair of conversations by aligning their turns with an alternating grammar.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. For every length that such a conversation can have,
the roles are one known string, so a repair is an alignment of the turns with
one of these strings: Wagner-Fischer tables give the cheapest edits for each
length, and the cost of the best length so far bounds how far a table departs
from its diagonal (Ukkonen's band). Among equally cheap repairs, the audits (the
edits' initials in order) are traced back and the least one is taken.

Long conversations are cut into blocks of turns. Aligning a block depends on the
role before it and on what the rest costs after each role that it may end with,
so the blocks are costed from last to first and traced from first to last, which
gives the same repair as one table over all turns, in linear time.

Edits: Keep a turn (0), Rerole it to user or assistant (2), Delete it (3), Insert
an empty user or assistant turn (2). Blank and repeated turns must be deleted, and
a truncated turn that stays costs 1 more.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 60
BLOCK = 16  # turns that are aligned together
IN_MEMORY = 32 << 20  # bytes of a conversation's text held before they go to a scratch file
ROLES = {"u": "user", "a": "assistant"}
SOUND = {"": 0, "s": NEVER, "u": NEVER, "a": 0}  # roles that a conversation may end with

# A turn as one letter: its role's initial, '-' for another role; capital or '_' if it is
# truncated; 'x' if it has to go.
MUST_GO = "x"


def turn_letter(role: str, blank: bool, repeated: bool, truncated: bool) -> str:
    if blank or repeated:
        return MUST_GO
    letter = role[:1] if role[:1] in ("s", "u", "a") else "-"
    return ("_" if letter == "-" else letter.upper()) if truncated else letter


def _gap(places: int) -> int:
    """The least cost of moving off the diagonal: insertions one way, deletions the other."""
    return INSERT * places if places > 0 else -DELETE * places


def _targets(before: str, length: int) -> list[str]:
    """The strings of ``length`` roles that the grammar allows after the role ``before``."""
    pairs = ("au" if before == "u" else "ua") * (length // 2 + 1)
    return [pairs[:length]] + (["s" + pairs[:length - 1]] if not before and length else [])


def _table(turns: str, target: str, limit: int, last: bool) -> list[list[int]]:
    """The cheapest edits from every turn and target place on, within the band of ``limit``."""
    n, m = len(turns), len(target)
    low, high = min(0, m - n), max(0, m - n)
    while _gap(low - 1) + _gap(m - n - low + 1) <= limit:
        low -= 1
    while _gap(high + 1) + _gap(m - n - high - 1) <= limit:
        high += 1
    # Insertions after a block's last turn are left to the next block.
    table = [[INSERT * (m - j) if last and target[j] != "s" else NEVER for j in range(m)]
             + [0, NEVER]]
    for i in range(n - 1, -1, -1):
        turn, below, row = turns[i], table[-1], [NEVER] * (m + 2)
        extra = 0 if turn in "sua-" else TRUNCATED
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            best = DELETE + below[j]
            if j < m:
                role = target[j]
                if role != "s":
                    best = min(best, INSERT + row[j + 1])
                if turn != MUST_GO:
                    if turn.lower() == role:
                        best = min(best, extra + below[j + 1])
                    elif role != "s":
                        best = min(best, REROLE + extra + below[j + 1])
            row[j] = best
        table.append(row)
    table.reverse()
    return table


def _audit(turns: str, target: str, table: list[list[int]]) -> str:
    """The least audit among the cheapest edits of a table."""
    i = j = 0
    out = []
    while i < len(turns) or j < len(target):
        rest = table[i][j]
        turn, role = turns[i:i + 1], target[j:j + 1]
        if turn and rest == DELETE + table[i + 1][j]:
            out.append("D")
            i += 1
        elif role and role != "s" and rest == INSERT + table[i][j + 1]:
            out.append("I")
            j += 1
        else:
            out.append("K" if turn.lower() == role else "R")
            i, j = i + 1, j + 1
    return "".join(out)


@lru_cache(1 << 17)
def align(turns: str, before: str, after: tuple[int, ...], last: bool) -> tuple[int, str, str]:
    """Cost, audit and last role of the cheapest repair of a block.

    ``before`` is the role before the block, and ``after`` what the rest costs
    after each role of ``SOUND`` that the block may end with.
    """
    costs = dict(zip(SOUND, after))
    needed = sum(t != MUST_GO for t in turns)
    best, found = NEVER - 1, ("", before)
    # Lengths near the number of turns that can stay come first: they give a low bound.
    for away in count():
        lengths = {needed - away, needed + away}
        if min(_gap(away), _gap(-away)) + DELETE * (len(turns) - needed) + min(after) > best:
            return best, *found
        for target in (t for n in sorted(lengths) if n >= 0 for t in _targets(before, n)):
            end = target[-1:] or before
            if costs[end] > best:
                continue
            table = _table(turns, target, best - costs[end] if best < NEVER - 1
                           else 3 * (len(turns) + len(target)), last)
            cost = table[0][0] + costs[end]
            if cost <= best:
                audit = _audit(turns, target, table)
                if cost < best or audit < found[0]:
                    best, found = cost, (audit, end)


def repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given as turn letters."""
    blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)]
    after, base = tuple(SOUND.values()), 0
    rests = []  # for every block, from the last one on: what follows it costs beyond the least
    for i in range(len(blocks) - 1, -1, -1):
        rests.append(after)
        if i:
            costs = [align(blocks[i], before, after, i == len(blocks) - 1)[0] for before in SOUND]
            base += min(costs)
            after = tuple(c - min(costs) for c in costs)
    role, audit, cost = "", [], 0
    for i, block in enumerate(blocks):
        total, edits, role = align(block, role, rests.pop(), i == len(blocks) - 1)
        cost = cost if i else total + base
        audit.append(edits)
    return cost, "".join(audit)


class _Conversation:
    """What is kept of one conversation while its turns pass by, in order."""

    def __init__(self) -> None:
        self.letters, self.sizes = bytearray(), []
        self.text = tempfile.SpooledTemporaryFile(IN_MEMORY)
        self.turns: list[int] = []  # first, last and number of distinct turn numbers
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.role: str | None = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        words = text.strip(" \t\n\v\f\r")
        blank, cut = not words, words[-1:] not in (".", "!", "?")
        fault = "blank" if blank else "duplicate" if repeated else "truncated" if cut else None
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.role = role[:1]
        if turn is not None and (not self.turns or turn != self.turns[1]):
            first, _, distinct = self.turns or (turn, turn, 0)
            self.turns = [first, turn, distinct + 1]
        self.letters += turn_letter(role, blank, repeated, cut).encode()
        for part in (role.encode(), text.encode()):
            self.text.write(struct.pack("<q", len(part)) + part)

    def gaps(self) -> int:
        first, last, distinct = self.turns or (0, -1, 0)
        return last - first + 1 - distinct

    def _next(self) -> tuple[str, str]:
        role, text = (self.text.read(struct.unpack("<q", self.text.read(8))[0]).decode()
                      for _ in range(2))
        return role, text

    def repaired(self, audit: str) -> Iterator[tuple[str, str | None, str | None]]:
        """Every edit with the role and text it leaves, null for a deleted turn."""
        self.text.seek(0)
        before = ""
        for edit in audit:
            role, text = ("", "") if edit == "I" else self._next()
            if edit == "D":
                yield edit, None, None
                continue
            if edit != "K":
                role = ROLES["a" if before == "u" else "u"]
            before = role[:1]
            yield edit, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, _Conversation]]:
    """The conversations of a partition that is sorted by conversation and turn."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for key, turns in groupby(rows, key=lambda r: r[0]):
        kept = _Conversation()
        for _, turn, role, text, repeated in turns:
            kept.add(turn, role, text, repeated)
        yield key, kept


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns grouped by conversation and in order, each with whether it was said before."""
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id")
            .withColumn("repeated", F.row_number().over(said) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row per edit.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The
    result has conv_id, place (of the edit, from 1), edit, role and text, which
    are null for a deleted turn. Turns are taken by number, null first; rows with
    the same number by role and text. A null role or text counts as one space, and
    rows with a null conv_id are one conversation. An empty table gives no rows.
    """
    names = ["conv_id", "place", "edit", "role", "text"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, [pa.int64()] * 2 + [pa.string()] * 3)))
        rows: list[dict] = []
        size = 0
        for key, kept in _conversations(batches):
            edits = kept.repaired(repair(kept.letters.decode())[1])
            for place, edit in enumerate(edits, 1):
                rows.append(dict(zip(names, (key, place, *edit))))
                size += len(edit[2] or "") + 100
                if size > IN_MEMORY:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _in_order(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).mapInArrow(
        repaired, "conv_id long, place long, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with every conversation and how it was repaired.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate and truncated
    turns (each counted under its first fault), illegal (neighbouring roles that the
    grammar does not allow), cost, audit, and repaired_sha256, the digest of the
    repaired ``role:text`` lines. Rows are read as in ``repaired_turns``.
    ``conversations`` may name conversations (conv_id) that have lost all turns.
    """
    measures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _in_lots(_conversations(batches)):
            rows = []
            for key, kept in found:
                cost, audit = repair(kept.letters.decode())
                digest, between = hashlib.sha256(), b""
                for edit, role, text in kept.repaired(audit):
                    if edit != "D":
                        digest.update(between + f"{role}:{text}".encode())
                        between = b"\n"
                rows.append({"conv_id": key, "gaps": kept.gaps(), **kept.counts, "cost": cost,
                             "audit": audit, "repaired_sha256": digest.hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                *((n, pa.int64()) for n in ["conv_id", *measures]),
                ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    found = _in_order(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).mapInArrow(
        report, ", ".join(f"{n} long" for n in ["conv_id", *measures])
        + ", audit string, repaired_sha256 string")
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    return (ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"),
                    *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in measures],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def _in_lots(found: Iterator, size: int = 1000) -> Iterator[Iterator]:
    """Consecutive conversations in lots, read one at a time."""
    for _, lot in groupby(enumerate(found), key=lambda x: x[0] // size):
        yield (x for _, x in lot)
