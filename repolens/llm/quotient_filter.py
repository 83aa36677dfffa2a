"""Counting quotient filters: compact sorted tables of fingerprints and their counts.

A fingerprint's upper bits (the quotient) name its home slot and only its lower
bits (the remainder) are stored, in sorted runs that shift right where homes
collide. One flag marks homes in use, one the last slot of every run, and one the
slots that hold a count; only fingerprints seen more than once have such a slot.
Nothing is lost: a filter gives back all its fingerprints, in order, so that
filters built apart merge by their sorted remainders.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HOME, RUN_END, COUNT = 1, 2, 4
COUNT_BYTES = 5  # at least, of a slot: counts up to about 10^12


def counted(prints: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, each with the sum of its counts (default: 1 each)."""
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    first = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1]))[:len(prints)])
    if counts is None:
        return prints[first], np.diff(np.append(first, len(prints)))
    return prints[first], np.add.reduceat(counts[order], first) if len(first) else counts


def build(prints: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of distinct sorted fingerprints of ``bits`` bits (unsigned 64-bit numbers)."""
    q = min(bits - 1, max(1, int(len(prints)).bit_length()))
    rest = bits - q
    width = max(COUNT_BYTES, -(-rest // 8))
    homes = (prints >> np.uint64(rest)).astype(np.int64)
    slots = 1 + (counts > 1)
    before = np.cumsum(slots) - slots
    # Every entry goes to its home, or right behind the entry before it.
    at = before + np.maximum.accumulate(homes - before) if len(prints) else before
    size = max(1 << q, int(at[-1] + slots[-1]) if len(prints) else 0)
    flags, values = np.zeros(size, np.uint8), np.zeros(size, np.uint64)
    values[at] = prints & np.uint64((1 << rest) - 1)
    many = counts > 1
    values[at[many] + 1] = counts[many]
    flags[at[many] + 1] |= COUNT
    flags[homes] |= HOME
    ends = np.append(homes[1:] != homes[:-1], True)[:len(prints)]
    flags[(at + slots - 1)[ends]] |= RUN_END
    packed = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([bits, q]) + flags.tobytes() + packed.tobytes()


def entries(filter_: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter in order, and their counts."""
    bits, q = filter_[:2]
    rest = bits - q
    width = max(COUNT_BYTES, -(-rest // 8))
    size = (len(filter_) - 2) // (1 + width)
    flags = np.frombuffer(filter_, np.uint8, size, 2)
    values = np.zeros((size, 8), np.uint8)
    values[:, :width] = np.frombuffer(filter_, np.uint8, size * width, 2 + size).reshape(-1, width)
    values = values.view("<u8").ravel()
    homes, ends = np.flatnonzero(flags & HOME), np.flatnonzero(flags & RUN_END)
    # The k-th run belongs to the k-th home, and starts there or behind the run before it.
    starts = np.maximum(homes, np.concatenate(([0], ends[:-1] + 1))[:len(ends)])
    lengths = ends - starts + 1
    used = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    home = np.repeat(homes, lengths)
    is_count = (flags[used] & COUNT) > 0
    prints = (home[~is_count].astype(np.uint64) << np.uint64(rest)) | values[used[~is_count]]
    counts = np.ones(len(prints), np.int64)
    counts[np.cumsum(~is_count)[is_count] - 1] = values[used[is_count]]
    return prints, counts


def merge(filters: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of several filters in order, with their counts added up."""
    prints, counts = map(np.concatenate, zip(*map(entries, filters)))
    return counted(prints, counts)
