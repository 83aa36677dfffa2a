"""Byte-level BPE encoding by a depth-first walk over a trie of distinct words.

Texts are cut at spaces, and each distinct run of a batch is split into words
by the vocabulary's split pattern. The distinct words in sorted order are a
trie in depth-first order: a word shares the states of the prefix that it has
in common with the word before it. The state of a prefix is the last token of
its encoding. By the way BPE merges, exactly one token that ends the prefix
also fits the last token of what is before it, so each state follows from
earlier ones, and the encoding of every prefix is known when the walk has
passed it.

Tokenizer files are those of the ``tokenizers`` library (JSON) with a
byte-level BPE model. They are read, never trained.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 6 << 20  # of text that is encoded together
KNOWN_RUNS = 1_000_000  # encodings a task keeps from earlier batches
JOINED_RUNS = 256  # new runs that are encoded as one text
CUT = r" [^\s\p{Z}\x0b\x1c-\x1f\x85]"  # a space and a visible character


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary: tokens as bytes, merge ranks, special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or spec["normalizer"]
                or split.get("add_prefix_space") or not split.get("use_regex", True)
                or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix",
                                              "end_of_word_suffix", "byte_fallback",
                                              "ignore_merges"))):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has special tokens that take in neighbouring text")
        self.ids = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items()
                    if t not in self.special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {tuple(self.ids[bytes(letters[c] for c in part)] for part in m): rank
                      for rank, m in enumerate(merges)}
        self.bytes = {i: b for b, i in self.ids.items()}
        merged = {self.ids[self.bytes[a] + self.bytes[b]]: (a, b, rank)
                  for (a, b), rank in self.ranks.items()}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.fits = _Fits(merged, self.ranks)
        self.split = regex.compile(SPLIT).findall

    def encode_sorted(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """Encodings of ``words``, which come in sorted order."""
        ids, fits = self.ids.get, self.fits
        last, cut = [-1], [0]  # by length of prefix: its last token and where that begins
        previous = b""
        for word in words:
            shared = 0
            for x, y in zip(previous, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], cut[shared + 1:]
            start = cut[shared]
            for end in range(shared + 1, len(word) + 1):
                # Exactly one token fits: mostly the last one grown by a byte, or a short one.
                token = ids(word[start:end])
                if token is None or not fits[last[start], token]:
                    for start in range(end - 1, -1, -1):
                        token = ids(word[start:end])
                        if token is not None and fits[last[start], token]:
                            break
                last.append(token)
                cut.append(start)
            out, end = [], len(word)
            while end:
                out.append(last[end])
                end = cut[end]
            previous = word
            out.reverse()
            yield out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encodings of texts that hold no special tokens."""
        parts = [[w.encode("utf-8", "replace") for w in self.split(t)] for t in texts]
        words = sorted({w for p in parts for w in p})
        known = dict(zip(words, self.encode_sorted(words)))
        return [known[p[0]] if len(p) == 1 else [i for w in p for i in known[w]] for p in parts]


class _Fits(dict):
    """Whether BPE keeps a token whole after another one (-1: at the start of a word).

    It does unless some merge across the border comes before the merges that
    end the two parts there; of equal merges the left one comes first.
    """

    def __init__(self, merged: dict[int, tuple[int, int, int]], ranks: dict[tuple[int, int], int]):
        self.merged, self.ranks = merged, ranks  # parts and rank of each token; rank of each pair

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts of a token that touched its left (0) or right (1) end while
        it was merged, each with the rank of the merge that ended it."""
        out, until = [], len(self.ranks)
        while True:
            out.append((token, until))
            if token not in self.merged:
                return out
            until = self.merged[token][2]
            token = self.merged[token][side]

    def __missing__(self, pair: tuple[int, int]) -> bool:
        before, token = pair
        found = before < 0 or not any(
            self.ranks.get((x, y), len(self.ranks)) < min(x_until, y_until + 1)
            for x, x_until in self.edge(before, 1) for y, y_until in self.edge(token, 0))
        self[pair] = found
        return found


def _runs(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Texts cut before every space that a visible character follows.

    Byte-level BPE never joins tokens across such a place. Returns how many
    runs each text has, and the runs.
    """
    # Only texts with other white space beside a space need the slower pattern.
    odd = pc.match_substring_regex(texts, r" [\s\p{Z}\x1c-\x1f\x85]|^ | $")
    marked = pc.replace_substring(texts, " ", "\0 ")
    if pc.any(odd).as_py():
        marked = pc.if_else(odd, pc.replace_substring_regex(
            texts, f"({CUT})", "\0\\1"), marked)
    runs = pc.split_pattern(marked, "\0")
    return pc.list_value_length(runs).to_numpy(zero_copy_only=False), runs.flatten()


class RunEncoder:
    """Encodes whole texts, each distinct run once; keeps encodings between batches."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], vocabulary: Vocabulary):
        self.encode, self.special = encode, vocabulary.special
        self.sizes = np.zeros(max(vocabulary.bytes) + 1, np.int64)  # bytes of each token
        for i, token in vocabulary.bytes.items():
            self.sizes[i] = len(token)
        # Joined runs must not spell a special token across their border.
        self.joined = 1 if any(" " in s for s in self.special) else JOINED_RUNS
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _encoded(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ends and ids of the runs. Most are encoded joined, and told apart by their bytes."""
        bounds = np.frombuffer(runs.buffers()[1], np.int64)[runs.offset:][:len(runs) + 1]
        opens = ~pc.match_substring_regex(runs, f"^{CUT}").to_numpy(zero_copy_only=False)
        opens[::self.joined] = True
        cuts = [*bounds[:-1][opens].tolist(), int(bounds[-1])]
        data = memoryview(runs.buffers()[2] or b"")
        texts = [str(data[a:b], "utf-8") for a, b in zip(cuts, cuts[1:])]
        ids = np.concatenate([np.array(x, np.int32) for x in self.encode(texts)])
        done = np.concatenate(([0], np.cumsum(self.sizes[ids])))
        ends = np.searchsorted(done, bounds[1:] - bounds[0], "right") - 1
        if not np.array_equal(done[ends], bounds[1:] - bounds[0]):
            raise ValueError("a token reaches over the border of two runs")
        return ends, ids

    def _lookup(self, runs: pa.Array) -> np.ndarray:
        """The numbers of the runs, whose ids are ids[ends[number]:ends[number + 1]]."""
        found = pc.index_in(runs, value_set=self.known)
        missing = found.is_null()
        new = runs.filter(missing)
        if len(self.known) and len(self.known) + len(new) > KNOWN_RUNS:
            self._forget()
            return self._lookup(runs)
        numbers = found.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new):
            numbers[missing.to_numpy(zero_copy_only=False)] = np.arange(len(new)) + len(self.known)
            ends, ids = self._encoded(new)
            self.known = pa.concat_arrays([self.known, new])
            self.ends = np.concatenate((self.ends, ends + self.ends[-1]))
            self.ids = np.concatenate((self.ids, ids))
        return numbers

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ends and ids of texts without special tokens."""
        counts, runs = _runs(texts)
        coded = runs.dictionary_encode()
        numbers = self._lookup(coded.dictionary)
        which = numbers[coded.indices.to_numpy(zero_copy_only=False)]
        found = pa.LargeListArray.from_arrays(self.ends, self.ids).take(pa.array(which))
        return found.offsets.to_numpy()[np.cumsum(counts)], found.flatten().to_numpy()

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ends and ids of the texts, in pieces of bounded size. Null is an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < len(texts):
            limit = (sizes[lo - 1] if lo else 0) + BATCH_BYTES
            hi = max(lo + 1, int(np.searchsorted(sizes, limit, "right")))
            yield self._piece(texts[lo:hi])
            pa.default_memory_pool().release_unused()
            lo = hi

    def _piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A NUL marks the cuts between runs, so texts that hold one go the slow way.
        marks = ["\0", *self.special]
        slow = np.zeros(len(texts), bool)
        for mark in marks:
            slow |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        if not slow.any():
            return self._plain(texts)
        ends, ids = self._plain(pc.if_else(pa.array(slow), "", texts))
        parts = np.split(ids, ends[:-1])
        pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        for i in np.flatnonzero(slow):
            text = texts[int(i)].as_py()
            pieces = [p for p in (pattern.split(text) if pattern else [text]) if p]
            parts[i] = np.array([t for p in pieces for t in (
                [self.special[p]] if p in self.special else self.encode([p])[0])], np.int32)
        return np.cumsum([len(p) for p in parts]), np.concatenate(parts)


def encode_column(text: str, tokenizer: str) -> Column:
    """The token ids of column ``text`` as an array of int, without added tokens.

    Null and empty texts give an empty array. Strings of special tokens within
    a text become those tokens, as the ``tokenizers`` library does.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(tokenizer)
        encoder = RunEncoder(vocabulary.encode, vocabulary)
        for texts in batches:
            parts = [pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), ids)
                     for ends, ids in encoder(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(ids: str, tokenizer: str) -> Column:
    """The text of an array of token ids; special tokens appear as their strings.

    Bytes that are not UTF-8 become the replacement character. A null array
    gives an empty text, and ids outside the vocabulary are left out.
    """
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Vocabulary(tokenizer).bytes
        pieces = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())
        for rows in batches:
            out = []
            for row in rows:
                at = row.values
                if at is None or not len(at):
                    out.append("")
                    continue
                known_ids = pc.and_(pc.greater_equal(at, 0), pc.less(at, len(pieces)))
                # The values of the taken tokens lie one after the other in memory.
                taken = pieces.take(at.filter(known_ids))
                data = taken.buffers()[2]
                size = pc.sum(pc.binary_length(taken)).as_py() or 0
                out.append(data.slice(0, size).to_pybytes().decode("utf-8", "replace")
                           if size else "")
            yield pa.array(out, pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(ids)
