"""Alignment of two tokenizers over whole texts, with corpus-wide link counts.

Both tokenizers cut the same bytes. Where both have a border, the text falls into
groups: the smallest pieces that both cover with whole tokens. They are found by
pointer jumping: every token points to the token that reaches farthest to the right
among those it overlaps; replacing each pointer by the pointer of its target doubles
the distance every time, until all tokens of a group point to its last token. Neither
tokenizer joins tokens across a space between two visible characters, so texts are
cut there and a task aligns each distinct run once.

Every token of a group is linked with every token of the other tokenizer there. How
many documents hold a linked pair of ids is counted over the corpus. Documents are
kept in blocks with their distinct pairs; a block asks for each of its pairs once,
so the shuffles carry the distinct pairs of blocks, not every link of every document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import Vocabulary
from .tables import stored

PIECE_CHARS = 1 << 20  # of text that is handled together
KNOWN_CHARS = 4 << 20  # of runs whose alignments a task keeps
BLOCK_PAIRS = 1 << 22  # distinct pairs of documents, about, after which a block ends

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>, block long")


def default_pieces() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def vocabulary_size(path: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=path).vocab_size()


class ByteTokens:
    """A byte-level BPE file (JSON). Special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.model = tokenizers.Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        self.model.no_truncation()
        self.model.no_padding()
        known = Vocabulary(path).bytes
        self.bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        self.cuts_at_spaces = True  # by the split pattern of all such files

    def encode(self, texts: list[str]) -> list[list[int]]:
        found = self.model.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        return [e.ids for e in found]


class PieceTokens:
    """A sentencepiece model, which puts a space before every text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i)
            else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))]
        self.cuts_at_spaces = not any(b" " in t.lstrip(b" ") for t in self.bytes)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every token of A, the last A token of its group.

    Both arrays hold the end of every token, in order; both start at 0 and reach
    the same place. Tokens have at least one byte.
    """
    n = len(a_ends)
    # The last token of the other side that starts before this one ends.
    over_b = np.searchsorted(b_ends, a_ends, "left")
    over_a = np.searchsorted(a_ends, b_ends, "left")
    to = np.concatenate((np.where(b_ends[over_b] > a_ends, n + over_b, np.arange(n)),
                         np.where(a_ends[over_a] >= b_ends, over_a, n + np.arange(len(b_ends)))))
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to[:n]
        to = farther


def _distinct(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if times is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


class Aligner:
    """Groups and links of texts under two tokenizers."""

    def __init__(self, a: ByteTokens | PieceTokens, b: ByteTokens | PieceTokens):
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in x.bytes]) for x in (a, b)]
        # What a token is written as, by what follows it: its own side, the other one, a group.
        self.written = [[[f"{i}{mark}" for i in range(len(x.bytes))] for mark in (",", end)]
                        for x, end in ((a, "|"), (b, ";"))]

    def _ids(self, texts: Sequence[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text, none where either tokenizer does not give back its bytes."""
        full = [i for i, t in enumerate(texts) if t]
        out: tuple[list[list[int]], list[list[int]]] = ([[] for _ in texts], [[] for _ in texts])
        words = [texts[i] for i in full]
        for i, a, b in zip(full, self.a.encode(words), self.b.encode(words)):
            data = b" " + texts[i].encode()
            if all(b"".join(map(x.bytes.__getitem__, ids)) == data
                   for x, ids in ((self.a, a), (self.b, b))):
                out[0][i], out[1][i] = a, b
        return out

    def _text(self, ids: np.ndarray, group: np.ndarray, side: int) -> np.ndarray:
        """The written tokens of one side, each with the mark that follows it."""
        last = np.append(group[1:] != group[:-1], True)
        plain, ending = self.written[side]
        return np.array([ending[i] if e else plain[i]
                         for i, e in zip(ids.tolist(), last.tolist())], object)

    def align(self, texts: Sequence[str]) -> dict[str, list | np.ndarray]:
        """The measures and groups of every text, and its distinct linked pairs.

        The pairs of all texts lie one after the other, and ``ends`` tells them apart.
        """
        lists = self._ids(texts)
        counts = [np.array([len(x) for x in side]) for side in lists]
        n = len(texts)
        zeros = np.zeros(n, np.int64)
        if not counts[0].sum():
            return {**dict.fromkeys(MEASURES, zeros), "groups": [""] * n,
                    "ends": np.zeros(n + 1, np.int64), "pairs": zeros[:0], "times": zeros[:0]}
        ids = [np.fromiter((i for x in side for i in x), np.int64, int(c.sum()))
               for side, c in zip(lists, counts)]
        # Texts lie one after the other: both sides have a border wherever one ends.
        ends = [np.cumsum(s[i]) for s, i in zip(self.sizes, ids)]
        last = last_of_group(*ends)
        final = np.flatnonzero(last == np.arange(len(last)))
        groups = [np.searchsorted(ends[0][final], e, "left") for e in ends]
        doc = np.repeat(np.arange(n), counts[0])[final]  # of every group
        # Repeated ids of a group are linked together, and count as often as they occur.
        width = [len(x.bytes) for x in (self.a, self.b)]
        (a, a_times), (b, b_times) = (_distinct(g * w + i) for g, w, i in zip(groups, width, ids))
        a_group, b_group = a // width[0], b // width[1]
        b_count = np.bincount(b_group, minlength=len(final))
        b_first = np.cumsum(b_count) - b_count
        many = b_count[a_group]
        left = np.repeat(np.arange(len(a)), many)
        right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many) \
            + np.repeat(b_first[a_group], many)
        room = width[0] * width[1]
        keys, times = _distinct(
            doc[a_group[left]] * room + a[left] % width[0] * width[1] + b[right] % width[1],
            a_times[left] * b_times[right])
        cuts = np.searchsorted(keys, np.arange(n + 1) * room)
        # Written groups: the tokens of A, then those of B, group by group.
        written = np.concatenate([self._text(i, g, side) for side, (i, g) in
                                  enumerate(zip(ids, groups))])
        order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
        places = np.cumsum(np.concatenate(([0], counts[0] + counts[1])))
        written = written[order].tolist()
        return {"n_a": counts[0], "n_b": counts[1],
                "n_groups": np.bincount(doc, minlength=n),
                "n_links": np.add.reduceat(np.append(times, 0), cuts[:-1]) * (np.diff(cuts) > 0),
                "groups": ["".join(written[x:y])[:-1] for x, y in zip(places, places[1:])],
                "ends": cuts, "pairs": keys % room, "times": times}


def _runs(text: str) -> list[str]:
    """A text cut at single spaces before visible characters; runs lack that space."""
    words = text.split(" ")
    if not re.search(r"^ | \s| $", text):
        return words
    runs = words[:1]
    for word in words[1:]:
        if not word or word[0].isspace() or not runs[-1] or runs[-1][-1] == " ":
            runs[-1] += " " + word
        else:
            runs.append(word)
    return runs


class RunAligner:
    """Alignments of whole texts, made up of those of their distinct runs."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.cut = _runs if aligner.a.cuts_at_spaces and aligner.b.cuts_at_spaces else \
            lambda text: [text]
        self.room = len(aligner.a.bytes) * len(aligner.b.bytes)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        self.counts = np.empty((0, 4), np.int64)  # of each run: as in MEASURES
        self.ends = np.zeros(1, np.int64)  # of each run's pairs
        self.pairs, self.times = np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, runs: list[str]) -> None:
        """Align runs that are not known yet."""
        found = self.aligner.align(runs)
        self.known.update(zip(runs, range(len(self.known), len(self.known) + len(runs))))
        self.chars += sum(map(len, runs))
        self.groups += found["groups"]
        self.counts = np.concatenate((self.counts, np.stack([found[m] for m in MEASURES], 1)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + found["ends"][1:]))
        self.pairs = np.concatenate((self.pairs, found["pairs"]))
        self.times = np.concatenate((self.times, found["times"]))

    def align(self, texts: Sequence[str | None]) -> pa.RecordBatch:
        """Measures, groups and distinct linked pairs of every text."""
        runs = [self.cut(t) if t else [] for t in texts]
        if self.chars > KNOWN_CHARS:
            self._forget()
        new = {r: None for rs in runs for r in rs if r not in self.known}
        if new:
            self._learn(list(new))
        known = self.known
        at = [[known[r] for r in rs] for rs in runs]
        # A text has tokens only if both tokenizers give back all of its runs.
        at = [x if x and self.counts[x, 0].all() else [] for x in at]
        sizes = np.array([len(x) for x in at], np.int64)
        n = len(texts)
        key, often = _distinct(np.repeat(np.arange(n), sizes) * len(known)
                               + np.fromiter((i for x in at for i in x), np.int64, sizes.sum()))
        doc, run = key // len(known or [0]), key % len(known or [0])
        many = np.diff(self.ends)[run]
        place = np.arange(many.sum()) + np.repeat(self.ends[run] - (np.cumsum(many) - many), many)
        pairs, times = _distinct(np.repeat(doc, many) * self.room + self.pairs[place],
                                 self.times[place] * np.repeat(often, many))
        ends = pa.array(np.searchsorted(pairs, np.arange(n + 1) * self.room).astype(np.int32))
        measures = [np.bincount(doc, self.counts[run, i] * often, n).astype(np.int64)
                    for i in range(len(MEASURES))]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, measures),
             pa.array([";".join(map(self.groups.__getitem__, x)) for x in at], pa.string()),
             pa.ListArray.from_arrays(ends, pairs % self.room),
             pa.ListArray.from_arrays(ends, times.astype(np.int32))],
            [*MEASURES, "groups", "pairs", "times"])


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are handled together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > PIECE_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def aligned_documents(docs: DataFrame, tokens_a: str, tokens_b: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies cover every text together.

    ``tokens_a`` is a byte-level BPE file and ``tokens_b`` a sentencepiece model.
    One row per row of ``docs``: doc_id; n_a and n_b, its tokens; n_groups; n_links;
    groups, written ``a1,a2|b1;a3|b2,b3`` with the ids of A and B; pairs, its distinct
    linked pairs as a * (size of B) + b; times, how often each is linked; and block,
    which rows of one task share. A text that is null or empty, or that one of the
    tokenizers does not give back byte for byte, has no tokens: zeros and empty values.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = RunAligner(Aligner(ByteTokens(tokens_a), PieceTokens(tokens_b)))
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch["text"].to_pylist()
            for lo, hi in _pieces(texts):
                found = aligner.align(texts[lo:hi])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][lo:hi], *found.columns, pa.array(np.full(hi - lo, block))],
                    ["doc_id", *found.schema.names, "block"])
                held += len(found["pairs"].values)
                if held > BLOCK_PAIRS:
                    block, held = block + 1, 0

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(align, ALIGNED)


def _block_pairs(aligned: DataFrame) -> DataFrame:
    """The distinct pairs of every block, with the number of documents that hold them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for block in np.unique(blocks):
                rows = batch["pairs"].filter(pa.array(blocks == block))
                pairs, docs = _distinct(rows.flatten().to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(docs)],
                    ["block", "pair", "docs"])

    return (aligned.select("block", "pairs")
            .mapInArrow(count, "block long, pair long, docs long")
            .groupBy("block", "pair").agg(F.sum("docs").alias("docs")))


def with_link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Measures of the links of every document, by how common they are in the corpus.

    ``aligned`` comes from ``aligned_documents`` and should be stored, since it is
    read twice; ``size_b`` is the size of the second vocabulary. Adds n_best, the links
    whose pair is held by as many documents as any pair of the same A id, and
    count_sum, the sum over links of the documents that hold their pair; drops pairs,
    times and block. Rows that are repeated count as documents of their own.
    """
    asked = stored(_block_pairs(aligned), "block-pairs")
    same_a = Window.partitionBy(F.floor(F.col("pair") / size_b))
    counts = (asked.groupBy("pair").agg(F.sum("docs").alias("held"))
              .withColumn("best", F.col("held") == F.max("held").over(same_a)))
    answers = asked.select("block", "pair").join(counts, "pair")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block")]

    def measure(docs: pa.Table, found: pa.Table) -> pa.Table:
        docs, found = docs.combine_chunks(), found.sort_by("pair")
        known, held, best = (found[c].to_numpy() for c in ("pair", "held", "best"))
        out = []
        for batch in docs.to_batches():
            sizes = batch["pairs"].value_lengths().to_numpy()
            at = np.searchsorted(known, batch["pairs"].flatten().to_numpy())
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            ends = np.cumsum(np.concatenate(([0], sizes)))
            sums = [np.concatenate(([0], np.cumsum(times * x[at])))[ends] for x in (best, held)]
            out.append(pa.RecordBatch.from_arrays(
                [batch[c] for c in kept] + [pa.array(np.diff(s)) for s in sums],
                [*kept, "n_best", "count_sum"]))
        return pa.Table.from_batches(out)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema
                      if f.name in kept)
    return (aligned.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(measure, f"{types}, n_best long, count_sum long"))
