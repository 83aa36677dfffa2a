"""Language identification with a linear-chain conditional random field.

Every word of a line gets a language. A word's features are its character
n-grams, which with the marks at both ends include its affixes, and the word
itself, as a lexicon entry. Transition weights between neighbouring words are
learned too, so that a language continues over words that say little, and
switches where the words ask for it. Forward-backward gives the probability of
each language at each word; a document's language is the one with the largest
mean over its words.

The training documents are written in one language each. Lines of different
documents are cut and joined at random into code-switched lines, so that the
transitions are learned from switches as well as from runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"  # language of a text without letters
GRAMS = (1, 2, 3, 4)  # characters in a word's n-grams
BUCKETS = 1 << 17  # of hashed features
PIECE_WORDS = 256  # of a line, that are followed word by word; messages link the pieces
BATCH_BYTES = 2 << 20  # of text that is labelled together, in about 30 times its size of memory
TRAIN_DOCS = 300  # per language, each of TRAIN_DOC_CHARS at most
TRAIN_DOC_CHARS = 50_000
TRAIN_WORDS = 200_000
PASSES = 30
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2 ** 64


@dataclass
class Model:
    """Languages, feature weights (language x bucket) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The text, the line and the number of every word, and the distinct words.

    Words are runs of letters and marks in lower case, with a letter at least.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\n]+", " ")
    parts = pc.split_pattern(pc.replace_substring(plain, "\n", " \n "), " ")
    owner = np.repeat(np.arange(len(texts)),
                      pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    coded = parts.flatten().dictionary_encode()
    which, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    ends, blank = pc.index(words, "\n").as_py(), pc.index(words, "").as_py()
    letters = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    real = (which != ends) & (which != blank) & letters[which]
    line = np.cumsum((which == ends) | (np.diff(owner, prepend=-1) > 0))
    used, which = np.unique(which[real], return_inverse=True)
    return owner[real], line[real], which, words.take(pa.array(used))


def features_of(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of (word, bucket) for each kind of feature: n-grams, then whole words."""
    codes = np.frombuffer(("\n" + "\n".join(words.to_pylist()) + "\n").encode("utf-32-le"),
                          np.uint32).astype(np.uint64)
    mark = codes == 10
    marks = np.concatenate(([0], np.cumsum(mark)))
    power = np.cumprod(np.full(len(codes), BASE))
    back = np.cumprod(np.full(len(codes), np.uint64(pow(int(BASE), -1, 1 << 64))))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * power)))

    def bucket(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = ((total[end] - total[start]) * back[start]) ^ (end - start).astype(np.uint64)
        return ((mixed * BASE) >> np.uint64(40)).astype(np.int64) % BUCKETS

    for n in GRAMS:
        start = np.arange(len(codes) - n + 1)
        inside = marks[start + n - 1] - marks[start + 1] if n > 1 else mark
        start = start[inside == 0]
        yield marks[start + 1] - 1, bucket(start, start + n)
    at = np.flatnonzero(mark)
    yield np.arange(len(words)), bucket(at[:-1], at[1:] + 1)


def word_scores(features: list[tuple[np.ndarray, np.ndarray]], n: int,
                weights: np.ndarray) -> np.ndarray:
    """The sum of each word's feature weights, by language."""
    return np.stack([sum(np.bincount(word, w[bucket], n) for word, bucket in features)
                     for w in weights], 1)


def _pieces(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chains cut after PIECE_WORDS words: starts, lengths, and each piece's number in its chain."""
    count = -(-lengths // PIECE_WORDS)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first = np.repeat(starts, count) + number * PIECE_WORDS
    return first, np.minimum(PIECE_WORDS, np.repeat(starts + lengths, count) - first), number


def _links(seen: np.ndarray, starts: np.ndarray, lengths: np.ndarray, number: np.ndarray,
           step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The messages that reach each piece from the words before it and after it.

    Each piece of a long chain becomes one matrix, from the language before it to
    that of its last word, so a chain is followed piece by piece.
    """
    before, after = np.ones((2, len(starts), len(step)))
    at = np.flatnonzero((number > 0) | (np.append(number[1:], 0) > 0))
    if not len(at):
        return before, after
    first, size, number = starts[at], lengths[at], number[at]
    through = np.where(number[:, None, None] > 0, step, np.eye(len(step))) * seen[first, None]
    for t in range(1, size.max()):
        on = np.flatnonzero(size > t)
        x = (through[on] @ step) * seen[first[on] + t, None]
        through[on] = x / x.sum((1, 2), keepdims=True)
    levels = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])
    came, follows = before[at], after[at]
    for i in levels[1:]:
        x = np.einsum("ij,ijk->ik", came[i - 1], through[i - 1])
        came[i] = x / x.sum(1, keepdims=True)
    for i in levels[:0:-1]:
        x = np.einsum("ijk,ik->ij", through[i], follows[i])
        follows[i - 1] = x / x.sum(1, keepdims=True)
    before[at] = np.where(number[:, None] > 0, came @ step, 1)
    after[at] = follows
    return before, after


def forward_backward(score: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward and backward messages of chains that lie one after the other.

    ``score`` has a row for each word, ``step`` the exponentials of the
    transition weights. The probability of a word's language is in proportion
    to forward * backward. The third array is the words' own evidence.
    """
    seen = np.exp(score - score.max(1, keepdims=True))
    starts, lengths, number = _pieces(starts, lengths)
    before, after = _links(seen, starts, lengths, number, step)
    ahead, behind = np.empty_like(seen), np.ones_like(seen)
    behind[starts + lengths - 1] = after
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, before = starts[order], lengths[order], before[order]
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(lengths[0])] \
        if len(lengths) else []
    for t, n in enumerate(active):
        at = starts[:n] + t
        x = (before if t == 0 else x[:n] @ step) * seen[at]
        x /= x.sum(1, keepdims=True)
        ahead[at] = x
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        x = (seen[at] * behind[at]) @ step.T
        behind[at - 1] = x / x.sum(1, keepdims=True)
    return ahead, behind, seen


def chains(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the lines."""
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    return starts, np.diff(starts, append=len(line))


def fit(texts: list[str], languages: list[str], seed: int = 0) -> Model:
    """Fit a model to texts in one language each, by gradient steps on the likelihood."""
    names = sorted(set(languages))
    size = len(names)
    owner, line, which, words = words_of(pa.array(texts, pa.large_string()))
    if not len(which):
        return Model([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    # Spans of 3 to 20 words of any line, shuffled and joined to lines of about 50 words.
    cut = np.zeros(len(line), bool)
    cut[np.cumsum(rng.integers(3, 21, len(line) // 3 + 1))[:-1].clip(max=len(line) - 1)] = True
    span = np.cumsum(cut | (np.diff(line, prepend=-1) > 0))
    order = np.argsort(rng.permutation(span[-1] + 1)[span], kind="stable")[:TRAIN_WORDS]
    which = which[order]
    truth = np.searchsorted(names, np.array(languages)[owner[order]])
    line = np.arange(len(order)) // 50
    starts, lengths = chains(line)
    features = list(features_of(words))
    weights, moves = np.zeros((size, BUCKETS)), np.zeros((size, size))
    state = [np.zeros_like(weights), np.zeros_like(moves)]
    inner = np.flatnonzero(np.diff(line) == 0) + 1
    actual = np.zeros_like(moves)
    np.add.at(actual, (truth[inner - 1], truth[inner]), 1)
    for _ in range(PASSES):
        step = np.exp(moves)
        ahead, behind, seen = forward_backward(word_scores(features, len(words), weights)[which],
                                               starts, lengths, step)
        chance = ahead * behind
        chance /= chance.sum(1, keepdims=True)
        error = -chance
        error[np.arange(len(truth)), truth] += 1
        pair = ahead[inner - 1, :, None] * step * (seen * behind)[inner, None, :]
        expected = (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        by_word = np.stack([np.bincount(which, e, len(words)) for e in error.T])
        slope = np.stack([sum(np.bincount(bucket, e[word], BUCKETS) for word, bucket in features)
                          for e in by_word])
        for value, gradient, squares in ((weights, slope - 0.1 * weights, state[0]),
                                         (moves, actual - expected - 0.1 * moves, state[1])):
            squares += gradient ** 2
            value += 0.3 * gradient / np.sqrt(squares + 1e-8)
    return Model(names, weights.astype(np.float32), moves)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit a model to a bounded sample of labelled documents.

    Up to TRAIN_DOCS different texts of each language take part, chosen by a hash
    of the text, so the sample does not depend on the order or layout of rows, and
    TRAIN_WORDS words of them at most. Rows without a text or language, and texts
    over TRAIN_DOC_CHARS, do not.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
        & (F.length("text") <= TRAIN_DOC_CHARS))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # One row per language, far less than the texts of each that are fitted on the driver:
    # broadcast, it leaves few texts to be shuffled by language.
    few = (known.join(F.broadcast(sizes), "lang").where(chance * F.col("n") <= 2 * TRAIN_DOCS)
           .select("text", "lang").distinct())
    near = few.select(
        "text", "lang", F.row_number().over(
            Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")).alias("k"))
    rows = near.where(F.col("k") <= TRAIN_DOCS).orderBy("lang", "k").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def label(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: number of its language (-1: no letters), its score, and switches."""
    n, size = len(texts), len(model.languages)
    owner, line, which, words = words_of(pc.fill_null(texts.cast(pa.large_string()), ""))
    if not len(which) or not size:
        return np.full(n, -1), np.zeros(n), np.zeros(n, np.int64)
    ahead, behind, _ = forward_backward(
        word_scores(list(features_of(words)), len(words), model.weights)[which],
        *chains(line), np.exp(model.transitions))
    chance = ahead * behind
    chance /= chance.sum(1, keepdims=True)
    totals = np.stack([np.bincount(owner, c, n) for c in chance.T], 1)
    count = np.bincount(owner, minlength=n)
    best = np.where(count > 0, totals.argmax(1), -1)
    score = np.where(count > 0, totals.max(1) / np.maximum(count, 1), 0).clip(0, 1)
    path = chance.argmax(1)
    turns = (np.diff(path) != 0) & (np.diff(owner) == 0)
    return best, score, np.bincount(owner[1:][turns], minlength=n)


def language_column(text: str, model: Model) -> Column:
    """The language of column ``text``: struct<lang: string, score: double, switches: int>.

    score is the mean probability of the language over all words, switches
    counts the places where the likeliest language changes. A text that is
    null or has no letter gets ``und`` with score 0, as does every text when
    the model has learned no language.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("switches", pa.int32())])

    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNKNOWN], object)
        for texts in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0)
                              .to_numpy(zero_copy_only=False))
            parts, lo = [], 0
            while lo < len(texts):
                limit = (sizes[lo - 1] if lo else 0) + BATCH_BYTES
                hi = max(lo + 1, int(np.searchsorted(sizes, limit, "right")))
                best, score, switches = label(texts[lo:hi], model)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(names[best], pa.string()), pa.array(score),
                     pa.array(switches.astype(np.int32))], fields=list(kind)))
                lo = hi
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    column.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(column, "lang string, score double, switches int")(text)


def keep_identified(docs: DataFrame, min_score: float = 0.5, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The rows whose text is mostly in one language, with their own columns.

    Learns from the languages that the table gives. Texts without letters, and
    texts of which no language holds more than ``min_score``, are left out.
    """
    model = train(docs, text_col, lang_col)
    found = F.col("found_language_")
    return (docs.withColumn("found_language_", language_column(text_col, model))
            .where((found["lang"] != UNKNOWN) & (found["score"] > min_score))
            .drop("found_language_"))
