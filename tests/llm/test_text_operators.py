"""Language labels, boilerplate lines, quality rules, encoding and shards on built rows."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repolens.llm import bpe, crf, line_templates, quality_rules, token_shards

ENDINGS = {"en": ["ing", "tion", "ed", "the"], "de": ["ung", "keit", "lich", "der"]}


def made_up_text(lang, rng, words=60):
    stems = ["bar", "lon", "mir", "tas", "kel", "vor", "sen", "pid"]
    return " ".join(rng.choice(stems) + rng.choice(ENDINGS[lang]) for _ in range(words))


def test_languages_of_held_out_and_switched_texts():
    rng = random.Random(3)
    langs = ["en", "de"] * 60
    model = crf.fit([made_up_text(x, rng) for x in langs], langs)
    assert model.languages == ["de", "en"]
    held_out = [made_up_text(x, rng, 20) for x in langs]
    best, score, switches = crf.label(pa.array(held_out), model)
    assert ([model.languages[i] for i in best] == np.array(langs)).mean() > 0.98
    switched = [made_up_text("en", rng, 30) + " " + made_up_text("de", rng, 20), None, "12 %", "",
                "\u0301 \u0308"]
    best, score, switches = crf.label(pa.array(switched), model)
    assert best.tolist() == [1, -1, -1, -1, -1] and 0.5 < score[0] < 0.75 and 1 <= switches[0] <= 5


@pytest.mark.parametrize("piece", [256, 1, 2, 3])
def test_forward_backward_equals_enumeration(monkeypatch, piece):
    monkeypatch.setattr(crf, "PIECE_WORDS", piece)  # so that chains are cut and linked again
    rng = np.random.default_rng(0)
    score, moves = rng.normal(size=(13, 2)), rng.normal(size=(2, 2))
    starts, lengths = np.array([0, 3, 10, 11]), np.array([3, 7, 1, 2])
    ahead, behind, _ = crf.forward_backward(score, starts, lengths, np.exp(moves))
    got = ahead * behind
    got /= got.sum(1, keepdims=True)
    for start, n in zip(starts, lengths):
        want = np.zeros((n, 2))
        for path in np.ndindex(*[2] * n):
            weight = math.exp(sum(score[start + t, y] for t, y in enumerate(path))
                              + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for t, y in enumerate(path):
                want[t, y] += weight
        assert np.allclose(got[start:start + n], want / want.sum(1, keepdims=True))


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    rng = random.Random(8)
    seen = []
    monkeypatch.setattr(crf, "fit", lambda texts, langs: seen.extend(texts))
    rows = [(made_up_text("en", rng), "en") for _ in range(40)] + [("one copied text", "en")] * 500
    crf.train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(seen) == len(set(seen)) > 20


def test_unusable_texts_are_rejected(spark, odd_docs):
    kept = crf.keep_identified(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.select("doc_id").collect()) == [0, 1, 1, 6, 8]
    assert crf.keep_identified(odd_docs.limit(0)).count() == 0


def test_even_mixes_of_languages_are_rejected(spark, monkeypatch):
    monkeypatch.setitem(ENDINGS, "es", ["cion", "mente", "ado", "los"])
    rng = random.Random(15)
    rows = [(made_up_text(x, rng), x) for x in ["en", "de", "es"] * 30]
    mix = " ".join(made_up_text(x, rng, 20) for x in ["en", "de", "es"])
    docs = spark.createDataFrame([*rows, (mix, None)], "text string, lang string")
    assert sorted(r["text"] for r in crf.keep_identified(docs).collect()) == sorted(x for x, _ in rows)


def test_recurring_templates_go_and_copies_stay_whole(spark, odd_docs):
    rng = random.Random(5)
    own = [made_up_text("en", rng, 30) + f" end{i}a" for i in range(12)]
    passage = made_up_text("de", rng, 55)
    rows = [(i, f"{own[i]}\nPage {i} of 12 , printed today\n{passage}x{i}y\n{own[i]} more")
            for i in range(8)]
    shared = [(20 + i, f"{own[i]}\n{passage}\n{own[i]} again and again and again") for i in range(6)]
    copies = [(40 + i, f"{own[10]}\n{own[11]}\nedit{i}") for i in range(7)]
    docs = spark.createDataFrame(rows + shared + copies, "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    texts = dict(rows + shared + copies)
    for i in range(8):
        assert "printed today" not in got[i]["text"] and own[i] in got[i]["text"]
    for i in range(20, 26):
        assert passage not in got[i]["text"] and got[i]["dropped_lines"] == 1
    assert all(got[i]["text"] == texts[i] for i in range(40, 47))
    odd = line_templates.drop_recurring_lines(odd_docs)
    assert odd.columns == [*odd_docs.columns, "dropped_lines"] and odd.count() == 9
    assert {r["dropped_lines"] for r in odd.collect()} == {0}


def dropped(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = line_templates.drop_recurring_lines(docs).collect()
    return [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_common_values_of_a_field_stay_variable(spark):
    rng = random.Random(11)
    own = [made_up_text("en", rng, 12) for _ in range(900)]
    names = [x + y for x in "abcdef" for y in "uvwxy"]
    texts = [f"{own[i]}\nPosted by user {names[i % 30]} in the section {names[i // 30]}x on this site "
             "today" for i in range(900)]
    assert dropped(spark, texts) == own


def test_recurring_lines_go_whatever_their_share(spark):
    rng = random.Random(12)
    passage = made_up_text("de", rng, 45)
    own = [made_up_text("en", rng, 9) for _ in range(8)]
    assert dropped(spark, [f"{passage}\n{x}" for x in own]) == own


def test_long_lines_recur_from_two_documents_but_not_in_near_copies(spark):
    rng = random.Random(13)
    passage, copied = made_up_text("de", rng, 60), made_up_text("de", rng, 300)
    own = [made_up_text("en", rng, 40) for _ in range(2)]
    copies = [f"{copied}\nseen{i}" for i in range(4)]
    assert dropped(spark, [f"{x}\n{passage}" for x in own] + copies) == own + copies


@pytest.mark.parametrize("group", [3, 40, 90])
def test_copies_count_as_one_document_however_many(spark, group):
    rng = random.Random(15)
    lines = [made_up_text("de", rng, 12) for _ in range(2)]
    own = [made_up_text("en", rng, 60) for _ in range(4)]
    copied = made_up_text("en", rng, 150)
    copies = [f"{copied} seen{i}" for i in range(group)]
    # The first line is in four documents and the group, the second in three and the group.
    texts = [f"{x}\n{lines[0]}" + f"\n{lines[1]}" * (i > 0) for i, x in enumerate(own)]
    got = dropped(spark, texts + [f"{x}\n{lines[0]}\n{lines[1]}" for x in copies])
    assert got == [x + f"\n{lines[1]}" * (i > 0) for i, x in enumerate(own)] + [
        f"{x}\n{lines[1]}" for x in copies]


def test_rows_of_numbers_stay(spark):
    rng = random.Random(14)
    texts = [f"{made_up_text('en', rng, 20)}\n{i} {i * 7} 45\nTotal {i} {i + 3} 9" for i in range(9)]
    assert dropped(spark, texts) == texts


def brute_measures(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(grams)
    covered = {j for i, g in enumerate(grams) if count[g] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(spark, odd_docs):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b ", "é# ", "\n", "\x0b", "a b\n", "c|"])
                     for _ in range(rng.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(
        odd_docs.select("text"))
    for r in quality_rules.measure(docs).collect():
        assert brute_measures(r["text"]) == (r["n_words"], r["word_chars"], r["n_symbols"],
                                             r["n_dup_lines"], r["n_repeat_words"])


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (3, 25, 400, 5000) for k in (0, 1, 3, 9) if k < 0.02 * n]
    df = spark.createDataFrame(cases, "k int, n int")
    for r in df.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02)
                       .alias("p")).collect():
        exact = sum(math.comb(r["n"], i) * 0.02 ** i * 0.98 ** (r["n"] - i)
                    for i in range(r["k"] + 1))
        assert math.isclose(r["p"], exact, rel_tol=1e-9)


def test_cutoffs_reject_junk_but_need_enough_labels(spark, odd_docs):
    # Made-up documents: good prose, and junk with a sign after every word.
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.lit(good.replace(" ", "# ")))
        .otherwise(F.lit(good)).alias("text"), F.when(F.col("id") < 2900, "en").alias("lang"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1)
                         .alias("quality"))
    got = quality_rules.judge(docs, labels).groupBy("stratum", F.col("doc_id") % 10 == 0, "kept")
    assert {tuple(r) for r in got.count().collect()} == {
        ("en", True, False, 290), ("en", False, True, 2610), (None, True, True, 10),
        (None, False, True, 90)}
    odd = quality_rules.judge(odd_docs, labels.limit(0))
    assert odd.where("kept").count() == 0 and odd.count() == 9


def test_trie_encoding_equals_the_library(tokenizer):
    from tokenizers import Tokenizer
    library, vocabulary = Tokenizer.from_file(tokenizer), bpe.Vocabulary(tokenizer)
    rng = random.Random(2)
    signs = [*" \n\t  abst're12²½é一\x00\x1c\x85　_-.", "the ", " tion", "<|endoftext|>", "😀"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["", " ", "a  b", "a" * 5000, "end.\n  Start", "\n\n x"]
    encoder, got = bpe.RunEncoder(vocabulary.encode, vocabulary), []
    for ends, ids in encoder(pa.array(texts)):
        got += [x.tolist() for x in np.split(ids, ends[:-1])]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_encoding_round_trip(spark, odd_docs, tokenizer):
    rows = odd_docs.withColumn("ids", bpe.encode_column("text", tokenizer)).withColumn(
        "back", bpe.decode_column("ids", tokenizer)).collect()
    assert len(rows) == 9 and all(r["back"] == (r["text"] or "") for r in rows)
    assert odd_docs.limit(0).select(bpe.encode_column("text", tokenizer)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
    index = token_shards.ShardIndex.over(keys, np.arange(n) * 3, np.full(n, 3))
    index = token_shards.ShardIndex.from_bytes(index.to_bytes())
    assert sorted(index.hash.slots(keys)) == list(range(n))
    assert index.find(keys)[0].tolist() == [3 * i for i in range(n)]
    other = np.random.default_rng(99).integers(0, 1 << 63, 2000).astype(np.uint64)
    assert (index.find(other)[0] == -1).mean() > 0.999


def test_shards_hold_every_document_in_order(spark, odd_docs, tokenizer, scratch):
    from tokenizers import Tokenizer
    manifest = token_shards.write_shards(odd_docs, scratch, tokenizer)
    got = sorted(token_shards.read_documents(manifest, scratch).collect(), key=lambda r: r["start"])
    rows = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    start = 0
    for r, doc in zip(got, rows, strict=True):
        ids = Tokenizer.from_file(tokenizer).encode(doc["text"] or "", add_special_tokens=False).ids
        data = np.array([*ids, 0], "<u4").tobytes()
        assert list(r) == [doc["doc_id"], start, len(ids) + 1, zlib.crc32(data)]
        start += len(ids) + 1
    assert token_shards.write_shards(odd_docs.limit(0), scratch, tokenizer).count() == 0


def test_feature_buckets_do_not_depend_on_neighbouring_words():
    alone, among = (list(crf.features_of(pa.array(w))) for w in (["tion"], ["xy", "tion", "a"]))
    for (_, one), (word, many) in zip(alone, among):
        assert sorted(one) == sorted(many[word == (0 if len(set(word)) == 1 else 1)])


def test_labelling_a_full_batch_takes_little_memory():
    rng = np.random.default_rng(0)
    # Made-up words of random letters.
    words = ["".join(map(chr, rng.integers(97, 123, 6))) for _ in range(20_000)]
    model = crf.fit([" ".join(words[i::40]) for i in range(4)], list("abcd"))
    text = " ".join(words)
    texts = pa.array([text] * (crf.BATCH_BYTES // len(text)))
    tracemalloc.start()
    try:
        crf.label(texts, model)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()

