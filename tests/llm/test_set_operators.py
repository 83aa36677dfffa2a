"""Near-duplicates, mixing, vector search, archives and URL lists against brute force."""

import base64
import datetime as dt
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from repolens.llm import mixing, one_bit_search, simhash, url_lists, warc


def test_tile_links_connect_what_brute_force_connects(monkeypatch):
    monkeypatch.setattr(simhash, "DIRECT_PAIRS", 64)  # so that finer tiles are used
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 60).astype(np.uint64)
    near = base[rng.integers(0, 60, 400)]
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64))
    a = np.unique(np.concatenate((base, near)))

    def groups(edges):
        low = {x: x for x in a.tolist()}

        def root(x):
            while low[x] != x:
                x = low[x]
            return x
        for x, y in edges:
            x, y = sorted((root(x), root(y)))
            low[y] = x
        return [root(x) for x in a.tolist()]
    all_links = [(x, y) for x in a.tolist() for y in a.tolist() if (x ^ y).bit_count() <= 4]
    found = simhash.tile_links(a, a, 4)
    assert groups(found.tolist()) == groups(all_links)
    assert len(found) < 2 * len(a)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(got) == 9
    blank = {r["component_id"] for r in got if r["fp"] == 0}
    assert blank == {3} and sum(r["component_id"] == 1 for r in got) == 3
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 6, 7]
    assert simhash.keep_one_per_group(odd_docs.limit(0)).count() == 0


def test_fingerprint_hash_is_the_one_of_spark(spark):
    one = spark.range(1).select(F.xxhash64(F.lit("a b c d"))).first()[0]
    assert simhash.fingerprint("A  b\nc D", 4) == one % (1 << 64)
    assert simhash.fingerprint("É x", 4) != simhash.fingerprint("é x", 4)


def test_mix_stays_within_a_block_of_its_weights(spark, odd_docs):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("case when id % 10 < 5 then 'a' when id % 10 < 9 "
                                            "then 'b' end").alias("source"))
    weights = spark.createDataFrame([("a", 6.0), ("b", 3.0), (None, 1.0)],
                                    "source string, weight double")
    rows = mixing.schedule(docs, weights, block_rows=4).collect()
    assert len({r["doc_id"] for r in rows}) == 6000
    assert all(r["release"] <= r["slot"] < r["due"] for r in rows)
    slots = {r["slot"]: r["source"] for r in rows if r["balanced"]}
    assert sorted(slots) == list(range(len(slots))) and len(slots) > 1200
    taken = {"a": 0, "b": 0, None: 0}
    for slot in range(len(slots)):
        taken[slots[slot]] += 1
        for source, share in (("a", 0.6), ("b", 0.3), (None, 0.1)):
            assert abs(taken[source] - share * (slot + 1)) < 1
    mixed = mixing.mixed(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == 9
    assert mixing.mixed(odd_docs.limit(0)).count() == 0


def test_long_mix_follows_uneven_and_tiny_weights(spark):
    shares = {"a": 0.33337, "b": 0.66653, "c": 0.0001}
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.expr(
        "case when id < 10000 then 'a' when id < 29900 then 'b' else 'c' end").alias("source"))
    weights = spark.createDataFrame(list(shares.items()), "source string, weight double")
    rows = mixing.schedule(docs, weights, block_rows=1).collect()
    assert len({r["slot"] for r in rows}) == len(rows) == 30_000
    order = [r["source"] for r in sorted(rows, key=lambda r: r["slot"]) if r["balanced"]]
    assert len(order) > 29_000
    taken = dict.fromkeys(shares, 0)
    for n, source in enumerate(order, 1):
        taken[source] += 1
        assert all(abs(taken[s] - share * n) < 2 for s, share in shares.items())


def test_search_finds_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(900, 32))
    x[500:520] = x[0] * 2  # the same direction many times: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1001, None), (1002, [0.0] * 32), (1003, [float("nan")] * 32), (1004, []),
           (1005, [None] * 32), (None, [1.0] * 32), (3, rows[3][1]), (1006, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    index = one_bit_search.build_index(table, "vec_id", "v").cache()
    got = {}
    for r in one_bit_search.search(index, index.where("id % 50 = 0"), 5).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(900), -score.round(12)))[:5].tolist()
        hits += len(set(best) & set(got[q]))
    assert len(got) == 18 and hits >= 0.95 * 90 and got[0] == [500, 501, 502, 503, 504]
    assert one_bit_search.search(index.limit(0), index.limit(0)).count() == 0


def test_search_counts_repeated_ids_once(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    near = (x[0] + 0.01).tolist()
    table = spark.createDataFrame(rows + [(900, near)] * 8 + [(901, near), (901, (-x[0]).tolist())],
                                  "vec_id long, v array<double>")
    index = one_bit_search.build_index(table, "vec_id", "v").cache()
    got = [r["vec_id"] for r in one_bit_search.search(index, index.where("id = 0"), 5)
           .orderBy("rank").collect()]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert got == [900, 901, *np.argsort(-(unit[1:] @ unit[0]))[:3] + 1]


def test_archives_round_trip_by_ranges(spark, scratch):
    rng = random.Random(8)
    pages = [(i, f"http://a.example/{i} é", "x" * rng.randrange(200) if i % 3 else "same")
             for i in range(60)] + [(70, None, None), (71, "http://b.example/\r\nX: y", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table.repartition(3), scratch)
    got = {r["page_id"]: r for r in warc.read_records(index, scratch).collect()}
    last = {}
    for i, _, html in pages:
        last[html or ""] = i
    for i, _, html in pages:
        data, r = (html or "").encode(), got[i]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = last[html or ""] == i
        assert (r["record_type"], r["refers_to"]) == (
            ("response", None) if first else ("revisit", last[html or ""]))
        assert r["payload"] == (data if first else None)
    some = warc.read_records(index.where("page_id in (4, 31)"), scratch)
    assert {r["page_id"] for r in some.collect()} == {4, 31}
    assert warc.write_archives(table.limit(0), scratch).count() == 0


def test_ranges_join_close_records_only():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 15 + warc.MAX_GAP + 1, 4), ("b", 0, 3)]
    got = [(name, start, end, len(r)) for name, start, end, r in warc.ranges(iter(rows))]
    far = 15 + warc.MAX_GAP + 1
    assert got == [("a", 0, 15, 2), ("a", far, far + 4, 1), ("b", 0, 3, 1)]


def test_captures_meet_the_list_of_their_day(spark):
    def day(n):
        return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    entries = spark.createDataFrame([
        ("Bad.example", "block", day(5)), ("bad.example", "withdrawn", day(10)),
        ("bad.example", "block", day(20)), ("bad.example/good", "allow", day(1)),
        ("news.example/ads/", "block", day(1)), ("x.example", "block", day(3)),
        ("x.example", "withdrawn", day(3)), (None, "block", day(1)), ("y.example", "odd", day(1)),
        ("OK.example./Private", "block", day(1)),
    ], "name string, verdict string, listed_at timestamp")
    captures = [("http://www.bad.example/a", day(4), False), ("http://bad.example:80/", day(5), True),
                ("https://u@bad.example/a?b", day(9), True), ("http://bad.example/a", day(10), False),
                ("http://BAD.example/a", day(21), True), ("http://bad.example/good/x", day(21), False),
                ("http://notbad.example/", day(6), False), ("http://news.example/ads/1", day(2), True),
                ("http://x.example", day(3), True), (None, day(3), False), ("http://x.example", None, False),
                ("http://x.example", day(3), True), ("", day(3), False),
                ("http://bad.example./x", day(21), True), ("http://bad.example.:80/x", day(21), True),
                ("http://ok.example/private", day(2), False), ("http://ok.example/Private/1", day(2), True)]
    table = spark.createDataFrame([(i, *c) for i, c in enumerate(captures)],
                                  "name long, url string, fetched_at timestamp, expected boolean")
    got = url_lists.judge_captures(table, entries).collect()
    assert len(got) == len(captures)
    assert [r["name"] for r in got if r["blocked"] != r["expected"]] == []
    assert url_lists.judge_captures(table, entries.limit(0)).where("blocked").count() == 0
