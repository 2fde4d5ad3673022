"""Near-duplicate groups against fingerprints and links computed one by one."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from synclane.llm import simhash
from synclane.llm.graph import components

SCHEMA = "doc_id bigint, text string, fp string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """{id: least reachable id} by comparing every pair."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_every_close_pair_shares_a_bucket():
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(3000)]
    near = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for x in base]
    rows, keys = simhash.bucket_keys(np.array(base + near, np.uint64).view(np.int64))
    found = {}
    for r, k in zip(rows.tolist(), keys.tolist()):
        found.setdefault(r, set()).add(k)
    assert all(found[i] & found[i + 3000] for i in range(3000))


def test_documents_group_as_by_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(60)]
    texts += [t.replace(t.split()[7], "changed", 1) for t in texts[:30]] + texts[:10]
    texts += ["", None, " \t\n", "one", "ONE", "two words\x0bhere", "a b c d e f"]
    rows = [(i, t, "clashing column") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fp % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_large_bucket_is_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 16)
    rng = random.Random(8)
    center = rng.getrandbits(63)
    prints = {i: center ^ sum(1 << b for b in rng.sample(range(60), 3)) for i in range(150)}
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    links = simhash.near_links(spark.createDataFrame([(p, i) for i, p in prints.items()], "fp bigint, rep bigint"))
    roots = {r.node: r.root for r in components(links).collect()}
    assert {i: roots.get(i, i) for i in prints} == plain_groups(prints)


def test_null_ids_repeats_and_empty_table(spark):
    rows = [(None, "same text here now"), (7, "same text here now"), (7, "same text here now"), (9, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id or -1, r.component_id) for r in got.collect()) == [(-1, 7), (7, 7), (7, 7), (9, 9)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 150)}}


@pytest.mark.parametrize("bits", [-1, 5])
def test_distance_beyond_the_keys_is_refused(spark, bits):
    with pytest.raises(ValueError):
        simhash.near_links(spark.range(1).select(F.col("id").alias("fp"), F.col("id").alias("rep")), bits)


def test_rows_that_share_an_id_are_one_document(spark):
    texts = {k: " ".join(f"{k}{i * i % 17}" for i in range(30)) for k in "abc"}
    rows = [(3, texts["a"]), (7, texts["a"]), (7, texts["b"]), (9, texts["b"]), (8, texts["c"]), (None, texts["b"])]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(3, 3), (7, 3), (9, 3), (8, 8), (None, 3)}
