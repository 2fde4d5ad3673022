"""Merkle manifests, item search and token files against plain restatements of their rules."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from synclane.llm import item_search, merkle, token_files

DOCS = "doc_id bigint, source string, lang string, n_chars int, text string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and each leaf's siblings, level by level."""
    paths, where, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for p, at in zip(paths, where):
            if (at ^ 1) < len(level):
                p.append((at & 1, level[at ^ 1]))
            else:
                p.append(None)
        level = [H(*level[i:i + 2]) for i in range(0, len(level), 2)]
        where = [at // 2 for at in where]
    return level[0], paths


def folded(digest, path):
    for step in path:
        digest = H(digest) if step is None else H(step[1], digest) if step[0] else H(digest, step[1])
    return digest


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i * 7 % 60 - 5, None if i % 11 == 0 else "s", [None, "de", "en", "é", "fr"][min(i % 9, 4)], None if i % 5 == 0 else i,
             None if i % 13 == 0 else "ñ" * i) for i in range(60)]
    rows += [rows[3]] * 2 + [(None, None, "en", None, "")]
    leaf = [H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r]) for r in rows]
    groups = {}
    for r, d in zip(rows, leaf):
        groups.setdefault(r[2], []).append(((r[0] is not None, r[0] or 0), d))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subs = {g: tree([d for _, d in sorted(groups[g])]) for g in names}
    root, over = tree([subs[g][0] for g in names])
    expected = Counter()
    for g, up in zip(names, over):
        for (_, d), path in zip(sorted(groups[g]), subs[g][1]):
            path = path + up
            expected[d, H(*[s[1] for s in path if s]), folded(H("x"), path), subs[g][0]] += 1
    docs = spark.createDataFrame(rows, DOCS)
    named = docs.select("doc_id", "lang", merkle.leaf(docs.columns).alias("digest"), F.sha2(F.lit("x"), 256).alias("wrong"))
    manifest = merkle.build(named, "lang", "doc_id")
    assert manifest.root == root
    assert Counter(map(tuple, merkle.prove(manifest, ["digest"], "wrong").collect())) == expected
    right = merkle.prove(manifest, ["digest"])
    assert right.where(F.col("folded_root") != root).isEmpty() and right.count() == len(rows)


def test_empty_manifest(spark):
    none = spark.createDataFrame([], "doc_id bigint, lang string, digest string")
    manifest = merkle.build(none, "lang", "doc_id")
    assert manifest.root is None and merkle.prove(manifest, ["doc_id"]).count() == 0


def test_addresses_fill_the_block_and_keep_subtrees_together():
    for levels in range(1, 10):
        at = np.concatenate([merkle.address(levels, d, np.arange(1 << d)) for d in range(levels)])
        assert sorted(at.tolist()) == list(range((1 << levels) - 1))
    # Four levels: the upper two, then each of the four subtrees below.
    assert merkle.address(4, 2, np.arange(4)).tolist() == [3, 6, 9, 12]
    assert merkle.address(4, 3, np.arange(8)).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def best(items, docs, top):
    held = [(d, Counter(terms(t))) for d, t in docs]
    n_docs = sum(1 for _, c in held if c)
    n_terms = sum(sum(c.values()) for _, c in held)
    out = []
    for item in {i for i, _ in items}:
        wanted, scored = {t for i, text in items if i == item for t in terms(text)}, []
        for doc, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = 0
            for t in wanted & set(c):
                df = sum(1 for _, x in held if t in x)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
            if score and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [20, 10 ** 6])
def test_item_search_equals_scoring_every_pair(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(item_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(item_search, "SPARE", 1)
    monkeypatch.setattr(item_search, "SCORES", 9)
    words = ["a", "an", "ana", "Ñu", "ñu", "x1", "İs", "end", "of", "zz"]
    docs = [(i, " ,-\n"[i % 4].join(words[(i * j + j) % 10] for j in range(i % 17))) for i in range(150)]
    docs += [(None, "a an x1"), (200, None), (201, ""), (202, "..."), (7, "A a a AN an"), (203, "an " * 5000)]
    items = [(1, "An a"), (2, "ÑU, x1; x1"), (3, None), (4, "unseen"), (2, "end"), (5, "?"), (6, "a an ana ñu x1 of zz end")]
    got = item_search.rank_documents(
        spark.createDataFrame(items, "item_id bigint, text string"),
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5), top=7)
    assert sorted(map(tuple, got.collect())) == best(items, docs, 7)


def test_item_search_of_empty_tables(spark):
    none, one = (spark.createDataFrame(r, "item_id bigint, doc_id bigint, text string") for r in ([], [(1, 1, "a")]))
    assert item_search.rank_documents(none, one).count() == item_search.rank_documents(one, none).count() == 0


def test_planes_answer_like_the_list_of_ids(monkeypatch, scratch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    rng = np.random.default_rng(1)
    for n, high in ((1, 1), (64, 2), (1000, 9), (777, 70_000)):
        ids = np.minimum(rng.geometric(3 / (high + 2), n) - 1, high).astype(np.uint32)
        path = f"{scratch}/{n}.wm"
        with open(path, "wb") as f:
            f.write(token_files.pack(ids, pa.RecordBatch.from_pydict({"doc_id": [1], "end": [n]})))
        file = token_files.open_file(path)
        assert file.tokens().tolist() == ids.tolist() and file.documents().to_pydict() == {"doc_id": [1], "end": [n]}
        for at in rng.integers(0, n, 40).tolist():
            token, low = int(ids[at]), at // 2
            assert file.token(at) == token
            assert file.count(token, low, at) == int((ids[low:at] == token).sum())
            assert file.locate(token, int((ids[:at] == token).sum())) == at
        assert file.count(high + 1) == file.count(1 << 30) == 0
        with pytest.raises(IndexError):
            file.locate(high + 1, 0)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_hold_what_the_tokenizer_gives(spark, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["Hello world, it's 12 o'clock.\nNext  line\n\n end ", "", None, "#" * 9, " a\tb c ​日本 ½ ², Ünï.", "<|endoftext|> x",
             "Word.Word\n \nWord !? ...\r\n  x", "été \x1c\x85 a.\n", "x" * 3000]
    docs = [(i * 5 % 97 - 3, texts[i % len(texts)]) for i in range(97)] + [(None, "no id")]
    tokenizer = Tokenizer.from_file(path)
    expected, start = [], 0
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    files = token_files.write_files(table, f"{scratch}/out", path, 2, file_tokens=500)
    got = token_files.read_files(files).select("doc_id", "start", F.crc32("ids")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    sums = token_files.find_tokens(files, [2, 49_000]).groupBy("token").agg(F.sum("occurrences"), F.min("first")).collect()
    every = [i for d, t in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0))
             for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]]
    assert {tuple(r) for r in sums} == {(2, every.count(2), every.index(2)), (49_000, every.count(49_000), None)}


def test_token_files_of_an_empty_table(spark, scratch):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_files.read_files(token_files.write_files(none, f"{scratch}/out", path, 2)).count() == 0
