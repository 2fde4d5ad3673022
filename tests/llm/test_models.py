"""Context-tree probabilities, nearest neighbours and the pipeline's stages."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from synclane.llm import context_tree as C
from synclane.llm import neighbours as N


@pytest.mark.parametrize("weighed", [1, 200_000])
def test_log_gamma_and_total_probability(spark, monkeypatch, weighed):
    monkeypatch.setattr(C, "GRAMS_WEIGHED", weighed)
    x = [0.5, 1.0, 3.5, 40.0, 1e6]
    assert np.allclose(C.log_gamma(np.array(x)), [math.lgamma(v) for v in x])
    _, gram = C.grams([b"banana band an".split(), [], [b"band"]])
    seen = Counter(gram.tolist())
    asked = [int.from_bytes(c) for c in (b"bana", b" band", b"xx an", b"qzxjk")]
    rows = [*seen.items(), *[(c << 8 | byte, 0) for c in asked for byte in range(256)]]
    table = spark.createDataFrame(rows, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("n").alias("due"))
    got = {r.gram: r.score for r in C.gram_scores(table).collect()}
    for c in asked:
        assert sum(10 ** got[c << 8 | byte] for byte in range(256)) == pytest.approx(1)

    def block(no, yes):
        return math.lgamma(no + 0.5) + math.lgamma(yes + 0.5) - math.lgamma(no + yes + 1) - math.log(math.pi)

    def falls(context, depth, node, bit):
        mask = (1 << 8 * depth) - 1
        ns = [0, 0]
        for g, n in seen.items():
            if (g >> 8 & mask) == context and (1 << bit | (g & 255) >> 8 - bit) == node:
                ns[g >> 7 - bit & 1] += n
        return ns

    def whole(context, depth, node, bit):
        """(log-probability, weight of the own estimate, choices left to no longer context)"""
        own = falls(context, depth, node, bit)
        longer = {g >> 8 & (1 << 8 * depth + 8) - 1 for g in seen if (g >> 8 & (1 << 8 * depth) - 1) == context} if depth < C.DEPTH else set()
        longer = {c: f for c in longer if sum(f := falls(c, depth + 1, node, bit)) >= C.LEAST_SEEN}
        if not longer:
            return block(*own), 1.0, own
        rest = [own[i] - sum(f[i] for f in longer.values()) for i in (0, 1)]
        both = np.logaddexp(block(*own), block(*rest) + sum(whole(c, depth + 1, node, bit)[0] for c in longer)) - math.log(2)
        return both, math.exp(block(*own) - both) / 2, rest

    def chance(context, depth, node, bit):
        own, (_, stop, rest) = falls(context & (1 << 8 * depth) - 1, depth, node, bit), whole(context & (1 << 8 * depth) - 1, depth, node, bit)
        more = depth < C.DEPTH and sum(falls(context & (1 << 8 * depth + 8) - 1, depth + 1, node, bit)) >= C.LEAST_SEEN
        below = chance(context, depth + 1, node, bit) if more else (rest[1] + 0.5) / (sum(rest) + 1)
        return stop * (own[1] + 0.5) / (sum(own) + 1) + (1 - stop) * below

    for g in [*list(seen)[:8], asked[2] << 8 | ord("d")]:
        ways = [(chance(g >> 8, 0, 1 << bit | (g & 255) >> 8 - bit, bit), g >> 7 - bit & 1) for bit in range(8)]
        assert got[g] == pytest.approx(sum(math.log10(p if up else 1 - p) for p, up in ways))


def test_order_of_words_counts(spark, monkeypatch):
    rng = random.Random(8)
    line = "one red fox met two old owls".split()
    texts = [" ".join(line * 3) for _ in range(30)]
    rows = list(enumerate([texts[0], " ".join(rng.sample(line * 3, 21)), *texts]))
    docs, learn = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), F.col("doc_id") > 1
    got = {r.doc_id: r for r in C.score_texts(docs, learn).collect()}
    assert got[0].bits_per_byte == pytest.approx(-got[0].score * math.log2(10) / (len(texts[0]) + 2))
    assert got[0].base_score == pytest.approx(got[1].base_score) and got[0].score > got[1].score + 5
    monkeypatch.setattr(C, "COMMON_GRAMS", 20)  # so that most grams are rare
    again = {r.doc_id: r.score for r in C.score_texts(docs, learn).collect()}
    assert again == pytest.approx({i: r.score for i, r in got.items()})


def test_scores_equal_counts_made_one_by_one(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"wé{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(1, 41), k=rng.randint(0, 50))) for _ in range(80)] + [None, "", "NEW Wé3 word"]
    docs = spark.createDataFrame([(i if i else None, t, 1.0) for i, t in enumerate(texts)], "doc_id bigint, text string, score double").coalesce(2)
    monkeypatch.setattr(C, "COMMON", 30)  # so that some words are rare
    got = {r.doc_id: r for r in C.score_texts(docs, F.col("doc_id") < 60).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    seen = Counter(w for t in tokens[1:60] for w in t)
    total = sum(seen.values())
    for i, own in enumerate(tokens):
        r = got[i or None]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_nothing_to_learn_or_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "")], "doc_id bigint, text string")
    got = C.score_texts(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert all(r.bits_per_byte == pytest.approx(8) for r in got)
    assert C.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_nearest_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(N, "CELL_ROWS", 200)
    monkeypatch.setattr(N, "SEARCH_VALUES", 16 * 90)  # so that cells are split
    rng = np.random.default_rng(1)
    table = rng.standard_normal((900, 16)).astype(np.float32)
    table[100:400] = table[7]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    rows += [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [None] * 16), (1400, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").coalesce(2)
    got = N.nearest(df, df.where("vec_id % 100 = 0"), 10).collect()
    exact = table.astype(float)
    found = 0
    for q in range(0, 900, 100):
        d = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        best = [int(i) for i in np.lexsort((np.arange(900), d)) if i != q][:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(r.score == pytest.approx(d[r.vec_id]) for r in mine)
        found += len(set(best) & {r.vec_id for r in mine})
        if 100 <= q < 400:
            assert [r.vec_id for r in mine] == best
    assert found >= 81 and {r.query_id for r in got} == set(range(0, 900, 100))
    assert N.nearest(df.limit(0), df.limit(0)).count() == 0
    twice = df.unionByName(df)
    assert sorted(map(tuple, N.nearest(twice, twice.where("vec_id % 100 = 0"), 10).collect())) == sorted(map(tuple, got))


def test_queries_reach_a_smaller_share_of_more_cells():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((2000, 32)) * 4
    reached = []
    for n in (8_000, 80_000):
        table = centres[rng.integers(0, n // 40, n)] + rng.standard_normal((n, 32)) * 0.3
        points = table @ N.directions(32)
        cell = N.cell_of(N.borders(points[::8], n // 500), points)
        boxes = [points[cell == c] for c in np.unique(cell)]
        low, high = np.array([b.min(0) for b in boxes]), np.array([b.max(0) for b in boxes])
        visits = found = 0
        for q in range(0, n, n // 40):
            d = np.sqrt(((table - table[q]) ** 2).sum(1))
            near = np.argsort(d)[1:11]
            own = np.flatnonzero(cell == cell[q])
            bound = np.sort(d[own])[10]
            open_cells = np.unique(cell)[N.box_gaps(low, high, points[q]) <= N.REACH * bound ** 2]
            visits += len(open_cells)
            found += np.isin(cell[near], [*open_cells, cell[q]]).sum()
        reached.append(visits / 40 / len(boxes))
        assert found >= 0.95 * 400
    assert reached[1] < 0.75 * reached[0] < 0.15
