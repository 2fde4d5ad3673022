"""Mixes near their targets and sequences that hold every word once, on rows made here."""

import random
from collections import Counter, defaultdict

import pytest

from synclane.llm import mixing, packing

DOCS = "doc_id bigint, source string, size bigint, target int"


def plain_targets(sizes, weights, budget, most):
    """Share out by weight, stop at the caps, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, budget * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
        free -= full or free
    return target


@pytest.mark.parametrize("block", [7, 20_000])
def test_sources_come_near_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    monkeypatch.setattr(mixing, "FAN_IN_BITS", 2)
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "a", "a", "a", "b", "c", "d"]), rng.randint(0, 300), 1) for i in range(900)]
    rows += [(5000, "e", 0, 1), (None, "a", 12, 1), (None, "a", 12, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.whole_copies(docs, mixing.source_targets(docs, (5, 2, 1), 1.5, 2)).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter(r[:3] for r in rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    for source, target in plain_targets(sizes, (5, 2, 1), 1.5, 2).items():
        assert next(r.target for r in got if r.source == source) == pytest.approx(target)
        assert abs(taken[source] - target) < 1500
    again = mixing.whole_copies(docs.repartition(3), mixing.source_targets(docs, (5, 2, 1), 1.5, 2)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_rounding_keeps_expectations():
    rng = random.Random(1)
    due = [0.3, 0.8, 0.5, 0.0, 0.1, 0.9]
    runs = [mixing.settle(due, rng, last=True) for _ in range(20_000)]
    assert all(set(r) <= {0.0, 1.0} and sum(r) in (2, 3) for r in runs)
    for i, share in enumerate(due):
        assert abs(sum(r[i] for r in runs) / len(runs) - share) < 0.02


def test_empty_mix(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.whole_copies(docs, mixing.source_targets(docs, (1,), 1, 1)).count() == 0


def test_packing_keeps_texts_whole_and_copies_apart(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(999)}" for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += ["  a b\t" * 130, None, "", " \n "] + ["The same  text"] * 40 + ["the same text"] * 40
    rows = [(i, t, rng.choice(["x", "y", None]), 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot int").repartition(2)
    got = packing.pack(docs, length=100, per_source=5).collect()
    parts, bins = defaultdict(list), defaultdict(list)
    for r in got:
        parts[r.doc_id].append((r.first_word, r.text, r.n_words))
        bins[r.sequence_id].append(r)
    assert {i: "".join(t for _, t, _ in sorted(p)) for i, p in parts.items()} == {i: t or "" for i, t, *_ in rows}
    for held in bins.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert sum(r.n_words for r in held) == held[0].sequence_words <= 100
        assert max(Counter(r.source for r in held).values()) <= 5
        assert max(Counter(" ".join((texts[r.doc_id] or "").lower().split()) for r in held).values()) == 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_compatible_gap():
    def piece(n, words, cluster, source="s"):
        return packing.Piece(n, source, cluster, 0, words, "")

    bins = packing.best_fit([piece(0, 7, 1), piece(1, 6, 2), piece(2, 3, 1), piece(3, 3, 3)], 10, 2)
    assert [[p.doc_id for p in b.pieces] for b in bins] == [[0, 3], [1, 2]]


def test_best_fit_equals_a_plain_search():
    rng = random.Random(6)
    for _ in range(30):
        pieces = [packing.Piece(i, rng.choice("ab"), rng.randrange(12), 0, rng.randint(0, 40), "") for i in range(60)]
        plain = []
        for p in sorted(pieces, key=lambda p: -p.n_words):
            fits = [(50 - sum(x.n_words for x in b), i) for i, b in enumerate(plain)
                    if p.n_words <= 50 - sum(x.n_words for x in b) and sum(x.n_words for x in b) < 50
                    and all(x.cluster != p.cluster for x in b) and sum(x.source == p.source for x in b) < 3]
            if fits:
                plain[min(fits)[1]].append(p)
            else:
                plain.append([p])
        got = packing.best_fit(pieces, 50, 3)
        assert [[p.doc_id for p in b.pieces] for b in got] == [[p.doc_id for p in b] for b in plain]


def test_known_clusters_stay_apart(spark):
    rows = [(i, f"text number {i}", "s", i % 9 if i % 2 else None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, group int")
    held = defaultdict(list)
    for r in packing.pack(docs, length=60, cluster="group").collect():
        if rows[r.doc_id][3] is not None:
            held[r.sequence_id].append(rows[r.doc_id][3])
    assert sum(map(len, held.values())) == 100 and all(len(set(g)) == len(g) for g in held.values())
