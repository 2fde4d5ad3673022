"""Sketches against sets of shingles, and next rows against a sorted list."""

import random

from pyspark.sql import functions as F

from synclane.llm import sketches as S
from synclane.llm.neighbouring_rows import with_next


def sketched(df, *columns):
    for c in columns:
        df = df.withColumn(f"{c}_h", S.word_hashes(F.col(c))).withColumn(f"{c}_s", S.bottom_k(F.col(f"{c}_h")))
    return df


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_come_near_the_truth(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        a = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([0, 3, 40, 900]))]
        b = a[: len(a) * (i % 5) // 4] + [f"v{rng.randrange(5000)}" for _ in range(rng.choice([0, 200]))]
        rows.append((" ".join(a), " ".join(b) or None))
    df = sketched(spark.createDataFrame(rows, "a string, b string"), "a", "b")
    a, b = F.col("a_s"), F.col("b_s")
    for r in df.select("a", "b", S.resemblance(a, b).alias("near"), S.containment(a, b).alias("inside"),
                       S.distinct_count(a).alias("n"), S.merge(a, b).alias("m")).collect():
        x, y = shingles(r.a), shingles(r.b)
        assert abs(r.near - (len(x & y) / len(x | y) if x | y else 1)) < 0.2
        assert abs(r.inside - (len(x & y) / len(x) if x else 1)) < 0.4
        assert abs((r.n or 0) - len(x)) <= 0.35 * len(x)
        assert r.m == sorted(set(r.m))


def test_parts_merge_to_the_whole(spark):
    words = [f"w{i}" for i in range(2000)]
    parts = [("k", " ".join(words[i:i + 104])) for i in range(0, 1900, 100)] + [("none", None)]
    merged = S.merged_sketches(sketched(spark.createDataFrame(parts, "k string, t string"), "t"), "k", "t_s")
    whole = sketched(spark.createDataFrame([(" ".join(words[:1904 + 100]),)], "t string"), "t").first().t_s
    got = {r.k: r.t_s for r in merged.collect()}
    assert got["none"] == [] and len(set(got["k"]) & set(whole)) > 115


def test_next_row_of_sparse_and_dense_ids(spark):
    rng = random.Random(7)
    for ids in (list(range(1500)), sorted({rng.randrange(-2**24, 2**24) for _ in range(300)} | {0, 1, 2})):
        df = spark.createDataFrame([(i, f"t{i}") for i in ids], "id bigint, t string").coalesce(1)
        got = {r.id: r.next_t for r in with_next(df, "id", ["t"]).collect()}
        assert got == {i: f"t{n}" for i, n in zip(ids, ids[1:] + ids[:1])}
    assert with_next(spark.createDataFrame([], "id bigint, t string"), "id", ["t"]).count() == 0
