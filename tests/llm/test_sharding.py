"""Exact shard sizes, gapless slots, and the law of the drawn counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from synclane.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_draws_follow_the_hypergeometric_law():
    rng, n = random.Random(1), 40_000
    got = Counter(hypergeometric(rng, 7, 12, 9) for _ in range(n))
    for k in range(8):
        expected = n * math.comb(7, k) * math.comb(12, 9 - k) / math.comb(19, 9)
        assert abs(got[k] - expected) < 5 * math.sqrt(expected) + 1


def test_matrix_keeps_both_margins():
    blocks = [100_000, 0, 3, 77_777, 5_000_000]
    matrix = communication_matrix(blocks, 7, 4)
    assert [sum(r) for r in matrix] == blocks
    columns = [sum(c) for c in zip(*matrix)]
    assert max(columns) - min(columns) <= 1 and min(min(r) for r in matrix) >= 0


def test_every_row_gets_one_slot(spark):
    rows = [(i if i % 50 else None, "same" if i % 3 else None) for i in range(5003)] + [(1, "same")] * 40
    df = spark.createDataFrame(rows, "doc_id bigint, _note string").repartition(5)
    got = shuffle_into_shards(df, 8, seed=2).collect()
    assert Counter((r.doc_id, r._note) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    again = shuffle_into_shards(df.repartition(3), 8, seed=2).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_neighbours_part_and_slots_mix(spark):
    got = shuffle_into_shards(spark.range(4000), 4).collect()
    shard = {r.id: r.shard for r in got}
    together = sum(shard[i] == shard[i + 1] for i in range(3999)) / 3999
    assert abs(together - 0.25) < 0.04
    mine = sorted((r.slot, r.id) for r in got if r.shard == 0)
    rising = sum(a[1] < b[1] for a, b in zip(mine, mine[1:])) / len(mine)
    assert abs(rising - 0.5) < 0.06


def test_small_and_clashing_tables(spark):
    assert shuffle_into_shards(spark.range(0), 5).count() == 0
    assert sorted(r.slot for r in shuffle_into_shards(spark.range(3), 5).collect()) == [0, 0, 0]
    with pytest.raises(ValueError):
        shuffle_into_shards(spark.range(3).withColumnRenamed("id", "Slot"), 5)


def test_copies_of_a_row_spread_over_all_shards_and_names_dont_clash(spark):
    df = spark.createDataFrame([(1, 5, "a")] * 400, "_dice bigint, _block bigint, row string")
    got = shuffle_into_shards(df, 8).collect()
    assert {tuple(r)[:3] for r in got} == {(1, 5, "a")} and Counter(r.shard for r in got) == {i: 50 for i in range(8)}
    mixed = shuffle_into_shards(df.unionByName(df.withColumn("_block", F.monotonically_increasing_id() + 10)), 8).collect()
    assert min(Counter(r.shard for r in mixed if r._block == 5).values()) > 20
