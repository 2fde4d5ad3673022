"""A uniform shuffle into shards of exact size.

How many rows go from each block of the input to each shard is drawn first,
from the law such counts have in a uniform shuffle: the rows of the table are
the block sizes, its columns the shard sizes, and each entry is
hypergeometric. Blocks then order their own rows at random and hand out the
drawn counts, and shards order what they receive at random again. No step
compares rows of different blocks.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclane.sources.sinks import stage


def hypergeometric(rng: random.Random, marked: int, others: int, draws: int) -> int:
    """How many of ``draws`` from ``marked`` + ``others`` items, without return, are marked.

    Inverts the distribution outward from its mode, so the work follows the
    spread of the result and not the numbers drawn from.
    """
    low, high = max(0, draws - others), min(marked, draws)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    up = down = min(high, max(low, (draws + 1) * (marked + 1) // (marked + others + 2)))
    p_up = p_down = math.exp(log_choose(marked, up) + log_choose(others, draws - up) - log_choose(marked + others, draws))
    left = rng.random() - p_up
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (marked - up) * (draws - up) / ((up + 1) * (others - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (others - draws + down) / ((marked - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if p_up < 1e-300 and p_down < 1e-300:
            break
    return min(high, max(low, (draws + 1) * (marked + 1) // (marked + others + 2)))


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows sent from each block to each shard.

    Every row sums to its block's size; column sums differ by one at most.
    """
    rng, total = random.Random(seed), sum(blocks)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = []
    for size in blocks:
        counts, free = [], sum(room)
        for i, shard in enumerate(room):
            free -= shard
            got = hypergeometric(rng, shard, free, size)
            size -= got
            room[i] -= got
            counts.append(got)
        matrix.append(counts)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within it) to every row.

    Shard sizes differ by one at most, and every such deal is equally likely.
    Random numbers are hashes of the row and the seed, so a repeated run or a
    lost task gives the same deal. Equal rows are counted first and then drawn
    one by one like others; null values need no care, and an empty table stays
    empty. Columns of type map can't be hashed. Existing columns named shard or slot are refused.
    Keep ``rows`` narrow and join wide columns by id: each row moves twice.
    """
    if {"shard", "slot"} & {c.lower() for c in rows.columns}:
        raise ValueError("rows already have a column named shard or slot")
    # The row's own columns stay together, so that no name can clash.
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")

    def dice(step: int):
        return F.xxhash64(F.lit(f"{seed}/{step}"), "row", "copy")

    # Both the number of blocks and their size grow with the root of the row
    # count: 100 billion rows make 40,000 blocks, for each of which the driver
    # draws one count a shard.
    n_blocks = max(1, math.ceil(math.sqrt(rows.count()) / 8))
    copies = rows.groupBy(row).count().select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    keyed = copies.withColumns({"_block": F.pmod(dice(0), F.lit(n_blocks)), "_dice": dice(1), "_dice2": dice(2)})
    sizes = {r["_block"]: r["count"] for r in keyed.groupBy("_block").count().collect()}
    order = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in order], shards, seed)
    bounds = [{"_block": b, "_ends": [sum(m[:i + 1]) for i in range(shards)]} for b, m in zip(order, matrix)]
    plan = rows.sparkSession.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(bounds)), "array<struct<_block: bigint, _ends: array<bigint>>>")).alias("p")).select("p.*")

    rank = F.row_number().over(Window.partitionBy("_block").orderBy("_dice", "_dice2")).cast("bigint")
    sent = stage(
        keyed.withColumn("_rank", rank).join(F.broadcast(plan), "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        # A range of the second dice, so bucket order is dice order.
        .withColumn("_bucket", F.floor((F.col("_dice2") / 2.0**64 + 0.5) * n_blocks))
        .drop("_ends", "_rank", "_block")
    )
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "_bucket").count().select(
        "shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("_dice2", "_dice"))
    return (
        sent.withColumn("_within", within).join(starts, ["shard", "_bucket"])
        .select("row.*", "shard", (F.col("_start") + F.col("_within") - 1).alias("slot"))
    )
