"""Global 1-based positions in a sort order, computed without one task.

The frame is range-partitioned and sorted, then checkpointed to the cluster's
checkpoint folder so every later read sees the same partitions in the same
order. Each partition's row count (one small row per partition) gives its
offset, and a row's position is that offset plus its index within the
partition. No partition ever holds more than its range of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INDEX_BITS = 33


def with_sequence(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the row's 1-based position when sorted by ``order``."""
    frozen = df.orderBy(*order).checkpoint(eager=True)
    tagged = frozen.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    sizes = dict(tagged.groupBy(part.alias("_part")).count().collect())
    parts = range(int(max(sizes, default=-1)) + 1)
    starts = [0, *accumulate(sizes.get(p, 0) for p in parts)][:-1] if sizes else []
    offsets = F.array(*[F.lit(int(s)).cast("bigint") for s in starts]) if starts else F.array().cast("array<bigint>")
    position = F.element_at(offsets, (part + 1).cast("int")) + index + 1
    return tagged.withColumn(name, position).drop("_mid")
