"""The next row by id, found without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclane.sources.sinks import stage

# Ids are compared within ranges of 2^10, which hold 1,024 rows at most.
RANGE_BITS = 10


def _next_range(ranges: DataFrame) -> DataFrame:
    """(id, next): the next larger id of a distinct bigint column; the largest is followed by the least."""
    low, high = ranges.agg(F.min("id"), F.max("id")).first()
    single = low is None or high - low < 1 << RANGE_BITS  # also where the ids lie on both sides of 0
    group = F.lit(0) if single else F.shiftright("id", RANGE_BITS)
    inside = ranges.select("id", group.alias("g"), F.lead("id").over(Window.partitionBy(group).orderBy("id")).alias("next"))
    if single:
        return inside.select("id", F.coalesce("next", F.lit(low)).alias("next"))
    first = stage(ranges.groupBy(group.alias("g")).agg(F.min("id").alias("head")))
    after = _next_range(first.select(F.col("g").alias("id"))).join(first, F.col("next") == F.col("g"))
    after = after.select(F.col("id").alias("g"), "head")
    return stage(inside.join(after, "g").select("id", F.coalesce("next", "head").alias("next")))


def with_next(rows: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger key; the last row sees the first.

    ``key`` is a bigint without repeats or nulls. Each row moves once, to the
    task of its range of keys; only the first row of each range moves twice.
    """
    group = F.shiftright(key, RANGE_BITS)
    heads = stage(rows.groupBy(group.alias("_g")).agg(F.min(key).alias("_head")))
    after = _next_range(heads.select(F.col("_g").alias("id"))).join(heads, F.col("next") == F.col("_g"))
    after = stage(after.select(F.col("id").alias("_range"), "_head"))
    ends = rows.join(after, F.col(key) == F.col("_head")).drop("_head").withColumn("_end", F.lit(True))
    every = rows.withColumns({"_range": group, "_end": F.lit(False)}).unionByName(ends)
    order = Window.partitionBy("_range").orderBy("_end", key)
    return (
        every.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried})
        .where(~F.col("_end")).drop("_range", "_end")
    )
