"""Matching companies by normalised name.

An exact match on the comparison key wins; otherwise one key must contain the
other. A containment join written as ``contains`` plans as a nested loop, so
candidates come from an equi-join instead: a key that may lie inside others is
looked up by its beginning, cut to a length from ``STEPS``, and a key that may
hold others gives its text of each such length from every position. Only hashes
of these texts meet, and each match is then confirmed on the keys themselves. A
key of n characters gives about 2 n log2(n) short rows, whatever the other keys
are.

Only distinct keys are compared, and of the records that share a key only the
one with the smallest id, as no other can win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.functions.standardize import company_name_key
from synclane.operators.dedupe import hot_key_join

MIN_CONTAINED = 3

# 3, 4, 6, 8, 12, 16, ... up to the longest text that a column can hold.
STEPS = sorted(n << k for n in (3, 4) for k in range(29))


def distinct_keys(df: DataFrame, id_col: str) -> DataFrame:
    """(name_key, id): each comparison key with the smallest id that has it."""
    named = df.select(F.col(id_col).alias("id"), company_name_key(F.col("name")).alias("name_key"))
    return named.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(F.min("id").alias("id"))


def pieces(keys: DataFrame) -> DataFrame:
    """Every text of a step's length in each key, as (piece, id, start): its hash, its key's id and where it starts."""
    steps = keys.withColumn("_n", F.explode(F.array(*map(F.lit, STEPS)))).where(F.col("_n") <= F.length("name_key"))
    starts = steps.withColumn("start", F.explode(F.sequence(F.lit(1), F.length("name_key") - F.col("_n") + 1)))
    return starts.select(F.xxhash64(F.substring("name_key", F.col("start"), F.col("_n"))).alias("piece"), "id", "start")


def contained_pairs(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """(inner_id, outer_id, gap) where inner's key lies inside outer's.

    ``gap`` is the difference of their lengths. A key found several times in
    another gives its pair several times. The pieces are many times the keys
    they come from, which Spark's size estimates miss, so the merge hint keeps
    them from being broadcast.
    """
    size = F.length("name_key")
    step = F.greatest(*[F.when(size >= n, F.lit(n)) for n in STEPS])
    probe = inner.where(size >= MIN_CONTAINED).select(
        F.col("id").alias("inner_id"), F.col("name_key").alias("inner_key"),
        F.xxhash64(F.substring("name_key", F.lit(1), step)).alias("piece"))
    held = F.substring("name_key", F.col("start"), F.length("inner_key"))
    return (
        probe.join(pieces(outer).hint("merge"), "piece").join(outer, "id").where(held == F.col("inner_key"))
        .select("inner_id", F.col("id").alias("outer_id"), (size - F.length("inner_key")).alias("gap"))
    )


def match_by_name(source: DataFrame, target: DataFrame) -> DataFrame:
    """Best target record per source company.

    ``source`` has (external_id, name) with one row per company; ``target``
    has (record_id, name). Exact key equality first, then containment either
    way with both keys at least three characters; ties go to the smallest
    length difference, then the smallest record id. Unmatched companies get
    null ``record_id`` and ``match_kind``.
    """
    s, t = distinct_keys(source, "external_id"), distinct_keys(target, "record_id")
    exact = s.join(t.withColumnRenamed("id", "record_id"), "name_key").select(
        "id", F.lit(0).alias("kind"), F.lit(0).alias("gap"), "record_id")
    inside_target = contained_pairs(s, t).select(
        F.col("inner_id").alias("id"), F.lit(1).alias("kind"), "gap", F.col("outer_id").alias("record_id"))
    inside_source = contained_pairs(t, s).select(
        F.col("outer_id").alias("id"), F.lit(1).alias("kind"), "gap", F.col("inner_id").alias("record_id"))
    best = (
        exact.unionByName(inside_target).unionByName(inside_source)
        .groupBy("id").agg(F.min(F.struct("kind", "gap", "record_id")).alias("best"))
    )
    per_key = s.join(best, "id").select(
        F.col("name_key").alias("_key"), F.col("best.record_id").alias("record_id"),
        F.when(F.col("best.kind") == 0, F.lit("exact")).otherwise(F.lit("contains")).alias("match_kind"))
    rows = source.select("external_id", company_name_key(F.col("name")).alias("name_key"))
    keyed = F.col("name_key").isNotNull()
    found = hot_key_join([F.col("name_key")], [F.col("_key")], keyed, [F.col("external_id")])
    return rows.join(per_key, found, "left").select("external_id", "record_id", "match_kind")
