"""Bottom-k sketches: the k least hashes of a text's word shingles.

A sketch is a sorted array of hashes. Sketches of parts merge into the sketch
of the whole, and two sketches estimate how much the texts share. Everything
here is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclane.llm.text import words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def bottom_k(hashes: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The k least distinct hashes of runs of ``shingle_words`` word hashes.

    Fewer words make one shingle; no words give an empty sketch.
    """
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (shingle_words - 1), F.lit(1)))
    shingles = F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + n) for n in range(1, shingle_words)]))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of all distinct shingles that both texts hold; 1 if both are empty."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_count(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = F.element_at(a, -1) / 2.0**64 + 0.5
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's distinct shingles that b holds as well; 1 if a is empty."""
    shared = resemblance(a, b, k) * distinct_count(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_count(a, k)))


def merged_sketches(parts: DataFrame, key: str, sketch: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch a key from the sketches of its parts, (key, sketch).

    A key's parts are first reduced to k hashes in each of 256 groups, so a key
    with very many parts never gathers them in one task. Null and empty
    sketches add nothing; a key with no others gets an empty one.
    """
    hashes = parts.select(key, F.explode_outer(sketch).alias("_h")).distinct()
    group = Window.partitionBy(key, F.pmod("_h", F.lit(256))).orderBy("_h")
    least = hashes.withColumn("_n", F.row_number().over(group)).where(F.col("_n") <= k)
    return least.groupBy(key).agg(F.slice(F.sort_array(F.collect_set("_h")), 1, k).alias(sketch))


def as_text(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash, least first."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
