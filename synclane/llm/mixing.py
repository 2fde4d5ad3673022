"""Choosing documents so that sources reach target sizes.

Each document is due a number of copies, mostly not whole. Pivotal rounding
makes them whole: two documents meet, and one passes part of its share to the
other at random so that one of them is settled and expectations stay. Meeting
in order of size keeps a source's total within about one document of its
target. Blocks settle their own documents and pass on one open share each;
those meet in larger groups, level by level, until one is left a source.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclane.sources.sinks import stage

# Documents that meet in one task, about.
BLOCK_ROWS = 20_000
# Blocks whose open shares meet in one task at the next level: 2 to this power.
FAN_IN_BITS = 10


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """(source, source_size, target): how much of each source to take.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``budget`` times the size of all documents. None gets more than
    ``most`` times its size; the rest is shared out by weight again until none
    is above. Works on one row a source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    cap = (most * F.col("source_size")).cast("double")
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    upto, all_rows = by_ratio.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    ranked = totals.withColumns({"weight": weight.cast("double"), "cap": cap}).withColumn("ratio", F.col("cap") / F.col("weight"))
    # At the level where this source is just full, do all sources together stay within the budget?
    filled = F.sum("cap").over(upto) + F.col("ratio") * (F.sum("weight").over(all_rows) - F.sum("weight").over(upto))
    total = budget * F.sum("source_size").over(all_rows)
    full = ranked.withColumns({"total": total, "full": filled <= total})
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(all_rows)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_rows)
    return full.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(
        F.least(F.col("cap"), rest * F.col("weight") / open_weight)).alias("target"))


def settle(share: list[float], rng: random.Random, last: bool = False) -> list[float]:
    """Round shares between 0 and 1 in order; one stays open unless ``last``."""
    share, holder = list(share), None
    for i, b in enumerate(share):
        if holder is None:
            holder = i if 0 < b < 1 else None
            continue
        a = share[holder]
        both = a + b
        if both < 1:
            keep = rng.random() * both < a
            winner, loser = (holder, i) if keep else (i, holder)
            share[winner], share[loser], holder = both, 0.0, winner
        else:
            first = rng.random() * (2 - both) < 1 - b
            winner, loser = (holder, i) if first else (i, holder)
            share[winner], share[loser], holder = 1.0, both - 1, loser
        if not 1e-9 < share[holder] < 1 - 1e-9:
            share[holder], holder = float(round(share[holder])), None
    if last and holder is not None:
        share[holder] = float(rng.random() < share[holder])
    return share


def _meeting(level: int, last: bool):
    """Settles the shares of one group of rows, met in order of size."""
    def meet(part: pa.Table) -> pa.Table:
        part = part.sort_by([(c, "ascending") for c in ("size", "dice", "doc_id")])
        rng = random.Random(f"{part['dice'][0]} {level}")
        settled = pa.array(settle(part["share"].to_pylist(), rng, last))
        return part.set_column(part.schema.get_field_index("share"), "share", settled)

    return meet


def whole_copies(docs: DataFrame, targets: DataFrame, seed: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``docs`` holds doc_id, source and size, ``targets`` the rows of
    ``source_targets``. Copies are the whole part of target / source_size, or
    one more. Random numbers follow from the documents and the seed, so reruns
    agree. Repeated rows are separate documents, null is a source like others,
    and documents of size 0 add nothing whether taken or not. Columns named in
    ``carry`` come along, to tell rows apart that share a doc_id.
    """
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = docs.select("doc_id", "source", "size", *carry).join(
        F.broadcast(targets.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumns({
        "whole": F.floor(due + 1e-9), "dice": F.xxhash64(F.lit(seed), "doc_id", "size"),
        "grade": F.floor(F.log2(F.greatest("size", F.lit(1))) * 2).cast("int"),
    }).withColumn("share", F.greatest(F.lit(0.0), due - F.col("whole")))
    crowds = rows.groupBy("source", "grade").count().groupBy("grade").agg(F.max("count").alias("count"))
    blocks = {r.grade: -(-r["count"] // BLOCK_ROWS) for r in crowds.collect()}
    of_grade = F.element_at(F.create_map(*[F.lit(x) for kv in blocks.items() for x in kv]), F.col("grade")) if blocks else F.lit(1)
    rows = rows.withColumn("block", F.pmod("dice", of_grade).cast("bigint"))

    widest, level, settled = max(blocks.values(), default=1), 0, []
    while True:
        last = level and widest <= 1
        group = ["source"] if last else ["source", "grade", "block"]

        met = stage(rows.groupBy(*group).applyInArrow(_meeting(level, bool(last)), rows.schema))
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        settled.append(met.where(~is_open))
        if last:
            break
        rows = met.where(is_open).withColumn("block", F.shiftright("block", FAN_IN_BITS))
        widest, level = (widest >> FAN_IN_BITS if widest > 1 else 1), level + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("int").alias("copies"), *carry)
