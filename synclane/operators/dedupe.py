"""First-wins and last-wins rules, written as aggregates.

Each rule reduces a group to its winning position with ``min``/``max`` (which
Spark pre-aggregates map-side), then joins that single row per key back. A key
that holds a third of all rows therefore never lands whole in one task: the
aggregate is combined per partition and adaptive execution can split the join
(see :func:`hot_key_join`). Rows that take no part in a rule (for example rows
with a blank key) are spread out, so they never pile up on one key either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.sources.tables import ORD


def order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])


def hot_key_join(rows: Sequence[Column], per_key: Sequence[Column], taking_part: Column | None = None,
                 spread: Sequence[Column] = ()) -> list[Column]:
    """Conditions that join rows with an aggregate holding one row per key.

    The aggregate is laid out by its keys, and a join on those alone would take
    over that layout, which adaptive execution can't split. Comparing a hash of
    the keys as well has both sides shuffled for the join, so the rows of a hot
    key are shared out between tasks. Rows outside ``taking_part`` match nothing
    and are spread by a hash of ``spread`` instead of meeting on a null key.
    """
    salt = F.xxhash64(*rows)
    if taking_part is not None:
        salt = F.when(taking_part, salt).otherwise(F.xxhash64(*spread))
        rows = [F.when(taking_part, key) for key in rows]
    return [*[a == b for a, b in zip(rows, per_key)], salt == F.xxhash64(*per_key)]


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], flags: Mapping[str, Column]) -> DataFrame:
    """The first position of each key (``_wk0``...) among the rows of every flag (``_win_<flag>``)."""
    pos = order_struct(order)
    return (
        df.filter(_any_of(flags))
        .groupBy(*[F.col(k).alias(f"_wk{i}") for i, k in enumerate(keys)])
        .agg(*[F.min(F.when(cond, pos)).alias(f"_win_{n}") for n, cond in flags.items()])
    )


def _any_of(flags: Mapping[str, Column]) -> Column:
    taking_part = F.lit(False)
    for cond in flags.values():
        taking_part = taking_part | F.coalesce(cond, F.lit(False))
    return taking_part


def _flag_winners(df: DataFrame, keys: Sequence[str], order: Sequence[str], flags: Mapping[str, Column],
                  winners: DataFrame) -> DataFrame:
    """Flag the rows at the positions in ``winners``; only rows that compete are shuffled to meet them."""
    pos, taking_part = order_struct(order), _any_of(flags)
    on = hot_key_join([F.col(k) for k in keys], [F.col(f"_wk{i}") for i in range(len(keys))])
    competing = df.filter(taking_part).join(winners, on, "left").select(
        *df.columns, *[F.when(cond, pos == F.col(f"_win_{n}")).alias(n) for n, cond in flags.items()])
    others = df.filter(~taking_part).select(*df.columns, *[F.lit(None).cast("boolean").alias(n) for n in flags])
    return competing.unionByName(others)


def flag_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               flags: Mapping[str, Column]) -> DataFrame:
    """Add one boolean column per entry of ``flags``.

    ``flags`` maps a column name to the condition selecting the rows that
    compete under it. A competing row gets true when it is the first of its key
    group by ``order`` among rows of the same condition; other rows get null.
    The order columns must be unique per row within a group.

    The winners are a ``min`` per key, combined map-side, so a hot key sends
    one partial row per input partition through the shuffle. The join back
    carries one winner row per key: AQE broadcasts that side when it is small
    at run time and otherwise splits a skewed partition of the rows. The input
    is read several times, so callers pass a stored frame when it is costly to
    compute (see :func:`synclane.sources.sinks.stage`).
    """
    return _flag_winners(df, keys, order, flags, _first_per_key(df, keys, order, flags))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (ORD,)) -> DataFrame:
    """One whole row per key: the first by ``order``."""
    cols = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), order_struct(order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (ORD,)) -> DataFrame:
    """One whole row per key: the last by ``order`` (the effect of filling a dict)."""
    cols = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), order_struct(order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def cascade_first(df: DataFrame, first_keys: Sequence[str], then_keys: Sequence[str],
                  order: Sequence[str], flag: str, where: Column,
                  also: Mapping[str, Column] | None = None) -> DataFrame:
    """First per ``first_keys``, then first per ``then_keys`` among survivors.

    This differs from one pass over the combined key: a row that loses step 1
    cannot win step 2. Rows outside ``where`` get null. ``also`` names further
    first-wins flags over ``first_keys`` and ``order`` (as in
    :func:`flag_first`).

    Both steps work on keys and positions alone, and whole rows meet only the
    final winners.
    """
    pos = order_struct(order)
    first_key = F.struct(*[F.col(k).alias(f"_wk{i}") for i, k in enumerate(first_keys)])
    then_key = F.struct(*[F.col(k).alias(f"_tk{i}") for i, k in enumerate(then_keys)])
    step1 = (
        df.filter(where).dropna(subset=list(first_keys)).groupBy(first_key.alias("_first_key"))
        .agg(F.min(pos).alias("_pos"), F.min_by(then_key, pos).alias("_then_key"))
    )
    step2 = (
        step1.select("*", "_then_key.*").dropna(subset=[f"_tk{i}" for i in range(len(then_keys))]).groupBy("_then_key")
        .agg(F.min("_pos").alias(f"_win_{flag}"), F.min_by("_first_key", "_pos").alias("_first_key"))
    )
    winners = step2.select("_first_key.*", f"_win_{flag}")
    if also:
        winners = _first_per_key(df, first_keys, order, also).join(winners, [f"_wk{i}" for i in range(len(first_keys))], "full_outer")
    flagged = _flag_winners(df, first_keys, order, {**(also or {}), flag: where}, winners)
    return flagged.withColumn(flag, F.when(where, F.coalesce(F.col(flag), F.lit(False))))
