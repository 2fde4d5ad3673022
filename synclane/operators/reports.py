"""Counts and profiles over plans and inputs, returned as tables.

Group lists that must always appear (every entity, every link type) come from
a small dimension frame left-joined to the counts, so empty groups show 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.operators.dedupe import hot_key_join, order_struct
from synclane.operators.edges import EDGE_TYPES

ENTITIES = ("company", "facility", "contact")


def dimension(spark: SparkSession, names: Sequence[str], rows: Sequence[tuple]) -> DataFrame:
    """A fixed list of group keys (all strings)."""
    schema = ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame(list(rows), schema)


def fill_groups(grid: DataFrame, counts: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Every grid row with its measures, 0 where a group has no rows.

    The grid has a handful of rows, so it is broadcast.
    """
    joined = counts.join(F.broadcast(grid), list(keys), "right")
    return joined.select(*keys, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def column_completeness(df: DataFrame) -> DataFrame:
    """Position, row count and non-null count of every column, in one scan."""
    cols = [c for c in df.columns if not c.startswith("_")]
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    stacked = ", ".join(f"'{c}', {i + 1}, _nn{i}" for i, c in enumerate(cols))
    return counts.select(
        F.expr(f"stack({len(cols)}, {stacked}) as (column_name, position, non_null)"), "_total"
    ).select(
        "column_name", F.col("position").cast("int").alias("position"),
        F.col("_total").alias("total_rows"), F.col("non_null").cast("bigint").alias("non_null"),
    )


def action_counts(plans: dict[str, DataFrame]) -> DataFrame:
    """Per entity: loadable inserts and updates (rows with no reject reason)."""
    parts = []
    for entity, plan in plans.items():
        ok = F.col("reject_reason").isNull()
        parts.append(plan.agg(
            F.count_if(ok & (F.col("action") == "insert")).alias("new_records"),
            F.count_if(ok & (F.col("action") == "update")).alias("update_records"),
        ).select(F.lit(entity).alias("entity"), "new_records", "update_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def update_share(update_records, total_records):
    """100 * updates / total, rounded half up to one decimal; 0.0 when empty."""
    # In whole numbers: the floor of 1000 * updates / total + 1/2 counts tenths of a percent.
    doubled = 2000 * update_records + total_records
    tenths = (doubled - doubled % (2 * total_records)) / (2 * total_records)
    return F.when(total_records > 0, F.round(tenths / 10, 1)).otherwise(F.lit(0.0))


def sync_summary(plans: dict[str, DataFrame], desired: DataFrame) -> DataFrame:
    """Records per entity and in total, the update share and desired links."""
    per_entity = action_counts(plans)
    total = per_entity.agg(
        F.lit("total").alias("entity"),
        F.sum("new_records").cast("bigint").alias("new_records"),
        F.sum("update_records").cast("bigint").alias("update_records"),
    )
    records = per_entity.unionByName(total).withColumn(
        "total_records", F.col("new_records") + F.col("update_records"))
    records = records.select(
        "entity", "new_records", "update_records", "total_records",
        update_share(F.col("update_records"), F.col("total_records")).alias("update_share_pct"),
        F.lit(None).cast("bigint").alias("desired_edges"),
    )
    spark = desired.sparkSession
    grid = dimension(spark, ["edge_type"], [(t,) for t in EDGE_TYPES])
    links = fill_groups(grid, desired.groupBy("edge_type").agg(F.count(F.lit(1)).alias("desired_edges")),
                        ["edge_type"], ["desired_edges"])
    nulls = [F.lit(None).cast(t).alias(n) for n, t in (
        ("new_records", "bigint"), ("update_records", "bigint"), ("total_records", "bigint"),
        ("update_share_pct", "double"))]
    links = links.select(F.concat(F.lit("edge:"), F.col("edge_type")).alias("entity"), *nulls, "desired_edges")
    return records.unionByName(links)


# The work order a person follows when loading the batches:
# (seq, step, kind, batch). Link removes and adds form one step, removes first.
MANIFEST = (
    [(i + 1, 1, "new", e) for i, e in enumerate(ENTITIES)]
    + [(i + 4, 2, "update", e) for i, e in enumerate(ENTITIES)]
    + [(i + 7, 3, "remove", t) for i, t in enumerate(EDGE_TYPES)]
    + [(i + 10, 3, "add", t) for i, t in enumerate(EDGE_TYPES)]
)


def import_manifest(plans: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Twelve batches in load order, each with the rows written for it."""
    spark = changes.sparkSession
    grid = spark.createDataFrame(MANIFEST, "seq int, step int, kind string, batch string")
    entity_rows = action_counts(plans).select(
        F.col("entity").alias("batch"),
        F.expr("stack(2, 'new', new_records, 'update', update_records) as (kind, row_count)"),
    )
    edge_rows = changes.groupBy(F.col("edge_type").alias("batch"), F.col("action").alias("kind")).agg(
        F.count(F.lit(1)).alias("row_count"))
    counts = entity_rows.unionByName(edge_rows)
    joined = counts.join(F.broadcast(grid), ["batch", "kind"], "right")
    return joined.select(
        "seq", "step", "kind", "batch", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def employer_history(roles: DataFrame) -> DataFrame:
    """People whose role rows name more than one employer, one row per employer.

    ``role_rows`` counts the person's rows at that employer and ``employers``
    the person's distinct employers. Both are aggregates combined map-side,
    and the two are joined on the person, so no person's rows are ever
    gathered in one place, however many roles one person holds.
    """
    per_employer = (
        roles.where(F.col("employer_id").isNotNull())
        .groupBy("person_id", "employer_id")
        .agg(F.count(F.lit(1)).alias("role_rows"))
    )
    per_person = (
        per_employer.groupBy("person_id").agg(F.count(F.lit(1)).alias("employers"))
        .where(F.col("employers") > 1)
    )
    return per_employer.join(per_person, "person_id").select("person_id", "employer_id", "role_rows", "employers")


def shared_key_rows(rows: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Rows whose ``key`` value is held by more than one row, with the winner.

    ``sharing`` counts the rows holding the value and ``kept`` marks the one a
    first-wins rule over ``order`` keeps (``order`` must end in a unique
    column). Count and winner are aggregates combined map-side and joined back
    on the key, so a value held by a third of all rows is never gathered into
    one task's memory.
    """
    per_key = (
        rows.groupBy(F.col(key).alias("_key"))
        .agg(F.count(F.lit(1)).alias("sharing"), F.min(order_struct(order)).alias("_first"))
        .where(F.col("sharing") > 1)
    )
    return rows.join(per_key, hot_key_join([F.col(key)], [F.col("_key")])).select(
        key, *cols, "sharing", (order_struct(order) == F.col("_first")).alias("kept"))
