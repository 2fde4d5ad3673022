"""What the update batches overwrite, and what an import left undone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.functions.standardize import canonical, to_key
from synclane.operators import edges as E
from synclane.operators.diff import COMPANY_COMPARE, CONTACT_COMPARE, FACILITY_COMPARE
from synclane.plans import entity as P
from synclane.sources.tables import Inputs

COMPARE = {"company": COMPANY_COMPARE, "facility": FACILITY_COMPARE, "contact": CONTACT_COMPARE}


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def target_of(inputs: Inputs, entity: str) -> DataFrame:
    return {"company": inputs.companies, "facility": inputs.facilities, "contact": inputs.contacts}[entity]


def updates_with_old_values(plan: DataFrame, target: DataFrame, entity: str, how: str = "inner") -> DataFrame:
    """Loadable updates with their record's present values as ``t_<field>``."""
    held = target.select(F.col("record_id").alias("_record"), "last_modified", *[F.col(f).alias(f"t_{f}") for f, _ in COMPARE[entity]])
    return P.loadable(plan, "update").drop("last_modified").join(held, F.col("record_id") == F.col("_record"), how)


def overwritten_values(plans: dict[str, DataFrame], inputs: Inputs) -> DataFrame:
    """One row for each field that an update batch overwrites, the old value as stored beside the new one."""
    return old_and_new({entity: updates_with_old_values(plan, target_of(inputs, entity), entity) for entity, plan in plans.items()})


def old_and_new(updates: dict[str, DataFrame]) -> DataFrame:
    """The overwritten values of updates that already have their old ones."""
    parts = []
    for entity, rows in updates.items():
        changed = [F.when(F.array_contains("changed_fields", f), F.struct(
            F.lit(f).alias("field"), F.col(f"t_{f}").alias("old_value"), F.col(f).alias("new_value"))) for f, _ in COMPARE[entity]]
        parts.append(rows.select(
            F.lit(entity).alias("entity"), "record_id", "external_id", "last_modified", F.explode(F.array_compact(F.array(*changed))).alias("_c")))
    return union_all(parts).select("entity", "record_id", "_c.field", "external_id", "_c.old_value", "_c.new_value", "last_modified")


def undo_batch(plan: DataFrame, target: DataFrame, entity: str) -> DataFrame:
    """Every record that the update batch changes, with all its compared values as they are now."""
    return old_values(updates_with_old_values(plan, target, entity), entity)


def old_values(updates: DataFrame, entity: str) -> DataFrame:
    """The undo batch of updates that already have their old values."""
    return updates.select("record_id", *[F.col(f"t_{f}").alias(f) for f, _ in COMPARE[entity]])


def same_value(left: Column, right: Column) -> Column:
    """Whether two values of the row's ``entity`` and ``field`` count as equal when changes are detected."""
    kinds: dict[str, list[Column]] = {}
    for entity, fields in COMPARE.items():
        for field, kind in fields:
            kinds.setdefault(kind, []).append((F.col("entity") == entity) & (F.col("field") == field))
    result = F.lit(False)
    for kind, cases in kinds.items():
        case = cases[0]
        for more in cases[1:]:
            case = case | more
        result = F.when(case, canonical(left, kind) == canonical(right, kind)).otherwise(result)
    return result


def merge_edits(log: DataFrame, last_delivery: DataFrame) -> DataFrame:
    """Decide for every overwritten value who changed it since the source's last delivery.

    ``log`` comes from :func:`overwritten_values`; ``last_delivery`` has one value
    for each (entity, external_id, field). 'keep': only the target changed, so
    its value stays; 'write': only the source changed; 'review': both did. A
    value that the last delivery lacks counts as blank.
    """
    last = last_delivery.select("entity", "external_id", "field", F.col("value").alias("_last"))
    known = log.join(last, ["entity", "external_id", "field"], "left")
    decision = (
        F.when(same_value(F.col("_last"), F.col("new_value")), F.lit("keep"))
        .when(same_value(F.col("_last"), F.col("old_value")), F.lit("write")).otherwise(F.lit("review"))
    )
    return known.select("entity", "record_id", "field", "external_id", "old_value", "new_value", decision.alias("decision"))


MISSED = ["object", "action", "external_id", "record_id", "association_id", "outcome", "wrong_fields"]


def missed_changes(plans: dict[str, DataFrame], changes: DataFrame, exported: Inputs) -> DataFrame:
    """Planned changes that the target's next export lacks, wholly or in part.

    ``plans`` and ``changes`` are the entity plans and link changes that were
    imported, ``exported`` the target afterwards. Protected link changes wait
    for review and are left out. A record that is gone lacks its whole update.
    """
    none = {"external_id": "bigint", "record_id": "bigint", "association_id": "bigint", "wrong_fields": "array<string>"}

    def missed(df: DataFrame, kind: Column, outcome: Column) -> DataFrame:
        have = {**{c: F.lit(None).cast(t) for c, t in none.items()}, **{c: F.col(c) for c in df.columns if c in none}}
        return df.select(kind.alias("object"), "action", *[have[c].alias(c) for c in MISSED[2:5]], outcome.alias("outcome"),
                         have["wrong_fields"].alias("wrong_fields"))

    parts, whole = [], F.lit("missing")
    for entity, plan in plans.items():
        target = target_of(exported, entity)
        keys = target.select(to_key(F.col("external_id")).alias("external_id"))
        new = P.loadable(plan, "insert").select("external_id", "action")
        parts.append(missed(new.join(keys, "external_id", "left_anti"), F.lit(entity), whole))
        wrong = [F.when(F.array_contains("changed_fields", f) & (
            F.col("_record").isNull() | (canonical(F.col(f), kind) != canonical(F.col(f"t_{f}"), kind))), F.lit(f)) for f, kind in COMPARE[entity]]
        partly = updates_with_old_values(plan, target, entity, "left").withColumn("wrong_fields", F.array_compact(F.array(*wrong))).where(F.size("wrong_fields") > 0)
        outcome = F.when(F.size("wrong_fields") < F.size("changed_fields"), F.lit("partial")).otherwise(whole)
        parts.append(missed(partly.select("action", "external_id", "record_id", "wrong_fields", "changed_fields"), F.lit(entity), outcome))
    current = E.explode_id_lists(exported).select(*E.EDGE_KEY)
    due = changes.where(F.col("tier") == "standard")
    parts.append(missed(due.where(F.col("action") == "add").join(current, E.EDGE_KEY, "left_anti"), F.col("edge_type"), whole))
    parts.append(missed(due.where(F.col("action") == "remove").join(current, E.EDGE_KEY, "left_semi"), F.col("edge_type"), whole))
    return union_all(parts)
