"""Whole runs: every batch, review and report from the five inputs.

A run publishes each plan once as a table and derives batches, reports and
row counts from the written tables, so no plan is computed twice. A full sync
writes a folder of its own and is published when all of it is there, so readers
of the latest run never see half of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.operators import edges as E
from synclane.operators import reports as R
from synclane.operators import review as V
from synclane.operators import scope
from synclane.plans import entity as P
from synclane.plans.apply import COMPARED, apply_entity_plan, apply_link_changes
from synclane.plans.edge import CHANGE_COLUMNS, EdgePlan
from synclane.sources.sinks import file_row_counts, read_csv, write_csv, write_table, written_schema
from synclane.sources.tables import Inputs, read_table


RUN_SCHEMA = "folder string, finished timestamp"


def publish(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def matched_snapshots(plans: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The matched entity tables before cleaning, each with its record id.

    Every plan holds one row per in-scope source record with its projected
    fields and match, so the snapshots are projections of the plans.
    """
    return {
        "facility": plans["facility"].select(*scope.FACILITY_FIELDS, "record_id"),
        "company": plans["company"].select(*scope.COMPANY_FIELDS, "record_id"),
        "contact": plans["contact"].select(*P.BATCH_COLUMNS["contact"], "record_id"),
    }


def write_snapshots(plans: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the three matched snapshots; rows written per entity."""
    counts = []
    for entity, df in matched_snapshots(plans).items():
        path = f"{root}/snapshot_{entity}"
        write_csv(df, path)
        written = read_csv(df.sparkSession, path, written_schema(df))
        counts.append(_count(written, entity).withColumnRenamed("output", "entity"))
    return _union_all(counts)


def latest_run(spark: SparkSession, root: str) -> str:
    """Folder of the last full sync under ``root`` that was written to its end."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{root}/published")
    return runs.agg(F.max_by("folder", "finished")).first()[0]


def full_sync(inputs: Inputs, root: str, pipeline: str = P.DEFAULT_PIPELINE,
              compare: Mapping[str, P.Compared] | None = None) -> DataFrame:
    """Run the whole reconciliation, writing every output to a new folder under ``root``.

    The folder is published at the end in one step: until then, and if the run
    stops midway, ``latest_run`` names the previous one. Older runs stay until
    the storage's lifecycle rules remove them. ``compare`` replaces the
    compared fields of the entities it names. Returns one row per output with
    its row count, counted from the written tables.
    """
    base, root = root, f"{root}/runs/{uuid.uuid4().hex}"
    plans = {
        e: publish(fn(inputs, compare[e]) if compare and e in compare else fn(inputs), f"{root}/_plans/{e}")
        for e, fn in P.ENTITY_PLANS.items()
    }
    for entity, plan in plans.items():
        write_csv(P.new_batch(plan, entity, pipeline), f"{root}/batches/{entity}_new")
        write_csv(P.update_batch(plan, entity), f"{root}/batches/{entity}_update")
    write_snapshots(plans, f"{root}/snapshots")

    # No output of the links names their ends.
    desired = E.desired_edges(inputs.orgs, inputs.people).drop("src_name", "dst_name")
    resolved = publish(E.resolve_edge_ids(desired, inputs), f"{root}/_plans/resolved_edges")
    edges = EdgePlan(inputs, resolved)
    changes = publish(edges.changes, f"{root}/_plans/edge_changes")
    write_csv(changes.select(*CHANGE_COLUMNS), f"{root}/edge_changes", partition_by=["tier", "action", "edge_type"])
    pending = publish(edges.pending, f"{root}/_plans/pending_edges")
    write_csv(pending, f"{root}/pending_edges")

    review = publish(V.transition_review(V.classify_transitions(changes), inputs.facilities, inputs.companies),
                     f"{root}/_plans/transition_review")
    write_csv(review, f"{root}/transition_review")
    summary = publish(R.sync_summary(plans, resolved), f"{root}/_plans/sync_summary")
    write_csv(summary, f"{root}/sync_summary")
    manifest = publish(R.import_manifest(plans, changes), f"{root}/_plans/import_manifest")
    write_csv(manifest, f"{root}/import_manifest")
    rejects = _union_all([
        plan.where(F.col("reject_reason").isNotNull()).select(
            F.lit(e).alias("entity"), "external_id", "record_id", "action", "reject_reason")
        for e, plan in plans.items()
    ])
    rejects = publish(rejects, f"{root}/_plans/rejects")
    write_csv(rejects, f"{root}/rejects")
    done = rejects.sparkSession.range(1).select(F.lit(root).alias("folder"), F.current_timestamp().alias("finished"))
    done.coalesce(1).write.mode("append").parquet(f"{base}/published")

    counts = []
    for entity, plan in plans.items():
        counts.append(_count(P.loadable(plan, "insert"), f"{entity}_new"))
        counts.append(_count(P.loadable(plan, "update"), f"{entity}_update"))
    counts += [
        _count(changes, "edge_changes"), _count(pending, "pending_edges"),
        _count(review, "transition_review"), _count(summary, "sync_summary"),
        _count(manifest, "import_manifest"), _count(rejects, "rejects"),
    ]
    return _union_all(counts)


def bootstrap_edge_export(inputs: Inputs, root: str) -> DataFrame:
    """With no target snapshot, write every desired link and count each type.

    Refuses to run when a target snapshot is present: the diffed plan applies
    then.
    """
    if inputs.has_targets:
        raise ValueError("a target snapshot is present; use the edge sync plan instead")
    spark = inputs.orgs.sparkSession
    frames = {
        E.FACILITY_COMPANY: E.facility_company_edges(inputs.orgs).drop("_o1", "_o2"),
        E.CONTACT_FACILITY: E.contact_facility_edges(inputs.people, inputs.orgs).drop("_o1"),
        E.CONTACT_COMPANY: E.contact_company_edges(inputs.people, inputs.orgs).drop("_o1", "_o2", "_o3"),
    }
    counts = []
    for edge_type, df in frames.items():
        path = f"{root}/{edge_type.lower().replace('-', '_')}"
        write_csv(df, path)
        written = read_csv(spark, path, written_schema(df))
        counts.append(written.agg(F.count(F.lit(1)).alias("desired_edges")).select(
            F.lit(edge_type).alias("edge_type"), "desired_edges"))
    return _union_all(counts)


def chunked_batch_export(inputs: Inputs, root: str, max_rows: int) -> DataFrame:
    """Write the facility batches in files of at most ``max_rows`` rows."""
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")
    spark = inputs.orgs.sparkSession
    plan = publish(P.facility_plan(inputs), f"{root}/_plan")
    out = []
    for batch, df in (("new", P.new_batch(plan, "facility")), ("update", P.update_batch(plan, "facility"))):
        path = f"{root}/facility_{batch}"
        write_csv(df, path, max_rows=max_rows)
        out.append(file_row_counts(spark, path, written_schema(df)).select(
            F.lit(batch).alias("batch"), "file_name", "file_rows"))
    return _union_all(out)


def apply_facility_sync(inputs: Inputs, root: str) -> DataFrame:
    """Write and return the next facility table after loading the plan."""
    nxt = apply_entity_plan(inputs.facilities, P.facility_plan(inputs), "facility")
    return write_target(nxt, f"{root}/crm_facilities", "crm_facilities")


def write_target(df: DataFrame, path: str, table: str) -> DataFrame:
    """Write a next target table in its row order and read it back.

    Sorting by the carried order before the write makes the part files hold
    the rows in order, so the re-read table has the same first/last rules.
    """
    write_table(df.orderBy("_next_ord").drop("_next_ord"), path)
    return read_table(df.sparkSession, path, table)


def apply_edge_changes(inputs: Inputs) -> DataFrame:
    """Each facility's company list after the standard facility-company changes."""
    changes = EdgePlan(inputs).changes
    nxt = apply_link_changes(inputs.facilities, changes, E.FACILITY_COMPANY, "company_ids")
    return nxt.select("record_id", "company_ids")


def _desired_links(inputs: Inputs) -> DataFrame:
    """Distinct desired links by external ids, each with its latest position."""
    return E.desired_edges(inputs.orgs, inputs.people).groupBy("edge_type", "src_external_id", "dst_external_id").agg(
        F.max("_pos").alias("_pos"))


def _link_changes(inputs: Inputs, desired: DataFrame, root: str) -> DataFrame:
    """Publish the link changes that one round still plans."""
    resolved = publish(E.resolve_edge_ids(desired, inputs), f"{root}/resolved_links")
    return publish(EdgePlan(inputs, resolved).changes.select(*CHANGE_COLUMNS), f"{root}/plan_edges")


def _unsettled(source: DataFrame, plan: DataFrame) -> DataFrame:
    """Source records whose external id the plan still has work for, loadable or not.

    Facilities and companies meet their target record by external id alone. So
    where all rows of an id are unchanged, no later round can change them.
    """
    keys = plan.where(F.col("action") != "unchanged").select(F.col("external_id").alias("_key")).distinct()
    return source.join(keys, F.col("external_id").eqNullSafe(F.col("_key")), "left_semi")


def _next_targets(inputs: Inputs, plans: dict[str, DataFrame], changes: DataFrame, root: str) -> Inputs:
    """Load every standard batch into the target and write the next snapshot.

    Link changes and updates both meet the target by record id, so it is laid
    out once for them; new records, which no link change names, come last.
    """
    fac = apply_link_changes(inputs.facilities, changes, E.FACILITY_COMPANY, "company_ids")
    fac = apply_entity_plan(fac, plans["facility"], "facility")
    com = apply_entity_plan(inputs.companies, plans["company"], "company")
    con = apply_link_changes(inputs.contacts, changes, E.CONTACT_FACILITY, "facility_ids")
    con = apply_link_changes(con, changes, E.CONTACT_COMPANY, "company_ids")
    con = apply_entity_plan(con, plans["contact"], "contact")
    return Inputs(
        inputs.orgs, inputs.people,
        write_target(fac, f"{root}/crm_facilities", "crm_facilities"),
        write_target(com, f"{root}/crm_companies", "crm_companies"),
        write_target(con, f"{root}/crm_contacts", "crm_contacts"),
    )


def remaining_work(plans: dict[str, DataFrame], changes: DataFrame) -> dict[str, int]:
    """Loadable inserts and updates, and link changes by tier (four scalars)."""
    rows = _union_all([p.where(F.col("reject_reason").isNull()).select("action") for p in plans.values()])
    work = rows.agg(
        F.count_if(F.col("action") == "insert").alias("inserts"),
        F.count_if(F.col("action") == "update").alias("updates"),
    ).first()
    links = changes.agg(
        F.count_if(F.col("tier") == "standard").alias("standard"),
        F.count_if(F.col("tier") == "protected").alias("protected"),
    ).first()
    return {
        "inserts": int(work["inserts"]), "updates": int(work["updates"]),
        "standard_link_changes": int(links["standard"]), "protected_link_changes": int(links["protected"]),
    }


def _planned_updates(plans: dict[str, DataFrame]) -> DataFrame:
    """Each loadable update as (entity, record_id, digest of the values it writes)."""
    return _union_all([
        P.loadable(plan, "update").select(
            F.lit(entity).alias("entity"), "record_id",
            F.sha2(F.to_json(F.struct(*[F.col(f).alias(f"v{i}") for i, f in enumerate(COMPARED[entity])])), 256)
            .alias("values"))
        for entity, plan in plans.items()
    ])


def sync_convergence(inputs: Inputs, root: str) -> DataFrame:
    """Apply the standard work and re-plan until none is left.

    Protected link changes wait for review, so they are counted but never
    applied. Each round publishes its plans once, counts them, and writes the
    next target under ``root``; re-reading it cuts the lineage between rounds.
    What the source wants (clean records and desired links) is worked out once
    for all rounds, and an entity without loadable work keeps its plan.
    Records sharing a provider number are created one a round, so the number
    of rounds follows the data. The last round holds no insert, no standard
    link change and only updates that an earlier round already applied: people
    sharing an email can overwrite one contact forever.
    Returns one row per round, from 1, with the work its plan still holds.
    """
    spark = inputs.orgs.sparkSession
    rows, plans = [], {}
    current, applied = inputs, None
    sources = {e: publish(df, f"{root}/source_{e}") for e, df in P.source_records(inputs).items()}
    desired = publish(_desired_links(inputs), f"{root}/desired_links")
    for rnd in count(1):
        for e, fn in P.ENTITY_PLANS.items():
            if e not in plans or not P.is_settled(plans[e]):
                source = _unsettled(sources[e], plans[e]) if e in plans and e != "contact" else sources[e]
                plans[e] = publish(fn(current, source=source), f"{root}/round_{rnd}/plan_{e}")
        changes = _link_changes(current, desired, f"{root}/round_{rnd}")
        work = remaining_work(plans, changes)
        rows.append((rnd, work["inserts"], work["updates"],
                     work["standard_link_changes"], work["protected_link_changes"]))
        updates = _planned_updates(plans)
        if work["inserts"] == work["standard_link_changes"] == 0 and (
                work["updates"] == 0
                or applied is not None and updates.join(applied, updates.columns, "left_anti").isEmpty()):
            break
        applied = updates if applied is None else applied.unionByName(updates)
        current = _next_targets(current, plans, changes, f"{root}/round_{rnd + 1}")
    return spark.createDataFrame(rows, "round int, inserts bigint, updates bigint, "
                                       "standard_link_changes bigint, protected_link_changes bigint")
