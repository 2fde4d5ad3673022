"""Jobs that keep source and target fit for the sync, over a folder of input tables.

Like those of :mod:`synclane.plans.jobs`: each takes a ``SparkSession`` and a
folder, writes its batches under the session's shared storage and returns its
rows. The ``write_*`` functions do the same for tables that the caller brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.operators import edges as E
from synclane.operators import scope
from synclane.operators.diff import FACILITY_COMPARE
from synclane.plans import audit, checks, relink
from synclane.plans import entity as P
from synclane.plans.contacts import new_contacts
from synclane.plans.edge import CHANGE_COLUMNS, EdgePlan
from synclane.plans.run import publish
from synclane.sources.exports import MISSING_VALUES, load_csv_inputs
from synclane.sources.sinks import output_dir, stage, write_csv, write_table
from synclane.sources.tables import ORD, Inputs, load_inputs, read_table, table_path


def entity_plans(inputs: Inputs) -> dict[str, DataFrame]:
    return {entity: plan(inputs) for entity, plan in P.ENTITY_PLANS.items()}


def reconcile_exports(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Run the reconciliation from CSV exports under ``exports`` and list every planned change.

    All files and headers are checked before anything is written. The entity
    batches and link changes are written as CSV under ``out``. Rows: object
    ('company', 'facility', 'contact' or a link type), action, external_id,
    record_id, association_id and tier, null where they don't apply.
    """
    inputs = load_csv_inputs(spark, exports, missing=MISSING_VALUES)
    none = F.lit(None).cast("bigint")
    rows = []
    for entity, plan in entity_plans(inputs).items():
        plan = publish(plan, f"{out}/_plans/{entity}")
        write_csv(P.new_batch(plan, entity), f"{out}/{entity}_new")
        write_csv(P.update_batch(plan, entity), f"{out}/{entity}_update")
        loaded = plan.where(F.col("action").isin("insert", "update") & F.col("reject_reason").isNull())
        rows.append(loaded.select(F.lit(entity).alias("object"), "action", "external_id", "record_id", none.alias("association_id"),
                                  F.lit(None).cast("string").alias("tier")))
    changes = publish(EdgePlan(inputs).changes.select(*CHANGE_COLUMNS), f"{out}/_plans/links")
    write_csv(changes, f"{out}/link_changes", partition_by=["tier", "action", "edge_type"])
    rows.append(changes.select(F.col("edge_type").alias("object"), "action", none.alias("external_id"), "record_id", "association_id", "tier"))
    return audit.union_all(rows)


def _relinked(pairs: DataFrame, out: str) -> DataFrame:
    """Store relinking proposals and write the accepted ones as a batch that sets external ids."""
    pairs = publish(pairs, f"{out}/proposals")
    write_csv(pairs.where("accepted").select("record_id", "external_id"), f"{out}/set_external_id")
    return pairs


def relink_unkeyed_facilities(spark: SparkSession, root: str) -> DataFrame:
    return _relinked(relink.relink_facilities(load_inputs(spark, root)), output_dir(spark, "relink_unkeyed_facilities"))


def relink_unkeyed_companies(spark: SparkSession, root: str) -> DataFrame:
    return _relinked(relink.relink_companies(load_inputs(spark, root)), output_dir(spark, "relink_unkeyed_companies"))


def link_email_matched_contacts(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, "link_email_matched_contacts")
    people = publish(relink.link_contacts(load_inputs(spark, root)), f"{out}/people")
    write_csv(people.where("status = 'link'").select("record_id", "external_id"), f"{out}/set_external_id")
    return people


def merge_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Plan the merge of target records that share a source id.

    Link changes are written for standard merges only; protected ones go to a
    review table and keep their links until a person has decided.
    """
    inputs, out = load_inputs(spark, root), output_dir(spark, "merge_duplicate_records")
    merges, links = stage(relink.duplicate_records(inputs)), stage(E.explode_id_lists(inputs).select(*E.EDGE_KEY).distinct())
    moved = relink.moved_links(merges, links)
    plan = publish(merges.join(moved, ["entity", "record_id"], "left").select(
        *merges.columns, F.coalesce("moved_links", F.lit(0)).alias("moved_links")), f"{out}/merges")
    write_csv(relink.merge_link_changes(merges.where("not protected"), links), f"{out}/link_changes")
    write_table(plan.where("protected"), f"{out}/review")
    return plan.select("entity", "record_id", "keep_record_id", "external_key", "protected", "moved_links")


def import_new_contacts(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, "import_new_contacts")
    details = read_table(spark, table_path(root, "person_details"), "person_details")
    contacts = publish(new_contacts(load_inputs(spark, root), details), f"{out}/contacts")
    write_csv(contacts.where("valid").drop("valid", "errors"), f"{out}/contact_new")
    write_table(contacts.where("not valid"), f"{out}/quarantine")
    return contacts


def update_audit_log(spark: SparkSession, root: str) -> DataFrame:
    inputs, out = load_inputs(spark, root), output_dir(spark, "update_audit_log")
    # The undo batches and the log need the same updates, so these meet their old values once.
    updates = {entity: stage(audit.updates_with_old_values(plan, audit.target_of(inputs, entity), entity).drop(ORD))
               for entity, plan in entity_plans(inputs).items()}
    for entity, rows in updates.items():
        write_csv(audit.old_values(rows, entity), f"{out}/undo_{entity}")
    return publish(audit.old_and_new(updates), f"{out}/log")


def write_merged_edits(log: DataFrame, last_delivery: DataFrame, out: str) -> DataFrame:
    """Decide on every overwritten value; see :func:`synclane.plans.audit.merge_edits`.

    Values to write go into one batch an entity, a row for each record and
    field, so that nothing else of a record changes; the others go to review.
    """
    decided = publish(audit.merge_edits(log, last_delivery), f"{out}/decisions")
    for entity in audit.COMPARE:
        chosen = decided.where((F.col("entity") == entity) & (F.col("decision") == "write"))
        write_csv(chosen.select("record_id", "field", "new_value"), f"{out}/{entity}_values")
    write_table(decided.where("decision = 'review'"), f"{out}/review")
    return decided


def write_missed_changes(plans: dict[str, DataFrame], changes: DataFrame, exported: Inputs, out: str) -> DataFrame:
    """List what an import missed, and write it as batches to import again."""
    missed = publish(audit.missed_changes(plans, changes, exported), f"{out}/missed")
    for entity, plan in plans.items():
        again = missed.where(F.col("object") == entity)
        new, old = again.where("action = 'insert'").select("external_id"), again.where("action = 'update'").select("record_id")
        write_csv(P.new_batch(plan, entity).join(new, "external_id", "left_semi"), f"{out}/{entity}_new")
        write_csv(P.update_batch(plan, entity).join(old, "record_id", "left_semi"), f"{out}/{entity}_update")
    links = missed.where(F.col("object").isin(*E.EDGE_TYPES))
    write_csv(links.select(F.col("object").alias("edge_type"), "record_id", "association_id", "action"), f"{out}/link_changes")
    return missed


def contact_link_review(spark: SparkSession, root: str) -> DataFrame:
    inputs, out = load_inputs(spark, root), output_dir(spark, "contact_link_review")
    status = read_table(spark, table_path(root, "crm_contact_status"), "crm_contact_status")
    review = publish(checks.contact_link_review(EdgePlan(inputs).changes, inputs, status), f"{out}/changes")
    write_table(review.where("tier = 'protected'"), f"{out}/review")
    return review


def retired_facility_review(spark: SparkSession, root: str) -> DataFrame:
    return checks.retired_facilities(load_inputs(spark, root))


# Also take facilities that are still being opened and those of Puerto Rico, and leave websites and beds alone.
WIDER_RULES = scope.ScopeRules(statuses=("Active", "Pending"), states=(*scope.ALLOWED_STATES, "PR"))
FEWER_FIELDS = [(f, kind) for f, kind in FACILITY_COMPARE if f not in ("website", "beds")]


def preview_rule_change(spark: SparkSession, root: str, rules: scope.ScopeRules = WIDER_RULES,
                        compare: P.Compared = FEWER_FIELDS) -> DataFrame:
    """Source rows that the facility sync would treat differently under the proposed rules."""
    return checks.rule_change(load_inputs(spark, root), rules, compare)


def write_feed_check(inputs: Inputs, out: str, most_missing: float = 0.1) -> DataFrame:
    """Check a source delivery, and set the link removals of incomplete groups apart."""
    groups, removals = checks.feed_completeness(inputs, most_missing)
    write_table(removals, f"{out}/held_removals")
    return groups


def refresh_company_counts(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, "refresh_company_counts")
    stale = publish(checks.stale_company_counts(load_inputs(spark, root)), f"{out}/counts")
    write_csv(stale.select("record_id", "customers_a", "customers_b", "prospects_a", "prospects_b"), f"{out}/company_update")
    return stale
