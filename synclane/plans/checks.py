"""Reports that a person reads before or after a sync, and before its rules change."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.operators import edges as E
from synclane.operators import scope
from synclane.operators.dedupe import hot_key_join
from synclane.operators.diff import FACILITY_COMPARE
from synclane.plans import entity as P
from synclane.plans.edge import CHANGE_COLUMNS, EdgePlan
from synclane.sources.sinks import stage
from synclane.sources.tables import ORD, Inputs

OUT_OF_SCOPE = "out_of_scope"


def rule_change(inputs: Inputs, rules: scope.ScopeRules, compare: P.Compared = FACILITY_COMPARE,
                current_rules: scope.ScopeRules = scope.DEFAULT_RULES, current_compare: P.Compared = FACILITY_COMPARE) -> DataFrame:
    """Source rows that the facility sync would treat differently under other rules.

    Both whole plans are made, so a row that a rule newly accepts can displace
    another with the same provider number.
    """
    def outcome(kind: str, rules: scope.ScopeRules, compare: P.Compared) -> DataFrame:
        return P.facility_plan(inputs, compare, rules).select(
            F.col(ORD).alias("_row"), F.col("external_id").alias(f"_{kind}_id"), F.col("action").alias(f"{kind}_action"),
            F.col("reject_reason").alias(f"{kind}_reject"))

    both = outcome("current", current_rules, current_compare).join(outcome("proposed", rules, compare), "_row", "full_outer")
    told = both.select(
        F.coalesce("_current_id", "_proposed_id").alias("external_id"),
        F.coalesce("current_action", F.lit(OUT_OF_SCOPE)).alias("current_action"), "current_reject",
        F.coalesce("proposed_action", F.lit(OUT_OF_SCOPE)).alias("proposed_action"), "proposed_reject")
    same = (F.col("current_action") == F.col("proposed_action")) & F.col("current_reject").eqNullSafe(F.col("proposed_reject"))
    return told.where(~same)


def retired_facilities(inputs: Inputs, rules: scope.ScopeRules = scope.DEFAULT_RULES) -> DataFrame:
    """Target facilities whose organisation is in the source but no longer in scope.

    ``reason`` names the first rule that the organisation's first row fails, and
    ``linked_contacts`` counts the target contacts that name the record.
    """
    failed = scope.failed_rule(rules)
    orgs = inputs.orgs.groupBy(F.col("external_id").alias("_id")).agg(
        F.min_by(F.struct(failed.alias("reason"), "status"), ORD).alias("_first"), F.count_if(failed.isNull()).alias("_in_scope"))
    flags = E.record_flags(inputs).where(F.col("entity") == "facility").select("record_id", "protected")
    linked = (
        E.explode_id_lists(inputs).where(F.col("edge_type") == E.CONTACT_FACILITY).select("record_id", "association_id").distinct()
        .groupBy(F.col("association_id").alias("record_id")).agg(F.count(F.lit(1)).alias("_contacts"))
    )
    held = inputs.facilities.select("record_id", S.to_key(F.col("external_id")).alias("external_id"), "name")
    return (
        held.join(orgs.where("_in_scope = 0"), F.col("external_id") == F.col("_id"))
        .join(flags, "record_id").join(linked, "record_id", "left")
        .select("record_id", "external_id", "name", F.col("_first.reason").alias("reason"), F.col("_first.status").alias("source_status"),
                "protected", F.coalesce("_contacts", F.lit(0)).alias("linked_contacts"))
    )


def contact_link_review(changes: DataFrame, inputs: Inputs, status: DataFrame) -> DataFrame:
    """Planned link changes of contacts, with names, and those of key contacts protected.

    ``status`` holds the sales statuses of contacts; a contact is key as customer or prospect.
    """
    mine = stage(changes.where(F.col("edge_type") != E.FACILITY_COMPANY).select(*CHANGE_COLUMNS))
    kinds = mine.groupBy("record_id", "edge_type").agg(
        F.count_if(F.col("action") == "add").alias("_adds"), F.count_if(F.col("action") == "remove").alias("_removes"))
    kind = F.when((F.col("_adds") > 0) & (F.col("_removes") > 0), F.lit("CHANGE")).when(
        F.col("_removes") > 0, F.lit("REMOVAL")).otherwise(F.lit("NEW"))
    people = inputs.contacts.select("record_id", S.person_name(F.col("first_name"), F.col("last_name")).alias("contact_name"), "title")
    places = inputs.facilities.select(F.lit(E.CONTACT_FACILITY).alias("edge_type"), F.col("record_id").alias("association_id"), F.col("name").alias("association_name"))
    places = places.unionByName(inputs.companies.select(
        F.lit(E.CONTACT_COMPANY).alias("edge_type"), F.col("record_id").alias("association_id"), F.col("name").alias("association_name")))
    key = F.coalesce(F.col("status_a").isin("Customer", "Prospect"), F.lit(False)) | F.coalesce(F.col("status_b").isin("Customer", "Prospect"), F.lit(False))
    known = status.select("record_id", key.alias("_key"))
    key_contact = F.coalesce("_key", F.lit(False))
    return (
        mine.join(kinds.select("record_id", "edge_type", kind.alias("transition_type")), ["record_id", "edge_type"])
        .join(people, "record_id", "left").join(places, ["edge_type", "association_id"], "left").join(known, "record_id", "left")
        .select(*E.EDGE_KEY, "action", "contact_name", "title", "association_name", "transition_type", key_contact.alias("key_contact"),
                F.when(key_contact, F.lit("protected")).otherwise(F.col("tier")).alias("tier"))
    )


def _ends(changes: DataFrame) -> DataFrame:
    """Each link change once for either end, as (entity, end_id)."""
    ends = F.explode(F.array(*[
        F.struct(E._end_entity(F.col("edge_type"), end).alias("entity"), F.col(column).alias("end_id"))
        for end, column in enumerate(("record_id", "association_id"))]))
    return changes.select("*", ends.alias("_end")).select(*changes.columns, "_end.*")


def feed_completeness(inputs: Inputs, most_missing: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Whether a source delivery lacks whole groups of organisations.

    Returns (groups, removals). ``groups`` has one row for each entity and state
    of the target: its keyed records, how many of them the delivery no longer
    names, the link removals that would follow, and whether the group is
    complete, lacking no more than ``most_missing``. ``removals`` are the
    planned link removals that incomplete groups cause.
    """
    delivered = inputs.orgs.select(F.col("external_id").alias("_key")).distinct()
    targets = None
    for entity, table in (("facility", inputs.facilities), ("company", inputs.companies)):
        keyed = table.select(F.lit(entity).alias("entity"), "record_id", F.upper(S.strip(F.coalesce("state", F.lit("")))).alias("state"),
                             S.to_key(F.col("external_id")).alias("key")).where("key is not null")
        targets = keyed if targets is None else targets.unionByName(keyed)
    records = stage(targets.join(delivered, hot_key_join([F.col("key")], [F.col("_key")]), "left").select(
        "entity", "record_id", "state", F.col("_key").isNull().alias("gone")))
    planned = stage(EdgePlan(inputs).changes.where(F.col("action") == "remove").select(*CHANGE_COLUMNS))
    gone = records.where("gone").select("entity", F.col("record_id").alias("end_id"), "state")
    caused = stage(_ends(planned).join(gone, ["entity", "end_id"]))
    groups = records.groupBy("entity", "state").agg(F.count(F.lit(1)).alias("records"), F.count_if("gone").alias("missing"))
    removals = caused.groupBy("entity", "state").agg(F.count(F.lit(1)).alias("_removals"))
    share = F.col("missing") / F.col("records")
    report = stage(groups.join(removals, ["entity", "state"], "left").select(
        "entity", "state", "records", "missing", share.alias("missing_share"), F.coalesce("_removals", F.lit(0)).alias("removals"),
        (share <= most_missing).alias("complete")))
    held_back = caused.join(report.where(~F.col("complete")).select("entity", "state"), ["entity", "state"], "left_semi")
    return report, held_back.select(*CHANGE_COLUMNS).distinct()


COUNTS = ("customers_a", "prospects_a", "customers_b", "prospects_b")


def company_counts(inputs: Inputs) -> DataFrame:
    """(record_id and the four counts): customers and prospects among the facilities that name each company now."""
    linked = E.explode_id_lists(inputs).where(F.col("edge_type") == E.FACILITY_COMPANY).select("record_id", "association_id").distinct()
    status = inputs.facilities.select("record_id", "status_a", "status_b")
    counted = linked.join(status, "record_id").groupBy(F.col("association_id").alias("_company")).agg(*[
        F.count_if(F.col(f"status_{c[-1]}") == ("Customer" if c.startswith("customers") else "Prospect")).alias(f"_{c}") for c in COUNTS])
    return inputs.companies.select("record_id").join(counted, F.col("record_id") == F.col("_company"), "left").select(
        "record_id", *[F.coalesce(f"_{c}", F.lit(0)).alias(c) for c in COUNTS])


def stale_company_counts(inputs: Inputs) -> DataFrame:
    """Target companies whose stored counts differ from a recount, with the recounts.

    ``retiered_changes`` counts the planned link changes to the company that
    the recounts would send to the other tier.
    """
    recounted = stage(company_counts(inputs))
    stored = inputs.companies.select("record_id", *[F.coalesce(c, F.lit(0)).alias(f"_{c}") for c in COUNTS])
    differs, was, now = F.lit(False), F.lit(False), F.lit(False)
    for c in COUNTS:
        differs, was, now = differs | (F.col(c) != F.col(f"_{c}")), was | (F.col(f"_{c}") > 0), now | (F.col(c) > 0)
    stale = stage(recounted.join(stored, "record_id").where(differs).select(
        "record_id", *COUNTS, was.alias("was_protected"), now.alias("protected")))
    renewed = inputs.companies.drop(*COUNTS).join(recounted, "record_id")
    edges = EdgePlan(inputs)
    before = edges.changes.where(F.col("edge_type") != E.CONTACT_FACILITY).select(*CHANGE_COLUMNS)
    after = E.guard_and_route(edges.unguarded, replace(inputs, companies=renewed)).select(*E.EDGE_KEY, "action", F.col("tier").alias("_tier"))
    moved = before.join(after, [*E.EDGE_KEY, "action"]).where(F.col("tier") != F.col("_tier")).groupBy(
        F.col("association_id").alias("record_id")).agg(F.count(F.lit(1)).alias("_moved"))
    return stale.join(moved, "record_id", "left").select(
        "record_id", "customers_a", "customers_b", "prospects_a", "prospects_b", "was_protected", "protected",
        F.coalesce("_moved", F.lit(0)).alias("retiered_changes"))
