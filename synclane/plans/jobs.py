"""Jobs over a folder of input tables, one per report or batch.

Every job takes a ``SparkSession`` and the folder holding
``<table>.parquet`` for the five inputs, and returns a ``DataFrame``. Jobs
that publish batches or tables write them under the session's shared storage
(see :func:`synclane.sources.sinks.output_dir`) before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.operators import edges as E
from synclane.operators import reports as R
from synclane.operators import review as V
from synclane.operators import scope
from synclane.operators.dedupe import cascade_first, hot_key_join, keep_first
from synclane.operators.diff import COMPANY_COMPARE, CONTACT_COMPARE, FACILITY_COMPARE, changed_fields
from synclane.operators.match import attach_record_ids, match_contacts, target_lookup
from synclane.operators.names import match_by_name as name_match
from synclane.plans import entity as P
from synclane.plans import run
from synclane.plans.contacts import contact_errors
from synclane.plans.edge import CHANGE_COLUMNS, EdgePlan
from synclane.plans.sequence import with_sequence
from synclane.sources import loaders as L
from synclane.sources.sinks import output_dir, write_csv, write_table
from synclane.sources.tables import ORD, Inputs, load_inputs, table_path


def _inputs(spark: SparkSession, root: str) -> Inputs:
    return load_inputs(spark, root)


def _orgs(spark: SparkSession, root: str) -> DataFrame:
    return load_inputs(spark, root, with_targets=False).orgs


def _people(spark: SparkSession, root: str) -> DataFrame:
    return load_inputs(spark, root, with_targets=False).people


def _publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table and return the written table.

    Later steps read the written rows instead of recomputing the plan, which
    also cuts the lineage.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# Column standardisation -----------------------------------------------------

def standardize_phones(spark: SparkSession, root: str) -> DataFrame:
    return _orgs(spark, root).select("external_id", "phone", S.standardize_phone(F.col("phone")).alias("phone_clean"))


def standardize_zips(spark: SparkSession, root: str) -> DataFrame:
    return _orgs(spark, root).select("external_id", "zip", S.standardize_zip(F.col("zip")).alias("zip_clean"))


def standardize_npis(spark: SparkSession, root: str) -> DataFrame:
    return _orgs(spark, root).select("external_id", "npi", S.standardize_npi(F.col("npi")).alias("npi_clean"))


def compose_addresses(spark: SparkSession, root: str) -> DataFrame:
    address = S.compose_address(F.col("street"), F.col("city"), F.col("state"), S.standardize_zip(F.col("zip")))
    return _orgs(spark, root).select("external_id", address.alias("address"))


def normalize_email_keys(spark: SparkSession, root: str) -> DataFrame:
    return _people(spark, root).select("person_id", "email", S.email_key(F.col("email")).alias("email_key"))


def coerce_keys(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    parts = [
        t.select(F.lit(name).alias("entity"), "record_id", S.to_key(F.col("external_id")).alias("external_key"))
        for name, t in (("facility", inputs.facilities), ("company", inputs.companies), ("contact", inputs.contacts))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def recode_subtypes(spark: SparkSession, root: str) -> DataFrame:
    return _orgs(spark, root).select("external_id", "subtype", scope.recode_subtype(F.col("subtype")).alias("facility_type"))


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    none = F.lit("None")
    no_count = F.lit(None).cast("bigint")
    fac = inputs.facilities.select(
        F.lit("facility").alias("entity"), "record_id",
        F.coalesce("status_a", none).alias("status_a"), F.coalesce("status_b", none).alias("status_b"),
        *[no_count.alias(c) for c in ("customers_a", "customers_b", "prospects_a", "prospects_b")],
    )
    com = inputs.companies.select(
        F.lit("company").alias("entity"), "record_id",
        F.lit(None).cast("string").alias("status_a"), F.lit(None).cast("string").alias("status_b"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers_a", "customers_b", "prospects_a", "prospects_b")],
    )
    return fac.unionByName(com)


def merge_street_lines(spark: SparkSession, root: str) -> DataFrame:
    return _orgs(spark, root).select(
        "external_id", S.merge_street_lines(F.col("street"), F.col("street2")).alias("street_line"))


def compose_person_names(spark: SparkSession, root: str) -> DataFrame:
    return _people(spark, root).select(
        "person_id", S.person_name(F.col("first_name"), F.col("last_name")).alias("full_name"))


def canonicalize_for_compare(spark: SparkSession, root: str) -> DataFrame:
    kinds = [("name", "text"), ("street", "text"), ("city", "text"), ("state", "text"),
             ("zip", "code"), ("phone", "text"), ("npi", "number"), ("website", "text"),
             ("beds", "number"), ("ccn", "code")]
    return _inputs(spark, root).facilities.select(
        "record_id", *[S.canonical(F.col(c), k).alias(c) for c, k in kinds])


def normalize_company_names(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).companies.select(
        "record_id", "name", S.company_name_key(F.col("name")).alias("name_key"))


def format_review_labels(spark: SparkSession, root: str) -> DataFrame:
    return V.review_labels(_inputs(spark, root).facilities).select("record_id", "address_label", "external_label")


# Scope and projections ------------------------------------------------------

def active_subtype_filter(spark: SparkSession, root: str) -> DataFrame:
    return scope.active_subtype_filter(_orgs(spark, root)).select(
        "external_id", "name", "subtype", "status", "ccn", "state", "network_id")


def conditional_ccn_filter(spark: SparkSession, root: str) -> DataFrame:
    return scope.edge_facilities(_orgs(spark, root)).select("external_id", "subtype", "ccn", "state", "network_id")


def state_allowlist_filter(spark: SparkSession, root: str) -> DataFrame:
    return scope.state_allowlist_filter(_orgs(spark, root)).select("external_id", "state")


def firm_type_filter(spark: SparkSession, root: str) -> DataFrame:
    return scope.firm_type_filter(_people(spark, root)).drop(ORD)


def in_scope_facilities(spark: SparkSession, root: str) -> DataFrame:
    return scope.in_scope_facilities(_orgs(spark, root)).orderBy("priority", ORD).drop(ORD)


def parent_company_discovery(spark: SparkSession, root: str) -> DataFrame:
    return scope.parent_company_discovery(_orgs(spark, root)).select("external_id", "name", "subtype", "status", "state")


def company_projection(spark: SparkSession, root: str) -> DataFrame:
    return scope.company_projection(_orgs(spark, root)).drop(ORD)


def distinct_parent_ids(spark: SparkSession, root: str) -> DataFrame:
    return scope.distinct_parent_ids(_orgs(spark, root))


def priority_union(spark: SparkSession, root: str) -> DataFrame:
    union = scope.priority_union(_orgs(spark, root)).select("external_id", "subtype", "branch", ORD)
    return with_sequence(union, ["branch", ORD], "seq").drop(ORD)


def roles_in_allowed_states(spark: SparkSession, root: str) -> DataFrame:
    inputs = load_inputs(spark, root, with_targets=False)
    return scope.roles_in_allowed_states(inputs.people, inputs.orgs).select(
        "person_id", "title", "firm_type", "employer_id", "employer_name")


def contact_survivorship(spark: SparkSession, root: str) -> DataFrame:
    return scope.contact_survivorship(_people(spark, root)).drop(ORD)


# Matching and change detection ----------------------------------------------

def match_by_external_id(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    fac = attach_record_ids(scope.in_scope_facilities(inputs.orgs), inputs.facilities)
    com = attach_record_ids(scope.company_projection(inputs.orgs), inputs.companies)
    return (
        fac.select(F.lit("facility").alias("entity"), "external_id", "record_id")
        .unionByName(com.select(F.lit("company").alias("entity"), "external_id", "record_id"))
    )


def match_contacts_waterfall(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    persons = scope.contact_survivorship(inputs.people)
    return match_contacts(persons, inputs.contacts).select("external_id", "record_id", "matched_by")


def _detected(plan: DataFrame) -> DataFrame:
    return plan.where(F.col("record_id").isNotNull() & (F.size("changed_fields") > 0)).select(
        "external_id", "record_id", "changed_fields")


def detect_facility_changes(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    fields = [f for f, _ in FACILITY_COMPARE]
    matched = attach_record_ids(scope.in_scope_facilities(inputs.orgs), inputs.facilities, fields)
    return _detected(matched.withColumn("changed_fields", changed_fields(FACILITY_COMPARE)))


def detect_company_changes(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    fields = [f for f, _ in COMPANY_COMPARE]
    matched = attach_record_ids(scope.company_projection(inputs.orgs), inputs.companies, fields)
    return _detected(matched.withColumn("changed_fields", changed_fields(COMPANY_COMPARE)))


def detect_contact_changes(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    fields = [f for f, _ in CONTACT_COMPARE]
    matched = match_contacts(scope.contact_survivorship(inputs.people), inputs.contacts, fields)
    return _detected(matched.withColumn("changed_fields", changed_fields(CONTACT_COMPARE)))


def email_match_conflicts(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    matched = match_contacts(scope.contact_survivorship(inputs.people), inputs.contacts)
    return (
        matched.where(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("claimants"),
            F.count_if(F.col("matched_by") == "email").alias("by_email"),
            F.sort_array(F.collect_list("external_id")).alias("person_ids"),
        )
        .where(F.col("claimants") >= 2)
    )


def new_existing_split(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    matched = attach_record_ids(scope.in_scope_facilities(inputs.orgs), inputs.facilities)
    split = F.when(F.col("record_id").isNull(), F.lit("new")).otherwise(F.lit("existing"))
    return matched.select("external_id", "record_id", split.alias("split"))


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    matched = attach_record_ids(scope.in_scope_facilities(inputs.orgs), inputs.facilities)
    new = matched.where(F.col("record_id").isNull() & (F.col("ccn") != "")).select(
        "ccn", "external_id", "facility_type", "name", "priority", ORD)
    return keep_first(new, ["ccn"], ["priority", ORD]).select("ccn", "external_id", "facility_type", "name")


def dedupe_keep_last(spark: SparkSession, root: str) -> DataFrame:
    return target_lookup(_inputs(spark, root).facilities, ["name", "status_a"])


def dedupe_update_cascade(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    fields = [f for f, _ in FACILITY_COMPARE]
    matched = attach_record_ids(scope.in_scope_facilities(inputs.orgs), inputs.facilities, fields)
    changed = matched.withColumn("changed_fields", changed_fields(FACILITY_COMPARE)).where(
        F.col("record_id").isNotNull() & (F.size("changed_fields") > 0) & (F.col("ccn") != ""))
    kept = cascade_first(changed, ["ccn"], ["record_id"], ["priority", ORD], "_kept", F.lit(True))
    return kept.where("_kept").select("external_id", "ccn", "record_id")


# Entity sync plans ----------------------------------------------------------

PLAN_OUTPUT = {
    "facility": ["external_id", "ccn", "record_id", "action", "reject_reason", "changed_fields"],
    "company": ["external_id", "record_id", "action", "reject_reason", "changed_fields"],
    "contact": ["external_id", "record_id", "matched_by", "action", "reject_reason", "changed_fields"],
}


def write_entity_batches(plan: DataFrame, entity: str, root: str, max_rows: int | None = None) -> None:
    """Write the entity's new and update batches under ``root``."""
    write_csv(P.new_batch(plan, entity), f"{root}/{entity}_new", max_rows)
    write_csv(P.update_batch(plan, entity), f"{root}/{entity}_update", max_rows)


def _entity_sync(spark: SparkSession, root: str, entity: str) -> DataFrame:
    out = output_dir(spark, f"{entity}_sync_plan")
    plan = _publish(P.ENTITY_PLANS[entity](_inputs(spark, root)), f"{out}/plan")
    write_entity_batches(plan, entity, f"{out}/batches")
    return plan.select(*PLAN_OUTPUT[entity])


def facility_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    return _entity_sync(spark, root, "facility")


def company_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    return _entity_sync(spark, root, "company")


def contact_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    return _entity_sync(spark, root, "contact")


def new_facility_defaults(spark: SparkSession, root: str) -> DataFrame:
    plan = P.facility_plan(_inputs(spark, root))
    return P.new_batch(plan, "facility").select("external_id", "ccn", "pipeline", "stage")


def required_key_rejects(spark: SparkSession, root: str) -> DataFrame:
    plan = P.facility_plan(_inputs(spark, root))
    return plan.where(F.col("reject_reason") == "missing_key").select("external_id", "action", "record_id")


def import_strategy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per facility type and action when ALFs are always created."""
    plan = P.facility_plan(_inputs(spark, root))
    rows = plan.where(F.col("reject_reason").isNull() & F.col("action").isin("insert", "update"))
    policy = F.when(F.col("facility_type") == "ALF", F.lit("insert")).otherwise(F.col("action"))
    counted = rows.select("facility_type", policy.alias("action")).agg(
        F.count_if((F.col("facility_type") == "SNF") & (F.col("action") == "insert")).alias("snf_insert"),
        F.count_if((F.col("facility_type") == "SNF") & (F.col("action") == "update")).alias("snf_update"),
        F.count_if((F.col("facility_type") == "ALF") & (F.col("action") == "insert")).alias("alf_insert"),
        F.count_if(F.col("action") == "insert").alias("all_insert"),
        F.count_if(F.col("action") == "update").alias("all_update"),
        F.count(F.lit(1)).alias("all_all"),
    )
    return counted.select(F.expr(
        "stack(6, 'SNF', 'insert', snf_insert, 'SNF', 'update', snf_update, 'ALF', 'insert', alf_insert, "
        "'ALL', 'insert', all_insert, 'ALL', 'update', all_update, 'ALL', 'ALL', all_all) "
        "as (facility_type, action, records)"
    ))


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    parts = [
        P.ENTITY_PLANS[e](inputs).select(F.lit(e).alias("entity"), "action",
                                         F.coalesce("reject_reason", F.lit("none")).alias("reject_reason"))
        for e in ("facility", "company", "contact")
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("entity", "action", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def match_statistics(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    by = F.coalesce(F.col("matched_by"), F.lit("none"))
    matched_by_id = F.when(F.col("record_id").isNotNull(), F.lit("id")).otherwise(F.lit("none"))
    fac = attach_record_ids(scope.in_scope_facilities(inputs.orgs), inputs.facilities).select(
        F.lit("facility").alias("entity"), matched_by_id.alias("matched_by"))
    com = attach_record_ids(scope.company_projection(inputs.orgs), inputs.companies).select(
        F.lit("company").alias("entity"), matched_by_id.alias("matched_by"))
    con = match_contacts(scope.contact_survivorship(inputs.people), inputs.contacts).select(
        F.lit("contact").alias("entity"), by.alias("matched_by"))
    counts = fac.unionByName(com).unionByName(con).groupBy("entity", "matched_by").agg(
        F.count(F.lit(1)).alias("rows"))
    grid = R.dimension(spark, ["entity", "matched_by"], [
        ("facility", "id"), ("facility", "none"), ("company", "id"), ("company", "none"),
        ("contact", "id"), ("contact", "email"), ("contact", "none")])
    return R.fill_groups(grid, counts, ["entity", "matched_by"], ["rows"])


# Links -----------------------------------------------------------------------

def _edge_plan(spark: SparkSession, root: str) -> EdgePlan:
    return EdgePlan(_inputs(spark, root))


def facility_company_edges(spark: SparkSession, root: str) -> DataFrame:
    return E.facility_company_edges(_orgs(spark, root)).drop("_o1", "_o2")


def contact_facility_edges(spark: SparkSession, root: str) -> DataFrame:
    inputs = load_inputs(spark, root, with_targets=False)
    return E.contact_facility_edges(inputs.people, inputs.orgs).drop("_o1")


def contact_company_edges(spark: SparkSession, root: str) -> DataFrame:
    inputs = load_inputs(spark, root, with_targets=False)
    return E.contact_company_edges(inputs.people, inputs.orgs).drop("_o1", "_o2", "_o3")


def explode_id_lists(spark: SparkSession, root: str) -> DataFrame:
    return E.explode_id_lists(_inputs(spark, root)).select("edge_type", "record_id", "position", "association_id")


def resolve_edge_ids(spark: SparkSession, root: str) -> DataFrame:
    return _edge_plan(spark, root).resolved.select(
        "edge_type", "src_external_id", "dst_external_id", "src_record_id", "dst_record_id", "resolved")


def resolved_edge_filter(spark: SparkSession, root: str) -> DataFrame:
    return _edge_plan(spark, root).resolved_distinct.select(*E.EDGE_KEY)


def edges_to_add(spark: SparkSession, root: str) -> DataFrame:
    return _edge_plan(spark, root).adds.select(*E.EDGE_KEY)


def edges_to_remove(spark: SparkSession, root: str) -> DataFrame:
    return _edge_plan(spark, root).removes.select(*E.EDGE_KEY)


def managed_endpoint_filter(spark: SparkSession, root: str) -> DataFrame:
    return _edge_plan(spark, root).changes.select(*E.EDGE_KEY, "action")


def route_protected_changes(spark: SparkSession, root: str) -> DataFrame:
    return _edge_plan(spark, root).changes.select(*CHANGE_COLUMNS)


def pending_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edge_plan(spark, root).pending


def write_edge_outputs(edges: EdgePlan, root: str) -> DataFrame:
    """Write changes (by tier, action, type) and pending links; return changes."""
    spark = edges.inputs.orgs.sparkSession
    changes = _publish(edges.changes, f"{root}/_edge_plan")
    write_csv(changes.select(*CHANGE_COLUMNS), f"{root}/edge_changes", partition_by=["tier", "action", "edge_type"])
    write_csv(edges.pending, f"{root}/pending_edges")
    return spark.read.parquet(f"{root}/_edge_plan")


def edge_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, "edge_sync_plan")
    return write_edge_outputs(_edge_plan(spark, root), out).select(*CHANGE_COLUMNS)


def enrich_edge_status(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    fc = E.facility_company_edges(inputs.orgs)
    fac = target_lookup(inputs.facilities, ["status_a", "status_b"]).select(
        F.col("external_key").alias("_fk"), F.col("status_a").alias("_sa"), F.col("status_b").alias("_sb"))
    counts = ["customers_a", "customers_b", "prospects_a", "prospects_b"]
    com = target_lookup(inputs.companies, counts).select(
        F.col("external_key").alias("_ck"), *[F.col(c).alias("_" + c) for c in counts])
    joined = (
        fc.join(fac, hot_key_join([F.col("facility_external_id")], [F.col("_fk")]), "left")
        .join(com, hot_key_join([F.col("company_external_id")], [F.col("_ck")]), "left")
    )
    return joined.select(
        "facility_external_id", "company_external_id",
        F.coalesce("_sa", F.lit("None")).alias("status_a"), F.coalesce("_sb", F.lit("None")).alias("status_b"),
        *[F.coalesce("_" + c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def protected_record_flags(spark: SparkSession, root: str) -> DataFrame:
    return E.record_flags(_inputs(spark, root)).where(F.col("entity") != "contact").select(
        "entity", "record_id", "protected")


def edge_resolution_statistics(spark: SparkSession, root: str) -> DataFrame:
    edges = _edge_plan(spark, root)
    per_type = edges.resolved.groupBy("edge_type").agg(
        F.count(F.lit(1)).alias("desired"), F.count_if("resolved").alias("resolved"))
    distinct = edges.resolved_distinct.groupBy("edge_type").agg(F.count(F.lit(1)).alias("distinct_resolved"))
    grid = R.dimension(spark, ["edge_type"], [(t,) for t in E.EDGE_TYPES])
    return R.fill_groups(grid, per_type.join(distinct, "edge_type", "full_outer"), ["edge_type"],
                         ["desired", "resolved", "distinct_resolved"])


def edge_change_statistics(spark: SparkSession, root: str) -> DataFrame:
    edges = _edge_plan(spark, root)
    before = edges.unguarded.groupBy("edge_type", "action").agg(F.count(F.lit(1)).alias("before_guard"))
    after = edges.changes.groupBy("edge_type", "action").agg(
        F.count(F.lit(1)).alias("after_guard"),
        F.count_if(F.col("tier") == "protected").alias("protected"),
        F.count_if(F.col("tier") == "standard").alias("standard"),
    )
    grid = R.dimension(spark, ["edge_type", "action"], [(t, a) for t in E.EDGE_TYPES for a in ("add", "remove")])
    return R.fill_groups(grid, before.join(after, ["edge_type", "action"], "full_outer"), ["edge_type", "action"],
                         ["before_guard", "after_guard", "protected", "standard"])


def classify_transitions(spark: SparkSession, root: str) -> DataFrame:
    return V.classify_transitions(_edge_plan(spark, root).changes)


def transition_review(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    review = V.transition_review(V.classify_transitions(EdgePlan(inputs).changes), inputs.facilities, inputs.companies)
    out = output_dir(spark, "transition_review")
    return _publish(review, f"{out}/review")


def transition_counts(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    review = V.classify_transitions(EdgePlan(inputs).changes)
    return review.groupBy("transition_type").agg(F.count(F.lit(1)).alias("facilities"))


def touched_records(spark: SparkSession, root: str) -> DataFrame:
    changes = _edge_plan(spark, root).changes
    return changes.where((F.col("edge_type") == E.FACILITY_COMPANY) & (F.col("tier") == "protected")).select(
        "record_id").distinct()


def company_facility_counts(spark: SparkSession, root: str) -> DataFrame:
    inputs = load_inputs(spark, root, with_targets=False)
    fc = E.facility_company_edges(inputs.orgs).groupBy("company_external_id").agg(
        F.count_distinct("facility_external_id").alias("facilities"),
        F.count(F.lit(1)).alias("facility_links"),
    )
    cc = E.contact_company_edges(inputs.people, inputs.orgs).groupBy("company_external_id").agg(
        F.count(F.lit(1)).alias("contact_links"))
    return fc.join(cc, "company_external_id", "left").select(
        "company_external_id", "facilities", "facility_links",
        F.coalesce("contact_links", F.lit(0)).alias("contact_links"))


def approx_people_per_employer(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people and role rows per employer.

    Distinct (employer, person) pairs are formed first, keyed by both columns,
    so a hot employer spreads over many tasks; the per-employer counts are then
    plain partial aggregates. At this grain the pair list is smaller than a
    per-partition sketch per employer, and the count is exact.
    """
    roles = scope.firm_type_filter(_people(spark, root)).where(F.col("employer_id").isNotNull())
    pairs = roles.groupBy("employer_id", "person_id").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("employer_id").agg(
        F.count("person_id").alias("approx_people"),
        F.sum("_rows").cast("bigint").alias("role_rows"),
    )


def orphan_target_records(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    org_keys = inputs.orgs.select(F.col("external_id").alias("external_key")).distinct()
    person_keys = inputs.people.select(F.col("person_id").alias("external_key")).distinct()
    parts = []
    for name, target, keys in (("facility", inputs.facilities, org_keys), ("company", inputs.companies, org_keys),
                               ("contact", inputs.contacts, person_keys)):
        keyed = target.select(F.lit(name).alias("entity"), "record_id",
                              S.to_key(F.col("external_id")).alias("external_key")).where(
            F.col("external_key").isNotNull())
        parts.append(keyed.join(keys, "external_key", "left_anti").select("entity", "record_id", "external_key"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stale_target_links(spark: SparkSession, root: str) -> DataFrame:
    """Current target links whose far end is no target record, for hand cleanup."""
    inputs = _inputs(spark, root)
    return E.stale_links(E.explode_id_lists(inputs), inputs)


def person_employer_history(spark: SparkSession, root: str) -> DataFrame:
    """People whose in-scope roles name several employers, with each employer."""
    return R.employer_history(scope.firm_type_filter(_people(spark, root)))


def duplicate_ccn_profile(spark: SparkSession, root: str) -> DataFrame:
    """In-scope facilities sharing a provider number, with the one kept.

    The new-facility batch keeps one facility per provider number (skilled
    nursing before assisted living, then row order); this lists every facility
    of a shared number and marks the one that rule keeps, so the choice can be
    checked before the facility batches are loaded.
    """
    facilities = scope.in_scope_facilities(_inputs(spark, root).orgs).where(F.col("ccn") != "")
    # ``source_file`` and ``source_row`` say where the row is stored, so repeated rows of
    # one facility stay apart.
    rows = R.shared_key_rows(facilities, "ccn", ["priority", ORD],
                             ["external_id", "name", "facility_type", "state", ORD])
    return rows.withColumns({"source_file": F.col(f"{ORD}.file"), "source_row": F.col(f"{ORD}.row")}).drop(ORD)


def containment_match_review(spark: SparkSession, root: str) -> DataFrame:
    """Companies matched to a target company only by one name containing the other.

    Such matches are the uncertain ones; both names and both comparison keys
    are listed for a person to confirm before the enriched records are
    imported.
    """
    inputs = _inputs(spark, root)
    source = keep_first(scope.company_projection(inputs.orgs).select("external_id", "name", ORD),
                        ["external_id"]).drop(ORD)
    target = inputs.companies.select("record_id", F.col("name").alias("target_name"))
    matches = name_match(source, target.withColumnRenamed("target_name", "name"))
    return (
        matches.where(F.col("match_kind") == "contains")
        .join(source.withColumnRenamed("name", "source_name"), "external_id")
        .join(target, "record_id")
        .select("external_id", "source_name", S.company_name_key(F.col("source_name")).alias("source_key"),
                "record_id", "target_name", S.company_name_key(F.col("target_name")).alias("target_key"))
    )


def name_match_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Target companies that several source companies match by name.

    Enrichment copies the attributes of the smallest source id onto such a
    company (``kept``); the others are listed so a person can resolve the
    duplicates. One row per (record, source company) with the number of
    claimants, never a collected list, so a record claimed by very many
    companies stays spread over tasks.
    """
    inputs = _inputs(spark, root)
    source = keep_first(scope.company_projection(inputs.orgs).select("external_id", "name", ORD),
                        ["external_id"]).drop(ORD)
    matches = name_match(source, inputs.companies.select("record_id", "name")).where(F.col("record_id").isNotNull())
    return R.shared_key_rows(matches, "record_id", ["external_id"], ["external_id", "match_kind"]).withColumnRenamed(
        "sharing", "claimants")


def facility_type_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Matched facilities whose target type differs from the recoded source subtype.

    The facility plan does not compare the type, so such a record keeps its
    wrong type through every sync; the list lets a person correct it. One row
    per distinct (facility, record, source type, target type). The target type
    is compared as its short code, so a long name that means the same type is
    no mismatch; a missing target type is.
    """
    inputs = _inputs(spark, root)
    source = scope.in_scope_facilities(inputs.orgs).select("external_id", "facility_type")
    matched = attach_record_ids(source, inputs.facilities, ["facility_type"])
    target_code = scope.facility_type_code(F.col("t_facility_type"))
    differs = S.canon_text(F.col("facility_type")) != S.canon_text(target_code)
    return (
        matched.where(F.col("record_id").isNotNull() & differs)
        .select("external_id", "record_id", "facility_type", F.col("t_facility_type").alias("target_facility_type"))
        .distinct()
    )


# Reports and whole runs -----------------------------------------------------

def _plans(inputs: Inputs) -> dict[str, DataFrame]:
    return {e: fn(inputs) for e, fn in P.ENTITY_PLANS.items()}


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return R.sync_summary(_plans(inputs), EdgePlan(inputs).desired)


def import_manifest(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    return R.import_manifest(_plans(inputs), EdgePlan(inputs).changes)


def duplicate_key_profile(spark: SparkSession, root: str) -> DataFrame:
    roles = scope.firm_type_filter(_people(spark, root))
    return roles.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("person_id").alias("distinct_keys")).select(
        "total_rows", "distinct_keys", (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_rows"))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    return R.column_completeness(_orgs(spark, root).drop(ORD))


def firm_type_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = _people(spark, root).where(F.col("firm_type").isNotNull()).groupBy("firm_type").agg(
        F.count(F.lit(1)).alias("rows"))
    ranked = with_sequence(counts.withColumn("_neg", -F.col("rows")), ["_neg", "firm_type"], "rank")
    return ranked.select("firm_type", "rows", F.col("rank").cast("int").alias("rank"))


def validate_contact_fields(spark: SparkSession, root: str) -> DataFrame:
    persons = scope.contact_survivorship(_people(spark, root))
    checked = persons.select("external_id", "first_name", "last_name", "title", "email", F.array_compact(F.array(*contact_errors())).alias("errors"))
    checked = checked.withColumn("valid", F.size("errors") == 0)
    out = output_dir(spark, "validate_contact_fields")
    checked = _publish(checked, f"{out}/checked")
    write_table(checked.where(~F.col("valid")), f"{out}/quarantine")
    return checked.select("external_id", "valid", "errors")


def source_feed_load(spark: SparkSession, root: str) -> DataFrame:
    loaded = L.load_source_feed(spark, table_path(root, "org_master"))
    out = output_dir(spark, "source_feed_load")
    write_table(loaded.rejects.drop(ORD), f"{out}/rejects")
    write_table(L.source_feed_profile(loaded), f"{out}/profile")
    return loaded.valid.drop(ORD)


def people_feed_load(spark: SparkSession, root: str) -> DataFrame:
    loaded = L.load_people_feed(spark, table_path(root, "person_roles"))
    out = output_dir(spark, "people_feed_load")
    write_table(loaded.rejects.drop(ORD), f"{out}/rejects")
    return loaded.valid.drop(ORD)


def target_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    paths = {t: table_path(root, t) for t in L.SNAPSHOT_LISTS}
    return L.snapshot_report(spark, paths)


def match_by_name(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    source = keep_first(scope.company_projection(inputs.orgs).select("external_id", "name", ORD), ["external_id"])
    return name_match(source.drop(ORD), inputs.companies.select("record_id", "name"))


def enrich_matched_records(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    projection = keep_first(
        scope.company_projection(inputs.orgs).select("external_id", "name", "state", "zip", "phone", ORD),
        ["external_id"]).drop(ORD)
    matches = name_match(projection.select("external_id", "name"), inputs.companies.select("record_id", "name"))
    chosen = matches.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.min("external_id").alias("src_external_id"))
    src = projection.select(
        F.col("external_id").alias("src_external_id"), F.col("name").alias("src_name"),
        F.col("state").alias("src_state"), F.col("zip").alias("src_zip"), F.col("phone").alias("src_phone"))
    return (
        inputs.companies.join(chosen, "record_id", "left")
        .join(src, "src_external_id", "left")
        .select(*[c for c in inputs.companies.columns if c != ORD],
                "src_external_id", "src_name", "src_state", "src_zip", "src_phone")
    )


# Whole runs and applying plans ----------------------------------------------

# Rows per file of a chunked batch export; the importer's upload limit.
DEFAULT_MAX_ROWS = 500


def full_sync(spark: SparkSession, root: str) -> DataFrame:
    return run.full_sync(_inputs(spark, root), output_dir(spark, "full_sync"))


def bootstrap_edge_export(spark: SparkSession, root: str) -> DataFrame:
    inputs = load_inputs(spark, root, with_targets=False)
    return run.bootstrap_edge_export(inputs, output_dir(spark, "bootstrap_edge_export"))


def chunked_batch_export(spark: SparkSession, root: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    return run.chunked_batch_export(_inputs(spark, root), output_dir(spark, "chunked_batch_export"), max_rows)


def matched_entity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return run.write_snapshots(_plans(_inputs(spark, root)), output_dir(spark, "matched_entity_snapshot"))


def apply_facility_sync(spark: SparkSession, root: str) -> DataFrame:
    nxt = run.apply_facility_sync(_inputs(spark, root), output_dir(spark, "apply_facility_sync"))
    return nxt.select("record_id", "external_id", "name", "ccn", "zip", "phone", "npi", "beds", "company_ids")


def apply_edge_changes(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, "apply_edge_changes")
    return _publish(run.apply_edge_changes(_inputs(spark, root)), f"{out}/facility_company_ids")


def sync_convergence(spark: SparkSession, root: str) -> DataFrame:
    return run.sync_convergence(_inputs(spark, root), output_dir(spark, "sync_convergence"))
