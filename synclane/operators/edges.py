"""Relationship links: desired, current, and the changes between them.

Three directed link types connect target records:

* 'Facility-Company': facility -> parent company;
* 'Contact-Facility': contact -> employing organisation;
* 'Contact-Company': contact -> parent company of the employing facility.

Desired links come from the source feeds keyed by external id; current links
come from the target's ';'-separated id lists. Every step is a join, union or
aggregate over whole tables; key sets are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.operators import scope
from synclane.operators.dedupe import hot_key_join
from synclane.operators.match import target_lookup
from synclane.sources.tables import ORD, Inputs

FACILITY_COMPANY = "Facility-Company"
CONTACT_FACILITY = "Contact-Facility"
CONTACT_COMPANY = "Contact-Company"
EDGE_TYPES = (FACILITY_COMPANY, CONTACT_FACILITY, CONTACT_COMPANY)

# The entity at each end of every link type.
EDGE_ENDS = {
    FACILITY_COMPANY: ("facility", "company"),
    CONTACT_FACILITY: ("contact", "facility"),
    CONTACT_COMPANY: ("contact", "company"),
}

# Target id-list columns holding the current links of each type.
CURRENT_LISTS = {
    FACILITY_COMPANY: ("facilities", "company_ids"),
    CONTACT_FACILITY: ("contacts", "facility_ids"),
    CONTACT_COMPANY: ("contacts", "company_ids"),
}


def facility_company_edges(orgs: DataFrame) -> DataFrame:
    """Each active in-scope facility paired with every row of its parent.

    No state test applies. Repeated rows on either side give repeated links;
    a null or dangling parent id gives none. ``_o1``/``_o2`` keep the facility
    and parent row positions, the order the links were derived in.
    """
    facilities = scope.edge_facilities(orgs).where(F.col("network_id").isNotNull())
    parents = orgs.select(
        F.col("external_id").alias("company_external_id"),
        F.col("name").alias("company_name"),
        F.col(ORD).alias("_o2"),
    )
    return facilities.join(parents, facilities["network_id"] == parents["company_external_id"]).select(
        F.col("external_id").alias("facility_external_id"),
        F.col("name").alias("facility_name"),
        "company_external_id",
        "company_name",
        "network_name",
        F.lit(FACILITY_COMPANY).alias("association_type"),
        F.col(ORD).alias("_o1"),
        "_o2",
    )


def contact_facility_edges(people: DataFrame, orgs: DataFrame) -> DataFrame:
    """One link per in-scope role at an organisation in an allowed state."""
    roles = scope.roles_in_allowed_states(people, orgs)
    return roles.select(
        F.col("person_id").alias("contact_external_id"),
        S.person_name(F.col("first_name"), F.col("last_name")).alias("contact_name"),
        F.col("employer_id").alias("facility_external_id"),
        F.col("employer_name").alias("facility_name"),
        F.col("title").alias("contact_title"),
        F.lit(CONTACT_FACILITY).alias("association_type"),
        F.col(ORD).alias("_o1"),
    )


def contact_company_edges(people: DataFrame, orgs: DataFrame) -> DataFrame:
    """Two hops: role -> employing facility -> that facility's parent.

    Two roles under one parent give two links; a role held directly at a
    company gives none.
    """
    roles = scope.roles_in_allowed_states(people, orgs)
    fc = facility_company_edges(orgs).select(
        F.col("facility_external_id").alias("_fid"), "company_external_id", "company_name",
        F.col("_o1").alias("_o2"), F.col("_o2").alias("_o3"),
    )
    # The roles arrive laid out by employer; the hash lets a hot one be split again.
    return roles.join(fc, hot_key_join([roles["employer_id"]], [fc["_fid"]])).select(
        F.col("person_id").alias("contact_external_id"),
        S.person_name(F.col("first_name"), F.col("last_name")).alias("contact_name"),
        "company_external_id",
        "company_name",
        F.col("title").alias("contact_title"),
        F.lit(CONTACT_COMPANY).alias("association_type"),
        F.col(ORD).alias("_o1"),
        "_o2",
        "_o3",
    )


def desired_edges(orgs: DataFrame, people: DataFrame) -> DataFrame:
    """All desired links in one frame keyed by external ids.

    Columns: edge_type, src_external_id, dst_external_id, src_name, dst_name,
    and ``_pos``, the derivation order of the facility-company links (used by
    last-wins review rules). Contact links, by far the most, have no such rule
    and leave it null, so their rows stay short in every later shuffle.
    """
    position = F.struct(F.array("_o1", "_o2").alias("rows"), F.lit(0).cast("bigint").alias("position"))
    fc = facility_company_edges(orgs).select(
        F.lit(FACILITY_COMPANY).alias("edge_type"),
        F.col("facility_external_id").alias("src_external_id"),
        F.col("company_external_id").alias("dst_external_id"),
        F.col("facility_name").alias("src_name"),
        F.col("company_name").alias("dst_name"),
        position.alias("_pos"),
    )
    no_position = F.lit(None).cast(fc.schema["_pos"].dataType).alias("_pos")
    cf = contact_facility_edges(people, orgs).select(
        F.lit(CONTACT_FACILITY).alias("edge_type"),
        F.col("contact_external_id").alias("src_external_id"),
        F.col("facility_external_id").alias("dst_external_id"),
        F.col("contact_name").alias("src_name"),
        F.col("facility_name").alias("dst_name"),
        no_position,
    )
    cc = contact_company_edges(people, orgs).select(
        F.lit(CONTACT_COMPANY).alias("edge_type"),
        F.col("contact_external_id").alias("src_external_id"),
        F.col("company_external_id").alias("dst_external_id"),
        F.col("contact_name").alias("src_name"),
        F.col("company_name").alias("dst_name"),
        no_position,
    )
    return fc.unionByName(cf).unionByName(cc)


def entity_lookups(inputs: Inputs) -> DataFrame:
    """(entity, external_key) -> record_id over the three target tables.

    The last record per key wins within each entity.
    """
    parts = []
    for entity, target in (("facility", inputs.facilities), ("company", inputs.companies),
                           ("contact", inputs.contacts)):
        parts.append(target_lookup(target).select(F.lit(entity).alias("entity"), "external_key", "record_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _end_entity(edge_type_col, end: int):
    expr = None
    for edge_type, ends in EDGE_ENDS.items():
        cond = edge_type_col == edge_type
        expr = F.when(cond, F.lit(ends[end])) if expr is None else expr.when(cond, F.lit(ends[end]))
    return expr


def resolve_edge_ids(desired: DataFrame, inputs: Inputs) -> DataFrame:
    """Translate both ends of every desired link to target record ids.

    Each end is looked up in its own entity's table by external key (last
    record wins); unresolved ends are null. Adds ``src_record_id``,
    ``dst_record_id`` and ``resolved``.
    """
    lookups = entity_lookups(inputs)
    src = lookups.select(F.col("entity").alias("_se"), F.col("external_key").alias("_sk"),
                         F.col("record_id").alias("src_record_id"))
    dst = lookups.select(F.col("entity").alias("_de"), F.col("external_key").alias("_dk"),
                         F.col("record_id").alias("dst_record_id"))
    typed = (
        desired.withColumn("_src_entity", _end_entity(F.col("edge_type"), 0))
        .withColumn("_dst_entity", _end_entity(F.col("edge_type"), 1))
    )
    joined = (
        typed.join(src, hot_key_join([F.col("_src_entity"), F.col("src_external_id")], [F.col("_se"), F.col("_sk")]), "left")
        .join(dst, hot_key_join([F.col("_dst_entity"), F.col("dst_external_id")], [F.col("_de"), F.col("_dk")]), "left")
    )
    resolved = F.col("src_record_id").isNotNull() & F.col("dst_record_id").isNotNull()
    return joined.drop("_se", "_sk", "_de", "_dk", "_src_entity", "_dst_entity").withColumn("resolved", resolved)


def resolved_edges(resolved: DataFrame) -> DataFrame:
    """Distinct (edge_type, record_id, association_id) of fully resolved links.

    ``_pos`` is the latest derivation position of each pair, if its type has one.
    """
    return (
        resolved.where("resolved")
        .groupBy("edge_type", F.col("src_record_id").alias("record_id"),
                 F.col("dst_record_id").alias("association_id"))
        .agg(F.max("_pos").alias("_pos"))
    )


def explode_id_lists(inputs: Inputs) -> DataFrame:
    """Current links: one row per numeric token of the target's id lists.

    Columns: edge_type, record_id, position (0-based token index) and
    association_id. Blank and non-numeric tokens are dropped; repeats stay.
    ``_ord`` is the record's row position in its table.
    """
    frames = {"facilities": inputs.facilities, "contacts": inputs.contacts}
    parts = []
    for edge_type, (table, col) in CURRENT_LISTS.items():
        parts.append(
            frames[table]
            .select("record_id", ORD, F.posexplode(F.split(F.col(col), ";")).alias("position", "_token"))
            .select(
                F.lit(edge_type).alias("edge_type"), "record_id", "position",
                S.to_key(F.col("_token")).alias("association_id"), ORD,
            )
            .where(F.col("association_id").isNotNull() & F.col("record_id").isNotNull())
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# The target table whose records the far end of each link type names.
FAR_END_TABLE = {
    FACILITY_COMPANY: "companies",
    CONTACT_FACILITY: "facilities",
    CONTACT_COMPANY: "companies",
}


def stale_links(current: DataFrame, inputs: Inputs) -> DataFrame:
    """Current links whose far end is no record of its target table.

    Such links point at deleted or mistyped records; no sync plan touches
    them, so they are listed for hand cleanup. One row per list token, so a
    repeated stale id shows each position. The record ids of the far-end
    tables are an anti-join side of one column, never collected.
    """
    frames = {"facilities": inputs.facilities, "companies": inputs.companies}
    parts = []
    for edge_type, table in FAR_END_TABLE.items():
        known = frames[table].select(F.col("record_id").alias("association_id"))
        parts.append(
            current.where(F.col("edge_type") == edge_type)
            .join(known, "association_id", "left_anti")
            .select("edge_type", "record_id", "position", "association_id")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def current_edges(current: DataFrame) -> DataFrame:
    """Distinct current links, with the latest (row, list position) of each facility-company link."""
    position = F.struct(F.array(ORD).alias("rows"), F.col("position").cast("bigint").alias("position"))
    return current.groupBy("edge_type", "record_id", "association_id").agg(
        F.max(F.when(F.col("edge_type") == FACILITY_COMPANY, position)).alias("_pos"))


EDGE_KEY = ["edge_type", "record_id", "association_id"]


def edges_to_add(resolved_distinct: DataFrame, current_distinct: DataFrame) -> DataFrame:
    """Resolved desired links that the target does not hold yet."""
    return resolved_distinct.join(current_distinct.select(*EDGE_KEY), EDGE_KEY, "left_anti")


def edges_to_remove(resolved_distinct: DataFrame, current_distinct: DataFrame) -> DataFrame:
    """Current links no longer desired, for types with a resolved desired link.

    A type with no resolved desired link removes nothing. The set of such types
    holds at most three values, so it is broadcast.
    """
    gone = current_distinct.join(resolved_distinct.select(*EDGE_KEY), EDGE_KEY, "left_anti")
    live_types = resolved_distinct.select("edge_type").distinct()
    return gone.join(F.broadcast(live_types), "edge_type", "left_semi")


def record_flags(inputs: Inputs) -> DataFrame:
    """(entity, record_id, managed, protected) for every target record.

    ``managed``: the record carries an external id that reads as a key.
    ``protected``: a facility with a status of 'Customer' or 'Prospect', or a
    company with any positive customer or prospect count; contacts never.
    """
    statuses = ("Customer", "Prospect")
    fac = inputs.facilities.select(
        F.lit("facility").alias("entity"), "record_id",
        S.to_key(F.col("external_id")).isNotNull().alias("managed"),
        (F.coalesce(F.col("status_a").isin(*statuses), F.lit(False))
         | F.coalesce(F.col("status_b").isin(*statuses), F.lit(False))).alias("protected"),
    )
    counts = [F.coalesce(F.col(c), F.lit(0)) for c in ("customers_a", "customers_b", "prospects_a", "prospects_b")]
    com = inputs.companies.select(
        F.lit("company").alias("entity"), "record_id",
        S.to_key(F.col("external_id")).isNotNull().alias("managed"),
        (F.greatest(*counts) > 0).alias("protected"),
    )
    con = inputs.contacts.select(
        F.lit("contact").alias("entity"), "record_id",
        S.to_key(F.col("external_id")).isNotNull().alias("managed"),
        F.lit(False).alias("protected"),
    )
    return fac.unionByName(com).unionByName(con)


def guard_and_route(changes: DataFrame, inputs: Inputs) -> DataFrame:
    """Keep changes between managed records and tag each with its tier.

    Each end is tested against its own entity: ``record_id`` against the link
    type's first entity and ``association_id`` against the second. ``tier`` is
    'protected' when either end is protected, else 'standard'.
    """
    flags = record_flags(inputs).where("managed")
    src = flags.select(F.col("entity").alias("_se"), F.col("record_id").alias("_sr"),
                       F.col("protected").alias("_sp"))
    dst = flags.select(F.col("entity").alias("_de"), F.col("record_id").alias("_dr"),
                       F.col("protected").alias("_dp"))
    typed = (
        changes.withColumn("_src_entity", _end_entity(F.col("edge_type"), 0))
        .withColumn("_dst_entity", _end_entity(F.col("edge_type"), 1))
    )
    kept = (
        typed.join(src, (typed["_src_entity"] == src["_se"]) & (typed["record_id"] == src["_sr"]))
        .join(dst, (F.col("_dst_entity") == dst["_de"]) & (F.col("association_id") == dst["_dr"]))
    )
    tier = F.when(F.col("_sp") | F.col("_dp"), F.lit("protected")).otherwise(F.lit("standard"))
    return kept.withColumn("tier", tier).drop("_se", "_sr", "_sp", "_de", "_dr", "_dp",
                                              "_src_entity", "_dst_entity")


def pending_edges(resolved: DataFrame) -> DataFrame:
    """Distinct desired links waiting for one end (or both) to be created."""
    src_missing = F.col("src_record_id").isNull()
    dst_missing = F.col("dst_record_id").isNull()
    missing_end = (
        F.when(src_missing & dst_missing, F.lit("both"))
        .when(src_missing, F.lit("source"))
        .otherwise(F.lit("target"))
    )
    return (
        resolved.where(~F.col("resolved"))
        .select("edge_type", "src_external_id", "dst_external_id", missing_end.alias("missing_end"))
        .distinct()
    )
