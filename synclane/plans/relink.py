"""Linking target records to the source records that they stand for.

People create target records by hand, without a source id, and copies of
records share one. The sync would then create records a second time, or keep
one copy current while people use the other. These plans find such records, so
that their ids can be set or their links moved before the next sync.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.operators import edges as E
from synclane.operators import scope
from synclane.operators.dedupe import hot_key_join, keep_first
from synclane.operators.match import attach_record_ids, match_contacts
from synclane.plans import entity as P
from synclane.plans.edge import EdgePlan
from synclane.sources.sinks import stage
from synclane.sources.tables import ORD, Inputs

NO_ZIP = "00000"


def unkeyed(target: DataFrame) -> DataFrame:
    """Target records whose external id gives no key."""
    return target.where(S.to_key(F.col("external_id")).isNull())


def known_zip(zip_clean: Column) -> Column:
    """A standardised ZIP code, null where it says nothing."""
    return F.nullif(zip_clean, F.lit(NO_ZIP))


def accept_best(proposals: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``accepted``: whether a proposal is the first by ``order`` of those for its record."""
    rank = F.struct(*order, F.col("external_id"))
    best = proposals.groupBy(F.col("record_id").alias("_record")).agg(F.min(rank).alias("_best"))
    return proposals.join(best, hot_key_join([F.col("record_id")], [F.col("_record")])).withColumn(
        "accepted", rank == F.col("_best")).drop("_record", "_best")


# What shows that two facility records are one facility, strongest first.
EVIDENCE = ("ccn", "npi", "name_zip")


def _evidence(ccn: str, npi: str, name: str, zip_code: Column) -> list[Column]:
    """The key of each kind of evidence; null where a record has none."""
    place = F.struct(S.company_name_key(F.col(name)).alias("name"), known_zip(zip_code).alias("zip"))
    return [
        F.nullif(S.canonical(F.col(ccn), "code"), F.lit("0")),
        S.standardize_npi(F.col(npi)),
        F.when(place["name"].isNotNull() & place["zip"].isNotNull(), F.to_json(place)),
    ]


def relink_facilities(inputs: Inputs) -> DataFrame:
    """Unkeyed target facilities that match facilities which the sync would create.

    Each such source facility proposes one record, by its strongest evidence
    and then the smallest record id; of the proposals for one record the
    strongest is accepted, then that of the smallest external id. Only the
    smallest record id of every key takes part, so facilities and records that
    share a key never pair off.
    """
    def keys(columns: list[Column]) -> Column:
        pairs = [F.struct(F.lit(i).alias("kind"), key.alias("key")) for i, key in enumerate(columns)]
        return F.explode(F.array(*pairs)).alias("_k")

    matched = attach_record_ids(scope.in_scope_facilities(inputs.orgs), inputs.facilities)
    new = keep_first(matched.where(F.col("record_id").isNull()).select("external_id", "ccn", "npi", "name", "zip", ORD), ["external_id"])
    wanted = new.select("external_id", keys(_evidence("ccn", "npi", "name", F.col("zip")))).select(
        "external_id", "_k.*").where(F.col("key").isNotNull())
    held = (
        unkeyed(inputs.facilities).select("record_id", keys(_evidence("ccn", "npi", "name", S.standardize_zip(F.col("zip")))))
        .groupBy(F.col("_k.kind").alias("_kind"), F.col("_k.key").alias("_key")).agg(F.min("record_id").alias("record_id"))
    )
    found = wanted.join(held, hot_key_join([F.col("kind"), F.col("key")], [F.col("_kind"), F.col("_key")]))
    proposals = stage(found.groupBy("external_id").agg(F.min(F.struct("kind", "record_id")).alias("_p")).select("external_id", "_p.*"))
    names = F.array(*map(F.lit, EVIDENCE))
    return accept_best(proposals, [F.col("kind")]).select(
        "external_id", "record_id", F.element_at(names, F.col("kind") + 1).alias("evidence"), "accepted")


# Companies whose names share at least half of their character runs may be one.
ALIKE = 0.5
RUN = 3


def name_runs(key: Column) -> Column:
    """The distinct runs of three characters in a name; a shorter name is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(key) - RUN + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(key, i, F.lit(RUN))))


def _rare_runs(names: DataFrame, alike: float) -> DataFrame:
    """(name_key, zip, run): so many of a name's rarest runs that names as alike as ``alike`` share one."""
    runs = names.select("name_key", F.explode(name_runs(F.col("name_key"))).alias("run")).distinct()
    often = runs.groupBy(F.col("run").alias("_run")).agg(F.count(F.lit(1)).alias("names"))
    ranked = (
        runs.join(often, hot_key_join([F.col("run")], [F.col("_run")])).groupBy("name_key")
        .agg(F.sort_array(F.collect_list(F.struct("names", "run"))).alias("_r"))
    )
    first = F.size("_r") - F.ceil(F.size("_r") * alike).cast("int") + 1
    rare = ranked.select(F.col("name_key").alias("_name"), F.slice("_r.run", F.lit(1), first).alias("_r"))
    return names.join(rare, hot_key_join([F.col("name_key")], [F.col("_name")])).select("name_key", "zip", F.explode("_r").alias("run"))


def relink_companies(inputs: Inputs, alike: float = ALIKE) -> DataFrame:
    """Unkeyed target companies that resemble companies which the sync would create.

    Names are compared by their comparison keys. A pair qualifies if the keys
    are equal, or if both have the same known ZIP code and share at least
    ``alike`` of their runs of three characters. Names are paired by their
    rarest runs within a ZIP code, and each distinct name once.
    """
    key = S.company_name_key(F.col("name"))
    plan = P.loadable(P.company_plan(inputs), "insert")
    source = stage(plan.select("external_id", key.alias("name_key"), known_zip(F.col("zip")).alias("zip")).where("name_key is not null"))
    target = stage(
        unkeyed(inputs.companies)
        .select("record_id", key.alias("name_key"), known_zip(S.standardize_zip(F.col("zip"))).alias("zip"))
        .where("name_key is not null").groupBy("name_key", "zip").agg(F.min("record_id").alias("record_id")))

    equal = target.groupBy(F.col("name_key").alias("_key")).agg(F.min("record_id").alias("record_id"))
    same = source.join(equal, hot_key_join([F.col("name_key")], [F.col("_key")])).select(
        "external_id", F.lit(0).alias("differs"), F.lit(-1.0).alias("unlike"), "record_id")

    places = [df.where("zip is not null").select("name_key", "zip").distinct() for df in (source, target)]
    rare = stage(_rare_runs(places[0].withColumn("_side", F.lit(0)).unionByName(places[1].withColumn("_side", F.lit(1)))
                            .select("name_key", "zip").distinct(), alike))
    mine = rare.join(places[0], ["name_key", "zip"], "left_semi")
    theirs = rare.join(places[1], ["name_key", "zip"], "left_semi").withColumnRenamed("name_key", "their_key")
    pairs = mine.join(theirs, ["zip", "run"]).where("name_key != their_key").select("zip", "name_key", "their_key").distinct()
    a, b = name_runs(F.col("name_key")), name_runs(F.col("their_key"))
    both = F.size(F.array_intersect(a, b))
    close = pairs.withColumn("share", both / (F.size(a) + F.size(b) - both)).where(F.col("share") >= alike)
    best = (
        close.join(target.withColumnRenamed("name_key", "their_key"), ["their_key", "zip"])
        .groupBy(F.col("name_key").alias("_key"), F.col("zip").alias("_zip"))
        .agg(F.min(F.struct((-F.col("share")).alias("unlike"), "record_id")).alias("_b"))
    )
    near = source.join(best, hot_key_join([F.col("name_key"), F.col("zip")], [F.col("_key"), F.col("_zip")])).select(
        "external_id", F.lit(1).alias("differs"), "_b.unlike", "_b.record_id")
    proposals = stage(
        same.unionByName(near).groupBy("external_id").agg(F.min(F.struct("differs", "unlike", "record_id")).alias("_p"))
        .select("external_id", "_p.*"))
    return accept_best(proposals, [F.col("differs"), F.col("unlike")]).select(
        "external_id", "record_id", (-F.col("unlike")).alias("similarity"), "accepted")


def with_external_ids(target: DataFrame, pairs: DataFrame) -> DataFrame:
    """The target table after ``pairs`` (record_id, external_id) were set on its records."""
    told = pairs.select(F.col("record_id").alias("_record"), F.col("external_id").cast("string").alias("_id"))
    return target.join(told, target["record_id"] == told["_record"], "left").withColumn(
        "external_id", F.coalesce("_id", "external_id")).select(*target.columns)


def link_contacts(inputs: Inputs) -> DataFrame:
    """People who match a target contact by email only, and what linking them would change.

    ``status`` is 'other_id' where the record already names another person,
    'shared' where a person with a smaller id matched the same record, and else
    'link': the record can take the person's id. For these, the contact's link
    changes are counted as the sync would plan them with all such ids set.
    """
    matched = match_contacts(scope.contact_survivorship(inputs.people), inputs.contacts, ["external_id"])
    by_email = stage(matched.where(F.col("matched_by") == "email").select(
        "external_id", "record_id", S.to_key(F.col("t_external_id")).isNotNull().alias("_taken")))
    first = by_email.groupBy(F.col("record_id").alias("_record")).agg(F.min("external_id").alias("_first"))
    status = F.when(F.col("_taken"), F.lit("other_id")).when(F.col("external_id") > F.col("_first"), F.lit("shared")).otherwise(F.lit("link"))
    people = stage(by_email.join(first, hot_key_join([F.col("record_id")], [F.col("_record")])).select(
        "external_id", "record_id", status.alias("status")))
    linked = people.where(F.col("status") == "link")
    changes = EdgePlan(replace(inputs, contacts=with_external_ids(inputs.contacts, linked))).changes
    counts = (
        changes.where(F.col("edge_type") != E.FACILITY_COMPANY).groupBy("record_id")
        .agg(F.count_if(F.col("action") == "add").alias("_adds"), F.count_if(F.col("action") == "remove").alias("_removes"))
    )
    is_link = F.col("status") == "link"
    return people.join(counts, "record_id", "left").select(
        "external_id", "record_id", "status",
        F.when(is_link, F.coalesce("_adds", F.lit(0))).alias("links_to_add"),
        F.when(is_link, F.coalesce("_removes", F.lit(0))).alias("links_to_remove"))


def duplicate_records(inputs: Inputs) -> DataFrame:
    """Target records that share a source id with a later one, which is kept.

    ``protected`` says whether either of the two is a customer or prospect.
    """
    groups = None
    for entity, target in (("facility", inputs.facilities), ("company", inputs.companies), ("contact", inputs.contacts)):
        keyed = target.select(F.lit(entity).alias("entity"), "record_id", S.to_key(F.col("external_id")).alias("external_key"), ORD)
        groups = keyed if groups is None else groups.unionByName(keyed)
    groups = groups.where(F.col("external_key").isNotNull())
    kept = groups.groupBy(F.col("entity").alias("_e"), F.col("external_key").alias("_k")).agg(
        F.max_by("record_id", ORD).alias("keep_record_id"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    extra = groups.join(kept, hot_key_join([F.col("entity"), F.col("external_key")], [F.col("_e"), F.col("_k")])).where(
        F.col("record_id") != F.col("keep_record_id")).select("entity", "record_id", "keep_record_id", "external_key")
    flags = E.record_flags(inputs).where("protected")
    mine = flags.select("entity", "record_id", F.lit(True).alias("_mine"))
    theirs = flags.select("entity", F.col("record_id").alias("keep_record_id"), F.lit(True).alias("_theirs"))
    return extra.join(mine, ["entity", "record_id"], "left").join(theirs, ["entity", "keep_record_id"], "left").select(
        "entity", "record_id", "keep_record_id", "external_key", F.coalesce("_mine", "_theirs", F.lit(False)).alias("protected"))


def _end(merges: DataFrame, end: int, name: str) -> DataFrame:
    """The kept record by link type and by the record at that end."""
    types = F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.lit(ends[end]).alias("e")) for t, ends in E.EDGE_ENDS.items()])).alias("_x")
    return merges.select("*", types).where(F.col("_x.e") == F.col("entity")).select(
        F.col("_x.t").alias("edge_type"), F.col("record_id").alias(("record_id", "association_id")[end]), F.col("keep_record_id").alias(name))


def moved_links(merges: DataFrame, links: DataFrame) -> DataFrame:
    """(entity, record_id, moved_links): links of each merged record that the kept one lacks."""
    parts = []
    for end, column in enumerate(("record_id", "association_id")):
        moved = links.join(_end(merges, end, "_keep"), ["edge_type", column]).withColumn("_old", F.col(column)).withColumn(column, F.col("_keep"))
        parts.append(moved.join(links, E.EDGE_KEY, "left_anti").select(E._end_entity(F.col("edge_type"), end).alias("entity"), F.col("_old").alias("record_id")))
    return parts[0].unionByName(parts[1]).groupBy("entity", "record_id").agg(F.count(F.lit(1)).alias("moved_links"))


def merge_link_changes(merges: DataFrame, links: DataFrame) -> DataFrame:
    """Link adds and removes (edge_type, record_id, association_id, action) that move links to the kept records."""
    at = links.join(_end(merges, 0, "_from"), ["edge_type", "record_id"], "left").join(
        _end(merges, 1, "_to"), ["edge_type", "association_id"], "left").where(F.coalesce("_from", "_to").isNotNull())
    moved = at.select("edge_type", F.coalesce("_from", "record_id").alias("record_id"),
                      F.coalesce("_to", "association_id").alias("association_id")).distinct()
    adds = moved.join(links, E.EDGE_KEY, "left_anti")
    return adds.withColumn("action", F.lit("add")).unionByName(at.select(*E.EDGE_KEY).withColumn("action", F.lit("remove")))
