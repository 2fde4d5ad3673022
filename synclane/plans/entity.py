"""Entity sync plans: which records must be created, updated or left alone.

Each plan has one row per in-scope source record with

* ``record_id``: the matched target record, null when there is none;
* ``action``: 'insert' for unmatched rows, 'update' for matched rows whose
  canonical fields differ from the target, else 'unchanged';
* ``reject_reason``: 'missing_key' or 'duplicate_key' when the row cannot go
  into a batch, else null (a rejected row keeps its candidate action);
* ``changed_fields``: the differing field names (null for inserts).

The projected source fields ride along so the batches are plain filters of the
plan. The plan is one lazy Spark job; the batch sinks trigger it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.operators import scope
from synclane.operators.dedupe import cascade_first, flag_first
from synclane.operators.diff import COMPANY_COMPARE, CONTACT_COMPARE, FACILITY_COMPARE, changed_fields
from synclane.operators.match import attach_record_ids, match_contacts
from synclane.sources.sinks import stage
from synclane.sources.tables import ORD, Inputs

# Compared fields of an entity, each with its canonical kind.
Compared = Sequence[tuple[str, str]]

PLAN_COLUMNS = ("record_id", "action", "reject_reason", "changed_fields")


def _fields(compare) -> list[str]:
    return [f for f, _ in compare]


def _classify(matched: DataFrame, compare) -> DataFrame:
    """Add ``changed_fields`` and the candidate ``action``."""
    matched_row = F.col("record_id").isNotNull()
    action = (
        F.when(~matched_row, F.lit("insert"))
        .when(F.size("changed_fields") > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    # The action reads the computed list rather than repeating its expression,
    # so each field is compared once.
    return (
        matched.withColumn("changed_fields", F.when(matched_row, changed_fields(compare)))
        .withColumn("action", action)
        .drop(*[f"t_{f}" for f in _fields(compare)])
    )


def _reject(missing: Column, insert_first: Column, update_kept: Column) -> Column:
    is_insert = F.col("action") == "insert"
    is_update = F.col("action") == "update"
    return (
        F.when((is_insert | is_update) & missing, F.lit("missing_key"))
        .when(is_insert & ~F.coalesce(insert_first, F.lit(True)), F.lit("duplicate_key"))
        .when(is_update & ~F.coalesce(update_kept, F.lit(True)), F.lit("duplicate_key"))
    )


def facility_candidates(orgs: DataFrame, facilities: DataFrame, compare: Compared = FACILITY_COMPARE,
                        rules: scope.ScopeRules = scope.DEFAULT_RULES) -> DataFrame:
    """Row-local part of the facility plan: projection, match and diff.

    Each source row is handled on its own against the target snapshot, so
    this step can run per micro-batch of a stream.
    """
    return match_facilities(scope.in_scope_facilities(orgs, rules), facilities, compare)


def match_facilities(source: DataFrame, facilities: DataFrame, compare: Compared = FACILITY_COMPARE) -> DataFrame:
    """In-scope facilities with their target record, candidate action and differing fields."""
    return _classify(attach_record_ids(source, facilities, _fields(compare)), compare)


def label_facility_plan(candidates: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Order-dependent part: reject reasons by provider number and record.

    Insert candidates keep the first row per CCN (SNF rows before ALF rows, then
    row order). Update candidates keep the first per CCN and then the first per
    record among the survivors. A missing CCN rejects either kind.
    """
    has_key = F.col("ccn") != ""
    order = order or ["priority", ORD]
    plan = cascade_first(candidates, ["ccn"], ["record_id"], order, "_update_kept",
                         (F.col("action") == "update") & has_key,
                         also={"_insert_first": (F.col("action") == "insert") & has_key})
    reject = _reject(~has_key, F.col("_insert_first"), F.col("_update_kept"))
    return plan.withColumn("reject_reason", reject).drop("_insert_first", "_update_kept")


def facility_plan(inputs: Inputs, compare: Compared = FACILITY_COMPARE,
                  rules: scope.ScopeRules = scope.DEFAULT_RULES, source: DataFrame | None = None) -> DataFrame:
    """Plan for in-scope facilities, deduplicated by provider number.

    Each plan takes its clean source records from ``source`` instead of
    projecting the feed again, where a caller has them already.
    """
    source = scope.in_scope_facilities(inputs.orgs, rules) if source is None else source
    return label_facility_plan(stage(match_facilities(source, inputs.facilities, compare)))


def company_plan(inputs: Inputs, compare: Compared = COMPANY_COMPARE, source: DataFrame | None = None) -> DataFrame:
    """Plan for parent companies, deduplicated by external id then record."""
    source = scope.company_projection(inputs.orgs) if source is None else source
    matched = attach_record_ids(source, inputs.companies, _fields(compare))
    plan = stage(_classify(matched, compare))
    order = [ORD]
    plan = cascade_first(plan, ["external_id"], ["record_id"], order, "_update_kept",
                         F.col("action") == "update", also={"_insert_first": F.col("action") == "insert"})
    reject = _reject(F.lit(False), F.col("_insert_first"), F.col("_update_kept"))
    return plan.withColumn("reject_reason", reject).drop("_insert_first", "_update_kept")


def contact_plan(inputs: Inputs, compare: Compared = CONTACT_COMPARE, source: DataFrame | None = None) -> DataFrame:
    """Plan for surviving people, one row per person.

    People match target contacts by id, then by email. Of several people
    updating one record the smallest person id is kept.
    """
    persons = scope.contact_survivorship(inputs.people).drop(ORD) if source is None else source
    matched = match_contacts(persons, inputs.contacts, _fields(compare))
    plan = stage(_classify(matched, compare))
    plan = flag_first(plan, ["record_id"], ["external_id"],
                      {"_update_kept": F.col("action") == "update"})
    reject = _reject(F.lit(False), F.lit(True), F.col("_update_kept"))
    return plan.withColumn("reject_reason", reject).drop("_update_kept")


ENTITY_PLANS = {
    "company": company_plan,
    "facility": facility_plan,
    "contact": contact_plan,
}


def source_records(inputs: Inputs) -> dict[str, DataFrame]:
    """The clean source records that each entity plan compares with the target."""
    return {
        "company": scope.company_projection(inputs.orgs),
        "facility": scope.in_scope_facilities(inputs.orgs),
        "contact": scope.contact_survivorship(inputs.people).drop(ORD),
    }


# Columns of the import batches, in file order.
BATCH_COLUMNS = {
    "facility": list(scope.FACILITY_FIELDS),
    "company": list(scope.COMPANY_FIELDS),
    "contact": ["first_name", "last_name", "external_id", "title", "email"],
}

# Pipeline fields given to facilities being created.
DEFAULT_PIPELINE = "Facility Onboarding"
FIRST_STAGE = "Lead"


def loadable(plan: DataFrame, action: str) -> DataFrame:
    """Rows of a plan that go into the ``action`` batch."""
    return plan.filter((F.col("action") == action) & F.col("reject_reason").isNull())


def is_settled(plan: DataFrame) -> bool:
    """Whether a plan has nothing to load, so that it stays as it is while the source does."""
    return plan.filter(F.col("action").isin("insert", "update") & F.col("reject_reason").isNull()).isEmpty()


def new_batch(plan: DataFrame, entity: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    cols = [F.col(c) for c in BATCH_COLUMNS[entity]]
    if entity == "facility":
        cols += [F.lit(pipeline).alias("pipeline"), F.lit(FIRST_STAGE).alias("stage")]
    return loadable(plan, "insert").select(*cols)


def update_batch(plan: DataFrame, entity: str) -> DataFrame:
    return loadable(plan, "update").select(*BATCH_COLUMNS[entity], "record_id")
