"""Review of protected facility-company changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.operators.edges import FACILITY_COMPANY
from synclane.sources.tables import ORD

CHANGE = "COMPANY CHANGE"
REMOVAL = "COMPANY REMOVAL"
NEW = "NEW COMPANY"


def classify_transitions(changes: DataFrame) -> DataFrame:
    """One row per facility with a protected facility-company change.

    The last add (by derivation order) gives the new company, the last remove
    (by target row, then list position) the old one. Both present is a change,
    remove only a removal, add only a new company.
    """
    protected = changes.where((F.col("edge_type") == FACILITY_COMPANY) & (F.col("tier") == "protected"))

    def last(action: str, out: str) -> DataFrame:
        return (
            protected.where(F.col("action") == action)
            .groupBy("record_id")
            .agg(F.max_by("association_id", "_pos").alias(out))
        )

    joined = last("remove", "old_company_id").join(last("add", "new_company_id"), "record_id", "full_outer")
    old = F.col("old_company_id").isNotNull()
    new = F.col("new_company_id").isNotNull()
    kind = F.when(old & new, F.lit(CHANGE)).when(old, F.lit(REMOVAL)).otherwise(F.lit(NEW))
    return joined.select("record_id", "old_company_id", "new_company_id", kind.alias("transition_type"))


def address_label(facilities: DataFrame):
    """``street, city, state zip`` with blanks for missing parts, outer
    commas and spaces removed, and the ZIP code standardised."""
    part = [F.coalesce(F.col(c), F.lit("")) for c in ("street", "city", "state")]
    zip_part = F.coalesce(S.standardize_zip(F.col("zip")), F.lit(""))
    label = F.concat(part[0], F.lit(", "), part[1], F.lit(", "), part[2], F.lit(" "), zip_part)
    return F.btrim(label, F.lit(", "))


def external_label():
    """The external id as an integer without a '.0' tail."""
    return S.to_key(F.col("external_id")).cast("string")


def review_labels(facilities: DataFrame) -> DataFrame:
    """Readable address and external-id labels for target facilities."""
    return facilities.select(
        "record_id",
        address_label(facilities).alias("address_label"),
        external_label().alias("external_label"),
        *[c for c in facilities.columns if c in (ORD,)],
    )


REVIEW_COLUMNS = [
    "record_id", "facility_name", "facility_ccn", "facility_type", "facility_external_id",
    "facility_address", "transition_type", "old_company_name", "new_company_name",
]


def transition_review(transitions: DataFrame, facilities: DataFrame, companies: DataFrame) -> DataFrame:
    """The review sheet: target details and company names per transition.

    Target record ids are unique, so each transition meets at most one
    facility and one company on each side.
    """
    fac = facilities.select(
        "record_id", "name", "ccn", "facility_type",
        address_label(facilities).alias("address_label"), external_label().alias("external_label"),
    )
    old = companies.select(F.col("record_id").alias("old_company_id"), F.col("name").alias("old_company_name"))
    new = companies.select(F.col("record_id").alias("new_company_id"), F.col("name").alias("new_company_name"))
    joined = (
        transitions.join(fac, "record_id", "left")
        .join(old, "old_company_id", "left")
        .join(new, "new_company_id", "left")
    )
    blank = F.lit("")
    return joined.select(
        "record_id",
        F.coalesce("name", F.lit("Unknown")).alias("facility_name"),
        F.coalesce("ccn", blank).alias("facility_ccn"),
        F.coalesce("facility_type", blank).alias("facility_type"),
        F.coalesce("external_label", blank).alias("facility_external_id"),
        F.coalesce("address_label", blank).alias("facility_address"),
        "transition_type",
        F.coalesce("old_company_name", blank).alias("old_company_name"),
        F.coalesce("new_company_name", blank).alias("new_company_name"),
    )
