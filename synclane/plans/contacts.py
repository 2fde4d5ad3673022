"""New contacts with what a second feed knows about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.operators import scope
from synclane.operators.dedupe import hot_key_join
from synclane.plans import entity as P
from synclane.sources.tables import ORD, Inputs

DETAILS = ("department", "position_level", "standard_title", "direct_phone", "mobile_phone")

FORMATTED_PHONE = r"^\([0-9]{3}\) [0-9]{3}-[0-9]{4}$"


def blank(c: str) -> Column:
    return F.coalesce(S.strip(F.col(c)), F.lit("")) == ""


def contact_errors() -> list[Column]:
    """The codes of what is wrong with a contact's name and email, null where nothing is."""
    return [
        F.when(blank("first_name") | blank("last_name"), F.lit("missing_name")),
        F.when(blank("email"), F.lit("missing_email")),
        F.when(~blank("email") & ~S.email_is_well_formed(F.col("email")), F.lit("bad_email")),
    ]


def first_known_details(details: DataFrame) -> DataFrame:
    """One row a person: each detail's first value that isn't null, in row order."""
    return details.where(F.col("person_id").isNotNull()).groupBy(F.col("person_id").alias("_person")).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ORD))).alias(c) for c in DETAILS])


def new_contacts(inputs: Inputs, details: DataFrame) -> DataFrame:
    """People to create as contacts, with details, a phone number, their employer and what is wrong.

    The phone is the direct one if it is a whole number, else the mobile one;
    the employer is that of the first in-scope role that names one.
    """
    people = P.loadable(P.contact_plan(inputs), "insert").select("external_id", "first_name", "last_name", "title", "email")
    known = first_known_details(details)
    roles = scope.firm_type_filter(inputs.people).where(F.col("employer_id").isNotNull())
    employer = roles.groupBy(F.col("person_id").alias("_worker")).agg(
        F.min_by(F.struct("employer_id", "employer_name"), ORD).alias("_employer"))
    phones = [S.standardize_phone(F.col(c)) for c in ("direct_phone", "mobile_phone")]
    phone = F.coalesce(*[F.when(p.rlike(FORMATTED_PHONE), p) for p in phones])
    all_known = (
        people.join(known, hot_key_join([F.col("external_id")], [F.col("_person")]), "left")
        .join(employer, hot_key_join([F.col("external_id")], [F.col("_worker")]), "left")
        .withColumn("phone", phone)
    )
    bad_phone = F.when(F.col("phone").isNull() & ~(blank("direct_phone") & blank("mobile_phone")), F.lit("bad_phone"))
    errors = F.array_compact(F.array(*contact_errors(), bad_phone))
    return all_known.withColumn("errors", errors).select(
        "external_id", "first_name", "last_name", "title", "email", "department", "position_level", "standard_title", "phone",
        F.col("_employer.employer_id").alias("employer_id"), F.col("_employer.employer_name").alias("employer_name"),
        (F.size("errors") == 0).alias("valid"), "errors")
