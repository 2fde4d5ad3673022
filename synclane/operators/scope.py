"""Which source rows are in scope, and their clean projections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.sources.tables import ORD

SNF = "Skilled Nursing Facility"
ALF = "Assisted Living Facility"

# Long feed subtypes and the target's short facility types.
FACILITY_TYPES = {SNF: "SNF", ALF: "ALF"}

# Firm types of roles held at a facility of either kind or at a corporation
# running one.
IN_SCOPE_FIRM_TYPES = (
    "Skilled Nursing Facility",
    "Assisted Living Facility",
    "Skilled Nursing Facility Corporation",
    "Assisted Living Facility Corporation",
)

# The 50 US states and the District of Columbia, as two-letter codes.
ALLOWED_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
    "DC",
)

COUNTRY = "United States"


@dataclass(frozen=True)
class ScopeRules:
    """Which organisations the target should hold as facilities; values compare exactly."""

    subtypes: tuple[str, ...] = (SNF, ALF)
    statuses: tuple[str, ...] = ("Active",)
    states: tuple[str, ...] = ALLOWED_STATES


DEFAULT_RULES = ScopeRules()


def active_subtype_filter(orgs: DataFrame, rules: ScopeRules = DEFAULT_RULES) -> DataFrame:
    """Active skilled nursing and assisted living facilities (exact text)."""
    return orgs.filter(F.col("subtype").isin(*rules.subtypes) & F.col("status").isin(*rules.statuses))


def has_needed_ccn() -> Column:
    """A skilled nursing facility needs a provider number; others do not."""
    return (F.col("subtype") != SNF) | S.present(F.col("ccn"))


def conditional_ccn_filter(facilities: DataFrame) -> DataFrame:
    return facilities.filter(has_needed_ccn())


def state_allowlist_filter(df: DataFrame, col: str = "state", rules: ScopeRules = DEFAULT_RULES) -> DataFrame:
    return df.filter(F.col(col).isin(*rules.states))


def failed_rule(rules: ScopeRules = DEFAULT_RULES) -> Column:
    """The first rule that keeps an organisation out of the facility scope; null for one in scope."""
    passed = {
        "subtype": F.col("subtype").isin(*rules.subtypes),
        "status": F.col("status").isin(*rules.statuses),
        "ccn": has_needed_ccn(),
        "state": F.col("state").isin(*rules.states),
    }
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in passed.items()])


def firm_type_filter(people: DataFrame) -> DataFrame:
    return people.filter(F.col("firm_type").isin(*IN_SCOPE_FIRM_TYPES))


def recode_subtype(c):
    """'SNF' or 'ALF' for the exact long subtype, null otherwise."""
    return F.when(c == SNF, F.lit("SNF")).when(c == ALF, F.lit("ALF"))


def facility_type_code(c):
    """A target facility type as its short code.

    The snapshot may hold the long subtype names or the short codes; a long
    name becomes its code, anything else is kept with outer space removed.
    """
    s = S.strip(c)
    return F.coalesce(recode_subtype(s), s)


def edge_facilities(orgs: DataFrame, rules: ScopeRules = DEFAULT_RULES) -> DataFrame:
    """Facilities that link to a parent: active, in-scope subtype, CCN rule."""
    return conditional_ccn_filter(active_subtype_filter(orgs, rules))


def priority(subtype_col="subtype"):
    """1 for skilled nursing rows, 2 for assisted living rows."""
    return F.when(F.col(subtype_col) == SNF, F.lit(1)).otherwise(F.lit(2))


def priority_union(orgs: DataFrame) -> DataFrame:
    """Skilled nursing and assisted living facilities as one frame.

    ``branch`` ranks every SNF row before every ALF row; ties between rows of
    one branch fall back to row order (``_ord``).
    """
    kept = edge_facilities(orgs)
    snf = kept.filter(F.col("subtype") == SNF).withColumn("branch", F.lit(1))
    alf = kept.filter(F.col("subtype") == ALF).withColumn("branch", F.lit(2))
    return snf.unionByName(alf)


FACILITY_FIELDS = (
    "external_id", "name", "ccn", "facility_type", "street", "city", "state", "zip",
    "phone", "npi", "website", "beds", "address", "unique_address",
)


def in_scope_facilities(orgs: DataFrame, rules: ScopeRules = DEFAULT_RULES) -> DataFrame:
    """Clean facility records in the target's field layout, plus ``priority``."""
    facilities = state_allowlist_filter(edge_facilities(orgs, rules), rules=rules)
    zip_clean = S.standardize_zip(F.col("zip"))
    address = S.compose_address(F.col("street"), F.col("city"), F.col("state"), zip_clean)
    return facilities.select(
        "external_id",
        "name",
        F.coalesce("ccn", F.lit("")).alias("ccn"),
        recode_subtype(F.col("subtype")).alias("facility_type"),
        "street",
        "city",
        "state",
        zip_clean.alias("zip"),
        S.standardize_phone(F.col("phone")).alias("phone"),
        S.standardize_npi(F.col("npi")).alias("npi"),
        F.coalesce("website", F.lit("")).alias("website"),
        F.coalesce("beds", F.lit("")).alias("beds"),
        address.alias("address"),
        address.alias("unique_address"),
        priority().alias("priority"),
        ORD,
    )


def distinct_parent_ids(orgs: DataFrame) -> DataFrame:
    """Distinct non-null network ids named by active in-scope facilities."""
    return (
        active_subtype_filter(orgs)
        .select("network_id").where(F.col("network_id").isNotNull())
        .distinct()
    )


def parent_company_discovery(orgs: DataFrame) -> DataFrame:
    """Organisation rows that some active in-scope facility names as parent.

    The parent ids are aggregated to distinct keys before the semi-join, so a
    company that parents many facilities costs one key, not one row each.
    """
    parents = distinct_parent_ids(orgs).withColumnRenamed("network_id", "external_id")
    return orgs.join(parents, "external_id", "left_semi")


COMPANY_FIELDS = (
    "external_id", "name", "street", "city", "state", "zip", "phone", "website",
    "country", "hq_address",
)


def company_projection(orgs: DataFrame) -> DataFrame:
    """Clean company records: merged street, constant country, HQ address."""
    companies = state_allowlist_filter(parent_company_discovery(orgs))
    zip_clean = S.standardize_zip(F.col("zip"))
    return companies.select(
        "external_id",
        "name",
        S.merge_street_lines(F.col("street"), F.col("street2")).alias("street"),
        "city",
        "state",
        zip_clean.alias("zip"),
        S.standardize_phone(F.col("phone")).alias("phone"),
        F.coalesce("website", F.lit("")).alias("website"),
        F.lit(COUNTRY).alias("country"),
        S.compose_address(F.col("street"), F.col("city"), F.col("state"), zip_clean).alias("hq_address"),
        ORD,
    )


def roles_in_allowed_states(people: DataFrame, orgs: DataFrame) -> DataFrame:
    """In-scope roles whose employer is an organisation in an allowed state.

    The employers are not made distinct: a semi-join needs no distinct keys,
    and adaptive execution can split a hot employer's roles only where the
    other side is no aggregate on the same key.
    """
    employers = state_allowlist_filter(orgs).select(F.col("external_id").alias("employer_id"))
    return firm_type_filter(people).join(employers, "employer_id", "left_semi")


def contact_survivorship(people: DataFrame) -> DataFrame:
    """One row per person: each field's first non-null value in row order.

    ``min_by`` over the row position is a plain aggregate, so Spark combines it
    map-side; no person's rows are ever gathered in one place.
    """
    def first_known(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ORD))).alias(c)

    return (
        firm_type_filter(people)
        .where(F.col("person_id").isNotNull())
        .groupBy(F.col("person_id").alias("external_id"))
        .agg(
            first_known("first_name"), first_known("last_name"),
            first_known("title"), first_known("email"),
            F.min(ORD).alias(ORD),
        )
    )
