"""Which matched records really changed?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from synclane.functions.standardize import canonical

# Compared fields per entity, in report order, with their canonical kind.
FACILITY_COMPARE = (
    ("name", "text"), ("street", "text"), ("city", "text"), ("state", "text"),
    ("zip", "code"), ("phone", "text"), ("npi", "number"), ("website", "text"),
    ("beds", "number"), ("ccn", "code"),
)
COMPANY_COMPARE = (
    ("name", "text"), ("street", "text"), ("city", "text"), ("state", "text"),
    ("zip", "code"), ("phone", "text"), ("website", "text"),
)
CONTACT_COMPARE = (
    ("first_name", "text"), ("last_name", "text"), ("title", "text"), ("email", "text"),
)


def changed_fields(fields: Sequence[tuple[str, str]], prefix: str = "t_") -> Column:
    """Names of the fields whose canonical source and target values differ.

    The source value sits in column ``f`` and the target value in
    ``prefix + f``. Canonical values are never null, so ``!=`` is two-valued.
    The list is a concatenation of one-element arrays, which keeps the whole
    comparison inside generated code (a lambda-based filter would not be).
    """
    none = F.array().cast("array<string>")
    parts = [
        F.when(canonical(F.col(f), kind) != canonical(F.col(prefix + f), kind), F.array(F.lit(f))).otherwise(none)
        for f, kind in fields
    ]
    return F.concat(*parts)
