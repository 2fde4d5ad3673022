"""Reading the five input tables with their declared schemas and row order.

Rules that keep the first or last of several rows follow the order in which
rows are stored, so every table gains an ``_ord`` column, which sorts like (part file, row within it). It
comes from Parquet's row index, is computed during the scan and never needs a
global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORD = "_ord"

ORG_MASTER = T.StructType([
    T.StructField("external_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ccn", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("street2", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("npi", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("beds", T.StringType()),
    T.StructField("network_id", T.LongType()),
    T.StructField("network_name", T.StringType()),
])

PERSON_ROLES = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("firm_type", T.StringType()),
    T.StructField("employer_id", T.LongType()),
    T.StructField("employer_name", T.StringType()),
])

CRM_FACILITIES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("facility_type", T.StringType()),
    T.StructField("ccn", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("npi", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("beds", T.StringType()),
    T.StructField("status_a", T.StringType()),
    T.StructField("status_b", T.StringType()),
    T.StructField("company_ids", T.StringType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])

CRM_COMPANIES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("customers_a", T.LongType()),
    T.StructField("customers_b", T.LongType()),
    T.StructField("prospects_a", T.LongType()),
    T.StructField("prospects_b", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])

CRM_CONTACTS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("facility_ids", T.StringType()),
    T.StructField("company_ids", T.StringType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])

PERSON_DETAILS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("department", T.StringType()),
    T.StructField("position_level", T.StringType()),
    T.StructField("standard_title", T.StringType()),
    T.StructField("direct_phone", T.StringType()),
    T.StructField("mobile_phone", T.StringType()),
])

CRM_CONTACT_STATUS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("status_a", T.StringType()),
    T.StructField("status_b", T.StringType()),
])

SCHEMAS = {
    "org_master": ORG_MASTER,
    "person_roles": PERSON_ROLES,
    "crm_facilities": CRM_FACILITIES,
    "crm_companies": CRM_COMPANIES,
    "crm_contacts": CRM_CONTACTS,
    "person_details": PERSON_DETAILS,
    "crm_contact_status": CRM_CONTACT_STATUS,
}

# The tables that a reconciliation reads, in the order of ``Inputs``; the others serve single jobs.
SOURCE_TABLES = ("org_master", "person_roles")
INPUT_TABLES = (*SOURCE_TABLES, "crm_facilities", "crm_companies", "crm_contacts")


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Select the declared columns by name, failing on missing or mistyped ones.

    Integer columns stored with a narrower integer type are widened.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {missing}")
    cols = []
    for f in declared.fields:
        have = actual[f.name]
        if have == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.LongType) and isinstance(have, (T.IntegerType, T.ShortType, T.ByteType)):
            cols.append(F.col(f.name).cast("bigint").alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType) and isinstance(have, T.TimestampType):
            cols.append(F.col(f.name).cast("timestamp_ntz").alias(f.name))
        else:
            raise SchemaMismatch(f"{table}.{f.name}: expected {f.dataType.simpleString()}, found {have.simpleString()}")
    extra = [F.col(c) for c in df.columns if c == ORD]
    return df.select(*cols, *extra)


def row_position(row: Column | None = None) -> Column:
    """Stored position of a scanned row: (part number, file path, row index).

    Part files sort by their number, not by its text, so part 99,999 comes
    before part 100,000. A table stored as one file has no part number and
    sorts by row index alone. Each row carries its own position, so reading
    many files needs no list of them, no join and no extra pass. The streaming
    reader uses the same positions. ``row`` replaces Parquet's row index for files
    of another format; it must grow along each file.
    """
    number = F.regexp_extract(F.col("_metadata.file_name"), r"(?i)^part-(\d{1,18})", 1)
    return F.struct(
        F.when(number != "", number.cast("bigint")).otherwise(F.lit(-1).cast("bigint")).alias("part"),
        F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.row_index") if row is None else row).alias("row"),
    )


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``_ord``, the stored position of each row of a Parquet scan."""
    return df.withColumn(ORD, row_position())


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one input table with its declared schema and row order."""
    df = spark.read.parquet(path)
    return check_schema(with_row_order(df), SCHEMAS[table], table)


@dataclass(frozen=True)
class Inputs:
    """The source feeds and, unless absent, the target snapshots."""

    orgs: DataFrame
    people: DataFrame
    facilities: DataFrame | None = None
    companies: DataFrame | None = None
    contacts: DataFrame | None = None

    @property
    def has_targets(self) -> bool:
        return self.facilities is not None


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load_inputs(spark: SparkSession, root: str, with_targets: bool = True) -> Inputs:
    """Load the five tables stored as ``<root>/<table>.parquet``.

    ``with_targets=False`` states explicitly that no target snapshot exists.
    """
    def read(t: str) -> DataFrame:
        return read_table(spark, table_path(root, t), t)

    if not with_targets:
        return Inputs(read("org_master"), read("person_roles"))
    return Inputs(
        read("org_master"), read("person_roles"),
        read("crm_facilities"), read("crm_companies"), read("crm_contacts"),
    )
