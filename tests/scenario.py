"""A small hand-checked scenario written as the five input tables.

All rows are made up for the tests. Columns that a case does not concern are
equal on both sides after standardisation.
"""

from __future__ import annotations

from synclane.sources.tables import SCHEMAS

SNF = "Skilled Nursing Facility"
ALF = "Assisted Living Facility"


def _org(eid, name, subtype, status, ccn, state, zip_code, network_id):
    return (eid, name, subtype, status, ccn, "1 Main St", None, "Springfield", state, zip_code,
            "6175550100", "1234567893", "www.example.org", "10", network_id, None)


ORGS = [
    _org(1, "Alder", SNF, "Active", "015001", "MA", "02134", 100),
    _org(2, "Birch House", SNF, "Active", "015002", "MA", "02135", 200),
    _org(3, "Cedar", ALF, "Active", "015004", "TX", "75001", 100),
    _org(4, "Dogwood", SNF, "Active", "015004", "TX", "75002", 100),
    _org(5, "Elm", ALF, "Active", None, "TX", "75003", None),
    _org(6, "Fir", SNF, "Active", None, "TX", "75004", 300),
    _org(7, "Gum", SNF, "Closed", "015007", "NY", "10001", 200),
    _org(8, "Hazel", SNF, "Active", "015008", "PR", "00601", 100),
    _org(100, "North Group", "Corporation", "Active", None, "MA", "02110", None),
    _org(200, "South Group", "Corporation", "Active", None, "TX", "75201", None),
    _org(300, "West Group", "Corporation", "Active", None, "CA", "90001", None),
]


def _facility(rid, ext, name, ccn, state, zip_code, status_a, company_ids, facility_type="SNF"):
    return (rid, ext, name, facility_type, ccn, "1 Main St", "Springfield", state, zip_code,
            "(617) 555-0100", "1234567893", "www.example.org", "10", status_a, None, company_ids, None)


FACILITIES = [
    _facility(11, "1.0", "Alder", "15001", "MA", "2134.0", None, "21;29"),
    _facility(12, "2", "Birch", "015002", "MA", "02135", None, "21"),
    _facility(17, "7", "Gum", "015007", "NY", "10001", "Customer", "22"),
    _facility(18, "8", "Hazel", "015008", "PR", "00601", None, None),
]


def _company(rid, ext, name, state, zip_code, customers_a):
    return (rid, ext, name, "1 Main St", "Springfield", state, zip_code, "(617) 555-0100",
            "www.example.org", customers_a, 0, 0, 0, None)


COMPANIES = [
    _company(21, "100", "North Group", "MA", "2110.0", 1),
    _company(22, "200", "South Group", "TX", "75201", 0),
    _company(29, None, "Hand-made", None, None, 0),
]

PEOPLE = [
    (501, "Ann", "Lee", None, "a@example.com", SNF, 1, "Alder"),
    (501, "Ann", "Lee", "Director", "other@example.com", SNF, 2, "Birch House"),
    (502, "Bo", "Kim", "Nurse", "B@Example.com", SNF, 1, "Alder"),
    (503, "Cy", "Ray", "CEO", None, "Skilled Nursing Facility Corporation", 100, "North Group"),
]

CONTACTS = [
    (31, "501", "Ann", "Lee", "Director", "a@example.com", "11", "21", None),
    (32, None, "Bo", "Kim", "Nurse", "b@example.com", None, None, None),
]

TABLES = {
    "org_master": ORGS,
    "person_roles": PEOPLE,
    "crm_facilities": FACILITIES,
    "crm_companies": COMPANIES,
    "crm_contacts": CONTACTS,
}


def write_tables(spark, root: str, tables: dict | None = None) -> str:
    """Write each table as one Parquet file, keeping row order."""
    for name, rows in (tables or TABLES).items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
