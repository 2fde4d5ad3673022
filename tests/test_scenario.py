"""End-to-end expectations on the small scenario."""

import pytest

from synclane.operators import edges as E
from synclane.operators.review import transition_review
from synclane.plans import jobs
from synclane.plans.edge import EdgePlan
from synclane.sources.tables import SCHEMAS, load_inputs
from tests.scenario import FACILITIES, TABLES, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("scenario")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_facility_plan(spark, root):
    got = rows(jobs.facility_sync_plan(spark, root), "external_id", "action", "reject_reason", "record_id")
    assert got == [
        (1, "unchanged", None, 11),
        (2, "update", None, 12),
        (3, "insert", "duplicate_key", None),
        (4, "insert", None, None),
        (5, "insert", "missing_key", None),
    ]
    changed = {r["external_id"]: r["changed_fields"] for r in jobs.facility_sync_plan(spark, root).collect()}
    assert changed[2] == ["name"] and changed[1] == [] and changed[4] is None


def test_company_plan(spark, root):
    got = rows(jobs.company_sync_plan(spark, root), "external_id", "action", "record_id")
    assert got == [(100, "unchanged", 21), (200, "unchanged", 22), (300, "insert", None)]


def test_contact_plan(spark, root):
    got = rows(jobs.contact_sync_plan(spark, root), "external_id", "matched_by", "action", "record_id")
    assert got == [(501, "id", "unchanged", 31), (502, "email", "update", 32), (503, None, "insert", None)]
    survivors = {r["external_id"]: r for r in jobs.contact_survivorship(spark, root).collect()}
    assert survivors[501]["title"] == "Director" and survivors[501]["email"] == "a@example.com"


def test_edge_plan(spark, root):
    got = rows(jobs.edge_sync_plan(spark, root), "edge_type", "record_id", "association_id", "action", "tier")
    assert got == [
        ("Contact-Company", 31, 22, "add", "standard"),
        ("Contact-Facility", 31, 12, "add", "standard"),
        ("Facility-Company", 12, 21, "remove", "protected"),
        ("Facility-Company", 12, 22, "add", "standard"),
        ("Facility-Company", 17, 22, "remove", "protected"),
        ("Facility-Company", 18, 21, "add", "protected"),
    ]


def test_pending(spark, root):
    got = rows(jobs.pending_edges(spark, root), "edge_type", "src_external_id", "dst_external_id")
    assert got == [
        ("Contact-Company", 502, 100),
        ("Contact-Facility", 502, 1),
        ("Contact-Facility", 503, 100),
        ("Facility-Company", 3, 100),
        ("Facility-Company", 4, 100),
    ]


def test_review(spark, root):
    got = rows(jobs.transition_review(spark, root), "record_id", "transition_type", "old_company_name", "new_company_name")
    assert got == [
        (12, "COMPANY REMOVAL", "North Group", ""),
        (17, "COMPANY REMOVAL", "South Group", ""),
        (18, "NEW COMPANY", "", "North Group"),
    ]


def test_review_change_when_prospect(spark, tmp_path):
    facilities = [tuple("Prospect" if (i == 13 and r[0] == 12) else v for i, v in enumerate(r)) for r in FACILITIES]
    root = write_tables(spark, str(tmp_path), {**TABLES, "crm_facilities": facilities})
    got = rows(jobs.classify_transitions(spark, root), "record_id", "transition_type", "old_company_id", "new_company_id")
    assert (12, "COMPANY CHANGE", 21, 22) in got


def test_summary_and_manifest(spark, root):
    summary = {r["entity"]: r for r in jobs.sync_summary(spark, root).collect()}
    assert (summary["facility"]["new_records"], summary["facility"]["update_records"]) == (1, 1)
    # New: company 300, facility 4, contact 503. Updates: facility 2, contact 502.
    assert summary["total"]["total_records"] == 5
    assert summary["total"]["update_share_pct"] == 40.0
    assert summary["edge:Facility-Company"]["desired_edges"] == 5
    manifest = rows(jobs.import_manifest(spark, root), "seq", "kind", "batch", "row_count")
    assert manifest[:3] == [(1, "new", "company", 1), (2, "new", "facility", 1), (3, "new", "contact", 1)]
    assert manifest[6:9] == [(7, "remove", "Facility-Company", 2), (8, "remove", "Contact-Facility", 0),
                             (9, "remove", "Contact-Company", 0)]
    assert len(manifest) == 12
    assert [r[0] for r in (rows(jobs.import_manifest(spark, root), "step", "seq"))] == [1] * 3 + [2] * 3 + [3] * 6


def test_review_of_an_unreadable_external_id(spark, tmp_path):
    facilities = [tuple("n/a" if (i == 1 and r[0] == 18) else v for i, v in enumerate(r)) for r in FACILITIES]
    labels = jobs.format_review_labels(spark, write_tables(spark, str(tmp_path), {**TABLES, "crm_facilities": facilities}))
    assert (18, None) in rows(labels, "record_id", "external_label")
    transitions = spark.createDataFrame([(18, None, 21, "NEW COMPANY")], "record_id bigint, old_company_id bigint, new_company_id bigint, transition_type string")
    inputs = load_inputs(spark, str(tmp_path))
    sheet = transition_review(transitions, inputs.facilities, inputs.companies).first()
    assert (sheet.facility_external_id, sheet.old_company_name, sheet.new_company_name) == ("", "", "North Group")


def test_enriched_companies_keep_their_columns(spark, root):
    enriched = {r["record_id"]: r.asDict() for r in jobs.enrich_matched_records(spark, root).collect()}
    assert list(enriched[21]) == [f.name for f in SCHEMAS["crm_companies"].fields] + ["src_external_id", "src_name", "src_state", "src_zip", "src_phone"]
    assert enriched[21]["external_id"] == "100" and enriched[21]["zip"] == "2110.0"
    assert [enriched[21][c] for c in ("src_external_id", "src_name", "src_state", "src_zip", "src_phone")] == [
        100, "North Group", "MA", "02110", "(617) 555-0100"]
    assert enriched[29]["src_external_id"] is None and enriched[29]["name"] == "Hand-made"


def test_full_sync_counts_and_rerun(spark, root):
    first = dict((r["output"], r["rows"]) for r in jobs.full_sync(spark, root).collect())
    again = dict((r["output"], r["rows"]) for r in jobs.full_sync(spark, root).collect())
    assert first == again
    assert first["facility_new"] == 1 and first["edge_changes"] == 6 and first["rejects"] == 2


def test_apply_edges_keeps_protected_changes(spark, root):
    got = dict((r["record_id"], r["company_ids"]) for r in jobs.apply_edge_changes(spark, root).collect())
    # 12 gains 22 (standard) and keeps 21, whose removal waits for review.
    assert got[12] == "21;22" and got[11] == "21;29" and got[17] == "22" and got[18] is None


def test_stored_links_are_short(spark, scratch):
    links = EdgePlan(load_inputs(spark, write_tables(spark, scratch)))
    assert set(links.resolved.columns) == {
        "edge_type", "src_external_id", "dst_external_id", "src_record_id", "dst_record_id", "resolved", "_pos"}
    for frame in (links.resolved, links.current_distinct):
        placed = {(r.edge_type, r._pos is not None) for r in frame.collect()}
        assert placed == {(t, t == E.FACILITY_COMPANY) for t in E.EDGE_TYPES}
