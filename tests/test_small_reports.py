"""Counts and lists over the hand-checked scenario, with values worked out by hand."""

import pytest

from synclane.plans import jobs
from synclane.sources.sinks import output_dir
from tests.scenario import FACILITIES, PEOPLE, SNF, TABLES, write_tables
from tests.test_scenario import root, rows

FC, CF, CC = "Facility-Company", "Contact-Facility", "Contact-Company"

EXPECTED = {
    "new_facility_defaults": [(4, "015004", "Facility Onboarding", "Lead")],
    "required_key_rejects": [(5, "insert", None)],
    "import_strategy_summary": [("ALF", "insert", 0), ("ALL", "ALL", 2), ("ALL", "insert", 1), ("ALL", "update", 1),
                                ("SNF", "insert", 1), ("SNF", "update", 1)],
    "cleaning_funnel": [
        ("company", "insert", "none", 1), ("company", "unchanged", "none", 2),
        ("contact", "insert", "none", 1), ("contact", "unchanged", "none", 1), ("contact", "update", "none", 1),
        ("facility", "insert", "duplicate_key", 1), ("facility", "insert", "missing_key", 1), ("facility", "insert", "none", 1),
        ("facility", "unchanged", "none", 1), ("facility", "update", "none", 1)],
    "match_statistics": [("company", "id", 2), ("company", "none", 1), ("contact", "email", 1), ("contact", "id", 1),
                         ("contact", "none", 1), ("facility", "id", 2), ("facility", "none", 3)],
    "enrich_edge_status": [(1, 100, "None", "None", 1, 0, 0, 0), (2, 200, "None", "None", 0, 0, 0, 0), (3, 100, "None", "None", 1, 0, 0, 0),
                           (4, 100, "None", "None", 1, 0, 0, 0), (8, 100, "None", "None", 1, 0, 0, 0)],
    "edge_resolution_statistics": [(CC, 3, 2, 2), (CF, 4, 2, 2), (FC, 5, 3, 3)],
    "edge_change_statistics": [(CC, "add", 1, 1, 0, 1), (CC, "remove", 0, 0, 0, 0), (CF, "add", 1, 1, 0, 1), (CF, "remove", 0, 0, 0, 0),
                               (FC, "add", 2, 2, 1, 1), (FC, "remove", 3, 2, 2, 0)],
    "transition_counts": [("COMPANY REMOVAL", 2), ("NEW COMPANY", 1)],
    "touched_records": [(12,), (17,), (18,)],
    "orphan_target_records": [],
    "validate_contact_fields": [(501, True, []), (502, True, []), (503, False, ["missing_email"])],
    "bootstrap_edge_export": [(CC, 3), (CF, 4), (FC, 5)],
    "matched_entity_snapshot": [("company", 3), ("contact", 3), ("facility", 5)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, root, name):
    report = getattr(jobs, name)(spark, root)
    assert rows(report, *report.columns) == EXPECTED[name]


def test_priority_union_numbers_skilled_nursing_first(spark, root):
    assert [r.external_id for r in sorted(jobs.priority_union(spark, root).collect(), key=lambda r: r.seq)] == [1, 2, 4, 8, 3, 5]


def test_next_facility_table(spark, root):
    got = {r.external_id: r for r in jobs.apply_facility_sync(spark, root).collect()}
    assert sorted(got) == ["1.0", "2", "4", "7", "8"]
    assert tuple(got["1.0"]) == (11, "1.0", "Alder", "15001", "2134.0", "(617) 555-0100", "1234567893", "10", "21;29")
    assert (got["2"].record_id, got["2"].name, got["2"].company_ids) == (12, "Birch House", "21")
    assert tuple(got["4"])[1:] == ("4", "Dogwood", "015004", "75002", "(617) 555-0100", "1234567893", "10", None)
    assert got["4"].record_id not in {11, 12, 17, 18}


def test_shared_contacts_lost_ids_and_line_breaks_in_written_batches(spark, tmp_path):
    people = [*PEOPLE, (504, "Bo", "Kim\nJr", "Nurse", " b@example.com", SNF, 1, "Alder"), (505, "A\nB", 'C "D"', None, "", SNF, 1, "Alder")]
    facilities = [tuple("999" if (i == 1 and r[0] == 18) else v for i, v in enumerate(r)) for r in FACILITIES]
    root = write_tables(spark, str(tmp_path), {**TABLES, "person_roles": people, "crm_facilities": facilities})
    assert list(map(tuple, jobs.email_match_conflicts(spark, root).collect())) == [(32, 2, 2, [502, 504])]
    assert list(map(tuple, jobs.orphan_target_records(spark, root).collect())) == [("facility", 18, 999)]
    jobs.contact_sync_plan(spark, root)
    written = spark.read.csv(f"{output_dir(spark, 'contact_sync_plan')}/batches/contact_new", header=True, multiLine=True, escape='"')
    assert sorted((r.external_id, r.first_name, r.last_name) for r in written.collect()) == [("503", "Cy", "Ray"), ("505", "A\nB", 'C "D"')]


def test_batches_in_files_of_one_row(spark, tmp_path):
    more = [(*o[:1], f"N{o[0]}", *o[2:4], f"0160{o[0]}", *o[5:]) for o in TABLES["org_master"][3:4] for o in [(i, *o[1:]) for i in (10, 11, 12)]]
    root = write_tables(spark, str(tmp_path), {**TABLES, "org_master": [*TABLES["org_master"], *more]})
    files = jobs.chunked_batch_export(spark, root, max_rows=1).collect()
    assert sorted((r.batch, r.file_rows) for r in files if r.file_rows) == [("new", 1)] * 4 + [("update", 1)]
    assert len({(r.batch, r.file_name) for r in files}) == len(files)
