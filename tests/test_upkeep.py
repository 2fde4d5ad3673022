"""The upkeep reports against plain-Python restatements of their rules, row by row."""

import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from synclane.operators import scope
from synclane.operators.match import match_contacts
from synclane.plans import audit, checks, relink, upkeep
from synclane.plans import entity as P
from synclane.plans.contacts import new_contacts
from synclane.plans.edge import EdgePlan
from synclane.sources.sinks import output_dir, stage
from synclane.sources.tables import CRM_COMPANIES, ORD, ORG_MASTER, Inputs, load_inputs, read_table, table_path
from tests.conftest import data_dir
from tests.scenario import write_tables
from tests.test_plans_brute_force import (
    COMPARE, FIRM_TYPES, STATES, canon, email_key, expected_company_plan, expected_contact_plan, expected_edge_plan, plan_rows,
    std_npi, std_phone, std_zip, strip, to_key,
)

FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.001"])
# Legal forms that end company names.
SUFFIXES = {"inc", "llc", "corp", "corporation", "co", "company", "ltd", "lp", "llp", "pllc", "pc"}


def rows_of(root, table):
    return pq.read_table(table_path(root, table)).to_pylist()


def name_key(name):
    if name is None:
        return None
    s = re.sub("[.,]", "", name.lower().replace("&", " and "))
    words = "".join(c if c.isalpha() or c.isdecimal() or c.isspace() else " " for c in s).split()
    while len(words) > 1 and words[-1] in SUFFIXES:
        words.pop()
    return " ".join(words) or None


def got(df, *cols):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def accepted(proposals):
    """(external_id, record_id, rank) with whether each is the first for its record."""
    best = {}
    for ext, rec, rank in proposals:
        best[rec] = min(best.get(rec, (rank, ext)), (rank, ext))
    return [(ext, rec, rank, best[rec] == (rank, ext)) for ext, rec, rank in proposals]


def facility_proposals(root):
    def evidence(r):
        name, zip_code = name_key(r["name"]), std_zip(r["zip"])
        code = canon(r["ccn"], "code")
        return [code if code != "0" else None, std_npi(r["npi"]),
                (name, zip_code) if name is not None and zip_code not in (None, "00000") else None]

    records = [(t["record_id"], evidence(t)) for t in rows_of(root, "crm_facilities") if to_key(t["external_id"]) is None]
    new = {}
    for r in plan_rows(root):
        if r["record_id"] is None:
            new.setdefault(r["external_id"], r["source"])
    out = []
    for ext, source in new.items():
        mine = evidence(source)
        found = [(kind, rec) for rec, theirs in records for kind in range(3) if mine[kind] is not None and mine[kind] == theirs[kind]]
        if found:
            out.append((ext, min(found)[1], min(found)[0]))
    return accepted(out)


@FOLDERS
def test_relinked_facilities(spark, folder):
    root = data_dir(folder)
    inputs = load_inputs(spark, root)
    pairs = stage(relink.relink_facilities(inputs))
    expected = Counter((e, r, ("ccn", "npi", "name_zip")[kind], ok) for e, r, kind, ok in facility_proposals(root))
    assert got(pairs, "external_id", "record_id", "evidence", "accepted") == expected
    linked = replace(inputs, facilities=relink.with_external_ids(inputs.facilities, pairs.where("accepted")))
    again = P.facility_plan(linked).where("action = 'insert'").join(pairs.where("accepted"), "external_id", "left_semi")
    assert again.isEmpty()


def test_a_renamed_company_is_found_and_the_best_proposal_accepted(spark):
    # Made-up companies: all but the last two share a ZIP code with a record.
    source = [(1, "Oakwood Care Group LLC", "02134"), (2, "Oakwood Care Groups", "02134"), (3, "Pine", "02134"), (4, "Ab", "99999"),
              (5, "Oakwood Care Grp", None)]
    orgs = [(i, n, "Corporation", "Active", None, "1 St", None, "B", "MA", z, None, None, None, None, None, None) for i, n, z in source]
    orgs += [(10 + i, "F", "Assisted Living Facility", "Active", None, "1 St", None, "B", "MA", "1", None, None, None, None, i, None)
             for i, _, _ in source]
    records = [(7, None, "OAKWOOD CARE GROUP"), (8, "x", "Oakwod Care Group"), (9, "", "Pines"), (6, "3", "Pine"), (5, None, "ab")]
    def ordered(df):
        return df.withColumn(ORD, F.struct(F.lit(0).alias("part"), F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))

    companies = [(r, e, n, None, None, None, "2134.0", None, None, None, None, None, None, None) for r, e, n in records]
    inputs = Inputs(ordered(spark.createDataFrame(orgs, ORG_MASTER)), None, None, ordered(spark.createDataFrame(companies, CRM_COMPANIES)))
    found = {r.external_id: (r.record_id, round(r.similarity, 3), r.accepted) for r in relink.relink_companies(inputs).collect()}
    assert found == {1: (7, 1.0, True), 2: (7, round(16 / 17, 3), False), 4: (5, 1.0, True)}


@FOLDERS
def test_relinked_companies(spark, folder):
    root = data_dir(folder)

    def runs(key):
        return {key[i:i + 3] for i in range(max(len(key) - 2, 1))}

    new = {r[0] for r in expected_company_plan(root) if r[2] == "insert"}
    source = {}
    for o in rows_of(root, "org_master"):
        if o["external_id"] in new and o["state"] in STATES:
            source.setdefault(o["external_id"], (name_key(o["name"]), std_zip(o["zip"])))
    records = [(t["record_id"], name_key(t["name"]), std_zip(t["zip"])) for t in rows_of(root, "crm_companies") if to_key(t["external_id"]) is None]
    out = []
    for ext, (key, zip_code) in source.items():
        found = []
        for rec, theirs, place in records:
            if key is None or theirs is None:
                continue
            share = len(runs(key) & runs(theirs)) / len(runs(key) | runs(theirs))
            if key == theirs or share >= 0.5 and zip_code == place and place not in (None, "00000"):
                found.append((key != theirs, -share, rec))
        if found:
            best = min(found)
            out.append((ext, best[2], best[:2]))
    expected = Counter((e, r, -rank[1], ok) for e, r, rank, ok in accepted(out))
    assert got(relink.relink_companies(load_inputs(spark, root)), "external_id", "record_id", "similarity", "accepted") == expected


@FOLDERS
def test_linked_contacts(spark, folder):
    root = data_dir(folder)
    contacts = {c["record_id"]: c for c in rows_of(root, "crm_contacts")}
    by_email = [(p, rec) for p, rec, by, *_ in expected_contact_plan(root) if by == "email"]
    first = {}
    for person, rec in sorted(by_email):
        first.setdefault(rec, person)
    status = {p: "other_id" if to_key(contacts[rec]["external_id"]) is not None else "shared" if first[rec] != p else "link" for p, rec in by_email}
    ids = {rec: p for p, rec in by_email if status[p] == "link"}
    changed = [{**c, "external_id": str(ids.get(c["record_id"], c["external_id"]))} for c in contacts.values()]
    counts = Counter((rec, action) for kind, rec, _, action, _ in expected_edge_plan(root, {"crm_contacts": changed}) if kind != "Facility-Company")
    expected = Counter(
        (p, rec, status[p], *((counts[rec, "add"], counts[rec, "remove"]) if status[p] == "link" else (None, None))) for p, rec in by_email)
    inputs = load_inputs(spark, root)
    people = stage(relink.link_contacts(inputs))
    assert got(people, *people.columns) == expected
    linked = people.where("status = 'link'")
    again = match_contacts(scope.contact_survivorship(inputs.people), relink.with_external_ids(inputs.contacts, linked))
    kept = again.where("matched_by = 'id'").select("external_id", "record_id").join(linked, ["external_id", "record_id"], "left_semi")
    assert kept.count() == linked.count()


def links_of(root):
    links = set()
    for kind, table, col in (("Facility-Company", "crm_facilities", "company_ids"), ("Contact-Facility", "crm_contacts", "facility_ids"),
                             ("Contact-Company", "crm_contacts", "company_ids")):
        for t in rows_of(root, table):
            links |= {(kind, t["record_id"], to_key(x)) for x in (t[col] or "").split(";") if to_key(x) is not None}
    return links


ENDS = {"Facility-Company": ("facility", "company"), "Contact-Facility": ("contact", "facility"), "Contact-Company": ("contact", "company")}


def is_protected(entity, t):
    if entity == "facility":
        return t["status_a"] in ("Customer", "Prospect") or t["status_b"] in ("Customer", "Prospect")
    return entity == "company" and any((t[c] or 0) > 0 for c in ("customers_a", "customers_b", "prospects_a", "prospects_b"))


@FOLDERS
def test_merged_records(spark, folder):
    root = data_dir(folder)
    links, expected, standard = links_of(root), Counter(), {}
    for entity, table in (("facility", "crm_facilities"), ("company", "crm_companies"), ("contact", "crm_contacts")):
        groups = {}
        for t in rows_of(root, table):
            if to_key(t["external_id"]) is not None:
                groups.setdefault(to_key(t["external_id"]), []).append(t)
        for key, (*extra, kept) in groups.items():
            for t in extra:
                old, new = t["record_id"], kept["record_id"]
                moved = sum((k, new, b) not in links for k, a, b in links if a == old and ENDS[k][0] == entity)
                moved += sum((k, a, new) not in links for k, a, b in links if b == old and ENDS[k][1] == entity)
                guarded = is_protected(entity, t) or is_protected(entity, kept)
                expected[entity, old, new, key, guarded, moved] += 1
                if not guarded:
                    standard[entity, old] = new
    plan = upkeep.merge_duplicate_records(spark, root)
    assert got(plan, *plan.columns) == expected
    out = output_dir(spark, "merge_duplicate_records")
    changes = [(r.edge_type, int(r.record_id), int(r.association_id), r.action) for r in spark.read.csv(f"{out}/link_changes", header=True).collect()]
    moved = {(k, standard.get((ENDS[k][0], a), a), standard.get((ENDS[k][1], b), b)) for k, a, b in links}
    assert len(changes) == len(set(changes))
    assert (links - {c[:3] for c in changes if c[3] == "remove"}) | {c[:3] for c in changes if c[3] == "add"} == moved
    assert spark.read.parquet(f"{out}/review").count() == sum(n for k, n in expected.items() if k[4])


@FOLDERS
def test_new_contacts(spark, folder):
    root = data_dir(folder)
    roles, details = rows_of(root, "person_roles"), rows_of(root, "person_details")
    expected = Counter()
    for person, _, _, action, *_ in expected_contact_plan(root):
        if action != "insert":
            continue
        mine = [r for r in roles if r["person_id"] == person and r["firm_type"] in FIRM_TYPES]
        more = [r for r in details if r["person_id"] == person]
        p = {f: next((r[f] for r in mine if r[f] is not None), None) for f in ("first_name", "last_name", "title", "email")}
        p |= {f: next((r[f] for r in more if r[f] is not None), None)
              for f in ("department", "position_level", "standard_title", "direct_phone", "mobile_phone")}
        phones = [std_phone(p.pop("direct_phone")), std_phone(p.pop("mobile_phone"))]
        phone = next((x for x in phones if x and re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", x)), None)
        job = next((r for r in mine if r["employer_id"] is not None), {})
        mail = strip(p["email"]) or ""
        errors = ["missing_name"] if not strip(p["first_name"]) or not strip(p["last_name"]) else []
        errors += ["missing_email"] if not mail else []
        errors += ["bad_email"] if mail and not re.fullmatch(r"[^@]+@[^@\s.]+(\.[^@\s.]+)+", mail) else []
        errors += ["bad_phone"] if phone is None and any(phones) else []
        expected[(person, *p.values(), phone, job.get("employer_id"), job.get("employer_name"), not errors, tuple(errors))] += 1
    contacts = new_contacts(load_inputs(spark, root), read_table(spark, table_path(root, "person_details"), "person_details"))
    assert got(contacts, *contacts.columns) == expected


@FOLDERS
def test_audit_log_and_undo(spark, folder):
    root = data_dir(folder)
    targets = {t["record_id"]: t for t in rows_of(root, "crm_facilities")}
    expected = Counter((r["record_id"], f, r["external_id"], targets[r["record_id"]][f], r["source"][f], targets[r["record_id"]]["last_modified"])
                       for r in plan_rows(root) if r["action"] == "update" and r["reject"] is None for f in r["changed"])
    inputs = load_inputs(spark, root)
    plans = {e: stage(p) for e, p in upkeep.entity_plans(inputs).items()}
    log = stage(audit.overwritten_values(plans, inputs))
    assert got(log.where("entity = 'facility'"), *log.columns[1:]) == expected
    assert log.count() == sum(P.loadable(p, "update").agg(F.sum(F.size("changed_fields"))).first()[0] or 0 for p in plans.values())
    undo = audit.undo_batch(plans["facility"], inputs.facilities, "facility").collect()
    assert undo and all(r[f] == targets[r.record_id][f] for r in undo for f, _ in COMPARE)


def test_who_changed_a_value(spark):
    # Made-up values: field, last delivery's, the target's and the source's.
    cases = [("name", "A", "B", "A ", "keep"), ("name", "A", "A", "B", "write"), ("name", "A", "B", "C", "review"), ("zip", "2134", "02134.0", "1", "write"),
             ("phone", None, "1", "None", "keep"), ("beds", "7.0", "8", "7", "keep"), ("city", None, "x", "y", "review")]
    log = spark.createDataFrame([("facility", i, f, i, old, new) for i, (f, _, old, new, _) in enumerate(cases)],
                                "entity string, record_id bigint, field string, external_id bigint, old_value string, new_value string")
    last = spark.createDataFrame([("facility", i, f, v) for i, (f, v, *_) in enumerate(cases[:-1])],
                                 "entity string, external_id bigint, field string, value string")
    decided = {r.record_id: r.decision for r in audit.merge_edits(log, last).collect()}
    assert [decided[i] for i in range(len(cases))] == [c[-1] for c in cases]


@FOLDERS
def test_retired_facilities(spark, folder):
    root = data_dir(folder)
    kept, first = {r["external_id"] for r in plan_rows(root)}, {}
    for o in rows_of(root, "org_master"):
        first.setdefault(o["external_id"], o)
    linked = Counter(b for k, _, b in links_of(root) if k == "Contact-Facility")
    expected = Counter()
    for t in rows_of(root, "crm_facilities"):
        key = to_key(t["external_id"])
        if key in first and key not in kept:
            o = first[key]
            snf = o["subtype"] == "Skilled Nursing Facility"
            reason = ("subtype" if not snf and o["subtype"] != "Assisted Living Facility" else "status" if o["status"] != "Active"
                      else "ccn" if snf and not o["ccn"] else "state")
            expected[t["record_id"], key, t["name"], reason, o["status"], is_protected("facility", t), linked[t["record_id"]]] += 1
    report = checks.retired_facilities(load_inputs(spark, root))
    assert got(report, *report.columns) == expected
    assert folder == "odd" or {k[3] for k in expected} == {"subtype", "status", "ccn", "state"}


@FOLDERS
def test_contact_link_review(spark, folder):
    root = data_dir(folder)
    names = {("Contact-Facility", t["record_id"]): t["name"] for t in rows_of(root, "crm_facilities")}
    names |= {("Contact-Company", t["record_id"]): t["name"] for t in rows_of(root, "crm_companies")}
    people = {t["record_id"]: t for t in rows_of(root, "crm_contacts")}
    key = {t["record_id"] for t in rows_of(root, "crm_contact_status") if {t["status_a"], t["status_b"]} & {"Customer", "Prospect"}}
    plan = [c for c in expected_edge_plan(root) if c[0] != "Facility-Company"]
    actions = {}
    for kind, rec, _, action, _ in plan:
        actions.setdefault((kind, rec), set()).add(action)
    expected = Counter()
    for kind, rec, far, action, tier in plan:
        p, done = people[rec], actions[kind, rec]
        name = None if None in (p["first_name"], p["last_name"]) else f"{p['first_name']} {p['last_name']}"
        change = "CHANGE" if len(done) > 1 else {"add": "NEW", "remove": "REMOVAL"}[action]
        expected[kind, rec, far, action, name, p["title"], names.get((kind, far)), change, rec in key, "protected" if rec in key else tier] += 1
    review = upkeep.contact_link_review(spark, root)
    assert got(review, *review.columns) == expected
    assert spark.read.parquet(f"{output_dir(spark, 'contact_link_review')}/review").count() == sum(k[-1] == "protected" for k in expected)


@FOLDERS
def test_rule_preview(spark, folder):
    root = data_dir(folder)
    fewer = [c for c in COMPARE if c[0] not in ("website", "beds")]
    plans = [{r["order"][1]: r for r in p} for p in (plan_rows(root), plan_rows(root, ("Active", "Pending"), STATES | {"PR"}, fewer))]
    expected = Counter()
    for pos, o in enumerate(rows_of(root, "org_master")):
        a, b = [(p[pos]["action"], p[pos]["reject"]) if pos in p else ("out_of_scope", None) for p in plans]
        if a != b:
            expected[(o["external_id"], *a, *b)] += 1
    preview = upkeep.preview_rule_change(spark, root)
    assert got(preview, *preview.columns) == expected and expected
    assert checks.rule_change(load_inputs(spark, root), scope.DEFAULT_RULES).isEmpty()


@FOLDERS
def test_refreshed_company_counts(spark, folder):
    root = data_dir(folder)
    status = {t["record_id"]: t for t in rows_of(root, "crm_facilities")}
    counts = {}
    for kind, a, b in links_of(root):
        if kind == "Facility-Company":
            for side in "ab":
                word = {"Customer": "customers_", "Prospect": "prospects_"}.get(status[a][f"status_{side}"])
                if word:
                    counts.setdefault(b, Counter())[word + side] += 1
    cols = ("customers_a", "customers_b", "prospects_a", "prospects_b")
    companies = rows_of(root, "crm_companies")
    renewed = [{**t, **{c: counts.get(t["record_id"], {}).get(c, 0) for c in cols}} for t in companies]
    before = {c[:4]: c[4] for c in expected_edge_plan(root)}
    moved = Counter(c[2] for c in expected_edge_plan(root, {"crm_companies": renewed}) if c[0] != "Contact-Facility" and before[c[:4]] != c[4])
    expected = Counter(
        (t["record_id"], *[n[c] for c in cols], is_protected("company", t), is_protected("company", n), moved[t["record_id"]])
        for t, n in zip(companies, renewed) if any((t[c] or 0) != n[c] for c in cols))
    inputs = load_inputs(spark, root)
    stale = checks.stale_company_counts(inputs)
    assert got(stale, *stale.columns) == expected
    refreshed = inputs.companies.drop(*cols).join(checks.company_counts(inputs), "record_id")
    assert checks.stale_company_counts(replace(inputs, companies=stage(refreshed))).isEmpty()


def test_updates_meet_their_old_values_once(spark, scratch, monkeypatch):
    read, target_of = [], audit.target_of
    monkeypatch.setattr(audit, "target_of", lambda inputs, entity: read.append(entity) or target_of(inputs, entity))
    log = upkeep.update_audit_log(spark, write_tables(spark, scratch))
    assert sorted(read) == sorted(audit.COMPARE)
    assert ("facility", 12, "name", 2, "Birch", "Birch House", None) in [tuple(r) for r in log.collect()]


def test_contact_plans_store_no_row_position(spark, scratch):
    assert ORD not in P.contact_plan(load_inputs(spark, write_tables(spark, scratch))).columns
