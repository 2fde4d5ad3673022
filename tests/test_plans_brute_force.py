"""The entity and link plans against plain-Python restatements of their rules.

The restatement walks the rows one by one in stored order, with dictionaries
for the lookups and first-wins rules, and shares no code with the library. It
runs over the small tables with nulls, repeated rows and repeated keys, and
over the sf0.001 tables.
"""

import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from synclane.plans import entity as P
from synclane.plans.edge import edge_sync_plan
from synclane.sources.tables import load_inputs, table_path
from tests.conftest import data_dir

# The 50 states and DC.
STATES = {
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY",
    "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND",
    "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY", "DC",
}
# Unicode white space: tab to carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.
SPACE = "".join(chr(c) for c in (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
LONG_MAX = 2 ** 63 - 1


def strip(s):
    return None if s is None else s.strip(SPACE)


def digits(s):
    return "".join(ch for ch in s if "0" <= ch <= "9")


def std_phone(s):
    if s is None:
        return None
    d = digits(s)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    if len(d) == 10:
        return f"({d[:3]}) {d[3:6]}-{d[6:]}"
    return strip(s) or None


def std_zip(s):
    if s is None or s == "":
        return None
    return digits(s.replace(".0", ""))[:5].rjust(5, "0")


def truncate(text):
    try:
        value = int(Decimal(text))
    except InvalidOperation:
        return None
    return value if -LONG_MAX - 1 <= value <= LONG_MAX else None


def std_npi(s):
    s = strip(s)
    if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return str(int(Decimal(s)))


def to_key(s):
    s = strip(s)
    if s is None:
        return None
    if re.fullmatch(r"[0-9]+(\.[0-9]*)?", s):
        value = int(s.split(".")[0])
        return value if value <= LONG_MAX else None
    if re.fullmatch(r"[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+", s):
        return truncate(s)
    return None


def canon(value, kind):
    s = strip(value if value is not None else "")
    if s in ("nan", "None"):
        s = ""
    if kind in ("number", "code"):
        s = re.sub(r"\.0+$", "", s)
    if kind == "code":
        s = s.lstrip("0") or "0"
    return s


COMPARE = [("name", "text"), ("street", "text"), ("city", "text"), ("state", "text"), ("zip", "code"),
           ("phone", "text"), ("npi", "number"), ("website", "text"), ("beds", "number"), ("ccn", "code")]


def plan_rows(root, statuses=("Active",), states=STATES, compare=COMPARE):
    """The facility plan's rows; ``order`` ends in the source row's position."""
    orgs = pq.read_table(table_path(root, "org_master")).to_pylist()
    targets = pq.read_table(table_path(root, "crm_facilities")).to_pylist()
    lookup = {}
    for t in targets:
        key = to_key(t["external_id"])
        if key is not None:
            lookup[key] = t
    rows = []
    for pos, o in enumerate(orgs):
        if o["subtype"] not in ("Skilled Nursing Facility", "Assisted Living Facility") or o["status"] not in statuses:
            continue
        if o["subtype"] == "Skilled Nursing Facility" and o["ccn"] in (None, ""):
            continue
        if o["state"] not in states:
            continue
        src = {
            "name": o["name"], "street": o["street"], "city": o["city"], "state": o["state"],
            "zip": std_zip(o["zip"]), "phone": std_phone(o["phone"]), "npi": std_npi(o["npi"]),
            "website": o["website"] if o["website"] is not None else "",
            "beds": o["beds"] if o["beds"] is not None else "",
            "ccn": o["ccn"] if o["ccn"] is not None else "",
        }
        target = lookup.get(o["external_id"])
        if target is None:
            action, changed, record_id = "insert", None, None
        else:
            record_id = target["record_id"]
            changed = [f for f, kind in compare if canon(src[f], kind) != canon(target[f], kind)]
            action = "update" if changed else "unchanged"
        priority = 1 if o["subtype"] == "Skilled Nursing Facility" else 2
        rows.append({"external_id": o["external_id"], "ccn": src["ccn"], "record_id": record_id,
                     "action": action, "changed": changed, "order": (priority, pos), "reject": None, "source": src})
    ranked = sorted(rows, key=lambda r: r["order"])
    insert_seen, update_ccn_seen, update_record_seen = set(), set(), set()
    for r in ranked:
        if r["action"] not in ("insert", "update"):
            continue
        if r["ccn"] == "":
            r["reject"] = "missing_key"
        elif r["action"] == "insert":
            r["reject"] = "duplicate_key" if r["ccn"] in insert_seen else None
            insert_seen.add(r["ccn"])
        elif r["ccn"] in update_ccn_seen:
            r["reject"] = "duplicate_key"
        else:
            update_ccn_seen.add(r["ccn"])
            r["reject"] = "duplicate_key" if r["record_id"] in update_record_seen else None
            update_record_seen.add(r["record_id"])
    return rows


def expected_plan(root):
    return Counter(
        (r["external_id"], r["ccn"], r["record_id"], r["action"], r["reject"],
         None if r["changed"] is None else tuple(r["changed"]))
        for r in plan_rows(root)
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_facility_plan_equals_row_by_row_rules(spark, folder):
    root = data_dir(folder)
    plan = P.facility_plan(load_inputs(spark, root))
    got = Counter(
        (r.external_id, r.ccn, r.record_id, r.action, r.reject_reason,
         None if r.changed_fields is None else tuple(r.changed_fields))
        for r in plan.select("external_id", "ccn", "record_id", "action", "reject_reason", "changed_fields").collect()
    )
    assert got == expected_plan(root)


FIRM_TYPES = {"Skilled Nursing Facility", "Assisted Living Facility",
              "Skilled Nursing Facility Corporation", "Assisted Living Facility Corporation"}
PERSON_FIELDS = ("first_name", "last_name", "title", "email")


def email_key(s):
    s = strip(s)
    return s.lower() if s else None


def expected_contact_plan(root):
    roles = pq.read_table(table_path(root, "person_roles")).to_pylist()
    contacts = pq.read_table(table_path(root, "crm_contacts")).to_pylist()
    persons = {}
    for r in roles:
        if r["firm_type"] not in FIRM_TYPES:
            continue
        merged = persons.setdefault(r["person_id"], dict.fromkeys(PERSON_FIELDS))
        for f in PERSON_FIELDS:
            if merged[f] is None:
                merged[f] = r[f]
    by_id, by_email = {}, {}
    for c in contacts:
        key = to_key(c["external_id"])
        if key is not None:
            by_id[key] = c
        mail = email_key(c["email"])
        if mail is not None:
            by_email[mail] = c
    rows = []
    for person_id in sorted(persons):
        p = persons[person_id]
        target, matched_by = by_id.get(person_id), "id"
        if target is None:
            mail = email_key(p["email"])
            target, matched_by = (by_email.get(mail), "email") if mail is not None else (None, None)
        if target is None:
            rows.append((person_id, None, None, "insert", None, None))
            continue
        changed = tuple(f for f in PERSON_FIELDS if canon(p[f], "text") != canon(target[f], "text"))
        rows.append((person_id, target["record_id"], matched_by, "update" if changed else "unchanged", None, changed))
    kept, out = set(), []
    for row in rows:
        if row[3] == "update":
            reject = "duplicate_key" if row[1] in kept else None
            kept.add(row[1])
            row = row[:4] + (reject,) + row[5:]
        out.append(row)
    return Counter(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_contact_plan_equals_row_by_row_rules(spark, folder):
    root = data_dir(folder)
    plan = P.contact_plan(load_inputs(spark, root))
    got = Counter(
        (r.external_id, r.record_id, r.matched_by, r.action, r.reject_reason,
         None if r.changed_fields is None else tuple(r.changed_fields))
        for r in plan.select("external_id", "record_id", "matched_by", "action", "reject_reason",
                             "changed_fields").collect()
    )
    assert got == expected_contact_plan(root)


def expected_edge_plan(root, changed=None):
    """``changed`` replaces the rows of the tables that it names."""
    def read(table):
        return (changed or {}).get(table) or pq.read_table(table_path(root, table)).to_pylist()

    orgs, roles = read("org_master"), read("person_roles")
    targets = {"facility": read("crm_facilities"), "company": read("crm_companies"), "contact": read("crm_contacts")}
    in_state = {o["external_id"] for o in orgs if o["state"] in STATES}
    rows_by_id = {}
    for o in orgs:
        rows_by_id.setdefault(o["external_id"], []).append(o)
    facility_company = []
    for f in orgs:
        active = f["subtype"] in ("Skilled Nursing Facility", "Assisted Living Facility") and f["status"] == "Active"
        has_ccn = f["subtype"] != "Skilled Nursing Facility" or f["ccn"] not in (None, "")
        if active and has_ccn and f["network_id"] is not None:
            facility_company += [(f["external_id"], p["external_id"]) for p in rows_by_id.get(f["network_id"], [])]
    parents_of = {}
    for fid, cid in facility_company:
        parents_of.setdefault(fid, []).append(cid)
    desired = [("Facility-Company", a, b) for a, b in facility_company]
    for r in roles:
        if r["firm_type"] in FIRM_TYPES and r["employer_id"] in in_state:
            desired.append(("Contact-Facility", r["person_id"], r["employer_id"]))
            desired += [("Contact-Company", r["person_id"], c) for c in parents_of.get(r["employer_id"], [])]

    lookups = {}
    for entity, rows in targets.items():
        lookups[entity] = {}
        for t in rows:
            key = to_key(t["external_id"])
            if key is not None:
                lookups[entity][key] = t["record_id"]
    ends = {"Facility-Company": ("facility", "company"), "Contact-Facility": ("contact", "facility"),
            "Contact-Company": ("contact", "company")}
    wanted = set()
    for edge_type, src, dst in desired:
        a, b = lookups[ends[edge_type][0]].get(src), lookups[ends[edge_type][1]].get(dst)
        if a is not None and b is not None:
            wanted.add((edge_type, a, b))

    current = set()
    for edge_type, table, col in (("Facility-Company", "facility", "company_ids"),
                                  ("Contact-Facility", "contact", "facility_ids"),
                                  ("Contact-Company", "contact", "company_ids")):
        for t in targets[table]:
            for token in (t[col].split(";") if t[col] is not None else []):
                key = to_key(token)
                if key is not None:
                    current.add((edge_type, t["record_id"], key))

    live_types = {e for e, _, _ in wanted}
    changes = [(e, a, b, "add") for e, a, b in wanted - current]
    changes += [(e, a, b, "remove") for e, a, b in current - wanted if e in live_types]

    managed = {entity: {t["record_id"] for t in rows if to_key(t["external_id"]) is not None}
               for entity, rows in targets.items()}

    def count(v):
        return v if v is not None else 0

    protected = {
        "facility": {t["record_id"] for t in targets["facility"]
                     if t["status_a"] in ("Customer", "Prospect") or t["status_b"] in ("Customer", "Prospect")},
        "company": {t["record_id"] for t in targets["company"]
                    if max(count(t[c]) for c in ("customers_a", "customers_b", "prospects_a", "prospects_b")) > 0},
        "contact": set(),
    }
    out = Counter()
    for e, a, b, action in changes:
        first, second = ends[e]
        if a in managed[first] and b in managed[second]:
            tier = "protected" if a in protected[first] or b in protected[second] else "standard"
            out[(e, a, b, action, tier)] += 1
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_edge_plan_equals_row_by_row_rules(spark, folder):
    root = data_dir(folder)
    plan = edge_sync_plan(load_inputs(spark, root))
    got = Counter(tuple(r) for r in plan.select("edge_type", "record_id", "association_id", "action", "tier").collect())
    assert got == expected_edge_plan(root)


COMPANY_COMPARE = [("name", "text"), ("street", "text"), ("city", "text"), ("state", "text"), ("zip", "code"),
                   ("phone", "text"), ("website", "text")]


def expected_company_plan(root):
    orgs = pq.read_table(table_path(root, "org_master")).to_pylist()
    targets = pq.read_table(table_path(root, "crm_companies")).to_pylist()
    parents = {o["network_id"] for o in orgs
               if o["subtype"] in ("Skilled Nursing Facility", "Assisted Living Facility")
               and o["status"] == "Active" and o["network_id"] is not None}
    lookup = {}
    for t in targets:
        key = to_key(t["external_id"])
        if key is not None:
            lookup[key] = t
    rows = []
    for o in orgs:
        if o["external_id"] not in parents or o["state"] not in STATES:
            continue
        src = {
            "name": o["name"], "city": o["city"], "state": o["state"],
            "street": strip((o["street"] or "") + " " + (o["street2"] or "")),
            "zip": std_zip(o["zip"]), "phone": std_phone(o["phone"]),
            "website": o["website"] if o["website"] is not None else "",
        }
        target = lookup.get(o["external_id"])
        if target is None:
            rows.append([o["external_id"], None, "insert", None, None])
            continue
        changed = tuple(f for f, kind in COMPANY_COMPARE if canon(src[f], kind) != canon(target[f], kind))
        rows.append([o["external_id"], target["record_id"], "update" if changed else "unchanged", None, changed])
    inserted, updated_ids, updated_records = set(), set(), set()
    for r in rows:
        if r[2] == "insert":
            r[3] = "duplicate_key" if r[0] in inserted else None
            inserted.add(r[0])
        elif r[2] == "update":
            if r[0] in updated_ids:
                r[3] = "duplicate_key"
            else:
                updated_ids.add(r[0])
                r[3] = "duplicate_key" if r[1] in updated_records else None
                updated_records.add(r[1])
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_company_plan_equals_row_by_row_rules(spark, folder):
    root = data_dir(folder)
    plan = P.company_plan(load_inputs(spark, root))
    got = Counter(
        (r.external_id, r.record_id, r.action, r.reject_reason,
         None if r.changed_fields is None else tuple(r.changed_fields))
        for r in plan.select("external_id", "record_id", "action", "reject_reason", "changed_fields").collect()
    )
    assert got == expected_company_plan(root)
