"""Review reports checked against plain-Python restatements over the sample tables."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from synclane.functions.standardize import company_name_key
from synclane.operators import scope
from synclane.operators.reports import shared_key_rows
from synclane.plans import jobs
from synclane.sources.tables import ORD, load_inputs, table_path
from tests.conftest import data_dir
from tests.test_plans_brute_force import canon, strip, to_key


def test_shared_key_rows_small_table(spark):
    # A hot key holding most rows, a key held once, a null key and a tie in
    # the first order column broken by the second.
    rows = [
        ("a", 2, 1, "r1"), ("a", 1, 4, "r2"), ("a", 1, 3, "r3"), ("a", 2, 2, "r4"),
        ("b", 1, 5, "r5"),
        (None, 1, 6, "r6"), (None, 1, 7, "r7"),
        ("c", None, 8, "r8"), ("c", 1, 9, "r9"),
    ]
    df = spark.createDataFrame(rows, "k string, p int, o long, id string")
    got = {tuple(r) for r in shared_key_rows(df, "k", ["p", "o"], ["id"]).collect()}
    # min over (p, o) puts a null p first, as Spark orders nulls first.
    assert got == {
        ("a", "r1", 4, False), ("a", "r2", 4, False), ("a", "r3", 4, True), ("a", "r4", 4, False),
        ("c", "r8", 2, True), ("c", "r9", 2, False),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_duplicate_ccn_profile_equals_grouped_rows(spark, folder):
    root = data_dir(folder)
    facilities = scope.in_scope_facilities(load_inputs(spark, root).orgs).select(
        "ccn", "external_id", "name", "facility_type", "state", "priority", ORD).collect()
    groups = defaultdict(list)
    for r in facilities:
        if r["ccn"] != "":
            groups[r["ccn"]].append(r)
    expected = set()
    for ccn, members in groups.items():
        if len(members) < 2:
            continue
        first = min(members, key=lambda r: (r["priority"], r[ORD]))
        for r in members:
            expected.add((ccn, r["external_id"], r["name"], r["facility_type"], r["state"],
                          len(members), r is first, r[ORD]["file"], r[ORD]["row"]))
    got = jobs.duplicate_ccn_profile(spark, root).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
    assert sum(r["kept"] for r in got) == len({r["ccn"] for r in got})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_containment_match_review_lists_the_contains_matches(spark, folder):
    root = data_dir(folder)
    matches = jobs.match_by_name(spark, root).where("match_kind = 'contains'").collect()
    got = jobs.containment_match_review(spark, root).collect()
    assert {(r["external_id"], r["record_id"]) for r in got} == {(r["external_id"], r["record_id"]) for r in matches}
    assert len(got) == len(matches)
    for r in got:
        assert r["source_key"] != r["target_key"]
        assert r["source_key"] in r["target_key"] or r["target_key"] in r["source_key"]
        assert min(len(r["source_key"]), len(r["target_key"])) >= 3


# Long facility type names and the short codes they mean.
LONG_TYPES = {"Skilled Nursing Facility": "SNF", "Assisted Living Facility": "ALF"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_facility_type_mismatches_equals_row_by_row_lookup(spark, folder):
    root = data_dir(folder)
    lookup = {}
    for r in pq.read_table(table_path(root, "crm_facilities")).to_pylist():
        key = to_key(r["external_id"])
        if key is not None:
            lookup[key] = (r["record_id"], r["facility_type"])
    expected = set()
    for r in scope.in_scope_facilities(load_inputs(spark, root).orgs).collect():
        if r["external_id"] not in lookup:
            continue
        record_id, target_type = lookup[r["external_id"]]
        code = None if target_type is None else LONG_TYPES.get(strip(target_type), strip(target_type))
        if canon(r["facility_type"], "text") != canon(code, "text"):
            expected.add((r["external_id"], record_id, r["facility_type"], target_type))
    got = jobs.facility_type_mismatches(spark, root).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_match_by_name_equals_all_pairs(spark, folder):
    """Every source company against every target company, in plain Python."""
    root = data_dir(folder)
    inputs = load_inputs(spark, root)
    first = {}
    for r in sorted(scope.company_projection(inputs.orgs).select("external_id", "name", ORD).collect(),
                    key=lambda r: r[ORD]):
        first.setdefault(r["external_id"], r["name"])
    source_keys = dict(
        spark.createDataFrame(sorted(first.items(), key=lambda kv: kv[0]), "external_id long, name string")
        .select("external_id", company_name_key(F.col("name"))).collect())
    target_keys = inputs.companies.select("record_id", company_name_key(F.col("name"))).collect()
    expected = {}
    for ext, s in source_keys.items():
        best = None
        for rec, t in target_keys:
            if s is None or t is None:
                continue
            if s == t:
                rank = (0, 0, rec)
            elif min(len(s), len(t)) >= 3 and (s in t or t in s):
                rank = (1, abs(len(t) - len(s)), rec)
            else:
                continue
            best = rank if best is None or rank < best else best
        expected[ext] = (None, None) if best is None else (best[2], "exact" if best[0] == 0 else "contains")
    got = {r["external_id"]: (r["record_id"], r["match_kind"]) for r in jobs.match_by_name(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_name_match_conflicts_groups_the_matches(spark, folder):
    root = data_dir(folder)
    claims = defaultdict(list)
    for r in jobs.match_by_name(spark, root).collect():
        if r["record_id"] is not None:
            claims[r["record_id"]].append((r["external_id"], r["match_kind"]))
    expected = {
        (rec, ext, kind, len(group), ext == min(e for e, _ in group))
        for rec, group in claims.items() if len(group) > 1 for ext, kind in group
    }
    got = jobs.name_match_conflicts(spark, root).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
