"""Physical plans of the main jobs stay inside Spark's native operators.

No plan may evaluate Python per row or in batches, build a cartesian product
or fall back to a nested-loop join: every join in the library is an equi-join,
and every expression is a native one.
"""

import contextlib
import io

import pytest

from synclane.operators import review as V
from synclane.operators import scope
from synclane.operators.names import match_by_name
from synclane.plans import entity as P
from synclane.plans.edge import EdgePlan
from synclane.sources.tables import load_inputs
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark):
    return load_inputs(spark, data_dir("sf0.001"))


PLANS = {
    "facility_plan": lambda i: P.facility_plan(i),
    "company_plan": lambda i: P.company_plan(i),
    "contact_plan": lambda i: P.contact_plan(i),
    "desired_edges": lambda i: EdgePlan(i).desired,
    "edge_changes": lambda i: EdgePlan(i).changes,
    "pending_edges": lambda i: EdgePlan(i).pending,
    "transition_review": lambda i: V.transition_review(
        V.classify_transitions(EdgePlan(i).changes), i.facilities, i.companies),
    "contact_survivorship": lambda i: scope.contact_survivorship(i.people),
    "match_by_name": lambda i: match_by_name(
        scope.company_projection(i.orgs).select("external_id", "name").dropDuplicates(["external_id"]),
        i.companies.select("record_id", "name")),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_is_native(inputs, name):
    text = plan_text(PLANS[name](inputs))
    assert "Scan parquet" in text
    found = [node for node in FORBIDDEN if node in text]
    assert not found, f"{name} plans {found}"


def test_scan_is_pruned_and_filtered(inputs):
    """The facility scope reads only the columns it needs and pushes its
    filters into the Parquet scan."""
    text = plan_text(scope.in_scope_facilities(inputs.orgs))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(status)" in scan
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "street2" not in read_schema and "network_name" not in read_schema
