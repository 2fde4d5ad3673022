"""Applying and planning again until nothing is left to load."""

from synclane.operators import edges, scope
from synclane.plans import run
from synclane.sources.tables import load_inputs
from tests.scenario import write_tables


def test_rounds_share_what_the_source_wants(spark, scratch, monkeypatch):
    calls = []
    for module, name in ((scope, "in_scope_facilities"), (scope, "company_projection"), (scope, "contact_survivorship"),
                         (edges, "desired_edges")):
        step = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, _step=step, _name=name, **k: (calls.append(_name), _step(*a, **k))[1])
    rounds = run.sync_convergence(load_inputs(spark, write_tables(spark, scratch)), f"{scratch}/out").collect()
    # Cedar and Dogwood share a provider number, so the second is created a round later.
    assert len(rounds) == 3 and tuple(rounds[0]) == (1, 3, 2, 3, 3) and tuple(rounds[2]) == (3, 0, 0, 0, 5)
    assert sorted(calls) == ["company_projection", "contact_survivorship", "desired_edges", "in_scope_facilities"]
