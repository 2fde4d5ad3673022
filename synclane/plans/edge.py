"""Edge sync plan: the links to add to and remove from the target."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.operators import edges as E
from synclane.sources.sinks import stage
from synclane.sources.tables import Inputs

CHANGE_COLUMNS = ["edge_type", "record_id", "association_id", "action", "tier"]


@dataclass(frozen=True)
class EdgePlan:
    """Lazily built frames of one edge sync, each a step of the plan.

    Frames are cached properties, so every consumer shares one logical plan
    per step and Spark can reuse its exchanges. The two frames that several
    steps read (resolved desired links, distinct current links) are stored
    once in the session's checkpoint storage when first used.
    """

    inputs: Inputs
    # The resolved desired links when already computed (e.g. a written table).
    resolved_table: DataFrame | None = None

    @cached_property
    def desired(self) -> DataFrame:
        return E.desired_edges(self.inputs.orgs, self.inputs.people)

    @cached_property
    def resolved(self) -> DataFrame:
        """Desired links with record ids, stored once: the adds, the removes,
        the live link types and the pending links all read them, none the names."""
        if self.resolved_table is not None:
            return self.resolved_table
        return stage(E.resolve_edge_ids(self.desired.drop("src_name", "dst_name"), self.inputs))

    @cached_property
    def resolved_distinct(self) -> DataFrame:
        return E.resolved_edges(self.resolved)

    @cached_property
    def current(self) -> DataFrame:
        return E.explode_id_lists(self.inputs)

    @cached_property
    def current_distinct(self) -> DataFrame:
        """Distinct current links, stored once for the adds and the removes."""
        return stage(E.current_edges(self.current))

    @cached_property
    def adds(self) -> DataFrame:
        return E.edges_to_add(self.resolved_distinct, self.current_distinct)

    @cached_property
    def removes(self) -> DataFrame:
        return E.edges_to_remove(self.resolved_distinct, self.current_distinct)

    @cached_property
    def unguarded(self) -> DataFrame:
        """Distinct adds and removes before the managed-record guard."""
        return (
            self.adds.withColumn("action", F.lit("add"))
            .unionByName(self.removes.withColumn("action", F.lit("remove")))
        )

    @cached_property
    def changes(self) -> DataFrame:
        """Guarded changes with their tier; ``_pos`` orders them for review."""
        return E.guard_and_route(self.unguarded, self.inputs)

    @cached_property
    def pending(self) -> DataFrame:
        return E.pending_edges(self.resolved)


def edge_sync_plan(inputs: Inputs) -> DataFrame:
    return EdgePlan(inputs).changes.select(*CHANGE_COLUMNS)
