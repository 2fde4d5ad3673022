"""Whole runs: from CSV exports, with other compared fields, and stopped midway."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from synclane.operators import reports
from synclane.plans import entity, run
from synclane.plans.edge import EdgePlan
from synclane.sources.exports import load_csv_inputs, read_csv_table
from synclane.sources.sinks import write_csv
from synclane.sources.tables import ORD, SCHEMAS, SchemaMismatch, load_inputs, table_path
from tests.conftest import data_dir
from tests.scenario import write_tables
from tests.test_skew import shuffles_of, small_partitions


def counts(df):
    return {r["output"]: r["rows"] for r in df.collect()}


def test_csv_exports_give_the_same_run_and_a_failed_run_leaves_it(spark, scratch, monkeypatch):
    root = data_dir("odd")
    for table, schema in SCHEMAS.items():
        # As text, so that times keep their microseconds.
        rows = spark.read.parquet(table_path(root, table)).select(*[F.col(f.name).cast("string") for f in schema.fields])
        write_csv(rows.coalesce(1), f"{scratch}/in/{table}.csv")
    stored, exported = load_inputs(spark, root), load_csv_inputs(spark, f"{scratch}/in")
    for name in ("orgs", "people", "facilities", "companies", "contacts"):
        a, b = [getattr(x, name).orderBy(ORD).drop(ORD).collect() for x in (stored, exported)]
        assert a == b, name
    first = counts(run.full_sync(exported, f"{scratch}/out"))
    folder = run.latest_run(spark, f"{scratch}/out")
    # Names would be carried through every join of the links, and no output has them.
    assert not {"src_name", "dst_name"} & set(spark.read.parquet(f"{folder}/_plans/resolved_edges").columns)

    def fail(*_):
        raise OSError("stopped for the test")

    monkeypatch.setattr(reports, "import_manifest", fail)
    with pytest.raises(OSError):
        run.full_sync(stored, f"{scratch}/out")
    assert run.latest_run(spark, f"{scratch}/out") == folder
    assert spark.read.parquet(f"{folder}/_plans/edge_changes").count() == first["edge_changes"]
    monkeypatch.undo()
    assert counts(run.full_sync(stored, f"{scratch}/out")) == first
    assert run.latest_run(spark, f"{scratch}/out") != folder


def test_csv_header_tokens_and_line_breaks(spark, scratch):
    # Made-up rows: other column order, one column too many, odd numbers and a line break in a title.
    os.mkdir(f"{scratch}/t")
    with open(f"{scratch}/t/people.csv", "w") as f:
        f.write('extra,person_id,employer_id,title,first_name,last_name,email,firm_type,employer_name\n'
                'x,12.0,1.5E1,"Head\nnurse, ""A""",N/A,,"",F,E\n'
                'x,junk,,T,Bo,Li,b@example.com,F,E\n')
    rows = read_csv_table(spark, f"{scratch}/t", "person_roles", missing=["N/A"]).orderBy(ORD).drop(ORD).collect()
    assert [tuple(r) for r in rows] == [
        (12, None, None, 'Head\nnurse, "A"', "", "F", 15, "E"), (None, "Bo", "Li", "T", "b@example.com", "F", None, "E")]
    with pytest.raises(SchemaMismatch):
        read_csv_table(spark, f"{scratch}/t", "org_master")


def test_other_compared_fields(spark):
    inputs = load_inputs(spark, data_dir("odd"))
    changed = Counter(f for r in entity.facility_plan(inputs, [("name", "text")]).collect() for f in r.changed_fields or [])
    usual = Counter(f for r in entity.facility_plan(inputs).collect() for f in r.changed_fields or [])
    assert changed == {"name": usual["name"]} and len(usual) > 1


def test_a_target_is_shuffled_once_for_its_links_and_updates(spark, scratch, small_partitions, monkeypatch):
    inputs = load_inputs(spark, write_tables(spark, scratch))
    plans = {e: run.publish(plan(inputs), f"{scratch}/plans/{e}") for e, plan in entity.ENTITY_PLANS.items()}
    monkeypatch.setattr(run, "write_target", lambda df, *_: df)
    loaded = run._next_targets(inputs, plans, run.publish(EdgePlan(inputs).changes, f"{scratch}/changes"), f"{scratch}/next")
    assert [shuffles_of(df, "last_modified") for df in (loaded.facilities, loaded.companies, loaded.contacts)] == [1, 1, 1]


def test_gzipped_exports_keep_rows_and_order(spark, scratch):
    # Made-up rows, one of them with a line break.
    rows = [(i, "A\nB" if i == 3 else f"N{i}", None, None, None, "F", i, "") for i in range(40)]
    people = spark.createDataFrame(rows, SCHEMAS["person_roles"]).repartitionByRange(3, "person_id").sortWithinPartitions("person_id")
    write_csv(people, f"{scratch}/people.csv", compression="gzip")
    assert all(f.endswith(".csv.gz") for f in os.listdir(f"{scratch}/people.csv") if f.startswith("part-"))
    table = read_csv_table(spark, f"{scratch}/people.csv", "person_roles", missing=["NA"])
    assert [tuple(r) for r in table.orderBy(ORD).drop(ORD).collect()] == rows
    assert all(".zstd." in f for f in table.inputFiles())
