"""Streaming jobs equal their batch versions, across batches and restarts."""

import shutil
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from synclane.operators import scope
from synclane.operators import edges as E
from synclane.plans import entity as P
from synclane.sources.tables import load_inputs, read_table, table_path
from synclane.streaming import jobs as S
from tests.conftest import data_dir


def split_table(spark, source: str, folder: str, table: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in row order (part names sort in order)."""
    df = read_table(spark, source, table)
    n = df.count()
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        chunk = df.where((F.col("_ord.row") >= lo) & (F.col("_ord.row") < hi)).orderBy("_ord").drop("_ord")
        path = f"{folder}/part-{i:03d}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def move_parts(spark, paths, target):
    """Copy written part folders' files into one table folder, numbered in order."""
    Path(target).mkdir(exist_ok=True)
    for p in paths:
        for file in Path(p).glob("*.parquet"):
            shutil.copy(file, f"{target}/{Path(p).name}.parquet")


def test_survivorship_over_batches_and_restart(spark, scratch):
    root = data_dir("sf0.001")
    parts = split_table(spark, table_path(root, "person_roles"), f"{scratch}/parts", "person_roles", 3)
    feed = f"{scratch}/person_roles"
    out = f"{scratch}/state"
    move_parts(spark, parts[:2], feed)
    S.contact_survivorship(spark, feed, out, files_per_batch=1)
    move_parts(spark, parts[2:], feed)
    got = S.contact_survivorship(spark, feed, out, files_per_batch=1)
    expected = scope.contact_survivorship(load_inputs(spark, root, with_targets=False).people)
    cols = ["external_id", "first_name", "last_name", "title", "email"]
    assert bag(got, cols) == bag(expected, cols)


def test_role_edges_emit_each_row_once(spark, scratch):
    root = data_dir("sf0.001")
    inputs = load_inputs(spark, root, with_targets=False)
    parts = split_table(spark, table_path(root, "person_roles"), f"{scratch}/parts", "person_roles", 3)
    feed = f"{scratch}/person_roles"
    out = f"{scratch}/links"
    move_parts(spark, parts[:1], feed)
    S.role_edges(spark, feed, inputs.orgs, out, files_per_batch=1)
    move_parts(spark, parts[1:], feed)
    got = S.role_edges(spark, feed, inputs.orgs, out, files_per_batch=1)
    expected = E.contact_facility_edges(inputs.people, inputs.orgs).drop("_o1")
    assert bag(got, expected.columns) == bag(expected, expected.columns)


def test_facility_sync_over_batches(spark, scratch):
    root = data_dir("sf0.001")
    inputs = load_inputs(spark, root)
    parts = split_table(spark, table_path(root, "org_master"), f"{scratch}/parts", "org_master", 4)
    feed = f"{scratch}/org_master"
    move_parts(spark, parts, feed)
    got = S.facility_sync(spark, feed, inputs.facilities, f"{scratch}/sync", files_per_batch=1)
    expected = P.facility_plan(inputs)
    cols = ["external_id", "ccn", "record_id", "action", "reject_reason", "changed_fields"]
    assert plan_rows(got, cols) == plan_rows(expected, cols)


def plan_rows(df, cols):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())
