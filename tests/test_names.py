"""Name matching stays small for long names and right at the edges of its lookup lengths."""

import contextlib
import io
import math

import pytest

from synclane.operators.names import distinct_keys, match_by_name, pieces
from synclane.plans import jobs
from tests.scenario import write_tables


def frame(spark, rows, id_col):
    return spark.createDataFrame(rows, f"{id_col} bigint, name string")


def test_long_names_give_few_rows(spark):
    name = "".join(chr(97 + i * i % 23) for i in range(700))
    source = frame(spark, [(1, name)], "external_id")
    target = frame(spark, [(7, name[100:621]), (8, name[:699] + "zz")], "record_id")
    found = pieces(distinct_keys(source, "external_id"))
    assert found.count() <= 2 * 700 * math.log2(700) and {kind for _, kind in found.dtypes} == {"bigint", "int"}
    assert match_by_name(source, target).collect() == [(1, 7, "contains")]


def test_contained_keys_of_every_length(spark):
    name = "".join(chr(97 + (i * 7 + i // 26) % 26) for i in range(40))
    source = frame(spark, [(n, name[3:3 + n]) for n in range(1, 38)], "external_id")
    got = {r.external_id: r.record_id for r in match_by_name(source, frame(spark, [(5, name)], "record_id")).collect()}
    assert got == {n: 5 if n >= 3 else None for n in range(1, 38)}


def test_equal_names_share_the_smallest_record(spark):
    source = frame(spark, [(1, "Oak Care"), (2, "OAK CARE"), (3, None), (4, "")], "external_id")
    target = frame(spark, [(9, "Oak Care"), (8, "oak care"), (7, None)], "record_id")
    assert sorted(match_by_name(source, target).collect(), key=lambda r: r[0]) == [
        (1, 8, "exact"), (2, 8, "exact"), (3, None, None), (4, None, None)]


def broadcast_rows(df) -> list[str]:
    """The plan's operators that work below a broadcast."""
    out, below, depth = io.StringIO(), [], None
    with contextlib.redirect_stdout(out):
        df.explain()
    for line in out.getvalue().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and indent > depth:
            below.append(line)
        else:
            depth = indent if "BroadcastExchange" in line else None
    return below


@pytest.mark.parametrize("job", [
    jobs.containment_match_review, jobs.enrich_matched_records, jobs.match_by_name, jobs.name_match_conflicts])
def test_name_pieces_are_not_broadcast(spark, scratch, job):
    plan = broadcast_rows(job(spark, write_tables(spark, scratch)))
    assert plan and not [line for line in plan if "explode" in line]
