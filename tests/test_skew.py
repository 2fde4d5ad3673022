"""First-wins and last-wins rules over a table where one key holds a third of the rows.

The results are compared with plain Python, and the plans must combine the
hot key map-side (a partial aggregate before the shuffle) and never gather a
key group through a window or a collected list.
"""

import contextlib
import io
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from synclane.operators.dedupe import cascade_first, flag_first, keep_first, keep_last
from synclane.operators.edges import contact_company_edges
from synclane.operators.match import attach_record_ids, match_contacts
from synclane.operators.reports import employer_history, shared_key_rows
from synclane.operators.scope import roles_in_allowed_states

ROWS = 3000


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def skewed(spark):
    # Key 'hot' holds a third of the rows; a tenth have a null key; some rows
    # repeat their key and value exactly (only the position differs).
    rows = []
    for i in range(ROWS):
        if i % 3 == 0:
            key = "hot"
        elif i % 10 == 1:
            key = None
        else:
            key = f"k{i % 97}"
        rows.append((key, f"v{i % 7}", (i * 7919) % ROWS, i))
    return spark.createDataFrame(rows, "k string, v string, p int, pos long").repartition(6), rows


def grouped(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    return groups


def test_keep_first_and_last_with_a_hot_key(skewed):
    df, rows = skewed
    first = {r["k"]: (r["v"], r["pos"]) for r in keep_first(df, ["k"], ["p", "pos"]).collect()}
    last = {r["k"]: (r["v"], r["pos"]) for r in keep_last(df, ["k"], ["p", "pos"]).collect()}
    groups = grouped(rows)
    assert first == {k: min(g, key=lambda r: (r[2], r[3]))[1::2] for k, g in groups.items()}
    assert last == {k: max(g, key=lambda r: (r[2], r[3]))[1::2] for k, g in groups.items()}


def test_flag_first_with_a_hot_key(skewed):
    df, rows = skewed
    flagged = flag_first(df, ["k"], ["p", "pos"], {"first": df["k"].isNotNull()})
    got = {r["pos"]: r["first"] for r in flagged.collect()}
    assert len(got) == ROWS
    winners = {min(g, key=lambda r: (r[2], r[3]))[3] for k, g in grouped(rows).items() if k is not None}
    for k, _, _, pos in rows:
        assert got[pos] == (None if k is None else pos in winners)


def test_shared_key_rows_with_a_hot_key(skewed):
    df, rows = skewed
    got = shared_key_rows(df.where("k is not null"), "k", ["p", "pos"], ["pos"]).collect()
    groups = {k: g for k, g in grouped(rows).items() if k is not None and len(g) > 1}
    assert len(got) == sum(len(g) for g in groups.values())
    hot = [r for r in got if r["k"] == "hot"]
    assert len(hot) == ROWS // 3 and all(r["sharing"] == ROWS // 3 for r in hot)
    assert sum(r["kept"] for r in hot) == 1


@pytest.mark.parametrize("rule", ["keep_first", "keep_last", "flag_first", "shared_key_rows"])
def test_rules_combine_map_side(skewed, rule):
    df, _ = skewed
    built = {
        "keep_first": lambda: keep_first(df, ["k"], ["p", "pos"]),
        "keep_last": lambda: keep_last(df, ["k"], ["p", "pos"]),
        "flag_first": lambda: flag_first(df, ["k"], ["p", "pos"], {"first": df["k"].isNotNull()}),
        "shared_key_rows": lambda: shared_key_rows(df, "k", ["p", "pos"], ["pos"]),
    }[rule]()
    text = plan_text(built)
    assert "partial_m" in text
    for node in ("Window", "collect_list", "collect_set", "ObjectHashAggregate"):
        assert node not in text, f"{rule} plans {node}"


def shuffles_of(df, column: str) -> int:
    """How many shuffles of the plan carry the column."""
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\]]*\b{column}#", plan_text(df)))


def test_a_cascade_shuffles_whole_rows_once(spark, small_partitions):
    rows = [(1, 7, 0), (1, 8, 1), (2, 7, 2), (3, None, 3), (None, 9, 4), (4, 9, 5), (5, 6, 6)]
    df = spark.createDataFrame(rows, "a long, b long, pos long").withColumn("text", F.sha2(F.col("pos").cast("string"), 256))
    built = cascade_first(df, ["a"], ["b"], ["pos"], "kept", F.col("pos") < 6, also={"first": F.col("pos") > 0})
    assert {r["pos"]: (r["kept"], r["first"]) for r in built.collect()} == {
        0: (True, None), 1: (False, True), 2: (False, True), 3: (False, True), 4: (False, None), 5: (True, True), 6: (None, True)}
    assert shuffles_of(cascade_first(df, ["a"], ["b"], ["pos"], "kept", F.lit(True)), "text") == 1


def test_only_people_without_an_id_match_are_shuffled_by_email(spark, small_partitions):
    people = spark.createDataFrame([(1, "a@x.org"), (2, "b@x.org"), (3, None), (4, "d@x.org")], "external_id long, email string")
    contacts = spark.createDataFrame(
        [("1", 10, "b@x.org", 0), (None, 11, "A@x.org", 1), ("9", 12, None, 2)], "external_id string, record_id long, email string, _ord long")
    matched = match_contacts(people, contacts, ["email"])
    assert {tuple(r) for r in matched.collect()} == {
        (1, "a@x.org", 10, "id", "b@x.org"), (2, "b@x.org", 10, "email", "b@x.org"), (3, None, None, None, None), (4, "d@x.org", None, None, None)}
    assert "Condition : isnull(_id_rec" in plan_text(matched)


def test_employer_history_with_a_hot_person(spark):
    # Person 1 holds a third of the role rows across three employers; person 2
    # has one employer; person 3 has two, one row with a null employer.
    rows = [(1, 100 + i % 3) for i in range(300)]
    rows += [(2, 200)] * 100 + [(3, 300), (3, 301), (3, None)] + [(4 + i, 400 + i) for i in range(497)]
    roles = spark.createDataFrame(rows, "person_id long, employer_id long").repartition(5)
    got = {tuple(r) for r in employer_history(roles).collect()}
    assert got == {(1, 100, 100, 3), (1, 101, 100, 3), (1, 102, 100, 3), (3, 300, 1, 2), (3, 301, 1, 2)}
    text = plan_text(employer_history(roles))
    assert "partial_count" in text and "Window" not in text


@pytest.fixture()
def small_partitions(spark):
    """Settings under which adaptive execution treats a few hundred kB as a skewed partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("rule", ["flag_first", "shared_key_rows", "attach_record_ids", "roles_in_allowed_states"])
def test_a_hot_key_is_split_between_tasks(spark, small_partitions, rule):
    n = 60_000
    rows = spark.range(0, n, 1, 8).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id")).cast("long").alias("external_id"),
        F.col("id").alias("_ord"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
    target = spark.range(0, n, 1, 8).select(
        F.col("id").cast("string").alias("external_id"), F.col("id").alias("record_id"), F.col("id").alias("_ord"),
        F.lit("TX").alias("state"))
    built = {
        "flag_first": lambda: flag_first(rows, ["external_id"], ["_ord"], {"first": F.col("external_id") > 0}),
        "shared_key_rows": lambda: shared_key_rows(rows, "external_id", ["_ord"], ["_ord", "name"]),
        "attach_record_ids": lambda: attach_record_ids(rows, target),
        "roles_in_allowed_states": lambda: roles_in_allowed_states(
            rows.select(F.col("external_id").alias("employer_id"), "name",
                        F.lit("Skilled Nursing Facility").alias("firm_type")),
            target.withColumn("external_id", F.col("external_id").cast("long"))),
    }[rule]()
    assert len(built.collect()) == (n // 2 + 1 if rule == "shared_key_rows" else n)
    assert "skew=true" in plan_text(built)


def test_a_hot_employer_is_split_on_the_way_to_its_parent_company(spark, small_partitions):
    n = 60_000
    people = spark.range(0, n, 1, 8).select(
        F.col("id").alias("person_id"), F.sha2(F.col("id").cast("string"), 256).alias("first_name"), F.lit("L").alias("last_name"),
        F.lit("T").alias("title"), F.lit("Assisted Living Facility").alias("firm_type"), F.col("id").alias("_ord"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id")).cast("long").alias("employer_id"))
    # Every facility is its own parent company.
    orgs = spark.range(0, n, 1, 8).select(
        F.col("id").alias("external_id"), F.col("id").alias("network_id"), F.lit("N").alias("name"), F.lit("N").alias("network_name"),
        F.lit("Assisted Living Facility").alias("subtype"), F.lit("Active").alias("status"), F.lit("").alias("ccn"),
        F.lit("TX").alias("state"), F.col("id").alias("_ord"))
    links = contact_company_edges(people, orgs)
    assert len(links.collect()) == n
    # Both the lookup of the employer's state and the join with its parents.
    assert plan_text(links).count("skew=true") >= 2
