"""Test the code paths for large or skewed data, using low thresholds to trigger them."""

from random import Random

import pytest

from rosterlens.operators import joins
from rosterlens.operators.graphs import connected_components, shortest_paths
from rosterlens.operators.meetings import room_clashes
from rosterlens.operators.ordering import number_rows
from rosterlens.operators.workplaces import subtree_totals
from rosterlens.plans.preparation_sql import EVENT_TEACHERS
from rosterlens.plans.registry import JOBS
from rosterlens.plans.rule_reports_sql import TUTOR_NOT_IN_SYLLABUS
from rosterlens.plans.scheduling_sql import ROOM_CLASHES
from rosterlens.plans.scopes_sql import (
    AUDIT_BY_DEPARTMENT,
    SCOPE_PROGRAMME,
    SCOPE_TEACHER,
)
from rosterlens.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    event,
    make_df,
    override_spark_conf,
)


@pytest.fixture
def always_salted(monkeypatch):
    monkeypatch.setattr(joins, "SMALL_LOOKUP_BYTES", 0)
    monkeypatch.setattr(joins, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("event_teachers", EVENT_TEACHERS),
        ("tutor_not_in_syllabus", TUTOR_NOT_IN_SYLLABUS),
        ("audit_by_department", AUDIT_BY_DEPARTMENT),
        ("scope_teacher", SCOPE_TEACHER),
        ("scope_programme", SCOPE_PROGRAMME),
    ],
    ids=lambda value: value if value in JOBS else "sql",
)
def test_salting_preserves_results(spark, messy_dir, always_salted, name, sql):
    assert_matches_sql(JOBS[name](spark, messy_dir), sql, messy_dir)


@pytest.mark.parametrize("hot_teacher", ["1", "NULL"])
def test_teacher_join_spreads_hot_key_across_partitions(
    spark, always_salted, hot_teacher
):
    skewed_df = spark.range(6000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_teacher}, id) AS idno"
    )
    teachers_df = spark.range(6000).selectExpr("id AS ucit_idno", "STRING(id) AS nazev")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_spark_conf(spark, shuffle_join_conf):
        joined_df = joins.attach_teacher_names(skewed_df, teachers_df).filter(
            "jmena <=> STRING(idno)"
        )
        partition_sizes = to_multiset(
            joined_df.selectExpr("spark_partition_id()")
        ).values()
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500


def test_row_numbers_are_consecutive_per_group_across_partitions(spark):
    rng = Random(1)
    values = {
        "hot": [rng.choice([None, 1, 1, 1, n]) for n in range(300)],
        "cold": [2, 1],
    }
    df = spark.createDataFrame(
        [(g, v) for g in values for v in values[g]], "g string, v int"
    )
    expected = [
        (group, value, row_no)
        for group in values
        for row_no, value in enumerate(
            sorted(values[group], key=lambda v: (v is not None, v)), 1
        )
    ]
    assert to_multiset(number_rows(df, "g", ["v"], tasks=7)) == to_multiset(expected)


def test_connected_components_merges_chains_and_stars_across_chunks(spark):
    chain = [(member, key) for member in range(60) for key in (member, member + 1)]
    star = [(member, 500) for member in range(100, 140)]
    edges = [*chain, *star, *star, (999, 900)]
    Random(1).shuffle(edges)
    memberships_df = spark.createDataFrame(edges, "m int, t int").selectExpr(
        "struct(m) AS member", "struct(t) AS tie"
    )
    components_df = connected_components(memberships_df, links_per_chunk=5)
    expected = [
        (m, g[0], len(g)) for g in (range(60), range(100, 140), [999]) for m in g
    ]
    assert to_multiset(
        components_df.selectExpr("member.m", "leader.m", "group_size")
    ) == to_multiset(expected)


def test_shortest_paths_finds_minimum_distances_in_cyclic_graph(spark):
    edges = [*((node, (node + 1) % 11) for node in range(11)), (0, 5), (3, 3)]
    distances = {edge: 1 for edge in edges}
    for _ in range(11):
        for (source, via), distance in list(distances.items()):
            for target in (dst for src, dst in edges if src == via):
                distances[source, target] = min(
                    distances.get((source, target), 99), distance + 1
                )
    expected = [
        (source, target, n)
        for (source, target), n in distances.items()
        if source != target
    ]
    paths_df = shortest_paths(spark.createDataFrame(edges, "source int, target int"))
    assert to_multiset(paths_df) == to_multiset(expected)


def test_salting_preserves_room_clashes(spark, messy_dir):
    clashes_df = room_clashes(
        Tables.stored(spark, messy_dir).timetable, bookings_per_task=3
    )
    assert_matches_sql(clashes_df, ROOM_CLASHES, messy_dir)


def test_large_jointly_taught_group_clashes_only_with_events_outside_group(spark):
    room = {"budova": "A", "mistnost": "1"}
    joint_events = [
        event("KA", "1", roak_idno=f"e{n}", grup_idno="g", **room) for n in range(2_000)
    ]
    timetable_df = make_df(
        spark, "timetable", [*joint_events, event("KB", "2", roak_idno="z", **room)]
    )
    expected = [(f"e{n}", "z", 13) for n in range(2_000)]
    assert to_multiset(
        room_clashes(timetable_df).select("event_a", "event_b", "clash_days")
    ) == to_multiset(expected)


def test_subtree_totals_handles_trees_multiple_parents_and_cycles(spark):
    rng = Random(3)
    edges = [(f"u{n}", f"u{rng.randrange(max(0, n - 6), n)}") for n in range(1, 80)]
    edges += [
        ("u0", "u0"),
        ("u12", "u3"),
        ("u30", "u2"),
        ("u5", "u20"),
        ("lone", "unknown"),
    ]
    edges += [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        *((f"t{n + 1}", f"t{n}") for n in range(9)),
        ("t0", "a"),
    ]

    def compute_expected_totals(root):
        visited, frontier, depth = set(), {root}, -1
        while frontier:
            visited, depth = visited | frontier, depth + 1
            frontier = {
                child for child, parent in edges if parent in frontier
            } - visited
        return root, len(visited), depth, sum(map(len, visited))

    workplaces_df = spark.createDataFrame(
        edges * 2, ["zkratka", "nadrazene_pracoviste"]
    )
    amounts_df = workplaces_df.selectExpr(
        "zkratka AS katedra", "BIGINT(length(zkratka)) AS n"
    ).distinct()
    assert to_multiset(subtree_totals(workplaces_df, amounts_df, "n")) == to_multiset(
        map(compute_expected_totals, dict(edges))
    )


def test_subtree_totals_handles_deep_chain_without_transitive_closure(spark):
    chain_df = spark.range(20_000).selectExpr(
        "STRING(id) AS zkratka", "STRING(id + 1) AS nadrazene_pracoviste"
    )
    totals_df = subtree_totals(
        chain_df, spark.sql("SELECT '0' AS katedra, 7L AS n"), "n"
    )
    assert (
        totals_df.filter(
            "units = INT(zkratka) + 1 AND depth = units - 1 AND n = 7"
        ).count()
        == 20_000
    )
