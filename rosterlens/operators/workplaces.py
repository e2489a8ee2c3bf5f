"""Operators on the hierarchy of faculties, departments and other units."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.lists import collect_sorted_set
from rosterlens.operators.graphs import aggregate_subtrees, shortest_paths
from rosterlens.operators.joins import skew_join
from rosterlens.storage.scratch import materialize

FACULTY_KIND = "F"
DEPARTMENT_KIND = "K"


def list_workplaces(
    workplaces: DataFrame, kind: str, parents: Collection[str] = ()
) -> DataFrame:
    """Return distinct (unit, parent) pairs for a ``kind`` of unit, filtered by ``parents`` if given."""
    units = workplaces.filter(F.col("typ_pracoviste") == kind)
    if parents:
        units = units.filter(F.col("nadrazene_pracoviste").isin(*parents))
    return units.select("zkratka", "nadrazene_pracoviste").distinct()


def workplace_pick_list(workplaces: DataFrame) -> DataFrame:
    """List all faculties and departments, with each faculty's child ``departments``."""
    children = (
        _faculty_links(workplaces)
        .groupBy(
            F.lit(FACULTY_KIND).alias("typ_pracoviste"),
            F.col("fakulta").alias("zkratka"),
        )
        .agg(collect_sorted_set("katedra").alias("children"))
    )
    unit_key = ["typ_pracoviste", "zkratka"]
    departments = F.when(
        F.col("typ_pracoviste") == FACULTY_KIND, F.concat_ws(",", "children")
    )
    return (
        workplaces.filter(F.col("typ_pracoviste").isin(FACULTY_KIND, DEPARTMENT_KIND))
        .select(unit_key)
        .distinct()
        .join(children, unit_key, "left")
        .select(*unit_key, departments.alias("departments"))
    )


def department_faculties(workplaces: DataFrame) -> DataFrame:
    """Return ``(katedra, fakulta)`` for each department directly under a faculty.

    If a department has several parent faculties, the smallest faculty code is used.
    """
    return (
        _faculty_links(workplaces)
        .groupBy("katedra")
        .agg(F.min("fakulta").alias("fakulta"))
    )


def _faculty_links(workplaces: DataFrame) -> DataFrame:
    faculties = list_workplaces(workplaces, FACULTY_KIND).selectExpr(
        "zkratka AS fakulta"
    )
    departments = list_workplaces(workplaces, DEPARTMENT_KIND).toDF(
        "katedra", "fakulta"
    )
    return skew_join(departments, faculties.distinct(), ["fakulta"])


def subtree_totals(
    workplaces: DataFrame, amounts: DataFrame, amount_column: str
) -> DataFrame:
    """Compute each unit's subtree size (``units``), ``depth`` and sum of ``amount_column``.

    ``amounts`` must have one row per ``katedra``. Subtrees without shared nodes or cycles are
    aggregated using one row per unit, regardless of depth. A unit with multiple parents or in a
    cycle counts once in every subtree that reaches it. Descendants are therefore enumerated only
    for the ancestors of such units, with each proper tree below them collapsed into a single row.
    """
    units = workplaces.selectExpr("zkratka AS node").distinct()
    edges = materialize(
        workplaces.selectExpr("nadrazene_pracoviste AS source", "zkratka AS target")
        .filter("source <> target")
        .distinct()
        .transform(skew_join, units.toDF("source"), ["source"])
    )
    parents = edges.groupBy(F.col("target").alias("node")).agg(
        F.expr("IF(count(*) = 1, min(source), NULL) AS parent")
    )
    shared_nodes = parents.filter("parent IS NULL").selectExpr("node AS target")
    shared_node_parents = skew_join(edges, shared_nodes, ["target"]).selectExpr(
        "source AS node", "true AS marked"
    )
    nodes = materialize(
        units.join(parents, "node", "left")
        .join(shared_node_parents.distinct(), "node", "left")
        .join(
            amounts.selectExpr("katedra AS node", f"{amount_column} AS amount"),
            "node",
            "left",
        )
        .fillna({"marked": False, "amount": 0})
    )
    partial_totals = materialize(
        aggregate_subtrees(nodes)
        .join(nodes.selectExpr("node", "amount AS own"), "node")
        .selectExpr(
            "node AS target",
            "marked",
            "IF(marked, 1, units) AS units",
            "IF(marked, 0, depth) AS depth",
            "IF(marked, own, amount) AS amount",
        )
    )

    non_tree_nodes = partial_totals.filter("marked").selectExpr("target AS source")
    descendants = shortest_paths(skew_join(edges, non_tree_nodes, ["source"]))
    return (
        skew_join(descendants, partial_totals, ["target"])
        .unionByName(partial_totals.selectExpr("*", "target AS source", "0 AS steps"))
        .groupBy(F.col("source").alias("zkratka"))
        .agg(
            F.sum("units").alias("units"),
            F.expr("max(steps + depth) AS depth"),
            F.sum("amount").alias(amount_column),
        )
    )
