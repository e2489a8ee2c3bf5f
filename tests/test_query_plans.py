"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from rosterlens.operators.joins import salted_join, skew_join
from rosterlens.plans.registry import JOBS
from rosterlens.rules.audit import RULES
from rosterlens.sources.responses import ValidatedResponses
from rosterlens.sources.tables import Tables
from tests.support import to_multiset, course, event, override_spark_conf, write_tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [*RULES, "finding_counts", "clean_courses", "scope_teacher", "common_courses"],
)
def test_plans_avoid_python_udfs_and_forced_broadcasts(spark, small_dir, capsys, name):
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        plan = capture_query_plan(JOBS[name](spark, small_dir), capsys)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|Broadcast|SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = capture_query_plan(JOBS["lecturer_without_events"](spark, small_dir), capsys)
    assert "EqualTo(typ_akce_zkr,Př)" in plan
    columns_read = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert not re.search(
        "prehled_latky|cvicici|poznamka_rozvrhare|datum_od", columns_read
    )


@pytest.mark.parametrize(
    ("name", "target"), [("scope_department", "KA"), ("scope_faculty", "F")]
)
def test_single_scope_filters_are_pushed_down_to_both_scans(
    spark, tmp_path, capsys, name, target
):
    keys = [("KA", "2024"), ("KA", "2023"), ("KB", "2024")]
    data_dir = write_tables(
        tmp_path,
        workplaces=[
            {"zkratka": "KA", "typ_pracoviste": "K", "nadrazene_pracoviste": "F"}
        ],
        courses=[course(department, "1", rok=year) for department, year in keys],
        timetable=[event(department, "1", rok=year) for department, year in keys],
    )
    scope_df = JOBS[name](spark, data_dir, [target], 2024)
    assert to_multiset(scope_df.select("katedra", "rok")) == to_multiset(keys[:1] * 2)
    scan_filters = re.findall(
        r"(?:courses|timetable)\.parquet.*\nPushedFilters: (.*)",
        capture_query_plan(scope_df, capsys),
    )
    assert len(scan_filters) == 2
    assert all(
        "EqualTo(rok,2024)" in filters and "EqualTo(katedra,KA)" in filters
        for filters in scan_filters
    )


def test_response_parsing_pushes_down_service_and_status_filters(
    spark, small_dir, capsys
):
    responses = ValidatedResponses(Tables.stored(spark, small_dir).responses)
    plan = capture_query_plan(responses.current_records("predmety"), capsys)
    [filters] = re.findall(r"responses\.parquet.*\nPushedFilters: (.*)", plan)
    assert (
        "EqualTo(service,predmety)" in filters and "EqualTo(http_status,200)" in filters
    )


def test_finding_counts_scans_timetable_once_without_joins(spark, small_dir, capsys):
    plan = capture_query_plan(JOBS["finding_counts"](spark, small_dir), capsys)
    assert plan.count("timetable.parquet") == 1 and plan.count("courses.parquet") <= 3
    assert "Join" not in plan


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_reduces_skew_without_adaptive_execution(spark, hot_key):
    skewed_df = spark.range(6000).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with override_spark_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert (
            max(to_multiset(joined_df.selectExpr("spark_partition_id()")).values())
            < 1500
        )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "50",
    }
    events_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    courses_df = spark.range(60_000).selectExpr("id DIV 2 AS key").distinct()
    with override_spark_conf(spark, NO_BROADCAST_CONF | small_partition_conf):
        totals_df = skew_join(events_df, courses_df, ["key"]).groupBy("key").sum("id")
        totals_df.collect()
        assert "skew=true" in capture_query_plan(totals_df, capsys)
