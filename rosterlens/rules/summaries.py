"""Aggregate findings by course, teacher, workplace and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_not_null
from rosterlens.functions.lists import collect_sorted_set
from rosterlens.functions.text import course_identifier
from rosterlens.operators.joins import skew_join, anti_join_aggregated
from rosterlens.operators.normalize import course_keys, deduplicate_courses
from rosterlens.operators.ordering import rank_by_count
from rosterlens.operators.workplaces import department_faculties
from rosterlens.operators.years import assign_year_pairs
from rosterlens.rules.rule import FINDING_KEY
from rosterlens.schema import COURSE_KEY


def _broken_rules() -> Column:
    return F.array_join(collect_sorted_set("rule"), ",").alias("broken_rules")


def clean_courses(courses: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the courses with no findings, including unscheduled ones."""
    flagged = findings.select(*COURSE_KEY).distinct()
    return (
        deduplicate_courses(courses, ["nazev"])
        .transform(anti_join_aggregated, flagged, COURSE_KEY)
        .withColumn("identifier", course_identifier("katedra", "zkratka"))
    )


def course_verdicts(courses: DataFrame, findings: DataFrame) -> DataFrame:
    """Return every course with its ``broken_rules`` and a ``clean`` flag set if there are none."""
    flagged = findings.groupBy(*COURSE_KEY).agg(_broken_rules())
    return (
        deduplicate_courses(courses, ["nazev"])
        .join(flagged, list(COURSE_KEY), "left")
        .withColumn("clean", F.isnull("broken_rules"))
        .fillna({"broken_rules": ""})
    )


def faculty_scorecard(
    findings: DataFrame, courses: DataFrame, workplaces: DataFrame
) -> DataFrame:
    """Compute the share of flagged courses at department, faculty and year grain."""
    per_course = findings.groupBy(*COURSE_KEY).agg(F.count("*").alias("findings"))
    measures = ("courses", "flagged", "findings")
    grain = "CASE grouping_id() WHEN 0 THEN 'department' WHEN 1 THEN 'faculty' ELSE 'year' END"
    levels = ["rok", "fakulta", "katedra"]
    return (
        course_keys(courses)
        .join(per_course, list(COURSE_KEY), "left")
        .groupBy("rok", "katedra")
        .agg(
            F.expr("count(*) AS courses"),
            F.expr("count(findings) AS flagged"),
            F.expr("coalesce(sum(findings), 0) AS findings"),
        )
        .transform(skew_join, department_faculties(workplaces), ["katedra"], "left")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            F.expr(grain).alias("grain"),
            *(F.sum(name).alias(name) for name in measures)
        )
        .selectExpr("grain", *levels, *measures, "flagged / courses AS flagged_share")
    )


def teacher_worklist(findings: DataFrame) -> DataFrame:
    """Summarise findings per teacher and year, with a ``year_rank`` by finding count."""
    teachers = (
        findings.filter(all_not_null("idno"))
        .groupBy("rok", "idno")
        .agg(
            F.expr("count(*) AS findings"),
            F.expr("count(DISTINCT struct(katedra, zkratka)) AS courses"),
            _broken_rules(),
        )
    )
    return rank_by_count(teachers, "rok", "findings", "year_rank")


def year_over_year(findings: DataFrame, courses: DataFrame) -> DataFrame:
    """Count new, persisting and resolved findings since the prior year, per department and rule."""
    return (
        assign_year_pairs(findings, courses)
        .groupBy(*FINDING_KEY)
        .agg(
            F.expr("bool_or(is_later) AS now"),
            F.expr("bool_or(NOT is_later) AS before"),
        )
        .groupBy("rok", "katedra", "rule")
        .agg(
            F.expr("count_if(NOT before) AS new_findings"),
            F.expr("count_if(before AND now) AS persisting"),
            F.expr("count_if(NOT now) AS resolved"),
        )
    )
