"""Jobs that build the findings table and its summaries across all rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.joins import attach_teacher_names
from rosterlens.operators.workplaces import subtree_totals
from rosterlens.rules import counts, summaries
from rosterlens.rules.audit import find_problems
from rosterlens.sources.tables import Tables
from rosterlens.storage.scratch import new_scratch_path
from rosterlens.storage.table import StoredTable


def _findings(tables: Tables, rules: Sequence[str] | None = None) -> DataFrame:
    return find_problems(tables.courses, tables.timetable, rules)


def all_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[str] | None = None,
) -> DataFrame:
    """Write all rule violations per course and teacher to ``findings``, partitioned by year."""
    output_dir = output_dir or new_scratch_path(spark, "all_findings")
    findings = _findings(Tables.stored(spark, data_dir), rules)
    return StoredTable(spark, f"{output_dir}/findings", by_year=True).replace(findings)


def finding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's row count per year, along with total and scheduled course counts."""
    tables = Tables.stored(spark, data_dir)
    return counts.finding_counts(tables.courses, tables.timetable)


def clean_courses(
    spark: SparkSession, data_dir: str, rules: Sequence[str] | None = None
) -> DataFrame:
    """Return the courses with no findings."""
    tables = Tables.stored(spark, data_dir)
    return summaries.clean_courses(tables.courses, _findings(tables, rules))


def faculty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flagged courses for each department, faculty and year."""
    tables = Tables.stored(spark, data_dir)
    return summaries.faculty_scorecard(
        _findings(tables), tables.courses, tables.workplaces
    )


def teacher_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group findings by teacher and rank by count, so each teacher is contacted only once."""
    tables = Tables.stored(spark, data_dir)
    worklist = attach_teacher_names(
        summaries.teacher_worklist(_findings(tables)), tables.teachers
    )
    return worklist.select(
        "rok", "idno", "jmena", "findings", "courses", "broken_rules", "year_rank"
    )


def findings_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, persisting and resolved findings year over year, per department and rule."""
    tables = Tables.stored(spark, data_dir)
    return summaries.year_over_year(_findings(tables), tables.courses)


def workplace_tree_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finding counts for each workplace, including all of its descendants."""
    tables = Tables.stored(spark, data_dir)
    department_counts = (
        _findings(tables).groupBy("katedra").agg(F.count("*").alias("findings"))
    )
    return subtree_totals(tables.workplaces, department_counts, "findings")
