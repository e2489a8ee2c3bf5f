"""Jobs that compare the catalogue across records, years, study plans and teacher course lists."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import catalogue, scopes
from rosterlens.operators.joins import skew_join
from rosterlens.schema import COURSE_KEY
from rosterlens.sources.tables import Tables


def course_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses added, removed or changed between consecutive academic years."""
    return catalogue.course_revisions(Tables.stored(spark, data_dir).courses)


def accreditation_changes(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the differences between each programme's courses and its original study plan."""
    tables = Tables.stored(spark, data_dir)
    changes = catalogue.accreditation_changes(
        tables.branch_courses, tables.courses, year
    )
    programmes = tables.programmes.selectExpr(
        "stpr_idno", "kod", "nazev AS programme", "fakulta"
    )
    return (
        skew_join(changes, tables.branches, ["obor_idno"])
        .transform(skew_join, programmes, ["stpr_idno"], "left")
        .select(*programmes.columns, *changes.columns)
    )


def common_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programme's category B courses whose code appears in every branch's plan."""
    tables = Tables.stored(spark, data_dir)
    common = scopes.common_courses(tables.branches, tables.branch_courses)
    return common.select("stpr_idno", "obor_idno", *COURSE_KEY, "semestr", "nazev")


def conflicting_course_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses whose records list different staff, so deduplication can affect the audit."""
    return catalogue.conflicting_records(Tables.stored(spark, data_dir).courses)


def teacher_courses_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find role assignments that differ between the catalogue and the teacher course lists."""
    tables = Tables.stored(spark, data_dir)
    return catalogue.reconcile_teacher_courses(tables.teacher_courses, tables.courses)
