"""Catalogue change detection and reconciliation across records, years and other sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import (
    matching_labels,
    evaluate_once,
    all_not_null,
    sql_string_array,
)
from rosterlens.functions.dates import is_year
from rosterlens.functions.lists import distinct_ids, distinct_ids_sql, array_to_string
from rosterlens.functions.numbers import parse_id_list, parse_id_list_sql
from rosterlens.operators.assignments import ASSIGNMENT_KEY, ROLE_KEY
from rosterlens.operators.joins import skew_join
from rosterlens.operators.normalize import deduplicate_courses
from rosterlens.operators.years import assign_year_pairs
from rosterlens.schema import COURSE_KEY, GUARANTORS, QUANTITIES, ROLES, STAFF_LISTS

_HOURS_COLUMNS = tuple(name for role in ROLES for name in (role.quantity, role.unit))

# Course columns tracked for changes, and the subset covered by an accreditation.
PARAMETERS = ("nazev", *STAFF_LISTS.values(), *_HOURS_COLUMNS)
ACCREDITED_PARAMETERS = ("nazev", GUARANTORS, *_HOURS_COLUMNS)

# Maps each staff role to its yes/no flag column in teacher_courses.
_STAFF_FLAGS = {"guarantor": "garant", **{role.name: role.names for role in ROLES}}


def _get_course_parameters(
    df: DataFrame, columns: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per course with the raw values of ``columns`` in a ``parameters`` array."""
    return deduplicate_courses(df, columns, extra_keys).select(
        *extra_keys, *COURSE_KEY, F.array(*columns).alias("parameters")
    )


def _changed_columns(
    old_column: str, new_column: str, columns: Sequence[str]
) -> Column:
    """Return the comma-separated names of the columns that differ between two parameter arrays.

    The result is null if either array is null. List columns are compared as sets to ignore
    formatting, and are only parsed if their raw strings differ.
    """
    old = f"{old_column}[at]"
    new = f"{new_column}[at]"
    is_list = f"array_contains({sql_string_array([*STAFF_LISTS.values(), *QUANTITIES])}, name)"
    same_set = f"{distinct_ids_sql(parse_id_list_sql(old))} = {distinct_ids_sql(parse_id_list_sql(new))}"
    is_equal = f"{old} <=> {new} OR ({is_list} AND {same_set})"
    changed = F.expr(
        f"array_join(filter({sql_string_array(columns)}, (name, at) -> NOT ({is_equal})), ',')"
    )
    return evaluate_once(F.when(all_not_null(old_column, new_column), changed))


def course_revisions(courses: DataFrame) -> DataFrame:
    """Find courses ``added``, ``removed`` or ``changed`` since the previous academic year."""
    revision_expr = """CASE WHEN old IS NULL THEN 'added'
                       WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS revision"""
    return (
        assign_year_pairs(_get_course_parameters(courses, PARAMETERS), courses)
        .groupBy(*COURSE_KEY)
        .agg(
            F.expr("max(IF(is_later, NULL, parameters)) AS old"),
            F.expr("max(IF(is_later, parameters, NULL)) AS new"),
        )
        .withColumn("changed_columns", _changed_columns("old", "new", PARAMETERS))
        .filter("NOT changed_columns <=> ''")
        .selectExpr(*COURSE_KEY, revision_expr, "changed_columns")
    )


def accreditation_changes(
    branch_courses: DataFrame, courses: DataFrame, year: int | None = None
) -> DataFrame:
    """Compare each branch's study plan in ``year`` with its earliest (accredited) plan.

    ``year`` defaults to the latest year in the catalogue. If a branch has no plan for that year,
    all its courses are reported as dropped or withdrawn.

    Returns one row per branch, course and ``drift``:

    * ``added``: currently planned, but not accredited;
    * ``withdrawn``: accredited, but no longer in the catalogue;
    * ``dropped``: accredited and still offered, but no longer planned;
    * ``recategorised``: planned in a different category;
    * ``revised``: still planned, with a different title, guarantors or hours (``changed_columns``).
    """
    plans = branch_courses.filter(all_not_null(*COURSE_KEY) & is_year("rok"))
    if year is None:
        year = (
            courses.filter(all_not_null(*COURSE_KEY) & is_year("rok"))
            .agg(F.max("rok"))
            .first()[0]
        )
    periods = (
        plans.groupBy("obor_idno")
        .agg(
            F.min("rok").alias("accredited_rok"),
            F.lit(year).cast("string").alias("newest_rok"),
        )
        .filter("accredited_rok < newest_rok")
    )
    planned = (
        skew_join(plans, periods, ["obor_idno"])
        .filter("rok IN (accredited_rok, newest_rok)")
        .groupBy("obor_idno", "accredited_rok", "newest_rok", "katedra", "zkratka")
        .agg(
            F.expr("bool_or(rok = newest_rok) AS planned"),
            F.expr(
                "min(IF(rok = accredited_rok, vyznam_predmetu, NULL)) AS accredited_category"
            ),
            F.expr("min(IF(rok = newest_rok, vyznam_predmetu, NULL)) AS category"),
        )
        .withColumnRenamed("newest_rok", "rok")
    )
    accredited = _get_course_parameters(
        plans, ACCREDITED_PARAMETERS, ["obor_idno"]
    ).withColumnsRenamed({"rok": "accredited_rok", "parameters": "accredited"})
    drift_conditions = {
        "added": "accredited IS NULL",
        "withdrawn": "accredited IS NOT NULL AND parameters IS NULL",
        "dropped": "NOT planned AND parameters IS NOT NULL",
        "recategorised": "upper(accredited_category) <> upper(category)",
        "revised": "planned AND changed <> ''",
    }
    changed = _changed_columns("accredited", "parameters", ACCREDITED_PARAMETERS)
    return (
        skew_join(
            planned,
            accredited,
            ["obor_idno", "accredited_rok", *COURSE_KEY[1:]],
            "left",
        )
        .transform(
            skew_join,
            _get_course_parameters(courses, ACCREDITED_PARAMETERS),
            COURSE_KEY,
            "left",
        )
        .withColumn("changed", changed)
        .withColumn("drift", F.explode(matching_labels(drift_conditions)))
        .selectExpr(
            "obor_idno",
            "accredited_rok",
            *COURSE_KEY,
            "drift",
            "accredited_category",
            "category",
            "IF(drift = 'revised', changed, NULL) AS changed_columns",
        )
    )


def _get_staff_sets(courses: DataFrame) -> DataFrame:
    """Return the distinct ``staff`` IDs for each record and role, including guarantors."""
    stack_args = ", ".join(f"'{role}', {ids}" for role, ids in STAFF_LISTS.items())
    return (
        courses.filter(all_not_null(*COURSE_KEY))
        .selectExpr(
            *COURSE_KEY, f"stack({len(STAFF_LISTS)}, {stack_args}) AS (role, ids)"
        )
        .select(*ROLE_KEY, distinct_ids(parse_id_list("ids")).alias("staff"))
    )


def conflicting_records(courses: DataFrame) -> DataFrame:
    """Find roles with conflicting staff across a course's records, and the teachers that differ."""
    duplicate_keys = courses.groupBy(*COURSE_KEY).count().filter("count > 1")
    return (
        _get_staff_sets(skew_join(courses, duplicate_keys, COURSE_KEY))
        .distinct()
        .selectExpr(*ROLE_KEY, "posexplode_outer(staff) AS (place, idno)")
        .groupBy(*ASSIGNMENT_KEY)
        # Each variant is counted once, under its first teacher, or under null if it has none.
        .agg(
            F.expr("count(*) AS votes"),
            F.expr("count_if(coalesce(place, 0) = 0) AS variants"),
        )
        .groupBy(*ROLE_KEY)
        .agg(
            F.sum("variants").alias("variants"),
            F.expr("collect_list((idno, votes)) AS staff"),
        )
        .filter("variants > 1")
        .withColumn(
            "disputed",
            F.expr("sort_array(filter(staff, s -> s.votes < variants).idno)"),
        )
        .select(*ROLE_KEY, "variants", array_to_string("disputed").alias("disputed"))
    )


def reconcile_teacher_courses(
    teacher_courses: DataFrame, courses: DataFrame
) -> DataFrame:
    """Find assignments that appear in the catalogue or in ``teacher_courses``, but not in both."""
    catalogue_assignments = _get_staff_sets(courses).selectExpr(
        *ROLE_KEY, "explode_outer(staff) AS idno", "true AS in_catalogue"
    )
    flagged_roles = matching_labels(
        {role: f"{flag} = 'ANO'" for role, flag in _STAFF_FLAGS.items()}
    )
    teacher_assignments = teacher_courses.withColumn(
        "role", F.explode(flagged_roles)
    ).selectExpr(*ROLE_KEY, "ucit_idno AS idno", "false AS in_catalogue")
    return (
        catalogue_assignments.unionByName(teacher_assignments)
        .filter(all_not_null(*ASSIGNMENT_KEY))
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.expr("bool_or(in_catalogue) AS in_catalogue"),
            F.expr("bool_or(NOT in_catalogue) AS in_lists"),
        )
        .filter("in_catalogue <> in_lists")
        .selectExpr(
            *ASSIGNMENT_KEY, "IF(in_catalogue, 'courses', 'teacher_courses') AS only_in"
        )
    )
