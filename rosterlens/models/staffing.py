"""Suggests teachers for course roles that have teaching hours but no staff.

Every staffed role in the catalogue is a training example: its staff list is held out, and the model
estimates how often teachers with each combination of course history features appear on it. A
candidate's score is the higher of that rate and their weighted share of the department's listings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_not_null
from rosterlens.functions.lists import distinct_ids, is_member, null_to_empty_array
from rosterlens.functions.numbers import parse_id_list, parse_integer
from rosterlens.operators.assignments import (
    ASSIGNMENT_KEY,
    ROLE_KEY,
    get_event_assignments,
)
from rosterlens.operators.joins import skew_join
from rosterlens.operators.normalize import deduplicate_courses
from rosterlens.schema import COURSE_KEY, GUARANTORS, QUANTITIES, ROLES, STAFF_LISTS
from rosterlens.storage.scratch import checkpoint

DEFAULT_NUM_SUGGESTIONS = 3

# Features of a teacher's history in a course. Each counts matching listings: (predicate, cap).
_HISTORY_FEATURES = {
    "same_role_nearby": ("listed_as = role AND abs(double(listed_year) - year) = 1", 2),
    "same_role": ("listed_as = role", 3),
    "guarantor_now": ("listed_as = 'guarantor' AND listed_rok = rok", 1),
    "teaching_now": ("listed_as <> 'guarantor' AND listed_rok = rok", 2),
    "other_roles_before": ("listed_as <> role AND listed_rok <> rok", 2),
}

# Smoothing pseudocount of negatives, so that rare feature combinations cannot score high by chance.
_PRIOR_MISSES = 2
# Weight of a teacher's share of department listings relative to the course history score.
_NO_HISTORY_WEIGHT = 0.1


def suggest_teachers(
    courses: DataFrame, num_suggestions: int = DEFAULT_NUM_SUGGESTIONS
) -> DataFrame:
    """Return the department's top candidates for each unstaffed role, ranked by ``suggestion_no``.

    Only teachers with a history in the course and the department's most listed teachers are scored.
    No other teacher can outrank the latter, so the result is the same as scoring every teacher.
    """
    roles = checkpoint(_get_course_roles(courses))
    unstaffed_roles = roles.filter("is_gap").select(*ROLE_KEY)
    fallbacks = skew_join(
        unstaffed_roles,
        _get_most_listed_teachers(courses, num_suggestions),
        ["katedra"],
    )
    scored = (
        _score_history_candidates(roles)
        .unionByName(fallbacks)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(F.max("score").alias("score"))
    )
    return _top_n_per_group(scored, ROLE_KEY, num_suggestions).select(
        *ROLE_KEY, "suggestion_no", "idno"
    )


def confirm_suggestions(suggestions: DataFrame, timetable: DataFrame) -> DataFrame:
    """Flag suggestions as ``confirmed`` if found in the timetable, which the model does not use."""
    scheduled = (
        get_event_assignments(timetable).distinct().withColumn("confirmed", F.lit(True))
    )
    return suggestions.join(scheduled, list(ASSIGNMENT_KEY), "left").selectExpr(
        *suggestions.columns, "confirmed IS NOT NULL AS confirmed"
    )


def _top_n_per_group(
    scored: DataFrame, group_key: tuple[str, ...], size: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*group_key).orderBy(F.desc("score"), "idno")
    )
    return scored.withColumn("suggestion_no", rank).filter(
        F.col("suggestion_no") <= size
    )


def _get_course_roles(courses: DataFrame) -> DataFrame:
    """Return ``staff`` per course and role, including guarantors, and flag unstaffed roles."""
    stack_args = ", ".join(
        [
            f"'guarantor', {GUARANTORS}, NULL",
            *(f"'{r.name}', {r.ids}, {r.quantity}" for r in ROLES),
        ]
    )
    return (
        deduplicate_courses(courses, [*STAFF_LISTS.values(), *QUANTITIES])
        .selectExpr(
            *COURSE_KEY,
            f"stack({len(STAFF_LISTS)}, {stack_args}) AS (role, staff, hours)",
        )
        .withColumns(
            {
                "year": parse_integer("rok"),
                "staff": distinct_ids(parse_id_list("staff")),
                "hours": parse_id_list("hours"),
            }
        )
        .withColumn(
            "is_gap", F.expr("size(staff) = 0 AND exists(hours, h -> h <> 0) IS TRUE")
        )
        .drop("hours")
    )


def _score_history_candidates(roles: DataFrame) -> DataFrame:
    """For each unstaffed role, score the teachers that the course lists in another role or year."""
    listings = roles.selectExpr(
        "katedra",
        "zkratka",
        "rok AS listed_rok",
        "year AS listed_year",
        "role AS listed_as",
        "explode(staff) AS idno",
    )
    target_roles = roles.filter("is_gap OR (role <> 'guarantor' AND size(staff) > 0)")
    feature_exprs = (
        f"least(count_if({predicate}), {cap}) AS {name}"
        for name, (predicate, cap) in _HISTORY_FEATURES.items()
    )
    candidates = checkpoint(
        skew_join(target_roles, listings, ["katedra", "zkratka"])
        .filter("listed_rok <> rok OR listed_as <> role")
        .groupBy(*ASSIGNMENT_KEY, "is_gap", is_member("staff", "idno").alias("on_list"))
        .agg(*map(F.expr, feature_exprs))
    )
    feature_columns = ["role", *_HISTORY_FEATURES]
    rates = (
        candidates.filter("NOT is_gap")
        .groupBy(*feature_columns)
        .agg(F.expr(f"count_if(on_list) / (count(*) + {_PRIOR_MISSES}) AS score"))
    )
    return skew_join(candidates.filter("is_gap"), rates, feature_columns).select(
        *ASSIGNMENT_KEY, "score"
    )


def _get_most_listed_teachers(courses: DataFrame, size: int) -> DataFrame:
    """Return each department's most listed teachers, scored by their weighted share of listings."""
    staff_ids = F.concat(
        *(null_to_empty_array(parse_id_list(name)) for name in STAFF_LISTS.values())
    )
    listing_counts = (
        courses.filter(all_not_null("katedra"))
        .select("katedra", F.explode(distinct_ids(staff_ids)).alias("idno"))
        .groupBy("katedra", "idno")
        .agg(F.count("*").alias("score"))
    )
    totals = listing_counts.groupBy("katedra").agg(F.sum("score").alias("total"))
    return (
        _top_n_per_group(listing_counts, ("katedra",), size)
        .join(totals, "katedra")
        .selectExpr(
            "katedra", "idno", f"{_NO_HISTORY_WEIGHT}D * score / total AS score"
        )
    )
