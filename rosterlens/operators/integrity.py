"""Referential integrity and academic year checks for the timetable and catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import evaluate_once, all_not_null
from rosterlens.functions.dates import academic_year, parse_date, year_label
from rosterlens.functions.lists import null_to_empty_array
from rosterlens.functions.numbers import parse_id_list, parse_integer
from rosterlens.functions.text import normalize_course_code
from rosterlens.operators.assignments import (
    get_declared_assignments,
    get_event_assignments,
)
from rosterlens.operators.joins import skew_join, anti_join_aggregated
from rosterlens.operators.normalize import course_keys
from rosterlens.schema import COURSE_KEY, EVENT_COURSE_KEY, EVENT_TEACHERS, STAFF_LISTS
from rosterlens.storage.scratch import materialize


def orphan_events(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find timetable course keys missing from the catalogue, with a reason and a suggested code."""
    catalogue_keys = course_keys(courses).withColumnRenamed("zkratka", "predmet")
    event_counts = timetable.groupBy(*EVENT_COURSE_KEY).agg(
        F.count("*").alias("event_rows")
    )
    orphans = materialize(
        anti_join_aggregated(event_counts, catalogue_keys, EVENT_COURSE_KEY)
    )
    known_codes = catalogue_keys.selectExpr(
        "rok", "predmet", "true AS elsewhere"
    ).distinct()
    reason = (
        F.when(~all_not_null(*EVENT_COURSE_KEY), "missing_key")
        .when(F.col("elsewhere"), "other_department")
        .otherwise("unknown_code")
    )
    return (
        skew_join(orphans, known_codes, ["rok", "predmet"], "left")
        .join(_nearest_codes(orphans, catalogue_keys), list(EVENT_COURSE_KEY), "left")
        .select(*EVENT_COURSE_KEY, "event_rows", reason.alias("reason"), "suggestion")
    )


def _nearest_codes(orphans: DataFrame, catalogue_keys: DataFrame) -> DataFrame:
    """Find each orphan's closest course code in its department, within an edit distance of one.

    Ties are broken by the smallest code. Only the smallest code per edit pattern is kept before the
    join, so each pattern matches at most one row however many codes the department has.
    """
    pattern_key = ["rok", "katedra", "edits", "head", "tail"]
    orphan_patterns = _edit_patterns(orphans)
    candidate_codes = (
        _edit_patterns(catalogue_keys)
        .join(orphan_patterns.select(*pattern_key).distinct(), pattern_key)
        .groupBy(*pattern_key)
        .agg(F.min("predmet").alias("code"))
    )
    return (
        skew_join(orphan_patterns, candidate_codes, pattern_key)
        .groupBy(*EVENT_COURSE_KEY)
        .agg(F.expr("min(struct(edits, code)).code AS suggestion"))
    )


def _edit_patterns(keys: DataFrame) -> DataFrame:
    """Generate prefix (``head``) and suffix (``tail``) patterns for fuzzy matching of course codes.

    Each code yields an exact-match pattern, a split omitting each character, and a split at each
    character boundary. Two codes are within one edit if and only if they share a pattern: both omit
    a character for a substitution, and only one does for an insertion or deletion.
    """
    return (
        keys.withColumn("text", normalize_course_code("predmet"))
        .selectExpr(
            *EVENT_COURSE_KEY, "text", "explode(sequence(-1, 2 * length(text))) AS cut"
        )
        .selectExpr(
            *EVENT_COURSE_KEY,
            "IF(cut < 0, 0, 1) AS edits",
            "left(text, int(cut DIV 2)) AS head",
            "substr(text, int((cut + 1) DIV 2) + 1) AS tail",
        )
    )


def misfiled_events(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Suggest a department for timetable course keys that are missing from the catalogue.

    A scheduled teacher counts as a vote for a department if it is the only one that declares them
    for that code and role. The department with the most ``votes`` wins; ties break alphabetically.
    """
    join_key = ["rok", "zkratka", "role", "idno"]
    department_lookup = (
        get_declared_assignments(courses)
        .groupBy(*join_key)
        .agg(F.min("katedra").alias("home"), F.max("katedra").alias("other_home"))
        .filter("home = other_home")
    )
    catalogue_keys = course_keys(courses).selectExpr("*", "true AS listed")
    return (
        skew_join(
            get_event_assignments(timetable).distinct(),
            catalogue_keys,
            COURSE_KEY,
            "left",
        )
        .filter("listed IS NULL")
        .transform(skew_join, department_lookup, join_key)
        .groupBy(*COURSE_KEY, "home")
        .agg(F.count_distinct("idno").alias("votes"))
        .groupBy("rok", "katedra", F.col("zkratka").alias("predmet"))
        .agg(
            F.expr("min(struct(-votes, home)).home AS suggested_katedra"),
            F.max("votes").alias("votes"),
        )
    )


def unknown_teachers(
    courses: DataFrame, timetable: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Find teacher IDs missing from the directory and count the referencing rows in each table."""

    def extract_teacher_ids(
        df: DataFrame, id_columns: list[str], in_catalogue: bool
    ) -> DataFrame:
        ids = F.array_distinct(
            F.concat(*(null_to_empty_array(parse_id_list(name)) for name in id_columns))
        )
        return df.select(
            F.explode(ids).alias("idno"), F.lit(in_catalogue).alias("in_catalogue")
        )

    return (
        extract_teacher_ids(courses, list(STAFF_LISTS.values()), in_catalogue=True)
        .unionByName(
            extract_teacher_ids(timetable, [EVENT_TEACHERS], in_catalogue=False)
        )
        .filter(all_not_null("idno"))
        .groupBy("idno")
        .agg(
            F.expr("count_if(in_catalogue) AS course_rows"),
            F.expr("count_if(NOT in_catalogue) AS event_rows"),
        )
        .transform(
            anti_join_aggregated, teachers.selectExpr("ucit_idno AS idno"), ["idno"]
        )
    )


def events_outside_academic_year(timetable: DataFrame) -> DataFrame:
    """Find event start and end dates that fall outside the academic year given by ``rok``."""
    event_key = ["roak_idno", *EVENT_COURSE_KEY]
    return (
        timetable.unpivot(
            event_key, ["datum_od", "datum_do"], "date_column", "event_date"
        )
        .withColumn("event_date", evaluate_once(parse_date("event_date")))
        .withColumn("academic_year", academic_year("event_date"))
        .filter(F.col("academic_year") != parse_integer("rok"))
        .distinct()
        .withColumn("year_label", year_label("academic_year"))
    )
