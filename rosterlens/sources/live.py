"""Fetches audit scopes and pick lists directly from the web service through chained API calls."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_non_empty, all_not_null, map_values
from rosterlens.functions.numbers import parse_integer
from rosterlens.operators import pick_lists
from rosterlens.operators.frames import union_all
from rosterlens.operators.joins import skew_join
from rosterlens.operators.ordering import get_latest_records
from rosterlens.operators.scopes import ScopedTables
from rosterlens.operators.workplaces import DEPARTMENT_KIND, FACULTY_KIND
from rosterlens.schema import DEPARTMENT, FACULTY, PROGRAMME, TEACHER
from rosterlens.session import run_concurrently
from rosterlens.sources.endpoints import (
    COURSE_ENDPOINTS,
    DEFAULT_LANG,
    TIMETABLE_ENDPOINTS,
)
from rosterlens.sources.service import MAX_CONCURRENT_REQUESTS, REQUEST, Pull, Transport
from rosterlens.storage.scratch import materialize, materialize_all

_REQUEST_CONTEXT_COLUMNS = ["request_id", "search_type", "rok", "lang", "user_name"]
_LINEAGE_COLUMNS = ["service", "target", "fetched_at", "response_id", "record_no"]

# For each of the three fetch stages, the endpoint for a request's direct targets, by search type.
_LIST_SERVICES = {
    FACULTY: "departments_by_faculty",
    TEACHER: "courses_by_teacher",
    PROGRAMME: "branches_by_programme",
}
_CATALOGUE_SERVICES = {
    DEPARTMENT: "courses_by_department",
    FACULTY: "courses_by_faculty",
}
_TIMETABLE_SERVICES = {
    DEPARTMENT: "timetable_by_department",
    TEACHER: "timetable_by_teacher",
}


class ScopePull:
    """Fetches the catalogue and timetable for each valid audit request, in its year and language.

    All requests are batched into three stages of parallel calls: lookup lists for faculties,
    teachers and programmes, then courses, then timetables. Calls are deduplicated across requests;
    timetable calls are deduplicated per user.

    ``failures`` holds the calls without a valid response, by ``request_id``. Those requests return
    no records, since partial data would give false findings. ``event_columns`` limits the
    timetable columns.
    """

    def __init__(
        self,
        requests: DataFrame,
        transport: Transport,
        max_concurrent: int = MAX_CONCURRENT_REQUESTS,
        event_columns: Collection[str] = (),
    ):
        self._transport = transport
        self._max_concurrent = max_concurrent
        list_pull, list_calls = self._ask(
            _build_initial_calls(requests, _LIST_SERVICES)
        )
        departments, teacher_courses, branches = _expand_list_responses(
            list_pull, list_calls
        )

        catalogue_pull, course_calls = self._ask(
            _build_initial_calls(requests, _CATALOGUE_SERVICES),
            _build_calls(teacher_courses, "courses_by_department", "katedra"),
            _build_calls(branches, "courses_by_branch", "target"),
        )
        branch_records = catalogue_pull.records(
            "courses_by_branch", columns=("katedra", "zkratka")
        )
        branch_courses = materialize(
            branch_records.select("response_id", "katedra", "zkratka").distinct()
        )
        common_courses = materialize(
            _find_common_courses(branch_courses, course_calls, branches)
        )

        timetable_pull, event_calls = self._ask(
            _build_initial_calls(requests, _TIMETABLE_SERVICES),
            _build_calls(departments, "timetable_by_department", "zkratka"),
            _build_calls(common_courses, "timetable_by_department", "katedra"),
        )
        self.failures = materialize(
            union_all([list_calls, course_calls, event_calls])
            .filter("verdict <> 'ok'")
            .select("request_id", *REQUEST, "http_status", "verdict")
        )
        course_selectors = _build_course_selectors(
            course_calls, teacher_courses, common_courses
        )
        event_selectors = _build_event_selectors(event_calls, common_courses)
        self._selections = (
            partial(
                self._select,
                catalogue_pull,
                course_selectors,
                "zkratka",
                COURSE_ENDPOINTS,
                (),
            ),
            partial(
                self._select,
                timetable_pull,
                event_selectors,
                "predmet",
                TIMETABLE_ENDPOINTS,
                event_columns,
            ),
        )

    def records(self) -> ScopedTables:
        """Return each request's distinct records with their ``response_id`` and ``record_no``."""
        return ScopedTables(
            *run_concurrently(self.failures.sparkSession, self._selections)
        )

    def _select(
        self,
        pull: Pull,
        selectors: DataFrame,
        code_column: str,
        services: Collection[str],
        columns: Collection[str],
    ) -> DataFrame:
        failed_ids = self.failures.select("request_id").distinct()
        valid_selectors = materialize(
            skew_join(selectors, failed_ids, ["request_id"], "left_anti")
        )
        return pull.claimed_records(
            valid_selectors, code_column, *services, columns=columns
        )

    def _ask(self, *calls: DataFrame) -> tuple[Pull, DataFrame]:
        """Execute the calls and return the ``Pull`` and each request's calls with their outcomes."""
        distinct_calls = materialize(
            union_all(calls).filter(all_not_null("target")).distinct()
        )
        pull = Pull(
            distinct_calls, self._transport, self._max_concurrent, count_records=False
        )
        return pull, materialize(pull.answered(distinct_calls))


def _expand_list_responses(list_pull: Pull, calls: DataFrame) -> list[DataFrame]:
    """Return the faculty departments, teacher courses and programme branches for each request."""
    departments, teacher_courses, branches = map(
        list_pull.records, _LIST_SERVICES.values()
    )
    branch_id = parse_integer("obor_idno").cast("string").alias("target")
    projections = (
        departments.select("response_id", "zkratka"),
        teacher_courses.select("response_id", "katedra", "zkratka"),
        branches.select(
            "response_id",
            F.col("response_id").alias("programme"),
            "record_no",
            branch_id,
        ),
    )
    request_context = calls.select(*_REQUEST_CONTEXT_COLUMNS, "response_id")
    return materialize_all(
        *(skew_join(request_context, df, ["response_id"]) for df in projections)
    )


def _build_initial_calls(requests: DataFrame, services: Mapping[str, str]) -> DataFrame:
    """Build one call per search target, choosing the service by the request's search type."""
    has_numeric_id = F.col("search_type").isin(TEACHER, PROGRAMME)
    call_columns = {
        "service": map_values("search_type", services),
        "target": F.when(
            has_numeric_id, parse_integer("target").cast("string")
        ).otherwise(F.col("target")),
        "rok": F.col("rok").cast("string"),
        "lang": F.coalesce("lang", F.lit(DEFAULT_LANG)),
    }
    return (
        requests.filter(F.col("search_type").isin(*services))
        .select(*_REQUEST_CONTEXT_COLUMNS, F.explode("search_target").alias("target"))
        .withColumns(call_columns)
    )


def _build_calls(df: DataFrame, service: str, target_column: str) -> DataFrame:
    return df.select(
        *_REQUEST_CONTEXT_COLUMNS,
        F.lit(service).alias("service"),
        F.col(target_column).alias("target"),
    )


def _find_common_courses(
    branch_courses: DataFrame, calls: DataFrame, branches: DataFrame
) -> DataFrame:
    """Per request, return a programme's first-branch courses whose codes occur in every branch."""
    call_key = ["request_id", "target"]
    programme_key = ["request_id", "programme"]
    first_branches = branches.groupBy(*programme_key).agg(
        F.min_by("target", "record_no").alias("target"),
        F.count_distinct(F.struct("target")).alias("branches"),
    )
    return (
        branches.select(*programme_key, "target")
        .distinct()
        .transform(skew_join, calls.select(*call_key, "response_id"), call_key)
        .transform(
            skew_join,
            branch_courses.select("response_id", "zkratka").distinct(),
            ["response_id"],
        )
        .groupBy(*programme_key, "zkratka")
        .agg(F.count("*").alias("branches"))
        .transform(skew_join, first_branches, [*programme_key, "branches"])
        .transform(skew_join, calls, call_key)
        .transform(skew_join, branch_courses, ["response_id", "zkratka"])
        .select(*_REQUEST_CONTEXT_COLUMNS, *branch_courses.columns)
    )


def _build_course_selectors(
    calls: DataFrame, teacher_courses: DataFrame, common_courses: DataFrame
) -> DataFrame:
    """Select full responses for workplaces, listed codes for teachers, common codes for programmes."""
    call_key = ["request_id", "target"]
    teacher_codes = teacher_courses.selectExpr(
        "request_id", "katedra AS target", "zkratka"
    )
    teacher_selectors = skew_join(
        teacher_codes, calls.select(*call_key, "response_id"), call_key
    )
    full_responses = calls.filter(F.col("search_type").isin(DEPARTMENT, FACULTY))
    return _union_selectors(
        full_responses, union_all([teacher_selectors, common_courses])
    )


def _build_event_selectors(calls: DataFrame, common_courses: DataFrame) -> DataFrame:
    """Select by common course code for programme requests, and full responses for all others."""
    is_programme = F.col("search_type") == PROGRAMME
    codes = common_courses.select("request_id", "zkratka").distinct()
    programme_selectors = skew_join(calls.filter(is_programme), codes, ["request_id"])
    return _union_selectors(calls.filter(~is_programme), programme_selectors)


def _union_selectors(full_responses: DataFrame, code_selectors: DataFrame) -> DataFrame:
    selector_key = ["request_id", "response_id"]
    codes = code_selectors.filter(all_not_null("zkratka")).selectExpr(
        *selector_key, "zkratka AS wanted"
    )
    return union_all([codes, full_responses.select(*selector_key)]).distinct()


def list_entries(
    pull: Pull,
    faculties: Collection[str] = (),
    levels: Collection[str] = (),
    forms: Collection[str] = (),
) -> DataFrame:
    """Extract ``pick_list``, ``code``, ``label`` and teacher ``name`` from university-wide records.

    Codes are not unique, so each entry keeps the lineage columns of its source call and record.
    """
    responses = pull.outcomes().select("response_id", "service", "fetched_at")
    pick_list_by_kind = {FACULTY_KIND: "faculty", DEPARTMENT_KIND: "department"}
    workplaces = pull.records("all_workplaces").withColumns(
        {
            "pick_list": map_values("typ_pracoviste", pick_list_by_kind),
            "code": F.col("zkratka"),
            "label": F.col("zkratka"),
        }
    )
    teachers = (
        pull.records("all_teachers")
        .withColumn("ucit_idno", parse_integer("key").cast("string"))
        .selectExpr("*", "'teacher' AS pick_list", "ucit_idno AS code", "nazev AS name")
        .withColumn("label", F.expr(pick_lists.TEACHER_LABEL))
    )
    programmes = (
        pick_lists.filter_programmes(
            pull.records("all_programmes"), faculties, levels, forms
        )
        .selectExpr(
            "*", "'programme' AS pick_list", f"{pick_lists.PROGRAMME_LABEL} AS label"
        )
        .withColumn("code", parse_integer("stpr_idno").cast("string"))
    )
    entries = union_all([workplaces, teachers, programmes]).filter(
        all_non_empty("pick_list", "code")
    )
    return skew_join(entries, responses, ["response_id"]).select(
        "pick_list", "code", "label", "name", *_LINEAGE_COLUMNS
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate ``list_entries`` by list and code, keeping the latest response's last record."""
    return get_latest_records(
        entries, ["pick_list", "code"], ["fetched_at", "response_id", "record_no"]
    )


def get_teacher_directory(entries: DataFrame) -> DataFrame:
    """Return the teacher directory, ``(ucit_idno, nazev)``, from ``get_latest_entries`` output."""
    teachers = entries.filter("pick_list = 'teacher'")
    return teachers.selectExpr("BIGINT(code) AS ucit_idno", "name AS nazev")
