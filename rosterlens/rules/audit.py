"""Run all thirteen rules, or a subset, on a raw catalogue and timetable.

``find_problems`` returns one narrow table of findings, and ``run_audit`` returns a detailed report
per rule. Each year is audited independently. ``scope`` lists additional columns in both tables that
identify an audit, so a single Spark plan can process any number of requests.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.columns import choose, all_not_null
from rosterlens.operators.assignments import count_events
from rosterlens.operators.frames import require_columns, union_all
from rosterlens.operators.joins import skew_join
from rosterlens.operators.normalize import course_keys
from rosterlens.rules import records, staffing
from rosterlens.rules.rule import FINDING_KEY, Rule
from rosterlens.schema import (
    COURSE_COLUMNS,
    COURSE_KEY,
    EVENT_COURSE_KEY,
    EVENT_SLOT_COLUMNS,
    EVENT_TEACHERS,
    EVENT_TYPE,
)
from rosterlens.storage.scratch import TEXT_COMPRESSION, materialize_all

_RULE_FAMILIES = (records.RULES, staffing.WITHOUT_EVENTS, staffing.NOT_IN_SYLLABUS)

RULES: dict[str, Rule] = {
    rule.name: rule for family in _RULE_FAMILIES for rule in family
}

AUDITED_COURSE_COLUMNS = COURSE_COLUMNS[: COURSE_COLUMNS.index("semestr")]
AUDITED_EVENT_COLUMNS = (*EVENT_COURSE_KEY, EVENT_TYPE, EVENT_TEACHERS)
REPORTED_EVENT_COLUMNS = (*AUDITED_EVENT_COLUMNS, *EVENT_SLOT_COLUMNS)


class Reports(Mapping[str, DataFrame]):
    """Mapping from rule name to report. Rules in the same family are computed together."""

    def __init__(
        self, families: Mapping[tuple[Rule, ...], DataFrame], scope: Sequence[str] = ()
    ):
        self._families = families
        self._scope = scope
        self._rows = {rule.name: df for rules, df in families.items() for rule in rules}

    def __getitem__(self, name: str) -> DataFrame:
        df = self._rows[name].filter(F.col("rule") == name)
        return df.selectExpr(*self._scope, *RULES[name].layout())

    def __iter__(self) -> Iterator[str]:
        return iter(self._rows)

    def __len__(self) -> int:
        return len(self._rows)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self._families.values())).sparkSession

    def materialized(self) -> "Reports":
        """Return a materialized copy of the reports to avoid recomputing them on each read."""
        materialized_dfs = materialize_all(
            *self._families.values(), partition_by="rule", compression=TEXT_COMPRESSION
        )
        return Reports(dict(zip(self._families, materialized_dfs)), self._scope)

    def shared_out(
        self,
        fan_out: Callable[[DataFrame], DataFrame],
        courses: DataFrame,
        scope: Sequence[str],
    ) -> "Reports":
        """Fan out unresolved reports to the audits that share them, then resolve them per audit.

        ``fan_out`` replicates rows keyed by course for each audit that includes that course.
        """
        scoped_course_keys = fan_out(course_keys(courses, self._scope))
        families = {rules: fan_out(df) for rules, df in self._families.items()}
        for rules, df in families.items():
            if rules[0] in staffing.NOT_IN_SYLLABUS:
                families[rules] = staffing.drop_misfiled(df, scoped_course_keys, scope)
        return Reports(families, scope)

    def united(self, *columns: str, **rule_exprs: Callable[[Rule], str]) -> DataFrame:
        """Union all reports, selecting ``rule``, common ``columns`` and per-rule SQL expressions."""
        return union_all(
            df.select(
                "rule",
                *columns,
                *(
                    choose(
                        "rule", {rule.name: build_expr(rule) for rule in rules}
                    ).alias(name)
                    for name, build_expr in rule_exprs.items()
                ),
            )
            for rules, df in self._families.items()
        )


def _select_rules(names: Iterable[str] | None) -> list[tuple]:
    """Return the selected rules grouped by family, or all rules if ``names`` is None."""
    selected = set(RULES if names is None else names)
    if not selected or not selected <= RULES.keys():
        raise ValueError(
            f"Cannot run {sorted(selected)}; choose one or more of {list(RULES)}"
        )
    return [
        tuple(rule for rule in family if rule.name in selected)
        for family in _RULE_FAMILIES
    ]


def run_audit(
    courses: DataFrame,
    timetable: DataFrame,
    teachers: DataFrame | None = None,
    rules: Iterable[str] | None = None,
    scope: Sequence[str] = (),
    include_unscheduled: bool = False,
    settled: bool = True,
) -> Reports:
    """Build reports for the selected rules, adding names from ``teachers`` if given.

    Roles with no events are skipped by default. With ``include_unscheduled``, all their declared
    teachers are reported as having no events. Pass ``settled=False`` if the reports will be fanned
    out with ``shared_out``, which resolves them per audit.
    """
    require_columns(courses, AUDITED_COURSE_COLUMNS, "courses")
    require_columns(timetable, REPORTED_EVENT_COLUMNS, "timetable")
    if teachers is not None:
        require_columns(teachers, ("ucit_idno", "nazev"), "teachers")
    record_rules, without_events, not_in_syllabus = _select_rules(rules)
    families = {}
    if record_rules:
        families[record_rules] = records.report_rows(
            courses, timetable, record_rules, scope
        )
    if without_events:
        families[without_events] = staffing.without_events_rows(
            courses, timetable, teachers, without_events, scope, include_unscheduled
        )
    if not_in_syllabus:
        families[not_in_syllabus] = staffing.not_in_syllabus_rows(
            courses, timetable, teachers, not_in_syllabus, scope, settled
        )
    return Reports(families, scope)


def find_problems(
    courses: DataFrame,
    timetable: DataFrame,
    rules: Iterable[str] | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one finding per distinct rule, course and flagged teacher."""
    return resolve_findings(
        course_level_problems(courses, timetable, rules, scope), courses, scope
    )


def course_level_problems(
    courses: DataFrame,
    timetable: DataFrame,
    rules: Iterable[str] | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the rules on each course independently, producing input for ``resolve_findings``.

    The results are valid for any audit that covers the whole course, so such audits can reuse them.
    """
    require_columns(courses, AUDITED_COURSE_COLUMNS, "courses")
    require_columns(timetable, AUDITED_EVENT_COLUMNS, "timetable")
    record_rules, without_events, not_in_syllabus = _select_rules(rules)
    violations = []
    if record_rules:
        violations.append(records.find_violations(courses, record_rules, scope))
    if staffing_rules := without_events + not_in_syllabus:
        violations.append(staffing.offences(courses, timetable, staffing_rules, scope))

    join_key = [*scope, *COURSE_KEY]
    catalogue_keys = course_keys(courses, scope).selectExpr("*", "true AS listed")
    event_counts = count_events(timetable, scope).join(catalogue_keys, join_key, "left")
    precondition = choose("rule", {name: rule.premise for name, rule in RULES.items()})
    # Keep rows with a null key column: they never match the join, but must come from an event.
    is_applicable = (precondition > 0) | ~all_not_null(*COURSE_KEY)
    problems = skew_join(union_all(violations), event_counts, join_key, "left").filter(
        is_applicable
    )
    return problems.select(*scope, *FINDING_KEY, "listed")


def resolve_findings(
    problems: DataFrame, courses: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Resolve ``course_level_problems`` into findings using the other courses in the audit."""
    return staffing.drop_misfiled(problems, courses, scope).select(*scope, *FINDING_KEY)
