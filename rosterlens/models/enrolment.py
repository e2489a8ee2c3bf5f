"""Forecast student enrolment for timetable events.

Planned headcounts overestimate enrolment by a proportion that varies by time of day and course, so
the forecast is the planned headcount multiplied by a period turnout factor and a course popularity
factor. This is a Poisson model whose factors are ratios of sums, so training only requires
aggregations and the factors are kept as DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.numbers import parse_headcount
from rosterlens.operators.joins import skew_join
from rosterlens.schema import EVENT_TYPE
from rosterlens.storage.scratch import checkpoint

_PERIOD_KEY = ["hodina_od"]
_COURSE_KEY = ["katedra", "predmet"]

# Smoothing pseudo-count: each factor starts with this many students at average turnout.
_PRIOR_STUDENTS = 10


def with_headcounts(timetable: DataFrame) -> DataFrame:
    """Add ``planned`` and ``enrolled`` headcount columns, with null for invalid values."""
    return timetable.withColumns(
        {
            "planned": parse_headcount("plan_obsazeni"),
            "enrolled": parse_headcount("obsazeni"),
        }
    )


def _compute_smoothed_factor(
    totals: DataFrame, key_cols: Sequence[str], expected_expr: str, output_col: str
) -> DataFrame:
    """Compute the enrolled-to-expected ratio per key, shrunk towards 1 where data is sparse."""
    ratio = f"(sum(enrolled) + {_PRIOR_STUDENTS}) / (sum({expected_expr}) + {_PRIOR_STUDENTS})"
    return totals.groupBy(*key_cols).agg(F.expr(ratio).alias(output_col))


@dataclass(frozen=True)
class EnrolmentModel:
    """Overall ``turnout``, period and course factors, and fallback sizes for events with no plan."""

    turnout: float
    mean_size: float
    periods: DataFrame
    courses: DataFrame
    type_sizes: DataFrame

    @classmethod
    def fit(cls, timetable: DataFrame) -> "EnrolmentModel":
        """Fit the model in a single pass over the rows with a known enrolment."""
        totals = checkpoint(
            with_headcounts(timetable)
            .groupBy(
                *_COURSE_KEY,
                *_PERIOD_KEY,
                EVENT_TYPE,
                F.expr("planned > 0 AS has_plan"),
            )
            .agg(
                F.expr("count(enrolled) AS events"),
                F.expr("sum(double(enrolled)) AS enrolled"),
                F.expr("sum(IF(enrolled IS NULL, 0, double(planned))) AS planned"),
            )
            .filter("events > 0")
        )
        turnout, mean_size = totals.selectExpr(
            "coalesce(try_divide(sum(IF(has_plan, enrolled, 0)), sum(planned)), 1)",
            "coalesce(sum(enrolled) / sum(events), 0)",
        ).first()

        planned_totals = totals.filter("has_plan").withColumn(
            "expected", F.col("planned") * turnout
        )
        period_factors = _compute_smoothed_factor(
            planned_totals, _PERIOD_KEY, "expected", "period_factor"
        )
        with_period_factors = skew_join(
            planned_totals, period_factors, _PERIOD_KEY, "left"
        )
        course_factors = _compute_smoothed_factor(
            with_period_factors,
            _COURSE_KEY,
            "expected * coalesce(period_factor, 1)",
            "popularity",
        )
        type_sizes = totals.groupBy(EVENT_TYPE).agg(
            F.expr("sum(enrolled) / sum(events) AS type_size")
        )
        return cls(turnout, mean_size, period_factors, course_factors, type_sizes)

    def predict(self, timetable: DataFrame) -> DataFrame:
        """Add the headcount columns and a ``forecast`` that ignores the row's own enrolment."""
        plan_estimate = (
            F.expr("nullif(planned, 0) * coalesce(period_factor, 1)") * self.turnout
        )
        baseline = F.coalesce(plan_estimate, "type_size", F.lit(self.mean_size))
        return (
            with_headcounts(timetable)
            .transform(skew_join, self.periods, _PERIOD_KEY, "left")
            .transform(skew_join, self.type_sizes, [EVENT_TYPE], "left")
            .transform(skew_join, self.courses, _COURSE_KEY, "left")
            .withColumn("forecast", baseline * F.expr("coalesce(popularity, 1)"))
            .drop("period_factor", "type_size", "popularity")
        )
