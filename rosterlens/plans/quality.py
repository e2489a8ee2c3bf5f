"""Data quality checks on the raw tables, for issues that would distort or be missed by an audit."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import integrity, profiles
from rosterlens.operators.frames import union_all
from rosterlens.sources.tables import Tables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values in each catalogue and timetable column."""
    tables = Tables.stored(spark, data_dir)
    return union_all(
        profiles.null_profile(df).selectExpr(f"'{table_name}' AS source_table", "*")
        for table_name, df in {
            "courses": tables.courses,
            "timetable": tables.timetable,
        }.items()
    )


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event types in use to show which are not covered by the audit rules."""
    return profiles.event_types(Tables.stored(spark, data_dir).timetable)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event, course and teacher counts to quickly check a pull's completeness."""
    return profiles.approx_distinct_profile(Tables.stored(spark, data_dir).timetable)


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate room occupancy quantiles and count over-capacity events by year and event type."""
    return profiles.approx_occupancy_quantiles(Tables.stored(spark, data_dir).timetable)


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timetable codes with no matching course and suggest the likely correct code."""
    tables = Tables.stored(spark, data_dir)
    return integrity.orphan_events(tables.courses, tables.timetable)


def misfiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the correct department for misfiled events from their teachers."""
    tables = Tables.stored(spark, data_dir)
    return integrity.misfiled_events(tables.courses, tables.timetable)


def unknown_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced teacher IDs missing from the directory; these have no name in reports."""
    tables = Tables.stored(spark, data_dir)
    return integrity.unknown_teachers(tables.courses, tables.timetable, tables.teachers)


def events_outside_academic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events dated outside their recorded academic year."""
    return integrity.events_outside_academic_year(
        Tables.stored(spark, data_dir).timetable
    )
