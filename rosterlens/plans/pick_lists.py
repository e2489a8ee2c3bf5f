"""Jobs that build the pick lists for selecting an audit scope."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import pick_lists, workplaces
from rosterlens.sinks.csv_files import write_csv
from rosterlens.sources.csv_files import read_typed_csv
from rosterlens.sources.tables import Tables
from rosterlens.storage.scratch import new_scratch_path
from rosterlens.storage.versions import VersionedFolder, published_path


def publish_directory(teachers: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``(ucit_idno, nazev)`` as CSV under ``directory`` and read the result back."""
    spark = teachers.sparkSession
    schema = "ucit_idno bigint, nazev string"
    with VersionedFolder(spark, f"{output_dir}/directory").publish() as folder:
        write_csv(teachers, f"{folder}/teachers")
    return read_typed_csv(spark, f"{published_path(folder)}/teachers", schema=schema)


def teacher_directory_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the teacher directory as CSV and return the pick list built from it."""
    output_dir = output_dir or new_scratch_path(spark, "teacher_directory_refresh")
    teachers = Tables.stored(spark, data_dir).teachers.select("ucit_idno", "nazev")
    return pick_lists.teacher_directory(publish_directory(teachers, output_dir))


def programme_pick_list(
    spark: SparkSession,
    data_dir: str,
    faculties: Sequence[str] = (),
    levels: Sequence[str] = ("Bakalářský",),
    forms: Sequence[str] = ("Prezenční",),
) -> DataFrame:
    """Return labelled study programmes, defaulting to full-time bachelor's in all faculties."""
    programmes = Tables.stored(spark, data_dir).programmes
    return pick_lists.programme_labels(
        pick_lists.filter_programmes(programmes, faculties, levels, forms)
    )


def workplace_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return auditable faculties and departments, listing the departments of each faculty."""
    return workplaces.workplace_pick_list(Tables.stored(spark, data_dir).workplaces)
