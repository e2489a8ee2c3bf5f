"""Pick lists for selecting the teachers or study programmes to audit."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEACHER_LABEL = "nazev || ' (' || CAST(ucit_idno AS STRING) || ')'"
PROGRAMME_LABEL = """
    coalesce(nullif(nazev_an, ''), nazev)
    || ' - ' || left(typ, 1) || ',' || left(forma, 1) || ',' || fakulta || ',' || kod
"""


def teacher_directory(teachers: DataFrame) -> DataFrame:
    """Return teachers with a ``label`` such as ``Name (12)`` to disambiguate identical names."""
    return teachers.selectExpr(
        "ucit_idno AS idno", "nazev AS jmena", f"{TEACHER_LABEL} AS label"
    )


def filter_programmes(
    programmes: DataFrame,
    faculties: Collection[str] = (),
    levels: Collection[str] = (),
    forms: Collection[str] = (),
) -> DataFrame:
    """Filter programmes by faculty, level and form. An empty filter allows any value, even null."""
    for name, allowed in {"fakulta": faculties, "typ": levels, "forma": forms}.items():
        if allowed:
            programmes = programmes.filter(F.col(name).isin(*allowed))
    return programmes


def programme_labels(programmes: DataFrame) -> DataFrame:
    """Label programmes with title (English if any), level and form initials, faculty and code."""
    return programmes.selectExpr("stpr_idno", f"{PROGRAMME_LABEL} AS label")
