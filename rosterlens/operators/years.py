"""Pair consecutive academic years for year-over-year comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import is_year


def assign_year_pairs(df: DataFrame, courses: DataFrame) -> DataFrame:
    """Assign each row to every pair of consecutive catalogue years that includes its year.

    ``rok`` is replaced with the later year of the pair, and ``is_later`` indicates which year the
    row came from. Grouping by ``rok`` then compares the two years without a self-join.
    """
    year_pairs = (
        courses.select("rok")
        .distinct()
        .filter(is_year("rok"))
        .selectExpr("rok", "explode(array(0, 1)) AS ahead")
        .groupBy(F.expr("try_cast(rok AS INT) + ahead"))
        .agg(F.min("rok").alias("earlier"), F.max("rok").alias("later"))
        .filter("earlier < later")
        .selectExpr("later", "stack(2, earlier, false, later, true) AS (rok, is_later)")
    )
    # Safe to broadcast: years have four digits, so there are fewer than 20,000 rows.
    return (
        df.join(F.broadcast(year_pairs), "rok")
        .drop("rok")
        .withColumnRenamed("later", "rok")
    )
