"""ML jobs that predict unknown values in the catalogue and the timetable.

Each result includes the ground truth alongside the prediction where available. Those labels are
held out from training, so the result can also be used to evaluate the model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_non_empty
from rosterlens.functions.numbers import parse_integer
from rosterlens.models import staffing
from rosterlens.models.enrolment import EnrolmentModel
from rosterlens.models.event_type import EventTypeModel, is_labelled
from rosterlens.schema import EVENT_COURSE_KEY, EVENT_TYPE
from rosterlens.sources.tables import Tables


def suggest_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three teachers per unstaffed role and flag those confirmed by the timetable."""
    tables = Tables.stored(spark, data_dir)
    return staffing.confirm_suggestions(
        staffing.suggest_teachers(tables.courses), tables.timetable
    )


def predict_event_type(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Classify all unlabelled events, plus labelled events in ``year`` to detect mislabelling."""
    timetable = Tables.stored(spark, data_dir).timetable
    is_holdout = F.col("rok").eqNullSafe(str(year))
    model = EventTypeModel.fit(timetable.filter(~is_holdout))
    events_to_score = timetable.filter(
        ~all_non_empty(EVENT_TYPE) | (is_holdout & is_labelled())
    )
    return model.predict(events_to_score).select(
        "roak_idno", *EVENT_COURSE_KEY, EVENT_TYPE, "predicted", "confidence"
    )


def forecast_enrolment(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return forecast and planned enrolment per event in ``year``, training on earlier years."""
    timetable = Tables.stored(spark, data_dir).timetable
    model = EnrolmentModel.fit(timetable.filter(parse_integer("rok") < year))
    return model.predict(timetable.filter(F.col("rok") == str(year))).select(
        "roak_idno", "katedra", "predmet", "planned", "enrolled", "forecast"
    )
