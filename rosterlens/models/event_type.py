"""Classifies events as lectures, tutorials or seminars from their size, location and duration."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.numbers import parse_integer
from rosterlens.schema import EVENT_TYPE, ROLES
from rosterlens.storage.scratch import checkpoint

EVENT_TYPES = [role.event_type for role in ROLES]

_NUMERIC_COLUMNS = (
    "kapacita_mistnosti",
    "plan_obsazeni",
    "obsazeni",
    "pocet_vyuc_hodin",
)
_UNKNOWN = -1

# Smaller leaves would overfit to individual courses and overstate their confidence.
_MIN_LEAF_ROWS = 30


def is_labelled() -> Column:
    """Return whether the event type exactly matches lecture, tutorial or seminar."""
    return F.col(EVENT_TYPE).isin(EVENT_TYPES)


def _numeric_features() -> Column:
    """Build the feature array: room capacity, planned and actual enrolment, periods and floor.

    Missing values are encoded as ``_UNKNOWN`` so that the tree can split on them.
    """
    floor = F.expr(
        "try_cast(nullif(regexp_extract(mistnost, '^([0-9]{1,9})'), '') AS BIGINT)"
    )
    features = [*map(parse_integer, _NUMERIC_COLUMNS), floor]
    return F.array(*(F.greatest(feature, F.lit(_UNKNOWN)) for feature in features))


@dataclass(frozen=True)
class EventTypeModel:
    """Decision tree classifier for event types. ``tree`` is None if there was no training data."""

    tree: DecisionTreeClassificationModel | None

    @classmethod
    def fit(cls, timetable: DataFrame, max_depth: int = 7) -> "EventTypeModel":
        """Train on the labelled rows, aggregating duplicates into weighted examples."""
        label = F.array_position(F.lit(EVENT_TYPES), F.col(EVENT_TYPE)) - 1
        training_df = checkpoint(
            timetable.filter(is_labelled())
            .groupBy(_numeric_features().alias("measurements"), label.alias("label"))
            .count()
        )
        row_count = training_df.agg(F.sum("count")).first()[0]
        if not row_count:
            return cls(None)
        classifier = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=max_depth,
            minWeightFractionPerNode=min(_MIN_LEAF_ROWS / row_count, 0.25),
            seed=0,
        )
        return cls(
            classifier.fit(
                training_df.withColumn("features", array_to_vector("measurements"))
            )
        )

    def predict(self, timetable: DataFrame) -> DataFrame:
        """Add the ``predicted`` event type and its class probability as ``confidence``."""
        if self.tree is None:
            defaults = {
                "predicted": F.lit(EVENT_TYPES[0]),
                "confidence": F.lit(1 / len(EVENT_TYPES)),
            }
            return timetable.withColumns(defaults)
        features_df = timetable.withColumn(
            "features", array_to_vector(_numeric_features())
        )
        return (
            self.tree.transform(features_df)
            .withColumn(
                "predicted", F.get(F.lit(EVENT_TYPES), F.col("prediction").cast("int"))
            )
            .withColumn("confidence", F.array_max(vector_to_array("probability")))
            .drop("features", "rawPrediction", "probability", "prediction")
        )
