"""Minimum-covariance-determinant estimates for any number of groups, in DataFrame operations.

The estimate is the mean and covariance of the share of points whose covariance has the least
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from
deterministic starts (Hubert, Rousseeuw and Verdonck, 2012), and then reweighted.

A step is one aggregation of moments by fine bins of distance, so no group is ever sorted or
gathered in a task, however large it is.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.operators.joins import salted_join
from rosterlens.storage.scratch import materialize

MAX_BROADCAST_GROUPS = 10_000

_BINS_PER_E = 32
_CONVERGENCE_TOLERANCE = 0.005
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349


def with_robust_distances(
    rows: DataFrame,
    least_spreads: Sequence[float],
    support: float = 0.75,
    min_group_rows: int = 100,
    max_steps: int = 8,
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance of ``vector`` within its ``path``.

    ``path`` is an array that names nested groups from wide to narrow. A group with fewer than
    ``min_group_rows`` distinct vectors is judged by the next wider one, and last by all rows. If
    even those are too few, or the vector is null, the distance is null. Equal vectors of a path
    count once, so that copies cannot capture the estimate.

    The square of each of ``least_spreads`` is added to its dimension's variance, which keeps the
    covariance invertible when most points agree on a value. ``rows`` is read more than once.
    """
    space = _VectorExpressions(least_spreads)
    points = materialize(
        rows.filter("vector IS NOT NULL").select("path", "vector").distinct()
    )
    sizes = materialize(points.groupBy("path").agg(F.count("*").alias("size")))
    few_groups = sizes.count() <= max_broadcast_groups

    def attach(
        left: DataFrame, by_group: DataFrame, key: str, spread_by="vector", how="inner"
    ):
        if few_groups:
            return left.join(F.broadcast(by_group), key, how)
        return salted_join(left, by_group, [key], [spread_by], how)

    nested = sizes.selectExpr(
        "*",
        "explode(transform(sequence(0, size(path)), depth -> slice(path, 1, depth))) AS group",
    )
    large = (
        nested.groupBy("group").sum("size").filter(F.col("sum(size)") >= min_group_rows)
    )
    judges = materialize(
        attach(nested, large, "group", "path")
        .groupBy("path")
        .agg(F.max("group").alias("group"))
    )
    memberships = attach(nested, judges.select("group").distinct(), "group", "path")
    members = materialize(attach(points, memberships, "path").select("group", "vector"))

    def measured(models: DataFrame) -> DataFrame:
        return attach(members, models, "group").withColumn("distance", space.distance())

    models = materialize(space.starts(members))
    for _ in range(max_steps):
        models = materialize(space.concentrate(measured(models), support))
        if models.filter(
            f"abs(last_log_det - log_det) > {_CONVERGENCE_TOLERANCE}"
        ).isEmpty():
            break

    best = F.min(F.struct("log_det", "start", "center", "precision")).alias("best")
    raw = models.groupBy("group").agg(best).select("group", "best.*")
    final = space.reweight(measured(raw)).select("group", "center", "precision")
    by_path = materialize(attach(judges, materialize(final), "group", "path"))
    told_apart = rows.withColumn("_lot", F.xxhash64(*rows.columns))
    judged = attach(told_apart, by_path, "path", "_lot", "left")
    return judged.select(*rows.columns, space.distance().alias("distance"))


def chi_square_cdf(limit: float, degrees: int) -> float:
    """The share of a chi-square distribution that lies below the limit."""
    shape, x = degrees / 2, limit / 2
    terms = range(int(2 * x) + 100)
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The limit below which that share of a chi-square distribution lies."""
    low, high = 0.0, 200.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


class _VectorExpressions:
    """Expressions over vectors of one length. A model has a ``center`` and a ``precision``."""

    def __init__(self, least_spreads: Sequence[float]):
        self._ridge = [spread**2 for spread in least_spreads]
        self._size = len(least_spreads)
        self._axes = range(self._size)
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = {
            "n": "1D",
            **{f"s{i}": f"vector[{i}]" for i in self._axes},
            **{f"s{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._pairs},
        }

    def distance(self) -> Column:
        def term(i: int, j: int) -> str:
            weight = f"{1 if i == j else 2} * precision[{i * self._size + j}]"
            return (
                f"{weight} * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
            )

        return F.expr(" + ".join(term(*pair) for pair in self._pairs))

    def starts(self, members: DataFrame) -> DataFrame:
        """The classical estimate, the medians with the quartiles' spreads, and their cross."""
        quartiles = (
            F.expr(
                f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75), 200) AS q{i}"
            )
            for i in self._axes
        )
        medians = _array_sql(f"q{i}[1]" for i in self._axes)
        spreads = self._matrix(
            lambda i, j: (
                f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0D"
            )
        )
        classical = self._covariance()
        starts = (self._mean(), classical), (medians, spreads), (medians, classical)
        listed = _array_sql(
            f"struct({center} AS center, {cov} AS covariance)" for center, cov in starts
        )
        return self._inverted(
            members.groupBy("group")
            .agg(*self._sums(), *quartiles)
            .selectExpr("group", f"posexplode({listed}) AS (start, model)")
            .select("group", "start", "model.*")
        )

    def concentrate(self, measured: DataFrame, support: float) -> DataFrame:
        """The estimate of each model's nearest points. The bin on the border counts in part."""
        model = ["group", "start", "last_log_det"]
        ring = F.expr(f"floor(ln(greatest(distance, 1e-6)) * {_BINS_PER_E}) AS ring")
        rings = (
            measured.withColumn("last_log_det", F.col("log_det"))
            .groupBy(*model, ring)
            .agg(*self._sums())
        )
        whole = Window.partitionBy(*model)
        nearer = F.sum("n").over(whole.orderBy("ring")) - F.col("n")
        wanted = (support * F.sum("n").over(whole) - nearer) / F.col("n")
        nearest = (
            rings.withColumn("taken", F.least(wanted, F.lit(1.0)))
            .filter("taken > 0")
            .groupBy(*model)
            .agg(*(F.expr(f"sum(taken * {name}) AS {name}") for name in self._moments))
        )
        return self._estimate(nearest, model, support)

    def reweight(self, measured: DataFrame) -> DataFrame:
        """The estimate of all points that a raw estimate finds ordinary."""
        limit = chi_square_quantile(_REWEIGHTING_QUANTILE, self._size)
        ordinary = (
            measured.filter(F.col("distance") <= limit)
            .groupBy("group")
            .agg(*self._sums())
        )
        return self._estimate(ordinary, ["group"], _REWEIGHTING_QUANTILE)

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({value}) AS {name}") for name, value in self._moments.items()
        ]

    def _estimate(self, moments: DataFrame, keys: list[str], share: float) -> DataFrame:
        # The central share of a normal distribution is narrower than the whole by this factor.
        scale = share / chi_square_cdf(
            chi_square_quantile(share, self._size), self._size + 2
        )
        center = f"{self._mean()} AS center"
        covariance = f"{self._covariance(scale)} AS covariance"
        return self._inverted(moments.selectExpr(*keys, center, covariance))

    def _mean(self) -> str:
        return _array_sql(f"s{i} / n" for i in self._axes)

    def _covariance(self, scale: float = 1.0) -> str:
        return self._matrix(lambda i, j: f"{scale}D * (s{i}_{j} - s{i} * s{j} / n) / n")

    def _matrix(self, cell: Callable[[int, int], str]) -> str:
        return _array_sql(
            cell(min(i, j), max(i, j)) + (f" + {self._ridge[i]}D" if i == j else "")
            for i, j in product(self._axes, repeat=2)
        )

    def _inverted(self, models: DataFrame) -> DataFrame:
        """Sweeping every pivot (Goodnight, 1979) gives the determinant and the negated inverse."""
        size = self._size
        pivot = f"swept.cells[k * {size + 1}]"
        sweep = f"""aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', covariance, 'log_det', 0D),
            (swept, k) -> named_struct(
                'cells', transform(swept.cells, (cell, at) -> CASE
                    WHEN at = k * {size + 1} THEN -1 / cell
                    WHEN at DIV {size} = k OR at % {size} = k THEN cell / {pivot}
                    ELSE cell - swept.cells[at - at % {size} + k]
                        * swept.cells[k * {size} + at % {size}] / {pivot} END),
                'log_det', swept.log_det + ln({pivot})),
            swept -> named_struct(
                'precision', transform(swept.cells, cell -> -cell), 'log_det', swept.log_det))"""
        return models.selectExpr("*", f"inline(array({sweep}))").drop("covariance")


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
