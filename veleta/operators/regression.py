"""Least-squares regression between measures, and imputation of missing values.

Spark aggregates the training rows into means and covariances. The driver then solves a linear
system with one equation per feature, regardless of the number of rows.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.aggregates import varies
from veleta.functions.numbers import round_measure
from veleta.operators.skew import lookup_join
from veleta.schemas import (
    CITY,
    CLOUDS,
    FEELS_LIKE,
    HUMIDITY,
    PRESSURE,
    TEMPERATURE,
    WIND,
)
from veleta.session import materialize

FEELS_LIKE_INPUTS = (TEMPERATURE, HUMIDITY, WIND)
HUMIDITY_INPUTS = (TEMPERATURE, PRESSURE, WIND, CLOUDS)

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12
# Relative singular value cutoff (``rcond``): the humidity model ignores directions below it.
_WEAK_DIRECTION_THRESHOLD = 1e-3
# Fallback estimate when the training data has no humidity values.
_DEFAULT_HUMIDITY = 50.0


def fit_city_regressions(
    df: DataFrame, x: str = TEMPERATURE, y: str = HUMIDITY
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` per city and report its ``r_squared``.

    All three outputs are null if ``x`` is constant. A constant ``y`` gives a slope of 0 and a null
    ``r_squared``.
    """
    covariance = F.covar_pop(x, y)
    both_vary = varies(x) & varies(y)
    slope = F.when(both_vary, F.try_divide(covariance, F.var_pop(x))).when(
        varies(x), 0.0
    )
    r_squared = F.when(both_vary, F.try_divide(slope * covariance, F.var_pop(y)))
    return (
        df.filter(F.isnotnull(x) & F.isnotnull(y))
        .groupBy(CITY)
        .agg(
            F.count("*").alias("n_points"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            r_squared.alias("r_squared"),
        )
    )


def _covariances(columns: Sequence[str]) -> list[Column]:
    """Return the covariance matrix in row-major order; symmetric entries share the same aggregate."""
    return [F.covar_pop(*sorted(pair)) for pair in product(columns, repeat=2)]


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Fit a least-squares model of ``target`` on ``features`` and return its prediction expression.

    The model includes an intercept and is trained on rows with no missing values. The prediction is
    null where any feature is null, and for all rows if the fit has no unique solution.
    """
    columns = [*features, target]
    means, covariances, has_variance = (
        df.dropna(subset=columns)
        .agg(
            F.array(*map(F.avg, columns)),
            F.array(*_covariances(columns)),
            F.array(*map(varies, features)),
        )
        .first()
    )
    null_prediction = F.lit(None).cast("double")
    if not all(has_variance):
        return null_prediction
    cov_matrix = np.reshape(covariances, (len(columns), -1))
    scale = np.sqrt(cov_matrix.diagonal()[:-1])
    correlations = cov_matrix[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return null_prediction
    slopes = np.linalg.solve(correlations, cov_matrix[:-1, -1] / scale) / scale
    terms = [
        (F.col(c) - mean) * float(slope)
        for c, mean, slope in zip(features, means, slopes)
    ]
    return sum(terms, F.lit(means[-1]))


def fill_feels_like(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``sensacion_termica_estimada`` to monitor readings using a model trained on ``history``."""
    estimate = fit_linear(history, FEELS_LIKE, FEELS_LIKE_INPUTS)
    return readings.withColumn("sensacion_termica_estimada", estimate)


def estimate_humidity(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``humedad_estimada`` (never null) and ``humedad_completa`` (humidity with nulls imputed).

    The estimate is the city's mean humidity, adjusted for the deviations of temperature, pressure,
    wind and cloud cover from the city's means, using slopes shared by all cities. Missing features
    default to their mean, and unseen cities use the global means. The estimate is rounded to two
    decimals.
    """
    columns = [*HUMIDITY_INPUTS, HUMIDITY]
    city_stats = materialize(
        history.filter(F.isnotnull(HUMIDITY))
        .groupBy(CITY)
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, columns)).alias("usual"),
            F.array(*_covariances(columns)).alias("covariances"),
        )
    )
    global_means, pooled_covariances = city_stats.agg(
        _weighted_means("usual", len(columns)),
        _weighted_means("covariances", len(columns) ** 2),
    ).first()
    slopes = _solve_stable_slopes(
        np.nan_to_num(np.array(pooled_covariances, float)).reshape(len(columns), -1)
    )

    city_means = [
        F.coalesce(F.col("usual")[i], F.lit(mean))
        for i, mean in enumerate(global_means)
    ]
    corrections = [
        F.zeroifnull(F.col(name) - mean) * float(slope)
        for name, mean, slope in zip(HUMIDITY_INPUTS, city_means, slopes)
    ]
    unclamped = sum(corrections, F.coalesce(city_means[-1], F.lit(_DEFAULT_HUMIDITY)))
    estimate = F.greatest(F.lit(0.0), F.least(F.lit(100.0), round_measure(unclamped)))
    return lookup_join(observations, city_stats.select(CITY, "usual"), [CITY]).select(
        *observations.columns,
        estimate.alias("humedad_estimada"),
        F.coalesce(HUMIDITY, estimate).alias("humedad_completa"),
    )


def _weighted_means(array_column: str, length: int) -> Column:
    """Return the element-wise mean of an array column, weighted by ``n`` and ignoring nulls."""
    n = F.col("n")
    items = [F.col(array_column)[i] for i in range(length)]
    return F.array(
        *[F.sum(item * n) / F.sum(F.when(item.isNotNull(), n)) for item in items]
    )


def _solve_stable_slopes(covariances: np.ndarray) -> np.ndarray:
    """Slopes of the last column on the others that stay finite for constant or collinear inputs."""
    variances = covariances.diagonal()[:-1]
    scale = np.where(variances > _COLLINEARITY_TOLERANCE, np.sqrt(variances), np.inf)
    correlations = covariances[:-1, :-1] / np.outer(scale, scale)
    solution, *_ = np.linalg.lstsq(
        correlations, covariances[:-1, -1] / scale, _WEAK_DIRECTION_THRESHOLD
    )
    return solution / scale
