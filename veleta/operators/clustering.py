"""K-means clustering of cities by climate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.aggregates import exact_mean, last_row, varies
from veleta.operators.ordering import number_rows
from veleta.schemas import CITY, HUMIDITY, PRESSURE, TEMPERATURE, WIND

FEATURES = {
    "temperatura_media": TEMPERATURE,
    "humedad_media": HUMIDITY,
    "presion_promedio": PRESSURE,
    "velocidad_viento_promedio": WIND,
}
_Z_SCORE_COLUMNS = [f"z_{name}" for name in FEATURES]
# A squared distance to a centroid below this is treated as floating-point rounding error.
_SQUARED_DISTANCE_TOLERANCE = 1e-24

Centroids = dict[int, list[float]]


def climate_clusters(df: DataFrame, k: int = 5) -> DataFrame:
    """Return each city's four feature means, ``cluster_id`` and ``distance`` to its centroid.

    The means are standardised across cities, and cities with a null mean are excluded. Lloyd's
    algorithm is initialised with ``k`` equal-sized temperature buckets, so it needs no random seed
    and can only improve on that split. It iterates until no assignment changes. The result has
    ``k`` clusters unless there are fewer than ``k`` distinct points.
    """
    means = df.groupBy(CITY).agg(
        *[exact_mean(m).alias(name) for name, m in FEATURES.items()]
    )
    points, n = _standardise(number_rows(means.dropna(), [*FEATURES, CITY]))
    if not n:
        placeholders = {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        return points.select(CITY, *FEATURES).withColumns(placeholders)

    cluster = F.floor((F.col("pos") - 1) * k / n).cast("int")
    centroids, _ = _update_centroids(points, cluster, cluster)
    while True:
        reseeded_centroids = _reseed_empty_cluster(points, centroids, k)
        nearest = _nearest_cluster(reseeded_centroids)
        new_centroids, n_reassigned = _update_centroids(points, nearest, cluster)
        if len(reseeded_centroids) == len(centroids) and not n_reassigned:
            break
        cluster, centroids = nearest, new_centroids

    distance = F.sqrt(_squared_distances(centroids)[F.col("cluster_id")]).alias(
        "distance"
    )
    return points.withColumn("cluster_id", cluster).select(
        CITY, *FEATURES, "cluster_id", distance
    )


def _standardise(cities: DataFrame) -> tuple[DataFrame, int]:
    """Return the cities with z-score columns, and the city count. A constant feature scores 0."""
    stats = [F.struct(F.avg(f), F.when(varies(f), F.stddev_pop(f))) for f in FEATURES]
    n, *stats = cities.agg(F.count("*"), *stats).first()
    z_scores = {
        z_col: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for z_col, feature, (mean, stddev) in zip(_Z_SCORE_COLUMNS, FEATURES, stats)
    }
    return cities.withColumns(z_scores), n


def _squared_distances(centroids: Centroids) -> Column:
    """Build an array of squared distances to the centroids, by cluster id; unused ids are null."""

    def squared_distance_sql(centroid: list[float]) -> str:
        diffs = [
            f"({z_col} - ({coordinate!r}D))"
            for z_col, coordinate in zip(_Z_SCORE_COLUMNS, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    terms = [
        squared_distance_sql(centroids[i]) if i in centroids else "NULL"
        for i in range(max(centroids) + 1)
    ]
    return F.expr(f"array({', '.join(terms)})")


def _nearest_cluster(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _update_centroids(
    points: DataFrame, cluster: Column, previous: Column
) -> tuple[Centroids, int]:
    """Return each cluster's centroid and the number of points reassigned since ``previous``."""
    cluster_stats = (
        points.withColumns({"cluster": cluster, "previous": previous})
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, _Z_SCORE_COLUMNS)),
            F.count_if(F.col("cluster") != F.col("previous")),
        )
        .collect()
    )
    return {i: centroid for i, centroid, _ in cluster_stats}, sum(
        n for _, _, n in cluster_stats
    )


def _reseed_empty_cluster(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Reseed one empty cluster, if any, at the point furthest from its nearest centroid."""
    if len(centroids) == k:
        return centroids
    distances_df = points.withColumn("gap", F.array_min(_squared_distances(centroids)))
    squared_distance, *furthest_point = distances_df.agg(
        last_row(["gap", *_Z_SCORE_COLUMNS])
    ).first()[0]
    if squared_distance < _SQUARED_DISTANCE_TOLERANCE:
        return centroids
    return {**centroids, min(set(range(k)) - set(centroids)): furthest_point}
