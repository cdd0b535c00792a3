"""Clustering of ports by seasonal arrival profile."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    expr,
    from_json,
    lit,
    sqrt,
    transform,
    zip_with,
)

from landfall.operators.joins import join_lookup
from landfall.periods import Period
from landfall.runtime.scratch import materialize

# Squared distances below this are floating-point error from averaging identical points.
_EPSILON = 1e-24


def cluster_seasons(
    arrivals: DataFrame, ports: DataFrame, year: int, min_arrivals: int = 50
) -> DataFrame:
    """Group the `ports` with at least `min_arrivals` in `year` into four seasonal clusters.

    A port's profile is the share of its arrivals in each month, and `distance` is the Euclidean
    distance from that profile to its centroid. Clusters are initialized by peak quarter.
    """
    in_year = arrivals.filter(Period.of_year(year).holds_day_number(col("arrdate")))
    matched = join_lookup(in_year, ports.select("port_code"), "port_code", "left_semi")
    month_counts = [
        count_if(F.month("arrival_date") == month) for month in range(1, 13)
    ]
    quarter_counts = array(
        *(sum(month_counts[start : start + 3]) for start in range(0, 12, 3))
    )
    profiles = matched.groupBy("port_code").agg(
        F.count("*").alias("arrivals"),
        array(*(count / F.count("*") for count in month_counts)).alias("point"),
        array_position(quarter_counts, array_max(quarter_counts)).alias("cluster"),
    )
    points = materialize(profiles.filter(col("arrivals") >= min_arrivals))
    return k_means(points, k=4, dimensions=12).select(
        "port_code", "arrivals", "cluster", "distance"
    )


def k_means(
    points: DataFrame, k: int, dimensions: int, tolerance: float = 1e-4
) -> DataFrame:
    """Refine each `point`'s `cluster` with Lloyd's algorithm and add its centroid `distance`.

    Each iteration runs one aggregation and collects only the centroids. The sum of squared
    distances never increases, and iteration stops when no centroid moves more than `tolerance`.
    While there are fewer than `k` clusters, the point farthest from its centroid seeds a new one.
    """
    centroids = _compute_centroids(points, dimensions)
    if not centroids:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    while True:
        with_distances = points.withColumn("_squares", _squared_distances(centroids))
        min_sq_distance = array_min("_squares")
        cluster = (array_position("_squares", min_sq_distance) - 1).cast("int")
        assigned = with_distances.withColumns(
            {"cluster": cluster, "_square": min_sq_distance}
        )
        if len(centroids) < k:
            farthest = assigned.orderBy(desc("_square"), "point").first()
            if farthest["_square"] > _EPSILON:
                centroids = [*centroids, farthest.point]
                continue
        prev = centroids
        centroids = _compute_centroids(assigned, dimensions)
        if (
            len(centroids) == len(prev)
            and max(map(math.dist, centroids, prev)) <= tolerance
        ):
            distance = sqrt(_squared_distances(centroids)[col("cluster")])
            return assigned.select(*points.columns, distance.alias("distance"))


def _compute_centroids(points: DataFrame, dimensions: int) -> list[list[float]]:
    mean = expr(
        f"array({', '.join(f'avg(point[{axis}])' for axis in range(dimensions))})"
    )
    return [
        centroid
        for _, centroid in sorted(points.groupBy("cluster").agg(mean).collect())
    ]


def _squared_distances(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    centroids_col = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return transform(centroids_col, squared_distance)
