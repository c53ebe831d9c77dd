"""Cluster products by how often their price and stock change, to decide which need frequent polling."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.changes import with_previous
from shelfwatch.sources.workspace import materialize

# Each rate is the fraction of true values. Change rates exclude a product's first capture, which has no predecessor.
_RATES = {
    "price_change_rate": "price_cents != previous_cents",
    "stock_change_rate": "available != previous_available",
    "in_stock_rate": "available",
}


def cluster_by_behaviour(captures: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return the rates and k-means ``segment`` of each product with at least two captures.

    Segments are ordered by change rate, with 0 the least volatile.
    """
    rates = (
        with_previous(captures)
        .groupBy("product_id")
        .agg(
            *(
                F.avg(F.expr(condition).cast("int")).alias(name)
                for name, condition in _RATES.items()
            )
        )
        .filter("price_change_rate IS NOT NULL")
    )
    rates = materialize(rates, "rates")
    centroids = sorted(
        _fit_centroids(rates, num_segments),
        key=lambda centroid: (centroid[0] + centroid[1], centroid),
    )
    return rates.withColumn("segment", _nearest_centroid(centroids))


def _squared_distances(centroids: list[list[float]]) -> Column:
    return F.array(
        *(
            sum(
                (F.col(name) - x) ** 2 for name, x in zip(_RATES, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_centroids(rates: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by count, since many products have identical rates."""
    points = materialize(rates.groupBy(*_RATES).count(), "points")
    first_points = points.select(*_RATES).take(num_segments + 1)
    if len(first_points) <= num_segments:
        return [list(point) for point in first_points]

    vectors = VectorAssembler(inputCols=list(_RATES), outputCol="features").transform(
        points
    )
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=1e-3, seed=0
    ).fit(vectors)
    return fill_empty_segments(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )


def fill_empty_segments(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Reseed each missing or empty cluster with the point furthest from its nearest centroid.

    A centroid placed on a point never loses that point, so each segment is reseeded at most once.
    """
    for _ in range(num_segments):
        centroids = [
            centroids[i]
            for (i,) in sorted(
                points.select(_nearest_centroid(centroids)).distinct().collect()
            )
        ]
        if len(centroids) == num_segments:
            break
        furthest = (
            points.orderBy(F.array_min(_squared_distances(centroids)).desc(), *_RATES)
            .select(*_RATES)
            .first()
        )
        centroids.append(list(furthest))
    return centroids
