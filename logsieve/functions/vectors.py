"""Expressions for distances between the ``vector`` column and cluster centroids."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, get

from logsieve.functions.basics import constant
from logsieve.model import FEATURES, Centroids


def positions(vector: Column | str) -> list[Column]:
    """Return one column per element of a feature vector."""
    return [get(vector, index) for index in range(len(FEATURES))]


def squared_distances(centroids: Sequence[Sequence[float | str]]) -> Column:
    """Return an array of squared Euclidean distances to each centroid, null where either vector lacks an element.

    Each coordinate is a number or a SQL expression. The sums are unrolled because Spark generates code for plain
    arithmetic but interprets the lambdas of higher-order array functions.
    """

    def squared_diff_sql(index: int, coordinate: float | str) -> str:
        coordinate_sql = (
            coordinate if isinstance(coordinate, str) else f"{float(coordinate)!r}D"
        )
        return f"pow(get(vector, {index}) - {coordinate_sql}, 2)"

    distance_exprs = (
        " + ".join(squared_diff_sql(*entry) for entry in enumerate(centroid))
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def centroid_coordinates_sql(cluster_id: int | str) -> list[str]:
    """Return SQL expressions that select one centroid from ``coordinates``, a flattened array of all centroids."""
    return [
        f"get(coordinates, {cluster_id} * {len(FEATURES)} + {index})"
        for index in range(len(FEATURES))
    ]


def index_of(value: Column, array: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of ``value`` in ``array``."""
    return (array_position(array, value) - 1).cast("int")


def get_centroid(cluster_id: Column | str, centroids: Centroids) -> Column:
    """Return the centroid for ``cluster_id``."""
    return get(constant(centroids, "array<array<double>>"), cluster_id)
