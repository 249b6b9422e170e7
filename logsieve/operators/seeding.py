"""Centroid initialization using k-means++ sampling over all points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    inline,
    lit,
    log,
    min_by,
    size,
    try_divide,
)

from logsieve.errors import MissingInputError
from logsieve.functions.basics import constant, uniform
from logsieve.functions.vectors import centroid_coordinates_sql, squared_distances
from logsieve.model import Centroids


def sample_initial_centres(
    points: DataFrame, k: int, seeds: Sequence[int]
) -> dict[int, Centroids]:
    """Sample ``k`` initial centroids per seed. Any prefix is also a valid initialization for a smaller ``k``.

    A point's sampling weight is its window count times its squared distance to the nearest centroid already chosen.
    Each point draws an exponential variate at that rate and the smallest is selected, so each centroid takes a single
    aggregation for all seeds. If there are too few distinct points, the first centroid is repeated.
    """
    min_squared_distance = array_min(
        squared_distances([centroid_coordinates_sql(index) for index in range(k)])
    )
    rate = col("windows") * coalesce(min_squared_distance, lit(1.0))
    # A vector's low-order bits depend on the order in which its deviations were summed, so exclude them from the hash.
    uniform_draw = uniform(
        col("seed"), size("coordinates"), col("vector").cast("array<float>")
    )
    next_centre = min_by("vector", try_divide(-log(uniform_draw), rate))
    seed_centres: dict[int, Centroids] = dict.fromkeys(seeds, ())
    for _ in range(k):
        seed_rows = [
            {"seed": seed, "coordinates": sum(centres, ())}
            for seed, centres in seed_centres.items()
        ]
        exploded_seeds = inline(
            constant(seed_rows, "array<struct<seed bigint, coordinates array<double>>>")
        )
        sampled = dict(
            points.select("*", exploded_seeds)
            .groupBy("seed")
            .agg(next_centre)
            .collect()
        )
        if not sampled:
            raise MissingInputError("There are no scorable windows to cluster")
        seed_centres = {
            seed: (*centres, tuple(sampled[seed] or centres[0]))
            for seed, centres in seed_centres.items()
        }
    return seed_centres
