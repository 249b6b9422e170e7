"""Build feature vectors from behaviour windows by indexing log levels and scaling numeric features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from logsieve.functions.basics import all_of, constant, total
from logsieve.model import (
    MAX_COMMON_LEVELS,
    FEATURES,
    NUMERIC_FEATURES,
    RareLevels,
    FeatureScaler,
    Vector,
)
from logsieve.operators.ranks import with_running_totals
from logsieve.scratch import materialize

# The rare levels table is replicated once per salt, so the join for a skewed rare level can use this many tasks.
_LEVEL_SALT_BUCKETS = 16


@dataclass(frozen=True)
class Moments:
    """The window count, with each feature's mean and sum of squared deviations from that mean."""

    windows: int
    means: Vector
    squares: Vector

    def deviations(self, sample: bool) -> Vector:
        return tuple(
            math.sqrt(sum_sq / (self.windows - sample)) if sum_sq else 0.0
            for sum_sq in self.squares
        )


def has_measures() -> Column:
    """Check that all of a window's numeric features are non-null."""
    return all_of(col(name).isNotNull() for name in NUMERIC_FEATURES)


def is_scorable() -> Column:
    """Check that a window's ``level_idx`` and numeric features are all non-null."""
    return col("level_idx").isNotNull() & has_measures()


def count_by_features(windows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``windows`` by ``keys``, level and numeric features. Most share their values, so the result is small."""
    return windows.groupBy(*keys, "level", *NUMERIC_FEATURES).agg(
        count("*").alias("windows")
    )


def _count_levels(feature_counts: DataFrame) -> DataFrame:
    return (
        feature_counts.where(col("level").isNotNull())
        .groupBy("level")
        .agg(F.sum("windows").alias("windows"))
    )


def index_levels(windows: DataFrame) -> DataFrame:
    """Index the non-null levels from 0 by descending window count, then by name, with no limit on cardinality."""
    return _rank_levels(_count_levels(windows.withColumn("windows", lit(1))))


def _rank_levels(level_counts: DataFrame) -> DataFrame:
    levels = level_counts.withColumns({"rarity": -col("windows"), "levels": lit(1)})
    ranked = with_running_totals(levels, [], ["rarity", "level"], ["levels"])
    return ranked.select(
        "level", (col("levels_so_far") - 1).cast("int").alias("level_idx"), "windows"
    )


def fit_scaling(feature_counts: DataFrame) -> FeatureScaler:
    """Fit the level order and the sample standard deviations of the scorable windows.

    ``feature_counts`` should be a materialized ``count_by_features`` result.
    """
    return _fit(feature_counts)[0]


def _fit(feature_counts: DataFrame) -> tuple[FeatureScaler, Moments]:
    level_counts = _count_levels(feature_counts)
    top_levels = [
        row.level
        for row in level_counts.orderBy(desc("windows"), "level")
        .limit(MAX_COMMON_LEVELS + 1)
        .collect()
    ]
    scaler = FeatureScaler(tuple(top_levels[:MAX_COMMON_LEVELS]), deviations=())
    if len(top_levels) > MAX_COMMON_LEVELS:
        rare_levels = materialize(
            _rank_levels(level_counts)
            .where(col("level_idx") >= MAX_COMMON_LEVELS)
            .drop("windows")
        )
        scaler = replace(
            scaler, rare_levels=RareLevels(rare_levels.count(), rare_levels)
        )
    moments = _moments(_with_level_indices(feature_counts, scaler).where(is_scorable()))
    return replace(scaler, deviations=moments.deviations(sample=True)), moments


def _moments(feature_counts: DataFrame) -> Moments:
    weight = col("windows")
    features = [col(name).cast("double") for name in FEATURES]
    # A constant feature's mean must be exact. Otherwise its standard deviation is about 1e-16 and scaling blows up.
    mean_exprs = (
        when(F.min(x) < F.max(x), F.sum(weight * x) / F.sum(weight)).otherwise(F.min(x))
        for x in features
    )
    window_count, means = feature_counts.agg(
        total(weight), array(*(coalesce(mean, lit(0.0)) for mean in mean_exprs))
    ).first()
    with_means = feature_counts.withColumn(
        "centre", explode(constant([means], "array<array<double>>"))
    )
    sum_sq_exprs = (
        total(weight * F.pow(x - get("centre", index), 2))
        for index, x in enumerate(features)
    )
    return Moments(
        window_count, tuple(means), tuple(with_means.agg(*sum_sq_exprs).first())
    )


def encode_level(levels: Sequence[str]) -> Column:
    """Return the zero-based index of the ``level`` column's value in ``levels``, or null if it is not found."""
    position = array_position(constant(levels, "array<string>"), col("level"))
    return when(position > 0, position - 1).cast("int")


def scaled_vector(
    stddevs: Sequence[float], means: Sequence[float] | None = None
) -> Column:
    """Divide each feature by its standard deviation, centring it first if ``means`` is given.

    Zero-variance features become 0. Nulls stay null.
    """
    features = [col(name).cast("double") for name in FEATURES]
    if means is not None:
        features = [
            feature - mean for feature, mean in zip(features, means, strict=True)
        ]
    return array(
        *(
            feature / stddev if stddev else when(feature.isNotNull(), 0.0)
            for feature, stddev in zip(features, stddevs, strict=True)
        )
    )


def with_vectors(windows: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """Add ``level_idx`` and the scaled ``vector``, in which missing features are null."""
    return _with_level_indices(windows, scaler).withColumn(
        "vector", scaled_vector(scaler.deviations)
    )


def _with_level_indices(windows: DataFrame, scaler: FeatureScaler) -> DataFrame:
    indexed = windows.withColumn("level_idx", encode_level(scaler.levels))
    if scaler.rare_levels:
        indexed = _join_rare_level_indices(indexed, scaler.rare_levels.table)
    return (
        indexed.fillna({"level_idx": scaler.level_count})
        if scaler.keep_unseen
        else indexed
    )


def _join_rare_level_indices(indexed: DataFrame, rare_levels: DataFrame) -> DataFrame:
    """Look up the indices of rare levels with a salted join.

    The input is read only once, so it may be a stream. Rows that need no lookup are spread across all partitions.
    """
    row_hash = xxhash64(
        *(
            name
            for name in ("window_start", "client_ip", *NUMERIC_FEATURES)
            if name in indexed.columns
        )
    )
    salt = when(
        isnull("level_idx") & isnotnull("level"),
        pmod(row_hash, lit(_LEVEL_SALT_BUCKETS)),
    ).otherwise(row_hash)
    salts = explode(sequence(lit(0), lit(_LEVEL_SALT_BUCKETS - 1)))
    salted_lookup = rare_levels.select(
        "level", col("level_idx").alias("_rare_idx"), salts.alias("_salt")
    )
    joined = indexed.withColumn("_salt", salt).join(
        salted_lookup, ["level", "_salt"], "left"
    )
    return joined.withColumn("level_idx", coalesce("level_idx", "_rare_idx")).select(
        indexed.columns
    )


def standardize(windows: DataFrame) -> DataFrame:
    """Return scorable windows with ``raw_vector``, the detector's uncentred ``vector`` and population ``z_scores``."""
    materialized = materialize(windows)
    scaler, moments = _fit(materialize(count_by_features(materialized)))
    return (
        with_vectors(materialized, scaler)
        .where(is_scorable())
        .withColumn(
            "raw_vector", array(*(col(name).cast("double") for name in FEATURES))
        )
        .withColumn(
            "z_scores", scaled_vector(moments.deviations(sample=False), moments.means)
        )
    )
