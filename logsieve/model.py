"""The detector: a small immutable value that is applied to windows as literals."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

# What is measured in a window, and the positions of the vector made from it.
NUMERIC_FEATURES = ("log_count", "avg_bytes", "max_length")
FEATURES = ("level_idx", *NUMERIC_FEATURES)

# So many of a model's levels, the most common ones, travel with it. Any further ones stay in a table.
MAX_COMMON_LEVELS = 64

Vector = tuple[float, ...]
Centroids = tuple[Vector, ...]


@dataclass(frozen=True)
class RareLevels:
    """The ``count`` levels that follow a model's common ones, as a stored ``table`` of ``level`` and ``level_idx``."""

    count: int
    table: DataFrame = field(compare=False)


@dataclass(frozen=True)
class FeatureScaler:
    """Turns a window into a vector: a level is numbered by its position, and each feature has a divisor.

    Other levels, null among them, make a window unscorable. With ``keep_unseen`` they share the next free number.
    """

    levels: tuple[str, ...]
    deviations: Vector
    keep_unseen: bool = False
    rare_levels: RareLevels | None = None

    @property
    def level_count(self) -> int:
        return len(self.levels) + (self.rare_levels.count if self.rare_levels else 0)


@dataclass(frozen=True)
class Detector:
    """Flags a window whose vector lies further than ``threshold`` from the nearest of ``centres``."""

    name: str
    scaling: FeatureScaler
    centres: Centroids
    threshold: float

    def keeping_unseen_levels(self) -> "Detector":
        """This detector, scoring levels that it never saw instead of skipping them. The choice is not saved."""
        return replace(self, scaling=replace(self.scaling, keep_unseen=True))
