"""Model persistence. Each detector is one row of a Parquet table, so a model and its threshold stay in sync."""

import logging
import uuid
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_extract,
    sha1,
    size,
    when,
)

from logsieve.errors import UnusableModelError
from logsieve.filesystem import FileSystem, Journal
from logsieve.model import (
    MAX_COMMON_LEVELS,
    FEATURES,
    Detector,
    RareLevels,
    FeatureScaler,
)
from logsieve.operators.forest import Forest, ForestInputs
from logsieve.operators.frames import create_summary_df
from logsieve.scratch import materialize

log = logging.getLogger(__name__)

MODEL_SCHEMA = (
    "model_name string, levels array<string>, deviations array<double>, centres array<array<double>>, "
    "threshold_text string"
)
# A saved row may reference a separate table that holds its remaining levels.
_SAVED_SCHEMA = f"{MODEL_SCHEMA}, rare_levels string"
_MODEL_COLUMNS = (
    "model_name",
    "levels",
    "deviations",
    "centres",
    "threshold_text",
    "rare_levels",
)

# Used in place of a missing or unparseable threshold, if the caller allows it.
FALLBACK_THRESHOLD = 3.5

_DECIMAL_PATTERN = r"\A\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
_NON_FINITE_PATTERN = r"(?i)\A\s*[+-]?(?:nan|inf|infinity)\s*\z"

# Spark treats NaN as greater than infinity, so "< infinity" excludes both.
_STATUS_SQL = f"""
    CASE
        WHEN (
            size(levels) > 0
            AND size(array_distinct(array_compact(levels))) = size(levels)
            AND size(centres) > 0
            AND array_min(deviations) >= 0
            AND forall(
                concat(centres, array(deviations)),
                numbers -> size(numbers) = {len(FEATURES)} AND forall(numbers, x -> abs(x) < double('infinity'))
            )
        ) IS NOT TRUE THEN 'bad_shape'
        WHEN threshold >= 0 AND threshold < double('infinity') THEN 'ok'
        ELSE 'bad_threshold'
    END
"""


def validate_models(models: DataFrame) -> DataFrame:
    """Add ``threshold``, ``used_fallback`` and a ``status`` of ``ok``, ``bad_shape`` or ``bad_threshold``.

    A NaN or infinite threshold would flag no events, and a negative one would flag every event.
    """
    text = coalesce("threshold_text", lit(""))
    unparseable = ~text.rlike(f"{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}")
    threshold = when(unparseable, FALLBACK_THRESHOLD).otherwise(
        regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    )
    parsed = models.withColumns({"used_fallback": unparseable, "threshold": threshold})
    return parsed.withColumn("status", expr(_STATUS_SQL))


class ModelStore:
    """Storage for detector models at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read all saved models, with the columns added by ``validate_models``."""
        if not FileSystem(self.spark, self.path).exists(self.path):
            raise UnusableModelError(
                f"There are no models at {self.path}; train one first"
            )
        return validate_models(
            self.spark.read.schema(_SAVED_SCHEMA)
            .parquet(self.path)
            .select(*_MODEL_COLUMNS)
        )

    def load(self, name: str, allow_fallback: bool = False) -> Detector:
        """Load a model by ``name``. Raises ``UnusableModelError`` if it is missing or invalid.

        A missing or unparseable threshold also raises, unless ``allow_fallback`` enables ``FALLBACK_THRESHOLD``.
        """
        df = self.read().where(col("model_name") == name)
        row = df.withColumns(
            {
                "listed": size("levels"),
                "levels": F.slice("levels", 1, MAX_COMMON_LEVELS),
            }
        ).first()
        if row is None:
            raise UnusableModelError(f"There is no model {name!r} at {self.path}")
        if row.status != "ok":
            raise UnusableModelError(
                f"Model {name!r} at {self.path} is unusable: {row.status}"
            )
        if row.used_fallback:
            if not allow_fallback:
                raise UnusableModelError(
                    f"Model {name!r} at {self.path} has no readable threshold"
                )
            log.warning(
                "Model %r has no readable threshold; using the fallback of %s",
                name,
                FALLBACK_THRESHOLD,
            )
        scaler = FeatureScaler(
            tuple(row.levels),
            tuple(row.deviations),
            rare_levels=self._rare_levels(df, row),
        )
        return Detector(name, scaler, tuple(map(tuple, row.centres)), row.threshold)

    def _rare_levels(self, model_df: DataFrame, row: Row) -> RareLevels | None:
        if row.rare_levels:
            rare_levels = self.spark.read.parquet(f"{self.path}/{row.rare_levels}")
        elif row.listed > MAX_COMMON_LEVELS:
            all_levels = model_df.select(
                posexplode("levels").alias("level_idx", "level")
            )
            rare_levels = materialize(
                all_levels.where(col("level_idx") >= MAX_COMMON_LEVELS)
            )
        else:
            return None
        return RareLevels(rare_levels.count(), rare_levels)

    def save(self, model: Detector) -> None:
        """Save a model, overwriting any with the same name. Raises ``UnusableModelError`` if it is invalid."""
        scaler, levels_path = model.scaling, None
        if scaler.rare_levels:
            levels_path = f"_levels/{uuid.uuid4().hex}"
            scaler.rare_levels.table.write.parquet(f"{self.path}/{levels_path}")
        values = (
            model.name,
            scaler.levels,
            scaler.deviations,
            model.centres,
            str(model.threshold),
            levels_path,
        )
        if not self.save_usable(
            create_summary_df(
                self.spark, [dict(zip(_MODEL_COLUMNS, values))], _SAVED_SCHEMA
            )
        ):
            raise UnusableModelError(
                f"Model {model.name!r} is unusable and was not saved"
            )

    def save_usable(self, models: DataFrame) -> int:
        """Save the valid models in a ``MODEL_SCHEMA`` DataFrame and return the number saved.

        Models are upserted by name. A missing or unparseable threshold is saved as ``FALLBACK_THRESHOLD``.
        """
        if "rare_levels" not in models.columns:
            models = models.withColumn("rare_levels", lit(None).cast("string"))
        valid_models = validate_models(models).where(col("status") == "ok")
        saved_count, fallbacks = valid_models.agg(
            count("*"), count_if("used_fallback")
        ).first()
        if fallbacks:
            log.warning(
                "%d models have no readable threshold; using the fallback of %s",
                fallbacks,
                FALLBACK_THRESHOLD,
            )
        (
            valid_models.withColumn("threshold_text", col("threshold").cast("string"))
            .select(*_MODEL_COLUMNS, concat(lit("m"), sha1("model_name")).alias("slot"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, partitionBy="slot")
        )
        return saved_count


class ForestStore:
    """Storage for a random forest and its category codes.

    Each save writes a new directory, and a journal tracks the latest complete one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._saves = Journal(FileSystem(spark, path), f"{path}/saves")

    def save(self, forest: Forest) -> None:
        """Save a forest as the current version. The previous version stays readable for jobs still using it."""
        name = f"forest-{uuid.uuid4().hex}"
        forest.trees.save(f"{self._path}/{name}/trees")
        forest.codes.write.parquet(f"{self._path}/{name}/codes")
        self._saves.append(
            {"folder": name} | asdict(forest.inputs), after=len(self._saves)
        )

    def load(self) -> Forest:
        """Load the latest forest. Raises ``UnusableModelError`` if it is missing or corrupt."""
        entry = self._saves.entry()
        if entry is None:
            raise UnusableModelError(
                f"There is no forest at {self._path}; train one first"
            )
        folder = f"{self._path}/{entry['folder']}"
        inputs = ForestInputs(tuple(entry["categories"]), tuple(entry["numbers"]))
        try:
            classifier = RandomForestClassificationModel.load(f"{folder}/trees")
            return Forest(
                inputs, self._spark.read.parquet(f"{folder}/codes"), classifier
            )
        except (Py4JJavaError, PySparkException) as error:
            raise UnusableModelError(f"The forest at {folder} is damaged") from error
