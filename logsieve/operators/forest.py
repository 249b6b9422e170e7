"""The supervised alternative to clustering: a random forest over labelled windows or single events."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log,
    log2,
    sequence,
    when,
)

from logsieve.errors import MissingInputError
from logsieve.functions.basics import total, uniform
from logsieve.model import NUMERIC_FEATURES
from logsieve.operators.clustering import SEED
from logsieve.operators.labels import LABEL, is_attack
from logsieve.operators.skew import salted_lookup_join
from logsieve.operators.windows import WINDOW_KEY
from logsieve.scratch import cached, materialize

# Maximum number of bins per feature, which limits the candidate split thresholds.
_BINS = 64
# Sentinel for null numeric features. It is below every 64-bit integer, so a tree can split it off.
_MISSING = -1e19
_ROWS_PER_EXAMPLE = 8
_EXAMPLES_PER_TASK = 250_000
_MIN_TASKS = 8


@dataclass(frozen=True)
class ForestInputs:
    """The categorical and numeric feature columns of a forest."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]


WINDOW_INPUTS = ForestInputs(categories=("level",), numbers=NUMERIC_FEATURES)
EVENT_INPUTS = ForestInputs(
    categories=("level", "logger"), numbers=("message_length", "bytes_sent")
)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and the encodings of its categorical features.

    ``codes`` is a materialized table with a row for every ``category`` and ``value`` in the training data, with no limit
    on cardinality. A value's ``code`` holds its frequency encoding and its smoothed target encoding, both on a log
    scale on which unseen values are 0.
    """

    inputs: ForestInputs
    codes: DataFrame
    trees: RandomForestClassificationModel


def holdout_split(test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Assign ``train`` or ``test`` deterministically from the window key, so that a window's split never changes."""
    random_value = uniform(lit(seed), *(col(name) for name in WINDOW_KEY))
    return when(random_value < test_fraction, "test").otherwise("train")


def fit_forest(
    labelled: DataFrame,
    inputs: ForestInputs,
    trees: int = 20,
    max_depth: int = 10,
    seed: int = SEED,
) -> Forest:
    """Train a forest to predict the label from ``inputs``. The result does not depend on row order or partitioning.

    Examples are deduplicated and weighted by their count, so the cost of each training pass scales with the number of
    distinct examples.
    """
    columns = (*inputs.categories, *inputs.numbers, LABEL)
    examples = materialize(
        labelled.where(isnotnull(LABEL))
        .groupBy(*columns)
        .agg(count("*").alias("copies"))
    )
    num_examples, num_rows, num_attacks = examples.agg(
        count("*"), total("copies"), total("copies", is_attack())
    ).first()
    if num_rows < 2:
        raise MissingInputError(
            "A forest needs at least two labelled rows to learn from"
        )
    codes = materialize(
        _fit_category_codes(
            examples, inputs, attack_share=(num_attacks + 1) / (num_rows + 2)
        )
    )
    encoded = _partition_for_bagging(
        _with_features(examples, inputs, codes).select("_features", LABEL, "copies"),
        num_examples,
    )
    classifier = RandomForestClassifier(
        featuresCol="_features",
        labelCol=LABEL,
        weightCol="copies",
        probabilityCol="_probabilities",
        rawPredictionCol="_votes",
        predictionCol="_prediction",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=_BINS,
        minInstancesPerNode=2,
        seed=seed,
    )
    # Declaring both classes gives a probability for each even if the training data contains only one.
    label = (
        col(LABEL)
        .cast("double")
        .alias(LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    with cached(
        encoded.select(array_to_vector("_features").alias("_features"), label, "copies")
    ) as training_df:
        return Forest(inputs, codes, classifier.fit(training_df))


def _partition_for_bagging(examples: DataFrame, num_examples: int) -> DataFrame:
    """Partition and sort the examples deterministically by value, because bagging samples by row position.

    Bagging leaves a row out of about a third of the trees. Each example's weight is split across several rows, so
    that a frequent example is very unlikely to be missing from a tree's bootstrap sample.
    """
    num_partitions = max(_MIN_TASKS, math.ceil(num_examples / _EXAMPLES_PER_TASK))
    num_replicas = least("copies", lit(_ROWS_PER_EXAMPLE))
    return (
        examples.repartition(num_partitions, *examples.columns)
        .sortWithinPartitions(*examples.columns)
        .withColumn("row", explode(sequence(lit(1), num_replicas)))
        .withColumn("copies", floor((col("copies") - col("row")) / num_replicas) + 1)
    )


def _category_join_key(category_col: str) -> Column:
    """Build a null-safe join key from a categorical column."""
    return concat_ws("=", lit(""), category_col)


def _fit_category_codes(
    examples: DataFrame, inputs: ForestInputs, attack_share: float
) -> DataFrame:
    """Compute the frequency and target encoding of each categorical value.

    Rounding to integers leaves so few codes that the trees can split between any two, however rare their values are.
    """
    category_map = create_map(
        *(
            expr
            for name in inputs.categories
            for expr in (lit(name), _category_join_key(name))
        )
    )
    category_values = examples.select(
        explode(category_map).alias("category", "value"), LABEL, "copies"
    )
    num_rows = F.sum("copies")
    num_attacks = total("copies", is_attack())
    odds_ratio = (num_attacks / attack_share + 1) / (
        (num_rows - num_attacks) / (1 - attack_share) + 1
    )
    code = array(F.round(log2(num_rows + 1)), F.round(log(odds_ratio)) + 0.0)
    return category_values.groupBy("category", "value").agg(code.alias("code"))


def _with_features(df: DataFrame, inputs: ForestInputs, codes: DataFrame) -> DataFrame:
    """Add ``_features``. Categorical values are skewed, so the joins are salted and scan ``df`` several times."""
    numeric_features = array(
        *(coalesce(col(name).cast("double"), lit(_MISSING)) for name in inputs.numbers)
    )
    encoded = df.withColumn("_features", numeric_features)
    for name in inputs.categories:
        lookup = codes.where(col("category") == name).selectExpr(
            "value AS _value", "code AS _code"
        )
        encoded = salted_lookup_join(
            encoded.withColumn("_value", _category_join_key(name)),
            lookup,
            ["_value"],
            df.columns,
        )
        code = coalesce("_code", lit([0.0, 0.0]))
        encoded = encoded.withColumn("_features", concat("_features", code)).drop(
            "_value", "_code"
        )
    return encoded


def predict_attacks(df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``attack_probability`` and ``predicted`` (1 if the probability exceeds 0.5, else 0). No row is dropped.

    ``df`` should be materialized or cached.
    """
    vectors = _with_features(df, forest.inputs, forest.codes).withColumn(
        "_features", array_to_vector("_features")
    )
    probability = least(vector_to_array(col("_probabilities"))[1], lit(1.0))
    predictions = forest.trees.transform(vectors).select(
        *df.columns, probability.alias("attack_probability")
    )
    return predictions.withColumn(
        "predicted", (col("attack_probability") > 0.5).cast("int")
    )
