"""Impute missing way tags from each way's other tags and geometry."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, least, lit

from trackbed.functions.geometry import distance, collection_size, planar_length
from trackbed.functions.sql import alias_exprs
from trackbed.plans.speeds import WAY_TAGS
from trackbed.runtime import TASK_ROWS, stage

# Labelled ways whose id is a multiple of this are held out for testing.
TEST_SHARE = 5

_TAG_BUCKETS = 128


@dataclass(frozen=True)
class Target:
    """A tag to predict. ``encode`` transforms the ``label`` for training; ``decode`` is the inverse transform."""

    tag: str
    label: str
    metric: str
    error: str
    encode: str = "{}"
    decode: str = "{}"


# Speeds are fitted on a logarithmic scale so that a mistyped outlier can't skew a leaf's mean.
MAXSPEED = Target(
    "maxspeed",
    "double(maxspeed)",
    "mean_absolute_error",
    "abs({})",
    "asinh({})",
    "sinh({})",
)
# The mean of a 0/1 label is a probability, and the forest minimises squared error.
ELECTRIFIED = Target(
    "electrified", "double(electrified <> 'no')", "brier_score", "pow({}, 2)"
)


def build_examples(ways: DataFrame, target: Target) -> DataFrame:
    """Return ``id, usage, split, label, features`` for each way. The features exclude the id and the target.

    Tag values are hashed, so there is no vocabulary to fit and unseen values need no special handling.
    """
    categorical_features = {
        f"{tag}_value": f"coalesce(string({tag}), '?')"
        for tag in WAY_TAGS
        if tag not in (target.tag, "maxspeed")
    }
    chord_length = distance(
        *(f"try_element_at(geom, {end}).{axis}" for end in (1, -1) for axis in "xy")
    )
    numeric_features = {
        "n_points": collection_size("geom"),
        "length_deg": planar_length("geom"),
        "straightness": f"coalesce(try_divide({chord_length}, length_deg), 1D)",
        **{
            f"{tag}_number": f"coalesce({tag}, -1)"
            for tag in ("voltage", "maxspeed", "tracks")
            if tag != target.tag
        },
    }
    split = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % {TEST_SHARE} = 0 THEN 'test' ELSE 'train' END"
    raw_features = ways.selectExpr(
        "id",
        "usage",
        *alias_exprs(
            {
                "label": target.label,
                "split": split,
                **categorical_features,
                **numeric_features,
            }
        ),
    )
    hashed = FeatureHasher(
        numFeatures=_TAG_BUCKETS, inputCols=list(categorical_features), outputCol="tags"
    ).transform(raw_features)
    assembled = VectorAssembler(
        inputCols=[*numeric_features, "tags"], outputCol="features"
    ).transform(hashed)
    return assembled.selectExpr("id", "usage", "split", "label", "features")


def fit(
    training: DataFrame, n_examples: int, target: Target
) -> RandomForestRegressionModel:
    """Fit a random forest to ``n_examples`` training rows.

    The model is deterministic regardless of input partitioning: rows are put in a fixed order, and labels
    are rounded to binary fractions that sum exactly.
    """
    ordered = training.repartition(
        ceil(n_examples / TASK_ROWS.of(training)), "id"
    ).sortWithinPartitions("id")
    regressor = RandomForestRegressor(
        labelCol="encoded",
        numTrees=12,
        maxDepth=7,
        maxBins=16,
        minInstancesPerNode=8,
        featureSubsetStrategy="0.6",
        bootstrap=False,
        seed=1,
    )
    return regressor.fit(
        stage(
            ordered.selectExpr(
                "features",
                f"rint({target.encode.format('label')} * 1024) / 1024 AS encoded",
            )
        )
    )


def predict(
    model: RandomForestRegressionModel,
    examples: DataFrame,
    target: Target,
    min_label: float,
    max_label: float,
) -> DataFrame:
    """Add a ``predicted`` column, clamped to the range of the training labels."""
    decoded = expr(f"round({target.decode.format('prediction')}, 6)")
    clamped = least(greatest(decoded, lit(min_label)), lit(max_label))
    return (
        model.transform(examples)
        .withColumn("predicted", clamped)
        .drop("features", "prediction")
    )


def evaluate_holdout(
    predictions: DataFrame, target: Target, training_mean: float | None
) -> DataFrame:
    """Return one row with the test error of the model and of a baseline that predicts the training mean per usage."""
    usage_means = (
        predictions.filter("split = 'train'")
        .groupBy(expr("usage AS known"))
        .agg(expr("avg(label) AS mean"))
    )
    return (
        predictions.filter("split = 'test'")
        .join(usage_means, expr("usage <=> known"), "left")
        .withColumn("baseline", coalesce("mean", lit(training_mean)))
        .selectExpr(
            "count(1) AS n_test",
            f"avg({target.error.format('predicted - label')}) AS model_error",
            f"avg({target.error.format('baseline - label')}) AS baseline_error",
        )
    )
