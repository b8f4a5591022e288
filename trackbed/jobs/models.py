"""Train, save and apply the models."""

from __future__ import annotations

import uuid

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trackbed.database import Database
from trackbed.plans import profiles, way_models
from trackbed.runtime import stage, stage_with_metrics


def estimate_way_tag(
    database: Database, target: way_models.Target, run: str
) -> DataFrame:
    """Train, save and reload a model, and return ``id, split, label, predicted`` for all ways.

    Upserts the model path, its test error and the baseline error into ``model_scores``.
    """
    label_aggs = {
        agg: f"{agg}(IF(split = 'train', label, NULL))"
        for agg in ("count", "min", "max", "avg")
    }
    examples, train_stats = stage_with_metrics(
        way_models.build_examples(database.read("osm_ways"), target), **label_aggs
    )
    if not train_stats.count:
        model_path = None
        predictions = examples.selectExpr(
            "* EXCEPT (features)", "double(NULL) AS predicted"
        )
    else:
        model_path = f"{database.folder}/models/{target.tag}-{uuid.uuid4().hex}"
        way_models.fit(
            examples.filter("split = 'train'"), train_stats.count, target
        ).save(model_path)
        model = RandomForestRegressionModel.load(model_path)
        predictions = way_models.predict(
            model, examples, target, train_stats.min, train_stats.max
        )
    metadata = {"model": target.tag, "folder": model_path, "metric": target.metric}
    scores = way_models.evaluate_holdout(predictions, target, train_stats.avg)
    database["model_scores"].upsert(
        scores.withColumns({name: lit(value) for name, value in metadata.items()}), run
    )
    return predictions.drop("usage")


def calibrate_coarse_terrain(database: Database, run: str) -> DataFrame:
    """Fit coarse heights to fine heights, write the fit, and return the best available terrain height per vertex."""
    heights = stage(
        profiles.sample_height_sources(
            *map(database.read, ("processed_routes_line", "dmr_tiles", "dtm_tiles"))
        )
    )
    fit = database.publish(
        "dtm_calibration", lambda: profiles.fit_coarse_to_fine(heights), run
    ).first()
    return profiles.calibrate_heights(heights, fit.intercept, fit.slope)
