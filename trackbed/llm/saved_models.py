"""Save and load fitted models as Parquet, so later applications process new rows with identical parameters.

All I/O goes through Spark and works on any file system it supports. An existing model is never overwritten.
"""

from __future__ import annotations

from io import BytesIO
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from trackbed.llm.max_entropy import MaxEntropyModel
from trackbed.llm.whitening import WhiteningModel

Parameters = dict[str, np.ndarray | int | float]


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the mean, components and standard deviations. A model with no components is saved as is."""
    _write(spark, vars(model), path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    return WhiteningModel(**_read_parameters(spark, path))


def save_language_model(spark: SparkSession, model: MaxEntropyModel, path: str) -> None:
    """Save the word counts, which grow with the corpus and stay distributed, then the bounded-size parameters."""
    model.counts.write.parquet(f"{path}/counts")
    parameters = {
        "n_tokens": model.n_tokens,
        "n_words": model.n_words,
        "weights": model.weights,
    }
    _write(spark, parameters | vars(model.lexicon.value), path)


def load_language_model(spark: SparkSession, path: str) -> MaxEntropyModel:
    """Load a saved language model. Word counts are read lazily from ``path`` on every scoring run."""
    lexicon = _read_parameters(spark, path)
    counts = spark.read.parquet(f"{path}/counts")
    n_tokens, n_words, weights = map(lexicon.pop, ("n_tokens", "n_words", "weights"))
    return MaxEntropyModel(
        counts,
        n_tokens,
        n_words,
        spark.sparkContext.broadcast(SimpleNamespace(**lexicon)),
        weights,
    )


def _write(spark: SparkSession, parameters: Parameters, path: str) -> None:
    """Write one row per parameter, with ``content`` serialized in NumPy's ``.npy`` format."""
    serialized = []
    for value in parameters.values():
        np.save(buffer := BytesIO(), value, allow_pickle=False)
        serialized.append(buffer.getvalue())
    df = spark.createDataFrame(
        pa.table({"name": list(parameters), "content": serialized})
    )
    df.coalesce(1).write.parquet(f"{path}/parameters")


def _read_parameters(spark: SparkSession, path: str) -> Parameters:
    rows = spark.read.parquet(f"{path}/parameters").collect()
    arrays = {row.name: np.load(BytesIO(row.content)) for row in rows}
    return {
        name: array if array.ndim else array.item() for name, array in arrays.items()
    }
