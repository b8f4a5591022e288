"""Test that models produce identical results after a save/load round trip."""

import numpy as np
import pytest
from numpy.testing import assert_equal
from pyspark.errors import AnalysisException

from tests.llm.texts import make_documents_df
from trackbed.llm import max_entropy, saved_models
from trackbed.llm.whitening import WhiteningModel


@pytest.mark.parametrize("n_components", [0, 2])
def test_whitening_model_round_trips_exactly_and_is_not_overwritten(
    spark, tmp_path, n_components
):
    rng = np.random.default_rng(2)
    model = WhiteningModel(
        2**40 + 1,
        rng.random(3),
        rng.random((n_components, 3)),
        rng.random(n_components),
        0.1,
    )
    saved_models.save_whitening(spark, model, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        saved_models.save_whitening(spark, model, str(tmp_path))
    assert_equal(vars(saved_models.load_whitening(spark, str(tmp_path))), vars(model))


def test_language_model_round_trip_preserves_scores_for_broadcast_joined_and_unseen_words(
    cramped, tmp_path
):
    training_df = make_documents_df(
        cramped, enumerate(["do do do re re mi fa so la", "do re mi ti", None])
    )
    fitted = max_entropy.train(
        training_df, max_entropy.TrainingConfig(width=4, feature_rows=64, updates=1)
    )
    saved_models.save_language_model(cramped, fitted, str(tmp_path))
    loaded = saved_models.load_language_model(cramped, str(tmp_path))

    docs_df = make_documents_df(
        cramped, enumerate(["do re ti", "never seen", "", None])
    )
    fitted_scores, loaded_scores = (
        sorted(max_entropy.score_texts(docs_df, model).collect())
        for model in (fitted, loaded)
    )
    assert len(loaded.lexicon.value.words) < loaded.n_words
    assert fitted_scores == loaded_scores and [
        row.n_known for row in loaded_scores
    ] == [4, 1, 1, 1]
