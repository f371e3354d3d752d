"""Check which columns are cached between training passes, using synthetic messages."""

import pytest

from msgscan.models import forest
from msgscan.models.forest import ForestModel, ForestSettings
from msgscan.session import cached
from tests.test_scoring_work import make_synthetic_examples


@pytest.mark.parametrize("plain_words", [False, True])
def test_training_fits_same_model_without_caching_term_arrays(
    spark, monkeypatch, plain_words
):
    examples = make_synthetic_examples(spark, 200)
    settings = ForestSettings(max_features=25, trees=2, plain_words=plain_words)
    documents = settings.with_terms(examples)
    vocabulary = settings.fit_vocabulary(documents)
    expected = settings.learner().fit(settings.prepare(documents, vocabulary))

    cached_dtypes = []
    monkeypatch.setattr(
        forest, "cached", lambda df: cached_dtypes.extend(df.dtypes) or cached(df)
    )
    model = ForestModel.fit(examples, settings)
    assert model.vocabulary == vocabulary
    assert (
        model.forest.toDebugString.splitlines()[1:]
        == expected.toDebugString.splitlines()[1:]
    )
    assert [dtype for _, dtype in cached_dtypes] == ["bigint", "int", "string"]
