"""Test batch scoring of synthetic messages against MLlib's row-by-row scoring."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from msgscan.models.forest import ForestModel, ForestSettings
from msgscan.models.learning import classify
from msgscan.models.registry import ModelRegistry
from msgscan.plans import screening, streams
from msgscan.sources.tables import read_examples
from tests.support import collect_by_key, write_tables

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


@pytest.mark.parametrize("plain_words", [False, True])
def test_batch_scoring_matches_mllib_probabilities_exactly(
    spark, monkeypatch, plain_words
):
    rng = np.random.default_rng(0)
    words = ["win", "Prize!", "café", "인증", "코드", "www.made.up", "a", "½"]
    texts = [None, *(" ".join(rng.choice(words, rng.integers(7))) for _ in range(400))]
    rows = [
        (i, text, int(("win" in (text or "")) != (i % 9 == 0)))
        for i, text in enumerate(texts)
    ]
    examples_df = spark.createDataFrame(
        rows, "row_id long, message string, is_spam int"
    ).coalesce(2)
    settings = ForestSettings(max_features=30, trees=12, plain_words=plain_words)
    model = ForestModel.fit(examples_df, settings)
    features_df = settings.vectorize(settings.with_terms(examples_df), model.vocabulary)
    expected = collect_by_key(classify(model.forest, features_df), "row_id")
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "_transform",
        lambda *_: pytest.fail("Scored row by row"),
    )
    assert collect_by_key(model.score(examples_df), "row_id") == expected
    assert len({row["spam_probability"] for row in expected.values()}) > 50


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Return a data directory with synthetic messages separable by one word and a small saved model."""
    rows = [
        {"row_id": i, "message": ("hello", "prize")[i % 2], "is_spam": i % 2}
        for i in range(40)
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("votes"),
        labelled_messages=rows,
        user_feedback=[
            {"feedback_id": i, "message": rows[i]["message"], "user_label": i % 2}
            for i in range(6)
        ],
        relay_messages=[
            {
                "message_id": i,
                "message": rows[i]["message"],
                "sent_at": NOON,
                "queued_at": NOON,
            }
            for i in range(6)
        ],
        filter_rules=[
            {"rule_id": 1, "kind": "keyword", "rule_text": "prize", "weight": 0.5}
        ],
        sender_blacklist=[],
    )
    registry = ModelRegistry(spark, f"{input_dir}/model")
    model = ForestModel.fit(read_examples(spark, input_dir), ForestSettings(trees=3))
    registry.activate(registry.register(model, "small forest"))
    return input_dir


@pytest.fixture
def arrays_only(monkeypatch):
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "load",
        lambda *_: pytest.fail("The trees were rebuilt"),
    )
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "_transform",
        lambda *_: pytest.fail("Scored row by row"),
    )


@pytest.mark.usefixtures("arrays_only")
def test_hybrid_screening_uses_saved_tree_nodes(spark, tables, tmp_path):
    rows = (
        screening.screen_messages_hybrid(spark, tables, tmp_path, f"{tables}/model")
        .orderBy("message_id")
        .collect()
    )
    assert [(row.keyword_score, row.model_score > 0.5) for row in rows] == [
        (0, False),
        (0.5, True),
    ] * 3


@pytest.mark.usefixtures("arrays_only")
def test_stream_scoring_uses_saved_tree_nodes(spark, tables, tmp_path):
    rows = (
        streams.stream_model_scoring(spark, tables, tmp_path, f"{tables}/model")
        .orderBy("message_id")
        .collect()
    )
    assert [(row.prediction, row.model_version) for row in rows] == [(0, 1), (1, 1)] * 3
