"""Compare batch-computed TF-IDF vectors with long-format term weights, using synthetic messages."""

import pytest
from pyspark.sql.functions import col

from msgscan.operators.tfidf import Vocabulary, with_word_pairs
from msgscan.operators.tokens import term_counts

MESSAGES = [
    "win win win a prize",
    "a prize",
    None,
    "",
    "Café 인증 코드 인증 코드",
    "prize a",
    "unknown",
]


@pytest.mark.parametrize("sublinear", [False, True])
def test_vectorize_matches_term_weights_without_json_serialization(
    spark, capsys, sublinear
):
    documents = with_word_pairs(
        spark.createDataFrame(enumerate(MESSAGES), "no int, message string"), "message"
    )
    vocabulary = Vocabulary.fit(documents.filter(col("message") != "unknown"))
    vectors = vocabulary.vectorize(documents.coalesce(2), sublinear)
    actual = {
        (row.no, vocabulary.terms[index].term): weight
        for row in vectors.collect()
        for index, weight in zip(row.features.indices, row.features.values)
    }
    expected = {
        (row.no, row.term): row.weight
        for row in vocabulary.term_weights(documents, "no", sublinear).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-15)
    vectors.explain()
    plan = capsys.readouterr().out
    assert "json" not in plan.lower() and plan.count("ArrowEvalPython") == 1


def test_terms_are_exploded_twice_only_for_documents_with_duplicate_terms(
    spark, monkeypatch
):
    documents = spark.createDataFrame(
        [(["a", "b", "c"],), (["a", "a"],), ([],), (None,)], "terms array<string>"
    )
    row_counts = []
    df_cls = type(documents)
    group_by = type(documents).groupBy
    monkeypatch.setattr(
        df_cls,
        "groupBy",
        lambda df, *keys: row_counts.append(df.count()) or group_by(df, *keys),
    )
    assert sorted(term_counts(documents).collect()) == [
        ("a", 3, 2),
        ("b", 1, 1),
        ("c", 1, 1),
    ]
    assert row_counts == [6]
