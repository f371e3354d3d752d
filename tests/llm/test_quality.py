import zlib
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from msgscan.llm import queries
from msgscan.llm.crf import ChainCrf
from msgscan.llm.quality import QualityModel
from msgscan.llm.tables import SCHEMAS, read_table
from msgscan.sources.tables import create_small_df
from tests.llm.corpora import documents, make_edge_case_rows, collect_sorted_tuples
from tests.support import collect_by_key, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.fit_quality_model(read_table(spark, data_dir, "documents"), data_dir)


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    starts = np.isin(np.arange(9), [0, 6, 7])
    labellings = np.array(list(product((0, 1), repeat=9)))

    def compute_sufficient_stats(rows):
        return np.column_stack(
            [rows @ features, ((rows[:, 1:] == rows[:, :-1]) & ~starts[1:]).sum(axis=1)]
        )

    parameters = rng.normal(size=4)
    potentials = np.exp(compute_sufficient_stats(labellings) @ parameters)
    probabilities = potentials / potentials.sum()
    observed_stats = compute_sufficient_stats(labels[None])[0]

    crf = ChainCrf(parameters[:3], parameters[3])
    loss, gradient = crf.loss(features, labels, starts)
    assert crf.marginals(features, starts) == pytest.approx(probabilities @ labellings)
    assert loss == pytest.approx(np.log(potentials.sum()) - observed_stats @ parameters)
    assert gradient == pytest.approx(
        probabilities @ compute_sufficient_stats(labellings) - observed_stats
    )


def test_crf_is_numerically_stable_on_long_chain_with_extreme_scores():
    features = np.tile([[900.0], [-900.0], [-900.0]], (30_000, 1))
    marginals = ChainCrf(np.ones(1), 9.0).marginals(
        features, np.arange(len(features)) == 0
    )
    assert (marginals.round() == (features[:, 0] > 0)).all()


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    scored = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    assert set(scored) == {
        row["doc_id"] for row in read_table_rows(data_dir, "documents")
    }
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    assert (
        fmean(scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out)
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, model, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, data_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    retrained = queries.fit_quality_model(
        read_table(spark, data_dir, "documents").repartition(5), str(tmp_path)
    )
    assert (retrained.crf.weights == model.crf.weights).all()


def test_document_score_is_length_weighted_mean_of_line_scores(spark, data_dir, model):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    good_text = next(
        texts[row["doc_id"]]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 1
    )
    # Synthetic spam text.
    spam_text = "\n".join(
        f"buy### now$$$ {word}%%% cheap&&& the*** best### of$$$ all%%%"
        for word in ("it", "an", "to")
    )
    (row,) = collect_rows(
        model.score(documents(spark, [(1, f"{good_text}\n{spam_text}")]))
    )
    assert row["line_scores"][0] > 0.5 > row["line_scores"][-1]
    lengths = [
        len(line) + 1 for line in f"{good_text}\n{spam_text}".encode().split(b"\n")
    ]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=lengths)
    )


def test_scores_edge_cases_before_and_after_model_reload(spark, model, tmp_path):
    rows = [*make_edge_case_rows(), (1, "\n" * 150_000)]
    corpus = documents(spark, rows)
    scores = collect_sorted_tuples(model.score(corpus), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1_000] == dict(scores)[1_001]

    model.save(spark, f"{tmp_path}/model.json")
    filtered_df = QualityModel.load(spark, f"{tmp_path}/model.json").keep_good(corpus)
    assert filtered_df.columns == corpus.columns and filtered_df.count() == sum(
        score >= 0.5 for _, score in scores
    )


def test_handles_invalid_labels_and_empty_input(spark):
    label_rows = [
        (1_003, None, 0),
        (1_004, 2, 0),
        (1_005, 0, 0),
        (1_005, 1, 0),
        (None, 1, 0),
        (7, 1, 0),
    ]
    corpus = documents(spark, make_edge_case_rows())
    untrained = QualityModel.fit(
        corpus, create_small_df(spark, label_rows, SCHEMAS["labels"])
    )
    assert set(collect_sorted_tuples(untrained.score(corpus), "score")) == {(0.5,)}
    assert collect_sorted_tuples(untrained.score(documents(spark, []))) == []
