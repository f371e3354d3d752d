"""Check that the physical plans of jobs on the largest tables avoid unnecessary reads and shuffles."""

import re

import pytest

from msgscan.operators import matching, rules
from msgscan.operators.tfidf import Vocabulary, with_word_pairs
from msgscan.plans import (
    evaluation,
    features,
    log_reports,
    profiling,
    sampling,
    screening,
    text,
)
from msgscan.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffled_columns(plan_text: str) -> list[set[str]]:
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize(
    "job",
    [
        profiling.length_quantiles,
        features.time_features,
        screening.blacklist_check,
        evaluation.dashboard_kpis,
    ],
)
def test_message_column_is_not_shuffled_when_absent_from_output(
    spark, small_dir, plan, job
):
    shuffles = extract_shuffled_columns(plan(job(spark, small_dir)))
    assert shuffles and all("message" not in columns for columns in shuffles)


@pytest.mark.parametrize(
    "job",
    [
        text.normalize_messages,
        text.morpheme_tokens,
        text.top_tokens,
        features.tfidf_sublinear,
    ],
)
def test_text_processing_uses_no_python_udfs(spark, small_dir, plan, job):
    assert not re.search("EvalPython|InPandas|InArrow", plan(job(spark, small_dir)))


def test_rules_weights_and_splits_are_applied_without_shuffle_or_join(
    spark, small_dir, plan
):
    messages = read_table(spark, small_dir, "relay_messages")
    documents = with_word_pairs(messages, "message")
    result_dfs = (
        matching.with_hits(
            messages, rules.usable(read_table(spark, small_dir, "filter_rules"))
        ),
        Vocabulary.fit(documents).term_weights(documents, "message_id", sublinear=True),
        sampling.stratified_split(spark, small_dir),
    )
    assert not any(re.search("Exchange|Join", plan(df)) for df in result_dfs)


def test_pattern_rules_avoid_python_udfs_and_term_weights_avoid_json(
    spark, small_dir, plan
):
    pattern_rules = rules.usable(
        read_table(spark, small_dir, "filter_rules").where("kind = 'pattern'")
    )
    assert "EvalPython" not in plan(
        matching.with_hits(
            read_table(spark, small_dir, "relay_messages"), pattern_rules
        )
    )
    assert not re.search("(?i)json", plan(features.tfidf_sublinear(spark, small_dir)))


def test_log_search_uses_predicate_pushdown_and_top_k_sort(spark, small_dir, plan):
    plan_text = plan(log_reports.log_page(spark, small_dir))
    assert (
        "GreaterThanOrEqual(detected_at" in plan_text
        and "TakeOrderedAndProject" in plan_text
    )
