"""Tests for regex prefiltering and even partitioning during screening, using synthetic messages."""

import pytest
from pyspark.sql.functions import array, col

from msgscan.functions import patterns
from msgscan.plans import screening
from tests.support import at, write_tables

REQUIRED_LITERALS = {
    r"선착순 ?\d+명": "선착순",
    r"https?://\S+": "http",
    r"^\(광고\)": "(광고)",
    r"ab{0,123}": "a",
    r"(?:abc|x)yz": "yz",
    r"(?<!abc)y": "y",
    r"[|(]ab*": "a",
    r"a😀?": "a",
    r"\x61\p{L}c": "c",
    r"abc|x": "",
    r"(?i)abc": "",
    r"(?x)a b c": "",
    r"ab\Q\E?": "",
    r"\0141": "",
    r"[a[b]xyz]": "",
    r"(?<n>a)\k<n>": "",
}


def test_required_literal_prefilter_preserves_match_results(spark):
    assert {
        pattern: patterns.extract_required_literal(pattern)
        for pattern in REQUIRED_LITERALS
    } == REQUIRED_LITERALS
    texts = [
        None,
        "",
        "a",
        "aa",
        "x",
        "ABC",
        "abc",
        "xyz",
        "abcy",
        "|a",
        "선착순 5명",
        "선착순",
        "http://a",
        "(광고)",
    ]
    message = col("message")
    prefiltered_matches = array(
        *(patterns.has_match(message, pattern) for pattern in REQUIRED_LITERALS)
    )
    rlike_matches = array(*(message.rlike(pattern) for pattern in REQUIRED_LITERALS))
    df = spark.createDataFrame([(text,) for text in texts], "message string")
    for actual, expected in df.select(prefiltered_matches, rlike_matches).collect():
        assert actual == expected


def test_messages_are_partitioned_across_all_cores(spark, tmp_path):
    messages = [
        {"message_id": i % 400, "message": "hello", "sent_at": at("2025-01-01")}
        for i in range(500)
    ]
    input_dir = write_tables(tmp_path / "tables", relay_messages=messages)
    log_df = screening.screen_messages(spark, input_dir, tmp_path / "out")
    assert log_df.count() == 400
    assert len(log_df.inputFiles()) == spark.sparkContext.defaultParallelism
