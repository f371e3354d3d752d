"""Test that approximate jobs stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from msgscan.operators import blacklist, log_stats, tokens
from msgscan.plans import common_sql, log_reports, screening, text
from tests.support import (
    at,
    collect_by_key,
    document,
    collect_rows,
    run_sql,
    read_table_rows,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])


def week(instant: str) -> str:
    return f"date_trunc('week', {common_sql.to_utc(instant)})::DATE AS week_start"


@parametrize_datasets
def test_frequent_tokens(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    tokens_sql = f"SELECT {week('sent_at')}, unnest({common_sql.tokens('message')}) AS token FROM {common_sql.TRAFFIC}"
    counts_by_week = defaultdict(dict)
    for row in run_sql(
        input_dir,
        f"SELECT week_start, token, count(*) AS n FROM ({tokens_sql}) GROUP BY ALL",
    ):
        counts_by_week[row["week_start"]][row["token"]] = row["n"]
    estimates = {
        (row["week_start"], row["token"]): row
        for row in collect_rows(text.frequent_tokens_approx(spark, input_dir))
    }

    assert all(token in counts_by_week[week_start] for week_start, token in estimates)
    for week_start, counts in counts_by_week.items():
        total = sum(counts.values())
        for token, count in counts.items():
            if row := estimates.get((week_start, token)):
                assert (
                    count >= 0.004 * total
                    and abs(row["estimate"] - count) <= 0.001 * total
                )
                assert row["total_tokens"] == total
            else:
                assert count < 0.005 * total


def test_frequent_tokens_are_retained_when_long_tail_overflows_sketch(spark):
    bucket = col("id") % 1_000
    token = (
        when(bucket < 5, "just_frequent")
        .when(bucket < 8, "too_rare")
        .otherwise(concat(lit("t"), F.hex("id")))
    )
    messages_df = spark.range(600_000).select(
        lit(at("2025-01-06")).alias("sent_at"), token.alias("message")
    )
    (row,) = collect_rows(tokens.weekly_frequent_tokens(messages_df, 0.005, 0.001))
    assert row["token"] == "just_frequent" and abs(row["estimate"] - 3_000) <= 600


@parametrize_datasets
def test_latency_quantiles(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    valid_latency_sql = (
        "FROM detection_log WHERE isfinite(processing_time) AND processing_time >= 0"
    )
    exact_rows = run_sql(
        input_dir,
        f"SELECT {week('detected_at')}, list_sort(list(processing_time)) AS times {valid_latency_sql} GROUP BY 1",
    )
    estimates = collect_by_key(
        log_reports.latency_quantiles_approx(spark, input_dir), "week_start"
    )
    assert len(estimates) == len(exact_rows)
    for exact_row in exact_rows:
        times = exact_row["times"]
        row = estimates[exact_row["week_start"]]
        assert row["n"] == len(times)
        for name, quantile in {
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
            "p999": 0.999,
        }.items():
            low = math.floor((quantile - 0.0005) * len(times))
            high = math.ceil((quantile + 0.0005) * len(times)) + 1
            assert (
                times[max(low, 1) - 1] <= row[name] <= times[min(high, len(times)) - 1]
            )


@parametrize_datasets
def test_spam_reach(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    periods_sql = f"unnest(['(all)', strftime({common_sql.to_utc('detected_at')}, '%Y-%m')]) AS period"
    exact_rows = run_sql(
        input_dir,
        f"""SELECT sender, period, count(*) AS detections, count(DISTINCT recipient) AS recipients
        FROM (SELECT *, {periods_sql} FROM detection_log WHERE is_spam AND sender IS NOT NULL AND recipient IS NOT NULL)
        GROUP BY ALL""",
    )
    estimates = {
        (row["sender"], row["period"]): row
        for row in collect_rows(log_reports.spam_reach_approx(spark, input_dir))
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row["sender"], row["period"]] == {
            **row,
            "recipients": pytest.approx(row["recipients"], rel=0.05),
        }


def test_high_volume_sender_reach_deduplicates_recipients_across_months(spark):
    log_df = spark.range(400_000).select(
        lit("hot").alias("sender"),
        lit(True).alias("is_spam"),
        (col("id") % 150_000).cast("string").alias("recipient"),
        when(col("id") < 200_000, at("2025-01-31"))
        .otherwise(at("2025-02-01"))
        .alias("detected_at"),
    )
    assert [
        row["recipients"]
        for row in collect_rows(log_stats.spam_reach_estimates(log_df))
    ] == pytest.approx([150_000] * 3, rel=0.05)


@parametrize_datasets
def test_prefilter_has_no_false_negatives(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    entries = read_table_rows(input_dir, "sender_blacklist")
    counts = run_sql(
        input_dir,
        f"SELECT sender, count(*) AS n FROM {common_sql.TRAFFIC} WHERE sender IS NOT NULL GROUP BY ALL",
    )
    actual = collect_by_key(
        screening.blacklist_prefilter(spark, input_dir, tmp_path), "sender"
    )
    assert {sender: row["messages"] for sender, row in actual.items()} == {
        row["sender"]: row["n"] for row in counts
    }
    assert {
        sender
        for sender, row in actual.items()
        if row["listed"] and row["maybe_listed"]
    } == set(actual) & {entry["sender"] for entry in entries}
    assert (
        document(tmp_path, "prefilter_summary")["summary_bytes"]
        <= 4 * len(entries) + 1_024
    )


def test_prefilter_has_low_false_positive_rate(spark):
    def make_senders(start, end):
        return spark.range(start, end).select(col("id").cast("string").alias("sender"))

    summary = blacklist.SenderSummary.of(make_senders(0, 20_000))
    assert summary.size_bytes <= 4 * 20_000
    assert (
        summary.with_answer(make_senders(0, 20_000)).filter("maybe_listed").count()
        == 20_000
    )
    assert (
        summary.with_answer(make_senders(20_000, 70_000)).filter("maybe_listed").count()
        <= 0.01 * 50_000
    )
