"""Classify reported messages with an LLM judge and evaluate its verdicts against human labels."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    nullif,
    when,
)

from msgscan.functions import judge as wording
from msgscan.functions import stats, text
from msgscan.operators.grouping import latest_per_key, top_n
from msgscan.operators.profile import aggregate_with_overall
from msgscan.session import materialize
from msgscan.sources.judges import CALL_ORDER, Judge
from msgscan.sources.stored import StoredTable

logger = logging.getLogger(__name__)

VERDICT_SCHEMA = "seq_no bigint, verdict string, reason string, http_status int, elapsed_seconds double"
REPORTS_PER_BATCH = 1_000_000
NOTE_REASON_LENGTH = 50
ACCURACY_TARGET = 0.95


def parse_verdicts(responses: DataFrame) -> DataFrame:
    """Add the parsed `reply`, `verdict` and `reason` to rows with an HTTP status and response body."""
    return (
        responses.withColumn("reply", wording.parse_body("body"))
        .withColumn("answer", wording.answer("reply"))
        .withColumns(
            {"verdict": wording.verdict("answer"), "reason": wording.reason("answer")}
        )
        .drop("answer")
    )


def with_verdicts(reports: DataFrame, judge: Judge) -> DataFrame:
    """Add the judge's verdict to every report. A failed or missing response yields the verdict "unavailable"."""
    return parse_verdicts(reports.join(judge.ask(reports), "seq_no", "left")).drop(
        "reply", "body"
    )


def judge_pending(
    reports: DataFrame,
    judge: Judge,
    verdicts: StoredTable,
    reports_per_step: int = REPORTS_PER_BATCH,
) -> None:
    """Request and store a verdict for each report that does not have one yet.

    Reports are batched into roughly equal `seq_no` ranges, which allows data skipping, and each batch is appended
    as it completes. Within a batch, a hosted judge persists its own responses as they arrive.
    """
    pending = reports.select("seq_no", "content")
    if verdicts.exists():
        pending = materialize(pending.join(verdicts.read(), "seq_no", "left_anti"))
    num_pending = pending.count()
    num_batches = math.ceil(num_pending / reports_per_step)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        [
            int(bound)
            for bound in pending.approxQuantile("seq_no", quantiles, 0.1 / num_batches)
        ]
        if quantiles
        else []
    )
    for i in range(num_batches):
        batch = pending.filter(col("seq_no") > bounds[i - 1]) if i else pending
        if i < len(bounds):
            batch = batch.filter(col("seq_no") <= bounds[i])
        verdicts.append(with_verdicts(batch, judge))
        logger.info(
            "%s has judged %d%% of %d waiting reports",
            judge.name,
            100 * (i + 1) // num_batches,
            num_pending,
        )


def note_or_summary(judge_name: str) -> Column:
    """Return the report's note, falling back to a one-line verdict summary if it is null or empty."""
    reason = col("reason")
    truncated = when(
        length(reason) > NOTE_REASON_LENGTH, text.excerpt(reason, NOTE_REASON_LENGTH)
    ).otherwise(reason)
    summary = concat(
        lit(f"{judge_name} {wording.VERDICT_MARKER}"), "verdict", lit(" - "), truncated
    )
    return coalesce(nullif("uploaded_at_note", lit("")), summary)


def agrees_with(class_column: str) -> Column:
    """Return whether the verdict exactly matches `class_column`. A null class counts as a mismatch."""
    return stats.is_true(col("verdict") == col(class_column))


def _is_correct() -> Column:
    """Return whether the verdict matches the human label after collapsing all spam classes into one."""
    return col("verdict") == when(
        wording.is_spam_class("human_class"), wording.SPAM
    ).otherwise(wording.NOT_SPAM)


def agreement(judged: DataFrame) -> DataFrame:
    """Compute verdict counts and agreement rates, per human class and overall.

    The judge uses two classes and human annotators use five, so exact agreement is low by construction. Binary
    agreement is the like-for-like metric.
    """
    checks = {
        "human": agrees_with("human_class"),
        "ai": agrees_with("ai_class"),
        "binary": _is_correct(),
    }
    counts = (
        judged.withColumns(checks)
        .groupBy("human_class", "verdict", *checks)
        .agg(count("*").alias("n"))
    )
    mismatches = stats.total("n", ~col("human"))
    aggregates = [
        stats.total("n").alias("n"),
        *(
            stats.total("n", col("verdict") == verdict).alias(name)
            for name, verdict in wording.VERDICTS.items()
        ),
        *(
            stats.ratio(stats.total("n", col(name)), F.sum("n")).alias(
                f"{name}_agreement"
            )
            for name in checks
        ),
        mismatches.alias("mismatches"),
        stats.ratio(100 * mismatches, F.sum("n")).alias("mismatch_percent"),
    ]
    return aggregate_with_overall(materialize(counts), "human_class", aggregates)


def contingency_table(judged: DataFrame) -> DataFrame:
    """Return the proportion of each verdict within each human class."""
    proportions = (
        (count_if(col("verdict") == verdict) / count("*")).alias(f"{name}_share")
        for name, verdict in wording.VERDICTS.items()
    )
    return (
        judged.filter(col("human_class").isNotNull())
        .groupBy("human_class")
        .agg(*proportions)
    )


def first_mismatches(judged: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest reports whose verdict differs from the human label, with text truncated for display."""
    mismatches = judged.filter(~agrees_with("human_class")).select(
        "seq_no",
        "human_class",
        "verdict",
        text.excerpt("content", 100).alias("content_excerpt"),
        text.excerpt("reason", 200).alias("reason_excerpt"),
    )
    return top_n(mismatches, ["seq_no"], limit, "case_no")


def compare_judges(reports: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare cost and quality per judge and prompt style.

    Cost covers all calls, while quality uses only the latest response for each human-labelled report.
    """
    group_by = ["judge", "prompt_style"]
    usage_columns = ["input_tokens", "output_tokens"]
    finite_seconds = when(
        F.abs("elapsed_seconds") < float("inf"), col("elapsed_seconds")
    )
    calls = materialize(
        parse_verdicts(responses).select(
            *group_by,
            *CALL_ORDER,
            "seq_no",
            "verdict",
            finite_seconds.alias("seconds"),
            *(
                wording.get_token_usage("reply", name).alias(name)
                for name in usage_columns
            ),
        )
    )
    cost = calls.groupBy(*group_by).agg(
        count("*").alias("calls"),
        avg("seconds").alias("mean_seconds"),
        *(stats.total(name).alias(name) for name in usage_columns),
    )
    is_ham = ~wording.is_spam_class("human_class")
    false_positives = count_if(is_ham & (col("verdict") == wording.SPAM))
    quality = (
        latest_per_key(
            calls.drop("seconds", *usage_columns), [*group_by, "seq_no"], CALL_ORDER
        )
        .join(reports.filter(col("human_class").isNotNull()), "seq_no")
        .groupBy(*group_by)
        .agg(
            count("*").alias("judged"),
            (count_if(_is_correct()) / count("*")).alias("accuracy"),
            stats.ratio(false_positives, count_if(is_ham)).alias("false_positive_rate"),
        )
    )
    comparison = cost.join(quality, group_by, "left").fillna(0, ["judged"])
    return comparison.withColumn(
        "meets_target", stats.is_true(col("accuracy") >= ACCURACY_TARGET)
    )
