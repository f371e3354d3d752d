"""Jobs that classify reported messages with LLM judges and evaluate those judges.

Jobs that accept a `judge` default to recorded replies from the "alpha" service, which need no network access.
"""

import re
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from msgscan.functions import judge as wording
from msgscan.operators import judging, sampling
from msgscan.session import materialize, repartition_small_scan
from msgscan.sources.judges import HostedJudge, Judge, RecordedJudge, ReplayedJudge
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.stored import StoredTable
from msgscan.sources.tables import REQUIRED_REPORT_COLUMNS, read_table

MAIN_JUDGE = "alpha"


def _recorded_judge(spark: SparkSession, data_dir: str) -> Judge:
    return RecordedJudge(MAIN_JUDGE, read_table(spark, data_dir, "judge_replies"))


def _recorded_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return judging.with_verdicts(
        read_table(spark, data_dir, "spam_reports"), _recorded_judge(spark, data_dir)
    )


def _folder_name(judge: Judge) -> str:
    """Replace colons and slashes, which are common in model names but invalid in directory names."""
    return re.sub("[:/]", "_", judge.name)


def _with_reply_cache(judge: Judge, output: OutputFolder) -> Judge:
    """Default a hosted judge's reply cache to the output directory so that later runs can reuse it."""
    if isinstance(judge, HostedJudge) and not judge.reply_folder:
        return replace(
            judge, reply_folder=output.path(f"replies/{_folder_name(judge)}")
        )
    return judge


def judge_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the brief and detailed requests for every report as JSON Lines for a batch API."""
    prompt_structs = (
        struct(
            lit(style).alias("prompt_style"),
            wording.prompt("content", style).alias("prompt"),
        )
        for style in wording.PROMPT_STYLES
    )
    prompts = repartition_small_scan(
        read_table(spark, data_dir, "spam_reports")
    ).select("seq_no", inline(array(*prompt_structs)))
    requests = prompts.withColumn("request_body", wording.request_body(col("prompt")))
    OutputFolder(spark, "judge_requests", output_dir).export(
        "requests.jsonl", requests.drop("prompt")
    )
    return requests


def judge_live_calls(
    spark: SparkSession,
    data_dir: str,
    judge: HostedJudge | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Call a hosted model for every report and record each call's verdict, latency and error.

    If `judge` is not set, replay the main judge's recorded exchanges.
    """
    output = OutputFolder(spark, "judge_live_calls", output_dir)
    reports = read_table(spark, data_dir, "spam_reports", ["content"])
    judge = _with_reply_cache(
        judge
        or ReplayedJudge(MAIN_JUDGE, read_table(spark, data_dir, "judge_exchanges")),
        output,
    )
    columns = (
        "seq_no",
        "verdict",
        "reason",
        "http_status",
        "elapsed_seconds",
        "attempts",
        "error",
    )
    calls = output.table(
        "calls", judging.parse_verdicts(judge.ask(reports)).select(*columns)
    )
    summary = calls.agg(
        count("*").alias("reports"),
        count("error").alias("failed"),
        avg("elapsed_seconds").alias("mean_seconds"),
    )
    output.figures("call_summary", summary.first().asDict())
    return calls


def judge_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the verdict and reason from each recorded reply."""
    parsed = judging.parse_verdicts(
        repartition_small_scan(read_table(spark, data_dir, "judge_replies"))
    )
    return parsed.select("call_id", "seq_no", "judge", "verdict", "reason")


def judge_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = 10,
    seed: int = sampling.SEED,
    judge: Judge | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a judge on a random sample of reports and compare its verdicts with the human and AI labels."""
    output = OutputFolder(spark, "judge_sample", output_dir)
    reports = read_table(spark, data_dir, "spam_reports", REQUIRED_REPORT_COLUMNS)
    sample = materialize(sampling.uniform_sample(reports, "seq_no", sample_size, seed))
    match_cols = {
        "matches_human": judging.agrees_with("human_class"),
        "matches_ai": judging.agrees_with("ai_class"),
    }
    judged = judging.with_verdicts(
        sample, judge or _recorded_judge(spark, data_dir)
    ).withColumns(match_cols)
    judged, _ = output.result("judged_sample", judged, file_format)
    match_rates = (avg(col(name).cast("int")).alias(name) for name in match_cols)
    output.figures(
        "sample_summary",
        judged.agg(*match_rates, avg("elapsed_seconds").alias("mean_seconds"))
        .first()
        .asDict(),
    )
    return judged.select("seq_no", "verdict", "reason", "elapsed_seconds", *match_cols)


def judge_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    judge: Judge | None = None,
    file_format: str = "parquet",
    reports_per_step: int = judging.REPORTS_PER_BATCH,
) -> DataFrame:
    """Add a judge's verdict to every report, fill in missing notes, and save the table with a summary.

    Rerunning with the same `output_dir` processes only the reports that have no verdict from this judge yet.
    """
    started_at = datetime.now(UTC)
    output = OutputFolder(spark, "judge_all_reports", output_dir)
    reports = read_table(spark, data_dir, "spam_reports", REQUIRED_REPORT_COLUMNS)
    judge = _with_reply_cache(judge or _recorded_judge(spark, data_dir), output)
    verdicts = StoredTable(
        spark, output.path(f"verdicts/{_folder_name(judge)}"), judging.VERDICT_SCHEMA
    )
    judging.judge_pending(reports, judge, verdicts, reports_per_step)

    extra_cols = {
        "note": judging.note_or_summary(judge.name),
        "judged_at": lit(started_at),
    }
    judged, _ = output.result(
        "judged_reports",
        reports.join(verdicts.read(), "seq_no").withColumns(extra_cols),
        file_format,
    )
    sections = {
        "Verdicts and agreement": output.embed(
            "agreement", judging.agreement(judged).orderBy("human_class")
        ),
        "First mismatches": output.embed(
            "mismatches", judging.first_mismatches(judged)
        ),
    }
    output.text_report("judge_report", sections)
    return judged.select("seq_no", "verdict", "reason", *extra_cols)


def judge_agreement_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the main judge's verdict counts and agreement, overall and per human label, and write a text report."""
    output = OutputFolder(spark, "judge_agreement_report", output_dir)
    agreement = judging.agreement(_recorded_verdicts(spark, data_dir))
    output.text_report(
        "judge_agreement",
        {
            "Verdicts and agreement": output.embed(
                "agreement", agreement.orderBy("human_class")
            )
        },
    )
    return agreement


def judge_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contingency table of human labels and the main judge's verdicts, normalised to sum to 1 per label."""
    return judging.contingency_table(_recorded_verdicts(spark, data_dir))


def judge_mismatch_samples(
    spark: SparkSession, data_dir: str, cases: int = 10
) -> DataFrame:
    """Return the first reports where the main judge disagrees with the human label, truncating text and reason."""
    return judging.first_mismatches(_recorded_verdicts(spark, data_dir), cases)


def judge_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare judges and prompt styles on accuracy, false positive rate, latency and token usage."""
    replies = repartition_small_scan(read_table(spark, data_dir, "judge_replies"))
    return judging.compare_judges(read_table(spark, data_dir, "spam_reports"), replies)
