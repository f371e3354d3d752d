"""Test LLM judge requests. All services, responses, URLs and access tokens are fake."""

import io
import json
import logging
import os
import urllib.error
import uuid
from dataclasses import dataclass, field

import pytest
from py4j.protocol import Py4JJavaError

from msgscan import cli
from msgscan.operators import judging
from msgscan.plans import judging as jobs
from msgscan.plans import judging_sql, reported
from msgscan.sources.judges import HostedJudge, HttpEndpoint, Judge, RecordedJudge
from msgscan.sources.stored import StoredTable
from msgscan.sources.tables import read_table
from msgscan.sources.xlsx import serialize_workbook
from tests.support import (
    assert_same_rows,
    collect_by_key,
    document,
    only,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


@dataclass
class SpyJudge:
    """Judge wrapper that records requested report IDs and can simulate an interruption on a given call."""

    judge: Judge
    stop_at: int | None = None
    name: str = "alpha"
    asked: list[list[int]] = field(default_factory=list)

    def ask(self, reports):
        if len(self.asked) == self.stop_at:
            raise InterruptedError
        self.asked.append([row.seq_no for row in reports.collect()])
        return self.judge.ask(reports)


@pytest.fixture
def watched(spark, awkward_dir) -> SpyJudge:
    return SpyJudge(
        RecordedJudge("alpha", read_table(spark, awkward_dir, "judge_replies"))
    )


def test_requests_preserve_full_content_in_json(spark, awkward_dir, tmp_path):
    contents = {
        row["seq_no"]: row["content"] or ""
        for row in read_table_rows(awkward_dir, "spam_reports")
    }
    requests = collect_rows(jobs.judge_requests(spark, awkward_dir, tmp_path))
    templates = set()
    for request in requests:
        prefix, _, suffix = request["prompt"].partition(
            "메시지: " + contents[request["seq_no"]]
        )
        templates.add((request["prompt_style"], prefix, suffix))
        assert "판정: [스팸 또는 비스팸]\n판정 근거: " in suffix
        assert ("\n5. " in suffix) == (request["prompt_style"] == "detailed")
        messages = [{"role": "user", "content": request["prompt"]}]
        assert json.loads(request["request_body"]) == {
            "max_tokens": 1000,
            "temperature": 0.1,
            "messages": messages,
        }
    assert len(templates) == 2
    assert (
        spark.read.json(str(only(tmp_path, "requests_*.jsonl"))).count()
        == len(requests)
        == 2 * len(contents)
    )


def test_judge_sample_is_seeded_and_requests_only_sampled_reports(
    spark, awkward_dir, watched, tmp_path
):
    sample = collect_by_key(
        jobs.judge_sample(spark, awkward_dir, tmp_path, judge=watched), "seq_no"
    )
    assert len(sample) == 10 and sorted(watched.asked[0]) == sorted(sample)
    assert set(collect_by_key(jobs.judge_sample(spark, awkward_dir), "seq_no")) == set(
        sample
    )
    assert set(
        collect_by_key(jobs.judge_sample(spark, awkward_dir, seed=1), "seq_no")
    ) != set(sample)

    expected = {
        row["seq_no"]: row for row in run_sql(awkward_dir, judging_sql.JUDGED_NOTES_SQL)
    }
    human_labels = {
        row["seq_no"]: row["human_class"]
        for row in read_table_rows(awkward_dir, "spam_reports")
    }
    for seq_no, row in sample.items():
        assert (row["verdict"], row["reason"]) == (
            expected[seq_no]["verdict"],
            expected[seq_no]["reason"],
        )
        assert row["matches_human"] is (row["verdict"] == human_labels[seq_no])
    assert (
        document(tmp_path, "sample_summary")["matches_human"]
        == sum(row["matches_human"] for row in sample.values()) / 10
    )


def test_all_reports_get_verdict_and_note(spark, data_dir, tmp_path):
    verdicts_df = jobs.judge_all_reports(spark, data_dir, tmp_path)
    assert_same_rows(
        collect_rows(verdicts_df.drop("judged_at")),
        run_sql(data_dir, judging_sql.JUDGED_NOTES_SQL),
    )
    assert verdicts_df.select("judged_at").distinct().count() == 1
    assert "First mismatches" in only(tmp_path, "judge_report_*.txt").read_text()


def test_resumed_run_skips_already_judged_reports(
    spark, awkward_dir, watched, tmp_path
):
    verdict_table = StoredTable(
        spark, tmp_path / "verdicts/alpha", judging.VERDICT_SCHEMA
    )
    watched.stop_at = 2
    with pytest.raises(InterruptedError):
        judging.judge_pending(
            read_table(spark, awkward_dir, "spam_reports"),
            watched,
            verdict_table,
            reports_per_step=30,
        )
    watched.stop_at = None
    actual = collect_rows(
        jobs.judge_all_reports(spark, awkward_dir, tmp_path, watched).drop("judged_at")
    )
    assert_same_rows(actual, run_sql(awkward_dir, judging_sql.JUDGED_NOTES_SQL))
    assert sorted(seq_no for batch in watched.asked for seq_no in batch) == sorted(
        row["seq_no"] for row in actual
    )


def test_resume_after_late_crash_retries_only_in_flight_batches(
    spark, tmp_path, caplog
):
    calls_dir = tmp_path / "calls"
    crash_marker = tmp_path / "stopping"
    calls_dir.mkdir()
    crash_marker.touch()

    def fake_service(_: str) -> tuple[int, str]:
        if crash_marker.exists() and len(list(calls_dir.iterdir())) >= 180:
            os._exit(1)
        (calls_dir / str(uuid.uuid4())).touch()
        return 200, json.dumps({"content": [{"text": "판정: 스팸"}]})

    input_dir = write_tables(
        tmp_path / "in",
        spam_reports=[{"seq_no": i, "content": f"글 {i}"} for i in range(200)],
    )
    judge = HostedJudge("made up", fake_service)
    caplog.set_level(logging.INFO, "msgscan")
    with pytest.raises(Py4JJavaError):
        jobs.judge_all_reports(spark, input_dir, tmp_path / "out", judge)
    assert "of 200 requests" in caplog.text
    crash_marker.unlink()
    actual = collect_by_key(
        jobs.judge_all_reports(spark, input_dir, tmp_path / "out", judge), "seq_no"
    )
    assert [row["verdict"] for row in actual.values()] == ["스팸"] * 200
    assert (
        len(list(calls_dir.iterdir()))
        <= 200 + spark.sparkContext.defaultParallelism * judge.calls_per_task
    )


def test_replays_recorded_exchanges_when_no_service_is_configured(spark, data_dir):
    def canonicalize_json(body: str) -> str | None:
        try:
            return json.dumps(json.loads(body), sort_keys=True)
        except ValueError:
            return None

    statuses = {}
    for exchange in sorted(
        read_table_rows(data_dir, "judge_exchanges"), key=lambda row: row["exchange_id"]
    ):
        statuses.setdefault(
            (exchange["model_id"], canonicalize_json(exchange["request_body"])), []
        ).append(exchange["http_status"])
    calls = collect_by_key(jobs.judge_live_calls(spark, data_dir), "seq_no")
    requests = collect_rows(
        jobs.judge_requests(spark, data_dir).filter("prompt_style = 'brief'")
    )
    for request in requests:
        recorded, call = (
            statuses.get(("alpha", canonicalize_json(request["request_body"])), []),
            calls[request["seq_no"]],
        )
        assert (call["attempts"], call["error"] is None) == (
            len(recorded),
            200 in recorded,
        )
    assert sum(
        call["verdict"] in ("스팸", "비스팸") for call in calls.values()
    ) > 0.7 * len(requests)


def test_hosted_judge_retries_records_failures_and_deduplicates_by_content(
    spark, tmp_path
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_service(request_body: str) -> tuple[int, str]:
        scenario = next(
            word
            for word in ("popular", "flaky", "down", "refused")
            if word in request_body
        )
        (calls_dir / f"{scenario}-{uuid.uuid4()}").touch()
        if scenario == "down":
            raise TimeoutError("no answer")
        if scenario == "flaky" and len(list(calls_dir.glob("flaky-*"))) == 1:
            return 429, "slow down"
        return (
            (400, "no")
            if scenario == "refused"
            else (
                200,
                json.dumps({"content": [{"text": "판정: 스팸\n판정 근거: 광고"}]}),
            )
        )

    reports = [
        {"seq_no": i, "content": content}
        for i, content in enumerate(["flaky", "down", "refused", *["popular"] * 50])
    ]
    judge = HostedJudge("made up", fake_service, first_pause_seconds=0)
    actual = collect_by_key(
        jobs.judge_live_calls(
            spark, write_tables(tmp_path / "in", spam_reports=reports), judge, tmp_path
        ),
        "seq_no",
    )
    assert [
        (actual[i]["verdict"], actual[i]["attempts"], actual[i]["error"])
        for i in (0, 1, 2, 52)
    ] == [
        ("스팸", 2, None),
        ("판정 불가", 3, "TimeoutError: no answer"),
        ("판정 불가", 1, "HTTP 400"),
        ("스팸", 1, None),
    ]
    assert len(list(calls_dir.iterdir())) == 7
    assert (
        document(tmp_path, "call_summary").items()
        >= {"reports": 53, "failed": 2}.items()
    )


def test_hosted_judge_classifies_imported_reports(spark, tmp_path):
    sheet = [
        ["일련번호", "접수시간", "내용", "휴먼 분류", "AI 분류"],
        [7, "2025-03-10 09:00:00", "글", "비스팸", "스미싱"],
    ]
    (tmp_path / "reported.xlsx").write_bytes(serialize_workbook(sheet))
    cli.main(
        [
            "import-reports",
            "--data-path",
            str(tmp_path / "reported.xlsx"),
            "--data-dir",
            str(tmp_path),
        ]
    )
    response = json.dumps({"content": [{"text": "판정: 비스팸\n판정 근거: 안내"}]})
    verdicts_df = jobs.judge_all_reports(
        spark, str(tmp_path), judge=HostedJudge("made up", lambda _: (200, response))
    )
    assert tuple(verdicts_df.first())[:4] == (
        7,
        "비스팸",
        "안내",
        "made up 판정: 비스팸 - 안내",
    )


def test_http_endpoint_posts_json_and_returns_http_error_as_response(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.data, timeout) == ("POST", b"{}", 5)
        assert request.get_header("Authorization") == "made-up-token"
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    # The URL and token are dummy test values.
    endpoint = HttpEndpoint(
        "https://judge.example/ask", {"Authorization": "made-up-token"}, 5
    )
    assert endpoint("{}") == (503, "later")
    assert "made-up-token" not in repr(endpoint)


@pytest.mark.parametrize(
    "job",
    [reported.report_analysis, reported.report_classifier, jobs.judge_all_reports],
)
def test_report_jobs_raise_on_missing_columns(spark, small_dir, tmp_path, job):
    read_table(spark, small_dir, "spam_reports").drop(
        "content", "ai_class"
    ).write.parquet(f"{tmp_path}/spam_reports.parquet")
    with pytest.raises(ValueError, match="Missing columns: content, ai_class"):
        job(spark, str(tmp_path))
