"""Streaming tests for failures, restarts, out-of-order data and live updates, using synthetic messages."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from msgscan.models.registry import ModelRegistry
from msgscan.operators import rules, screening
from msgscan.plans import screening_sql, streams, streams_sql
from msgscan.sources.stored import PeriodTable, StoredTable
from msgscan.sources.tables import SCHEMAS, read_table, create_small_df
from msgscan.streaming import feedback, messages
from msgscan.streaming.bursts import BurstMonitor
from msgscan.streaming.dashboard import Dashboard
from msgscan.streaming.runner import StreamRun, await_queries
from msgscan.streaming.sources import replay, read_parquet_stream
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    document,
    collect_rows,
    run_sql,
    read_table_rows,
    write_rows,
    write_tables,
)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), drain=True)


@pytest.fixture
def in_two_halves(spark, awkward_dir, tmp_path):
    """Return a function that writes a table in two out-of-order halves and yields its stream after each write."""

    def stream_halves(table: str):
        rows = read_table_rows(awkward_dir, table)
        for half in (0, 1):
            write_rows(tmp_path / table / f"{half}.parquet", table, rows[half::2])
            yield read_parquet_stream(spark, tmp_path / table, table)

    return stream_halves


def test_screening_writes_no_duplicates_after_crash_between_write_and_commit(
    spark, awkward_dir, tmp_path, run, in_two_halves
):
    class CrashingLog(StoredTable):
        def append(self, df, load_id=""):
            super().append(df, load_id)
            raise InterruptedError

    def run_screening(stream, table_cls):
        valid_rules = rules.usable(read_table(spark, awkward_dir, "filter_rules"))
        blacklist = read_table(spark, awkward_dir, "sender_blacklist")
        log_table = table_cls(spark, tmp_path / "log", screening.LOG_SCHEMA)
        await_queries(
            messages.start_screening(stream, valid_rules, blacklist, log_table, run)
        )
        return log_table

    for stream in in_two_halves("relay_messages"):
        with pytest.raises(StreamingQueryException):
            run_screening(stream, CrashingLog)
        log_table = run_screening(stream, StoredTable)
    assert_same_rows(
        collect_rows(screening.rule_decisions(log_table.read())),
        run_sql(awkward_dir, screening_sql.SCREEN_MESSAGES_SQL),
    )


def test_rule_edits_apply_to_running_stream_without_restart(spark, tmp_path):
    def write_atomically(table: str, file_id: int, rows: list[dict]) -> None:
        write_rows(tmp_path / table / f"_{file_id}", table, rows)
        (tmp_path / table / f"_{file_id}").rename(
            tmp_path / table / f"{file_id}.parquet"
        )

    long_text = "free" + " and\n" * 4_000 + "coupon"

    def make_message(message_id: int, day: str) -> dict:
        return {
            "message_id": message_id,
            "sent_at": at(day),
            "queued_at": at(day),
            "message": long_text,
        }

    def make_edit(edit_id: int, kind: str, text: str) -> dict:
        rule = {"rule_id": edit_id, "kind": kind, "rule_text": text, "weight": 0.9}
        return {
            "edit_id": edit_id,
            "edited_at": at("2025-01-02"),
            "edit_type": "add",
            **rule,
        }

    write_atomically("rule_edits", 0, [])
    write_atomically("relay_messages", 0, [make_message(1, "2025-01-01")])
    scores = StoredTable(spark, tmp_path / "scores", messages.SCORES_SCHEMA)
    query = messages.start_screening_with_edits(
        read_parquet_stream(spark, tmp_path / "relay_messages", "relay_messages"),
        create_small_df(spark, [], SCHEMAS["filter_rules"]),
        lambda: spark.read.parquet(str(tmp_path / "rule_edits")),
        scores,
        StreamRun(str(tmp_path / "checkpoint"), refresh_seconds=0.1),
    )
    try:
        query.processAllAvailable()
        edits = [
            make_edit(1, "keyword", "coupon"),
            make_edit(2, "pattern", "(broken"),
            make_edit(3, "pattern", r"free(.|\n)*coupon"),
        ]
        write_atomically("rule_edits", 1, edits)
        write_atomically(
            "relay_messages",
            1,
            [
                make_message(1, "2025-01-01"),
                make_message(2, "2025-01-01"),
                make_message(3, "2025-01-02"),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(scores.read().select("message_id", "rule_ids").collect()) == {
        1: [],
        2: [],
        3: [1, 3],
    }
    assert scores.read().count() == 3


def test_dashboard_handles_restart_and_out_of_order_data(
    spark, awkward_dir, tmp_path, run, in_two_halves
):
    for stream in in_two_halves("detection_log"):
        dashboard = Dashboard(spark, tmp_path / "dashboard")
        await_queries(dashboard.start(stream, run))
    expected = run_sql(awkward_dir, streams_sql.MINUTE_DASHBOARD_SQL)
    assert_same_rows(collect_rows(dashboard.read()), expected)
    assert dashboard.late_rows() == len(
        read_table_rows(awkward_dir, "detection_log")
    ) - sum(row["checked"] for row in expected)


def test_burst_monitor_handles_restart_and_out_of_order_data(
    spark, awkward_dir, tmp_path, run, in_two_halves
):
    for stream in in_two_halves("relay_messages"):
        monitor = BurstMonitor(spark, tmp_path / "bursts")
        await_queries(monitor.start(stream, run))
    assert_same_rows(
        collect_rows(monitor.alerts()),
        run_sql(awkward_dir, streams_sql.SENDER_BURSTS_SQL),
    )


def test_burst_monitor_ignores_late_duplicates(spark, awkward_dir, tmp_path, run):
    monitor = BurstMonitor(spark, tmp_path / "bursts")
    for file_id in range(3):
        write_rows(
            tmp_path / f"landing/{file_id}.parquet",
            "relay_messages",
            read_table_rows(awkward_dir, "relay_messages"),
        )
        await_queries(
            monitor.start(
                read_parquet_stream(spark, tmp_path / "landing", "relay_messages"), run
            )
        )
    assert_same_rows(
        collect_rows(monitor.alerts()),
        run_sql(awkward_dir, streams_sql.SENDER_BURSTS_SQL),
    )


def test_labelling_handles_restart_and_out_of_order_data(
    spark, awkward_dir, tmp_path, run, in_two_halves
):
    labels = feedback.get_label_table(spark, tmp_path / "labels")
    quarantine_dir = str(tmp_path / "set_aside")
    for stream in in_two_halves("user_feedback"):
        await_queries(*feedback.start_labelling(stream, labels, quarantine_dir, run))
    assert_same_rows(
        collect_rows(labels.read()),
        run_sql(awkward_dir, streams_sql.CURRENT_LABELS_SQL),
    )
    invalid_rows = [
        row
        for row in read_table_rows(awkward_dir, "user_feedback")
        if row["log_id"] is None or row["user_label"] not in (0, 1)
    ]
    assert_same_rows(collect_rows(spark.read.parquet(quarantine_dir)), invalid_rows)


def test_error_alerts_join_streams_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path, run, in_two_halves
):
    alerts = StoredTable(spark, tmp_path / "alerts", feedback.ALERT_SCHEMA)
    for log_stream, feedback_stream in zip(
        in_two_halves("detection_log"), in_two_halves("user_feedback")
    ):
        await_queries(
            feedback.start_error_alerts(log_stream, feedback_stream, alerts, run)
        )
    assert_same_rows(
        collect_rows(alerts.read()), run_sql(awkward_dir, streams_sql.ERROR_ALERTS_SQL)
    )


def test_scoring_fails_to_start_without_model(spark, tmp_path, run):
    stream = read_parquet_stream(spark, tmp_path, "relay_messages")
    with pytest.raises(FileNotFoundError, match="No trained model"):
        messages.start_scoring(
            stream, ModelRegistry(spark, tmp_path / "model"), str(tmp_path / "out"), run
        )


def test_replay_emits_multiple_batches_in_arrival_order(
    spark, small_dir, tmp_path, run
):
    arrival_times = []
    stream = replay(spark, small_dir, "detection_log", str(tmp_path))
    query = run.for_each_batch(
        stream,
        lambda batch_df, _: arrival_times.extend(
            sorted(row.stored_at for row in batch_df.collect())
        ),
    )
    await_queries(query)
    assert arrival_times == sorted(arrival_times) and len(arrival_times) == len(
        read_table_rows(small_dir, "detection_log")
    )
    assert run.batch_figures(spark).count() == 3


def make_messages_for_day(day_offset: int, count: int) -> list[dict]:
    timestamp = at("2025-01-01") + timedelta(days=day_offset)
    common_fields = {"sent_at": timestamp, "queued_at": timestamp, "sender": "1"}
    return [{"message_id": 100 * day_offset + i, **common_fields} for i in range(count)]


def test_burst_in_late_arriving_file_triggers_alerts(spark, tmp_path, run):
    monitor = BurstMonitor(spark, tmp_path / "bursts")
    for day, count in ((50, 1), (51, 1), (0, 30)):
        write_rows(
            tmp_path / f"landing/{day}.parquet",
            "relay_messages",
            make_messages_for_day(day, count),
        )
        await_queries(
            monitor.start(
                read_parquet_stream(spark, tmp_path / "landing", "relay_messages"), run
            )
        )
    assert [alert.messages for alert in monitor.alerts().collect()] == [30] * 10


def test_deduplication_has_constant_batch_cost_and_drops_late_duplicates(
    spark, tmp_path, run, monkeypatch
):
    file_counts = []
    row_counts = []
    original_read = PeriodTable.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(PeriodTable, "read", spy_read)
    daily_batches = [
        make_messages_for_day(day, 5) + make_messages_for_day(day + 1, 5)
        for day in range(8)
    ]
    late_batch_with_duplicates = make_messages_for_day(
        0, 1
    ) * 5_000 + make_messages_for_day(0, 6)
    for file_id, rows in enumerate([*daily_batches, late_batch_with_duplicates]):
        write_rows(tmp_path / f"landing/{file_id}.parquet", "relay_messages", rows)
        stream = read_parquet_stream(spark, tmp_path / "landing", "relay_messages")
        query = run.for_first_deliveries(
            stream,
            ["message_id"],
            "queued_at",
            lambda df, _: row_counts.append(df.count()),
        )
        await_queries(query)
        assert not query.lastProgress.stateOperators
    assert row_counts == [10, *[5] * 7, 1] and file_counts == [0, *[1] * 8]
    assert [
        batch.rows for batch in run.batch_figures(spark).orderBy("batch").collect()
    ] == [*[10] * 8, 5_006]


def test_backfill_ingests_new_source_rows(spark, tmp_path):
    for count in (6, 12):
        input_dir = write_tables(
            tmp_path / f"{count} messages",
            relay_messages=make_messages_for_day(0, count),
        )
        assert set(
            collect_by_key(
                streams.stream_screen_messages(spark, input_dir, tmp_path), "message_id"
            )
        ) == set(range(count))


def test_backfill_is_idempotent(spark, small_dir, tmp_path):
    first_run_rows = collect_rows(streams.stream_dashboard(spark, small_dir, tmp_path))
    assert document(tmp_path, "late_rows")["late_rows"] > 0
    assert_same_rows(
        collect_rows(streams.stream_dashboard(spark, small_dir, tmp_path)),
        first_run_rows,
    )
