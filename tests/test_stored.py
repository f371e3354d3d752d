"""Tests for stored tables and the jobs that maintain them: reruns, late-arriving data and failed writes."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from msgscan.operators import log_stats, rules
from msgscan.operators.log_upkeep import DailyStats, LogArchive
from msgscan.plans import log_reports, log_reports_sql, rule_admin, rule_admin_sql
from msgscan.session import materialize, get_checkpoint_dir
from msgscan.sources.stored import KeyedTable, StoredTable
from msgscan.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    document,
    only,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_repeated_loads_are_skipped_across_append_and_replace(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "a table", "id bigint")
    assert ids(table) == [] and not table.exists()
    for _ in range(2):
        table.append(spark.range(2), load="2025-01-01 05:00/a")
    table.append(spark.range(1))
    assert ids(table) == [0, 0, 1]
    table.replace(table.read().filter("id = 1"))
    table.append(spark.range(2), load="2025-01-01 05:00/a")
    assert ids(table) == [1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id bigint")
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), load="next"
        )
    assert ids(table) == [0, 1]
    table.replace(spark.range(1), load="next")
    assert ids(table) == [0]


def test_compaction_merges_small_appends_and_preserves_load_ids(spark, tmp_path):
    for i in (0, 1, 2, 3, 1):
        StoredTable(spark, tmp_path, "id bigint", compact_every=3).append(
            spark.range(i, i + 1), str(i)
        )
    table = StoredTable(spark, tmp_path, "id bigint")
    assert ids(table) == [0, 1, 2, 3]
    assert {int(file.split("/")[-3]) for file in table.read().inputFiles()} == {3, 4}


def test_upserts_survive_compaction(spark, tmp_path):
    table = KeyedTable.of_sums(
        spark, tmp_path, "id bigint, n bigint", ["id"], compact_every=3
    )
    for start in range(13):
        table.upsert(spark.range(start, start + 2).withColumn("n", lit(1)))
    reloaded_df = KeyedTable.of_sums(
        spark, tmp_path, "id bigint, n bigint", ["id"]
    ).read()
    assert dict(reloaded_df.collect()) == {
        0: 1,
        **dict.fromkeys(range(1, 13), 2),
        13: 1,
    }
    assert sorted({int(file.split("/")[-3]) for file in reloaded_df.inputFiles()}) == [
        9,
        12,
        13,
    ]


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(sparkContext=sc, conf={"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )


def test_materialize_reads_from_checkpoint_without_recomputing(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        yield from batches

    df = materialize(
        spark.range(10, numPartitions=2).mapInArrow(count_calls, "id bigint")
    )
    assert (df.count(), df.count(), call_count.value) == (10, 10, 2)
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_rule_merge_handles_late_duplicate_and_partial_batches(
    spark, awkward_dir, tmp_path
):
    store = rules.RuleStore(spark, tmp_path)
    edits = read_table(spark, awkward_dir, "rule_edits")
    store.start_with(read_table(spark, awkward_dir, "filter_rules"))
    is_early = col("edited_at") < at("2025-02-01")
    for batch_filter in (~is_early, is_early, is_early):
        store.merge(edits.filter(batch_filter))
    assert_same_rows(
        collect_rows(store.read()), run_sql(awkward_dir, rule_admin_sql.RULE_UPSERT_SQL)
    )


def test_invalid_rules_are_reported_with_reason(spark, awkward_dir, tmp_path):
    merged = collect_rows(rule_admin.rule_upsert(spark, awkward_dir, tmp_path))
    reported = document(tmp_path, "unusable_rules")["rules"]
    assert {rule["rule_id"] for rule in reported} == {
        rule["rule_id"] for rule in merged if not rule["usable"]
    }
    assert {rule["problem"] for rule in reported} == {
        "unknown_kind",
        "no_text",
        "bad_weight",
        "broken_pattern",
    }


def test_daily_stats_resume_without_double_counting(spark, awkward_dir, tmp_path):
    log_df = read_table(spark, awkward_dir, "detection_log")
    DailyStats(spark, tmp_path / "daily_stats").merge_until(
        log_df, log_reports.LOAD_CUTOFFS[0]
    )
    expected = run_sql(awkward_dir, log_reports_sql.DAILY_STATS_SQL)
    for _ in range(2):
        assert_same_rows(
            collect_rows(log_reports.daily_stats_upsert(spark, awkward_dir, tmp_path)),
            expected,
        )


def test_daily_stats_merge_new_rows_incrementally(spark, awkward_dir, tmp_path):
    log_df = read_table(spark, awkward_dir, "detection_log")
    daily_stats = DailyStats(spark, tmp_path)
    daily_stats.merge_until(
        log_df.filter(col("stored_at") < at("2025-03-01")), end=at("2030-01-01")
    )
    daily_stats.merge_until(log_df)
    assert_same_rows(
        collect_rows(daily_stats.read()),
        run_sql(awkward_dir, log_reports_sql.DAILY_STATS_SQL),
    )
    rewritten_df = spark.read.parquet(str(only(tmp_path, "00000002/*")))
    assert rewritten_df.agg(F.min("log_date")).first()[0] == date(2025, 2, 28)


def logged(*days: str) -> list[dict]:
    """Build one log row per given date, all with the same stored_at timestamp."""
    return [
        {"log_id": i, "detected_at": at(day), "stored_at": at("2025-04-01")}
        for i, day in enumerate(days)
    ]


def test_daily_stats_count_new_row_with_same_timestamp_as_last_load(spark, tmp_path):
    for count in (1, 2, 2):
        input_dir = write_tables(
            tmp_path / f"{count} rows", detection_log=logged(*["2025-03-31"] * count)
        )
        assert [
            row.checked
            for row in log_reports.daily_stats_upsert(
                spark, input_dir, tmp_path
            ).collect()
        ] == [count]


def test_retention_keeps_one_copy_and_purges_each_row_once(spark, tmp_path):
    def run_retention(*days: str) -> list[tuple]:
        input_dir = write_tables(
            tmp_path / f"{len(days)} rows", detection_log=logged(*days)
        )
        summary_df = log_reports.log_retention(
            spark, input_dir, tmp_path / "out", retention_days=2
        )
        return sorted(
            (log_date.day, *counts) for log_date, *counts in summary_df.collect()
        )

    days = ("2025-03-01", "2025-03-02", "2025-03-03")
    assert run_retention(*days) == [(1, 1, 0, 1), (2, 1, 1, 0), (3, 1, 1, 0)]
    files = set((tmp_path / "out").rglob("*.parquet"))
    assert run_retention(*days) == [(2, 1, 1, 0), (3, 1, 1, 0)]
    assert set((tmp_path / "out").rglob("*.parquet")) == files and len(files) == 2
    assert run_retention(*days, "2025-03-03", "2025-03-04") == [
        (2, 1, 0, 1),
        (3, 2, 2, 0),
        (4, 1, 1, 0),
    ]


def test_purge_preserves_retained_partitions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "log_date=2020-01-01").mkdir()
    archive = LogArchive(spark, tmp_path)
    archive.add_new(read_table(spark, awkward_dir, "detection_log"))
    assert archive.purge(90) == [date(2024, 12, 29)]
    assert archive.purge(90) == []
    expected = [
        row
        for row in read_table_rows(awkward_dir, "detection_log")
        if row["detected_at"] >= at("2024-12-30")
    ]
    retained_df = archive.read()
    assert (
        retained_df.count() == len(expected)
        and retained_df.exceptAll(
            read_table(spark, awkward_dir, "detection_log")
        ).isEmpty()
    )
    assert (tmp_path / "log_date=2020-01-01").exists()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_shallow_and_deep_pagination_has_no_overlaps_or_gaps(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(log_stats, "_SHALLOW_PAGE_ROWS", 150)
    pages = [
        log_reports.log_page(spark, awkward_dir, None, None, None, page, 130).orderBy(
            "row_no"
        )
        for page in (1, 2, 3, 4)
    ]
    expected = sorted(
        read_table_rows(awkward_dir, "detection_log"),
        key=lambda row: (row["detected_at"], row["log_id"]),
    )
    assert [(row.log_id, row.total) for page in pages for row in page.collect()] == [
        (row["log_id"], 300) for row in expected
    ]
