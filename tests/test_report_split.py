"""Tests for the report classifier's train/test split, using synthetic reports."""

import pytest

from msgscan.operators import sampling
from msgscan.plans.reported import report_classifier
from tests.support import write_tables


def test_split_input_is_read_without_shuffle(spark, tmp_path, monkeypatch, capsys):
    def explain_and_stop(df, *_, **__):
        df.explain()
        raise InterruptedError

    monkeypatch.setattr(sampling, "split", explain_and_stop)
    with pytest.raises(InterruptedError):
        report_classifier(
            spark,
            write_tables(tmp_path, spam_reports=[{"seq_no": 1, "content": "hello"}]),
        )
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
