import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, nullif

from msgscan.operators import sampling
from msgscan.plans import sampling as jobs
from tests.support import collect_by_key, read_table_rows


def labelled(spark, spam_count: int, ham_count: int):
    return spark.range(spam_count + ham_count).select(
        col("id").alias("row_id"), (col("id") < spam_count).cast("int").alias("is_spam")
    )


def cells(df, group_col: str) -> Counter:
    return Counter(
        (row[group_col], row["is_spam"])
        for row in collect_by_key(df, "row_id").values()
    )


@pytest.mark.parametrize(
    ("spam", "ham"),
    [(30, 70), (11, 76), (1, 0), (1, 2), (0, 9), (0, 0), (70_001, 150_000)],
)
def test_split_has_exact_sizes_and_preserves_class_proportions(spark, spam, ham):
    counts = cells(
        sampling.split(labelled(spark, spam, ham), "row_id", "is_spam"), "split"
    )
    remaining = {1: spam, 0: ham}
    for name, denominator in (("test", 5), ("validation", 8), ("train", 1)):
        row_count = sum(remaining.values())
        size = math.ceil(row_count / denominator)
        assert counts[name, 0] + counts[name, 1] == size
        assert all(
            abs(counts[name, label] - size * remaining[label] / max(row_count, 1)) < 1
            for label in remaining
        )
        remaining = {
            label: remaining[label] - counts[name, label] for label in remaining
        }


def test_split_depends_on_seed_but_not_on_row_or_id_order(spark):
    df = labelled(spark, 300, 700)
    baseline = collect_by_key(sampling.split(df, "row_id", "is_spam"), "row_id")
    assert baseline == collect_by_key(
        sampling.split(df.orderBy(desc("row_id")).repartition(3), "row_id", "is_spam"),
        "row_id",
    )
    assert baseline != collect_by_key(
        sampling.split(df, "row_id", "is_spam", seed=1), "row_id"
    )
    test_rows_per_bucket = Counter(
        row_id // 100 for row_id, row in baseline.items() if row["split"] == "test"
    )
    assert len(test_rows_per_bucket) == 10 and max(test_rows_per_bucket.values()) < 35


def test_two_way_split_without_stratification(spark):
    split_df = sampling.split(
        labelled(spark, 906, 704), "row_id", test_size=0.3, validation_size=0
    )
    assert dict(split_df.groupBy("split").count().collect()) == {
        "train": 1_127,
        "test": 483,
    }


def test_split_treats_null_as_separate_stratum(spark):
    df = labelled(spark, 50, 50).withColumn("is_spam", nullif("is_spam", lit(0)))
    assert cells(sampling.split(df, "row_id", "is_spam"), "split")["test", None] == 10


def test_split_rejects_invalid_input(spark):
    df = labelled(spark, 1_000, 1_000)
    with pytest.raises(ValueError, match="Missing columns: absent"):
        sampling.split(df, "row_id", "absent")
    with pytest.raises(ValueError, match="leave rows to train on"):
        sampling.split(df, "row_id", test_size=0.9)
    with pytest.raises(ValueError, match="must hold classes"):
        sampling.split(df, "row_id", "row_id")
    with pytest.raises(ValueError, match="must be unique"):
        sampling.split(df, "is_spam")


@pytest.mark.parametrize(("spam", "ham"), [(33, 64), (4, 4), (1, 0)])
def test_folds_are_balanced_per_label_and_overall(spark, spam, ham):
    counts = cells(
        sampling.assign_folds(labelled(spark, spam, ham), "row_id", "is_spam"), "fold"
    )
    assert (
        sum(counts[fold, label] for fold in range(5) for label in (0, 1)) == spam + ham
    )
    for labels in ((0,), (1,), (0, 1)):
        sizes = [sum(counts[fold, label] for label in labels) for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    ("spam", "ham", "scale"),
    [(100, 1_000, 4), (1_000, 100, 2), (20, 500, 0), (50_000, 99_000, 2_000)],
)
def test_resampling_produces_exact_class_ratio(spark, spam, ham, scale):
    base_counts = {
        ("train", 1): 15,
        ("train", 0): 35,
        ("validation", 1): 3,
        ("validation", 0): 7,
        ("test", 1): 3,
        ("test", 0): 7,
    }
    counts = cells(
        sampling.resample_to_ratio(labelled(spark, spam, ham), "row_id", "is_spam"),
        "split",
    )
    assert counts == Counter({key: count * scale for key, count in base_counts.items()})


def test_jobs_use_only_rows_labelled_0_or_1(spark, awkward_dir):
    valid_ids = {
        row["row_id"]
        for row in read_table_rows(awkward_dir, "labelled_messages")
        if row["is_spam"] in (0, 1)
    }
    assert (
        set(collect_by_key(jobs.stratified_split(spark, awkward_dir), "row_id"))
        == valid_ids
    )
    assert (
        set(collect_by_key(jobs.stratified_folds(spark, awkward_dir), "row_id"))
        == valid_ids
    )
    assert (
        set()
        < set(collect_by_key(jobs.class_ratio_resample(spark, awkward_dir), "row_id"))
        <= valid_ids
    )
