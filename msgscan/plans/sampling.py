"""Jobs that split labelled messages for training. Splits are deterministic for a seed, regardless of row order."""

from pyspark.sql import DataFrame, SparkSession

from msgscan.operators import sampling
from msgscan.sources.tables import read_examples


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = 0.2,
    validation_size: float = 0.1,
    stratify_by: str | None = "is_spam",
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split the examples into stratified train, validation and test sets of exact sizes.

    Set `validation_size=0` to omit the validation set, or `stratify_by=None` to disable stratification.
    """
    examples_df = read_examples(spark, data_dir)
    return sampling.split(
        examples_df, "row_id", stratify_by, test_size, validation_size, seed
    ).drop("message")


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = sampling.SEED
) -> DataFrame:
    """Randomly assign the examples to equal-sized cross-validation folds, stratified by label."""
    return sampling.assign_folds(
        read_examples(spark, data_dir), "row_id", "is_spam", folds, seed
    ).drop("message")


def class_ratio_resample(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Resample to a 3:7 spam-to-ham ratio, with up to 100,000 train, 20,000 validation and 20,000 test rows."""
    return sampling.resample_to_ratio(
        read_examples(spark, data_dir), "row_id", "is_spam", seed=seed
    ).drop("message")
