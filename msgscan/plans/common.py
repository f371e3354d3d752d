"""Helpers shared by multiple jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from msgscan.models.forest import ForestModel
from msgscan.models.learning import part
from msgscan.models.registry import ModelRegistry
from msgscan.operators import rules, sampling
from msgscan.session import repartition_small_scan
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.tables import read_examples

logger = logging.getLogger(__name__)


def validate_rules(all_rules: DataFrame, output: OutputFolder) -> DataFrame:
    """Return the valid rules and report each invalid rule with its rejection reason."""
    invalid_rules = output.embed(
        "unusable_rules", rules.find_invalid_rules(all_rules).orderBy("rule_id")
    )
    if invalid_rules:
        path = output.document("unusable_rules", {"rules": invalid_rules})
        logger.warning("Some rules can't be used; see %s", path)
    return rules.usable(all_rules)


def report_unchecked(pairs: DataFrame, output: OutputFolder) -> None:
    """Report the (message ID, `rule_id`) pairs for which regex matching caused a stack overflow."""
    unchecked_pairs = output.embed("unchecked_patterns", pairs)
    if unchecked_pairs:
        path = output.document("unchecked_patterns", {"pairs": unchecked_pairs})
        logger.warning(
            "Some patterns repeat a group too often for some messages, and count as no hit; see %s",
            path,
        )


def reviewed(
    log: DataFrame, output: OutputFolder, row_id: str = "message_id"
) -> DataFrame:
    """Report any unchecked rules in the stored decisions, then drop the `unchecked_rule_ids` column."""
    report_unchecked(
        log.select(row_id, explode("unchecked_rule_ids").alias("rule_id")), output
    )
    return log.drop("unchecked_rule_ids")


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid labelled messages and apply the standard dataset split shared by all model jobs."""
    return repartition_small_scan(
        sampling.split(read_examples(spark, data_dir), "row_id", "is_spam")
    )


def train_default_model(spark: SparkSession, data_dir: str) -> ForestModel:
    """Train the forest model with the same default settings as train mode."""
    return ForestModel.fit(part(split_examples(spark, data_dir), "train"))


def get_or_create_registry(
    output: OutputFolder, data_dir: str, model_path: str | None
) -> ModelRegistry:
    """Return the model registry at `model_path`, defaulting to one in the output directory.

    If `model_path` is not set and the default registry has no active model, train and activate one.
    """
    registry = ModelRegistry(output.spark, model_path or output.path("model"))
    if not model_path and not registry.is_serving():
        registry.activate(
            registry.register(
                train_default_model(output.spark, data_dir), "term-weight forest"
            )
        )
    return registry
