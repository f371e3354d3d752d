"""Keyword and pattern rules: validation, administrator edits and version history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, lit, try_reflect, when

from msgscan.functions import stats, text
from msgscan.operators.grouping import latest_per_key
from msgscan.sources.stored import StoredTable

KEYWORD = "keyword"
PATTERN = "pattern"
EDIT_TYPES = ("add", "update", "delete")
RULE_COLUMNS = ("rule_id", "kind", "rule_text", "weight", "description")
_EDIT_ORDER = ("edited_at", "edit_id")


def problem() -> Column:
    """Return a rule's validation error, or null if valid. Patterns are compiled by the regex engine that runs them."""
    compiled = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), col("rule_text")
    )
    weight = col("weight")
    return (
        when(~stats.is_true(col("kind").isin(KEYWORD, PATTERN)), "unknown_kind")
        .when(text.or_empty("rule_text") == "", "no_text")
        .when(~stats.is_true((weight > 0) & (weight <= 1)), "bad_weight")
        .when((col("kind") == PATTERN) & compiled.isNull(), "broken_pattern")
    )


def usable(rules: DataFrame) -> DataFrame:
    """Return the rules that pass validation, without their descriptions."""
    return rules.filter(problem().isNull()).drop("description")


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    return rules.select(*RULE_COLUMNS, problem().alias("problem")).filter(
        col("problem").isNotNull()
    )


def _as_baseline_edits(rules: DataFrame) -> DataFrame:
    """Convert rules to the edit schema, with a null timestamp that sorts before every real edit."""
    return rules.select(
        *RULE_COLUMNS,
        lit(None).cast("timestamp").alias("edited_at"),
        lit(None).cast("long").alias("edit_id"),
        lit(False).alias("deleted"),
    )


def _changes(edits: DataFrame) -> DataFrame:
    supported_edits = edits.filter(col("edit_type").isin(*EDIT_TYPES))
    return supported_edits.select(
        *RULE_COLUMNS, *_EDIT_ORDER, (col("edit_type") == "delete").alias("deleted")
    )


def _merge(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    return latest_per_key(
        snapshot.unionByName(_changes(edits)), ["rule_id"], _EDIT_ORDER
    )


def apply_edits(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all edits and return the latest version of each non-deleted rule."""
    return (
        _merge(_as_baseline_edits(rules), edits)
        .filter(~col("deleted"))
        .select(*RULE_COLUMNS)
    )


def versions(
    rules: DataFrame, edits: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    """Build the SCD Type 2 rule history between two timestamps, with validity intervals [`valid_from`, `valid_to`).

    A null bound is open-ended. Each rule's history up to `start_time` is collapsed into one row before sorting.
    """
    initial_snapshot = _merge(
        _as_baseline_edits(rules), edits.filter(col("edited_at") <= start_time)
    )
    changes_in_range = _changes(
        edits.filter((col("edited_at") > start_time) & (col("edited_at") <= end_time))
    )
    next_edited_at = lead("edited_at").over(
        Window.partitionBy("rule_id").orderBy(*_EDIT_ORDER)
    )
    return (
        initial_snapshot.unionByName(changes_in_range)
        .withColumns({"valid_from": col("edited_at"), "valid_to": next_edited_at})
        .filter(~col("deleted"))
        .select(*RULE_COLUMNS, "valid_from", "valid_to")
    )


def is_effective_at(version: Column, instant: Column) -> Column:
    """Check whether a `versions` row, passed as a struct, is effective at `instant`."""
    return ~stats.is_true(version["valid_from"] > instant) & ~stats.is_true(
        version["valid_to"] <= instant
    )


class RuleStore:
    """The persisted rule table.

    Stores each rule's latest edit, including tombstones for deletions, so the result is the same whether edits
    arrive late, are duplicated or are split across any number of batches.
    """

    SCHEMA = """
        rule_id bigint, kind string, rule_text string, weight double, description string, edited_at timestamp,
        edit_id bigint, deleted boolean"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, self.SCHEMA)

    def start_with(self, rules: DataFrame) -> None:
        """Initialise the store with `rules`. Does nothing if the store already exists."""
        if not self._table.exists():
            self._table.replace(_as_baseline_edits(rules))

    def merge(self, edits: DataFrame) -> None:
        self._table.replace(_merge(self._table.read(), edits))

    def read(self) -> DataFrame:
        current_rules = self._table.read().filter(~col("deleted"))
        return current_rules.select(
            *RULE_COLUMNS, "edited_at", problem().isNull().alias("usable")
        )
