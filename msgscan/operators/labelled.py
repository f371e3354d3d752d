"""Prepare labelled messages for training by validating rows and masking PII."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from msgscan.functions import stats, text, times
from msgscan.sources.tables import require_columns

REQUIRED_COLUMNS = ("row_id", "sent_time", "message", "is_spam")
PROBLEMS = ("no_text", "bad_label", "bad_time")


def with_validation_errors(labelled: DataFrame) -> DataFrame:
    """Add the parsed `sent_at`, an array of validation errors as `problems`, and an `is_valid` flag."""
    require_columns(labelled, *REQUIRED_COLUMNS)
    checks = (
        text.is_blank("message"),
        ~stats.is_true(stats.is_label("is_spam")),
        col("sent_at").isNull(),
    )
    errors = array(*(when(failed, name) for name, failed in zip(PROBLEMS, checks)))
    return (
        labelled.withColumn("sent_at", times.parse_instant("sent_time"))
        .withColumn("problems", array_compact(errors))
        .withColumn("is_valid", size("problems") == 0)
    )


def without_personal_data(df: DataFrame, text_column: str) -> DataFrame:
    """Replace the text column with a redacted `masked` column, and count the masked `urls`, `emails` and `phones`."""
    df = df.withColumnRenamed(text_column, "masked")
    for name, pattern in text.MASKS.items():
        num_matches = text.match_count(text.or_empty("masked"), pattern)
        df = df.withColumns(
            {f"{name.lower()}s": num_matches, "masked": text.mask("masked", name)}
        )
    return df
