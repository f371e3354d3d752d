"""Analysis of recipient-reported messages, each classified by both a model and a human reviewer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
)

from msgscan.functions import stats, text
from msgscan.functions.judge import is_spam_class
from msgscan.operators.profile import aggregate_with_overall
from msgscan.session import materialize

CONTACT_PATTERNS = {"url": text.URL_HINT, "phone": text.PHONE}


def with_features(reports: DataFrame) -> DataFrame:
    """Add length, word count, URL and phone flags, and the binary label. Null content counts as one word."""
    return reports.withColumns(
        {
            "msg_len": length("content"),
            "word_count": coalesce(text.word_count("content"), lit(1)),
            **{
                f"has_{name}": col("content").rlike(pattern)
                for name, pattern in CONTACT_PATTERNS.items()
            },
            "is_spam": is_spam_class("human_class").cast("int"),
        }
    )


def class_analysis(reports: DataFrame) -> DataFrame:
    """Compute length statistics, URL and phone ratios, and model agreement per human class and overall."""
    frequencies = (
        with_features(reports)
        .groupBy("human_class", "msg_len")
        .agg(
            count("*").alias("n"),
            count_if(col("ai_class") == col("human_class")).alias("agreed"),
            *(count_if(f"has_{name}").alias(name) for name in CONTACT_PATTERNS),
        )
    )
    non_null_count = stats.total("n", col("msg_len").isNotNull())
    len_mean, len_std, len_min, len_max = stats.frequency_summary("msg_len", "len")
    agg_exprs = [
        stats.total("n").alias("n"),
        non_null_count.alias("len_count"),
        len_mean,
        len_std,
        len_min,
        stats.frequency_quantile("msg_len", 0.25).alias("len_q25"),
        stats.frequency_quantile("msg_len", 0.5).alias("len_median"),
        stats.frequency_quantile("msg_len", 0.75).alias("len_q75"),
        len_max,
        *(
            stats.ratio(F.sum(name), non_null_count).alias(f"{name}_ratio")
            for name in CONTACT_PATTERNS
        ),
        stats.ratio(F.sum("agreed"), F.sum("n")).alias("ai_agreement"),
    ]
    return aggregate_with_overall(materialize(frequencies), "human_class", agg_exprs)


def contact_ratios(reports: DataFrame) -> DataFrame:
    """Return the fraction of non-null messages with a URL or phone number, one row per human class and feature."""
    return (
        with_features(reports.filter(col("human_class").isNotNull()))
        .groupBy("human_class")
        .agg(
            count("content").alias("contents"),
            *(count_if(f"has_{name}").alias(name) for name in CONTACT_PATTERNS),
        )
        .unpivot(["human_class", "contents"], list(CONTACT_PATTERNS), "feature", "hits")
        .select(
            "human_class",
            "feature",
            "hits",
            stats.ratio("hits", "contents").alias("ratio"),
        )
    )


def class_weights(df: DataFrame, class_column: str) -> DataFrame:
    """Compute each class's share of all rows and its balanced class weight for training."""
    counts = materialize(df.groupBy(class_column).agg(count("*").alias("n")))
    classes = counts.filter(col(class_column).isNotNull())
    share = col("n") / counts.agg(F.sum("n")).scalar()
    weight = classes.agg(avg("n")).scalar() / col("n")
    return classes.withColumns(
        {"share": share, "percent": 100 * share, "weight": weight}
    )


def model_confusion_matrices(reports: DataFrame) -> DataFrame:
    """Build each model's square confusion matrix against the human classes, in long format."""
    cell_keys = ["ai_model", "human_class", "ai_class"]
    counts = materialize(
        reports.dropna(subset=["human_class", "ai_class"])
        .withColumn("ai_model", stats.or_unknown("ai_model"))
        .groupBy(*cell_keys)
        .agg(count("*").alias("n"))
    )
    classes = counts.select(
        "ai_model", explode(array("human_class", "ai_class"))
    ).distinct()
    cells = classes.toDF("ai_model", "human_class").join(
        classes.toDF("ai_model", "ai_class"), "ai_model"
    )
    matrix = cells.join(counts, cell_keys, "left").withColumn("n", stats.or_zero("n"))
    return matrix.withColumn(
        "row_share",
        stats.ratio(
            "n", F.sum("n").over(Window.partitionBy("ai_model", "human_class"))
        ),
    )
