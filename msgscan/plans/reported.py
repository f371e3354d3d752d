"""Analysis jobs for messages reported by recipients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, length, lit

from msgscan.models.forest import ForestModel, ForestSettings
from msgscan.models.learning import part
from msgscan.operators import metrics, profile, reported, sampling
from msgscan.session import materialize, repartition_small_scan
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.tables import REQUIRED_REPORT_COLUMNS, read_table


def report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's length, word count, URL and phone flags, and a spam label derived from its human class."""
    features_df = reported.with_features(read_table(spark, data_dir, "spam_reports"))
    return features_df.select(
        "seq_no", "msg_len", "word_count", "has_url", "has_phone", "is_spam"
    )


def report_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise counts, lengths, URL and phone ratios and AI agreement per human class, and write a text report."""
    output = OutputFolder(spark, "report_analysis", output_dir)
    reports_df = read_table(spark, data_dir, "spam_reports", REQUIRED_REPORT_COLUMNS)
    analysis_df = materialize(reported.class_analysis(reports_df))
    shape = {
        "rows": analysis_df.agg(F.max("n")).first()[0],
        "columns": len(reports_df.columns),
    }
    stats = output.embed("class_figures", analysis_df.orderBy(desc("n"), "human_class"))
    output.text_report(
        "report_analysis",
        {"Shape": shape, "Columns": reports_df.columns, "Per human class": stats},
    )
    return analysis_df


def length_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of reported message lengths per human class."""
    reports_df = read_table(spark, data_dir, "spam_reports")
    lengths_df = reports_df.select(
        col("human_class").alias("label"),
        length("content").alias("length"),
        lit(1).alias("n"),
    )
    return profile.length_boxplots(lengths_df).withColumnRenamed("label", "human_class")


def pattern_ratio_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fractions of reports with URLs and with phone numbers per human class, in long format for charts."""
    return reported.contact_ratios(read_table(spark, data_dir, "spam_reports"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, proportion and balanced training weight of each human class."""
    return reported.class_weights(
        read_table(spark, data_dir, "spam_reports"), "human_class"
    )


def ai_human_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix for each AI model, using the human class as ground truth."""
    return reported.model_confusion_matrices(
        read_table(spark, data_dir, "spam_reports")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support of AI predictions against human labels, per class and overall."""
    return metrics.per_class_report(
        read_table(spark, data_dir, "spam_reports"), "human_class", "ai_class"
    )


def report_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = 0.3,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Train a binary spam classifier on human-labelled reports, and report its test metrics and top terms."""
    output = OutputFolder(spark, "report_classifier", output_dir)
    reports_df = reported.with_features(
        read_table(spark, data_dir, "spam_reports", REQUIRED_REPORT_COLUMNS)
    )
    examples_df = reports_df.select(
        col("seq_no").alias("row_id"), "is_spam", col("content").alias("message")
    )
    examples_df = repartition_small_scan(
        sampling.split(
            examples_df, "row_id", test_size=test_size, validation_size=0, seed=seed
        )
    )
    settings = ForestSettings(min_split=2, balanced=False, plain_words=True, seed=seed)
    model = ForestModel.fit(part(examples_df, "train"), settings)
    scored_df = model.score(examples_df).select(
        col("row_id").alias("seq_no"), "is_spam", "split", "prediction"
    )
    scored_df = output.table("predictions", scored_df)

    test_df = part(scored_df, "test")
    top_terms_df = (
        model.term_importances(spark)
        .filter(col("term_rank") <= 10)
        .orderBy(desc("term_rank"))
    )
    sections = {
        "Split sizes": dict(scored_df.groupBy("split").count().collect()),
        "Test accuracy": test_df.agg(
            avg((col("prediction") == col("is_spam")).cast("int"))
        ).first()[0],
        "Per class": output.embed(
            "per_class", metrics.per_class_report(test_df, "is_spam", "prediction")
        ),
        "Most important words, ascending": output.embed(
            "top_words", top_terms_df.select("term", "importance")
        ),
    }
    output.text_report("report_classifier", sections)
    return scored_df
