"""Jobs that run the corpus operators with production settings on the full tables in a data directory.

Each job returns one row per input row, with digests in place of long texts, so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, format_string, sha2, size

from msgscan.llm import warc
from msgscan.llm.decontamination import find_contamination
from msgscan.llm.exact_dedup import find_exact_duplicates
from msgscan.llm.mixing import SourceMixer, assign_cyclic_weights
from msgscan.llm.pretokens import resolve_tokenizer_path
from msgscan.llm.quality import QualityModel
from msgscan.llm.simhash import find_near_duplicates
from msgscan.llm.substring_dedup import remove_duplicate_substrings
from msgscan.llm.tables import read_table
from msgscan.llm.token_counts import count_tokens
from msgscan.llm.token_shards import read_token_shards, write_token_shards
from msgscan.session import repartition_small_scan
from msgscan.sources.outputs import OutputFolder, make_timestamp

TRAINING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_REVISIT_BYTES = 1000
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
BENCHMARK_WINDOW = 10
REPEAT_WINDOW = 20
QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
MIXER = SourceMixer(budget_share=1.5, max_epochs=2)


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as shards of grammar-compressed token ids and return a listing of their contents."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    spark = documents.sparkSession
    shard_dir = OutputFolder(spark, "token_shards", output_dir).path(
        f"tokens_{make_timestamp()}"
    )
    write_token_shards(
        documents,
        shard_dir,
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_token_shards(spark, shard_dir, with_ids=False)


def web_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return metadata for the verified records."""
    archive_dir = OutputFolder(spark, "web_archives", output_dir).path(
        f"archives_{make_timestamp()}"
    )
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, MIN_REVISIT_BYTES
    )
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near duplicates."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return components.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matched items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        BENCHMARK_WINDOW,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out a third of the labels from training."""
    return (
        fit_quality_model(read_table(spark, data_dir, "documents"), data_dir)
        .score(_read_documents(spark, data_dir))
        .select("doc_id", _is_held_out().alias("held_out"), "score")
        .withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    return QualityModel.fit(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that substring deduplication removes per document, and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir), REPEAT_WINDOW
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    documents = read_table(spark, data_dir, "documents")
    return MIXER.allocate(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
