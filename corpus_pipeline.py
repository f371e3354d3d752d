"""Corpus pipeline from raw documents to training tokens: quality-filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the input table directory. All stages but the last
return rows of `documents` with every column preserved, including extra ones. Null texts are treated as empty, texts
are never truncated, and empty input produces empty output. Handling of null and duplicate ids is documented by the
operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from msgscan.llm import queries
from msgscan.llm.decontamination import drop_contaminated
from msgscan.llm.mixing import assign_cyclic_weights
from msgscan.llm.scratch import ScratchStore
from msgscan.llm.simhash import drop_near_duplicates
from msgscan.llm.tables import read_table
from msgscan.session import repartition_small_scan


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the line classifier accepts, or all documents if there are no training labels."""
    return queries.fit_quality_model(docs, sf_dir).keep_good(
        repartition_small_scan(docs), queries.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero or more times, and copies keep their id."""
    return queries.MIXER.mix(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids to the shared directory and return each row's position, length and checksum in the output."""
    return queries.export_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet for the next stage."""
    scratch = ScratchStore(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
