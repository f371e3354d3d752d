"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A line's label depends on its own features and on the features and labels of its neighbours. A document's score is
the length-weighted mean of its lines' marginal probabilities of being good, computed with forward-backward.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size, xxhash64

from msgscan.llm import batches, line_features
from msgscan.llm.crf import ChainCrf
from msgscan.sources import filesystem

# Labels are per document, so each training chain concatenates two documents to expose the model to label transitions.
DOCUMENTS_PER_CHAIN = 2
_LINES_PER_BATCH = 100_000


@dataclass(frozen=True)
class QualityModel:
    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_documents: int = 5_000,
        max_lines: int = 200_000,
    ) -> "QualityModel":
        """Train on a bounded sample of the labelled documents. Each line inherits its document's label.

        The sample is the `max_documents` ids with the lowest hashes. If it exceeds `max_lines` lines in total, the
        documents with the most lines are dropped. Labels other than 0 and 1, ids with conflicting labels and null ids
        are ignored, and duplicate rows count once. With no training examples, the model scores every text 0.5.
        """
        texts = documents.select(
            col(id_column).alias("doc_id"), col(text_column).alias("text")
        )
        raw_labels = labels.select(
            col(id_column).alias("doc_id"), col(label_column).alias("label")
        )
        mean_labels = (
            raw_labels.filter(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
            texts.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_documents)

        sample = texts.join(broadcast(sampled_labels), "doc_id").distinct()
        features_udf = batches.make_text_udf(_flat_features, "array<double>")
        examples = sample.select(
            xxhash64("doc_id", "text").alias("draw"),
            "label",
            features_udf("text").alias("values"),
        )
        line_count = size("values") / len(line_features.FEATURE_NAMES)
        with_running_total = examples.withColumn(
            "lines", F.sum(line_count).over(Window.orderBy(line_count, "draw"))
        )
        return cls._fit_examples(
            with_running_total.filter(col("lines") <= max_lines)
            .toArrow()
            .sort_by("draw")
        )

    @classmethod
    def _fit_examples(cls, examples: pa.Table) -> "QualityModel":
        values = examples["values"].combine_chunks()
        num_features = len(line_features.FEATURE_NAMES)
        line_counts = values.value_lengths().to_numpy() // num_features
        is_start = _start_mask(
            batches.sizes_to_offsets(line_counts)[:-1:DOCUMENTS_PER_CHAIN],
            line_counts.sum(),
        )
        features = line_features.add_neighbour_features(
            values.flatten().to_numpy().reshape(-1, num_features), is_start
        )
        return cls(
            ChainCrf.fit(
                features, np.repeat(examples["label"].to_numpy(), line_counts), is_start
            )
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct column with the text's `score` and `line_scores`, ranging from 0 (bad) to 1 (good)."""

        def score_batch(texts: pa.Array) -> pa.Array:
            chunks = batches.split_by_size(
                pc.count_substring(texts, b"\n").to_numpy() + 1, _LINES_PER_BATCH
            )
            return pa.concat_arrays([self._assess(texts[chunk]) for chunk in chunks])

        return batches.make_text_udf(
            score_batch, "struct<score: double, line_scores: array<double>>"
        )(text)

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        features, weights, offsets = line_features.extract_line_features(texts)
        is_start = _start_mask(offsets[:-1], len(features))
        line_scores = self.crf.marginals(
            line_features.add_neighbour_features(features, is_start), is_start
        )
        scores = np.add.reduceat(line_scores * weights, offsets[:-1]) / np.add.reduceat(
            weights, offsets[:-1]
        )
        columns = [
            pa.array(scores.round(12)),
            batches.to_list_array(offsets, line_scores),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "line_scores"])

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `score` and `line_scores` for each row. Scores depend only on the text.

        Null or empty text is treated as one empty line, and long texts are never truncated. Ids may be null or
        duplicated, and empty input produces an empty result.
        """
        scored = documents.select(
            col(id_column).alias("doc_id"), self.assess(text_column).alias("quality")
        )
        return scored.select("doc_id", "quality.*")

    def keep_good(
        self, documents: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return documents.filter(self.assess(text_column)["score"] >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "features": line_features.FEATURE_NAMES,
            "weights": self.crf.weights.tolist(),
            "coupling": self.crf.coupling,
        }
        filesystem.write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        payload = json.loads(filesystem.read_text(spark, path))
        if tuple(payload["features"]) != line_features.FEATURE_NAMES:
            raise ValueError(f"{path} was trained on other line features")
        return cls(ChainCrf(np.array(payload["weights"]), payload["coupling"]))


def _flat_features(texts: pa.Array) -> pa.Array:
    features, _, offsets = line_features.extract_line_features(texts)
    return batches.to_list_array(offsets * features.shape[1], features.ravel())


def _start_mask(start_indices: np.ndarray, num_lines: int) -> np.ndarray:
    is_start = np.zeros(num_lines, bool)
    is_start[start_indices] = True
    return is_start
