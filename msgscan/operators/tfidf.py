"""TF-IDF weighting: the vocabulary is fitted in a single aggregation and applied per row without a shuffle."""

import math
import unicodedata
from collections.abc import Container, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    col,
    get,
    inline,
    lit,
    log,
    sqrt,
    unwrap_udt,
    zip_with,
)

from msgscan.functions import text
from msgscan.functions.vectors import constant_array
from msgscan.operators.term_index import TermIndex
from msgscan.operators.tokens import top_terms
from msgscan.sources.tables import create_small_df

VOCABULARY_SIZE = 5_000


def with_word_pairs(
    df: DataFrame, text_column: str, normalized: Column | None = None
) -> DataFrame:
    """Add `terms`: the unigrams and bigrams of the normalised text, with accents stripped."""
    normalized = text.normalize(text_column) if normalized is None else normalized
    tokenized_df = df.withColumn("terms", text.folded_words(normalized))
    return tokenized_df.withColumn("terms", text.ngrams("terms", 2))


def with_plain_words(df: DataFrame, text_column: str) -> DataFrame:
    """Add `terms`: the word tokens of the raw text, excluding short ones."""
    return df.withColumn("terms", text.plain_words(text_column))


def with_number_tokens(
    df: DataFrame,
    text_column: str,
    max_ngram_size: int = 1,
    stop_words: Sequence[str] = text.STOP_WORDS,
) -> DataFrame:
    """Add `terms`: n-grams of up to `max_ngram_size` words, with numbers masked and stop words removed."""
    tokenized_df = df.withColumn(
        "terms", text.content_words(text.mask_numbers(text_column), stop_words)
    )
    return tokenized_df.withColumn("terms", text.ngrams("terms", max_ngram_size))


def with_vectors(
    documents: DataFrame, column: str, index: TermIndex, output_column: str = "features"
) -> DataFrame:
    """Replace `column` with the sparse TF-IDF vectors computed by `index`."""
    vectorize_udf = arrow_udf(index.vectors, VectorUDT())
    metadata = {"ml_attr": {"num_attrs": index.width}}
    return (
        documents.withColumn(output_column, vectorize_udf(column))
        .withMetadata(output_column, metadata)
        .drop(column)
    )


class Term(NamedTuple):
    term: str
    term_count: int
    doc_freq: int


@dataclass(frozen=True)
class Vocabulary:
    """The fitted terms in code point order, and the number of documents in the training corpus."""

    terms: tuple[Term, ...]
    documents: int

    @classmethod
    def fit(
        cls, documents: DataFrame, size: int = VOCABULARY_SIZE, min_doc_freq: int = 1
    ) -> "Vocabulary":
        """Fit a vocabulary of the `size` most frequent entries in the `terms` array column."""
        term_rows = (
            top_terms(documents, size, min_doc_freq).select(*Term._fields).collect()
        )
        return cls(tuple(sorted(Term(*row) for row in term_rows)), documents.count())

    @classmethod
    def from_dict(cls, data: dict) -> "Vocabulary":
        return cls(tuple(Term(*term) for term in data["terms"]), data["documents"])

    def most_frequent(self, size: int) -> "Vocabulary":
        """Return a vocabulary of the `size` most frequent terms, equivalent to refitting with that smaller size."""
        ranked = sorted(self.terms, key=lambda term: -term.term_count)
        return Vocabulary(tuple(sorted(ranked[:size])), self.documents)

    def at_places(self, indices: Container[int]) -> "Vocabulary":
        """Return a vocabulary of the terms at the given feature indices."""
        return Vocabulary(
            tuple(term for index, term in enumerate(self.terms) if index in indices),
            self.documents,
        )

    def composed(self) -> "Vocabulary":
        """Return a vocabulary with terms NFC-normalised to match `folded_text`, preserving their indices."""
        terms = (
            term._replace(term=unicodedata.normalize("NFC", term.term))
            for term in self.terms
        )
        return Vocabulary(tuple(terms), self.documents)

    @property
    def width(self) -> int:
        """The feature vector size. MLlib requires at least one dimension, even for an empty vocabulary."""
        return max(len(self.terms), 1)

    def idf(self, term: Term) -> float:
        return math.log((1 + self.documents) / (1 + term.doc_freq)) + 1

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (t.term, index, t.term_count, t.doc_freq, self.idf(t))
            for index, t in enumerate(self.terms)
        )
        return create_small_df(
            spark,
            rows,
            "term string, term_index int, term_count bigint, doc_freq bigint, idf double",
        )

    def index(self, sublinear: bool = False, pairs: bool = False) -> TermIndex:
        return TermIndex(
            [term.term for term in self.terms],
            [self.idf(term) for term in self.terms],
            sublinear,
            pairs,
        )

    def vectorize(
        self,
        documents: DataFrame,
        sublinear: bool = False,
        output_column: str = "features",
    ) -> DataFrame:
        """Replace `terms` with an L2-normalised sparse vector. `sublinear` scales term frequency to 1 + ln(tf)."""
        return with_vectors(documents, "terms", self.index(sublinear), output_column)

    def term_weights(
        self, documents: DataFrame, row_id: str, sublinear: bool = False
    ) -> DataFrame:
        """Return TF-IDF weights and term frequencies in long format: one row per document and in-vocabulary term."""
        terms = constant_array([term.term for term in self.terms], "string")
        idf = constant_array([self.idf(term) for term in self.terms], "double")
        counts = unwrap_udt("_counts")
        raw_weights = zip_with(
            "places",
            "counts",
            lambda idx, tf: (1 + log(tf) if sublinear else tf) * idf[idx],
        )
        norm = sqrt(
            aggregate("raw", lit(0.0), lambda acc, weight: acc + weight * weight)
        )
        return (
            self._count(documents)
            .select(
                row_id,
                counts["indices"].alias("places"),
                counts["values"].alias("counts"),
            )
            .withColumn("raw", raw_weights)
            .withColumn("norm", norm)
            .select(
                row_id,
                "norm",
                inline(arrays_zip("places", "counts", "raw")).alias(
                    "place", "tf", "weight"
                ),
            )
            .withColumn("weight", col("weight") / col("norm"))
            .select(
                row_id,
                get(terms, "place").alias("term"),
                col("tf").cast("int"),
                "weight",
            )
        )

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            [term.term for term in self.terms] or [""], "terms", "_counts"
        )

    def _count(self, documents: DataFrame) -> DataFrame:
        return self._counter.transform(documents).withMetadata("_counts", {})
