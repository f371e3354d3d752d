"""The main spam model: a random forest on TF-IDF weights."""

import json
import math
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    lit,
    split,
    when,
)

from msgscan.functions import text
from msgscan.models.forest_votes import ForestVotes
from msgscan.models.learning import (
    BINS_PER_TERM,
    prepare_training_data,
    with_prediction,
)
from msgscan.models.sparse_forest import SparseForestClassifier
from msgscan.operators import tfidf
from msgscan.operators.sampling import SEED
from msgscan.operators.term_index import TermIndex
from msgscan.operators.tfidf import Vocabulary
from msgscan.session import cached
from msgscan.sources import filesystem
from msgscan.sources.tables import create_small_df

MAX_TREE_DEPTH = 30
_WEIGHT_STEP = 2**-16


@dataclass(frozen=True)
class ForestSettings:
    """Feature extraction settings and hyperparameters for the forest.

    Defaults to sublinear TF-IDF on normalized unigrams and bigrams. `plain_words` uses standard TF-IDF on raw words.
    """

    max_features: int = tfidf.VOCABULARY_SIZE
    trees: int = 100
    min_split: int = 5
    balanced: bool = True
    plain_words: bool = False
    seed: int = SEED
    bins: int = BINS_PER_TERM

    def with_terms(
        self,
        rows: DataFrame,
        text_column: str = "message",
        normalized: Column | None = None,
    ) -> DataFrame:
        """Add a `terms` column. Pass `normalized` to reuse text that is already normalized."""
        if self.plain_words:
            return tfidf.with_plain_words(rows, text_column)
        return tfidf.with_word_pairs(rows, text_column, normalized)

    def with_words(
        self, rows: DataFrame, message: Column, normalized: Column | None = None
    ) -> DataFrame:
        """Add `_words`, the tokens as a space-delimited string that is much smaller than the `terms` array."""
        if self.plain_words:
            return rows.withColumn("_words", array_join(text.plain_words(message), " "))
        normalized_df = rows.withColumn(
            "_words", text.normalize(message) if normalized is None else normalized
        )
        return normalized_df.withColumn("_words", text.folded_text(col("_words")))

    def terms_from_words(self, documents: DataFrame) -> DataFrame:
        """Add the same `terms` column as `with_terms`, derived from `_words`."""
        words_col = col("_words") if self.plain_words else text.decompose("_words")
        tokenized_df = documents.withColumn(
            "terms", array_remove(split(words_col, " "), "")
        )
        return (
            tokenized_df
            if self.plain_words
            else tokenized_df.withColumn("terms", text.ngrams("terms", 2))
        )

    def word_index(self, vocabulary: Vocabulary) -> TermIndex:
        """Build the index used to look up and weight the terms in `_words`."""
        return (
            vocabulary.index()
            if self.plain_words
            else vocabulary.composed().index(sublinear=True, pairs=True)
        )

    def fit_vocabulary(self, documents: DataFrame) -> Vocabulary:
        return Vocabulary.fit(
            documents, self.max_features, min_doc_freq=1 if self.plain_words else 2
        )

    def vectorize(self, documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        return vocabulary.vectorize(documents, sublinear=not self.plain_words)

    def prepare(
        self, documents: DataFrame, vocabulary: Vocabulary, side_by_side: bool = False
    ) -> DataFrame:
        """Build weighted training data from the documents that `vocabulary` was fitted on."""
        return self.weighted(
            self.vectorize(documents, vocabulary), vocabulary.documents, side_by_side
        )

    def weighted(
        self, features_df: DataFrame, row_count: int, side_by_side: bool = False
    ) -> DataFrame:
        """Build weighted training data from rows that already have a `features` column."""
        weight = (
            _balanced_class_weight(features_df) if self.balanced else lit(1.0)
        ).alias("weight")
        return prepare_training_data(
            features_df, row_count, "features", weight, side_by_side=side_by_side
        )

    def learner(self) -> RandomForestClassifier:
        # MLlib has a minimum leaf size but no minimum split size. Requiring half of `min_split` per leaf enforces one.
        return SparseForestClassifier(
            numTrees=self.trees,
            maxDepth=MAX_TREE_DEPTH,
            maxBins=self.bins,
            minInstancesPerNode=math.ceil(self.min_split / 2),
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            cacheNodeIds=True,
            seed=self.seed,
        )


def _balanced_class_weight(examples_df: DataFrame) -> Column:
    """Return a weight column that gives both classes the same total weight.

    Weights are rounded to short binary fractions, so sums are exact in any order and split ties break consistently.
    """
    counts = dict(examples_df.groupBy("is_spam").count().collect())
    weights = {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }
    ham_weight, spam_weight = (
        round(weights.get(label, 1.0) / _WEIGHT_STEP) * _WEIGHT_STEP for label in (0, 1)
    )
    return when(col("is_spam") == 1, spam_weight).otherwise(ham_weight)


@dataclass(frozen=True)
class SavedForest:
    folder: str
    votes: ForestVotes


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest with the settings and vocabulary needed for feature extraction."""

    settings: ForestSettings
    vocabulary: Vocabulary
    trees: RandomForestClassificationModel | SavedForest

    @classmethod
    def fit(
        cls, examples_df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> "ForestModel":
        words_df = settings.with_words(examples_df, col("message"))
        with cached(words_df.select("row_id", "is_spam", "_words")) as documents:
            vocabulary = settings.fit_vocabulary(settings.terms_from_words(documents))
            features_df = tfidf.with_vectors(
                documents, "_words", settings.word_index(vocabulary)
            )
            train_df = settings.weighted(features_df, vocabulary.documents)
        return cls(settings, vocabulary, settings.learner().fit(train_df))

    def score(
        self,
        rows: DataFrame,
        text_column: str = "message",
        normalized_column: str | None = None,
    ) -> DataFrame:
        """Add `spam_probability` and `prediction` to a batch or streaming DataFrame without a shuffle."""
        index = self.settings.word_index(self.vocabulary)
        votes = self._votes

        @arrow_udf("double")
        def spam_probability(words: pa.Array) -> pa.Array:
            return pa.array(votes.spam_probability(len(words), *index.weigh(words)))

        normalized = col(normalized_column) if normalized_column else None
        words_df = self.settings.with_words(
            rows, col(text_column).cast("string"), normalized
        )
        return with_prediction(words_df, spam_probability("_words")).drop("_words")

    @cached_property
    def forest(self) -> RandomForestClassificationModel:
        """The underlying MLlib model. A saved model is loaded lazily because scoring doesn't need it."""
        if isinstance(self.trees, SavedForest):
            return RandomForestClassificationModel.load(self.trees.folder)
        return self.trees

    @cached_property
    def _votes(self) -> ForestVotes:
        if isinstance(self.trees, SavedForest):
            return self.trees.votes
        return ForestVotes.of(SparkSession.active(), self.forest)

    def term_importances(self, spark: SparkSession) -> DataFrame:
        """Return the terms ranked by impurity-based feature importance, with the cumulative importance."""
        terms = (term.term for term in self.vocabulary.terms)
        ranked = sorted(
            zip(terms, self.forest.featureImportances.toArray().tolist()),
            key=lambda pair: -pair[1],
        )
        cumulative = accumulate(importance for _, importance in ranked)
        rows = (
            (rank, *pair, min(total, 1.0))
            for rank, (pair, total) in enumerate(zip(ranked, cumulative), start=1)
        )
        return create_small_df(
            spark,
            rows,
            "term_rank int, term string, importance double, cumulative double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.save(filesystem.join(path, "forest"))
        metadata = {
            "settings": asdict(self.settings),
            "vocabulary": asdict(self.vocabulary),
        }
        filesystem.write_text(
            spark,
            filesystem.join(path, "features.json"),
            json.dumps(metadata, ensure_ascii=False),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        metadata = json.loads(
            filesystem.read_text(spark, filesystem.join(path, "features.json"))
        )
        settings = ForestSettings(**metadata["settings"])
        vocabulary = Vocabulary.from_dict(metadata["vocabulary"])
        forest_path = filesystem.join(path, "forest")
        return cls(
            settings,
            vocabulary,
            SavedForest(forest_path, ForestVotes(spark, forest_path)),
        )
