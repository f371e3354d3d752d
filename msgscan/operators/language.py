"""Morphological analysis and linguistic features for Korean messages."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    lit,
    overlay,
    pandas_udf,
    sequence,
    size,
    split,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from msgscan.functions import korean, stats, text
from msgscan.operators.joins import lookup_join
from msgscan.session import materialize

type Analyzer = Callable[[str], list[str]]

# A word is treated as a typo if a similar word appears in at least this many times as many distinct texts.
TYPO_RATIO = 20
_MIN_TYPO_CHECK_LENGTH = 8

# Regex for each part of speech in the stemmer's tagged output.
_PARTS_OF_SPEECH = {
    "noun": f"(?<![^ ]){korean.HANGUL}[^ /]*+(?!/)",
    "predicate": korean.PREDICATE_TAG,
    "particle": korean.PARTICLE_TAG,
    "number": r"(?<![^ ])\p{N}[^ /]*+(?!/)",
    "foreign": rf"(?<![^ ])[^ \p{{N}}{korean.HANGUL}][^ /]*+(?!/)",
}
_SENTENCE_END = rf"[.!?]{text.SPACE}|[\r\n]"
# Misspellings detectable without a dictionary: words split by symbols or zero-width characters, standalone
# jamo, and long runs of syllables without spaces.
_MALFORMED = (
    r"(?<![가-힣])[가-힣](?:[./_\u200B-\u200D][가-힣])++",
    r"[ㄱ-ㅣ]+",
    r"[가-힣]{13,}",
)


def analyzed_morphemes(
    message_col: str, analyzer_factory: Callable[[], Analyzer]
) -> Column:
    """Extract morphemes with a custom analyzer, created once per task. Falls back to whitespace splitting on error."""

    @pandas_udf("array<string>")
    def analyze(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        analyzer = analyzer_factory()

        def tokenize(normalized_text: str) -> list[str]:
            try:
                return list(analyzer(normalized_text))
            except Exception:
                return normalized_text.split()

        for batch in batches:
            yield batch.map(tokenize)

    return F.filter(
        analyze(text.normalize(message_col)), lambda token: F.length(token) > 1
    )


def with_morphemes(messages: DataFrame, row_id: str, message_col: str) -> DataFrame:
    """Add `tagged`: the stemmer's morphemes, with ambiguous particles resolved using the messages as a corpus.

    A final syllable is split off as a particle if the stem also occurs alone or with another particle, and the
    full word is never followed by a particle or verb ending, which would indicate that it is itself a noun.
    """
    tagged_df = materialize(
        messages.withColumn("tagged", korean.tag_morphemes(message_col))
    )
    words = tagged_df.select(
        row_id, explode(array_distinct(split("tagged", " "))).alias("word")
    )
    is_ambiguous = col("word").contains(korean.AMBIGUOUS_BOUNDARY)
    vocab = materialize(words.select("word").distinct())
    vocab = vocab.withColumn(
        "stem", substring_index("word", korean.AMBIGUOUS_BOUNDARY, 1)
    )
    unsplit_words = vocab.where(is_ambiguous).withColumn(
        "stem", translate("word", korean.AMBIGUOUS_BOUNDARY, "")
    )
    multi_form_stems = (
        vocab.union(unsplit_words).groupBy("stem").count().where(col("count") > 1)
    )
    valid_splits = materialize(
        vocab.where(is_ambiguous)
        .join(multi_form_stems, "stem", "left_semi")
        .join(unsplit_words.join(vocab, "stem", "left_semi"), "word", "left_anti")
        .select("word")
    )
    joined_df = tagged_df.join(
        _collect_matching_words(words.where(is_ambiguous), valid_splits, row_id),
        row_id,
        "left",
    )
    return joined_df.withColumn(
        "tagged", korean.resolve_ambiguous_boundaries("tagged", "listed")
    ).drop("listed")


def count_likely_typos(messages: DataFrame, row_id: str, message_col: str) -> DataFrame:
    """Count the distinct words per message that differ by one letter from a much more frequent word.

    Word frequencies come from the distinct input texts, so duplicate messages have no effect. Two words are similar if
    deleting at most one letter from each makes them equal, so the search is an equi-join on those deletion variants.
    Short words are skipped because valid ones are too often similar. Messages without typos are omitted.
    """
    tokens = text.extract_matches(
        text.decompose("processed"), rf"\p{{L}}{{{_MIN_TYPO_CHECK_LENGTH},}}"
    )
    texts = messages.select(row_id, text.normalize(message_col).alias("processed"))
    words = materialize(
        texts.select(
            row_id,
            xxhash64("processed").alias("text"),
            explode(array_distinct(tokens)).alias("word"),
        )
    )
    word_counts = materialize(
        words.groupBy("word").agg(count_distinct("text").alias("uses"))
    )
    common = word_counts.where(col("uses") >= TYPO_RATIO)
    length = F.length("word")

    # Similar words differ in length by at most one, so filtering on length avoids expanding very long words.
    valid_lengths = common.select(
        explode(sequence(length - 1, length + 1)).alias("size")
    ).agg(collect_set("size"))
    variants = transform(
        sequence(lit(1), length + 1), lambda i: xxhash64(overlay("word", lit(""), i, 1))
    )
    max_freqs = (
        common.select("uses", explode(variants).alias("form"))
        .groupBy("form")
        .agg(F.max("uses").alias("most"))
    )
    typos = materialize(
        word_counts.where(array_contains(valid_lengths.scalar(), length))
        .withColumn("form", explode(variants))
        .join(max_freqs, "form")
        .where(col("uses") * TYPO_RATIO <= col("most"))
        .select("word")
        .distinct()
    )
    return _collect_matching_words(words, typos, row_id).select(
        row_id, size("listed").alias("typos")
    )


def _collect_matching_words(
    words: DataFrame, lookup_df: DataFrame, row_id: str
) -> DataFrame:
    """Collect each row's words that appear in `lookup_df`. Rows without a match are omitted."""
    joined_df = lookup_join(
        words, lookup_df.withColumn("is_listed", lit(True)), "word", row_id
    )
    return (
        joined_df.where("is_listed")
        .groupBy(row_id)
        .agg(collect_list("word").alias("listed"))
    )


def linguistic_profile(messages: DataFrame, row_id: str, message_col: str) -> DataFrame:
    """Compute part-of-speech ratios, sentence complexity and spelling errors per message. Features are never null."""
    raw_text = text.or_empty(message_col)
    counts = (
        with_morphemes(messages, row_id, message_col)
        .select(
            row_id,
            "tagged",
            text.word_count(raw_text).alias("words"),
            size(
                F.filter(
                    split(raw_text, _SENTENCE_END), lambda part: part.rlike(text.WORD)
                )
            ).alias("sentences"),
            text.match_count(text.compose(raw_text), "|".join(_MALFORMED)).alias(
                "malformed"
            ),
        )
        .withColumns(
            {
                name: text.match_count("tagged", pattern)
                for name, pattern in _PARTS_OF_SPEECH.items()
            }
        )
    )

    morpheme_count = sum(map(col, _PARTS_OF_SPEECH))
    return counts.join(
        count_likely_typos(messages, row_id, message_col), row_id, "left"
    ).select(
        row_id,
        morpheme_count.alias("morphemes"),
        *(
            stats.ratio_or_zero(name, morpheme_count).alias(f"{name}_ratio")
            for name in _PARTS_OF_SPEECH
        ),
        "sentences",
        stats.ratio_or_zero("words", "sentences").alias("words_per_sentence"),
        stats.ratio_or_zero("predicate", "sentences").alias("clauses_per_sentence"),
        (col("malformed") + stats.or_zero("typos"))
        .cast("int")
        .alias("spelling_errors"),
    )
