"""Match keyword and regex rules against text.

Rule sets within the size limit are serialized with the tasks and matched in a single pass without a shuffle:
patterns in the JVM, and all keywords at once with an Aho-Corasick automaton. Larger keyword sets are joined to
the texts using short substrings as join keys.
"""

from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    octet_length,
    position,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from msgscan.functions import patterns, stats
from msgscan.functions.vectors import constant_array
from msgscan.operators.joins import salted_join
from msgscan.operators.rules import KEYWORD, PATTERN
from msgscan.session import materialize

MAX_INLINE_RULE_BYTES = 8 << 20
_BYTES_PER_RULE = 100
_KEY_LENGTH = 6
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

type Step = Callable[[DataFrame], DataFrame]


def with_hits(
    df: DataFrame,
    rules: DataFrame,
    text: str = "message",
    max_inline_bytes: int = MAX_INLINE_RULE_BYTES,
) -> DataFrame:
    """Add `hits`: the rules that match the text, as structs sorted by rule ID. Expects only valid `rules`.

    Also adds `unchecked_rule_ids`: patterns that caused a stack overflow on the text and are treated as non-matches.
    """
    return matcher(rules, text, max_inline_bytes)(df)


def matcher(
    rules: DataFrame,
    text: str = "message",
    max_inline_bytes: int = MAX_INLINE_RULE_BYTES,
) -> Step:
    """Build a reusable `with_hits` transform, sizing and compiling the rules only once."""
    if _check_size(rules, max_inline_bytes) <= max_inline_bytes:
        return _build_inline_matcher(rules, F.col(text))

    is_pattern = F.col("kind") == PATTERN
    digest = sha2(lower(text), 256)
    with_pattern_hits = _build_inline_matcher(rules.filter(is_pattern), F.col(text))
    all_hits = sort_array(flatten(array_compact(array("hits", "_keywords"))))

    def with_joined_hits(df: DataFrame) -> DataFrame:
        texts = (
            df.select(digest.alias("_digest"), lower(text).alias("lowered"))
            .dropna()
            .distinct()
        )
        keyword_hits = _match_keywords_by_join(
            materialize(texts), rules.filter(~is_pattern)
        )
        pattern_hits = with_pattern_hits(df).withColumn("_digest", digest)
        joined_df = salted_join(pattern_hits, keyword_hits, "_digest", df.columns[0])
        return joined_df.select(
            *df.columns, all_hits.alias("hits"), "unchecked_rule_ids"
        )

    return with_joined_hits


def _check_size(rules: DataFrame, max_bytes: int) -> int:
    """Return the total rule size in bytes. Raise if patterns exceed `max_bytes`, since only keywords can be joined."""
    size = octet_length("rule_text") + _BYTES_PER_RULE
    pattern_bytes, total_bytes = rules.agg(
        stats.total(size, F.col("kind") == PATTERN), stats.total(size)
    ).first()
    if pattern_bytes > max_bytes:
        raise ValueError(
            f"Every pattern runs on every text, and {pattern_bytes} bytes of them are too many"
        )
    return total_bytes


def _build_inline_matcher(rules: DataFrame, text: Column) -> Step:
    serialized = rules.select(
        "rule_id",
        to_json(struct("*"), _TIMESTAMP_OPTIONS).alias("record"),
        "kind",
        "rule_text",
    )
    serialized = sorted(serialized.collect())
    indices = {KEYWORD: defaultdict(list), PATTERN: defaultdict(list)}
    for i, rule in enumerate(serialized):
        indices[rule.kind][
            rule.rule_text.lower() if rule.kind == KEYWORD else rule.rule_text
        ].append(i)
    records = lit(f"[{','.join(rule.record for rule in serialized)}]")
    records = from_json(
        records, ArrayType(rules.schema.toNullable()), _TIMESTAMP_OPTIONS
    )

    indices_by_pattern = constant_array(list(indices[PATTERN].values()), "array<int>")

    def filter_pattern_indices(outcome: bool | None) -> Column:
        return flatten(
            F.filter(
                indices_by_pattern,
                lambda _, i: F.col("_outcomes")[i].eqNullSafe(outcome),
            )
        )

    outcomes = array(
        *(patterns.has_match(text, pattern) for pattern in indices[PATTERN])
    ).cast("array<boolean>")
    temp_cols = {
        "_outcomes": when(
            text.isNull(), array_repeat(lit(False), len(indices[PATTERN]))
        ).otherwise(outcomes),
        "_keywords": _matched_keyword_indices(text, indices[KEYWORD]),
    }
    matched_indices = sort_array(concat("_keywords", filter_pattern_indices(True)))
    output_cols = {
        "hits": transform(matched_indices, lambda i: records[i]),
        "unchecked_rule_ids": transform(
            sort_array(filter_pattern_indices(None)), lambda i: records[i]["rule_id"]
        ),
    }
    return (
        lambda df: df.withColumns(temp_cols).withColumns(output_cols).drop(*temp_cols)
    )


def _matched_keyword_indices(
    text: Column, indices_by_keyword: dict[str, list[int]]
) -> Column:
    """Return the rule indices of the keywords found in the text, ignoring case."""
    if not indices_by_keyword:
        return array().cast("array<int>")
    # The automaton scans a node's transitions linearly. UTF-8 bytes yield few per node; Hangul syllables, hundreds.
    automaton = ahocorasick.Automaton()
    for keyword, indices in indices_by_keyword.items():
        automaton.add_word(keyword.encode().decode("latin-1"), indices)
    automaton.make_automaton()

    @arrow_udf("array<int>")
    def search(lowercase_texts: pa.Array) -> pa.Array:
        texts = (
            lowercase_texts.cast(pa.large_binary())
            .fill_null(b"")
            .to_numpy(zero_copy_only=False)
        )
        matches = (
            {
                i
                for _, indices in automaton.iter(encoded.decode("latin-1"))
                for i in indices
            }
            for encoded in texts
        )
        return pa.array(map(list, matches), pa.list_(pa.int32()))

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter on its result.
    return search.asNondeterministic()(lower(text))


def _match_keywords_by_join(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Collect the matching rules for each distinct text as `_keywords`, using an n-gram join to find candidates.

    The join key is the keyword's n-gram with the lowest hash, which avoids skew from keywords with a common prefix.
    """

    def extract_ngrams(col: Column, length: int) -> Column:
        return array_distinct(
            regexp_extract_all(col, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        )

    keyword = lower("rule_text")
    hashed = transform(
        extract_ngrams(keyword, _KEY_LENGTH),
        lambda gram: struct(F.hash(gram), gram.alias("part")),
    )
    index_df = keywords.select(
        coalesce(array_min(hashed)["part"], keyword).alias("key"),
        struct("*").alias("rule"),
    )
    index_df = materialize(
        index_df.groupBy("key").agg(collect_list("rule").alias("rules"))
    )

    key_lengths = index_df.agg(collect_set(F.length("key"))).first()[0]
    join_keys = explode(
        concat(*(extract_ngrams(F.col("lowered"), length) for length in key_lengths))
    ).alias("key")
    joined_df = salted_join(
        texts.select("_digest", join_keys), index_df, "key", "_digest"
    )
    candidates = joined_df.select("_digest", explode("rules").alias("rule")).join(
        texts, "_digest"
    )
    matches = candidates.filter(F.col("lowered").contains(lower("rule.rule_text")))
    return matches.groupBy("_digest").agg(collect_list("rule").alias("_keywords"))


def keyword_matches(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per message and matching keyword rule, with the first position and occurrence count."""
    message = lower("message")
    keyword = lower("rule_text")
    occurrences = (
        octet_length(message) - octet_length(replace(message, keyword))
    ) / octet_length(keyword)
    hits = with_hits(messages, rules.filter(F.col("kind") == KEYWORD))
    return hits.select("message_id", "message", inline("hits")).select(
        "message_id",
        "rule_id",
        F.col("rule_text").alias("keyword"),
        "weight",
        position(keyword, message).alias("first_position"),
        occurrences.cast("int").alias("occurrences"),
    )


def pattern_matches(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per message and matching pattern rule, with the first match and occurrence count.

    If a pattern causes a stack overflow on a message, its row has null for both values.
    """
    pattern_rules = rules.filter(F.col("kind") == PATTERN)
    _check_size(pattern_rules, MAX_INLINE_RULE_BYTES)
    match_results = (
        struct(
            lit(rule.rule_id),
            lit(rule.weight),
            patterns.find_all_matches(F.col("message"), rule.rule_text),
        )
        for rule in pattern_rules.collect()
    )
    match_results = array(*match_results).cast(
        "array<struct<rule_id: bigint, weight: double, found: array<string>>>"
    )
    exploded_df = messages.filter(F.col("message").isNotNull()).select(
        "message_id", inline(match_results)
    )
    output_cols = {"first_match": get("found", 0), "occurrences": array_size("found")}
    return (
        exploded_df.withColumns(output_cols)
        .filter(~F.col("occurrences").eqNullSafe(0))
        .drop("found")
    )
