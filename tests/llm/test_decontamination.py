import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from msgscan.llm.decontamination import drop_contaminated, find_contamination
from msgscan.llm.wu_manber import WuManber
from msgscan.sources.tables import create_small_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

# Synthetic benchmark items, and documents that contain them in full, in part, or split across two rows.
LONG_ITEM = generate_text(30, seed=7).split()
ITEMS = [
    (2, " ".join(LONG_ITEM)),
    (10, " ".join(LONG_ITEM[5:20])),
    (10, "two words"),
    (3, "École"),
    (4, "again " * 12),
    (5, " ".join(generate_text(30_000, seed=1).split()[-10:])),
    (6, None),
    (7, "?!"),
    (None, "one"),
]
ROWS = [
    (1, "so: " + "-\n".join(LONG_ITEM).upper() + "!"),
    (2, " ".join(LONG_ITEM[:9])),
    (3, " ".join(LONG_ITEM[9:18])),
    (4, " ".join([*LONG_ITEM[:10], "gap", *LONG_ITEM[20:]])),
    (5, "two two_words École"),
    *make_edge_case_rows(),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    for doc_id, text in rows:
        doc_words, hit_positions, matched_item_ids = words(text), set(), set()
        for item_id, item_words in (
            (item_id, words(item_text))
            for item_id, item_text in items
            if words(item_text)
        ):
            n = min(10, len(item_words))
            ngrams = {
                tuple(item_words[start : start + n])
                for start in range(len(item_words) - n + 1)
            }
            for start in (
                start
                for start in range(len(doc_words))
                if tuple(doc_words[start : start + n]) in ngrams
            ):
                hit_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
        yield doc_id, len(doc_words), sorted(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def benchmark(spark, items=ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string")


@settings(deadline=None)
@given(st.integers(1, 7), st.integers(2, 4), st.integers(0, 700), st.integers(0, 1_000))
def test_wu_manber_matches_brute_force(
    pattern_length, alphabet_size, text_length, seed
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(6, pattern_length)), axis=0)
    text = rng.integers(alphabet_size, size=text_length)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    ngrams = (
        (start, tuple(text[start : start + pattern_length]))
        for start in range(text_length)
    )
    assert sorted(zip(*WuManber(patterns).find(text))) == [
        (start, pattern_ids[ngram]) for start, ngram in ngrams if ngram in pattern_ids
    ]


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(500, size=(1_000, 10)))
    assert len(matcher.unskipped_ends(rng.integers(500, size=100_000))) < 2_000


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_results_are_independent_of_benchmark_partitioning(spark, part_bytes):
    expected = sort_rows(brute_force_contamination(ROWS, ITEMS))
    corpus = documents(spark, ROWS)
    assert (
        collect_sorted_tuples(
            find_contamination(corpus, benchmark(spark), part_bytes=part_bytes)
        )
        == expected
    )

    clean_df = drop_contaminated(corpus, benchmark(spark), part_bytes=part_bytes)
    assert clean_df.columns == corpus.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _, hits, _ in expected if not hits
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        collect_sorted_tuples(
            find_contamination(documents(spark, []), benchmark(spark))
        )
        == []
    )
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)
