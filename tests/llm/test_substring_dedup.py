import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from msgscan.llm.substring_dedup import remove_duplicate_substrings
from msgscan.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import collect_by_key

LETTERS = st.text("abc", max_size=25)


def brute_force_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0] or 0):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            deduped_text.decode(),
        )
    return sort_rows(results[row] for row in rows)


def run_substring_dedup(spark, rows, **kwargs):
    return collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows), **kwargs),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )


@given(st.lists(LETTERS, max_size=3), LETTERS)
def test_matching_statistics_return_longest_match_lengths(passages, query):
    def longest_match_length(text, end, indexed_texts):
        return max(
            size
            for size in range(end + 1)
            if not size or any(text[end - size : end] in s for s in indexed_texts)
        )

    automaton = SuffixAutomaton()
    for i, passage in enumerate(passages):
        expected = [
            longest_match_length(passage, n + 1, [*passages[:i], passage[:n]])
            for n in range(len(passage))
        ]
        assert automaton.add(passage) == expected
    assert automaton.matching_statistics(query) == [
        longest_match_length(query, n + 1, passages) for n in range(len(query))
    ]


def test_handles_edge_cases_frequent_passage_and_near_duplicates(spark):
    passage = generate_text(60, seed=100)
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n % 5, n % 3)} {passage}\n{generate_text(25, 200 + n % 4)}",
        )
        for n in range(40)
    ]
    for doc_id in range(40, 60):
        words = generate_text(150, seed=300).split()
        words[rng.randrange(60, 64)] = "changed"
        rows.append((doc_id, " ".join(words)))
    rows += [
        (60, " ".join(passage.split()[:19])),
        (61, " ".join(passage.split()[-20:])),
        *make_edge_case_rows(),
    ]
    assert run_substring_dedup(spark, rows) == brute_force_substring_dedup(rows, 20)


@pytest.mark.parametrize("broadcast_bytes", [0, 400])
def test_dense_repeats_match_brute_force_above_broadcast_threshold(
    spark, as_on_a_cluster, broadcast_bytes
):
    rows = [(-i, generate_text(50, i, vocabulary=3)) for i in range(30)]
    assert run_substring_dedup(
        spark, rows, window=6, broadcast_bytes=broadcast_bytes
    ) == brute_force_substring_dedup(rows, 6)


def test_merges_adjacent_spans(spark):
    rows = [(1, "a b c x d e f y g h i"), (2, "z a b c d e f z g h i")]
    second_doc = collect_by_key(
        remove_duplicate_substrings(documents(spark, rows), window=3), "doc_id"
    )[2]
    assert (second_doc["removed"], second_doc["text"]) == (
        [{"start": 1, "stop": 7}, {"start": 8, "stop": 11}],
        "z z",
    )


def test_empty_input(spark):
    assert run_substring_dedup(spark, []) == []
