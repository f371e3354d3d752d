import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, soundex

from msgscan.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        members.sort()
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][2], len(members), rank == 0, hashlib.sha256(
                content.encode()
            ).hexdigest()


def test_handles_edge_cases_ties_and_skew(spark, as_on_a_cluster):
    prefix = "a common opening that is longer than any splitter "
    rows = [(i, "the same text" + " " * (i % 7 == 5)) for i in range(900)]
    rows += [
        (950, prefix + "a"),
        (951, prefix + "b"),
        (952, prefix + "\ta"),
        *make_edge_case_rows(),
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows))
    ) == sort_rows(brute_force_exact_dedup(rows))


def test_hash_collisions_do_not_merge_distinct_documents(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda column: pmod(F.hash(column), lit(2)).cast("long")
    )
    rows = [(i, "x" * 40 + str(i % 9)) for i in range(400)]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows))
    ) == sort_rows(brute_force_exact_dedup(rows))


def test_keeps_smallest_id_when_prefer_longest_is_false(spark):
    duplicates_df = find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "A B")]),
        normalise=soundex,
        prefer_longest=False,
    )
    assert collect_sorted_tuples(duplicates_df, "doc_id", "keep_id") == [(1, 1), (2, 1)]


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    expected = [(2, "a b"), (3, "c"), (3, "d "), (None, "e"), (5, None)]
    corpus = documents(
        spark,
        [
            *expected,
            (1, "ab"),
            (3, "c"),
            (3, "d"),
            (3, "ab"),
            (None, "e"),
            (None, "c"),
            (6, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(corpus)
    assert deduped_df.columns == corpus.columns and collect_sorted_tuples(
        deduped_df, "doc_id", "text"
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
