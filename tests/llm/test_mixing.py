import random
from collections import Counter

import pytest

from msgscan.llm.mixing import SourceMixer, assign_cyclic_weights, water_fill
from msgscan.sources.tables import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_rows

SCHEMA = "doc_id bigint, text string, source string"
MIXER = SourceMixer(budget_share=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["B", "a", "é", "", None]
    rows = [
        (i, generate_text(rng.randrange(60), i), rng.choice(sources))
        for i in range(700)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [(900, " ", "wordless")]
    return with_conflicting_columns(create_small_df(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def weights(corpus):
    return assign_cyclic_weights(corpus, (3, 1, 2))


@pytest.fixture(scope="module")
def allocation(corpus, weights):
    return collect_rows(MIXER.allocate(corpus, weights))


def test_weights_cycle_in_code_point_order_with_nulls_last(weights):
    assert dict(weights.collect()) == {
        "": 3,
        "B": 1,
        "a": 2,
        "hot": 3,
        "odd": 1,
        "wordless": 2,
        "é": 3,
        None: 1,
    }


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(30, [10, 10, 10, 0]), (300, [20, 120, 160, 0]), (9_000, [20, 120, 2_000, 0])],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, budget, targets):
    sources = [(0, 10, 1.0), (1, 60, 1.0), (2, 1_000, 1.0), (3, 50, 0.0)]
    targets_df = water_fill(
        create_small_df(spark, sources, "place int, source_size bigint, weight double"),
        budget,
        2,
    )
    assert [
        target for _, target in collect_sorted_tuples(targets_df, "place", "target")
    ] == targets


def test_source_allocation_is_within_half_a_document_of_target(corpus, allocation):
    assert Counter(row["size"] for row in allocation) == Counter(
        len((row["text"] or "").encode().split()) for row in collect_rows(corpus)
    )
    targets = {row["source"]: row["target"] for row in allocation}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in allocation)
    )
    for source, target in targets.items():
        source_rows = [row for row in allocation if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert target <= 2 * source_rows[0]["source_size"]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert all(
        row["taken"] == row["size"] * row["copies"] and row["copies"] <= 2
        for row in allocation
    )


def test_mix_matches_allocation_regardless_of_partitioning(
    corpus, weights, allocation, as_on_a_cluster
):
    mixed_df = MIXER.mix(corpus.repartition(5), weights)
    assert mixed_df.columns == corpus.columns
    expected_counts = Counter(
        row["doc_id"] for row in allocation for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in collect_rows(mixed_df)) == expected_counts


def test_empty_input(spark, weights):
    assert MIXER.allocate(create_small_df(spark, [], SCHEMA), weights).count() == 0
