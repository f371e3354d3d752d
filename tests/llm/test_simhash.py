import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from msgscan.llm import queries, simhash
from msgscan.llm.components import connected_components
from msgscan.sources.tables import create_small_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_table_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints):
    """Given (doc_id, fingerprint) rows, map each fingerprint to the smallest doc_id in its connected component."""
    groups = {value: {value} for _, value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 4 and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return {
        key: min(
            (doc_id for doc_id, value in rows_with_id if value in group), default=None
        )
        for key, group in groups.items()
    }


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    fingerprints = [
        (row["doc_id"], reference_simhash(row["text"]))
        for row in read_table_rows(small_dir, "documents")
    ]
    components = brute_force_components(fingerprints)
    expected = sort_rows(
        (doc_id, f"{value:016x}", components[value]) for doc_id, value in fingerprints
    )
    assert (
        collect_sorted_tuples(queries.simhash_components(spark, small_dir)) == expected
    )


def test_finds_and_drops_near_duplicates_with_edge_cases(spark):
    rows = [
        (1, generate_text(900, seed=5)),
        (2, generate_text(900, seed=5).upper() + " more"),
        *make_edge_case_rows(),
    ]
    corpus = documents(spark, rows)
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(fingerprints)
    expected = sort_rows(
        (doc_id, to_signed_int64(value), components[value])
        for doc_id, value in fingerprints
    )
    assert (
        collect_sorted_tuples(
            simhash.find_near_duplicates(corpus),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )

    deduped_df = simhash.drop_near_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    representatives = {row for row in rows if row[0] not in (2, 1_001, 1_002)} - {
        (None, None)
    }
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        representatives
    )


def test_tiling_skewed_buckets_preserves_components(spark, as_on_a_cluster):
    rng = random.Random(0)
    base_hash = rng.getrandbits(64)
    fingerprints = [
        (n, base_hash ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), 7)))
        for n in range(400)
    ]
    components = brute_force_components(fingerprints)
    assert 10 < len(set(components.values())) < 350

    df = create_small_df(
        spark,
        [(n, to_signed_int64(value)) for n, value in fingerprints],
        "doc_id bigint, fingerprint bigint",
    )
    grouped_df = simhash.group_fingerprints(df, max_distance=4, tile_size=16)
    assert collect_sorted_tuples(grouped_df, "doc_id", "component_id") == sort_rows(
        (n, components[value]) for n, value in fingerprints
    )


def test_tiles_cover_all_pairs_except_within_largest_component(spark):
    bucket_df = create_small_df(
        spark, [(7, value) for value in range(60)], "block bigint, fingerprint bigint"
    )
    star_edges = [
        *((value, 0) for value in range(1, 30)),
        *((value, 30) for value in range(31, 40)),
    ]
    components_df = create_small_df(
        spark, star_edges, "fingerprint bigint, root bigint"
    )
    tiles = simhash.build_candidate_tiles(
        bucket_df, components_df, tile_size=8
    ).collect()
    candidate_pairs = {
        (min(a, b), max(a, b))
        for members, others in tiles
        for a in members
        for b in others
        if a != b
    }
    assert candidate_pairs == {
        (left, right) for left, right in combinations(range(60), 2) if right >= 30
    }


def test_large_near_duplicate_cluster_needs_few_comparisons(spark):
    rng = random.Random(0)
    base_hash = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 24)
    fingerprints = {
        base_hash ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.2)
        for _ in range(30_000)
    }
    bucket_df = create_small_df(
        spark,
        [(7, to_signed_int64(value)) for value in fingerprints],
        "block bigint, fingerprint bigint",
    )
    tiles_df = simhash.build_candidate_tiles(
        bucket_df, simhash.neighbour_components(bucket_df, 4), simhash.TILE_SIZE
    )
    comparisons = tiles_df.agg(F.sum(size("members") * size("others"))).first()[0] or 0
    assert len(fingerprints) > 20_000
    assert comparisons < 100 * len(fingerprints)


def test_skewed_bucket_matches_brute_force_at_default_tile_size(spark):
    rng = random.Random(1)
    base_hash = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 40)
    samples = {
        base_hash ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.15)
        for _ in range(15_000)
    }
    fingerprints = np.array(sorted(samples), np.uint64)
    bucket_sizes = (
        np.unique_counts(fingerprints.view(np.int64) & mask).counts
        for mask in simhash.block_masks(len(fingerprints), 4)
    )
    assert max(map(max, bucket_sizes)) > 2 * simhash.TILE_SIZE

    expected = np.arange(len(fingerprints))
    for value in fingerprints:
        neighbour_labels = np.unique(
            expected[np.bitwise_count(fingerprints ^ value) <= 4]
        )
        expected[np.isin(expected, neighbour_labels[1:])] = neighbour_labels[0]
    assert len(set(expected)) > 100

    df = create_small_df(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "doc_id bigint, fingerprint bigint",
    )
    grouped_df = simhash.group_fingerprints(df, max_distance=4)
    assert collect_sorted_tuples(grouped_df, "doc_id", "component_id") == sort_rows(
        enumerate(expected.tolist())
    )


@pytest.mark.parametrize("fingerprints", [1_000, 10**9, 10**11])
def test_similar_fingerprints_share_blocking_key_at_any_corpus_size(fingerprints):
    masks = simhash.block_masks(fingerprints, 4)
    rng = random.Random(0)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2_000)
    )
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )
    assert (
        fingerprints / 2 ** max((mask % 2**64).bit_count() for mask in masks)
        <= simhash.EXPECTED_BUCKET_SIZE
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
        (999, 200),
    ]
    expected = {node: min(chain) for node in chain} | dict.fromkeys(
        [*range(200, 400), 999], 200
    )
    components_df = connected_components(
        create_small_df(spark, edges, "one bigint, other bigint")
    )
    assert collect_sorted_tuples(components_df) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(simhash.find_near_duplicates(documents(spark, []))) == []
    )
