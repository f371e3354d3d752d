"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

When split into `b` blocks, two fingerprints that differ in at most `k` bits match in at least `b - k` blocks. Distinct
fingerprints are joined on every combination of that many blocks, and candidate pairs are verified by Hamming distance
(Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). There are no false negatives.

A large cluster of near duplicates skews a few buckets. A sorted-neighbourhood pass connects most of the cluster at
linear cost, and only fingerprints outside a bucket's largest component are then compared with the rest of that bucket.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from msgscan.llm import batches
from msgscan.llm.components import connected_components
from msgscan.llm.selection import deduplicate_by_group
from msgscan.operators.joins import lookup_join, salted_join
from msgscan.session import materialize

BITS = 64
SEED = 42
# Blocks are added until no more than this many unrelated fingerprints are expected to share a join key.
EXPECTED_BUCKET_SIZE = 16
# Buckets above this size are treated as skewed and split into tiles of about this size, compared in separate tasks.
TILE_SIZE = 1024
_SORT_ORDERS = 8
_SORTED_NEIGHBOURS = 32
_PAIRS_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text's word shingles as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle_words` words form one shingle, and null
    or blank text has fingerprint 0. A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), "<i8")
        )

    return batches.make_text_udf(hash_batch, "bigint")(text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, and its component's min id (`component_id`) and fingerprint (`root`).

    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any other. Edges depend
    only on fingerprints, so ids may be null or duplicated; a component with only null ids has a null `component_id`.
    Empty input produces an empty result.
    """
    simhash = fingerprint(text_column, shingle_words).alias("fingerprint")
    return group_fingerprints(
        materialize(documents.select(col(id_column).alias("doc_id"), simhash)),
        max_distance,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id (nulls last), preserving all columns."""
    members = find_near_duplicates(
        documents, shingle_words, max_distance, id_column, text_column
    ).selectExpr(
        "doc_id",
        "fingerprint AS signature",
        "root AS `group`",
        "doc_id <=> component_id AS leads",
    )
    return deduplicate_by_group(
        documents,
        members,
        id_column,
        text_column,
        lambda text: fingerprint(text, shingle_words),
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add the component's smallest id and `root` fingerprint to a materialized table of `doc_id` and `fingerprint`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        _links(distinct.select("fingerprint"), max_distance, tile_size)
    )
    with_roots = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = materialize(
        salted_join(with_roots, component_ids, "root", "fingerprint").drop("first_id")
    )
    return salted_join(fingerprints, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id", "root"
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one."""
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4}")
    num_blocks = max_distance + 2
    while num_fingerprints > EXPECTED_BUCKET_SIZE * 2 ** (
        BITS * (num_blocks - max_distance) // num_blocks
    ):
        num_blocks += 1
    single_block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = map(sum, combinations(single_block_masks, num_blocks - max_distance))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _links(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build edges with the same connected components as the full near-duplicate graph, without listing every pair."""
    masks = lit(np.array(block_masks(distinct_fingerprints.count(), max_distance)))
    keyed = distinct_fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("block"),
    )
    skewed_keys = materialize(
        keyed.groupBy("block").count().filter(col("count") > tile_size)
    )
    flagged = lookup_join(keyed, skewed_keys, "block", "fingerprint")
    buckets = (
        flagged.filter(isnull("count"))
        .groupBy("block")
        .agg(collect_list("fingerprint").alias("members"))
    )
    candidates = buckets.filter(F.size("members") > 1).select(
        "members", col("members").alias("others")
    )
    edges = _verify_candidate_pairs(candidates, _cross_product_pairs, max_distance)
    if skewed_keys.isEmpty():
        return edges

    skewed_rows = materialize(
        flagged.filter(isnotnull("count")).select("block", "fingerprint")
    )
    known_components = neighbour_components(skewed_rows, max_distance)
    tile_edges = _verify_candidate_pairs(
        build_candidate_tiles(skewed_rows, known_components, tile_size),
        _cross_product_pairs,
        max_distance,
    )
    return edges.union(known_components).union(tile_edges)


def neighbour_components(skewed_rows: DataFrame, max_distance: int) -> DataFrame:
    """Return components as `fingerprint` and `root`, matching sorted neighbours under several bit rotations."""
    rotations = explode(lit(list(range(0, BITS, BITS // _SORT_ORDERS)))).alias("turn")
    rotated = expr(
        f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)"
    )
    sorted_rows = (
        skewed_rows.select("fingerprint")
        .distinct()
        .select("fingerprint", rotations)
        .orderBy("turn", rotated)
    )
    return connected_components(
        _verify_candidate_pairs(sorted_rows, _sorted_neighbour_pairs, max_distance)
    ).toDF("fingerprint", "root")


def build_candidate_tiles(
    skewed_rows: DataFrame, known_components: DataFrame, tile_size: int
) -> DataFrame:
    """Build the pairs of fingerprint tiles (`members`, `others`) in each `block` that could still yield new edges.

    A bucket's largest known component is its core. Each non-core ("loose") tile is paired with itself, all later
    non-core tiles and all core tiles. Core tiles are never paired with each other.
    """

    def count_tiles(size: Column) -> Column:
        return ceil(size / tile_size).cast("int")

    with_roots = skewed_rows.join(known_components.hint("merge"), "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    tile_layout = materialize(
        with_roots.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(
            max_by("root", struct("count", "root")).alias("core"),
            count_tiles(F.max("count")).alias("core_tiles"),
            count_tiles(F.sum("count") - F.max("count")).alias("loose_tiles"),
        )
    )
    salt = F.hash("fingerprint")
    num_loose = col("loose_tiles")
    num_core = col("core_tiles")
    tile_id = when(
        col("root") == col("core"), num_loose + pmod(salt, num_core)
    ).otherwise(pmod(salt, num_loose))
    tiles = materialize(
        lookup_join(with_roots, tile_layout, "block", "fingerprint")
        .filter(num_loose > 0)
        .groupBy("block", num_loose, num_core, tile_id.alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    high_tile = explode(sequence("tile", num_loose + num_core - 1)).alias("high")
    low_tile = explode(sequence(lit(0), least("tile", num_loose - 1))).alias("low")
    left = tiles.filter(col("tile") < num_loose).select(
        "block", col("tile").alias("low"), high_tile, "members"
    )
    right = tiles.select(
        "block", low_tile, col("tile").alias("high"), col("members").alias("others")
    )
    return left.join(right.hint("merge"), ["block", "low", "high"]).select(
        "members", "others"
    )


def _verify_candidate_pairs(
    df: DataFrame,
    generate_pairs: Callable[[pa.RecordBatch], Iterator[Pairs]],
    max_distance: int,
) -> DataFrame:
    """Filter each batch's candidate pairs by Hamming distance and return just enough edges to connect the matches."""

    def verify_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in partition:
            for src, dst in generate_pairs(batch):
                distances = np.bitwise_count((src ^ dst).view(np.uint64))
                is_match = (distances > 0) & (distances <= max_distance)
                yield pa.record_batch(
                    list(_reduce_to_star_edges(src[is_match], dst[is_match])),
                    ["one", "other"],
                )

    return df.mapInArrow(verify_partition, "one bigint, other bigint")


def _sorted_neighbour_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Pair each `fingerprint` with the next `_SORTED_NEIGHBOURS` fingerprints in the batch."""
    fingerprints = batch["fingerprint"].to_numpy()
    lags = range(1, _SORTED_NEIGHBOURS + 1)
    yield np.concatenate([fingerprints[:-lag] for lag in lags]), np.concatenate(
        [fingerprints[lag:] for lag in lags]
    )


def _cross_product_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield the cross product of each row's `members` and `others` in bounded chunks."""
    pair_counts = (
        batch["members"].value_lengths().to_numpy()
        * batch["others"].value_lengths().to_numpy()
    )
    for chunk in batches.split_by_size(pair_counts, _PAIRS_PER_BATCH):
        members = batch["members"][chunk]
        others = batch["others"][chunk]
        row_idx = np.repeat(np.arange(len(members)), members.value_lengths())
        sizes = others.value_lengths().to_numpy()
        other_idx = batches.expand_ranges(
            batches.sizes_to_offsets(sizes)[row_idx], sizes[row_idx]
        )
        yield np.repeat(
            members.flatten().to_numpy(), sizes[row_idx]
        ), others.flatten().to_numpy()[other_idx]


def _reduce_to_star_edges(src: np.ndarray, dst: np.ndarray) -> Pairs:
    """Reduce an edge list to at most one edge per node, pointing to the root of its local connected component."""
    nodes = np.union1d(src, dst)
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]
