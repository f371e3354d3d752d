import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from msgscan.llm import queries, repair
from msgscan.llm.pretokens import resolve_tokenizer_path
from msgscan.llm.token_shards import (
    Shard,
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import collect_rows, read_table_rows

RUNS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 12)),
    max_size=20,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.TRAINING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def max_pair_count(sequence):
    counts, last_counted = Counter(), {}
    for i, pair in enumerate(zip(sequence, sequence[1:])):
        if last_counted.get(pair) != i - 1:
            counts[pair] += 1
            last_counted[pair] = i
    return max(counts.values(), default=0)


@settings(deadline=None, max_examples=200)
@given(RUNS, st.integers(2, 4), st.integers(0, 200), st.integers(0, 200))
def test_grammar_replaces_frequent_pairs_and_decodes_any_range(
    runs, min_count, start, length
):
    ids = [symbol for pattern, repeats in runs for symbol in pattern * repeats]
    grammar = repair.compress(np.array(ids, np.uint32), min_count)
    assert max_pair_count(grammar.sequence.tolist()) < min_count

    deserialized = Shard.from_bytes(
        Shard(pa.array([-5, None]), np.array([len(ids), 0]), grammar, 0).to_bytes()
    )
    assert deserialized.doc_ids.to_pylist() == [-5, None]
    assert deserialized.grammar.decode().tolist() == ids
    assert (
        deserialized.grammar.decode(start, start + length).tolist()
        == ids[start : start + length]
    )


def test_repeated_passage_compresses_to_few_symbols():
    passage = np.random.default_rng(0).integers(50_000, size=2_000)
    assert len(repair.compress(np.tile(passage, 8)).sequence) < 50


def test_shard_checksum_mismatch_raises():
    with pytest.raises(ValueError, match="checksum"):
        Shard(
            pa.array([1]), np.array([2]), repair.compress(np.array([7, 2])), checksum=1
        ).verified_ids()


def test_shards_contain_all_documents_in_order(spark, small_dir, encode):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode(row["text"])
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert collect_sorted_tuples(queries.token_shards(spark, small_dir)) == sort_rows(
        expected
    )


def test_multi_shard_round_trip_and_random_access_with_edge_cases(
    spark, tmp_path, tokenizer_path, encode, as_on_a_cluster
):
    rows = [*make_edge_case_rows(), *((-i, generate_text(40, i)) for i in range(60))]
    manifest = write_token_shards(
        documents(spark, rows), str(tmp_path), tokenizer_path, 2, shard_tokens=500
    )
    assert manifest.count() > manifest.select("file").distinct().count() > 1

    stored_rows = sorted(
        collect_rows(read_token_shards(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in stored_rows] == [
        *sorted(key for key, _ in rows if key is not None),
        None,
        None,
    ]
    expected = sort_rows((doc_id, encode(text)) for doc_id, text in rows)
    assert sort_rows((row["doc_id"], row["ids"]) for row in stored_rows) == expected

    stream = [token for row in stored_rows for token in row["ids"]]
    assert all(
        stream[row["start"] :][: row["n_tokens"]] == row["ids"] for row in stored_rows
    )
    parts = sorted(read_token_range(spark, str(tmp_path), 777, 20_001).collect())
    assert [token for part in parts for token in part.ids] == stream[777:20_001]


def test_empty_input(spark, tmp_path, tokenizer_path):
    write_token_shards(documents(spark, []), str(tmp_path), tokenizer_path, 2)
    assert collect_sorted_tuples(read_token_shards(spark, str(tmp_path))) == []
