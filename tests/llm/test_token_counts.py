from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from msgscan.llm import queries
from msgscan.llm.pretoken_cache import PretokenCache
from msgscan.llm.pretokens import PretokenEncoder, resolve_tokenizer_path
from msgscan.llm.token_counts import TokenCountTable, count_tokens
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support import read_table_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　́<'sΣİé1!한",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=6,
)


@pytest.fixture(
    scope="module",
    params=[queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER, "prefixed"],
)
def both_encoders(request, tmp_path_factory):
    """Return the reference tokenizer and the cached encoder. With add_prefix_space, text must not be pre-split."""
    if request.param == "prefixed":
        path = str(tmp_path_factory.mktemp("tokenizer") / "prefixed.json")
        tokenizer = Tokenizer.from_file(
            resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        tokenizer.save(path)
    else:
        path = resolve_tokenizer_path(request.param)
    return Tokenizer.from_file(path), PretokenEncoder(path, cache_entries=20)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_pretoken_encoder_matches_reference_tokenizer(both_encoders, texts):
    reference, cached = both_encoders
    ids, offsets = cached.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(both_encoders):
    reference, cached = both_encoders
    # Deliberately invalid UTF-8.
    text = b"one\xff two \xf0\x9f three\xf0\x9f\x98 four"
    ids, _ = cached.encode(pa.array([text]))
    assert (
        ids.tolist()
        == reference.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.binary(max_size=3), st.integers(0, 99)),
    st.lists(st.binary(max_size=3)),
)
def test_token_count_table_matches_dict_lookup(token_counts, extra_keys):
    table = TokenCountTable(
        pa.array(token_counts, pa.binary()), np.array(list(token_counts.values()))
    )
    keys = [*token_counts, *extra_keys]
    assert table.lookup(pa.array(keys, pa.binary())).tolist() == [
        token_counts.get(key, -1) for key in keys
    ]


def spelled_out(pretokens: pa.Array) -> pa.ListArray:
    """Stub tokenizer that emits one large token ID per byte, skipping "x"."""
    ids = [
        [70_000 + byte for byte in pretoken.replace(b"x", b"")]
        for pretoken in pretokens.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.uint32()))


BOUNDARY_BYTE_STRINGS = st.lists(
    st.sampled_from([b"\0", b"a", b"\x1f", b"b" * 15, b"x" * 30]), max_size=4
).map(b"".join)


@settings(deadline=None)
@given(st.integers(1, 50), st.lists(st.lists(BOUNDARY_BYTE_STRINGS)))
def test_cached_ids_match_uncached_encoding(num_slots, batches):
    cache = PretokenCache(num_slots, largest_id=70_255)
    for batch in batches * 2:
        pretokens = pa.array(batch, pa.binary())
        assert cache.ids_of(pretokens, spelled_out).equals(spelled_out(pretokens))


def test_cache_encodes_each_pretoken_once():
    cache = PretokenCache(1_000, largest_id=70_255)
    encode_calls = []

    def encode(pretokens: pa.Array) -> pa.ListArray:
        encode_calls.append(pretokens.to_pylist())
        return spelled_out(pretokens)

    for batch in ([b"one", b" two"], [b" two", b" three", b"one"]):
        cache.ids_of(pa.array(batch), encode)
    assert encode_calls == [[b"one", b" two"], [b" three"]]


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    for doc_id, text in rows:
        yield doc_id, len((text or "").encode()), len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )


def test_token_counts_match_reference_tokenizer(spark, small_dir):
    expected = reference_token_counts(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    )
    assert collect_sorted_tuples(queries.token_counts(spark, small_dir)) == sort_rows(
        (*row, row[2] > 2048) for row in expected
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
        table_entries=5,
    )
    assert collect_sorted_tuples(counts_df) == sort_rows(reference_token_counts(rows))


def test_count_tokens_does_not_shuffle(spark, small_dir, capsys):
    corpus = spark.read.parquet(f"{small_dir}/documents.parquet")
    count_tokens(corpus, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)).explain()
    assert "Exchange" not in capsys.readouterr().out
