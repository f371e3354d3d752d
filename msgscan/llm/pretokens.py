"""Cached tokenization: each distinct pre-token is tokenized once, and repeats are served from a cache.

A pre-token here spans from the whitespace character before a word to the one before the next word. In the supported
tokenizers, neither tokens nor normalization cross these boundaries, so concatenating the token ids of a text's
pre-tokens gives exactly the token ids of the full text.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from msgscan.llm import batches
from msgscan.llm.pretoken_cache import PretokenCache

# About 68 MB for a vocabulary of up to 65,536 ids.
CACHE_ENTRIES = 1 << 20
_JOINED_PRETOKENS = 64
_BYTES_PER_CALL = 4096

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Tokenizer pipeline steps that operate within a single word or whitespace run, followed by the splitters that also
# end a token at every pre-token boundary.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_SPACE_KEEPING_SPLIT = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_SPACE_DROPPING_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)


class PretokenEncoder:
    """Wraps a `tokenizers` tokenizer with a bounded cache. When broadcast, each Python worker has its own cache.

    No special tokens, truncation or padding are applied. If a tokenizer's steps aren't known to respect pre-token
    boundaries, texts are encoded without splitting, which is slower but still exact.
    """

    def __init__(self, tokenizer_path: str, cache_entries: int = CACHE_ENTRIES):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._starts_word = _build_word_start_mask(json.loads(self._definition))
        self._cache_entries = cache_entries

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PretokenCache:
        return PretokenCache(
            self._cache_entries, max(self._tokenizer.get_vocab().values())
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length of each token by id, or None unless the tokenizer is byte-level with no normalizer."""
        tokenizer = self._tokenizer
        if tokenizer.normalizer is not None or not isinstance(
            tokenizer.pre_tokenizer, ByteLevel
        ):
            return None
        vocabulary = tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into a flat, dictionary-encoded array of pre-tokens and return it with per-text offsets."""
        data, offsets = batches.unpack(texts)
        is_boundary = self._cuts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return batches.pack(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where a space or newline precedes a word in the same text."""
        space_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions] = self._starts_word[data[space_positions + 1]]
        is_boundary[offsets[offsets > 0] - 1] = False
        return is_boundary

    def encode_pretokens(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pre-tokens, tokenizing only cache misses."""
        return self._cache.ids_of(pretokens, self._tokenize)

    def _tokenize(self, pretokens: pa.Array) -> pa.ListArray:
        """Tokenize pre-tokens. Per-text overhead dominates, so concatenate them if byte lengths can re-split the ids."""
        if self._token_bytes is not None:
            data, offsets = batches.unpack(pretokens)
            is_chunk_start = ~self._cuts(data, offsets)[offsets]
            is_chunk_start[::_JOINED_PRETOKENS] = True
            ids = self._tokenize_each(
                batches.pack(data, offsets[is_chunk_start])
            ).values.to_numpy()
            byte_offsets = batches.sizes_to_offsets(self._token_bytes[ids])
            id_offsets = np.searchsorted(byte_offsets, offsets)
            if byte_offsets[-1] == offsets[-1] and np.array_equal(
                byte_offsets[id_offsets], offsets
            ):
                return batches.to_list_array(id_offsets, ids)
        return self._tokenize_each(pretokens)

    def _tokenize_each(self, texts: pa.Array) -> pa.ListArray:
        ids, counts = [], []
        for chunk in batches.split_by_size(
            np.diff(batches.unpack(texts)[1]), _BYTES_PER_CALL
        ):
            decoded = [
                text.decode(errors="replace")
                for text in texts[chunk].to_numpy(zero_copy_only=False)
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return batches.to_list_array(
            batches.sizes_to_offsets(counts), np.array(ids, np.uint32)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and return it with per-text offsets."""
        pretokens, offsets = self.split(texts)
        ids = self.encode_pretokens(pretokens.dictionary).take(pretokens.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)


def _build_word_start_mask(definition: dict) -> np.ndarray:
    """Build a mask of the byte values that allow a split before the preceding whitespace character."""
    is_word_start = np.zeros(256, bool)
    if _is_split_safe(definition):
        is_word_start[ord("!") :] = True
        is_word_start[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        is_word_start[
            [token["content"].encode()[0] for token in definition["added_tokens"]]
        ] = False
    return is_word_start


def _is_split_safe(definition: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def matches_any(step: dict, *known_steps: dict) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    if pre_tokenizers and matches_any(pre_tokenizers[0], *_SPACE_DROPPING_SPLITS):
        safe_steps = (*_LOCAL_STEPS, _COLLAPSE_SPACES)
    elif pre_tokenizers and matches_any(pre_tokenizers[0], _SPACE_KEEPING_SPLIT):
        safe_steps = _LOCAL_STEPS
    else:
        return False
    remaining_steps = [
        *get_steps(definition["normalizer"], "normalizers"),
        *pre_tokenizers[1:],
    ]
    return all(matches_any(step, *safe_steps) for step in remaining_steps) and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["normalized"]
        or token["content"].split() != [token["content"]]
        for token in definition["added_tokens"]
    )
