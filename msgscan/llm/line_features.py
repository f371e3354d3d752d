"""Line-level text features. They describe structure rather than vocabulary, so they are language-independent."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from msgscan.llm import batches

BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": batches.WHITE_SPACE,
    "stop": b".,;:",
    "emphasis": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
# Pseudocount added to the denominator of word ratios, to smooth the noisy estimates from short lines.
_PRIOR_WORDS = 8
# A single character is weak evidence. Scaling these features down makes regularisation penalise them more heavily.
_ONE_CHARACTER = 0.05
_CLASS_NAMES = (*BYTE_CLASSES, "symbol")
FEATURE_NAMES = (
    *(f"{name}_share" for name in _CLASS_NAMES),
    "size",
    "blank",
    "word_size",
    "repeated_words",
    "doubled_words",
    "starts_lower",
    "ends_sentence",
    "repeated_line",
    "repeated_lines_in_text",
)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of `FEATURE_NAMES` per line, line sizes in bytes (including newline), and each text's line offsets.

    An empty text has one empty line. All features are scaled to roughly [0, 1].
    """
    lines_per_text = pc.split_pattern(texts, b"\n")
    lines = lines_per_text.flatten()
    offsets = batches.sizes_to_offsets(lines_per_text.value_lengths().to_numpy())
    data, line_offsets = batches.unpack(lines)
    sizes = np.diff(line_offsets)
    weights = sizes + 1

    byte_to_class = np.full(256, _CLASS_NAMES.index("symbol"), np.uint8)
    for class_index, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_index
    bins = np.repeat(np.arange(len(lines)) * len(_CLASS_NAMES), sizes)
    bins += byte_to_class[data]
    class_ratios = (
        np.bincount(bins, minlength=len(lines) * len(_CLASS_NAMES)).reshape(
            len(lines), -1
        )
        / weights[:, None]
    )

    words, word_offsets = batches.split_words(lines)
    word_counts = np.diff(word_offsets)
    word_to_line = batches.offsets_to_parent_indices(word_offsets)
    word_ids = words.dictionary_encode().indices.to_numpy()
    line_word_keys = word_to_line << 32 | word_ids

    def adjacent_duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        return np.bincount(
            word_to_line[1:][keys[1:] == keys[:-1]], minlength=len(lines)
        ) / (word_counts + _PRIOR_WORDS)

    word_bytes, byte_offsets = batches.unpack(words)
    non_blank = np.flatnonzero(word_counts)
    first_bytes, last_bytes = np.zeros((2, len(lines)), np.uint8)
    first_bytes[non_blank] = word_bytes[byte_offsets[word_offsets[non_blank]]]
    last_bytes[non_blank] = word_bytes[byte_offsets[word_offsets[non_blank + 1]] - 1]

    line_to_text = batches.offsets_to_parent_indices(offsets)
    unique_lines = np.unique_all(
        line_to_text << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = (unique_lines.counts[unique_lines.inverse_indices] > 1) & (
        word_counts > 0
    )

    columns = [
        np.sqrt(class_ratios),
        np.log1p(sizes) / 8,
        word_counts == 0,
        np.log1p(sizes / np.maximum(word_counts, 1)) / 2,
        adjacent_duplicate_ratio(np.sort(line_word_keys)),
        adjacent_duplicate_ratio(line_word_keys),
        _ONE_CHARACTER * (byte_to_class[first_bytes] == _CLASS_NAMES.index("lower")),
        _ONE_CHARACTER * np.isin(last_bytes, list(b".!?\"'")),
        is_duplicate,
        (
            np.bincount(line_to_text, is_duplicate * weights)
            / np.bincount(line_to_text, weights)
        )[line_to_text],
    ]
    return np.column_stack(columns), weights, offsets


def add_neighbour_features(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next lines, plus a bias term, to each line's features.

    At text boundaries, the line's own features replace those of the missing neighbour.
    """
    indices = np.arange(len(features))
    prev_indices = indices - ~starts
    next_indices = indices + ~np.roll(starts, -1)
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(features)),
        ]
    )
