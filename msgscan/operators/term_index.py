"""An array-backed vocabulary index for vectorised TF-IDF weighting of Arrow batches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TermIndex:
    """A TF-IDF term lookup. With `pairs`, documents hold unigrams, and bigram terms match adjacent words.

    A document is either a list of tokens or a string of words separated by single spaces.
    """

    def __init__(
        self, terms: Sequence[str], idf: Sequence[float], sublinear: bool, pairs: bool
    ):
        self.idf = np.array(idf, float)
        self.sublinear = sublinear
        self.width = max(len(terms), 1)
        term_words = [term.split(" ") if pairs else [term] for term in terms]
        word_ids = {
            word: idx
            for idx, word in enumerate(
                sorted({word for words in term_words for word in words})
            )
        }
        self.words = pa.array(list(word_ids), pa.string())
        # The last word ID is reserved for out-of-vocabulary words.
        self.places = np.full(len(word_ids) + 1, -1)
        bigram_entries = []
        for term_index, words in enumerate(term_words):
            if len(words) == 1:
                self.places[word_ids[words[0]]] = term_index
            else:
                first, second = words
                bigram_entries.append(
                    (word_ids[first] * len(self.places) + word_ids[second], term_index)
                )
        self.pair_keys, self.pair_places = (
            np.array(sorted(bigram_entries), np.int64).reshape(-1, 2).T.copy()
        )

    def weigh(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero TF-IDF entries as (row indices, term indices, weights). Rows are L2-normalised."""
        if pa.types.is_string(documents.type) or pa.types.is_large_string(
            documents.type
        ):
            documents = pc.split_pattern(documents, " ")
        doc_ids = np.repeat(
            np.arange(len(documents)),
            pc.list_value_length(documents).fill_null(0).to_numpy(),
        )
        word_ids = (
            pc.index_in(documents.flatten(), self.words)
            .fill_null(len(self.words))
            .to_numpy()
            .astype(np.int64)
        )
        term_indices = self.places.take(word_ids)
        keys = (doc_ids * self.width + term_indices)[term_indices >= 0]
        if len(self.pair_keys):
            bigram_keys = word_ids[:-1] * len(self.places) + word_ids[1:]
            positions = self.pair_keys.searchsorted(bigram_keys)
            is_match = (self.pair_keys.take(positions, mode="clip") == bigram_keys) & (
                doc_ids[:-1] == doc_ids[1:]
            )
            keys = np.append(
                keys,
                doc_ids[1:][is_match] * self.width
                + self.pair_places.take(positions[is_match]),
            )

        keys, counts = np.unique(keys, return_counts=True)
        rows, term_indices = np.divmod(keys, self.width)
        weights = (1 + np.log(counts) if self.sublinear else counts) * self.idf.take(
            term_indices
        )
        return (
            rows,
            term_indices,
            weights / np.sqrt(np.bincount(rows, weights * weights)).take(rows),
        )

    def vectors(self, documents: pa.Array) -> pa.Array:
        """Return the TF-IDF weights in MLlib's sparse vector format."""
        rows, term_indices, weights = self.weigh(documents)
        offsets = rows.searchsorted(np.arange(len(documents) + 1)).astype(np.int32)
        fields = {
            "type": pa.array(np.zeros(len(documents), np.int8)),
            "size": pa.array(np.full(len(documents), self.width, np.int32)),
            "indices": pa.ListArray.from_arrays(offsets, term_indices.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, weights),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
