"""A small recurrent neural network (RNN) over message tokens, used as the deep learning candidate.

Training is data-parallel. In each epoch, every task updates a copy of the weights on its own partition, and Spark
averages the results. Tokens are hashed to a fixed number of embeddings, so model size is independent of the data.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, pmod, transform

from msgscan.functions import text
from msgscan.models.learning import prepare_training_data, with_prediction
from msgscan.operators.sampling import SEED
from msgscan.sources import filesystem

EMBEDDINGS = 8_192
STATE_SIZE = 16
EPOCHS = 8
_BATCH_SIZE = 32
_LEARNING_RATE = 0.05
_SHAPES = ((EMBEDDINGS, STATE_SIZE), (STATE_SIZE, STATE_SIZE), (STATE_SIZE,), (1,))


def token_ids(text_column: str) -> Column:
    return transform(
        text.tokens(text_column), lambda token: pmod(F.hash(token), lit(EMBEDDINGS))
    )


@dataclass(frozen=True)
class RecurrentModel:
    """An RNN with state = tanh(embedding + state @ recurrence). A linear readout maps the mean state to log odds."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, seed: int = SEED) -> "RecurrentModel":
        return cls(
            np.random.default_rng(seed).normal(0, 0.05, sum(map(math.prod, _SHAPES)))
        )

    @classmethod
    def fit(
        cls, examples_df: DataFrame, epochs: int = EPOCHS, seed: int = SEED
    ) -> "RecurrentModel":
        train_df = prepare_training_data(
            examples_df, examples_df.count(), token_ids("message").alias("token_ids")
        )
        model = cls.untrained(seed)
        for epoch in range(epochs):
            model = model._after_epoch(train_df, seed + epoch)
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_text(
            spark, path, json.dumps({"weights": self.weights.tolist()})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RecurrentModel":
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(f"No trained model at {path}")
        return cls(np.array(json.loads(filesystem.read_text(spark, path))["weights"]))

    def score(self, rows: DataFrame, text_column: str = "message") -> DataFrame:
        """Add `spam_probability` and `prediction`."""

        @pandas_udf("double")
        def probability(sequences: pd.Series) -> pd.Series:
            return pd.Series(self.forward(sequences.to_numpy())[0])

        # Round off floating-point noise, which depends on the other rows in the batched matrix product.
        return with_prediction(rows, F.round(probability(token_ids(text_column)), 9))

    def forward(
        self, sequences: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the probabilities, the mean hidden states and the intermediate values for backpropagation.

        Sequences are packed in time-major order, longest first, so each time step uses one contiguous slice of states.
        """
        embeddings, recurrence, readout, bias = _unpack_parameters(self.weights)
        lengths = np.fromiter(map(len, sequences), int)
        batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        offsets = batch_sizes.cumsum() - batch_sizes
        time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        rows = np.argsort(-lengths, kind="stable")[
            np.arange(len(time_steps)) - offsets[time_steps]
        ]
        input_ids = np.concatenate(sequences).astype(int)[
            (lengths.cumsum() - lengths)[rows] + time_steps
        ]
        states = embeddings.take(input_ids, axis=0)
        state = np.zeros((len(lengths), STATE_SIZE))
        for offset, batch_size in zip(offsets.tolist(), batch_sizes.tolist()):
            inputs = states[offset : offset + batch_size]
            state = np.tanh(inputs + state[:batch_size].dot(recurrence), out=inputs)
        means = (
            _sum_by_group(rows, states, len(lengths)) / np.maximum(lengths, 1)[:, None]
        )
        return (
            (1 + np.tanh((means @ readout + bias) / 2)) / 2,
            means,
            (lengths, offsets, batch_sizes, rows, input_ids, states),
        )

    def gradient(
        self, sequences: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Return the dense gradient of the mean log loss with respect to all weights."""
        return np.bincount(*self.sparse_gradient(sequences, labels), len(self.weights))

    def sparse_gradient(
        self, sequences: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and gradients of the weights used by the batch, via backpropagation through time."""
        (
            probabilities,
            means,
            (lengths, offsets, batch_sizes, rows, input_ids, states),
        ) = self.forward(sequences)
        embeddings, recurrence, readout, _ = _unpack_parameters(self.weights)
        d_logits = (probabilities - labels) / len(labels)
        d_inputs = np.outer((d_logits / np.maximum(lengths, 1))[rows], readout)
        tanh_grads = 1 - states**2
        d_state = np.zeros((0, STATE_SIZE))
        recurrence_transposed = recurrence.T.copy()
        for offset, batch_size in zip(
            offsets[::-1].tolist(), batch_sizes[::-1].tolist()
        ):
            d_input = d_inputs[offset : offset + batch_size]
            d_input[: len(d_state)] += d_state
            d_input *= tanh_grads[offset : offset + batch_size]
            d_state = np.minimum(
                np.maximum(d_input.dot(recurrence_transposed), -1.0), 1.0
            )

        next_indices = np.arange(np.count_nonzero(lengths), len(rows))
        d_recurrence = (
            states[next_indices - np.repeat(batch_sizes[:-1], batch_sizes[1:])].T
            @ d_inputs[next_indices]
        )
        unique_ids, inverse = np.unique(input_ids, return_inverse=True)
        indices = np.append(
            _flat_indices(unique_ids), np.arange(embeddings.size, len(self.weights))
        )
        gradients = (
            _sum_by_group(inverse, d_inputs, len(unique_ids)),
            d_recurrence,
            d_logits @ means,
            d_logits.sum(),
        )
        return indices, np.concatenate(gradients, axis=None)

    def _after_epoch(self, train_df: DataFrame, seed: int) -> "RecurrentModel":
        def train_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model = RecurrentModel(self.weights.copy())
            grad_sq_sum = np.full_like(self.weights, 1e-8)
            row_count = 0
            for batch in batches:
                shuffled = batch.sample(frac=1, random_state=seed)
                sequences = shuffled["token_ids"].to_numpy()
                labels = shuffled["label"].to_numpy()
                for start in range(0, len(shuffled), _BATCH_SIZE):
                    minibatch = slice(start, start + _BATCH_SIZE)
                    indices, gradient = model.sparse_gradient(
                        sequences[minibatch], labels[minibatch]
                    )
                    grad_sq_sum[indices] += gradient**2
                    model.weights[indices] -= (
                        _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[indices])
                    )
                row_count += len(batch)
            yield pd.DataFrame({"seen": [row_count], "weights": [model.weights]})

        weights_df = train_df.mapInPandas(
            train_partition, "seen double, weights array<double>"
        )
        mean_weights = weights_df.select(
            Summarizer.mean(array_to_vector("weights"), col("seen"))
        ).first()[0]
        return RecurrentModel(mean_weights.toArray())


def _unpack_parameters(weights: np.ndarray) -> list[np.ndarray]:
    """Split the flat weight array into views of the embeddings, recurrence, readout and bias."""
    bounds = pairwise(accumulate(map(math.prod, _SHAPES), initial=0))
    return [
        weights[start:end].reshape(shape)
        for (start, end), shape in zip(bounds, _SHAPES)
    ]


def _flat_indices(rows: np.ndarray) -> np.ndarray:
    """Return the element indices of the given rows in a flattened state matrix."""
    return (rows[:, None] * STATE_SIZE + np.arange(STATE_SIZE)).ravel()


def _sum_by_group(
    groups: np.ndarray, states: np.ndarray, group_count: int
) -> np.ndarray:
    return np.bincount(
        _flat_indices(groups), states.ravel(), group_count * STATE_SIZE
    ).reshape(-1, STATE_SIZE)
