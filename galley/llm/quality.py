"""A supervised quality classifier on subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Words and their character n-grams are hashed to rows of a learned embedding table. Each document is represented by
the mean of its embeddings, and a softmax layer on that mean gives the probability of each label.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, pmod
from xxhash import xxh64_intdigest

from galley.llm.arrays import (
    factorize_values,
    to_flat_bytes,
    map_text_batches,
    sizes_to_offsets,
    ranges,
    hash_integers,
    split_words,
    segment_sum,
    iter_text_batches,
)
from galley.llm.selection import bounded_sample
from galley.operators.ordering import first_per_key
from galley.session import eager_shuffle_cleanup, materialize

# Mean pooling discards word order, so two special tokens capture structure: line breaks, which distinguish lists
# and menus from prose, and consecutive repeats of a word, which indicate keyword stuffing.
_LINE_BREAK_WORD = "</s>"
_DITTO_WORD = "〃〃〃"
# Parameter matrix layout: the embeddings, a bias row added to every mean, then one output row per label.
_OFFSET_ROW = -3
_OUTPUT_ROWS = slice(-2, None)
_EXTRA_ROWS = 3
# Every example updates the bias, so its learning rate is scaled down.
_OFFSET_STEP = 0.1
_EXAMPLES_PER_TASK = 1500


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes each word and the character n-grams of `<word>` into `buckets` feature buckets."""

    buckets: int = 2**18
    shortest: int = 2
    longest: int = 4

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature buckets of all words and each word's offset into them."""
        wrapped_words = pc.binary_join_element_wise("<", words, ">", "")
        lengths = pc.utf8_length(wrapped_words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        size = offsets[-1]
        joined = to_flat_bytes(wrapped_words)[0].tobytes().decode() + " " * self.longest
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(size)
        # One row per character, with the bucket of each n-gram and whole word that starts there, or -1 if none.
        features = np.full((size, self.longest - self.shortest + 2), -1, np.int32)
        word_hashes = np.fromiter(
            map(
                xxh64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )
        features[offsets[:-1], -1] = word_hashes % self.buckets
        hashes = np.zeros(size, np.uint64)
        for n in range(1, self.longest + 1):
            hashes = hash_integers(hashes + code_points[n - 1 : n - 1 + size])
            if n >= self.shortest:
                np.copyto(
                    features[:, n - self.shortest],
                    hashes % self.buckets,
                    "unsafe",
                    where=remaining_chars >= n,
                )
        is_present = features >= 0
        return features[is_present], sizes_to_offsets(is_present.sum(axis=1))[offsets]

    def of_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their mean-pooling weights."""
        for batch in iter_text_batches(texts):
            words, word_indices, text_offsets = _factorize_words(batch)
            features, offsets = self.of_words(words)
            for indices in np.split(word_indices, text_offsets[1:-1]):
                text_features = features[
                    ranges(offsets[indices], offsets[indices + 1] - offsets[indices])
                ]
                buckets, counts = np.unique(text_features, return_counts=True)
                yield buckets, (counts / max(len(text_features), 1)).astype(np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with iterative parameter mixing (McDonald, Hall and Mann 2010).

    Training uses at most `max_examples` labelled documents, without truncation. In each of `mixings` rounds, every
    task runs `epochs` passes of stochastic gradient descent over its partition, and the tasks' updates are then
    averaged. The learning rate decays linearly from `learning_rate` to zero.
    """

    max_examples: int = 9000
    dimensions: int = 8
    mixings: int = 3
    epochs: int = 3
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A text quality classifier whose size depends only on the number of buckets and dimensions (8 MB by default)."""

    subwords: SubwordHasher
    parameters: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null and blank texts all get the same score."""
        return map_text_batches(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        words, word_indices, text_offsets = _factorize_words(texts)
        features, offsets = self.subwords.of_words(words)
        # Mean pooling is linear, so each row can be reduced to its contribution to the label 1 log-odds before summing.
        negative_weights, positive_weights = self.parameters[_OUTPUT_ROWS]
        contributions = (
            self.parameters @ (positive_weights - negative_weights)
        ).astype(np.float64)
        totals = segment_sum(
            segment_sum(contributions[features], offsets)[word_indices], text_offsets
        )
        counts = segment_sum(np.diff(offsets)[word_indices], text_offsets)
        margins = totals / np.maximum(counts, 1) + contributions[_OFFSET_ROW]
        return pa.array(
            _softmax(np.column_stack([np.zeros(len(texts)), margins]))[:, 1]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    hasher: SubwordHasher = SubwordHasher(),
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a classifier on the documents labelled 0 or 1 in `labels`, joined by id. Text is the only model input.

    Invalid or null labels, null ids and labels with no matching document are ignored. Examples are deduplicated by
    id, keeping the lowest label and text. Null text is treated as empty, and other columns are ignored. With no
    training examples (e.g. empty inputs), the model scores every text 0.5.
    """
    texts = docs.select(id_col, coalesce(make_valid_utf8(text_col), lit(""))).toDF(
        "id", "text"
    )
    valid_labels = (
        labels.select(id_col, col(label_col).try_cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    matched_labels = materialize(valid_labels.join(texts, "id", "left_semi"))
    sampled_labels = materialize(
        bounded_sample(matched_labels, "id", config.max_examples)
    )
    num_tasks = math.ceil(sampled_labels.count() / _EXAMPLES_PER_TASK)

    parameters = np.zeros((hasher.buckets + _EXTRA_ROWS, config.dimensions), np.float32)
    init_std = 1 / math.sqrt(config.dimensions)
    parameters[_OUTPUT_ROWS] = np.random.default_rng(config.seed).normal(
        0, init_std, (2, config.dimensions)
    )
    model = QualityModel(hasher, parameters)
    if not num_tasks:
        return model

    # Safe to broadcast: `sampled_labels` has at most `max_examples` rows and two numeric columns.
    examples = materialize(
        first_per_key(texts.join(broadcast(sampled_labels), "id"), ["id"], ["text"])
    )
    partitioned = examples.withColumn(
        "task", pmod(F.hash("id"), lit(num_tasks))
    ).repartitionById(num_tasks, "task")
    names = [f"d{dimension}" for dimension in range(config.dimensions)]
    schema = ", ".join(["row bigint", *(f"{name} float" for name in names)])
    for round_index in range(config.mixings):
        with eager_shuffle_cleanup(docs.sparkSession):
            deltas = partitioned.groupBy("task").applyInArrow(
                _make_sgd_task(model, config, round_index, names), schema
            )
            updated_rows, *delta_sums = (
                deltas.groupBy("row").sum(*names).toArrow().columns
            )
        parameters = model.parameters.copy()
        parameters[updated_rows.to_numpy()] += np.column_stack(delta_sums) / num_tasks
        model = replace(model, parameters=parameters)
    return model


def _make_sgd_task(
    model: QualityModel, config: TrainingConfig, round_index: int, names: list[str]
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that runs one round of SGD on a partition and returns deltas for the updated parameter rows."""

    def train_partition(partition: pa.Table) -> pa.Table:
        # Input order is nondeterministic, so sort to make task retries produce the same result.
        partition = partition.sort_by("id")
        examples = list(
            zip(
                model.subwords.of_texts(partition["text"].combine_chunks()),
                partition["label"].to_pylist(),
            )
        )
        rng = np.random.default_rng([config.seed, round_index])
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(config.epochs)]
        )
        progress = (round_index + np.arange(len(order)) / len(order)) / config.mixings
        parameters = model.parameters.copy()
        for index, learning_rate in zip(
            order, (config.learning_rate * (1 - progress)).tolist()
        ):
            (buckets, weights), label = examples[index]
            _sgd_step(parameters, buckets, weights, label, learning_rate)
        delta = parameters - model.parameters
        updated_rows = np.flatnonzero(delta.any(axis=1))
        return pa.table([updated_rows, *delta[updated_rows].T], names=["row", *names])

    return train_partition


def _sgd_step(
    parameters: np.ndarray,
    buckets: np.ndarray,
    weights: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with one SGD step on a single example's cross-entropy loss."""
    embeddings = parameters.take(buckets, axis=0)
    hidden = weights @ embeddings + parameters[_OFFSET_ROW]
    error = _softmax(parameters[_OUTPUT_ROWS] @ hidden)
    error[label] -= 1
    hidden_update = -learning_rate * (error @ parameters[_OUTPUT_ROWS])
    parameters[_OUTPUT_ROWS] -= (
        learning_rate / (1 + hidden @ hidden) * np.outer(error, hidden)
    )
    parameters[_OFFSET_ROW] += _OFFSET_STEP * hidden_update
    if len(buckets):
        # Scale the update so that the change in the mean embedding is independent of text length.
        parameters[buckets] = embeddings + np.outer(
            weights / (weights @ weights), hidden_update
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _factorize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the texts as flattened vocabulary indices, and each text's offset into those indices."""
    words, offsets = split_words(
        pc.replace_substring(texts, "\n", f" {_LINE_BREAK_WORD} ")
    )
    vocab, indices = factorize_values(words)
    is_repeat = np.diff(indices, prepend=-1) == 0
    is_repeat[offsets[offsets < len(indices)]] = False
    return (
        pa.concat_arrays([vocab, pa.array([_DITTO_WORD])]),
        np.where(is_repeat, len(vocab), indices),
        offsets,
    )
