"""A fastText-style linear softmax classifier over subword embeddings, based on Joulin et al. (2016).

A word vector is the mean of the embeddings of its hashed character n-grams and of the whole word.
A text vector is the mean of its word vectors. A misspelling unseen in training therefore still
shares embeddings with the intended word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tenderspark.llm.batches import slice_batches_by_bytes

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡«»¿–—‘’“”„…"
NGRAM_SIZES = range(4, 7)
BUCKET_BITS = 19
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of zero vectors included in each text's mean, so that one ambiguous word cannot dominate a short text.
PADDING_WORDS = 50
WORD_BATCH_SIZE = 2**14
ENTRY_BATCH_SIZE = 2**18
NOISE_DRAWS = 24
MIN_ERROR = 0.05
UNINFORMED_PRIOR = (0.99, 0.01)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Only a few words predict a text's class, and noise from the rest would overwhelm them. A subword
    therefore gets an embedding only if its association with the positive class exceeds ``min_evidence``
    standard errors. An L1 (lasso) penalty of ``sparsity`` standard errors shrinks its coefficient towards zero.
    """

    dimensions: int = 8
    steps: int = 150
    learning_rate: float = 0.3
    min_evidence: float = 3.25
    sparsity: float = 1.5
    seed: int = 0


@dataclass(frozen=True)
class Means:
    """A sparse mean-pooling matrix that sums each group's member values and divides by the group size."""

    groups: np.ndarray
    members: np.ndarray
    sizes: np.ndarray

    def forward(self, member_values: np.ndarray) -> np.ndarray:
        return (
            _scatter_add(member_values, self.members, self.groups, len(self.sizes))
            / self.sizes
        )

    def backward(self, group_gradients: np.ndarray, n_members: int) -> np.ndarray:
        return _scatter_add(
            group_gradients / self.sizes, self.groups, self.members, n_members
        )

    def among(self, members: np.ndarray) -> "Means":
        """Restrict the matrix to the sorted ``members``, reindexing them by their position in that array."""
        mask = np.isin(self.members, members, kind="table")
        return replace(
            self,
            groups=self.groups[mask],
            members=np.searchsorted(members, self.members[mask]),
        )


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Sum source values by target index, in batches to keep temporary arrays small."""
    sums = np.zeros(n_targets)
    for start in range(0, len(sources), ENTRY_BATCH_SIZE):
        batch_slice = slice(start, start + ENTRY_BATCH_SIZE)
        np.add.at(sums, targets[batch_slice], values[sources[batch_slice]])
    return sums


@dataclass(frozen=True)
class Bags:
    """Bag-of-subwords features, stored as mean-pooling matrices from hash buckets to words and from words to texts."""

    texts: Means
    words: Means
    n_buckets: int = 2**BUCKET_BITS

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        tokenized_batches = [
            _split_words(batch["text"])
            for batch in slice_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text"
            )
        ]
        word_counts = np.concatenate(
            [np.empty(0, np.int64), *(counts for _, counts in tokenized_batches)]
        )
        words = (
            pa.chunked_array([tokens for tokens, _ in tokenized_batches], texts.type)
            .dictionary_encode()
            .combine_chunks()
        )
        del tokenized_batches
        pa.default_memory_pool().release_unused()
        text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
        text_pooling = Means(
            text_indices, words.indices.to_numpy(), word_counts + PADDING_WORDS
        )
        return cls(text_pooling, _build_subword_features(words.dictionary))

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        return self.texts.forward(self.words.forward(bucket_values))

    def spread(self, text_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from texts to buckets. This is the transpose of :meth:`average`."""
        return self.words.backward(
            self.texts.backward(text_gradients, len(self.words.sizes)), self.n_buckets
        )

    def among(self, buckets: np.ndarray) -> "Bags":
        """Restrict the features to the sorted ``buckets`` for which the model has embeddings."""
        word_pooling = self.words.among(buckets)
        active_words, groups = np.unique(word_pooling.groups, return_inverse=True)
        return Bags(
            self.texts.among(active_words),
            Means(groups, word_pooling.members, word_pooling.sizes[active_words]),
            len(buckets),
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased words, with surrounding punctuation trimmed, and the word count of each text."""
    token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    tokens = pc.utf8_trim(token_lists.flatten(), PUNCTUATION)
    is_word = pc.not_equal(tokens, "")
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return tokens.filter(is_word), np.bincount(text_indices, minlength=len(texts))


def _build_subword_features(words: pa.Array) -> Means:
    """Build the mean-pooling matrix from hash buckets to words."""
    starts = range(0, len(words) + 1, WORD_BATCH_SIZE)
    chunks = [
        chunk
        for start in starts
        for chunk in _hash_subwords(
            words.slice(start, WORD_BATCH_SIZE).to_pylist(), start
        )
    ]
    word_indices, buckets = map(np.concatenate, zip(*chunks))
    return Means(word_indices, buckets, np.bincount(word_indices))


def _hash_subwords(
    words: list[str], start_index: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for whole words, then for n-grams. Angle brackets mark word boundaries."""
    word_indices = np.arange(start_index, start_index + len(words), dtype=np.int32)
    yield word_indices, _hash_to_bucket(
        np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)
    )
    code_points = np.frombuffer(
        "".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32
    )
    char_to_word = np.repeat(word_indices, np.fromiter(map(len, words), np.int64) + 2)
    hashes = code_points.astype(np.uint64)
    for size in range(2, NGRAM_SIZES.stop):
        hashes = hashes[:-1] * HASH_MULTIPLIER + code_points[size - 1 :]
        if size in NGRAM_SIZES:
            within_word = char_to_word[: len(hashes)] == char_to_word[size - 1 :]
            yield char_to_word[size - 1 :][within_word], _hash_to_bucket(
                hashes[within_word]
            )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> 31)) * HASH_MULTIPLIER >> (64 - BUCKET_BITS)).astype(
        np.int32
    )


@dataclass(frozen=True)
class Classifier:
    """A binary softmax classifier with embeddings for the selected ``buckets``. All other embeddings are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def softmax(self, bags: Bags) -> np.ndarray:
        """Return class probabilities. The linear layer is applied before pooling, which is equivalent and cheaper."""
        logits = (
            np.stack(
                [bags.average(column) for column in (self.embeddings @ self.weights).T],
                axis=1,
            )
            + self.biases
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self.softmax(Bags.of(texts).among(self.buckets))[:, 1]


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> Classifier:
    """Jointly fit the embeddings and softmax layer to 0/1 labels, using Adam with cross-entropy loss."""
    rng, bags = np.random.default_rng(config.seed), Bags.of(texts)
    targets = np.eye(2)[labels]
    prior = (targets.sum(axis=0) + UNINFORMED_PRIOR) / (len(labels) + 1)

    # Estimate the standard error of each bucket's gradient by using random signs as residuals.
    random_signs = rng.choice([-1, 1], (NOISE_DRAWS, len(labels)))
    std_errors = np.sqrt(
        sum(bags.spread(signs) ** 2 for signs in random_signs) / NOISE_DRAWS
    )
    centered_labels = labels - prior[1]
    is_significant = bags.spread(
        centered_labels
    ) > config.min_evidence * std_errors * max(
        MIN_ERROR, _root_mean_square(centered_labels)
    )
    buckets = np.flatnonzero(is_significant)
    bags, std_errors = bags.among(buckets), std_errors[buckets]

    parameters = (
        rng.normal(0, 0.1, (len(buckets), config.dimensions)),
        rng.normal(0, 0.7, (config.dimensions, 2)),
        np.log(prior),
    )
    model = Classifier(buckets, *parameters)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        residuals = model.softmax(bags) - targets
        coefficients = model.embeddings @ model.weights @ (-1, 1)
        l1_gradient = (
            config.sparsity
            * std_errors
            * max(MIN_ERROR, _root_mean_square(residuals[:, 1]))
            * np.sign(coefficients)
        )
        logit_gradients = np.outer(bags.spread(residuals[:, 1]) + l1_gradient, (-1, 1))
        gradients = (
            logit_gradients @ model.weights.T,
            model.embeddings.T @ logit_gradients,
            residuals.sum(axis=0),
        )
        learning_rate = config.learning_rate * min(1, 2 - 2 * step / config.steps)
        for param, gradient, first_moment, second_moment, lr_scale in zip(
            parameters, gradients, first_moments, second_moments, (1, 1 / 6, 1 / 6)
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                lr_scale
                * learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
            )
    return model


def _root_mean_square(values: np.ndarray) -> float:
    return float(np.sqrt(values @ values / max(1, len(values))))
