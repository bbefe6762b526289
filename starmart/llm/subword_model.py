"""Linear softmax classifier over averaged, hashed subword embeddings (Joulin et al., EACL 2017), trained with SGD."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.blocks import (
    TextBatch,
    EncodedWords,
    lengths_to_offsets,
    byte_lookup_table,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
    span_indices,
)

# Words are runs of ASCII letters and non-ASCII bytes; digits and punctuation carry little language signal.
_WORD_BYTES = byte_lookup_table(range(ord("a"), ord("z") + 1), range(0x80, 0x100))

_SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 18
BUCKETS = 1 << _BUCKET_BITS


def tokenize_words(texts: TextBatch) -> EncodedWords:
    return texts.folded().words(_WORD_BYTES)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _hash_subwords(distinct_words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, yield the hash buckets of all subwords and their per-word offsets.

    Each word is padded with a space on both sides, so that prefixes and suffixes form distinct subwords.
    """
    words = TextBatch.of(distinct_words)
    padded = np.append(
        np.insert(words.data, words.bounds, ord(" ")), np.zeros(3, np.uint8)
    ).astype(np.uint32)
    four_grams = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    for length in _SUBWORD_BYTES:
        counts = np.maximum(np.diff(words.bounds) + 3 - length, 0)
        subwords = (
            four_grams[span_indices(words.bounds[:-1] + np.arange(len(words)), counts)]
            & (1 << 8 * length) - 1
        )
        # Fibonacci hashing: the multiplier is 2**32 divided by the golden ratio.
        yield subwords * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS, lengths_to_offsets(
            counts
        )


def sum_subwords_by_word(table: np.ndarray, words: EncodedWords) -> np.ndarray:
    """For each distinct word, sum the rows of ``table`` that its subwords hash to."""
    return sum(
        segment_sums(table.take(buckets, axis=0), offsets)
        for buckets, offsets in _hash_subwords(words.distinct)
    )


def sum_subwords_by_text(table: np.ndarray, words: EncodedWords) -> np.ndarray:
    """For each text, sum the rows of ``table`` that its subwords hash to."""
    return segment_sums(
        sum_subwords_by_word(table, words).take(words.codes, axis=0),
        words.bounds,
        np.float64,
    )


@dataclass(frozen=True)
class SubwordBags:
    """Subword hash buckets for a batch of short texts, stored as a flat array with per-text offsets."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> SubwordBags:
        buckets, sizes = [], []
        for _, block in texts.blocks(1 << 18):
            words = tokenize_words(block)
            block_buckets, text_indices = [], []
            for subword_buckets, offsets in _hash_subwords(words.distinct):
                counts = np.diff(offsets)[words.codes]
                block_buckets.append(
                    subword_buckets[span_indices(offsets[words.codes], counts)]
                )
                text_indices.append(
                    np.repeat(offsets_to_segment_ids(words.bounds), counts)
                )
            text_indices = np.concatenate(text_indices)
            buckets.append(
                np.concatenate(block_buckets)[np.argsort(text_indices, kind="stable")]
            )
            sizes.append(np.bincount(text_indices, minlength=len(block)))
        return cls(np.concatenate(buckets), lengths_to_offsets(np.concatenate(sizes)))


@dataclass(frozen=True)
class SGDTrainer:
    """Minibatch stochastic gradient descent on cross-entropy loss, with a learning rate that decays linearly to 0."""

    dimensions: int = 16
    steps: int = 3000
    batch: int = 16
    rate: float = 1.0

    def fit(
        self, bags: SubwordBags, labels: np.ndarray, num_classes: int, seed: int
    ) -> np.ndarray:
        """Train embeddings and output weights with class-balanced sampling. Bags must be non-empty.

        Returns their product, the per-bucket logits, since averaging commutes with the output layer. Embeddings are
        zero-initialized, so subwords not seen in training contribute nothing to any class.
        """
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((BUCKETS, self.dimensions), np.float32)
        output_weights = rng.standard_normal(
            (self.dimensions, num_classes), np.float32
        ) / np.float32(self.dimensions**0.5)
        sample_weights = 1 / np.bincount(labels)[labels]
        for step, batch_indices in enumerate(
            rng.choice(
                len(labels),
                (self.steps, self.batch),
                p=sample_weights / sample_weights.sum(),
            )
        ):
            sizes = bags.bounds[batch_indices + 1] - bags.bounds[batch_indices]
            buckets = bags.buckets[span_indices(bags.bounds[batch_indices], sizes)]
            offsets = lengths_to_offsets(sizes)
            inverse_sizes = (1 / sizes[:, None]).astype(np.float32)
            hidden = (
                segment_sums(embeddings.take(buckets, axis=0), offsets) * inverse_sizes
            )
            error = softmax(hidden @ output_weights)
            error[np.arange(self.batch), labels[batch_indices]] -= 1
            error *= self.rate * (1 - step / self.steps)

            order = np.argsort(buckets)
            run_starts = np.flatnonzero(run_start_mask(buckets[order]))
            gradients = (error @ output_weights.T * inverse_sizes).take(
                offsets_to_segment_ids(offsets)[order], axis=0
            )
            embeddings[buckets[order[run_starts]]] -= np.add.reduceat(
                gradients, run_starts
            )
            output_weights -= hidden.T @ error / self.batch
        return embeddings @ output_weights
