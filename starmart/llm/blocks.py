"""Flat NumPy representations of texts and words, for vectorised processing inside Spark tasks.

Spark passes rows to a task in Arrow batches. These are split into blocks of a few megabytes, so memory
usage is bounded by the block size (or a single very long text) rather than the partition size.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20


def byte_lookup_table(*byte_sets: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table that marks the byte values in any of ``byte_sets``."""
    table = np.zeros(256, bool)
    table[[value for byte_set in byte_sets for value in byte_set]] = True
    return table


NON_WHITESPACE_BYTES = ~byte_lookup_table(b" \t\n\v\f\r")
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element in the segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array with one value per segment."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one contiguous byte array. Text ``n`` is ``data[bounds[n]:bounds[n + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def blocks(
        self, block_bytes: int = BLOCK_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield ``(row slice, block)`` pairs of about ``block_bytes`` each, without splitting any text."""
        split_points = [
            *np.flatnonzero(run_start_mask(self.bounds[:-1] // block_bytes)),
            len(self),
        ]
        for start, end in zip(split_points, split_points[1:]):
            offsets = self.bounds[start : end + 1]
            yield slice(start, end), TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def take(self, selection: np.ndarray) -> TextBatch:
        """Select texts by boolean mask or index array."""
        lengths = np.diff(self.bounds)[selection]
        return TextBatch(
            self.data[span_indices(self.bounds[:-1][selection], lengths)],
            lengths_to_offsets(lengths),
        )

    def folded(self) -> TextBatch:
        """Return the texts with ASCII letters lower-cased."""
        return TextBatch(LOWERCASE_TABLE[self.data], self.bounds)

    def words(self, word_bytes: np.ndarray = NON_WHITESPACE_BYTES) -> EncodedWords:
        """Tokenise each text into words, defined as maximal runs of ``word_bytes``."""
        in_word = word_bytes[self.data]
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        encoded = to_binary_array(
            self.data[in_word], lengths_to_offsets(ends + 1 - starts)
        ).dictionary_encode()
        return EncodedWords(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. ``codes`` index into ``distinct``, so each distinct word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]


def apply_text_udf(
    text: Column | str, func: Callable[[TextBatch], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one block at a time, producing one value per text."""

    def compute_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in TextBatch.of(texts).blocks()]
        )

    return F.arrow_udf(compute_blocks, result_type)(text)


class _PickleWithClass:
    """Wrapper that unpickles as ``value``. Uses cloudpickle to include the class definition, as for task closures."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker receives it once and caches it across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleWithClass(model))
