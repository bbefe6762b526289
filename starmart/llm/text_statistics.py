"""Document-level text quality statistics that separate prose from junk in any space-delimited language."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starmart.llm.blocks import (
    NON_WHITESPACE_BYTES,
    TextBatch,
    EncodedWords,
    byte_lookup_table,
    offsets_to_segment_ids,
    apply_text_udf,
    run_start_mask,
    segment_sums,
)

_LOWER = byte_lookup_table(ascii_lowercase.encode(), range(0x80, 0x100))
_UPPER = byte_lookup_table(ascii_uppercase.encode())
_DIGIT = byte_lookup_table(digits.encode())
_PUNCTUATION = byte_lookup_table(b".,;:?'\"()-")
_SYMBOL = NON_WHITESPACE_BYTES & ~(_LOWER | _UPPER | _DIGIT | _PUNCTUATION)
_SENTENCE_END = byte_lookup_table(b'.?!"')
_NON_NEWLINE = ~byte_lookup_table(b"\n\r")


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that repeat an earlier word of the same text."""
    keys = np.sort(offsets_to_segment_ids(words.bounds) << 32 | words.codes)
    return segment_sums(~run_start_mask(keys), words.bounds, np.int64)


def measure(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute every statistic for each text. Ratios are per byte, word or line, and are 0 if the text has none."""
    words = texts.words()
    lines = texts.words(_NON_NEWLINE)
    n_bytes, n_words, n_lines = (
        np.maximum(n, 1) for n in (np.diff(texts.bounds), words.counts, lines.counts)
    )
    distinct_words = TextBatch.of(words.distinct)
    distinct_lines = TextBatch.of(lines.distinct)
    word_lengths = np.diff(distinct_words.bounds)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return segment_sums(values[words.codes], words.bounds, np.int64) / n_words

    def count_bytes(byte_class: np.ndarray) -> np.ndarray:
        return segment_sums(
            byte_class[distinct_words.data], distinct_words.bounds, np.int32
        )

    upper_counts = count_bytes(_UPPER)
    symbol_counts = count_bytes(_SYMBOL)
    ends_sentence = _SENTENCE_END[distinct_lines.data[distinct_lines.bounds[1:] - 1]]
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_per_word(word_lengths)),
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "upper_case_bytes": mean_per_word(upper_counts) * n_words / n_bytes,
        "digit_bytes": mean_per_word(count_bytes(_DIGIT)) * n_words / n_bytes,
        "punctuation_bytes": mean_per_word(count_bytes(_PUNCTUATION))
        * n_words
        / n_bytes,
        "symbol_bytes": mean_per_word(symbol_counts) * n_words / n_bytes,
        "words_with_symbols": mean_per_word(symbol_counts > 0),
        "words_without_letters": mean_per_word(upper_counts + count_bytes(_LOWER) == 0),
        "short_words": mean_per_word(word_lengths <= 3),
        "repeated_words": _count_repeated_words(words) / n_words,
        "doubled_words": segment_sums(
            ~run_start_mask(words.codes, offsets_to_segment_ids(words.bounds)),
            words.bounds,
            np.int64,
        )
        / n_words,
        "repeated_lines": _count_repeated_words(lines) / n_lines,
        "closed_lines": segment_sums(ends_sentence[lines.codes], lines.bounds, np.int64)
        / n_lines,
    }


STATISTICS = tuple(measure(TextBatch.of(pa.array([""]))))


def text_statistics(text: Column | str) -> Column:
    """Return an array column of values in ``STATISTICS`` order. All values are 0 for a null or empty text."""

    def compute_statistics(texts: TextBatch) -> pa.Array:
        values = np.column_stack(list(measure(texts).values()))
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return apply_text_udf(text, compute_statistics, "array<double>")
