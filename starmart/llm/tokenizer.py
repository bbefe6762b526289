"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.errors import JobPreconditionError
from starmart.llm.blocks import TextBatch, to_binary_array, byte_lookup_table

_VISIBLE = byte_lookup_table(range(0x21, 0x7F))
_LETTER = byte_lookup_table(
    range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1)
)
_PERIOD_OR_COMMA = byte_lookup_table(b".,")

_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 256

# Special token that delimits words encoded in one batch. It spans a word boundary, so no word can contain it.
_SEPARATOR = "~ ~"

# Sample text used to detect tokenizers whose output depends on context across word boundaries.
_PROBE_TEXT = (
    "It's  one, two.\n\n Three 's 3.14, naïve é   x\ty.,z ... New York of the in a .\n"
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise JobPreconditionError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return byte offsets that no token of a word-splitting tokenizer spans, regardless of context.

    Boundaries fall before a space adjacent to a visible ASCII character, before a newline that follows such a
    character, and between an ASCII letter and a period or comma. Text with no such boundary is not split.
    """
    data = texts.data
    is_visible = _VISIBLE[data]
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        | _LETTER[data[:-1]] & _PERIOD_OR_COMMA[data[1:]]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes texts without adding special tokens, and appends ``end_id`` to each.

    The vocabulary file is read on the driver, and operators broadcast the encoder. Most words in a corpus repeat,
    so ``by_words`` caches the ids of each distinct word per worker. This gives the same ids several times faster
    for tokenizers that split at word boundaries before merging. Other tokenizers are rejected unless it is disabled.
    """

    def __init__(self, path: str, end_id: int, by_words: bool = True):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else "<u4"
        )
        self._by_words = by_words
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if by_words:
            self._tokenizer.add_special_tokens([_SEPARATOR])
        if (
            self.encode(TextBatch.of(pa.array([_PROBE_TEXT])))[0][:-1].tolist()
            != expected_ids
        ):
            raise JobPreconditionError(
                f"the tokens of {path} depend on neighbouring words; pass by_words=False"
            )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. An empty text encodes to just the end id."""
        if self._by_words:
            word_offsets = _find_word_boundaries(texts)
            words = to_binary_array(texts.data, word_offsets).dictionary_encode()
            id_lists = self._recall(words.dictionary).take(words.indices)
            offsets = id_lists.offsets.to_numpy()[
                np.searchsorted(word_offsets, texts.bounds)
            ]
        else:
            raw_texts = np.split(texts.data, texts.bounds[1:-1])
            id_lists = pa.array(
                [self._ids(text.tobytes()) for text in raw_texts], self._word_ids.type
            )
            offsets = id_lists.offsets.to_numpy()
        token_ids = np.insert(
            id_lists.values.to_numpy().astype(self.id_type), offsets[1:], self.end_id
        )
        return token_ids, offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the ids of distinct words. Misses are cached until the cache is full, as common words appear early."""
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._tokenize(new_words)])
        if (
            len(self._words) < _WORD_CACHE_SIZE
            and self._words.nbytes < 16 * _WORD_CACHE_SIZE
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        raw_words = words.to_numpy(zero_copy_only=False)
        separator = _SEPARATOR.encode()
        batches = (
            raw_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(raw_words) + 1, _WORDS_PER_CALL)
        )
        token_ids = np.concatenate(
            [self._ids(separator.join([*batch, b""])) for batch in batches]
        )
        separator_indices = np.flatnonzero(
            token_ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        offsets = pa.array(
            np.append(0, separator_indices - np.arange(len(words))), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, np.delete(token_ids, separator_indices)
        )

    def _ids(self, text: bytes) -> np.ndarray:
        """Encode one text. A single-item fast batch skips offset tracking and runs on the task's own core."""
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)
