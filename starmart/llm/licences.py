"""Detect licence notices using a positional inverted index of their rarest words.

1. A first pass computes the document frequency of each template word, which gives its IDF.
2. The index stores ``(template, position)`` postings for each template's rarest words: just enough that a text
   containing none of them cannot reach the required coverage. Looking up only those words therefore misses no match.
3. A hit at word ``p`` for template position ``q`` implies a template start at ``p - q``. Hits with the same start
   form one candidate, whose coverage is the fraction of the template's IDF found at the expected relative positions.
4. A candidate with enough coverage is a match if it contains the key phrases verbatim.

Texts are never shuffled. Only the index, whose size is bounded by the templates, is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.blocks import (
    TextBatch,
    EncodedWords,
    lengths_to_offsets,
    byte_lookup_table,
    offsets_to_segment_ids,
    apply_text_udf,
    run_start_mask,
    span_indices,
)
from starmart.llm.licence_templates import TEMPLATES, Template
from starmart.operators.rows import aggregate_by

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII bytes.
_WORD_BYTES = byte_lookup_table(
    b"0123456789", range(ord("a"), ord("z") + 1), range(0x80, 0x100)
)

_MATCH_FIELDS = ["template", "label", "position", "coverage"]
_SCAN_SCHEMA = "n_words bigint, matches array<struct<template: string, label: string, position: bigint, coverage: double>>"

_CANDIDATE_BATCH_SIZE = 20_000
_OOV_TERM_ID = -1


def _words(texts: TextBatch) -> EncodedWords:
    return texts.folded().words(_WORD_BYTES)


def _to_term_ids(words: EncodedWords, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its index in the licence vocabulary, or ``_OOV_TERM_ID`` if it is absent."""
    return (
        pc.index_in(words.distinct, vocabulary)
        .fill_null(_OOV_TERM_ID)
        .to_numpy()[words.codes]
    )


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the IDF of each vocabulary term over all documents, pre-aggregating counts within each partition."""
    vocab_size = len(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for _, texts in (
            block for batch in batches for block in TextBatch.of(batch["text"]).blocks()
        ):
            words = _words(texts)
            term_ids = _to_term_ids(words, vocabulary)
            doc_term_pairs = np.unique(
                (offsets_to_segment_ids(words.bounds) * vocab_size + term_ids)[
                    term_ids != _OOV_TERM_ID
                ]
            )
            counts += np.append(
                np.bincount(doc_term_pairs % vocab_size, minlength=vocab_size),
                len(texts),
            )
        yield pa.record_batch({"term": np.arange(vocab_size + 1), "documents": counts})

    counts = np.zeros(vocab_size + 1)
    partial_counts_df = docs.select("text").mapInArrow(
        count_documents, "term bigint, documents bigint"
    )
    for term_id, doc_count in aggregate_by(
        partial_counts_df, "term", documents="sum(documents)"
    ).collect():
        counts[term_id] = doc_count
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as term ids, with normalised IDF weights and the spans of its key phrases."""

    terms: np.ndarray
    weights: np.ndarray
    phrases: list[slice]

    @classmethod
    def of(
        cls, template: Template, vocabulary: pa.Array, idf: np.ndarray
    ) -> _CompiledTemplate:
        words = _words(
            TextBatch.of(
                pa.array([template.text, *(template.key_phrases or [template.text])])
            )
        )
        term_ids, *phrases = (
            part.tolist()
            for part in np.split(_to_term_ids(words, vocabulary), words.bounds[1:-1])
        )
        phrase_spans = []
        for phrase in phrases:
            starts = [
                start
                for start in range(len(term_ids))
                if term_ids[start : start + len(phrase)] == phrase
            ]
            if not phrase or not starts:
                raise ValueError(
                    f"a key phrase of template {template.name} is empty or no part of its text"
                )
            phrase_spans.append(slice(starts[0], starts[0] + len(phrase)))
        return cls(
            np.array(term_ids), idf[term_ids] / idf[term_ids].sum(), phrase_spans
        )

    def rarest(self, min_coverage: float) -> np.ndarray:
        """Return the positions to index, rarest first, stopping once any match must contain at least one of them."""
        order = np.argsort(-self.weights, kind="stable")
        is_required = np.isin(order, np.r_[tuple(self.phrases)])
        is_sufficient = is_required | (
            np.cumsum(self.weights[order]) > 1 - min_coverage
        )
        return order[: is_sufficient.argmax() + 1]

    def verify(self, windows: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates from their ``windows`` of term ids, each starting ``slack`` words before the template.

        Returns each candidate's coverage (0 if a key phrase is missing) and the shift of its first key phrase.
        """
        shifts = np.array(sorted(range(-slack, slack + 1), key=abs))
        term_matches = np.stack(
            [
                windows[:, slack + shift :][:, : len(self.terms)] == self.terms
                for shift in shifts
            ]
        )
        phrase_matches = [
            term_matches[:, :, phrase].all(axis=2) for phrase in self.phrases
        ]
        has_all_phrases = np.logical_and.reduce(
            [found.any(axis=0) for found in phrase_matches]
        )
        return (term_matches.any(axis=0) @ self.weights).round(
            9
        ) * has_all_phrases, shifts[phrase_matches[0].argmax(axis=0)]


class LicenceIndex:
    """An inverted index of licence templates, keyed by their words that are rarest in ``docs``.

    A match must cover at least ``min_coverage`` of a template's IDF. Its words may be up to ``slack`` positions from
    their template positions, which allows for names and other small insertions.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Sequence[Template] = TEMPLATES,
        min_coverage: float = 0.7,
        slack: int = 3,
    ):
        self.min_coverage = min_coverage
        self.slack = slack
        self._names = pa.array([template.name for template in templates])
        self._labels = pa.array([template.label for template in templates])
        self._vocabulary = _words(
            TextBatch.of(pa.array([template.text for template in templates]))
        ).distinct
        idf = _inverse_document_frequencies(docs, self._vocabulary)
        self._patterns = [
            _CompiledTemplate.of(template, self._vocabulary, idf)
            for template in templates
        ]
        postings = sorted(
            (pattern.terms[position], template_id, position)
            for template_id, pattern in enumerate(self._patterns)
            for position in pattern.rarest(min_coverage)
        )
        term_ids, self._posted_template, self._posted_position = np.array(postings).T
        # The extra trailing zero is the posting count for out-of-vocabulary words (index -1).
        self._posting_counts = np.bincount(
            term_ids, minlength=len(self._vocabulary) + 1
        )

    def indexed_words(self) -> set[str]:
        """Return the words that have postings."""
        return {
            word.decode()
            for word in self._vocabulary.filter(
                self._posting_counts[:-1] > 0
            ).to_pylist()
        }

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and ``matches`` for every row, including null ids and duplicates.

        Each match has a ``template``, ``label``, ``coverage`` and the zero-based word ``position`` of its first key
        phrase. Matches are ordered by position. A null or empty text has no words and no matches. Other columns are
        ignored.
        """
        return docs.select(
            "doc_id",
            apply_text_udf("text", self._scan_block, _SCAN_SCHEMA).alias("scan"),
        ).select("doc_id", "scan.*")

    def _scan_block(self, texts: TextBatch) -> pa.Array:
        words = _words(texts)
        term_ids = _to_term_ids(words, self._vocabulary)
        empty_result = (np.zeros(0, np.int64),) * 3 + (np.zeros(0),)
        results = [
            self._matches(term_ids, words.bounds, *batch)
            for batch in self._candidates(term_ids, words.bounds)
        ]
        text_ids, positions, template_ids, coverage = (
            np.concatenate(parts) for parts in zip(empty_result, *results)
        )
        # Candidates a few words apart can match the same notice; deduplicate them, keeping the highest coverage.
        order = np.lexsort((-coverage, template_ids, positions, text_ids))
        best = order[
            run_start_mask(text_ids[order], positions[order], template_ids[order])
        ]
        fields = [
            self._names.take(template_ids[best]),
            self._labels.take(template_ids[best]),
            positions[best],
            coverage[best],
        ]
        offsets = pa.array(
            np.searchsorted(text_ids[best], np.arange(len(texts) + 1)), pa.int32()
        )
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
        )
        return pa.StructArray.from_arrays(
            [words.counts, matches], ["n_words", "matches"]
        )

    def _candidates(
        self, term_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of distinct candidates from the postings as ``(template_id, text_ids, starts)``."""
        hits = np.flatnonzero(self._posting_counts[term_ids])
        counts = self._posting_counts[term_ids[hits]]
        postings = span_indices(
            lengths_to_offsets(self._posting_counts)[term_ids[hits]], counts
        )
        hits = np.repeat(hits, counts)
        candidates = np.stack(
            [
                np.searchsorted(offsets, hits, "right") - 1,
                hits - self._posted_position[postings],
            ]
        )
        template_ids = self._posted_template[postings]
        for template_id in np.unique(template_ids):
            distinct = np.unique(candidates[:, template_ids == template_id], axis=1)
            for batch_start in range(0, distinct.shape[1], _CANDIDATE_BATCH_SIZE):
                yield template_id, *distinct[
                    :, batch_start : batch_start + _CANDIDATE_BATCH_SIZE
                ]

    def _matches(
        self,
        term_ids: np.ndarray,
        offsets: np.ndarray,
        template_id: int,
        text_ids: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the text id, position, template id and coverage of verified candidates. Matches never span texts."""
        pattern = self._patterns[template_id]
        window_indices = starts[:, None] + np.arange(
            -self.slack, len(pattern.terms) + self.slack
        )
        in_bounds = (window_indices >= offsets[text_ids, None]) & (
            window_indices < offsets[text_ids + 1, None]
        )
        coverage, shifts = pattern.verify(
            np.where(
                in_bounds, term_ids.take(window_indices, mode="clip"), _OOV_TERM_ID
            ),
            self.slack,
        )
        positions = starts + shifts + pattern.phrases[0].start - offsets[text_ids]
        is_match = (coverage > 0) & (coverage >= self.min_coverage)
        return (
            text_ids[is_match],
            positions[is_match],
            np.full(is_match.sum(), template_id),
            coverage[is_match],
        )


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan a corpus for licences using IDF weights computed from the same corpus; see :meth:`LicenceIndex.scan`."""
    return LicenceIndex(docs, templates).scan(docs)
