"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), using only Spark SQL.

Each n-gram of ``gram`` words gets a Karp-Rabin rolling hash. From each sliding window of ``window`` hashes, the
minimum is selected (the rightmost on ties) along with its position. Two texts that share a passage of
``gram + window - 1`` words are therefore guaranteed to share a selected hash within it, and texts with no n-gram
in common share none, barring 31-bit hash collisions.

All computation is per row, so there is no shuffle and no risk of key skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

MODULUS = (1 << 31) - 1
BASE = 1_000_003

_POSITION_RADIX = 1 << 32
_EMPTY_FINGERPRINT = "CAST(array() AS array<struct<hash: int, position: int>>)"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, so Spark doesn't re-evaluate it at each use."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _sliding_reduce(values: str, width: int, combine: Callable[[int], str]) -> str:
    """Return SQL that reduces each sliding window of ``width`` elements. ``values`` must be at least that long.

    SQL has no stateful scan over an array, so windows are built by doubling instead: overlapping windows reuse the
    results for their halves, which takes about log2(width) steps per value. ``combine(n)`` returns the SQL that
    merges a window ``head`` with the following window ``tail`` of ``n`` values.
    """

    def extend_windows(heads: str, length: int, tails: str, tail_length: int) -> str:
        n_windows = f"size(items) - {length + tail_length - 1}"
        slices = (
            f"slice(runs, 1, {n_windows}), slice({tails}, {length + 1}, {n_windows})"
        )
        return _let(
            "runs", heads, f"zip_with({slices}, (head, tail) -> {combine(tail_length)})"
        )

    def build_windows(length: int) -> str:
        if length == 1:
            return "items"
        if length % 2:
            return extend_windows(build_windows(length - 1), length - 1, "items", 1)
        return extend_windows(
            build_windows(length // 2), length // 2, "runs", length // 2
        )

    return _let("items", values, build_windows(width))


def _pad_array(values: str, length: int, fill_value: int) -> str:
    padded = f"concat(short, array_repeat({fill_value}L, {length} - size(short)))"
    return _let("short", values, f"if(size(short) < {length}, {padded}, short)")


@dataclass(frozen=True)
class Winnowing:
    """Winnowing configuration. Words are split on ASCII whitespace and compared in lower case."""

    gram: int = 5
    window: int = 8

    def __post_init__(self):
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: a shared passage of at least this many words is always detected."""
        return self.gram + self.window - 1

    def marks(self, text: str) -> str:
        """Return SQL for the fingerprint of ``text``: each selected ``hash`` with its word ``position``, in order.

        A text of fewer than ``gram`` words is padded to one n-gram, and fewer than ``window`` n-grams are padded
        to one window. A null text, or one without words, has an empty fingerprint.
        """
        word_hashes = _pad_array(
            f"transform(words, word -> xxhash64(lower(word)) & {MODULUS})", self.gram, 0
        )
        ngram_hashes = _sliding_reduce(
            word_hashes,
            self.gram,
            lambda n: f"(head * {pow(BASE, n, MODULUS)}L + tail) % {MODULUS}L",
        )
        # Pack the hash into the high 32 bits and subtract the position, so ties resolve to the rightmost hash.
        packed_hashes = f"transform({ngram_hashes}, (hash, position) -> shiftleft(hash, 32) - position)"
        window_minima = _sliding_reduce(
            _pad_array(packed_hashes, self.window, MODULUS * _POSITION_RADIX),
            self.window,
            lambda _: "least(head, tail)",
        )
        distinct_minima = _let(
            "minima",
            window_minima,
            "filter(minima, (mark, place) -> NOT mark <=> get(minima, place - 1))",
        )
        unpack_expr = f"struct(int(shiftright(mark + {_POSITION_RADIX - 1}L, 32)) AS hash, int(-mark & {_POSITION_RADIX - 1}L) AS position)"
        words = rf"array_remove(split({text}, '\\s'), '')"
        return _let(
            "words",
            words,
            f"if(size(words) > 0, transform({distinct_minima}, mark -> {unpack_expr}), {_EMPTY_FINGERPRINT})",
        )


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return ``doc_id`` and its fingerprint ``marks`` per row, keeping null ids and duplicates. Other columns are ignored."""
    return docs.selectExpr("doc_id", f"{winnowing.marks('text')} AS marks")


def likeness(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity of the hashes in two fingerprints, or 1 if both are empty."""
    intersection_size = f"size(array_intersect({left}.hash, {right}.hash))"
    return f"coalesce(try_divide({intersection_size}, size(array_union({left}.hash, {right}.hash))), 1D)"


def matches(left: str, right: str) -> str:
    """Return SQL that locates shared passages: each ``left_position`` whose hash also occurs in ``right``, with the
    first ``right_position`` of that hash. Sorting both fingerprints together avoids an all-pairs comparison.
    """
    tagged_fingerprints = (
        f"transform({fingerprint}, mark -> struct(mark.hash AS hash, {side} AS side, mark.position AS position))"
        for side, fingerprint in enumerate((right, left))
    )
    # Binary search for the first entry with the same hash. Entries from the right side, if any, sort first.
    first_match = """merged[aggregate(
        transform(sequence(int(log2(size(merged))), 0, -1), bit -> shiftleft(1, bit)), 0,
        (low, step) -> if(get(merged, low + step - 1).hash < mark.hash, low + step, low))]"""
    pair = "struct(mark.position AS left_position, if(found.side = 0, found.position, NULL) AS right_position)"
    pairs = f"transform({left}, mark -> {_let('found', first_match, pair)})"
    return _let(
        "merged",
        f"sort_array(concat({', '.join(tagged_fingerprints)}))",
        f"filter({pairs}, p -> p.right_position >= 0)",
    )


def format_fingerprint(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as space-separated ``HASH@position`` entries."""
    return f"array_join(transform({fingerprint}, mark -> concat(hex(mark.hash), '@', mark.position)), ' ')"
