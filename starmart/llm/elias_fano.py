"""Elias-Fano encoding of sorted integers, with sampled select (Vigna, "Quasi-succinct indices", WSDM 2013).

Each of ``n`` values below ``u`` is split into low and high bits. The low ``log2(u / n)`` bits are stored verbatim.
The high bits are unary-coded: value ``i`` sets bit ``high + i`` of a bit vector. This takes at most
``2 + ceil(log2(u / n))`` bits per value, less than two above the information-theoretic minimum. Reading value ``i``
requires finding the ``i``-th set bit, scanning from a sampled position that is stored for every 128th set bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SQL_TYPE = "struct<count: int, first: bigint, low_width: int, low: binary, high: binary, samples: binary>"

_SELECT_SAMPLE_INTERVAL = 128

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BITS_OF_BYTE.sum(axis=1, dtype=np.int64)
_BYTE_SELECT_TABLE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of ``count`` integers, stored as offsets from ``first``."""

    count: int
    first: int
    low_width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sorted array of 64-bit integers. Negative values and duplicates are allowed."""
        values = np.asarray(values, np.int64)
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "there must be at least one number, and none below the one before it"
            )
        offsets = (values - values[0]).view(np.uint64)
        low_width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        low = offsets[:, None] >> np.arange(low_width, dtype=np.uint64) & np.uint64(1)
        set_bit_positions = (offsets >> np.uint64(low_width)).astype(
            np.int64
        ) + np.arange(len(values))
        high = np.zeros(set_bit_positions[-1] + 1, bool)
        high[set_bit_positions] = True
        samples = set_bit_positions[::_SELECT_SAMPLE_INTERVAL].astype("<u4").tobytes()
        return cls(
            len(values),
            int(values[0]),
            low_width,
            _pack_bits(low.ravel()),
            _pack_bits(high),
            samples,
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the zero-based ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are only {self.count} numbers")
        bit_index = indices[:, None] * self.low_width + np.arange(self.low_width)
        low_bits = (
            np.frombuffer(self.low, np.uint8)[bit_index >> 3] >> (bit_index & 7) & 1
        ).astype(np.uint64)
        low = (low_bits << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        high = (self._set_bits(indices) - indices).astype(np.uint64)
        return (high << np.uint64(self.low_width) | low).view(np.int64) + self.first

    def _set_bits(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ``ranks``, scanning bytes from the preceding sample."""
        bit_vector = np.frombuffer(self.high, np.uint8)
        sample = np.frombuffer(self.samples, "<u4")[
            ranks // _SELECT_SAMPLE_INTERVAL
        ].astype(np.int64)
        byte_index = sample >> 3
        to_skip = (
            ranks % _SELECT_SAMPLE_INTERVAL
            + _BYTE_POPCOUNT[bit_vector[byte_index] & (1 << (sample & 7)) - 1]
        )
        while (
            should_advance := to_skip
            >= (popcount := _BYTE_POPCOUNT[bit_vector[byte_index]])
        ).any():
            to_skip -= popcount * should_advance
            byte_index += should_advance
        return 8 * byte_index + _BYTE_SELECT_TABLE[bit_vector[byte_index], to_skip]
