"""Elias-Fano encoding of monotone sequences, with vectorised random access to the encoded data.

The low bits of each value are stored verbatim. The high bits are unary-coded in a bit vector by
setting the bit at the sum of those high bits and the value's index. A sequence of ``n`` values
below ``u`` takes about ``2 + log2(u / n)`` bits per value.
"""

from functools import cached_property

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets

_HEADER_WORDS = 3
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _BYTE_LSB_MASK << 7
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1
# Lookup table: entry ``8 * byte + rank`` is the position of the byte's set bit with that rank.
_SELECT_IN_BYTE = np.argsort(-_BITS_OF_BYTE, kind="stable").ravel()


class EliasFano:
    """Encoded sequence backed by ``words``, which may be a read-only memory-mapped view."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._length, self._low_bits, self.last = map(int, words[:_HEADER_WORDS])
        num_low_words = _padded_word_count(self._length * self._low_bits)
        self._lows = words[_HEADER_WORDS : _HEADER_WORDS + num_low_words]
        self._highs = words[_HEADER_WORDS + num_low_words :]

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative integers."""
        values = values.astype(np.int64)
        length = len(values)
        last = int(values[-1]) if len(values) else 0
        low_bits = max(0, (last // max(1, length)).bit_length() - 1)
        lows = np.zeros(64 * _padded_word_count(length * low_bits), bool)
        for bit in range(low_bits):
            lows[bit : length * low_bits : low_bits] = values >> bit & 1
        highs = np.zeros(64 * _padded_word_count((last >> low_bits) + length), bool)
        highs[(values >> low_bits) + np.arange(length)] = True
        packed = (
            np.packbits(bits, bitorder="little").view(np.uint64)
            for bits in (lows, highs)
        )
        return cls(
            np.concatenate([np.array([length, low_bits, last], np.uint64), *packed])
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        highs = _select(self._highs, self._ones_before, indices, flip=False) - indices
        return highs << self._low_bits | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Targets above the last value get the sequence length. Zeros in the bit vector delimit the
        values that share the target's high bits, and that range is binary-searched by low bits.
        """
        high = np.minimum(targets, self.last) >> self._low_bits
        low = targets - (high << self._low_bits)
        start = np.where(high > 0, self._count_up_to(high - 1), 0)
        stop = self._count_up_to(high)
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < stop)
        while len(active):
            left, right = start[active], stop[active]
            middle = (left + right) >> 1
            diff = low[active] - self._low(middle)
            is_equal[active[diff == 0]] = True
            start[active] = left = np.where(diff > 0, middle + 1, left)
            stop[active] = right = np.where(diff > 0, right, middle)
            active = active[left < right]
        return start, is_equal

    def _count_up_to(self, high: np.ndarray) -> np.ndarray:
        high = high.clip(min=0)
        return _select(self._highs, self._zeros_before, high, flip=True) - high

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._low_bits
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = self._lows.take(word_idx) >> shift | self._lows.take(
            word_idx + 1
        ) << 1 << (63 - shift)
        return (bits & np.uint64(2**self._low_bits - 1)).view(np.int64)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._highs))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._highs) + 1) - self._ones_before


def _padded_word_count(num_bits: int) -> int:
    """Return the word count plus one padding word, so cross-word reads need no bounds check."""
    return num_bits // 64 + 2


def _select(
    words: np.ndarray, prefix_counts: np.ndarray, ranks: np.ndarray, flip: bool
) -> np.ndarray:
    """Return the positions of the set bits with the given ranks, or of the unset bits if ``flip``.

    All eight bytes of a word are popcounted and compared in parallel (Vigna, "Broadword
    Implementation of Rank/Select Queries", 2008).
    """
    word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
    word = ~words.take(word_idx) if flip else words.take(word_idx)
    rank = (ranks - prefix_counts.take(word_idx)).view(np.uint64)
    byte_prefix_counts = (
        np.bitwise_count(word.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    skip_mask = (
        (rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - byte_prefix_counts
    ) & _BYTE_MSB_MASK
    shift = np.bitwise_count(skip_mask).astype(np.uint64) << 3
    lookup_idx = (word >> shift & 255) << 3 | rank - (
        byte_prefix_counts << 8 >> shift & 255
    )
    return (
        (word_idx << 6)
        + shift.view(np.int64)
        + _SELECT_IN_BYTE.take(lookup_idx.view(np.int64))
    )
