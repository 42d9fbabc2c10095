"""A trigram model shard, stored as a trie of Elias-Fano sequences in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level lists the children of the level above. Pointers mark where a node's children
start, and each child is stored as its word id plus a base: the last value before its sibling group.
Both sequences are monotone, so a child lookup is a successor search relative to that base.

Probabilities are smoothed by interpolated absolute discounting. Each n-gram stores its discounted
probability (``own``), and each context stores the ``backoff`` weight for the lower-order model.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillworks.llm.array_files import open_arrays, save_arrays
from tillworks.llm.arrays import lengths_to_offsets, find_run_offsets, segment_sums
from tillworks.llm.elias_fano import EliasFano

# A trigram key packs the first two word ids into one integer, so keys sort in trie order.
WORD_BITS = 32
WORD_MASK = 2**WORD_BITS - 1

# Probabilities are quantised to one byte. All shards share the codebook, which is finest near 1.
_LOG10_RANGE = 14
_CERTAIN, _IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(
    10 ** -(_LOG10_RANGE * np.linspace(0, 1, _IMPOSSIBLE) ** 2), 0.0
)

_KEYS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Smoothing:
    """Absolute discounting: subtract ``discount`` from counts, and prune below ``min_count``."""

    discount: float = 0.75
    min_count: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.discount < self.min_count:
            raise ValueError("The discount must be above 0 and below the least count.")

    def keep(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts >= self.min_count, counts - self.discount, 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of the nearest positive entry in `PROBABILITIES` for each value."""
    scaled = np.sqrt((-np.log10(probabilities) / _LOG10_RANGE).clip(0, 1))
    return np.rint(scaled * (_IMPOSSIBLE - 1)).astype(np.uint8)


def decode_probabilities(codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Decode the discounted bigram probability, its backoff and the discounted trigram one."""
    return tuple(PROBABILITIES.take(codes >> shift & 0xFF) for shift in (16, 8, 0))


@dataclass(frozen=True)
class _Level:
    """One trie level. ``values`` has a leading zero, so child ``i`` is stored at ``i + 1``."""

    pointers: EliasFano
    values: EliasFano

    @classmethod
    def build(cls, word_ids: np.ndarray, child_counts: np.ndarray) -> "_Level":
        """Build a level from word ids, ascending within each parent, and per-parent counts."""
        pointers = lengths_to_offsets(child_counts)
        extents = np.where(
            child_counts > 0, np.append(0, word_ids + 1)[pointers[1:]], 0
        )
        values = (
            np.repeat(lengths_to_offsets(extents)[:-1], child_counts) + word_ids + 1
        )
        return cls(EliasFano.encode(pointers), EliasFano.encode(np.append(0, values)))

    def find(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the node index of each word under its parent, or -1 if either is missing.

        Sorted n-grams produce runs of identical queries, so each run is looked up only once.
        """
        children = np.full(len(word_ids), -1)
        valid = np.flatnonzero(parents >= 0)
        query_runs = find_run_offsets(parents[valid] << WORD_BITS | word_ids[valid])
        parents = parents[valid[query_runs[:-1]]]
        word_ids = word_ids[valid[query_runs[:-1]]]

        parent_runs = find_run_offsets(parents)
        contexts = parents[parent_runs[:-1]]
        run_lengths = np.diff(parent_runs)
        bases = np.repeat(self.values[self.pointers[contexts]], run_lengths)
        positions, is_equal = self.values.successor(bases + word_ids + 1)
        is_child = is_equal & (
            positions <= np.repeat(self.pointers[contexts + 1], run_lengths)
        )
        children[valid] = np.repeat(
            np.where(is_child, positions - 1, -1), np.diff(query_runs)
        )
        return children


@dataclass(frozen=True)
class Trie:
    """A three-level word trie. Each code array ends with a sentinel for missing n-grams."""

    levels: tuple[_Level, ...]
    bigram_own: np.ndarray
    bigram_backoff: np.ndarray
    trigram_own: np.ndarray

    @classmethod
    def build(
        cls,
        keys: np.ndarray,
        third_ids: np.ndarray,
        counts: np.ndarray,
        count_fn: Callable[[np.ndarray], np.ndarray],
        smoothing: Smoothing,
    ) -> tuple["Trie", np.ndarray, np.ndarray]:
        """Build a trie from sorted distinct trigrams, which must be complete for each bigram key.

        Also returns each first word and its total discounted bigram probability. A frequent word
        spans several shards, so only the caller can compute its backoff weight.
        """
        trigram_offsets = find_run_offsets(keys)
        pairs = keys[trigram_offsets[:-1]]
        pair_counts = segment_sums(counts, trigram_offsets)
        bigram_offsets = find_run_offsets(pairs >> WORD_BITS)
        first_ids = pairs[bigram_offsets[:-1]] >> WORD_BITS

        trigram_discounted = smoothing.keep(counts) / np.repeat(
            pair_counts, np.diff(trigram_offsets)
        )
        bigram_discounted = smoothing.keep(pair_counts) / np.repeat(
            count_fn(first_ids), np.diff(bigram_offsets)
        )
        bigram_backoff = (
            segment_sums(counts - smoothing.keep(counts), trigram_offsets) / pair_counts
        )
        bigram_mass = segment_sums(bigram_discounted, bigram_offsets)

        has_word = bigram_mass > 0
        has_bigram = bigram_discounted > 0
        has_trigram = trigram_discounted > 0
        levels = (
            _Level.build(first_ids[has_word], np.array([has_word.sum()])),
            _Level.build(
                pairs[has_bigram] & WORD_MASK,
                segment_sums(has_bigram, bigram_offsets)[has_word],
            ),
            _Level.build(
                third_ids[has_trigram],
                segment_sums(has_trigram, trigram_offsets)[has_bigram],
            ),
        )
        trie = cls(
            levels,
            np.append(quantise(bigram_discounted[has_bigram]), np.uint8(_IMPOSSIBLE)),
            np.append(quantise(bigram_backoff[has_bigram]), np.uint8(_CERTAIN)),
            np.append(quantise(trigram_discounted[has_trigram]), np.uint8(_IMPOSSIBLE)),
        )
        return trie, first_ids, bigram_mass

    def look_up(self, keys: np.ndarray, third_ids: np.ndarray) -> np.ndarray:
        """Return three codes per trigram, packed into one integer for `decode_probabilities`."""
        batches = (
            np.array_split(x, len(keys) // _KEYS_PER_BATCH + 1)
            for x in (keys, third_ids)
        )
        return np.concatenate(list(map(self._codes, *batches)))

    def _codes(self, keys: np.ndarray, third_ids: np.ndarray) -> np.ndarray:
        unigram_level, bigram_level, trigram_level = self.levels
        unigrams = unigram_level.find(np.zeros(len(keys), np.int64), keys >> WORD_BITS)
        bigrams = bigram_level.find(unigrams, keys & WORD_MASK)
        trigrams = trigram_level.find(bigrams, third_ids)
        bigram_codes = (
            self.bigram_own[bigrams].astype(np.int32) << 8
            | self.bigram_backoff[bigrams]
        )
        return bigram_codes << 8 | self.trigram_own[trigrams]

    def save(self, uri: str) -> None:
        sequences = [
            seq.words for level in self.levels for seq in (level.pointers, level.values)
        ]
        save_arrays(
            uri, [*sequences, self.bigram_own, self.bigram_backoff, self.trigram_own]
        )

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Open a view of a saved trie. Its sequences are searched in place, without decoding."""
        arrays = (array.to_numpy() for array in open_arrays(uri))
        *sequences, bigram_discounted, bigram_backoff, trigram_discounted = arrays
        sequences = list(map(EliasFano, sequences))
        levels = tuple(map(_Level, sequences[0::2], sequences[1::2]))
        return cls(levels, bigram_discounted, bigram_backoff, trigram_discounted)
