"""Segment batches of words into subword pieces with a vectorised Viterbi algorithm in numpy.

Words of equal length are processed together, one character per step. Substring hashes are looked up
in a sorted index of piece hashes, and a vectorised argmax picks the backpointer at each position.

A unigram model's encoding is the path with the highest total score. BPE scores only define merge
priority, so the highest-scoring path need not be the BPE encoding. However, a sequence of pieces is
the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text, so
masking all other transitions leaves exactly that path.
"""

import numpy as np

from tillworks.llm.arrays import find_run_offsets
from tillworks.llm.piece_model import PieceType, PieceModel

NO_PIECE = -1

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_DIRECTORY_BITS = 19
_CACHE_BITS = 20
_CHARACTERS_PER_BATCH = 2**16
# As in SentencePiece, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10


class PieceHashIndex:
    """Sorted hashes of all pieces and their prefixes, with a directory keyed by leading bits."""

    def __init__(self, ids: dict[str, int]) -> None:
        prefixes = {text[:end] for text in ids for end in range(1, len(text) + 1)}
        entries = sorted(
            (_hash(prefix), ids.get(prefix, NO_PIECE)) for prefix in prefixes
        )
        keys, pieces = zip(*entries, (2**64 - 1, NO_PIECE))
        self._keys = np.array(keys, np.uint64)
        self._pieces = np.array(pieces, np.int32)
        bucket_starts = np.arange(2**_DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, bucket_starts).astype(np.int32)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a piece prefix, and their piece ids.

        The id is `NO_PIECE` if the prefix is not itself a piece.
        """
        positions = self._directory.take(
            (hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)
        )
        pending = np.flatnonzero(self._keys.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys.take(positions[pending]) < hashes[pending]]
        matches = np.flatnonzero(self._keys.take(positions) == hashes)
        return matches, self._pieces.take(positions[matches])


class MergeOrder:
    """Check whether two pieces can be adjacent in a BPE encoding by replaying their merges.

    For each step of merging the characters of piece ``p``, row ``p`` of the tables holds the
    first symbol, the last symbol and the score of the next internal merge.
    """

    def __init__(self, model: PieceModel, keys: PieceHashIndex) -> None:
        ids = model.ids(PieceType.NORMAL)
        self._keys = keys
        self._scores = np.array([piece.score for piece in model.pieces], np.float32)
        self._hashes = np.zeros(len(model.pieces), np.uint64)
        self._shifts = np.zeros(len(model.pieces), np.uint64)
        shape = len(model.pieces), max(map(len, ids))
        self._next_merge = np.full(shape, -np.inf, np.float32)
        self._first, self._last = np.zeros((2, *shape), np.int32)
        self.is_reachable = np.zeros(len(model.pieces), bool)
        scores = {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
        for text, piece_id in ids.items():
            self._hashes[piece_id], self._shifts[piece_id] = _hash(text), pow(
                _HASH_MULTIPLIER, len(text), 2**64
            )
            self._record(piece_id, list(text), ids, scores)
        self._memo = np.full(2**_CACHE_BITS, -1, np.int64)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return True for each pair with no merge across its boundary. Caches recent results."""
        pair_keys = left.astype(np.int64) * len(self._scores) + right
        slots = (
            pair_keys.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
            >> (64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memo.take(slots)
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            entries[cache_misses] = pair_keys[cache_misses] << 1 | self._replay(
                left[cache_misses], right[cache_misses]
            )
            self._memo[slots[cache_misses]] = entries[cache_misses]
        return (entries & 1).astype(bool)

    def _record(
        self, piece_id: int, symbols: list[str], ids: dict, scores: dict
    ) -> None:
        for step in range(len(symbols)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merge_scores = [
                scores.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(merge_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            index = merge_scores.index(best_score)
            self._next_merge[piece_id, step] = best_score
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        self.is_reachable[piece_id] = len(symbols) == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces in BPE order: highest score first, leftmost on ties."""
        allowed = np.ones(len(left), bool)
        pairs = np.flatnonzero(self.is_reachable[left] & self.is_reachable[right])
        left_step = right_step = np.zeros(len(pairs), np.int64)
        while len(pairs):
            left_state = (left[pairs], left_step)
            right_state = (right[pairs], right_step)
            left_scores = self._next_merge[left_state]
            right_scores = self._next_merge[right_state]
            boundary_scores = self._merge_scores(
                self._last[left_state], self._first[right_state]
            )
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            allowed[pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            pairs = pairs[is_active]
            is_left_merge = (left_scores >= right_scores)[is_active]
            left_step = left_step[is_active] + is_left_merge
            right_step = right_step[is_active] + ~is_left_merge
        return allowed

    def _merge_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged_hashes = self._hashes[left] * self._shifts[right] + self._hashes[right]
        matches, merged_pieces = self._keys.probe(merged_hashes)
        scores = np.full(len(left), -np.inf, np.float32)
        scores[matches] = np.where(
            merged_pieces == NO_PIECE, -np.inf, self._scores[merged_pieces]
        )
        return scores


class Segmenter:
    """Segment words into pieces using a unigram or BPE model."""

    def __init__(self, model: PieceModel) -> None:
        ids = model.ids(PieceType.NORMAL)
        (self.unknown,) = model.ids(PieceType.UNKNOWN).values()
        self._keys = PieceHashIndex(ids)
        self._merge_order = MergeOrder(model, self._keys) if model.is_bpe else None
        scores = np.array([piece.score for piece in model.pieces])
        min_score = scores[list(ids.values())].min()
        if self._merge_order:
            scores[~self._merge_order.is_reachable] = -np.inf
        scores[self.unknown] = min_score - _UNKNOWN_PENALTY
        # The last entry is the score of `NO_PIECE`.
        self._scores = np.append(scores, -np.inf)

    def segment(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece starting at each code point, or `NO_PIECE` if none does."""
        pieces = np.empty(len(characters), np.int32)
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths)
        group_offsets = find_run_offsets(lengths[length_order])
        for start, stop in zip(group_offsets, group_offsets[1:]):
            length = lengths[length_order[start]]
            batch_size = max(1, _CHARACTERS_PER_BATCH // length)
            for batch_start in range(start, stop, batch_size):
                word_indices = length_order[
                    batch_start : min(batch_start + batch_size, stop)
                ]
                positions = offsets[word_indices] + np.arange(length)[:, None]
                pieces[positions] = self._best_paths(
                    self._lattice(characters.take(positions))
                )
        return pieces

    def _lattice(self, characters: np.ndarray) -> np.ndarray:
        """Build the lattice of piece ids from code points indexed by ``[position, word]``.

        The result is indexed by ``[piece length - 1, end position, word]``.
        """
        length, n_words = characters.shape
        codes = characters.ravel().astype(np.uint64) + 1
        ends = np.arange(len(codes))
        hashes = np.zeros(len(codes), np.uint64)
        layers = []
        while len(ends):
            hashes = (hashes + codes.take(ends)) * np.uint64(_HASH_MULTIPLIER)
            matches, pieces = self._keys.probe(hashes)
            layers.append(
                np.full(len(codes), NO_PIECE if layers else self.unknown, np.int32)
            )
            ends = ends[matches]
            layers[-1][ends] = pieces
            ends = ends[: np.searchsorted(ends, len(codes) - n_words)] + n_words
            hashes = hashes[matches[: len(ends)]]
        return np.stack(layers).reshape(len(layers), length, n_words)

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        """Return the piece ids on each word's best path, indexed by ``[start position, word]``."""
        max_piece_length, length, n_words = lattice.shape
        word_indices = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self.unknown, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int64)
        for end in range(1, length + 1):
            min_start = max(0, end - max_piece_length)
            candidates = lattice[end - min_start - 1 :: -1, end - 1].ravel()
            path_scores = best_scores[min_start:end].ravel() + self._scores.take(
                candidates
            )
            if self._merge_order:
                edges = np.flatnonzero(path_scores > -np.inf)
                prev_pieces = last_piece[min_start:end].ravel()[edges]
                path_scores[
                    edges[~self._merge_order.allows(prev_pieces, candidates[edges])]
                ] = -np.inf
            best_offsets = path_scores.reshape(-1, n_words).argmax(axis=0)
            best_edges = best_offsets * n_words + word_indices
            best_scores[end], last_piece[end] = (
                path_scores[best_edges],
                candidates[best_edges],
            )
            backpointers[end] = min_start + best_offsets

        pieces = np.full((length, n_words), NO_PIECE, np.int32)
        ends = np.full(n_words, length)
        while len(word_indices):
            starts = backpointers[ends, word_indices]
            pieces[starts, word_indices] = last_piece[ends, word_indices]
            word_indices = word_indices[starts > 0]
            ends = starts[starts > 0]
        return pieces


def _hash(text: str) -> int:
    """Compute a polynomial rolling hash modulo ``2**64``.

    The hash of ``a + b`` is ``_hash(a) * _HASH_MULTIPLIER ** len(b) + _hash(b)``.
    """
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * _HASH_MULTIPLIER % 2**64
    return value
