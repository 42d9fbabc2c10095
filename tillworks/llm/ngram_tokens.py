"""Tokenize a slice of texts into word ids and trigram keys for a language model."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.ngram_trie import WORD_BITS, WORD_MASK
from tillworks.llm.texts import EncodedWords, split_on_whitespace

# Special token ids precede the vocabulary. `RARE` represents all words below the minimum count.
START, END, RARE = range(3)
FIRST_WORD_ID = 3


class Tokens(NamedTuple):
    """Texts as a flat array of token ids, each text delimited by `START` and `END`.

    ``tail`` lists the distinct words with unresolved ids. Each has a placeholder id in ``ids``.
    """

    ids: np.ndarray
    tail: pa.Array


class Trigrams(NamedTuple):
    """Trigrams stored as their first two word ids packed into one integer, plus the third id."""

    pairs: np.ndarray
    thirds: np.ndarray

    def distinct(self) -> tuple["Trigrams", np.ndarray]:
        """Return the distinct trigrams in ascending order, and the inverse indices."""
        pairs, ranks = np.unique(self.pairs, return_inverse=True)
        keys, inverse = np.unique(ranks << WORD_BITS | self.thirds, return_inverse=True)
        return Trigrams(pairs[keys >> WORD_BITS], keys & WORD_MASK), inverse

    def counted(self) -> tuple["Trigrams", np.ndarray]:
        """Return the distinct trigrams in ascending order, and their counts."""
        pairs, ranks = np.unique(self.pairs, return_inverse=True)
        keys, counts = np.unique(ranks << WORD_BITS | self.thirds, return_counts=True)
        return Trigrams(pairs[keys >> WORD_BITS], keys & WORD_MASK), counts

    def renamed(self, id_map: np.ndarray) -> "Trigrams":
        pairs = (
            id_map[self.pairs >> WORD_BITS] << WORD_BITS
            | id_map[self.pairs & WORD_MASK]
        )
        return Trigrams(pairs, id_map[self.thirds])


def split_words(texts: pa.Array) -> EncodedWords:
    return split_on_whitespace(pc.ascii_lower(texts))


def tokenize(
    texts: pa.Array, head_words: pa.Array, head_ids: np.ndarray, first_placeholder: int
) -> Tokens:
    words = split_words(texts)
    # Build the hash table on the slice's words (the smaller side) and probe it with the head.
    head_indices = (
        pc.index_in(head_words, words.distinct)
        .fill_null(len(words.distinct))
        .to_numpy()
    )
    distinct_ids = np.full(len(words.distinct) + 1, RARE, np.int32)
    distinct_ids[head_indices] = head_ids
    tail_indices = np.flatnonzero(distinct_ids[:-1] == RARE)
    distinct_ids[tail_indices] = first_placeholder + np.arange(len(tail_indices))

    ids = distinct_ids[words.indices]
    token_ids = np.insert(
        ids, np.repeat(words.offsets, 2)[1:-1], np.tile([START, END], len(texts))
    )
    return Tokens(token_ids, words.distinct.take(tail_indices))


def dilate_mask(mask: np.ndarray) -> np.ndarray:
    return np.roll(mask, 1) | mask | np.roll(mask, -1)


def extract_centred_trigrams(ids: np.ndarray, mask: np.ndarray) -> Trigrams:
    """Return the trigram centred on each token selected by ``mask``.

    The array wraps around, so every text follows an `END` and precedes a `START`.
    """
    first_ids = np.roll(ids, 1)[mask].astype(np.int64)
    return Trigrams(first_ids << WORD_BITS | ids[mask], np.roll(ids, -1)[mask])
