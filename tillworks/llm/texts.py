"""Split batches of texts into words and letters without creating a Python object per word."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import get_list_offsets, lengths_to_offsets, segment_sums

SPACE = ord(" ")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch: distinct words, their indices and per-text offsets."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. ``texts`` must have no nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from bytes and offsets. Inverse of `utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def split_before(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> EncodedWords:
    """Split texts before each marked byte. Concatenating the words restores the texts exactly."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode_words(
        from_bytes(data, boundaries, pa.string()), np.searchsorted(boundaries, offsets)
    )


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return _dictionary_encode_words(
        words.filter(is_nonempty),
        lengths_to_offsets(segment_sums(is_nonempty, get_list_offsets(parts))),
    )


def extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters of the texts as code points, with per-text offsets.

    Each text is padded with a space at both ends, and each run of non-letters collapses to one
    space. Combining marks count as letters, since many scripts use them for vowels.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))
    codes = _build_lowercase_table().take(code_points("".join(padded)))
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    return codes[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def extract_alphabetic_words(texts: pa.Array) -> EncodedWords:
    """Extract each run of letters as a lowercase word."""
    codes, offsets = extract_letters(texts)
    joined = codes.tobytes().decode("utf-32-le")
    cleaned = [joined[start:stop] for start, stop in zip(offsets, offsets[1:])]
    return split_on_whitespace(pa.array(cleaned, pa.string()))


def _dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


@cache
def _build_lowercase_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
