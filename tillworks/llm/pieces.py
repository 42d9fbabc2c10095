"""Encode documents as SentencePiece ids and decode them again, without a shuffle.

Texts are split at boundaries that no piece can span, mostly between words. Each distinct word in
a slice is segmented once, by `tillworks.llm.viterbi`. The SentencePiece library is used only to
apply the model's normalisation rules.
"""

from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillworks.llm.arrays import (
    to_list_array,
    to_struct_array,
    get_list_offsets,
    lengths_to_offsets,
    segment_sums,
)
from tillworks.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from tillworks.llm.texts import code_points, split_before, from_bytes, utf8_bytes
from tillworks.llm.tokenizer_files import read_tokenizer
from tillworks.llm.viterbi import NO_PIECE, Segmenter
from tillworks.llm.workers import apply_text_udf, ship_library

_SLICE_BYTES = 4 * 2**20


def encode_documents(docs: DataFrame, model_file: Path | str) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip`` for each row of ``docs``.

    The ids cover the whole text, without BOS or EOS tokens. ``round_trip`` is true if they decode
    to exactly the original text; normalisation is lossy, and U+2581 is read as a space. Null text
    is treated as empty and has no pieces. Ties between unigram paths are broken in favour of the
    longer last piece. Duplicate rows and rows with a null id are preserved, and empty input
    produces empty output.
    """
    model = _broadcast_model(docs.sparkSession, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        codec = piece_codec(model.value)
        ids = codec.encode(texts)
        round_trip = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
        return to_struct_array(
            piece_ids=ids,
            n_pieces=np.diff(get_list_offsets(ids)),
            round_trip=round_trip,
        )

    return_type = "struct<piece_ids: array<int>, n_pieces: long, round_trip: boolean>"
    encoded = apply_text_udf(docs.sparkSession, encode, return_type, _SLICE_BYTES)
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, model_file: Path | str) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    A row with no ids decodes to an empty string, and control pieces are skipped. Null and
    out-of-range ids map to the unknown piece. Byte pieces that form invalid UTF-8 become U+FFFD.
    """
    model = _broadcast_model(encoded.sparkSession, model_file)

    def decode(ids: pa.Array) -> pa.Array:
        return piece_codec(model.value).decode(ids)

    decoded = F.arrow_udf(decode, "binary")("piece_ids")
    return encoded.select(
        "doc_id", F.make_valid_utf8(decoded.cast("string")).alias("text")
    )


class PieceCodec:
    """Encodes and decodes batches of texts with a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self._model = PieceModel.parse(content)
        self._normaliser = SentencePieceProcessor(model_proto=content)
        self._surfaces = pa.array(
            [piece.surface for piece in self._model.pieces], pa.binary()
        )
        (self._unknown,) = self._model.ids(PieceType.UNKNOWN).values()
        byte_ids = self._model.ids(PieceType.BYTE)
        self._byte_pieces = np.array(
            [byte_ids[name] for name in sorted(byte_ids)], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = self._normaliser.normalize(texts.to_pylist())
        with_spaces = pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalised], pa.string()
        )
        data, offsets = utf8_bytes(with_spaces)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        words = split_before(data, offsets, self._can_cut[byte_pairs])
        pieces = self._encode_words(words.distinct).take(words.indices)
        ids = pieces.flatten().to_numpy()
        offsets = get_list_offsets(pieces)[words.offsets]
        if len(self._byte_pieces):
            return to_list_array(offsets, ids)
        # Without byte fallback, collapse consecutive unknown characters into one unknown piece.
        keep_mask = np.append(
            (ids != self._unknown) | (np.roll(ids, 1) != self._unknown), True
        )
        keep_mask[offsets] = True
        return to_list_array(
            lengths_to_offsets(segment_sums(keep_mask[:-1], offsets)),
            ids[keep_mask[:-1]],
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        data, offsets = utf8_bytes(self._surfaces.take(flat_ids))
        texts = from_bytes(data, offsets[get_list_offsets(ids)], pa.binary())
        if not self._model.drops_first_blank:
            return texts
        without_first_byte = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_first_byte, texts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        char_starts = np.flatnonzero(_is_utf8_start_byte(data))
        characters = code_points(data.tobytes().decode())
        pieces = self._segmenter.segment(
            characters, np.searchsorted(char_starts, offsets)
        )
        ids_by_byte = np.full(len(data), NO_PIECE, np.int32)
        ids_by_byte[char_starts] = pieces
        if len(self._byte_pieces):
            is_unknown = np.repeat(
                pieces == self._unknown, np.diff(char_starts, append=len(data))
            )
            ids_by_byte[is_unknown] = self._byte_pieces[data[is_unknown]]
        is_piece = ids_by_byte != NO_PIECE
        return to_list_array(
            lengths_to_offsets(segment_sums(is_piece, offsets)), ids_by_byte[is_piece]
        )

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    @cached_property
    def _can_cut(self) -> np.ndarray:
        """Lookup by byte pair: true if the second byte starts a character and no piece contains the pair."""
        table = np.tile(_is_utf8_start_byte(np.arange(256)), (256, 1))
        for text in map(str.encode, self._model.ids(PieceType.NORMAL)):
            table[list(text[:-1]), list(text[1:])] = False
        return table.ravel()


@lru_cache(maxsize=2)
def piece_codec(content: bytes) -> PieceCodec:
    """Return the codec for a serialised model, cached so that workers reuse its tables across tasks."""
    return PieceCodec(content)


def _broadcast_model(spark: SparkSession, model_file: Path | str) -> Broadcast:
    """Broadcast the model file, parsing it on the driver first to fail fast if it is unsupported."""
    content = read_tokenizer(model_file)
    PieceModel.parse(content)
    ship_library(spark)
    return spark.sparkContext.broadcast(content)


def _is_utf8_start_byte(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80
