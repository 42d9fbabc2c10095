import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import EDGE_CASE_ROWS, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillworks.llm import queries
from tillworks.llm.piece_model import PieceModel
from tillworks.llm.pieces import decode_documents, encode_documents, piece_codec
from tillworks.llm.tokenizer_files import tokenizer_path

MODEL_FILE = "piece_bpe_32k.model"
# Protobuf fragments that each override one setting when appended to a serialized model.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"
WITHOUT_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"


@pytest.fixture(scope="module")
def content():
    return tokenizer_path(MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


def expected_rows(processor, rows):
    encoded = processor.encode([text or "" for _, text in rows])
    return [(row[0], ids, len(ids), True) for row, ids in zip(rows, encoded)]


def test_query_matches_sentencepiece(spark, corpus, library):
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    assert_same_rows(
        collect_sorted_rows(queries.sentence_pieces(spark, corpus)),
        expected_rows(library, rows),
    )


def test_edge_case_rows_round_trip(odd_docs, library):
    encoded_df = encode_documents(odd_docs, tokenizer_path(MODEL_FILE))
    assert_same_rows(
        collect_sorted_rows(encoded_df), expected_rows(library, EDGE_CASE_ROWS)
    )
    decoded_df = decode_documents(
        with_conflicting_columns(encoded_df), tokenizer_path(MODEL_FILE)
    )
    assert_same_rows(
        collect_sorted_rows(decoded_df),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_concatenated_pieces_and_repeated_characters_follow_bpe_merges(
    content, library
):
    rng = random.Random(1)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(30_000)]
    texts += [
        pattern * repeats
        for pattern in (" ", "-", "=", "a", "ab", ". ")
        for repeats in range(70)
    ]
    assert piece_codec(content).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.text() | st.text("ab e\n.é▁"), min_size=1, max_size=8))
def test_encoding_matches_sentencepiece_on_arbitrary_text(content, library, texts):
    codec = piece_codec(content)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_unigram_model_selects_highest_scoring_segmentation(content, library):
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, len(library))
    }

    def compute_viterbi_score(text):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -1e30)
                    for start in range(end)
                )
            )
        return best_scores[-1]

    texts = ["unbelievably", "internationalisation", "two words", "ooooooh"]
    paths = piece_codec(content + AS_UNIGRAM).encode(pa.array(texts)).to_pylist()
    assert library.decode(paths) == texts
    expected = [compute_viterbi_score(f" {text}".replace(" ", "▁")) for text in texts]
    assert [sum(map(library.get_score, path)) for path in paths] == expected


def test_model_with_normalization_matches_sentencepiece(content):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model_proto = content + normalizer.serialized_model_proto()
    processor = SentencePieceProcessor(model_proto=model_proto)
    codec = piece_codec(model_proto)
    texts = ["  ﬁve   Ｗｉｄｅ\twords ", "   ", ""]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert codec.decode(ids).to_pylist() == [b"five Wide words", b"", b""]


def test_consecutive_unknown_characters_become_one_token_without_byte_fallback(content):
    # The last field of each byte piece is its type; change it from BYTE to CONTROL.
    model_proto = (
        content.replace(b"\x00\x00\x18\x06", b"\x00\x00\x18\x03")
        + WITHOUT_BYTE_FALLBACK
    )
    texts = ["a\U0001fae8\U0001fae9b \U0001fae8", "\n\n", "\n", ""]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert piece_codec(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_decodes_null_control_and_invalid_ids(spark, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, *hello_ids, 2]),
        (3, [*hello_ids, None, 99999]),
        (4, [lead_byte_id]),
    ]
    encoded_df = create_df(spark, rows, "doc_id long, piece_ids array<int>")
    decoded_df = decode_documents(encoded_df, tokenizer_path(MODEL_FILE))
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, "Hello"),
        (3, "Hello ⁇  ⁇ "),
        (4, "�"),
    ]


def test_rejects_unsupported_model_type(content):
    with pytest.raises(ValueError, match="Only unigram and BPE"):
        PieceModel.parse(content + AS_WORD_MODEL)


def test_empty_input_returns_empty_result(no_docs):
    encoded_df = encode_documents(no_docs, tokenizer_path(MODEL_FILE))
    assert decode_documents(encoded_df, tokenizer_path(MODEL_FILE)).isEmpty()
