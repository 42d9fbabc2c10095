import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, read_table_rows
from tests.support import assert_same_rows, data_files, collect_sorted_rows
from tillworks.llm import queries
from tillworks.llm.token_counts import count_tokens
from tillworks.llm.tokenizer_files import tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def reference_token_counts(name, rows):
    path = str(tokenizer_path(name))
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECES])
def test_edge_case_counts_match_reference_tokenizer(odd_docs, tmp_path, name):
    counts_df = count_tokens(odd_docs, tokenizer_path(name), str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(counts_df.drop("was_cached")),
        reference_token_counts(name, EDGE_CASE_ROWS),
    )


def test_query_counts_tokens_for_every_document(spark, corpus):
    counts_df = queries.token_counts(spark, corpus).drop("was_cached")
    expected = reference_token_counts(
        BYTE_BPE, read_table_rows(corpus, "documents", "doc_id", "text")
    )
    assert [dtype for _, dtype in counts_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(
        collect_sorted_rows(counts_df), [(*row, row[2] > 512) for row in expected]
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def get_cache_hits(rows, name=BYTE_BPE):
        counts_df = count_tokens(
            create_documents_df(spark, rows), tokenizer_path(name), str(tmp_path)
        )
        return dict(counts_df.select("doc_id", "was_cached").collect())

    def count_cache_entries():
        return spark.read.parquet(str(tmp_path)).count()

    assert not any(
        get_cache_hits([(1, "a b"), (2, "a b"), (3, None), (4, "")]).values()
    )
    assert count_cache_entries() == 2
    assert get_cache_hits([(5, "a b"), (6, "a  b")]) == {5: True, 6: False}
    assert count_cache_entries() == 3

    files_before = data_files(tmp_path)
    assert get_cache_hits([(7, "a  b"), (8, None)]) == {7: True, 8: True}
    assert data_files(tmp_path) == files_before
    assert get_cache_hits([(1, "a b")], PIECES) == {1: False}


def test_uses_cached_count_despite_duplicate_cache_entries(spark, tmp_path):
    docs = create_documents_df(spark, [(1, "a b")])
    tokenizer = tokenizer_path(BYTE_BPE)
    count_tokens(docs, tokenizer, str(tmp_path / "real"))
    modified_cache_df = spark.read.parquet(str(tmp_path / "real")).withColumn(
        "n_tokens", F.lit(2**40)
    )
    modified_cache_df.union(modified_cache_df).write.partitionBy("tokenizer").parquet(
        str(tmp_path / "altered")
    )
    counts_df = count_tokens(docs, tokenizer, str(tmp_path / "altered"))
    assert collect_sorted_rows(counts_df) == [(1, 3, 2**40, True)]


def test_replaces_invalid_utf8_bytes(spark, tmp_path):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    counts_df = count_tokens(docs, tokenizer_path(BYTE_BPE), str(tmp_path)).drop(
        "was_cached"
    )
    assert collect_sorted_rows(counts_df) == reference_token_counts(
        BYTE_BPE, [(1, "a�b")]
    )


def test_empty_input_returns_empty_result(no_docs, tmp_path):
    assert count_tokens(no_docs, tokenizer_path(BYTE_BPE), str(tmp_path)).isEmpty()
