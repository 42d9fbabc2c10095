"""Queries that run each operator with production settings, given a session and a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Queries
that train a model select a holdout set by a checksum of the document id and flag it in the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.grid_join import find_near_duplicate_vectors
from tillworks.llm.language_id import fit_language_identifier
from tillworks.llm.language_model import train_trigram_model
from tillworks.llm.mixing import round_robin_weights, plan_mix
from tillworks.llm.pieces import encode_documents
from tillworks.llm.pii import list_replacements
from tillworks.llm.settings import (
    COUNTING_TOKENIZER,
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_table,
    get_surrogate_key,
)
from tillworks.llm.simhash import find_near_duplicate_groups
from tillworks.llm.token_counts import count_tokens
from tillworks.llm.tokenizer_files import tokenizer_path
from tillworks.llm.top_k import nearest_by_inner_product
from tillworks.llm.toxicity import fit_toxicity_scorer
from tillworks.storage.scratch import scratch_path


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document. Pass ``cache_dir`` to reuse counts across runs."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        cache_dir or scratch_path(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their offsets."""
    replaced = list_replacements(
        read_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    n_replaced = F.size("replacements").cast("long").alias("n_replaced")
    return replaced.select("doc_id", "text", n_replaced, "replacements")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the labelled examples that support it."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    scorer = fit_toxicity_scorer(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = scorer.score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors, is_query=F.col("vec_id") % 100 == 0, k=10, scale=1024
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings, linking pairs with a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and its probability."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = fit_language_identifier(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, round_robin_weights(SOURCE_WEIGHTS), max_repeats=3
    ).allocation()


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=10)
    model = train_trigram_model(docs.filter(~held_out), scratch_path(spark, "trigrams"))
    train_tokens = (
        F.lit(model.vocabulary.train_tokens).cast("long").alias("train_tokens")
    )
    count_columns = "n_tokens", "n_known", train_tokens
    scores = model.score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and group, linking pairs within a Hamming distance of 3."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids are in no fold, so are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
