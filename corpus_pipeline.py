"""Pipeline that turns raw documents into a training mix of SentencePiece token IDs.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the columns of ``docs``. Handling of nulls, ties, duplicate rows
and empty tables is defined by each stage's operator.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.language_id import fit_language_identifier
from tillworks.llm.mixing import round_robin_weights, plan_mix
from tillworks.llm.pieces import encode_documents
from tillworks.llm.pii import replace_personal_data
from tillworks.llm.settings import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_table,
    get_surrogate_key,
)
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.llm.tokenizer_files import tokenizer_path
from tillworks.session import get_session
from tillworks.storage.scratch import clear_scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus."""
    return fit_language_identifier(docs).keep_identified(docs, min_score=0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates, keeping all rows and updating ``n_chars`` if present."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return replace_personal_data(docs, get_surrogate_key(spark), length_column)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source towards its weight. Repeated documents keep their IDs."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), max_repeats=3).sample(
        docs
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of SentencePiece token IDs per input row. Null text yields no tokens."""
    return encode_documents(docs, tokenizer_path(PIECE_MODEL))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a mix of piece ids."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = get_session("corpus-pipeline")
    try:
        run(spark, args.tables).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
