"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = """
    row score digest size draw node root count words number kind value target weight slice shard
    block fingerprint identity guess rating encoded toxic n_tokens component_id replacements
    held_out predicted lang_pred rank query_id kept taken copies
""".split()

LONG_TEXT = " ".join(f"word{i * i % 9973}" for i in range(200_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "two  words",
    "  leading and trailing  ",
    "ÄÖÜ É ß İ stay as they are, A-Z do not",
    "no break and　other spaces   here",
    "日本語のテキスト 😀👩‍👩‍👧 \x00 mixed",
    "it's <|endoftext|> and  <|endoftext|>\n\n <s> <0x41> specials",
    "12345 67.89 !!! ???",
    "a" * 700 + " " * 70 + "b",
    LONG_TEXT,
]
# Includes a duplicate row, a duplicate ID, a duplicate text and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "Two Words"),
    (5, "another"),
    (90, "one"),
    (None, "no id"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = ((*row, None, None)[:4] for row in rows)
    with_lengths = [(*row, None if row[1] is None else len(row[1])) for row in padded]
    return create_df(spark, with_lengths, DOCUMENT_SCHEMA)


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "vec_id long, embedding array<float>")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    new_names = (
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    )
    return df.withColumns({name: F.lit("clash") for name in new_names})


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pyarrow.parquet.read_table(Path(data_dir, f"{table}.parquet"))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def query_embeddings(embeddings_df: DataFrame, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("embeddings", embeddings_df.toArrow())
    return connection.sql(sql).fetchall()


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )
