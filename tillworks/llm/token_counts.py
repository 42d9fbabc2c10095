"""Count tokens per document, caching the counts so each text is encoded once per tokenizer.

The cache is a Parquet table of counts keyed by content digest and partitioned by tokenizer version.
A run joins its digests to it, encodes each uncached text once and appends the new counts. With few
cache misses, Spark broadcasts their digests and only the uncached texts are shuffled.
"""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.arrays import segment_sums
from tillworks.llm.texts import SPACE, split_before, utf8_bytes
from tillworks.llm.tokenizer_files import read_tokenizer
from tillworks.llm.workers import apply_text_udf, sanitise_text
from tillworks.operators.joins import splittable_join
from tillworks.storage.files import make_folder
from tillworks.storage.scratch import materialize

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32


@dataclass(frozen=True)
class TokenizerFile:
    library: str
    content: bytes

    @classmethod
    def read(cls, path: Path | str) -> "TokenizerFile":
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(f"{path} must end in one of {', '.join(_LIBRARIES)}.")
        return cls(_LIBRARIES[Path(path).suffix], read_tokenizer(path))

    @property
    def digest(self) -> str:
        """Cache key derived from the file content and the tokenizer library's name and version."""
        release = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()


def count_tokens(
    docs: DataFrame, tokenizer_file: Path | str, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each row of ``docs``.

    Counts match the tokenizer's own library on the full text, without added special tokens,
    truncation or padding. Texts are normalised only in ways that cannot change a count: null
    becomes the empty string (zero tokens), and invalid UTF-8 is replaced. Duplicate rows and
    rows with a null id are preserved. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_file)
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("doc_id", "digest", n_bytes))

    cached_counts = _read_cached_counts(spark, cache_dir, tokenizer)
    cache_misses = materialize(
        digests.select("digest").distinct().join(cached_counts, "digest", "anti")
    )
    if not cache_misses.isEmpty():
        # Deduplication runs map-side first, so a heavily duplicated text does not cause skew.
        distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
        _append_counts(
            distinct_texts.join(cache_misses, "digest", "semi"), cache_dir, tokenizer
        )

    counts = _read_cached_counts(spark, cache_dir, tokenizer)
    counts = counts.join(
        cache_misses.withColumn("missed", F.lit(True)), "digest", "left"
    )
    return splittable_join(digests, counts, ["digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens", F.isnull("missed").alias("was_cached")
    )


def _read_cached_counts(
    spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile
) -> DataFrame:
    """Read one cached count per digest, deduplicating rows appended by concurrent runs."""
    make_folder(spark, cache_dir)
    cache = spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir)
    tokenizer_counts = cache.filter(F.col("tokenizer") == tokenizer.digest)
    return tokenizer_counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _append_counts(texts: DataFrame, cache_dir: str, tokenizer: TokenizerFile) -> None:
    spark = texts.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        return pa.array(token_counter(broadcast_tokenizer.value)(batch), pa.int64())

    counts = texts.select(
        "digest",
        apply_text_udf(spark, count_batch_tokens, "long").alias("n_tokens"),
        F.lit(tokenizer.digest).alias("tokenizer"),
    )
    counts.write.mode("append").partitionBy("tokenizer").parquet(cache_dir)


@lru_cache(maxsize=1)
def token_counter(file: TokenizerFile) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that counts tokens per text. It is single-threaded to suit a Spark task."""
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content)
        return lambda texts: _lengths(
            processor.encode(texts.to_pylist(), num_threads=1)
        )

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_on_word_boundaries(tokenizer):
        return _CachedWordTokenCounter(tokenizer)
    return lambda texts: _encoded_lengths(tokenizer, texts.to_pylist())


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether a space after a visible character always starts a new token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


class _CachedWordTokenCounter:
    """Count tokens by summing per-word counts, most of which are already cached on the worker."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._seen: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(texts)
        prev_byte = np.roll(data, 1)
        second_prev_byte = np.roll(data, 2)
        # Neither visible ASCII nor the two-byte characters from U+00C0 upwards include whitespace.
        after_ascii = (prev_byte > SPACE) & (prev_byte < 0x7F)
        after_two_byte_char = (second_prev_byte >= 0xC3) & (second_prev_byte < 0xE0)
        words = split_before(
            data, offsets, (data == SPACE) & (after_ascii | after_two_byte_char)
        )
        return segment_sums(
            self._counts(words.distinct.to_pylist())[words.indices], words.offsets
        )

    def _counts(self, words: list[str]) -> np.ndarray:
        counts = np.array([self._seen.get(word, -1) for word in words], np.int64)
        cache_misses = np.flatnonzero(counts < 0)
        new_words = [words[index] for index in cache_misses]
        counts[cache_misses] = _encoded_lengths(self._tokenizer, new_words)
        if len(self._seen) < _MAX_CACHED_WORDS:
            new_entries = zip(new_words, counts[cache_misses].tolist())
            self._seen.update(
                entry
                for entry in new_entries
                if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return counts


def _encoded_lengths(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    return _lengths(tokenizer.encode_batch_fast(texts, add_special_tokens=False))


def _lengths(encodings: list) -> np.ndarray:
    return np.fromiter(map(len, encodings), np.int64, len(encodings))
