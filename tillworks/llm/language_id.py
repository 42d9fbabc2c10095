"""Identify languages using sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training documents. The weights are fitted on a bounded
sample, part of which is held out for temperature calibration. Model size is bounded by
`NUM_BUCKETS` times the number of languages, and prediction requires no shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import to_struct_array, offsets_to_segment_ids
from tillworks.llm.calibration import fit_temperature, log_softmax
from tillworks.llm.ftrl import FtrlOptimiser
from tillworks.llm.sampling import balanced_sample
from tillworks.llm.texts import extract_letters
from tillworks.llm.tfidf import VECTOR_TYPE, SparseRows, inverse_document_frequencies
from tillworks.llm.workers import apply_text_udf

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
NUM_BUCKETS = 2**BUCKET_BITS

_CALIBRATION_STRIDE = 5
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model returned by `fit_language_identifier`.

    ``weights`` has one row per language. ``places`` maps each hash bucket to its column in
    ``weights``; buckets with no nonzero weight share an all-zero column.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    temperature: float
    log_priors: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row of ``docs``.

        Texts that are null or contain no letters get `UNDETERMINED` with score 0, as do all texts
        if the model has no languages. Ties go to the language that sorts first. Duplicate rows and
        rows with a null id each get a prediction. Empty input produces empty output.
        """
        prediction = self._guesses(docs.sparkSession).alias("guess")
        return docs.select("doc_id", prediction).select("doc_id", "guess.*")

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

        Texts with no letters are always dropped. If the model has no languages and ``languages``
        is None, there is nothing to filter on, so all other rows are kept.
        """
        if not self.languages and languages is None:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        prediction = self._guesses(docs.sparkSession)
        allowed = list(self.languages if languages is None else languages)
        return docs.filter(
            prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
        )

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text."""
        names = np.array([*self.languages, UNDETERMINED], object)
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = _remap_features(count_grams(texts).tf_idf(self.idf), self.places)
            logits = vectors.times(self.weights) / self.temperature + self.log_priors
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            labels = np.where(has_letter, logits.argmax(axis=1), labels)
            scores = np.where(
                has_letter, np.exp(log_softmax(logits).max(axis=1)), scores
            )
        return to_struct_array(
            lang_pred=pa.array(names[labels], pa.string()), score=scores
        )

    def _guesses(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        return_type = "struct<lang_pred: string, score: double>"
        return apply_text_udf(
            spark, lambda texts: broadcast_model.value.guess(texts), return_type
        )


def fit_language_identifier(
    docs: DataFrame,
    max_examples: int = 4_000,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> LanguageIdentifier:
    """Fit a language identifier on the rows with non-null ``text`` and ``lang``.

    The weights are fitted on at most ``max_examples`` distinct, untruncated texts, balanced across
    languages. Language frequencies are applied afterwards as a prior. Raises `ValueError` if there
    are more than `tillworks.llm.sampling.MAX_LABELS` languages.
    """
    labelled = docs.select("lang", "text").dropna()
    idf = inverse_document_frequencies(labelled, count_grams, NUM_BUCKETS)
    sample = balanced_sample(labelled, "lang", "text", max_examples)

    def vectorise(texts: pa.Array) -> pa.Array:
        return count_grams(texts).tf_idf(idf).to_arrow()

    vector = apply_text_udf(docs.sparkSession, vectorise, VECTOR_TYPE).alias("vector")
    collected = sample.rows.orderBy("draw", "lang").select("lang", vector).toArrow()
    languages = tuple(sorted(collected["lang"].unique().to_pylist()))
    labels = np.array(
        [languages.index(name) for name in collected["lang"].to_pylist()], np.int64
    )
    examples = SparseRows.from_arrow(collected["vector"])
    seen_buckets = np.flatnonzero(np.bincount(examples.features))
    examples = _remap_features(examples, _build_bucket_index(seen_buckets))

    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_idx = np.flatnonzero(~is_holdout)
    holdout_idx = np.flatnonzero(is_holdout)
    weights = optimiser.fit(
        examples.take(train_idx), labels[train_idx], len(languages), len(seen_buckets)
    )
    temperature = fit_temperature(
        examples.take(holdout_idx).times(weights), labels[holdout_idx]
    )

    has_weight = weights.any(axis=0)
    return LanguageIdentifier(
        languages,
        idf,
        places=_build_bucket_index(seen_buckets[has_weight]),
        weights=np.pad(weights[:, has_weight], ((0, 0), (0, 1))),
        temperature=temperature,
        log_priors=np.log([sample.weights[name] for name in languages]),
    )


def count_grams(texts: pa.Array) -> SparseRows:
    """Count each text's character n-grams (letters and word boundaries) by hash bucket."""
    codes, offsets = extract_letters(texts)
    # 32-bit keys sort twice as fast and are wide enough unless the batch is very large.
    key_type = np.min_scalar_type((len(texts) + 1) * NUM_BUCKETS)
    row_prefixes = offsets_to_segment_ids(offsets).astype(key_type) << BUCKET_BITS
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[shift:]) * _HASH_MULTIPLIER
        is_same_text = row_prefixes[: len(hashes)] == row_prefixes[shift:]
        keys.append((row_prefixes[shift:] | hashes >> (32 - BUCKET_BITS))[is_same_text])
    return SparseRows.count(np.concatenate(keys), len(texts), NUM_BUCKETS)


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its index in ``buckets``, or to ``len(buckets)`` if absent."""
    bucket_index = np.full(NUM_BUCKETS, len(buckets), np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _remap_features(rows: SparseRows, bucket_index: np.ndarray) -> SparseRows:
    return SparseRows(rows.offsets, bucket_index.take(rows.features), rows.values)
