"""Score toxicity with k-nearest neighbours, returning the nearest labelled examples as evidence.

A few words can make a long text toxic, so cosine similarity over all words would match on topic
instead. The TF-IDF vectors are therefore restricted to discriminative terms (Yang and Pedersen,
"A Comparative Study on Feature Selection in Text Categorization", 1997). The nearest examples by
exact cosine similarity cast similarity-weighted votes. A sigmoid fitted on the examples'
leave-one-out votes calibrates the result to a probability.

The index holds the discriminative terms of at most ``max_examples`` texts. Scoring needs no shuffle.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tillworks.llm.block_max import BlockMaxIndex
from tillworks.llm.calibration import fit_sigmoid, sigmoid
from tillworks.llm.sampling import balanced_sample
from tillworks.llm.texts import extract_alphabetic_words
from tillworks.llm.tfidf import VECTOR_TYPE, SparseRows, inverse_document_frequencies
from tillworks.llm.workers import apply_text_udf, sanitise_text
from tillworks.storage.scratch import materialize

_SCORE_TYPE = "struct<score: double, evidence: array<struct<example_id: long, toxic: int, cosine: double>>>"
_SKETCH_SHINGLES = 16
# Minimum toxic-to-clean rate ratio for a term. In large samples even a weak effect is significant.
_MIN_LIFT = 4
# Pseudocount added to each class's votes, so that a few distant neighbours have little effect.
_PRIOR_VOTE = 0.5
# Cosine similarity over few terms is noisy. A text with this many terms gets a weight of 0.5.
_HALF_CONFIDENCE_TERMS = 5


@dataclass(frozen=True)
class ToxicityScorer:
    """A fitted k-nearest-neighbour model, as returned by `fit_toxicity_scorer`."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    trust: np.ndarray
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the probability ``score`` and ``evidence`` for each row of ``docs``.

        The evidence lists the nearest examples by descending similarity, then ascending id. A text
        with no discriminative terms, such as a null or empty one, has no evidence and scores the
        toxicity rate of such texts among the examples. Duplicate rows and rows with a null id are
        preserved. Empty input returns an empty result.
        """
        spark = docs.sparkSession
        broadcast_scorer = spark.sparkContext.broadcast(self)
        rating = apply_text_udf(
            spark, lambda texts: broadcast_scorer.value.rate(texts), _SCORE_TYPE
        )
        return docs.select("doc_id", rating.alias("rating")).select(
            "doc_id", "rating.*"
        )

    def rate(self, texts: pa.Array) -> pa.StructArray:
        vectors = count_terms(texts, self.terms).tf_idf(self.idf)
        nearest = self.index.search(vectors, self.neighbours)
        is_hit = nearest.filled
        evidence = to_struct_array(
            example_id=self.example_ids[nearest.ids[is_hit]],
            toxic=self.is_toxic[nearest.ids[is_hit]].astype(np.int32),
            cosine=nearest.scores[is_hit].clip(max=1),
        )
        margins = self.margins(vectors, nearest.ids, nearest.scores)
        return to_struct_array(
            score=sigmoid(self.slope * margins + self.intercept),
            evidence=to_list_array(lengths_to_offsets(is_hit.sum(axis=1)), evidence),
        )

    def margins(
        self,
        vectors: SparseRows,
        neighbour_indices: np.ndarray,
        similarities: np.ndarray,
    ) -> np.ndarray:
        """Return the log odds of the weighted neighbour votes for each vector."""
        # Unfilled neighbour slots hold an index past the last example.
        is_toxic = np.append(self.is_toxic, False).take(neighbour_indices, mode="clip")
        confidence = (
            np.append(self.trust, 0).take(neighbour_indices, mode="clip")
            * _confidence_weights(vectors)[:, None]
        )
        votes = similarities * confidence
        toxic_votes = (votes * is_toxic).sum(axis=1)
        clean_votes = (votes * ~is_toxic).sum(axis=1)
        return np.log((toxic_votes + _PRIOR_VOTE) / (clean_votes + _PRIOR_VOTE))


def fit_toxicity_scorer(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    min_association: float = 10.83,
    n_neighbours: int = 30,
) -> ToxicityScorer:
    """Fit a scorer on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` full texts are sampled as examples, half from each class. A word is
    selected as a feature if it is far more common in toxic examples and its G statistic is at least
    ``min_association``; the default corresponds to p = 0.001. Document frequencies are computed
    over all rows of ``docs``.

    Null labels and labels with no matching document are ignored. A document with conflicting labels
    is treated as toxic. If there are no examples, every score is 0.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = balanced_sample(valid_labels, "toxic", "doc_id", max_examples)
    examples = _deduplicate_examples(docs, sample.rows)
    terms = _select_discriminative_terms(examples, min_association)
    idf = inverse_document_frequencies(
        docs, partial(count_terms, terms=terms), len(terms)
    )

    def vectorise(texts: pa.Array) -> pa.Array:
        return count_terms(texts, terms).tf_idf(idf).to_arrow()

    vector = apply_text_udf(docs.sparkSession, vectorise, VECTOR_TYPE).alias("vector")
    example_table = (
        examples.select("doc_id", "toxic", vector).toArrow().sort_by("doc_id")
    )
    vectors = SparseRows.from_arrow(example_table["vector"])
    scorer = ToxicityScorer(
        terms,
        idf,
        BlockMaxIndex(vectors, len(terms)),
        example_ids=example_table["doc_id"].to_numpy().astype(np.int64),
        is_toxic=example_table["toxic"].to_numpy() == 1,
        trust=_confidence_weights(vectors),
        neighbours=n_neighbours,
    )
    return _calibrate(scorer, vectors, sample.weights)


def count_terms(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Count case-insensitive occurrences of ``terms`` among the alphabetic words of each text."""
    words = extract_alphabetic_words(texts)
    features = (
        pc.index_in(words.distinct, terms).fill_null(-1).to_numpy()[words.indices]
    )
    is_term = features >= 0
    flat_indices = (
        offsets_to_segment_ids(words.offsets)[is_term].astype(np.int64) * len(terms)
        + features[is_term]
    )
    return SparseRows.count(flat_indices, len(texts), len(terms))


def _confidence_weights(vectors: SparseRows) -> np.ndarray:
    n_terms = np.diff(vectors.offsets)
    return n_terms / (n_terms + _HALF_CONFIDENCE_TERMS)


def _deduplicate_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return the sampled texts and their ``words``, dropping near-duplicates of earlier examples.

    A heavily duplicated text would make all its words look discriminative and vote multiple times.
    """

    def split_words(texts: pa.Array) -> pa.Array:
        words = extract_alphabetic_words(texts)
        return to_list_array(words.offsets, words.distinct.take(words.indices))

    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    texts = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy("doc_id", "toxic")
    texts = texts.agg(F.max("text").alias("text"))
    texts = texts.withColumn(
        "words", apply_text_udf(docs.sparkSession, split_words, "array<string>")
    )
    shingles = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    sketch = F.slice(F.array_distinct(F.sort_array(shingles)), 1, _SKETCH_SHINGLES)
    examples = texts.withColumns({"sketch": sketch, "words": F.array_distinct("words")})
    examples = materialize(examples)

    hashes = examples.select("doc_id", "toxic", F.explode("sketch").alias("shingle"))
    first_occurrences = hashes.groupBy("toxic", "shingle").agg(
        F.min("doc_id").alias("doc_id")
    )
    new_shingle_counts = F.broadcast(
        materialize(first_occurrences.groupBy("doc_id").count())
    )
    is_original = 2 * F.coalesce("count", F.lit(0)) >= F.size("sketch")
    return examples.join(new_shingle_counts, "doc_id", "left").filter(is_original)


def _select_discriminative_terms(
    examples: DataFrame, min_association: float
) -> pa.Array:
    def sum_xlogx(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count)).otherwise(0.0) for count in counts
        )

    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    total_toxic = F.lit(n_toxic)
    total_clean = F.lit(n_examples - n_toxic)
    toxic_count = F.sum("toxic")
    clean_count = F.count("*") - F.sum("toxic")
    g_statistic = 2 * (
        sum_xlogx(
            toxic_count,
            clean_count,
            total_toxic - toxic_count,
            total_clean - clean_count,
            F.lit(n_examples),
        )
        - sum_xlogx(F.count("*"), n_examples - F.count("*"), total_toxic, total_clean)
    )
    occurrences = examples.select("toxic", F.explode("words").alias("term"))
    meets_min_lift = (
        toxic_count * total_clean >= _MIN_LIFT * clean_count * total_toxic
    ).alias("leans_toxic")
    term_stats = occurrences.groupBy("term").agg(
        g_statistic.alias("association"), meets_min_lift
    )
    selected_terms = term_stats.filter(
        F.col("leans_toxic") & (F.col("association") >= min_association)
    )
    sorted_terms = selected_terms.toArrow().sort_by(
        [("association", "descending"), ("term", "ascending")]
    )
    return sorted_terms["term"].combine_chunks().cast(pa.string())


def _calibrate(
    scorer: ToxicityScorer, vectors: SparseRows, class_weights: dict[int, float]
) -> ToxicityScorer:
    if len(vectors) == 0:
        return replace(scorer, intercept=-math.inf)
    nearest = scorer.index.search(vectors, scorer.neighbours + 1)
    is_left_out = nearest.ids == np.arange(len(vectors))[:, None]
    is_left_out[:, -1] |= ~is_left_out.any(axis=1)
    margins = scorer.margins(vectors, nearest.ids, nearest.scores * ~is_left_out)
    slope, intercept = fit_sigmoid(margins, scorer.is_toxic)

    # Balanced sampling overrepresents the minority class, so restore the original class prior.
    clean_weight = class_weights.get(0, 1.0)
    toxic_weight = class_weights.get(1, 1.0)
    return replace(
        scorer, slope=slope, intercept=intercept + math.log(toxic_weight / clean_weight)
    )
