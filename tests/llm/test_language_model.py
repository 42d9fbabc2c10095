import math
import random
from collections import Counter
from functools import partial
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_fold,
    reference_tokenize,
    generate_random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillworks.llm import language_model, queries
from tillworks.llm.elias_fano import EliasFano
from tillworks.llm.language_model import TrigramModel, train_trigram_model
from tillworks.llm.ngram_trie import PROBABILITIES, quantise
from tillworks.llm.packed_shuffle import Route

START, END, RARE = object(), object(), object()


class ReferenceTrigramModel:
    """Dictionary-based reference model. ``rounded`` mimics quantization of stored probabilities."""

    def __init__(
        self, texts, min_count=2, rounded=lambda p: PROBABILITIES[quantise(p)]
    ):
        self.words = Counter(
            token for text in texts for token in [*reference_tokenize(text), END]
        )
        self.total = self.words.total() + 0.1 * (len(self.words) + 1)
        self.least_count = min_count
        self.rounded = rounded
        self.rare = (
            sum(n + 0.1 for w, n in self.words.items() if self.name(w) is RARE) + 0.1
        )
        self.counts, self.spent = Counter(), Counter()
        for ids in (
            [START, *map(self.name, reference_tokenize(text)), END] for text in texts
        ):
            self.counts.update(
                [*zip(ids), *zip(ids, ids[1:]), *zip(ids, ids[1:], ids[2:])]
            )
        for ngram in self.counts:
            if len(ngram) > 1:
                self.spent[ngram[:-1]] += self.own(ngram)

    def name(self, word):
        return word if word is END or self.words[word] >= self.least_count else RARE

    def own(self, ngram):
        return (
            (self.counts[ngram] - 0.75) / self.counts[ngram[:-1]]
            if self.counts[ngram] > 1
            else 0
        )

    def alone(self, word):
        return (self.words[word] + 0.1) / self.total

    def probability(self, first, second, word):
        token = self.name(word)
        unigram_prob = self.rare / self.total if token is RARE else self.alone(word)
        discounted_probs = self.own((second, token)), self.own((first, second, token))
        bigram_term, trigram_term = (
            prob and self.rounded(prob) for prob in discounted_probs
        )
        bigram_prob = bigram_term + (1 - self.spent[second,]) * unigram_prob
        trigram_prob = (
            trigram_term + self.rounded(1 - self.spent[first, second]) * bigram_prob
        )
        return min(1, trigram_prob) * self.alone(word) / unigram_prob

    def base_figures(self, text):
        tokens = [*reference_tokenize(text), END]
        base_score = math.fsum(math.log10(self.alone(token)) for token in tokens)
        return len(tokens), sum(token in self.words for token in tokens), base_score

    def score(self, text):
        tokens = [*reference_tokenize(text), END]
        history = [None, START, *map(self.name, tokens)]
        return math.fsum(
            map(math.log10, map(self.probability, history, history[1:], tokens))
        )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in sorted(
            model.score(create_documents_df(spark, enumerate(texts))).collect()
        )
    ]


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus
):
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    reference = ReferenceTrigramModel(
        [text for doc_id, text in rows if assign_fold(doc_id, 10) != 0]
    )
    scores = queries.language_model_scores(spark, corpus).collect()
    assert {row.train_tokens for row in scores} == {reference.words.total()}
    assert_same_rows(
        [
            (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.base_score)
            for row in scores
        ],
        [
            (doc_id, assign_fold(doc_id, 10) == 0, *reference.base_figures(text))
            for doc_id, text in rows
        ],
    )
    held_out = [row for row in scores if row.held_out]
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


@mock.patch.object(language_model, "Route", partial(Route, fan_out=4))
def test_sharded_model_with_small_vocabulary_matches_reference(
    spark, odd_docs, tmp_path
):
    rng = random.Random(1)
    texts = [
        f"the {generate_random_text(rng, 60, 'a b c d')} of the of the"
        for _ in range(220)
    ]
    train_texts = [*texts[:200], *(text for _, text in EDGE_CASE_ROWS[:-5])]
    model = train_trigram_model(
        create_documents_df(spark, enumerate(train_texts)).repartition(3),
        str(tmp_path / "a model"),
        max_words=50,
        shard_tokens=500,
    )
    assert len(model.shards.first_keys) > 20 and len(model.vocabulary.words) <= 50

    reference = ReferenceTrigramModel(train_texts)
    rows = [*enumerate(texts[190:], 100), *EDGE_CASE_ROWS]
    docs = create_documents_df(spark, rows[:30]).unionByName(
        odd_docs, allowMissingColumns=True
    )
    expected = [
        (doc_id, *reference.base_figures(text), reference.score(text))
        for doc_id, text in rows
    ]
    loaded_model = TrigramModel.open(spark, str(tmp_path / "a model"))
    assert_same_rows(collect_sorted_rows(loaded_model.score(docs)), expected)


def test_preserves_ngrams_for_words_outside_broadcast_vocabulary(spark, tmp_path):
    train_texts = ["the the the the red fox runs", "the blue owl sleeps"] * 2 + ["once"]
    model = train_trigram_model(
        create_documents_df(spark, enumerate(train_texts)), str(tmp_path), max_words=1
    )
    texts = ["red fox runs", "red owl runs", "once unseen fox"]
    reference = ReferenceTrigramModel(train_texts)
    scores = score_texts(spark, model, texts)
    assert (
        scores == pytest.approx(list(map(reference.score, texts)))
        and scores[0] > scores[1]
    )


def test_preserves_ngrams_for_long_words(spark, tmp_path):
    ascii_word, multibyte_word = "x" * 49, "語" * 17
    train_texts = [f"see {ascii_word} now", f"read {multibyte_word} later"] * 3
    model = train_trigram_model(
        create_documents_df(spark, enumerate(train_texts)), str(tmp_path)
    )
    assert not {ascii_word, multibyte_word} & set(model.vocabulary.words.to_pylist())
    texts = [f"see {ascii_word} now", f"see {multibyte_word} now"]
    reference = ReferenceTrigramModel(train_texts)
    scores = score_texts(spark, model, texts)
    assert (
        scores == pytest.approx(list(map(reference.score, texts)))
        and scores[0] > scores[1]
    )


def test_conditional_probabilities_sum_to_one():
    rng = random.Random(2)
    texts = [generate_random_text(rng, 30, "a b c") for _ in range(30)]
    for model, tolerance in (ReferenceTrigramModel(texts, rounded=float), 1e-9), (
        ReferenceTrigramModel(texts),
        0.04,
    ):
        for context in (None, START), ("a", "b"), ("b", RARE), ("unseen", "c"):
            total = sum(
                model.probability(*context, word) for word in [*model.words, "unseen"]
            )
            assert total == pytest.approx(1, abs=tolerance)


def test_handles_empty_training_and_scoring_input(spark, no_docs, tmp_path):
    model = train_trigram_model(no_docs, str(tmp_path))
    scores_df = model.score(create_documents_df(spark, [(1, "two words"), (2, None)]))
    assert_same_rows(
        collect_sorted_rows(scores_df), [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    )
    assert model.score(no_docs).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**44), max_size=400), st.data())
def test_elias_fano_round_trips_values_and_finds_successors(numbers, data):
    values = np.array(sorted(numbers), np.int64)
    sequence = EliasFano.encode(values)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    extra_targets = data.draw(st.lists(st.integers(0, 2**45), min_size=1))
    targets = np.concatenate([values, values + 1, extra_targets])
    indices, is_equal = sequence.successor(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(3).integers(0, 512, 100_000))
    assert 64 * len(EliasFano.encode(values).words) / len(values) < 8 + 2.1
