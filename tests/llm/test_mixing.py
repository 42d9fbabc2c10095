import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_tokenize,
    read_table_rows,
)
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows
from tillworks.llm import queries
from tillworks.llm.mixing import round_robin_weights, fixed_weights, plan_mix


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        sources_over_cap = [
            source for source, target in targets.items() if target > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(allocation, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(reference_tokenize(text))
    for row in allocation:
        rows_by_source[row.source].append(row)
    expected = [(doc_id, len(reference_tokenize(text))) for doc_id, text, _ in rows]
    assert_same_rows([(row.doc_id, row["size"]) for row in allocation], expected)
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2 + 0.5
        )
        assert all(
            row.taken == row.copies * row["size"] and row.copies <= 3
            for row in source_rows
        )


def test_query_meets_source_targets_within_tolerance(spark, corpus):
    allocation_df = queries.source_mix(spark, corpus)
    assert allocation_df.columns[:5] == [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ]
    rows = read_table_rows(corpus, "documents", "doc_id", "text", "source")
    assert_meets_targets(allocation_df.collect(), rows)
    assert "Python" not in get_final_plan(allocation_df)


def test_small_sources_are_capped_and_skewed_source_meets_target(spark):
    rng = random.Random(1)
    counts = {"Z": 30_000, "a": 10, "b": 2_000, "é": 4_000, None: 3_000}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, "w " * rng.randint(0, 4), source) for i, source in enumerate(sources)]
    rows += [(-1, None, "wordless"), (None, "no id", "b")]
    docs = create_documents_df(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    assert_meets_targets(
        plan_mix(docs, round_robin_weights((1, 2, 3))).allocation().collect(), rows
    )


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(i, "a b c", None, "xyz"[i % 3]) for i in range(600)]
    )
    weights = fixed_weights({"x": 3, "y": 1})
    mix = plan_mix(docs, weights, budgets=(0.2, 1))
    small_sample, large_sample = (
        Counter(row.doc_id for row in mix.sample(docs, b).collect()) for b in (0.2, 1)
    )
    assert small_sample <= large_sample
    assert Counter(doc_id % 3 for doc_id in small_sample.elements()) == {0: 90, 1: 30}
    assert Counter(doc_id % 3 for doc_id in large_sample.elements()) == {0: 450, 1: 150}
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), weights).allocation()
    ) == collect_sorted_rows(mix.allocation())
    with pytest.raises(ValueError, match="planned for"):
        mix.allocation(0.5)


def test_sampling_preserves_edge_case_rows_and_schema(odd_docs):
    mix = plan_mix(odd_docs, round_robin_weights((1, 2, 3)))
    assert_meets_targets(
        mix.allocation().collect(), [(*row, None) for row in EDGE_CASE_ROWS]
    )
    assert mix.sample(odd_docs).dtypes == odd_docs.dtypes
    assert collect_sorted_rows(mix.sample(odd_docs)) == collect_sorted_rows(odd_docs)


def test_empty_input_returns_empty_mix(no_docs):
    mix = plan_mix(no_docs, round_robin_weights((1, 2, 3)))
    assert mix.allocation().isEmpty() and mix.sample(no_docs).isEmpty()
