import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_tokenize,
    generate_random_text,
    read_table_rows,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_sorted_rows,
)
from tillworks.llm import queries, simhash
from tillworks.llm.components import EDGE_SCHEMA, UnionFind, label_components


def reference_fingerprint(text):
    words = reference_tokenize(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, distance):
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    values = np.array(list(fingerprints), np.uint64)
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for fp in fingerprints:
        for neighbor in values[
            np.bitwise_count(values ^ np.uint64(fp)) <= distance
        ].tolist():
            if components[fp] is not components[neighbor]:
                merged = components[fp] | components[neighbor]
                components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components({fp for _, fp in doc_fingerprints}, distance=3)
    component_ids = {}
    for doc_id, fp in sorted(row for row in doc_fingerprints if row[0] is not None):
        component_ids.setdefault(components[fp], doc_id)
    return [
        (doc_id, fp, component_ids.get(components[fp]))
        for doc_id, fp in doc_fingerprints
    ]


def as_signed(fingerprints):
    return sorted(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())


def flip_random_bits(rng, fingerprint, count):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_query_matches_brute_force(spark, large_corpus):
    expected = reference_groups(
        read_table_rows(large_corpus, "documents", "doc_id", "text")
    )
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(expected)
    )
    groups_df = queries.simhash_duplicates(spark, large_corpus)
    assert groups_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert_same_rows(
        collect_sorted_rows(groups_df),
        [(doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected],
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    groups = collect_sorted_rows(simhash.find_near_duplicate_groups(odd_docs))
    assert_same_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in groups],
        reference_groups(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_components_match_brute_force_at_each_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        fp = rng.getrandbits(64)
        fingerprints |= {
            fp,
            flip_random_bits(rng, fp, distance),
            flip_random_bits(rng, fp, distance + 1),
        }
    # Add enough fingerprints with identical low bits that verification spans multiple tiles.
    fingerprints |= {rng.getrandbits(22) << 42 | 12345 for _ in range(1300)}

    nodes_df = create_df(spark, [(fp,) for fp in as_signed(fingerprints)], "node long")
    union_find = UnionFind()
    for edge in simhash.link_fingerprints(nodes_df, distance).collect():
        union_find.link(np.array([edge.node]), np.array([edge.root]))
    components = (
        as_signed(component)
        for component in set(brute_force_components(fingerprints, distance).values())
    )
    expected = {fp: component[0] for component in components for fp in component[1:]}
    assert dict(union_find.stars().T.tolist()) == expected


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges_df = create_df(spark, zip(chain, chain[1:]), EDGE_SCHEMA)
    nodes_df = create_df(
        spark, [(i, 1000 - i) for i in range(301)], "node long, first_id long"
    )
    labels_df = label_components(nodes_df, edges_df, links_per_task=40).select(
        "node", "component_id"
    )
    assert dict(labels_df.collect()) == dict.fromkeys(range(300), 701) | {300: 700}


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (generate_random_text(rng, 3000) for _ in range(3))
    rows = [
        (7, text_a, "xx", "b"),
        (7, text_a, "xx", "a"),
        (7, text_a, "xx", "a"),
        (8, text_a.upper()),
        (9, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, rows)
    ).select("doc_id", "text", "source")
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        [(7, text_a, "a"), (7, text_b, None), (None, text_c, None)],
    )


def test_deduplication_preserves_schema_on_edge_case_rows(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert deduplicated_df.count() == len(
        {reference_fingerprint(text) for _, text in EDGE_CASE_ROWS}
    )


def test_empty_input_returns_empty_result(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
    assert simhash.drop_near_duplicates(no_docs).isEmpty()


def test_segment_index_is_not_broadcast(spark):
    nodes_df = create_df(spark, [(fp,) for fp in range(50)], "node long")
    assert "Broadcast" not in get_final_plan(simhash.link_fingerprints(nodes_df))


def test_fingerprints_and_labels_are_not_broadcast(odd_docs):
    assert "Broadcast" not in get_final_plan(
        simhash.find_near_duplicate_groups(odd_docs)
    )
    assert "Broadcast" not in get_final_plan(simhash.drop_near_duplicates(odd_docs))
