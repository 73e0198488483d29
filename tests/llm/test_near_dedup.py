"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.comparing import assert_same_table
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
)
from veleta.llm import near_dedup, queries, sql
from veleta.llm.components import connected_components
from veleta.llm.corpus import select_utf8_texts
from veleta.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows):
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingle_sets.append((doc_id, {tuple(words[i : i + 5]) for i in starts}))
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    group_ids = brute_force_components(
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    )
    return [
        (i, len(shingles), group_ids.get(i, i), group_ids.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def assert_matches_brute_force(spark, rows, join=ChosenPathConfig()):
    actual = find_near_duplicate_groups(documents(spark, rows), join).collect()
    assert sort_rows(actual) == sort_rows(brute_force_duplicate_groups(rows))


def test_threshold_pairs_chains_and_edge_cases_match_brute_force(spark):
    rows = make_edge_case_rows()
    for pair in range(150):
        # Pair 40 shingles with a subset of 30 (at the Jaccard threshold) or 29 (just below it).
        words = generate_text(pair, 44).split()
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 34 - pair % 5 // 4])),
        ]
    chain = generate_text(500, 300).split()
    rows += [(600 - step, " ".join(chain[10 * step :][:100])) for step in range(12)]
    assert_matches_brute_force(spark, rows)


def test_oversized_nodes_lose_no_edges_and_leaf_size_is_bounded(spark, monkeypatch):
    def links_spy(leaves, *args, original=near_dedup._links):
        leaf_sizes.append(
            leaves.groupBy("node", "chunk").count().agg({"count": "max"}).first()[0]
        )
        return original(leaves, *args)

    leaf_sizes = []
    dense_base = generate_text(1, 150)
    sparse_base = generate_text(2, 150)
    monkeypatch.setattr(near_dedup, "_links", links_spy)
    rows = [
        (i, replace_random_words(dense_base, 1 if i % 30 else 5, seed=i))
        for i in range(150)
    ]
    rows += [
        (i, replace_random_words(sparse_base, 2 + i % 4, seed=i))
        for i in range(200, 245)
    ]
    assert_matches_brute_force(spark, rows, ChosenPathConfig(leaf_size=24))
    assert len(leaf_sizes) > 1 and max(leaf_sizes) <= 2 * 24


def test_connected_group_is_not_rebranched_alongside_similar_group(spark, monkeypatch):
    def branch_spy(nodes, join, original=near_dedup._branch):
        row_counts.append(nodes.filter("doc_id < 90").count())
        return original(nodes, join)

    row_counts = []
    config = ChosenPathConfig(leaf_size=24)
    monkeypatch.setattr(near_dedup, "_branch", branch_spy)
    text_a, text_b = (
        f"{generate_text(1, 280)} {generate_text(seed, 120)}" for seed in (2, 3)
    )
    rows = [
        (i, replace_random_words(text_a if i < 90 else text_b, 1, seed=i))
        for i in range(130)
    ]
    assert_matches_brute_force(spark, rows, config)
    assert sum(row_counts) == row_counts[0] == 90 * config.trees_needed(4)


@pytest.mark.parametrize("n_outside", [6, 40])
def test_resolve_groups_keeps_similar_pairs_together(spark, as_if_large, n_outside):
    # Each text is a 140-shingle window; two are near duplicates if they start within 20 words.
    words = generate_text(1, 400).split()
    rng = random.Random(0)
    config = ChosenPathConfig(leaf_size=16)
    starts = [(i, i) for i in range(200)] + [
        (200, 100),
        (200, 190),
        (201, 105),
        (201, 10),
    ]
    texts_df = select_utf8_texts(
        documents(spark, [(i, " ".join(words[start:][:144])) for i, start in starts])
    )
    similar_pairs = {
        (i, j)
        for i, start_i in starts
        for j, start_j in starts
        if abs(start_i - start_j) <= 20
    }
    members, required_pairs = [], set()
    for node in range(30):
        group = rng.sample(
            [*range(80, 125), 200, 201], 8 if node < 3 and n_outside > 8 else 40
        )
        outside_ids = rng.sample([i for i in range(202) if i not in group], n_outside)
        members += [
            (node, i, 1, group[0], len(group), i in group) for i in group + outside_ids
        ]
        required_pairs |= {
            (node, i, j)
            for i in outside_ids
            for j in group + outside_ids
            if (i, j) in similar_pairs
        }
    schema = (
        "node long, doc_id long, load long, pivot long, group_load long, inside boolean"
    )
    distances_df = near_dedup._with_pivot_distances(
        spark.createDataFrame(members, schema), texts_df, config
    )

    leaves_df, unresolved_df = near_dedup._resolve_groups(distances_df, config)
    buckets = defaultdict(set)
    for node, chunk, doc_id in leaves_df.collect():
        buckets[node, doc_id].add(chunk)
    for node, doc_id, _ in unresolved_df.collect():
        buckets[node, doc_id].add("next level")
    assert not [
        (node, i, j)
        for node, i, j in required_pairs
        if not buckets[node, i] & buckets[node, j]
    ]
    assert unresolved_df.count() < len(members)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    docs = documents(spark, make_edge_case_rows() + [(7, generate_text(7, 30))] * 3)
    deduped_df = drop_near_duplicates(docs)
    expected = [
        i
        for i, _, _, is_canonical in brute_force_duplicate_groups(make_edge_case_rows())
        if is_canonical
    ] + [7]
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_trees_needed_increases_with_recall_and_depth():
    assert ChosenPathConfig(recall=0.9).trees_needed(
        4
    ) < ChosenPathConfig().trees_needed(4)
    assert ChosenPathConfig().trees_needed(4) < ChosenPathConfig().trees_needed(8)
    assert ChosenPathConfig(similarity=1).trees_needed(8) == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200)), (7, 7)]
    edges_df = spark.createDataFrame([*edges, (None, 3)], "one long, other long")
    expected = {
        node: min_id
        for node, min_id in brute_force_components(edges).items()
        if node != min_id
    }
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_near_duplicates_matches_reference_sql(spark, larger_dir):
    expected = run_corpus_sql(sql.NEAR_DUPLICATES, larger_dir)
    assert_same_table(queries.near_duplicates(spark, larger_dir), expected)
