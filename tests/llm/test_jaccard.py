"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tabrisk.llm import queries, sql
from tabrisk.llm.components import connected_components
from tabrisk.llm.jaccard import JaccardJoin
from tabrisk.llm.shingles import MAX_REQUIRED_MATCHES, choose_required_matches
from tests.llm.corpora import generate_prose, table
from tests.support import assert_matches_sql, assert_rows


def shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if len(a & b) >= Fraction(str(threshold)) * len(a | b):
            yield id_a, id_b, len(a & b) / len(a | b)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) or 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words) or text


def generate_near_duplicates(seed):
    """Generate distinct texts, mostly small edits of earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_prose(seed + num_words, num_words)
        for num_words in (2, 6, 15, 40, 41, 150)
    ]
    while len(texts) < 300:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(1, 2), rng))
    return list(enumerate(dict.fromkeys(rng.sample(texts, len(texts)))))


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (1, 0.9), (2, 0.5)])
def test_pairs_and_components_match_brute_force(spark, width, threshold):
    rows = generate_near_duplicates(width)
    expected_pairs = list(brute_force_similar_pairs(rows, width, threshold))
    component_ids = find_connected_components(dict(rows), expected_pairs)
    join = JaccardJoin(table(spark, rows), width, threshold, chunk_bytes=3_000)
    assert_rows(join.pairs(), expected_pairs)
    assert_rows(
        join.components(),
        [
            (doc_id, len(shingles(text, width)), component_ids[doc_id])
            for doc_id, text in rows
        ],
    )


def test_large_near_duplicate_clusters_avoid_pairwise_comparison(
    spark, many_partitions, events
):
    rng = random.Random(1)
    footer = generate_prose(0, 30)
    near_duplicates = [
        apply_random_edits(generate_prose(seed, 200), 1, rng)
        for seed in (1, 2)
        for _ in range(1_000)
    ]
    texts = [
        *near_duplicates,
        *[generate_prose(3)] * 1_000,
        *[generate_prose(seed, 40) for seed in range(10, 510)],
    ]
    join = JaccardJoin(
        table(
            spark, [(doc_id, f"{text} {footer}") for doc_id, text in enumerate(texts)]
        )
    )
    expected = [
        (doc_id, doc_id // 1_000 * 1_000 if doc_id < 3_000 else doc_id)
        for doc_id in range(len(texts))
    ]
    assert_rows(join.components().drop("n_shingles"), expected)
    assert (events("prefix_wave")[-1]["rows_to_join"] or 0) < 10 * len(texts)


def test_edge_case_rows(spark):
    words = [f"w{i}" for i in range(23)]
    long_text = generate_prose(1, 300_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\r\n\x0b\x0c"), (4, "")],
        *[
            (5, "Two  WORDS"),
            (6, "two\nwords"),
            (6, "two\nwords"),
            (None, "two words"),
            (7, "two words more"),
        ],
        *[
            (8, "É\xa0b"),
            (9, "é\xa0b"),
            (None, "nameless"),
            (None, "nameless"),
            (5, "a second text under one id"),
        ],
        # 17 of 20 shingles is exactly the threshold; 14 of 17 is below it.
        *[
            (10, " ".join(words)),
            (11, " ".join(words[:20])),
            (12, " ".join(words[:17])),
        ],
        *[
            (13, f"{long_text} end"),
            (-14, long_text),
            (15, long_text[: len(long_text) // 2]),
        ],
    ]
    documents = table(spark, rows)
    join = JaccardJoin(documents, 4, 0.85)
    component_ids = [
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        5,
        7,
        8,
        9,
        None,
        None,
        5,
        10,
        10,
        12,
        -14,
        -14,
        15,
    ]
    shingle_counts = [len(shingles(text or "", 4)) for _, text in rows]
    assert_rows(
        join.components(),
        zip([doc_id for doc_id, _ in rows], shingle_counts, component_ids, strict=True),
    )
    representatives = documents.filter(
        "doc_id NOT IN (6, 11, 13) OR text = 'nameless'"
    ).distinct()
    assert_rows(join.one_of_each_group(), representatives)
    assert_rows(
        join.representatives().filter("doc_id IN (4, 6)"),
        [(4, 0, 4), (6, 1, 6), (6, 1, 6)],
    )


@pytest.mark.parametrize("rows", [[], [("a", None)]], ids=["no rows", "no words"])
def test_tables_without_shingles(spark, rows):
    join = JaccardJoin(table(spark, rows, "doc_id string, text string"))
    assert_rows(join.components(), [(doc_id, 0, doc_id) for doc_id, _ in rows])


def test_query_matches_reference_sql(spark, medium):
    assert_matches_sql(
        queries.jaccard_components(spark, medium), sql.JACCARD_COMPONENTS, medium
    )


def test_prefix_extends_while_next_shingles_are_rare():
    assert choose_required_matches(np.full(400, 5), 40) == MAX_REQUIRED_MATCHES
    assert choose_required_matches(np.repeat([5, 10**6], [42, 358]), 40) == 3
    assert choose_required_matches(np.repeat([5, 10**6], [40, 360]), 40) == 1
    assert choose_required_matches(np.full(1, 5), 1) == 1


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    random_edges = [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(130)
    ]
    edges = [
        *zip(path, path[1:]),
        *[(399, leaf) for leaf in range(100, 399)],
        *random_edges,
        *random_edges[:5],
    ]
    component_ids = find_connected_components(range(600), edges)
    result = connected_components(
        table(spark, [*edges, (None, 1)], "one int, other int").select("one", "other")
    )
    assert_rows(
        result, [(node, root) for node, root in component_ids.items() if node != root]
    )
