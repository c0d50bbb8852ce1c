"""Test the Jaccard similarity join against brute force on both sides of the size boundary."""

import random
from collections import Counter
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingloom.llm import shingles as shingling
from ratingloom.llm.candidates import assign_candidates_to_hubs
from ratingloom.llm.components import smallest_reachable
from ratingloom.llm.jaccard import (
    choose_size_boundary,
    count_links,
    similar_groups,
    similar_pairs,
)
from ratingloom.operators.sizing import materialize
from ratingloom.session import TASK_ROWS, configured
from ratingloom.sources.tables import literal_table
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    find_similar_pairs,
    make_near_duplicate_texts,
    shingles,
    label_connected_components,
    table,
)


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé\x00 \n\x0b\x1c", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    hashed = shingling.shingle_sets(
        pa.table({"doc_id": range(len(texts)), "text": texts}), width
    )
    for i, text in enumerate(texts):
        assert len(hashed[i]) == len(shingles(text, width))
        overlap = shingles(text, width) & shingles(texts[0], width)
        assert len(set(hashed[i]) & set(hashed[0])) == len(overlap)


@pytest.mark.parametrize("boundary", [0, 15, 1000], ids=["lists", "both", "subsets"])
def test_similar_pairs_match_brute_force(spark, monkeypatch, boundary):
    monkeypatch.setattr(shingling, "SHORT_LIST", 20)
    texts = make_near_duplicate_texts()
    sets = {
        doc_id: shingles(texts[doc_id], 2) for doc_id in sorted(texts) if texts[doc_id]
    }
    canonical_ids = {s: doc_id for doc_id, s in reversed(sets.items())}
    exact_pairs = [
        (doc_id, canonical_ids[s], True)
        for doc_id, s in sets.items()
        if canonical_ids[s] < doc_id
    ]
    near_pairs = find_similar_pairs(
        {doc_id: s for s, doc_id in canonical_ids.items()}, 0.7
    )
    assert len(near_pairs) > 300
    actual = similar_pairs(
        table(spark, "documents", texts.items()), 2, 0.7, boundary, 8
    )
    assert_same_rows(actual, [*exact_pairs, *((*pair, False) for pair in near_pairs)])


def test_similar_groups_match_connected_components(spark):
    texts = make_near_duplicate_texts()
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    roots = label_connected_components(sets, find_similar_pairs(sets, 0.75))
    actual = similar_groups(
        table(spark, "documents", texts.items()), 3, 0.75, slice_members=4
    )
    assert_same_rows(
        actual, [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in texts]
    )


def test_link_counts_include_exact_and_near_duplicates(spark):
    texts = make_near_duplicate_texts() | {900: None, 901: "", 902: "like no other"}
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    edges = find_similar_pairs(sets, 0.75)
    roots = label_connected_components(sets, edges)
    degrees = Counter(chain(*edges))
    actual = count_links(table(spark, "documents", texts.items()), 3, 0.75)
    assert_same_rows(
        actual,
        [
            (doc_id, len(sets[doc_id]), roots[doc_id], degrees[doc_id])
            for doc_id in texts
        ],
    )


@pytest.mark.parametrize("n_words, vocabulary", [(300, 20), (2500, 40)])
def test_only_similar_sets_are_assigned_to_hubs_despite_frequent_shingles(
    spark, n_words, vocabulary
):
    rng = random.Random(4)
    doc_words = [rng.choices(range(vocabulary), k=n_words) for _ in range(100)]
    # Add shifted copies on both sides of the threshold, and truncated copies at the length bound.
    for i in range(12):
        shift = n_words * (i + 4) // 200
        doc_words.append(doc_words[i][shift:] + rng.choices(range(vocabulary), k=shift))
        doc_words.append(doc_words[50 + i][n_words * (i + 14) // 200 :])
    texts = {
        doc_id: " ".join(map(str, words)) for doc_id, words in enumerate(doc_words)
    }
    pairs = find_similar_pairs(
        {doc_id: shingles(text, 3) for doc_id, text in texts.items()}, 0.9
    )
    documents = table(spark, "documents", texts.items())
    threshold = shingling.Threshold.of(0.9)
    assert 8 < len(pairs) < 20
    assert_same_rows(
        similar_pairs(documents, 3, 0.9), [(*pair, False) for pair in pairs]
    )
    sets = materialize(
        shingling.build_ranked_sets(documents, 3, threshold).dropna(subset="digest")
    )
    assert sets.n_rows == len(texts)
    candidate_ids = {
        row.doc_id for row in assign_candidates_to_hubs(sets.df, threshold, 0).collect()
    }
    assert candidate_ids <= {*range(12), *range(50, 62), *range(100, 124)}


def test_similar_groups_handles_edge_cases(spark):
    rows = [
        # A similarity of 9/10 is exactly at the threshold; 8/9 is below it.
        *[(1, "a b c d e f g h i"), (2, "A b c d e f g h i j"), (3, "a b c d e f g h")],
        *[(4, None), (5, ""), (6, " \n"), (None, "x y")],
        *[(7, "x"), (7, "x"), (7, "y"), (8, "y x")],
    ]
    assert_same_rows(
        similar_groups(table(spark, "documents", rows), width=1, similarity=0.9),
        [
            (1, 9, 1),
            (2, 10, 1),
            (3, 8, 3),
            (4, 0, 4),
            (5, 0, 5),
            (6, 0, 6),
            (7, 2, 7),
            (8, 2, 7),
        ],
    )


@pytest.mark.parametrize("list_length, boundary", [(2.0, 5), (5000.0, 40)])
def test_long_posting_lists_increase_size_boundary(spark, list_length, boundary):
    rows = [
        (size, [0] * (size // 10 + 2), size // 10 + 1, list_length)
        for size in (5, 40, 900)
    ]
    schema = "size bigint, prefix array<bigint>, n_listed int, longest_list double"
    assert choose_size_boundary(literal_table(spark, rows, schema), 10**6) == boundary


@pytest.mark.parametrize("per_task", [5, 1000])
def test_connected_components_of_path_star_and_random_graphs(spark, per_task):
    rng = random.Random(2)
    shuffled = rng.sample(range(100, 140), 40)
    edges = [
        *((node, node + 1) for node in range(60)),
        *zip(shuffled, shuffled[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)),
    ]
    roots = label_connected_components(range(400), edges)
    limits = dict.fromkeys(
        [TASK_ROWS, "spark.sql.execution.arrow.maxRecordsPerBatch"], per_task
    )
    with configured(spark, limits):
        actual = smallest_reachable(
            literal_table(spark, edges * 2, "a bigint, b bigint")
        )
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if root < node]
    )
