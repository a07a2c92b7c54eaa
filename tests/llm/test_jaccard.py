import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cabstand.llm import incidence, queries, sql
from cabstand.llm.arrays import RaggedArray, lengths_to_offsets
from cabstand.llm.jaccard import JaccardJoin
from cabstand.llm.sparse_product import overlaps, spanning_stars
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_data_folder, collect_sorted_rows


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, width, threshold):
    shingles = [get_shingles(text, width) for _, text in rows]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    scored_pairs = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in pairs
    )
    return [pair for pair in scored_pairs if pair[2] >= Fraction(str(threshold))]


def brute_force_components(rows, width, threshold):
    components = [{i} for i in range(len(rows))]
    for a, b, _ in brute_force_similar_pairs(rows, width, threshold):
        for i in (merged := components[a] | components[b]):
            components[i] = merged
    min_ids = (
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    )
    return Counter(
        (doc_id, len(get_shingles(text, width)), min_id)
        for (doc_id, text), min_id in zip(rows, min_ids)
    )


def generate_near_duplicate_texts(seed):
    """Generate near-duplicates through successive edits. Many are near the threshold, and most share a passage."""
    rng, texts = random.Random(seed), []
    shared_passage = prose(rng, 25)
    for size in (2, 3, 8, 40, 90):
        variants = [prose(rng, rng.randint(40, 120)).split()]
        while len(variants) < size:
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                start = rng.randrange(len(words))
                words[start : start + rng.randint(0, 2)] = prose(
                    rng, rng.randint(0, 2), vocabulary=3
                ).split()
            variants.append(words)
        texts += [
            " ".join(words) + f"\n{shared_passage}" * (size % 2 == 0)
            for words in variants
        ]
    texts += [f"{shared_passage} {prose(rng, rng.randint(0, 8))}" for _ in range(30)]
    return list(zip(rng.sample(range(-100, 900), len(texts)), texts))


def test_sparse_product_counts_shared_columns():
    rng = np.random.default_rng(0)
    dense = rng.random((40, 6000)) < rng.choice([0.02, 0.2, 0.9], 6000)
    block = RaggedArray(np.nonzero(dense)[1], lengths_to_offsets(dense.sum(axis=1)))
    assert np.array_equal(
        np.triu(overlaps(block), 1), np.triu(dense.astype(int) @ dense.T, 1)
    )


def test_spanning_stars_preserve_connected_components():
    leaves, roots = spanning_stars(
        np.array([50, 10, 40, 20, 7, 30]),
        np.array([0, 0, 2, 4]),
        np.array([1, 2, 3, 5]),
    )
    assert dict(zip(leaves, roots)) == {20: 10, 30: 7, 40: 10, 50: 10}


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"), [(5, 0.8, 400), (4, 0.85, 4), (2, 0.5, 9)]
)
def test_components_match_brute_force(spark, monkeypatch, width, threshold, tile_rows):
    monkeypatch.setattr(incidence, "_BLOCK_BYTES", 12_000)
    rows = [
        *generate_near_duplicate_texts(width),
        *make_edge_case_rows(),
        (2000, "ONE"),
        (2001, "É"),
        (2002, "é"),
        (2003, "\tno ID  here\n"),
    ]
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, rows)), width, threshold, tile_rows
    )
    assert Counter(collect_sorted_rows(join.components())) == brute_force_components(
        rows, width, threshold
    )


def test_pairs_and_copies_cover_all_near_and_exact_duplicates(spark):
    rows = generate_near_duplicate_texts(7)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    distinct = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    join = JaccardJoin(documents(spark, rows), tile_rows=10)
    assert collect_sorted_rows(join.copies()) == sorted(
        (doc_id, min_id_by_text[text]) for doc_id, text in rows
    )
    expected = [
        (distinct[a][0], distinct[b][0], float(jaccard))
        for a, b, jaccard in brute_force_similar_pairs(distinct, 5, 0.8)
    ]
    assert collect_sorted_rows(join.pairs()) == expected


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{number}" for number in range(200_000)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:170_000])),
        (3, " ".join(words[30_001:])),
    ]
    components = JaccardJoin(
        documents(spark, rows), width=1, threshold=0.85
    ).components()
    assert collect_sorted_rows(components) == [
        (1, 200_000, 1),
        (2, 170_000, 1),
        (3, 169_999, 3),
    ]


@pytest.mark.parametrize(
    "own_words", [1, 15], ids=["all alike", "alike only through their template"]
)
def test_large_component_scales_linearly_with_bounded_block_size(spark, own_words):
    template = prose(random.Random(0), 80)
    rows = [
        (doc_id, template + "".join(f" own{doc_id}-{n}" for n in range(own_words)))
        for doc_id in range(3000)
    ]
    join = JaccardJoin(documents(spark, [*rows, (3000, template)]), tile_rows=100)
    block_ids, original_multiply = [], join._multiply
    join._multiply = lambda blocks: block_ids.extend(
        collect_sorted_rows(blocks, "block")
    ) or original_multiply(blocks)
    assert set(collect_sorted_rows(join.components(), "component_id")) == {(0,)}
    assert len(block_ids) <= (2 if own_words == 1 else 3.1) * 3001
    assert max(Counter(block_ids).values()) < 150


def test_duplicates_with_null_ids_do_not_cause_block_skew(spark, monkeypatch):
    monkeypatch.setattr(incidence, "_BLOCK_BYTES", 50_000)
    captured_dfs = []
    original_thinned = incidence._thinned
    monkeypatch.setattr(
        incidence,
        "_thinned",
        lambda *tables: captured_dfs.append(original_thinned(*tables))
        or captured_dfs[0],
    )
    text = prose(random.Random(0), 100)
    rows = [(5, text), (3, f"{text} more"), (8, "alone"), *[(None, text)] * 2000]
    components = JaccardJoin(documents(spark, rows)).components()
    assert Counter(collect_sorted_rows(components)) == {
        (None, 96, 3): 2000,
        (3, 97, 3): 1,
        (5, 96, 3): 1,
        (8, 1, 8): 1,
    }
    assert captured_dfs[0].count() == 4


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = prose(random.Random(0), 100)
    rows = [(3, f"{text} more"), (2, text), (2, text), (2, text.upper()), (None, text)]
    rows += [(4, None), (5, None), (None, "x")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = JaccardJoin(docs).first_of_each_group()
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "key") == [
        (None, "key"),
        (2, "key"),
        (4, "key"),
        (5, "key"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_sorted_rows(JaccardJoin(documents(spark, rows)).components()) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_query_matches_brute_force_and_sql_on_sample_data(spark):
    result = queries.jaccard_components(spark, get_data_folder("sf0.001"))
    assert Counter(collect_sorted_rows(result)) == brute_force_components(
        load_sample_rows(), 4, 0.85
    )
    assert_matches_sql(result, sql.JACCARD_COMPONENTS, get_data_folder("sf0.001"))
